"""Read and write spreadsheet-compatible CSV whose header is only known at runtime.

Spark's reader applies one schema to a whole directory and renames headers that are duplicated, empty or differ only in
case. Each landed report file has its own header, and rewritten files must preserve theirs exactly.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    exists,
    explode,
    format_string,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from fairway.sources.csv_records import read_records
from fairway.sources.single_file import write_single_file
from fairway.sources.storage import resolve_hadoop_path, write_small_file

# Spark has no encoding that writes a BOM, so jobs prepend it to the first header, which starts every file.
BYTE_ORDER_MARK = "\ufeff"

# A header in every file, quotes escaped by doubling, literal backslashes, and whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {**CSV_DIALECT, "multiLine": True}
# Spark's built-in reader processes a multi-line file in a single task, so part file size must be capped.
CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "maxRecordsPerFile": 1_000_000,
}

# Written for an empty single-column record, because readers skip empty lines.
QUOTED_EMPTY_STRING = '""'

# The header is a single line that every write task needs. Keys exceeding this total size are data, not column names.
MAX_HEADER_BYTES = 2**28

# None of these patterns backtracks. An unclosed quote matches to the end of the file.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"\G({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)"
UNCLOSED_RECORD_PATTERN = rf'\A(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'
QUOTED_FIELD_PATTERN = rf'(?s)\A"({QUOTED_TEXT_PATTERN})"(.*)'


def split_fields(record: Column) -> Column:
    """Split a record into fields. Text after a closing quote is appended to the field; any other quote is literal."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
        )
        suffix = regexp_extract(field, QUOTED_FIELD_PATTERN, 2)
        return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({FIELD_PATTERN}),")
    )
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def parse_csv_files(files_df: DataFrame) -> DataFrame:
    """Parse each file's ``csv_text`` and return ``file_id``, ``file_name``, ``header``, ``records`` and ``problem``.

    A leading BOM and empty lines are dropped. ``problem`` is ``empty`` for a file without a header, ``malformed`` for
    one with an unclosed quote or a record with more fields than its header, and null for a valid file. Only valid
    files have records.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if files_df.rdd.getNumPartitions() < parallelism:
        files_df = files_df.repartition(parallelism, "file_id")

    text = col("csv_text")
    content = when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(
        text
    )
    header = get("fields", 0)
    has_unclosed_quote = try_element_at("lines", lit(-1)).rlike(UNCLOSED_RECORD_PATTERN)
    has_extra_fields = exists("fields", lambda record: size(record) > size(header))
    problem = when(header.isNull(), "empty").when(
        has_unclosed_quote | has_extra_fields, "malformed"
    )
    records = when(col("problem").isNull(), F.slice("fields", 2, size("fields")))
    # Pass ``problem`` through a generator, or Spark would re-parse the text in every downstream filter.
    return (
        files_df.withColumn(
            "lines", array_remove(regexp_extract_all(content, lit(RECORD_PATTERN)), "")
        )
        .withColumn("fields", transform("lines", split_fields))
        .select(
            "file_id",
            "file_name",
            inline(array(struct("fields", problem.alias("problem")))),
        )
        .select(
            "file_id",
            "file_name",
            header.alias("header"),
            records.alias("records"),
            "problem",
        )
    )


def read_csv_fields(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Return the ordered data records and exact headers of a CSV file, or of a directory of files sharing a header.

    Each record has its ``fields`` and its ``number`` within its file, where the header is 1. Parsing follows
    ``parse_csv_files``, but files can be any size. Invalid UTF-8 or an unclosed quote raises immediately. A record with
    more fields than the header, or a file with a different header, fails the job that reads it.
    """
    records, header_line = read_records(spark, path)
    header = split_fields(lit(header_line or ""))
    headers = (
        spark.range(1, numPartitions=1).select(header).first()[0] if header_line else []
    )

    def raise_record_error(reason: str) -> Column:
        return raise_error(format_string(f"Record %d of %s {reason}", "number", "file"))

    # Validate inside a generator so that no downstream filter or projection can skip the checks.
    fields = col("fields")
    is_header = col("number") == 1
    validated_fields = (
        when(
            is_header & (fields != header),
            raise_record_error("differs from the header of the other files"),
        )
        .when(
            size(fields) > len(headers), raise_record_error("is longer than its header")
        )
        .when(~is_header, array(fields))
    )
    parsed_df = records.withColumn("fields", split_fields(col("text")))
    return (
        parsed_df.select("number", explode(validated_fields).alias("fields")),
        headers,
    )


def read_text_csv(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Like ``read_csv_fields``, but return positional string columns. Empty and missing fields are null."""
    records, headers = read_csv_fields(spark, path)
    columns = (
        nullif(get("fields", i), lit("")).alias(f"column_{i}")
        for i in range(len(headers))
    )
    return records.select(*columns), headers


def quote_field(text: Column) -> Column:
    """Quote ``text`` as a CSV field, doubling embedded quotes, if it contains a comma, a quote or a line break."""
    needs_quotes = (
        text.contains(",")
        | text.contains('"')
        | text.contains("\n")
        | text.contains("\r")
    )
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(needs_quotes, quoted).otherwise(text)


def to_csv_lines(rows: DataFrame) -> DataFrame:
    """Serialize each row to a CSV ``line``, with nulls as empty fields."""
    return rows.select(build_csv_line(rows).alias("line"))


def to_sparse_csv_lines(
    rows: DataFrame, ordered_keys: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Serialize each row to a CSV ``line``, pivoting ``cells`` to one field per key. Also return those fields' headers.

    ``cells`` is an array of ``key``/``value`` structs, and ``ordered_keys`` has all distinct keys as its only column.
    Each line is built from the row's own cells, padded with commas, so any number of keys is supported: neither the
    query plan nor the lookups per row grow with the key count.
    """
    keys = ordered_keys.toArrow().column(0)
    if keys.nbytes > MAX_HEADER_BYTES:
        raise ValueError(
            f"The {len(keys):,} different keys are too long for one header line"
        )
    broadcast_keys = rows.sparkSession.sparkContext.broadcast(keys)

    @arrow_udf("array<int>")
    def get_key_positions(row_keys: pa.Array) -> pa.Array:
        offsets = pc.subtract(row_keys.offsets, row_keys.offsets[0])
        return pa.ListArray.from_arrays(
            offsets, pc.index_in(row_keys.flatten(), broadcast_keys.value)
        )

    def format_cell(cell: Column, i: Column) -> Column:
        n_commas = cell["place"] - coalesce(get("placed", i - 1)["place"], lit(-1))
        return concat(
            repeat(lit(","), n_commas), coalesce(quote_field(cell["value"]), lit(""))
        )

    base_df = rows.drop("cells")
    sorted_cells = sort_array(
        arrays_zip(
            get_key_positions("cells.key").alias("place"),
            col("cells.value").alias("value"),
        )
    )
    n_trailing = (
        len(keys) - 1 - coalesce(try_element_at("placed", lit(-1))["place"], lit(-1))
    )
    pivoted_fields = concat(
        array_join(transform("placed", format_cell), ""), repeat(lit(","), n_trailing)
    )
    line = (
        concat("own", pivoted_fields)
        if base_df.columns
        else substr(pivoted_fields, lit(2))
    )
    lines = rows.select(
        build_csv_line(base_df).alias("own"), sorted_cells.alias("placed")
    ).select(line.alias("line"))
    return lines, keys.to_pylist()


def write_csv_lines(
    lines: DataFrame,
    headers: Sequence[str],
    output: str,
    as_file: bool | None = None,
    byte_order_mark: bool = True,
) -> int:
    """Write ``headers`` followed by the ``line`` column, in order, and return the record count.

    If ``as_file`` is true, write a single file, overwriting any existing one. Otherwise, write a new directory of part
    files that each include the header. By default, an ``output`` ending in ".csv" is written as a single file.
    """
    escaped_headers = (
        '"{}"'.format(name.replace('"', '""')) if set(name) & set(',"\r\n') else name
        for name in headers
    )
    header = (
        BYTE_ORDER_MARK * byte_order_mark
        + (",".join(escaped_headers) or QUOTED_EMPTY_STRING)
        + "\n"
    )
    line = (
        when(col("line") == "", QUOTED_EMPTY_STRING).otherwise(col("line"))
        if len(headers) == 1
        else col("line")
    )
    if is_csv_file_path(output) if as_file is None else as_file:
        return write_single_file(
            lines.select(line), output, header, "\n", "\n", if_empty=header
        )

    # The lower 33 bits of monotonically_increasing_id are the row index within the partition.
    records_per_file = CSV_WRITE_OPTIONS["maxRecordsPerFile"]
    observation = Observation()
    is_first_in_file = monotonically_increasing_id() % 2**33 % records_per_file == 0
    output_df = lines.select(
        concat(when(is_first_in_file, header).otherwise(""), line).alias("line")
    )
    output_df.observe(observation, count("*").alias("n")).write.option(
        "maxRecordsPerFile", records_per_file
    ).text(output, "none")
    fs, output_dir = resolve_hadoop_path(lines.sparkSession, output)
    for status in fs.listStatus(output_dir):
        if (name := status.getPath().getName()).startswith("part-"):
            if not status.getLen():
                write_small_file(fs, status.getPath(), header)
            fs.rename(
                status.getPath(), output_dir.suffix(f"/{name.removesuffix('.txt')}.csv")
            )
    return observation.get["n"]


def write_csv(
    rows: DataFrame, headers: Sequence[str], output: str, byte_order_mark: bool = False
) -> None:
    """Write ``rows`` with plain ``headers`` to one file if ``output`` ends in ".csv", else to a directory of part files."""
    if is_csv_file_path(output):
        write_csv_lines(
            to_csv_lines(rows), headers, output, byte_order_mark=byte_order_mark
        )
    else:
        renamed_df = rows.toDF(
            BYTE_ORDER_MARK * byte_order_mark + headers[0], *headers[1:]
        )
        renamed_df.write.options(**CSV_WRITE_OPTIONS).csv(output)


def is_csv_file_path(output: str) -> bool:
    return output.lower().endswith(".csv")


def build_csv_line(rows: DataFrame) -> Column:
    """Build an expression that serializes the columns of ``rows`` to one CSV line."""

    def cast_to_string(column: Column, dtype: str) -> Column:
        is_timestamp = dtype == "timestamp"
        return (
            date_format(column, CSV_WRITE_OPTIONS["timestampFormat"])
            if is_timestamp
            else column.cast("string")
        )

    string_columns = (
        cast_to_string(col(f"`{name.replace('`', '``')}`"), dtype)
        for name, dtype in rows.dtypes
    )
    return concat_ws(
        ",", *(coalesce(quote_field(text), lit("")) for text in string_columns)
    )
