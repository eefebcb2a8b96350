"""Jobs that publish, relabel and combine CSV reports.

Relabelling filters a report to pilotage rows and recomputes each row's category: Pelindo if its verifier exactly
matches an entry in the relabel list, otherwise non-Pelindo. Missing-value markers such as ``N/A`` become blank; all
other values and the column layout are preserved.
"""

import logging
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    format_string,
    get,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fairway.functions.values import null_if_missing
from fairway.schema import (
    BUILT_IN_VERIFIERS,
    CSV_FILES_SCHEMA,
    PELINDO_CATEGORY,
    PILOTAGE_SERVICE,
    RELABEL_LIST,
    REPORT_SCHEMA,
    REPORT_COLUMNS,
    REPORT_HEADERS,
    REPORT_ROWS_SCHEMA,
    NON_PELINDO_CATEGORY,
    VERIFIER_LISTS_SCHEMA,
)
from fairway.sources.csv_files import (
    BYTE_ORDER_MARK,
    CSV_READ_OPTIONS,
    to_csv_lines,
    is_csv_file_path,
    parse_csv_files,
    quote_field,
    read_text_csv,
    split_fields,
    write_csv,
    write_csv_lines,
)
from fairway.sources.csv_records import split_into_spans, read_span_records
from fairway.sources.file_tree import list_files
from fairway.sources.many_files import join_parts, new_folder, write_part_files
from fairway.sources.storage import (
    ensure_checkpoint_dir,
    resolve_hadoop_path,
    replacing,
    work_table,
    write_as_files,
)

log = logging.getLogger(__name__)

# Columns required for relabelling: verifier, service and label.
REQUIRED_HEADERS = ["Verifikator", "Layanan", "Kategori SPK"]

# Sanity limit: an operator has only a few dozen spellings, so a list this long indicates bad input.
MAX_SPELLINGS = 100_000

# Maximum number of rejected files to log.
MAX_LOGGED_ITEMS = 20


class MissingColumnError(ValueError):
    """Raised when a report is missing a column required for relabelling."""


def report_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the archive as CSV for dashboards and spreadsheets, and read it back.

    Each file starts with a BOM and the header. Nulls and empty strings are both written blank; all other values are
    preserved. If ``output`` ends in ".csv", a single file is written. Nothing is written if there are no rows.
    """
    output = output or f"{ensure_checkpoint_dir(spark)}/report-{uuid4()}"
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    if archive.isEmpty():
        log.info("No rows to save")
        return archive.select(REPORT_COLUMNS)

    # Each file will be read by a single task, so write at least one file per core.
    if archive.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        archive = archive.repartition(spark.sparkContext.defaultParallelism, "row_id")
    write_csv(
        archive.select(REPORT_COLUMNS), REPORT_HEADERS, output, byte_order_mark=True
    )
    log.info("Published the archive to %s", output)
    return _read_report(spark, output)


def _read_report(spark: SparkSession, path: str) -> DataFrame:
    if is_csv_file_path(path):
        return read_text_csv(spark, path)[0].toDF(*REPORT_COLUMNS)
    return spark.read.schema(REPORT_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)


def relabel_csv(
    spark: SparkSession, path: str, data_dir: str | None = None
) -> dict[str, int]:
    """Relabel the CSV report at ``path`` (a file or directory) in place, and return the row counts.

    A single file stays a single file regardless of size, and row order is preserved. A report that is malformed, is not
    UTF-8 or lacks a required column is rejected, and a failed run leaves the report unchanged. The previous report is
    kept alongside as a backup, because it holds the only copy of the dropped rows. The operator's spellings are read
    from ``data_dir`` if given; otherwise the built-in list is used.
    """
    report, headers = read_text_csv(spark, path)
    for header in REQUIRED_HEADERS:
        if header not in headers:
            raise MissingColumnError(f"The report has no column {header!r}")
    verifier_col, service_col, label_col = (
        report.columns[headers.index(header)] for header in REQUIRED_HEADERS
    )
    spellings = _collect_relabel_spellings(spark, data_dir)

    input_metrics = Observation()
    output_metrics = Observation()
    relabelled = (
        report.observe(input_metrics, count("*").alias("rows_before"))
        .filter(col(service_col) == PILOTAGE_SERVICE)
        .withColumns({name: null_if_missing(col(name)) for name in report.columns})
        .withColumn(
            label_col,
            when(col(verifier_col).isin(spellings), PELINDO_CATEGORY).otherwise(
                NON_PELINDO_CATEGORY
            ),
        )
        .observe(
            output_metrics,
            count("*").alias("rows_after"),
            count_if(col(label_col) == PELINDO_CATEGORY).alias(PELINDO_CATEGORY),
            count_if(col(label_col) == NON_PELINDO_CATEGORY).alias(
                NON_PELINDO_CATEGORY
            ),
        )
    )

    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        write_csv_lines(to_csv_lines(relabelled), headers, path, as_file=True)
    else:
        with replacing(spark, path) as staging_dir:
            write_csv_lines(
                to_csv_lines(relabelled), headers, staging_dir, as_file=False
            )
    counts = input_metrics.get | output_metrics.get
    log.info("Relabelled %s: %s", path, counts)
    return counts


def report_relabel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the archive as a CSV report, relabel it in place, and read it back."""
    output = output or f"{ensure_checkpoint_dir(spark)}/report-{uuid4()}"
    published = report_csv_export(spark, data_dir, output)
    if published.isEmpty():
        return published
    relabel_csv(spark, output, data_dir)
    return _read_report(spark, output)


def csv_folder_relabel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_table: bool = False,
) -> DataFrame:
    """Relabel each landed report file using its own header. Invalid files are rejected without failing the job.

    File names are not unique, so files in ``output`` are named by file ID. Set ``as_table`` to write a table with one
    row per file instead, which scales better to millions of small files.
    """
    output = output or f"{ensure_checkpoint_dir(spark)}/relabelled-files-{uuid4()}"
    files = spark.read.schema(CSV_FILES_SCHEMA).parquet(f"{data_dir}/csv_files.parquet")
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    output_name = None if as_table else format_string("%d.csv", "file_id")
    return relabel_files(files, verifier_lists, output, output_name).drop("file_name")


def relabel_folder(
    spark: SparkSession, folder: str, output: str, data_dir: str | None = None
) -> DataFrame:
    """Relabel every ``.csv`` file under ``folder``, regardless of name, into ``output`` using each file's own header.

    Handles any number and size of files: a large file is processed by multiple tasks and written as a single file with
    row order preserved. Each file keeps its relative path, and its ID is the hash of that path. The new directory
    ``output`` becomes visible only once it is complete. The operator's spellings are read from ``data_dir`` if given;
    otherwise the built-in list is used.

    Returns each file's row counts and outcome: ``rewritten``, or the first applicable error among ``unreadable``,
    ``not_utf8``, ``empty``, ``malformed`` and ``missing_column``. Rejected files produce no output.
    """
    spellings = _collect_relabel_spellings(spark, data_dir)
    verifier_idx, service_idx, label_idx = (
        array_position("names", name).cast("int") - 1 for name in REQUIRED_HEADERS
    )
    header_metadata = {
        "missing_column": get(array_except(lit(REQUIRED_HEADERS), "names"), 0),
        "width": size("names"),
        "verifier_at": verifier_idx,
        "service_at": service_idx,
        "label_at": label_idx,
    }

    def rewrite_field(index: Column) -> Column:
        return when(index == col("label_at"), col("label")).otherwise(
            null_if_missing(get("fields", index))
        )

    def format_csv_line(fields: Column) -> Column:
        return concat(
            array_join(transform(fields, quote_field), ",", null_replacement=""),
            lit("\n"),
        )

    is_header = col("number") == 1
    label = col("label")
    is_pilotage = (
        ~is_header
        & isnull("missing_column")
        & (get("fields", "service_at") == PILOTAGE_SERVICE)
    )
    category = when(
        null_if_missing(get("fields", "verifier_at")).isin(spellings), PELINDO_CATEGORY
    ).otherwise(NON_PELINDO_CATEGORY)
    header_line = concat(lit(BYTE_ORDER_MARK), format_csv_line(col("fields")))
    record_line = format_csv_line(
        transform(sequence(lit(0), col("width") - 1), rewrite_field)
    )
    count_conditions = {
        "rows_before": ~is_header,
        "rows_after": label.isNotNull(),
        "n_pelindo": label == PELINDO_CATEGORY,
        "n_non_pelindo": label == NON_PELINDO_CATEGORY,
    }

    with new_folder(spark, output) as staging_dir:
        spans = split_into_spans(list_files(spark, folder, [".csv"]), folder)
        spans = (
            spans.withColumn("names", split_fields(col("header")))
            .withColumns(header_metadata)
            .drop("names")
        )
        lines = (
            read_span_records(spans, folder)
            .withColumn("fields", split_fields(col("text")))
            .withColumn("label", when(is_pilotage, category))
            .select(
                "name",
                col("start").alias("part"),
                when(is_header, header_line)
                .when(label.isNotNull(), record_line)
                .alias("text"),
                (size("fields") > col("width")).alias("n_too_long"),
                *(
                    condition.alias(name)
                    for name, condition in count_conditions.items()
                ),
            )
        )
        parts = write_part_files(lines, staging_dir)

        # Any part may contain a record with too many fields, so outcomes are known only after all parts are written.
        totals = parts.groupBy("name").agg(
            *(F.sum(name).alias(name) for name in ["n_too_long", *count_conditions])
        )
        rejection_reason = when(col("n_too_long") > 0, "malformed").when(
            ~isnull("missing_column"), "missing_column"
        )
        is_rewritten = col("outcome") == "rewritten"
        outcomes = work_table(
            spans.select("name", "problem", "missing_column")
            .distinct()
            .join(totals, "name", "left")
            .withColumn(
                "outcome", coalesce("problem", rejection_reason, lit("rewritten"))
            )
            .select(
                xxhash64("name").alias("file_id"),
                col("name").alias("file_name"),
                "outcome",
                when(col("outcome") == "missing_column", col("missing_column")).alias(
                    "missing_column"
                ),
                *(
                    when(is_rewritten, col(name)).alias(name)
                    for name in count_conditions
                ),
            ),
            f"{ensure_checkpoint_dir(spark)}/relabel-outcomes-{uuid4()}",
        )
        join_parts(
            parts.join(
                outcomes.filter(is_rewritten),
                col("name") == col("file_name"),
                "left_semi",
            ),
            staging_dir,
        )

    _log_rejected_files(outcomes, output)
    return outcomes


def _collect_relabel_spellings(spark: SparkSession, data_dir: str | None) -> list[str]:
    """Collect the relabel list to the driver for use as literals, avoiding a join that could reorder rows."""
    if not data_dir:
        return [
            verifier
            for verifier, list_name in BUILT_IN_VERIFIERS
            if list_name == RELABEL_LIST
        ]
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    verifier_rows = verifier_lists.filter(col("list_name") == RELABEL_LIST).take(
        MAX_SPELLINGS + 1
    )
    if len(verifier_rows) > MAX_SPELLINGS:
        raise ValueError(
            f"The list of the operator's spellings has more than {MAX_SPELLINGS:,} entries"
        )
    return [row.verifier for row in verifier_rows]


def _log_rejected_files(outcomes: DataFrame, output: str) -> None:
    log.info("Saved the relabelled files to %s", output)
    for row in (
        outcomes.filter(col("outcome") != "rewritten")
        .select("file_name", "outcome")
        .take(MAX_LOGGED_ITEMS)
    ):
        log.warning("Refused %s: %s", row.file_name, row.outcome)


def relabel_files(
    files: DataFrame, verifier_lists: DataFrame, output: str, output_name: Column | None
) -> DataFrame:
    """Relabel the valid ``files``, write them to ``output``, and return every file's outcome and row counts.

    The outcome is ``rewritten`` or a rejection reason: ``empty``, ``malformed`` or ``missing_column``. ``output_name``
    gives each output file's name; if it is None, all files are written to a single Parquet table.
    """

    def rewrite_field(index: Column) -> Column:
        return when(index == col("label_at"), col("label")).otherwise(
            null_if_missing(get("fields", index))
        )

    ensure_checkpoint_dir(files.sparkSession)
    pelindo_verifiers = verifier_lists.filter(
        col("list_name") == RELABEL_LIST
    ).distinct()
    file_keys = ["file_id", "file_name", "outcome", "missing_column"]
    is_rewritten = col("outcome") == "rewritten"

    missing_header = get(array_except(lit(REQUIRED_HEADERS), "header"), 0)
    verifier_idx, service_idx, label_idx = (
        array_position("header", name).cast("int") - 1 for name in REQUIRED_HEADERS
    )
    validated_files = parse_csv_files(files).withColumns(
        {
            "outcome": coalesce(
                "problem",
                when(missing_header.isNotNull(), "missing_column").otherwise(
                    "rewritten"
                ),
            ),
            "missing_column": when(col("problem").isNull(), missing_header),
            "n_records": size("records").cast("bigint"),
            "width": size("header"),
            "verifier_at": verifier_idx,
            "service_at": service_idx,
            "label_at": label_idx,
        }
    )

    # Line 0 of a rewritten file is its header. The outer explode keeps one row with a null line per rejected file.
    pilotage_records = F.filter(
        "records", lambda record: get(record, "service_at") == PILOTAGE_SERVICE
    )
    output_records = when(is_rewritten, concat(array("header"), pilotage_records))
    is_record = col("line_index") > 0
    rewritten_fields = transform(sequence(lit(0), col("width") - 1), rewrite_field)
    lines = (
        validated_files.select(
            "*", posexplode_outer(output_records).alias("line_index", "fields")
        )
        .join(
            pelindo_verifiers,
            null_if_missing(get("fields", "verifier_at")) == col("verifier"),
            "left",
        )
        .withColumn(
            "label",
            when(
                is_record,
                when(col("verifier").isNotNull(), PELINDO_CATEGORY).otherwise(
                    NON_PELINDO_CATEGORY
                ),
            ),
        )
        .withColumn(
            "fields", when(is_record, rewritten_fields).otherwise(col("fields"))
        )
        .withColumn(
            "line",
            array_join(transform("fields", quote_field), ",", null_replacement=""),
        )
    )

    # Collecting a file's lines needs no more memory than the single input value they were parsed from.
    sorted_lines = sort_array(collect_list(struct("line_index", "line")))["line"]
    file_aggregates = {
        "rows_before": F.max("n_records"),
        "rows_after": count("label"),
        "n_pelindo": count_if(col("label") == PELINDO_CATEGORY),
        "n_non_pelindo": count_if(col("label") == NON_PELINDO_CATEGORY),
        "csv_text": concat(
            lit(BYTE_ORDER_MARK), array_join(sorted_lines, "\n"), lit("\n")
        ),
    }
    outcomes = (
        lines.groupBy(file_keys)
        .agg(
            *(
                when(is_rewritten, value).alias(name)
                for name, value in file_aggregates.items()
            )
        )
        .checkpoint()
    )

    rewritten = outcomes.filter(is_rewritten)
    if output_name is None:
        rewritten.select("file_id", "file_name", "csv_text").write.parquet(output)
    else:
        write_as_files(
            rewritten.select(output_name.alias("name"), col("csv_text").alias("text")),
            output,
        )
    _log_rejected_files(outcomes, output)
    return outcomes.drop("csv_text")


def csv_file_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each landed CSV file into cells using its own header, and write the list of unreadable files to ``output``.

    Returns one row per record and header column. Values stay strings; absent, empty and missing-marker values are null.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output = output or f"{checkpoint_dir}/unreadable-files-{uuid4()}"
    raw_files = spark.read.schema(CSV_FILES_SCHEMA).parquet(
        f"{data_dir}/csv_files.parquet"
    )

    parsed_files = parse_csv_files(raw_files).checkpoint()
    unreadable = parsed_files.filter(col("problem").isNotNull()).select(
        "file_id", "file_name", "problem"
    )
    unreadable.write.parquet(output)
    n_unreadable = spark.read.schema(unreadable.schema).parquet(output).count()
    if n_unreadable:
        log.warning(
            "%d files could not be read; they are listed in %s", n_unreadable, output
        )

    return (
        parsed_files.select(
            "file_id", "header", posexplode("records").alias("record_index", "record")
        )
        .select(
            "file_id",
            "record_index",
            "record",
            posexplode("header").alias("column_index", "column_name"),
        )
        .withColumn("cell_value", null_if_missing(get("record", "column_index")))
        .drop("record")
    )


def csv_union_by_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the landed report files and the archive by column name, and write the result as one table.

    Only readable files with a call number column are included. Missing columns are null, extra columns are
    dropped, and rows are not deduplicated.
    """
    output = output or f"{ensure_checkpoint_dir(spark)}/combined-report-{uuid4()}"
    raw_files = spark.read.schema(CSV_FILES_SCHEMA).parquet(
        f"{data_dir}/csv_files.parquet"
    )
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )

    column_indices = transform(
        lit(REPORT_HEADERS), lambda name: array_position("header", name).cast("int") - 1
    )
    file_rows = (
        parse_csv_files(raw_files)
        .filter(array_contains("header", "No PKK"))
        .withColumn("places", column_indices)
        .withColumn("record", explode("records"))
        .select(
            lit("file").alias("origin"),
            col("file_id").alias("origin_id"),
            *(
                get("record", col("places")[i]).alias(name)
                for i, name in enumerate(REPORT_COLUMNS)
            ),
        )
    )
    archive_rows = archive.select(
        lit("archive").alias("origin"),
        col("row_id").alias("origin_id"),
        *REPORT_COLUMNS,
    )
    combined = file_rows.unionByName(archive_rows).withColumns(
        {name: null_if_missing(col(name)) for name in REPORT_COLUMNS}
    )

    combined.write.parquet(output)
    log.info("Saved the combined report to %s", output)
    return spark.read.schema(combined.schema).parquet(output)
