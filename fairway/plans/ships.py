"""Jobs that parse and clean the semi-structured ``ship_info`` column of raw ship exports and derive tables from it.

Each cell holds an object serialized as JSON, incorrectly quoted JSON or a Python literal. JSON is parsed in the JVM.
Spark cannot parse Python literals and does not preserve number formatting or key order, so the affected cells fall back
to a Python parser at the end of this module.
"""

import ast
import json
import logging
import re
import warnings
from collections.abc import Callable, Sequence
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    map_entries,
    max_by,
    nullif,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fairway.functions.values import (
    WHITE_SPACE,
    WHOLE_NUMBER_PATTERN,
    clean_captain,
    null_if_missing,
)
from fairway.operators.ordered import running_window
from fairway.plans.archive import build_orders
from fairway.schema import (
    COMPANY_KEY,
    IDENTIFIERS_KEY,
    REPORT_ROWS_SCHEMA,
    SHIP_EXPORTS,
    TONNAGES_KEY,
    VERIFIER_LISTS_SCHEMA,
)
from fairway.sources.csv_files import (
    to_csv_lines,
    read_text_csv,
    to_sparse_csv_lines,
    write_csv_lines,
)
from fairway.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

PARSED_CELL_SCHEMA = """
    parsed_as string, is_object boolean, n_keys int, leaves array<struct<key: string, type: string, value: string>>
"""
LEAF_TYPES = ["string", "number", "boolean", "list", "null"]

# Matches JSON that does not round-trip through Spark: escaped surrogates and control characters, and numbers with a
# trailing zero, an exponent, too many digits or a leading "-0".
LOSSY_JSON_PATTERN = (
    r"\\u(?:[dD]|00[01])|[:\[,]\s*+(?:-0\b|-?+(?:\d++\.\d*0\b|[\d.]++[eE]|[\d.]{16}))"
)


def ship_info_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected format, key count and company name of each export's ``ship_info`` cell."""
    exports = spark.read.schema(SHIP_EXPORTS).parquet(
        f"{data_dir}/ship_exports.parquet"
    )

    companies = F.filter(
        "leaves", lambda leaf: (leaf["key"] == COMPANY_KEY) & (leaf["type"] == "string")
    )
    return unpack_cells(exports).select(
        "export_id",
        "parsed_as",
        "is_object",
        "n_keys",
        get(companies, 0)["value"].alias("nama_perusahaan"),
    )


def ship_info_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of ``ship_info``: its flattened columns, with occurrence and type counts for each."""
    exports = spark.read.schema(SHIP_EXPORTS).parquet(
        f"{data_dir}/ship_exports.parquet"
    )
    return (
        unpack_cells(exports)
        .select("export_id", inline("leaves"))
        .groupBy(col("key").alias("column_name"))
        .agg(
            count("*").alias("n_exports"),
            *(count_if(col("type") == name).alias(f"n_{name}") for name in LEAF_TYPES),
            F.min("export_id").alias("first_export_id"),
        )
    )


def ship_info_expand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the exports as CSV with one column per ``ship_info`` key, and return the added cells in long format.

    All other columns are preserved, so a table without ``ship_info`` is copied unchanged. If ``output`` ends in ".csv",
    a single file is written.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output = output or f"{checkpoint_dir}/ship-exports-{uuid4()}"
    exports = spark.read.parquet(f"{data_dir}/ship_exports.parquet")
    if "ship_info" not in exports.columns:
        exports = exports.withColumn("ship_info", lit(None).cast("string"))

    base_columns = exports.drop("ship_info").columns
    unpacked = unpack_cells(exports).select(*base_columns, "leaves").checkpoint()
    write_csv_lines(*pivot_leaves(unpacked, base_columns), output)
    log.info("Saved the widened exports to %s", output)
    return (
        unpacked.select("export_id", inline("leaves"))
        .where(col("value").isNotNull())
        .select(
            "export_id",
            col("key").alias("column_name"),
            col("value").alias("cell_value"),
        )
    )


def expand_csv(
    spark: SparkSession, source: str, output: str, packed_header: str = "ShipInfo"
) -> None:
    """Expand a raw CSV export's ``packed_header`` column into one column per key, or copy the export if it has none.

    Row order is preserved. If ``output`` ends in ".csv", a single file is written, which may overwrite ``source``.
    """
    ensure_checkpoint_dir(spark)
    rows, headers = read_text_csv(spark, source)

    if packed_header in headers:
        packed_column = rows.columns[headers.index(packed_header)]
        headers.remove(packed_header)
        cleaned = rows.withColumns(
            {name: null_if_missing(col(name)) for name in rows.columns}
        )
        unpacked = unpack_cells(
            cleaned.withColumnRenamed(packed_column, "ship_info"), keep_order=True
        )
        lines, headers = pivot_leaves(
            unpacked.select(*rows.drop(packed_column).columns, "leaves").checkpoint(),
            headers,
        )
    else:
        lines = to_csv_lines(rows)

    if not headers:
        raise ValueError(f"{source} has no columns to write")
    write_csv_lines(lines, headers, output)
    log.info("Saved the widened export to %s", output)


def pivot_leaves(
    unpacked: DataFrame, base_headers: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Pivot ``leaves`` into one column per key and return the CSV lines and headers.

    New columns follow the base columns, most frequent first. A key that collides with a base header gets the first
    numeric suffix that makes it unique.
    """
    key_counts = (
        unpacked.select(explode("leaves.key").alias("key")).groupBy("key").count()
    )
    cells = unpacked.withColumnRenamed("leaves", "cells")
    lines, new_headers = to_sparse_csv_lines(
        cells, key_counts.orderBy(desc("count"), "key").select("key")
    )

    headers = [*base_headers, *new_headers]
    for index, header in enumerate(new_headers, len(base_headers)):
        if header in base_headers:
            suffix = 2
            while f"{header}_{suffix}" in headers:
                suffix += 1
            headers[index] = f"{header}_{suffix}"
    return lines, headers


def clean_exports(exports: DataFrame) -> DataFrame:
    """Extract ``company``, ``flag``, ``call_sign``, ``imo``, ``gt``, ``dwt`` and ``captain`` from the raw exports.

    Keys are matched ignoring surrounding whitespace and trailing colons, and duplicates resolve to the last value.
    Placeholders with no letter or nonzero digit, such as ``-`` or ``0000000``, become null.
    """

    def get_value(key: str) -> Column:
        return try_element_at(
            F.filter("facts", lambda entry: entry["key"] == key), lit(-1)
        )["value"]

    def null_if_placeholder(text: Column) -> Column:
        return when(text.rlike("[A-Za-z1-9]"), btrim(text, lit(WHITE_SPACE)))

    string_leaves = F.filter("leaves", lambda leaf: leaf["type"] == "string")
    extracted_fields = struct(
        get_value(COMPANY_KEY).alias("company"),
        split(get_value(IDENTIFIERS_KEY), " / ").alias("identifiers"),
        split(get_value(TONNAGES_KEY), " / ").alias("tonnages"),
    )
    gt = null_if_placeholder(get("tonnages", 0))
    dwt = null_if_placeholder(get("tonnages", 1))
    # Pass the values through a generator so that Spark does not repeat the key lookups in every downstream filter.
    return (
        unpack_cells(exports)
        .withColumn(
            "facts",
            transform(
                string_leaves,
                lambda leaf: leaf.withField("key", _clean_key(leaf["key"])),
            ),
        )
        .select("*", inline(array(extracted_fields)))
        .select(
            "export_id",
            "scraped_at",
            "no_pkk",
            "nama_kapal",
            null_if_placeholder(col("company")).alias("company"),
            null_if_placeholder(get("identifiers", 0)).alias("flag"),
            null_if_placeholder(get("identifiers", 1)).alias("call_sign"),
            null_if_placeholder(get("identifiers", 2)).alias("imo"),
            when(gt.rlike(WHOLE_NUMBER_PATTERN), gt).cast("bigint").alias("gt"),
            when(dwt.rlike(WHOLE_NUMBER_PATTERN), dwt).cast("bigint").alias("dwt"),
            clean_captain(col("nakhoda")).alias("captain"),
        )
    )


def ship_export_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of cleaned ship particulars per export."""
    exports = spark.read.schema(SHIP_EXPORTS).parquet(
        f"{data_dir}/ship_exports.parquet"
    )
    return clean_exports(exports).select(
        "export_id", "company", "flag", "call_sign", "imo", "gt", "dwt", "captain"
    )


def ship_register(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a ship register with the latest non-blank value of each attribute per IMO number."""
    output = output or f"{ensure_checkpoint_dir(spark)}/ship-register-{uuid4()}"
    exports = spark.read.schema(SHIP_EXPORTS).parquet(
        f"{data_dir}/ship_exports.parquet"
    )

    latest_non_null = [
        max_by(
            name, when(col(name).isNotNull(), struct("scraped_at", "export_id"))
        ).alias(name)
        for name in ("ship", "company", "flag", "call_sign", "gt", "dwt", "captain")
    ]
    register = (
        clean_exports(exports)
        .where(col("imo").isNotNull())
        .withColumns(
            {
                "ship": nullif("nama_kapal", lit("")),
                "captain": nullif("captain", lit("")),
            }
        )
        .groupBy("imo")
        .agg(
            *latest_non_null,
            count("*").alias("n_exports"),
            count_distinct("ship").alias("n_names"),
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
        )
    )

    register.write.parquet(output)
    log.info("Saved the ship register to %s", output)
    return spark.read.schema(register.schema).parquet(output)


def orders_with_particulars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its ship's flag and deadweight as of arrival, and fill in missing gross tonnage.

    This is an as-of join on ship name to the latest export that has a tonnage and was scraped at or before the arrival.
    Exports and orders are unioned into one timeline per ship to avoid generating candidate pairs.
    """
    ensure_checkpoint_dir(spark)
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    exports = spark.read.schema(SHIP_EXPORTS).parquet(
        f"{data_dir}/ship_exports.parquet"
    )

    arrivals = build_orders(archive, verifier_lists).select(
        "ship", col("eta").alias("at"), "no_pkk", "gt"
    )
    # Range partitioning samples its input before the shuffle, so checkpoint to avoid parsing every cell twice.
    ship_snapshots = (
        clean_exports(exports)
        .dropna(subset=["nama_kapal", "gt"])
        .select(
            col("nama_kapal").alias("ship"),
            col("scraped_at").alias("at"),
            struct("export_id", "flag", "imo", "dwt", "gt").alias("export"),
        )
        .checkpoint()
    )

    # Nulls sort first, so exports precede orders on timestamp ties, and an order with no ETA precedes all exports.
    timeline = arrivals.unionByName(ship_snapshots, allowMissingColumns=True)
    return (
        running_window(
            timeline,
            ["ship"],
            ["at", "no_pkk", "export"],
            previous={"known": col("export")},
        )
        .where(col("no_pkk").isNotNull())
        .withColumn("gt", coalesce("gt", "known.gt"))
        .select(
            "no_pkk", "known.export_id", "known.flag", "known.imo", "known.dwt", "gt"
        )
    )


def _clean_key(key: Column) -> Column:
    whitespace = lit(WHITE_SPACE)
    return btrim(regexp_replace(btrim(key, whitespace), r"(?<!:):++\z", ""), whitespace)


def unpack_cells(exports: DataFrame, keep_order: bool = False) -> DataFrame:
    """Parse ``ship_info`` and append the result columns. Input is never executed, and malformed input never raises.

    ``parsed_as`` is ``missing``, ``json``, ``requoted``, ``literal`` or ``unreadable``. When ``is_object`` is true,
    ``n_keys`` counts the top-level keys and ``leaves`` holds the flattened fields, each with a dot-separated key, a
    ``type`` and a string ``value``. All other cells have no keys and no leaves.

    JSON objects with single or double quotes are parsed in the JVM. A Python UDF handles only the rest: literals,
    malformed input, deep nesting, values that Spark would alter, and colliding keys that must be resolved by order.

    Input with fewer partitions than cores is repartitioned to use all cores, unless ``keep_order`` is set.
    """
    schema = StructType.fromDDL(PARSED_CELL_SCHEMA)
    parallelism = exports.sparkSession.sparkContext.defaultParallelism
    if not keep_order and exports.rdd.getNumPartitions() < parallelism:
        exports = exports.repartition(parallelism, "export_id")

    def get_members(value: Column, path: str = "$") -> Column:
        return map_entries(try_variant_get(value, path, "map<string, variant>"))

    def flatten_member(member: Column) -> Column:
        prefix = concat(member["key"], lit("."))
        children = transform(
            get_members(member["value"]),
            lambda x: x.withField("key", concat(prefix, x["key"])),
        )
        return coalesce(children, array(member))

    def to_leaf(member: Column) -> Column:
        variant_type = schema_of_variant(member["value"])
        text = member["value"].cast("string")
        leaf_type = (
            when(variant_type == "STRING", "string")
            .when(variant_type == "BOOLEAN", "boolean")
            .when(text.isNull(), "null")
            .when(
                ~text.contains("{"),
                when(text.startswith("["), "list").otherwise("number"),
            )
        )
        return struct(
            member["key"].alias("key"), leaf_type.alias("type"), text.alias("value")
        )

    @arrow_udf(schema)
    def parse_cells(cells: pa.Array) -> pa.Array:
        from_json = json.JSONDecoder(
            parse_int=RawNumber, parse_float=RawNumber, parse_constant=_reject_constant
        ).decode
        parsers = {
            "json": from_json,
            "requoted": lambda text: from_json(re.sub("''?", '"', text)),
            "literal": _parse_python_literal,
        }
        encoded = cells.fill_null(b"").dictionary_encode()
        texts = (
            cell.decode(errors="replace").strip()
            for cell in encoded.dictionary.to_pylist()
        )
        with warnings.catch_warnings(action="ignore"):
            return pa.array(
                [_parse_cell(text, parsers) for text in texts], to_arrow_type(schema)
            ).take(encoded.indices)

    # Spark accepts trailing text after a JSON value, so wrap the cell in an array with its hash as a sentinel. The
    # sentinel is the second element only if the cell contains exactly one value.
    cell = col("ship_info")
    sentinel = xxhash64("ship_info")
    is_requoted = cell.contains("'") & ~cell.contains('"')
    json_text = when(is_requoted, regexp_replace(cell, "''?", '"')).otherwise(cell)
    wrapped = concat(lit("["), json_text, lit(","), sentinel.cast("string"), lit("]"))
    is_single_value = try_variant_get("document", "$[1]", "bigint") == sentinel
    n_distinct_keys = size(array_distinct(transform("leaves.key", _clean_key)))
    is_parsed = (n_distinct_keys == size("leaves")) & forall("leaves.type", isnotnull)
    jvm_result = struct(
        when(is_requoted, "requoted").otherwise("json"),
        lit(True),
        size("members"),
        "leaves",
    )
    python_result = parse_cells(when(col("reading").isNull(), cell).cast("binary"))
    # Pass each step through a generator so that Spark does not reparse the cell in every downstream expression.
    return (
        exports.select(struct("*").alias("export"), cell)
        .withColumn(
            "document",
            explode(
                array(try_parse_json(when(~cell.rlike(LOSSY_JSON_PATTERN), wrapped)))
            ),
        )
        .withColumn(
            "members", when(is_single_value, get_members(col("document"), "$[0]"))
        )
        .withColumn(
            "leaves", transform(flatten(transform("members", flatten_member)), to_leaf)
        )
        .withColumn("reading", explode(array(when(is_parsed, jvm_result.cast(schema)))))
        .select("export.*", inline(array(coalesce("reading", python_result))))
    )


class RawNumber(str):
    """A number stored as its source text to preserve the original formatting."""


TYPE_NAMES = dict(zip((str, RawNumber, bool, list, type(None)), LEAF_TYPES))


def _parse_cell(
    text: str, parsers: dict[str, Callable[[str], Any]]
) -> tuple[str, bool, int, list[tuple]]:
    if not text:
        return "missing", False, 0, []
    for parsed_as, parser in parsers.items():
        try:
            value = parser(text)
            if not isinstance(value, dict):
                return parsed_as, False, 0, []
            return parsed_as, True, len(value), list(_flatten_object(value).values())
        except (
            ValueError,
            SyntaxError,
            TypeError,
            OverflowError,
            RecursionError,
            MemoryError,
        ):
            continue
    return "unreadable", False, 0, []


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_python_literal(text: str) -> Any:
    lines = text.encode().splitlines()

    def convert_node(node: ast.expr) -> Any:
        if isinstance(node, ast.Dict):
            return {
                str(convert_node(key)): convert_node(value)
                for key, value in zip(node.keys, node.values)
            }
        if isinstance(node, (ast.List, ast.Tuple, ast.Set)):
            return [convert_node(element) for element in node.elts]
        value = node.value if isinstance(node, ast.Constant) else ast.literal_eval(node)
        if value is None or isinstance(value, (str, bool)):
            return value
        source_text = lines[node.lineno - 1][
            node.col_offset : node.end_col_offset
        ].decode()
        return (
            RawNumber(source_text) if isinstance(value, (int, float)) else source_text
        )

    return convert_node(ast.parse(text, mode="eval").body)


def _flatten_object(members: dict, prefix: str = "") -> dict[bytes, tuple]:
    """Flatten an object into leaves keyed by dotted path. A nested field overrides a dotted key with the same path.

    Strings are encoded here because an escape sequence can produce a lone surrogate, which is invalid in UTF-8.
    """
    direct_leaves, nested_leaves = {}, {}
    for name, value in members.items():
        if isinstance(value, dict):
            nested_leaves |= _flatten_object(value, f"{prefix}{name}.")
        else:
            key = (prefix + name).encode(errors="replace")
            text = (
                value
                if value is None or isinstance(value, str)
                else _compact_json(value)
            )
            direct_leaves[key] = (
                key,
                TYPE_NAMES[type(value)],
                text and text.encode(errors="replace"),
            )
    return direct_leaves | nested_leaves


def _compact_json(value: Any) -> str:
    if isinstance(value, list):
        return "[" + ",".join(map(_compact_json, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_compact_json(key)}:{_compact_json(item)}"
                for key, item in value.items()
            )
            + "}"
        )
    return (
        value if isinstance(value, RawNumber) else json.dumps(value, ensure_ascii=False)
    )
