"""Jobs that ingest saved pages and raw report files from a directory tree into tables in the data directory.

Files are identified by relative path. Previously ingested files are skipped without being opened, so both jobs can be
rerun whenever files arrive. Source files are never modified, and a bad file does not block the others.
"""

import logging
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    try_validate_utf8,
    when,
)

from fairway.plans.extraction import MAX_LOGGED_ITEMS
from fairway.schema import CSV_FILES_SCHEMA, TABLE_PAGES_SCHEMA
from fairway.sources.file_tree import list_files, read_files
from fairway.sources.storage import ensure_checkpoint_dir, resolve_hadoop_path

log = logging.getLogger(__name__)


def import_saved_pages(spark: SparkSession, folder: str, data_dir: str) -> DataFrame:
    """Ingest the ``.html`` and ``.htm`` files under ``folder`` into ``table_pages`` and return that table.

    ``url`` is the file's relative path and ``fetched_at`` is its modification time. Content is decoded as UTF-8 and
    stored as is, with invalid bytes replaced by U+FFFD. Empty and unreadable files are logged in a warning.
    """
    source_files = list_files(spark, folder, [".html", ".htm"])
    html = make_valid_utf8(col("content").cast("string"))
    landed = _land_new_files(
        source_files,
        folder,
        html,
        f"{data_dir}/table_pages.parquet",
        TABLE_PAGES_SCHEMA,
    )

    skipped = source_files.join(landed, col("name") == col("url"), "left_anti")
    if sample_names := [
        row.name for row in skipped.orderBy("name").take(MAX_LOGGED_ITEMS)
    ]:
        log.warning(
            "%d files are empty or unreadable: %s",
            skipped.count(),
            ", ".join(sample_names),
        )
    return landed


def intake_report_files(
    spark: SparkSession, folder: str, data_dir: str, refusals: str | None = None
) -> DataFrame:
    """Ingest the valid UTF-8 ``.csv`` files under ``folder`` into ``csv_files`` and return each file's outcome.

    The outcome is ``landed`` (in this or an earlier run) or the reason the whole file was rejected: ``empty``,
    ``not_utf8``, ``too_large`` for a single value, or ``unreadable``. No encoding detection or byte replacement is
    done; ``bad_offset`` is the zero-based offset of the first invalid byte. Rejected files are also recorded in a new
    table at ``refusals``, and are retried on the next run in case they have been fixed.
    """
    refusals = refusals or f"{ensure_checkpoint_dir(spark)}/refused-files-{uuid4()}"
    source_files = list_files(spark, folder, [".csv"])
    text = try_validate_utf8(col("content").cast("string"))
    landed = _land_new_files(
        source_files, folder, text, f"{data_dir}/csv_files.parquet", CSV_FILES_SCHEMA
    )

    @arrow_udf("bigint")
    def find_invalid_offsets(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_find_invalid_utf8_offset(content.as_py() or b"") for content in contents],
            pa.int64(),
        )

    is_landed = col("name") == col("file_name")
    reason = coalesce(
        "problem",
        when(col("bad_offset").isNotNull(), "not_utf8").otherwise("unreadable"),
    )
    rejected = (
        read_files(source_files.join(landed, is_landed, "left_anti"), folder)
        .withColumn("bad_offset", find_invalid_offsets("content"))
        .select(
            col("name").alias("file_name"),
            "n_bytes",
            reason.alias("outcome"),
            "bad_offset",
        )
    )
    rejected.write.parquet(refusals)
    rejected = spark.read.schema(rejected.schema).parquet(refusals)
    if sample_rows := rejected.orderBy("file_name").take(MAX_LOGGED_ITEMS):
        examples = ", ".join(f"{row.file_name} ({row.outcome})" for row in sample_rows)
        log.warning(
            "Refused %d files, which are listed in %s: %s",
            rejected.count(),
            refusals,
            examples,
        )

    return (
        source_files.join(landed, is_landed, "left_semi")
        .select(
            col("name").alias("file_name"), "n_bytes", lit("landed").alias("outcome")
        )
        .unionByName(rejected, allowMissingColumns=True)
    )


def _land_new_files(
    source_files: DataFrame, folder: str, text: Column, table_path: str, schema: str
) -> DataFrame:
    """Append new files with non-null ``text`` to the table at ``table_path`` and return the full table.

    The table's four columns are file ID, name, modification time and text. New IDs are greater than all existing IDs.
    """
    spark = source_files.sparkSession
    fs, path = resolve_hadoop_path(spark, table_path)
    if fs.isFile(path):
        raise NotADirectoryError(
            f"{table_path} is a single file; move it into a folder of that name"
        )
    existing = spark.read.schema(schema).parquet(
        *([table_path] if fs.exists(path) else [])
    )
    id_column, name_column, _, text_column = existing.columns

    first_id = existing.agg(greatest(F.max(id_column), lit(0))).first()[0] + 1
    (
        read_files(
            source_files.join(existing, col("name") == col(name_column), "left_anti"),
            folder,
        )
        .select(monotonically_increasing_id() + first_id, "name", "modified_at", text)
        .toDF(*existing.columns)
        .filter(col(text_column).isNotNull())
        .write.parquet(table_path, "append")
    )
    return spark.read.schema(schema).parquet(table_path)


def _find_invalid_utf8_offset(content: bytes) -> int | None:
    try:
        content.decode()
    except UnicodeDecodeError as error:
        return error.start
    return None
