"""Jobs that publish single named files for spreadsheets and editors, regardless of how many tasks wrote them.

Output is byte-for-byte deterministic. An existing file is fully replaced and kept alongside as a backup; a failed run
leaves it unchanged. No file is written if there are no records. Per-port files are written to a new directory.
"""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    lit,
    map_keys,
    map_values,
    nullif,
    spark_partition_id,
    substring,
    when,
)

from fairway.functions.values import CALL_NUMBER_PATTERN
from fairway.plans.pages import extract_first_table_records
from fairway.plans.report_files import relabel_csv, relabel_folder
from fairway.schema import (
    REPORT_SCHEMA,
    REPORT_COLUMNS,
    REPORT_HEADERS,
    REPORT_ROWS_SCHEMA,
    TABLE_PAGES_SCHEMA,
)
from fairway.sources.csv_files import (
    BYTE_ORDER_MARK,
    build_csv_line,
    to_csv_lines,
    read_csv_fields,
    split_fields,
    write_csv_lines,
)
from fairway.sources.csv_records import split_into_spans, read_span_records
from fairway.sources.file_tree import list_files
from fairway.sources.many_files import join_parts, new_folder, write_part_files
from fairway.sources.single_file import read_json_array, write_json_array
from fairway.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

READ_BACK_SCHEMA = (
    "file_name string, position bigint, field_names string, field_values string"
)
# The header is record 1 of a CSV file.
FIRST_RECORD_NUMBER = 2
# File name stem for rows whose call number has no port code.
NO_PORT = "no-port"


def publish_report(spark: SparkSession, data_dir: str, path: str) -> int:
    """Publish the archive as a single CSV file with a BOM, sorted by ``row_id``, and return the record count."""
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    if archive.isEmpty():
        log.info("No rows to save")
        return 0
    lines = to_csv_lines(archive.orderBy("row_id").select(REPORT_COLUMNS))
    n_records = write_csv_lines(lines, REPORT_HEADERS, path, as_file=True)
    log.info("Saved %d records to %s", n_records, path)
    return n_records


def publish_table_records(spark: SparkSession, data_dir: str, path: str) -> int:
    """Publish table page records as one JSON array, sorted by page and record index, and return the record count."""
    ensure_checkpoint_dir(spark)
    pages = spark.read.schema(TABLE_PAGES_SCHEMA).parquet(
        f"{data_dir}/table_pages.parquet"
    )

    # orderBy samples its input before shuffling, so checkpoint to avoid parsing every page twice.
    records = extract_first_table_records(pages).checkpoint()
    n_records = write_json_array(
        records.orderBy("table_page_id", "record_index").select("fields"), path
    )
    log.info("Saved %d records to %s", n_records, path)
    return n_records


def named_files_publish(
    spark: SparkSession,
    data_dir: str,
    report_file: str | None = None,
    records_file: str | None = None,
) -> DataFrame:
    """Publish the archive as ``report.csv`` and the table records as ``records.json``, and read both back.

    There is one row per file and record, with its position from 0 and its names and values, each joined by "|".
    """
    output_dir = f"{ensure_checkpoint_dir(spark)}/published-{uuid4()}"
    report_file = report_file or f"{output_dir}/report.csv"
    records_file = records_file or f"{output_dir}/records.json"

    result = spark.createDataFrame([], READ_BACK_SCHEMA).limit(0)
    if publish_report(spark, data_dir, report_file):
        records, headers = read_csv_fields(spark, report_file)
        columns = [
            col("number") - FIRST_RECORD_NUMBER,
            lit("|".join(headers)),
            array_join("fields", "|"),
        ]
        result = result.union(
            records.select(lit(report_file.rpartition("/")[2]), *columns)
        )
    if publish_table_records(spark, data_dir, records_file):
        json_records = read_json_array(spark, records_file)
        columns = [
            "position",
            array_join(map_keys("members"), "|"),
            array_join(map_values("members"), "|"),
        ]
        result = result.union(
            json_records.select(lit(records_file.rpartition("/")[2]), *columns)
        )
    return result


def report_file_relabel(
    spark: SparkSession, data_dir: str, report_file: str | None = None
) -> DataFrame:
    """Publish the archive as a single file, relabel it in place, and read its records back with their positions."""
    report_file = (
        report_file or f"{ensure_checkpoint_dir(spark)}/published-{uuid4()}/report.csv"
    )
    if not publish_report(spark, data_dir, report_file):
        return spark.createDataFrame([], f"position bigint, {REPORT_SCHEMA}")
    relabel_csv(spark, report_file, data_dir)

    records, _ = read_csv_fields(spark, report_file)
    columns = (
        nullif(get("fields", i), lit("")).alias(name)
        for i, name in enumerate(REPORT_COLUMNS)
    )
    return records.select(
        (col("number") - FIRST_RECORD_NUMBER).alias("position"), *columns
    )


def publish_port_reports(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Publish the archive as one CSV file per port, such as ``IDJKT.csv``, in the new directory ``output``.

    Files use the same format as ``publish_report``. Rows without a well-formed call number go to ``no-port.csv``.
    Returns ``file_name`` and ``n_records`` for each file.
    """
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    port = when(
        col("no_pkk").rlike(CALL_NUMBER_PATTERN), substring("no_pkk", 8, 5)
    ).otherwise(NO_PORT)
    line = concat(build_csv_line(archive.select(REPORT_COLUMNS)), lit("\n"))

    # The sort uses range partitioning, which spreads a high-volume port across partitions according to its row count.
    lines = (
        archive.withColumn("name", concat(port, lit(".csv")))
        .orderBy("name", "row_id")
        .select(
            "name",
            spark_partition_id().alias("part"),
            line.alias("text"),
            lit(1).alias("n_records"),
        )
    )
    with new_folder(spark, output) as staging_dir:
        parts = write_part_files(lines, staging_dir)
        join_parts(
            parts,
            staging_dir,
            opening=BYTE_ORDER_MARK + ",".join(REPORT_HEADERS) + "\n",
        )
    log.info("Saved each port's report to %s", output)
    return parts.groupBy(col("name").alias("file_name")).agg(
        F.sum("n_records").alias("n_records")
    )


def port_report_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one file per port, and read the records back with their file names and positions."""
    output = output or f"{ensure_checkpoint_dir(spark)}/port-reports-{uuid4()}"
    publish_port_reports(spark, data_dir, output)
    return _read_reports(spark, output)


def port_files_relabel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one file per port, write relabelled copies to ``output``, and read the relabelled records back."""
    work_dir = f"{ensure_checkpoint_dir(spark)}/port-reports-{uuid4()}"
    output = output or f"{work_dir}/relabelled"
    publish_port_reports(spark, data_dir, f"{work_dir}/published")
    relabel_folder(spark, f"{work_dir}/published", output, data_dir)
    return _read_reports(spark, output)


def _read_reports(spark: SparkSession, folder: str) -> DataFrame:
    records = read_span_records(
        split_into_spans(list_files(spark, folder, [".csv"]), folder), folder
    )
    columns = (
        nullif(get("fields", i), lit("")).alias(name)
        for i, name in enumerate(REPORT_COLUMNS)
    )
    return (
        records.filter(col("number") >= FIRST_RECORD_NUMBER)
        .withColumn("fields", split_fields(col("text")))
        .select(
            col("name").alias("file_name"),
            (col("number") - FIRST_RECORD_NUMBER).alias("position"),
            *columns,
        )
    )
