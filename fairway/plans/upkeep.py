"""Maintenance jobs for the report archive: exactly-once append of a new report, and compaction.

The archive is a plain Parquet directory. When stored as ``report_rows.parquet`` in a data directory, it is the input of
the share, traffic and model jobs. Each delivery is staged in a hidden subdirectory named after its content hash, then
published by moving its files into the archive. The empty subdirectory remains as a commit marker. An archive supports
only a single writer.
"""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    sha2,
    timestamp_micros,
    to_json,
    unhex,
    unix_micros,
    xxhash64,
)

from fairway.operators.ordered import running_window
from fairway.plans.extraction import pilotage_report
from fairway.schema import (
    DEFAULT_YEAR,
    DETAIL_PAGES_SCHEMA,
    REPORT_COLUMNS,
    REPORT_ROWS_SCHEMA,
)
from fairway.sources.storage import ensure_checkpoint_dir, replacing

log = logging.getLogger(__name__)

DELIVERIES_DIR = "_deliveries"


def report_archive_append(
    spark: SparkSession,
    data_dir: str,
    archive: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Extract a year's report, append it to ``archive`` exactly once, and return the full archive.

    New rows get ids above all existing ones and the latest fetch timestamp, and their empty strings become null. A
    missing archive is initialized from the data directory's ``report_rows``, if present. Without ``archive``, the job
    does a dry run on such a copy: it interrupts the append, retries it, and then submits the same report again.
    """
    is_dry_run = archive is None
    archive = (
        archive
        or f"{ensure_checkpoint_dir(spark)}/archive-{uuid4()}/report_rows.parquet"
    )
    pages = spark.read.schema(DETAIL_PAGES_SCHEMA).parquet(
        f"{data_dir}/detail_pages.parquet"
    )

    latest_fetch_micros = pages.agg(F.max(unix_micros("fetched_at"))).first()[0] or 0
    delivery_df = pilotage_report(spark, data_dir, year=year).select(
        timestamp_micros(lit(latest_fetch_micros)).alias("exported_at"),
        *(nullif(name, lit("")).alias(name) for name in REPORT_COLUMNS),
    )

    _initialize_archive(spark, data_dir, archive)
    if is_dry_run:
        append_delivery(delivery_df, archive, publish=False)
        append_delivery(delivery_df, archive)
    append_delivery(delivery_df, archive)
    return spark.read.schema(REPORT_ROWS_SCHEMA).parquet(archive)


def append_delivery(delivery_df: DataFrame, archive: str, publish: bool = True) -> None:
    """Assign row ids to ``delivery_df`` and append it to ``archive``, unless an identical delivery already exists.

    If ``publish`` is false, the rows stay staged, as they would after a crash, until the next job publishes them.
    """
    spark = delivery_df.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(archive).getFileSystem(spark._jsc.hadoopConfiguration())
    _publish_deliveries(spark, archive)

    # Sum the row hashes to get a content hash that is independent of row order.
    row_hash = xxhash64("exported_at", to_json(array(REPORT_COLUMNS))).cast(
        "decimal(38, 0)"
    )
    n_rows, digest = delivery_df.agg(count("*"), F.sum(row_hash)).first()
    marker_dir = hadoop_path(
        f"{archive}/{DELIVERIES_DIR}/{n_rows}-{int(digest or 0) % 2**96:024x}"
    )
    if not n_rows or fs.exists(marker_dir):
        log.info("The delivery of %d rows adds nothing to %s", n_rows, archive)
        return

    first_id = (
        spark.read.schema(REPORT_ROWS_SCHEMA)
        .parquet(archive)
        .agg(greatest(F.max("row_id"), lit(0)))
        .first()[0]
        + 1
    )
    temp_dir = f"{archive}/_draft-{uuid4()}"
    delivery_df.select(
        (monotonically_increasing_id() + first_id).alias("row_id"), "*"
    ).write.parquet(temp_dir)
    if not (
        fs.mkdirs(marker_dir.getParent())
        and fs.rename(hadoop_path(temp_dir), marker_dir)
    ):
        raise OSError(f"Could not move {temp_dir} to {marker_dir.toString()}")
    if publish:
        _publish_deliveries(spark, archive)
        log.info("Appended %d rows to %s", n_rows, archive)


def archive_compaction(
    spark: SparkSession, data_dir: str, archive: str | None = None
) -> DataFrame:
    """Rewrite ``archive`` without duplicates and unchanged re-exports, and return it. All corrections are kept.

    A row is dropped if its sixteen values match the previous row for the same call and service, treating null and
    ``''`` as equal. Rows without a call number are all kept. A failed run leaves the archive unchanged, and the
    previous version is kept next to the new one. A missing archive is initialized from the data directory's
    ``report_rows``; without ``archive``, the job runs on such a copy.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    archive = archive or f"{checkpoint_dir}/archive-{uuid4()}/report_rows.parquet"
    _initialize_archive(spark, data_dir, archive)
    marker_names = _publish_deliveries(spark, archive)
    archive_df = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(archive)

    # Hash the values to keep rows narrow during the sort.
    values_json = to_json(array(*(coalesce(name, lit("")) for name in REPORT_COLUMNS)))
    exports = (
        archive_df.filter(col("no_pkk") != "")
        .fillna("", ["layanan"])
        .select(
            "no_pkk",
            "layanan",
            "exported_at",
            "row_id",
            unhex(sha2(values_json, 256)).alias("digest"),
        )
        .distinct()
    )
    unchanged_df = running_window(
        exports,
        ["no_pkk", "layanan"],
        ["exported_at", "row_id"],
        previous={"digest_before": col("digest")},
    ).filter(col("digest") == col("digest_before"))
    compacted_df = (
        archive_df.withColumn(
            "copy", row_number().over(Window.partitionBy("row_id").orderBy("row_id"))
        )
        .filter(col("copy") == 1)
        .join(unchanged_df, "row_id", "left_anti")
        .select(archive_df.columns)
    )

    n_rows_before = archive_df.count()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(archive).getFileSystem(spark._jsc.hadoopConfiguration())
    with replacing(spark, archive) as temp_dir:
        compacted_df.write.parquet(temp_dir)
        for marker_name in marker_names:
            fs.mkdirs(hadoop_path(f"{temp_dir}/{DELIVERIES_DIR}/{marker_name}"))
    rewritten_df = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(archive)
    log.info(
        "Compacted %s from %d to %d rows", archive, n_rows_before, rewritten_df.count()
    )
    return rewritten_df


def _initialize_archive(spark: SparkSession, data_dir: str, archive: str) -> None:
    """Create ``archive`` atomically if it does not exist."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsc.hadoopConfiguration()
    source = hadoop_path(f"{data_dir}/report_rows.parquet")
    target = hadoop_path(archive)
    fs = target.getFileSystem(hadoop_conf)
    if not fs.exists(target):
        source_paths = (
            [source.toString()]
            if source.getFileSystem(hadoop_conf).exists(source)
            else []
        )
        temp_dir = hadoop_path(
            fs.makeQualified(target).getParent(), f"_draft-{uuid4()}"
        )
        spark.read.schema(REPORT_ROWS_SCHEMA).parquet(*source_paths).write.parquet(
            temp_dir.toString()
        )
        if not fs.rename(temp_dir, target):
            raise OSError(f"Could not move {temp_dir.toString()} to {archive}")
    elif fs.isFile(target):
        raise NotADirectoryError(
            f"{archive} is a single file; move it into a folder of that name"
        )


def _publish_deliveries(spark: SparkSession, archive: str) -> list[str]:
    """Move the files of all staged deliveries into the archive, and return the names of all its commit markers."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(archive).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in (
        fs.globStatus(hadoop_path(f"{archive}/{DELIVERIES_DIR}/*/part-*")) or []
    ):
        part_path = status.getPath()
        if not fs.rename(part_path, hadoop_path(archive, part_path.getName())):
            raise OSError(f"Could not move {part_path.toString()} to {archive}")
    return [
        status.getPath().getName()
        for status in fs.globStatus(hadoop_path(f"{archive}/{DELIVERIES_DIR}/*")) or []
    ]
