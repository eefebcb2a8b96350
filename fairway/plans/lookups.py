"""Jobs that look up the raw page history of specific port calls without a full table scan."""

import logging
import math
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct

from fairway.schema import CRAWL_RUNS_SCHEMA, DETAIL_PAGES_SCHEMA
from fairway.sources.buckets import MAX_BUCKETS, read_buckets, write_buckets
from fairway.sources.markup import USABLE_PAGE_FILTER
from fairway.sources.storage import (
    ensure_checkpoint_dir,
    resolve_hadoop_path,
    replacing,
    work_table,
)

log = logging.getLogger(__name__)

BYTES_PER_BUCKET, MIN_BUCKETS = 2**30, 16


def bucket_landed_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_buckets: int | None = None,
) -> None:
    """Rewrite ``detail_pages`` bucketed by call number, either in place or to ``output``.

    All rows and columns are preserved. ``single_call_report`` and ``page_versions`` then read only the matching buckets
    plus any files ingested since, so rerun this job as new files accumulate. The default bucket size is about 1 GiB.
    The previous table is backed up next to the new one, and is not replaced if the job fails or pages arrive mid-run.

    Set ``output`` if a streaming query reads the table, since it would reprocess the rewritten files as new input.
    """
    table_path = f"{data_dir}/detail_pages.parquet"
    fs, hadoop_path = resolve_hadoop_path(spark, table_path)
    estimated_buckets = math.ceil(
        fs.getContentSummary(hadoop_path).getLength() / BYTES_PER_BUCKET
    )
    n_buckets = n_buckets or min(max(estimated_buckets, MIN_BUCKETS), MAX_BUCKETS)

    with replacing(spark, output or table_path) as staging_path:
        write_buckets(
            spark.read.parquet(table_path, mergeSchema=True),
            staging_path,
            "nomor_pkk",
            n_buckets,
        )
        n_written = spark.read.schema(DETAIL_PAGES_SCHEMA).parquet(staging_path).count()
        if (
            not output
            and n_written
            != spark.read.schema(DETAIL_PAGES_SCHEMA).parquet(table_path).count()
        ):
            raise OSError(f"{table_path} changed while it was read")
    log.info(
        "Stored %d fetches in %d buckets of %s",
        n_written,
        n_buckets,
        output or table_path,
    )


def page_versions(
    spark: SparkSession, data_dir: str, call_numbers: Sequence[str]
) -> DataFrame:
    """Return the distinct usable page versions for ``call_numbers``, with their HTML, fetch count and fetch times.

    ``is_current`` flags the version used by the reports. Calls without a usable page are omitted.
    """
    calls = spark.createDataFrame(zip(call_numbers), "nomor_pkk string")
    return _get_page_versions(f"{data_dir}/detail_pages.parquet", calls)


def bucketed_page_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a bucketed copy of the raw pages and return its page versions for every call looked up by a crawl run."""
    output = (
        output
        or f"{ensure_checkpoint_dir(spark)}/bucketed-{uuid4()}/detail_pages.parquet"
    )
    runs = spark.read.schema(CRAWL_RUNS_SCHEMA).parquet(
        f"{data_dir}/crawl_runs.parquet"
    )

    bucket_landed_pages(spark, data_dir, output)
    return _get_page_versions(
        output,
        runs.filter(col("lookup_pkk") != "").select(
            col("lookup_pkk").alias("nomor_pkk")
        ),
    )


def _get_page_versions(table_path: str, calls: DataFrame) -> DataFrame:
    work_path = f"{ensure_checkpoint_dir(calls.sparkSession)}/page-versions-{uuid4()}"
    pages = read_buckets(table_path, DETAIL_PAGES_SCHEMA, calls, "nomor_pkk").filter(
        USABLE_PAGE_FILTER
    )

    # Group by content hash to keep the HTML out of this shuffle, then join it back from each version's latest fetch.
    versions = work_table(
        pages.select(
            "nomor_pkk", sha2("html", 256).alias("digest"), "fetched_at", "page_id"
        )
        .groupBy("nomor_pkk", "digest")
        .agg(
            count("*").alias("n_fetches"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max(struct(col("fetched_at").alias("last_fetched_at"), "page_id")).alias(
                "last"
            ),
        )
        .join(calls, "nomor_pkk", "left_semi"),
        work_path,
    )
    current_versions = versions.groupBy("nomor_pkk").agg(
        F.max("last")["page_id"].alias("page_id")
    )
    return (
        versions.select("nomor_pkk", "n_fetches", "first_fetched_at", "last.*")
        .join(
            current_versions.select("page_id", lit(True).alias("is_current")),
            "page_id",
            "left",
        )
        .fillna(False, "is_current")
        .join(pages.select("page_id", "html"), "page_id")
    )
