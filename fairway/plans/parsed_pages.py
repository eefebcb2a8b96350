"""Jobs that maintain the parsed page store, which page jobs read instead of the raw HTML when given ``store``."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, count, flatten, lit, size, transform

from fairway.functions.call_page import (
    fact_tables,
    page_services,
    slice_by_span,
    with_title,
)
from fairway.plans.extraction import single_call_report
from fairway.schema import DETAIL_PAGES_SCHEMA
from fairway.sources.markup import newest_per_call
from fairway.sources.page_store import DEFAULT_BUCKETS, PageStore, Refresh, open_store
from fairway.sources.storage import ensure_checkpoint_dir

MID_YEAR = datetime(2025, 7, 1, tzinfo=UTC)


def refresh_page_store(
    spark: SparkSession,
    data_dir: str,
    store: str,
    since: datetime | None = None,
    before: datetime | None = None,
    n_buckets: int = DEFAULT_BUCKETS,
) -> Refresh:
    """Incrementally refresh ``store`` from the landed pages, parsing only new content, and return refresh statistics.

    ``since`` and ``before`` filter by fetch time; ranges may overlap between refreshes. ``n_buckets`` applies to a new
    store and should be sized for about 1 GB per bucket. A failed refresh leaves the store unchanged.
    """
    fetches = spark.read.schema(DETAIL_PAGES_SCHEMA).parquet(
        f"{data_dir}/detail_pages.parquet"
    )
    if since:
        fetches = fetches.filter(col("fetched_at") >= since)
    if before:
        fetches = fetches.filter(col("fetched_at") < before)
    return PageStore(spark, store, n_buckets).refresh(fetches)


def compact_page_store(
    spark: SparkSession, store: str, n_buckets: int | None = None
) -> None:
    """Compact the small files left by repeated refreshes, optionally rebucketing a grown store into ``n_buckets``."""
    open_store(spark, store).compact(n_buckets)


def stored_pages(spark: SparkSession, store: str) -> DataFrame:
    """Summarize each page in ``store``: when its content was parsed, how many pages share it, and content statistics.

    ``is_current`` marks the latest page for each call. Titles and counts are computed once per ``content_id``.
    """
    page_store = open_store(spark, store)
    fetches = page_store.fetches()

    table_rows = flatten(
        transform("tables", lambda table: slice_by_span("rows", table))
    )
    content_stats = with_title(page_store.contents()).select(
        "content_id",
        "parsed_in",
        "title",
        size("pieces").alias("n_pieces"),
        aggregate(
            table_rows, lit(0).cast("bigint"), lambda acc, row: acc + row["size"]
        ).alias("n_cells"),
        size(flatten(fact_tables())).cast("bigint").alias("n_facts"),
        size(page_services()).cast("bigint").alias("n_services"),
    )
    copy_counts = fetches.groupBy("content_id").agg(count("*").alias("n_copies"))
    latest_pages = newest_per_call(fetches).select(
        "page_id", lit(True).alias("is_current")
    )
    # AQE can split a skewed content_id partition only if the other join side is not already partitioned by that key.
    return (
        fetches.join(latest_pages, "page_id", "left")
        .fillna(False, "is_current")
        .join(
            content_stats.join(copy_counts, "content_id").hint("rebalance"),
            "content_id",
        )
        .select(
            "page_id",
            "nomor_pkk",
            "parsed_in",
            "n_copies",
            "is_current",
            *content_stats.columns[2:],
        )
    )


def parsed_page_store(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    first_before: datetime = MID_YEAR,
) -> DataFrame:
    """Build a store incrementally, as in production, and summarize its pages using only the store.

    Runs three refreshes: fetches before ``first_before``, then all fetches, then a rerun that is a no-op.
    """
    store = store or f"{ensure_checkpoint_dir(spark)}/page-store-{uuid4()}"
    for before in first_before, None, None:
        refresh_page_store(spark, data_dir, store, before=before)
    return stored_pages(spark, store)


def stored_call_reports(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Refresh ``store``, then use its buckets to write the report for each call looked up by a stored run."""
    store = store or f"{ensure_checkpoint_dir(spark)}/page-store-{uuid4()}"
    refresh_page_store(spark, data_dir, store)
    return single_call_report(spark, data_dir, output=output, store=store)
