"""Crawl audit jobs that summarize listings and reconcile them with the fetched pages.

A listing is the portal's JSON response for one batch (port, call kind, year and month). Call numbers are always
compared exactly, without trimming or case folding.
"""

import logging
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    length,
    lit,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from fairway.functions.call_page import page_services, with_title
from fairway.schema import (
    BATCH_KEYS,
    ALL_KINDS,
    DEFAULT_YEAR,
    DETAIL_PAGES_SCHEMA,
    LISTING_FETCHES_SCHEMA,
    PILOTAGE_SERVICE,
    PORTS_SCHEMA,
    ALL_MONTHS,
)
from fairway.sources.markup import (
    FETCH_KEYS,
    newest_per_call,
    parse_page_outlines,
    filter_usable_pages,
)
from fairway.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

FAILED_REQUEST_OUTCOMES = ["no_answer", "throttled", "http_error", "bad_payload"]


def parse_listings(fetches: DataFrame) -> DataFrame:
    """Add ``usable`` and ``items`` columns to listing responses. Malformed payloads never raise an error.

    A response is usable if it has status 200 and its entire payload is a JSON object. ``items`` holds the call number
    of each element in the payload's ``data`` array, or null where it is missing. In all other cases ``items`` is empty.
    """

    def parse_call_number(value: Column) -> Column:
        text = value.cast("string")
        return when((schema_of_variant(value) == "STRING") & (text != ""), text)

    # JSON allows duplicate keys (the last value is used), but Spark rejects them by default.
    fetches.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    # Spark stops parsing after the first JSON value and would accept trailing text. To detect this, parse the array
    # [payload, hash] with the payload's hash as a sentinel: it is at index 1 only if the payload is exactly one value.
    payload = when(
        (col("http_status") == 200) & col("payload").rlike(r"\A\s*\{"), col("payload")
    )
    sentinel = xxhash64("payload")
    document = try_parse_json(
        concat(lit("["), payload, lit(","), sentinel.cast("string"), lit("]"))
    )

    is_usable = try_variant_get("document", "$[1]", "bigint").eqNullSafe(sentinel)
    data = when(
        col("usable"),
        try_variant_get("document", "$[0].data", "array<struct<nomor_pkk: variant>>"),
    )
    items = coalesce(transform(data["nomor_pkk"], parse_call_number), array())
    # Both explodes are optimizer barriers. Without them, Spark would reparse the payload in every downstream filter.
    return (
        fetches.withColumn("document", explode(array(document)))
        .withColumn("usable", is_usable)
        .withColumn("items", explode(array(items)))
        .drop("document")
    )


def listing_call_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every call number in the usable listings, with its index in the listing and its batch keys.

    Rows are not deduplicated: a call number that is listed twice produces two rows.
    """
    fetches = spark.read.schema(LISTING_FETCHES_SCHEMA).parquet(
        f"{data_dir}/listing_fetches.parquet"
    )
    return (
        parse_listings(fetches.filter(col("http_status") == 200))
        .select(
            "listing_id",
            *BATCH_KEYS,
            posexplode("items").alias("item_index", "nomor_pkk"),
        )
        .filter(col("nomor_pkk").isNotNull())
        .select("listing_id", "item_index", *BATCH_KEYS, "nomor_pkk")
    )


def listing_request_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each listing request's outcome and quarantine failures, which would otherwise look like empty listings.

    The last attempt determines the outcome. The quarantine table at ``output`` keeps that attempt's raw payload.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output = output or f"{checkpoint_dir}/listing-quarantine-{uuid4()}"
    fetches = spark.read.schema(LISTING_FETCHES_SCHEMA).parquet(
        f"{data_dir}/listing_fetches.parquet"
    )

    status = col("http_status")
    n_calls = size(array_compact("items")).cast("bigint")
    outcome = (
        when(status.isNull(), "no_answer")
        .when(status == 429, "throttled")
        .when(status != 200, "http_error")
        .when(~col("usable"), "bad_payload")
        .when(n_calls == 0, "empty")
        .otherwise("listed")
    )
    attempt = struct(
        *BATCH_KEYS,
        status.alias("last_status"),
        outcome.alias("outcome"),
        n_calls.alias("n_calls"),
        (size("items") - n_calls).alias("n_skipped"),
        when(~col("usable"), col("payload")).alias("payload"),
    )
    requests = (
        parse_listings(fetches)
        .groupBy("request_id")
        .agg(
            count("*").alias("n_attempts"),
            max_by(attempt, struct("attempt", "listing_id")).alias("last"),
        )
        .select("request_id", "n_attempts", "last.*")
        .checkpoint()
        .select(
            "request_id",
            *BATCH_KEYS,
            "n_attempts",
            "last_status",
            "outcome",
            "n_calls",
            "n_skipped",
            "payload",
        )
    )

    requests.filter(col("outcome").isin(FAILED_REQUEST_OUTCOMES)).write.parquet(output)
    log.info("Quarantined the failed requests in %s", output)
    return requests.drop("payload")


def batch_call_counts(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count responses and listed calls for every batch in a year, with zeros for batches that have no data."""
    ports = spark.read.schema(PORTS_SCHEMA).parquet(f"{data_dir}/ports.parquet")
    fetches = spark.read.schema(LISTING_FETCHES_SCHEMA).parquet(
        f"{data_dir}/listing_fetches.parquet"
    )

    batches = (
        ports.select("port_code", lit(year).alias("call_year"))
        .withColumn("call_month", explode(lit(list(ALL_MONTHS))))
        .withColumn("kind", explode(lit(list(ALL_KINDS))))
    )
    is_first_in_response = coalesce("item_index", lit(0)) == 0
    batch_counts = (
        parse_listings(fetches.filter(col("call_year") == year))
        .select(
            *BATCH_KEYS,
            "usable",
            posexplode_outer("items").alias("item_index", "nomor_pkk"),
        )
        .groupBy(BATCH_KEYS)
        .agg(
            count_if(is_first_in_response).alias("n_responses"),
            count_if(is_first_in_response & col("usable")).alias("n_usable"),
            count("nomor_pkk").alias("n_listed"),
            count_distinct("nomor_pkk").alias("n_distinct"),
        )
    )
    return batches.join(batch_counts, batches.columns, "left").fillna(0)


def calls_listed_repeatedly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls that are listed more than once and therefore produce duplicate report rows."""
    fetches = spark.read.schema(LISTING_FETCHES_SCHEMA).parquet(
        f"{data_dir}/listing_fetches.parquet"
    )

    entry_counts = (
        parse_listings(fetches)
        .withColumn("nomor_pkk", explode(array_compact("items")))
        .groupBy("nomor_pkk", *BATCH_KEYS, "listing_id", "fetched_at")
        .agg(count("*").alias("n_entries"))
    )
    call_stats = entry_counts.groupBy("nomor_pkk").agg(
        F.sum("n_entries").alias("n_entries"),
        count("*").alias("n_responses"),
        count_distinct(*BATCH_KEYS).alias("n_batches"),
        min_by("listing_id", struct("fetched_at", "listing_id")).alias(
            "first_listing_id"
        ),
        F.min("fetched_at").alias("first_listed_at"),
        F.max("fetched_at").alias("last_listed_at"),
    )
    return call_stats.filter(col("n_entries") > 1)


def listed_call_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing entry to its call's latest usable page, dropping unmatched entries."""
    fetches = spark.read.schema(LISTING_FETCHES_SCHEMA).parquet(
        f"{data_dir}/listing_fetches.parquet"
    )
    pages = spark.read.schema(DETAIL_PAGES_SCHEMA).parquet(
        f"{data_dir}/detail_pages.parquet"
    )

    entries = parse_listings(fetches).select(
        "listing_id", posexplode("items").alias("item_index", "nomor_pkk")
    )

    # The explode forces page lengths to be computed before the aggregation, which would otherwise sort the full HTML.
    is_usable = (col("http_status") == 200) & (col("html") != "")
    page = when(
        is_usable, struct("fetched_at", "page_id", length("html").alias("html_chars"))
    )
    latest_pages = (
        pages.select("nomor_pkk", explode(array(page)).alias("page"))
        .groupBy("nomor_pkk")
        .agg(count("*").alias("n_fetches"), F.max("page").alias("page"))
        .filter(col("page").isNotNull())
    )
    # AQE can only split a skewed call number if the other side is not already partitioned by the join key.
    return entries.join(latest_pages.hint("rebalance"), "nomor_pkk").select(
        "listing_id",
        "item_index",
        "nomor_pkk",
        "page.page_id",
        "page.fetched_at",
        "page.html_chars",
        "n_fetches",
    )


def listing_page_reconcile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the mismatches between listings and pages, and queue listed calls without a usable page for refetching.

    ``problem`` is ``never_fetched``, ``no_usable_page`` or ``unlisted`` (fetched but not in any listing).
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output = output or f"{checkpoint_dir}/refetch-queue-{uuid4()}"
    fetches = spark.read.schema(LISTING_FETCHES_SCHEMA).parquet(
        f"{data_dir}/listing_fetches.parquet"
    )
    pages = spark.read.schema(DETAIL_PAGES_SCHEMA).parquet(
        f"{data_dir}/detail_pages.parquet"
    )

    listed_calls = (
        parse_listings(fetches)
        .select(explode(array_compact("items")).alias("nomor_pkk"))
        .groupBy("nomor_pkk")
        .agg(count("*").alias("n_listed"))
    )
    # The explode forces this check to run before the aggregation, which would otherwise sort the full HTML.
    is_usable = coalesce((col("http_status") == 200) & (col("html") != ""), lit(False))
    fetched_calls = (
        pages.withColumn("usable", explode(array(is_usable)))
        .groupBy("nomor_pkk")
        .agg(
            count("*").alias("n_fetches"),
            bool_or("usable").alias("has_page"),
            F.max(struct("fetched_at", "page_id", "http_status")).alias("last"),
        )
    )
    mismatch_reason = (
        when(col("n_listed").isNull(), "unlisted")
        .when(col("n_fetches").isNull(), "never_fetched")
        .when(~col("has_page"), "no_usable_page")
    )
    mismatches = (
        listed_calls.join(fetched_calls, "nomor_pkk", "full")
        .select(
            "nomor_pkk",
            mismatch_reason.alias("problem"),
            coalesce("n_listed", lit(0)).alias("n_listed"),
            coalesce("n_fetches", lit(0)).alias("n_fetches"),
            col("last.fetched_at").alias("last_fetched_at"),
            col("last.http_status").alias("last_status"),
        )
        .filter(col("problem").isNotNull())
        .checkpoint()
    )

    mismatches.filter(col("problem") != "unlisted").write.parquet(output)
    log.info("Queued the listed calls without a page in %s", output)
    return mismatches


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct calls per batch at each stage: fetched, usable, titled and reported."""
    fetches = spark.read.schema(LISTING_FETCHES_SCHEMA).parquet(
        f"{data_dir}/listing_fetches.parquet"
    )
    pages = spark.read.schema(DETAIL_PAGES_SCHEMA).parquet(
        f"{data_dir}/detail_pages.parquet"
    )

    listed_calls = parse_listings(fetches).select(
        *BATCH_KEYS, explode(array_compact("items")).alias("nomor_pkk")
    )
    fetched_calls = (
        pages.select("nomor_pkk").distinct().withColumn("fetched", lit(True))
    )
    parsed_pages = with_title(
        parse_page_outlines(filter_usable_pages(pages), *FETCH_KEYS)
    ).select(
        *FETCH_KEYS,
        col("title").isNotNull().alias("titled"),
        get(page_services("departure"), 0)["layanan"].alias("first_departure"),
    )
    return (
        listed_calls.distinct()
        .join(fetched_calls, "nomor_pkk", "left")
        .join(newest_per_call(parsed_pages), "nomor_pkk", "left")
        .groupBy(BATCH_KEYS)
        .agg(
            count("*").alias("n_calls"),
            count("fetched").alias("n_fetched"),
            count("titled").alias("n_usable"),
            count_if("titled").alias("n_titled"),
            count_if(
                col("titled") & (col("first_departure") == PILOTAGE_SERVICE)
            ).alias("n_reported"),
        )
        .withColumn("coverage", col("n_usable") / col("n_calls"))
    )
