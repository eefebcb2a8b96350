"""Ingestion jobs that load the built-in lookup tables and port portal responses into a data directory."""

import json
import logging
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import groupby, islice
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairway.plans.extraction import expand_runs
from fairway.plans.listings import parse_listings
from fairway.schema import (
    ALL_PORTS,
    ALL_KINDS,
    BUILT_IN_PORTS,
    BUILT_IN_VERIFIERS,
    CRAWL_RUNS_SCHEMA,
    DEFAULT_YEAR,
    DETAIL_PAGES_SCHEMA,
    LISTING_FETCHES_SCHEMA,
    PORTAL_ANSWERS_SCHEMA,
    PORTAL_CRAWLS_SCHEMA,
    PORTS_SCHEMA,
    VERIFIER_LISTS_SCHEMA,
)
from fairway.sources.markup import prefilter_by_keys
from fairway.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

# HTTP status code and body; both are None if no response was received.
Response = tuple[int | None, str | None]

# Number of responses a task buffers in memory before emitting a record batch.
RESPONSES_PER_BATCH = 1_000

MAX_LISTING_ATTEMPTS = 3
DETAIL_PAGE_PATH = "detail?nomor_pkk="


def http_get(url: str, timeout: float) -> Response:
    """Send a single GET request and return its status and body, without raising on request failures."""
    try:
        with urlopen(
            Request(url, headers={"User-Agent": "fairway"}), timeout=timeout
        ) as response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, LookupError):
        return None, None


@dataclass(frozen=True)
class Portal:
    """Portal client that fetches ``tasks`` ports in parallel, with ``requests_per_task`` concurrent requests each."""

    listing_url: str
    page_url: str
    tasks: int = 4
    requests_per_task: int = 100
    listing_attempts: int = MAX_LISTING_ATTEMPTS
    timeout_seconds: float = 20
    longest_pause_seconds: float = 10
    get: Callable[[str, float], Response] = http_get

    def ask_for_listing(self, batch: dict) -> list[dict]:
        """Fetch a batch's listing, retrying with exponential backoff until it is a JSON object. Return all attempts."""
        url = f"{self.listing_url.rstrip('/')}/{quote(batch['listing_path'])}"
        attempts = []
        for attempt in range(1, self.listing_attempts + 1):
            if attempts:
                time.sleep(min(2 ** len(attempts), self.longest_pause_seconds))
            status, payload = self.get(url, self.timeout_seconds)
            response = {
                "attempt": attempt,
                "fetched_at": datetime.now(UTC),
                "http_status": status,
                "payload": payload,
            }
            attempts.append(batch | response)
            try:
                if status == 200 and isinstance(json.loads(payload or ""), dict):
                    break
            except (ValueError, RecursionError):
                continue
        return attempts

    def ask_for_page(self, call: dict) -> list[dict]:
        """Fetch a port call's detail page without retrying."""
        status, html = self.get(
            f"{self.page_url}?{urlencode({'nomor_pkk': call['nomor_pkk']})}",
            self.timeout_seconds,
        )
        return [
            call
            | {"fetched_at": datetime.now(UTC), "http_status": status, "html": html}
        ]

    def fetch(
        self, requests: DataFrame, fetch_fn: Callable[[dict], list[dict]], schema: str
    ) -> DataFrame:
        """Apply ``fetch_fn`` to each row of ``requests``. Each task processes one ``port_code`` at a time."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            with ThreadPoolExecutor(self.requests_per_task) as pool:
                for _, port_rows in groupby(rows, lambda row: row["port_code"]):
                    while chunk := list(islice(port_rows, RESPONSES_PER_BATCH)):
                        responses = [
                            response
                            for attempts in pool.map(fetch_fn, chunk)
                            for response in attempts
                        ]
                        yield pa.RecordBatch.from_pylist(responses, arrow_schema)

        requests_by_port = requests.repartition(
            self.tasks, "port_code"
        ).sortWithinPartitions("port_code")
        return requests_by_port.mapInArrow(fetch_batches, schema)


def create_lookups(spark: SparkSession, data_dir: str) -> None:
    """Initialize a data directory with the built-in ports and verifier lists (spellings of the operator's name).

    Port names and sea areas are left null for the user to fill in.
    """
    ports = spark.createDataFrame(
        [(code, None, None) for code in BUILT_IN_PORTS], PORTS_SCHEMA
    )
    ports.write.parquet(f"{data_dir}/ports.parquet")
    spark.createDataFrame(BUILT_IN_VERIFIERS, VERIFIER_LISTS_SCHEMA).write.parquet(
        f"{data_dir}/verifier_lists.parquet"
    )


def crawl(
    spark: SparkSession,
    data_dir: str,
    listing_url: str,
    page_url: str,
    ports: Sequence[str] = (ALL_PORTS,),
    year: int = DEFAULT_YEAR,
    months: Sequence[int] = (),
    kinds: Sequence[str] = ALL_KINDS,
    call_number: str | None = None,
) -> DataFrame:
    """Ingest the selected batches' listings and detail pages, or a single call's detail page, into ``data_dir``.

    If ``months`` is empty, fetches January through the current month.
    """
    known_ports = spark.read.schema(PORTS_SCHEMA).parquet(f"{data_dir}/ports.parquet")
    options = (
        0,
        datetime.now(UTC),
        list(ports),
        year,
        list(months),
        list(kinds),
        call_number,
    )
    run = spark.createDataFrame([options], CRAWL_RUNS_SCHEMA)
    return crawl_runs(run, known_ports, Portal(listing_url, page_url), data_dir)


def crawl_runs(
    runs: DataFrame, ports: DataFrame, portal: Portal, data_dir: str
) -> DataFrame:
    """Execute ``runs``, append all responses to the tables in ``data_dir``, and return response counts by port.

    Batches and calls are deduplicated across runs and listings. Failures are stored like any other response. Calls
    requested only by direct lookup are counted under a null port. New rows get IDs above the current maximum and are
    read back after the write, so that recomputation does not resend the requests.
    """
    spark = runs.sparkSession
    listings_path = f"{data_dir}/listing_fetches.parquet"
    pages_path = f"{data_dir}/detail_pages.parquet"
    spark.createDataFrame([], LISTING_FETCHES_SCHEMA).write.mode("ignore").parquet(
        listings_path
    )
    spark.createDataFrame([], DETAIL_PAGES_SCHEMA).write.mode("ignore").parquet(
        pages_path
    )

    existing = spark.read.schema(LISTING_FETCHES_SCHEMA).parquet(listings_path)
    first_id = (
        existing.agg(
            greatest(F.max("listing_id"), F.max("request_id"), lit(0))
        ).first()[0]
        + 1
    )
    batches = expand_runs(runs, ports).drop("run_id").distinct()
    # A request's attempts have consecutive IDs, so the first attempt's ID serves as the request ID.
    (
        portal.fetch(batches, portal.ask_for_listing, LISTING_FETCHES_SCHEMA)
        .withColumn("listing_id", monotonically_increasing_id() + first_id)
        .withColumn("request_id", col("listing_id") - col("attempt") + 1)
        .write.mode("append")
        .parquet(listings_path)
    )
    listings = (
        spark.read.schema(LISTING_FETCHES_SCHEMA)
        .parquet(listings_path)
        .where(col("listing_id") >= first_id)
    )

    existing = spark.read.schema(DETAIL_PAGES_SCHEMA).parquet(pages_path)
    first_id = existing.agg(greatest(F.max("page_id"), lit(0))).first()[0] + 1
    lookup_calls = runs.where(col("lookup_pkk") != "").select(
        col("lookup_pkk").alias("nomor_pkk")
    )
    calls = (
        parse_listings(listings)
        .select("port_code", explode(array_compact("items")).alias("nomor_pkk"))
        .unionByName(lookup_calls, allowMissingColumns=True)
        .groupBy("nomor_pkk")
        .agg(F.min("port_code").alias("port_code"))
    )
    (
        portal.fetch(calls, portal.ask_for_page, DETAIL_PAGES_SCHEMA)
        .withColumn("page_id", monotonically_increasing_id() + first_id)
        .write.mode("append")
        .parquet(pages_path)
    )
    pages = (
        spark.read.schema(DETAIL_PAGES_SCHEMA)
        .parquet(pages_path)
        .where(col("page_id") >= first_id)
    )

    return (
        listings.unionByName(pages, allowMissingColumns=True)
        .groupBy("port_code")
        .agg(
            count_if(col("attempt") == 1).alias("n_batches"),
            count("listing_id").alias("n_listing_attempts"),
            count("page_id").alias("n_pages"),
            count_if((col("http_status") == 200) & (col("html") != "")).alias(
                "n_usable_pages"
            ),
        )
    )


def live_portal_crawl(
    spark: SparkSession,
    data_dir: str,
    portal_url: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run all stored crawls, write the responses to the new directory ``output``, and return counts by crawl and port.

    Each batch's listing is requested up to three times, then one detail page is requested per call number in the first
    usable response. Requests are not deduplicated, and failed requests do not abort a crawl. ``portal_url`` is the base
    URL for listings, and its ``detail`` endpoint serves the pages. If it is omitted, no requests are sent: the latest
    response recorded in ``portal_answers`` for each crawl, address and attempt is replayed instead.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output = output or f"{checkpoint_dir}/crawl-{uuid4()}"
    crawls = spark.read.schema(PORTAL_CRAWLS_SCHEMA).parquet(
        f"{data_dir}/portal_crawls.parquet"
    )
    ports = spark.read.schema(PORTS_SCHEMA).parquet(f"{data_dir}/ports.parquet")
    if portal_url:
        portal = Portal(portal_url, f"{portal_url.rstrip('/')}/detail")
    else:
        archive = spark.read.schema(PORTAL_ANSWERS_SCHEMA).parquet(
            f"{data_dir}/portal_answers.parquet"
        )

    def replay_responses(requests: DataFrame, recorded: DataFrame) -> DataFrame:
        join_keys = ["crawl_id", "address", "attempt"]
        latest_first = Window.partitionBy(join_keys).orderBy(desc("answer_id"))
        latest = recorded.withColumn("age", row_number().over(latest_first)).where(
            col("age") == 1
        )
        # AQE splits a skewed join key only if the other side is not already partitioned by that key.
        return requests.join(
            latest.hint("rebalance"), join_keys, "left"
        ).withColumnRenamed("started_at", "fetched_at")

    def write_responses(responses: DataFrame, table: str, schema: str) -> None:
        *columns, body_col = StructType.fromDDL(schema).names
        # Replay selects responses without their bodies and joins them just before the write, so they move only once.
        if not portal_url:
            bodies = prefilter_by_keys(archive, responses, "answer_id").select(
                "answer_id", col("body").alias(body_col)
            )
            responses = responses.join(bodies, "answer_id", "left")
        responses.select(*columns, body_col).write.parquet(f"{output}/{table}.parquet")

    def usable_body_length(body_col: str) -> Column:
        return when(
            (col("http_status") == 200) & (col(body_col) != ""), length(body_col)
        )

    runs = crawls.withColumns({"run_id": col("crawl_id"), "lookup_pkk": lit("")})
    batches = (
        expand_runs(runs, ports)
        .join(runs.select("run_id", "crawl_id", "started_at"), "run_id")
        .withColumn("request_id", monotonically_increasing_id())
        .checkpoint()
    )
    # Checkpointing prevents recomputation from resending requests and keeps the generated IDs stable.
    is_page = col("address").startswith(DETAIL_PAGE_PATH)
    if portal_url:
        attempts = parse_listings(
            portal.fetch(
                batches,
                portal.ask_for_listing,
                f"crawl_id bigint, {LISTING_FETCHES_SCHEMA}",
            )
        )
    else:
        numbers = explode(sequence(lit(1), lit(MAX_LISTING_ATTEMPTS)))
        requests = batches.withColumnRenamed("listing_path", "address").withColumn(
            "attempt", numbers
        )
        recorded = archive.where(col("address").contains("/")).withColumnRenamed(
            "body", "payload"
        )
        attempts = replay_responses(
            requests,
            parse_listings(recorded).select(
                *archive.drop("body").columns, "usable", "items"
            ),
        )
    first_usable = F.min(when(col("usable"), col("attempt"))).over(
        Window.partitionBy("request_id")
    )
    listings = (
        attempts.withColumn("first_usable", first_usable)
        .where(col("attempt") <= coalesce("first_usable", lit(MAX_LISTING_ATTEMPTS)))
        .withColumn(
            "listing_id", col("request_id") * MAX_LISTING_ATTEMPTS + col("attempt")
        )
        .checkpoint()
    )
    write_responses(listings, "listing_fetches", LISTING_FETCHES_SCHEMA)
    has_failed = col("first_usable").isNull() & (col("attempt") == 1)
    if n_failed := listings.where(has_failed).count():
        log.warning("%d batches got no usable listing; going on without them", n_failed)

    numbers = explode(array_compact("items")).alias("nomor_pkk")
    calls = listings.select(
        "crawl_id", "port_code", col("fetched_at").alias("started_at"), numbers
    )
    if portal_url:
        pages = portal.fetch(
            calls, portal.ask_for_page, f"crawl_id bigint, {DETAIL_PAGES_SCHEMA}"
        )
        pages = pages.withColumn("chars", usable_body_length("html"))
    else:
        requests = calls.withColumns(
            {"address": concat(lit(DETAIL_PAGE_PATH), "nomor_pkk"), "attempt": lit(1)}
        )
        recorded = archive.where(is_page & (col("attempt") == 1)).withColumn(
            "chars", usable_body_length("body")
        )
        pages = replay_responses(requests, recorded.drop("body"))
    pages = pages.withColumn("page_id", monotonically_increasing_id()).checkpoint()
    write_responses(pages, "detail_pages", DETAIL_PAGES_SCHEMA)
    log.info("Landed the responses in %s", output)

    page_lengths = pages.select("crawl_id", "port_code", "page_id", "chars")
    return (
        listings.select("crawl_id", "port_code", "attempt", "first_usable")
        .unionByName(page_lengths, allowMissingColumns=True)
        .groupBy("crawl_id", "port_code")
        .agg(
            count_if(col("attempt") == 1).alias("n_batches"),
            count_if(has_failed).alias("n_failed"),
            count("attempt").alias("n_attempts"),
            count("page_id").alias("n_pages"),
            count("chars").alias("n_usable"),
            coalesce(F.sum("chars"), lit(0)).alias("html_chars"),
        )
    )
