"""Pilotage report jobs: expand batches to listed calls, join their pages, and extract one labelled row per order.

The report is never deduplicated: a call that is listed twice, or whose batch is requested twice, is reported twice.
"""

import logging
import math
from collections.abc import Sequence
from datetime import UTC, datetime
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    format_string,
    lit,
    month,
    posexplode,
    row_number,
    sequence,
    size,
    when,
)

from fairway.functions.call_page import (
    extract_pilotage_rows_from_outlines,
    extract_pilotage_rows,
)
from fairway.functions.values import to_utc_date
from fairway.plans.listings import parse_listings
from fairway.schema import (
    ALL_PORTS,
    BATCH_KEYS,
    ALL_KINDS,
    CRAWL_RUNS_SCHEMA,
    DEFAULT_YEAR,
    DETAIL_PAGES_SCHEMA,
    PELINDO_CATEGORY,
    LISTING_FETCHES_SCHEMA,
    PILOTAGE_SERVICE,
    PORTS_SCHEMA,
    REPORT_SCHEMA,
    REPORT_COLUMNS,
    REPORT_HEADERS,
    REPORT_ROWS_SCHEMA,
    VERIFIER_LISTS_SCHEMA,
    ALL_MONTHS,
)
from fairway.sources.buckets import read_buckets
from fairway.sources.csv_files import CSV_WRITE_OPTIONS, is_csv_file_path, write_csv
from fairway.sources.markup import filter_usable_pages
from fairway.sources.page_store import PageStore, open_store
from fairway.sources.storage import (
    ensure_checkpoint_dir,
    list_active_versions,
    read_keyed_table,
    upsert,
)

log = logging.getLogger(__name__)

# Maximum number of missing calls to log individually.
MAX_LOGGED_ITEMS = 20

# Cap the chunk size because each port's partition directory is moved individually by name.
MAX_PORTS_PER_CHUNK = 10_000

PORT_REPORT_SCHEMA = f"""
    listing_id bigint, item_index int, port_code string, kind string, call_year int, call_month int, {REPORT_SCHEMA}
"""
FINISHED_PORTS_SCHEMA = "port_code string, call_year int"
MERGED_REPORT_SCHEMA = (
    f"{REPORT_SCHEMA}, as_of timestamp, merge_action string, merge_number int"
)


def pilotage_report(
    spark: SparkSession,
    data_dir: str,
    ports: Sequence[str] = (ALL_PORTS,),
    year: int = DEFAULT_YEAR,
    months: Sequence[int] = ALL_MONTHS,
    kinds: Sequence[str] = ALL_KINDS,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Write a CSV report for the selected batches, with one row per listed call whose page has a pilotage order.

    An empty ``months`` means January through the current month. If ``output`` ends in ".csv", a single file is written,
    sorted by call number. Nothing is written if there are no rows. Passing ``store`` skips page parsing.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output = output or f"{checkpoint_dir}/pilotage-report-{uuid4()}"
    fetches = spark.read.schema(LISTING_FETCHES_SCHEMA).parquet(
        f"{data_dir}/listing_fetches.parquet"
    )
    pages = _load_pages(spark, data_dir, store)
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    if not ports or ALL_PORTS in ports:
        selected_ports = spark.read.schema(PORTS_SCHEMA).parquet(
            f"{data_dir}/ports.parquet"
        )
    else:
        selected_ports = spark.tvf.explode(lit(list(ports))).toDF("port_code")

    batches = (
        selected_ports.select("port_code", lit(year).alias("call_year"))
        .withColumn(
            "call_month",
            explode(lit(list(months or ALL_MONTHS[: datetime.now(UTC).month]))),
        )
        .withColumn("kind", explode(lit(list(kinds or ALL_KINDS))))
    )
    report = (
        extract_listed_calls(fetches.join(batches, BATCH_KEYS), pages, verifier_lists)
        .filter(col("no_pkk").isNotNull())
        .select(REPORT_COLUMNS)
        .checkpoint()
    )

    n_rows = report.count()
    if n_rows:
        write_csv(
            report.orderBy(REPORT_COLUMNS) if is_csv_file_path(output) else report,
            REPORT_HEADERS,
            output,
        )
        log.info("Saved %d rows to %s", n_rows, output)
    else:
        log.info("No rows to save")
    return report


def _load_pages(
    spark: SparkSession, data_dir: str, store: str | None
) -> DataFrame | PageStore:
    if store:
        return open_store(spark, store)
    return spark.read.schema(DETAIL_PAGES_SCHEMA).parquet(
        f"{data_dir}/detail_pages.parquet"
    )


def _get_current_report_rows(
    pages: DataFrame | PageStore, calls: DataFrame, verifier_lists: DataFrame
) -> DataFrame:
    """Return report rows from the current pages of ``calls``. The result may include rows for other calls."""
    if isinstance(pages, PageStore):
        return extract_pilotage_rows_from_outlines(
            pages.current_outlines(calls), verifier_lists
        )
    return extract_pilotage_rows(
        filter_usable_pages(pages, wanted=calls), verifier_lists, current_only=True
    )


def extract_listed_calls(
    fetches: DataFrame, pages: DataFrame | PageStore, verifier_lists: DataFrame
) -> DataFrame:
    """Left-join each listing entry in ``fetches`` to the report row from its call's current page.

    Unusable listings are skipped, and their count is logged as a warning. Pages of listed calls are parsed map-side,
    so only the extracted report rows are shuffled.
    """
    listings = (
        parse_listings(fetches)
        .select("listing_id", *BATCH_KEYS, "usable", "items")
        .checkpoint()
    )
    n_failed = listings.filter(~col("usable")).count()
    if n_failed:
        log.warning(
            "%d listing responses failed or could not be read; going on without them",
            n_failed,
        )
    entries = listings.select(
        "listing_id", *BATCH_KEYS, posexplode("items").alias("item_index", "nomor_pkk")
    )
    entries = entries.filter(col("nomor_pkk").isNotNull())

    rows = _get_current_report_rows(pages, entries, verifier_lists)
    # AQE can only split a skewed call number if the other side is not already partitioned by the join key.
    return entries.join(
        rows.drop("fetched_at", "page_id").hint("rebalance"), "nomor_pkk", "left"
    )


def expand_runs(runs: DataFrame, ports: DataFrame) -> DataFrame:
    """Expand each run into one row per port, month and kind, with the ``listing_path`` to request.

    Missing options default to all known ports, the default year, January through the run's start month, and both
    kinds. Supplied options are not validated or deduplicated: unknown values are kept, and duplicate values produce
    duplicate batches. Single-call lookup runs produce no batches.
    """
    codes, months, kinds = (
        array_compact(option) for option in ("port_codes", "call_months", "kinds")
    )
    all_ports = array(lit(ALL_PORTS))
    requested_ports = when(
        (size(codes) > 0) & ~array_contains(codes, ALL_PORTS), codes
    ).otherwise(all_ports)
    months_to_date = sequence(lit(1), month(to_utc_date(col("started_at"))))

    # Each known port matches both its own code and the ALL_PORTS wildcard.
    known_ports = ports.select(
        "port_code", explode(array_union(array("port_code"), all_ports)).alias("asked")
    )
    return (
        runs.filter(coalesce("lookup_pkk", lit("")) == "")
        .withColumn("asked", explode(requested_ports))
        .join(known_ports, "asked", "left")
        .filter(col("port_code").isNotNull() | (col("asked") != ALL_PORTS))
        .withColumn("port_code", coalesce("port_code", "asked"))
        .withColumn("call_year", coalesce("call_year", lit(DEFAULT_YEAR)))
        .withColumn(
            "call_month",
            explode(when(size(months) > 0, months).otherwise(months_to_date)),
        )
        .withColumn(
            "kind",
            explode(when(size(kinds) > 0, kinds).otherwise(lit(list(ALL_KINDS)))),
        )
        .select(
            "run_id",
            *BATCH_KEYS,
            format_string("%s/%s/%d/%02d", *BATCH_KEYS).alias("listing_path"),
        )
    )


def batch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each stored run's options into batches, each with its listing path."""
    runs = spark.read.schema(CRAWL_RUNS_SCHEMA).parquet(
        f"{data_dir}/crawl_runs.parquet"
    )
    ports = spark.read.schema(PORTS_SCHEMA).parquet(f"{data_dir}/ports.parquet")
    return expand_runs(runs, ports)


def pilotage_report_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the reports for all stored runs, partitioned by run, and return counts per run and port.

    All runs share one pass over the listings and pages. No partition is written for a run without rows.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output = output or f"{checkpoint_dir}/run-reports-{uuid4()}"
    runs = spark.read.schema(CRAWL_RUNS_SCHEMA).parquet(
        f"{data_dir}/crawl_runs.parquet"
    )
    ports = spark.read.schema(PORTS_SCHEMA).parquet(f"{data_dir}/ports.parquet")
    fetches = spark.read.schema(LISTING_FETCHES_SCHEMA).parquet(
        f"{data_dir}/listing_fetches.parquet"
    )
    pages = spark.read.schema(DETAIL_PAGES_SCHEMA).parquet(
        f"{data_dir}/detail_pages.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )

    batches = expand_runs(runs, ports)
    entries = extract_listed_calls(
        fetches.join(batches, BATCH_KEYS, "left_semi"), pages, verifier_lists
    ).checkpoint()

    (
        entries.filter(col("no_pkk").isNotNull())
        .join(batches, BATCH_KEYS)
        .select("run_id", *REPORT_COLUMNS)
        .toDF("run_id", *REPORT_HEADERS)
        .write.options(**CSV_WRITE_OPTIONS)
        .partitionBy("run_id")
        .csv(output)
    )
    log.info("Saved the runs' reports to %s", output)

    batch_counts = entries.groupBy(BATCH_KEYS).agg(
        count("*").alias("n_listed"),
        count("no_pkk").alias("n_rows"),
        count_if(col("kategori_spk") == PELINDO_CATEGORY).alias("n_pelindo"),
    )
    return (
        batches.join(batch_counts, BATCH_KEYS, "left")
        .fillna(0)
        .groupBy("run_id", "port_code")
        .agg(
            count("*").alias("n_batches"),
            count_if(col("n_listed") == 0).alias("n_empty_batches"),
            F.sum("n_listed").alias("n_listed"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_pelindo").alias("n_pelindo"),
        )
    )


def pilotage_report_resume(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    instalments: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Build a year's report as a table partitioned by year and port, including each row's source listing entry.

    Ports are processed in ``instalments`` chunks. The only state carried between chunks is the finished-ports table in
    ``output``, so the job can resume after being stopped or crashing at any point. Each port's partition is committed
    with a single rename, after any data left for that port by an interrupted run is moved to ``superseded``. Parquet
    readers of ``rows`` therefore see each row exactly once.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output = output or f"{checkpoint_dir}/report-by-port-{uuid4()}"
    ports = (
        spark.read.schema(PORTS_SCHEMA)
        .parquet(f"{data_dir}/ports.parquet")
        .select("port_code")
    )
    fetches = spark.read.schema(LISTING_FETCHES_SCHEMA).parquet(
        f"{data_dir}/listing_fetches.parquet"
    )
    pages = spark.read.schema(DETAIL_PAGES_SCHEMA).parquet(
        f"{data_dir}/detail_pages.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )

    rows_path = f"{output}/rows"
    progress_path = f"{output}/finished_ports"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output).getFileSystem(spark._jsc.hadoopConfiguration())
    year_dir = hadoop_path(f"{rows_path}/year={year}")
    fs.mkdirs(year_dir)
    spark.createDataFrame([], FINISHED_PORTS_SCHEMA).write.mode("ignore").parquet(
        progress_path
    )

    in_year = col("call_year") == year
    fetches = fetches.filter(
        in_year & col("call_month").isin(*ALL_MONTHS) & col("kind").isin(*ALL_KINDS)
    )
    ports_per_chunk = min(math.ceil(ports.count() / instalments), MAX_PORTS_PER_CHUNK)
    while True:
        finished_ports = (
            spark.read.schema(FINISHED_PORTS_SCHEMA)
            .parquet(progress_path)
            .filter(in_year)
        )
        pending_ports = ports.join(finished_ports, "port_code", "left_anti")
        next_ports = (
            pending_ports.orderBy("port_code").limit(ports_per_chunk).checkpoint()
        )
        partition_names = {
            f"port={row.port_code or '__HIVE_DEFAULT_PARTITION__'}"
            for row in next_ports.collect()
        }
        if not partition_names:
            break
        staging_dir, superseded_dir = (
            hadoop_path(f"{output}/{name}/{uuid4()}")
            for name in ("drafts", "superseded")
        )
        (
            extract_listed_calls(
                fetches.join(next_ports, "port_code", "left_semi"),
                pages,
                verifier_lists,
            )
            .filter(col("no_pkk").isNotNull())
            .select(
                "listing_id",
                "item_index",
                *BATCH_KEYS,
                *REPORT_COLUMNS,
                col("port_code").alias("port"),
            )
            .hint("rebalance", "port")
            .write.partitionBy("port")
            .parquet(staging_dir.toString())
        )
        for source, target in (year_dir, superseded_dir), (staging_dir, year_dir):
            for partition in (status.getPath() for status in fs.listStatus(source)):
                if unquote(partition.getName()) in partition_names:
                    if not (
                        fs.mkdirs(target)
                        and fs.rename(
                            partition, hadoop_path(target, partition.getName())
                        )
                    ):
                        raise OSError(
                            f"Could not move {partition.toString()} to {target.toString()}"
                        )
        fs.delete(staging_dir, True)
        next_ports.withColumn("call_year", lit(year)).write.parquet(
            progress_path, "append"
        )
        log.info("Stored another instalment of ports in %s", output)

    report = spark.read.schema(f"{PORT_REPORT_SCHEMA}, port string").parquet(
        year_dir.toString()
    )
    return report.drop("port")


def single_call_report(
    spark: SparkSession,
    data_dir: str,
    call_number: str | None = None,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Write the report row for ``call_number``, or for every stored lookup run, partitioned by call number.

    The call does not need to appear in a listing. Calls without a report row are skipped with a warning. If ``output``
    ends in ".csv", all rows go to a single file. When reading from a ``store`` or from bucketed landed pages, only the
    buckets for the requested calls are scanned.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output = output or f"{checkpoint_dir}/call-reports-{uuid4()}"
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    if call_number:
        lookups = (
            spark.range(1, numPartitions=1)
            .select("id", lit(call_number))
            .toDF("run_id", "nomor_pkk")
        )
    else:
        runs = spark.read.schema(CRAWL_RUNS_SCHEMA).parquet(
            f"{data_dir}/crawl_runs.parquet"
        )
        lookups = runs.filter(col("lookup_pkk") != "").select(
            "run_id", col("lookup_pkk").alias("nomor_pkk")
        )
    if store:
        pages = open_store(spark, store)
    else:
        pages = read_buckets(
            f"{data_dir}/detail_pages.parquet",
            DETAIL_PAGES_SCHEMA,
            lookups,
            "nomor_pkk",
        )
        pages = pages.filter(col("nomor_pkk") == call_number) if call_number else pages

    report = (
        _get_current_report_rows(pages, lookups, verifier_lists)
        .join(lookups, "nomor_pkk", "left_semi")
        .select("nomor_pkk", *REPORT_COLUMNS)
        .checkpoint()
    )
    if not report.isEmpty():
        if is_csv_file_path(output):
            write_csv(
                report.orderBy("nomor_pkk").drop("nomor_pkk"), REPORT_HEADERS, output
            )
        else:
            rows = report.toDF("nomor_pkk", *REPORT_HEADERS)
            rows.write.options(**CSV_WRITE_OPTIONS).partitionBy("nomor_pkk").csv(output)
        log.info("Saved the calls that were found to %s", output)

    unmatched_lookups = lookups.join(report, "nomor_pkk", "left_anti")
    rows = unmatched_lookups.take(MAX_LOGGED_ITEMS)
    for lookup in rows:
        log.warning("No data found for %s", lookup.nomor_pkk)
    if len(rows) == MAX_LOGGED_ITEMS:
        log.warning("No data found for %d lookups in all", unmatched_lookups.count())
    return lookups.join(report, "nomor_pkk").drop("nomor_pkk")


def report_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert newly extracted rows into the stored report by call number, keeping the latest version of each call.

    If the report does not exist, it is seeded from the archive. Only changed rows are written, and the merge is atomic
    and idempotent. Each returned row includes its ``as_of`` timestamp and whether this merge ``inserted``, ``updated``
    or ``kept`` it.
    """
    output = output or f"{ensure_checkpoint_dir(spark)}/merged-report-{uuid4()}"
    pages = spark.read.schema(DETAIL_PAGES_SCHEMA).parquet(
        f"{data_dir}/detail_pages.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    call_window = Window.partitionBy("no_pkk")

    if not list_active_versions(spark, output):
        archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
            f"{data_dir}/report_rows.parquet"
        )
        seed_rows = (
            archive.filter((col("layanan") == PILOTAGE_SERVICE) & (col("no_pkk") != ""))
            .withColumn(
                "age",
                row_number().over(
                    call_window.orderBy(desc("exported_at"), desc("row_id"))
                ),
            )
            .filter(col("age") == 1)
            .select(*REPORT_COLUMNS, col("exported_at").alias("as_of"))
        )
        upsert(seed_rows, output, ["no_pkk"], 0)

    merge_number = list_active_versions(spark, output)[-1].number + 1
    existing = read_keyed_table(spark, output, MERGED_REPORT_SCHEMA, ["no_pkk"]).select(
        "no_pkk", "as_of"
    )
    changes = (
        extract_pilotage_rows(filter_usable_pages(pages), verifier_lists)
        .withColumn(
            "age",
            row_number().over(call_window.orderBy(desc("fetched_at"), desc("page_id"))),
        )
        .filter(col("age") == 1)
        .join(existing, "no_pkk", "left")
        .filter(col("as_of").isNull() | (col("fetched_at") > col("as_of")))
        .select(
            *REPORT_COLUMNS,
            col("fetched_at").alias("as_of"),
            when(existing["as_of"].isNull(), "inserted")
            .otherwise("updated")
            .alias("merge_action"),
            lit(merge_number).alias("merge_number"),
        )
    )
    upsert(changes, output, ["no_pkk"], merge_number)
    log.info("Merged the pages into %s", output)

    action = when(col("merge_number") == merge_number, col("merge_action")).otherwise(
        "kept"
    )
    merged = read_keyed_table(spark, output, MERGED_REPORT_SCHEMA, ["no_pkk"])
    return merged.select(*REPORT_COLUMNS, "as_of", action.alias("merge_action"))
