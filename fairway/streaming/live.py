"""Streaming jobs that incrementally update stored results as listings, pages and report rows land in the data directory.

Each job stores its checkpoint and result in ``output`` and resumes from there on restart. It processes all available
data, stops and returns the stored result, unless ``every`` sets a trigger interval, such as "1 minute", in which case
it keeps running. A micro-batch reads at most ``batch_files`` files, by default one per core. None of the jobs sets a
watermark: rows arrive up to weeks late and must still be counted.

A run without ``output`` is a trial run in the shared checkpoint directory. It stops after its first micro-batch and
restarts, which verifies that the job can recover from its checkpoint.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    posexplode,
    regexp_extract,
    struct,
    unix_micros,
    unix_seconds,
    when,
    window,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from fairway.functions.call_page import page_services, extract_pilotage_rows, with_title
from fairway.functions.values import SECONDS_PER_DAY, to_utc_date
from fairway.operators.ordered import running_window
from fairway.plans.archive import build_orders
from fairway.plans.listings import parse_listings
from fairway.schema import (
    DETAIL_PAGES_SCHEMA,
    PELINDO_CATEGORY,
    LISTING_FETCHES_SCHEMA,
    PILOTAGE_SERVICE,
    REPORT_ROWS_SCHEMA,
    VERIFIER_LISTS_SCHEMA,
)
from fairway.sources.markup import parse_page_outlines, filter_usable_pages
from fairway.sources.storage import ensure_checkpoint_dir, read_keyed_table, upsert

MICROS_PER_SECOND = 1_000_000

# Approximate maximum size of each staged file when a single-file table is split.
STAGED_FILE_BYTES = 64 * 1024 * 1024

# Number of salt buckets used to partially deduplicate a call number before the final deduplication.
DEDUP_SALT_BUCKETS = 256

# A listed call is overdue if no usable page is fetched for it within this time.
PAGE_DUE_SECONDS = 3_600

# An inactivity gap longer than this ends a crawl session.
SESSION_GAP_SECONDS = 1_800

# Alert thresholds per window: the minimum fetch count, and the minimum failure rate as one failure per N fetches.
ALERT_MIN_FETCHES = 5
ALERT_FETCHES_PER_FAILURE = 5

PAGE_TIMES_SCHEMA = "nomor_pkk string, page_id bigint, fetched_at timestamp, period int"
MATCHES_SCHEMA = """
    listing_id bigint, item_index int, nomor_pkk string, listed_at timestamp, page_id bigint, delay_seconds bigint,
    overdue boolean, period int
"""
DAILY_METRICS_SCHEMA = "port_code string, arrival_day date, n_orders bigint, n_pelindo bigint, gt_total bigint"
COUNTED_CALLS_SCHEMA = f"no_pkk string, exported_at timestamp, row_id bigint, period int, {DAILY_METRICS_SCHEMA}"
SESSIONS_SCHEMA = """
    port_code string, started_at timestamp, ended_at timestamp, n_fetches bigint, n_usable bigint, last_day bigint
"""


def stream_pilotage_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    batch_files: int = 0,
) -> DataFrame:
    """Append the report row of every incoming page that has one, exactly once. Listings are not used."""
    is_trial = output is None
    output = output or f"{ensure_checkpoint_dir(spark)}/live-report-{uuid4()}"
    source_options = _prepare_file_source(
        spark, f"{data_dir}/detail_pages.parquet", output, batch_files
    )
    fetches = (
        spark.readStream.format("parquet")
        .schema(DETAIL_PAGES_SCHEMA)
        .load(**source_options)
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )

    rows = extract_pilotage_rows(filter_usable_pages(fetches), verifier_lists).drop(
        "nomor_pkk"
    )

    writer = rows.writeStream.format("parquet").options(
        path=f"{output}/rows", checkpointLocation=f"{output}/progress"
    )
    _run_stream(writer, every, is_trial)
    return spark.read.schema(rows.schema).parquet(f"{output}/rows")


def stream_current_calls(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    batch_files: int = 0,
) -> DataFrame:
    """Upsert each call's ship and statuses from its latest usable page, even if pages arrive out of order."""
    is_trial = output is None
    output = output or f"{ensure_checkpoint_dir(spark)}/current-calls-{uuid4()}"
    source_options = _prepare_file_source(
        spark, f"{data_dir}/detail_pages.parquet", output, batch_files
    )
    fetches = (
        spark.readStream.format("parquet")
        .schema(DETAIL_PAGES_SCHEMA)
        .load(**source_options)
    )

    arrivals = F.filter("services", lambda service: service["phase"] == "arrival")
    departures = F.filter("services", lambda service: service["phase"] == "departure")
    page = struct(
        "page_id",
        "fetched_at",
        "nama_kapal",
        array_join(arrivals["status"], "; ").alias("arrival_statuses"),
        array_join(departures["status"], "; ").alias("departure_statuses"),
    )
    calls = (
        parse_page_outlines(
            filter_usable_pages(fetches), "nomor_pkk", "page_id", "fetched_at"
        )
        .transform(with_title)
        .withColumn("services", page_services("arrival", "departure"))
        .groupBy("nomor_pkk")
        .agg(
            max_by(page, struct("fetched_at", "page_id")).alias("page"),
            count("*").alias("n_pages"),
        )
        .select("nomor_pkk", "page.*", "n_pages")
    )

    def upsert_calls(changed_calls: DataFrame, batch_id: int) -> None:
        upsert(changed_calls, f"{output}/rows", ["nomor_pkk"], batch_id)

    writer = calls.writeStream.outputMode("update").foreachBatch(upsert_calls)
    _run_stream(
        writer.option("checkpointLocation", f"{output}/progress"), every, is_trial
    )
    return read_keyed_table(
        spark, f"{output}/rows", calls.schema.toDDL(), ["nomor_pkk"]
    )


def stream_new_call_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    batch_files: int = 0,
) -> DataFrame:
    """Append each call number to the fetch queue the first time it appears in any listing."""
    is_trial = output is None
    output = output or f"{ensure_checkpoint_dir(spark)}/fetch-queue-{uuid4()}"
    source_options = _prepare_file_source(
        spark, f"{data_dir}/listing_fetches.parquet", output, batch_files
    )
    fetches = (
        spark.readStream.format("parquet")
        .schema(LISTING_FETCHES_SCHEMA)
        .load(**source_options)
    )

    # Streaming deduplication has no map-side step, so a salted pass runs first to limit skew from hot call numbers.
    queue = (
        parse_listings(fetches)
        .withColumn("nomor_pkk", explode(array_distinct(array_compact("items"))))
        .select(
            "nomor_pkk",
            "listing_id",
            "port_code",
            pmod(xxhash64("listing_id"), DEDUP_SALT_BUCKETS).alias("salt"),
        )
        .dropDuplicates(["nomor_pkk", "salt"])
        .drop("salt")
        .dropDuplicates(["nomor_pkk"])
    )

    writer = queue.writeStream.format("parquet").options(
        path=f"{output}/rows", checkpointLocation=f"{output}/progress"
    )
    _run_stream(writer, every, is_trial)
    return spark.read.schema(queue.schema).parquet(f"{output}/rows")


def stream_listing_page_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    batch_files: int = 0,
) -> DataFrame:
    """Match each listing entry to the first usable page fetched within the next hour, or mark it ``overdue``.

    A stream-stream outer join needs a watermark and would pair every entry of a call with every page of that call.
    Instead, entries and page timestamps are stored, and each micro-batch recomputes matches only for the calls it
    affects. This also corrects an overdue entry when its page was fetched on time but arrived late.
    """
    is_trial = output is None
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output = output or f"{checkpoint_dir}/listing-page-matches-{uuid4()}"
    listing_options = _prepare_file_source(
        spark, f"{data_dir}/listing_fetches.parquet", output, batch_files
    )
    page_options = _prepare_file_source(
        spark, f"{data_dir}/detail_pages.parquet", output, batch_files
    )
    listings = (
        spark.readStream.format("parquet")
        .schema(LISTING_FETCHES_SCHEMA)
        .load(**listing_options)
    )
    fetches = (
        spark.readStream.format("parquet")
        .schema(DETAIL_PAGES_SCHEMA)
        .load(**page_options)
    )
    entry_keys = ["listing_id", "item_index"]

    events = (
        parse_listings(listings)
        .select(
            "listing_id",
            posexplode("items").alias("item_index", "nomor_pkk"),
            "fetched_at",
        )
        .withColumnRenamed("fetched_at", "listed_at")
        .filter(col("nomor_pkk").isNotNull())
        .unionByName(
            filter_usable_pages(fetches).select("nomor_pkk", "page_id", "fetched_at"),
            allowMissingColumns=True,
        )
    )

    def upsert_matches(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        new_entries = batch.filter(col("page_id").isNull()).select(
            *entry_keys, "nomor_pkk", "listed_at"
        )
        new_pages = batch.filter(col("page_id").isNotNull()).select(
            "nomor_pkk", "page_id", "fetched_at"
        )
        read_filters = {
            "before": batch_id,
            "within": _build_period_filter(batch, "nomor_pkk"),
        }
        calls_with_new_pages = new_pages.select("nomor_pkk")
        batch_calls = batch.select("nomor_pkk")
        stored_entries = read_keyed_table(
            spark,
            f"{output}/rows",
            MATCHES_SCHEMA,
            entry_keys,
            matching=calls_with_new_pages,
            **read_filters,
        )
        stored_pages = read_keyed_table(
            spark,
            f"{output}/page-times",
            PAGE_TIMES_SCHEMA,
            ["page_id"],
            matching=batch_calls,
            **read_filters,
        )
        entries = new_entries.unionByName(stored_entries.select(new_entries.columns))
        pages = new_pages.unionByName(stored_pages.drop("period"))

        # In descending time order, the last page preceding an entry is the first one fetched after it. Nulls sort
        # first, so pages precede entries when timestamps tie.
        timeline = entries.unionByName(pages, allowMissingColumns=True).withColumns(
            {
                "time_back": -unix_micros(coalesce("listed_at", "fetched_at")),
                "id_back": -col("page_id"),
            }
        )
        page = when(col("page_id").isNotNull(), struct("page_id", "fetched_at"))
        sort_keys = ["time_back", "listing_id", "item_index", "id_back"]
        delay = (
            unix_micros("next_page.fetched_at") - unix_micros("listed_at")
        ) / MICROS_PER_SECOND
        is_on_time = coalesce(delay <= PAGE_DUE_SECONDS, lit(False))
        matches = (
            running_window(
                timeline, ["nomor_pkk"], sort_keys, previous={"next_page": page}
            )
            .filter(col("listing_id").isNotNull())
            .select(
                *new_entries.columns,
                when(is_on_time, col("next_page.page_id")).alias("page_id"),
                when(is_on_time, floor(delay)).alias("delay_seconds"),
                (~is_on_time).alias("overdue"),
            )
        )
        period = _extract_period("nomor_pkk")
        upsert(
            matches.select("*", period),
            f"{output}/rows",
            entry_keys,
            batch_id,
            order="period",
        )
        upsert(
            new_pages.select("*", period),
            f"{output}/page-times",
            ["page_id"],
            batch_id,
            order="period",
        )

    _run_stream(
        events.writeStream.foreachBatch(upsert_matches).option(
            "checkpointLocation", f"{output}/progress"
        ),
        every,
        is_trial,
    )
    return read_keyed_table(spark, f"{output}/rows", MATCHES_SCHEMA, entry_keys).drop(
        "period"
    )


def stream_daily_share(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    batch_files: int = 0,
) -> DataFrame:
    """Maintain order count, tonnage and share per port and arrival day, counting only each call's latest version.

    Each call's contribution is stored. A newer version retracts that contribution and adds its own, which may fall on
    a different day; a day with no remaining orders is deleted.
    """
    is_trial = output is None
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output = output or f"{checkpoint_dir}/daily-share-{uuid4()}"
    source_options = _prepare_file_source(
        spark, f"{data_dir}/report_rows.parquet", output, batch_files
    )
    archive = (
        spark.readStream.format("parquet")
        .schema(REPORT_ROWS_SCHEMA)
        .load(**source_options)
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    day_keys = ["port_code", "arrival_day"]
    metric_columns = ["n_orders", "n_pelindo", "gt_total"]

    def upsert_daily_metrics(batch: DataFrame, batch_id: int) -> None:
        incoming_calls = (
            build_orders(batch, verifier_lists)
            .select(
                "no_pkk",
                "exported_at",
                "row_id",
                _extract_period("no_pkk"),
                "port_code",
                to_utc_date(col("eta")).alias("arrival_day"),
                lit(1).cast("bigint").alias("n_orders"),
                (col("category") == PELINDO_CATEGORY).cast("bigint").alias("n_pelindo"),
                coalesce("gt", lit(0)).alias("gt_total"),
            )
            .checkpoint()
        )
        version = struct("exported_at", "row_id")
        period_filter = _build_period_filter(incoming_calls, "no_pkk")
        batch_calls = incoming_calls.select("no_pkk")
        stored_calls = read_keyed_table(
            spark,
            f"{output}/calls",
            COUNTED_CALLS_SCHEMA,
            ["no_pkk"],
            before=batch_id,
            within=period_filter,
            matching=batch_calls,
        ).select(
            "no_pkk",
            version.alias("counted_version"),
            struct(*day_keys, *metric_columns).alias("counted"),
        )
        changed_calls = (
            incoming_calls.join(stored_calls, "no_pkk", "left")
            .filter(col("counted").isNull() | (version > col("counted_version")))
            .checkpoint()
        )

        retractions = changed_calls.select("counted.*").withColumns(
            {name: -col(name) for name in metric_columns}
        )
        deltas = (
            changed_calls.select(*day_keys, *metric_columns)
            .unionByName(retractions)
            .dropna(subset=day_keys)
        )
        date_filter = col("arrival_day").between(
            *deltas.agg(F.min("arrival_day"), F.max("arrival_day")).first()
        )
        changed_days = (
            read_keyed_table(
                spark,
                f"{output}/rows",
                DAILY_METRICS_SCHEMA,
                day_keys,
                before=batch_id,
                within=date_filter,
            )
            .unionByName(
                deltas.withColumn("is_new", lit(True)), allowMissingColumns=True
            )
            .groupBy(day_keys)
            .agg(
                *(F.sum(name).alias(name) for name in metric_columns),
                bool_or("is_new").alias("changed"),
            )
            .filter(col("changed"))
            .select(*day_keys, *metric_columns, (col("n_orders") == 0).alias("removed"))
        )
        upsert(changed_days, f"{output}/rows", day_keys, batch_id, order="arrival_day")
        upsert(
            changed_calls.select(incoming_calls.columns),
            f"{output}/calls",
            ["no_pkk"],
            batch_id,
            order="period",
        )

    writer = archive.filter(
        col("layanan") == PILOTAGE_SERVICE
    ).writeStream.foreachBatch(upsert_daily_metrics)
    _run_stream(
        writer.option("checkpointLocation", f"{output}/progress"), every, is_trial
    )
    daily_metrics = read_keyed_table(
        spark, f"{output}/rows", DAILY_METRICS_SCHEMA, day_keys
    )
    return daily_metrics.withColumn("order_share", col("n_pelindo") / col("n_orders"))


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    batch_files: int = 0,
) -> DataFrame:
    """Track the page fetch failure rate over sliding one-hour windows, setting ``alert`` at the alert thresholds."""
    is_trial = output is None
    output = output or f"{ensure_checkpoint_dir(spark)}/fetch-health-{uuid4()}"
    source_options = _prepare_file_source(
        spark, f"{data_dir}/detail_pages.parquet", output, batch_files
    )
    fetches = (
        spark.readStream.format("parquet")
        .schema(DETAIL_PAGES_SCHEMA)
        .load(**source_options)
    )

    is_usable = (col("http_status") == 200) & (col("html") != "")
    n_fetches = col("n_fetches")
    n_failed = col("n_failed")
    windows = (
        fetches.select("fetched_at", "http_status", is_usable.alias("usable"))
        .groupBy(
            window("fetched_at", "1 hour", "15 minutes")["start"].alias("window_start")
        )
        .agg(
            count("*").alias("n_fetches"),
            (count("*") - count_if("usable")).alias("n_failed"),
            count_if(col("http_status") == 429).alias("n_throttled"),
        )
        .withColumn("failure_rate", n_failed / n_fetches)
        .withColumn(
            "alert",
            (n_fetches >= ALERT_MIN_FETCHES)
            & (n_failed * ALERT_FETCHES_PER_FAILURE >= n_fetches),
        )
    )

    def upsert_windows(changed_windows: DataFrame, batch_id: int) -> None:
        upsert(changed_windows, f"{output}/rows", ["window_start"], batch_id)

    writer = windows.writeStream.outputMode("update").foreachBatch(upsert_windows)
    _run_stream(
        writer.option("checkpointLocation", f"{output}/progress"), every, is_trial
    )
    return read_keyed_table(
        spark, f"{output}/rows", windows.schema.toDDL(), ["window_start"]
    )


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    batch_files: int = 0,
) -> DataFrame:
    """Sessionize each port's fetches, starting a new crawl session after a gap of more than 30 minutes.

    Each micro-batch is pre-aggregated into tumbling windows the length of the session gap, so no window can span two
    sessions. The windows are then merged with their ports' stored sessions that extend into the batch's time range. A
    late fetch can therefore merge two sessions, and the work per port is bounded by that range, not by its fetch count.
    """
    is_trial = output is None
    output = output or f"{ensure_checkpoint_dir(spark)}/crawl-sessions-{uuid4()}"
    source_options = _prepare_file_source(
        spark, f"{data_dir}/detail_pages.parquet", output, batch_files
    )
    fetches = (
        spark.readStream.format("parquet")
        .schema(DETAIL_PAGES_SCHEMA)
        .load(**source_options)
    )
    session_keys = ["port_code", "started_at"]

    is_usable = (col("http_status") == 200) & (col("html") != "")
    port_fetches = fetches.filter(col("port_code").isNotNull()).select(
        "port_code", "fetched_at", is_usable.alias("usable")
    )

    def merge_sessions(batch: DataFrame, batch_id: int) -> None:
        intervals = (
            batch.groupBy(
                "port_code", window("fetched_at", f"{SESSION_GAP_SECONDS} seconds")
            )
            .agg(
                F.min("fetched_at").alias("started_at"),
                F.max("fetched_at").alias("ended_at"),
                count("*").alias("n_fetches"),
                count_if("usable").alias("n_usable"),
                lit(True).alias("is_new"),
            )
            .checkpoint()
        )
        # A session's end time never decreases, so if one version passes this filter, all later versions do too.
        min_start_seconds = (
            intervals.agg(F.min(unix_seconds("started_at"))).first()[0] or 0
        )
        date_filter = (
            col("last_day")
            >= (min_start_seconds - SESSION_GAP_SECONDS) // SECONDS_PER_DAY
        )
        ports = intervals.select("port_code")
        stored_sessions = read_keyed_table(
            spark,
            f"{output}/rows",
            SESSIONS_SCHEMA,
            session_keys,
            before=batch_id,
            within=date_filter,
            matching=ports,
        ).drop("last_day")

        # An interval starting within the gap after an earlier one is merged into the session's first and removed.
        port_window = Window.partitionBy("port_code").orderBy("started_at", "is_new")
        previous_max_end = F.max("ended_at").over(
            port_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = (
            unix_micros("started_at") - unix_micros(previous_max_end)
            <= SESSION_GAP_SECONDS * MICROS_PER_SECOND
        )
        session_window = Window.partitionBy("port_code", "session")
        changes = (
            intervals.drop("window")
            .unionByName(stored_sessions.withColumn("is_new", lit(False)))
            .withColumn("removed", coalesce(is_within_gap, lit(False)))
            .withColumn("session", count_if(~col("removed")).over(port_window))
            .withColumns(
                {
                    "ended_at": F.max("ended_at").over(session_window),
                    "n_fetches": F.sum("n_fetches").over(session_window),
                    "n_usable": F.sum("n_usable").over(session_window),
                    "touched": F.max("is_new").over(session_window),
                }
            )
            .filter(col("touched") & ~(col("is_new") & col("removed")))
            .select(
                *stored_sessions.columns,
                floor(unix_seconds("ended_at") / SECONDS_PER_DAY).alias("last_day"),
                "removed",
            )
        )
        upsert(changes, f"{output}/rows", session_keys, batch_id, order="last_day")

    _run_stream(
        port_fetches.writeStream.foreachBatch(merge_sessions).option(
            "checkpointLocation", f"{output}/progress"
        ),
        every,
        is_trial,
    )
    return read_keyed_table(
        spark, f"{output}/rows", SESSIONS_SCHEMA, session_keys
    ).drop("last_day")


def _extract_period(call_number: str) -> Column:
    """Extract the four-digit year and month from a call number, or -1 if absent. Stored calls are sorted by it."""
    digits = regexp_extract(call_number, r"\.([0-9]{4})\.", 1)
    return coalesce(digits.try_cast("int"), lit(-1)).alias("period")


def _build_period_filter(batch: DataFrame, call_number: str) -> Column:
    """Build a predicate that prunes a scan to the months of a batch's calls, usually the latest one or two."""
    return col("period").isin(
        [
            row.period
            for row in batch.select(_extract_period(call_number)).distinct().collect()
        ]
    )


def _prepare_file_source(
    spark: SparkSession, table: str, output: str, batch_files: int
) -> dict:
    """Return the file source options to stream ``table`` in micro-batches of at most ``batch_files`` files.

    A directory is streamed in place. A micro-batch cannot be smaller than a file, so a single-file table is first
    split and staged under ``output``. A stream reads each file only once, so this raises ``ValueError`` if the source
    file has changed since it was staged.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsc.hadoopConfiguration()
    status = (
        hadoop_path(table).getFileSystem(hadoop_conf).getFileStatus(hadoop_path(table))
    )
    parallelism = spark.sparkContext.defaultParallelism
    if status.isFile():
        fs = hadoop_path(output).getFileSystem(hadoop_conf)
        staging_dir = f"{output}/landed-{status.getPath().getName()}"
        staged_path = f"{staging_dir}/{status.getLen()}-{status.getModificationTime()}"
        temp_path = f"{staging_dir}/_draft-{uuid4()}"
        if not fs.exists(hadoop_path(staged_path)):
            if fs.globStatus(hadoop_path(f"{staging_dir}/[0-9]*")):
                raise ValueError(
                    f"{table} has changed since the stream began; land new rows as new files of a folder"
                )
            df = spark.read.parquet(table)
            df.repartition(
                2 * parallelism + status.getLen() // STAGED_FILE_BYTES, df.columns[0]
            ).write.parquet(temp_path)
            if not fs.rename(hadoop_path(temp_path), hadoop_path(staged_path)):
                raise OSError(f"Could not move {temp_path} to {staged_path}")
        table = staged_path
    # By default Spark skips a file that is a week older than the newest one it has seen.
    options = {
        "maxFilesPerTrigger": batch_files or parallelism,
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
    }
    return {"path": table, **options}


def _run_stream(writer: DataStreamWriter, every: str | None, is_trial: bool) -> None:
    """Run a streaming query until all available data is processed, or indefinitely if ``every`` is set.

    A trial run first processes one micro-batch, then stops and restarts the query.
    """
    if is_trial:
        trial_query = writer.trigger(processingTime="1 day").start()
        try:
            while not trial_query.awaitTermination(0.05):
                if trial_query.lastProgress or trial_query.status["message"].startswith(
                    "Waiting"
                ):
                    break
        finally:
            trial_query.stop()
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()
