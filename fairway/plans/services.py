"""Jobs for port call services: arrival permits, pilotage, towage and departure clearance.

Services are always ordered by their position on the page, never by timestamp. If a ``store`` of parsed pages is given,
jobs read from it instead of parsing the raw markup.
"""

import logging
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    get,
    inline,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    unix_seconds,
    when,
)

from fairway.functions.call_page import (
    SERVICE_FIELDS,
    fact_tables,
    page_services,
    with_particulars,
    with_schedule,
    with_title,
)
from fairway.functions.values import parse_portal_timestamp
from fairway.operators.ordered import duration_statistics, running_window
from fairway.schema import (
    ARRIVAL_TYPE,
    DEPARTURE_SERVICES,
    DEPARTURE_TYPE,
    EXTRACT_LIST,
    PELINDO_CATEGORY,
    PILOTAGE_SERVICE,
    REPORT_COLUMNS,
    NON_PELINDO_CATEGORY,
    TONNAGES_KEY,
    VERIFIER_LISTS_SCHEMA,
)
from fairway.sources.markup import FETCH_KEYS, newest_per_call
from fairway.sources.page_store import read_outlines
from fairway.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

# Service code substring that identifies work orders, such as pilotage and towage.
WORK_ORDER_MARKER = "SPK"

# Call-level report columns, shared by all rows from the same page.
CALL_COLUMNS = REPORT_COLUMNS[: REPORT_COLUMNS.index("tipe")]


def service_records(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return one row per service on each usable page, with its phase and its nine fields as strings."""
    return read_outlines(spark, data_dir, store, "page_id").select(
        "page_id", inline(page_services())
    )


def phase_summary(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Summarize each usable page's arrival and departure phases: statuses in order and the first service's fields."""
    first_service = get("in_phase", 0)
    return (
        read_outlines(spark, data_dir, store, "page_id")
        .select("page_id", page_services("arrival", "departure").alias("services"))
        .withColumn("phase", explode(lit(["arrival", "departure"])))
        .withColumn(
            "in_phase",
            F.filter("services", lambda service: service["phase"] == col("phase")),
        )
        .select(
            "page_id",
            "phase",
            size("in_phase").alias("n_services"),
            array_join("in_phase.status", "; ").alias("statuses"),
            *(
                coalesce(first_service[name], lit("")).alias(name)
                for name in SERVICE_FIELDS
                if name != "status"
            ),
        )
    )


def service_unpivot(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Unpivot each page that has a title into report rows for all services, not just pilotage.

    The arrival and departure phases produce one row each, filled from the phase's first service or blank if it has
    none. Every other service produces its own row. The order number and time are set only for work orders that have a
    document number.
    """
    calls = (
        read_outlines(spark, data_dir, store, "page_id")
        .transform(with_title)
        .filter(col("title").isNotNull())
        .withColumn("facts", fact_tables())
        .transform(with_schedule)
        .transform(with_particulars, TONNAGES_KEY)
        .select("page_id", *CALL_COLUMNS, page_services().alias("services"))
    )
    first_arrival = get(
        F.filter("services", lambda service: service["phase"] == "arrival"), 0
    )
    first_departure = get(
        F.filter("services", lambda service: service["phase"] == "departure"), 0
    )
    other_services = F.filter("services", lambda service: service["phase"] == "other")
    reported_services = concat(array(first_arrival, first_departure), other_services)

    row_type = when(col("row_index") == 0, ARRIVAL_TYPE).when(
        col("row_index") == 1, DEPARTURE_TYPE
    )
    is_numbered_order = col("layanan").contains(WORK_ORDER_MARKER) & (
        col("nomor_produk") != ""
    )
    return (
        calls.select(
            "page_id",
            *CALL_COLUMNS,
            posexplode(reported_services).alias("row_index", "service"),
        )
        .select("*", "service.*")
        .fillna("", SERVICE_FIELDS)
        .select(
            "page_id",
            "row_index",
            *CALL_COLUMNS,
            row_type.otherwise(col("layanan")).alias("tipe"),
            "layanan",
            "verifikator",
            "nomor_produk",
            "lokasi_sandar",
            when(is_numbered_order, col("nomor_produk"))
            .otherwise("")
            .alias("nomor_spk"),
            when(is_numbered_order, col("waktu_permohonan"))
            .otherwise("")
            .alias("waktu_spk"),
        )
    )


def all_pilotage_services(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return every pilotage service on each call's latest page, provided that page has a title.

    ``in_report`` flags the service included in the report. The rest are omitted from the report because another
    departure service precedes them.
    """
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )

    listed_verifiers = verifier_lists.filter(
        col("list_name") == EXTRACT_LIST
    ).distinct()
    departures = transform(
        page_services("departure"),
        lambda service, index: service.withField("place", index),
    )
    pilotage = F.filter(
        departures, lambda service: service["layanan"] == PILOTAGE_SERVICE
    )
    return (
        read_outlines(spark, data_dir, store, *FETCH_KEYS)
        .transform(with_title)
        .select(*FETCH_KEYS, when(col("title").isNotNull(), pilotage).alias("pilotage"))
        .transform(newest_per_call)
        .select("nomor_pkk", "page_id", inline("pilotage"))
        .join(listed_verifiers, col("verifikator") == col("verifier"), "left")
        .select(
            "nomor_pkk",
            "service_index",
            "page_id",
            "status",
            "verifikator",
            col("nomor_produk").alias("nomor_spk"),
            when(col("nomor_produk") != "", col("waktu_permohonan"))
            .otherwise("")
            .alias("waktu_spk"),
            when(col("verifier").isNotNull(), PELINDO_CATEGORY)
            .otherwise(NON_PELINDO_CATEGORY)
            .alias("kategori_spk"),
            (col("place") == 0).alias("in_report"),
        )
    )


def hidden_pilotage_by_port(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count piloted calls missing from the report per port, and show the effect on the listed operator's share.

    Each call is counted once, using the first pilotage service on its latest page, provided that page has a title.
    ``reported_share`` covers only the calls in the report, while ``full_share`` covers all piloted calls.
    """
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )

    listed_verifiers = verifier_lists.filter(
        col("list_name") == EXTRACT_LIST
    ).distinct()
    first_pilotage = get(
        F.filter("departures", lambda service: service["layanan"] == PILOTAGE_SERVICE),
        0,
    )
    in_report = get("departures", 0)["layanan"] == PILOTAGE_SERVICE
    is_listed = col("verifier").isNotNull().cast("int")
    return (
        read_outlines(spark, data_dir, store, *FETCH_KEYS, "port_code")
        .transform(with_title)
        .withColumn(
            "departures", when(col("title").isNotNull(), page_services("departure"))
        )
        .withColumns(
            {"in_report": in_report, "verifikator": first_pilotage["verifikator"]}
        )
        .transform(newest_per_call)
        .filter(col("verifikator").isNotNull())
        .join(listed_verifiers, col("verifikator") == col("verifier"), "left")
        .groupBy(coalesce("port_code", lit("")).alias("port_code"))
        .agg(
            count("*").alias("n_piloted"),
            count_if(~col("in_report")).alias("n_hidden"),
            avg(when(col("in_report"), is_listed)).alias("reported_share"),
            avg(is_listed).alias("full_share"),
        )
    )


def service_status_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Write the status history of each call's services as an SCD Type 2 table.

    Only the first row per service code on each page is used. Consecutive fetches with the same status form one version,
    which is valid until the next version starts.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output = output or f"{checkpoint_dir}/status-history-{uuid4()}"
    service_keys = ["nomor_pkk", "layanan"]
    fetch_order = ["fetched_at", "page_id"]

    def get_first_row(code: Column) -> Column:
        return element_at(
            "services", array_position("services.layanan", code).cast("int")
        )

    # Range partitioning samples its input before the shuffle, so checkpoint to avoid parsing every page twice.
    observations = (
        read_outlines(spark, data_dir, store, "nomor_pkk", *fetch_order)
        .withColumn("services", page_services())
        .select(
            "nomor_pkk",
            *fetch_order,
            inline(transform(array_distinct("services.layanan"), get_first_row)),
        )
        .select(*service_keys, *fetch_order, "status")
        .checkpoint()
    )
    is_change = ~col("status").eqNullSafe(col("status_before"))
    lagged = running_window(
        observations,
        service_keys,
        fetch_order,
        previous={"status_before": col("status")},
    )
    versioned = running_window(
        lagged, service_keys, fetch_order, totals={"n_changes": is_change.cast("int")}
    )

    # Each observation belongs to one version. A status change emits an extra row to close the previous version.
    closing_flags = when(
        is_change & (col("n_changes") > 1), lit([False, True])
    ).otherwise(lit([False]))
    is_closing_row = col("ends")
    is_observation = ~col("ends")
    history = (
        versioned.withColumn("ends", explode(closing_flags))
        .groupBy(
            *service_keys,
            (col("n_changes") - is_closing_row.cast("int"))
            .cast("int")
            .alias("version_no"),
        )
        .agg(
            F.max(when(is_observation, col("status"))).alias("status"),
            F.min(when(is_observation, col("fetched_at"))).alias("valid_from"),
            F.min(when(is_closing_row, col("fetched_at"))).alias("valid_to"),
            count_if(is_observation).alias("n_observations"),
        )
    )

    history.write.parquet(output)
    log.info("Saved the status history to %s", output)
    return spark.read.schema(history.schema).parquet(output)


def service_approval_times(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute approval time statistics by port and service type, using each call's latest page.

    A duration is included only if both timestamps parse and the approval is not earlier than the request.
    """

    def compute_wait(service: Column) -> Column:
        requested_at = parse_portal_timestamp(service["waktu_permohonan"])
        approved_at = parse_portal_timestamp(service["waktu_persetujuan"])
        wait_seconds = unix_seconds(approved_at) - unix_seconds(requested_at)
        return struct(service["layanan"].alias("layanan"), wait_seconds.alias("wait"))

    wait_times = (
        read_outlines(spark, data_dir, store, *FETCH_KEYS, "port_code")
        .withColumn("services", transform(page_services(), compute_wait))
        .transform(newest_per_call)
        .select(coalesce("port_code", lit("")).alias("port_code"), inline("services"))
        .withColumn("seconds", when(col("wait") >= 0, col("wait")))
    )
    statistics = duration_statistics(wait_times, ["port_code", "layanan"])
    return statistics.withColumnRenamed("n_rows", "n_services").drop("max_seconds")


def service_sequence_variants(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count calls per sequence of arrival and departure services, and rank the sequences by frequency.

    ``hides_pilotage`` flags sequences whose pilotage the report omits because another departure service comes first.
    """
    ensure_checkpoint_dir(spark)

    variants = (
        read_outlines(spark, data_dir, store, *FETCH_KEYS)
        .withColumn(
            "service_path",
            array_join(page_services("arrival", "departure")["layanan"], ">"),
        )
        .transform(newest_per_call)
        .groupBy("service_path")
        .agg(count("*").alias("n_calls"))
        .checkpoint()
    )
    total_calls = variants.agg(F.sum("n_calls")).first()[0]

    # Sequences with the same call count share a rank, so ranking needs only one row per distinct count.
    ties = variants.groupBy("n_calls").agg(count("*").alias("n_tied"))
    ties = ties.withColumns({"ranking": lit(1), "rarity": -col("n_calls")})
    ranks = running_window(
        ties, ["ranking"], ["rarity"], totals={"n_at_least": col("n_tied")}
    )

    departures = F.filter(
        split("service_path", ">"), lambda code: code.isin(DEPARTURE_SERVICES)
    )
    return variants.join(ranks, "n_calls").select(
        "service_path",
        "n_calls",
        (col("n_calls") / lit(total_calls)).alias("call_share"),
        (col("n_at_least") - col("n_tied") + 1).cast("int").alias("path_rank"),
        (array_position(departures, PILOTAGE_SERVICE) > 1).alias("hides_pilotage"),
    )
