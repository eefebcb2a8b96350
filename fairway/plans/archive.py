"""Jobs that build the orders table from the report archive and run data quality checks on its rows and labels.

The archive contains every historical export, so a call may appear many times. Its latest row is authoritative.
"""

import logging
import re
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    map_from_arrays,
    min_by,
    nullif,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    struct,
    substring,
    trunc,
    upper,
    when,
)

from fairway.functions.values import (
    CALL_NUMBER_PATTERN,
    WHOLE_NUMBER_PATTERN,
    null_if_missing,
    parse_portal_timestamp,
    to_utc_date,
)
from fairway.schema import (
    EXTRACT_LIST,
    PELINDO_CATEGORY,
    PILOTAGE_SERVICE,
    RELABEL_LIST,
    REPORT_COLUMNS,
    REPORT_ROWS_SCHEMA,
    NON_PELINDO_CATEGORY,
    VERIFIER_LISTS_SCHEMA,
)
from fairway.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

SEARCHED_COLUMNS = ["no_pkk", "ship", "company", "verifier"]


def build_orders(archive: DataFrame, verifier_lists: DataFrame) -> DataFrame:
    """Build one typed pilotage order per call from its latest archive row by ``exported_at`` and ``row_id``.

    Port and kind are parsed from valid call numbers. Missing-value markers and unparseable timestamps and tonnages
    become null. ``category`` is recomputed from the relabel list because the archive's own labels are stale.
    """
    call_number = col("no_pkk")
    kind = when(call_number.startswith("PKK.DN."), "dn").otherwise("ln")
    # Parse before deduplicating: typed rows are cheaper to shuffle, and downstream filters cannot trigger reparsing.
    parsed = archive.filter(
        (col("layanan") == PILOTAGE_SERVICE) & (call_number != "")
    ).select(
        "exported_at",
        "row_id",
        "no_pkk",
        when(
            call_number.rlike(CALL_NUMBER_PATTERN), substring(call_number, 8, 5)
        ).alias("port_code"),
        when(call_number.rlike(CALL_NUMBER_PATTERN), kind).alias("kind"),
        null_if_missing(col("nama_kapal")).alias("ship"),
        null_if_missing(col("nama_perusahaan")).alias("company"),
        null_if_missing(col("jenis_trayek")).alias("route_type"),
        null_if_missing(col("lokasi_sandar")).alias("berth"),
        null_if_missing(col("verifikator")).alias("verifier"),
        null_if_missing(col("nomor_spk")).alias("order_number"),
        parse_portal_timestamp(col("eta")).alias("eta"),
        parse_portal_timestamp(col("etd")).alias("etd"),
        parse_portal_timestamp(col("waktu_spk")).alias("ordered_at"),
        when(col("gt").rlike(WHOLE_NUMBER_PATTERN), col("gt"))
        .cast("bigint")
        .alias("gt"),
    )

    # Spark applies the window limit per input partition before the shuffle, so heavily duplicated calls cause no skew.
    dedup_window = Window.partitionBy("no_pkk").orderBy(
        desc("exported_at"), desc("row_id")
    )
    listed_verifiers = verifier_lists.filter(
        col("list_name") == RELABEL_LIST
    ).distinct()
    return (
        parsed.withColumn("age", row_number().over(dedup_window))
        .filter(col("age") == 1)
        .join(listed_verifiers, "verifier", "left")
        .select(
            *parsed.drop("gt").columns,
            trunc(to_utc_date(col("eta")), "month").alias("order_month"),
            "gt",
            when(col("list_name").isNotNull(), PELINDO_CATEGORY)
            .otherwise(NON_PELINDO_CATEGORY)
            .alias("category"),
        )
    )


def pilotage_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the typed pilotage orders table, one row per call, which feeds the market share and traffic metrics."""
    output = output or f"{ensure_checkpoint_dir(spark)}/pilotage-orders-{uuid4()}"
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )

    orders = build_orders(archive, verifier_lists).drop("exported_at", "row_id")

    orders.write.parquet(output)
    log.info("Saved the orders to %s", output)
    return spark.read.schema(orders.schema).parquet(output)


def order_search(
    spark: SparkSession,
    data_dir: str,
    text: str = "lines",
    page: int = 2,
    page_size: int = 20,
) -> DataFrame:
    """Return one page of orders whose call number, ship, company or verifier contains ``text``, latest ETA first.

    Matching is ASCII case-insensitive. Pages are 1-based, and every row includes the total match count.
    """
    if page < 1 or page_size < 1:
        raise ValueError("The page number and the page size start at 1")
    ensure_checkpoint_dir(spark)
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )

    is_match = greatest(
        *(col(name).rlike(f"(?i){re.escape(text)}") for name in SEARCHED_COLUMNS)
    )
    orders = build_orders(archive, verifier_lists)
    matches = (
        orders.filter(is_match)
        .select(*SEARCHED_COLUMNS, "eta", "category")
        .checkpoint()
    )

    # Each partition keeps only its top page * page_size rows, so the global window numbers only a small result.
    sort_order = [desc_nulls_last("eta"), asc("no_pkk")]
    return (
        matches.orderBy(sort_order)
        .limit(page * page_size)
        .select(row_number().over(Window.orderBy(sort_order)).alias("place"), "*")
        .filter(col("place") > (page - 1) * page_size)
        .withColumn("n_matches", lit(matches.count()).cast("bigint"))
    )


def order_number_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order numbers that appear on several calls, a sign of double counting or of a clerical error."""
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )

    is_pelindo = col("category") == PELINDO_CATEGORY
    return (
        build_orders(archive, verifier_lists)
        .filter(col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            count("*").alias("n_calls"),
            count_distinct("port_code").alias("n_ports"),
            count_distinct("verifier").alias("n_verifiers"),
            F.min("no_pkk").alias("first_call"),
            F.max("no_pkk").alias("last_call"),
            (bool_or(is_pelindo) & bool_or(~is_pelindo)).alias("mixed_category"),
        )
        .filter(col("n_calls") > 1)
    )


def report_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive's columns to detect those that extraction leaves empty or fills with invalid values.

    Reports null, empty and non-empty counts, plus the distinct count, maximum length and mode of non-empty values.
    """
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )

    value, n_rows = col("value"), col("n_rows")
    is_non_empty = value != ""
    profile = (
        archive.select(posexplode(array(REPORT_COLUMNS)).alias("place", "value"))
        .groupBy("place", "value")
        .agg(count("*").alias("n_rows"))
        .groupBy("place")
        .agg(
            F.sum(when(value.isNull(), n_rows)).alias("n_null"),
            F.sum(when(value == "", n_rows)).alias("n_empty"),
            F.sum(when(is_non_empty, n_rows)).alias("n_filled"),
            count_if(is_non_empty).alias("n_distinct"),
            F.max(when(is_non_empty, length(value))).alias("max_length"),
            min_by(value, when(is_non_empty, struct(-n_rows, value))).alias(
                "top_value"
            ),
            F.max(when(is_non_empty, n_rows)).alias("top_count"),
        )
    )
    column_names = spark.tvf.posexplode(lit(REPORT_COLUMNS)).toDF(
        "place", "column_name"
    )
    count_cols = ["n_null", "n_empty", "n_filled", "n_distinct"]
    return (
        column_names.join(profile, "place", "left").drop("place").fillna(0, count_cols)
    )


def report_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Diff the latest report against the snapshot before ``since``, returning the calls ``added`` or ``changed``.

    Calls re-exported with identical values are excluded. Null and ``''`` are treated as equal.
    """
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )

    value_cols = [name for name in REPORT_COLUMNS if name != "no_pkk"]
    version = struct("exported_at", "row_id", *value_cols)
    old, new = col("old"), col("new")
    return (
        archive.filter((col("layanan") == PILOTAGE_SERVICE) & (col("no_pkk") != ""))
        .fillna("", value_cols)
        .groupBy("no_pkk")
        .agg(
            F.max(when(col("exported_at") < since, version)).alias("old"),
            F.max(version).alias("new"),
        )
        .select(
            "no_pkk",
            when(old.isNull(), "added").otherwise("changed").alias("change_kind"),
            concat_ws(
                ",", *(when(old[name] != new[name], name) for name in value_cols)
            ).alias("changed_columns"),
            old["exported_at"].alias("old_exported_at"),
            new["exported_at"].alias("new_exported_at"),
        )
        .filter((col("change_kind") == "added") | (col("changed_columns") != ""))
    )


def relabel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a relabel of the archive, counting the rows for each transition from old label to new label.

    Non-pilotage rows are reported as ``DROPPED``. No output is written.
    """
    ensure_checkpoint_dir(spark)
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )

    listed_verifiers = verifier_lists.filter(
        col("list_name") == RELABEL_LIST
    ).distinct()
    new_label = (
        when(~col("layanan").eqNullSafe(PILOTAGE_SERVICE), "DROPPED")
        .when(col("verifier").isNotNull(), PELINDO_CATEGORY)
        .otherwise(NON_PELINDO_CATEGORY)
    )
    transitions = (
        archive.join(listed_verifiers, col("verifikator") == col("verifier"), "left")
        .groupBy(
            coalesce("kategori_spk", lit("")).alias("old_label"),
            new_label.alias("new_label"),
        )
        .agg(count("*").alias("n_rows"))
        .checkpoint()
    )

    labels = [PELINDO_CATEGORY, NON_PELINDO_CATEGORY, "DROPPED"]
    totals = transitions.agg(
        *(F.sum(when(col("new_label") == label, col("n_rows"))) for label in labels)
    ).first()
    n_pelindo, n_other, n_dropped = (lit(total or 0).cast("bigint") for total in totals)
    return transitions.withColumns(
        {
            "n_new_label": map_from_arrays(
                lit(labels), array(n_pelindo, n_other, n_dropped)
            )[col("new_label")],
            "rows_before": n_pelindo + n_other + n_dropped,
            "rows_after": n_pelindo + n_other,
        }
    )


def verifier_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each pilotage verifier using both lists, reporting disagreements and the number of affected rows."""
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )

    verifier_counts = (
        archive.filter(col("layanan") == PILOTAGE_SERVICE)
        .groupBy(coalesce("verifikator", lit("")).alias("verifier"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct(nullif("no_pkk", lit(""))).alias("n_calls"),
        )
    )
    list_memberships = (
        verifier_lists.filter(col("list_name").isin(EXTRACT_LIST, RELABEL_LIST))
        .groupBy("verifier")
        .agg(collect_set("list_name").alias("lists"))
    )
    extract_label = when(
        array_contains("lists", EXTRACT_LIST), PELINDO_CATEGORY
    ).otherwise(NON_PELINDO_CATEGORY)
    relabel_label = when(
        array_contains("lists", RELABEL_LIST), PELINDO_CATEGORY
    ).otherwise(NON_PELINDO_CATEGORY)
    return verifier_counts.join(list_memberships, "verifier", "full").select(
        "verifier",
        coalesce("n_rows", lit(0)).alias("n_rows"),
        coalesce("n_calls", lit(0)).alias("n_calls"),
        extract_label.alias("extract_label"),
        relabel_label.alias("relabel_label"),
        (extract_label != relabel_label).alias("disagrees"),
    )


def verifier_near_matches(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match unlisted (hence non-Pelindo) pilotage verifiers to the relabel list to find spellings it lacks.

    Names are normalised to uppercase ASCII letters and digits. Only pairs whose lengths differ by at most
    ``max_distance`` are compared, and the Levenshtein computation exits early once it exceeds that threshold.
    """
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )

    listed_verifiers = verifier_lists.filter(
        col("list_name") == RELABEL_LIST
    ).distinct()
    lookup = listed_verifiers.withColumn(
        "entry", upper(regexp_replace("verifier", "[^A-Za-z0-9]+", ""))
    ).withColumn(
        "length",
        explode(
            sequence(length("entry") - max_distance, length("entry") + max_distance)
        ),
    )
    # The explode blocks filter pushdown below the aggregate, so names are normalised per distinct value, not per row.
    normalised_name = upper(regexp_replace("verifikator", "[^A-Za-z0-9]+", ""))
    unlisted_verifiers = (
        archive.filter(col("layanan") == PILOTAGE_SERVICE)
        .groupBy("verifikator")
        .agg(count("*").alias("n_rows"))
        .join(listed_verifiers, col("verifikator") == col("verifier"), "left_anti")
        .withColumn("plain", explode(array(normalised_name)))
        .filter(col("plain") != "")
    )
    return (
        unlisted_verifiers.join(lookup, length("plain") == col("length"))
        .withColumn("distance", levenshtein("plain", "entry", max_distance))
        .filter(col("distance") >= 0)
        .groupBy("verifikator", "n_rows")
        .agg(F.min(struct("distance", "verifier")).alias("nearest"))
        .select(
            "verifikator",
            col("nearest.verifier").alias("suggested"),
            "nearest.distance",
            "n_rows",
        )
    )
