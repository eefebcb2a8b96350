"""Jobs that feed the market dashboard: Pelindo's pilotage market share and customer metrics.

All jobs count orders, deduplicated to one per call, so duplicate and superseded archive rows do not affect the results.
Names are matched exactly, and null tonnage is treated as 0.

Each job builds orders from the archive, unless ``stored_orders`` points to a table written by ``pilotage_orders``.
"""

import logging
import string
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    lag,
    lead,
    lit,
    min_by,
    months_between,
    row_number,
    sequence,
    struct,
    translate,
    try_divide,
    when,
    year,
)

from fairway.operators.ordered import running_window
from fairway.plans.archive import build_orders, verifier_near_matches
from fairway.plans.identity import company_master_resolution
from fairway.schema import (
    PELINDO_CATEGORY,
    PORTS_SCHEMA,
    REPORT_ROWS_SCHEMA,
    NON_PELINDO_CATEGORY,
    VERIFIER_LISTS_SCHEMA,
    ALL_MONTHS,
)
from fairway.sources.csv_files import CSV_WRITE_OPTIONS
from fairway.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)


def share_by_port_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored_orders: str | None = None,
) -> DataFrame:
    """Write Pelindo's share of orders and tonnage by port and month as CSV for the dashboard."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output = output or f"{checkpoint_dir}/monthly-share-{uuid4()}"
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    orders = (
        spark.read.parquet(stored_orders)
        if stored_orders
        else build_orders(archive, verifier_lists)
    )
    ports = spark.read.schema(PORTS_SCHEMA).parquet(f"{data_dir}/ports.parquet")

    is_pelindo = col("category") == PELINDO_CATEGORY
    shares = (
        orders.dropna(subset=["port_code", "order_month"])
        .fillna(0, "gt")
        .groupBy("port_code", "order_month")
        .agg(
            F.count("*").alias("n_orders"),
            count_if(is_pelindo).alias("n_pelindo"),
            F.sum("gt").alias("gt_total"),
            F.sum(when(is_pelindo, col("gt")).otherwise(0)).alias("gt_pelindo"),
        )
        .join(ports, "port_code", "left")
        .select(
            "port_code",
            "order_month",
            "port_name",
            "n_orders",
            "n_pelindo",
            "gt_total",
            "gt_pelindo",
        )
        .withColumn("order_share", col("n_pelindo") / col("n_orders"))
        .withColumn("gt_share", try_divide("gt_pelindo", "gt_total"))
        .checkpoint()
    )

    shares.write.options(**CSV_WRITE_OPTIONS).csv(output)
    log.info("Saved the monthly shares to %s", output)
    return shares


def share_cube(
    spark: SparkSession, data_dir: str, stored_orders: str | None = None
) -> DataFrame:
    """Pre-aggregate order count, distinct ships and market share in a cube over sea area, kind and year.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up dimensions (4 = sea area, 2 = kind, 1 = year). It
    distinguishes subtotals from null dimension values.
    """
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    orders = (
        spark.read.parquet(stored_orders)
        if stored_orders
        else build_orders(archive, verifier_lists)
    )
    ports = spark.read.schema(PORTS_SCHEMA).parquet(f"{data_dir}/ports.parquet")

    # The cube expands each row into eight, so pre-aggregate to one row per ship and dimension combination.
    per_ship = (
        orders.join(ports, "port_code", "left")
        .fillna(0, "gt")
        .groupBy("sea_area", "kind", year("order_month").alias("order_year"), "ship")
        .agg(
            F.count("*").alias("n_orders"),
            count_if(col("category") == PELINDO_CATEGORY).alias("n_pelindo"),
            F.sum("gt").alias("gt_total"),
        )
    )
    return (
        per_ship.cube("sea_area", "kind", "order_year")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("n_orders").alias("n_orders"),
            F.sum("n_pelindo").alias("n_pelindo"),
            count_distinct("ship").alias("n_ships"),
            F.sum("gt_total").alias("gt_total"),
        )
        .select(
            "rolled_up",
            "sea_area",
            "kind",
            "order_year",
            "n_orders",
            "n_pelindo",
            "n_ships",
            "gt_total",
        )
        .withColumn("order_share", col("n_pelindo") / col("n_orders"))
    )


def share_trend(
    spark: SparkSession, data_dir: str, stored_orders: str | None = None
) -> DataFrame:
    """Build a gap-filled monthly share series per port, with rolling three-month, year-to-date and prior-year shares.

    Each share is computed from the period's order counts rather than by averaging monthly shares, and is null if there
    are no orders. The windows process one row per calendar month, regardless of a port's order volume.
    """
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    orders = (
        spark.read.parquet(stored_orders)
        if stored_orders
        else build_orders(archive, verifier_lists)
    )
    port_window = Window.partitionBy("port_code").orderBy("order_month")

    active_months = (
        orders.dropna(subset=["port_code", "order_month"])
        .groupBy("port_code", "order_month")
        .agg(
            F.count("*").alias("n_orders"),
            count_if(col("category") == PELINDO_CATEGORY).alias("n_pelindo"),
        )
    )

    # Fill the gaps between active months with zero-count rows.
    months_to_next = months_between(
        lead("order_month").over(port_window), "order_month"
    ).cast("int")
    monthly_series = (
        active_months.withColumn("n_months", coalesce(months_to_next, lit(1)))
        .withColumn("later", explode(sequence(lit(0), col("n_months") - 1)))
        .select(
            "port_code",
            add_months("order_month", "later").alias("order_month"),
            when(col("later") == 0, col("n_orders")).otherwise(0).alias("n_orders"),
            when(col("later") == 0, col("n_pelindo")).otherwise(0).alias("n_pelindo"),
        )
    )

    rolling_window = port_window.rowsBetween(-2, 0)
    ytd_window = Window.partitionBy("port_code", year("order_month")).orderBy(
        "order_month"
    )
    month_share = try_divide("n_pelindo", "n_orders")
    return monthly_series.select(
        "port_code",
        "order_month",
        "n_orders",
        F.sum("n_orders").over(ytd_window).alias("ytd_orders"),
        month_share.alias("month_share"),
        try_divide(
            F.sum("n_pelindo").over(rolling_window),
            F.sum("n_orders").over(rolling_window),
        ).alias("rolling_share"),
        try_divide(
            F.sum("n_pelindo").over(ytd_window), F.sum("n_orders").over(ytd_window)
        ).alias("ytd_share"),
        lag(month_share, 12).over(port_window).alias("year_ago_share"),
    )


def share_by_size_and_route(
    spark: SparkSession, data_dir: str, stored_orders: str | None = None
) -> DataFrame:
    """Compute Pelindo's market share by ship size and route type, and each segment's fraction of all orders."""
    ensure_checkpoint_dir(spark)
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    orders = (
        spark.read.parquet(stored_orders)
        if stored_orders
        else build_orders(archive, verifier_lists)
    )

    size_class = (
        when(col("gt") >= 10_000, "very_large")
        .when(col("gt") >= 3_000, "large")
        .when(col("gt") >= 500, "medium")
        .when(col("gt") > 0, "small")
        .otherwise("unknown")
    )
    route = coalesce(
        translate("route_type", string.ascii_lowercase, string.ascii_uppercase),
        lit("UNKNOWN"),
    )
    segments = (
        orders.groupBy(size_class.alias("size_class"), route.alias("route"))
        .agg(
            F.count("*").alias("n_orders"),
            count_if(col("category") == PELINDO_CATEGORY).alias("n_pelindo"),
        )
        .checkpoint()
    )
    total_orders = segments.agg(F.sum("n_orders")).first()[0]
    return segments.withColumns(
        {
            "order_share": col("n_pelindo") / col("n_orders"),
            "segment_weight": col("n_orders") / lit(total_orders),
        }
    )


def share_with_misspellings(
    spark: SparkSession, data_dir: str, stored_orders: str | None = None
) -> DataFrame:
    """Compute Pelindo's share per port, both as labelled and including fuzzy matches to the verifier list."""
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    orders = (
        spark.read.parquet(stored_orders)
        if stored_orders
        else build_orders(archive, verifier_lists)
    )
    near_matches = verifier_near_matches(spark, data_dir)

    # Aggregate before the join to avoid skew from high-volume verifiers.
    per_verifier = (
        orders.filter(col("port_code").isNotNull())
        .groupBy("port_code", "verifier", "category")
        .agg(F.count("*").alias("n_own"))
    )
    return (
        per_verifier.join(near_matches, col("verifier") == col("verifikator"), "left")
        .groupBy("port_code")
        .agg(
            F.sum("n_own").alias("n_orders"),
            F.sum(
                when(col("category") == PELINDO_CATEGORY, col("n_own")).otherwise(0)
            ).alias("n_pelindo"),
            F.sum(when(col("suggested").isNotNull(), col("n_own")).otherwise(0)).alias(
                "n_misspelt"
            ),
        )
        .withColumn("order_share", col("n_pelindo") / col("n_orders"))
        .withColumn(
            "corrected_share", (col("n_pelindo") + col("n_misspelt")) / col("n_orders")
        )
    )


def share_by_customer(
    spark: SparkSession, data_dir: str, stored_orders: str | None = None
) -> DataFrame:
    """Compute Pelindo's share per customer, grouping name variants under their master company."""
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    orders = (
        spark.read.parquet(stored_orders)
        if stored_orders
        else build_orders(archive, verifier_lists)
    )
    company_mapping = company_master_resolution(spark, data_dir).select(
        "company", "master_company"
    )

    per_spelling = (
        orders.filter(col("company").isNotNull())
        .fillna(0, "gt")
        .groupBy("company")
        .agg(
            F.count("*").alias("n_orders"),
            count_if(col("category") == PELINDO_CATEGORY).alias("n_pelindo"),
            F.sum("gt").alias("gt_total"),
        )
    )
    return (
        per_spelling.join(company_mapping, "company", "left")
        .groupBy(coalesce("master_company", "company").alias("customer"))
        .agg(
            F.count("*").alias("n_spellings"),
            F.sum("n_orders").alias("n_orders"),
            F.sum("n_pelindo").alias("n_pelindo"),
            F.sum("gt_total").alias("gt_total"),
        )
        .withColumn("order_share", col("n_pelindo") / col("n_orders"))
    )


def port_concentration(
    spark: SparkSession, data_dir: str, stored_orders: str | None = None
) -> DataFrame:
    """Compute the Herfindahl-Hirschman index (HHI) and the leading pilotage operator for each port and year.

    All Pelindo name variants count as one operator; every other verifier counts as a separate operator.
    """
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    orders = (
        spark.read.parquet(stored_orders)
        if stored_orders
        else build_orders(archive, verifier_lists)
    )

    operator = when(col("category") == PELINDO_CATEGORY, PELINDO_CATEGORY).otherwise(
        col("verifier")
    )
    per_operator = (
        orders.dropna(subset=["port_code", "order_month", "verifier"])
        .groupBy(
            "port_code",
            year("order_month").alias("order_year"),
            operator.alias("operator"),
        )
        .agg(F.count("*").alias("n_own"))
    )
    operator_orders = col("n_own")
    total_orders = F.sum("n_own")
    return per_operator.groupBy("port_code", "order_year").agg(
        total_orders.alias("n_orders"),
        F.count("*").alias("n_operators"),
        (F.sum(operator_orders**2) / total_orders**2).alias("hhi"),
        min_by("operator", struct(-operator_orders, "operator")).alias("leader"),
        (F.max(operator_orders) / total_orders).alias("leader_share"),
    )


def top_rival_customers(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    stored_orders: str | None = None,
) -> DataFrame:
    """Return the top ``count`` companies per port, ranked by orders placed with competitors, then by their tonnage."""
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    orders = (
        spark.read.parquet(stored_orders)
        if stored_orders
        else build_orders(archive, verifier_lists)
    )

    is_competitor = col("category") == NON_PELINDO_CATEGORY
    companies = (
        orders.dropna(subset=["port_code", "company"])
        .fillna(0, "gt")
        .groupBy("port_code", "company")
        .agg(
            count_if(is_competitor).alias("n_rival"),
            F.sum(when(is_competitor, col("gt"))).alias("gt_rival"),
            F.count("*").alias("n_orders"),
        )
    )
    # Spark applies the rank limit per partition before the shuffle, so no single task sorts all of a port's companies.
    rank_window = Window.partitionBy("port_code").orderBy(
        desc("n_rival"), desc("gt_rival"), "company"
    )
    return (
        companies.filter(col("n_rival") > 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .select("port_code", "place", "company", "n_rival", "gt_rival", "n_orders")
        .withColumn("rival_share", col("n_rival") / col("n_orders"))
    )


def operator_switches(
    spark: SparkSession, data_dir: str, stored_orders: str | None = None
) -> DataFrame:
    """Find the orders where a company switches to or from Pelindo within a port.

    Each switch is labelled ``won`` or ``lost``. ``streak_before`` is the length of the order streak that it ends.
    """
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    orders = (
        spark.read.parquet(stored_orders)
        if stored_orders
        else build_orders(archive, verifier_lists)
    )
    key_cols = ["company", "port_code"]

    orders = orders.select(
        "no_pkk",
        *key_cols,
        "eta",
        (col("category") == PELINDO_CATEGORY).alias("listed"),
    ).dropna()
    sequenced_orders = running_window(
        orders,
        key_cols,
        ["eta", "no_pkk"],
        totals={"number": lit(1)},
        previous={"listed_before": col("listed"), "previous_no_pkk": col("no_pkk")},
    )
    switches = sequenced_orders.filter(col("listed") != col("listed_before"))
    return running_window(
        switches, key_cols, ["number"], previous={"last_switch": col("number")}
    ).select(
        "no_pkk",
        *key_cols,
        "eta",
        when(col("listed"), "won").otherwise("lost").alias("direction"),
        "previous_no_pkk",
        (col("number") - coalesce("last_switch", lit(1))).alias("streak_before"),
    )


def company_cohorts(
    spark: SparkSession, data_dir: str, stored_orders: str | None = None
) -> DataFrame:
    """Compute monthly retention for cohorts of companies, grouped by the month of their first Pelindo order."""
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    orders = (
        spark.read.parquet(stored_orders)
        if stored_orders
        else build_orders(archive, verifier_lists)
    )

    # collect_set is bounded by the number of calendar months, so it stays small even for high-volume customers.
    cohort_activity = (
        orders.filter(col("category") == PELINDO_CATEGORY)
        .dropna(subset=["company", "order_month"])
        .groupBy("company")
        .agg(collect_set("order_month").alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("n_active"))
    )
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "n_active",
        (col("n_active") / cohort_size).alias("retention"),
    )


def company_month_table(
    spark: SparkSession, data_dir: str, stored_orders: str | None = None
) -> DataFrame:
    """Pivot order counts by company, year and category, with one column for each of the twelve months."""
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    orders = (
        spark.read.parquet(stored_orders)
        if stored_orders
        else build_orders(archive, verifier_lists)
    )

    return (
        orders.filter(col("order_month").isNotNull())
        .fillna({"company": "", "gt": 0})
        .groupBy("company", year("order_month").alias("order_year"), "category")
        .agg(
            *(
                count_if(F.month("order_month") == month).alias(f"m{month:02d}")
                for month in ALL_MONTHS
            ),
            F.count("*").alias("n_orders"),
            F.sum("gt").alias("gt_total"),
        )
    )
