"""Jobs that use sketches, filters and samples to compute frequently requested metrics at low cost.

Orders are built from the archive unless ``stored_orders`` points to a table written by ``pilotage_orders``.
"""

import logging
import math
from collections.abc import Sequence
from fractions import Fraction
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from fairway.operators.ordered import running_window
from fairway.plans.archive import build_orders
from fairway.schema import REPORT_ROWS_SCHEMA, VERIFIER_LISTS_SCHEMA
from fairway.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

# 2**14 registers (about 8 KB) give distinct counts a standard error of 0.8%.
SHIP_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Number of intermediate groups for merging per-partition sketches, so that no single task merges them all.
MERGE_GROUPS = 256


def approx_distinct_ships(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored_orders: str | None = None,
) -> DataFrame:
    """Write a HyperLogLog sketch of the ships per port and month, and estimate distinct counts from the sketches.

    The sketches are mergeable, so the same table provides estimates per port and month, per port and overall.
    """
    output = output or f"{ensure_checkpoint_dir(spark)}/ship-sketches-{uuid4()}"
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

    sketches = (
        orders.dropna(subset=["ship", "port_code", "order_month"])
        .groupBy("port_code", "order_month")
        .agg(
            count("*").alias("n_orders"),
            hll_sketch_agg("ship", SHIP_SKETCH_BITS).alias("ships"),
        )
    )
    sketches.write.parquet(output)
    log.info("Saved the ship sketches to %s", output)

    stored = spark.read.schema(sketches.schema).parquet(output)
    metrics = [
        coalesce(F.sum("n_orders"), lit(0)).alias("n_orders"),
        hll_sketch_estimate(hll_union_agg("ships")).alias("approx_ships"),
    ]
    per_month = (
        stored.groupBy("port_code", "order_month")
        .agg(*metrics)
        .withColumn("grain", lit("port_month"))
    )
    per_port = (
        stored.groupBy("port_code").agg(*metrics).withColumn("grain", lit("port"))
    )
    overall = stored.agg(*metrics).withColumn("grain", lit("all"))
    return (
        per_month.unionByName(per_port, allowMissingColumns=True)
        .unionByName(overall, allowMissingColumns=True)
        .select("grain", "port_code", "order_month", "n_orders", "approx_ships")
    )


def approx_tonnage_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (10, 25, 50, 90, 99),
    stored_orders: str | None = None,
) -> DataFrame:
    """Estimate gross tonnage percentiles per port and category, excluding unknown tonnages."""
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

    quantiles = percentile_approx(
        "gt", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        orders.filter(col("port_code").isNotNull() & (col("gt") > 0))
        .groupBy("port_code", "category")
        .agg(
            count("*").alias("n_orders"),
            map_from_arrays(lit(list(percents)), quantiles).alias("quantiles"),
        )
        .select("*", explode("quantiles").alias("pct", "approx_gt"))
        .select("port_code", "category", "pct", "n_orders", "approx_gt")
    )


def approx_heavy_companies(
    spark: SparkSession, data_dir: str, share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find heavy hitters: companies with at least ``share`` of the archive rows that have a company name.

    Uses a fixed-size sketch in a single pass. Counts are never underestimated and are overestimated by at most a tenth
    of that share, so there are no false negatives and any false positive is within that margin of the threshold.
    """
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )

    # A frequent-items sketch with m slots has an error of at most 3.5 / m of the total row count.
    max_error = share / 10
    n_slots = lit(math.ceil(Fraction(7, 2) / max_error))
    max_companies = lit(math.ceil(1 / (share - max_error)))

    partial_sketches = (
        archive.filter(col("nama_perusahaan") != "")
        .withColumn("merge_group", pmod(spark_partition_id(), MERGE_GROUPS))
        .groupBy("merge_group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("nama_perusahaan"), n_slots
            ).alias("sketch"),
            count("*").alias("n_rows"),
        )
    )
    # Spark cannot combine an empty set of sketches; a constant grouping key skips the combine on empty input.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), n_slots).alias("sketch"),
        F.sum("n_rows").alias("n_total"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), max_companies)
    company_counts = merged_sketch.select(
        inline(top_k).alias("company", "approx_rows"), "n_total"
    )
    return company_counts.filter(
        col("approx_rows") * share.denominator >= col("n_total") * share.numerator
    )


def approx_shared_fleets(
    spark: SparkSession,
    data_dir: str,
    threshold: Fraction = Fraction(2, 5),
    min_ships: int = 3,
    stored_orders: str | None = None,
) -> DataFrame:
    """Find company pairs whose fleets' Jaccard similarity is at least ``threshold``, a sign of affiliates or aliases.

    Uses the prefix and positional filtering of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
    (2008), which has no false negatives. With each fleet sorted by ascending ship frequency, two similar fleets must
    share a ship in their prefixes. Ships handled by many companies sort last and so generate no candidate pairs.
    A fleet is never collected into a single row.
    """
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

    def is_similar(n_shared: Column, combined_size: Column) -> Column:
        return (
            n_shared * threshold.denominator
            >= (combined_size - n_shared) * threshold.numerator
        )

    fleets = orders.select("company", "ship").dropna().distinct().checkpoint()
    fleet_sizes = (
        fleets.groupBy("company")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_ships)
    )
    shared_ships = (
        fleets.groupBy("ship")
        .agg(count("*").alias("n_companies"))
        .filter(col("n_companies") > 1)
    )

    # AQE splits a skewed ship or company partition only if the other side is not already partitioned by the join key.
    eligible_ships = (
        fleets.join(shared_ships.hint("rebalance"), "ship")
        .join(fleet_sizes.hint("rebalance"), "company")
        .withColumn("rarity", -col("n_companies"))
    )
    # ``left_over`` is the suffix length: the current ship plus all more frequent ships in its fleet.
    ranked = (
        running_window(
            eligible_ships,
            ["company"],
            ["rarity", "ship"],
            totals={"left_over": lit(1)},
        )
        .select("ship", "company", "size", "left_over")
        .checkpoint()
    )
    small = ranked.toDF("ship", "small", "small_size", "small_left_over")
    large = ranked.toDF("ship", "large", "large_size", "large_left_over")

    # Generate candidate (smaller, larger) fleet pairs whose prefixes match early enough to still reach the threshold.
    combined_size = col("small_size") + col("large_size")
    small_prefixes = small.filter(
        is_similar(col("small_left_over"), 2 * col("small_size"))
    )
    large_prefixes = large.filter(
        is_similar(col("large_left_over"), col("large_size") + col("large_left_over"))
    )
    candidates = (
        small_prefixes.join(large_prefixes, "ship")
        .filter(struct("small_size", "small") < struct("large_size", "large"))
        .filter(is_similar(col("small_size"), combined_size))
        .groupBy("small", "large", combined_size.alias("both_sizes"))
        .agg(
            (count("*") - 1).alias("n_earlier"),
            F.min("small_left_over").alias("small_tail"),
            F.min("large_left_over").alias("large_tail"),
        )
        .filter(
            is_similar(
                col("n_earlier") + least("small_tail", "large_tail"), col("both_sizes")
            )
        )
    )

    # Verify candidates by counting the overlap from the last prefix match onward, scanning only the smaller fleet.
    return (
        candidates.join(small, "small")
        .filter(col("small_left_over") <= col("small_tail"))
        .join(large, ["large", "ship"], "left_semi")
        .groupBy("small", "large", "both_sizes")
        .agg((F.max("n_earlier") + count("*")).alias("n_shared"))
        .filter(is_similar(col("n_shared"), col("both_sizes")))
        .select(
            least("small", "large").alias("company_a"),
            greatest("small", "large").alias("company_b"),
            "n_shared",
            (col("n_shared") / (col("both_sizes") - col("n_shared"))).alias("jaccard"),
        )
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 20,
    seed: int = 1,
    stored_orders: str | None = None,
) -> DataFrame:
    """Draw a stratified sample of ``size`` orders per port and category for manual label checks against the portal.

    Selects the orders with the smallest seeded hash of their call number, so the sample is deterministic and
    independent of row order. ``weight`` is the number of orders that each sampled row represents.
    """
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
    stratum_cols = ["port_code", "category"]

    orders = (
        orders.filter(col("port_code").isNotNull())
        .select("no_pkk", *stratum_cols, "verifier")
        .checkpoint()
    )
    stratum_sizes = orders.groupBy(stratum_cols).agg(count("*").alias("stratum_size"))

    # Spark applies the window limit per partition before the shuffle, so no task has to process an entire stratum.
    sample_window = Window.partitionBy(stratum_cols).orderBy(
        xxhash64(lit(seed), "no_pkk"), "no_pkk"
    )
    return (
        orders.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= size)
        .join(stratum_sizes, stratum_cols)
        .select("no_pkk", *stratum_cols, "verifier", "stratum_size")
        .withColumn("weight", col("stratum_size") / least("stratum_size", lit(size)))
    )
