"""Skew-tolerant running totals, previous values and exact percentiles.

A standard window processes each group in a single task, which fails when one ship, company or call has a third of the
rows. Both functions split each group into buckets, compute within each bucket, and combine the per-bucket aggregates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from fairway.functions.values import SECONDS_PER_DAY
from fairway.sources.storage import ensure_checkpoint_dir


def running_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add cumulative columns per group of ``keys``, sorted ascending by ``order_by``, which should have no ties.

    Each ``totals`` expression must be non-null and yields a running sum up to and including the current row. Each
    ``previous`` expression yields its last non-null value before the current row.

    Rows are range-partitioned into slices of roughly equal size, so a large group is spread across many tasks.
    """
    totals, previous = totals or {}, previous or {}
    ensure_checkpoint_dir(df.sparkSession)
    # Every plan resamples the range boundaries; checkpoint so that both branches below see the same slices.
    sliced = (
        df.repartitionByRange(*keys, *order_by)
        .withColumn("slice", spark_partition_id())
        .checkpoint()
    )

    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    cumulative_frame, preceding_frame = (
        slice_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    slice_results = sliced.withColumns(
        {name: F.sum(value).over(cumulative_frame) for name, value in totals.items()}
        | {
            name: last(value, ignorenulls=True).over(preceding_frame)
            for name, value in previous.items()
        }
    )
    if sliced.rdd.getNumPartitions() <= 1:
        return slice_results.drop("slice")

    sort_key = struct(*order_by)
    slice_aggregates = sliced.groupBy(*keys, "slice").agg(
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(
            max_by(value, when(value.isNotNull(), sort_key)).alias(name)
            for name, value in previous.items()
        ),
    )
    # A struct join key makes the comparison null-safe.
    join_key = struct(*keys, "slice")
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryovers = slice_aggregates.select(
        join_key.alias("part"),
        count("*").over(preceding_slices).alias("n_earlier"),
        struct(
            *(F.sum(name).over(preceding_slices).alias(name) for name in totals),
            *(
                last(name, ignorenulls=True).over(preceding_slices).alias(name)
                for name in previous
            ),
        ).alias("carried"),
    ).filter(col("n_earlier") > 0)

    # Only a slice's first group can start in an earlier slice, so the broadcast has at most one row per slice.
    carryover = col("carried")
    return (
        slice_results.join(broadcast(carryovers), join_key == col("part"), "left")
        .withColumns(
            {name: col(name) + coalesce(carryover[name], lit(0)) for name in totals}
            | {name: coalesce(name, carryover[name]) for name in previous}
        )
        .drop("slice", "part", "n_earlier", "carried")
    )


def duration_statistics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute summary statistics of the nullable integer column ``seconds``, grouped by non-null ``keys``.

    Returns ``n_rows``, ``n_timed`` and, over non-null durations, ``mean_seconds``, ``median_seconds``, ``p90_seconds``
    and ``max_seconds``. Percentile ``p`` is the value at ascending rank ``ceil(p * n / 100)``, with no interpolation.

    Spark's built-in exact percentile buffers a group's values in one task. This builds a histogram instead, then runs
    one window over the seconds within each day bucket and another over the buckets, so neither grows with row count.
    """
    ensure_checkpoint_dir(df.sparkSession)
    seconds = col("seconds")
    n_timed = col("n_timed")
    histogram = (
        df.groupBy(*keys, "seconds")
        .agg(count("*").alias("n_rows"), count("seconds").alias("n_timed"))
        .withColumn("days", coalesce(floor(seconds / SECONDS_PER_DAY), lit(0)))
        .checkpoint()
    )

    group_window = Window.partitionBy(*keys)
    rank_offsets = (
        histogram.groupBy(*keys, "days")
        .agg(F.sum(n_timed).alias("n_timed"))
        .select(
            *keys,
            "days",
            (F.sum(n_timed).over(group_window.orderBy("days")) - n_timed).alias(
                "n_shorter"
            ),
            F.sum(n_timed).over(group_window).alias("n_in_group"),
        )
    )
    last_rank = col("n_shorter") + F.sum(n_timed).over(
        Window.partitionBy(*keys, "days").orderBy("seconds")
    )
    ranked = histogram.join(rank_offsets, [*keys, "days"]).withColumn(
        "last_rank", last_rank
    )

    return ranked.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(n_timed).alias("n_timed"),
        try_divide(F.sum(seconds.cast("double") * n_timed), F.sum(n_timed)).alias(
            "mean_seconds"
        ),
        F.min(when(col("last_rank") * 100 >= col("n_in_group") * 50, seconds)).alias(
            "median_seconds"
        ),
        F.min(when(col("last_rank") * 100 >= col("n_in_group") * 90, seconds)).alias(
            "p90_seconds"
        ),
        F.max(seconds).alias("max_seconds"),
    )
