"""Traffic jobs for piloted ships: port stays, berth occupancy, overlapping calls and the route network.

An order has a stay if its departure is strictly after its arrival. Stays are half-open intervals, ``[eta, etd)``, so a
stay that ends exactly when another starts does not overlap it.

Jobs build orders from the archive unless ``stored_orders`` points to a table written by ``pilotage_orders``.
"""

from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from fairway.functions.values import SECONDS_PER_DAY
from fairway.operators.ordered import duration_statistics, running_window
from fairway.plans.archive import build_orders
from fairway.schema import REPORT_ROWS_SCHEMA, VERIFIER_LISTS_SCHEMA
from fairway.sources.storage import ensure_checkpoint_dir

ROUTE_KEYS = ["from_port", "to_port"]

# Overlapping stays are joined by block. To limit skew, a stay with many blocks is split across tasks by segment.
STAYS_PER_BLOCK = 32
BLOCKS_PER_SEGMENT = 256

# PageRank iterations to run in one query plan before materializing the scores and checking for convergence.
ITERATIONS_PER_PLAN = 8


def port_stay_stats(
    spark: SparkSession, data_dir: str, stored_orders: str | None = None
) -> DataFrame:
    """Compute the mean, exact percentiles and maximum of piloted ships' stay durations by port and category."""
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

    stays = orders.filter(col("port_code").isNotNull()).withColumn(
        "seconds",
        when(col("etd") > col("eta"), unix_seconds("etd") - unix_seconds("eta")),
    )
    statistics = duration_statistics(stays, ["port_code", "category"])
    return statistics.withColumnsRenamed({"n_rows": "n_orders", "n_timed": "n_stays"})


def pilotage_notice_times(
    spark: SparkSession, data_dir: str, stored_orders: str | None = None
) -> DataFrame:
    """Compute order-to-departure lead time statistics by port and category, for planning pilot shifts.

    A lead time is included only if both timestamps are present and the order was placed at or before the ETD.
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

    lead_time = unix_seconds("etd") - unix_seconds("ordered_at")
    orders = orders.filter(col("port_code").isNotNull()).withColumn(
        "seconds", when(lead_time >= 0, lead_time)
    )
    return duration_statistics(orders, ["port_code", "category"]).withColumnRenamed(
        "n_rows", "n_orders"
    )


def berth_peak_occupancy(
    spark: SparkSession, data_dir: str, stored_orders: str | None = None
) -> DataFrame:
    """Compute each berth's peak scheduled occupancy, when the peak first occurs, and the total time occupied.

    Occupancy is the running total of arrivals minus departures, pre-aggregated per second. One window runs within each
    day and another across days, so window partition sizes do not grow with the number of orders.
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
    berth_keys = ["port_code", "berth"]
    second = col("second")
    change = col("change")
    n_ships = col("n_ships")

    arrival = unix_seconds("eta")
    departure = unix_seconds("etd")
    changes = (
        orders.dropna(subset=berth_keys)
        .filter(col("etd") > col("eta"))
        .withColumn("second", explode(array(arrival, departure)))
        .groupBy(*berth_keys, "second")
        .agg(
            F.sum(when(second == arrival, 1).otherwise(-1)).alias("change"),
            count_if(second == arrival).alias("n_arrivals"),
            F.sum(departure - second).alias("stay_seconds"),
        )
        .withColumn("day", floor(second / SECONDS_PER_DAY))
        .checkpoint()
    )

    day_offsets = (
        changes.groupBy(*berth_keys, "day")
        .agg(F.sum(change).alias("change"))
        .withColumn(
            "overnight",
            F.sum(change).over(Window.partitionBy(berth_keys).orderBy("day")) - change,
        )
        .drop("change")
    )
    intraday_sum = F.sum(change).over(
        Window.partitionBy(*berth_keys, "day").orderBy(second)
    )
    occupancy = changes.join(day_offsets, [*berth_keys, "day"]).withColumn(
        "n_ships", col("overnight") + intraday_sum
    )

    # Total occupied time is the sum of the busy intervals' end times minus the sum of their start times.
    signed_boundary = when(n_ships == 0, second).when(n_ships == change, -second)
    return occupancy.groupBy(berth_keys).agg(
        F.sum("n_arrivals").alias("n_stays"),
        F.max(n_ships).alias("peak_ships"),
        timestamp_seconds(min_by(second, struct(-n_ships, second))).alias("peak_at"),
        F.sum(signed_boundary).alias("busy_seconds"),
        F.sum("stay_seconds").alias("ship_seconds"),
    )


def overlapping_ship_calls(
    spark: SparkSession, data_dir: str, stored_orders: str | None = None
) -> DataFrame:
    """Find all pairs of overlapping calls for the same ship, which suggest incorrect dates or ships sharing a name.

    Each ship's stays are numbered by arrival, so a stay overlaps all later ones up to the last that starts before it
    ends. A range join on those numbers scales with the output size rather than quadratically with a ship's calls.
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

    # Departures sort before arrivals on timestamp ties, so adjacent stays do not count as overlapping.
    events = orders.filter(col("ship").isNotNull() & (col("etd") > col("eta"))).select(
        "ship",
        "no_pkk",
        "port_code",
        posexplode(array("etd", "eta")).alias("arrives", "at"),
    )
    stays = (
        running_window(
            events,
            ["ship"],
            ["at", "arrives", "no_pkk"],
            totals={"n_arrived": col("arrives")},
        )
        .groupBy("ship", "no_pkk", "port_code")
        .agg(
            F.min("at").alias("eta"),
            F.max("at").alias("etd"),
            F.min("n_arrived").alias("number"),
            F.max("n_arrived").alias("last_partner"),
        )
        .checkpoint()
    )

    first_block = floor((col("number") + 1) / STAYS_PER_BLOCK)
    last_block = floor(col("last_partner") / STAYS_PER_BLOCK)
    segment_end = least(col("stretch") + BLOCKS_PER_SEGMENT - 1, last_block)
    # Set the partition count explicitly, or AQE would coalesce these partitions before the explode.
    first_calls = (
        stays.filter(col("last_partner") > col("number"))
        .withColumn(
            "stretch",
            explode(sequence(first_block, last_block, lit(BLOCKS_PER_SEGMENT))),
        )
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "no_pkk", "stretch"
        )
        .withColumn("block", explode(sequence("stretch", segment_end)))
        .alias("first")
    )
    second_calls = stays.withColumn(
        "block", floor(col("number") / STAYS_PER_BLOCK)
    ).alias("second")
    overlap = unix_seconds(least("first.etd", "second.etd")) - unix_seconds(
        "second.eta"
    )
    return (
        first_calls.join(second_calls, ["ship", "block"])
        .filter(
            col("second.number").between(
                col("first.number") + 1, col("first.last_partner")
            )
        )
        .select(
            col("first.no_pkk").alias("first_call"),
            col("second.no_pkk").alias("second_call"),
            "ship",
            overlap.alias("overlap_seconds"),
            (col("first.port_code") == col("second.port_code")).alias("same_port"),
        )
    )


def build_ship_legs(orders: DataFrame) -> DataFrame:
    """Build a leg for each pair of a ship's consecutive orders at different ports, with transit time in ``seconds``.

    The transit time is null unless the departure from the origin is strictly before the arrival at the destination.
    """
    calls = orders.select("ship", "no_pkk", "port_code", "eta", "etd").dropna(
        subset=["ship", "port_code", "eta"]
    )
    lagged = running_window(
        calls,
        ["ship"],
        ["eta", "no_pkk"],
        previous={"before": struct("port_code", "etd")},
    )
    transit_seconds = unix_seconds("eta") - unix_seconds("before.etd")
    return lagged.filter(col("before.port_code") != col("port_code")).select(
        col("before.port_code").alias("from_port"),
        col("port_code").alias("to_port"),
        "ship",
        when(transit_seconds > 0, transit_seconds).alias("seconds"),
    )


def port_flows(
    spark: SparkSession, data_dir: str, stored_orders: str | None = None
) -> DataFrame:
    """Compute the leg count, distinct ship count and median transit time for each origin-destination pair."""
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

    legs = build_ship_legs(orders).checkpoint()
    ship_counts = legs.groupBy(ROUTE_KEYS).agg(count_distinct("ship").alias("n_ships"))
    return (
        duration_statistics(legs, ROUTE_KEYS)
        .join(ship_counts, ROUTE_KEYS)
        .select(
            *ROUTE_KEYS,
            col("n_rows").alias("n_legs"),
            "n_ships",
            "n_timed",
            "median_seconds",
        )
    )


def port_rank(
    spark: SparkSession,
    data_dir: str,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    stored_orders: str | None = None,
) -> DataFrame:
    """Compute each port's PageRank in the ship movement graph, weighted by leg count. Scores sum to 1.

    Dangling nodes (ports with no outgoing legs) distribute their score uniformly, as teleportation does. The scores
    are therefore proportional to the solution of ``visits = 1 + damping * inflow``. Each iteration propagates visits
    along the edges with a join, until the L1 change in the scores falls below ``tolerance``.
    """
    work_dir = f"{ensure_checkpoint_dir(spark)}/port-rank-{uuid4()}"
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

    edges = (
        build_ship_legs(orders).groupBy(ROUTE_KEYS).agg(F.count("*").alias("n_legs"))
    )
    edges = edges.checkpoint()
    ports = (
        edges.select(
            "n_legs", posexplode(array(ROUTE_KEYS)).alias("inward", "port_code")
        )
        .groupBy("port_code")
        .agg(
            F.sum(col("n_legs") * col("inward")).alias("legs_in"),
            F.sum(col("n_legs") * (1 - col("inward"))).alias("legs_out"),
        )
        .checkpoint()
    )
    n_ports = ports.count()
    weight = damping * col("n_legs") / col("legs_out")
    weights = edges.join(ports, col("from_port") == col("port_code")).select(
        *ROUTE_KEYS, weight.alias("amount")
    )
    # Writing to Parquet truncates the lineage and, unlike a checkpoint, gives Spark accurate size statistics.
    weights.write.parquet(f"{work_dir}/moves")
    weights = (
        spark.read.schema(weights.schema)
        .parquet(f"{work_dir}/moves")
        .withColumnRenamed("from_port", "port_code")
    )
    teleports = ports.select("port_code", lit(1.0).alias("visits"))

    previous = ports.withColumn("visits", lit(1 / (1 - damping)))
    for batch_index in count():
        visits = previous
        for _ in range(ITERATIONS_PER_PLAN):
            inflow = visits.join(weights, "port_code").select(
                "to_port", col("amount") * col("visits")
            )
            visits = (
                teleports.union(inflow)
                .groupBy("port_code")
                .agg(F.sum("visits").alias("visits"))
            )
        current = visits.join(
            previous.withColumnRenamed("visits", "before"), "port_code"
        )
        current.write.parquet(f"{work_dir}/{batch_index}")
        current = spark.read.schema(current.schema).parquet(f"{work_dir}/{batch_index}")
        total, outflow, l1_delta = current.agg(
            F.sum("visits"),
            F.sum(when(col("legs_out") > 0, damping * col("visits"))),
            F.sum(F.abs(col("visits") - col("before"))),
        ).first()
        if not n_ports or l1_delta < tolerance * total:
            return current.select(
                "port_code",
                (col("visits") / lit(total)).alias("score"),
                "legs_in",
                "legs_out",
            )
        # At the fixed point, total visits minus outflow equals the port count. Rescale to match for faster convergence.
        previous = current.withColumn(
            "visits", col("visits") * n_ports / (total - outflow)
        ).drop("before")


def port_fastest_routes(
    spark: SparkSession, data_dir: str, stored_orders: str | None = None
) -> DataFrame:
    """Compute the shortest path over observed legs from each port to every other reachable port.

    Edges are weighted by median transit time, excluding time at intermediate ports. Ties are broken by fewest hops.
    Each iteration extends only the routes improved by the previous one.
    """
    work_dir = f"{ensure_checkpoint_dir(spark)}/fastest-routes-{uuid4()}"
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

    timed_legs = build_ship_legs(orders).filter(col("seconds").isNotNull())
    edges = duration_statistics(timed_legs, ROUTE_KEYS).select(
        *ROUTE_KEYS,
        col("median_seconds").alias("total_seconds"),
        lit(1).alias("n_hops"),
    )
    # Writing to Parquet truncates the lineage and, unlike a checkpoint, gives Spark accurate size statistics.
    edges.write.parquet(f"{work_dir}/1")
    routes = edges = spark.read.schema(edges.schema).parquet(f"{work_dir}/1")
    next_hops = edges.select(
        col("from_port").alias("via"),
        "to_port",
        col("total_seconds").alias("onward_seconds"),
    )

    for n_hops in count(2):
        extended_routes = (
            routes.filter(col("n_hops") == n_hops - 1)
            .withColumnRenamed("to_port", "via")
            .join(next_hops, "via")
            .filter(col("from_port") != col("to_port"))
            .select(
                *ROUTE_KEYS, col("total_seconds") + col("onward_seconds"), lit(n_hops)
            )
        )
        (
            routes.union(extended_routes)
            .groupBy(ROUTE_KEYS)
            .agg(F.min(struct("total_seconds", "n_hops")).alias("best"))
            .select(*ROUTE_KEYS, "best.*")
            .write.parquet(f"{work_dir}/{n_hops}")
        )
        routes = spark.read.schema(edges.schema).parquet(f"{work_dir}/{n_hops}")
        if routes.filter(col("n_hops") == n_hops).isEmpty():
            break
    return routes.join(
        edges.select(*ROUTE_KEYS, col("total_seconds").alias("direct_seconds")),
        ROUTE_KEYS,
        "left",
    )
