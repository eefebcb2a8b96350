"""Distributed connected components for graphs of any size and topology."""

from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    least,
    when,
)

from fairway.sources.storage import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, identified by the component's smallest node (the root).

    ``edges`` has ``source`` and ``target`` columns. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, long chains converge in few
    iterations, and a node's neighbours are only aggregated to their minimum, never collected into a list.
    """
    spark = edges.sparkSession
    work_dir = f"{ensure_checkpoint_dir(spark)}/components-{uuid4()}"
    for iteration in count():
        canonical_edges = (
            edges.filter(col("source") != col("target"))
            .select(
                greatest("source", "target").alias("high"),
                least("source", "target").alias("low"),
            )
            .distinct()
        )
        # Writing to Parquet truncates the lineage and, unlike a checkpoint, gives Spark accurate size statistics.
        canonical_edges.write.parquet(f"{work_dir}/{iteration}")
        canonical_edges = spark.read.schema(canonical_edges.schema).parquet(
            f"{work_dir}/{iteration}"
        )

        # The graph has converged to stars once every node with a lower neighbour has no other neighbours.
        unconverged_nodes = (
            canonical_edges.withColumn("node", explode(array("high", "low")))
            .groupBy("node")
            .agg(
                F.count("*").alias("n_neighbours"),
                bool_or(col("node") == col("high")).alias("has_lower"),
            )
            .filter(col("has_lower") & (col("n_neighbours") > 1))
        )
        if unconverged_nodes.isEmpty():
            break

        # Large-star: link each node's higher neighbours to its lowest one. Rebalancing lets Spark split skewed keys.
        min_neighbours = (
            canonical_edges.groupBy(col("high").alias("node"))
            .agg(F.min("low").alias("lowest"))
            .hint("rebalance")
        )
        canonical_edges = (
            canonical_edges.join(min_neighbours, col("low") == col("node"), "left")
            .select("high", coalesce("lowest", "low").alias("low"))
            .checkpoint()
        )
        # Small-star: link each node and its other lower neighbours to its lowest neighbour.
        min_neighbours = (
            canonical_edges.groupBy("high")
            .agg(F.min("low").alias("target"))
            .hint("rebalance")
        )
        new_source = when(col("low") == col("target"), col("high")).otherwise(
            col("low")
        )
        edges = canonical_edges.join(min_neighbours, "high").select(
            new_source.alias("source"), "target"
        )
    return canonical_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )
