"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.runtime import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to its `component`, the smallest reachable node.

    The smallest node of each component is omitted, and edges with a null endpoint are ignored.
    No task collects a node's adjacency list: minima are partially aggregated within each task and
    materialized before the join, which lets adaptive query execution split skewed partitions
    caused by high-degree nodes.
    """
    oriented_edges = input_edges.where("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(oriented_edges.distinct().withColumn("moved", F.lit(True)))
    while edges.where("moved").count():
        edges = _small_star(_large_star(edges))
    return edges.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = edges.join(
        _min_neighbours(edges), F.col("low") == F.col("node"), "left"
    )
    return materialize(
        joined_df.selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    joined_df = edges.join(_min_neighbours(edges), F.col("high") == F.col("node"))
    updated_edges = joined_df.selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low <> lowest AS moved",
    )
    return materialize(
        updated_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
    )
