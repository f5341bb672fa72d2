"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shrinkfit.llm.workspace import Workspace


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``doc_id, component_id`` for every node of the edge list ``a, b`` except each component's smallest.

    Edges are rewired to smaller nodes until every component is a star, which takes a number of iterations
    logarithmic in the component size. Minima are partially aggregated before the shuffle, and the edges of a
    high-degree node are joined to a single minimum row, so Spark can split the skewed partition.
    """
    edges = workspace.store(
        input_edges.where("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
    )
    while not _has_converged(edges):
        edges = workspace.store(_small_star(workspace.store(_large_star(edges))))
    return edges.selectExpr("high AS doc_id", "low AS component_id")


def _min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return (
        edges.groupBy(col("high").alias(key_alias))
        .agg(F.min("low").alias("lowest"))
        .hint("rebalance")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = edges.join(_min_neighbours(edges, "high"), "high")
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_high)")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees_df.where("is_high = 1 AND degree > 1").count() == 0
