"""Compute connected components of arbitrarily large graphs using iterative joins.

In each iteration, every node selects its smallest neighbour as its parent. Parent edges are
redirected to the grandparent and all other edges to their endpoints' parents, until every component
is a star graph. See Liu and Tarjan, "Simple concurrent labeling algorithms for connected
components" (2019).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.corpus import materialize_step


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``component``, its smallest reachable node.

    The smallest node of each component is omitted. Each iteration is materialized to shared
    storage, so both sides of its joins are stored tables and Spark can split partitions skewed
    by high-degree nodes.
    """
    while True:
        pairs_df = edges_df.toDF("a", "b").filter("a != b")
        canonical_df = pairs_df.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        )
        distinct_edges_df = materialize_step(canonical_df.distinct(), "edges")
        parents_df = materialize_step(_find_parents(distinct_edges_df), "parents")
        if parents_df.filter("n_neighbours > 1").isEmpty():
            return parents_df.select("node", F.col("parent").alias("component"))
        parent_lookup_df = parents_df.select("node", "parent")
        edges_df = (
            distinct_edges_df.join(parent_lookup_df.toDF("high", "above_high"), "high")
            .join(parent_lookup_df.toDF("low", "above_low"), "low", "left")
            .selectExpr(
                "if(low = above_high, high, above_high)", "coalesce(above_low, low)"
            )
        )


def _find_parents(edges_df: DataFrame) -> DataFrame:
    """Return the smallest neighbour and degree of each node that has a smaller neighbour."""
    bidirectional_df = edges_df.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    return (
        bidirectional_df.groupBy("node")
        .agg(F.min("neighbour").alias("parent"), F.count("*").alias("n_neighbours"))
        .filter("parent < node")
    )
