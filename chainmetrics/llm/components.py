"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmetrics.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``edges`` has two long columns ``a`` and ``b``; loops, repeated edges and nulls are
    ignored. ``component`` is the smallest node reachable. Each round points nodes at the
    smallest neighbour they know of, first upwards and then downwards, until every edge ends in
    the root of its component; the rounds grow with the logarithm of the longest path.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    edges = edges.where("a != b").select(high.alias("a"), low.alias("b")).distinct()
    edges = stored(edges, "components")
    while not _all_point_at_roots(edges):
        edges = stored(_point_down(_point_up(edges)), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _all_point_at_roots(edges: DataFrame) -> bool:
    """Whether each node has one edge down and no target has an edge down itself."""
    several = edges.groupBy("a").count().where("count > 1").select("a")
    inner = edges.join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a")
    return several.unionByName(inner).isEmpty()


def _point_up(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    linked = both.where("b > a").join(smallest, "a")
    return linked.select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _point_down(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(smallest, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("root").alias("b"))).distinct()
