"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlog.llm.tables import stored


def _star(edges: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them and it.

    ``upward`` relinks the larger neighbours, else the smaller ones with the node itself.
    """
    both = edges.union(edges.select("b", "a")) if upward else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = both.join(least, "a")
    if upward:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``edges`` (columns ``a, b``); a component is its smallest node.

    Alternating large-star and small-star steps: every step is an aggregation
    and a join, whose skewed keys adaptive execution splits, and the number of
    rounds grows with the logarithm of the graph's size. Self links and
    repeated links are allowed; nodes without another node are left out.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        edges = stored(_star(_star(edges, True), False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b")).distinct())
        before = now
