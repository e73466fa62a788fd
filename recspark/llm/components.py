"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.llm.common import saved


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: each node hands its smallest neighbour to its larger (or to its smaller) neighbours."""
    if larger:
        ends = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    else:
        ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = ends.join(low, "a")
    if larger:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            low.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def components(edges: DataFrame, name: str = "links") -> DataFrame:
    """Return ``(node, component)`` for every node of the links ``(a, b)``; component is its smallest node.

    Alternates two star steps until no link changes. Each step moves as many rows as there are links, a hub's
    links are only ever summed up by a grouped minimum, and every round is written to shared storage.
    """
    edges = saved(edges.where("a <> b").select("a", "b"), name)
    before = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = mark
        edges = saved(_star(_star(edges, True), False), name)
