"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskmart.session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked with the smallest of it and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select("b", F.col("least").alias("a")).where("a <> b").distinct().select("a", "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked with the smallest of these."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("least").alias("a"), "b")
    return moved.union(least.select(F.col("least").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected `edges` (a, b): root is the smallest node reachable.

    The edges turn into stars around the roots in a number of steps that grows with
    the logarithm of their count. No task ever holds a node's neighbours."""
    shared_dir(edges.sparkSession)
    edges = edges.where("a <> b").select("a", "b")
    state = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == state:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(edges.select("a", "a").distinct())
        state = now
