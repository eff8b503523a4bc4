"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoflow.llm.common import durable


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge `u, v` with `m`, the least of `u` and its neighbours (combined before the shuffle)."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("node"), F.least("u", "m").alias("m"))
    return edges.join(least, F.col("u") == F.col("node")).drop("node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, root` for every node of the undirected edges `u, v`; `root` is the least node reached.

    Each round links all larger neighbours of a node to its least neighbour, then all smaller ones, until
    every component is a star. The number of rounds grows with the logarithm of a component's diameter.
    Rounds are checkpointed, so a lost executor costs one round at most. Loops and repeated edges are
    ignored; an empty table gives an empty result.
    """
    edges = durable(edges.select("u", "v").where("u <> v").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        near = _with_least(large)
        small = near.select("u", F.col("m").alias("v")).union(near.select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = durable(small.where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.union(stars.select("root", "root").distinct())
