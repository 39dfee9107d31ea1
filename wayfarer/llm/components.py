"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.session import ensure_checkpoint_dir


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """For every node of `pairs` (node, other), the smallest of it and its others."""
    return pairs.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    `links` has columns a and b.  Links are rewired in turns to the smallest
    neighbour among all neighbours and among the smaller ones, which ends with a
    star around each component's smallest node after about as many turns as the
    logarithm of the longest path.  Each turn is checkpointed, so a lost executor
    costs one turn at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    edges = edges.filter("node > other").distinct().checkpoint()
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if mark == before:
            return edges.select("node", F.col("other").alias("component")).union(
                edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            )
        before = mark
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        wide = both.join(_to_smallest(both), "node").filter("other > node")
        wide = wide.select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        near = wide.join(_to_smallest(wide), "node")
        edges = (
            near.select(F.col("other").alias("node"), F.col("low").alias("other"))
            .union(near.select("node", F.col("low").alias("other")))
            .filter("node > other")
            .distinct()
            .checkpoint()
        )
