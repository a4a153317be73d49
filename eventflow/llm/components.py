"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.interim import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of edges (a, b) with the smallest node it is connected to: (node, component).

    Each round links every node's neighbours to the smallest of them, first the greater ones,
    then the smaller ones and the node, until all edges lead straight to a component's smallest node. That
    takes about the logarithm of the longest path, and no round has more edges than the input. Rounds
    are written to the work folder. Loops and repeated edges change nothing.
    """
    both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    now = written(both, "edges")
    state = _fingerprint(now)
    while True:
        mirrored = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = mirrored.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = mirrored.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        below = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(below, "a").select(F.explode(F.array("a", "b")).alias("a"), "low").where("a > low").distinct()
        now = written(small.select("a", F.col("low").alias("b")), "edges")
        before, state = state, _fingerprint(now)
        if state == before:
            break
    smallest = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(smallest)


def _fingerprint(edges: DataFrame) -> tuple:
    """Number and order-free checksum of the edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head())
