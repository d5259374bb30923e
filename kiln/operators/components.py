"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.sources.workspace import freeze


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge to another: the smallest node
    it can reach. ``edges`` holds pairs of longs in its first two columns.

    Each round hangs every node's larger neighbours, then its smaller ones, on the
    smallest node near it, until all components are stars. Rounds grow with the
    logarithm of the longest path, and no task or driver sees a whole component.
    Every round is written to the shared folder, so a lost executor costs one round.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = freeze(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    state = None
    while state != (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        both = edges.union(edges.select("b", "a"))
        near = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(near, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = freeze(smaller.union(lowest).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
