"""Connected components of a graph held in Spark.

Alternating star contraction: each round links every node to the smallest
neighbour it can see, first from the larger neighbours' side, then from the
smaller ones', until the edges form stars whose centres are the smallest
nodes. The number of rounds grows with the logarithm of a component's length.
Only minima are gathered per node, so a node with very many neighbours is
reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivewatch.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")
    ).select("e.a", "e.b")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it sees."""
    seen = _both_ways(edges)
    lowest = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return seen.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    others = edges.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``: the smallest node it is connected to.

    Both ends are of one orderable type. Loops and repeated edges are allowed;
    edges with a null end are left out. An empty graph gives an empty result.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = cut_lineage(edges.where("a is not null and b is not null and a != b").select(high, low).distinct())
    before, now = None, _fingerprint(edges)
    while now != before and now[0]:
        edges = cut_lineage(_small_star(_large_star(edges)))
        before, now = now, _fingerprint(edges)
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )
