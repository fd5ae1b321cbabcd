"""Connected components of an edge table by alternating large-star and small-star steps.

Each step lets a node hand its neighbours over to the smallest node it knows.
A large-star step rewires the larger neighbours, a small-star step the smaller
ones; when neither changes the edges, every node points at the smallest node
of its component.  The number of steps grows with the logarithm of the longest
path, not with the path itself, and each step shuffles only narrow pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.session import checkpoint_root


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node that has an edge to another node.

    `component` is the smallest node reachable.  Edges have no direction;
    repeated edges, self loops and edges with a null end add nothing.
    """
    checkpoint_root(edges.sparkSession)
    high, low = F.greatest(left, right).alias("node"), F.least(left, right).alias("other")
    pairs = (
        edges.filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .select(high, low)
        .distinct()
        .checkpoint()
    )
    mark = _mark(pairs)
    while True:
        pairs = _small_star(_large_star(pairs)).checkpoint()
        now = _mark(pairs)
        if now == mark:
            return pairs.select("node", F.col("other").alias("component"))
        mark = now


def _large_star(pairs: DataFrame) -> DataFrame:
    """Every neighbour above a node moves to the smallest of the node and its neighbours."""
    both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
    smallest = both.groupBy("node").agg(F.min("other").alias("root"))
    return (
        both.join(smallest, "node")
        .filter(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("node", "root").alias("other"))
        .distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Every neighbour below a node, and the node itself, moves to the smallest of those neighbours."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("root"))
    moved = pairs.join(smallest, "node").filter(F.col("other") != F.col("root")).select(F.col("other").alias("node"), F.col("root").alias("other"))
    return moved.unionByName(smallest.select("node", F.col("root").alias("other"))).distinct()


def _mark(pairs: DataFrame) -> tuple:
    """Row count and an order-free hash, equal only when a step changed nothing."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other")), F.bit_xor(F.xxhash64("other", "node"))).first())
