"""Connected components of a graph whose edges are rows, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.checkpoints import checkpointed


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free digest, to see whether a round changed anything."""
    return tuple(
        edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    )


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Every edge (u, v) with m, the smallest of u and all its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _smallest_neighbour(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest one; edges run from large to small."""
    ends = _smallest_neighbour(edges)
    return (
        ends.select(F.col("v").alias("u"), F.col("m").alias("v"))
        .union(ends.select("u", F.col("m").alias("v")))
        .filter("u <> v")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to another node; ``component`` is
    the smallest node reachable.

    ``edges`` has two columns of one orderable type, in any direction, with repeats and
    loops allowed; edges with a NULL end are ignored. Each round contracts neighbourhoods
    to stars and is written to the checkpoint folder, so the number of rounds grows with
    the logarithm of the longest chain and no task holds a whole component.
    """
    a, b = edges.columns
    now = checkpointed(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    before = _state(now)
    while before[0]:
        now = checkpointed(_small_star(_large_star(now)))
        after = _state(now)
        if after == before:
            break
        before = after
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
