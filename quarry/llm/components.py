"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import discard, stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, equal only when the edges are the same."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two non-null bigint columns ``a`` and ``b``; direction,
    repeats and self-loops do not matter.  Returns ``node`` and ``component``.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then its smaller ones do.  The number of
    rounds grows with the logarithm of the longest path.  A node's edges are
    never gathered in one place: minima are pre-aggregated, and the joins on a
    busy node are ordinary equi-joins that adaptive execution can split.
    """
    pairs = edges.select("a", "b").where("a <> b")
    current = stored(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = _state(current)
    while state[0]:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _smallest_neighbour(both).withColumn("least", F.least("least", "a"))
        larger = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "edges")
        least = _smallest_neighbour(larger)
        joined = larger.join(least, "a")
        smaller = joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        done, current = current, stored(smaller.union(least.select("a", F.col("least").alias("b"))).distinct(), "edges")
        discard(done, larger)
        before, state = state, _state(current)
        if state == before:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
