"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest reachable node) for every node of ``edges``.

    ``edges`` has two columns of node numbers; their direction does not matter.
    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node in reach, so the number of rounds grows with the
    logarithm of the longest chain.  A hub's edges are pre-aggregated before
    the shuffle, and each round is checkpointed, so lost executors cost at most
    one round.  Self-loops and repeated edges do no harm; nulls are ignored.
    """
    left, right = edges.columns
    stars = (
        edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where("a is not null and b is not null")
        .distinct()
        .checkpoint()
    )
    loops = stars.where("a = b")
    stars = stars.where("a > b")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(_least_neighbour(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        joined = large.join(_least_neighbour(large), "a")
        small = joined.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        stars = small.select("e.a", "e.b").where("a > b").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    found = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
    alone = loops.select(F.col("a").alias("node"), F.col("a").alias("component"))
    return found.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
