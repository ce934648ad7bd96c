"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwatch.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with, for all nodes of the links.

    Takes links as rows of ``a`` and ``b`` in any order and number. Every node
    is tied to the smallest of its neighbours, in turn with those above and
    below it, until all hang directly on the smallest node of their component.
    The number of turns grows with the logarithm of the number of nodes.
    """
    checkpoint_root(links.sparkSession)
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    seen = None
    while True:
        around = down.union(down.select("b", "a"))
        down = tie(around, F.col("b") > F.col("a"))
        down = tie(down, F.lit(True)).checkpoint()
        now = down.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            break
        seen = now
    roots = down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def tie(links: DataFrame, moved: Column) -> DataFrame:
    """Tie the neighbours ``b`` of each ``a`` for which ``moved`` holds, and ``a`` itself, to the smallest of them all."""
    least = links.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
    others = links.join(least, "a").where(moved).select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return others.union(least.select("a", F.col("_least").alias("b"))).where("a <> b").distinct()
