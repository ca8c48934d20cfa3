"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.partitioning import cut_lineage


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node, and the node, to the smallest of them.

    ``larger_only``: only larger neighbours move. Otherwise only smaller ones, the node included.
    """
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(smallest, "a").withColumn("least", F.least("a", "least"))
    if larger_only:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = smallest.filter("least < a").select("a", F.col("least").alias("b"))
    return moved.filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can be reached from: columns node, component.

    ``links`` has columns a and b of one type, in any order and with repeats; nodes linked to
    themselves alone are left out. Alternates between linking larger neighbours and smaller ones
    to the smallest (large-star and small-star), which ends after about the logarithm of the
    longest path. Each round is written to the checkpoint folder.
    """
    links = cut_lineage(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_smallest(both, larger_only=True).filter("a <> b").distinct()
        links = cut_lineage(_towards_smallest(large, larger_only=False).filter("a <> b").distinct())
        now = links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
