"""The next document of every document by id, without sorting all of them in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.operators.partitioning import cut_lineage

ROWS_PER_RANGE = 1000
# Ids are cut at so many quantiles first, so that a few outlying ids don't stretch all ranges.
QUANTILES = 256
# So many ranges' first ids (some 40 bytes each) are broadcast; beyond that they are joined by a shuffle.
BROADCAST_RANGES = 500_000


def with_next(documents: DataFrame, **derived: Column) -> DataFrame:
    """``documents`` and, as next_*, the columns of the one after it by descending doc_id.

    The first document follows the last; a null id comes last, and rows of the same id come in
    order of their text. Ids are cut into ranges of about equal size, and the first document of
    each range is also copied to the one before, so that only neighbours meet.

    ``derived`` columns are added to both. They are worked out after the documents have moved, once
    for each, so they take no part in the shuffle.
    """
    count = documents.count()
    shares = [k / QUANTILES for k in range(QUANTILES + 1)]
    edges = sorted({int(e) for e in documents.approxQuantile("doc_id", shares, 1 / (4 * QUANTILES))})
    edges = edges or [0]
    each = max(1, count // ROWS_PER_RANGE // len(edges))
    # The largest edge up to the id, and how far the id is on the way to the next edge.
    bounds = F.array(*map(F.lit, edges))
    at = F.greatest(F.size(F.filter(bounds, lambda e: e <= F.col("doc_id"))), F.lit(1))
    low, high = F.get(bounds, at - 1), F.coalesce(F.get(bounds, at), F.lit(edges[-1] + 1))
    way = F.least(F.greatest((F.col("doc_id") - low) / (high - low), F.lit(0.0)), F.lit(1.0))
    rank = (at * (each + 1)).cast("bigint") + F.floor(way * each)
    ranged = documents.withColumn("_range", F.coalesce(-rank, F.lit(1)))

    first = F.max(F.struct("doc_id", F.xxhash64("text").alias("key"))).alias("_head")
    around = Window.orderBy("_range")
    before = F.coalesce(F.lag("_range").over(around), F.max("_range").over(Window.partitionBy()))
    heads = cut_lineage(ranged.groupBy("_range").agg(first).select("_head", before.alias("_before")))
    if heads.count() <= BROADCAST_RANGES:
        heads = F.broadcast(heads)
    key = F.struct("doc_id", F.xxhash64("text").alias("key"))
    guests = (
        documents.withColumn("_key", key)
        .join(heads, F.col("_key").eqNullSafe(F.col("_head")))
        .dropDuplicates(["_key", "_before"])
        .withColumn("_range", F.col("_before"))
        .drop("_head", "_before", "_key")
        .withColumn("_guest", F.lit(True))
    )
    all_rows = ranged.withColumn("_guest", F.lit(False)).unionByName(guests)
    dealt = all_rows.repartition("_range").withColumns(derived)
    order = Window.partitionBy("_range").orderBy(
        "_guest", F.desc_nulls_last("doc_id"), F.desc(F.xxhash64("text"))
    )
    both = [c for c in documents.columns if c != "doc_id"] + list(derived)
    nexts = {f"next_{c}": F.lead(c).over(order) for c in both}
    return dealt.withColumns(nexts).filter("not _guest").drop("_range", "_guest")
