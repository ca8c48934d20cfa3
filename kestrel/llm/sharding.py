"""Even placement of rows in shards that hardly changes when a shard comes or goes.

Every shard has its own order of preference over the slots of a table. Shards take turns to claim
their next free slot until the table is full, so each owns as many slots as any other, to within
one. A row's key picks a slot, and the slot's owner is its shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A prime, so that any step reaches all slots; over a hundred slots to a shard keep shares even.
SLOTS = 16_381
SHARDS = [f"shard-{k:03d}" for k in range(128)]


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[str]:
    """The owner of each slot. ``slots`` must be a prime larger than the number of shards.

    The order of ``shards`` doesn't matter, nor do repeats.
    """
    shards = sorted(set(shards))
    if not shards or slots <= len(shards) or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("need at least one shard, and a larger prime number of slots")
    place, step = {}, {}
    for shard in shards:
        digest = hashlib.sha256(shard.encode()).digest()
        place[shard] = int.from_bytes(digest[:8], "little") % slots
        step[shard] = int.from_bytes(digest[8:16], "little") % (slots - 1) + 1
    owners: list[str | None] = [None] * slots
    free = slots
    while True:
        for shard in shards:
            while owners[place[shard]] is not None:
                place[shard] = (place[shard] + step[shard]) % slots
            owners[place[shard]] = shard
            free -= 1
            if not free:
                return owners


def assign_shards(
    rows: DataFrame, keys: list[str], shards: list[str], slots: int = SLOTS
) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``, by a hash of ``keys``; such columns are replaced.

    Equal keys share a shard, null ones too: add a column to ``keys`` to spread a frequent key.
    The table is broadcast, and its size is ``slots`` whatever the number of rows, which are
    neither shuffled nor sorted.
    """
    spark = rows.sparkSession
    table = spark.createDataFrame(
        list(enumerate(lookup_table(shards, slots))), "slot bigint, shard string"
    )
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots))
    placed = rows.drop("slot", "shard").withColumn("slot", slot)
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")


def document_shards_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id")
    return assign_shards(documents, ["doc_id"], SHARDS)
