"""Packing tokenized documents into training sequences of one length with little padding.

Documents longer than a sequence are cut; what remains of each is an item to pack. Items are
counted by length class, a cutting-stock program finds patterns of classes that fill sequences
(`cutting_stock`), and the items of each class, ranked, take the places that the patterns have
for them. Only the class counts and the patterns pass through the driver; their number depends on
the sequence length alone. Places are worked out without the tokens, which then move to them once.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.bpe import encode
from kestrel.llm.cutting_stock import fill_bins
from kestrel.session import scratch_path

SEQUENCE_TOKENS = 4096
# Lengths are rounded up to multiples of this to find patterns; finer classes pad less and take
# longer to plan.
CLASS_TOKENS = 16
# Rows ranked together in one task.
ROWS_PER_RANKING = 5_000


def token_pieces(
    documents: DataFrame, tokenizer: str, end_id: int, longest: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Every document's ids and a final ``end_id``, cut into pieces of at most ``longest``.

    Columns: doc_id, start (ids before the piece), length, ids (packed), ids_crc32, doc_tokens.
    Null and empty texts are a single end id. Repeated rows and null doc_ids keep their own pieces.
    """
    end = np.array([end_id], "<u4").tobytes()
    encoded = documents.select(
        "doc_id", F.concat(encode("text", tokenizer, remembered=350_000), F.lit(bytearray(end))).alias("_ids")
    )
    cut = encoded.withColumn("doc_tokens", F.expr("cast(length(_ids) div 4 as bigint)")).select(
        "*", F.explode(F.expr(f"sequence(0L, doc_tokens - 1, {longest}L)")).alias("start")
    )
    piece = cut.withColumn(
        "ids", F.expr(f"substring(_ids, cast(4 * start + 1 as int), {4 * longest})")
    )
    return piece.select(
        "doc_id",
        "start",
        F.expr("cast(length(ids) div 4 as bigint)").alias("length"),
        "ids",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )


def _places(spark: SparkSession, counts: dict[int, int], room: int) -> DataFrame:
    """For runs of ranks in a class, the sequences they go to.

    Ranks from ``first`` to ``last`` fill sequences from ``sequence`` on, ``each`` to a sequence.
    """
    sizes = np.array(list(counts), dtype=np.int64)
    rows, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for pattern, uses in fill_bins(sizes, np.array(list(counts.values())), room):
        for size, each in pattern.items():
            rows.append((size, taken[size], taken[size] + each * uses - 1, each, sequence))
            taken[size] += each * uses
        sequence += uses
    return spark.createDataFrame(
        rows, "_class int, _first long, _last long, _each long, _sequence long"
    )


def pack(
    items: DataFrame, capacity: int = SEQUENCE_TOKENS, class_tokens: int = CLASS_TOKENS
) -> DataFrame:
    """Place every row of ``items`` by its ``length`` (1 to ``capacity``) in a sequence.

    Adds ``sequence_id`` and ``offset``: from 0 without gaps, sequences and places within each.
    Other columns stay; columns of these names are replaced. No rows give no sequences. The
    returned rows are read from files in the checkpoint folder, so reading them again gives the same.
    """
    spark = items.sparkSession
    numbered = items.drop("sequence_id", "offset").withColumns(
        {
            "_row": F.monotonically_increasing_id(),
            "_class": F.ceil(F.col("length") / class_tokens).cast("int"),
        }
    )
    # Parquet files are compressed, and placing reads only the columns it needs from them.
    path = scratch_path(spark, "items-to-pack")
    numbered.write.parquet(path)
    stored = spark.read.schema(numbered.schema).parquet(path)
    rows = stored.select("_row", "_class", "length")
    counts = {r["_class"]: r["count"] for r in rows.groupBy("_class").count().collect()}
    places = _places(spark, counts, capacity // class_tokens)

    # Rank the rows of a class in groups: ranks within a group, after all rows of earlier groups.
    groups = max(1, sum(counts.values()) // ROWS_PER_RANKING)
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    before = Window.partitionBy("_class").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        rows.groupBy("_class", "_group")
        .count()
        .select("_class", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    )
    in_group = Window.partitionBy("_class", "_group").orderBy("_row")
    ranked = (
        rows.withColumn("_rank", F.row_number().over(in_group) - 1)
        .join(earlier, ["_class", "_group"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    # The table of places is bounded by the number of classes, whatever the number of rows.
    placed = ranked.join(
        F.broadcast(places),
        (ranked["_class"] == places["_class"]) & F.col("_rank").between(F.col("_first"), F.col("_last")),
    ).withColumn(
        "sequence_id", F.expr("_sequence + (_rank - _first) div _each")
    )
    in_sequence = Window.partitionBy("sequence_id").orderBy("_row")
    upto = F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, 0))
    kept = [c for c in items.columns if c not in ("sequence_id", "offset")]
    found = placed.select("_row", "sequence_id", (upto - F.col("length")).alias("offset"))
    return stored.join(found, "_row").select(*kept, "sequence_id", "offset")


def packed_documents(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The tokens of every document, in pieces with the sequence and offset that each goes to.

    The ``ids`` of a sequence's pieces, joined by ``offset``, are the sequence.
    """
    return pack(token_pieces(documents, tokenizer, end_id))


def packed_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces with a checksum of their ids in place of the ids."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packed_documents(documents, tokenizer, end_id=2)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
