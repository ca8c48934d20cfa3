"""Telling good text from bad by which examples help to compress it.

Two zstandard dictionaries are built, from good and from bad labelled text. A new text is
compressed with each, block by block so that a long text doesn't become its own dictionary. The
difference of the two sizes, per byte of text, is turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.batches import rows
from kestrel.llm.samples import id_remainder, label_counts, labelled_texts, rising_curve
from kestrel.operators.partitioning import cut_lineage

BLOCK_CHARS = 1024
DICTIONARY_BYTES = 112_640
LEVEL = 3
# A text counts as good from this probability on.
ACCEPTED_FROM = 0.3


@lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        dict_data=data, level=LEVEL, write_content_size=False, write_dict_id=False
    )


def dictionary(blocks: list[bytes]) -> bytes:
    """A dictionary of the material that ``blocks`` share; their plain text where they are few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    # Advantages, ascending, and the probability of good text at each.
    at: tuple[float, ...] = (0.0,)
    probability: tuple[float, ...] = (0.5,)

    def advantage(self, text: str | None) -> float:
        """Bytes saved by the good dictionary over the bad one, per byte; 0 for an empty text."""
        good, bad = _compressor(self.good).compress, _compressor(self.bad).compress
        saved = size = 0
        for i in range(0, len(text or ""), BLOCK_CHARS):
            block = text[i : i + BLOCK_CHARS].encode()
            saved += len(bad(block)) - len(good(block))
            size += len(block)
        return saved / max(size, 1)

    def advantages(self, text: Column | str) -> Column:
        """`advantage` as a column."""

        @F.arrow_udf("double")
        def compared(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array(map(self.advantage, rows(batch)), pa.float64())

        return compared(text)

    def score(self, text: Column | str) -> Column:
        """The probability that a text is good; null and empty texts get that of no evidence."""

        @F.arrow_udf("double")
        def good(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                values = list(map(self.advantage, rows(batch)))
                yield pa.array(np.interp(values, self.at, self.probability))

        return good(text)


def fit(
    documents: DataFrame, labels: DataFrame, per_label: int = 3000, most_blocks: int = 6000
) -> CompressionModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) what good text looks like.

    Uses about ``per_label`` labelled texts of each kind, at most: three quarters for
    the dictionaries, of which ``most_blocks`` blocks of text at most, the others to calibrate the score, weighted so that it reflects how common each
    label is. Where a label is missing, every text gets the share of good labels.
    """
    counts = label_counts(labels, "quality")
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        return CompressionModel(b"", b"", probability=((good + 1) / (good + bad + 2),))
    texts = cut_lineage(
        labelled_texts(documents, labels, "quality", counts, per_label).withColumn(
            "fold", F.pmod(F.xxhash64("text"), F.lit(4))
        )
    )
    starts = F.expr(f"sequence(1, greatest(length(text), 1), {BLOCK_CHARS})")
    blocks = (
        texts.filter("fold > 0")
        .select("label", "text", F.explode(starts).alias("start"))
        .select("label", F.expr(f"substring(text, start, {BLOCK_CHARS})").alias("block"))
        .filter("block <> ''")
        .distinct()
    )
    examples = {
        value: [
            r["block"].encode()
            for r in blocks.filter(F.col("label") == value)
            .orderBy(F.xxhash64("block"), "block")
            .limit(most_blocks)
            .collect()
        ]
        for value in (0, 1)
    }
    model = CompressionModel(dictionary(examples[1]), dictionary(examples[0]))
    seen = texts.filter("fold = 0").select(model.advantages("text").alias("x"), "label").collect()
    if len({r["label"] for r in seen}) < 2:
        return CompressionModel(model.good, model.bad, (-0.1, 0.1), (0.01, 0.99))
    values, marks = np.array([(r["x"], r["label"]) for r in seen]).T
    weights = np.where(marks == 1, good / marks.sum(), bad / (1 - marks).sum())
    return CompressionModel(
        model.good, model.bad, *rising_curve(values, marks, weights / weights.mean())
    )


def score_quality(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """``documents`` with ``score`` and ``predicted``; columns of these names are replaced."""
    scored = documents.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_FROM).cast("int"))


HELD_OUT_PARTS = 5


def document_quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out of training to measure accuracy."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = id_remainder("doc_id", HELD_OUT_PARTS) == 0
    model = fit(documents, labels.filter(~held_out))
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
