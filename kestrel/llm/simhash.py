"""Groups of near-duplicate documents by SimHash fingerprints.

Texts with mostly the same word sequences get 64-bit fingerprints that differ in few bits. Two
fingerprints at most ``most_bits`` apart agree in at least two of ``most_bits + 2`` blocks of
bits, so each is filed under every pair of its blocks, and only what is filed together is compared
(`hamming`). Each comparison hands on no more links than it has fingerprints; joined up, they give
the groups (`components`).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.hamming import forest, gray_rank
from kestrel.operators.partitioning import cut_lineage

SEED = 42
SHINGLE_WORDS = 3
MOST_BITS = 3
# Documents whose hashes are counted together, and fingerprints compared together. Larger files
# are dealt out in parts of half that size, every two of which meet in one task.
DOCUMENTS_AT_ONCE = 256
COMPARED_AT_ONCE = 4096
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def shingle_hashes(text: str | None, words_each: int) -> np.ndarray:
    """XXH64 of every run of words, repeats included; of all words where there are fewer."""
    words = (text or "").encode().lower().split()  # on bytes, both concern ASCII alone
    if len(words) < words_each:
        words = [b" ".join(words)] if words else []
        words_each = 1
    runs = map(b" ".join, zip(*(words[k:] for k in range(words_each)), strict=False))
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), dtype="<u8")


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """For each document the bits that are set in over half of its hashes."""
    sizes = np.array([len(h) for h in hashes])
    owner = np.repeat(np.arange(len(hashes)) * 256, sizes)
    octets = np.concatenate(hashes).view(np.uint8).reshape(-1, 8)
    result = np.zeros((len(hashes), 8), dtype=np.uint8)
    for k in range(8):
        counts = np.bincount(owner + octets[:, k], minlength=256 * len(hashes))
        ones = counts.reshape(-1, 256) @ BITS_OF_BYTE.astype(np.int64)
        result[:, k] = np.packbits(2 * ones > sizes[:, None], axis=1, bitorder="little")[:, 0]
    return result.view("<i8")[:, 0]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each whole text as a bigint; 0 for null, empty and blank texts."""

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [
                majority_bits(
                    [
                        shingle_hashes(t, shingle_words)
                        for t in batch.slice(k, DOCUMENTS_AT_ONCE).to_pylist()
                    ]
                )
                for k in range(0, len(batch), DOCUMENTS_AT_ONCE)
            ]
            yield pa.array(np.concatenate(found) if found else [], pa.int64())

    return simhash(text)


def block_masks(most_bits: int) -> list[int]:
    """Masks of two blocks each, as signed numbers: codes that are near agree under one of them."""
    edges = np.linspace(0, 64, most_bits + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _linked(codes: DataFrame, most_bits: int) -> DataFrame:
    """Links a, b that connect all distinct ``code`` values at most ``most_bits`` apart."""
    masks = F.array(*[F.lit(m) for m in block_masks(most_bits)])
    filed = codes.select("code", F.posexplode(masks).alias("table", "mask")).select(
        "code", F.xxhash64("table", F.col("code").bitwiseAND(F.col("mask"))).alias("file")
    )
    part = COMPARED_AT_ONCE // 2
    large = (
        filed.groupBy("file")
        .count()
        .filter(F.col("count") > COMPARED_AT_ONCE)
        .select("file", F.ceil(F.col("count") / part).alias("parts"))
    )
    own = F.pmod(F.xxhash64("code"), F.col("parts"))
    dealt = (
        filed.join(large, "file", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("file", "code", own.alias("own"), F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
        .select(
            F.xxhash64("file", F.least("own", "other"), F.greatest("own", "other")).alias("file"),
            "code",
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by file; what is compared at once holds whole files."""
        files, codes = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

        def links(files: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
            order = np.lexsort([gray_rank(codes.view(np.uint64)), files])
            files, codes = files[order], codes[order]
            group = np.cumsum(np.diff(files, prepend=files[:1]) != 0)
            root = forest(codes.view(np.uint64), group, most_bits)
            far = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(codes[far]), pa.array(codes[root[far]])], ["a", "b"])

        for batch in batches:
            files = np.concatenate([files, batch.column(0).to_numpy()])
            codes = np.concatenate([codes, batch.column(1).to_numpy()])
            ends = np.append(np.flatnonzero(np.diff(files)) + 1, 0)
            done = 0
            while len(files) - done > COMPARED_AT_ONCE:
                # The last whole file that still fits, or else the first one.
                whole = ends[(ends > done) & (ends <= done + COMPARED_AT_ONCE)]
                later = ends[ends > done]
                if not len(later):
                    break
                upto = int(whole.max() if len(whole) else later.min())
                yield links(files[done:upto], codes[done:upto])
                done = upto
            files, codes = files[done:], codes[done:]
        if len(files):
            yield links(files, codes)

    return (
        dealt.repartition("file").sortWithinPartitions("file").mapInArrow(compare, "a bigint, b bigint")
    )


def _least_of_groups(prints: DataFrame, value: str, most_bits: int) -> DataFrame:
    """For every ``code`` the least ``value`` of its group, as ``least``."""
    codes = prints.groupBy("code").agg(F.min(value).alias("least"))
    groups = components(_linked(codes.select("code"), most_bits)).withColumnRenamed("node", "code")
    named = codes.join(groups, "code", "left").withColumn("component", F.coalesce("component", "code"))
    smallest = named.groupBy("component").agg(F.min("least").alias("least"))
    return named.drop("least").join(smallest, "component").select("code", "least")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """Every document's fingerprint, and the smallest doc_id of the group it belongs to.

    Documents are linked if their fingerprints differ in at most ``most_bits`` bits; a group is
    all that links reach. Columns: doc_id, fingerprint (16 hex digits), component_id. Repeated
    rows stay repeated. Rows without a doc_id take part but never name a group; one of nothing
    but such rows has a null component_id.
    """
    prints = cut_lineage(
        documents.select("doc_id", fingerprint("text", shingle_words).alias("code"))
    )
    smallest = _least_of_groups(prints, "doc_id", most_bits)
    return prints.join(smallest, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id")
    )


def one_of_each(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """The rows of ``documents`` without near-duplicates: one of each group of `near_duplicates`.

    It is the one with the smallest doc_id, and among those the one whose text has the smallest
    hash; rows without an id come last. An id may repeat with other texts. Columns may have any names.
    """
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    prints = cut_lineage(documents.select(key.alias("key"), fingerprint("text", shingle_words).alias("code")))
    chosen = _least_of_groups(prints, "key", most_bits).select(F.col("least").alias("key")).distinct()
    whole = F.struct(*[F.col(c) for c in documents.columns]).alias("document")
    kept = documents.select(key.alias("key"), whole).join(chosen, "key", "left_semi")
    return kept.dropDuplicates(["key"]).select("document.*")


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
