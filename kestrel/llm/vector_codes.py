"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

The codebooks are learnt in rounds (k-means). Most vectors keep their entries from round to round,
so each part remembers how far its entry was, how far the next best one, and in which rounds that
was measured. All codebooks are kept: how far an entry has moved since that round, straight from
there to here, bounds both distances now. That is never more than its moves of each round added
up. Only where the bounds leave doubt is the part compared with all entries again.

Components are integers, so distances, sums and ties are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.partitioning import cut_lineage
from kestrel.session import scratch_path

SCALE = 1024
# Scaled components beyond this count as this much; sums of their squares stay exact.
MOST = 1 << 20
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# What a part remembers: its entry, the distances to it and to the next best one, and the rounds
# in which they were measured.
MEMORY = np.dtype([("entry", "i2"), ("near", "f8"), ("next", "f8"), ("near_at", "i1"), ("next_at", "i1")])
# Distances are square roots, right to about this share.
SURE = 1 + 1e-9


@dataclass(frozen=True)
class Codebooks:
    """Entries by part: an array of shape (parts, entries, components of a part)."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Digest of all components, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``parts`` to every entry; exact for whole numbers."""
    own, other = (np.einsum("ij,ij->i", x, x) for x in (parts, entries))
    return own[:, None] - 2 * (parts @ entries.T) + other


def reassign(parts: np.ndarray, memory: np.ndarray, history: list[np.ndarray]) -> np.ndarray:
    """The memory of one part of many vectors after moving to the newest codebook in ``history``."""
    now, entries = len(history) - 1, history[-1].astype(float)
    moved = np.sqrt([((entries - past) ** 2).sum(axis=1) for past in history])
    memory = memory.copy()
    doubtful = np.flatnonzero(memory["entry"] < 0)
    if len(doubtful) < len(memory) and len(entries) > 1:
        # The largest move of any entry but one: the largest, or the second where that is the one.
        order = np.argsort(moved, axis=1)
        entry = memory["entry"]
        farthest = np.where(entry == order[memory["next_at"], -1], order[memory["next_at"], -2], order[memory["next_at"], -1])
        others = memory["next"] - moved[memory["next_at"], farthest]
        near = memory["near"] + moved[memory["near_at"], entry]
        unsure = np.flatnonzero((entry < 0) | (near * SURE >= others))
        # Its own entry's true distance may settle it.
        own = np.sqrt(((parts[unsure] - entries[entry[unsure]]) ** 2).sum(axis=1))
        memory["near"][unsure], memory["near_at"][unsure] = own, now
        doubtful = unsure[(entry[unsure] < 0) | (own * SURE >= others[unsure])]
    if len(doubtful):
        squares = distances(parts[doubtful], entries)
        best = squares.argmin(axis=1)
        rows = np.arange(len(doubtful))
        near = squares[rows, best]
        squares[rows, best] = np.inf
        memory["entry"][doubtful] = best
        memory["near"][doubtful], memory["next"][doubtful] = np.sqrt(near), np.sqrt(squares.min(axis=1))
        memory["near_at"][doubtful] = memory["next_at"][doubtful] = now
    return memory


def _matrix(column: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    """Rows of equal binary values as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _packed(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    data = np.ascontiguousarray(rows).tobytes()
    return pa.array([data[i : i + width] for i in range(0, len(data), width)], pa.binary())


def _parted(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors cut into equal parts, shape (parts, vectors, components), zeros at the end if needed."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % parts)])
    return padded.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def whole_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors`` with ``column`` scaled to whole numbers, packed; other columns stay.

    Vectors that are null or empty or hold a null, NaN or infinite component are left out, and so
    are those of another length than the one with the smallest vec_id.
    """
    sound = vectors.filter(
        f"size({column}) > 0 and forall({column}, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    )
    first = sound.orderBy(F.col("vec_id").asc_nulls_last(), column).select(F.size(column)).first()

    @F.arrow_udf("binary")
    def scaled(values: pa.Array) -> pa.Array:
        rows = values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(values), -1)
        return _packed(np.clip(np.floor(rows * SCALE), -MOST, MOST).astype("<i4"))

    return sound.filter(F.size(column) == (first[0] if first else 0)).withColumn(column, scaled(column))


def _sums(rows: DataFrame, column: str, parts: int) -> DataFrame:
    """Per task, part and entry, how many parts have it and the sums of their components."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            cut = _parted(_matrix(batch.column(0), "<i4").astype(np.int64), parts)
            entry = _matrix(batch.column(1), MEMORY)["entry"]
            for part in range(parts):
                order = np.argsort(entry[:, part], kind="stable")
                used, begin, count = np.unique(entry[order, part], return_index=True, return_counts=True)
                sums = np.add.reduceat(cut[part][order], begin, axis=0)
                for e, n, s in zip(used.tolist(), count, sums, strict=True):
                    totals[part, e] = totals.get((part, e), 0) + np.append(s, n)
        if totals:
            keys = zip(*totals, strict=True)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(k, pa.int32()) for k in keys), pa.array([t.tolist() for t in totals.values()])],
                ["part", "entry", "sums"],
            )

    return rows.select(column, "memory").mapInArrow(add, "part int, entry int, sums array<bigint>")


def learn_codes(
    vectors: DataFrame,
    column: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, Codebooks]:
    """Codebooks for ``vectors``, and the vectors with their ``code`` and ``error``.

    Each part's codebook starts as that part of the ``entries`` vectors with the smallest vec_id.
    A round gives every part its nearest entry, the first of equally near ones, and moves each
    entry to the mean of its parts, rounded down; unused entries stay. ``code`` holds a byte for
    each part, ``error`` is the squared distance of the scaled vector to its entries. ``column``
    is left out, see `whole_vectors` for the vectors that are too. Columns code, error and memory are
    replaced. Repeated rows each count; without vectors the codebooks are empty.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors.drop("code", "error", "memory"), column)
    seeds = rows.orderBy(F.col("vec_id").asc_nulls_last(), column).select(column).limit(entries).collect()
    if not seeds:
        empty = rows.drop(column).withColumns({"code": F.lit(b""), "error": F.lit(0).cast("bigint")})
        return empty, Codebooks(np.zeros((parts, 0, 0), dtype=np.int64))
    history = [_parted(np.array([np.frombuffer(s[0], "<i4") for s in seeds], dtype=np.int64), parts)]
    unknown = np.zeros(parts, MEMORY)
    unknown["entry"] = -1
    rows = rows.withColumn("memory", F.lit(bytearray(unknown.tobytes())))

    def nearest(codebooks: list[np.ndarray]):
        @F.arrow_udf("binary")
        def remembered(packed: pa.Array, memories: pa.Array) -> pa.Array:
            cut = _parted(_matrix(packed, "<i4").astype(float), parts)
            memory = _matrix(memories, MEMORY)
            return _packed(
                np.column_stack(
                    [
                        reassign(cut[p], memory[:, p], [c[p] for c in codebooks])
                        for p in range(parts)
                    ]
                )
            )

        return remembered(column, "memory")

    for turn in range(rounds):
        path = scratch_path(spark, f"vector-codes-{turn}")
        rows.withColumn("memory", nearest(history)).write.parquet(path)
        rows = spark.read.schema(rows.schema).parquet(path)
        width = history[0].shape[2]
        sums = _sums(rows, column, parts).groupBy("part", "entry")
        codebook = history[-1].copy()
        for r in sums.agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width + 1)])).collect():
            codebook[r[0], r[1]] = np.array(r[2][:-1]) // r[2][-1]
        history.append(codebook)

    @F.arrow_udf("struct<code: binary, error: bigint>")
    def coded(packed: pa.Array, memories: pa.Array) -> pa.Array:
        cut = _parted(_matrix(packed, "<i4").astype(np.int64), parts)
        entry = _matrix(memories, MEMORY)["entry"]
        error = sum(((cut[p] - history[-1][p][entry[:, p]]) ** 2).sum(axis=1) for p in range(parts))
        return pa.StructArray.from_arrays([_packed(entry.astype("u1")), pa.array(error)], ["code", "error"])

    final = rows.withColumn("memory", nearest(history)).withColumn("coded", coded(column, "memory"))
    return final.select("*", "coded.*").drop(column, "memory", "coded"), Codebooks(history[-1])


def vector_codes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, with the errors of each label added up to show how well it fits."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    coded, codebooks = learn_codes(vectors)
    coded = cut_lineage(coded)
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )
