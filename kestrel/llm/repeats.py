"""Removing passages that occur more than once, byte by byte and across all documents.

A window is a run of ``length`` bytes; two equal windows are a repeat. Sorting the suffixes of all
texts through ``length`` bytes would put equal windows side by side, but a row for every byte is
far more than the texts themselves. So the sort goes digit by digit, from the most significant one
on, and each pass orders only what the passes before it left together:

1. Every window has a lead: of the places where a long enough piece of it starts, the one whose
   first bytes have the smallest hash. Neighbouring windows mostly share theirs and form one run.
   Runs are ordered by their lead's piece and their whole text. Equal runs are repeats.
2. Where no other run has a run's piece, none of its windows repeats.
3. What is left is cut into blocks of neighbouring windows, placed by the lead. They are ordered
   by their core, the bytes that all windows of a block share, and by what lies on its sides.
4. Only blocks with a common core and different sides, where repeated passages begin and end, are
   ordered window by window. A window is its core and a part of the sides.

Digits are hashes, but for the sides. Texts are told apart by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.partitioning import save_compressed

REPEATED_BYTES = 400
PIECE_BYTES = 64
# Bytes searched together. Places among them take the low bits of a sort key.
PLACE_BITS = 20
PLACES = np.uint64((1 << PLACE_BITS) - 1)
# Texts turned into Python objects together.
ROWS_AT_ONCE = 64
# Neighbouring windows ordered together before single ones.
BLOCK_WINDOWS = 16

TEXT = ["text_a", "text_b"]
CORE = ["core_a", "core_b"]
RUNS = "text_a bigint, text_b bigint, first int, last int, piece bigint, whole bigint"
BLOCKS = (
    "text_a bigint, text_b bigint, known boolean, first int, last int, base int, "
    "core_a bigint, core_b bigint, sides binary"
)


def window_runs(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last window and the lead of every run, over texts that end at ``ends``."""
    piece = min(PIECE_BYTES, length)
    span = length - piece + 1
    words = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    order = words * np.uint64(0x9E3779B97F4A7C15)
    order ^= order >> np.uint64(29)
    order *= np.uint64(0xBF58476D1CE4E5B9)
    order = order & ~PLACES | np.arange(len(data), dtype=np.uint64)
    # The smallest of any ``span`` neighbours, from running minima to both ends of fixed blocks.
    blocks = np.full((-(-len(data) // span) + 1, span), ~np.uint64(0))
    blocks.ravel()[: len(data)] = order
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    lead = np.minimum(down[: len(data)], up[span - 1 : span - 1 + len(data)]) & PLACES
    begins = np.concatenate([[0], ends[:-1]])
    mark = np.zeros(len(data) + 1, dtype=np.int8)
    long = ends - begins >= length
    mark[begins[long]] += 1
    mark[ends[long] - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(mark[:-1], dtype=np.int8))
    if not len(starts):
        return starts, starts, starts
    lead = lead[starts].astype(np.int64)
    new = np.flatnonzero(np.diff(lead, prepend=-1))
    return starts[new], starts[np.append(new[1:], len(starts)) - 1], lead[new]


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _batch(columns: list, schema: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), _names(schema))


def _parts(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, bytes, np.ndarray]]:
    """Texts searched together: digest and place in the text of each part, all bytes, their ends.

    Long texts are cut into parts that overlap, so that every window is whole in one of them.
    """
    most = (1 << PLACE_BITS) - 1
    step = max(most // 2 - length, 1)
    owners, texts, size = [], [], 0
    for k in range(0, len(batch), ROWS_AT_ONCE):
        few = batch.slice(k, ROWS_AT_ONCE)
        for a, b, text in zip(*(few.column(c).to_pylist() for c in range(2)), few.column(2), strict=True):
            data = text.as_buffer()
            for at in range(0, len(data) - length + 1, step):
                part = bytes(data[at : at + step + length - 1])
                if size + len(part) > most:
                    yield np.array(owners), b"".join(texts), np.cumsum([len(t) for t in texts])
                    owners, texts, size = [], [], 0
                owners.append((a, b, at))
                texts.append(part)
                size += len(part)
    if texts:
        yield np.array(owners), b"".join(texts), np.cumsum([len(t) for t in texts])


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """Every run of windows (`RUNS`) of ``texts`` (text_a, text_b, text)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for owners, data, ends in _parts(batch, length):
                first, last, lead = window_runs(data, ends, length)
                part = np.searchsorted(ends, first, side="right")
                a, b, at = owners[part].T
                shift = at - np.concatenate([[0], ends[:-1]])[part]
                pieces = (data[i : i + min(PIECE_BYTES, length)] for i in lead.tolist())
                wholes = (data[i : j + length] for i, j in zip(first.tolist(), last.tolist(), strict=True))
                hashes = [np.fromiter(map(digest, x), "<u8", len(lead)).view("<i8") for x in (pieces, wholes)]
                spans = [(x + shift).astype("i4") for x in (first, last)]
                yield _batch([a, b, *spans, *hashes], RUNS)

    return texts.mapInArrow(search, RUNS)


def _cut_run(run: dict, data: bytes, lead: int, length: int) -> Iterator[tuple]:
    """The blocks of a run whose bytes are ``data``: known, first, last, base, core and sides.

    ``base`` is where the block's first window starts, be it part of the run or not.
    """
    begin, size = run["first"], run["last"] - run["first"]
    reach = BLOCK_WINDOWS - 1
    padded = bytes(reach) + data + bytes(reach)
    for block in range((lead - size) // BLOCK_WINDOWS, lead // BLOCK_WINDOWS + 1):
        latest = lead - block * BLOCK_WINDOWS
        base = latest - reach
        core = xxhash.xxh3_128_digest(data[latest : base + length])
        sides = padded[latest : latest + reach] + padded[reach + base + length : reach + latest + length]
        yield run["known"], begin + max(base, 0), begin + min(latest, size), begin + base, core, sides


def _blocks(texts: DataFrame, length: int) -> DataFrame:
    """The blocks of windows (`BLOCKS`) of the ``runs`` listed beside each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = max((1 << PLACE_BITS) // (2 * length), 1)
        for batch in batches:
            for k in range(len(batch)):
                a, b, text, runs = (batch.column(c)[k] for c in range(4))
                data, runs = text.as_buffer(), runs.as_py()
                for few in (runs[i : i + together] for i in range(0, len(runs), together)):
                    parts = [bytes(data[r["first"] : r["last"] + length]) for r in few]
                    ends = np.cumsum([len(p) for p in parts])
                    leads = window_runs(b"".join(parts), ends, length)[2] - np.append(0, ends[:-1])
                    found = [
                        block
                        for run, part, lead in zip(few, parts, leads.tolist(), strict=True)
                        for block in _cut_run(run, part, lead, length)
                    ]
                    known, first, last, base, core, sides = zip(*found, strict=True)
                    cores = np.frombuffer(b"".join(core), "<i8").reshape(-1, 2).T
                    places = [np.array(x, "i4") for x in (first, last, base)]
                    text_key = [np.full(len(found), x.as_py()) for x in (a, b)]
                    yield _batch([*text_key, known, *places, *cores, sides], BLOCKS)

    return texts.mapInArrow(cut, BLOCKS)


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` of several rows, not all of them known to be repeats."""
    groups = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.min("known").alias("known"))
    return groups.filter("n > 1 and not known").select(*keys, F.lit(True).alias("shared"))


def _single_windows(texts: DataFrame, length: int) -> DataFrame:
    """Runs of windows that occur once among all texts: text_a, text_b, first, last."""

    def distinct(rows: DataFrame, keys: list[str], kept: list[str]) -> DataFrame:
        """One row for equal ones, known if there are several or one is."""
        several = (F.count("*") > 1) | F.max("known")
        return rows.groupBy(*keys).agg(several.alias("known"), *[F.first(c).alias(c) for c in kept])

    span = [*TEXT, "first", "last"]
    runs = distinct(_runs(texts, length).withColumn("known", F.lit(False)), ["piece", "whole"], span)
    runs = save_compressed(runs.drop("whole"), "window-runs")
    runs = save_compressed(
        runs.join(_shared(runs, ["piece"]), "piece", "left")
        .filter("shared or not known")
        .select(*span, "known", F.col("shared").isNotNull().alias("shared")),
        "sorted-window-runs",
    )
    # Spark weighs the stored runs and moves the texts only where there are many.
    unsure = runs.filter("shared").select(*span, "known")
    by_text = unsure.groupBy(*TEXT).agg(F.collect_list(F.struct("first", "last", "known")).alias("runs"))
    blocks = _blocks(texts.join(by_text, TEXT).select(*TEXT, "text", "runs"), length)
    blocks = save_compressed(distinct(blocks, [*CORE, "sides"], [*span, "base"]), "window-blocks")
    blocks = blocks.join(_shared(blocks, CORE), CORE, "left")
    place = F.col("start") - F.col("base")
    windows = (
        blocks.filter("shared")
        .withColumn("start", F.explode(F.sequence("first", "last")))
        .select(
            *CORE,
            place.alias("place"),
            F.substring("sides", place + 1, F.lit(BLOCK_WINDOWS - 1)).alias("side"),
            "known",
            *TEXT,
            "start",
        )
    )
    windows = distinct(windows, [*CORE, "place", "side"], [*TEXT, "start"]).filter("not known")
    return (
        runs.filter("not shared")
        .select(*span)
        .unionByName(blocks.filter("shared is null and not known").select(*span))
        .unionByName(windows.select(*TEXT, F.col("start").alias("first"), F.col("start").alias("last")))
    )


def removed_spans(size: int, single: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """What repeated windows cover, given the runs of windows that are ``single``."""
    spans: list[tuple[int, int]] = []
    start = 0
    for first, last in [*sorted(single), (size - length + 1, size)]:
        if first > start:
            end = first - 1 + length
            if spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((start, end))
        start = max(start, last + 1)
    return spans


def without_repeats(documents: DataFrame, length: int = REPEATED_BYTES) -> DataFrame:
    """``documents`` without any byte of a ``length``-byte string that occurs more than once.

    Overlapping occurrences in one text count; a string across two texts doesn't. All occurrences
    go, the first one included. Adds ``kept``, the remaining bytes of ``text`` as UTF-8 (a cut may
    part a character), ``n_bytes`` before and ``n_removed``, and ``removed``, the spans cut out.
    Other columns stay, columns of these names are replaced. A null text counts as empty; repeated
    rows each count as a text.
    """
    named = documents.drop("kept", "n_bytes", "n_removed", "removed")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    digest = [F.xxhash64("text"), F.xxhash64(F.lit(1), "text")]
    texts = named.filter(size >= length).select(*map(Column.alias, digest, TEXT), "text")
    single = (
        save_compressed(_single_windows(texts, length), "single-windows")
        .groupBy(*TEXT)
        .agg(F.collect_list(F.struct("first", "last")).alias("single"))
    )

    @F.arrow_udf("struct<kept: binary, removed: array<struct<start: int, end: int>>>")
    def cut(texts: pa.Array, singles: pa.Array) -> pa.Array:
        kept, removed = [], []
        for text, single in zip(texts, singles, strict=True):
            data = bytes(text.as_buffer()) if text.is_valid else b""
            runs = [(r["first"], r["last"]) for r in single.as_py() or ()]
            spans = removed_spans(len(data), runs, length)
            edges = [0, *(edge for span in spans for edge in span), len(data)]
            kept.append(b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"start": i, "end": j} for i, j in spans])
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(removed, span)], ["kept", "removed"]
        )

    whole = F.struct(*[F.col(c) for c in named.columns]).alias("document")
    rows = named.select(*map(Column.alias, digest, TEXT), whole)
    found = rows.join(single, TEXT, "left").select(
        "document.*", cut("document.text", "single").alias("_cut")
    )
    return found.select(
        *named.columns,
        F.col("_cut.kept").alias("kept"),
        size.alias("n_bytes"),
        (size - F.octet_length("_cut.kept")).alias("n_removed"),
        F.col("_cut.removed").alias("removed"),
    )


def without_repeats_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is left, with a digest in place of the remaining bytes."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(documents).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
