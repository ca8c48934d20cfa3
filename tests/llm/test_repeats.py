"""Passages that occur more than once, against a search that compares every window with all others."""

import os
import random
import time
from collections import Counter

import pytest

from kestrel.llm import repeats


def plain_cut(texts: list[bytes], length: int) -> list[tuple[bytes, list[tuple[int, int]]]]:
    windows = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for t in texts:
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - length + 1):
            if windows[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        edges = [i for i in range(len(t) + 1) if gone[i] != (gone[i - 1] if i else 0)]
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        found.append((kept, list(zip(edges[::2], edges[1::2], strict=True))))
    return found


@pytest.mark.parametrize("length", [20, 64, 90])
def test_cuts_equal_brute_force(spark, length):
    # Made-up texts from pieces of a few passages, so that repeats begin and end anywhere.
    pick = random.Random(length)
    passages = ["".join(pick.choices("abcé", k=300)) for _ in range(4)]
    texts = [
        "".join(p[(i := pick.randrange(200)) : i + pick.randrange(100)] for p in pick.choices(passages, k=6))
        for _ in range(150)
    ]
    texts += ["a" * 3000, "a" * 50, "", None, "ab" * 700, "ab" * 300, texts[0]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = repeats.without_repeats(rows, length).orderBy("doc_id").collect()
    expected = plain_cut([(t or "").encode() for t in texts], length)
    for row, text, (kept, removed) in zip(got, texts, expected, strict=True):
        assert (row.text, bytes(row.kept), [tuple(s) for s in row.removed]) == (text, kept, removed)
        assert row.n_bytes - row.n_removed == len(kept)


def test_long_texts_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PLACE_BITS", 11)
    monkeypatch.setattr(repeats, "PLACES", repeats.np.uint64(2047))
    pick = random.Random(1)
    text = "".join(pick.choices("abcdefgh", k=9000))
    texts = [text, "x" + text[700:5000] + "y", text[8000:] + text[:90]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [bytes(r.kept) for r in repeats.without_repeats(rows, 100).orderBy("doc_id").collect()]
    assert got == [kept for kept, _ in plain_cut([t.encode() for t in texts], 100)]


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    names = (n for top in disk.localDirsString() for _, _, files in os.walk(top) for n in files)
    return {n for n in names if n.startswith("shuffle_")}


def test_saved_steps_leave_no_shuffle_files(spark):
    # Made-up texts that share a passage, so that every step has rows.
    pick = random.Random(5)
    passage = "".join(pick.choices("abcdefgh", k=300))
    texts = [(i, f"{i}" * 30 + passage + f"{i}" * 30) for i in range(40)]
    rows = spark.createDataFrame(texts, "doc_id int, text string")
    before = shuffle_files(spark)
    found = repeats.without_repeats(rows, 100)
    until = time.monotonic() + 10
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left
    assert found.filter("n_removed >= 300").count() == 40


def test_odd_rows(odd_documents, no_documents):
    clashing = odd_documents.withColumnsRenamed({"score": "row", "shard": "first"})
    got = repeats.without_repeats(clashing, 30)
    assert got.columns == [*clashing.columns, "kept", "n_bytes", "n_removed", "removed"]
    rows = got.collect()
    assert len(rows) == 8
    left = {r.doc_id: r.n_bytes - r.n_removed for r in rows}
    assert left[1] == left[5] == 0 and left[2] == left[3] == 0 and left[4] == 4
    assert repeats.without_repeats(no_documents).count() == 0
