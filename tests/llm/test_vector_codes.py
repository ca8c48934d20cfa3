"""Vector codes, against rounds that compare every part with every entry."""

import numpy as np

from kestrel.llm import vector_codes


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    cut = vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    books = cut[:, :entries].copy()
    for turn in range(rounds + 1):
        squares = ((cut[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        entry = squares.argmin(axis=2)
        if turn < rounds:
            for p in range(parts):
                for e in np.unique(entry[p]):
                    members = cut[p][entry[p] == e]
                    books[p, e] = members.sum(axis=0) // len(members)
    return entry.T, squares.min(axis=2).sum(axis=0), books


def test_codes_equal_full_comparison(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(30, 12))
    vectors = (centres[draw.integers(0, 30, 1500)] + 0.2 * draw.normal(size=(1500, 12))).astype("f4")
    vectors[200:240] = vectors[3]  # equal vectors, so entries that tie
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<float>")
    coded, books = vector_codes.learn_codes(rows, "v", parts=3, entries=20, rounds=6)
    entry, error, expected = plain_codes(np.floor(vectors.astype(float) * 1024).astype(int), 3, 20, 6)
    got = coded.orderBy("vec_id").collect()
    assert [list(r.code) for r in got] == entry.tolist()
    assert [r.error for r in got] == error.tolist()
    assert books.entries.tolist() == expected.tolist()


def test_settled_parts_are_not_compared_again(monkeypatch):
    draw = np.random.default_rng(1)
    parts = np.repeat([[0.0, 0.0], [900.0, 0.0], [0.0, 900.0]], 50, axis=0) + draw.integers(0, 9, (150, 2))
    memory = np.zeros(150, vector_codes.MEMORY)
    memory["entry"] = -1
    history = [np.array([[0, 0], [900, 0], [0, 900]])]
    memory = vector_codes.reassign(parts, memory, history)
    compared = []
    monkeypatch.setattr(vector_codes, "distances", lambda *a: compared.append(a))
    # The entries move away and come back: only their net move counts.
    for move in (300, 0):
        history.append(history[0] + move)
    assert (vector_codes.reassign(parts, memory, history)["entry"] == memory["entry"]).all()
    assert not compared


def test_vectors_that_take_no_part(spark):
    schema = "vec_id long, embedding array<float>, code string, label int"
    odd = [(1, None, "x", 1), (2, [], "x", 1), (3, [1.0, None], "x", 1), (4, [1.0, float("nan")], "x", 1),
           (5, [1.0, float("inf")], "x", 1), (9, [1.0, 2.0, 3.0], "x", 1)]
    sound = [(6, [0.5, -0.0005], "x", None), (6, [0.5, -0.0005], "x", None), (None, [9e9, 1.0], "x", 2)]
    coded, books = vector_codes.learn_codes(spark.createDataFrame(odd + sound, schema), parts=2)
    got = coded.collect()
    assert coded.columns == ["vec_id", "label", "code", "error"]
    assert sorted((r.vec_id or 0, bytes(r.code), r.error) for r in got) == [
        (0, b"\2\2", 0), (6, b"\0\0", 0), (6, b"\0\0", 0)]
    assert books.entries[:, 0].tolist() == [[512], [-1]]
    coded, books = vector_codes.learn_codes(spark.createDataFrame(odd[:5], schema))
    assert coded.count() == 0 and books.entries.size == 0
