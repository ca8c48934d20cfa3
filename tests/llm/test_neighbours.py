"""The next document by id, and likeness of fingerprints, against plain versions."""

import random

from pyspark.sql import functions as F

from kestrel.llm import neighbours, spotsigs


def test_next_documents_equal_a_sorted_list(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_RANGE", 5)
    pick = random.Random(4)
    # Two dense runs of ids, an outlying one, and a row without an id.
    ids = [*range(400), *range(10**9, 10**9 + 300), 10**15, -7, None]
    rows = [(i, f"text {pick.random()}") for i in ids]
    got = neighbours.with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    ordered = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    following = {text: ordered[(k + 1) % len(ordered)][1] for k, (_, text) in enumerate(ordered)}
    assert len(got) == len(rows) and {r.text: r.next_text for r in got} == following
    single = neighbours.with_next(spark.createDataFrame(rows[:1], "doc_id long, text string")).collect()
    assert [(r.text, r.next_text) for r in single] == [(rows[0][1], rows[0][1])]


def test_no_range_holds_most_documents(spark):
    rows = spark.range(20_000).union(spark.range(10**15, 10**15 + 1)).withColumnRenamed("id", "doc_id")
    edges = rows.approxQuantile("doc_id", [k / 256 for k in range(257)], 1 / 1024)
    shares = [sum(a <= i < b for i in range(20_000)) for a, b in zip(edges, edges[1:])]
    assert max(shares) < 400


def test_likeness_is_the_share_of_common_signatures(spark):
    pick = random.Random(9)
    sets = [(pick.sample(range(80), k=pick.randrange(60)), pick.sample(range(80), k=pick.randrange(60)))
            for _ in range(200)]
    rows = spark.createDataFrame(sets, "a array<int>, b array<int>")
    for r in rows.select("a", "b", spotsigs.likeness(F.col("a"), F.col("b")).alias("x")).collect():
        either = set(r.a) | set(r.b)
        assert abs(r.x - (len(set(r.a) & set(r.b)) / len(either) if either else 1.0)) < 1e-12
