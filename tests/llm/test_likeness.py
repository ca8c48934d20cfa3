"""Near-duplicates, fingerprints, nearest vectors and shards, against brute force."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm import nearest, sharding, simhash, spotsigs
from kestrel.llm.components import components
from kestrel.llm.hamming import forest, links_within


def test_links_equal_brute_force():
    draw = np.random.default_rng(2)
    codes = draw.integers(0, 2**63, 20, dtype=np.uint64)[draw.integers(0, 20, 900)]
    for _ in range(5):
        codes = codes ^ (np.uint64(1) << draw.integers(0, 64, 900).astype(np.uint64))
    codes = np.unique(codes)
    groups = np.zeros(len(codes), dtype=np.int64)
    found = {p for i, j in links_within(codes, groups, 3) for p in zip(i.tolist(), j.tolist())}
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 3
    assert found == {(i, j) for i, j in zip(*map(np.ndarray.tolist, np.nonzero(near))) if i < j}
    root = forest(codes, groups, 3)
    assert all(root[i] == root[j] for i, j in found) and (root <= np.arange(len(root))).all()


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, k) for k in range(101, 140)] + [(7, 7), (139, 100)]
    got = dict(map(tuple, components(spark.createDataFrame(chain + star, "a int, b int")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}
    assert components(spark.createDataFrame([], "a int, b int")).count() == 0


def test_large_files_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "COMPARED_AT_ONCE", 8)
    codes = spark.range(200).select(F.col("id").alias("code"))  # every two differ by a few bits
    linked = components(simhash._linked(codes, 3))
    assert linked.agg(F.min("component"), F.max("component"), F.count("*")).first() == (0, 0, 199)


def test_groups_equal_brute_force(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = sorted(map(tuple, simhash.near_duplicates(documents).collect()))
    codes = np.array([int(r[1], 16) for r in rows], dtype=np.uint64)
    group = np.array([r[0] for r in rows])
    near = [np.flatnonzero(np.bitwise_count(codes ^ c) <= 3) for c in codes]
    while (smaller := np.array([group[n].min() for n in near])).tolist() != group.tolist():
        group = smaller
    assert group.tolist() == [r[2] for r in rows]


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    groups = simhash.near_duplicates(odd_documents)
    got = Counter(map(tuple, groups.collect()))
    assert sum(got.values()) == 8
    assert {r[2] for r in got if r[0] in (2, 3, 4)} == {2}  # nothing to hash in any of them
    # An id that repeats with another text, which is nobody's duplicate.
    repeated = odd_documents.unionByName(
        odd_documents.filter("doc_id = 6").withColumn("text", F.lit("quite another text under a known id"))
    )
    kept = simhash.one_of_each(repeated)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 5, 6, 6]
    assert simhash.near_duplicates(no_documents).count() == 0


def test_signatures_skip_common_words(spark, odd_documents):
    rows = spark.createDataFrame(
        [("The cat of the hat!", "the CAT, hat"), ("", None), ("one", "two"), ("in", "x")],
        "a string, b string")
    a, b = spotsigs.signatures(F.col("a")), spotsigs.signatures(F.col("b"))
    got = rows.select(F.size(a), F.size(b), spotsigs.likeness(a, b)).collect()
    assert got[0][2] > 0 and tuple(got[1]) == (0, 0, 1.0) and got[2][2] == 0.0
    prints = odd_documents.select("text", spotsigs.fingerprint(spotsigs.signatures(F.col("text"))))
    assert len({r[1] for r in prints.filter("doc_id = 1").collect()}) == 1


def test_nearest_vectors_of_many_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_VECTORS", 60)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 7)
    vectors = np.random.default_rng(8).normal(size=(700, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    rows = nearest.nearest_vectors(df, F.col("vec_id") % 10 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    best = {q: np.argsort(np.where(np.arange(700) == q, 9, -(unit @ unit[q])))[:5].tolist() for q in range(0, 700, 10)}
    assert len(rows) == 350 and sum(r.vec_id in best[r.query_id] for r in rows) >= 340


def test_nearest_vectors_with_odd_rows(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(900, 16)).astype(np.float32)
    vectors[100:160] = vectors[50]  # many copies of a query's vector
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5050, [0.0] * 16, 1), (5100, [float("nan")] * 16, 1),
           (5150, [1.0] * 15 + [None], 1), (0, rows[0][1], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, rank int")
    got = {}
    for r in nearest.nearest_vectors(df, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    right = 0
    for query, found in got.items():
        cosine = np.where(np.arange(900) == query, -9, unit @ unit[query]).round(12)
        right += len(set(found) & set(np.lexsort([np.arange(900), -cosine])[:5].tolist()))
    assert sorted(got) == list(range(0, 900, 50)) and right >= 0.9 * 5 * 18
    assert got[50] == [100, 101, 102, 103, 104]
    short = spark.createDataFrame([(k, [1.0, float(k)], 1) for k in range(6000, 6004)], df.schema)
    mixed = nearest.nearest_vectors(df.filter("vec_id < 90").union(short), F.col("vec_id") % 50 == 0)
    near = {q: [r.vec_id for r in mixed.filter(F.col("query_id") == q).orderBy("rank").collect()] for q in (50, 6000)}
    assert near[6000] == [6001, 6002, 6003] and len(near[50]) == 5 and max(near[50]) < 90
    few = df.filter("vec_id in (0, 1, 2)")
    assert nearest.nearest_vectors(few, F.col("vec_id") == 0).count() == 2
    assert nearest.nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_few_rows_move_when_a_shard_goes(spark, odd_documents):
    names = [f"s{k}" for k in range(20)]
    before, after = (sharding.lookup_table(n, 2003) for n in (names, names[:-1]))
    shares = Counter(before).values()
    assert max(shares) - min(shares) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True)) / 2003
    assert 0.05 <= moved < 0.15
    placed = sharding.assign_shards(odd_documents, ["doc_id"], names, 2003)
    assert placed.count() == 8 and placed.filter("shard is null").count() == 0
