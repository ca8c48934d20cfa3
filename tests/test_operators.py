import pandas as pd
import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from kestrel.operators.aggregates import (
    distinct_values,
    grouping_report,
    labelled_total,
    one_row_per_key,
    sorted_values,
)
from kestrel.operators.custom import (
    combine_by_key,
    map_batches,
    map_partitions_indexed,
    python_column,
)
from kestrel.operators.ordering import arg_extremes, top_k
from kestrel.operators.partitioning import cut_lineage, keep_for_reuse
from kestrel.operators.sampling import random_split_column, sample_exact
from kestrel.operators.sets import (
    except_distinct,
    intersect_distinct,
    subtract_keep_duplicates,
    union_all,
    union_distinct,
)
from kestrel.session import checkpoint_root, scratch_path


def ints(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} int")


def test_three_kinds_of_difference(spark):
    left, right = ints(spark, [1, 1, 2, 2, None]), ints(spark, [2, None])
    assert [r.v for r in except_distinct(left, right).collect()] == [1]
    assert sorted(r.v for r in subtract_keep_duplicates(left, right).collect()) == [1, 1]
    assert sorted(r.v for r in left.exceptAll(right).collect()) == [1, 1, 2]


def test_union_and_intersection(spark):
    # Repeats and nulls on both sides; a null is a value like any other.
    a, b = ints(spark, [7, 7, 2, None, None, -4]), ints(spark, [None, 2, 2, 11])

    def values(df):
        return sorted((r.v for r in df.collect()), key=lambda v: (v is None, v or 0))

    assert values(intersect_distinct(a, b)) == [2, None]
    assert values(except_distinct(a, b)) == [-4, 7]
    assert values(except_distinct(b, a)) == [11]
    assert values(union_distinct(a, b)) == [-4, 2, 7, 11, None]
    assert values(union_all(a, b)) == [-4, 2, 2, 2, 7, 7, 11, None, None, None]


def test_top_k_breaks_ties_and_avoids_a_sort(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "k string, m int")
    got = top_k(df, [F.col("m").desc(), F.col("k")], 3)
    assert [tuple(r) for r in got.collect()] == [(1, "c", 3), (2, "a", 2), (3, "b", 2)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_arg_extremes(spark):
    df = spark.createDataFrame([("b", 1), ("a", 1), ("c", 5), ("d", 5)], "k string, m bigint")
    got = {r.extreme: (r.k, r.m) for r in arg_extremes(df, "k", "m").collect()}
    assert got == {"least": ("a", 1), "most": ("c", 5)}
    assert arg_extremes(df.where("m > 9"), "k", "m").count() == 0


def test_value_lists_keep_nulls(spark):
    df = spark.createDataFrame([("a", 3), ("a", None), ("a", 1), ("b", None)], "k string, v int")
    got = {r.k: r.vs for r in df.groupBy("k").agg(sorted_values("v", "int").alias("vs")).collect()}
    assert got == {"a": [1, 3, None], "b": [None]}


def test_distinct_values_and_totals(spark):
    df = spark.createDataFrame([("1", "2", 1.0), ("2", None, float("nan")), (None, "3", None)],
                               "a string, b string, x double")
    assert {r.u for r in distinct_values(df, ["a", "b"], "u").collect()} == {"1", "2", "3", None}
    assert tuple(labelled_total(df, "x").collect()[0]) == ("total", 1.0)
    assert tuple(labelled_total(df.where("x > 5"), "x").collect()[0]) == ("total", 0.0)


def test_one_row_per_key(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c")],
                               "k int, v string")
    got = one_row_per_key(df, ["k"])
    assert got.columns == ["k", "v"] and got.count() == 3 and got.exceptAll(df).count() == 0


def test_one_row_per_key_keeps_rows_as_they_are(spark):
    df = spark.createDataFrame([(1, -0.0), (1, -0.0), (2, None)], "k int, v double")
    for keys in (["k"], ["v"], ["k", "v"]):
        assert sorted(map(str, one_row_per_key(df, keys).collect())) == ["Row(k=1, v=-0.0)", "Row(k=2, v=None)"]


def test_one_row_per_key_meets_others_where_it_is(spark, capsys):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string")
    one_row_per_key(df, ["k"]).join(df.select("k").hint("merge"), "k", "left_anti").explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_grouping_report_kinds(spark):
    df = spark.createDataFrame([("x", 1, 2), ("x", 2, 4), ("y", 1, 6)], "a string, b int, v int")
    agg = [F.sum("v").alias("s")]
    assert grouping_report(df, ["a", "b"], "rollup", agg).count() == 3 + 2 + 1
    assert grouping_report(df, ["a", "b"], "cube", agg).count() == 3 + 2 + 2 + 1
    sets = grouping_report(df, ["a", "b"], "sets", agg, sets=[["a"], []])
    assert {(r.a, r.grouping_id, r.s) for r in sets.collect()} == {
        ("x", 1, 6), ("y", 1, 6), (None, 3, 12)}
    with pytest.raises(ValueError):
        grouping_report(df, ["a"], "pivot", agg)


def test_sampling_helpers(spark):
    df = spark.range(1000)
    assert sample_exact(df, 7, seed=1).count() == 7
    assert sample_exact(df, 7, seed=1).collect() == sample_exact(df, 7, seed=1).collect()
    parts = random_split_column(df, [1, 1], seed=2)
    assert parts.count() == 1000 and set(r.split for r in parts.collect()) == {0, 1}
    with pytest.raises(ValueError):
        random_split_column(df, [0, 0], seed=2)


def test_python_steps(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("a", 2.0)],
                               "k string, v double").repartition(3)

    def partial(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [rows["k"].iloc[0]], "s": [rows["v"].sum()],
                             "n": [len(rows)]})

    def merge(states: pd.DataFrame) -> pd.DataFrame:
        s, n = states["s"].sum(), states["n"].sum()
        return pd.DataFrame({"k": [states["k"].iloc[0]], "mean": [s / n]})

    means = combine_by_key(df, ["k"], partial, merge, "k string, s double, n long",
                           "k string, mean double")
    assert {r.k: r.mean for r in means.collect()} == {"a": 2.0, "b": 5.0}

    doubled = map_batches(df, lambda b: b.assign(v=b.v * 2), "k string, v double")
    assert sorted(r.v for r in doubled.collect()) == [2.0, 4.0, 6.0, 10.0]

    def count_rows(index, batches):
        yield pd.DataFrame({"p": [index], "n": [sum(len(b) for b in batches)]})

    counts = map_partitions_indexed(df, count_rows, "p int, n long").collect()
    assert sum(r.n for r in counts) == 4

    upper = python_column(lambda s: s.str.upper(), "string")
    assert sorted(r.u for r in df.select(upper("k").alias("u")).collect()) == ["A", "A", "A", "B"]


def test_reuse_and_lineage(spark):
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    kept = keep_for_reuse(df, StorageLevel.MEMORY_ONLY)
    assert kept.storageLevel == StorageLevel.MEMORY_ONLY
    assert kept.count() == 100
    kept.unpersist()
    cut = cut_lineage(df.repartition(3))
    assert cut.count() == 100
    assert "Exchange" not in cut._jdf.queryExecution().executedPlan().toString()
    assert df.repartition(7).rdd.getNumPartitions() == 7
    assert df.repartition(7).coalesce(2).rdd.getNumPartitions() == 2


def test_scratch_paths(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/"))


def test_scale_settings():
    from kestrel.session import scale_settings

    small = scale_settings(10 * 1024**2, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(100 * 1024**4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600  # 256 MiB each
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_bucketed_tables_join_without_shuffle(spark, tmp_path):
    from kestrel.sources.catalog import read_catalog_table, save_managed_table

    spark.sql(f"CREATE DATABASE IF NOT EXISTS bucket_test LOCATION '{tmp_path / 'db'}'")
    a = spark.range(1000).selectExpr("id % 100 AS k", "id AS a")
    b = spark.range(300).selectExpr("id % 100 AS k", "id AS b")
    save_managed_table(a, "bucket_test", "a", buckets=8, bucket_by=["k"])
    save_managed_table(b, "bucket_test", "b", buckets=8, bucket_by=["k"])
    left, right = read_catalog_table(spark, "bucket_test", "a"), read_catalog_table(
        spark, "bucket_test", "b")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = left.join(right, "k")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert joined.count() == 1000 * 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
