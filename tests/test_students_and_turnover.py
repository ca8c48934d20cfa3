import math

import pytest
from pyspark.sql import functions as F

from kestrel.operators.schema import MissingColumnsError
from kestrel.plans import students as st
from kestrel.plans import turnover as to
from kestrel.sources.files import read_table, write_csv
from tests.helpers import assert_same, duck


def people(spark, rows):
    return spark.createDataFrame(rows, "name string, age int, gpa float")


def test_small_student_reports(spark):
    df = people(spark, [("orla", 20, 1.5), ("piet", 19, 2.5), ("orla", 11, None),
                        ("orla", 11, None), (None, None, 3.0)])
    assert sorted(r.name for r in st.names_in_age_band(df).collect()) == ["orla", "orla", "piet"]
    per = {r.name: r.students for r in st.students_per_name(df).collect()}
    assert per == {"orla": 3, "piet": 1, None: 1}
    assert st.distinct_students(df).count() == 4
    ages = [r.age for r in st.one_student_per_age(df).collect()]
    assert sorted(ages, key=lambda a: (a is None, a)) == [11, 19, 20, None]
    gpas = {r.name: r.gpas for r in st.gpas_per_name(df).collect()}
    assert gpas["orla"] == [1.5, None, None]
    stats = {r.name: tuple(r)[1:] for r in st.student_name_stats(df).collect()}
    assert stats["orla"] == (1, 1.5, 1.5, 14.0)
    assert stats[None] == (1, 3.0, 3.0, None)
    assert tuple(st.gpa_stats(df).collect()[0]) == (3, 3.0, 1.5, 7 / 3, 7.0)


def test_empty_gpa_stats(spark):
    assert tuple(st.gpa_stats(people(spark, [("a", 1, None)])).collect()[0]) == (
        0, None, None, None, None)


def test_conform_fails_on_missing_column(spark):
    with pytest.raises(MissingColumnsError):
        st.students_conform_schema(spark.createDataFrame([("a", 1)], "name string, age int"))
    df = people(spark, [("a", 1, 1.59)]).withColumn("extra", F.lit(1))
    out = st.students_conform_schema(df)
    assert out.dtypes == [("name", "string"), ("age", "bigint"), ("gpa", "double")]
    assert out.collect()[0].gpa == pytest.approx(1.59, abs=1e-6)


def test_filters(spark):
    df = people(spark, [("kate", 18, 1.0), ("KAte", 30, 1.0), ("karl", 50, 1.0), (None, 18, 1.0),
                        ("bob", None, 1.0), ("kate", 18, 1.0)])
    assert st.students_name_like(df).count() == 3
    assert st.students_age_in(df).count() == 5


def test_samples(spark, sf001):
    df = read_table(spark, sf001, "students")
    n = df.count()
    kept = st.student_sample(df).count()
    assert abs(kept - 0.4 * n) <= 4 * math.sqrt(0.24 * n)
    assert st.student_sample(df).collect() == st.student_sample(df).collect()
    rep = st.student_sample_replacement(df).count()
    assert abs(rep - 0.6 * n) <= 4 * math.sqrt(0.6 * n)
    exact = st.student_sample_exact(df)
    assert exact.count() == 10 and exact.exceptAll(df).count() == 0
    assert st.student_sample_exact(people(spark, [("a", 1, 1.0)])).count() == 1
    split = st.student_random_split(df)
    sizes = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert sum(sizes.values()) == n
    for part, w in enumerate((0.5, 0.2, 0.3)):
        assert abs(sizes[part] - n * w) <= 4 * math.sqrt(n * w * (1 - w))
    assert split.drop("split").exceptAll(df).count() == 0
    assert df.exceptAll(split.drop("split")).count() == 0


def test_sample_keeps_share_of_large_groups(spark, sf001):
    df = read_table(spark, sf001, "students")
    sample = st.student_sample(df)
    for lo, hi in ((18, 47), (48, 77)):
        n = df.where(F.col("age").between(lo, hi)).count()
        k = sample.where(F.col("age").between(lo, hi)).count()
        if n >= 1000:
            assert abs(k - 0.4 * n) <= 4 * math.sqrt(0.24 * n)


def test_to_table_and_back(spark, sf001, tmp_path):
    tsv = str(tmp_path / "students")
    write_csv(read_table(spark, sf001, "students"), tsv, header=False, sep="\t", null_value="\\N")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS school_test LOCATION '{tmp_path / 'db'}'")
    back = st.students_to_table(spark, tsv, "school_test", "older", null_value="\\N")
    assert_same(back, duck(sf001), st.STUDENTS_OLDER_THAN_50_SQL)
    written = back.count()
    again = st.students_to_table(spark, tsv, "school_test", "older", null_value="\\N")
    assert again.count() == written  # replaced, not appended


def test_to_database_and_back(spark, sf001, tmp_path):
    tsv = str(tmp_path / "students")
    write_csv(read_table(spark, sf001, "students"), tsv, header=False, sep="\t", null_value="\\N")
    url = "jdbc:derby:memory:school_test;create=true"  # in-process database, no server
    back = st.students_to_jdbc(spark, tsv, url, "YOUNG",
                               driver="org.apache.derby.jdbc.EmbeddedDriver", null_value="\\N")
    assert_same(back, duck(sf001), st.STUDENTS_YOUNGER_THAN_30_SQL)


STUDENT_EXPECTED = [
    ("names_in_age_band", st.names_in_age_band, st.NAMES_IN_AGE_BAND_SQL, False),
    ("students_per_name", st.students_per_name, st.STUDENTS_PER_NAME_SQL, False),
    ("student_name_stats", st.student_name_stats, st.STUDENT_NAME_STATS_SQL, False),
    ("gpas_per_name", st.gpas_per_name, st.GPAS_PER_NAME_SQL, False),
    ("distinct_students", st.distinct_students, st.DISTINCT_STUDENTS_SQL, False),
    ("top_students_by_gpa", st.top_students_by_gpa, st.TOP_STUDENTS_BY_GPA_SQL, True),
    ("gpa_stats", st.gpa_stats, st.GPA_STATS_SQL, False),
    ("students_name_like", st.students_name_like, st.STUDENTS_NAME_LIKE_SQL, False),
    ("students_age_in", st.students_age_in, st.STUDENTS_AGE_IN_SQL, False),
    ("students_conform_schema", st.students_conform_schema, st.STUDENTS_CONFORM_SCHEMA_SQL, False),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", STUDENT_EXPECTED,
                         ids=[r[0] for r in STUDENT_EXPECTED])
def test_student_reports_match_expected_sql(spark, data_root, which, name, job, sql, ordered):
    tables = f"{data_root}/{which}"
    assert_same(job(read_table(spark, tables, "students")), duck(tables), sql, ordered)


def test_one_student_per_age_is_whole_rows(spark, data_root):
    df = read_table(spark, f"{data_root}/odd", "students")
    one = st.one_student_per_age(df)
    assert one.count() == df.select("age").distinct().count()
    assert one.exceptAll(df).count() == 0


def sales(spark):
    return spark.createDataFrame(
        [("Tarn", 2020, 70), ("Umber", 2022, 3), ("Tarn", 2020, 5), ("Umber", 2020, 12)], "city string, year int, amount int")


def test_rollup_of_sales(spark):
    rows = [tuple(r) for r in to.turnover_rollup(sales(spark)).collect()]
    assert len(rows) == 6
    assert rows[-1] == (None, None, 3, 90)
    assert ("Tarn", None, 1, 75) in rows and ("Umber", 2022, 0, 3) in rows


def test_rollup_tells_null_keys_from_subtotals(spark):
    df = spark.createDataFrame([(None, 2016, 5), (None, None, 7), ("A", None, 1)],
                               "city string, year int, amount int")
    rows = {tuple(r) for r in to.turnover_rollup(df).collect()}
    assert (None, None, 0, 7) in rows and (None, None, 1, 12) in rows
    assert (None, None, 3, 13) in rows and ("A", None, 0, 1) in rows and ("A", None, 1, 1) in rows


def test_fold_and_scale_do_not_depend_on_partitions(spark):
    df = spark.createDataFrame([("a", 1, 1), ("a", 1, 1), ("b", 1, 1), ("c", 1, None)],
                               "city string, year int, amount int")
    for parts in (1, 6):
        d = df.repartition(parts)
        assert {r.city: r.folded for r in to.turnover_fold(d).collect()} == {
            "a": 22, "b": 11, "c": None}
    prices = spark.createDataFrame([("Tarn", 1, 25), ("Umber", 1, 5), ("Tarn", 2, 40)],
                                   "city string, year int, amount int")
    scaled = {r.city: r.scaled for r in to.turnover_scaled(prices.repartition(3)).collect()}
    assert scaled == pytest.approx({"Tarn": 52.0, "Umber": 4.0})
    means = {r.city: tuple(r)[1:] for r in to.turnover_mean_by_town(df).collect()}
    assert means == {"a": (2, 2, 1.0), "b": (1, 1, 1.0), "c": (None, 0, None)}


def test_values_keep_nulls(spark):
    df = spark.createDataFrame([("a", 1, 3), ("a", 1, None), ("a", 1, 1), ("a", 1, 3)],
                               "city string, year int, amount int")
    assert to.turnover_values(df).collect()[0].amounts == [1, 3, 3, None]


TURNOVER_EXPECTED = [
    ("turnover_rollup", to.turnover_rollup, to.TURNOVER_ROLLUP_SQL, True),
    ("turnover_fold", to.turnover_fold, to.TURNOVER_FOLD_SQL, False),
    ("turnover_scaled", to.turnover_scaled, to.TURNOVER_SCALED_SQL, False),
    ("turnover_values", to.turnover_values, to.TURNOVER_VALUES_SQL, False),
    ("turnover_mean_by_town", to.turnover_mean_by_town, to.TURNOVER_MEAN_BY_TOWN_SQL, False),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", TURNOVER_EXPECTED,
                         ids=[r[0] for r in TURNOVER_EXPECTED])
def test_turnover_matches_expected_sql(spark, data_root, which, name, job, sql, ordered):
    tables = f"{data_root}/{which}"
    assert_same(job(read_table(spark, tables, "town_turnover")), duck(tables), sql, ordered)
