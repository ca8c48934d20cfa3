import pytest

from kestrel.operators.joins import join_dimension
from kestrel.plans import people
from kestrel.sources.files import read_table
from tests.helpers import assert_same, duck


@pytest.fixture(scope="module")
def small(spark):
    residents = spark.createDataFrame(
        [(10, "Ada", 7), (11, "Bo", 9), (12, "Cy", 7), (13, "Di", 7), (14, "Ed", 40), (15, "Flo", None)],
        "id bigint, name string, city_id int")
    towns = spark.createDataFrame([(1, "Umber"), (7, "Mill Bay"), (9, "Fenwick"), (20, "Tarn")],
                                  "id int, name string")
    return residents, towns


def test_join_row_counts(small):
    r, t = small  # four residents live in two of four towns
    counts = {how: people.residents_join(r, t, how).count()
              for how in ("inner", "left", "right", "full")}
    assert counts == {"inner": 4, "left": 6, "right": 6, "full": 8}
    assert people.residents_with_town(r, t).count() == 4
    assert {x.id for x in people.residents_without_town(r, t).collect()} == {14, 15}
    assert people.residents_cross_filtered(r, t).count() == 4
    assert people.town_pairs(t).count() == 16


def test_counts_and_one_town(small):
    r, t = small
    per_town = {x.town_name: x.residents for x in people.residents_per_town(r, t).collect()}
    assert per_town == {"Umber": 0, "Mill Bay": 3, "Fenwick": 1, "Tarn": 0}
    assert sorted(x.id for x in people.city_residents(r, t, "Mill Bay").collect()) == [10, 12, 13]
    assert people.city_residents(r, t, "Atlantis").count() == 0
    # The default town is the one whose id is 1 (Umber), which has nobody.
    assert people.city_residents(r, t).count() == 0


def test_outer_joins_equal_sparks_own_with_and_without_broadcast(spark, small):
    r, t = small
    rr = r.withColumnRenamed("id", "rid").withColumnRenamed("name", "rname")
    tt = t.withColumnRenamed("id", "tid").withColumnRenamed("name", "tname")
    key, before = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold")
    try:
        for limit in ("-1", before):
            spark.conf.set(key, limit)
            for how in ("inner", "left", "right", "full", "left_semi", "left_anti"):
                got = join_dimension(rr, tt, "city_id", "tid", how)
                plain = rr.join(tt, rr.city_id == tt.tid, how)
                assert sorted(map(tuple, got.collect()), key=str) == sorted(
                    map(tuple, plain.collect()), key=str), how
    finally:
        spark.conf.set(key, before)


def test_filtered_product_is_an_equi_join(spark, sf001):
    r, t = read_table(spark, sf001, "residents"), read_table(spark, sf001, "towns")
    plan = people.residents_cross_filtered(r, t)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_name_matches_multiplies_per_name(spark):
    students = spark.createDataFrame([("ann", 20, 3.0), ("ann", 21, 2.0), (None, 30, 1.0),
                                      ("bob", 22, 1.5)], "name string, age int, gpa float")
    residents = spark.createDataFrame([(1, "ann", 1), (2, "ann", 3), (3, None, 5), (4, "Ann", 7)],
                                      "id bigint, name string, city_id int")
    got = people.name_matches(students, residents)
    assert got.columns == ["name", "age", "gpa", "resident_id", "city_id"]
    assert got.where("name = 'ann'").count() == 4
    assert got.where("name IS NULL").count() == 1
    assert got.count() == 5


EXPECTED = [
    ("inner", lambda r, t: people.residents_join(r, t, "inner"), people.RESIDENTS_JOIN_INNER_SQL),
    ("left", lambda r, t: people.residents_join(r, t, "left"), people.RESIDENTS_JOIN_LEFT_SQL),
    ("right", lambda r, t: people.residents_join(r, t, "right"), people.RESIDENTS_JOIN_RIGHT_SQL),
    ("full", lambda r, t: people.residents_join(r, t, "full"), people.RESIDENTS_JOIN_FULL_SQL),
    ("cross", people.residents_cross_filtered, people.RESIDENTS_CROSS_FILTERED_SQL),
    ("with", people.residents_with_town, people.RESIDENTS_WITH_TOWN_SQL),
    ("without", people.residents_without_town, people.RESIDENTS_WITHOUT_TOWN_SQL),
    ("per_town", people.residents_per_town, people.RESIDENTS_PER_TOWN_SQL),
    ("pairs", lambda r, t: people.town_pairs(t), people.TOWN_PAIRS_SQL),
    ("city", people.city_residents, people.CITY_RESIDENTS_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", EXPECTED, ids=[r[0] for r in EXPECTED])
def test_matches_expected_sql(spark, data_root, which, name, job, sql):
    tables = f"{data_root}/{which}"
    r, t = read_table(spark, tables, "residents"), read_table(spark, tables, "towns")
    assert_same(job(r, t), duck(tables), sql)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_name_matches_expected_sql(spark, data_root, which):
    tables = f"{data_root}/{which}"
    got = people.name_matches(read_table(spark, tables, "students"),
                              read_table(spark, tables, "residents"))
    assert_same(got, duck(tables), people.NAME_MATCHES_SQL)
