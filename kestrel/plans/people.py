"""People and the towns they live in.

``residents`` (id, name, city_id) is the large side; ``towns`` (id, name) is a small dimension.
Every join goes through ``join_dimension``, which broadcasts the towns only after proving them
small and keeps the residents from being shuffled even for the joins that must keep every town.
A null ``city_id`` matches no town.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.joins import join_dimension, null_safe_join
from kestrel.sources.files import read_table


def _residents(residents: DataFrame) -> DataFrame:
    return residents.select(
        F.col("id").alias("resident_id"),
        F.col("name").alias("resident_name"),
        F.col("city_id"),
    )


def _towns(towns: DataFrame) -> DataFrame:
    return towns.select(F.col("id").alias("town_id"), F.col("name").alias("town_name"))


def residents_join(residents: DataFrame, towns: DataFrame, how: str) -> DataFrame:
    """Residents paired with their town: ``inner``, ``left`` (every resident), ``right`` (every
    town) or ``full``. Columns resident_id, resident_name, city_id, town_id, town_name."""
    return join_dimension(_residents(residents), _towns(towns), "city_id", "town_id", how)


def residents_cross_filtered(residents: DataFrame, towns: DataFrame) -> DataFrame:
    """All (resident, town) pairs filtered on matching ids. The optimizer turns the filtered
    product into an equi-join, so no product is ever built; the rows equal the inner join."""
    r, t = _residents(residents), _towns(towns)
    return r.crossJoin(t).where(F.col("city_id") == F.col("town_id"))


def residents_with_town(residents: DataFrame, towns: DataFrame) -> DataFrame:
    """Residents whose town exists, own columns only, each once (a semi join)."""
    return join_dimension(residents, _towns(towns), "city_id", "town_id", "left_semi")


def residents_without_town(residents: DataFrame, towns: DataFrame) -> DataFrame:
    """Residents whose town is null or unknown, own columns only (an anti join)."""
    return join_dimension(residents, _towns(towns), "city_id", "town_id", "left_anti")


def residents_per_town(residents: DataFrame, towns: DataFrame) -> DataFrame:
    """Residents of every town, 0 for empty towns. Residents are counted per city id first (a
    partial aggregate per task), and only the counts meet the towns."""
    counts = residents.where(F.col("city_id").isNotNull()).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("residents")
    )
    joined = _towns(towns).join(counts, F.col("town_id") == F.col("city_id"), "left")
    return joined.select(
        "town_id", "town_name", F.coalesce(F.col("residents"), F.lit(0)).alias("residents")
    )


def town_pairs(towns: DataFrame) -> DataFrame:
    """Every ordered pair of towns, a town with itself included: n * n rows."""
    left = towns.select(F.col("id").alias("left_id"), F.col("name").alias("left_name"))
    right = towns.select(F.col("id").alias("right_id"), F.col("name").alias("right_name"))
    return left.crossJoin(right)


# The one-town listing as SQL text over a named view of the join; the default town is the one
# whose id is 1.
TOWN_RESIDENTS_QUERY = "SELECT id, name, city FROM {view} WHERE city = :town"
FIRST_TOWN_RESIDENTS_QUERY = (
    "SELECT id, name, city FROM {view} WHERE city = (SELECT name FROM {{towns}} WHERE id = 1)"
)


def city_residents(
    residents: DataFrame, towns: DataFrame, town: str | None = None, view: str = "resident_towns"
) -> DataFrame:
    """Residents of the town named ``town`` (exact text); by default the town whose id is 1.

    The join of residents to towns is registered as temporary view ``view`` and filtered in SQL;
    the optimizer pushes the name filter into the towns side before the join.
    """
    joined = join_dimension(
        residents.select("id", "name", "city_id"),
        towns.select(F.col("id").alias("town_id"), F.col("name").alias("city")),
        "city_id",
        "town_id",
        "inner",
    ).select("id", "name", "city")
    joined.createOrReplaceTempView(view)
    spark = residents.sparkSession
    if town is None:
        return spark.sql(FIRST_TOWN_RESIDENTS_QUERY.format(view=view), towns=towns)
    return spark.sql(TOWN_RESIDENTS_QUERY.format(view=view), args={"town": town})


def name_matches(students: DataFrame, residents: DataFrame) -> DataFrame:
    """Every (student row, resident) pair with equal names, null matching null; the name appears
    once. A name held by m students and k residents gives m * k rows, as the pairs are the result.
    Both sides are shuffled on the name; adaptive execution splits a very common name's partition
    across tasks."""
    s = students.select("name", "age", "gpa")
    r = residents.select("name", F.col("id").alias("resident_id"), "city_id")
    return null_safe_join(s, r, "name", "inner")


# --------------------------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------------------------


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "residents"), read_table(spark, tables_dir, "towns")


def residents_join_inner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return residents_join(*_tables(spark, tables_dir), "inner")


def residents_join_left_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return residents_join(*_tables(spark, tables_dir), "left")


def residents_join_right_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return residents_join(*_tables(spark, tables_dir), "right")


def residents_join_full_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return residents_join(*_tables(spark, tables_dir), "full")


def residents_cross_filtered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return residents_cross_filtered(*_tables(spark, tables_dir))


def residents_with_town_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return residents_with_town(*_tables(spark, tables_dir))


def residents_without_town_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return residents_without_town(*_tables(spark, tables_dir))


def residents_per_town_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return residents_per_town(*_tables(spark, tables_dir))


def town_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return town_pairs(read_table(spark, tables_dir, "towns"))


def city_residents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_residents(*_tables(spark, tables_dir))


def name_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_matches(
        read_table(spark, tables_dir, "students"), read_table(spark, tables_dir, "residents")
    )


# --------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect).
# --------------------------------------------------------------------------------------------

_PAIR_COLUMNS = ("r.id AS resident_id, r.name AS resident_name, r.city_id, "
                 "t.id AS town_id, t.name AS town_name")

RESIDENTS_JOIN_INNER_SQL = (
    f"SELECT {_PAIR_COLUMNS} FROM residents r JOIN towns t ON r.city_id = t.id")
RESIDENTS_JOIN_LEFT_SQL = (
    f"SELECT {_PAIR_COLUMNS} FROM residents r LEFT JOIN towns t ON r.city_id = t.id")
RESIDENTS_JOIN_RIGHT_SQL = (
    f"SELECT {_PAIR_COLUMNS} FROM residents r RIGHT JOIN towns t ON r.city_id = t.id")
RESIDENTS_JOIN_FULL_SQL = (
    f"SELECT {_PAIR_COLUMNS} FROM residents r FULL JOIN towns t ON r.city_id = t.id")
RESIDENTS_CROSS_FILTERED_SQL = (
    f"SELECT {_PAIR_COLUMNS} FROM residents r CROSS JOIN towns t WHERE r.city_id = t.id")
RESIDENTS_WITH_TOWN_SQL = (
    "SELECT id, name, city_id FROM residents r "
    "WHERE EXISTS (SELECT 1 FROM towns t WHERE t.id = r.city_id)")
RESIDENTS_WITHOUT_TOWN_SQL = (
    "SELECT id, name, city_id FROM residents r "
    "WHERE NOT EXISTS (SELECT 1 FROM towns t WHERE t.id = r.city_id)")
RESIDENTS_PER_TOWN_SQL = (
    "SELECT t.id AS town_id, t.name AS town_name, count(r.id)::BIGINT AS residents "
    "FROM towns t LEFT JOIN residents r ON r.city_id = t.id GROUP BY t.id, t.name")
TOWN_PAIRS_SQL = (
    "SELECT a.id AS left_id, a.name AS left_name, b.id AS right_id, b.name AS right_name "
    "FROM towns a CROSS JOIN towns b")
CITY_RESIDENTS_SQL = (
    "SELECT r.id, r.name, t.name AS city FROM residents r JOIN towns t ON r.city_id = t.id "
    "WHERE t.name = (SELECT name FROM towns WHERE id = 1)")
NAME_MATCHES_SQL = (
    "SELECT s.name, s.age, s.gpa, r.id AS resident_id, r.city_id "
    "FROM students s JOIN residents r ON s.name IS NOT DISTINCT FROM r.name")
