"""Student tables: loads into a catalog table and a database, filters, per-name statistics,
de-duplication, rankings and random samples. A student row is (name, age, gpa); rows may repeat
and any value may be null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.aggregates import one_row_per_key, sorted_values
from kestrel.operators.ordering import top_k
from kestrel.operators.sampling import (
    random_split_column,
    sample_bernoulli,
    sample_exact,
    sample_with_replacement,
)
from kestrel.operators.schema import conform
from kestrel.schemas import STUDENT, STUDENT_RECORD
from kestrel.sources.catalog import read_catalog_table, save_managed_table
from kestrel.sources.files import read_table, read_tsv_with_schema
from kestrel.sources.jdbc import read_jdbc_table, replace_jdbc_table

DEFAULT_SEED = 2024


def read_student_file(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """The tab-separated student file (name, age, gpa; no header) bound to its declared schema.
    ``null_value`` is the file's null marker, if it has one (else empty fields are null)."""
    return read_tsv_with_schema(spark, path, STUDENT, null_value=null_value)


def students_to_table(
    spark: SparkSession,
    student_file: str,
    database: str,
    table: str,
    min_age: int = 50,
    null_value: str | None = None,
) -> DataFrame:
    """Load students older than ``min_age`` into managed table ``database.table``, replacing it,
    and return the rows of the written table."""
    older = read_student_file(spark, student_file, null_value).where(F.col("age") > min_age)
    save_managed_table(older, database, table, mode="overwrite")
    return read_catalog_table(spark, database, table)


def students_to_jdbc(
    spark: SparkSession,
    student_file: str,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    max_age: int = 30,
    column_types: str | None = None,
    null_value: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Load students younger than ``max_age`` into database table ``table``, replacing its rows,
    and return the rows read back from the database, by ranges of age. At most ``connections``
    are open at a time."""
    younger = read_student_file(spark, student_file, null_value).where(F.col("age") < max_age)
    replace_jdbc_table(
        younger, url, table, user, password, driver, column_types, num_partitions=connections
    )
    written = read_jdbc_table(
        spark, url, table, user, password, driver, "age", 0, max_age, connections
    )
    return written.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in STUDENT.fields]
    )


def names_in_age_band(students: DataFrame, low: int = 10, high: int = 20) -> DataFrame:
    """Names of students with ``low < age < high``; null ages never qualify."""
    return students.where((F.col("age") > low) & (F.col("age") < high)).select("name")


def students_per_name(students: DataFrame) -> DataFrame:
    """Rows per exact name, null being one name."""
    return students.groupBy("name").agg(F.count(F.lit(1)).alias("students"))


def student_name_stats(students: DataFrame) -> DataFrame:
    """Per name: count, sum and mean of the non-null grade points, and the mean age."""
    stats = students.groupBy("name").agg(
        F.count("gpa").alias("gpa_count"),
        F.sum(F.col("gpa").cast("double")).alias("gpa_sum"),
        F.avg("age").alias("age_avg"),
    )
    return stats.select(
        "name", "gpa_count", "gpa_sum",
        (F.col("gpa_sum") / F.col("gpa_count")).alias("gpa_avg"),
        "age_avg",
    )


def gpas_per_name(students: DataFrame) -> DataFrame:
    """Every grade point of each name in one list, ascending, nulls kept and last.

    The list of a name is one value, so a single name's rows must fit in one task.
    """
    return students.groupBy("name").agg(sorted_values("gpa", "float").alias("gpas"))


def gpa_counts_per_name(students: DataFrame) -> DataFrame:
    """How often each name has each grade point: what `gpas_per_name` lists, for names of any size."""
    return students.groupBy("name", "gpa").agg(F.count(F.lit(1)).alias("students"))


def gpa_counts_per_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gpa_counts_per_name(_students(spark, tables_dir))


def distinct_students(students: DataFrame) -> DataFrame:
    """Student rows with exact repeats removed; nulls equal nulls."""
    return students.select("name", "age", "gpa").distinct()


def one_student_per_age(students: DataFrame) -> DataFrame:
    """One whole student row per age, null ages forming one group."""
    return one_row_per_key(students.select("name", "age", "gpa"), ["age"])


def top_students_by_gpa(students: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest grade points, ties by name then age (nulls last)."""
    ranked = students.where(F.col("gpa").isNotNull()).select("name", "age", "gpa")
    order = [F.col("gpa").desc(), F.col("name").asc_nulls_last(), F.col("age").asc_nulls_last()]
    return top_k(ranked, order, k)


def gpa_stats(students: DataFrame) -> DataFrame:
    """Count, largest, smallest, mean and total of the non-null grade points."""
    g = F.col("gpa").cast("double")
    return students.agg(
        F.count(g).alias("students"),
        F.max(g).alias("gpa_max"),
        F.min(g).alias("gpa_min"),
        F.avg(g).alias("gpa_mean"),
        F.sum(g).alias("gpa_sum"),
    )


def students_name_like(students: DataFrame, pattern: str = "ka%") -> DataFrame:
    """Rows whose name matches the SQL ``LIKE`` pattern, case-sensitive; a prefix pattern is
    pushed down to the file scan as a starts-with filter."""
    return students.where(F.col("name").like(pattern))


def students_age_in(students: DataFrame, ages: Sequence[int] = (18, 30, 50)) -> DataFrame:
    """Rows whose age is one of ``ages``."""
    return students.where(F.col("age").isin(*ages))


def students_conform_schema(students: DataFrame) -> DataFrame:
    """Rows viewed as the declared student record (name text, age bigint, gpa double); fails when
    a declared column is missing."""
    return conform(students, STUDENT_RECORD)


def student_sample(students: DataFrame, fraction: float = 0.4, seed: int = DEFAULT_SEED):
    """Each student row kept independently with probability ``fraction``."""
    return sample_bernoulli(students, fraction, seed)


def student_sample_replacement(
    students: DataFrame, fraction: float = 0.6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Each student row repeated a Poisson(``fraction``) number of times."""
    return sample_with_replacement(students, fraction, seed)


def student_sample_exact(students: DataFrame, n: int = 10, seed: int = DEFAULT_SEED):
    """Exactly ``min(n, rows)`` student rows chosen uniformly without replacement."""
    return sample_exact(students, n, seed)


def student_random_split(
    students: DataFrame, weights: Sequence[float] = (5, 2, 3), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Every student row labelled with a random part 0, 1 or 2, weighted 5:2:3."""
    return random_split_column(students, weights, seed, "split")


# --------------------------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------------------------


def _students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "students")


def names_in_age_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names_in_age_band(_students(spark, tables_dir))


def students_per_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return students_per_name(_students(spark, tables_dir))


def student_name_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_name_stats(_students(spark, tables_dir))


def gpas_per_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gpas_per_name(_students(spark, tables_dir))


def distinct_students_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_students(_students(spark, tables_dir))


def one_student_per_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_student_per_age(_students(spark, tables_dir))


def top_students_by_gpa_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_students_by_gpa(_students(spark, tables_dir))


def gpa_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gpa_stats(_students(spark, tables_dir))


def students_name_like_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return students_name_like(_students(spark, tables_dir))


def students_age_in_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return students_age_in(_students(spark, tables_dir))


def students_conform_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return students_conform_schema(_students(spark, tables_dir))


def student_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_sample(_students(spark, tables_dir))


def student_sample_replacement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_sample_replacement(_students(spark, tables_dir))


def student_sample_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_sample_exact(_students(spark, tables_dir))


def student_random_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_random_split(_students(spark, tables_dir))


# --------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect).
# --------------------------------------------------------------------------------------------

STUDENTS_OLDER_THAN_50_SQL = "SELECT name, age, gpa FROM students WHERE age > 50"
STUDENTS_YOUNGER_THAN_30_SQL = "SELECT name, age, gpa FROM students WHERE age < 30"
NAMES_IN_AGE_BAND_SQL = "SELECT name FROM students WHERE age > 10 AND age < 20"
STUDENTS_PER_NAME_SQL = "SELECT name, count(*)::BIGINT AS students FROM students GROUP BY name"
STUDENT_NAME_STATS_SQL = """
SELECT name, count(gpa)::BIGINT AS gpa_count, sum(CAST(gpa AS DOUBLE)) AS gpa_sum,
       sum(CAST(gpa AS DOUBLE)) / count(gpa) AS gpa_avg, avg(age) AS age_avg
FROM students GROUP BY name
"""
GPAS_PER_NAME_SQL = """
SELECT name, list_sort(list(gpa), 'ASC', 'NULLS LAST') AS gpas FROM students GROUP BY name
"""
DISTINCT_STUDENTS_SQL = "SELECT DISTINCT name, age, gpa FROM students"
TOP_STUDENTS_BY_GPA_SQL = """
SELECT CAST(row_number() OVER (ORDER BY gpa DESC, name ASC NULLS LAST, age ASC NULLS LAST)
            AS INTEGER) AS rank, name, age, gpa
FROM students WHERE gpa IS NOT NULL
ORDER BY rank LIMIT 10
"""
GPA_STATS_SQL = """
SELECT count(gpa)::BIGINT AS students, max(CAST(gpa AS DOUBLE)) AS gpa_max,
       min(CAST(gpa AS DOUBLE)) AS gpa_min, avg(CAST(gpa AS DOUBLE)) AS gpa_mean,
       sum(CAST(gpa AS DOUBLE)) AS gpa_sum
FROM students
"""
STUDENTS_NAME_LIKE_SQL = "SELECT name, age, gpa FROM students WHERE name LIKE 'ka%'"
STUDENTS_AGE_IN_SQL = "SELECT name, age, gpa FROM students WHERE age IN (18, 30, 50)"
STUDENTS_CONFORM_SCHEMA_SQL = """
SELECT name, CAST(age AS BIGINT) AS age, CAST(gpa AS DOUBLE) AS gpa FROM students
"""
