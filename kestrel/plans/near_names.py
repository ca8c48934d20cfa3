"""Names that differ by a single character, so that one may be a misspelling of the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.sources.files import read_table


# Rows with a name that one task compares at most, but for very common halves of names.
ROWS_TOGETHER = 10_000


def near_matches(names: DataFrame) -> DataFrame:
    """Pairs of different ``name`` values one inserted, deleted or replaced character apart.

    Such names share their first or their last half. Names move once for each half, to where the
    others with that half are. There each is filed under what is left when one character of its
    other half is taken out. Names that leave the same at the same place differ there alone, and a
    name that another one leaves is shorter by that character; so names are never compared with
    all others. Columns: name_a, name_b (name_a first by code points), rows_a and rows_b, the rows
    that have each. Null names are left out; case, accents and blanks count.
    """
    counted = names.where("name is not null").groupBy("name").agg(F.count("*").alias("rows"))
    # ``size`` is the length of the shorter name of a pair: of this one, or of one that it leaves.
    sizes = F.explode(F.expr("filter(array(length(name), length(name) - 1), s -> s >= 0)"))
    sided = counted.withColumn("size", sizes).withColumn("first", F.explode(F.array(F.lit(True), F.lit(False))))
    half = F.expr(
        "if(first, left(name, size div 2), substring(name, length(name) - size + size div 2 + 1))"
    )
    tasks = names.count() // ROWS_TOGETHER + 1
    met = sided.withColumn("meet", F.hash("size", "first", half)).repartition(tasks, "meet")

    # Place 0 is for names of different length: the shorter one as it is, longer ones less one
    # character. Taking out any of several equal neighbours leaves the same; the first stands for
    # them.
    filed = met.withColumn(
        "place",
        F.explode(
            F.expr("""
                filter(
                  sequence(if(first, size div 2 + 1, 0), if(first, length(name), size div 2)),
                  p -> p between 1 and length(name) and (size = length(name) or p = 1
                                  or substring(name, p, 1) <> substring(name, p - 1, 1)))
                || if(size = length(name), array(0), array())
            """)
        ),
    ).select(
        "meet",
        "first",
        "name",
        "rows",
        F.expr("if(size = length(name), place, 0)").alias("place"),
        F.expr("if(place = 0, name, left(name, place - 1) || substring(name, place + 1))").alias("left"),
    )
    same = Window.partitionBy("meet", "first", "place", "left")
    pairs = (
        filed.withColumn("others", F.collect_list(F.struct("name", "rows")).over(same))
        .where("size(others) > 1 and (place > 0 or name = left)")
        .select("name", "rows", "place", F.explode("others").alias("other"))
        .where("if(place > 0, name < other.name, name <> other.name)")
        .select("name", "rows", F.col("other.name").alias("other"), F.col("other.rows").alias("other_rows"))
    )
    in_order = F.col("name") < F.col("other")
    return pairs.select(
        F.least("name", "other").alias("name_a"),
        F.greatest("name", "other").alias("name_b"),
        F.when(in_order, F.col("rows")).otherwise(F.col("other_rows")).alias("rows_a"),
        F.when(in_order, F.col("other_rows")).otherwise(F.col("rows")).alias("rows_b"),
    )


def name_near_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near names among students and residents."""
    students, residents = (
        read_table(spark, tables_dir, t).select("name") for t in ("students", "residents")
    )
    return near_matches(students.unionByName(residents))


# Expected-result SQL (DuckDB dialect).
NAME_NEAR_MATCHES_SQL = """
WITH names AS (
  SELECT name, count(*) AS n FROM (SELECT name FROM students UNION ALL SELECT name FROM residents)
  WHERE name IS NOT NULL GROUP BY name),
edits AS (
  SELECT name, n, i, left(name, i) AS head, substring(name, i + 1) AS tail
  FROM (SELECT name, n, unnest(range(0, length(name) + 1)) AS i FROM names)),
near AS (
  SELECT a.name AS a, b.name AS b, a.n AS na, b.n AS nb FROM edits a JOIN edits b
    ON a.i = b.i AND a.head = b.head AND substring(a.tail, 2) = b.tail AND a.tail <> ''
  UNION
  SELECT a.name, b.name, a.n, b.n FROM edits a JOIN edits b
    ON a.i = b.i AND a.head = b.head AND substring(a.tail, 2) = substring(b.tail, 2)
    AND a.tail <> '' AND b.tail <> '' AND a.name <> b.name)
SELECT DISTINCT least(a, b) AS name_a, greatest(a, b) AS name_b,
       CASE WHEN a < b THEN na ELSE nb END::BIGINT AS rows_a,
       CASE WHEN a < b THEN nb ELSE na END::BIGINT AS rows_b
FROM near
"""
