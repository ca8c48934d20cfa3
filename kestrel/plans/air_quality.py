"""Air-quality (PM2.5) reports.

Readings come in two layouts: the wide hourly export (``pm_hourly``: one row per city and hour,
readings of four monitors as text such as ``118``, ``NA`` or empty) and the long form
(``pm_sources``: one reading of one monitor per row, ``pm`` a double that may be null or NaN).
Which spellings count as missing differs between reports and is stated on each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.cleaning import is_valid_number, not_sentinel, not_sentinel_any_case
from kestrel.functions.cleaning import sentinel_to_nan
from kestrel.functions.text import is_integer_text
from kestrel.operators.aggregates import grouping_report
from kestrel.operators.ordering import top_k
from kestrel.schemas import PM_HOURLY, PM_SOURCES
from kestrel.sources.files import (
    read_csv_header,
    read_csv_headerless,
    read_csv_with_schema,
    read_table,
)

# Positions of year, month and the Dongsi monitor's reading in the headerless wide export.
YEAR_FIELD, MONTH_FIELD, DONGSI_FIELD = 1, 2, 6


def valid_readings(sources: DataFrame) -> DataFrame:
    """Long-form readings whose ``pm`` is neither null nor NaN."""
    return sources.where(is_valid_number("pm"))


# --------------------------------------------------------------------------------------------
# Reports over the wide export
# --------------------------------------------------------------------------------------------


def pm_top_months(export: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (year, month) pairs with the largest sum of valid Dongsi readings, from the
    headerless export (text columns ``_c0``...). A reading counts when it is not null, not empty,
    not ``NA`` in any letter case, and integer text."""
    reading = F.col(f"_c{DONGSI_FIELD}")
    kept = export.where(not_sentinel_any_case(reading, "NA") & is_integer_text(reading, "bigint"))
    sums = kept.groupBy(
        F.col(f"_c{YEAR_FIELD}").try_cast("int").alias("year"),
        F.col(f"_c{MONTH_FIELD}").try_cast("int").alias("month"),
    ).agg(F.sum(reading.try_cast("bigint")).alias("pm_sum"))
    order = [F.col("pm_sum").desc(), F.col("year").asc(), F.col("month").asc()]
    return top_k(sums, order, k)


def pm_top_months_job(spark: SparkSession, export_path: str) -> DataFrame:
    """Top months over a headerless comma-separated export (file or folder)."""
    return pm_top_months(read_csv_headerless(spark, export_path, columns=len(PM_HOURLY.fields)))


def pm_valid_counts(export: DataFrame) -> DataFrame:
    """Per (year, month) present in the export: readings of the Dongsi monitor that are not null,
    not empty and not exactly ``NA`` (``na`` counts as present)."""
    present = not_sentinel(F.col("PM_Dongsi"), "NA")
    return export.groupBy(
        F.col("year").try_cast("int").alias("year"), F.col("month").try_cast("int").alias("month")
    ).agg(F.count(F.when(present, 1)).alias("valid_count"))


def pm_valid_counts_job(spark: SparkSession, export_path: str) -> DataFrame:
    """Valid-reading counts over a headed export read with every column as text."""
    return pm_valid_counts(read_csv_header(spark, export_path))


def pm_city_monthly_avg(hourly: DataFrame) -> DataFrame:
    """Per city and (year, month): hours on record, valid Dongsi readings (integer text; NA in any
    case, empty and null are missing) and their mean."""
    reading = F.col("PM_Dongsi")
    value = F.when(is_integer_text(reading, "bigint"), reading.try_cast("bigint"))
    return hourly.groupBy("city_code", "year", "month").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count(value).alias("readings"),
        F.avg(value).alias("pm_avg"),
    )


def pm_clean_readings(hourly: DataFrame) -> DataFrame:
    """The Dongsi reading as a number: ``NA`` becomes NaN, number text its value, all else null."""
    return hourly.select(
        "city_code", "No", "year", "month", "day", "hour",
        sentinel_to_nan(F.col("PM_Dongsi"), "NA").alias("pm"),
    )


def pm_na_replace(hourly: DataFrame) -> DataFrame:
    """Dongsi readings with whole values ``NA`` replaced by the text ``NaN`` and ``NULL`` by the
    text ``null``; still text, every other column unchanged."""
    return hourly.na.replace({"NA": "NaN", "NULL": "null"}, subset=["PM_Dongsi"])


def pm_drop_any(hourly: DataFrame) -> DataFrame:
    """Complete rows only: no null anywhere and no NaN in a floating-point column."""
    return hourly.na.drop(how="any")


def pm_drop_all(hourly: DataFrame) -> DataFrame:
    """All rows except those in which every column is null (or NaN, for floating point)."""
    return hourly.na.drop(how="all")


def pm_fill_zero(hourly: DataFrame) -> DataFrame:
    """Null and NaN become 0 in every numeric column; text columns are left alone."""
    return hourly.na.fill(0)


# --------------------------------------------------------------------------------------------
# Reports over the long form
# --------------------------------------------------------------------------------------------


def pm_monthly_avg(sources: DataFrame) -> DataFrame:
    """Mean valid reading per (year, month), highest first."""
    means = valid_readings(sources).groupBy("year", "month").agg(F.avg("pm").alias("pm_avg"))
    return means.orderBy(F.col("pm_avg").desc(), "year", "month")


def pm_monthly_avg_job(spark: SparkSession, export_path: str) -> DataFrame:
    """Monthly means over a headed comma-separated long-form export, read with its declared
    schema."""
    return pm_monthly_avg(read_csv_with_schema(spark, export_path, PM_SOURCES, header=True))


def pm_drop_subset(sources: DataFrame) -> DataFrame:
    """Readings whose ``pm`` is present; no other column is looked at."""
    return sources.na.drop(how="any", subset=["pm"])


def pm_fill_subset(sources: DataFrame) -> DataFrame:
    """Null and NaN ``pm`` become 0.0; nothing else changes."""
    return sources.na.fill(0.0, subset=["pm"])


def pm_numeric_stats(sources: DataFrame) -> DataFrame:
    """Count, largest, smallest, mean and total of the valid readings, in one aggregate."""
    return valid_readings(sources).agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("pm").alias("pm_max"),
        F.min("pm").alias("pm_min"),
        F.avg("pm").alias("pm_mean"),
        F.sum("pm").alias("pm_sum"),
    )


def pm_group_stddev(sources: DataFrame) -> DataFrame:
    """Sample standard deviation of valid readings per (year, month); null for a single reading."""
    return valid_readings(sources).groupBy("year", "month").agg(
        F.stddev_samp("pm").alias("pm_stddev")
    )


def pm_group_sum_all(sources: DataFrame) -> DataFrame:
    """Per (year, month), the sum of every numeric column over the valid readings, the grouping
    columns included; text columns are not summed."""
    numeric = [f.name for f in sources.schema.fields if f.dataType.typeName() in
               ("integer", "long", "short", "byte", "double", "float")]
    return valid_readings(sources).groupBy("year", "month").agg(
        *[F.sum(c).alias(f"sum_{c}") for c in numeric]
    )


def pm_source_subtotals(sources: DataFrame) -> DataFrame:
    """Mean reading per (monitor, year) and per monitor, no grand total, in one pass; ordered by
    monitor, then year, each monitor's subtotal last."""
    report = valid_readings(sources).groupingSets(
        [[F.col("source"), F.col("year")], [F.col("source")]], "source", "year"
    ).agg((F.grouping("year") == 1).alias("is_total"), F.avg("pm").alias("pm_avg"))
    return report.orderBy("source", "is_total", "year")


def pm_rollup_avg(sources: DataFrame) -> DataFrame:
    """Mean reading by (monitor, year), by monitor and overall, with ``grouping_id``."""
    return grouping_report(
        valid_readings(sources), ["source", "year"], "rollup", [F.avg("pm").alias("pm_avg")]
    )


def pm_cube_avg(sources: DataFrame) -> DataFrame:
    """Mean reading for every subset of (monitor, year), with ``grouping_id``."""
    return grouping_report(
        valid_readings(sources), ["source", "year"], "cube", [F.avg("pm").alias("pm_avg")]
    )


# The grouping-sets report as SQL text over a named view of the readings.
GROUPING_SETS_REPORT = """
SELECT source, year, CAST(grouping_id() AS INT) AS grouping_id, avg(pm) AS pm_avg
FROM {view}
WHERE pm IS NOT NULL AND NOT isnan(pm)
GROUP BY source, year GROUPING SETS ((source, year), (source), (year), ())
"""


def pm_grouping_sets(sources: DataFrame, view: str = "pm_readings") -> DataFrame:
    """Mean reading for the groupings (monitor, year), (monitor), (year) and (), stated in SQL.

    ``sources`` is registered as temporary view ``view`` of its session.
    """
    sources.createOrReplaceTempView(view)
    return sources.sparkSession.sql(GROUPING_SETS_REPORT.format(view=view))


# --------------------------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------------------------


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pm_hourly")


def _sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pm_sources")


def pm_city_monthly_avg_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_city_monthly_avg(_hourly(spark, tables_dir))


def pm_clean_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_clean_readings(_hourly(spark, tables_dir))


def pm_na_replace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_na_replace(_hourly(spark, tables_dir))


def pm_drop_any_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_drop_any(_hourly(spark, tables_dir))


def pm_drop_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_drop_all(_hourly(spark, tables_dir))


def pm_fill_zero_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_fill_zero(_hourly(spark, tables_dir))


def pm_drop_subset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_drop_subset(_sources(spark, tables_dir))


def pm_fill_subset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_fill_subset(_sources(spark, tables_dir))


def pm_numeric_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_numeric_stats(_sources(spark, tables_dir))


def pm_group_stddev_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_group_stddev(_sources(spark, tables_dir))


def pm_group_sum_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_group_sum_all(_sources(spark, tables_dir))


def pm_source_subtotals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_source_subtotals(_sources(spark, tables_dir))


def pm_rollup_avg_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_rollup_avg(_sources(spark, tables_dir))


def pm_cube_avg_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_cube_avg(_sources(spark, tables_dir))


def pm_grouping_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_grouping_sets(_sources(spark, tables_dir))


# --------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the raw tables.
# --------------------------------------------------------------------------------------------

_VALID_SOURCES_SQL = "SELECT * FROM pm_sources WHERE pm IS NOT NULL AND NOT isnan(pm)"

PM_TOP_MONTHS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pm_sum DESC, year, month) AS INTEGER) AS rank,
       year, month, pm_sum
FROM (SELECT year, month, sum(CAST(PM_Dongsi AS BIGINT))::BIGINT AS pm_sum FROM pm_hourly
      WHERE PM_Dongsi IS NOT NULL AND PM_Dongsi <> '' AND upper(PM_Dongsi) <> 'NA'
        AND regexp_full_match(PM_Dongsi, '[+-]?[0-9]+')
        AND TRY_CAST(PM_Dongsi AS INTEGER) IS NOT NULL
      GROUP BY year, month)
ORDER BY rank LIMIT 10
"""

PM_VALID_COUNTS_SQL = """
SELECT year, month,
       count(CASE WHEN PM_Dongsi IS NOT NULL AND PM_Dongsi <> '' AND PM_Dongsi <> 'NA'
                  THEN 1 END)::BIGINT AS valid_count
FROM pm_hourly GROUP BY year, month
"""

PM_MONTHLY_AVG_SQL = f"""
SELECT year, month, avg(pm) AS pm_avg FROM ({_VALID_SOURCES_SQL}) GROUP BY year, month
ORDER BY pm_avg DESC, year, month
"""

PM_CLEAN_READINGS_SQL = """
SELECT city_code, No, year, month, day, hour,
       CASE WHEN PM_Dongsi = 'NA' THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_full_match(PM_Dongsi,
                 '\\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*')
            THEN CAST(trim(PM_Dongsi) AS DOUBLE) END AS pm
FROM pm_hourly
"""

PM_NA_REPLACE_SQL = """
SELECT No, year, month, day, hour, season,
       CASE PM_Dongsi WHEN 'NA' THEN 'NaN' WHEN 'NULL' THEN 'null' ELSE PM_Dongsi END AS PM_Dongsi,
       PM_Eastgate, PM_Riverside, PM_Post, DEWP, HUMI, PRES, TEMP, cbwd, Iws, city_code
FROM pm_hourly
"""

_HOURLY_COLUMNS = [
    "No", "year", "month", "day", "hour", "season", "PM_Dongsi", "PM_Eastgate", "PM_Riverside",
    "PM_Post", "DEWP", "HUMI", "PRES", "TEMP", "cbwd", "Iws", "city_code",
]
_HOURLY_FLOATS = ["DEWP", "HUMI", "PRES", "TEMP", "Iws"]


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _HOURLY_FLOATS else f"{c} IS NULL"


PM_DROP_ANY_SQL = "SELECT * FROM pm_hourly WHERE NOT (" + " OR ".join(
    _missing(c) for c in _HOURLY_COLUMNS) + ")"

PM_DROP_ALL_SQL = "SELECT * FROM pm_hourly WHERE NOT (" + " AND ".join(
    _missing(c) for c in _HOURLY_COLUMNS) + ")"

PM_FILL_ZERO_SQL = "SELECT " + ", ".join(
    (f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}" if c in _HOURLY_FLOATS
     else f"coalesce({c}, 0) AS {c}" if c in ("No", "year", "month", "day", "hour", "season")
     else c)
    for c in _HOURLY_COLUMNS) + " FROM pm_hourly"

PM_DROP_SUBSET_SQL = f"{_VALID_SOURCES_SQL}"

PM_FILL_SUBSET_SQL = """
SELECT id, source, year, month, day, hour, season,
       CASE WHEN pm IS NULL OR isnan(pm) THEN 0.0 ELSE pm END AS pm
FROM pm_sources
"""

PM_NUMERIC_STATS_SQL = f"""
SELECT count(*)::BIGINT AS readings, max(pm) AS pm_max, min(pm) AS pm_min, avg(pm) AS pm_mean,
       sum(pm) AS pm_sum
FROM ({_VALID_SOURCES_SQL})
"""

PM_GROUP_STDDEV_SQL = f"""
SELECT year, month, stddev_samp(pm) AS pm_stddev FROM ({_VALID_SOURCES_SQL}) GROUP BY year, month
"""

PM_GROUP_SUM_ALL_SQL = f"""
SELECT year, month, sum(id)::BIGINT AS sum_id, sum(year)::BIGINT AS sum_year,
       sum(month)::BIGINT AS sum_month, sum(day)::BIGINT AS sum_day, sum(hour)::BIGINT AS sum_hour,
       sum(season)::BIGINT AS sum_season, sum(pm) AS sum_pm
FROM ({_VALID_SOURCES_SQL}) GROUP BY year, month
"""

PM_SOURCE_SUBTOTALS_SQL = f"""
SELECT source, year, grouping(year) = 1 AS is_total, avg(pm) AS pm_avg
FROM ({_VALID_SOURCES_SQL})
GROUP BY GROUPING SETS ((source, year), (source))
ORDER BY source, is_total, year
"""

PM_ROLLUP_AVG_SQL = f"""
SELECT source, year, CAST(grouping(source, year) AS INTEGER) AS grouping_id, avg(pm) AS pm_avg
FROM ({_VALID_SOURCES_SQL}) GROUP BY ROLLUP (source, year)
"""

PM_CUBE_AVG_SQL = f"""
SELECT source, year, CAST(grouping(source, year) AS INTEGER) AS grouping_id, avg(pm) AS pm_avg
FROM ({_VALID_SOURCES_SQL}) GROUP BY CUBE (source, year)
"""

PM_GROUPING_SETS_SQL = PM_CUBE_AVG_SQL

PM_CITY_MONTHLY_AVG_SQL = """
SELECT city_code, year, month, count(*)::BIGINT AS hours, count(v)::BIGINT AS readings,
       avg(v) AS pm_avg
FROM (SELECT city_code, year, month,
             CASE WHEN regexp_full_match(PM_Dongsi, '[+-]?[0-9]+')
                  THEN TRY_CAST(PM_Dongsi AS INTEGER) END AS v
      FROM pm_hourly)
GROUP BY city_code, year, month
"""
