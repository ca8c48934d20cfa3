"""Air quality over time: polluted spells that monitors share, and gapless hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.functions.cleaning import sentinel_to_nan
from kestrel.plans.monitors import MONITORS, PM_LONG_READINGS_SQL, finite, pm_polluted_spells
from kestrel.sources.files import read_table

# Spells meet in blocks of this many days, and series are filled in blocks of as many.
BLOCK_DAYS = 30
# The oldest reading, in hours, that still fills a gap.
OLDEST = 6


def pm_shared_spells(hourly: DataFrame) -> DataFrame:
    """Polluted spells that two monitors of a city had at the same time, with the days they share.

    Spells are filed under every block of days that they touch, so only spells that may overlap
    meet, however long a city's record is; a pair counts in the block where its shared days begin.
    """
    long = hourly.unpivot(
        ["city_code", "No", "year", "month", "day"], MONITORS, "monitor", "reading"
    ).select(
        F.col("No").alias("id"),
        F.struct("city_code", "monitor").alias("source"),
        "year",
        "month",
        "day",
        finite(sentinel_to_nan("reading")).alias("pm"),
    )
    spells = pm_polluted_spells(long).select(
        "source.*",
        F.col("start_date").alias("start"),
        F.col("end_date").alias("end"),
        F.explode(
            F.sequence(
                F.floor(F.unix_date("start_date") / BLOCK_DAYS),
                F.floor(F.unix_date("end_date") / BLOCK_DAYS),
            )
        ).alias("block"),
    )
    a, b = (
        spells.select("city_code", "block", *[F.col(c).alias(f"{c}_{x}") for c in ("monitor", "start", "end")])
        for x in "ab"
    )
    first, last = F.greatest("start_a", "start_b"), F.least("end_a", "end_b")
    return (
        a.join(b, ["city_code", "block"])
        .where("monitor_a < monitor_b and start_a <= end_b and start_b <= end_a")
        .where(F.floor(F.unix_date(first) / BLOCK_DAYS) == F.col("block"))
        .select(
            "city_code",
            "monitor_a",
            "start_a",
            "monitor_b",
            "start_b",
            first.alias("shared_start"),
            last.alias("shared_end"),
            (F.datediff(last, first) + 1).cast("bigint").alias("shared_days"),
        )
    )


def pm_gap_fill(sources: DataFrame, oldest: int = OLDEST) -> DataFrame:
    """Every hour of every monitor from its first reading to its last, short gaps filled.

    An hour without a reading has the latest one before it, if that is at most ``oldest`` hours
    old. Each reading makes the rows up to the next one. The next one is looked up within a block
    of days; a block's last reading finds it through a list of the first readings of all blocks, so
    no task holds a whole monitor.
    """
    date = F.try_make_timestamp_ntz("year", "month", "day", F.lit(0), F.lit(0), F.lit(0)).cast("date")
    readings = (
        sources.where(finite(F.col("pm")).isNotNull() & F.col("hour").between(0, 23))
        .select("id", "source", (F.unix_date(date) * 24 + F.col("hour")).alias("at"), "pm")
        .where("at is not null")
        .distinct()
        .groupBy("source", "at")
        .agg(F.avg("pm").alias("pm"))
        .withColumn("block", F.floor(F.col("at") / (24 * BLOCK_DAYS)))
    )
    later_block = F.lead("begins").over(Window.partitionBy("source").orderBy("block"))
    later = (
        readings.groupBy("source", "block")
        .agg(F.min("at").alias("begins"))
        .select("source", "block", later_block.alias("later"))
    )
    in_block = Window.partitionBy("source", "block").orderBy("at")
    following = F.coalesce("following", "later", F.col("at") + 1)
    hours = (
        readings.withColumn("following", F.lead("at").over(in_block))
        .join(later, ["source", "block"])
        .select("source", "at", "pm", F.explode(F.sequence("at", following - 1)).alias("now"))
        .withColumn("age", F.col("now") - F.col("at"))
    )
    fresh = F.col("age") <= oldest
    return hours.select(
        "source",
        F.date_from_unix_date(F.floor(F.col("now") / 24).cast("int")).alias("date"),
        F.pmod("now", F.lit(24)).alias("hour"),
        F.when(fresh, F.col("pm")).alias("pm"),
        F.when(fresh, F.col("age")).alias("age"),
    )


def pm_shared_spells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_shared_spells(read_table(spark, tables_dir, "pm_hourly"))


def pm_gap_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_gap_fill(read_table(spark, tables_dir, "pm_sources"))


# Expected-result SQL (DuckDB dialect).
PM_SHARED_SPELLS_SQL = f"""
WITH polluted AS (
  SELECT city_code, source AS monitor, date FROM (
    SELECT city_code, source, pm, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date
    FROM ({PM_LONG_READINGS_SQL}) WHERE isfinite(pm))
  WHERE date IS NOT NULL GROUP BY ALL HAVING avg(pm) > 75),
placed AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY city_code, monitor ORDER BY date) AS INTEGER) AS run
  FROM polluted),
spells AS (
  SELECT city_code, monitor, min(date) AS first, max(date) AS last FROM placed
  GROUP BY city_code, monitor, run)
SELECT a.city_code, a.monitor AS monitor_a, a.first AS start_a, b.monitor AS monitor_b,
       b.first AS start_b, greatest(a.first, b.first) AS shared_start, least(a.last, b.last) AS shared_end,
       (least(a.last, b.last) - greatest(a.first, b.first) + 1)::BIGINT AS shared_days
FROM spells a JOIN spells b ON a.city_code = b.city_code AND a.monitor < b.monitor
WHERE a.first <= b.last AND b.first <= a.last
"""

PM_GAP_FILL_SQL = """
WITH readings AS (
  SELECT source, stamp, avg(pm) AS pm FROM (
    SELECT DISTINCT id, source, pm,
           TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS TIMESTAMP) + to_hours(hour) AS stamp
    FROM pm_sources WHERE isfinite(pm) AND hour BETWEEN 0 AND 23)
  WHERE stamp IS NOT NULL GROUP BY source, stamp),
hours AS (
  SELECT source, unnest(generate_series(min(stamp), max(stamp), INTERVAL 1 HOUR)) AS now
  FROM readings GROUP BY source)
SELECT h.source, h.now::DATE AS date, hour(h.now)::INTEGER AS hour,
       CASE WHEN r.stamp >= h.now - INTERVAL 6 HOUR THEN r.pm END AS pm,
       CASE WHEN r.stamp >= h.now - INTERVAL 6 HOUR THEN date_diff('hour', r.stamp, h.now)::INTEGER END AS age
FROM hours h ASOF JOIN readings r ON h.source = r.source AND h.now >= r.stamp
"""
