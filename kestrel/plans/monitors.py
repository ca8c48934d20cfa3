"""Air quality by monitor: long readings, polluted spells, agreement, and the weather's part.

Readings of the wide hourly export are text; they are cleaned as in
`kestrel.plans.air_quality.pm_clean_readings`.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.functions.cleaning import is_valid_number, sentinel_to_nan
from kestrel.session import scratch_path
from kestrel.sources.files import read_csv_with_schema, read_table, write_csv

MONITORS = ["PM_Dongsi", "PM_Eastgate", "PM_Post", "PM_Riverside"]
WEATHER = ["DEWP", "HUMI", "PRES", "TEMP", "Iws"]
# The 24-hour limit for fine dust, in micrograms per cubic metre.
DAILY_LIMIT = 75.0
# Least eigenvalue of the weather's correlations that still counts as a unique fit.
LEAST_SPREAD = 1e-10


def finite(value: Column) -> Column:
    """The number, or null where it is NaN or infinite."""
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def pm_long_readings(hourly: DataFrame, target: str) -> DataFrame:
    """Write a line for each monitor and hour to ``target`` as headed CSV, and read it back.

    Missing readings keep their line; ``NA`` stays apart from text that is no number (NaN, null).
    """
    kept = ["city_code", "No", "year", "month", "day", "hour", "season"]
    long = hourly.unpivot(kept, MONITORS, "source", "reading").select(
        "city_code", "No", "source", *kept[2:], sentinel_to_nan("reading").alias("pm")
    )
    write_csv(long, target, null_value=r"\N")
    return read_csv_with_schema(hourly.sparkSession, target, long.schema, null_value=r"\N")


def pm_polluted_spells(sources: DataFrame, limit: float = DAILY_LIMIT) -> DataFrame:
    """Runs of consecutive dates on which a monitor's mean reading exceeded ``limit``."""
    date = F.try_make_timestamp_ntz("year", "month", "day", F.lit(0), F.lit(0), F.lit(0))
    daily = (
        sources.where(is_valid_number("pm"))
        .select("id", "source", date.cast("date").alias("date"), "pm")
        .where("date is not null")
        .distinct()
        .groupBy("source", "date")
        .agg(F.avg("pm").alias("mean"))
        .where(F.col("mean") > limit)
    )
    # Dates of one run are as far from their place in the monitor's list as each other.
    place = F.row_number().over(Window.partitionBy("source").orderBy("date"))
    return (
        daily.withColumn("_run", F.date_sub("date", place))
        .groupBy("source", "_run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).alias("days"),
            F.max("mean").alias("worst_avg"),
        )
        .drop("_run")
    )


def pm_monitor_agreement(hourly: DataFrame) -> DataFrame:
    """For each city and pair of monitors, how their readings of the same hours compare."""
    readings = hourly.select(
        "city_code", *[finite(sentinel_to_nan(m)).alias(m) for m in MONITORS]
    )
    pairs = [
        F.struct(
            F.lit(a).alias("monitor_a"),
            F.lit(b).alias("monitor_b"),
            F.col(a).alias("a"),
            F.col(b).alias("b"),
        )
        for a, b in combinations(MONITORS, 2)
    ]
    shared = (
        readings.select("city_code", F.explode(F.array(*pairs)).alias("pair"))
        .select("city_code", "pair.*")
        .where("a is not null and b is not null")
    )
    figures = shared.groupBy("city_code", "monitor_a", "monitor_b").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.col("a") - F.col("b")).alias("mean_diff"),
        F.covar_pop("a", "b").alias("together"),
        F.stddev_pop("a").alias("spread_a"),
        F.stddev_pop("b").alias("spread_b"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("both_vary"),
    )
    correlation = F.col("together") / (F.col("spread_a") * F.col("spread_b"))
    return figures.select(
        "city_code",
        "monitor_a",
        "monitor_b",
        "hours",
        "mean_diff",
        F.when(F.col("both_vary"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias(
            "correlation"
        ),
    )


def _coefficients(count: float, means: np.ndarray, together: np.ndarray) -> list[float] | None:
    """Intercept and slopes of the last variable on the others; None where no fit is the best."""
    spread = np.sqrt(np.diag(together)[:-1])
    if count <= len(spread) or not spread.all():
        return None
    alike = together[:-1, :-1] / np.outer(spread, spread)
    if np.linalg.eigvalsh(alike)[0] < LEAST_SPREAD:
        return None
    slopes = np.linalg.solve(alike, together[:-1, -1] / spread) / spread
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]


def pm_weather_fit(hourly: DataFrame) -> DataFrame:
    """The least-squares fit of the Dongsi readings to the weather, for each city.

    Spark gathers means and covariances in one pass; what is left to solve is one small system of
    equations for each city. Cities without a unique best fit have no rows.
    """
    names = [*WEATHER, "PM_Dongsi"]
    values = [F.col(c).cast("double") for c in WEATHER] + [sentinel_to_nan("PM_Dongsi")]
    used = hourly.select(
        "city_code", *[finite(v).alias(c) for c, v in zip(names, values, strict=True)]
    ).dropna(subset=names)
    size = len(names)
    sums = used.groupBy("city_code").agg(
        F.count(F.lit(1)).cast("double").alias("count"),
        *[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(names)],
        *[
            F.covar_pop(names[i], names[j]).alias(f"together_{i}_{j}")
            for i in range(size)
            for j in range(i, size)
        ],
    )

    @F.arrow_udf("array<double>")
    def solved(figures: pa.Array) -> pa.Array:
        fits = []
        for row in figures.to_pylist():
            means, together = np.array(row[1 : size + 1]), np.array(row[size + 1 :])
            fits.append(_coefficients(row[0], means, together.reshape(size, size)))
        return pa.array(fits, pa.list_(pa.float64()))

    figures = F.array(
        "count",
        *[f"mean_{i}" for i in range(size)],
        *[f"together_{min(i, j)}_{max(i, j)}" for i in range(size) for j in range(size)],
    )
    terms = F.array(*map(F.lit, ["intercept", *WEATHER]))
    return sums.select("city_code", F.posexplode(solved(figures)).alias("k", "coefficient")).select(
        "city_code", F.get(terms, F.col("k")).alias("term"), "coefficient"
    )


def pm_long_readings_job(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    target = target or scratch_path(spark, "pm_long_readings")
    return pm_long_readings(read_table(spark, tables_dir, "pm_hourly"), target)


def pm_polluted_spells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_polluted_spells(read_table(spark, tables_dir, "pm_sources"))


def pm_monitor_agreement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_monitor_agreement(read_table(spark, tables_dir, "pm_hourly"))


def pm_weather_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm_weather_fit(read_table(spark, tables_dir, "pm_hourly"))


# Expected-result SQL (DuckDB dialect).
PM_LONG_READINGS_SQL = r"""
SELECT city_code, No, source, year, month, day, hour, season,
       CASE WHEN reading = 'NA' THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_full_match(reading,
                 '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN CAST(trim(reading) AS DOUBLE) END AS pm
FROM (SELECT city_code, No, year, month, day, hour, season,
             unnest(['PM_Dongsi', 'PM_Eastgate', 'PM_Post', 'PM_Riverside']) AS source,
             unnest([PM_Dongsi, PM_Eastgate, PM_Post, PM_Riverside]) AS reading
      FROM pm_hourly)
"""

PM_POLLUTED_SPELLS_SQL = """
WITH readings AS (
  SELECT DISTINCT id, source, pm,
         TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date
  FROM pm_sources WHERE pm IS NOT NULL AND NOT isnan(pm)),
polluted AS (
  SELECT source, date, avg(pm) AS mean FROM readings WHERE date IS NOT NULL
  GROUP BY source, date HAVING avg(pm) > 75),
placed AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY source ORDER BY date) AS INTEGER) AS run
  FROM polluted)
SELECT source, min(date) AS start_date, max(date) AS end_date, count(*)::BIGINT AS days,
       max(mean) AS worst_avg
FROM placed GROUP BY source, run
"""

PM_MONITOR_AGREEMENT_SQL = f"""
WITH readings AS (
  SELECT city_code, No, source, pm FROM ({PM_LONG_READINGS_SQL}) WHERE isfinite(pm))
SELECT a.city_code, a.source AS monitor_a, b.source AS monitor_b, count(*)::BIGINT AS hours,
       avg(a.pm - b.pm) AS mean_diff,
       CASE WHEN min(a.pm) < max(a.pm) AND min(b.pm) < max(b.pm) THEN corr(a.pm, b.pm) END
           AS correlation
FROM readings a JOIN readings b ON a.city_code = b.city_code AND a.No = b.No AND a.source < b.source
GROUP BY ALL
"""
