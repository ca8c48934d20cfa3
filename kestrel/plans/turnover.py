"""Takings per town and year (``town_turnover``: city, year, amount; any value may be null and
(city, year) pairs repeat). Towns compare as exact text and null is a group of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.aggregates import grouping_report, sorted_values
from kestrel.sources.files import read_table

# Added to every amount before folding, and the factor every amount is scaled by.
FOLD_SEED = 10
SCALE_FACTOR = 0.8


def turnover_rollup(turnover: DataFrame) -> DataFrame:
    """Takings by (town, year), by town and overall in one pass, with ``grouping_id`` telling a
    subtotal apart from a null town or year; ordered by town then year, nulls last."""
    report = grouping_report(
        turnover, ["city", "year"], "rollup", [F.sum("amount").cast("bigint").alias("amount")]
    )
    return report.orderBy(
        F.col("city").asc_nulls_last(), F.col("year").asc_nulls_last(), "grouping_id"
    )


def turnover_fold(turnover: DataFrame, seed: int = FOLD_SEED) -> DataFrame:
    """Per town, the sum of ``amount + seed`` over rows with an amount. The seed is added per row,
    so the result does not depend on how rows are spread over partitions."""
    a = F.col("amount")
    return turnover.groupBy("city").agg(
        F.sum(F.when(a.isNotNull(), a.cast("bigint") + seed)).alias("folded")
    )


def turnover_scaled(turnover: DataFrame, factor: float = SCALE_FACTOR) -> DataFrame:
    """Per town, the sum of every amount scaled by ``factor``."""
    return turnover.groupBy("city").agg(
        F.sum(F.col("amount") * F.lit(factor)).alias("scaled")
    )


def turnover_values(turnover: DataFrame) -> DataFrame:
    """Per (town, year), every amount in one ascending list, nulls kept and last.

    The list of a group is one value, so a single group's rows must fit in one task.
    """
    return turnover.groupBy("city", "year").agg(sorted_values("amount", "int").alias("amounts"))


def turnover_value_counts(turnover: DataFrame) -> DataFrame:
    """How often each amount occurs per (town, year): what `turnover_values` lists, at any size."""
    return turnover.groupBy("city", "year", "amount").agg(F.count(F.lit(1)).alias("times"))


def turnover_value_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turnover_value_counts(_turnover(spark, tables_dir))


def turnover_mean_by_town(turnover: DataFrame) -> DataFrame:
    """Per town, the (sum, count) of its amounts and the mean derived from them."""
    totals = turnover.groupBy("city").agg(
        F.sum("amount").cast("bigint").alias("amount_sum"),
        F.count("amount").alias("amount_count"),
    )
    return totals.withColumn("amount_avg", F.col("amount_sum") / F.col("amount_count"))


def _turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "town_turnover")


def turnover_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turnover_rollup(_turnover(spark, tables_dir))


def turnover_fold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turnover_fold(_turnover(spark, tables_dir))


def turnover_scaled_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turnover_scaled(_turnover(spark, tables_dir))


def turnover_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turnover_values(_turnover(spark, tables_dir))


def turnover_mean_by_town_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turnover_mean_by_town(_turnover(spark, tables_dir))


# Expected-result SQL (DuckDB dialect).
TURNOVER_ROLLUP_SQL = """
SELECT city, year, CAST(grouping(city, year) AS INTEGER) AS grouping_id,
       sum(amount)::BIGINT AS amount
FROM town_turnover GROUP BY ROLLUP (city, year)
ORDER BY city NULLS LAST, year NULLS LAST, grouping_id
"""
TURNOVER_FOLD_SQL = """
SELECT city, sum(CAST(amount AS BIGINT) + 10)::BIGINT AS folded FROM town_turnover GROUP BY city
"""
TURNOVER_SCALED_SQL = """
SELECT city, sum(amount * CAST(0.8 AS DOUBLE)) AS scaled FROM town_turnover GROUP BY city
"""
TURNOVER_VALUES_SQL = """
SELECT city, year, list_sort(list(amount), 'ASC', 'NULLS LAST') AS amounts
FROM town_turnover GROUP BY city, year
"""
TURNOVER_MEAN_BY_TOWN_SQL = """
SELECT city, sum(amount)::BIGINT AS amount_sum, count(amount)::BIGINT AS amount_count,
       sum(amount) / count(amount) AS amount_avg
FROM town_turnover GROUP BY city
"""
