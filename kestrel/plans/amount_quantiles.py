"""Quartiles of deal amounts from stored daily summaries.

Each UTC day has a small summary (a KLL sketch) of its amounts by deal type. Months are made from
the summaries alone. After a load, only the days that it touches are summarised again, so old deals
are not read for the sake of new ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.cleaning import is_valid_number

# Accuracy of a summary: at this size, shares are off by about 0.004 at most.
SKETCH_SIZE = 800
SUMMARIES = "c_type int, deals bigint, amounts binary, day date"
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def summarise_days(deals: DataFrame, load: DataFrame, target: str) -> None:
    """Write the summaries of the days on which ``load`` has deals, from ``deals``.

    ``deals`` is the table with the load in it; only those days are read from it. Summaries of
    other days under ``target`` stay as they are. Copies of a deal count once; deals without a type
    or amount are left out.
    """
    days = [r["day"] for r in load.select(utc_day("deal_time").alias("day")).distinct().collect()]
    if not days:
        return
    begins, ends = min(days), max(days)
    touched = deals.where(
        # The range can be checked against the statistics of a file, so whole files are skipped.
        (F.col("deal_time") >= F.timestamp_seconds(F.lit(_seconds(begins))))
        & (F.col("deal_time") < F.timestamp_seconds(F.lit(_seconds(ends) + 86_400)))
    ).withColumn("day", utc_day("deal_time"))
    summaries = (
        touched.where(F.col("day").isin(days) & F.col("c_type").isNotNull() & is_valid_number("c_amount"))
        .select("deal_id", "day", "c_type", "c_amount")
        .distinct()
        .groupBy("day", "c_type")
        .agg(
            F.count("*").alias("deals"),
            F.kll_sketch_agg_double("c_amount", SKETCH_SIZE).alias("amounts"),
        )
    )
    (
        summaries.repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(target)
    )


def _seconds(day) -> int:
    return (day.toordinal() - 719_163) * 86_400


def monthly_quartiles(spark: SparkSession, target: str) -> DataFrame:
    """Deals and the quartiles of their amounts by UTC month and type, from stored summaries."""
    merged = (
        spark.read.schema(SUMMARIES)
        .parquet(target)
        .groupBy(F.trunc("day", "month").alias("month"), "c_type")
        .agg(
            F.sum("deals").alias("deals"),
            F.kll_merge_agg_double("amounts", SKETCH_SIZE).alias("amounts"),
        )
    )
    return merged.select(
        "month",
        "c_type",
        "deals",
        *[F.kll_sketch_get_quantile_double("amounts", F.lit(p)).alias(q) for q, p in QUARTILES.items()],
    )
