"""How many different clients the web site had lately, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.functions.text import first_token
from kestrel.plans.access_log import TIME_FORMAT
from kestrel.plans.web_visits import VISIT_TIME
from kestrel.sources.files import read_table

DAYS = 7


def log_weekly_clients(log: DataFrame, days: int = DAYS) -> DataFrame:
    """For every date of the log, how many clients came on it or in the ``days - 1`` dates before.

    A client who comes on a date counts for ``days`` dates from then on. Such stretches are joined
    where they touch, and their starts and ends are added up along the calendar, so that no row is
    copied for each date it counts on. Days without lines are there too.
    """
    stamp = F.regexp_extract("value", VISIT_TIME, 1)
    time = F.when(stamp != "", F.try_to_timestamp(stamp, F.lit(TIME_FORMAT)))
    came = (
        log.select(
            first_token(F.col("value")).alias("ip"),
            F.floor(F.unix_seconds(time) / 86_400).cast("int").alias("day"),
        )
        .where("ip <> '' and day is not null")
        .distinct()
    )
    by_day = Window.partitionBy("ip").orderBy("day")
    before, after = F.lag("day").over(by_day), F.lead("day").over(by_day)
    starts = F.when(before.isNull() | (before + days < F.col("day")), 1).otherwise(0)
    ends = F.when(after.isNull() | (after > F.col("day") + days), -1).otherwise(0)
    edges = came.select("day", starts.alias("starts"), ends.alias("ends")).select(
        F.explode(
            F.array(
                F.struct("day", F.col("starts").alias("change"), F.lit(True).alias("seen")),
                F.struct((F.col("day") + days).alias("day"), F.col("ends").alias("change"), F.lit(False).alias("seen")),
            )
        ).alias("edge")
    ).select("edge.*")
    changes = edges.groupBy("day").agg(F.sum("change").alias("change"), F.max("seen").alias("seen"))
    # From here on there is a row for each date at most.
    calendar = (
        changes.where("seen")
        .agg(F.min("day").alias("first"), F.max("day").alias("last"))
        .where("first is not null")
        .select(F.explode(F.sequence("first", "last")).alias("day"))
    )
    return calendar.join(changes, "day", "left").select(
        F.date_from_unix_date("day").alias("day"),
        F.coalesce(F.sum("change").over(Window.orderBy("day")), F.lit(0)).cast("bigint").alias("clients"),
    )


def log_weekly_clients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_weekly_clients(read_table(spark, tables_dir, "access_log"))


# Expected-result SQL (DuckDB dialect).
LOG_WEEKLY_CLIENTS_SQL = r"""
WITH came AS (
  SELECT DISTINCT split_part(value, ' ', 1) AS ip,
         (try_strptime(regexp_extract(value,
             '^[^\[]*\[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]',
             1), '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC')::DATE AS day
  FROM access_log),
known AS (SELECT * FROM came WHERE ip <> '' AND day IS NOT NULL),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM known)
SELECT d.day, count(DISTINCT k.ip)::BIGINT AS clients
FROM days d LEFT JOIN known k ON k.day BETWEEN d.day - 6 AND d.day GROUP BY d.day
"""
