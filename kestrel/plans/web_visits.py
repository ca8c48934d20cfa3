"""Web-site reports that follow clients over time and pages over requests.

Both read raw access-log lines and leave out those that lack what the report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.functions.text import first_token
from kestrel.plans.access_log import TIME_FORMAT
from kestrel.sources.files import read_table

# The first bracketed text of a line, if it is a request time.
VISIT_TIME = (
    r"^[^\[]*\[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]"
)
PAUSE_SECONDS = 30 * 60
DAY_SECONDS = 86_400

# One word of the quoted request; a backslash makes the next character ordinary.
_WORD = r'(?:[^"\\ ]|\\.)++'
# The first quoted text of a line, if it is a whole request with a status: its target and status.
REQUEST = rf'(?s)^[^"]*+"{_WORD} ({_WORD}) {_WORD}" ([0-9]{{3}})(?: |\z)'


def _joined(spells: DataFrame, keys: list[str], pause: int) -> DataFrame:
    """Spells (first, last, requests) of the same ``keys``, joined where pauses allow it."""
    in_time = Window.partitionBy(*keys).orderBy("first")
    goes_on = F.col("first") - F.lag("last").over(in_time) <= pause
    return (
        spells.withColumn("_begins", F.when(goes_on, 0).otherwise(1))
        .withColumn("_nth", F.sum("_begins").over(in_time))
        .groupBy(*keys, "_nth")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("requests").alias("requests"),
        )
        .drop("_nth")
    )


def log_visits(log: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """Each client's requests, grouped wherever it pauses for more than ``pause`` seconds.

    Requests are counted per client and second first and joined within each day, so that the
    requests of a busy client are spread over many tasks; only what each day leaves is then joined
    across days.
    """
    stamp = F.regexp_extract("value", VISIT_TIME, 1)
    time = F.when(stamp != "", F.try_to_timestamp(stamp, F.lit(TIME_FORMAT)))
    seconds = (
        log.select(first_token(F.col("value")).alias("ip"), F.unix_seconds(time).alias("first"))
        .where("ip <> '' and first is not null")
        .groupBy("ip", "first")
        .agg(F.count(F.lit(1)).alias("requests"))
        .withColumns({"last": F.col("first"), "day": F.floor(F.col("first") / DAY_SECONDS)})
    )
    visits = _joined(_joined(seconds, ["ip", "day"], pause), ["ip"], pause)
    return visits.select(
        "ip",
        F.timestamp_seconds("first").alias("visit_start"),
        F.timestamp_seconds("last").alias("visit_end"),
        "requests",
    )


def log_failing_pages(log: DataFrame) -> DataFrame:
    """Pages that answered with a status from 400 to 599, with all their requests.

    A page is the request's target up to the first question mark, as exact text.
    """
    status = F.regexp_extract("value", REQUEST, 2)
    target = F.regexp_extract("value", REQUEST, 1)
    failed = F.col("status").between("400", "599")
    return (
        log.select(F.substring_index(target, "?", 1).alias("page"), status.alias("status"))
        .where("status <> ''")
        .groupBy("page")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(failed).alias("errors"))
        .where("errors > 0")
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )


def log_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_visits(read_table(spark, tables_dir, "access_log"))


def log_failing_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_failing_pages(read_table(spark, tables_dir, "access_log"))


# Expected-result SQL (DuckDB dialect).
LOG_VISITS_SQL = r"""
WITH lines AS (
  SELECT split_part(value, ' ', 1) AS ip,
         try_strptime(regexp_extract(value,
             '^[^\[]*\[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]',
             1), '%d/%b/%Y:%H:%M:%S %z') AS time
  FROM access_log),
marked AS (
  SELECT ip, time, CASE WHEN time - lag(time) OVER (PARTITION BY ip ORDER BY time) <= INTERVAL 30 MINUTE
                      THEN 0 ELSE 1 END AS begins
  FROM lines WHERE ip <> '' AND time IS NOT NULL),
numbered AS (
  SELECT ip, time, sum(begins) OVER (PARTITION BY ip ORDER BY time ROWS UNBOUNDED PRECEDING) AS nth
  FROM marked)
SELECT ip, min(time) AS visit_start, max(time) AS visit_end, count(*)::BIGINT AS requests
FROM numbered GROUP BY ip, nth
"""

LOG_FAILING_PAGES_SQL = r"""
WITH parts AS (
  SELECT regexp_extract(value,
      '^[^"]*"(?:[^"\\ ]|\\.)+ ((?:[^"\\ ]|\\.)+) (?:[^"\\ ]|\\.)+" ([0-9]{3})(?: |$)',
      ['target', 'status']) AS p
  FROM access_log)
SELECT split_part(p.target, '?', 1) AS page, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE p.status BETWEEN '400' AND '599')::BIGINT AS errors,
       errors / requests AS error_rate
FROM parts WHERE p.status <> '' GROUP BY 1 HAVING errors > 0
"""
