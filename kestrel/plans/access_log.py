"""Access-log rankings by client address.

The client address of a log line is its first token: the text before the first space, or the whole
line when it has none. Lines whose first token is empty (empty lines, lines starting with a space)
are dropped; every other token counts as given, ``-``, IPv6 addresses and fragments of truncated
lines included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.cleaning import not_empty
from kestrel.functions.text import first_token
from kestrel.operators.ordering import arg_extremes, top_k
from kestrel.sources.files import read_table, read_text_folder


def client_tokens(log: DataFrame) -> DataFrame:
    """The non-empty first token of every line, column ``ip``."""
    ip = first_token(F.col("value"))
    return log.select(ip.alias("ip")).where(not_empty("ip"))


def ip_counts(log: DataFrame) -> DataFrame:
    """Requests per client address; the busiest address is pre-counted on every task."""
    return client_tokens(log).groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))


def top_ips(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest addresses, ties by address in code-point order; ranked 1..k."""
    return top_k(ip_counts(log), [F.col("hits").desc(), F.col("ip").asc()], k)


def ip_extremes(log: DataFrame) -> DataFrame:
    """The least and the most frequent address with their counts, from one count per address."""
    return arg_extremes(ip_counts(log), "ip", "hits")


def distinct_ip_set(log: DataFrame) -> DataFrame:
    """One row: the sorted list of distinct addresses.

    The addresses are de-duplicated by a distributed aggregate first, so only distinct values reach
    the single task that builds the list; the list itself is one row and must fit in one task.
    """
    distinct = client_tokens(log).distinct()
    return distinct.agg(F.sort_array(F.collect_list("ip")).alias("ips"))


def distinct_ips(log: DataFrame) -> DataFrame:
    """Every distinct client address, one row each, however many there are."""
    return client_tokens(log).distinct()


def distinct_ips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_ips(read_table(spark, tables_dir, "access_log"))


# The status code and byte count that follow the quoted request, and the bracketed request time.
STATUS_PATTERN = r'\] "(?:[^"\\]|\\.)*+" ([0-9]{3} (?:[0-9]+|-))'
TIME_PATTERN = r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]"
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def log_status_counts(log: DataFrame) -> DataFrame:
    """Requests and bytes sent per HTTP status code. Lines without a complete status field
    (truncated, empty) are one group with a null status; a byte count of ``-`` adds nothing.
    One regular-expression match per line yields both fields."""
    fields = F.regexp_extract(F.col("value"), STATUS_PATTERN, 1)
    status = F.substring_index(fields, " ", 1)
    sent = F.substring_index(fields, " ", -1)
    return log.select(
        F.when(fields != "", status.cast("int")).alias("status"),
        F.when(sent.rlike("^[0-9]+$"), sent.cast("bigint")).alias("sent"),
    ).groupBy("status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("sent"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def request_hour(line: Column) -> Column:
    """Start of the UTC hour of a line's request time; null when the line has no readable time.
    Computed on epoch seconds, so it does not depend on the session time zone."""
    stamp = F.regexp_extract(line, TIME_PATTERN, 1)
    ts = F.when(stamp != "", F.try_to_timestamp(stamp, F.lit(TIME_FORMAT)))
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def log_hourly_hits(log: DataFrame) -> DataFrame:
    """Per UTC hour of the request time: requests, and distinct client addresses (non-empty first
    tokens). Lines without a readable time form one group with a null hour."""
    ip = first_token(F.col("value"))
    rows = log.select(request_hour(F.col("value")).alias("hour"), F.when(ip != "", ip).alias("ip"))
    # Two plain aggregates instead of a distinct count next to a count, which Spark would plan by
    # duplicating every row (Expand) before the first shuffle.
    per_client = rows.groupBy("hour", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_client.groupBy("hour").agg(
        F.sum("n").alias("requests"), F.count("ip").alias("clients")
    )


def top_ips_job(spark: SparkSession, log_folder: str) -> DataFrame:
    """The ten busiest addresses over every text file of ``log_folder``."""
    return top_ips(read_text_folder(spark, log_folder, line_sep="\n"))


def ip_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ip_counts(read_table(spark, tables_dir, "access_log"))


def ip_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ip_extremes(read_table(spark, tables_dir, "access_log"))


def distinct_ip_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_ip_set(read_table(spark, tables_dir, "access_log"))


def log_status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_status_counts(read_table(spark, tables_dir, "access_log"))


def log_hourly_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_hourly_hits(read_table(spark, tables_dir, "access_log"))


# Expected-result SQL (DuckDB dialect).
IP_COUNTS_SQL = """
SELECT ip, count(*)::BIGINT AS hits
FROM (SELECT split_part(value, ' ', 1) AS ip FROM access_log) WHERE ip <> '' GROUP BY ip
"""

TOP_IPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hits DESC, ip) AS INTEGER) AS rank, ip, hits
FROM ({IP_COUNTS_SQL}) ORDER BY rank LIMIT 10
"""

IP_EXTREMES_SQL = f"""
SELECT * FROM (
  (SELECT 'least' AS extreme, ip, hits FROM ({IP_COUNTS_SQL}) ORDER BY hits, ip LIMIT 1)
  UNION ALL
  (SELECT 'most' AS extreme, ip, hits FROM ({IP_COUNTS_SQL}) ORDER BY hits DESC, ip LIMIT 1))
"""

DISTINCT_IP_SET_SQL = f"""
SELECT coalesce(list_sort(list(ip)), []::VARCHAR[]) AS ips FROM ({IP_COUNTS_SQL})
"""

LOG_STATUS_COUNTS_SQL = """
SELECT CASE WHEN s <> '' THEN CAST(s AS INTEGER) END AS status, count(*)::BIGINT AS requests,
       coalesce(sum(CASE WHEN regexp_full_match(b, '[0-9]+') THEN CAST(b AS BIGINT) END), 0)::BIGINT
           AS bytes
FROM (SELECT regexp_extract(value, '\\] "[^"]*" ([0-9]{3}) ([0-9]+|-)', 1) AS s,
             regexp_extract(value, '\\] "[^"]*" ([0-9]{3}) ([0-9]+|-)', 2) AS b
      FROM access_log)
GROUP BY 1
"""

LOG_HOURLY_HITS_SQL = """
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, count(*)::BIGINT AS requests,
       count(DISTINCT ip)::BIGINT AS clients
FROM (SELECT try_strptime(nullif(regexp_extract(value,
                 '\\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\\]', 1),
                 ''), '%d/%b/%Y:%H:%M:%S %z') AS ts,
             nullif(split_part(value, ' ', 1), '') AS ip
      FROM access_log)
GROUP BY 1
"""
