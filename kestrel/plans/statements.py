"""Account statements: every deal of a user with the balance after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.functions.cleaning import is_valid_number
from kestrel.plans.deals import EXPEND_TYPES, INCOME_TYPES
from kestrel.sources.files import read_table


def user_statement(deals: DataFrame) -> DataFrame:
    """Each user's deals in time order, with what they change and the balance after them.

    Copies of a deal count once. Balances run within a user's day and start from the sum of the
    days before, so the deals of a busy user are spread over as many tasks as there are days.
    """
    amount = F.when(is_valid_number("c_amount"), F.col("c_amount")).otherwise(0.0)
    change = (
        F.when(F.col("c_type").isin(*INCOME_TYPES), amount)
        .when(F.col("c_type").isin(*EXPEND_TYPES), 0.0 - amount)
        .otherwise(0.0)
    )
    day = F.floor(F.unix_seconds("deal_time") / 86_400)
    rows = (
        deals.where("c_id is not null")
        .select("c_id", "deal_id", "deal_time", change.alias("change"), day.alias("_day"))
        .distinct()
    )
    earlier = Window.partitionBy("c_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy("c_id", "_day")
        .agg(F.sum("change").alias("_total"))
        .select("c_id", "_day", F.coalesce(F.sum("_total").over(earlier), F.lit(0.0)).alias("_carried"))
    )
    so_far = (
        Window.partitionBy("c_id", "_day")
        .orderBy("deal_time", "deal_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    balance = F.col("_carried") + F.sum("change").over(so_far)
    return rows.join(carried, ["c_id", "_day"]).select(
        "c_id", "deal_id", "deal_time", "change", F.round(balance, 2).alias("balance")
    )


def user_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_statement(read_table(spark, tables_dir, "deal_records"))


# Expected-result SQL (DuckDB dialect).
USER_STATEMENT_SQL = """
WITH deals AS (
  SELECT DISTINCT c_id, deal_id, deal_time,
         CASE WHEN c_amount IS NULL OR isnan(c_amount) THEN 0.0
              WHEN c_type IN (1, 3) THEN c_amount WHEN c_type IN (2, 4) THEN 0.0 - c_amount
              ELSE 0.0 END AS change
  FROM deal_records WHERE c_id IS NOT NULL)
SELECT c_id, deal_id, deal_time, change,
       round(sum(change) OVER (PARTITION BY c_id ORDER BY deal_time, deal_id
                               ROWS UNBOUNDED PRECEDING), 2) AS balance
FROM deals
"""
