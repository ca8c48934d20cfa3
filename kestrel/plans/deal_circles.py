"""Money that goes round between three users within a week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.operators.partitioning import cut_lineage
from kestrel.sources.files import read_table

# The longest time from a circle's first payment to its last, in microseconds.
WEEK = 168 * 3600 * 1_000_000
# Payments meet within spans of this length. Only those of a span's first week are filed twice.
SPAN = 2 * WEEK


def payments(deals: DataFrame) -> DataFrame:
    """Who paid whom, and when: deal_id, payer, payee, at (microseconds). Copies count once."""
    spent = F.col("c_type").isin(2, 4)
    return (
        deals.where(F.col("c_type").isin(1, 2, 3, 4))
        .select(
            "deal_id",
            F.when(spent, F.col("c_id")).otherwise(F.col("c_friend_id")).alias("payer"),
            F.when(spent, F.col("c_friend_id")).otherwise(F.col("c_id")).alias("payee"),
            F.unix_micros("deal_time").alias("at"),
        )
        .where("payer <> payee")
        .distinct()
    )


def _ranked(paid: DataFrame) -> DataFrame:
    """Payments with ``payer_first``: whether the payer has fewer payments than the payee.

    Users are counted over all time. Their counts are joined span by span, which spreads a busy
    user over many tasks.
    """
    busy = (
        paid.select("span", F.explode(F.array("payer", "payee")).alias("user"))
        .groupBy("span", "user")
        .count()
        .select("span", "user", F.sum("count").over(Window.partitionBy("user")).alias("payments"))
    )
    for end in ("payer", "payee"):
        counts = busy.select("span", F.col("user").alias(end), F.col("payments").alias(f"{end}_payments"))
        paid = paid.join(counts, ["span", end])
    payer_first = F.struct("payer_payments", "payer") < F.struct("payee_payments", "payee")
    return paid.select("span", "deal_id", "payer", "payee", "at", payer_first.alias("payer_first"))


def deal_circles(deals: DataFrame) -> DataFrame:
    """Every three payments from a to b, b to c and c to a, one after another within a week.

    A circle lies in the span of its first payment and the week after it, so payments meet only
    there. Each circle is found from its least busy user: that user's payments are paired, and the
    third is looked up. Payments of a user who deals with everybody are so never paired with each
    other, unless both other users are busier still.
    """
    # Saved, for the counts and every role in a circle read the payments anew.
    paid = cut_lineage(payments(deals).withColumn("span", F.expr(f"at - pmod(at, {SPAN})")))
    ranked = cut_lineage(_ranked(paid))
    may_end_earlier = F.col("at") - F.col("span") < WEEK
    spans = F.when(may_end_earlier, F.array("span", F.col("span") - SPAN)).otherwise(F.array("span"))
    near = ranked.withColumn("span", F.explode(spans))

    def step(payer: str, payee: str) -> list[Column]:
        """Columns of payments, named after the places of both users in the circle."""
        name = payer + payee
        return [
            F.col("span"),
            F.col("payer").alias(payer),
            F.col("payee").alias(payee),
            F.col("at").alias(f"{name}_at"),
            F.col("deal_id").alias(f"{name}_deal"),
        ]

    leaving = near.where("payer_first").select(*step("x", "y"))
    coming = near.where("not payer_first").select(*step("z", "x"))
    between = near.select(*step("y", "z"))
    # Of three different times around the circle, all but one step go forward.
    forward = "int(xy_at < yz_at) + int(yz_at < zx_at) + int(zx_at < xy_at)"
    circle = [
        F.struct(F.col(f"{s}_at").alias("at"), F.col(f"{s}_deal").alias("deal_id"), F.col(s[0]).alias("payer"))
        for s in ("xy", "yz", "zx")
    ]
    return (
        leaving.join(coming, ["span", "x"])
        .where(f"y <> z and abs(xy_at - zx_at) <= {WEEK}")
        .join(between, ["span", "y", "z"])
        .where(f"{forward} = 2")
        .select("span", F.array_sort(F.array(*circle)).alias("p"))
        .where(f"p[2].at - p[0].at <= {WEEK} and p[0].at - pmod(p[0].at, {SPAN}) = span")
        .select(
            *[F.col("p")[i]["deal_id"].alias(f"deal_{i + 1}") for i in range(3)],
            *[F.col("p")[i]["payer"].alias(f"user_{c}") for i, c in enumerate("abc")],
        )
    )


def deal_circles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deal_circles(read_table(spark, tables_dir, "deal_records"))


# Expected-result SQL (DuckDB dialect).
DEAL_CIRCLES_SQL = """
WITH paid AS (
  SELECT DISTINCT deal_id, deal_time AS t,
         CASE WHEN c_type IN (2, 4) THEN c_id ELSE c_friend_id END AS payer,
         CASE WHEN c_type IN (2, 4) THEN c_friend_id ELSE c_id END AS payee
  FROM deal_records WHERE c_type IN (1, 2, 3, 4) AND c_id <> c_friend_id)
SELECT p.deal_id AS deal_1, q.deal_id AS deal_2, r.deal_id AS deal_3,
       p.payer AS user_a, q.payer AS user_b, r.payer AS user_c
FROM paid p JOIN paid q ON q.payer = p.payee AND q.t > p.t AND q.t <= p.t + INTERVAL 168 HOUR
JOIN paid r ON r.payer = q.payee AND r.payee = p.payer AND r.t > q.t AND r.t <= p.t + INTERVAL 168 HOUR
"""
