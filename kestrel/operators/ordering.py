"""Top-k and extremes without a global sort.

``top_k`` becomes Spark's ``TakeOrderedAndProject``: each task keeps its own k best rows and only
those reach the final merge, so the cost does not grow with a full sort of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in that order in ``rank_col``.

    ``order`` must break every tie (end it with the key) for the result to be stable.
    """
    best = df.orderBy(*order).limit(k)
    # The window runs over at most k rows, after the limit.
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *df.columns)


def arg_extremes(
    df: DataFrame, key: str, measure: str, label_col: str = "extreme"
) -> DataFrame:
    """Two rows, ``least`` and ``most``: the key with the smallest and with the largest measure,
    ties going to the smallest key. One aggregate computes both; no rows for empty input."""
    k, m = F.col(key), F.col(measure)
    least = F.min_by(F.struct(k.alias(key), m.alias(measure)), F.struct(m, k))
    most = F.min_by(F.struct(k.alias(key), m.alias(measure)), F.struct(-m, k))
    both = df.agg(
        F.array(
            F.struct(F.lit("least").alias(label_col), least.alias("row")),
            F.struct(F.lit("most").alias(label_col), most.alias("row")),
        ).alias("pair")
    )
    return (
        both.select(F.explode("pair").alias("p"))
        .where(F.col("p.row").isNotNull())
        .select(
            F.col(f"p.{label_col}").alias(label_col),
            F.col(f"p.row.{key}").alias(key),
            F.col(f"p.row.{measure}").alias(measure),
        )
    )
