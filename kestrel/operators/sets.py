"""Set operations, with the three different meanings of a difference kept apart.

For left ``[1, 1, 2, 2, null]`` and right ``[2, null]``: ``except_distinct`` gives ``[1]``,
``subtract_keep_duplicates`` gives ``[1, 1]`` and Spark's ``exceptAll`` would give ``[1, 1, 2]``.
Nulls compare equal in all of them.

Spark rewrites ``intersect`` and ``subtract`` into a semi or anti join against the right input as
it is, so a value that fills a third of the right side lands in one join task, and the planner
cannot split the right side of those joins. Here the right input is de-duplicated first (a
partial aggregate on every task), so that side only holds distinct values; the left side's hot
partitions can be split by adaptive execution, and its duplicates are removed after the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """All rows of both, matched by position; duplicates kept."""
    return left.union(right)


def union_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of both, matched by position."""
    return left.union(right).distinct()


def _null_safe_match(left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in left.columns])


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows found in both, matched by position."""
    l, r = left.distinct(), right.toDF(*left.columns).distinct()
    return l.join(r, _null_safe_match(l, r), "left_semi")


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct left rows absent from the right, matched by position."""
    l, r = left.distinct(), right.toDF(*left.columns).distinct()
    return l.join(r, _null_safe_match(l, r), "left_anti")


def subtract_keep_duplicates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows absent from the right, each kept as often as it occurs; null matches null.

    A left anti join against the distinct right rows, so a skewed left value is split by adaptive
    execution and never multiplied.
    """
    r = right.toDF(*left.columns).distinct()
    return left.join(r, _null_safe_match(left, r), "left_anti")
