"""Joins of a large fact table to a dimension table.

Whether a side is broadcast is left to Spark, which knows its size in bytes; otherwise both are
shuffled, and adaptive execution splits skewed partitions.

Outer joins that must keep every dimension row (right and full) are built from the matches and the
dimension rows that nobody matched, which are found from the distinct matching keys. That way a
small dimension is broadcast for them too, which Spark can't do for the kept side of an outer join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_dimension(
    facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``dim`` on ``facts[fact_key] == dim[dim_key]`` (null matches nothing).

    ``how`` is inner, left, right, full, left_semi or left_anti. Column names of the two sides must
    not clash. Output columns: the fact columns, then the dimension columns (facts only for semi
    and anti).
    """
    cond = facts[fact_key] == dim[dim_key]
    if how in ("inner", "left", "left_semi", "left_anti"):
        return facts.join(dim, cond, how)
    if how not in ("right", "full"):
        raise ValueError(f"unknown join type {how!r}")
    streamed = facts.join(dim, cond, "inner" if how == "right" else "left")
    dim_keys = dim.select(F.col(dim_key).alias("_d"))
    used = (
        facts.select(F.col(fact_key).alias("_k"))
        .join(dim_keys, F.col("_k") == F.col("_d"), "left_semi")
        .distinct()
    )
    unmatched = dim.join(used, dim[dim_key] == used["_k"], "left_anti")
    padding = [F.lit(None).cast(f.dataType).alias(f.name) for f in facts.schema.fields]
    return streamed.unionByName(unmatched.select(*padding, *dim.columns))


def null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` where null matches null; the key appears once, from the left side."""
    cond: Column = left[key].eqNullSafe(right[key])
    joined = left.join(right, cond, how)
    right_rest = [right[c] for c in right.columns if c != key]
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.select(left[key], *[left[c] for c in left.columns if c != key], *right_rest)
