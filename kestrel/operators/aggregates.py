"""Aggregates: conditional sums, value lists that keep nulls, distinct values over several
columns, labelled totals and grouping-set reports.

All of them are plain ``groupBy``/``agg`` plans, so Spark aggregates partially on every task before
the shuffle; a key that holds a large share of the rows is reduced to one row per task before it
moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from kestrel.functions.cleaning import is_valid_number


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_sum(value: Column | str, when: Column | None = None) -> Column:
    """Sum of the present values (not null, not NaN) of the rows meeting ``when``; null if none."""
    v = _col(value)
    keep = is_valid_number(v) if when is None else (when & is_valid_number(v))
    return F.sum(F.when(keep, v))


def sum_or_zero(value: Column | str, when: Column | None = None) -> Column:
    """As ``valid_sum``, but 0.0 when no value remains."""
    return F.coalesce(valid_sum(value, when), F.lit(0.0))


def sorted_values(value: Column | str, data_type: str) -> Column:
    """Aggregate: every value of the group in ascending order, nulls kept and placed last.

    ``collect_list`` drops nulls, so they are counted separately and appended.
    """
    v = _col(value)
    nulls = (F.count(F.lit(1)) - F.count(v)).cast("int")
    return F.concat(
        F.sort_array(F.collect_list(v)),
        F.array_repeat(F.lit(None).cast(data_type), nulls),
    )


def distinct_values(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Distinct values found in any of ``columns``, as one column ``name``; null counts as one
    value. One scan; the values of each row are unpivoted and partially de-duplicated per task."""
    return df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias(name)).distinct()


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole row for each distinct combination of ``keys`` (null is a key value); which row is
    kept is left open. Same plan as ``dropDuplicates(keys)`` (a partial aggregate per task, then one
    shuffle on the keys), written as an aggregate of the whole row so later set operations on the
    result plan correctly. Whole-number keys are taken from the groups, so that a join on them needs
    no other shuffle; for other keys a group may hold an equal value that isn't the row's, as 0.0 for
    -0.0.
    """
    grouped = [f.name for f in df.schema if f.name in keys and isinstance(f.dataType, IntegralType)]
    row = F.struct(*[F.col(c) for c in df.columns if c not in grouped])
    return (
        df.groupBy(*keys)
        .agg(F.any_value(row).alias("_row"))
        .select(*[F.col(c) if c in grouped else F.col("_row")[c].alias(c) for c in df.columns])
    )


def labelled_total(df: DataFrame, value: str, label: str = "total") -> DataFrame:
    """One row: ``label`` and the sum of the present values of ``value`` (0.0 when none)."""
    return df.agg(F.lit(label).alias("label"), sum_or_zero(value).alias("amount"))


def grouping_report(
    df: DataFrame,
    keys: Sequence[str],
    kind: str,
    aggregates: Sequence[Column],
    sets: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Aggregate at several grouping levels in one pass (a single ``Expand`` before the shuffle).

    ``kind`` is ``rollup``, ``cube`` or ``sets`` (then ``sets`` lists the groupings). A
    ``grouping_id`` column (int) tells a subtotal's null apart from a null key: bit i, counted from
    the last key, is set when key i is rolled up.
    """
    if kind == "rollup":
        grouped = df.rollup(*keys)
    elif kind == "cube":
        grouped = df.cube(*keys)
    elif kind == "sets":
        if not sets:
            raise ValueError("grouping sets need a list of groupings")
        grouped = df.groupingSets([[F.col(c) for c in s] for s in sets], *keys)
    else:
        raise ValueError(f"unknown grouping kind {kind!r}")
    return grouped.agg(F.grouping_id().cast("int").alias("grouping_id"), *aggregates)
