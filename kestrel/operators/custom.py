"""Caller-supplied Python steps, run on Arrow batches.

Every job of this package is written with built-in Spark expressions. These helpers are for the
rest: logic a caller can only state in Python. They hand the Python function pandas DataFrames of
whole Arrow batches (never one row at a time), and each keeps Spark in charge of partitioning and
shuffling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTITION_COLUMN = "_partition"


def map_batches(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str
) -> DataFrame:
    """Apply ``fn`` to every batch of rows; it may return any number of rows of ``schema``.

    Covers one-to-one maps, filters and one-to-many expansions alike.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def map_partitions_indexed(
    df: DataFrame,
    fn: Callable[[int, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``fn(partition_index, batches)`` once per partition with rows; it sees the partition's
    batches in order and yields output batches of ``schema``. Empty partitions are passed over."""
    tagged = df.withColumn(PARTITION_COLUMN, F.spark_partition_id())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None:
            return
        index = int(first[PARTITION_COLUMN].iloc[0]) if len(first) else -1

        def rest() -> Iterator[pd.DataFrame]:
            yield first.drop(columns=[PARTITION_COLUMN])
            for b in batches:
                yield b.drop(columns=[PARTITION_COLUMN])

        yield from fn(index, rest())

    return tagged.mapInPandas(run, schema)


def combine_by_key(
    df: DataFrame,
    keys: Sequence[str],
    partial: Callable[[pd.DataFrame], pd.DataFrame],
    merge: Callable[[pd.DataFrame], pd.DataFrame],
    state_schema: StructType | str,
    out_schema: StructType | str,
) -> DataFrame:
    """A caller-defined aggregate with a mergeable state, combined before the shuffle.

    ``partial(rows)`` turns the rows of one key within one batch into that key's state (keys plus
    state columns, ``state_schema``). States are built per batch on every task, so a key that holds
    a large share of the rows leaves each task as a single state row. ``merge(states)`` then gets
    all states of one key (at most one per batch) and returns the key's result rows
    (``out_schema``).
    """
    key_list = list(keys)

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) == 0:
                continue
            parts = [partial(g) for _, g in batch.groupby(key_list, dropna=False, sort=False)]
            yield pd.concat(parts, ignore_index=True)

    states = df.mapInPandas(combine, state_schema)
    return states.groupBy(*key_list).applyInPandas(merge, out_schema)


def python_column(
    fn: Callable[[pd.Series], pd.Series], return_type: str
) -> Callable[..., object]:
    """Wrap a Series-to-Series function as a vectorized column function (a pandas UDF)."""
    return F.pandas_udf(fn, return_type)
