"""Catalog tables: read a table of a named database, or write a managed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified_name(database: str, table: str) -> str:
    return f"{_quote(database)}.{_quote(table)}"


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Table ``table`` of catalog database ``database``."""
    return spark.table(qualified_name(database, table))


def save_managed_table(
    df: DataFrame,
    database: str,
    table: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    buckets: int | None = None,
    bucket_by: Sequence[str] = (),
) -> None:
    """Create, or replace, a managed table in ``database`` holding the rows of ``df``.

    ``partition_by`` lays the table out in one folder per value. ``buckets``/``bucket_by`` hash the
    rows into a fixed number of buckets by key, sorted by that key inside each bucket: two tables
    bucketed the same way on their join key are later joined bucket by bucket, with no shuffle.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if buckets:
        if not bucket_by:
            raise ValueError("bucketing needs the key columns")
        writer = writer.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
    writer.saveAsTable(qualified_name(database, table))
