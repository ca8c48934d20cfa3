"""Viewing rows as a declared record type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """The input lacks columns the declared record type needs."""


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Rows of ``df`` with exactly the declared columns, each cast to its declared type.

    Fails before any row is produced when a declared column is missing (Spark's ``DataFrame.to``
    would fill it with nulls instead). Extra input columns are dropped.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing declared columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
