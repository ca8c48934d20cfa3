"""Layout and reuse: changing the partition count, caching, and cutting lineage."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from kestrel.session import checkpoint_root, scratch_path, shuffles_removed


def cut_lineage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Save ``df`` to the session's shared checkpoint folder and return a frame that reads it back.

    Use the returned frame in place of ``df``: later failures recompute from the saved files, not
    from the original sources, and plans built on it stay short.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)


def save_compressed(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the checkpoint folder and read back: compressed, and of a known size."""
    path = scratch_path(df.sparkSession, label)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_for_reuse(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Mark ``df`` to be computed once and kept for several consumers; call ``unpersist`` after."""
    return df.persist(level)
