"""Where jobs keep intermediate data.

Lineage cuts, streaming checkpoints and staged copies go to the shared folder named by
``spark.checkpoint.dir`` so that every executor of a cluster can reach them. Where that isn't set,
they go to a folder inside the warehouse, which the executors share as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; registers one in the warehouse where none is set."""
    key = "spark.checkpoint.dir"
    in_warehouse = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/.checkpoints"
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: the server owns the context
        return spark.conf.get(key, None) or in_warehouse
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(key, None) or sc.getConf().get(key) or in_warehouse
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root, named after ``label``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that end inside leave no shuffle files; otherwise those stay until the driver collects garbage.

    Meant for steps that save their result: nothing reads their shuffles again.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


# Target size of one shuffle partition after adaptive coalescing, and of one file split.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``total_cores`` task slots.

    The shuffle starts with enough partitions that none exceeds ``PARTITION_BYTES`` even before
    partial aggregation, and adaptive execution coalesces small ones and splits skewed join
    partitions at run time. Streaming state goes to RocksDB, which keeps large key counts (users,
    words) off the JVM heap.
    """
    wanted = -(-input_bytes // PARTITION_BYTES)
    partitions = max(2 * total_cores, wanted)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on an existing session (before its jobs or streams start)."""
    for key, value in settings.items():
        spark.conf.set(key, value)
