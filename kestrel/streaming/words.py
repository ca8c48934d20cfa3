"""Running word counts over text files arriving in a folder (or lines from a socket).

Words are split exactly as the batch word count splits them; counts never expire, so the state
holds one row per distinct word.

After each micro-batch all counts are written anew, and only the last two results are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kestrel.plans.words import word_count
from kestrel.streaming.sinks import latest_result, result_writer, start_batches


def start_word_count(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Count words of a line stream; after every micro-batch all counts are written."""
    return start_batches(
        word_count(lines),
        result_writer(target),
        checkpoint,
        output_mode="complete",
        available_now=available_now,
        state_partitions=state_partitions,
    )


def read_word_counts(spark: SparkSession, target: str) -> DataFrame:
    """The current count of every word."""
    return latest_result(spark, target, "word string, count bigint")
