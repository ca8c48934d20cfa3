"""What the text classifiers share: bounded samples of labelled documents, and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def share_of(key: Column, salt: str) -> Column:
    """A number from 0 up to 1 that depends on ``key`` and ``salt`` alone."""
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(1 << 30)) / (1 << 30)


def id_remainder(doc_id: Column | str, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``; null ids count as the text ``null``."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(key.cast("string"), F.lit("null"))) % parts


def label_counts(labels: DataFrame, label: str) -> dict[int, int]:
    """Distinct labelled documents by label (0 and 1)."""
    known = labels.filter(F.col(label).isin(0, 1)).select("doc_id", label).distinct()
    return {int(r[0]): r[1] for r in known.groupBy(label).count().collect()}


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, counts: dict[int, int], per_label: int
) -> DataFrame:
    """About ``per_label`` texts for each label, chosen by a hash of their ids.

    Columns text and label. Labels are chosen first, so ``documents`` is read once and not
    shuffled; what is broadcast is at most about ``2 * per_label`` ids.
    """
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == value, min(1.0, per_label / count)).otherwise(share)
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .filter(share_of(F.col("doc_id"), label) < share)
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .distinct()
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select(F.coalesce("text", F.lit("")).alias("text"), "label")
    )


def rising_curve(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """The rising curve closest to the labels (isotonic regression), as points to join by lines.

    Rows are pooled until shares rise from pool to pool; each pool gives its ends. A slight rise
    within pools keeps higher values ahead of lower ones.
    """
    pools: list[list[float]] = []  # weighted labels, weight, first and last value
    for i in np.argsort(values, kind="stable"):
        pools.append([labels[i] * weights[i], weights[i], values[i], values[i]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            label, weight, _, last = pools.pop()
            pools[-1] = [pools[-1][0] + label, pools[-1][1] + weight, pools[-1][2], last]
    label, weight, first, last = np.array(pools).T
    # A little of either label keeps the ends away from certainty.
    share = np.repeat((label + 0.01) / (weight + 0.02), 2)
    at = np.column_stack([first, last]).ravel()
    return tuple(at.tolist()), tuple((0.999 * share + np.linspace(0, 0.001, len(at))).tolist())
