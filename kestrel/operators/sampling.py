"""Random sampling and splitting.

All of these draw per-row random numbers on the executors from the seed and the partition, so the
same seed on the same input (same files, same partitioning) gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_bernoulli(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_with_replacement(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Repeat each row a Poisson(``fraction``) number of times."""
    return df.sample(withReplacement=True, fraction=fraction, seed=seed)


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen uniformly without replacement.

    Every row gets an independent uniform key and the n smallest keys win; each task keeps only its
    own n best before the final merge, so nothing is sorted globally.
    """
    return df.withColumn("_u", F.rand(seed)).orderBy("_u").limit(n).drop("_u")


def random_split_column(
    df: DataFrame, weights: Sequence[float], seed: int, name: str = "split"
) -> DataFrame:
    """Label every row with a part number 0..len(weights)-1, drawn independently with probabilities
    proportional to ``weights``. One pass: parts are disjoint and cover the input by
    construction."""
    if not weights or any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    total = float(sum(weights))
    u = F.rand(seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    part = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        part = F.when(F.col("_u") < F.lit(bounds[i]), F.lit(i)).otherwise(part)
    return df.withColumn("_u", u).select(part.cast("int").alias(name), *df.columns)
