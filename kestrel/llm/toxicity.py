"""Finding toxic text from confirmed examples and unlabelled text.

Nobody labels what isn't toxic, so the unlabelled text is a mixture. Knowing how common toxic text
is, the risk of a classifier on clean text can be estimated from the mixture: its risk there less
the share that toxic text adds. That estimate must not fall below zero, or the classifier is
learning the examples by heart; training then steps back (non-negative positive-unlabelled
learning). The classifier is logistic, over the words that tell the two samples apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.batches import converted, rows
from kestrel.llm.samples import (
    id_remainder,
    label_counts,
    labelled_texts,
    rising_curve,
    share_of,
)
from kestrel.operators.partitioning import cut_lineage

# A text counts as toxic from this probability on.
TOXIC_FROM = 0.7
WORDS = re.compile(r"\w+").findall


STEM_CHARS = 4


def word_features(text: str | None) -> set[str]:
    """The words of a text and, marked with a star, how they begin: insults inflect too."""
    words = set(WORDS((text or "").lower()))
    return words | {w[:STEM_CHARS] + "*" for w in words}


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    # Sums of weights, ascending, and the probability of toxic text at each.
    at: tuple[float, ...] = (0.0,)
    probability: tuple[float, ...] = (0.0,)

    def score(self, text: Column | str) -> Column:
        """The probability that a whole text is toxic; null and empty texts have no words."""
        weights = self.weights

        @F.arrow_udf("double")
        def toxic(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = weights.keys()
            for batch in batches:
                sums = [sum(map(weights.get, known & word_features(t))) for t in rows(batch)]
                yield pa.array(np.interp(np.array(sums, dtype=float), self.at, self.probability))

        return toxic(text)


def nonnegative_pu(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    steps: int = 600,
    rate: float = 0.1,
    decay: float = 1e-5,
) -> np.ndarray:
    """Weights, intercept last, of a linear classifier from positive and unlabelled rows.

    Minimises ``prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive))`` by
    full-batch Adam steps. The loss is the sigmoid, whose bound keeps a few odd rows from
    outweighing the rest. While the second term is negative, a small step goes the other way
    along it. Features are chosen for being more common in positive rows, so weights are not
    negative.
    """
    p = np.column_stack([positive, np.ones(len(positive))]).astype(np.float32)
    u = np.column_stack([unlabelled, np.ones(len(unlabelled))]).astype(np.float32)
    w = np.zeros(p.shape[1], dtype=np.float32)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        # The loss of calling a row clean, and its slope.
        lp, lu = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (p, u))
        slope_p = p.T @ (lp * (1 - lp)) / len(p)
        clean = u.T @ (lu * (1 - lu)) / len(u) - prior * slope_p
        gradient = clean - prior * slope_p if lu.mean() >= prior * lp.mean() else -0.1 * clean
        gradient[:-1] += decay * w[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w[:-1] = np.maximum(w[:-1], 0)
    return w


def telling_words(samples: DataFrame, most: int) -> list[str]:
    """Words whose share of texts differs most surely between the samples (columns label, words)."""
    sizes = {r["label"]: r["count"] for r in samples.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0) + 1, sizes.get(0, 0) + 1
    counts = (
        samples.select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("p"), F.sum(1 - F.col("label")).alias("u"))
        .filter("p + u >= 3")
    )
    pooled = (F.col("p") + F.col("u") + 1) / (toxic + other)
    spread = F.sqrt(pooled * (1 - pooled) * (1 / toxic + 1 / other))
    surety = (F.col("p") / toxic - F.col("u") / other) / spread
    best = counts.orderBy(F.desc(surety), "word").limit(most)
    return [r["word"] for r in best.collect()]


def fit(
    documents: DataFrame,
    labels: DataFrame,
    most_toxic: int = 3000,
    most_unlabelled: int = 9000,
    most_words: int = 400,
) -> ToxicityModel:
    """Learn from the toxic rows of ``labels`` (doc_id, toxic 0 or 1) and unlabelled documents.

    Repeated texts count once. Uses about ``most_toxic`` examples and ``most_unlabelled`` other texts at most, chosen by a
    hash, and keeps ``most_words`` words. The share of toxic text is taken from ``labels``.
    Without toxic examples every text scores near 0.
    """
    counts = label_counts(labels, "toxic")
    toxic = counts.get(1, 0)
    if not toxic:
        return ToxicityModel()
    prior = min(max(toxic / sum(counts.values()), 1e-4), 0.9)
    share = min(1.0, most_unlabelled / max(documents.count(), 1))
    unlabelled = documents.filter(share_of(F.col("doc_id"), "unlabelled") < share).select(
        F.coalesce("text", F.lit("")).alias("text"), F.lit(0).alias("label")
    )
    examples = labelled_texts(
        documents, labels.filter("toxic = 1"), "toxic", {1: toxic}, most_toxic
    )

    @F.arrow_udf("array<string>")
    def words(texts: pa.Array) -> pa.Array:
        return converted(texts, lambda t: sorted(word_features(t)), pa.list_(pa.string()))

    samples = cut_lineage(
        examples.unionByName(unlabelled)
        .distinct()
        .select(
            "label",
            words("text").alias("words"),
            (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("calibrates"),
        )
    )
    chosen = telling_words(samples.filter("not calibrates"), most_words)
    if not chosen:
        return ToxicityModel(probability=(prior,))
    present = F.array_intersect("words", F.array(*map(F.lit, chosen))).alias("words")
    place = {word: i for i, word in enumerate(chosen)}
    found = samples.select("label", "calibrates", present).collect()
    table = np.zeros((len(found), len(chosen)), dtype=np.float32)
    for i, row in enumerate(found):
        table[i, [place[w] for w in row["words"]]] = 1
    marks, calibrates = np.array([(r["label"], r["calibrates"]) for r in found], dtype=bool).T
    groups = [table[marks & ~calibrates], table[~marks & ~calibrates]]
    if not all(map(len, groups)) or len(set(marks[calibrates].tolist())) < 2:
        return ToxicityModel(probability=(prior,))
    weights = nonnegative_pu(*groups, prior)[:-1]
    return ToxicityModel(
        dict(zip(chosen, weights.tolist(), strict=True)),
        *posterior((table @ weights)[calibrates], marks[calibrates], prior),
    )


def posterior(
    values: np.ndarray, toxic: np.ndarray, prior: float
) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """The probability of toxic text by value, from toxic examples and unlabelled rows.

    It is ``prior`` times the density of the examples over that of all text. With the examples
    weighing ``prior`` in all and the unlabelled rows 1, their odds are that ratio.
    """
    weights = np.where(toxic, prior / toxic.sum(), 1 / (~toxic).sum()) * (~toxic).sum()
    at, share = rising_curve(values, toxic.astype(float), weights)
    odds = np.array(share) / (1 - np.array(share))
    # Among all text, examples can't be more common than the text itself.
    return at, tuple(np.minimum(odds, 1 - 0.05 / (1 + odds)).tolist())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score`` and ``predicted``; columns of these names are replaced."""
    scored = documents.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


HELD_OUT_PARTS = 3


def document_toxicity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a third of the ids is held out of training to measure accuracy."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = id_remainder("doc_id", HELD_OUT_PARTS) == 1
    model = fit(documents, labels.filter(~held_out))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
