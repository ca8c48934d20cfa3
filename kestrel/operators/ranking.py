"""Ranking the nodes of a link table by who links to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.aggregates import distinct_values
from kestrel.operators.partitioning import cut_lineage, keep_for_reuse, save_compressed

# Links in one partition, about, and the most of one node there. What links of a partition hand to the
# same node is added up before it moves, so large partitions move less.
LINKS_TOGETHER = 4_000_000


def rank_nodes(links: DataFrame, damping: float = 0.85, precision: float = 1e-4) -> DataFrame:
    """The rank of every node in ``links`` (columns a and b, each row a vote of a for b).

    A node hands ``damping`` of its rank to those it votes for, in equal parts for each vote; the
    rest, and what nodes without a vote would hand on, is shared by all. Columns: node and rank;
    ranks sum to 1. Stops when further rounds would change no rank by more than about a share of
    ``precision``.

    Repeated links are added up before anything moves. Links then stay where they are, next to the
    node that votes; each round moves ranks to them, and from them what every node receives. Links
    of a node with very many are spread over partitions. Each round is saved to the checkpoint
    folder, so a lost executor costs one round at most, and the links that it held.
    """
    votes = save_compressed(links.groupBy("a", "b").agg(F.count("*").alias("votes")), "links")
    sent = votes.groupBy(F.col("a").alias("node")).agg(
        F.sum("votes").alias("sent"), F.ceil(F.count("*") / LINKS_TOGETHER).cast("int").alias("parts")
    )
    nodes = cut_lineage(distinct_values(votes, ["a", "b"], "node").join(sent, "node", "left"))
    total = nodes.count()
    if not total:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    placed = keep_for_reuse(_placed(votes, nodes))
    placed.count()  # Spark only relies on the layout of kept rows once they are there.
    ranks = nodes.withColumn("rank", F.lit(1.0 / total))
    kept = nodes.filter("sent is null").count() / total
    try:
        while True:
            by_all = F.lit((1 - damping + damping * kept) / total)
            ranks = cut_lineage(
                ranks.withColumnRenamed("rank", "before")
                .join(_received(placed, ranks), "node", "left")
                .withColumn("rank", by_all + damping * F.coalesce("received", F.lit(0.0)))
                .drop("received")
            )
            change, kept = ranks.agg(
                F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank")),
                F.coalesce(F.sum(F.when(F.col("sent").isNull(), F.col("rank"))), F.lit(0.0)),
            ).first()
            ranks = ranks.drop("before")
            # All later rounds together change about this much times damping / (1 - damping).
            if change * damping / (1 - damping) <= precision:
                return ranks.select("node", "rank")
    finally:
        placed.unpersist()


def _placed(votes: DataFrame, nodes: DataFrame) -> DataFrame:
    """``votes`` in the order and partitions in which ranks reach them: by a and its part."""
    # At most one node for every LINKS_TOGETHER links.
    large = nodes.filter("parts > 1").select(F.col("node").alias("a"), "parts")
    part = F.coalesce(F.pmod(F.hash("b"), "parts"), F.lit(0)).alias("part")
    slots = votes.sparkSession.sparkContext.defaultParallelism
    partitions = max(slots, -(-votes.count() // LINKS_TOGETHER))
    return (
        votes.join(F.broadcast(large), "a", "left")
        .select("a", part, "b", "votes")
        .repartition(partitions, "a", "part")
        .sortWithinPartitions("a", "part")
    )


def _received(placed: DataFrame, ranks: DataFrame) -> DataFrame:
    """What every node gets from those that vote for it: node, received."""
    handed = ranks.filter("sent is not null").select(
        F.col("node").alias("a"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        (F.col("rank") / F.col("sent")).alias("each"),
    )
    return (
        placed.join(handed, ["a", "part"])
        .groupBy(F.col("b").alias("node"))
        .agg(F.sum(F.col("votes") * F.col("each")).alias("received"))
    )
