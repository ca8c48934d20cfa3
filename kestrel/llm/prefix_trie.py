"""Which beginnings conversations have in common, as a tree of their first turns.

A node is a sequence of first turns; below it are the conversations that start with it. Encoding
such a beginning once for all of them saves the tokens of the others, so the tree tells what a
prefix cache is worth and where it should end.

Nodes are told apart by 128-bit digests of their turns. They are dealt to shards by subtree, and
each shard is worked out in flat arrays: a minimal perfect hash gives every digest its slot, where
the digest itself is kept to tell strangers, counts are scattered into the slots, and from the
deepest level up every node adds its totals to its parent's slot. What many conversations share,
the top of the tree, would join the subtrees again; it is a shard of its own, worked out last from
the totals of the subtrees below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.operators.partitioning import cut_lineage

# Nodes in more conversations than this belong to the top of the tree.
SHARED_BY = 20_000
NODES_PER_SHARD = 200_000
# Slots a level of the perfect hash offers for each key that is left.
ROOM = 2
DIGEST = ["node_a", "node_b"]
ROOT = (0, 0)


class SlotTable:
    """A minimal perfect hash: the distinct digests ``a``, ``b`` get the slots from 0 on.

    Keys that land alone on a level stay there; the others go on to the next one. A key's slot is
    the number of keys that come to rest before it.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, placed = np.arange(len(a)), 0
        while len(left):
            size = ROOM * len(left) + 1
            place = self._place(a[left], b[left], len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append((alone, placed + np.cumsum(alone) - 1))
            placed += int(alone.sum())
            left = left[~alone[place]]
        self.a, self.b = np.zeros((2, len(a)), dtype=np.int64)
        slots = self._slots(a, b)
        self.a[slots], self.b[slots] = a, b

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = a.astype(np.uint64) + b.astype(np.uint64) * np.uint64(2 * level + 1)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def _slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(a), -1), np.arange(len(a))
        for level, (alone, slot) in enumerate(self.levels):
            place = self._place(a[left], b[left], level, len(alone))
            here = alone[place]
            slots[left[here]] = slot[place[here]]
            left = left[~here]
        return slots

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that isn't in the table."""
        slots = self._slots(a, b)
        known = slots >= 0
        known[known] = (self.a[slots[known]] == a[known]) & (self.b[slots[known]] == b[known])
        return np.where(known, slots, -1)


def subtree_totals(nodes: pd.DataFrame) -> pd.DataFrame:
    """``nodes`` with children, leaves and saved tokens of their subtrees, within one shard.

    ``n_children``, ``n_leaves`` and ``saved`` hold what comes from subtrees of other shards.
    """
    a, b = (nodes[c].to_numpy() for c in DIGEST)
    table = SlotTable(a, b)
    slot = table.find(a, b)
    parent = np.empty_like(slot)
    parent[slot] = table.find(nodes["parent_a"].to_numpy(), nodes["parent_b"].to_numpy())
    depth, conv_id, children, leaves, saved = np.empty((5, len(nodes)), dtype=np.int64)
    depth[slot], conv_id[slot] = nodes["depth"], nodes["conv_id"]
    children[slot], leaves[slot] = nodes["n_children"], nodes["n_leaves"]
    saved[slot] = nodes["saved"] + (nodes["n_convs"] - 1) * nodes["n_bytes"]
    parent[depth == 0] = -1
    by_depth = np.argsort(-depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        leaves[level] += children[level] == 0
        inner = level[parent[level] >= 0]
        for totals, added in ((children, 1), (leaves, leaves[inner]), (saved, saved[inner])):
            np.add.at(totals, parent[inner], added)
    above = parent[slot]
    return nodes.assign(
        n_children=children[slot],
        n_leaves=leaves[slot],
        saved=saved[slot],
        parent_conv_id=pd.arrays.IntegerArray(conv_id[above], above < 0),
    )


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """A row for each turn of each conversation, with the digest of all turns up to it.

    ``turns`` has conv_id, turn, role and text. Turns are taken in order of ``turn``, null first;
    equal ones by role and text. A null role or text counts as empty. Columns: conv_id, depth
    (from 1), node_a and node_b, parent_a and parent_b (0 for the root), n_bytes of the text, and
    whether the turn is the ``last``.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select(
        "conv_id", "turn", _text("role").alias("role"), _text("text").alias("text")
    ).withColumn("depth", F.row_number().over(in_order))
    # The digest of a sequence is that of its turns and their places, joined by exclusive or, so
    # that Spark can extend it turn by turn.
    upto = Window.partitionBy("conv_id").orderBy("depth")
    hashed = numbered.select(
        "conv_id",
        "depth",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.xxhash64("depth", "role", "text").alias("a"),
        F.xxhash64("text", F.lit(1), "role", "depth").alias("b"),
    )
    sums = {f"node_{x}": F.bit_xor(x).over(upto) for x in "ab"}
    return hashed.withColumns(sums).select(
        "conv_id",
        "depth",
        *DIGEST,
        F.col("node_a").bitwiseXOR(F.col("a")).alias("parent_a"),
        F.col("node_b").bitwiseXOR(F.col("b")).alias("parent_b"),
        "n_bytes",
        F.lead("depth").over(upto).isNull().alias("last"),
    )


SHARD_COLUMNS = (
    "node_a bigint, node_b bigint, parent_a bigint, parent_b bigint, depth int, conv_id bigint, "
    "n_convs bigint, n_bytes bigint, n_children bigint, n_leaves bigint, saved bigint"
)


def prefix_trie(prefixes: DataFrame, conversations: DataFrame, shared_by: int = SHARED_BY) -> DataFrame:
    """The tree of all beginnings in ``prefixes`` (`turn_prefixes`), a row for each node.

    ``conversations`` has every conv_id, those without turns too; all of them are below the root.
    Columns: node_a and node_b (0 for the root), conv_id (the smallest below the node), depth,
    parent_conv_id, n_convs, n_children, n_leaves and saved_tokens: for each node of the subtree,
    the bytes of its last text times its conversations but one. No conversations give no nodes.

    A task holds subtrees of at most ``shared_by`` conversations each, or the top of the tree,
    whose nodes are in more than that.
    """
    n_convs = F.count("*").alias("n_convs")
    shared = cut_lineage(
        prefixes.groupBy(*DIGEST).agg(n_convs).filter(F.col("n_convs") > shared_by).select(*DIGEST)
    )
    top_row = F.struct(F.lit(True).alias("top"))
    marked = prefixes.join(shared.withColumn("above", top_row), DIGEST, "left")
    # The first node below the top names the subtree.
    path = Window.partitionBy("conv_id").orderBy("depth")
    named = marked.withColumn(
        "subtree", F.first(F.when(F.col("above").isNull(), F.col("node_a")), ignorenulls=True).over(path)
    )
    plain = ["parent_a", "parent_b", "depth", "n_bytes", "subtree"]
    nodes = cut_lineage(
        named.groupBy(*DIGEST).agg(
            F.min("conv_id").alias("conv_id"), n_convs, *[F.first(c).alias(c) for c in plain]
        )
    )
    zero = F.lit(0).cast("bigint")
    own = {"n_children": zero, "n_leaves": zero, "saved": zero}
    names = [c.split()[0] for c in SHARD_COLUMNS.split(", ")]
    result = f"{SHARD_COLUMNS}, parent_conv_id bigint"

    below = nodes.filter("subtree is not null").withColumns(own)
    shards = max(1, below.count() // NODES_PER_SHARD)
    sharded = below.withColumn("shard", F.pmod(F.xxhash64("subtree"), F.lit(shards)))
    subtrees = cut_lineage(
        sharded.select("shard", *names)
        .groupBy("shard")
        .applyInPandas(lambda rows: subtree_totals(rows.drop(columns="shard")), result)
    )

    hanging = subtrees.filter("parent_conv_id is null")
    totals = hanging.groupBy(F.col("parent_a").alias("node_a"), F.col("parent_b").alias("node_b")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")
    )
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.countDistinct("conv_id").alias("n_convs"))
    root = root.filter("n_convs > 0").select(
        *[F.lit(0).cast("bigint").alias(c) for c in (*DIGEST, "parent_a", "parent_b", "n_bytes")],
        F.lit(0).alias("depth"),
        "conv_id",
        "n_convs",
    )
    top = nodes.filter("subtree is null").drop("subtree").unionByName(root)
    top = top.join(totals, DIGEST, "left").fillna(0, ["n_children", "n_leaves", "saved"])
    top = cut_lineage(
        top.select(*names).groupBy().applyInPandas(lambda rows: subtree_totals(rows), result)
    )
    parents = top.select(
        F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("above")
    )
    joined = subtrees.join(parents, ["parent_a", "parent_b"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above")
    )
    return top.unionByName(joined.drop("above")).select(
        *DIGEST,
        "conv_id",
        F.col("depth").cast("bigint").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
    )


def ends(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """The node at which each conversation ends: node_a, node_b, conv_id."""
    last = prefixes.filter("last").select(*DIGEST, "conv_id")
    zero = F.lit(0).cast("bigint")
    ids = conversations.select("conv_id").distinct()
    return ids.join(last, "conv_id", "left").select(
        *[F.coalesce(c, zero).alias(c) for c in DIGEST], "conv_id"
    )


def id_list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conv_ids that end at each node, ascending and joined by commas.

    Ids stream through the hash in order, so a node's list may have any length.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None

        def finished() -> pa.RecordBatch:
            columns = [pa.array([v]) for v in (*node, running.hexdigest())]
            return pa.RecordBatch.from_arrays(columns, [*DIGEST, "ends_sha256"])

        for batch in batches:
            a, b, ids = (batch.column(c).to_numpy() for c in range(3))
            starts = np.flatnonzero((np.diff(a, prepend=0) != 0) | (np.diff(b, prepend=0) != 0))
            for i, j in zip([0, *starts], [*starts, len(a)], strict=True):
                if i == j:
                    continue
                text = ",".join(map(str, ids[i:j].tolist())).encode()
                if (a[i], b[i]) == node:
                    running.update(b"," + text)
                    continue
                if node:
                    yield finished()
                node, running = (a[i], b[i]), hashlib.sha256(text)
        if node:
            yield finished()

    return (
        ends.repartition(*DIGEST)
        .sortWithinPartitions(*DIGEST, "conv_id")
        .mapInArrow(digest, "node_a bigint, node_b bigint, ends_sha256 string")
    )
