"""Approximate nearest neighbours among vectors that fill many machines.

Vectors are dealt out to shards of bounded size, each with a graph of its own (`vector_graph`).
Each shard moves once, to the task that then answers all blocks of queries from it, and the best of
all shards' answers stay. Equal vectors are one node that knows its smallest ids, so however many
copies there are, they cost one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm import vector_graph
from kestrel.operators.partitioning import cut_lineage

SHARD_VECTORS = 4096
BLOCK_QUERIES = 512
# A task answers for several shards, one after the other, where there are more of them than this.
MOST_TASKS = 10_000


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: only finite components, and not all zero."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def index(vectors: DataFrame, nearest: int) -> DataFrame:
    """A row for each shard: its nodes' vectors, their smallest ids and the graph.

    ``vectors`` has vec_id and embedding, all usable. The vectors of a shard have one length.
    """
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = (
        vectors.withColumn("_copy", F.row_number().over(copies))
        .filter(F.col("_copy") <= nearest + 1)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    )
    nodes = cut_lineage(nodes)
    shards = -(-nodes.count() // SHARD_VECTORS) or 1
    packed = (
        nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
        .groupBy("shard", F.size("embedding").alias("length"))
        .agg(F.collect_list(F.struct("embedding", "ids")).alias("nodes"))
        .select("shard", "length", "nodes.embedding", "nodes.ids")
    )

    @F.arrow_udf("binary")
    def graph(embeddings: pa.Array) -> pa.Array:
        shards = (_unit(_matrix(e.values, len(e))) for e in embeddings)
        return pa.array([vector_graph.build(unit).tobytes() for unit in shards], pa.binary())

    return cut_lineage(packed.withColumn("graph", graph("embedding")))


def search(shards: DataFrame, queries: DataFrame, nearest: int) -> DataFrame:
    """The ``nearest`` vectors found for each query (vec_id, embedding), itself left out.

    Columns: query_id, rank (from 1), vec_id, score (cosine in double precision); ties go to the
    smaller vec_id.
    """
    last = shards.agg(F.max("shard")).first()[0] or 0
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    asked = (
        queries.groupBy(block, F.size("embedding").alias("length"))
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("q"))
        .select(
            F.explode(F.sequence(F.lit(0), F.lit(last))).alias("shard"),
            "length",
            F.col("q.vec_id").alias("query_ids"),
            F.col("q.embedding").alias("query_vectors"),
        )
    )
    # Every shard is followed by the queries that it answers.
    dealt = (
        shards.unionByName(asked, allowMissingColumns=True)
        .repartition(min(last + 1, MOST_TASKS), "shard", "length")
        .sortWithinPartitions("shard", "length", F.col("graph").isNull())
        .select("shard", "length", "embedding", "ids", "graph", "query_ids", "query_vectors")
    )

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = None
        for batch in batches:
            for shard, length, embedding, node_ids, links, query_ids, asked in zip(*batch.columns, strict=True):
                place = (shard.as_py(), length.as_py())
                if links.is_valid:
                    loaded, ids = place, node_ids.values.to_pylist()
                    vectors = _matrix(embedding.values, len(ids))
                    unit = _unit(vectors)
                    graph = np.frombuffer(links.as_py(), dtype=np.int32).reshape(len(ids), -1)
                    continue
                if place != loaded:  # no vector of this length has come into the shard
                    continue
                query_ids = query_ids.values.to_numpy()
                wanted = _matrix(asked.values, len(query_ids))
                found, _ = vector_graph.search(unit, graph, _unit(wanted))
                found = found[:, : 4 * (nearest + 1)]
                chosen = vectors[found]
                scores = np.einsum("qnd,qd->qn", chosen, wanted) / (
                    np.linalg.norm(chosen, axis=2) * np.linalg.norm(wanted, axis=1)[:, None]
                )
                rows = []
                for query, nodes, values in zip(query_ids.tolist(), found.tolist(), scores.tolist(), strict=True):
                    near = [
                        (-score, i)
                        for node, score in zip(nodes, values, strict=True)
                        if node >= 0
                        for i in ids[node]
                        if i != query
                    ]
                    rows += [(query, i, -score) for score, i in sorted(near)[:nearest]]
                columns = zip(*rows, strict=True) if rows else ([], [], [])
                kinds = (pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["query_id", "vec_id", "score"],
                )

    found = dealt.mapInArrow(answers, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = 5) -> DataFrame:
    """For the rows of ``vectors`` that are queries, the nearest other rows by cosine.

    Vectors that are null or zero, or have null or non-finite components, take no part; nor do
    rows without a vec_id. Vectors are compared with those of their own length. A repeated row (same
    id and vector) counts once.
    """
    taking_part = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = cut_lineage(taking_part.select("vec_id", "embedding").distinct())
    return search(index(rows, nearest), rows.filter(is_query), nearest)


def nearest_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
