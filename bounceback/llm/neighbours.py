"""Approximate nearest neighbour search by inner product, with one proximity graph per shard.

Vectors are hash-partitioned into shards by id, so duplicate vectors are spread across all shards.
Queries are partitioned into blocks. A task searches one shard for one block, both of bounded size.

Input tables have an integer ``vec_id`` and an ``embedding``. Rows are dropped if either is null, or
if the vector is empty, all zeros or has a null or non-finite component. For duplicate ids, the
minimum vector is kept. Vectors are compared only with others of the same dimension.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from bounceback.llm.arrays import to_list_array, counts_to_offsets, concat_ranges
from bounceback.llm.proximity_graph import NO_NODE, Graph, GraphBuilder
from bounceback.sources.scratch import materialize
from bounceback.sources.sizing import get_shuffle_partitions

SHARD_ROWS = 8192
BLOCK_ROWS = 8192

_QUERY_BATCH_SIZE = 256
_NODE_SCHEMA = """
    shard int, dimension int, node bigint, vec_ids array<bigint>, vector array<double>,
    edges array<int>, is_entry boolean
"""
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphIndex:
    """An index backed by a persistable ``nodes`` table. Equal vectors in a shard share a node."""

    nodes: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        builder: GraphBuilder = GraphBuilder(),
        shard_rows: int = SHARD_ROWS,
    ) -> "GraphIndex":
        """Index all valid rows, in shards of about ``shard_rows`` rows."""
        num_shards = _parts(vectors, shard_rows)
        sharded_df = _clean_vectors(vectors).withColumn(
            "shard", _hash_partition_id(num_shards)
        )
        groups = _repartition_and_group(sharded_df, ["shard", "dimension"], num_shards)
        nodes = groups.applyInArrow(
            lambda shard: _index_shard(shard, builder), _NODE_SCHEMA
        )
        return cls(materialize(nodes), num_shards)

    def search(
        self, queries: DataFrame, k: int, beam: int = 160, block_rows: int = BLOCK_ROWS
    ) -> DataFrame:
        """Find each query's approximate ``k`` nearest neighbours, excluding the row with its id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision
        inner product of the unnormalised vectors. Ties go to the smaller id. If there are at most
        ``k`` eligible rows, all are returned. A wider ``beam`` improves recall.
        """
        num_blocks, beam = _parts(queries, block_rows), max(beam, k + 1)
        keys = ["shard", "block", "dimension"]
        num_groups = self.shards * num_blocks
        query_blocks = _clean_vectors(queries).withColumn(
            "block", _hash_partition_id(num_blocks)
        )
        query_blocks = _repartition_and_group(
            query_blocks.withColumn("shard", _explode_partition_ids(self.shards)),
            keys,
            num_groups,
        )
        node_groups = _repartition_and_group(
            self.nodes.withColumn("block", _explode_partition_ids(num_blocks)),
            keys,
            num_groups,
        )
        candidates = node_groups.cogroup(query_blocks).applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, beam),
            "query_id bigint, vec_id bigint, score double",
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score").where(
            F.col("rank") <= k
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return (
        vectors.where(
            F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda v: v != 0)
        )
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("vector"))
        .withColumn("dimension", F.size("vector"))
    )


def _parts(df: DataFrame, rows_per_partition: int) -> int:
    return max(-(-df.count() // rows_per_partition), 1)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _repartition_and_group(
    df: DataFrame, keys: list[str], num_groups: int
) -> GroupedData:
    """Group with an explicit partition count, since groups are small in bytes but CPU-heavy."""
    num_partitions = 4 * min(num_groups, get_shuffle_partitions(df.sparkSession))
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(table.num_rows, -1)


def _index_shard(shard: pa.Table, builder: GraphBuilder) -> pa.Table:
    ids = shard["vec_id"].to_numpy()
    matrix = _to_matrix(shard)
    vectors, row_to_node, id_counts = np.unique(
        matrix, axis=0, return_inverse=True, return_counts=True
    )
    edges, entry_points = builder.build(vectors)
    nodes = np.arange(len(vectors))
    edge_mask = edges != NO_NODE
    return pa.table(
        {
            "shard": shard["shard"][: len(nodes)],
            "dimension": shard["dimension"][: len(nodes)],
            "node": nodes,
            "vec_ids": to_list_array(
                ids[np.lexsort((ids, row_to_node.ravel()))], id_counts
            ),
            "vector": to_list_array(
                vectors.ravel(), np.full(len(nodes), vectors.shape[1])
            ),
            "edges": to_list_array(
                edges[edge_mask].astype(np.int32), edge_mask.sum(axis=1)
            ),
            "is_entry": np.isin(nodes, entry_points),
        }
    )


def _search_shard(nodes: pa.Table, queries: pa.Table, k: int, beam: int) -> pa.Table:
    if not nodes.num_rows or not queries.num_rows:
        return _RESULT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    node_vectors = _to_matrix(nodes)
    graph = _load_graph(nodes)
    id_lists = nodes["vec_ids"].combine_chunks()
    ids = id_lists.flatten().to_numpy()
    id_counts = id_lists.value_lengths().to_numpy()
    id_offsets = counts_to_offsets(id_counts)[:-1]

    def search_batch(batch: pa.Table) -> pa.Table:
        query_vectors = _to_matrix(batch)
        candidates = graph.search(node_vectors, query_vectors, beam)
        # Sum in component order so that equal vectors get identical scores in every shard.
        scores = sum(
            node_values[candidates] * query_values[:, None]
            for node_values, query_values in zip(node_vectors.T, query_vectors.T)
        )
        query_idx, candidate_idx = np.nonzero(candidates != NO_NODE)
        node = candidates[query_idx, candidate_idx]
        score = scores[query_idx, candidate_idx]
        capped_counts = np.minimum(id_counts[node], k + 1)
        query_idx = np.repeat(query_idx, capped_counts)
        score = np.repeat(score, capped_counts)
        query_id = batch["vec_id"].to_numpy()[query_idx]
        vec_id = ids[concat_ranges(id_offsets[node], capped_counts)]
        order = np.lexsort((vec_id, -score, query_idx))
        order = order[(query_id != vec_id)[order]]
        top_k = order[concat_ranges(0, np.bincount(query_idx[order])) < k]
        return pa.table([query_id[top_k], vec_id[top_k], score[top_k]], _RESULT_SCHEMA)

    batch_starts = range(0, queries.num_rows, _QUERY_BATCH_SIZE)
    return pa.concat_tables(
        search_batch(queries.slice(start, _QUERY_BATCH_SIZE)) for start in batch_starts
    )


def _load_graph(nodes: pa.Table) -> Graph:
    adjacency_lists = nodes["edges"].combine_chunks()
    degrees = adjacency_lists.value_lengths().to_numpy()
    edges = np.full((len(adjacency_lists), max(degrees.max(), 1)), NO_NODE)
    edges[np.arange(edges.shape[1]) < degrees[:, None]] = (
        adjacency_lists.flatten().to_numpy()
    )
    return Graph(edges, np.flatnonzero(nodes["is_entry"].to_numpy()))
