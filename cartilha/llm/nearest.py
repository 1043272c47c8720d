"""Approximate nearest neighbour search by inner product, with one navigable graph per shard.

Rows are hash-partitioned by id, so shards are balanced regardless of the vector distribution. Each
block of queries is searched against every shard, and the results are merged per query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.llm.arrays import (
    sizes_to_group_ids,
    mix64,
    concat_ranges,
    matrix_to_list_array,
)
from cartilha.llm.hnsw import Graph
from cartilha.operators.bounded import repartition_and_group
from cartilha.sources.scratch import materialize

_INDEX_SCHEMA = (
    "shard long, dimension long, degree long, vectors array<double>, neighbours array<int>, "
    "member_ids array<long>, member_bounds array<long>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, degree: int = 16, beam: int = 64
) -> DataFrame:
    """Build an index from ``vec_id`` and ``embedding``. The result can be saved like any table.

    The index has one row per shard (about ``shard_rows`` input rows) and dimension, holding the
    distinct vectors, the graph and each node's ids as flat arrays. Each new node is linked to
    ``degree`` of the ``beam`` nearest candidates found by a search.

    Rows are skipped if the id is null or the vector is null, zero, or has a null or non-finite
    component. Equal vectors share a node, duplicate rows count once, and other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    sharded = valid_vectors.withColumn(
        "shard", _hash_partition_id(math.ceil(valid_vectors.count() / shard_rows))
    )

    def index_shard(key: tuple, rows: pa.Table) -> pa.Table:
        unique_vectors, member_ids, member_bounds = _deduplicate_vectors(
            rows["vec_id"].to_numpy(), _to_embedding_matrix(rows)
        )
        arrays = {
            "vectors": unique_vectors,
            "neighbours": Graph.build(unique_vectors, degree, beam).neighbours,
            "member_ids": member_ids,
            "member_bounds": member_bounds,
        }
        metadata = {
            "shard": [key[0].as_py()],
            "dimension": [key[1].as_py()],
            "degree": [degree],
        }
        return pa.table(
            metadata
            | {
                name: matrix_to_list_array(x.reshape(1, -1))
                for name, x in arrays.items()
            }
        )

    shards = repartition_and_group(sharded, "shard", "dimension")
    return materialize(shards.applyInArrow(index_shard, _INDEX_SCHEMA))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 128,
    block_rows: int = 4096,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding its own id.

    Returns ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``, the exact inner product in
    double precision. Ties are broken by the smaller id. A larger ``beam`` improves recall.

    Queries use the same schema and validation as :func:`build_index`. If an id has several vectors,
    the smallest is used. A query is compared only with vectors of the same dimension, and all are
    returned if there are at most ``k``. An empty index or query table produces no rows.
    """
    min_embedding = F.min("embedding")
    by_id = _filter_valid_vectors(queries).groupBy("vec_id")
    unique_queries = by_id.agg(
        min_embedding.alias("embedding"), F.size(min_embedding).alias("dimension")
    )
    num_shards = index.agg(F.max("shard") + 1).first()[0] or 0
    num_blocks = math.ceil(unique_queries.count() / block_rows)
    replicated_queries = unique_queries.withColumn(
        "block", _hash_partition_id(num_blocks)
    ).withColumn("shard", _explode_partition_ids(num_shards))
    replicated_index = index.withColumn("block", _explode_partition_ids(num_blocks))

    def search_block(graphs: pa.Table, block: pa.Table) -> pa.Table:
        results = [_RESULT_SCHEMA.empty_table()]
        for graph in graphs.to_struct_array() if len(graphs) else ():
            matching_queries = block.filter(pc.field("dimension") == graph["dimension"])
            if len(matching_queries):
                results.append(
                    _search_shard(graph, matching_queries, k + 1, max(beam, k + 1))
                )
        return pa.concat_tables(results)

    group_keys = ("shard", "block")
    cogrouped = repartition_and_group(replicated_index, *group_keys).cogroup(
        repartition_and_group(replicated_queries, *group_keys)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        cogrouped.applyInArrow(search_block, "query_id long, vec_id long, score double")
        .filter(F.col("query_id") != F.col("vec_id"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists(embedding, lambda component: component != 0)
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long"),
        embedding.alias("embedding"),
        F.size(embedding).alias("dimension"),
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(num_partitions, 1)))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(
        F.sequence(
            F.lit(0).cast("long"), F.lit(max(num_partitions, 1) - 1).cast("long")
        )
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)


def _deduplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return deterministically shuffled unique vectors, their sorted ids, and offsets into the ids."""
    unique_vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
    permutation = np.argsort(
        mix64(np.arange(1, len(unique_vectors) + 1, dtype=np.uint64))
    )
    node_ids, member_ids = np.unique([np.argsort(permutation)[inverse], ids], axis=1)
    return (
        unique_vectors[permutation],
        member_ids,
        np.searchsorted(node_ids, np.arange(len(unique_vectors) + 1)),
    )


def _search_shard(
    shard: pa.StructScalar, block: pa.Table, k: int, beam: int
) -> pa.Table:
    """Search one shard and return a superset of the ``k`` nearest rows found for each query."""
    vectors, neighbours, member_ids, member_bounds = (
        shard[name].values.to_numpy()
        for name in ("vectors", "neighbours", "member_ids", "member_bounds")
    )
    queries = _to_embedding_matrix(block)
    vectors = vectors.reshape(-1, queries.shape[1])
    candidates = Graph(vectors, shard["degree"].as_py(), neighbours).search(
        queries, beam
    )

    # Sum in component order so that equal vectors get identical scores in every shard.
    scores = np.zeros(candidates.shape)
    for components, query_components in zip(np.ascontiguousarray(vectors.T), queries.T):
        scores += components[candidates] * query_components[:, None]
    top_indices = np.lexsort((member_ids[member_bounds[candidates]], -scores))[:, :k]
    nodes, scores = (
        np.take_along_axis(x, top_indices, axis=1).ravel() for x in (candidates, scores)
    )

    member_counts = np.minimum(np.diff(member_bounds)[nodes], k)
    hit_indices = sizes_to_group_ids(member_counts)
    query_ids = block["vec_id"].to_numpy()[hit_indices // top_indices.shape[1]]
    vec_ids = member_ids[concat_ranges(member_bounds[nodes], member_counts)]
    return pa.table([query_ids, vec_ids, scores[hit_indices]], schema=_RESULT_SCHEMA)
