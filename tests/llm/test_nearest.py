"""Test HNSW approximate nearest-neighbour search against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartilha.llm.hnsw import NO_NODE, Graph
from cartilha.llm.nearest import build_index, search_index
from cartilha.llm.queries import nearest_embeddings
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_nearest(ids, vectors, query_index, k):
    scores = (vectors * vectors[query_index]).sum(axis=1)
    return [ids[i] for i in np.lexsort((ids, -scores)) if i != query_index][:k]


def recall_at_k(result_rows, ids, vectors, k):
    query_indices = np.flatnonzero(ids % 20 == 0)
    expected = {
        (ids[i], vec_id)
        for i in query_indices
        for vec_id in brute_force_nearest(ids, vectors, i, k)
    }
    assert len(result_rows) == len(expected)
    return len(expected & {(row.query_id, row.vec_id) for row in result_rows}) / len(
        expected
    )


def test_graph_builds_layers_and_has_high_recall_with_narrow_beam():
    vectors = np.random.default_rng(1).normal(size=(2000, 16))
    graph = Graph.build(vectors, degree=8, beam=32)
    assert [len(layer) for layer in graph.layers] == [2000, 250, 31, 3]
    assert (graph.layers[0] != NO_NODE).any(axis=1).all()

    result = Graph(vectors, 8, graph.neighbours).search(vectors[:100], beam=48)
    expected = np.argsort(-vectors[:100] @ vectors.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(top_k, candidates).mean()
                for top_k, candidates in zip(expected, result)
            ]
        )
        >= 0.9
    )


def test_merges_shard_results_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    ids = np.arange(3000)
    vectors = rng.normal(size=(3000, 12)) * rng.uniform(0.5, 2, size=(3000, 1))
    vectors[::3] = 2 * vectors[0]
    embeddings = spark.createDataFrame(
        zip(ids.tolist(), vectors.tolist()), VECTOR_SCHEMA
    )
    index = build_index(embeddings, shard_rows=1000)
    queries = embeddings.filter("vec_id % 20 = 0")
    result = (
        search_index(index, queries, 10, block_rows=100)
        .orderBy("query_id", "rank")
        .collect()
    )

    assert index.count() == 3 and recall_at_k(result, ids, vectors, 10) >= 0.9
    assert result == sorted(
        result, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    expected_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in result]
    assert [row.score for row in result] == pytest.approx(expected_scores, rel=1e-12)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 5), (None, [9.0, 9.0])]
    embeddings = with_conflicting_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA), "shard", "score", "query_id"
    )
    result = search_index(
        build_index(embeddings), embeddings.filter("vec_id = 1 OR vec_id > 4"), 20
    )
    assert sorted(result.collect()) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]


def test_empty_input_returns_no_rows(spark):
    embeddings = spark.createDataFrame([], VECTOR_SCHEMA)
    assert search_index(build_index(embeddings), embeddings, 20).collect() == []


def test_query_recall_is_at_least_90_percent_on_generated_data(spark, generated):
    embeddings = pq.read_table(generated / "embeddings.parquet").to_pydict()
    ids = np.array(embeddings["vec_id"])
    vectors = np.array(embeddings["embedding"])
    assert (
        recall_at_k(nearest_embeddings(spark, generated).collect(), ids, vectors, 20)
        >= 0.9
    )
