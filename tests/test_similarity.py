"""Test nearest-neighbour search and clustering against brute-force pairwise distances."""

import numpy as np
import pandas as pd
import pytest

from cartilha.models import municipality_clusters, similar_school_peers
from cartilha.operators.clustering import kmeans
from cartilha.operators.kdtree import KdTree, NeighbourSearch
from cartilha.operators.neighbours import nearest_neighbours
from tests.comparing import query_layers, collect_sorted_rows

PROFILE = ["mean_score", "literate_percent", "assessed_percent"]
RNG = np.random.default_rng(4)
POINT_SETS = {
    "spread": RNG.normal(size=(600, 3)),
    "a third in one spot": np.vstack([RNG.normal(size=(400, 3)), np.zeros((200, 3))]),
    "a coarse grid and an outlier": np.vstack(
        [RNG.integers(4, size=(300, 3)), [[1e6, 0, 0]]]
    ),
    "on a few lines": np.column_stack(
        [RNG.normal(size=900), RNG.poisson(0.3, (900, 2))]
    ),
    "fewer than the peers asked for": np.eye(3),
    "alone": np.ones((1, 3)),
}


def query_profiles(source, key: str, condition: str) -> pd.DataFrame:
    return query_layers(
        source,
        f"""
        SELECT {key}, avg(score) FILTER (is_assessed) AS mean_score,
            100 * avg((score >= 743)::int) FILTER (is_assessed) AS literate_percent,
            100 * avg(is_assessed::int) AS assessed_percent
        FROM listed WHERE {condition} GROUP BY ALL HAVING bool_or(is_assessed)
        """,
    ).set_index(key)


def assert_exact_neighbours(actual: pd.DataFrame, points: pd.DataFrame, k: int) -> None:
    query_ids, ranks, neighbour_ids, distances = (
        actual[column] for column in actual.columns
    )
    distance_matrix = np.linalg.norm(
        points.to_numpy()[:, None] - points.to_numpy(), axis=2
    )
    query_idx = points.index.get_indexer(query_ids)
    neighbour_idx = points.index.get_indexer(neighbour_ids)
    expected_id_ranks = [
        (point_id, i + 1)
        for point_id in points.index
        for i in range(min(k, len(points) - 1))
    ]
    assert sorted(zip(query_ids, ranks)) == sorted(expected_id_ranks)
    assert (query_ids != neighbour_ids).all() and len(
        set(zip(query_ids, neighbour_ids))
    ) == len(actual)
    np.testing.assert_allclose(
        distances, distance_matrix[query_idx, neighbour_idx], atol=1e-9
    )
    np.testing.assert_allclose(
        distances, np.sort(distance_matrix)[query_idx, ranks], atol=1e-9
    )


def assert_valid_clusters(actual: pd.DataFrame, features: list[str]) -> None:
    points = (
        (actual[features] - actual[features].mean()) / actual[features].std(ddof=0)
    ).fillna(0)
    centroids = points.groupby(actual["cluster_id"]).mean()
    nearest_idx = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    quintile_labels = (actual[features[0]].rank(method="first") - 1) * 5 // len(actual)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids[features[0]].is_monotonic_increasing
    )
    assert (nearest_idx + 1 == actual["cluster_id"]).mean() >= 0.98
    assert compute_inertia(actual["cluster_id"]) <= compute_inertia(quintile_labels)


@pytest.mark.parametrize("name", POINT_SETS)
def test_neighbours_are_exact_across_regions(spark, name):
    points = pd.DataFrame(POINT_SETS[name], columns=["x", "y", "z"]).rename_axis("id")
    points_df = spark.createDataFrame(points.reset_index())
    neighbours_df = nearest_neighbours(
        points_df, "id", ["x", "y", "z"], k=5, region_size=20
    )
    assert_exact_neighbours(neighbours_df.toPandas(), points, 5)


@pytest.mark.parametrize("name", POINT_SETS)
def test_neighbours_are_exact_within_a_region(name):
    points = pd.DataFrame(POINT_SETS[name])
    ids_and_points = (points.index.to_numpy(), points.to_numpy())
    query_ids, neighbour_ids, distances = NeighbourSearch(
        ids_and_points, ids_and_points, k=5
    ).finish()
    ranks = pd.Series(distances).groupby(query_ids).rank(method="first").astype(int)
    actual = pd.DataFrame(
        {
            "id": query_ids,
            "position": ranks,
            "peer": neighbour_ids,
            "distance": distances,
        }
    )
    assert_exact_neighbours(actual, points, 5)


def test_region_visits_stay_bounded_with_skewed_coordinates():
    rng = np.random.default_rng(5)
    points = np.column_stack([rng.normal(size=50_000), rng.poisson(0.3, (50_000, 2))])
    ids_and_points = (np.arange(len(points)), points)
    query_idx, _ = KdTree(points, 500).visits(
        points, NeighbourSearch(ids_and_points, ids_and_points, k=5).reach()
    )
    assert len(query_idx) < 1.5 * len(points)


def test_school_peers_are_nearest_neighbours_in_latest_year(spark, source):
    latest_year_filter = (
        "nu_ano_avaliacao = (SELECT max(nu_ano_avaliacao) FROM assessed)"
    )
    schools = query_profiles(
        source, "id_escola", f"id_escola IS NOT NULL AND {latest_year_filter}"
    )
    assert_exact_neighbours(similar_school_peers(spark, source).toPandas(), schools, 5)


def test_municipalities_form_five_ordered_compact_clusters(spark, source):
    actual = (
        municipality_clusters(spark, source)
        .toPandas()
        .set_index("co_municipio")
        .sort_index()
    )
    expected = query_profiles(source, "co_municipio", "co_municipio <> 0").sort_index()
    pd.testing.assert_frame_equal(actual[PROFILE], expected)
    assert_valid_clusters(actual, PROFILE)


def test_kmeans_handles_duplicate_points_and_constant_feature(spark):
    points = pd.DataFrame(
        POINT_SETS["a third in one spot"], columns=["x", "y", "z"]
    ).assign(z=0.1)
    points_df = spark.createDataFrame(points.reset_index())
    clustered_df = kmeans(points_df, ["x", "y", "z"], clusters=5)
    assert_valid_clusters(clustered_df.toPandas(), ["x", "y"])


def test_kmeans_fills_empty_clusters_with_rare_points(spark):
    points_df = spark.createDataFrame(
        enumerate([0.0] * 300 + [1.0, 2.0, 4.0, 8.0]), "id int, x double"
    )
    clustered_df = kmeans(points_df, ["x"], clusters=5).select("x", "cluster_id")
    assert collect_sorted_rows(clustered_df.distinct()) == [
        (0.0, 1),
        (1.0, 2),
        (2.0, 3),
        (4.0, 4),
        (8.0, 5),
    ]


def test_cluster_count_does_not_exceed_distinct_points(spark):
    points_df = spark.createDataFrame(
        [(1, 0.3, 9.0), (2, 0.1, 9.0), (3, 0.3, 9.0)], ["id", "x", "y"]
    )
    clustered_df = kmeans(points_df, ["x", "y"], clusters=5)
    assert collect_sorted_rows(clustered_df, "id", "cluster_id") == [
        (1, 2),
        (2, 1),
        (3, 2),
    ]
