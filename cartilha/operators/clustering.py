"""K-means with quantile-based initialisation and ordered cluster labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartilha.errors import ConvergenceError
from cartilha.functions.literals import array_literal
from cartilha.operators.bounded import collect_bounded
from cartilha.sources.scratch import materialize

CLUSTER_ID = "cluster_id"
MAX_ITERATIONS = 200
# K-means has converged when at most this fraction of the points would be reassigned.
CONVERGENCE_FRACTION = 0.005
# Points within this squared distance, in standardised units, are treated as identical.
ZERO_DISTANCE_TOLERANCE = 1e-20
QUANTILE_ERROR = 1e-5

Centroids = Sequence[Sequence[float]]


def kmeans(points: DataFrame, features: Sequence[str], clusters: int) -> DataFrame:
    """Cluster on standardised features, adding ``cluster_id`` from 1 by mean of the first feature.

    Initial clusters are quantile buckets of the first feature, which MLlib's k-means does not
    support. Each Lloyd iteration is one aggregation and never increases the cost, so the result is
    no worse than that split. Fewer clusters are returned only if there are too few distinct points.
    """
    points = materialize(points)
    probabilities = [i / clusters for i in range(1, clusters + 1)]
    quantiles = points.approxQuantile(features[0], probabilities, QUANTILE_ERROR)
    if not quantiles:
        return points.withColumn(CLUSTER_ID, F.lit(1))

    scaled = points.withColumn("_point", _standardise_features(points, features))
    mean = F.array(
        *[F.avg(F.col("_point")[axis]) for axis in range(len(features))]
    ).alias("mean")
    bucket = sum((F.col(features[0]) > quantile).cast("int") for quantile in quantiles)
    centroids = dict(
        sorted(collect_bounded(scaled.groupBy(bucket).agg(mean), clusters, "groups"))
    )
    assignment, new_centroids = F.lit(0), []

    for _ in range(MAX_ITERATIONS):
        sq_distances = _squared_distances([*centroids.values(), *new_centroids])
        nearest = F.array_position(sq_distances, F.array_min(sq_distances))
        summaries = scaled.groupBy(nearest.alias("number")).agg(
            mean,
            F.count("*").alias("size"),
            F.count_if(nearest != assignment).alias("moved"),
            F.max(F.struct(F.array_min(sq_distances), "_point")).alias("worst_served"),
        )
        stats = sorted(collect_bounded(summaries, clusters, "clusters"))
        num_reassigned = sum(row.moved for row in stats)
        num_points = sum(row.size for row in stats)
        if not new_centroids and num_reassigned <= CONVERGENCE_FRACTION * num_points:
            ordered_ids = array_literal(sorted(centroids, key=centroids.get), "bigint")
            label = F.array_position(ordered_ids, assignment).cast("int")
            return scaled.select(*points.columns, label.alias(CLUSTER_ID))
        centroids = {row.number: row.mean for row in stats}
        assignment = nearest
        new_centroids = _seed_missing_centroids(stats, clusters)
    raise ConvergenceError(
        f"the clusters did not come to rest in {MAX_ITERATIONS} steps"
    )


def _standardise_features(points: DataFrame, features: Sequence[str]) -> Column:
    moments = points.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in features]
    ).first()
    return F.array(
        *[
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(features, moments)
        ]
    )


def _squared_distances(centroids: Centroids) -> Column:
    """Return an array of squared distances from ``_point`` to each centroid."""

    def squared_distance_to(centroid: Column) -> Column:
        diffs = F.zip_with("_point", centroid, lambda x, y: x - y)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    return F.transform(array_literal(centroids, "array<double>"), squared_distance_to)


def _seed_missing_centroids(stats: Sequence[Row], clusters: int) -> Centroids:
    """If there are too few clusters, seed a new one at the point farthest from its centroid."""
    sq_distance, point = max(row.worst_served for row in stats)
    return (
        [point]
        if len(stats) < clusters and sq_distance > ZERO_DISTANCE_TOLERANCE
        else []
    )
