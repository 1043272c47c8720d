"""Exact k-nearest-neighbour search for low-dimensional data, without a cross join.

Space is partitioned into regions with a bounded number of points. A local search gives each point
a radius guaranteed to contain k neighbours. The point is then replicated to every region within
that radius, usually just its own, and the k nearest candidates are kept.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.domain import RANK
from cartilha.operators import kdtree
from cartilha.operators.bounded import repartition_and_group
from cartilha.operators.kdtree import KdTree, NeighbourSearch
from cartilha.session import get_shuffle_partitions
from cartilha.sources.scratch import materialize

# Pickle the kdtree module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(kdtree)

REGION_SIZE = 100_000
REGIONS_PER_TASK = 4
MAX_REGIONS = 65_536
SAMPLES_PER_REGION = 32

# The id is an extra partitioning axis, scaled down so that it only splits identical points.
ID_AXIS_SCALE = 1e-300


def nearest_neighbours(
    points: DataFrame,
    key: str,
    coordinates: Sequence[str],
    k: int,
    region_size: int = REGION_SIZE,
) -> DataFrame:
    """Find the ``k`` nearest other points to each point by Euclidean distance.

    ``key`` must be a unique bigint column. Returns ``key``, the 1-based rank ``posicao``,
    ``peer_<key>`` and ``distance``. Ties are broken arbitrarily.
    """
    points = materialize(points.select(key, *coordinates))
    peer_col = f"peer_{key}"
    assigned_schema = f"{points.schema.toDDL()}, region long"

    def to_arrays(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return table[key].to_numpy(), np.column_stack(
            [table[x].to_numpy() for x in coordinates]
        )

    def with_id_axis(table: pa.Table | pa.RecordBatch) -> np.ndarray:
        ids, vectors = to_arrays(table)
        return np.column_stack([vectors, ids * ID_AXIS_SCALE])

    region_tree = KdTree(
        with_id_axis(_sample_for_regions(points, region_size)), SAMPLES_PER_REGION
    )
    # Tasks only need the splits, so drop the sample indexes before the tree is serialised.
    region_tree.members.clear()

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "region", pa.array(region_tree.home(with_id_axis(batch)))
            )

    def replicate_points(region_points: pa.Table) -> pa.Table:
        radii = NeighbourSearch(
            to_arrays(region_points), to_arrays(region_points), k
        ).reach()
        point_idx, region_ids = region_tree.visits(with_id_axis(region_points), radii)
        return region_points.take(point_idx).append_column(
            "visited", pa.array(region_ids)
        )

    def search_region(queries: pa.Table) -> pa.Table:
        references = queries.filter(
            queries["region"].to_numpy() == queries["visited"].to_numpy()
        )
        neighbours = NeighbourSearch(
            to_arrays(references), to_arrays(queries), k
        ).finish()
        return pa.table(neighbours, [key, peer_col, "distance"])

    assigned = points.mapInArrow(assign_regions, assigned_schema)
    replicated = repartition_and_group(assigned, "region").applyInArrow(
        replicate_points, f"{assigned_schema}, visited long"
    )
    candidates = repartition_and_group(replicated, "visited").applyInArrow(
        search_region, f"{key} long, {peer_col} long, distance double"
    )
    rank = F.row_number().over(Window.partitionBy(key).orderBy("distance", peer_col))
    ranked = candidates.select(key, rank.alias(RANK), peer_col, "distance")
    return ranked.filter(F.col(RANK) <= k)


def _sample_for_regions(points: DataFrame, region_size: int) -> pa.Table:
    """Collect a bounded sample for choosing region boundaries. It only affects load balancing."""
    num_points = max(points.count(), 1)
    num_partitions = get_shuffle_partitions(points.sparkSession)
    num_regions = min(
        max(num_points // region_size, REGIONS_PER_TASK * num_partitions), MAX_REGIONS
    )
    return points.sample(
        min(1.0, num_regions * SAMPLES_PER_REGION / num_points), seed=0
    ).toArrow()
