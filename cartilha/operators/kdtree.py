"""A k-d tree, used both to partition points across tasks and to search within each task."""

import numpy as np

LEAF_SIZE = 128
# Maximum number of query points compared against a leaf at once.
BLOCK_SIZE = 4_096


class KdTree:
    """Partitions space into leaves that hold at most ``leaf_size`` points, or only identical ones.

    Each node is split in the gap around the midpoint of its widest axis. A median split could land
    on a frequent value, such as 100%, forcing all points with that value to search both children.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.members = {0: np.arange(len(points))}
        nodes, num_nodes = [], 1
        while len(nodes) < num_nodes:
            node_id = len(nodes)
            node_points = points[self.members[node_id]]
            if (
                len(node_points) <= leaf_size
                or not (extents := np.ptp(node_points, axis=0)).any()
            ):
                nodes.append((0, 0.0, 0))
                continue
            members = self.members.pop(node_id)
            values = node_points[:, extents.argmax()]
            is_upper = values > _split_midpoint(values.min(), values.max())
            split_value = _split_midpoint(
                values[~is_upper].max(), values[is_upper].min()
            )
            nodes.append((extents.argmax(), split_value, num_nodes))
            self.members |= {
                num_nodes: members[~is_upper],
                num_nodes + 1: members[is_upper],
            }
            num_nodes += 2
        # lower_half is the lower child's index, or 0 for a leaf. The upper child is the next node.
        self.axis, self.cut, self.lower_half = map(np.array, zip(*nodes))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf containing each point."""
        point_idx, leaf_ids = self.visits(points, np.zeros(len(points)))
        return leaf_ids[np.argsort(point_idx)]

    def visits(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Pair each point's index with its own leaf and any leaf that may be within its radius."""
        point_idx = np.arange(len(points))
        node_ids = np.zeros(len(points), dtype=np.int64)
        matches = []
        while not matches or len(point_idx):
            is_leaf = self.lower_half[node_ids] == 0
            matches.append([point_idx[is_leaf], node_ids[is_leaf]])
            point_idx = point_idx[~is_leaf]
            node_ids = node_ids[~is_leaf]
            offset = points[point_idx, self.axis[node_ids]] - self.cut[node_ids]
            lower = self.lower_half[node_ids]
            crosses_split = np.abs(offset) < radii[point_idx]
            left = crosses_split | (offset <= 0)
            right = crosses_split | (offset > 0)
            point_idx = np.append(point_idx[left], point_idx[right])
            node_ids = np.append(lower[left], lower[right] + 1)
        return np.hstack(matches)


class NeighbourSearch:
    """Finds the ``k`` nearest reference points to each query point, excluding its own id.

    Both inputs are ``(ids, points)``. Each query's own leaf is searched first to bound its radius.
    """

    def __init__(
        self,
        references: tuple[np.ndarray, ...],
        queries: tuple[np.ndarray, ...],
        k: int,
    ):
        self._resident_ids, self._resident_points = references
        self._ids, self._points = queries
        self._leaf_size = max(LEAF_SIZE, 4 * k)
        self._tree = KdTree(self._resident_points, self._leaf_size)
        self._home = self._tree.home(self._points)
        self._squares = np.full((len(self._ids), k), np.inf)
        self._peers = np.zeros((len(self._ids), k), dtype=np.int64)
        self._is_open = np.ones(len(self._ids), dtype=bool)
        self._search(np.arange(len(self._ids)), self._home)

    def reach(self) -> np.ndarray:
        """Return a radius containing ``k`` neighbours per query, or infinity if there are too few.

        Sparse leaves give loose bounds, so the largest 10% are refined with an exact search.
        """
        bounds = self._squares.max(axis=1)
        self._widen(bounds >= np.quantile(bounds, 0.9, method="lower"))
        return np.sqrt(self._squares.max(axis=1))

    def finish(self) -> list[np.ndarray]:
        """Complete the exact search and return query ids, neighbour ids and distances."""
        self._widen(self._is_open)
        valid_idx = np.nonzero(np.isfinite(self._squares))
        return [
            self._ids[valid_idx[0]],
            self._peers[valid_idx],
            np.sqrt(self._squares[valid_idx]),
        ]

    def _widen(self, query_mask: np.ndarray) -> None:
        """Extend the selected queries to all other leaves that could contain a nearer neighbour."""
        query_idx = np.flatnonzero(query_mask & self._is_open)
        self._is_open[query_idx] = False
        radii = np.sqrt(self._squares[query_idx].max(axis=1))
        subset_idx, leaf_ids = self._tree.visits(self._points[query_idx], radii)
        is_other_leaf = leaf_ids != self._home[query_idx[subset_idx]]
        self._search(query_idx[subset_idx[is_other_leaf]], leaf_ids[is_other_leaf])

    def _search(self, query_idx: np.ndarray, leaf_ids: np.ndarray) -> None:
        order = np.argsort(leaf_ids)
        unique_leaves, starts = np.unique(leaf_ids[order], return_index=True)
        for leaf_id, leaf_queries in zip(
            unique_leaves, np.split(query_idx[order], starts[1:])
        ):
            # An oversized leaf holds only identical points, so truncating it loses no nearer ones.
            members = self._tree.members[leaf_id][: self._leaf_size]
            for start in range(0, len(leaf_queries), BLOCK_SIZE):
                self._keep_nearest(leaf_queries[start : start + BLOCK_SIZE], members)

    def _keep_nearest(self, query_idx: np.ndarray, members: np.ndarray) -> None:
        axes = zip(self._points[query_idx].T, self._resident_points[members].T)
        sq_distances = sum(
            np.subtract.outer(query, reference) ** 2 for query, reference in axes
        )
        candidate_ids = np.broadcast_to(self._resident_ids[members], sq_distances.shape)
        sq_distances[candidate_ids == self._ids[query_idx, None]] = np.inf

        k = self._squares.shape[1]
        sq_distances = np.hstack([self._squares[query_idx], sq_distances])
        nearest = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        self._squares[query_idx] = np.take_along_axis(sq_distances, nearest, axis=1)
        self._peers[query_idx] = np.take_along_axis(
            np.hstack([self._peers[query_idx], candidate_ids]), nearest, axis=1
        )


def _split_midpoint(lower: float, upper: float) -> float:
    """Return the midpoint, kept strictly below ``upper`` even for adjacent floats."""
    return np.nextafter((lower + upper) / 2, lower)
