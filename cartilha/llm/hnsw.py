"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are numbered in random order and each layer contains a prefix of the layer below, so node 0
is the entry point and the whole graph fits in one flat adjacency array. Similarity is measured by
inner product. Inserts and queries are batched.
"""

from collections.abc import Sequence

import numpy as np

from cartilha.llm.arrays import concat_ranges

NO_NODE = -1

_MAX_BATCH_SIZE = 256
# Nodes in the same batch cannot link to each other, so keep batches small relative to the graph.
_GRAPH_TO_BATCH_RATIO = 6


class Graph:
    """HNSW graph. ``layers`` holds views of ``neighbours``, bottom first, with one row per node."""

    def __init__(
        self, vectors: np.ndarray, degree: int, neighbours: np.ndarray | None = None
    ):
        self.degree = degree
        self._vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
        shapes = [(len(vectors), 2 * degree)]
        while shapes[-1][0] >= 2 * degree:
            shapes.append((shapes[-1][0] // degree, degree))
        ends = np.cumsum([n_nodes * width for n_nodes, width in shapes])
        self.neighbours = (
            np.full(ends[-1], NO_NODE, np.int32) if neighbours is None else neighbours
        )
        self.layers = list(
            map(np.reshape, np.split(self.neighbours, ends[:-1]), shapes)
        )

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph by linking each vector to ``degree`` of its ``beam`` nearest neighbours.

        ``vectors`` must already be in random order.
        """
        graph, n_inserted = cls(vectors, degree), 1
        for level in reversed(range(len(graph.layers))):
            while n_inserted < len(graph.layers[level]):
                batch_size = np.clip(
                    n_inserted // _GRAPH_TO_BATCH_RATIO, 1, _MAX_BATCH_SIZE
                )
                batch = np.arange(
                    n_inserted, min(n_inserted + batch_size, len(graph.layers[level]))
                )
                graph._insert(batch, level, beam)
                n_inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query, capped at the graph size."""
        scaled = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        beam, results = min(beam, len(self._vectors)), []
        for batch in np.split(
            scaled, range(_MAX_BATCH_SIZE, len(scaled), _MAX_BATCH_SIZE)
        ):
            # Prefill the beam to guarantee ``beam`` results even when few nodes are reachable.
            entry_points = np.tile(np.arange(beam), (len(batch), 1))
            entry_points[:, -1] = np.maximum(
                self._descend(batch, self.layers[1:])[:, 0], beam - 1
            )
            results.append(self._explore(batch, entry_points, self.layers[0], beam))
        return np.concatenate(results)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = np.einsum("qnd,qd->qn", self._vectors.take(nodes, axis=0), queries)
        return np.where(nodes == NO_NODE, -np.inf, products)

    def _descend(self, queries: np.ndarray, layers: Sequence[np.ndarray]) -> np.ndarray:
        """Run a greedy search from the entry point down through the given upper layers."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(layers):
            entry_points = self._explore(queries, entry_points, layer, 1)
        return entry_points

    def _explore(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        layer: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a best-first search in one layer until no query has an open (unexpanded) node."""
        results = np.full((len(queries), beam), NO_NODE, np.int32)
        results[:, : entry_points.shape[1]] = entry_points
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        np.put_along_axis(visited, entry_points, True, axis=1)
        active, nodes = np.arange(len(queries)), results.copy()
        scores, is_open = self._scores(queries, nodes), nodes != NO_NODE
        while len(active):
            rows = np.arange(len(active))
            nearest = np.where(is_open, scores, -np.inf).argmax(axis=1)
            is_open[rows, nearest] = False
            neighbours = layer[nodes[rows, nearest]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True

            scores = np.hstack([scores, self._scores(queries[active], neighbours)])
            top_k = (
                np.argpartition(-scores, beam - 1)[:, :beam]
                + rows[:, None] * scores.shape[1]
            )
            scores, nodes = scores.take(top_k), np.hstack([nodes, neighbours]).take(
                top_k
            )
            is_open = np.hstack([is_open, neighbours != NO_NODE]).take(top_k)

            has_open = is_open.any(axis=1)
            results[active[~has_open]] = nodes[~has_open]
            active, nodes, scores, is_open = (
                x[has_open] for x in (active, nodes, scores, is_open)
            )
        return results

    def _insert(self, batch: np.ndarray, level: int, beam: int) -> None:
        queries = self._vectors[batch]
        nearest = self._descend(queries, self.layers[level + 1 :])
        for layer in reversed(self.layers[: level + 1]):
            nearest = self._explore(queries, nearest, layer, max(beam, self.degree))
            layer[batch, : self.degree] = self._choose(batch, nearest, self.degree)
            self._link_back(batch, layer)

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select ``count`` neighbours per node using the HNSW diversity heuristic.

        Candidates closer to the node than to any selected neighbour are preferred, so that edges
        point in different directions. The nearest pruned candidates fill any remaining slots.
        """
        scores = self._scores(self._vectors[nodes], candidates)
        order = np.argsort(-scores, kind="stable")
        candidates, scores = (
            np.take_along_axis(x, order, axis=1) for x in (candidates, scores)
        )
        vectors = self._vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1]):
            remaining = slice(rank + 1, None)
            pruned[:, remaining] |= (
                dominates[:, rank, remaining] & ~pruned[:, rank, None]
            )
        selected = np.argsort(pruned, kind="stable")[:, :count]
        return np.take_along_axis(candidates, selected, axis=1)

    def _link_back(self, batch: np.ndarray, layer: np.ndarray) -> None:
        """Add reverse edges to the new nodes and prune any adjacency lists that overflow."""
        row, column = np.nonzero(layer[batch] != NO_NODE)
        sources = batch[row]
        targets = layer[batch[row], column]
        order = np.argsort(targets, kind="stable")
        nodes, inverse, n_added = np.unique(
            targets[order], return_inverse=True, return_counts=True
        )
        n_existing = (layer[nodes] != NO_NODE).sum(axis=1)
        width = layer.shape[1]
        candidates = np.full((len(nodes), width + n_added.max()), NO_NODE, np.int32)
        candidates[:, :width] = layer[nodes]
        candidates[inverse, concat_ranges(n_existing, n_added)] = sources[order]
        layer[nodes] = candidates[:, :width]
        overflowing = np.flatnonzero(n_existing + n_added > width)
        for chunk in np.split(
            overflowing, range(_MAX_BATCH_SIZE, len(overflowing), _MAX_BATCH_SIZE)
        ):
            n_candidates = (n_existing + n_added)[chunk].max(initial=width)
            layer[nodes[chunk]] = self._choose(
                nodes[chunk], candidates[chunk, :n_candidates], width
            )
