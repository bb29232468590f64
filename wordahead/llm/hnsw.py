"""A hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Inserts and queries are batched so that every step is a vectorised NumPy operation. Vectors must be
unit length and in random order, because each layer holds a prefix of the nodes in the layer below.
Each layer is a matrix of neighbour indices, padded with -1.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wordahead.functions.batches import batch_slices
from wordahead.llm.ragged import (
    lengths_to_offsets,
    segment_ids,
    slice_by_weight,
    concat_ranges,
)

BATCH_SIZE = 256
NEAR_MISS_MARGIN = 0.04


@dataclass
class SmallWorld:
    vectors: np.ndarray
    layers: list[np.ndarray]
    """Ordered from the top layer (one node) to the bottom layer (all nodes)."""

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int = 16, beam: int = 48
    ) -> "SmallWorld":
        """Build the graph. A node gets up to ``degree`` edges on insert and can grow to twice that."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > 1:
            layer_sizes.append(max(layer_sizes[-1] // degree, 1))
        graph = cls(vectors, [np.full((1, 2 * degree), -1, np.int32)])
        for size in reversed(layer_sizes[:-1]):
            layer = np.full((size, 2 * degree), -1, np.int32)
            n_inserted = len(graph.layers[-1])
            layer[:n_inserted] = graph.layers[-1]
            graph.layers.append(layer)
            while n_inserted < size:
                nodes = np.arange(
                    n_inserted, min(n_inserted + BATCH_SIZE, 2 * n_inserted, size)
                )
                graph._insert(nodes, degree, beam)
                n_inserted += len(nodes)
        return graph

    def nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` nearest nodes found per query, unordered, and their similarities.

        If the beam is at least as wide as the shard, this falls back to exact brute-force search.
        """
        size = len(self.layers[-1])
        entry_points = np.zeros((len(queries), 1), np.int32)
        if beam >= size and size == len(self.vectors):
            return entry_points + np.arange(size), queries @ self.vectors.T
        for layer in self.layers[1:-1]:
            entry_points, _ = self._search_layer(queries, layer, entry_points, 1)
        return self._search_layer(queries, self.layers[-1], entry_points, beam)

    def within(self, queries: np.ndarray, threshold: float, beam: int) -> np.ndarray:
        """Return a query-by-node mask of the nodes found with cosine similarity >= ``threshold``.

        The search expands breadth-first from the beam through all connected hits and near misses,
        so the beam width does not cap the number of results, even at the edge of a dense cluster.
        """
        hits, visited = np.zeros((2, len(queries), len(self.vectors)), bool)
        nodes, cosines = self.nearest(queries, beam)
        is_near = cosines >= threshold - NEAR_MISS_MARGIN
        rows, nodes, (offsets, adjacency) = (
            np.nonzero(is_near)[0],
            nodes[is_near],
            self._undirected,
        )
        visited[rows, nodes], hits[rows, nodes] = True, cosines[is_near] >= threshold
        while len(rows):
            reached = visited.copy()
            degrees = offsets[nodes + 1] - offsets[nodes]
            for batch in slice_by_weight(degrees, 1 << 18):
                neighbours = adjacency[
                    concat_ranges(offsets[nodes[batch]], degrees[batch])
                ]
                reached[np.repeat(rows[batch], degrees[batch]), neighbours] = True
            frontier, visited = reached & ~visited, reached
            rows, nodes = np.flatnonzero(frontier.any(axis=1)), np.flatnonzero(
                frontier.any(axis=0)
            )
            cosines = queries[rows] @ self.vectors[nodes].T
            is_near = frontier[np.ix_(rows, nodes)] & (
                cosines >= threshold - NEAR_MISS_MARGIN
            )
            rows, nodes = (
                ids[indices] for ids, indices in zip((rows, nodes), np.nonzero(is_near))
            )
            hits[rows, nodes] = cosines[is_near] >= threshold
        return hits

    def _search_layer(
        self,
        queries: np.ndarray,
        layer: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search one layer, expanding each query's best unexpanded node until none remain."""
        # The extra column is a sentinel for the -1 padding index.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = True
        nodes = np.full((len(queries), beam), -1, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        unexpanded = cosines.copy()
        rows = np.arange(len(queries))
        candidates = entry_points
        while len(rows):
            candidates = np.where(visited[rows[:, None], candidates], -1, candidates)
            visited[rows[:, None], candidates] = True
            scores = self._cosines(queries[rows], candidates)
            top_k = np.argpartition(np.hstack([cosines[rows], scores]), -beam, axis=1)[
                :, -beam:
            ]
            for state, new_values in (
                (nodes, candidates),
                (cosines, scores),
                (unexpanded, scores),
            ):
                state[rows] = np.take_along_axis(
                    np.hstack([state[rows], new_values]), top_k, axis=1
                )
            slots = unexpanded[rows].argmax(axis=1)
            is_active = unexpanded[rows, slots] > -np.inf
            rows, slots = rows[is_active], slots[is_active]
            unexpanded[rows, slots] = -np.inf
            candidates = layer[nodes[rows, slots]]
        return nodes, cosines

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> None:
        """Insert a batch into the bottom layer. Nodes within the batch are compared directly."""
        layer = self.layers[-1]
        vectors = self.vectors[nodes]
        batch_neighbours = nodes[np.argsort(vectors @ vectors.T, axis=1)[:, -degree:]]
        graph_neighbours, _ = self.nearest(vectors, beam)
        candidates = np.hstack(
            [
                np.where(graph_neighbours < nodes[0], graph_neighbours, -1),
                batch_neighbours,
            ]
        )
        layer[nodes, :degree] = self._diverse(nodes, candidates, degree)

        rows, slots = np.nonzero(layer[nodes] >= 0)
        sources = nodes[rows]
        targets = layer[nodes[rows], slots]
        is_new = (layer[targets] != sources[:, None]).all(axis=1)
        order = np.argsort(targets[is_new], kind="stable")
        sources = sources[is_new][order]
        targets, counts = np.unique(targets[is_new], return_counts=True)
        round_ids, slot = np.divmod(
            concat_ranges(np.zeros_like(counts), counts), degree
        )
        for in_round in (round_ids == round_id for round_id in np.unique(round_ids)):
            round_targets, row = np.unique(
                targets[segment_ids(counts)[in_round]], return_inverse=True
            )
            reverse_edges = np.full((len(round_targets), degree), -1)
            reverse_edges[row, slot[in_round]] = sources[in_round]
            self._link_back(round_targets, reverse_edges)

    def _link_back(self, nodes: np.ndarray, reverse_edges: np.ndarray) -> None:
        layer = self.layers[-1]
        max_degree = self.layers[-1].shape[1]
        neighbours = -np.sort(-np.hstack([layer[nodes], reverse_edges]), axis=1)
        needs_pruning = neighbours[:, max_degree] >= 0
        neighbours[needs_pruning, :max_degree] = self._diverse(
            nodes[needs_pruning], neighbours[needs_pruning], max_degree
        )
        layer[nodes] = neighbours[:, :max_degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select up to ``max_neighbours`` candidates, nearest first, using the HNSW heuristic.

        A candidate is selected only if it is closer to the node than to any already selected. This
        prevents a dense cluster from crowding out the edges that connect it to the rest of the graph.
        """
        neighbours = np.full((len(nodes), max_neighbours), -1)
        candidates = np.where(candidates == nodes[:, None], -1, candidates)
        for batch in batch_slices(
            len(nodes), candidates.shape[1] * self.vectors.shape[1]
        ):
            cosines = self._cosines(self.vectors[nodes[batch]], candidates[batch])
            order = np.argsort(-cosines, axis=1)
            ranked, cosines = (
                np.take_along_axis(a, order, 1) for a in (candidates[batch], cosines)
            )
            vectors = self.vectors[ranked]
            dominates = np.triu(vectors @ vectors.mT >= cosines[:, None, :], 1)
            selected = ranked >= 0
            for rank in range(ranked.shape[1]):
                selected &= ~(dominates[:, rank] & selected[:, rank, None])
            slots = selected.cumsum(axis=1) - 1
            selected &= slots < max_neighbours
            neighbours[batch][np.nonzero(selected)[0], slots[selected]] = ranked[
                selected
            ]
        return neighbours

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes < 0, -np.inf, dot_products)

    @cached_property
    def _undirected(self) -> tuple[np.ndarray, np.ndarray]:
        """The bottom layer as an undirected graph in CSR format: ``(offsets, neighbours)``."""
        layer = self.layers[-1]
        sources = np.nonzero(layer >= 0)[0]
        targets = layer[layer >= 0].astype(np.int64)
        edges = np.unique(
            np.concatenate([sources << 32 | targets, targets << 32 | sources])
        )
        return (
            lengths_to_offsets(np.bincount(edges >> 32, minlength=len(layer))),
            edges & 0xFFFFFFFF,
        )
