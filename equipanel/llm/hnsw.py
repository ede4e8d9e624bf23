"""Per-shard hierarchical navigable small world (HNSW) graph (Malkov and Yashunin, 2018).

Nodes are the rows of a matrix of unit vectors. The rows are in random order, so layer l is simply
the first n / degree**l nodes. Each layer is an adjacency table with a fixed number of neighbour
slots per node, and all tables share one flat array. Searches and insertions are batched and
vectorized with NumPy.
"""

from dataclasses import dataclass

import numpy as np

_EMPTY_SLOT = -1
# Number of best unexpanded nodes that a search expands per step.
_STRIDE = 4
# Limits on the number of vector components and visited flags held by one search batch.
_BATCH_COMPONENTS = 1 << 14
_BATCH_VISITED_FLAGS = 1 << 24


@dataclass(frozen=True)
class Graph:
    """An HNSW graph over unit `vectors`, with adjacency lists in the flat `neighbours` array.

    Each node has `degree` neighbour slots per layer, and twice as many in the base layer.
    """

    vectors: np.ndarray
    degree: int
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "Graph":
        """Build the graph by inserting nodes in order, in batches small relative to its current size."""
        n_slots = sum(
            rows * width for rows, width in _layer_shapes(len(vectors), degree)
        )
        graph = cls(vectors, degree, np.full(n_slots, _EMPTY_SLOT, np.int32))
        n_inserted = 1
        while n_inserted < len(vectors):
            batch_size = min(
                max(n_inserted // 8, 1), graph.batch_size, len(vectors) - n_inserted
            )
            graph._insert(np.arange(n_inserted, n_inserted + batch_size), beam_width)
            n_inserted += batch_size
        return graph

    @property
    def layers(self) -> list[np.ndarray]:
        """The adjacency table of each layer, base layer first, as views of the flat array."""
        shapes = _layer_shapes(len(self.vectors), self.degree)
        parts = np.split(
            self.neighbours, np.cumsum([rows * width for rows, width in shapes])
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    @property
    def batch_size(self) -> int:
        """The recommended number of queries per `search` call."""
        n_nodes, dimension = self.vectors.shape
        return max(
            min(_BATCH_COMPONENTS // dimension, _BATCH_VISITED_FLAGS // n_nodes, 256),
            16,
        )

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return up to `beam_width` approximate nearest nodes per unit query vector, padded with -1."""
        base_layer, *upper_layers = self.layers
        entry_points = np.zeros(len(queries), np.int32)
        for layer in reversed(upper_layers):
            entry_points = self._beam_search(layer, queries, entry_points, 1)[0][:, 0]
        return self._beam_search(base_layer, queries, entry_points, beam_width)[0]

    def _insert(self, nodes: np.ndarray, beam_width: int) -> None:
        entry_points = np.zeros(len(nodes), np.int32)
        for layer in reversed(self.layers):
            in_layer = nodes < len(layer)
            width = min(beam_width, nodes[0]) if in_layer.any() else 1
            candidates, similarities = self._beam_search(
                layer, self.vectors[nodes], entry_points, width
            )
            entry_points = candidates[:, 0]
            if in_layer.any():
                neighbours = self._spread_out(
                    candidates[in_layer], similarities[in_layer], self.degree
                )
                layer[nodes[in_layer], : neighbours.shape[1]] = neighbours
                self._link_back(layer, nodes[in_layer], neighbours)

    def _beam_search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search one layer until each query's `width` best nodes have all been expanded.

        Returns those nodes and their similarities, nearest first.
        """
        nodes = np.full((len(queries), min(width, len(layer))), _EMPTY_SLOT, np.int32)
        nodes[:, 0] = entry_points
        similarities = self._nearness(queries, nodes)
        unexpanded = nodes != _EMPTY_SLOT
        # The extra last column is a sentinel for the empty slot and is always marked visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, _EMPTY_SLOT] = visited[np.arange(len(queries)), entry_points] = True

        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            discovered = []
            for _ in range(min(_STRIDE, width)):
                best = unexpanded[active].argmax(axis=1)
                unexpanded[active, best] = False
                neighbours = layer[nodes[active, best]]
                discovered.append(
                    np.where(
                        visited[active[:, None], neighbours], _EMPTY_SLOT, neighbours
                    )
                )
                visited[active[:, None], neighbours] = True
            new_nodes = np.hstack(discovered)
            all_similarities = np.hstack(
                [similarities[active], self._nearness(queries[active], new_nodes)]
            )
            order = np.argsort(-all_similarities, axis=1, kind="stable")[
                :, : nodes.shape[1]
            ]
            similarities[active] = _take_along_rows(all_similarities, order)
            nodes[active] = _take_along_rows(
                np.hstack([nodes[active], new_nodes]), order
            )
            unexpanded[active] = _take_along_rows(
                np.hstack([unexpanded[active], new_nodes != _EMPTY_SLOT]), order
            )
        return nodes, similarities

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each query's cosine similarity to the nodes in its row, or -inf for empty slots."""
        rows, slots = np.nonzero(nodes != _EMPTY_SLOT)
        similarities = np.full(nodes.shape, -np.inf, np.float32)
        similarities[rows, slots] = np.vecdot(
            queries[rows], self.vectors[nodes[rows, slots]]
        )
        return similarities

    def _spread_out(
        self, candidates: np.ndarray, similarities: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours nearest first, pruning candidates closer to an already selected one.

        This heuristic preserves edges that lead out of dense clusters. Remaining slots are filled
        with the nearest pruned candidates; otherwise near-duplicates would link only to their
        original, which cannot link back to all of them.
        """
        rows = np.arange(len(candidates))
        candidate_vectors = self.vectors[candidates]
        pairwise_similarities = candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        eligible = candidates != _EMPTY_SLOT
        unselected = np.ones(candidates.shape, bool)
        for _ in range(min(max_neighbours, candidates.shape[1])):
            best = eligible.argmax(axis=1)
            eligible &= pairwise_similarities[rows, best] <= similarities
            eligible[rows, best] = unselected[rows, best] = False
        return _take_along_rows(
            candidates,
            np.argsort(unselected, axis=1, kind="stable")[:, :max_neighbours],
        )

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes and prune any adjacency lists that overflow."""
        rows, slots = np.nonzero(neighbours != _EMPTY_SLOT)
        order = np.argsort(neighbours[rows, slots], kind="stable")
        targets, first_indices, inverse, counts = np.unique_all(
            neighbours[rows, slots][order]
        )
        new_neighbours = np.full((len(targets), counts.max()), _EMPTY_SLOT, np.int32)
        new_neighbours[inverse, np.arange(len(inverse)) - first_indices[inverse]] = (
            nodes[rows[order]]
        )

        width = layer.shape[1]
        adjacency = -np.sort(-np.hstack([layer[targets], new_neighbours]), axis=1)
        layer[targets] = adjacency[:, :width]
        overflow_rows = np.flatnonzero(adjacency[:, width] != _EMPTY_SLOT)
        for start in range(0, len(overflow_rows), self.batch_size):
            batch_rows = overflow_rows[start : start + self.batch_size]
            similarities = self._nearness(
                self.vectors[targets[batch_rows]], adjacency[batch_rows]
            )
            order = np.argsort(-similarities, axis=1, kind="stable")
            ranked = _take_along_rows(adjacency[batch_rows], order), _take_along_rows(
                similarities, order
            )
            layer[targets[batch_rows]] = self._spread_out(*ranked, width)


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(n_nodes, 2 * degree)]
    while (n_nodes := n_nodes // degree) > 1:
        shapes.append((n_nodes, degree))
    return shapes


def _take_along_rows(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.take_along_axis(values, indices, axis=1)
