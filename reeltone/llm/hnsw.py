"""Per-shard hierarchical navigable small-world (HNSW) graph for inner-product search (Malkov and Yashunin, 2016).

Searches are vectorised across many queries, so that each step is a few array operations, and nodes are
inserted in batches for the same reason.
"""

import math
from dataclasses import dataclass

import numpy as np

from reeltone.llm.batches import lengths_to_bounds, places

NO_NODE = -1

# Each search expands ``beam // 16`` nodes per step, clamped to these bounds.
_MIN_EXPANSIONS, _MAX_EXPANSIONS = 4, 128
# Size limits for the working arrays of a batch of searches.
_MAX_SEARCHES = 256
_WORKING_MEMORY_BYTES = 2**25


@dataclass(frozen=True)
class Graph:
    """An HNSW graph. Nodes must be in random order: layer l is the first ``degree``**-l of them, entered at node 0.

    ``links`` is a flat array with ``2 * degree`` slots for each node of layer 0, followed by ``degree`` slots
    for each node of each higher layer. Unused slots hold ``NO_NODE``. Layer 0 is strongly connected,
    so a search with a beam as wide as the graph is exhaustive.
    """

    vectors: np.ndarray
    degree: int
    links: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        n_slots = sum(
            size * width for size, width in _layer_shapes(len(vectors), degree)
        )
        graph = cls(vectors, degree, np.full(n_slots, NO_NODE, np.int32))
        n_inserted = 1
        for level, layer in reversed(list(enumerate(graph.layers))):
            while n_inserted < len(layer):
                # Nodes in the same batch cannot link to each other, so keep batches small relative to the graph.
                end = min(
                    n_inserted + min(n_inserted // 4 + 1, graph._batch_size(beam)),
                    len(layer),
                )
                graph._insert(np.arange(n_inserted, end), level, beam)
                n_inserted = end
        graph._link_in_a_ring()
        return graph

    @property
    def layers(self) -> list[np.ndarray]:
        """Views of ``links`` with one row per node, from layer 0 upwards."""
        shapes = _layer_shapes(len(self.vectors), self.degree)
        ends = np.cumsum([size * width for size, width in shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(self.links, ends[:-1]), shapes)
        ]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query, nearest first and padded with ``NO_NODE``."""
        results, batch_size = [], self._batch_size(beam)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            results.append(
                self._search_layer(
                    self.layers[0], batch, self._descend(batch, 0), beam
                )[0]
            )
        return np.concatenate(results)

    def _batch_size(self, beam: int) -> int:
        n_nodes, n_dimensions = self.vectors.shape
        bytes_per_search = 2 * n_nodes + 4 * n_dimensions * max(
            beam, 2 * self.degree * _expansions_per_step(beam)
        )
        return min(max(_WORKING_MEMORY_BYTES // bytes_per_search, 1), _MAX_SEARCHES)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        return np.where(nodes == NO_NODE, -np.inf, products)

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find each query's entry point on layer ``level`` by greedy search through the layers above."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:level:-1]:
            entry_points, _ = self._search_layer(layer, queries, entry_points, 1)
        return entry_points

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search, expanding each query's best pending nodes until its top ``beam`` are all expanded."""
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        scores = np.full(nodes.shape, -np.inf, self.vectors.dtype)
        nodes[:, :1], scores[:, :1] = entry_points, self._scores(queries, entry_points)
        pending = nodes != NO_NODE
        active = np.arange(len(queries))
        # Mark each visited node with the slot that reached it, which also deduplicates nodes within a step.
        visited = np.zeros((len(queries), len(layer) + 1), np.uint16)
        visited[active, entry_points[:, 0]] = visited[:, NO_NODE] = 1
        while len(active):
            rows = active[:, None]
            selected = np.argsort(~pending[active], axis=1, kind="stable")[
                :, : _expansions_per_step(beam)
            ]
            neighbours = np.where(
                pending[rows, selected, None], layer[nodes[rows, selected]], NO_NODE
            ).reshape(len(rows), -1)
            pending[rows, selected] = False
            slots = np.arange(1, neighbours.shape[1] + 1, dtype=np.uint16)
            is_new = visited[rows, neighbours] == 0
            visited[rows, neighbours] = slots
            is_new &= visited[rows, neighbours] == slots
            neighbours[~is_new] = NO_NODE
            all_scores = np.hstack(
                [scores[active], self._scores(queries[active], neighbours)]
            )
            top_indices = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
            top_indices += np.arange(len(rows))[:, None] * all_scores.shape[1]
            scores[active] = all_scores.take(top_indices)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_indices)
            pending[active] = np.hstack([pending[active], is_new]).take(top_indices)
            active = active[pending[active].any(axis=1)]
        return nodes, scores

    def _insert(self, new_nodes: np.ndarray, level: int, beam: int) -> None:
        queries = self.vectors[new_nodes]
        entry_points = self._descend(queries, level)
        for layer in self.layers[level::-1]:
            nearest, scores = self._search_layer(
                layer, queries, entry_points, max(beam, self.degree)
            )
            entry_points = nearest[:, :1]
            layer[new_nodes, : self.degree] = neighbours = self._diverse(
                nearest, scores, self.degree
            )
            is_link = neighbours != NO_NODE
            self._link_back(
                layer, neighbours[is_link], np.repeat(new_nodes, is_link.sum(axis=1))
            )

    def _link_in_a_ring(self) -> None:
        """Link each node to the next, using a free slot or replacing its last link.

        A low-norm vector is no node's nearest neighbour by inner product, so pruning can leave it unreachable.
        """
        layer = self.layers[0]
        nodes = np.arange(len(layer))
        successors = np.roll(nodes, -1)
        nodes = nodes[
            (successors != nodes) & (layer != successors[:, None]).all(axis=1)
        ]
        slots = np.minimum(
            np.count_nonzero(layer[nodes] != NO_NODE, axis=1), layer.shape[1] - 1
        )
        layer[nodes, slots] = successors[nodes]

    def _diverse(
        self, candidates: np.ndarray, scores: np.ndarray, count: int
    ) -> np.ndarray:
        """Select ``count`` neighbours per node, preferring candidates nearer to it than to any already selected."""
        vectors = self.vectors.take(candidates, axis=0)
        dominates = np.matmul(vectors, vectors.transpose(0, 2, 1)) > scores[:, None, :]
        is_selected = candidates != NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_selected[:, rank + 1 :] &= ~(
                dominates[:, rank, rank + 1 :] & is_selected[:, rank, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(~is_selected, axis=1, kind="stable")[:, :count],
            axis=1,
        )

    def _link_back(
        self, layer: np.ndarray, targets: np.ndarray, sources: np.ndarray
    ) -> None:
        """Add a reverse link from each target to its source, pruning a target's links if they exceed its slots."""
        order = np.argsort(targets, kind="stable")
        nodes, rows, n_new = np.unique(
            targets[order], return_inverse=True, return_counts=True
        )
        width = layer.shape[1]
        n_old = np.count_nonzero(layer[nodes] != NO_NODE, axis=1)
        links = np.pad(
            layer[nodes], ((0, 0), (0, n_new.max())), constant_values=NO_NODE
        )
        links[rows, n_old[rows] + places(lengths_to_bounds(n_new))] = sources[order]
        layer[nodes], n_links = links[:, :width], n_old + n_new
        overflow_rows = np.argsort(n_links)[np.count_nonzero(n_links <= width) :]
        batch_size = self._batch_size(links.shape[1])
        for start in range(0, len(overflow_rows), batch_size):
            rows = overflow_rows[start : start + batch_size]
            candidates = links[rows, : n_links[rows[-1]]]
            scores = self._scores(self.vectors[nodes[rows]], candidates)
            score_order = np.argsort(-scores, axis=1)
            nearest, scores = (
                np.take_along_axis(values, score_order, axis=1)
                for values in (candidates, scores)
            )
            layer[nodes[rows]] = self._diverse(nearest, scores, width)


def _expansions_per_step(beam: int) -> int:
    return min(max(beam // 16, _MIN_EXPANSIONS), _MAX_EXPANSIONS)


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(n_nodes, 2 * degree)]
    while shapes[-1][0] > degree:
        shapes.append((math.ceil(shapes[-1][0] / degree), degree))
    return shapes
