"""Hierarchical navigable small-world (HNSW) index over the unit vectors of one shard.

Follows Malkov and Yashunin (2018), except that inserts and searches run in batches so NumPy can vectorize
them. Input vectors must be in random order, because each layer holds a prefix of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1
_BATCH_SIZE = 512
_DISTANCE_STEPS = 1 << 22
# Sentinel for an empty beam slot: it sorts last, decodes to ``NO_NODE`` and is never expanded.
_EMPTY_SLOT = np.int64(2**63 - 2)


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries >> 1).astype(np.int32)


@dataclass(frozen=True)
class HnswIndex:
    """HNSW graph. ``layers[0]`` holds every vector's adjacency list; each higher layer covers a shorter prefix."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswIndex:
        """Build the index, linking each vector to ``degree`` neighbours with room for ``degree`` more reverse edges."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        index = cls(vectors.astype(np.float32), [])
        for size in reversed(layer_sizes):
            index.layers.insert(0, np.full((size, 2 * degree), NO_NODE, np.int32))
            for start in range(0, size, _BATCH_SIZE):
                index._insert(
                    np.arange(start, min(start + _BATCH_SIZE, size)), degree, beam
                )
        return index

    def search(
        self, queries: np.ndarray, beam: int, inserted: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` approximate nearest nodes, padded with ``NO_NODE``, and their similarities."""
        queries = queries.astype(np.float32)
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._walk(layer, queries, entry_points, 1)[0][:, 0]
        if inserted is not None:
            entry_points[entry_points >= inserted] = 0
        return self._walk(self.layers[0], queries, entry_points, beam)

    def _products(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.matmul(
            self.vectors.take(nodes, axis=0, mode="clip"), queries[:, :, None]
        )[:, :, 0]

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search on one layer until every node in each query's beam has been expanded.

        A beam is a sorted row of integers, each bit-packing a distance, a node id and a pending-expansion
        flag. A revisited node sorts next to its existing entry and is deduplicated, so no visited set is needed.
        """
        beams = np.full((len(queries), beam), _EMPTY_SLOT)
        beams[:, :1] = self._entries(queries, entry_points[:, None])
        while len(active := np.flatnonzero((pending := beams & 1).any(axis=1))):
            best_slots = pending[active].argmax(axis=1)
            beams[active, best_slots] -= 1
            neighbours = layer.take(_decode_node_ids(beams[active, best_slots]), axis=0)
            merged = np.hstack(
                [beams[active], self._entries(queries[active], neighbours)]
            )
            merged.sort(axis=1)
            merged[:, 1:][(merged[:, 1:] ^ merged[:, :-1]) <= 1] = _EMPTY_SLOT
            merged.sort(axis=1)
            beams[active] = merged[:, :beam]
        return _decode_node_ids(beams), np.where(
            beams == _EMPTY_SLOT, -np.inf, 2 - (beams >> 33) / _DISTANCE_STEPS
        )

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        distances = ((2 - self._products(queries, nodes)) * _DISTANCE_STEPS).astype(
            np.int64
        )
        return np.where(
            nodes == NO_NODE, _EMPTY_SLOT, (distances << 33) | (2 * nodes + 1)
        )

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        """Insert a batch of nodes into the bottom layer, linking them to existing nodes and to each other."""
        vectors = self.vectors[batch]
        candidates = batch[np.argsort(-(vectors @ vectors.T), axis=1)[:, : degree + 1]]
        candidates[candidates == batch[:, None]] = NO_NODE
        if batch[0]:
            candidates = np.hstack(
                [candidates, self.search(vectors, beam, inserted=batch[0])[0]]
            )
        neighbours = self._diverse(batch, candidates, degree)
        self.layers[0][batch, : neighbours.shape[1]] = neighbours
        rows, slots = np.nonzero(neighbours != NO_NODE)
        self._link_back(batch[rows], neighbours[rows, slots])

    def _link_back(self, sources: np.ndarray, targets: np.ndarray) -> None:
        """Add a reverse edge from each target to its source, pruning targets that exceed the maximum degree."""
        layer = self.layers[0]
        max_degree = layer.shape[1]
        is_new = (layer[targets] != sources[:, None]).all(axis=1)
        order = np.argsort(targets[is_new], kind="stable")
        sources = sources[is_new][order]
        targets = targets[is_new][order]
        nodes, group_starts, rows = np.unique(
            targets, return_index=True, return_inverse=True
        )
        slots = np.arange(len(targets)) - group_starts[rows]
        candidates = np.hstack(
            [layer[nodes], np.full((len(nodes), max_degree), NO_NODE, np.int32)]
        )
        candidates[rows, max_degree + slots % max_degree] = sources
        candidates = -np.sort(-candidates, axis=1)
        counts = (candidates != NO_NODE).sum(axis=1)
        layer[nodes] = candidates[:, :max_degree]
        overflow_rows = np.flatnonzero(counts > max_degree)
        for start in range(0, len(overflow_rows), _BATCH_SIZE):
            batch = overflow_rows[start : start + _BATCH_SIZE]
            layer[nodes[batch]] = self._diverse(
                nodes[batch], candidates[batch, : counts[batch].max()], max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select up to ``limit`` candidates per node, nearest first, pruning any closer to an already selected one."""
        scores = np.where(
            candidates == NO_NODE,
            -np.inf,
            self._products(self.vectors[nodes], candidates),
        )
        order = np.argsort(-scores, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        vectors = self.vectors[candidates]
        pairwise_scores = vectors @ vectors.transpose(0, 2, 1)
        selected = candidates != NO_NODE
        for rank in range(candidates.shape[1] - 1):
            tail = slice(rank + 1, None)
            selected[:, tail] &= ~(
                selected[:, rank, None]
                & (pairwise_scores[:, rank, tail] > scores[:, tail])
            )
        output_order = np.argsort(~selected, axis=1, kind="stable")[:, :limit]
        return np.take_along_axis(
            np.where(selected, candidates, NO_NODE), output_order, 1
        )
