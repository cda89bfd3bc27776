"""Cosine similarity range search over a shard's HNSW graph, with the beam width tuned by a recall audit."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starloom.llm.hnsw import HnswIndex

# The graph uses single precision, so scores up to this far below the threshold still count as candidates.
_ROUNDING_TOLERANCE = 1e-4
_COSINES_PER_BLOCK = 1 << 20
_QUERIES_PER_BATCH = 128


@dataclass(frozen=True)
class SearchSettings:
    """``beam`` doubles until ``audit_queries`` real queries plus as many synthetic ones reach ``min_recall``."""

    threshold: float = 0.95
    degree: int = 16
    beam: int = 48
    min_recall: float = 0.98
    audit_queries: int = 200


class Shard(NamedTuple):
    """Double-precision unit vectors in random order, and their HNSW graph."""

    vectors: np.ndarray
    graph: HnswIndex


class SearchResult(NamedTuple):
    """Verified pairs of ``queries`` and ``targets``, excluding ``crowded`` queries, whose beams were saturated."""

    queries: np.ndarray
    targets: np.ndarray
    crowded: np.ndarray


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length without overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def graph_search(
    shard: Shard, queries: np.ndarray, threshold: float, beam_width: int
) -> SearchResult:
    """Search the graph for candidates and verify them in double precision."""
    batch_results = []
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        nodes, scores = shard.graph.search(
            queries[start : start + _QUERIES_PER_BATCH], beam_width
        )
        is_candidate = scores >= threshold - _ROUNDING_TOLERANCE
        is_saturated = is_candidate.all(axis=1)
        rows, columns = np.nonzero(is_candidate & ~is_saturated[:, None])
        query_idx = rows + start
        target_idx = nodes[rows, columns].astype(np.int64)
        verified = (
            np.einsum("ij,ij->i", queries[query_idx], shard.vectors[target_idx])
            >= threshold
        )
        batch_results.append((query_idx[verified], target_idx[verified], is_saturated))
    return SearchResult(*map(np.concatenate, zip(*batch_results)))


def exact_search(
    queries: np.ndarray, targets: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indexes of all pairs that meet ``threshold``, by brute force in blocks of bounded size."""
    block_size = max(1, _COSINES_PER_BLOCK // max(len(targets), 1))
    for start in range(0, len(queries), block_size):
        rows, columns = np.nonzero(
            queries[start : start + block_size] @ targets.T >= threshold
        )
        yield rows + start, columns


def search_with_recall_audit(
    shard: Shard, queries: np.ndarray, settings: SearchSettings
) -> tuple[SearchResult, float, int]:
    """Return the results for all queries, the audit's mean recall against brute force, and the beam width used.

    Real matches can be too rare to estimate recall, so the audit adds synthetic queries just within the
    threshold of a vector in the shard. If even the widest beam fails, every query is marked ``crowded``.
    """
    audit_queries = np.vstack(
        [
            queries[-settings.audit_queries :],
            _generate_trial_queries(shard.vectors, settings),
        ]
    )
    blocks = exact_search(audit_queries, shard.vectors, settings.threshold)
    true_counts = sum(
        np.bincount(rows, minlength=len(audit_queries)) for rows, _ in blocks
    )
    beam_width = settings.beam
    while True:
        result = graph_search(shard, audit_queries, settings.threshold, beam_width)
        eval_mask = (true_counts > 0) & ~result.crowded
        query_recalls = (
            np.bincount(result.queries, minlength=len(audit_queries))[eval_mask]
            / true_counts[eval_mask]
        )
        recall = float(np.minimum(query_recalls, 1).mean()) if eval_mask.any() else 1.0
        if recall >= settings.min_recall:
            return (
                graph_search(shard, queries, settings.threshold, beam_width),
                recall,
                beam_width,
            )
        if beam_width * settings.degree >= len(shard.vectors):
            empty = np.empty(0, np.int64)
            return (
                SearchResult(empty, empty, np.ones(len(queries), bool)),
                1.0,
                len(shard.vectors),
            )
        beam_width *= 2


def find_similar_pairs(
    left: np.ndarray,
    right: np.ndarray,
    forward: SearchResult,
    backward: SearchResult,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the deduplicated pairs from both search directions, falling back to brute force for ``crowded`` vectors."""
    pair_ids = np.union1d(
        forward.queries * len(right) + forward.targets,
        backward.targets * len(right) + backward.queries,
    )
    left_idx, right_idx = np.divmod(pair_ids, len(right))
    is_unsaturated = ~forward.crowded[left_idx] & ~backward.crowded[right_idx]
    yield left_idx[is_unsaturated], right_idx[is_unsaturated]
    for left_mask, right_mask in (forward.crowded, np.ones(len(right), bool)), (
        ~forward.crowded,
        backward.crowded,
    ):
        left_idx = np.flatnonzero(left_mask)
        right_idx = np.flatnonzero(right_mask)
        for rows, columns in exact_search(left[left_idx], right[right_idx], threshold):
            yield left_idx[rows], right_idx[columns]


def _generate_trial_queries(
    vectors: np.ndarray, settings: SearchSettings
) -> np.ndarray:
    rng = np.random.RandomState(0)
    base_vectors = vectors[rng.randint(len(vectors), size=settings.audit_queries)]
    if vectors.shape[1] == 1:
        return base_vectors
    noise = rng.standard_normal(base_vectors.shape)
    orthogonal = normalize_vectors(
        noise - base_vectors * np.einsum("ij,ij->i", noise, base_vectors)[:, None]
    )
    cosine = min(1.0, settings.threshold + _ROUNDING_TOLERANCE)
    return cosine * base_vectors + np.sqrt(1 - cosine**2) * orthogonal
