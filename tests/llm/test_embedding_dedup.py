"""Tests for near-duplicate embedding detection, checked against brute-force cosine similarity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from starloom.llm.embedding_dedup import find_similar_embeddings
from starloom.llm.hnsw import HnswIndex
from starloom.llm.range_search import (
    SearchSettings,
    Shard,
    search_with_recall_audit,
    normalize_vectors,
)
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import collect_multiset, create_df, collect_tuples

COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def create_embeddings_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>")
    )


def test_links_and_components_match_brute_force_across_many_shards(spark, as_if_large):
    rng = np.random.RandomState(1)
    base_vectors = rng.standard_normal((1_500, 24))
    near_threshold = base_vectors[:300] + 0.33 * rng.standard_normal((300, 24))
    dense_cluster = base_vectors[300] + 0.17 * rng.standard_normal((900, 24))
    chain = [
        math.cos(angle) * base_vectors[301] + math.sin(angle) * base_vectors[302]
        for angle in np.arange(0, 2, 0.2)
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                near_threshold,
                dense_cluster,
                chain,
                base_vectors[:2].repeat(40, axis=0),
            ]
        )
    )
    is_similar = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    component_ids = [
        min(component)
        for component in find_connected_components(
            len(vectors), zip(*np.nonzero(np.triu(is_similar)))
        )
    ]
    expected = Counter(
        (vec_id, is_similar[vec_id].sum() - 1, component_id, vec_id == component_id)
        for vec_id, component_id in enumerate(component_ids)
    )

    result_df = find_similar_embeddings(
        create_embeddings_df(spark, list(enumerate(vectors.tolist()))),
        shard_values=35_000,
    )
    assert collect_multiset(result_df.select(COLUMNS)) == expected
    assert result_df.first().audit_recall >= 0.98


def test_invalid_vectors_have_no_links_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(20, [1.0, 1.0])] * 2 + [
        (21, [1e300, 1.1e300]),
        (None, [1e-300, 1e-300]),
        (20, [-1.0, 1.0]),
    ]
    rows += [
        (22, [1.0, 1.0, 0.0]),
        (23, [2.0]),
        (24, [3.0]),
        (None, [-3.0]),
        *enumerate(invalid_vectors),
    ]
    expected = [(20, 3, 20, True)] * 2 + [
        (21, 3, 20, False),
        (None, 3, 20, False),
        (20, 0, 20, True),
    ]
    expected += [
        (22, 0, 22, True),
        (23, 1, 23, True),
        (24, 1, 23, False),
        (None, 0, None, True),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    assert collect_multiset(
        find_similar_embeddings(create_embeddings_df(spark, rows)).select(COLUMNS)
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(find_similar_embeddings(create_embeddings_df(spark, []))) == []
    )


def test_recall_audit_widens_beam_until_unseen_queries_reach_target_recall():
    rng = np.random.RandomState(2)
    vectors = normalize_vectors(rng.standard_normal((4_000, 48)))
    shard = Shard(vectors, HnswIndex.build(vectors, degree=12, beam=32))
    assert [len(layer) for layer in shard.graph.layers] == [4_000, 333, 27, 2]
    queries = normalize_vectors(
        vectors[1_000:3_000] + 0.04 * rng.standard_normal((2_000, 48))
    )

    matches, recall, beam_width = search_with_recall_audit(
        shard, queries, SearchSettings(degree=12, beam=2)
    )
    is_similar = queries @ vectors.T >= 0.95
    assert 2 < beam_width <= 128 and recall >= 0.98 and not matches.crowded.any()
    assert is_similar[matches.queries, matches.targets].all()
    assert len(matches.queries) >= 0.96 * is_similar.sum()


def test_all_queries_are_flagged_when_index_fails_every_recall_audit():
    vectors = normalize_vectors(np.random.RandomState(3).standard_normal((500, 8)))
    edgeless_index = HnswIndex(
        vectors.astype(np.float32), [np.full((500, 4), -1, np.int32)]
    )
    assert search_with_recall_audit(
        Shard(vectors, edgeless_index), vectors, SearchSettings(degree=2)
    )[0].crowded.all()
