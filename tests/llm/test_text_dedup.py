"""Test near-duplicate detection against a brute-force pairwise comparison of full shingle sets."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starloom.llm import text_dedup
from starloom.llm.shingles import MinMaxHasher
from starloom.llm.text_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    find_connected_components,
    random_words,
    min_non_null_id,
    create_text_df,
)
from tests.support import collect_multiset, collect_tuples


def replace_random_words(words: list[str], num_edits: int, seed: int) -> list[str]:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), num_edits),
            random_words(seed + 10**6, num_edits),
        )
    )
    return [replacements.get(index, word) for index, word in enumerate(words)]


def build_corpus() -> list[tuple]:
    """Build clusters and a chain of texts near the similarity threshold, texts sharing a passage, and edge cases."""
    documents = [
        replace_random_words(random_words(cluster, 200), seed % 7, 100 * cluster + seed)
        for cluster in (1, 2)
        for seed in range(1, 60)
    ]
    documents += [
        random_words(3, 600)[start : start + 128] for start in range(0, 400, 13)
    ]
    documents += [
        random_words(4, 80) + random_words(seed, seed % 30) for seed in range(500, 560)
    ]
    documents += [
        random_words(5, 9),
        random_words(5, 8),
        random_words(5, 7),
        random_words(6, 30_000),
        replace_random_words(random_words(6, 30_000), 100, 7),
    ]
    random.Random(0).shuffle(documents)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(documents)]
    rows += [
        rows[0],
        rows[0],
        (1, "one id, another text"),
        (None, rows[5][1]),
        (None, "no id"),
        (None, "No\tID "),
    ]
    return rows + [
        (-1, None),
        (-2, None),
        (-3, ""),
        (-4, " \n"),
        (-5, "É"),
        (-6, "é"),
        (-7, "no\xa0id"),
    ]


ROWS = build_corpus()


@pytest.fixture(scope="module")
def groups() -> list[set[int]]:
    shingle_sets = []
    for _, text in ROWS:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            - {()}
        )
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(ROWS)), 2)
    )
    return find_connected_components(
        len(ROWS),
        [
            (a, b)
            for a, b, n in overlaps
            if n and 5 * n >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        ],
    )


def expected_group_assignments(groups: list[set[int]]) -> Counter:
    group_ids = [
        min_non_null_id(ROWS[member][0] for member in group) for group in groups
    ]
    return Counter(
        (row[0], group_id, row[0] == group_id, len(group))
        for row, group_id, group in zip(ROWS, group_ids, groups)
    )


def test_components_match_brute_force_comparison(spark, groups):
    assert collect_multiset(
        find_near_duplicates(create_text_df(spark, ROWS)).drop("n_shingles")
    ) == expected_group_assignments(groups)


def test_results_are_unchanged_by_tiling_shuffle_joins_and_disabled_prefilter(
    spark, groups, as_if_large, monkeypatch
):
    class UnfilteredHasher(MinMaxHasher):
        def sketch(self, text: str) -> tuple:
            return *super().sketch(text)[:3], bytes(8)

    monkeypatch.setattr(text_dedup, "CHUNK_NODES", 5)
    assert collect_multiset(
        find_near_duplicates(create_text_df(spark, ROWS), UnfilteredHasher()).drop(
            "n_shingles"
        )
    ) == expected_group_assignments(groups)


def test_deduplication_keeps_one_row_per_component(spark, groups):
    representatives = {
        min(group, key=lambda member: (ROWS[member][0] is None, ROWS[member][0] or 0))
        for group in groups
    }
    deduplicated_df = drop_near_duplicates(create_text_df(spark, ROWS))
    assert collect_multiset(deduplicated_df.drop("text")) == collect_multiset(
        create_text_df(spark, [ROWS[member] for member in representatives]).drop("text")
    )


def test_large_near_duplicate_group_needs_about_one_comparison_per_distinct_text(
    spark, monkeypatch
):
    compared_dfs = []
    original_compare = text_dedup._compare
    monkeypatch.setattr(
        text_dedup,
        "_compare",
        lambda pairs_df, *args: compared_dfs.append(pairs_df)
        or original_compare(pairs_df, *args),
    )
    common_prefix = " ".join(random_words(1, 100))
    rows = [(doc_id, f"{common_prefix} {doc_id % 3_000}") for doc_id in range(6_000)]
    assert collect_tuples(
        drop_near_duplicates(create_text_df(spark, rows)).select("doc_id")
    ) == [(0,)]
    assert sum(pairs_df.count() for pairs_df in compared_dfs) < 3_300


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(drop_near_duplicates(create_text_df(spark, []))) == []


def test_min_max_hash_estimates_jaccard_similarity_without_bias():
    hasher = MinMaxHasher(shingle_words=1)
    signature_matches = []
    for seed in range(300):
        words = random_words(seed, 50)
        signature_a, signature_b = (
            hasher.signature(hasher.hashes(" ".join(window)))
            for window in (words[:45], words[5:])
        )
        signature_matches.append(signature_a == signature_b)
    assert np.reshape(signature_matches, (300, 2, 120)).mean(
        axis=(0, 2)
    ) == pytest.approx([0.8, 0.8], abs=0.01)
    assert np.mean(signature_matches, axis=1).var() < 0.65 * 0.8 * 0.2 / 120
