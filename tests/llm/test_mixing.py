"""Tests for source mixing, checked against exact targets and against sorting each source by sample hash."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from starloom.llm import mixing
from starloom.llm.jobs import TRAINING_MIX, source_mix
from starloom.llm.mixing import MixConfig, mix_sources, named_weights, plan_mix
from tests.llm.support import with_conflicting_columns
from tests.support import collect_multiset, create_df, get_sample_dir, collect_tuples

RNG = random.Random(4)
SOURCES = ["hot"] * 30 + ["a", "B", "B", "é", "😀", "￿", "", None, None]
ROWS = [
    (doc_id, "w x\t" * RNG.randrange(30), RNG.choice(SOURCES))
    for doc_id in range(6_000)
]
ROWS += [
    ROWS[0],
    ROWS[0],
    (None, "no id", "a"),
    (-1, None, "silent"),
    (-2, " ", "silent"),
    (-3, "w " * 20_000, "B"),
]


def documents(spark, rows=ROWS):
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, source string")
    )


def compute_exact_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        budget_per_weight = (
            Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_targets = {
            source: 2 * sizes[source]
            for source in weights
            if budget_per_weight * weights[source] > 2 * sizes[source]
        }
        if not capped_targets:
            return targets | {
                source: float(budget_per_weight * weight)
                for source, weight in weights.items()
            }
        targets |= capped_targets
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def assert_meets_targets(rows) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_exact_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copies = {row.copies for row in source_rows}
        assert copies <= {0, 1} or copies <= {1, 2}


@pytest.fixture(scope="module")
def planned(spark):
    return plan_mix(documents(spark), TRAINING_MIX).collect()


def test_each_source_is_within_half_a_document_of_its_target(planned):
    expected_sizes = Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in ROWS
    )
    assert Counter((row.doc_id, row.size) for row in planned) == expected_sizes
    assert_meets_targets(planned)


def test_threshold_selection_matches_sorting_by_sample_hash(spark, planned):
    sample_hashes = dict(
        collect_tuples(
            documents(spark).select("doc_id", mixing._sample_hash(TRAINING_MIX))
        )
    )
    for source in set(SOURCES):
        copies = [
            row.copies
            for row in sorted(planned, key=lambda row: sample_hashes[row.doc_id])
            if row.source == source
        ]
        assert copies == sorted(copies, reverse=True)


def test_mixed_rows_match_plan_regardless_of_partitioning(spark, planned, as_if_large):
    docs_df = documents(spark).withColumn("copy", lit("mine")).repartition(3)
    mixed_df = mix_sources(docs_df, TRAINING_MIX)
    assert mixed_df.columns == docs_df.columns
    expected = Counter(
        (row.doc_id, copy + 1, "mine") for row in planned for copy in range(row.copies)
    )
    assert collect_multiset(mixed_df.select("doc_id", "copy", "quota")) == expected


def test_smaller_budget_is_subset_of_larger_and_excludes_unweighted_sources(spark):
    docs_df = documents(spark).withColumn("tokens", lit(1))
    weights = named_weights({"hot": 9, None: 1})
    small_mix, large_mix = (
        collect_multiset(
            mix_sources(
                docs_df,
                MixConfig(weights, token_budget / len(ROWS), size_column="tokens"),
            ).select("source", "doc_id")
        )
        for token_budget in (500, 1_000)
    )
    assert small_mix < large_mix
    assert Counter(source for source, _ in large_mix.elements()) == pytest.approx(
        {"hot": 900, None: 100}, abs=1
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_corpus_selects_no_documents(spark, rows):
    assert collect_tuples(plan_mix(documents(spark, rows), TRAINING_MIX)) == [
        (1, None, 0, 0, 0.0, 0)
    ] * len(rows)


def test_job_meets_targets_on_sample_data(spark):
    rows = source_mix(spark, get_sample_dir("sf0.01")).collect()
    assert_meets_targets(rows)
    assert all(row.taken == row.size * row.copies for row in rows)
