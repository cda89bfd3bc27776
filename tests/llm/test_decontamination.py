"""Tests for benchmark decontamination, checked against a brute-force sliding-window reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starloom.llm import decontamination, positional_index
from starloom.llm.decontamination import drop_contaminated, find_contamination
from starloom.llm.positional_index import PositionalIndex
from starloom.sources.scratch import stage
from tests.llm.support import random_words, create_text_df, with_conflicting_columns
from tests.support import collect_multiset, create_df, get_physical_plan, collect_tuples

RNG = random.Random(6)


def random_text(num_words: int) -> str:
    words = RNG.choices(
        ["a", "A", "b", "É", "é", "7"], [8, 8, 12, 1, 1, 1], k=num_words
    )
    return "".join(word + RNG.choice([" ", "_", ".\n"]) for word in words)


BENCHMARK_ITEMS = [
    (item_id, random_text(RNG.randrange(6, 16))) for item_id in range(14)
]
BENCHMARK_ITEMS += [
    BENCHMARK_ITEMS[0],
    (20, BENCHMARK_ITEMS[1][1]),
    (None, "Nameless item"),
    (21, None),
    (22, "?!"),
    (23, "Solo"),
    (24, "z " * 12),
]
DOCS = [(doc_id, random_text(RNG.randrange(300))) for doc_id in range(150)]
DOCS += [(1, BENCHMARK_ITEMS[0][1])] * 2 + [
    (None, "a nameless-item"),
    (None, "clean"),
    (-1, None),
    (-2, ""),
    (-3, "solo\xa0"),
]
DOCS += [
    (-4, " ".join(random_words(1, 50_000)) + " SOLO"),
    (-5, "z " * 9),
    (-6, "z " * 3_000),
]


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode())
    )


def expected_overlap(text: str | None) -> tuple[int, int, tuple]:
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if tokenize(item_text)
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            item_ids.add(item_id)
    return len(words), len(hit_positions), tuple(sorted(item_ids - {None}))


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_df(spark, items, "item_id long, text string")
    )


def test_contamination_matches_brute_force_without_udfs_or_cross_joins(
    spark, monkeypatch
):
    plans = []
    for module in (decontamination, positional_index):
        monkeypatch.setattr(
            module, "stage", lambda df: plans.append(get_physical_plan(df)) or stage(df)
        )
    result_df = find_contamination(
        create_text_df(spark, DOCS), create_benchmark_df(spark)
    ).select("doc_id", "n_words", "n_hit", "item_ids")
    expected = Counter((doc_id, *expected_overlap(text)) for doc_id, text in DOCS)
    assert (
        Counter((*row[:3], tuple(row[3])) for row in collect_tuples(result_df))
        == expected
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(result_df)]),
    )


def test_drops_only_contaminated_rows_with_broadcast_disabled(spark, as_if_large):
    clean_rows = [row for row in DOCS if not expected_overlap(row[1])[1]]
    assert 20 < len(clean_rows) < len(DOCS) - 20
    assert collect_multiset(
        drop_contaminated(create_text_df(spark, DOCS), create_benchmark_df(spark))
    ) == collect_multiset(create_text_df(spark, clean_rows))


def test_proximity_search_matches_ordered_words_within_slop(spark):
    cases = {
        "x red rare red fox": [(1, 5)],
        "red x rare red x fox": [(0, 6)],
        "red red rare x x red fox fox": [(1, 7)],
        "red x rare x red x fox": [],
        "red rare fox red": [],
        "fox red fox": [],
    }
    index = PositionalIndex.build(create_text_df(spark, list(enumerate(cases))))
    phrase_rows = [(1, ["red", "rare", "red", "fox"]), (2, ["red", "wolf"])]
    phrases_df = create_df(spark, phrase_rows, "phrase int, words array<string>")
    matches_df = (
        index.search(phrases_df, slop=2)
        .join(index.documents, "doc")
        .select("key.id", "start", "end")
    )
    assert collect_multiset(matches_df) == Counter(
        (doc_id, *span) for doc_id, spans in enumerate(cases.values()) for span in spans
    )


@pytest.mark.parametrize(
    "docs, items",
    [([], BENCHMARK_ITEMS), ([(1, "a b")], [])],
    ids=["no documents", "no items"],
)
def test_empty_corpus_or_benchmark_yields_no_contamination(spark, docs, items):
    assert collect_tuples(
        find_contamination(
            create_text_df(spark, docs), create_benchmark_df(spark, items)
        )
    ) == [(1, 2, [], 0, [])] * len(docs)
