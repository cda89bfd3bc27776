"""Test itemset counts, PageRank, connected components and fuzzy matching against brute-force results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starloom.operators.baskets import (
    Baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
    generate_tiled_pairs,
)
from starloom.operators.centrality import page_rank
from starloom.operators.components import connected_components, link_by_shared_value
from starloom.operators.similarity import find_single_edit_pairs
from tests.support import collect_multiset, create_df, collect_tuples

RNG = random.Random(3)
BASKETS = [
    RNG.choices("abcdefghijklmn", k=RNG.choice([1, 2, 3, 4, 7, 12])) for _ in range(60)
]
BASKETS += [["lonely"] * 9, ["x", "y"] * 5, ["y", "z"]]
BASKETS += [
    list("abcd"),
    list("dcba"),
    list("abcdefg"),
    list("abcdefghijklmn"),
    list("abcdklmn"),
]


def count_subsets(size: int) -> Counter:
    return Counter(
        subset for items in BASKETS for subset in combinations(sorted(set(items)), size)
    )


@pytest.fixture(
    scope="module", params=[100, 4, 0], ids=["all small", "mixed", "all large"]
)
def baskets(request, spark):
    rows = [
        (f"b{index}", item) for index, items in enumerate(BASKETS) for item in items
    ]
    return Baskets.of(
        create_df(
            spark, [*rows, (None, "a"), ("b1", None)], "basket string, item string"
        ),
        request.param,
    )


def test_counts_baskets_and_items(baskets):
    assert baskets.count() == len(BASKETS)
    assert dict(collect_tuples(baskets.item_counts())) == {
        item: count for (item,), count in count_subsets(1).items()
    }


@pytest.mark.parametrize("least", [1, 3, 8])
def test_frequent_pairs_match_brute_force(baskets, least):
    expected = [
        (*pair, count) for pair, count in count_subsets(2).items() if count >= least
    ]
    assert collect_multiset(find_frequent_pairs(baskets, least)) == Counter(expected)


def test_frequent_itemsets_match_brute_force(baskets):
    expected = [
        (items, count)
        for size in (2, 3, 4)
        for items, count in count_subsets(size).items()
        if count >= 4
    ]
    assert any(len(items) == 4 for items, _ in expected)
    assert sorted(
        (tuple(items), count)
        for items, count in collect_tuples(find_frequent_itemsets(baskets, 4, 4))
    ) == sorted(expected)


def test_page_rank_matches_brute_force(baskets):
    weights = defaultdict(Counter)
    for items in BASKETS:
        for src, dst in permutations(set(items), 2):
            weights[src][dst] += 1
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(6):
        inflow = {
            i: sum(scores[j] * weights[j][i] / weights[j].total() for j in weights[i])
            for i in weights
        }
        scores = {
            item: 0.15 / len(weights) + 0.85 * flow for item, flow in inflow.items()
        }
    ranked = collect_tuples(page_rank(baskets, 6, 0.85))
    assert {item: neighbours for item, neighbours, _ in ranked} == {
        item: len(weights[item]) for item in weights
    }
    assert {item: score for item, _, score in ranked} == pytest.approx(
        scores, rel=1e-12
    )


def test_full_catalogue_basket_is_not_expanded_into_pairs(spark):
    catalogue_size = 100_000
    large_df = spark.range(catalogue_size).select(
        lit("huge").alias("basket"), col("id").alias("item")
    )
    small_df = create_df(
        spark,
        [(basket, item) for basket in "pq" for item in (1, 2, 3)],
        "basket string, item bigint",
    )
    baskets = Baskets.of(large_df.union(small_df))
    assert sorted(collect_tuples(find_frequent_itemsets(baskets, 3, 4))) == [
        ([1, 2], 3),
        ([1, 2, 3], 3),
        ([1, 3], 3),
        ([2, 3], 3),
    ]
    summary = (
        page_rank(baskets, 2, 0.85)
        .agg(F.min("neighbours"), F.max("neighbours"), F.sum("score"))
        .first()
    )
    assert tuple(summary) == (catalogue_size - 1, catalogue_size - 1, pytest.approx(1))


def test_tiles_cover_each_pair_once(spark):
    items_df = spark.range(250).select(
        lit("one").alias("basket"), col("id").alias("item")
    )
    assert collect_multiset(generate_tiled_pairs(items_df).filter("a < b")) == Counter(
        combinations(range(250), 2)
    )


def test_connected_components_handles_long_shuffled_chains_and_cycles(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(-500, 500), 700)
    chain = nodes[:400]
    cycle = nodes[400:500]
    random_graph = nodes[500:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (chain[0], chain[0]),
        (chain[1], chain[0]),
    ]
    edges += [
        (node, rng.choice(random_graph[:i]))
        for i, node in enumerate(random_graph)
        if i
        for _ in range(2)
    ]
    expected = [
        (node, min(component))
        for component in (chain, cycle, random_graph)
        for node in component
        if node != min(component)
    ]
    assert collect_multiset(
        connected_components(create_df(spark, edges, "a bigint, b bigint"))
    ) == Counter(expected)


def test_shared_value_produces_one_edge_per_node(spark):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS value"
    )
    assert collect_multiset(link_by_shared_value(df, "id", "value")) == Counter(
        (node, 0) for node in range(0, 30_000, 3)
    )


def test_finds_all_pairs_at_edit_distance_one(spark):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé😀", repeat=length)
    ]
    df = create_df(
        spark,
        [(1, text) for text in texts * 2] + [(2, "a"), (2, None)],
        "block int, text string",
    )
    pairs_df = create_df(
        spark,
        [(1, *pair) for pair in combinations(sorted(texts), 2)],
        "block int, a string, b string",
    )
    assert collect_multiset(
        find_single_edit_pairs(df, "block", "text")
    ) == collect_multiset(pairs_df.filter("levenshtein(a, b) = 1"))
