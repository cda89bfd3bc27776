"""Test size-based join selection, text sanitization, and single-task and distributed connected components."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, repeat

from starloom.llm import components as grouping
from starloom.llm.rows import join_lookup_table, sanitize_text
from starloom.sources.scratch import stage
from tests.llm.support import find_connected_components
from tests.support import collect_multiset, create_df, get_physical_plan, collect_tuples


def test_lookup_table_small_on_disk_but_large_in_memory_uses_sort_merge_join(spark):
    def get_join_plan(text_length: int) -> str:
        lookup_df = stage(
            spark.range(2_000, numPartitions=1).withColumn(
                "text", repeat(lit("x"), text_length)
            )
        )
        return get_physical_plan(join_lookup_table(spark.range(10), lookup_df, "id"))

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "SortMergeJoin" in get_join_plan(50_000)


def test_sanitize_text_replaces_nulls_and_invalid_utf8(spark):
    df = create_df(spark, [(None,), (b"a\xffb",)], "text binary")
    assert collect_tuples(df.select(sanitize_text())) == [("",), ("a�b",)]


@pytest.mark.parametrize("links_per_task", [10**6, 0], ids=["one task", "distributed"])
def test_component_root_is_smallest_reachable_node(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(grouping, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    expected = [
        (node, min(component))
        for node, component in enumerate(find_connected_components(300, edges))
        if node != min(component)
    ]
    assert collect_multiset(
        grouping.find_component_roots(create_df(spark, edges, "a long, b long"))
    ) == Counter(expected)
