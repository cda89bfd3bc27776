"""Distributed numbering, running totals and intervals equal their single-window forms."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, input_file_name, lit, rank, row_number

from starloom.operators.ordering import (
    with_row_number,
    with_descending_rank,
    with_running_totals,
)
from starloom.operators.versions import close_intervals, latest
from tests.support import collect_multiset, create_df, get_physical_plan, collect_tuples


@pytest.fixture
def values(spark):
    """Return a DataFrame in which half of the rows are identical and both columns contain nulls."""
    return spark.range(20_000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, 'hot', nullif(string(id % 7), '0')) AS name",
        "IF(id % 2 = 0, 5, nullif(hash(id) % 1000, 1)) AS value",
    )


def test_row_numbers_match_global_window(values, as_if_large):
    order_by = ["name", desc("value")]
    expected = values.select(row_number().over(Window.orderBy(*order_by)), "*")
    assert collect_multiset(with_row_number(values, order_by, "n")) == collect_multiset(
        expected
    )


def test_duplicate_rows_are_numbered_across_multiple_tasks(values, as_if_large):
    numbered_df = with_row_number(values, ["name", "value"], "n")
    assert (
        numbered_df.filter("name = 'hot'").select(input_file_name()).distinct().count()
        >= 3
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_running_totals_reset_per_group(values, as_if_large):
    cumulative_window = (
        Window.partitionBy("name")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    expected = values.withColumn(
        "sum", coalesce(F.sum("value").over(cumulative_window), lit(0))
    )
    assert collect_multiset(
        with_running_totals(values, ["value"], {"sum": "value"}, ["name"])
    ) == collect_multiset(expected)


def test_ranks_match_partitioned_window(values, as_if_large):
    expected = values.withColumn(
        "rank", rank().over(Window.partitionBy("name").orderBy(desc("value")))
    )
    assert collect_multiset(
        with_descending_rank(values, "name", "value", "rank")
    ) == collect_multiset(expected)


START_TIMESTAMPS = [
    None,
    datetime(2024, 2, 28),
    datetime(2024, 3, 1),
    datetime(2024, 3, 1, 12),
    datetime(2025, 1, 1),
]
VERSIONS = st.lists(
    st.tuples(
        st.sampled_from([None, "a", "b"]),
        st.sampled_from(START_TIMESTAMPS),
        st.none() | st.integers(0, 2),
    ),
    min_size=10,
    max_size=40,
)
VERSION_SCHEMA = "key string, start timestamp_ntz, tie int"


def nulls_first_key(*values) -> list[tuple]:
    return [(value is not None, value) for value in values]


@settings(max_examples=15, deadline=None, database=None)
@given(VERSIONS, st.integers(1, 9))
def test_intervals_are_independent_of_partitioning(spark, rows, num_partitions):
    expected = Counter()
    for key in {row[0] for row in rows}:
        history = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: nulls_first_key(*row[1:]),
        )
        next_starts = [start for _, start, _ in history[1:]] + [None]
        expected.update(
            (*row, start and start.date() - timedelta(1))
            for row, start in zip(history, next_starts)
        )
    versions_df = create_df(spark, rows, VERSION_SCHEMA).repartition(num_partitions)
    assert (
        collect_multiset(close_intervals(versions_df, ["key"], "start", ["tie"], "end"))
        == expected
    )


@settings(max_examples=10, deadline=None, database=None)
@given(VERSIONS, st.integers(1, 9))
def test_latest_row_is_independent_of_partitioning(spark, rows, num_partitions):
    sorted_by_tiebreaker = sorted(
        rows, key=lambda row: nulls_first_key(row[2]), reverse=True
    )
    expected = {
        row[0]: row
        for row in sorted(sorted_by_tiebreaker, key=lambda row: nulls_first_key(row[1]))
    }
    versions_df = create_df(spark, rows, VERSION_SCHEMA).repartition(num_partitions)
    assert collect_multiset(latest(versions_df, ["key"], ["start"])) == Counter(
        expected.values()
    )


def test_latest_applies_window_group_limit_before_shuffle(values):
    plan = get_physical_plan(latest(values, ["name"], ["value"]))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_exactly_one_duplicate_version_stays_open(spark, as_if_large):
    duplicates_df = spark.range(5_000, numPartitions=40).selectExpr(
        "'a' AS key", "DATE '2024-03-01' AS start"
    )
    end_counts_df = (
        close_intervals(duplicates_df, ["key"], "start", [], "end")
        .groupBy("end")
        .count()
    )
    assert dict(collect_tuples(end_counts_df)) == {None: 1, date(2024, 2, 29): 4_999}
