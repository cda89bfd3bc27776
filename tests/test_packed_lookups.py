"""Test that lookups on packed rows match plain joins."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, expr

from starloom.operators.joins import Lookup, enrich_stored
from starloom.sources.scratch import stage
from tests.support import collect_multiset, get_physical_plan
from tests.test_joins import crowded, max_partition_share, sparse


@pytest.mark.parametrize("known", ["true", "key = 2", "key < 0"])
def test_packed_lookup_matches_plain_join_and_spreads_hot_keys(
    spark, as_if_long, monkeypatch, known
):
    monkeypatch.setattr("starloom.operators.packed.CHUNK_BYTES", 50_000)
    monkeypatch.setattr("starloom.operators.joins.BUCKET_TABLE_ROWS", 200)
    left = crowded(spark, "x")
    right = stage(sparse(spark, "y")).filter(known)
    joined = enrich_stored(left, Lookup(right, "key", "key", ["y"]))
    plan = get_physical_plan(joined)
    assert "MapInArrow" in plan and plan.count("Exchange") == 1
    assert collect_multiset(joined) == collect_multiset(left.join(right, "key", "left"))
    assert max_partition_share(joined) < 0.25


def test_lookup_table_with_hot_key_falls_back_to_salted_join(spark, as_if_long):
    left = sparse(spark, "x")
    right = crowded(spark, "y")
    joined = enrich_stored(left, Lookup(right, "key", "key", ["y"]), spent=["key"])
    assert "MapInArrow" not in get_physical_plan(joined)
    assert collect_multiset(joined) == collect_multiset(
        left.join(right, "key", "left").drop("key")
    )


@pytest.mark.parametrize(
    ("share_rows", "known", "shuffles"),
    [(250, "true", 1), (250, "other = 2", 1), (250, "other < 0", 1), (25, "true", 2)],
)
def test_two_lookups_share_a_shuffle_unless_replication_costs_more(
    spark, as_if_long, monkeypatch, share_rows, known, shuffles
):
    monkeypatch.setattr("starloom.operators.packed.CHUNK_BYTES", 50_000)
    monkeypatch.setattr("starloom.operators.joins.BUCKET_TABLE_ROWS", share_rows)
    other_key = expr(
        "CASE x % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN key ELSE x % 701 END"
    )
    left = stage(crowded(spark, "x").withColumn("other", other_key.cast("string")))
    first = stage(sparse(spark, "y"))
    second = first.select(
        col("key").cast("string").alias("other"), (-col("y")).alias("z")
    ).filter(known)
    joined = enrich_stored(
        left,
        Lookup(first, "key", "key", ["y"]),
        Lookup(second, "other", "other", ["z"]),
    )
    assert get_physical_plan(joined).count("Exchange") == shuffles
    expected = left.join(first, "key", "left").join(second, "other", "left")
    assert collect_multiset(joined) == collect_multiset(
        expected.select("key", "x", "other", "y", "z")
    )


def test_hot_key_in_both_lookups_does_not_skew_partitions(
    spark, as_if_long, monkeypatch
):
    monkeypatch.setattr("starloom.operators.joins.BUCKET_TABLE_ROWS", 250)
    lookup_df = stage(sparse(spark, "y"))
    lookups = [
        Lookup(lookup_df, "key", "key", [col("y").alias(name)]) for name in ("y", "z")
    ]
    left = stage(crowded(spark, "x").filter("key = 7"))
    joined = enrich_stored(left, *lookups)
    assert get_physical_plan(joined).count("Exchange") == 1
    assert max_partition_share(joined) == pytest.approx(max_partition_share(left))


def test_hot_keys_in_two_join_columns_do_not_skew_partitions(
    spark, as_if_long, monkeypatch
):
    monkeypatch.setattr("starloom.operators.joins.BUCKET_TABLE_ROWS", 250)
    left = stage(crowded(spark, "x").filter("key = 7").withColumn("other", col("key")))
    first = stage(sparse(spark, "y"))
    second = stage(sparse(spark, "z"))
    joined = enrich_stored(
        left, Lookup(first, "key", "key", ["y"]), Lookup(second, "other", "key", ["z"])
    )
    assert get_physical_plan(joined).count("Exchange") == 1
    assert max_partition_share(joined) == pytest.approx(max_partition_share(left))


@pytest.mark.parametrize("known", ["true", "key % 3 = 1", "key < 0"])
def test_lookups_on_same_key_share_a_shuffle_regardless_of_table_size(
    spark, as_if_long, monkeypatch, known
):
    monkeypatch.setattr("starloom.operators.packed.CHUNK_BYTES", 50_000)
    monkeypatch.setattr("starloom.operators.joins.BUCKET_TABLE_ROWS", 25)
    left = stage(crowded(spark, "x"))
    first = stage(sparse(spark, "y")).filter(known)
    second = stage(sparse(spark, "z"))
    joined = enrich_stored(
        left, Lookup(first, "key", "key", ["y"]), Lookup(second, "key", "key", ["z"])
    )
    assert get_physical_plan(joined).count("Exchange") == 1
    assert collect_multiset(joined) == collect_multiset(
        left.join(first, "key", "left").join(second, "key", "left")
    )


@pytest.mark.parametrize("names", ["yz", "zy"])
def test_packed_and_salted_lookups_can_share_a_join_key(spark, as_if_long, names):
    left = stage(sparse(spark, "x"))
    tables = {"y": stage(sparse(spark, "y")), "z": stage(crowded(spark, "z"))}
    joined = enrich_stored(
        left,
        *(Lookup(tables[name], "key", "key", [name]) for name in names),
        spent=[None, "key"],
    )
    first, second = map(tables.get, names)
    assert "MapInArrow" in get_physical_plan(joined)
    assert collect_multiset(joined) == collect_multiset(
        left.join(first, "key", "left").join(second, "key", "left").drop("key")
    )
