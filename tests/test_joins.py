"""Test that salted joins match plain joins and spread hot keys across partitions."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id, struct

from starloom.identity.matching import expand_to_id_pairs
from starloom.operators.joins import VERSIONS_PER_PAGE, Lookup, enrich, enrich_as_of
from starloom.operators.skew import (
    HOT_KEY_MIN_ROWS,
    can_broadcast,
    estimate_frequent_keys,
    prepare_repeated_join,
    skew_join,
)
from starloom.sources.scratch import stage
from tests.support import collect_multiset, create_df, get_physical_plan, collect_tuples

ROWS = 6 * HOT_KEY_MIN_ROWS


def crowded(spark, value: str):
    """Return a skewed DataFrame: a third of the keys are 7, a third are null, and the rest are evenly distributed."""
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 5000 END")
    return spark.range(ROWS, numPartitions=32).select(
        key.alias("key"), col("id").alias(value)
    )


def sparse(spark, value: str):
    """Return a DataFrame with unique keys (some absent from `crowded`), two rows for key 7, and a null key."""
    keys = [*range(0, 6000, 2), 7, 7, None]
    return create_df(
        spark,
        [(key, position) for position, key in enumerate(keys)],
        f"key bigint, {value} bigint",
    )


def max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    "sides", [(crowded, sparse), (sparse, crowded)], ids=["hot left", "hot right"]
)
def test_salting_does_not_change_the_result(spark, as_if_large, sides, how):
    left = sides[0](spark, "x")
    right = sides[1](spark, "y")
    assert collect_multiset(skew_join(left, right, "key", how)) == collect_multiset(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize(
    "sides", [(crowded, sparse), (sparse, crowded)], ids=["hot left", "hot right"]
)
def test_salting_spreads_hot_key_across_partitions(spark, as_if_large, sides):
    left = sides[0](spark, "x")
    right = sides[1](spark, "y")
    assert max_partition_share(left.join(right, "key", "left")) > 0.45
    assert max_partition_share(skew_join(left, right, "key", "left")) < 0.25


def test_hot_key_in_one_salt_bucket_leaves_no_unmatched_replicas(spark, as_if_large):
    right = spark.range(2 * HOT_KEY_MIN_ROWS, numPartitions=1).select(
        lit(7).cast("bigint").alias("key"), "id"
    )
    left = sparse(spark, "x")
    assert collect_multiset(skew_join(left, right, "key", "left")) == collect_multiset(
        left.join(right, "key", "left")
    )


def test_struct_keys_are_salted_and_their_null_fields_match(spark, as_if_large):
    left, right = (
        side.withColumn("key", struct("key"))
        for side in (crowded(spark, "x"), sparse(spark, "y"))
    )
    joined = skew_join(left, right, "key")
    assert collect_multiset(joined.drop("key")) == collect_multiset(
        left.join(right, "key").drop("key")
    )
    assert max_partition_share(joined) < 0.25


def test_repeated_join_matches_plain_join_and_spreads_hot_keys(spark, as_if_large):
    left = crowded(spark, "x")
    right = sparse(spark, "y").groupBy("key").count()
    joined = prepare_repeated_join(left, "key", sized_like=right)(right)
    assert collect_multiset(joined) == collect_multiset(left.join(right, "key"))
    assert max_partition_share(joined) < 0.25


def test_broadcasts_only_when_side_is_known_to_be_small(spark):
    small_df = stage(sparse(spark, "y"))
    assert can_broadcast(small_df)
    assert not can_broadcast(spark.range(10**9))
    plan = get_physical_plan(skew_join(crowded(spark, "x"), small_df, "key", "left"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_prefers_shuffled_hash_join_when_partitions_are_small(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    for num_rows, strategy in [(5_000, "ShuffledHashJoin"), (500_000, "SortMergeJoin")]:
        left = crowded(session, "x")
        right = session.range(num_rows).toDF("key")
        joined = skew_join(left, right, "key", "left")
        assert strategy in get_physical_plan(joined)
        assert joined.count() == ROWS


def test_as_of_lookup_finds_version_across_pages(spark, as_if_large):
    days = [
        date(2024, 1, 1) + timedelta(offset) for offset in range(7 * VERSIONS_PER_PAGE)
    ]
    versions = [("long", day) for day in days[5:-5:2]] + [
        ("short", days[9]),
        ("short", None),
        (None, days[0]),
    ]
    queries = [
        (key, day)
        for key in ("long", "short", "other", None)
        for day in [*days, days[20], None]
    ]
    lookup = Lookup(
        create_df(spark, versions, "owner string, since date"),
        "key",
        "owner",
        ["since"],
    )
    results = collect_tuples(
        enrich_as_of(
            create_df(spark, queries, "key string, day date"), lookup, "day", "since"
        )
    )
    assert len(results) == len(queries)
    for key, day, since in results:
        eligible_starts = [
            start
            for owner, start in versions
            if key and owner == key and day and start and start <= day
        ]
        assert since == max(eligible_starts, default=None)


def test_small_file_with_millions_of_duplicates_uses_sort_merge_join(spark):
    duplicates_df = stage(
        spark.range(3_000_000, numPartitions=1).select(
            lit(7).cast("bigint").alias("key"), lit("DE")
        )
    )
    assert estimate_frequent_keys(duplicates_df, "key") == [
        {7: pytest.approx(3_000_000, rel=0.1)}
    ]
    plan = get_physical_plan(
        enrich(sparse(spark, "x"), Lookup(duplicates_df, "key", "key", ["DE"]))
    )
    assert (
        "SortMergeJoin" in plan and "Broadcast" not in plan and "HashJoin" not in plan
    )


def test_key_frequent_on_both_sides_is_salted_even_from_single_partition(
    spark, as_if_large
):
    left, right = (
        stage(spark.range(2_500, numPartitions=1).toDF(name).withColumn("key", lit("")))
        for name in "xy"
    )
    joined = skew_join(left, right, "key", "left")
    assert joined.count() == 2_500**2
    assert max_partition_share(joined) < 1 / 3


def test_lookups_on_same_key_shuffle_input_once(spark, as_if_large):
    df = crowded(spark, "x")
    first = sparse(spark, "y")
    second = sparse(spark, "z")
    joined = enrich(
        df, Lookup(first, "key", "key", ["y"]), Lookup(second, "key", "key", ["z"])
    )
    assert get_physical_plan(joined).count("Exchange") == 3
    assert collect_multiset(joined) == collect_multiset(
        df.join(first, "key", "left").join(second, "key", "left")
    )


def test_same_name_id_pairs_are_unique_and_spread_across_partitions(spark):
    birthdate = date(1980, 5, 6)
    customers_df = stage(
        spark.range(2_500)
        .toDF("cst_id")
        .withColumns({"birthdate": lit(birthdate), "name": lit("A B")})
    )
    pairs_df = expand_to_id_pairs(
        create_df(
            spark,
            [(birthdate, "A B", "A B")],
            "birthdate date, text_a string, text_b string",
        ),
        customers_df,
    )
    assert collect_tuples(pairs_df.agg(count("*"), expr("sum(abs(a - b))"))) == [
        (3_123_750, (2_500**3 - 2_500) // 6)
    ]
    assert max_partition_share(pairs_df) < 1 / 3
