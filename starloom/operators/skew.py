"""Skew-aware equi-joins that broadcast only tables measured to be small, and otherwise salt hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
)
from pyspark.sql.types import AtomicType

from starloom.functions.columns import ColumnOrName, as_column
from starloom.session import (
    get_broadcast_threshold,
    run_concurrently,
    get_shuffle_partitions,
)
from starloom.sources.sizes import fits_in_memory

JoinType = Literal["inner", "left", "semi", "anti"]

# Maps each frequent key value to its estimated row count.
KeyCounts = dict[object, float]

# A key is salted once it has about HOT_KEY_MIN_ROWS rows on one side, or the fraction MIN_KEY_FREQUENCY of that on
# both sides, since the join then fans out. Any key outside the top MAX_HOT_KEYS holds at most 0.1% of the rows,
# which adaptive query execution can balance.
HOT_KEY_MIN_ROWS = 20_000
MIN_KEY_FREQUENCY = 0.05
MAX_HOT_KEYS = 1_000
SAMPLE_FRACTION = 0.01
MIN_SALT_BUCKETS = 32


def get_salt_bucket_count(df: DataFrame) -> int:
    """Return the number of salt buckets to split a hot key into."""
    return max(MIN_SALT_BUCKETS, get_shuffle_partitions(df.sparkSession))


def compute_salt(num_buckets: int, *columns: str) -> Column:
    """Return a salt in ``[0, num_buckets)`` that keeps a hot key at least as widely distributed as in the input.

    Unlike a random salt, it is deterministic across task retries. Unlike a row hash, it separates
    duplicate rows. With ``columns``, it also separates distinct rows from the same input partition.
    """
    partition_id = spark_partition_id().cast("long")
    return pmod(
        partition_id + F.hash(*columns) if columns else partition_id, lit(num_buckets)
    ).cast("int")


def can_broadcast(df: DataFrame, num_partitions: int = 1) -> bool:
    """Return whether the decoded size, divided by ``num_partitions``, is known to fit the broadcast threshold."""
    return fits_in_memory(df, num_partitions * get_broadcast_threshold(df.sparkSession))


def estimate_frequent_keys(df: DataFrame, *keys: ColumnOrName) -> list[KeyCounts]:
    """Estimate row counts for the frequent values of each key in a single pass.

    The estimates come from a random sample. They affect only partitioning, never the join result.
    """
    key_counts: list[KeyCounts] = [{} for _ in keys]
    keys_df = df.select(
        *(as_column(key).alias(f"key_{index}") for index, key in enumerate(keys))
    )
    if not keys or can_broadcast(keys_df):
        return key_counts
    sample_df = keys_df.sample(SAMPLE_FRACTION, seed=1).withColumn(
        "index", explode(lit(list(range(len(keys)))))
    )
    key_exprs = {
        name: when(col("index") == index, _to_atomic_key(keys_df, name))
        for index, name in enumerate(keys_df.columns)
    }
    counts_df = (
        sample_df.withColumns(key_exprs)
        .dropna("all", subset=keys_df.columns)
        .groupBy("index", *key_exprs)
        .count()
    )
    frequent_df = counts_df.filter(
        col("count") >= HOT_KEY_MIN_ROWS * MIN_KEY_FREQUENCY * SAMPLE_FRACTION
    )
    for index, *key_values, count in frequent_df.orderBy(desc("count")).take(
        MAX_HOT_KEYS * len(keys)
    ):
        key_counts[index][key_values[index]] = count / SAMPLE_FRACTION
    return key_counts


def is_null_or_hot_key(df: DataFrame, key: str, key_counts: KeyCounts) -> Column:
    """Return a predicate for keys that are null, or hot according to ``key_counts`` from ``estimate_frequent_keys``."""
    return isnull(key) | _is_key_in(df, key, _get_hot_keys(key_counts))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: JoinType = "inner",
    *,
    condition: Column | None = None,
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Join on ``key``, which must be the only column common to both sides. Null keys never match.

    The right side is broadcast if it fits the broadcast threshold; otherwise ``shuffle_join`` is used.
    ``condition`` is an additional join predicate. ``left_keys`` is a cheaper DataFrame to sample for
    the left side's hot keys, such as the table before earlier joins.
    """
    if how in ("semi", "anti") and condition is None:
        right = right.select(key)
    if can_broadcast(right):
        return broadcast_join(left, right, key, how, condition)
    left_counts = (
        None if left_keys is None else estimate_frequent_keys(left_keys, key)[0]
    )
    return shuffle_join(
        left, [right], key, how, condition=condition, left_counts=left_counts
    )


def broadcast_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: JoinType,
    condition: Column | None = None,
) -> DataFrame:
    """Join like ``skew_join``, broadcasting a right side that the caller has already measured to be small."""
    return _join(left, broadcast(right.filter(isnotnull(key))), [key], how, condition)


def shuffle_join(
    left: DataFrame,
    right_dfs: Sequence[DataFrame],
    key: str,
    how: JoinType = "inner",
    *,
    condition: Column | None = None,
    left_counts: KeyCounts | None = None,
    long_values: bool = False,
) -> DataFrame:
    """Join each of ``right_dfs`` on ``key`` in turn, without broadcasting and with one shuffle of the left side.

    A key that is hot on one side is salted there, and its rows on the other side are replicated to every
    salt bucket. Null keys are salted too. Pass ``left_counts`` to skip sampling the left side.
    Set ``long_values`` to rule out hash joins for tables whose size cannot be estimated from their column types.
    """
    needs_keys_only = how in ("semi", "anti") and condition is None
    # The right side can be salted only if a single salt bucket is enough to determine a left row's result.
    can_salt_right = how == "inner" or (how == "left" and condition is None)
    sides = [
        (left, left_counts),
        *((right, None if can_salt_right else {}) for right in right_dfs),
    ]
    left_counts, *right_counts = run_concurrently(
        left.sparkSession,
        lambda side: (
            estimate_frequent_keys(side[0], key)[0] if side[1] is None else side[1]
        ),
        sides,
    )
    fan_out_keys = {
        value
        for key_counts in right_counts
        for value in key_counts
        if value in left_counts
    }
    is_left_skewed = isnull(key) | _is_key_in(
        left, key, _get_hot_keys(left_counts) | fan_out_keys
    )
    joined_df = _salt_hot_rows(
        left, "_left_share", is_left_skewed, by_content=bool(fan_out_keys)
    )
    for right, key_counts in zip(right_dfs, right_counts):
        right = right.filter(isnotnull(key))
        can_hash_join = (can_salt_right or needs_keys_only) and not (
            long_values or _get_hot_keys(key_counts)
        )
        join_hint = _choose_join_hint(right) if can_hash_join else "merge"
        right = right.select(key).distinct() if needs_keys_only else right
        right = _replicate_hot_rows(
            right.hint(join_hint), "_left_share", is_left_skewed
        )
        if not _get_hot_keys(key_counts):
            joined_df = _join(joined_df, right, [key, "_left_share"], how, condition)
            continue
        is_right_hot = _is_key_in(right, key, _get_hot_keys(key_counts))
        right = _salt_hot_rows(
            right.withColumn("_matched", lit(True)),
            "_right_share",
            is_right_hot,
            by_content=True,
        )
        replicated_df = _replicate_hot_rows(joined_df, "_right_share", is_right_hot)
        joined_df = _join(
            replicated_df, right, [key, "_left_share", "_right_share"], how, condition
        )
        # A key that is hot on the right always has matches, so drop replicas that joined to an empty salt bucket.
        joined_df = joined_df.filter(isnotnull("_matched") | ~is_right_hot).drop(
            "_right_share", "_matched"
        )
    return joined_df.drop("_left_share")


def prepare_repeated_join(
    left: DataFrame, key: str, sized_like: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Choose a join strategy once and return a function that inner-joins ``left`` to a table, for iterative use.

    Each table must have unique keys and be no larger than ``sized_like``, whose size is known.
    """
    if can_broadcast(sized_like):
        return lambda right: left.join(broadcast(right), key)
    hot_keys = _get_hot_keys(estimate_frequent_keys(left, key)[0])
    join_hint = _choose_join_hint(sized_like)
    if not hot_keys:
        return lambda right: left.join(right.hint(join_hint), key)
    is_hot = _is_key_in(left, key, hot_keys)
    salted_df = _salt_hot_rows(left, "_share", is_hot, by_content=False)
    return lambda right: _join(
        salted_df,
        _replicate_hot_rows(right.hint(join_hint), "_share", is_hot),
        [key, "_share"],
    ).drop("_share")


def _choose_join_hint(right: DataFrame) -> str:
    """Choose a shuffled hash join if the right side's partitions are small, to avoid sorting the large left side.

    Without a hint, Spark would rely on compressed sizes and might broadcast either side.
    """
    return (
        "shuffle_hash"
        if can_broadcast(right, get_shuffle_partitions(right.sparkSession))
        else "merge"
    )


def _get_hot_keys(key_counts: KeyCounts) -> set[object]:
    return {
        value
        for value, row_count in key_counts.items()
        if row_count >= HOT_KEY_MIN_ROWS
    }


def _to_atomic_key(df: DataFrame, key: str) -> Column:
    return col(key) if isinstance(df.schema[key].dataType, AtomicType) else to_json(key)


def _is_key_in(df: DataFrame, key: str, values: Iterable[object]) -> Column:
    return (
        isnotnull(key) & _to_atomic_key(df, key).isin(sorted(values))
        if values
        else lit(False)
    )


def _salt_hot_rows(
    df: DataFrame, salt_col: str, is_hot: Column, by_content: bool
) -> DataFrame:
    """Assign each hot row to a salt bucket. Salting ``by_content`` reads every column."""
    return df.withColumn(
        salt_col,
        when(
            is_hot, compute_salt(get_salt_bucket_count(df), *df.columns * by_content)
        ).otherwise(0),
    )


def _replicate_hot_rows(df: DataFrame, salt_col: str, is_hot: Column) -> DataFrame:
    """Replicate each hot row to every salt bucket."""
    return df.withColumn(
        salt_col,
        explode(
            sequence(lit(0), when(is_hot, get_salt_bucket_count(df) - 1).otherwise(0))
        ),
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: JoinType = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on columns with the same name, preserving the left side's column order."""
    right_key_aliases = {key: f"_other{key}" for key in keys}
    join_conditions = [
        col(key) == col(alias) for key, alias in right_key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return left.join(
        right.withColumnsRenamed(right_key_aliases), join_conditions, how
    ).drop(*right_key_aliases.values())
