"""Lookup joins that enrich a DataFrame with columns from related tables, by key or as of a date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from math import ceil, prod
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    try_element_at,
)

from starloom.functions.columns import ColumnOrName, as_column, integer_divide
from starloom.operators.packed import PartitionedLookups, can_pack, packed_left_join
from starloom.operators.skew import (
    KeyCounts,
    broadcast_join,
    can_broadcast,
    estimate_frequent_keys,
    shuffle_join,
    skew_join,
)
from starloom.sources.sizes import count_parquet_rows

# Number of consecutive versions of a key collected into one row for an as-of join.
VERSIONS_PER_PAGE = 32

# Minimum row count at which packing is worthwhile, then the approximate limits on input and lookup rows per bucket.
MIN_PACKED_ROWS = 400_000
BUCKET_ROWS = 4_000_000
BUCKET_TABLE_ROWS = 250_000
# Row limit multiplier for tables that map each key to one integer (e.g. a surrogate key), which need less memory.
KEY_MAP_DENSITY = 4


@dataclass(frozen=True)
class Lookup:
    """A lookup join that adds ``columns`` from ``table`` where its ``table_key`` equals the input's ``row_key``."""

    table: DataFrame
    row_key: ColumnOrName
    table_key: ColumnOrName
    columns: Sequence[ColumnOrName] = ()


def enrich(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join each lookup. Unmatched rows get nulls, and rows with multiple matches are duplicated.

    Hot keys are detected in a single pass over the input for all tables that are too large to broadcast.
    Consecutive lookups against such tables share a shuffle if they have the same join key.
    """
    tables = [
        lookup.table.select(as_column(lookup.table_key).alias("_key"), *lookup.columns)
        for lookup in lookups
    ]
    row_keys = {
        str(as_column(lookup.row_key)): as_column(lookup.row_key) for lookup in lookups
    }
    join_steps = [
        (str(as_column(lookup.row_key)), can_broadcast(table), table)
        for lookup, table in zip(lookups, tables)
    ]
    shuffle_keys = sorted(
        {name for name, is_broadcastable, _ in join_steps if not is_broadcastable}
    )
    key_counts = dict(
        zip(
            shuffle_keys,
            estimate_frequent_keys(rows, *(row_keys[name] for name in shuffle_keys)),
        )
    )
    for (name, is_broadcastable), group in groupby(join_steps, itemgetter(0, 1)):
        rows, tables = rows.select("*", row_keys[name].alias("_key")), [
            table for _, _, table in group
        ]
        if is_broadcastable:
            rows = reduce(partial(broadcast_join, key="_key", how="left"), tables, rows)
        else:
            rows = shuffle_join(
                rows, tables, "_key", "left", left_counts=key_counts[name]
            )
        rows = rows.drop("_key")
    return rows


def enrich_stored(
    rows: DataFrame, *lookups: Lookup, spent: Sequence[str | None] = ()
) -> DataFrame:
    """Enrich a large stored table like ``enrich``, packing rows into compressed blocks to reduce shuffle size.

    Spark cannot prune columns from packed rows, so select the required columns first. ``spent`` lists, for each
    lookup, a column to drop once the join key has been derived from it. A lookup table with frequent keys of its
    own is not packed, because those keys need salting. Consecutive packed lookups share a shuffle when it is cheaper.
    """
    tables = [
        lookup.table.select(as_column(lookup.table_key).alias("_key"), *lookup.columns)
        for lookup in lookups
    ]
    large_table_indices = [
        index for index, table in enumerate(tables) if not can_broadcast(table)
    ]
    if (
        not large_table_indices
        or (row_count := count_parquet_rows(rows)) < MIN_PACKED_ROWS
    ):
        return enrich(rows, *lookups).drop(*filter(None, spent))
    lookup_groups = groupby(lookups, lambda lookup: str(as_column(lookup.row_key)))
    keys = [
        f"_key_{group_index}"
        for group_index, (_, group) in enumerate(lookup_groups)
        for _ in group
    ]
    shuffle_keys = {
        keys[index]: lookups[index].row_key for index in large_table_indices
    }
    key_counts = dict(
        zip(shuffle_keys, estimate_frequent_keys(rows, *shuffle_keys.values()))
    )
    pending_tables = {}
    for index, (lookup, table, key) in enumerate(zip(lookups, tables, keys)):
        table, row_key = table.withColumnRenamed("_key", key), {
            key: as_column(lookup.row_key)
        }
        should_pack = (
            index in large_table_indices
            and can_pack(rows.withColumns(row_key), table, key)
            and not estimate_frequent_keys(table, key)[0]
        )
        if not should_pack:
            rows = _enrich_packed(rows, row_count, pending_tables, key_counts)
            pending_tables = {}
        rows = rows.withColumns(row_key).drop(*filter(None, spent[index : index + 1]))
        if should_pack:
            pending_tables.setdefault(key, []).append(table)
        elif index in large_table_indices:
            rows = shuffle_join(
                rows, [table], key, "left", left_counts=key_counts[key]
            ).drop(key)
        else:
            rows = broadcast_join(rows, table, key, "left").drop(key)
    return _enrich_packed(rows, row_count, pending_tables, key_counts)


def _enrich_packed(
    rows: DataFrame,
    row_count: int,
    tables: dict[str, list[DataFrame]],
    key_counts: dict[str, KeyCounts],
) -> DataFrame:
    """Left-join ``rows`` to the ``tables`` for each join key. ``key_counts`` holds the input's frequent keys.

    In a combined shuffle, each table is replicated for every shard of the other keys. If the replicated rows would
    exceed the input's ``row_count``, each key is shuffled separately to keep shuffle size proportional to the input.
    """
    if not tables:
        return rows
    table_sizes, shard_counts = map(
        list, zip(*map(_count_rows_and_shares, tables.values(), tables))
    )
    min_buckets = max(
        rows.sparkSession.sparkContext.defaultParallelism, row_count // BUCKET_ROWS + 1
    )
    largest_index = table_sizes.index(max(table_sizes))
    shard_counts[largest_index] = max(
        shard_counts[largest_index],
        ceil(min_buckets * shard_counts[largest_index] / prod(shard_counts)),
    )
    if (
        sum(
            size * (prod(shard_counts) // num_shards - 1)
            for size, num_shards in zip(table_sizes, shard_counts)
        )
        > row_count
    ):
        return reduce(
            lambda acc, key: _enrich_packed(
                acc, row_count, {key: tables[key]}, key_counts
            ),
            tables,
            rows,
        )
    partitioned_lookups = [
        PartitionedLookups(tables[key], key, num_shards, key_counts[key])
        for key, num_shards in zip(tables, shard_counts)
    ]
    return packed_left_join(rows, partitioned_lookups)


def _count_rows_and_shares(tables: Sequence[DataFrame], key: str) -> tuple[int, int]:
    """Return the total row count and the minimum shard count at which one shard of every table fits in a task."""
    row_counts = [count_parquet_rows(table) for table in tables]
    return (
        sum(row_counts),
        int(
            sum(
                row_count / _rows_per_share(table, key)
                for row_count, table in zip(row_counts, tables)
            )
        )
        + 1,
    )


def _rows_per_share(table: DataFrame, key: str) -> int:
    is_key_map = [dtype for name, dtype in table.dtypes if name != key] in (
        ["int"],
        ["bigint"],
    )
    return BUCKET_TABLE_ROWS * (KEY_MAP_DENSITY if is_key_map else 1)


def enrich_as_of(
    rows: DataFrame, lookup: Lookup, as_of_col: str, valid_from_col: str
) -> DataFrame:
    """Add the columns of the latest version effective on or before ``as_of_col``, or nulls if there is none.

    The lookup table must have one row per key and ``valid_from_col`` date. A plain range join would
    compare each row with its key's entire history. Instead, the history is split into pages of consecutive
    versions: the join selects the page that covers the date, and only that page is searched.
    """
    start = col("_start")
    versions_df = lookup.table.filter(isnotnull(valid_from_col)).select(
        as_column(lookup.table_key).alias("_key"),
        col(valid_from_col).alias("_start"),
        struct(*lookup.columns).alias("_value"),
    )
    history_window = Window.partitionBy("_key").orderBy(start)
    pages_df = (
        versions_df.withColumn(
            "_page",
            integer_divide(row_number().over(history_window) - 1, VERSIONS_PER_PAGE),
        )
        .groupBy("_key", "_page")
        .agg(
            F.min(start).alias("_start"),
            sort_array(collect_list(struct(start, "_value"))).alias("_versions"),
        )
        .select(
            "_key",
            start,
            "_versions",
            lead(start).over(history_window).alias("_next_page"),
        )
    )
    page_covers_date = (start <= col(as_of_col)) & (
        isnull("_next_page") | (col(as_of_col) < col("_next_page"))
    )
    joined_df = skew_join(
        rows.withColumn("_key", as_column(lookup.row_key)),
        pages_df,
        "_key",
        "left",
        condition=page_covers_date,
    )
    effective_version = try_element_at(
        F.filter("_versions", lambda version: version["_start"] <= col(as_of_col)),
        lit(-1),
    )
    return joined_df.withColumn("_value", effective_version["_value"]).select(
        *rows.columns, "_value.*"
    )
