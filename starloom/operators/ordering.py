"""Row numbers, running totals and ranks over a whole table, without sorting it in one task.

Rows are range-partitioned by the sort order and stored once, which fixes the ranges even if an
executor is lost later. Each range is then handled by itself and shifted by the ranges before it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from starloom.functions.columns import ColumnOrName, as_column, fill_null
from starloom.operators.skew import skew_join
from starloom.sources.scratch import stage

# ``monotonically_increasing_id`` stores the row position in this many low bits, and the partition ID above them.
_POSITION_BITS = 33


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's partition ID (``_range``) and its ``_position`` within it. Ties can span multiple partitions."""
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(*df.columns, monotonically_increasing_id().alias("_id"))
    )
    return stage(sorted_df).select(
        *df.columns,
        shiftright("_id", _POSITION_BITS).cast("int").alias("_range"),
        col("_id").bitwiseAND((1 << _POSITION_BITS) - 1).alias("_position"),
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Prepend a column of consecutive 64-bit row numbers from 1 to N."""
    partitioned_df = _range_partition_and_sort(df, order_by)
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=1,
        )
    )
    partition_offset = get(
        from_json(lit(json.dumps(offsets)), "array<bigint>"), col("_range")
    )
    return partitioned_df.select(
        (partition_offset + col("_position")).alias(output_col), *df.columns
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    totals: dict[str, ColumnOrName],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each entry in ``totals``.

    Sums restart for each group, and null keys form their own group. Groups can be arbitrarily large.
    """
    values = {name: fill_null(as_column(value), 0) for name, value in totals.items()}
    partitioned_df = _range_partition_and_sort(
        df.withColumns(values), [*group_by, *order_by]
    )
    partitioned_df = partitioned_df.withColumn(
        "_group", struct(*group_by) if group_by else lit(0)
    )
    # This window processes one row per range partition, regardless of data volume.
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = partitioned_df.groupBy("_group", "_range").agg(
        *(
            fill_null(F.sum(F.sum(name)).over(offset_window), 0).alias(
                f"_before_{name}"
            )
            for name in totals
        )
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals_df = partitioned_df.withColumns(
        {name: F.sum(name).over(running_window) for name in totals}
    )
    return local_totals_df.join(offsets_df, ["_group", "_range"]).select(
        *df.columns,
        *((col(name) + col(f"_before_{name}")).alias(name) for name in totals),
    )


def with_descending_rank(
    df: DataFrame, group_by: ColumnOrName, value_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank within its group: 1 plus the number of rows with a greater value, so ties share a rank."""
    keyed_df = df.withColumn(
        "_tie",
        struct(as_column(group_by).alias("peers"), col(value_col).alias("value")),
    )
    tie_counts_df = (
        keyed_df.groupBy("_tie")
        .agg(count("*").alias("_rows"))
        .select("*", "_tie.peers", "_tie.value")
    )
    cumulative_df = with_running_totals(
        tie_counts_df, [desc("value")], {"_reached": "_rows"}, ["peers"]
    )
    ranks_df = cumulative_df.select(
        "_tie", (col("_reached") - col("_rows") + 1).alias(output_col)
    )
    return skew_join(keyed_df, ranks_df, "_tie").drop("_tie")
