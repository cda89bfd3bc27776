"""Operators that deduplicate versioned records and compute their validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc_nulls_last,
    isnull,
    lead,
    row_number,
    when,
)

from starloom.functions.columns import ColumnOrName
from starloom.functions.dates import as_date
from starloom.operators.skew import compute_salt, get_salt_bucket_count


def latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tiebreakers: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values. Nulls rank lowest.

    Ties are resolved by ``tiebreakers``, ascending with nulls first. These default to all other
    columns, so the result never depends on row order. Spark keeps the top row per key in each task
    before the shuffle, so hot keys do not cause skew.
    """
    if tiebreakers is None:
        tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    rank_window = Window.partitionBy(*keys).orderBy(
        *(desc_nulls_last(name) for name in order_by), *tiebreakers
    )
    return (
        df.withColumn("_rank", row_number().over(rank_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def close_intervals(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    start_col: str,
    tiebreakers: Sequence[str],
    end_col: str,
) -> DataFrame:
    """Set ``end_col`` to the day before the key's next version starts, or null if there is no such day.

    Versions are ordered by ``start_col`` and ``tiebreakers``, ascending with nulls first. A single window per
    key would sort a hot key in one task, so two are used. The first is partitioned by key, day and salt, and
    resolves every version that has a successor in that partition. Only the last version of each partition
    is compared across days in the second, so its size is bounded by the number of days and salt buckets.
    """
    start_date = as_date(start_col)
    salt = col("_salt")
    is_unresolved = col("_unsettled")
    same_day_window = Window.partitionBy(*keys, start_date, salt).orderBy(
        start_col, *tiebreakers
    )
    resolved_salt = when(~is_unresolved, F.hash(start_date, salt))
    cross_day_window = Window.partitionBy(*keys, resolved_salt).orderBy(
        start_col, *tiebreakers
    )
    next_start = when(is_unresolved, lead(start_date).over(cross_day_window)).otherwise(
        start_date
    )
    return (
        df.withColumn("_salt", compute_salt(get_salt_bucket_count(df)))
        .withColumn("_unsettled", isnull(lead(salt).over(same_day_window)))
        .withColumn(end_col, date_sub(next_start, 1))
        .drop("_salt", "_unsettled")
    )


def filter_current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Return the versions whose validity interval is still open."""
    return df.filter(isnull(end_col))
