"""Operators that select, rename and filter without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, trim

from starloom.functions.columns import ColumnOrName, any_of, as_column
from starloom.functions.dates import timestamp_ntz_literal
from starloom.sources.schemas import LOAD_TIMESTAMP_COLUMN


def project(df: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select and alias columns or expressions in the given order."""
    return df.select(
        *(as_column(source).alias(name) for name, source in columns.items())
    )


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.filter(~any_of(isnull(key) for key in keys))


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces from string columns."""
    return df.withColumns({name: trim(name) for name in columns})


def add_load_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    """Append the load timestamp column."""
    return df.withColumn(LOAD_TIMESTAMP_COLUMN, timestamp_ntz_literal(run_time))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
