"""Generic data-quality checks. Each returns its violations, so an empty result means the check passes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, nullif
from pyspark.sql.types import IntegralType

from starloom.functions.columns import (
    ColumnOrName,
    any_of,
    as_column,
    with_pushdown_barrier,
)
from starloom.functions.dates import has_date_length
from starloom.functions.measures import is_inconsistent
from starloom.functions.text import has_padding, normalize_for_comparison
from starloom.operators.joins import Lookup, enrich
from starloom.operators.ordering import with_row_number
from starloom.operators.skew import skew_join
from starloom.session import run_concurrently
from starloom.sources.scratch import stage


def _comparison_keys(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return the columns with strings normalized to match the source systems' comparison rules."""
    dtypes = dict(df.dtypes)
    return [
        normalize_for_comparison(name) if dtypes[name] == "string" else col(name)
        for name in columns
    ]


def count_distinct_values(
    df: DataFrame, columns: Sequence[str], count_col: str = "row_count"
) -> DataFrame:
    """Count the rows for each distinct combination of ``columns``, treating null as a value.

    Strings that differ only in case or trailing spaces are grouped together and reported as their minimum.
    """
    raw_counts_df = df.groupBy(*columns).agg(count("*").alias(count_col))
    if all(dtype != "string" for _, dtype in raw_counts_df.dtypes):
        return raw_counts_df
    keys = [
        key.alias(f"_{name}")
        for key, name in zip(_comparison_keys(df, columns), columns)
    ]
    merged_df = raw_counts_df.groupBy(*keys).agg(
        *(F.min(name).alias(name) for name in columns),
        F.sum(count_col).alias(count_col),
    )
    return merged_df.select(*columns, count_col)


def find_key_violations(
    df: DataFrame, keys: Sequence[str], flag_null: bool = True
) -> DataFrame:
    """Return duplicate keys, and optionally null keys, with their ``duplicate_count``."""
    violation_conditions = [
        col("duplicate_count") > 1,
        *(isnull(key) for key in keys if flag_null),
    ]
    return count_distinct_values(df, keys, "duplicate_count").filter(
        any_of(violation_conditions)
    )


def find_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return rows whose non-null key occurs more than once."""
    keyed_df = df.withColumn("_key", _comparison_keys(df, [key])[0])
    return skew_join(
        keyed_df, keyed_df.groupBy("_key").count().filter("count > 1"), "_key", "semi"
    ).drop("_key")


def with_sort_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``sort_position``, ascending with nulls first, so the order can be restored after writing."""
    return with_row_number(df, _comparison_keys(df, columns), "sort_position")


def find_padded_rows(
    df: DataFrame, columns: Sequence[str], sides: Literal["leading", "both"] = "leading"
) -> DataFrame:
    """Return rows in which any of the string columns is padded with spaces."""
    return df.filter(any_of(has_padding(name, sides) for name in columns))


def find_out_of_range_rows(
    df: DataFrame,
    column: str,
    low: object = None,
    high: object = None,
    flag_null: bool = False,
) -> DataFrame:
    """Return rows whose value lies outside the inclusive bounds. A bound of ``None`` means unbounded."""
    value = col(column)
    return df.filter(
        (value < lit(low)) | (value > lit(high)) | (value.isNull() & lit(flag_null))
    )


def is_misordered(pairs: Sequence[tuple[ColumnOrName, ColumnOrName]]) -> Column:
    """Check whether any ``(earlier, later)`` pair is out of order. Equal and null values are not flagged."""
    return any_of(as_column(earlier) > as_column(later) for earlier, later in pairs)


def find_misordered_rows(
    df: DataFrame, pairs: Sequence[tuple[ColumnOrName, ColumnOrName]]
) -> DataFrame:
    """Return rows in which any ``(earlier, later)`` pair is out of order."""
    return (
        df.withColumn("_reversed", with_pushdown_barrier(is_misordered(pairs)))
        .filter("_reversed")
        .drop("_reversed")
    )


def is_invalid_int_date(column: str, low: int, high: int) -> Column:
    """Check whether a yyyymmdd integer has the wrong length or is out of bounds. Calendar validity is not checked."""
    return ~(col(column).between(max(low, 1), high) & has_date_length(column))


def find_invalid_int_dates(
    df: DataFrame, column: str, low: int, high: int
) -> DataFrame:
    """Return the malformed or out-of-bounds values of an integer date column, with 0 reported as null."""
    return df.filter(is_invalid_int_date(column, low, high)).select(
        nullif(column, lit(0)).alias(column)
    )


def find_inconsistent_amounts(
    df: DataFrame, amount_col: str, quantity_col: str, price_col: str
) -> DataFrame:
    """Return rows whose amount is not a positive quantity times a positive price."""
    return df.filter(is_inconsistent(amount_col, quantity_col, price_col))


def find_orphans(fact_df: DataFrame, *dimensions: Lookup) -> DataFrame:
    """Return fact rows that fail to match at least one dimension, enriched with the dimensions they do match.

    Facts are first checked against the keys alone, so only the few orphans are joined to the wide dimension
    rows. Contiguous keys, as surrogate keys should be, need only a range check instead of a join.
    """
    key_ranges = run_concurrently(
        fact_df.sparkSession, _get_contiguous_key_range, dimensions
    )
    existence_lookups, match_conditions = [], []
    for index, (dimension, bounds) in enumerate(zip(dimensions, key_ranges)):
        if bounds:
            match_conditions.append(as_column(dimension.row_key).between(*bounds))
        else:
            existence_lookups.append(
                make_existence_lookup(dimension, f"_reaches_{index}")
            )
            match_conditions.append(col(f"_reaches_{index}"))
    orphans_df = (
        enrich(fact_df, *existence_lookups)
        .filter(any_of(matched.isNull() | ~matched for matched in match_conditions))
        .select(fact_df.columns)
    )
    return enrich(
        stage(orphans_df), *(dimension for dimension in dimensions if dimension.columns)
    )


def _get_contiguous_key_range(lookup: Lookup) -> tuple[int, int] | None:
    """Return the minimum and maximum key if the keys are contiguous integers, otherwise ``None``."""
    keys_df = lookup.table.select(as_column(lookup.table_key).alias("key"))
    if not isinstance(keys_df.schema["key"].dataType, IntegralType):
        return None
    min_key, max_key, num_keys = keys_df.agg(
        F.min("key"), F.max("key"), count_distinct("key")
    ).first()
    return (
        (min_key, max_key) if num_keys and max_key - min_key + 1 == num_keys else None
    )


def make_existence_lookup(lookup: Lookup, flag_col: str) -> Lookup:
    """Build a lookup that adds only ``flag_col``, true if the key exists and null otherwise, without duplicating rows."""
    keys_df = lookup.table.select(
        as_column(lookup.table_key).alias("_known")
    ).distinct()
    return replace(
        lookup, table=keys_df, table_key="_known", columns=[lit(True).alias(flag_col)]
    )
