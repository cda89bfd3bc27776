"""Profiling of the raw tables before cleansing: column statistics and business key violations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, length, lit, when

from starloom.functions.columns import total
from starloom.functions.text import has_padding, normalize_for_comparison
from starloom.operators.rows import union_all
from starloom.plans import silver
from starloom.plans.layers import Layers
from starloom.sources.schemas import CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS
from starloom.sources.tables import from_records


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for every column.

    String columns also get a padded value count and maximum length; other types get a minimum and maximum.

    Value counts for all columns of the same type are computed in one aggregation. All other statistics
    are derived from those counts, so a frequent value is evaluated only once.
    """
    columns_by_type: dict[str, dict[str, list[str]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for table, df in tables.items():
        for column, dtype in df.dtypes:
            columns_by_type[dtype][table].append(column)
    return union_all(
        _summarise(_count_values(tables, columns_by_table), dtype)
        for dtype, columns_by_table in columns_by_type.items()
    )


def _count_values(
    tables: Mapping[str, DataFrame], columns_by_table: Mapping[str, list[str]]
) -> DataFrame:
    unpivoted_df = union_all(
        tables[table]
        .withColumn("table_name", lit(table))
        .unpivot("table_name", names, "column_name", "value")
        for table, names in columns_by_table.items()
    )
    counts_df = unpivoted_df.groupBy("table_name", "column_name", "value").agg(
        count("*").alias("rows")
    )
    # Add a placeholder row per column so the columns of an empty table still appear in the profile.
    placeholder_records = [
        {"table_name": table, "column_name": name}
        for table, names in columns_by_table.items()
        for name in names
    ]
    placeholders_df = from_records(
        unpivoted_df.sparkSession,
        placeholder_records,
        "table_name string, column_name string",
    )
    return counts_df.unionByName(placeholders_df, allowMissingColumns=True)


def _summarise(counts_df: DataFrame, dtype: str) -> DataFrame:
    value = col("value")
    frequency = col("rows")
    null_literal = lit(None)
    if dtype == "string":
        padded_count = total(when(has_padding(value, "both"), frequency))
        max_length = F.max(length(value))
        min_value = max_value = null_literal
    else:
        display_value = value.cast("date") if dtype.startswith("timestamp") else value
        padded_count = max_length = null_literal
        min_value = F.min(display_value)
        max_value = F.max(display_value)
    return counts_df.groupBy("table_name", "column_name").agg(
        total(frequency).alias("row_count"),
        total(when(value.isNull(), frequency)).alias("null_count"),
        count(value).alias("distinct_count"),
        padded_count.cast("bigint").alias("padded_count"),
        max_length.cast("int").alias("max_length"),
        min_value.cast("string").alias("min_value"),
        max_value.cast("string").alias("max_value"),
    )


def find_key_conflicts(df: DataFrame, key: Column) -> DataFrame:
    """Find null and duplicate keys, with the total and distinct row count for each."""
    row_counts_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts_df = row_counts_df.groupBy(key.alias("key_value")).agg(
        F.sum("_copies").alias("duplicate_count"), count("*").alias("distinct_rows")
    )
    return key_counts_df.filter(isnull("key_value") | (col("duplicate_count") > 1))


def find_raw_key_conflicts(layers: Layers) -> DataFrame:
    """Find null and duplicate business keys in the raw customer and lookup tables, normalized as in the joins."""
    keys_by_table = {
        CUSTOMERS: col("cst_id").cast("string"),
        DEMOGRAPHICS: normalize_for_comparison(silver.normalize_demographics_id()),
        LOCATIONS: normalize_for_comparison(silver.normalize_location_id()),
        CATEGORIES: normalize_for_comparison("id"),
    }
    return union_all(
        find_key_conflicts(layers.bronze(table), key).select(
            lit(table).alias("table_name"), "*"
        )
        for table, key in keys_by_table.items()
    )
