"""Approximate aggregates from sketches and samples whose size is independent of sales volume."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    row_number,
    trunc,
    when,
    xxhash64,
    year,
)

from starloom.functions.columns import fill_null, total
from starloom.functions.dates import month_start
from starloom.operators.rows import require_keys, union_all
from starloom.operators.skew import compute_salt

# 2^14 registers give a 16 KB sketch with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# A frequent-items sketch with n counters has a count error of at most 3.5 / n of the total row count.
COUNTERS_PER_HOT_KEY = 40

# Each task builds a sketch. Merge them in this many salted groups first, so no single task merges them all.
MERGE_GROUPS = 1_000


def build_monthly_sketches(lines: DataFrame) -> DataFrame:
    """Return the line count and HyperLogLog sketches of buyers and orders for each order month."""

    def build_sketch(column: str) -> Column:
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), HLL_LG_CONFIG_K
        )

    return (
        require_keys(lines, ["order_date"])
        .withColumn("share", compute_salt(MERGE_GROUPS))
        .groupBy(month_start("order_date").alias("order_month"), "share")
        .agg(
            count("*").alias("lines"),
            build_sketch("customer_id").alias("buyers"),
            build_sketch("order_number").alias("orders"),
        )
        .groupBy("order_month")
        .agg(
            F.sum("lines").alias("lines"),
            *(hll_union_agg(name).alias(name) for name in ("buyers", "orders")),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers and orders per month, per year and overall by merging monthly sketches."""

    def estimate_cardinality(sketch_col: str) -> Column:
        return fill_null(hll_sketch_estimate(hll_union_agg(sketch_col)), 0).alias(
            f"approx_{sketch_col}"
        )

    agg_exprs = [
        total("lines").alias("lines"),
        estimate_cardinality("buyers"),
        estimate_cardinality("orders"),
    ]
    period_estimates = [
        sketches.groupBy(
            lit(grain).alias("grain"), trunc("order_month", grain).alias("period_start")
        ).agg(*agg_exprs)
        for grain in ("month", "year")
    ]
    overall = sketches.agg(
        lit("all").alias("grain"),
        lit(None).cast("date").alias("period_start"),
        *agg_exprs,
    )
    return union_all([*period_estimates, overall])


def _aggregate_dated_orders(lines: DataFrame) -> DataFrame:
    return (
        require_keys(lines, ["order_number", "order_date"])
        .groupBy("order_number")
        .agg(
            F.min("order_date").alias("order_date"),
            count("*").alias("lines"),
            total("sales_amount").alias("value"),
        )
    )


def estimate_order_value_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each year's exact order count and approximate percentiles of order value."""
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return (
        _aggregate_dated_orders(lines)
        .groupBy(year("order_date").alias("order_year"))
        .agg(
            count("*").alias("orders"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, keys: Mapping[str, Column], min_share: float = 0.01
) -> DataFrame:
    """Find the values of each key that account for roughly ``min_share`` or more of all rows, using single-pass sketches.

    Every value at or above ``min_share`` is reported, and no value below half of it.
    """
    max_hot_keys = math.ceil(1 / min_share)
    top_k = lit(2 * max_hot_keys)
    num_counters = lit(COUNTERS_PER_HOT_KEY * max_hot_keys)

    def build_sketch(name: str) -> Column:
        return call_function(
            "approx_top_k_accumulate", keys[name].cast("string"), num_counters
        ).alias(name)

    def estimate_top_k(name: str) -> Column:
        merged = call_function("approx_top_k_combine", col(name), num_counters)
        return call_function("approx_top_k_estimate", merged, top_k).alias(name)

    salted_groups = df.withColumn("_share", compute_salt(MERGE_GROUPS)).groupBy(
        "_share"
    )
    sketches = salted_groups.agg(count("*").alias("all_rows"), *map(build_sketch, keys))
    summary = sketches.groupBy(lit("all")).agg(
        F.sum("all_rows").alias("all_rows"), *map(estimate_top_k, keys)
    )
    candidates = summary.unpivot("all_rows", list(keys), "column_name", "top").select(
        "*", inline("top")
    )
    return candidates.filter(
        isnotnull("item") & (col("count") >= col("all_rows") * (0.75 * min_share))
    ).select(
        "column_name",
        col("item").alias("key_value"),
        col("count").alias("approx_lines"),
    )


def sample_orders_by_month(
    lines: DataFrame, orders_per_month: int = 25, seed: int = 1
) -> DataFrame:
    """Sample whole orders uniformly within each month, with weights that scale up to the month's order count.

    The orders with the smallest order number hashes are selected. This is deterministic, and lets each
    task keep only its own smallest hashes before the shuffle.
    """
    orders = _aggregate_dated_orders(lines).select(
        "order_number", month_start("order_date").alias("order_month"), "lines"
    )
    hash_window = Window.partitionBy("order_month").orderBy(
        xxhash64(lit(seed), "order_number"), "order_number"
    )
    sampled = orders.withColumn("ticket", row_number().over(hash_window)).filter(
        col("ticket") <= orders_per_month
    )
    # Reading the same columns as the sample lets Spark reuse one aggregation of the lines for both.
    monthly_counts = orders.groupBy("order_month").agg(
        count_if(col("lines") > 0).alias("month_orders")
    )
    weight = col("month_orders") / least("month_orders", lit(orders_per_month))
    return sampled.join(monthly_counts, "order_month").select(
        *orders.columns, "month_orders", weight.alias("weight")
    )
