"""Estimate the price elasticity of demand for each product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from starloom.functions.text import normalize_for_comparison
from starloom.operators.rows import require_keys

# Values within this tolerance of zero are treated as floating-point noise.
ZERO_TOLERANCE = 1e-9


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def fit_elasticities(raw_sales: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(price) for each product where both vary.

    Uses raw source values, because a corrected price is itself derived from the quantity. The regressions
    are plain aggregates, so each task pre-aggregates its order lines to a few moments per product.
    """
    quantity = col("sls_quantity")
    price = col("sls_price")
    log_quantity = ln(quantity)
    log_price = ln(price)
    both_vary = (F.min(price) < F.max(price)) & (F.min(quantity) < F.max(quantity))
    return (
        require_keys(raw_sales, ["sls_prd_key"])
        .filter((quantity > 0) & (price > 0))
        .groupBy(normalize_for_comparison("sls_prd_key").alias("product_number"))
        .agg(
            count("*").alias("lines"),
            both_vary.alias("both_vary"),
            regr_slope(log_quantity, log_price).alias("elasticity"),
            regr_intercept(log_quantity, log_price).alias("intercept"),
            regr_r2(log_quantity, log_price).alias("r_squared"),
        )
        .filter((col("lines") >= min_lines) & col("both_vary"))
        .withColumns(
            {
                name: _snap_to_zero(col(name))
                for name in ("elasticity", "intercept", "r_squared")
            }
        )
        .drop("both_vary")
    )
