"""Shared view of cleansed order lines for reports that need no dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.text import normalize_for_comparison
from starloom.operators.rows import project, require_keys
from starloom.plans.gold import LINE_COLUMNS
from starloom.plans.layers import open_layers
from starloom.sources.schemas import SALES


def to_order_lines(sales: DataFrame) -> DataFrame:
    """Rename cleansed sales columns to their business names, and normalize order and product numbers."""
    keys = {
        "order_number": normalize_for_comparison("sls_ord_num"),
        "product_number": normalize_for_comparison("sls_prd_key"),
        "customer_id": "sls_cust_id",
    }
    return project(sales, LINE_COLUMNS | keys)


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleansed order lines from a warehouse or a directory of raw tables."""
    return to_order_lines(open_layers(spark, data_dir).silver(SALES))


def filter_known_purchases(lines: DataFrame) -> DataFrame:
    """Keep order lines with a non-null customer ID and order date."""
    return require_keys(lines, ["customer_id", "order_date"])
