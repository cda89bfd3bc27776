"""Historical views: SCD Type 2 customer versions and point-in-time joins of sales to product versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, date_sub, lag, lead, row_number, struct

from starloom.functions.columns import fill_null
from starloom.functions.dates import as_date
from starloom.functions.text import normalize_for_comparison
from starloom.operators.joins import Lookup, enrich_as_of
from starloom.operators.rows import require_keys
from starloom.operators.versions import latest
from starloom.plans import silver
from starloom.plans.silver import CUSTOMER_ATTRIBUTES


def build_customer_versions(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 version for each raw record that changes a customer, with contiguous validity intervals.

    Records are first deduplicated per customer and day, so each window partition has at most one row per date.
    """
    dedup_keys = ["cst_id", "cst_create_date"]
    daily_records = silver.standardise_customers(
        latest(require_keys(records, dedup_keys), dedup_keys, [], CUSTOMER_ATTRIBUTES)
    )
    window = Window.partitionBy("cst_id").orderBy("cst_create_date")
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    changes = daily_records.withColumn(
        "is_change", ~attributes.eqNullSafe(lag(attributes).over(window))
    ).filter("is_change")
    return changes.select(
        "cst_id",
        row_number().over(window).alias("version_no"),
        *CUSTOMER_ATTRIBUTES,
        col("cst_create_date").alias("valid_from"),
        date_sub(lead("cst_create_date").over(window), 1).alias("valid_to"),
    )


def join_historical_costs(sales: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Join each cleansed order line to the product version effective on its order date and compute its margin."""
    versions = raw_products.withColumns(
        {
            "product": normalize_for_comparison(silver.product_number()),
            "version_start": as_date("prd_start_dt"),
        }
    )
    latest_per_day = latest(
        versions,
        ["product", "version_start"],
        ["prd_start_dt", "prd_id", "prd_cost"],
        [],
    )
    columns = ["prd_id", "version_start", fill_null("prd_cost", 0).alias("unit_cost")]
    version_lookup = Lookup(
        latest_per_day, normalize_for_comparison("sls_prd_key"), "product", columns
    )
    return enrich_as_of(sales, version_lookup, "sls_order_dt", "version_start").select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_quantity",
        col("sls_order_dt").alias("order_date"),
        "prd_id",
        "version_start",
        "unit_cost",
        col("sls_sales").alias("sales_amount"),
        (
            col("sls_sales") - col("sls_quantity").cast("bigint") * col("unit_cost")
        ).alias("margin"),
    )
