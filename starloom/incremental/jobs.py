"""Incremental jobs that read a snapshot and its change batches from ``data_dir``.

Jobs that maintain a table store it in ``warehouse``, or in a trial warehouse if none is given. When rerun
against the same warehouse, they apply only new batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.incremental import history
from starloom.incremental.customers import (
    CurrentCustomers,
    CustomerKeys,
    PlaceholderCustomers,
    unknown_buyers,
)
from starloom.incremental.orders import OrderLines
from starloom.incremental.products import ProductVersions, dimension_changes
from starloom.plans import silver
from starloom.plans.layers import open_layers
from starloom.sources.schemas import (
    CATEGORIES,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    PRODUCT_CHANGES,
    PRODUCTS,
    SALES,
    SALES_CHANGES,
)
from starloom.sources.tables import read_table
from starloom.sources.warehouse import Warehouse


def _read(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def upsert_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each batch into the cleansed customers, without letting stale records overwrite newer ones."""
    table = CurrentCustomers(warehouse or Warehouse.trial(spark))
    return table.catch_up(*_read(spark, data_dir, CUSTOMERS, CUSTOMER_CHANGES))


def merge_product_versions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge new, backdated and corrected product versions, and close the affected validity intervals."""
    table = ProductVersions(warehouse or Warehouse.trial(spark))
    return table.catch_up(*_read(spark, data_dir, PRODUCTS, PRODUCT_CHANGES))


def merge_corrected_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert new and corrected orders, rewriting only the affected monthly partitions."""
    table = OrderLines(warehouse or Warehouse.trial(spark))
    return table.catch_up(*_read(spark, data_dir, SALES, SALES_CHANGES))


def stable_customer_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Assign customer surrogate keys that are stable across loads."""
    table = CustomerKeys(warehouse or Warehouse.trial(spark))
    return table.catch_up(*_read(spark, data_dir, CUSTOMERS, CUSTOMER_CHANGES))


def late_customer_backfill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create placeholder rows for late-arriving customers and backfill them when their records arrive."""
    sales, records, changes = _read(spark, data_dir, SALES, CUSTOMERS, CUSTOMER_CHANGES)
    table = PlaceholderCustomers(warehouse or Warehouse.trial(spark))
    return table.catch_up(unknown_buyers(silver.sales(sales), records), changes)


def dim_products_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deletes and inserts needed to sync a copy of the product dimension with the change batches."""
    return dimension_changes(
        *_read(spark, data_dir, PRODUCTS, PRODUCT_CHANGES, CATEGORIES)
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer from the snapshot and all change batches."""
    snapshot, changes = _read(spark, data_dir, CUSTOMERS, CUSTOMER_CHANGES)
    return history.build_customer_versions(
        snapshot.unionByName(changes.drop("batch_no"))
    )


def sales_as_of_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with the product version, cost and margin as of its order date."""
    layers = open_layers(spark, data_dir)
    return history.join_historical_costs(layers.silver(SALES), layers.bronze(PRODUCTS))
