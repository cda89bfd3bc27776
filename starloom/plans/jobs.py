"""Jobs that load the warehouse's layers.

Each job reads the source tables in ``data_dir`` and writes its result to ``warehouse``. If no warehouse is
given, it does a trial run against a temporary one that lasts only as long as the Spark application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.clock import YEAR_END_CLOSE, Clock
from starloom.operators.rows import project
from starloom.plans import bronze, build, silver, strict
from starloom.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, Star
from starloom.plans.layers import open_layers
from starloom.plans.loads import Load, read_audit_log
from starloom.plans.silver import Rules
from starloom.sources import schemas
from starloom.sources.extracts import restore_delivery_to_scratch
from starloom.sources.tables import read_table
from starloom.sources.warehouse import Warehouse


def load_bronze(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Load an archived delivery into the six bronze tables, quarantine invalid lines and report on each table."""
    delivery_dir = restore_delivery_to_scratch(
        spark, data_dir, *schemas.EXTRACT_SCHEMAS
    )
    audit_df = build.refresh_bronze(
        warehouse or Warehouse.trial(spark), delivery_dir, clock
    )
    return audit_df.filter(col("layer") == "bronze").select(
        "table_name",
        col("rows_written").alias("rows_loaded"),
        "rows_rejected",
        "status",
        "seconds",
    )


def bronze_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine and return the lines of an archived delivery that cannot be loaded, with the rejection reason."""
    rejected_df = bronze.get_rejected_lines(
        read_table(spark, data_dir, schemas.ARCHIVED_LINES)
    )
    return (warehouse or Warehouse.trial(spark)).refresh(
        bronze.REJECTED_LINES, rejected_df
    )


def bronze_sales_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Ingest only the sales files of an archived delivery, without cleansing, and return the bronze table."""
    warehouse = warehouse or Warehouse.trial(spark)
    with Load(warehouse, "bronze_sales_ingest", clock) as load:
        bronze.store_raw_table(
            load,
            restore_delivery_to_scratch(spark, data_dir, schemas.SALES),
            schemas.SALES,
        )
        bronze.write_quarantine(load)
    return warehouse.table(f"bronze.{schemas.SALES}")


def _refresh_silver_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    warehouse: Warehouse | None,
    clock: Clock,
) -> DataFrame:
    cleansed_df = silver.cleanse(
        table, open_layers(spark, data_dir, clock).bronze(table), clock
    )
    return (warehouse or Warehouse.trial(spark)).refresh(f"silver.{table}", cleansed_df)


def silver_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Refresh the silver customers: keep the latest record per id, trim names and map codes to labels."""
    return _refresh_silver_table(spark, data_dir, schemas.CUSTOMERS, warehouse, clock)


def silver_products(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Refresh the silver product versions: split composite keys and rebuild validity intervals."""
    return _refresh_silver_table(spark, data_dir, schemas.PRODUCTS, warehouse, clock)


def silver_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Refresh the silver order lines: parse dates and correct invalid amounts and prices."""
    return _refresh_silver_table(spark, data_dir, schemas.SALES, warehouse, clock)


def silver_demographics(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Refresh the silver ERP demographics: strip id prefixes, clear future birth dates and standardize gender."""
    return _refresh_silver_table(
        spark, data_dir, schemas.DEMOGRAPHICS, warehouse, clock
    )


def silver_locations(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Refresh the silver ERP locations: remove hyphens from ids and standardize country names."""
    return _refresh_silver_table(spark, data_dir, schemas.LOCATIONS, warehouse, clock)


def silver_categories(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Refresh the silver copy of the ERP categories."""
    return _refresh_silver_table(spark, data_dir, schemas.CATEGORIES, warehouse, clock)


def load_silver(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
    rules: Rules = Rules(),
) -> DataFrame:
    """Refresh all six silver tables in one load and report on each table."""
    read_bronze = open_layers(spark, data_dir, clock).bronze
    audit_df = build.refresh_silver(
        warehouse or Warehouse.trial(spark), clock, read_bronze, rules
    )
    return audit_df.select(
        "table_name", "rows_read", "rows_written", "status", "error", "seconds"
    )


def load_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Refresh silver and gold, and return the stored audit log with its table-level and load-level rows."""
    warehouse = warehouse or Warehouse.trial(spark)
    build.run_silver_and_gold_load(
        Load(warehouse, build.REFINE_JOB, clock),
        open_layers(spark, data_dir, clock).bronze,
    )
    return read_audit_log(warehouse).select(
        "layer", "table_name", "rows_written", "status", "error", "seconds"
    )


def dim_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Publish the customer dimension: CRM customers with their ERP birth date, gender and country."""
    layers = open_layers(spark, data_dir, clock)
    return build.refresh_dimension(
        warehouse or Warehouse.trial(spark), layers, DIM_CUSTOMERS
    )


def dim_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the product dimension: the current product versions with their ERP category."""
    return build.refresh_dimension(
        warehouse or Warehouse.trial(spark), open_layers(spark, data_dir), DIM_PRODUCTS
    )


def fact_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Publish the sales fact table together with the two dimensions it references."""
    warehouse = warehouse or Warehouse.trial(spark)
    build.refresh_gold(warehouse, clock, open_layers(spark, data_dir, clock))
    return warehouse.table(f"gold.{FACT_SALES}")


def publish_gold(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Write silver, publish the star schema as three catalog views and join them into a denormalized sales table."""
    warehouse = warehouse or Warehouse.trial(spark)
    build.run_silver_and_gold_load(
        Load(warehouse, build.REFINE_JOB, clock),
        open_layers(spark, data_dir, clock).bronze,
    )
    star = Star(
        *(
            warehouse.view(f"gold.{name}")
            for name in (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES)
        )
    )
    customer_columns = ["customer_id", "country", "gender"]
    product_columns = [
        "product_number",
        "category",
        "subcategory",
        "product_line",
        "cost",
    ]
    return star.flat(customer_columns, product_columns).select(
        "order_number",
        "order_date",
        *customer_columns,
        *product_columns,
        "sales_amount",
        "quantity",
        "price",
    )


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
    rules: Rules = Rules(),
) -> DataFrame:
    """Build every layer from an archived delivery, run all data quality checks and summarize each table and check."""
    delivery_dir = restore_delivery_to_scratch(
        spark, data_dir, *schemas.EXTRACT_SCHEMAS
    )
    return build.build(
        Load(warehouse or Warehouse.trial(spark), build.BUILD_JOB, clock),
        delivery_dir,
        rules=rules,
    )


def resume_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Build silver and gold in two attempts, CRM tables first, and report which attempt built each table.

    The second attempt reopens the warehouse, so it relies only on the state that the first one persisted.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    read_bronze = open_layers(spark, data_dir, clock).bronze
    with Load(warehouse, build.REFINE_JOB, clock) as first_attempt:
        build.write_silver(first_attempt, read_bronze, schemas.CRM_TABLES)
        first_attempt.suspend("Stopped after the CRM tables")
    reopened_warehouse = Warehouse(spark, warehouse.root, warehouse.catalog_prefix)
    audit_df = build.run_silver_and_gold_load(
        Load.resume(reopened_warehouse, build.REFINE_JOB), read_bronze
    )
    return project(
        audit_df,
        {
            "layer": "layer",
            "object_name": "table_name",
            "attempt": "attempt",
            "row_count": "rows_written",
        },
    )


def strict_sales_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Refresh the silver sales one delivery at a time, keeping the last valid delivery when a date is invalid."""
    deliveries_df = read_table(spark, data_dir, schemas.SALES_CHANGES)
    return strict.refresh_each_delivery(
        warehouse or Warehouse.trial(spark), deliveries_df, clock
    )
