"""Data quality, profiling and reconciliation jobs.

``data_dir`` is a warehouse root or a directory of raw tables. Jobs that store findings write them to
``warehouse``, or to a trial warehouse if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.clock import YEAR_END_CLOSE, Clock
from starloom.operators.checks import with_sort_position
from starloom.plans.build import refresh_gold
from starloom.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS
from starloom.plans.layers import StoredLayers, open_layers
from starloom.quality import checks, gate, profiling, reconciliation, suites
from starloom.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACT_SCHEMAS,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starloom.sources.warehouse import Warehouse


def silver_quality_suite(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Run the eleven silver layer checks, store their findings and report which pass."""
    return suites.run_silver_checks(
        open_layers(spark, data_dir, clock), warehouse or Warehouse.trial(spark)
    )


def gold_quality_suite(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Run the three integrity checks on the published star schema, building it first if the input is raw."""
    warehouse = warehouse or Warehouse.trial(spark)
    layers = open_layers(spark, data_dir, clock)
    if not isinstance(layers, StoredLayers):
        refresh_gold(warehouse, clock, layers)
        layers = StoredLayers(warehouse, clock)
    return suites.run_gold_checks(layers.star(), warehouse)


def quality_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Run all fourteen silver and gold checks, store their findings and report which pass."""
    return suites.run_all_checks(
        open_layers(spark, data_dir, clock), warehouse or Warehouse.trial(spark)
    )


def check_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleansed customer ids that are null or duplicated."""
    return checks.customer_id(open_layers(spark, data_dir))


def check_customer_key_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleansed customer numbers with leading spaces."""
    return checks.customer_key_padding(open_layers(spark, data_dir))


def check_product_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product version ids that are null or duplicated."""
    return checks.product_id(open_layers(spark, data_dir))


def check_product_name_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product names with leading spaces."""
    return checks.product_name_padding(open_layers(spark, data_dir))


def check_category_padding(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Find categories with leading spaces in any text attribute."""
    return checks.category_padding(open_layers(spark, data_dir, clock))


def check_padded_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer numbers, product names and category values that still have leading spaces after cleansing."""
    return checks.find_padded_values(open_layers(spark, data_dir))


def check_product_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleansed product costs that are negative or null."""
    return checks.product_cost(open_layers(spark, data_dir))


def check_product_interval(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Find product versions whose end date is before their start date."""
    return checks.product_interval(open_layers(spark, data_dir, clock))


def check_raw_due_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed or out-of-range due dates in the raw sales."""
    return checks.raw_due_date(open_layers(spark, data_dir))


def check_sales_date_order(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Find order lines whose order date is after their ship date or due date."""
    return checks.sales_date_order(open_layers(spark, data_dir, clock))


def check_sales_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the amount, quantity and price combinations still inconsistent after repair, with their sort position."""
    return checks.sales_measures(open_layers(spark, data_dir))


def check_birthdate(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Find out-of-range birth dates that remain after cleansing."""
    return checks.birthdate(open_layers(spark, data_dir, clock))


def check_dim_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate keys in the customer dimension."""
    return checks.find_duplicate_surrogate_keys(
        open_layers(spark, data_dir).dimension(DIM_CUSTOMERS)
    )


def check_dim_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate keys in the product dimension."""
    return checks.find_duplicate_surrogate_keys(
        open_layers(spark, data_dir).dimension(DIM_PRODUCTS)
    )


def check_fact_orphans(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Find fact rows with no matching customer or product, including the columns of any dimension that matches."""
    return checks.fact_orphans(open_layers(spark, data_dir, clock).star())


def profile_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleansed customers by marital status."""
    return checks.coded_values(open_layers(spark, data_dir), CUSTOMERS)


def profile_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleansed product versions by product line."""
    return checks.coded_values(open_layers(spark, data_dir), PRODUCTS)


def profile_erp_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleansed ERP demographics by gender."""
    return checks.coded_values(open_layers(spark, data_dir), DEMOGRAPHICS)


def profile_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleansed ERP locations by country, with each country's sort position."""
    return with_sort_position(
        checks.coded_values(open_layers(spark, data_dir), LOCATIONS), ["cntry"]
    )


def profile_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categories by their maintenance flag."""
    return checks.coded_values(open_layers(spark, data_dir), CATEGORIES)


def profile_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted values of all five coded columns, to show how well they were standardised."""
    return checks.all_coded_values(open_layers(spark, data_dir))


def raw_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate raw business keys, distinguishing exact duplicates from conflicting records."""
    return profiling.find_raw_key_conflicts(open_layers(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: nulls, distinct values, padding, lengths and ranges."""
    layers = open_layers(spark, data_dir)
    return profiling.profile_columns(
        {table: layers.bronze(table) for table in EXTRACT_SCHEMAS}
    )


def join_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in the dimensions, and the fact rows and revenue each adds through join fan-out."""
    layers = open_layers(spark, data_dir)
    return reconciliation.compute_join_fanout(
        layers.members(DIM_CUSTOMERS),
        layers.members(DIM_PRODUCTS),
        layers.silver(SALES),
    )


def source_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer numbers missing from the CRM or from either of the two ERP tables."""
    layers = open_layers(spark, data_dir)
    return reconciliation.find_key_coverage_gaps(
        *map(layers.silver, (CUSTOMERS, DEMOGRAPHICS, LOCATIONS))
    )


def gender_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often CRM and ERP gender conflict, and which value the dimension uses."""
    layers = open_layers(spark, data_dir)
    return reconciliation.compare_gender_sources(
        layers.silver(CUSTOMERS), layers.silver(DEMOGRAPHICS)
    )


def sales_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how cleansing changes each sales date, amount and price, and the revenue impact."""
    return reconciliation.audit_sales_repairs(
        open_layers(spark, data_dir).bronze(SALES)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and revenue from the bronze layer to the star schema."""
    layers = open_layers(spark, data_dir)
    facts_df = layers.flat_sales(["customer_id"], ["product_number"])
    return reconciliation.reconcile_monthly_sales(layers.bronze(SALES), facts_df)


def sales_consistent_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order lines where the price consistent with the repaired amount differs from the standard rule's price."""
    return reconciliation.compare_price_rules(
        open_layers(spark, data_dir).bronze(SALES)
    )


def quarantine_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store valid order lines, quarantine the rest and return the quarantined lines with every rule they violate."""
    warehouse = warehouse or Warehouse.trial(spark)
    layers = open_layers(spark, data_dir)
    gate.apply_sales_quality_gate(
        warehouse,
        layers.silver(SALES).drop(LOAD_TIMESTAMP_COLUMN),
        layers.bronze(CUSTOMERS),
        layers.silver(PRODUCTS),
    )
    return warehouse.table(gate.QUARANTINED_SALES)
