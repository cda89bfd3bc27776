"""Data quality checks and value profiles. Each check returns its violations, so an empty result is a pass.

Cleansing does not repair every issue these checks detect, so some are expected to fail on dirty data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom.functions.measures import is_inconsistent
from starloom.functions.text import has_padding, normalize_for_comparison
from starloom.operators import checks
from starloom.operators.joins import Lookup
from starloom.operators.ordering import with_running_totals
from starloom.operators.rows import union_all
from starloom.plans.gold import Star
from starloom.plans.layers import Layers
from starloom.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_MEASURE_COLUMNS,
)

# Plausibility bounds: the range of raw integer dates, and the earliest birth date.
INT_DATE_RANGE = (19000101, 20500101)
EARLIEST_BIRTHDATE = date(1924, 1, 1)

# The order date must not be after the ship date or the payment due date.
SALES_DATE_ORDER = (("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt"))

# The text columns that cleansing leaves untrimmed, and the coded column of each table.
UNTRIMMED_COLUMNS = {
    CUSTOMERS: ["cst_key"],
    PRODUCTS: ["prd_nm"],
    CATEGORIES: ["cat", "subcat", "maintenance"],
}
CODED_COLUMNS = {
    CUSTOMERS: "cst_marital_status",
    PRODUCTS: "prd_line",
    DEMOGRAPHICS: "gen",
    LOCATIONS: "cntry",
    CATEGORIES: "maintenance",
}


def customer_id(layers: Layers) -> DataFrame:
    """Find null or duplicate customer ids."""
    return checks.find_key_violations(layers.silver(CUSTOMERS), ["cst_id"])


def customer_key_padding(layers: Layers) -> DataFrame:
    """Find customer numbers with leading spaces, which fail to join to the ERP tables."""
    return checks.find_padded_rows(
        layers.silver(CUSTOMERS).select("cst_key"), ["cst_key"]
    )


def product_id(layers: Layers) -> DataFrame:
    """Find null or duplicate product version ids."""
    return checks.find_key_violations(layers.silver(PRODUCTS), ["prd_id"])


def product_name_padding(layers: Layers) -> DataFrame:
    """Find product names with leading spaces."""
    return checks.find_padded_rows(layers.silver(PRODUCTS).select("prd_nm"), ["prd_nm"])


def product_cost(layers: Layers) -> DataFrame:
    """Find negative or null product costs."""
    return checks.find_out_of_range_rows(
        layers.silver(PRODUCTS).select("prd_cost"), "prd_cost", low=0, flag_null=True
    )


def product_interval(layers: Layers) -> DataFrame:
    """Find product versions whose end date is before their start date."""
    return checks.find_misordered_rows(
        layers.silver(PRODUCTS), [("prd_start_dt", "prd_end_dt")]
    )


def with_suspect_sales(layers: Layers) -> Layers:
    """Return the layers with sales filtered to the order lines that any of the three sales checks can flag."""
    has_silver_violation = checks.is_misordered(SALES_DATE_ORDER) | is_inconsistent(
        *SALES_MEASURE_COLUMNS
    )
    return layers.with_sales_where(
        checks.is_invalid_int_date("sls_due_dt", *INT_DATE_RANGE), has_silver_violation
    )


def raw_due_date(layers: Layers) -> DataFrame:
    """Find malformed or out-of-range raw due dates."""
    return checks.find_invalid_int_dates(
        layers.bronze(SALES), "sls_due_dt", *INT_DATE_RANGE
    )


def sales_date_order(layers: Layers) -> DataFrame:
    """Find order lines whose order date is after their ship date or due date."""
    return checks.find_misordered_rows(layers.silver(SALES), SALES_DATE_ORDER)


def sales_measures(layers: Layers) -> DataFrame:
    """List the distinct amount, quantity and price combinations still inconsistent after repair, with their sort position."""
    violations_df = checks.find_inconsistent_amounts(
        layers.silver(SALES).select(*SALES_MEASURE_COLUMNS), *SALES_MEASURE_COLUMNS
    )
    return checks.with_sort_position(violations_df.distinct(), SALES_MEASURE_COLUMNS)


def birthdate(layers: Layers) -> DataFrame:
    """Find the distinct birth dates that are implausibly old or in the future."""
    birthdates_df = layers.silver(DEMOGRAPHICS).select("bdate")
    return checks.find_out_of_range_rows(
        birthdates_df, "bdate", EARLIEST_BIRTHDATE, layers.clock.as_of
    ).distinct()


def category_padding(layers: Layers) -> DataFrame:
    """Find categories with leading spaces in any text attribute."""
    return checks.find_padded_rows(
        layers.silver(CATEGORIES), UNTRIMMED_COLUMNS[CATEGORIES]
    )


def find_duplicate_surrogate_keys(dimension_df: DataFrame) -> DataFrame:
    """Find duplicate values in a dimension's surrogate key, which must be its first column."""
    return checks.find_key_violations(
        dimension_df, dimension_df.columns[:1], flag_null=False
    )


def fact_orphans(star: Star) -> DataFrame:
    """Find fact rows with no matching customer or product, including all columns of both dimensions."""

    def build_dimension_lookup(dimension_df: DataFrame) -> Lookup:
        key, *attributes = dimension_df.columns
        return Lookup(
            dimension_df, key, key, [col(key).alias(f"dim_{key}"), *attributes]
        )

    return checks.find_orphans(
        star.sales,
        build_dimension_lookup(star.customers),
        build_dimension_lookup(star.products),
    )


def find_padded_values(layers: Layers) -> DataFrame:
    """Find values with leading spaces in the untrimmed columns, with their table and column names."""
    values_df = union_all(
        layers.silver(table)
        .withColumn("table_name", lit(table))
        .unpivot("table_name", columns, "column_name", "padded_value")
        for table, columns in UNTRIMMED_COLUMNS.items()
    )
    return values_df.filter(has_padding("padded_value"))


def coded_values(layers: Layers, table: str) -> DataFrame:
    """Count the rows for each distinct value of a silver table's coded column."""
    return checks.count_distinct_values(layers.silver(table), [CODED_COLUMNS[table]])


def all_coded_values(layers: Layers) -> DataFrame:
    """List the distinct values of all five coded columns, with row counts and per-column sort positions."""
    values_df = union_all(
        layers.silver(table).select(
            lit(column).alias("column_name"), col(column).alias("domain_value")
        )
        for table, column in CODED_COLUMNS.items()
    )
    counts_df = checks.count_distinct_values(values_df, ["column_name", "domain_value"])
    ranked_df = with_running_totals(
        counts_df,
        [normalize_for_comparison("domain_value")],
        {"sort_position": lit(1)},
        group_by=["column_name"],
    )
    return ranked_df.select("column_name", "sort_position", "domain_value", "row_count")
