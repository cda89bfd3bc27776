"""Jobs that apply a single load, cleansing or validation step to a whole raw table.

Use them to preview the effect of one rule on a new delivery: cleansing steps show the raw value
alongside the result, and checks run on the data before any repairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starloom.clock import YEAR_END_CLOSE, Clock
from starloom.functions import dates, measures, text
from starloom.functions.columns import fill_null
from starloom.operators import checks, rows, versions
from starloom.operators.joins import Lookup, enrich
from starloom.operators.ordering import with_row_number
from starloom.plans import gold, silver
from starloom.plans.layers import open_layers
from starloom.quality.checks import EARLIEST_BIRTHDATE, INT_DATE_RANGE
from starloom.sources import extracts
from starloom.sources.schemas import (
    ARCHIVED_LINES,
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACT_SCHEMAS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATE_COLUMNS,
    SALES_MEASURE_COLUMNS,
)
from starloom.sources.tables import read_table
from starloom.sources.warehouse import Warehouse


def _read_bronze(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return open_layers(spark, data_dir).bronze(table)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of an archived delivery's customer files into typed rows, without loading them."""
    files = extracts.list_extract_files(
        spark,
        extracts.restore_delivery_to_scratch(spark, data_dir, CUSTOMERS),
        CUSTOMERS,
    )
    return extracts.read_extract(spark, files, EXTRACT_SCHEMAS[CUSTOMERS])


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each archived file's lines by schema violation reason, which is null for valid lines."""
    validated_df = extracts.validate_archive(
        read_table(spark, data_dir, ARCHIVED_LINES)
    )
    return validated_df.groupBy("table_name", "file_name", "reason").agg(
        count("*").alias("lines")
    )


def full_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the bronze product table from a typed source and return the stored rows."""
    return (warehouse or Warehouse.trial(spark)).refresh(
        f"bronze.{PRODUCTS}", _read_bronze(spark, data_dir, PRODUCTS)
    )


def audit_stamp(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Add the load timestamp to the raw locations."""
    return rows.add_load_timestamp(
        _read_bronze(spark, data_dir, LOCATIONS), clock.run_time
    )


def publish_view(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the raw locations, expose them to SQL users as a catalog view and read that view."""
    warehouse = warehouse or Warehouse.trial(spark)
    warehouse.refresh(f"bronze.{LOCATIONS}", _read_bronze(spark, data_dir, LOCATIONS))
    warehouse.create_views("bronze")
    return warehouse.view(f"bronze.{LOCATIONS}")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales by layer and name, with their declared schema."""
    return _read_bronze(spark, data_dir, SALES)


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the cleansed order lines to the star schema's column names."""
    return rows.project(open_layers(spark, data_dir).silver(SALES), gold.LINE_COLUMNS)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw customer records with a null id."""
    return rows.require_keys(_read_bronze(spark, data_dir, CUSTOMERS), ["cst_id"])


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the cleansed products to their current versions."""
    return versions.filter_current_versions(
        silver.products(_read_bronze(spark, data_dir, PRODUCTS)), "prd_end_dt"
    ).drop("prd_end_dt")


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from each customer record's names."""
    name_columns = ["cst_firstname", "cst_lastname"]
    return rows.trim_columns(
        _read_bronze(spark, data_dir, CUSTOMERS).select("cst_id", *name_columns),
        name_columns,
    )


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each customer record's marital status and gender codes alongside their labels."""
    return _read_bronze(spark, data_dir, CUSTOMERS).select(
        "cst_id",
        "cst_marital_status",
        text.decode("cst_marital_status", silver.MARITAL_STATUSES).alias(
            "marital_status"
        ),
        "cst_gndr",
        text.decode("cst_gndr", silver.CRM_GENDERS).alias("gender"),
    )


def canonical_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each location's raw country alongside its canonical name."""
    return _read_bronze(spark, data_dir, LOCATIONS).withColumn(
        "country", text.canonicalize("cntry", silver.COUNTRIES)
    )


def split_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each raw product key alongside the category id and product number parsed from it."""
    category_id, product_number = text.split_key("prd_key", silver.CATEGORY_ID_LENGTH)
    products_df = _read_bronze(spark, data_dir, PRODUCTS)
    return products_df.select(
        "prd_key",
        category_id.alias("category_id"),
        product_number.alias("product_number"),
    )


def strip_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each demographics id alongside the customer number obtained by stripping its prefix."""
    return _read_bronze(spark, data_dir, DEMOGRAPHICS).select(
        "cid", silver.normalize_demographics_id().alias("customer_number")
    )


def strip_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each location id alongside the customer number obtained by removing its hyphens."""
    return _read_bronze(spark, data_dir, LOCATIONS).select(
        "cid", silver.normalize_location_id().alias("customer_number")
    )


def default_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each product version's raw cost alongside the cost with nulls defaulted to 0."""
    return _read_bronze(spark, data_dir, PRODUCTS).select(
        "prd_id", "prd_cost", fill_null("prd_cost", 0).alias("cost")
    )


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each product version's start timestamp alongside its effective date."""
    products_df = _read_bronze(spark, data_dir, PRODUCTS)
    return products_df.select(
        "prd_id", "prd_start_dt", dates.as_date("prd_start_dt").alias("start_date")
    )


def int_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each distinct integer in the three sales date columns alongside its parsed date."""
    unpivoted_df = _read_bronze(spark, data_dir, SALES).unpivot(
        [], list(SALES_DATE_COLUMNS), "column_name", "raw_value"
    )
    counts_df = unpivoted_df.groupBy("column_name", "raw_value").agg(
        count("*").alias("lines")
    )
    return counts_df.withColumn("parsed_date", dates.parse_int_date("raw_value"))


def null_future_dates(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Show each raw birth date alongside its cleansed value, which is null for future dates."""
    demographics_df = _read_bronze(spark, data_dir, DEMOGRAPHICS)
    return demographics_df.select(
        "cid",
        "bdate",
        dates.nullify_future_date("bdate", clock.as_of).alias("birthdate"),
    )


def repair_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each order line's raw measures alongside its repaired amount."""
    return _read_bronze(spark, data_dir, SALES).select(
        *SALES_MEASURE_COLUMNS, silver.repair_line_amount().alias("sales_amount")
    )


def derive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each order line's raw measures alongside its repaired price."""
    return _read_bronze(spark, data_dir, SALES).select(
        *SALES_MEASURE_COLUMNS,
        measures.derive_price(*SALES_MEASURE_COLUMNS).alias("price"),
    )


def source_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each customer's CRM and ERP gender alongside the resolved value, with CRM taking precedence."""
    layers = open_layers(spark, data_dir)
    joined_df = enrich(
        layers.silver(CUSTOMERS),
        gold.build_erp_customer_lookup(layers.silver(DEMOGRAPHICS), ["gen"]),
    )
    return joined_df.select(
        "cst_id",
        "cst_gndr",
        "gen",
        text.coalesce_known("cst_gndr", "gen").alias("gender"),
    )


def enrich_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all raw customer records, including superseded ones, to ERP countries on customer number."""
    layers = open_layers(spark, data_dir)
    customers_df = layers.bronze(CUSTOMERS).select("cst_id", "cst_key")
    return enrich(
        customers_df,
        gold.build_erp_customer_lookup(layers.silver(LOCATIONS), ["cntry"]),
    )


def surrogate_lookup(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Show each order line's customer id alongside the surrogate keys it resolves to."""
    layers = open_layers(spark, data_dir, clock)
    sales_df = layers.bronze(SALES).select("sls_ord_num", "sls_cust_id")
    return enrich(
        sales_df,
        gold.build_customer_lookup(
            layers.dimension(gold.DIM_CUSTOMERS), ["customer_key"]
        ),
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw order lines with no matching customer or product in the raw CRM tables."""
    layers = open_layers(spark, data_dir)
    sales_join_key = text.normalize_for_comparison("sls_prd_key")
    product_join_key = text.normalize_for_comparison(silver.product_number())
    return checks.find_orphans(
        layers.bronze(SALES),
        Lookup(layers.bronze(CUSTOMERS), "sls_cust_id", "cst_id"),
        Lookup(layers.bronze(PRODUCTS), sales_join_key, product_join_key),
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw customer numbers that are null or duplicated."""
    return checks.find_key_violations(
        _read_bronze(spark, data_dir, CUSTOMERS), ["cst_key"]
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw customer records by marital status and gender code."""
    return checks.count_distinct_values(
        _read_bronze(spark, data_dir, CUSTOMERS), ["cst_marital_status", "cst_gndr"]
    )


def sorted_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct inconsistent combinations of raw amount, quantity and price, with their sort position."""
    violations_df = checks.find_inconsistent_amounts(
        _read_bronze(spark, data_dir, SALES).select(*SALES_MEASURE_COLUMNS),
        *SALES_MEASURE_COLUMNS,
    )
    return checks.with_sort_position(violations_df.distinct(), SALES_MEASURE_COLUMNS)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each customer, which is the one deduplication keeps."""
    return silver.get_latest_customers(_read_bronze(spark, data_dir, CUSTOMERS))


def validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each raw product version with its end date derived from the next version's start."""
    products_df = silver.rebuild_product_intervals(
        _read_bronze(spark, data_dir, PRODUCTS)
    )
    return products_df.select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys 1..N to the orders, sorted by order number."""
    orders_df = _read_bronze(spark, data_dir, SALES).select(
        text.normalize_for_comparison("sls_ord_num").alias("order_number")
    )
    return with_row_number(
        rows.require_keys(orders_df, ["order_number"]).distinct(),
        ["order_number"],
        "order_key",
    )


def padded_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw customer records with leading or trailing spaces in their number or names."""
    return checks.find_padded_rows(
        _read_bronze(spark, data_dir, CUSTOMERS),
        ["cst_key", "cst_firstname", "cst_lastname"],
        "both",
    )


def out_of_range(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Find raw demographics whose birth date is null, implausibly old or in the future."""
    demographics_df = _read_bronze(spark, data_dir, DEMOGRAPHICS)
    return checks.find_out_of_range_rows(
        demographics_df, "bdate", EARLIEST_BIRTHDATE, clock.as_of, flag_null=True
    )


def misordered_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw product versions whose end date is before their start date."""
    return checks.find_misordered_rows(
        _read_bronze(spark, data_dir, PRODUCTS), [("prd_start_dt", "prd_end_dt")]
    )


def bad_int_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed or out-of-range order dates in the raw sales."""
    return checks.find_invalid_int_dates(
        _read_bronze(spark, data_dir, SALES), "sls_order_dt", *INT_DATE_RANGE
    )


def inconsistent_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw order lines whose amount is not a positive quantity times a positive price."""
    return checks.find_inconsistent_amounts(
        _read_bronze(spark, data_dir, SALES), *SALES_MEASURE_COLUMNS
    )
