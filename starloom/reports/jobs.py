"""Sales reporting jobs. ``data_dir`` is a warehouse root or a directory of raw tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.clock import YEAR_END_CLOSE, Clock
from starloom.functions.dates import shift_months
from starloom.functions.text import normalize_for_comparison
from starloom.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS
from starloom.plans.layers import open_layers
from starloom.reports import affinity, customers, estimates, products, sales
from starloom.reports.lines import to_order_lines, read_order_lines
from starloom.sources.schemas import CUSTOMERS, LOCATIONS, SALES
from starloom.sources.warehouse import Warehouse

# The reporting calendar covers this many months before the as-of date.
REPORTING_MONTHS = 60


def report_customers(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Report each customer's orders, revenue, units and first and last order date."""
    layers = open_layers(spark, data_dir, clock)
    return customers.compute_customer_totals(
        layers.flat_sales(["customer_key"]), layers.dimension(DIM_CUSTOMERS)
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value, relative to all other buyers."""
    return customers.compute_rfm_scores(read_order_lines(spark, data_dir), clock.as_of)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for each cohort of first-time buyers."""
    return customers.compute_cohort_retention(read_order_lines(spark, data_dir))


def customer_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each repeat buyer's days between purchases and sessions of purchase activity."""
    return customers.compute_purchase_gaps(read_order_lines(spark, data_dir))


def monthly_customer_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's new, retained, returning and lapsed buyers."""
    return customers.compute_monthly_movement(read_order_lines(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact distinct buyer counts per day and over trailing 7, 30 and 365-day windows."""
    return customers.count_rolling_buyers(read_order_lines(spark, data_dir))


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each country's top ten customers by revenue, with their share of the country total."""
    layers = open_layers(spark, data_dir)
    lines = to_order_lines(layers.silver(SALES))
    return customers.rank_customers_by_country(
        lines, layers.silver(CUSTOMERS), layers.silver(LOCATIONS)
    )


def sales_by_demographics(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Build a cube of buyers, orders and revenue by country, gender and age band."""
    facts = open_layers(spark, data_dir, clock).flat_sales(
        ["customer_id", "country", "gender", "birthdate"]
    )
    return customers.build_demographic_cube(facts, clock.as_of)


def report_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's revenue, units, buyers and rank within its category."""
    return products.product_totals(open_layers(spark, data_dir).star())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, and classify them as A, B or C by cumulative share."""
    return products.abc_classes(read_order_lines(spark, data_dir))


def category_margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, cost and margin by subcategory, category and grand total."""
    columns = ["product_number", "category", "subcategory", "cost"]
    return products.margin_rollup(
        open_layers(spark, data_dir).flat_sales(product_columns=columns)
    )


def product_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's yearly revenue with the previous year and with its own average."""
    return products.year_over_year(read_order_lines(spark, data_dir))


def dormant_products(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Find current products that have never sold or have had no sales in the last year."""
    layers = open_layers(spark, data_dir, clock)
    return products.dormant(
        layers.dimension(DIM_PRODUCTS),
        to_order_lines(layers.silver(SALES)),
        clock.as_of,
    )


def fact_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the order-level fact table, which flags orders whose lines have conflicting buyers or dates."""
    orders = sales.compute_order_totals(read_order_lines(spark, data_dir))
    return (warehouse or Warehouse.trial(spark)).refresh("gold.fact_orders", orders)


def report_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue, its running total and its month-over-month change."""
    return sales.compute_monthly_trend(open_layers(spark, data_dir).flat_sales())


def daily_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each category's daily revenue with moving averages, and flag sudden spikes."""
    return sales.compute_category_trend(
        open_layers(spark, data_dir).flat_sales(product_columns=["category"])
    )


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipping lead times per order month, and how many lines shipped after payment was due."""
    return sales.compute_lead_times(read_order_lines(spark, data_dir))


def daily_open_backlog(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Report the unshipped lines, units and value for each day of the reporting calendar."""
    start_date = shift_months(clock.as_of, -REPORTING_MONTHS)
    end_date = clock.as_of - timedelta(days=1)
    return sales.compute_open_backlog(
        read_order_lines(spark, data_dir), start_date, end_date
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are ordered together, with confidence and lift, for cross-selling."""
    return affinity.find_product_pairs(read_order_lines(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundles of two to four products that are often ordered together."""
    return affinity.product_bundles(read_order_lines(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank centrality in the co-purchase graph."""
    return affinity.compute_product_pagerank(read_order_lines(spark, data_dir))


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store monthly HyperLogLog sketches, and estimate distinct buyers and orders per period from the sketches alone."""
    sketches = estimates.build_monthly_sketches(read_order_lines(spark, data_dir))
    return estimates.estimate_distinct_counts(
        (warehouse or Warehouse.trial(spark)).refresh("gold.monthly_sketches", sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's median and upper percentiles of order value."""
    return estimates.estimate_order_value_quantiles(read_order_lines(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot customer and product keys in the sales lines, without counting every key."""
    keys = {
        "sls_cust_id": col("sls_cust_id"),
        "sls_prd_key": normalize_for_comparison("sls_prd_key"),
    }
    return estimates.find_heavy_hitters(
        open_layers(spark, data_dir).silver(SALES), keys
    )


def sales_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic audit sample of 25 whole orders per month, with sampling weights."""
    return estimates.sample_orders_by_month(read_order_lines(spark, data_dir))
