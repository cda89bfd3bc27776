"""Reconcile the sources with each other, and each layer's sales with its upstream layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from starloom.functions.columns import fill_null, total
from starloom.functions.dates import parse_int_date, month_start
from starloom.functions.measures import derive_price
from starloom.functions.text import UNKNOWN, normalize_for_comparison
from starloom.operators.joins import enrich
from starloom.operators.rows import union_all
from starloom.plans import silver
from starloom.plans.gold import build_erp_customer_lookup
from starloom.sources.schemas import SALES_DATE_COLUMNS, SALES_MEASURE_COLUMNS


def _compute_dimension_fanout(
    name: str,
    dimension: DataFrame,
    dimension_key: Column,
    sales: DataFrame,
    sales_key: Column,
) -> DataFrame:
    duplicate_keys = (
        dimension.groupBy(dimension_key.alias("key"))
        .agg(count("*").alias("dimension_rows"))
        .filter(isnotnull("key") & (col("dimension_rows") > 1))
    )
    sales_by_key = sales.groupBy(sales_key.alias("key")).agg(
        count("*").alias("lines"), F.sum("sls_sales").alias("amount")
    )
    line_count = fill_null("lines", 0)
    extra_copies = col("dimension_rows") - 1
    return duplicate_keys.join(sales_by_key, "key", "left").select(
        lit(name).alias("dimension"),
        col("key").cast("string").alias("business_key"),
        "dimension_rows",
        line_count.alias("sales_lines"),
        (line_count * extra_copies).alias("excess_rows"),
        (fill_null("amount", 0) * extra_copies).alias("excess_amount"),
    )


def compute_join_fanout(
    customers: DataFrame, products: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return duplicate business keys in each dimension, with the excess rows and revenue they add to a join.

    Surrogate keys are unique by construction, so the surrogate key checks cannot detect this fan-out.
    """
    return _compute_dimension_fanout(
        "customer", customers, col("customer_id"), sales, col("sls_cust_id")
    ).unionByName(
        _compute_dimension_fanout(
            "product",
            products,
            normalize_for_comparison("product_number"),
            sales,
            normalize_for_comparison("sls_prd_key"),
        )
    )


def find_key_coverage_gaps(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return customer numbers missing from any of the three cleansed sources, with row counts per source."""
    sources = {
        "crm_rows": (customers, "cst_key"),
        "demographic_rows": (demographics, "cid"),
        "location_rows": (locations, "cid"),
    }
    customer_numbers = union_all(
        df.filter(isnotnull(key)).select(
            normalize_for_comparison(key).alias("customer_number"),
            lit(source).alias("source"),
        )
        for source, (df, key) in sources.items()
    )
    counts = customer_numbers.groupBy("customer_number").agg(
        *(count_if(col("source") == s).alias(s) for s in sources)
    )
    return counts.filter(least(*sources) == 0)


def compare_gender_sources(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Count each combination of CRM and ERP gender, and report which source takes precedence."""
    joined = enrich(customers, build_erp_customer_lookup(demographics, ["gen"]))
    counts = joined.groupBy(
        col("cst_gndr").alias("crm_gender"), col("gen").alias("erp_gender")
    ).agg(count("*").alias("pairs"), count_distinct("cst_id").alias("customers"))
    crm = col("crm_gender")
    erp = fill_null("erp_gender", UNKNOWN)
    return counts.withColumns(
        {
            "decided_by": when(crm != UNKNOWN, "crm")
            .when(erp != UNKNOWN, "erp")
            .otherwise("none"),
            "conflict": (crm != UNKNOWN) & (erp != UNKNOWN) & (crm != erp),
        }
    )


def _classify_repair(before: Column, after: Column, is_changed: Column) -> Column:
    return (
        when(before.isNull(), when(after.isNull(), "missing").otherwise("filled"))
        .when(after.isNull(), "nulled")
        .when(is_changed, "changed")
        .otherwise("kept")
    )


def audit_sales_repairs(raw_sales: DataFrame) -> DataFrame:
    """Count how often cleansing keeps, fills, changes or nulls each date and measure, with the net monetary change.

    Lines are pre-aggregated by their combination of outcomes, so only a few rows are unpivoted.
    """
    monetary_cols = ("sls_sales", "sls_price")
    audited_cols = (*SALES_DATE_COLUMNS, *monetary_cols)
    lines = silver.sales(raw_sales.withColumn("raw", struct(*audited_cols)))
    raw_values = {name: col(f"raw.{name}") for name in audited_cols}
    outcomes = [
        _classify_repair(
            raw_values[name],
            col(name),
            raw_values[name] != col(name) if name in monetary_cols else lit(False),
        )
        for name in audited_cols
    ]
    outcome_counts = lines.groupBy(
        *(
            outcome.alias(f"{name}_outcome")
            for name, outcome in zip(audited_cols, outcomes)
        )
    ).agg(
        count("*").alias("lines"),
        *(
            F.sum(fill_null(name, 0) - fill_null(raw_values[name], 0)).alias(
                f"{name}_change"
            )
            for name in monetary_cols
        ),
    )
    outcome_structs = [
        struct(
            lit(name).alias("column_name"),
            col(f"{name}_outcome").alias("outcome"),
            (
                col(f"{name}_change")
                if name in monetary_cols
                else lit(None).cast("bigint")
            ).alias("change"),
        )
        for name in audited_cols
    ]
    return (
        outcome_counts.select("lines", inline(array(*outcome_structs)))
        .groupBy("column_name", "outcome")
        .agg(F.sum("lines").alias("lines"), F.sum("change").alias("net_change"))
    )


def reconcile_monthly_sales(raw_sales: DataFrame, flat_sales: DataFrame) -> DataFrame:
    """Compare row counts and revenue per order month across the raw, silver and fact tables.

    ``flat_sales`` must include ``customer_id`` and ``product_number``. A row is an orphan if and only if either is null.
    """
    source_totals = raw_sales.groupBy(
        month_start(parse_int_date("sls_order_dt")).alias("order_month")
    ).agg(
        count("*").alias("raw_lines"),
        F.sum("sls_sales").alias("raw_amount"),
        F.sum(silver.repair_line_amount()).alias("silver_amount"),
    )
    is_orphan = isnull("customer_id") | isnull("product_number")
    fact_totals = flat_sales.groupBy(
        month_start("order_date").alias("order_month")
    ).agg(
        count("*").alias("fact_rows"),
        F.sum("sales_amount").alias("fact_amount"),
        F.sum(when(is_orphan, col("sales_amount"))).alias("orphan_amount"),
    )
    combined = source_totals.unionByName(fact_totals, allowMissingColumns=True)
    return combined.groupBy("order_month").agg(
        *(total(name).alias(name) for name in combined.columns[1:])
    )


def compare_price_rules(raw_sales: DataFrame) -> DataFrame:
    """Return the lines whose price differs between the ``standard`` and ``consistent`` cleansing rules."""
    prices = raw_sales.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_quantity",
        col("sls_price").alias("raw_price"),
        silver.repair_line_amount().alias("sales_amount"),
        derive_price(*SALES_MEASURE_COLUMNS, "standard").alias("standard_price"),
        derive_price(*SALES_MEASURE_COLUMNS, "consistent").alias("consistent_price"),
    )
    return prices.filter(~equal_null("standard_price", "consistent_price"))
