"""Customer behaviour reports.

The data can be heavily skewed towards one customer. Lines are therefore aggregated per customer and day
or month before any per-customer window, which bounds each window partition by the number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    median,
    months_between,
    row_number,
    struct,
    upper,
    when,
    year,
)

from starloom.functions.columns import fill_null, integer_divide, total
from starloom.functions.dates import completed_years, month_start
from starloom.functions.text import normalize_for_comparison
from starloom.operators.joins import enrich
from starloom.operators.ordering import with_running_totals
from starloom.operators.rows import require_keys
from starloom.plans.gold import build_erp_customer_lookup
from starloom.reports.lines import filter_known_purchases
from starloom.sources.scratch import stage


def compute_customer_totals(facts: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Return orders, revenue, units and first and last order date for each dimension row that has sales."""
    totals = (
        require_keys(facts, ["customer_key"])
        .groupBy("customer_key")
        .agg(
            count_distinct(normalize_for_comparison("order_number")).alias("orders"),
            total("sales_amount").alias("revenue"),
            total("quantity").alias("units"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    attributes = dim_customers.select(
        "customer_key", "customer_id", "first_name", "last_name", "country"
    )
    return attributes.join(totals, "customer_key")


def compute_rfm_metrics(lines: DataFrame, as_of: date) -> DataFrame:
    """Return each buyer's days since the last order, distinct order days and revenue, up to ``as_of``."""
    return (
        filter_known_purchases(lines)
        .filter(col("order_date") <= lit(as_of))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count_distinct("order_date").alias("frequency"),
            total("sales_amount").alias("monetary"),
        )
    )


def compute_rfm_scores(
    lines: DataFrame, as_of: date, num_buckets: int = 5
) -> DataFrame:
    """Score each buyer on each RFM metric by the fraction of buyers who rank strictly lower.

    Scores are monotonic in the metric, so only the exact lower bound of each bucket is needed. These
    few thresholds come from a distributed running count and are applied as literals, avoiding a join.
    """
    buyers = stage(compute_rfm_metrics(lines, as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    value_counts = (
        buyers.withColumns(metrics)
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    count_below = col("reached") - col("count")
    thresholds = (
        with_running_totals(
            value_counts, ["merit"], {"reached": "count"}, group_by=["score"]
        )
        .groupBy(
            "score",
            (
                integer_divide(count_below * num_buckets, max(buyers.count(), 1)) + 1
            ).alias("grade"),
        )
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def assign_bucket(score: str) -> Column:
        eligible_buckets = [
            when(metrics[score] >= row.lowest, row.grade)
            for row in thresholds
            if row.score == score
        ]
        return array_max(array(lit(1), *eligible_buckets))

    return buyers.withColumns({score: assign_bucket(score) for score in metrics})


def _aggregate_customer_months(lines: DataFrame) -> DataFrame:
    grouped = filter_known_purchases(lines).groupBy(
        "customer_id", month_start("order_date").alias("order_month")
    )
    return grouped.agg(total("sales_amount").alias("revenue"))


def _get_purchase_days(lines: DataFrame) -> DataFrame:
    return filter_known_purchases(lines).select("customer_id", "order_date").distinct()


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Return monthly active customers, retention and revenue for each first-purchase-month cohort."""
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohort_activity = (
        _aggregate_customer_months(lines)
        .withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month",
            months_between("order_month", "cohort_month")
            .cast("int")
            .alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def compute_purchase_gaps(lines: DataFrame, max_gap_days: int = 90) -> DataFrame:
    """Summarize each repeat buyer's days between purchases, and sessionize the purchases.

    A gap longer than ``max_gap_days`` starts a new session, called a spell in the output columns.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    gap, position = col("gap"), col("position")
    is_session_start = gap.isNull() | (gap > max_gap_days)
    session_start_position = F.max(when(is_session_start, position)).over(
        customer_window
    )
    return (
        _get_purchase_days(lines)
        .withColumn(
            "gap", datediff("order_date", lag("order_date").over(customer_window))
        )
        .withColumn("position", row_number().over(customer_window))
        .withColumn("days_into_spell", position - session_start_position + 1)
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            avg(gap).alias("mean_gap"),
            median(gap).alias("median_gap"),
            F.max(gap).alias("max_gap"),
            count_if(is_session_start).alias("spells"),
            F.max("days_into_spell").cast("bigint").alias("longest_spell"),
        )
        .filter("purchase_days > 1")
    )


def compute_monthly_movement(lines: DataFrame) -> DataFrame:
    """Count each month's new, retained and returning buyers, and those who lapsed since the previous month."""
    month = col("order_month")
    last_active = lag(month).over(Window.partitionBy("customer_id").orderBy(month))
    monthly_counts = (
        _aggregate_customer_months(lines)
        .withColumn("last_active", last_active)
        .groupBy(month)
        .agg(
            count("*").alias("active_customers"),
            count_if(isnull("last_active")).alias("new_customers"),
            count_if(add_months("last_active", 1) == month).alias("retained_customers"),
        )
    )
    active = col("active_customers")
    retained = col("retained_customers")
    previous_month_window = Window.orderBy(
        year(month) * 12 + F.month(month)
    ).rangeBetween(-1, -1)
    return monthly_counts.withColumns(
        {
            "returning_customers": active - col("new_customers") - retained,
            "lapsed_customers": fill_null(F.sum(active).over(previous_month_window), 0)
            - retained,
        }
    )


def count_rolling_buyers(
    lines: DataFrame, window_sizes: Sequence[int] = (1, 7, 30, 365)
) -> DataFrame:
    """Return exact distinct buyer counts over trailing windows of ``window_sizes`` days, for each day with a sale.

    A purchase day counts its buyer until it leaves the window or the buyer purchases again. Each purchase
    day therefore emits a +1 event on one date and a -1 event on another, and a running sum by date
    gives the counts, at a cost that is independent of the window size.
    """
    day = col("order_date")
    gap = datediff(lead(day).over(Window.partitionBy("customer_id").orderBy(day)), day)
    gap_counts = (
        _get_purchase_days(lines)
        .select(day, least(gap, lit(max(window_sizes))).alias("gap"))
        .groupBy(day, "gap")
        .count()
    )
    gaps_per_window = gap_counts.withColumn("span", explode(lit(list(window_sizes))))
    events = array(
        struct(day, col("count").alias("change")),
        struct(
            date_add(day, least("gap", "span")).alias("order_date"),
            (-col("count")).alias("change"),
        ),
    )
    delta = col("change")
    daily_deltas = (
        gaps_per_window.select("span", inline(events))
        .groupBy(day)
        .agg(
            bool_or(delta > 0).alias("has_sales"),
            *(
                total(when(col("span") == size, delta)).alias(f"buyers_{size}d")
                for size in window_sizes
            ),
        )
    )
    rolling_counts = {
        f"buyers_{size}d": F.sum(f"buyers_{size}d").over(Window.orderBy(day))
        for size in window_sizes
    }
    return (
        daily_deltas.withColumns(rolling_counts).filter("has_sales").drop("has_sales")
    )


def rank_customers_by_country(
    lines: DataFrame, customers: DataFrame, locations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each country's top customers by revenue, with their revenue share. A customer can appear in several countries."""
    countries = locations.select(
        normalize_for_comparison("cid").alias("cid"), upper("cntry").alias("country")
    ).distinct()
    customer_countries = enrich(
        customers, build_erp_customer_lookup(countries, ["country"])
    ).filter(isnotnull("country"))
    revenues = (
        lines.groupBy("customer_id")
        .agg(F.sum("sales_amount").alias("revenue"))
        .filter("revenue > 0")
    )
    revenues_with_country = revenues.join(
        customer_countries.select(col("cst_id").alias("customer_id"), "country"),
        "customer_id",
    )
    # Spark keeps only the top N rows per country in each task, before the ranking shuffle.
    rank = row_number().over(
        Window.partitionBy("country").orderBy(desc("revenue"), "customer_id")
    )
    top_customers = revenues_with_country.withColumn("customer_rank", rank).filter(
        col("customer_rank") <= top_n
    )
    country_totals = revenues_with_country.groupBy("country").agg(
        F.sum("revenue").alias("country_revenue")
    )
    revenue_share = col("revenue") / col("country_revenue")
    return top_customers.join(country_totals, "country").select(
        "country",
        "customer_rank",
        "customer_id",
        "revenue",
        revenue_share.alias("revenue_share"),
    )


def build_demographic_cube(flat_sales: DataFrame, as_of: date) -> DataFrame:
    """Aggregate buyers, orders and revenue by country, gender and age band, with all subtotals.

    A cube with distinct counts would expand every line 24 times. Nearly all buyers and orders fall in a
    single cell, so their counts are additive. Only the few that span cells keep their IDs for a distinct count.
    """
    cube_cols = ["country", "gender", "age_band"]
    age_band = (integer_divide(completed_years("birthdate", as_of), 10) * 10).cast(
        "int"
    )
    facts = require_keys(flat_sales, ["customer_id"]).select(
        upper("country").alias("country"),
        "gender",
        age_band.alias("age_band"),
        "sales_amount",
        col("customer_id").cast("string").alias("buyers"),
        normalize_for_comparison("order_number").alias("orders"),
    )
    entity_kinds = ["buyers", "orders"]
    entities_by_cell = (
        facts.unpivot([*cube_cols, "sales_amount"], entity_kinds, "kind", "member")
        .filter(isnotnull("member"))
        .groupBy(*cube_cols, "kind", "member")
        .agg(F.sum("sales_amount").alias("revenue"))
    )
    # Each window partition holds at most one row per cube cell.
    spans_multiple_cells = count("*").over(Window.partitionBy("kind", "member")) > 1
    pre_aggregated = (
        entities_by_cell.withColumn("member", when(spans_multiple_cells, col("member")))
        .groupBy(*cube_cols, "kind", "member")
        .agg(
            count_if(isnull("member")).alias("confined"),
            F.sum("revenue").alias("revenue"),
        )
    )

    def when_kind(kind: str, column: str) -> Column:
        return when(col("kind") == kind, col(column))

    cube = pre_aggregated.cube(*cube_cols).agg(
        grouping_id().cast("int").alias("rollup_level"),
        *(
            (
                total(when_kind(kind, "confined"))
                + count_distinct(when_kind(kind, "member"))
            ).alias(kind)
            for kind in entity_kinds
        ),
        total(when_kind("buyers", "revenue")).alias("revenue"),
    )
    return cube.select("rollup_level", *cube_cols, *entity_kinds, "revenue")
