"""Sales trend, order and fulfilment reports.

Window functions here run over daily or monthly aggregates, so their partition size is bounded by the
date range rather than by the number of lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    sequence,
    struct,
    unix_date,
    when,
    year,
)

from starloom.functions.columns import fill_null, total, widen_to_decimal
from starloom.functions.dates import month_start
from starloom.functions.text import normalize_for_comparison
from starloom.operators.rows import require_keys


def compute_order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per order.

    An order is complete once every line has shipped, and conflicting if its lines differ in customer or order date.
    """

    def has_multiple_values(column: str) -> Column:
        return fill_null(F.min(column) != F.max(column), False)

    all_shipped = F.count("shipping_date") == F.count("*")
    return (
        require_keys(lines, ["order_number"])
        .groupBy("order_number")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_date").alias("order_date"),
            when(all_shipped, F.max("shipping_date")).alias("completed_date"),
            F.count("*").alias("lines"),
            count_distinct("product_number").alias("products"),
            total("quantity").alias("units"),
            total("sales_amount").alias("revenue"),
            (
                has_multiple_values("customer_id") | has_multiple_values("order_date")
            ).alias("conflicting"),
        )
    )


def compute_monthly_trend(flat_sales: DataFrame) -> DataFrame:
    """Return monthly revenue, its running total, and the change since the previous month with sales."""
    monthly_revenue = (
        require_keys(flat_sales, ["order_date"])
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(total("sales_amount").alias("revenue"))
    )
    month_window = Window.orderBy("order_month")
    return monthly_revenue.withColumns(
        {
            "running_revenue": F.sum("revenue").over(month_window),
            "revenue_change": col("revenue") - lag("revenue").over(month_window),
        }
    )


def compute_category_trend(flat_sales: DataFrame, spike_factor: int = 2) -> DataFrame:
    """Return each category's daily revenue, with moving averages, a year-to-date total and a spike flag."""
    daily_revenue = (
        require_keys(flat_sales, ["order_date"])
        .groupBy(normalize_for_comparison("category").alias("category"), "order_date")
        .agg(total("sales_amount").alias("revenue"))
    )
    category_window = Window.partitionBy("category").orderBy(unix_date("order_date"))
    revenue_7d = F.sum("revenue").over(category_window.rangeBetween(-6, 0))
    prior_revenue_28d = fill_null(
        F.sum("revenue").over(category_window.rangeBetween(-28, -1)), 0
    )
    ytd_window = Window.partitionBy("category", year("order_date")).orderBy(
        "order_date"
    )
    return daily_revenue.withColumns(
        {
            "average_7d": revenue_7d / 7,
            "baseline_28d": prior_revenue_28d / 28,
            "year_to_date": F.sum("revenue").over(ytd_window),
            "spike": (prior_revenue_28d > 0)
            & (
                widen_to_decimal("revenue") * 28
                > widen_to_decimal(prior_revenue_28d) * spike_factor
            ),
        }
    )


def compute_lead_times(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Summarize days from order to shipment per order month. Percentiles are exact and computed from a histogram."""
    days, count = col("days"), col("count")
    histogram = (
        lines.groupBy(
            month_start("order_date").alias("order_month"),
            datediff("shipping_date", "order_date").alias("days"),
        )
        .agg(
            F.count("*").alias("count"),
            count_if(col("shipping_date") > col("due_date")).alias("overdue"),
        )
        .filter(days >= 0)
    )
    month_window = Window.partitionBy("order_month")
    cumulative = histogram.withColumns(
        {
            "within": F.sum(count).over(month_window.orderBy(days)),
            "all": F.sum(count).over(month_window),
        }
    )
    return cumulative.groupBy("order_month").agg(
        F.sum(count).alias("lines"),
        (F.sum(days * count) / F.sum(count)).alias("mean_days"),
        *(
            F.min(when(col("within") * 100 >= col("all") * p, days)).alias(f"p{p}_days")
            for p in percentiles
        ),
        F.max(days).alias("max_days"),
        F.sum("overdue").alias("shipped_after_due"),
    )


def compute_open_backlog(
    lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the lines, units and value ordered but not yet shipped, for each day in an inclusive date range.

    A line enters the backlog on one day and leaves it on another, so a running sum of those deltas
    avoids a range join between the lines and the calendar.
    """
    measures = ["open_lines", "open_units", "open_amount"]
    open_date = greatest("order_date", lit(start_date))
    close_date = col("shipping_date")
    intervals = (
        lines.groupBy("order_date", close_date)
        .agg(
            F.count("*").alias("open_lines"),
            total("quantity").alias("open_units"),
            total("sales_amount").alias("open_amount"),
        )
        .filter(
            isnotnull("order_date") & (close_date.isNull() | (close_date > open_date))
        )
    )

    def build_delta(day: Column, sign: int) -> Column:
        return struct(
            day.alias("calendar_date"),
            *((col(name) * sign).alias(name) for name in measures),
        )

    deltas = intervals.select(
        inline(array(build_delta(open_date, 1), build_delta(close_date, -1)))
    )
    calendar = lines.sparkSession.range(1).select(
        explode(sequence(lit(start_date), lit(end_date))).alias("calendar_date")
    )
    return (
        deltas.filter(col("calendar_date") <= lit(end_date))
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("calendar_date")
        .agg(
            *(
                F.sum(total(name)).over(Window.orderBy("calendar_date")).alias(name)
                for name in measures
            )
        )
    )
