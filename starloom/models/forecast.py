"""A seasonal forecast of monthly demand per subcategory.

forecast = the subcategory's units in the last twelve months x growth x the month's seasonal share

Monthly sales of a single subcategory are noisy, so growth is pooled across all subcategories and
damped, and each subcategory's seasonal shares are shrunk toward the pooled shares.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_distinct,
    inline,
    lit,
    months_between,
    struct,
    try_divide,
    when,
)

from starloom.functions.columns import fill_null, total
from starloom.functions.dates import month_start, shift_months
from starloom.functions.text import normalize_for_comparison
from starloom.operators.rows import require_keys
from starloom.sources.scratch import stage

OWN_SEASON_WEIGHT = 0.25
GROWTH_DAMPING = 0.5


def forecast_units(
    flat_sales: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Forecast units for up to twelve months from ``cutoff``, alongside actual and prior-year units."""
    months = [shift_months(cutoff, offset) for offset in range(horizon_months)]
    history_df = stage(_aggregate_sales_history(flat_sales, cutoff, months))
    season_cols = [f"season_{offset}" for offset in range(horizon_months)]
    pooled_cols = ["last_year", "year_before", "seasons", *season_cols]
    pooled = history_df.agg(*(total(name).alias(name) for name in pooled_cols)).first()
    growth_ratio = pooled.last_year / pooled.year_before if pooled.year_before else 1.0
    annual_units = col("last_year") * growth_ratio**GROWTH_DAMPING

    def build_forecast(offset: int) -> Column:
        pooled_share = pooled[season_cols[offset]] / max(pooled.seasons, 1)
        own_share = fill_null(try_divide(season_cols[offset], "seasons"), pooled_share)
        return struct(
            lit(months[offset]).alias("forecast_month"),
            col(f"actual_{offset}").alias("actual_units"),
            col(f"year_earlier_{offset}").alias("last_year_units"),
            (
                annual_units
                * (
                    OWN_SEASON_WEIGHT * own_share
                    + (1 - OWN_SEASON_WEIGHT) * pooled_share
                )
            ).alias("forecast_units"),
        )

    return history_df.select(
        "category_id", inline(array(*map(build_forecast, range(horizon_months))))
    )


def _aggregate_sales_history(
    flat_sales: DataFrame, cutoff: date, months: list[date]
) -> DataFrame:
    """Return one row of unit totals for each subcategory that had sales before the cutoff.

    Years are counted back from the cutoff, the most recent being 1. Seasonality is estimated from that
    year and every earlier year with sales in all twelve months, as a partial year would distort it.
    """
    month = col("month")
    years_back = col("years_back")
    monthly_df = stage(
        require_keys(flat_sales, ["category_id", "order_date"])
        .filter("quantity > 0")
        .groupBy(
            normalize_for_comparison("category_id").alias("category_id"),
            month_start("order_date").alias("month"),
        )
        .agg(F.sum("quantity").alias("units"))
        .withColumn("years_back", ceil(months_between(lit(cutoff), month) / 12))
    )
    is_eligible_year = (years_back == 1) | (
        (years_back > 1) & (count_distinct(month) == 12)
    )
    years_df = monthly_df.groupBy(years_back).agg(
        is_eligible_year.alias("shows_seasons")
    )

    def sum_units(condition: Column, name: str) -> Column:
        return total(when(condition, col("units"))).alias(name)

    in_eligible_year = col("shows_seasons")
    totals = [
        sum_units(years_back == 1, "last_year"),
        sum_units(years_back == 2, "year_before"),
        sum_units(in_eligible_year, "seasons"),
    ]
    for offset, target_month in enumerate(months):
        totals += [
            sum_units(
                in_eligible_year & (F.month(month) == target_month.month),
                f"season_{offset}",
            ),
            sum_units(month == lit(target_month), f"actual_{offset}"),
            sum_units(
                month == lit(shift_months(target_month, -12)), f"year_earlier_{offset}"
            ),
        ]
    summary_df = (
        monthly_df.join(years_df, "years_back")
        .groupBy("category_id")
        .agg(F.max(years_back).alias("age"), *totals)
    )
    return summary_df.filter("age > 0")
