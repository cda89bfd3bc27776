"""Jobs that fit models. ``data_dir`` is the root of a warehouse or a directory of raw tables.

Predictive models hold out the last six months for evaluation and train on the data before them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.clock import YEAR_END_CLOSE, Clock
from starloom.functions.dates import shift_months
from starloom.models.elasticity import fit_elasticities
from starloom.models.forecast import forecast_units
from starloom.models.product_lines import classify_product_lines
from starloom.models.recommendations import recommend_products
from starloom.models.repeat_purchase import score_buyers
from starloom.models.segments import segment_buyers
from starloom.plans.layers import open_layers
from starloom.reports.lines import read_order_lines
from starloom.sources.schemas import PRODUCTS, SALES

HELD_OUT_MONTHS = 6


def _holdout_cutoff(clock: Clock) -> date:
    return shift_months(clock.as_of, -HELD_OUT_MONTHS)


def customer_segments(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_buyers(read_order_lines(spark, data_dir), clock.as_of)


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Predict each buyer's probability of ordering again within six months, alongside the actual outcome."""
    return score_buyers(
        read_order_lines(spark, data_dir), _holdout_cutoff(clock), HELD_OUT_MONTHS
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Recommend to each buyer ten products that they have not bought yet."""
    return recommend_products(read_order_lines(spark, data_dir), _holdout_cutoff(clock))


def demand_forecast(
    spark: SparkSession, data_dir: str, clock: Clock = YEAR_END_CLOSE
) -> DataFrame:
    """Forecast each subcategory's monthly units six months ahead, alongside actual sales."""
    sales_df = open_layers(spark, data_dir, clock).flat_sales(
        product_columns=["category_id"]
    )
    return forecast_units(sales_df, _holdout_cutoff(clock), HELD_OUT_MONTHS)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product."""
    return fit_elasticities(open_layers(spark, data_dir).bronze(SALES))


def product_line_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on product names and predict the product line where cleansing leaves it unknown."""
    return classify_product_lines(open_layers(spark, data_dir).bronze(PRODUCTS))
