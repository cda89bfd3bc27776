"""Repeat purchase probability, estimated by logistic regression on each buyer's purchase history.

The model trains on point-in-time snapshots: each buyer's features as of an earlier date, labelled by
whether they ordered in the following months. All training data precedes the cutoff.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from starloom.functions.dates import shift_months
from starloom.operators.rows import union_all
from starloom.reports.lines import filter_known_purchases
from starloom.sources.scratch import stage

FEATURES = (
    "recency_days",
    "purchase_days",
    "tenure_days",
    "days_last_quarter",
    "days_last_year",
)

# Training on two consecutive periods averages out seasonality.
TRAINING_PERIODS = 2


def _build_buyer_features(
    purchase_days_df: DataFrame, cutoff: date, horizon_months: int
) -> DataFrame:
    """Build features for buyers who ordered before ``cutoff``, labelled by whether they ``bought`` within the horizon."""
    age_days = datediff(lit(cutoff), "order_date")
    past_age_days = when(age_days > 0, age_days)
    buyers_df = purchase_days_df.groupBy("customer_id").agg(
        F.min(past_age_days).alias("recency_days"),
        count(past_age_days).alias("purchase_days"),
        F.max(past_age_days).alias("tenure_days"),
        count_if(past_age_days <= 91).alias("days_last_quarter"),
        count_if(past_age_days <= 365).alias("days_last_year"),
        bool_or(
            (age_days <= 0)
            & (col("order_date") < lit(shift_months(cutoff, horizon_months)))
        ).alias("bought"),
    )
    feature_exprs = {f"log_{name}": log1p(name) for name in FEATURES} | {
        "recency_years": col("recency_days") / 365
    }
    assembler = VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
    return assembler.transform(
        buyers_df.filter("purchase_days > 0").withColumns(feature_exprs)
    )


def score_buyers(lines: DataFrame, cutoff: date, horizon_months: int = 6) -> DataFrame:
    """Return the order ``probability`` and actual outcome for each buyer known at ``cutoff``, the first of a month."""
    purchase_days_df = stage(
        filter_known_purchases(lines).select("customer_id", "order_date").distinct()
    )
    snapshot_dates = [
        shift_months(cutoff, -horizon_months * period)
        for period in range(1, TRAINING_PERIODS + 1)
    ]
    train_df = stage(
        union_all(
            _build_buyer_features(purchase_days_df, as_of, horizon_months)
            for as_of in snapshot_dates
        ).select("features", col("bought").cast("double").alias("label"))
    )
    scored_df = _build_buyer_features(purchase_days_df, cutoff, horizon_months)
    num_examples, num_positives = train_df.agg(
        count("*"), count_if(col("label") > 0)
    ).first()
    if 0 < num_positives < num_examples:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=0.001, predictionCol="probability"
        )
        scored_df = regression.fit(train_df).transform(scored_df)
    else:
        scored_df = scored_df.withColumn(
            "probability", lit((num_positives + 1) / (num_examples + 2))
        )
    probability = F.round("probability", 6).alias("probability")
    return scored_df.select(
        "customer_id", "recency_days", "purchase_days", "bought", probability
    )
