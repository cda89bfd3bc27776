"""Behavioural segmentation of buyers using k-means."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from starloom.reports.customers import compute_rfm_metrics
from starloom.sources.scratch import stage

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def segment_buyers(
    lines: DataFrame, as_of: date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each buyer's recency, frequency and monetary value (RFM) with their assigned ``segment``.

    The metrics are log-transformed and standardised so that a few very large accounts do not form
    clusters of their own. Segments are numbered from 0 in ascending order of centroid spend.
    """
    rfm_df = stage(compute_rfm_metrics(lines, as_of))
    log_features = {name: log1p(greatest(name, lit(0))) for name in RFM_COLUMNS}
    moments = rfm_df.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in log_features.values())
    ).first()
    if not any(stddev for _, stddev in moments):
        return rfm_df.withColumn("segment", lit(0))
    scaled_features = {
        f"{name}_scaled": (feature - mean) / stddev if stddev else lit(0.0)
        for (name, feature), (mean, stddev) in zip(log_features.items(), moments)
    }
    features_df = VectorAssembler(
        inputCols=list(scaled_features), outputCol="features"
    ).transform(rfm_df.withColumns(scaled_features))
    # The default block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005, solver="row").fit(
        features_df
    )
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)),
        key=lambda cluster: centroids[cluster][RFM_COLUMNS.index("monetary")],
    )
    segment = (array_position(lit(clusters_by_spend), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(features_df).select(
        *rfm_df.columns, segment.alias("segment")
    )
