"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon used for the density features is learned from the labelled texts. If a text's own label leaked
into its features, the trees would overfit to the lexicon. The examples are therefore split into folds, and
each fold is featurized with an out-of-fold lexicon. One fold is held out from training for calibration.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    inline,
    length,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from starloom.functions.columns import total
from starloom.llm.rows import (
    join_lookup_table,
    make_row_udf,
    broadcast_model,
    unique_column_name,
    sanitize_text,
)
from starloom.llm.toxicity_features import FEATURES, INSULTS, Featurizer, Normalizer
from starloom.sources.scratch import stage

MAX_EXAMPLES = 12_000
FOLDS = 4
# Approximate terms per lexicon, maximum term length, and minimum number of toxic texts a term must occur in.
LEXICON_SIZE = 4_000
MAX_CUE_LENGTH = 40
MIN_TOXIC_TEXTS = 3
# Density of listed insults at which the untrained fallback scores 0.5.
UNTRAINED_MIDPOINT = 0.005


@dataclass(frozen=True)
class ToxicityModel:
    """Model returned by ``fit_toxicity``. ``featurizer`` is a broadcast ``Featurizer`` fitted on all examples."""

    featurizer: Broadcast
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that each row's ``text`` is toxic as ``output_col``, replacing it if it exists.

        The score depends only on the full text, so ids may be duplicated or null. Null text is treated as
        empty. All rows and other columns are preserved, and no shuffle is needed.
        """
        featurizer = self.featurizer
        featurize_udf = make_row_udf(
            lambda text: featurizer.value.features(text), "array<double>"
        )
        features_col = unique_column_name(docs, f"{output_col}_features")
        featurized = docs.drop(output_col).withColumn(
            features_col, featurize_udf(sanitize_text())
        )
        if self.trees is None:
            density = col(features_col)[FEATURES.index("listed_density")]
            return featurized.withColumn(
                output_col, density / (density + UNTRAINED_MIDPOINT)
            ).drop(features_col)
        calibration = (
            self.calibration.copy()
            .setFeaturesCol(features_col)
            .setPredictionCol(output_col)
        )
        return calibration.transform(
            _with_raw_score(featurized, features_col, self.trees)
        ).drop(features_col)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    insults: Sequence[str] = INSULTS,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Up to roughly ``max_examples`` documents are sampled by hash. Identical texts are deduplicated and count
    as toxic if any of their labels is 1. Null ids, null labels and other columns are ignored. If either class
    is missing, no trees are trained and the score falls back to the density of ``insults``.
    """
    spark = docs.sparkSession
    normalizer = Normalizer()
    examples = _sample_training_examples(docs, labels, max_examples)
    if examples.filter("fold > 0").agg(F.min("label"), F.max("label")).first() != (
        0,
        1,
    ):
        return ToxicityModel(
            broadcast_model(spark, Featurizer(normalizer, {}, insults))
        )

    *fold_featurizers, final_featurizer = (
        Featurizer(normalizer, lexicon, insults)
        for lexicon in _build_fold_lexicons(examples, normalizer)
    )
    broadcast_featurizers = broadcast_model(spark, fold_featurizers)
    featurize_udf = make_row_udf(
        lambda text, fold: broadcast_featurizers.value[fold].features(text),
        "array<double>",
    )
    featurized = examples.select(
        "draw", "fold", "label", featurize_udf("text", "fold").alias("features")
    )
    # Small vectors for a bounded sample fit in one partition, and a fixed row order makes training deterministic.
    featurized = stage(featurized.repartition(1).sortWithinPartitions("draw"))

    classifier = GBTClassifier(
        maxIter=16, maxDepth=3, stepSize=0.3, minInstancesPerNode=2, maxBins=64, seed=1
    )
    gbt_model = classifier.fit(
        featurized.filter("fold > 0").withColumn(
            "features", array_to_vector("features")
        )
    )
    # Add (0, 0) and (1, 1) so the calibration curve covers raw scores that a small holdout fold may lack.
    endpoints = spark.range(2, numPartitions=1).select(
        col("id").cast("double").alias("features"), "id"
    )
    holdout = (
        _with_raw_score(featurized.filter("fold = 0"), "features", gbt_model)
        .select("features", "label")
        .union(endpoints)
    )
    return ToxicityModel(
        broadcast_model(spark, final_featurizer),
        gbt_model,
        IsotonicRegression().fit(holdout),
    )


def _with_raw_score(
    df: DataFrame, features_col: str, gbt_model: GBTClassificationModel
) -> DataFrame:
    """Replace the array in ``features_col`` with the model's uncalibrated probability."""
    probability_col = unique_column_name(df, "classes")
    gbt_model = (
        gbt_model.copy().setFeaturesCol(features_col).setProbabilityCol(probability_col)
    )
    vectorized = df.withColumn(features_col, array_to_vector(features_col))
    scored = (
        gbt_model.setRawPredictionCol("").setPredictionCol("").transform(vectorized)
    )
    return scored.withColumn(features_col, vector_to_array(probability_col)[1]).drop(
        probability_col
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return a staged sample of distinct texts, each with its ``label``, hash (``draw``) and ``fold``."""
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    sampled_labels = stage(
        _sample_by_hash(valid_labels, "doc_id", limit)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labelled_docs = join_lookup_table(
        docs.select("doc_id", sanitize_text().alias("text")),
        sampled_labels,
        "doc_id",
        "inner",
    )
    # Many texts can share one id, so apply the limit again after the join.
    texts = _sample_by_hash(
        stage(labelled_docs.groupBy("text").agg(F.max("label").alias("label"))),
        "text",
        limit,
    )
    text_hash = xxhash64(lit("fold"), "text")
    return texts.withColumns({"draw": text_hash, "fold": pmod(text_hash, lit(FOLDS))})


def _sample_by_hash(df: DataFrame, key_col: str, limit: int) -> DataFrame:
    return df.filter(pmod(xxhash64(key_col), lit(max(df.count(), 1))) < limit)


def _build_fold_lexicons(
    examples: DataFrame, normalizer: Normalizer
) -> list[dict[str, float]]:
    """Build an out-of-fold lexicon of toxic terms for each fold, followed by one built from all folds.

    A term's weight is the Wilson lower bound on the toxic rate of the texts that contain it, rescaled so
    that the base rate maps to 0.
    """
    base_rate = examples.agg(avg("label")).first()[0]
    with_terms = examples.withColumn(
        "cues", make_row_udf(normalizer.cues, "array<string>")("text")
    )
    terms = with_terms.select("fold", "label", explode("cues").alias("cue")).filter(
        length("cue") <= MAX_CUE_LENGTH
    )

    def count_out_of_fold(fold: int) -> Column:
        label = when(col("fold") != fold, col("label"))
        return struct(
            lit(fold).alias("fold"),
            total(label).alias("toxic"),
            count(label).alias("texts"),
        )

    counts = terms.groupBy("cue").agg(
        array(*map(count_out_of_fold, range(FOLDS + 1))).alias("counts")
    )
    frequent_terms = counts.select("cue", inline("counts")).filter(
        col("toxic") >= MIN_TOXIC_TEXTS
    )
    weight = (_wilson_lower_bound(col("toxic"), col("texts")) - base_rate) / (
        1 - base_rate
    )
    predictive_terms = frequent_terms.select(
        "fold", "cue", weight.alias("weight")
    ).filter("weight > 0.15")
    lexicons = [{} for _ in range(FOLDS + 1)]
    for row in predictive_terms.orderBy(desc("weight"), "cue", "fold").take(
        LEXICON_SIZE * len(lexicons)
    ):
        lexicons[row.fold][row.cue] = row.weight
    return lexicons


def _wilson_lower_bound(
    successes: Column, trials: Column, z_score: float = 2.0
) -> Column:
    """Return the lower bound of the Wilson score interval."""
    margin = z_score * sqrt(successes * (trials - successes) / trials + z_score**2 / 4)
    return (successes + z_score**2 / 2 - margin) / (trials + z_score**2)
