"""Test toxicity classification on held-out documents. The insults in the short examples are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from starloom.llm import jobs
from starloom.llm.toxicity import fit_toxicity
from starloom.llm.toxicity_features import FEATURES, Featurizer, Normalizer
from tests.llm.support import random_words, read_sample_rows, create_text_df
from tests.support import (
    collect_multiset,
    create_df,
    get_physical_plan,
    get_sample_dir,
    collect_tuples,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def make_comment(seed: int, toxic: bool) -> str:
    return " ".join(random_words(seed, 40) + ["grobnix", "zarfling"] * toxic)


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    predictions = {
        row.doc_id: row
        for row in jobs.toxicity_scores(spark, get_sample_dir("sf0.1")).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions.values()
    )
    labels = read_sample_rows("sf0.1", "labels", "doc_id", "toxic")
    scores, y_true = np.array(
        [
            (predictions[doc_id].score, toxic)
            for doc_id, toxic in labels
            if predictions[doc_id].held_out
        ]
    ).T
    assert y_true[scores >= 0.5].mean() > 0.95
    # The recall threshold is lower because about 5% of the texts labelled toxic are junk with no insults.
    assert (scores[y_true == 1] >= 0.5).mean() > 0.9
    assert np.square(scores - y_true).mean() < 0.015


def test_scores_are_independent_of_held_out_labels_and_other_columns(spark, tmp_path):
    docs_df, labels_df = (
        jobs.read_corpus_table(spark, get_sample_dir("sf0.001"), name)
        for name in ("documents", "labels")
    )
    flipped_label = when(jobs.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_multiset(
        jobs.toxicity_scores(spark, str(tmp_path))
    ) == collect_multiset(jobs.toxicity_scores(spark, get_sample_dir("sf0.001")))


def test_learns_out_of_lexicon_insults_from_dirty_data_and_detects_them_in_unseen_rows(
    spark,
):
    examples = [
        (doc_id, make_comment(doc_id, doc_id % 4 == 0)) for doc_id in range(160)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(160)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (-1, 0),
    ]
    train_df = create_text_df(spark, [*examples, examples[0], (None, "x"), (-1, None)])
    model = fit_toxicity(
        train_df, create_df(spark, labels, LABEL_SCHEMA), max_examples=120
    )

    clean_rows = [(1, make_comment(-1, False))] * 2 + [
        (None, None),
        (2, ""),
        (3, " ".join(random_words(-2, 50_000))),
    ]
    unseen_df = create_text_df(
        spark,
        [
            *clean_rows,
            (1, make_comment(-3, True)),
            (None, make_comment(-4, True).upper().replace("O", "0")),
        ],
    )
    assert collect_multiset(model.drop_toxic(unseen_df)) == collect_multiset(
        create_text_df(spark, clean_rows)
    )
    scores = dict(collect_tuples(model.score(unseen_df).select("text", "score")))
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    plan = get_physical_plan(model.drop_toxic(unseen_df))
    assert "Exchange" not in plan and plan.count("EvalPython") == 1
    assert collect_tuples(model.score(create_text_df(spark, []))) == []


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (2, 1)]], ids=["no labels", "one class"]
)
def test_falls_back_to_lexicon_without_both_label_classes(spark, labels):
    docs_df = create_text_df(spark, [(1, "what an idiot"), (2, "what an idea")])
    assert collect_tuples(
        fit_toxicity(docs_df, create_df(spark, labels, LABEL_SCHEMA))
        .drop_toxic(docs_df)
        .select("doc_id")
    ) == [(2,)]


def test_features_detect_obfuscated_insults_and_direct_address():
    featurizer = Featurizer(Normalizer(), {" grob": 0.9, " meh ": 0.2})

    def extract_features(text: str) -> dict[str, float]:
        return dict(zip(FEATURES, featurizer.features(text), strict=True))

    aggressive = extract_features("YOU are an 1d10t, a grobnix!")
    neutral = extract_features("you know that meh is not said by an idiot")
    assert (
        aggressive["abusive_words"],
        aggressive["addressed_share"],
        aggressive["strong_stem_density"],
    ) == (2, 1, 1 / 6)
    assert (
        neutral["abusive_words"],
        neutral["addressed_share"],
        neutral["weak_density"],
    ) == (1, 0, 1 / 10)
    assert all(
        aggressive[name] > 0 == neutral[name]
        for name in ("shouting_rate", "masking_rate", "exclamation_rate")
    )
    assert (
        extract_features("stuuupid")["listed_density"] == 1
        and extract_features("stuuupid")["stretching_rate"] > 0
    )
    assert not any(extract_features("").values())
