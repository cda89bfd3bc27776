"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the session, the previous stage's output, and the data directory containing the labels
and the benchmark. Its output is materialized before the next stage starts, so losing an executor costs
only a retry.

In every stage, null text is treated as empty and stays null, text is never truncated, extra columns
pass through, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.jobs import TRAINING_MIX, read_corpus_table, train_toxicity_model
from starloom.llm.mixing import mix_sources
from starloom.llm.pii import redact_personal_data
from starloom.llm.text_dedup import drop_near_duplicates
from starloom.session import build_session
from starloom.sources.scratch import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop the rows it flags as toxic, regardless of id."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per cluster at 80% five-word shingle similarity. Rows without words are all kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows without PII are unchanged."""
    return redact_personal_data(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target. A row appears at most twice, numbered by ``copy``."""
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
