"""Job entry points that run each corpus operator with production settings on the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, sort_array

from starloom.clock import YEAR_END_CLOSE, Clock
from starloom.functions.columns import fill_null
from starloom.llm import credentials, pii
from starloom.llm.decontamination import find_contamination
from starloom.llm.embedding_dedup import find_similar_embeddings
from starloom.llm.language_id import identify_languages
from starloom.llm.language_model import fit_language_model
from starloom.llm.mixing import MixConfig, plan_mix, cyclic_weights
from starloom.llm.shingles import MinMaxHasher
from starloom.llm.spans import summarize_spans
from starloom.llm.text_dedup import find_near_duplicates
from starloom.llm.token_counts import count_tokens
from starloom.llm.toxicity import ToxicityModel, fit_toxicity
from starloom.llm.warc import ArchiveSettings, read_warc, write_warc
from starloom.sources.scratch import new_scratch_path

TRAINING_MIX = MixConfig(cyclic_weights([3, 1, 2]), budget=1.5, max_repeats=2)
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% holdout split, whose labels are excluded from training. Null ids are not held out."""
    return fill_null(crc32(col("doc_id").cast("string")) % 5 == 0, False)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout split."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out()
    )
    return fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels_df
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its text, markup and URL. The text model is trained on ``documents``."""
    model = fit_language_model(read_corpus_table(spark, data_dir, "documents"))
    return identify_languages(read_corpus_table(spark, data_dir, "pages"), model)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.95, its connected component and its ``kept`` flag."""
    components_df = find_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the emails, IP addresses, card numbers, phone numbers and other PII in each document."""
    pii_df = pii.find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    return pii_df.select("doc_id", *summarize_spans(col("spans"), pii.BASE_KINDS))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secret assignments, access keys, long hex strings and linked credential parts in each document."""
    secrets_df = credentials.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    return secrets_df.select(
        "doc_id", *summarize_spans(col("spans"), credentials.BASE_KINDS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats."""
    plan_df = plan_mix(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)
    sampled_words = col("size") * col("copies")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag context overflows. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability. Use the held-out rows to evaluate the model on unseen text."""
    scored_df = train_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, based on four-word shingles, and its ``kept`` flag."""
    components_df = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinMaxHasher(shingle_words=4)
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "kept")


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    clock: Clock = YEAR_END_CLOSE,
) -> DataFrame:
    """Write pages to WARC and read the records back. Without ``folder``, the archive is deleted on application exit."""
    folder = folder or new_scratch_path(spark, "archive")
    write_warc(
        read_corpus_table(spark, data_dir, "pages"),
        folder,
        ArchiveSettings(clock.run_time),
    )
    records_df = read_warc(spark, folder, payloads=False)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


JOBS = (
    page_languages,
    embedding_duplicates,
    personal_data,
    leaked_secrets,
    source_mix,
    document_tokens,
    toxicity_scores,
    text_duplicates,
    archived_pages,
    benchmark_overlap,
)
