"""Per-language text likelihoods using naive Bayes over hashed byte n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, pmod, xxhash64

from starloom.llm.rows import limit_arrow_batch_size, sanitize_text

TEXTS_PER_LANGUAGE = 2_000
MAX_LANGUAGES = 200
NGRAM_ORDERS = (2, 3, 4)
BUCKET_BITS = 16
# Interpolation weight for smoothing each language's distribution with the mean over all languages.
BACKGROUND_WEIGHT = 0.05

_BYTES_PER_STEP = 1 << 14


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model. ``log_probabilities`` has one row per language and one column per n-gram hash bucket."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: str) -> np.ndarray:
        """Return the text's log-likelihood per language, shifted so the maximum is 0. Empty text yields all zeros."""
        scores = np.zeros(len(self.languages))
        for buckets in _ngram_buckets(text):
            scores += self.log_probabilities.take(buckets, axis=1).sum(
                axis=1, dtype=np.float64
            )
        # Overlapping n-grams are highly correlated, so divide by the number of n-grams each byte appears in.
        return (scores - scores.max()) / sum(NGRAM_ORDERS)


def fit_language_model(
    docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Fit the model on a hash-based sample of about ``texts_per_language`` rows (``text``, ``lang``) per language.

    Rows with no language or text are ignored. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled_df = docs.select("lang", sanitize_text().alias("text")).dropna()
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The examples have more than {MAX_LANGUAGES} languages")
    languages = sorted(doc_counts)
    ngram_counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    if languages:
        lang_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
        doc_count = get(
            lit([doc_counts[language] for language in languages]), lang_index
        )
        sample_df = labelled_df.filter(
            pmod(xxhash64("text"), doc_count) < texts_per_language
        ).select(lang_index, "text")
        limit_arrow_batch_size(docs.sparkSession)
        partial_counts_df = sample_df.mapInArrow(
            _count_ngrams, "language long, bucket long, seen long"
        )
        table = (
            partial_counts_df.groupBy("language", "bucket")
            .agg(F.sum("seen").alias("seen"))
            .toArrow()
        )
        ngram_counts[table["language"].to_numpy(), table["bucket"].to_numpy()] = table[
            "seen"
        ].to_numpy()
    nonempty_rows = np.flatnonzero(ngram_counts.any(axis=1))
    probs = ngram_counts[nonempty_rows] / ngram_counts[nonempty_rows].sum(
        axis=1, keepdims=True
    )
    smoothed = (
        (1 - BACKGROUND_WEIGHT) * probs
        + BACKGROUND_WEIGHT * probs.sum(axis=0) / max(len(nonempty_rows), 1)
        + 1e-12
    )
    return LanguageModel(
        [languages[index] for index in nonempty_rows],
        np.log(smoothed).astype(np.float32),
    )


def _ngram_buckets(text: str) -> Iterator[np.ndarray]:
    words = text.lower().encode().split()
    data = b" ".join([b"", *words, b""]) if words else b""
    for start in range(0, len(data), _BYTES_PER_STEP):
        codes = np.frombuffer(
            data[start : start + _BYTES_PER_STEP + max(NGRAM_ORDERS) - 1], np.uint8
        ).astype(np.uint32)
        ngrams, ngram_arrays = codes, []
        for order in range(2, max(NGRAM_ORDERS) + 1):
            ngrams = (ngrams[:-1] << 8) | codes[order - 1 :]
            if order in NGRAM_ORDERS:
                ngram_arrays.append(ngrams[:_BYTES_PER_STEP])
        yield (np.concatenate(ngram_arrays) * np.uint32(0x9E3779B1)) >> (
            32 - BUCKET_BITS
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for batch in batches:
        for language, text in zip(*batch.columns):
            for buckets in _ngram_buckets(text.as_py()):
                np.add.at(counts_by_language[language.as_py()], buckets, 1)
    for language, counts in counts_by_language.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": np.full(len(buckets), language),
                "bucket": buckets,
                "seen": counts[buckets],
            }
        )
