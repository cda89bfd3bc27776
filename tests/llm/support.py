"""Test helpers for the corpus operators. All generated text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, get_sample_dir

CORPUS_TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key node root doc document words parts spans score score_features classes features prediction probability "
    "rawPrediction group quota size draw place redacted sketch tally shard payload digest own prior host"
).split()


def random_words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random words, nearly all distinct."""
    rng = random.Random(seed)
    return ["".join(rng.choices("ghijklmnopqrstuvwxyz", k=6)) for _ in range(count)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name that could collide with an operator's own columns."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def create_text_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def read_sample_rows(scale: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without Spark."""
    arrow_table = pq.read_table(f"{get_sample_dir(scale)}/{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null id, or ``None`` if there is none."""
    return min((value for value in ids if value is not None), default=None)
