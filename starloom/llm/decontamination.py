"""Benchmark decontamination: detect n-gram overlap between test items and training documents via a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from starloom.functions.columns import fill_null
from starloom.llm.positional_index import PositionalIndex, with_words
from starloom.llm.rows import filter_by_key, join_lookup_table
from starloom.sources.scratch import stage

WINDOW_WORDS = 10


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the overlap between each row of ``docs`` and the benchmark items (``item_id``, ``text``).

    Every ``window``-word n-gram of an item is searched as a phrase; shorter items are searched whole. ``slop``
    is the number of extra words allowed within a match. The result has ``doc_id``, ``n_words``, the matched
    ``spans`` (word offsets, end exclusive), ``n_hit`` (words covered by the spans) and the sorted ``item_ids``.

    Text that is null or has no words matches nothing, on either side, and long texts are not truncated.
    Rows with duplicate or null ids each get their own result. Item ids are deduplicated; an item with a null
    id counts toward ``n_hit`` but is omitted from ``item_ids``. Other columns are ignored.
    """
    index, matches_df, phrase_items_df = _search_benchmark_windows(
        docs, benchmark, window, slop
    )
    spans_df = matches_df.groupBy("doc").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    doc_items_df = join_lookup_table(
        matches_df.select("doc", "phrase").distinct(),
        phrase_items_df,
        "phrase",
        "inner",
    )
    item_ids_df = doc_items_df.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    overlap_df = index.documents.join(spans_df.hint("merge"), "doc", "left").join(
        item_ids_df.hint("merge"), "doc", "left"
    )
    return overlap_df.select(
        col("key.id").alias("doc_id"),
        "n_words",
        coalesce("spans", array()).alias("spans"),
        fill_null(_count_covered_positions(col("spans")), 0)
        .cast("long")
        .alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no overlap, preserving all columns."""
    index, matches_df, _ = _search_benchmark_windows(docs, benchmark, window, slop)
    contaminated_df = index.documents.join(
        matches_df.select("doc").distinct(), "doc", "semi"
    )
    return filter_by_key(docs, stage(contaminated_df.select("key")), "anti")


def _search_benchmark_windows(
    docs: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> tuple[PositionalIndex, DataFrame, DataFrame]:
    """Return the index, the matches for all distinct windows, and the mapping from ``phrase`` id to ``item_id``."""
    items_df = with_words(benchmark.select("item_id", "text")).filter(size("words") > 0)
    window_starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngrams = transform(window_starts, lambda start: F.slice("words", start, window))
    phrase_id = unhex(md5(array_join("words", " ")))
    windows_df = stage(
        items_df.select("item_id", explode(ngrams).alias("words")).withColumn(
            "phrase", phrase_id
        )
    )
    index = PositionalIndex.build(
        docs, stage(items_df.select(explode("words").alias("term")).distinct())
    )
    matches_df = index.search(windows_df.select("phrase", "words").distinct(), slop)
    return index, stage(matches_df), windows_df.select("phrase", "item_id")


def _count_covered_positions(sorted_spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        newly_covered = max_end - greatest(acc.reach, span.start)
        return struct(
            (acc.covered + newly_covered).alias("covered"), max_end.alias("reach")
        )

    return aggregate(
        sorted_spans, struct(lit(0).alias("covered"), lit(0).alias("reach")), merge_span
    ).covered
