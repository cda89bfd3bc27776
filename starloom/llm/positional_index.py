"""A positional inverted index with phrase and proximity search, using only built-in DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    reverse,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from starloom.functions.columns import with_pushdown_barrier
from starloom.llm.rows import join_lookup_table, row_key, sanitize_text
from starloom.sources.scratch import stage

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def with_words(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words``: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""
    text = col("text")
    # For ASCII-only text, ``lower`` is equivalent to ``translate`` and several times faster.
    lowered = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, _UPPER, _LOWER)
    )
    words = with_pushdown_barrier(regexp_extract_all(lowered, lit(_WORD), 0))
    return (
        df.withColumn("text", sanitize_text()).withColumn("words", words).drop("text")
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An index made of ``documents`` (``doc`` number, ``key``, ``n_words``) and ``postings`` (``term``, ``doc``,
    ``position``).

    Postings are partitioned by document rather than by term, so the posting list of a very common term is spread
    across all tasks. Both tables can be written to Parquet and reloaded for later searches.
    """

    documents: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, vocabulary: DataFrame | None = None
    ) -> PositionalIndex:
        """Index all rows, optionally restricted to a materialized ``vocabulary`` of distinct ``term`` values."""
        numbered = docs.select(
            monotonically_increasing_id().alias("doc"), row_key().alias("key"), "text"
        )
        tokens = (
            with_words(numbered)
            .withColumn(
                "document", struct("key", size("words").cast("long").alias("n_words"))
            )
            .select(
                "doc", "document", posexplode_outer("words").alias("position", "term")
            )
        )
        if vocabulary is not None:
            tokens = join_lookup_table(
                tokens, vocabulary.select("term", lit(True).alias("wanted")), "term"
            )
            tokens = tokens.withColumn("term", when(col("wanted"), col("term")))
        # Store each document's metadata on its first entry, so a single pass over the texts yields both tables.
        is_first = isnull("position") | (col("position") == 0)
        doc_metadata = when(is_first, col("document")).alias("document")
        entries = stage(
            tokens.filter(is_first | isnotnull("term")).select(
                "term", "doc", "position", doc_metadata
            )
        )
        return cls(
            documents=entries.filter(isnotnull("document.n_words")).select(
                "doc", "document.*"
            ),
            postings=entries.filter(isnotnull("term")).drop("document"),
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Search for ``phrases``, a materialized table with a unique ``phrase`` id and its ``words``.

        Returns ``phrase``, ``doc``, ``start`` and ``end`` (word positions, exclusive). A match contains the
        words in order with at most ``slop`` intervening words, so 0 requires the exact phrase. For each
        occurrence of the phrase's rarest term, only the shortest match containing it is returned, if any.

        The postings of the rarest term, shifted by its offset, generate candidate positions, and those of
        the second rarest prune nearly all of them. The long posting lists of common terms are then read only
        for the remaining documents.
        """
        query_plans = stage(self._rarest_first(phrases))
        rarest = col("terms")[0]
        second_rarest = coalesce(get("terms", 1), col("terms")[0])
        anchors = query_plans.select(
            rarest.term.alias("term"), "phrase", array(second_rarest).alias("terms")
        )
        anchor_hits = join_lookup_table(
            self.postings, anchors, "term", "inner"
        ).withColumnRenamed("position", "anchor")
        second_postings = join_lookup_table(
            self.postings,
            query_plans.select(second_rarest.term.alias("term")),
            "term",
            "semi",
        )
        candidates = stage(
            _intersect_postings(anchor_hits, second_postings, slop)
            .select("phrase", "doc", "anchor")
            .distinct()
        )

        doc_postings = join_lookup_table(
            self.postings, stage(candidates.select("doc").distinct()), "doc", "semi"
        )
        term_hits = _intersect_postings(
            join_lookup_table(candidates, query_plans, "phrase", "inner"),
            doc_postings,
            slop,
        )
        hits = sort_array(collect_list(struct("offset", "position")))
        grouped = term_hits.groupBy("phrase", "doc", "anchor", "length").agg(
            hits.alias("hits")
        )
        bounds = grouped.withColumns(
            {
                "first": _find_phrase_end(reverse("hits"), -1),
                "last": _find_phrase_end(col("hits"), 1),
            }
        )
        full_matches = bounds.filter(
            col("last.offset") - col("first.offset") + 1 == col("length")
        )
        spans = full_matches.withColumns(
            {"start": col("first.position"), "end": col("last.position") + 1}
        )
        return spans.filter(col("end") - col("start") <= col("length") + slop).select(
            "phrase", "doc", "start", "end"
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return each ``phrase`` whose words are all indexed, with its ``terms`` and their offsets from the rarest."""
        frequencies = stage(self.postings.groupBy("term").count())
        words = phrases.select(
            "phrase",
            size("words").alias("length"),
            posexplode("words").alias("offset", "term"),
        )
        ranked = (
            join_lookup_table(words, frequencies, "term", "inner")
            .groupBy("phrase", "length")
            .agg(
                sort_array(collect_list(struct("count", "offset", "term"))).alias(
                    "terms"
                )
            )
            .filter(size("terms") == col("length"))
        )

        def rebase_offset(entry: Column) -> Column:
            return struct(
                entry.term.alias("term"),
                (entry.offset - col("terms")[0].offset).alias("offset"),
            )

        return ranked.select("phrase", transform("terms", rebase_offset).alias("terms"))


def _intersect_postings(
    candidates: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Match each candidate's ``terms`` to postings at the expected offset, or up to ``slop`` further from ``anchor``."""
    candidate_terms = candidates.select(
        "phrase", "doc", "anchor", size("terms").alias("length"), inline("terms")
    )
    exact_position = col("anchor") + col("offset")
    allowed_positions = sequence(
        exact_position, exact_position + signum("offset").cast("int") * slop
    )
    return candidate_terms.withColumn("position", explode(allowed_positions)).join(
        postings.hint("merge"), ["doc", "position", "term"], "semi"
    )


def _find_phrase_end(hits: Column, direction: int) -> Column:
    """Return the last hit reached from the anchor by greedily taking the nearest hit of the next word in ``direction``."""

    def advance(acc: Column, hit: Column) -> Column:
        is_next = (hit.offset == acc.offset + direction) & (
            (hit.position - acc.position) * direction > 0
        )
        return when(is_next, hit).otherwise(acc)

    return aggregate(
        hits, struct(lit(0).alias("offset"), col("anchor").alias("position")), advance
    )
