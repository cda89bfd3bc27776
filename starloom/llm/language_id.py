"""Language identification for web pages using Bayesian evidence fusion.

    P(language | page)  ~  P(text | language) * P(declaration | language) * P(language | host)

The last two factors are estimated from the input pages by summing their text-only probabilities, so
declarations are weighted by their observed accuracy. Priors are smoothed hierarchically (host, domain,
URL suffix, whole crawl), with more shrinkage for groups with fewer pages. Counts are leave-one-out, so each
page is excluded from its own estimates. HTML is parsed once; only a few values per page are staged and shuffled.
"""

from __future__ import annotations

import html

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    transform,
    when,
    zip_with,
)

from starloom.functions.columns import with_pushdown_barrier, fill_null
from starloom.llm.language_model import LanguageModel
from starloom.llm.rows import (
    join_lookup_table,
    make_row_udf,
    broadcast_model,
    sanitize_text,
)
from starloom.sources.scratch import stage

# Pseudo-count, in pages, that each level assigns to its parent level's prior.
SMOOTHING = 5.0
# Prior probability that a page's declared language is correct.
ASSUMED_ACCURACY = 0.8

_URL_LEVELS = ("suffix", "domain", "host")
_NON_TEXT_MARKUP = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|[a-z/!?][^<>]*+>)"
_ROOT_LANGUAGE = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_META_LANGUAGE = r"""(?i)<meta\s+http-equiv=["']?content-language["']?\s+content=["']?([a-z]{2,3})(?![a-z])"""
_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# A top-level domain, including the generic second-level label used under some country codes (e.g. co.uk).
_SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)"


def identify_languages(
    pages: DataFrame, model: LanguageModel, smoothing: float = SMOOTHING
) -> DataFrame:
    """Return the most likely ``language`` and its ``probability`` for each row (``page_id``, ``url``, ``html``).

    The result also includes the signals: ``text_language``, ``declared_language``, ``prior_language``, ``host``
    and ``suffix``. Missing signals are uninformative: a page with null or empty HTML is classified by its URL,
    and pages without a URL are grouped as one host. HTML is never truncated. Ties are broken alphabetically,
    and a model with no languages yields nulls. Duplicate rows are each counted, ids are passed through
    unchecked, and other columns are ignored.
    """
    signals_df = _extract_language_signals(pages, model)
    if model.languages:
        signals_df = _with_posterior(stage(signals_df), model.languages, smoothing)
    else:
        signals_df = signals_df.withColumns(
            dict.fromkeys(("own", "prior", "posterior"), array().cast("array<double>"))
        )

    def argmax_language(col_name: str) -> Column:
        index = array_position(col(col_name), array_max(col_name)) - 1
        return get(lit(model.languages).cast("array<string>"), index.cast("int"))

    return signals_df.select(
        "page_id",
        argmax_language("posterior").alias("language"),
        F.round(array_max("posterior"), 9).alias("probability"),
        when(array_min("own") < array_max("own"), argmax_language("own")).alias(
            "text_language"
        ),
        nullif("declared", lit("")).alias("declared_language"),
        argmax_language("prior").alias("prior_language"),
        *(nullif(name, lit("")).alias(name) for name in ("host", "suffix")),
    )


def _extract_language_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract each page's host, domain, suffix, ``declared`` language and text-only probabilities (``own``)."""
    markup = col("html")
    declarations = (
        nullif(regexp_extract(markup, regex, 1), lit(""))
        for regex in (_ROOT_LANGUAGE, _META_LANGUAGE)
    )
    host = regexp_extract(lower(sanitize_text("url")), _HOST, 1)
    parsed_df = pages.select(
        "page_id", host.alias("host"), sanitize_text("html").alias("html")
    ).withColumns(
        {
            "domain": regexp_extract("host", rf"(?:^|\.)((?:[^.]+\.)?{_SUFFIX})$", 1),
            "suffix": regexp_extract("host", rf"(?:^|\.)({_SUFFIX})$", 1),
            "declared": lower(coalesce(*declarations, lit(""))),
        }
    )
    if not model.languages:
        return parsed_df.drop("html")
    model_broadcast = broadcast_model(pages.sparkSession, model)
    score_udf = make_row_udf(
        lambda text: model_broadcast.value.log_likelihoods(html.unescape(text)),
        "array<double>",
    )
    scored_df = parsed_df.withColumn(
        "own", score_udf(regexp_replace(markup, _NON_TEXT_MARKUP, " "))
    ).drop("html")
    return _normalize_weights(
        scored_df, "own", transform("own", lambda value: exp(value))
    )


def _with_posterior(
    signals_df: DataFrame, languages: list[str], smoothing: float
) -> DataFrame:
    """Add each page's URL-based ``prior`` and its ``posterior``."""

    def sum_elementwise(col_name: str) -> Column:
        return array(
            *(
                fill_null(F.sum(col(col_name)[index]), 0.0)
                for index in range(len(languages))
            )
        )

    # Treat declared languages that the model does not support as undeclared.
    signals_df = signals_df.withColumn(
        "claim", array_position(lit(languages), col("declared")) - 1
    )
    counts_df = stage(
        signals_df.groupBy(*_URL_LEVELS, "claim").agg(
            sum_elementwise("own").alias("pages")
        )
    )
    for level in (*_URL_LEVELS, "claim"):
        signals_df = join_lookup_table(
            signals_df,
            stage(
                counts_df.groupBy(level).agg(
                    sum_elementwise("pages").alias(f"{level}_pages")
                )
            ),
            level,
        )
    global_counts = lit(counts_df.agg(sum_elementwise("pages")).first()[0])
    declared_counts = lit(
        counts_df.filter("claim >= 0").agg(sum_elementwise("pages")).first()[0]
    )

    signals_df = signals_df.withColumn(
        "prior", array_repeat(lit(1 / len(languages)), len(languages))
    )
    for page_counts in (
        global_counts,
        *(col(f"{level}_pages") for level in _URL_LEVELS),
    ):
        smoothed = zip_with(
            _leave_one_out_counts(page_counts),
            "prior",
            lambda count, prior: count + smoothing * prior,
        )
        signals_df = _normalize_weights(signals_df, "prior", smoothed)

    def joint_probability(text_prob: Column, index: Column) -> Column:
        error_prob = (1 - ASSUMED_ACCURACY) / max(len(languages) - 1, 1)
        assumed_prob = when(index == col("claim"), ASSUMED_ACCURACY).otherwise(
            error_prob
        )
        declared_prob = (
            col("claim_pages")[index] - text_prob + smoothing * assumed_prob
        ) / (declared_counts[index] - text_prob + smoothing)
        return (
            text_prob
            * when(col("claim") >= 0, declared_prob).otherwise(1.0)
            * col("prior")[index]
        )

    return _normalize_weights(
        signals_df, "posterior", transform("own", joint_probability)
    )


def _leave_one_out_counts(page_counts: Column) -> Column:
    return zip_with(
        page_counts,
        "own",
        lambda count, text_prob: greatest(count - text_prob, lit(0.0)),
    )


def _normalize_weights(df: DataFrame, col_name: str, weights: Column) -> DataFrame:
    """Set ``col_name`` to ``weights``, normalized to sum to 1."""
    normalized = aggregate(
        col_name,
        lit(0.0),
        lambda acc, weight: acc + weight,
        lambda total: transform(col_name, lambda w: w / total),
    )
    return df.withColumn(col_name, with_pushdown_barrier(weights)).withColumn(
        col_name, normalized
    )
