"""Tests for page language identification: held-out accuracy and signal precedence. Pages and hosts are synthetic."""

from __future__ import annotations

import pytest

from starloom.llm.jobs import page_languages
from starloom.llm.language_id import identify_languages
from starloom.llm.language_model import fit_language_model
from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import create_df, get_sample_dir, collect_tuples

EXAMPLE_SCHEMA = "lang string, text string"


def create_pages_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def labelled() -> list[tuple]:
    return list(dict.fromkeys(read_sample_rows("sf0.01", "documents", "lang", "text")))


@pytest.fixture(scope="module")
def model(spark, labelled):
    edge_cases = [(None, "no language"), ("xx", None), ("xx", "")]
    return fit_language_model(
        create_df(spark, labelled[::2] + edge_cases, EXAMPLE_SCHEMA),
        texts_per_language=100,
    )


def test_classifies_held_out_texts_accurately(spark, model, labelled):
    held_out = labelled[1::2]
    result_df = identify_languages(
        create_pages_df(
            spark, [(n, None, f"<p>{text}") for n, (_, text) in enumerate(held_out)]
        ),
        model,
    )
    assert model.languages == ["de", "en", "es", "fr"]
    assert sum(
        row.language == held_out[row.page_id][0] for row in result_df.collect()
    ) > 0.95 * len(held_out)


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, model, labelled, as_if_large
):
    def make_site_pages(host: str, language: str, count: int) -> list[tuple]:
        bodies = [
            text for lang, text in labelled if lang == language and len(text) > 1_500
        ][:count]
        return [
            (None, f"https://{host}/", f'<html lang="{language}"><p>{body}')
            for body in bodies
        ]

    crawl = (
        make_site_pages("news.example", "en", 120)
        + make_site_pages("zeitung.example.de", "de", 20)
        + make_site_pages("www.blogs.example", "es", 40)
    )
    crawl += make_site_pages("paris.blogs.example", "fr", 15)
    french_text = crawl[-1][2].partition("<p>")[2]
    cases = [
        ("en", None, None),
        ("en", "http://unseen.example", ""),
        ("de", "HTTP://mira@Unseen.DE.:80/x", "<p>"),
        (
            "es",
            "//unseen.blogs.example?q",
            f"<script>{french_text}</script><!-- {french_text} --><nav>{french_text}",
        ),
        ("fr", "paris.blogs.example/x", '<html lang="xx">'),
        ("de", "http://another.example", "<HTML class=x LANG='de-AT'>"),
        ("fr", "http://news.example", f'<html lang="en"><p>{french_text * 300}'),
    ]
    results = identify_languages(
        create_pages_df(
            spark, crawl + [(n, *case[1:]) for n, case in enumerate(cases)]
        ),
        model,
    ).collect()
    assert len(results) == len(crawl) + len(cases) and all(
        0.25 <= row.probability <= 1 for row in results
    )
    case_results = sorted(row for row in results if row.page_id is not None)
    assert [row.language for row in case_results] == [case[0] for case in cases]
    assert case_results[2][3:] == (None, None, "de", "unseen.de", "de")
    assert case_results[6][3:] == ("fr", "en", "en", "news.example", "example")


def test_ties_resolve_to_first_language_and_empty_input_returns_no_rows(spark, model):
    result_df = identify_languages(create_pages_df(spark, [(1, None, None)] * 2), model)
    assert (
        collect_tuples(result_df.select("page_id", "language", "probability"))
        == [(1, "de", 0.25)] * 2
    )
    assert collect_tuples(identify_languages(create_pages_df(spark, []), model)) == []


def test_model_without_training_data_predicts_null_language(spark):
    empty_model = fit_language_model(create_df(spark, [], EXAMPLE_SCHEMA))
    result_df = identify_languages(
        create_pages_df(spark, [(1, "http://a.example.co.uk", "<html lang=en>text")]),
        empty_model,
    )
    assert collect_tuples(result_df) == [
        (1, None, None, None, "en", None, "a.example.co.uk", "co.uk")
    ]


def test_job_mostly_matches_declared_languages_on_sample_data(spark):
    rows = page_languages(spark, get_sample_dir("sf0.01")).collect()
    assert len(rows) == len(read_sample_rows("sf0.01", "pages", "page_id"))
    assert sum(row.language == row.declared_language for row in rows) > 0.95 * len(rows)
