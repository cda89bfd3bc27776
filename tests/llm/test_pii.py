"""Test PII detection against a plain regex reference. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.jobs import personal_data
from starloom.llm.pii import (
    BASE_KINDS,
    AnchorScanner,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    read_sample_rows,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import (
    collect_multiset,
    create_df,
    get_physical_plan,
    get_sample_dir,
    collect_tuples,
)

SCANNER = AnchorScanner()
FRAGMENTS = [
    *"a@.-+ ()09_İ😀",
    "255",
    "256",
    "1.2.",
    "0001",
    "4111 1111 ",
    "1111-1111",
    "b.example",
    "+1 5",
    "٣",
]


def passes_luhn(digits: list[int]) -> bool:
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def expected_base_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_anchor_scan_matches_full_regex_scan(text):
    assert [
        span for span in SCANNER.spans(text) if span[0] in BASE_KINDS
    ] == expected_base_spans(text)


@pytest.mark.parametrize(
    "text, kind, value",
    [
        (
            "write to mira.v [at] post [dot] example!",
            "spelled_email",
            "mira.v [at] post [dot] example",
        ),
        ("from 2001:db8::8a2e:370:7334.", "ipv6", "2001:db8::8a2e:370:7334"),
        ("see FTP://mira:pw@files/x", "url_login", "mira:pw"),
        ("Phone no. (030) 555-0100 or so", "local_phone", "(030) 555-0100"),
        (
            "IBAN: DE89 3704 0044 0532 0130 00 is mine",
            "iban",
            "DE89 3704 0044 0532 0130 00",
        ),
        ("my SSN is 078-05-1120", "ssn", "078-05-1120"),
        ("Account number: 12-345678.", "account", "12-345678"),
        ("passport X1234567", "passport", "X1234567"),
        ("at 221B Old Baker Street, upstairs", "street", "221B Old Baker Street"),
        ("in der Lindenstraße 12a wohnt", "street", "Lindenstraße 12a"),
    ],
)
def test_detects_extended_pii_kinds_from_keywords_and_url_schemes(text, kind, value):
    assert [
        (detected_kind, text[start:end])
        for detected_kind, start, end in SCANNER.spans(text)
    ] == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "hotel 12345678",
        "IBAN DE00 3704 0044 0532 0130 00",
        "ssn 666-12-3456",
        "at 12:30:45",
        "a long road",
        "@home",
    ],
)
def test_pii_lookalikes_are_not_redacted(text):
    assert SCANNER.redacted(text) is None


@pytest.mark.parametrize(
    "unit", ["1", "a@", "1.", "+1", "a", "dead:", " road", "http://"]
)
def test_repeated_anchors_are_scanned_in_linear_time(unit):
    assert SCANNER.spans(f"{unit * 100_000} x@y.example")[0][0] == "email"


def test_redaction_changes_only_detected_spans(spark):
    rows = [
        (
            1,
            "é +1 4111 1111 1111 1111, 4111111111111111@b.example or 10.0.0.1",
            "en",
            "a",
            0,
        )
    ] * 2
    rows += [
        (None, None, None, None, None),
        (2, "", "en", None, 5),
        (3, "word " * 200_000, None, "a", 7),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    redacted_text = "é +1 4111 1111 1111 1111, [EMAIL] or [IP]"
    expected_df = with_conflicting_columns(
        create_df(
            spark,
            [(1, redacted_text, "en", "a", len(redacted_text))] * 2 + rows[2:],
            DOCUMENT_SCHEMA,
        )
    )
    assert redact_personal_data(docs_df).dtypes == docs_df.dtypes
    assert collect_multiset(redact_personal_data(docs_df)) == collect_multiset(
        expected_df
    )
    assert "Exchange" not in get_physical_plan(redact_personal_data(docs_df))
    assert sorted(
        len(spans)
        for (spans,) in collect_tuples(find_personal_data(docs_df).select("spans"))
    ) == [0, 0, 0, 3, 3]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(find_personal_data(create_text_df(spark, [])))
        == collect_tuples(redact_personal_data(create_text_df(spark, [])))
        == []
    )


def test_job_counts_and_hashes_spans_in_sample_data(spark):
    expected = []
    for doc_id, text in read_sample_rows("sf0.01", "documents", "doc_id", "text"):
        spans = expected_base_spans(text)
        serialized_spans, counts = ",".join(
            "%s:%d:%d" % span for span in spans
        ), Counter(span[0] for span in spans)
        expected.append(
            (
                doc_id,
                *(counts[k] for k in BASE_KINDS),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert collect_multiset(personal_data(spark, get_sample_dir("sf0.01"))) == Counter(
        expected
    )
