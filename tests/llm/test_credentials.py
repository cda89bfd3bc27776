"""Tests for secret detection and credential part linking. All credentials here are fake and grant no access."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from starloom.llm.credentials import (
    BASE_KINDS,
    CredentialPart,
    credential_parts,
    find_secrets,
)
from starloom.llm.jobs import leaked_secrets
from tests.llm.support import create_text_df
from tests.support import collect_multiset, collect_tuples

ACCESS = "AKIA" + "MADEUP01" * 2
RANDOM = "madeUp7Qx3Zk9Lw2Vb8Nf5Rt1Yc6Hj4"
FRAGMENTS = [
    ACCESS,
    "AKIA12",
    RANDOM,
    "user=mira",
    "pwd: 'hunt3r'",
    "host=db.example:5432",
    "pg://mira:pw@db.example",
]
FRAGMENTS += [
    "TOKEN = ",
    "secret=",
    'api_key": "',
    "ſecret=",
    "0123456789abcdef",
    "0a1b",
]
FRAGMENTS += [" ", " ", "\n\n", "😀", "z " * 15]
RNG = random.Random(2)
TEXTS = ["".join(RNG.choices(FRAGMENTS, k=RNG.randrange(25))) for _ in range(300)]


def collect_detected_spans(spark, rows: list[tuple], **options) -> Counter:
    results = collect_tuples(find_secrets(create_text_df(spark, rows), **options))
    return Counter(
        (doc_id, tuple((s["kind"], s["start"], s["end"]) for s in spans))
        for doc_id, spans in results
    )


def test_weak_parts_require_nearby_complementary_part_in_same_scope(spark):
    cases = {
        "user=mira host=db.example": [],
        f"just {RANDOM}": [],
        "user=mira\n\npwd=hunt3r": [],
        "[one]\nuser=mira\n[two]\npwd=hunt3r": [],
        f"user=mira{' ' * 201}pwd=hunt3r": [],
        f"user=mira{' ' * 200}pwd=hunt3r": ["login", "short_password"],
        f"{ACCESS}\n{RANDOM}": ["access", "random_word"],
        "pg://mira:pw@db.example/x": ["url", "url_password"],
        f"host=db.example token={RANDOM}": ["host", "assign"],
    }
    spans_by_doc = dict(collect_detected_spans(spark, list(enumerate(cases))).keys())
    assert {
        text: [span[0] for span in spans_by_doc[index]]
        for index, text in enumerate(cases)
    } == cases


def test_interval_join_matches_pairwise_comparison(spark):
    def are_complementary(a: CredentialPart, b: CredentialPart) -> bool:
        is_near = max(a.start - b.end, b.start - a.end) <= 20
        return is_near and a.scope == b.scope and [a.role, b.role].count("secret") == 1

    def expected_spans(text: str | None) -> tuple:
        parts = sorted(credential_parts(text or ""))
        return tuple(
            (a.kind, a.start, a.end)
            for a in parts
            if not a.weak or any(are_complementary(a, b) for b in parts)
        )

    rows = [
        *enumerate(TEXTS),
        (0, TEXTS[1]),
        (1, TEXTS[1]),
        (None, "user=mira"),
        (None, "pwd=hunt3r"),
    ]
    rows += [(2, None), (3, "")]
    assert collect_detected_spans(spark, rows, max_distance=20) == Counter(
        (doc_id, expected_spans(text)) for doc_id, text in rows
    )


def test_handles_long_credential_only_text_and_empty_input(spark):
    ((_, spans),) = collect_detected_spans(
        spark, [(1, "user=mira pwd=hunt3r " * 10_000)]
    )
    assert len(spans) == 20_000
    assert collect_detected_spans(spark, []) == Counter()


def test_job_reports_all_base_spans(spark, tmp_path):
    def expected_summary(text: str) -> tuple:
        assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        rules = (
            (assignment_pattern, 2, 12),
            ("AKIA[A-Z0-9]+", 0, 18),
            ("[0-9a-f]+", 0, 16),
        )
        spans_by_kind = [
            [
                m.span()
                for m in re.finditer(pattern, text)
                if len(m[group]) >= min_length
            ]
            for pattern, group, min_length in rules
        ]
        spans = sorted(
            (start, kind_index, end)
            for kind_index, kind_spans in enumerate(spans_by_kind)
            for start, end in kind_spans
        )
        serialized = ",".join(
            f"{BASE_KINDS[kind_index]}:{start}:{end}"
            for start, kind_index, end in spans
        )
        return *map(len, spans_by_kind), hashlib.sha256(serialized.encode()).hexdigest()

    create_text_df(spark, list(enumerate(TEXTS))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    summary_df = leaked_secrets(spark, str(tmp_path)).drop("spans")
    assert collect_multiset(summary_df) == Counter(
        (doc_id, *expected_summary(text)) for doc_id, text in enumerate(TEXTS)
    )
