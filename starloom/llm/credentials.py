"""Secret detection using multipart credential linking.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are distinctive
enough to report on their own. Weak matches, such as usernames, hosts and high-entropy tokens, are reported
only if a complementary part is nearby in the same scope. A scope is a paragraph or a ``[section]``
of a configuration file. Each text is scanned once; only the parts' positions are staged and joined.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from starloom.functions.columns import integer_divide
from starloom.llm.rows import make_row_udf, sanitize_text
from starloom.sources.scratch import stage

MAX_DISTANCE = 200
MIN_BITS_PER_CHARACTER = 3.5

_SCOPE_BREAK = re.compile(r"\n(?:[\x20\t\r]*\n|(?=\[[\w .-]{1,80}\]\r?\n))")
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_PARTS_SCHEMA = "array<struct<start: int, rank: int, end: int, kind: string, role: string, weak: boolean, scope: int>>"


class CredentialPart(NamedTuple):
    """One element of ``_PARTS_SCHEMA``. Parts sort by start offset, then by detector ``rank``."""

    start: int
    rank: int
    end: int
    kind: str
    role: str
    weak: bool
    scope: int


class Detector(NamedTuple):
    """Regex detector for one kind of part. Texts containing none of the ``hints`` cannot match and are skipped."""

    kind: str
    role: str
    weak: bool
    pattern: str
    hints: tuple[str, ...] = ("",)
    accepts: Callable[[re.Match], bool] = bool


def _has_high_entropy(found: re.Match) -> bool:
    char_probs = [count / len(found[0]) for count in Counter(found[0]).values()]
    has_all_classes = all(
        re.search(char_class, found[0]) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return (
        has_all_classes
        and -sum(p * math.log2(p) for p in char_probs) >= MIN_BITS_PER_CHARACTER
    )


DETECTORS = (
    Detector(
        "assign",
        "secret",
        weak=False,
        pattern=rf"(?ai)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        hints=(":", "="),
        accepts=lambda found: len(found[2]) >= 12,
    ),
    Detector("access", "identifier", weak=False, pattern="AKIA[A-Z0-9]{14,}"),
    Detector("hex", "secret", weak=False, pattern="[0-9a-f]{16,}"),
    Detector(
        "login",
        "identifier",
        weak=True,
        pattern=rf"(?ai)(?<![a-z])(?:user(?:_?name)?|uid|login|(?:client|app|key|account)_s?id){_ASSIGNMENT_PATTERN}[\w.@-]+",
        hints=(":", "="),
    ),
    Detector(
        "short_password",
        "secret",
        weak=True,
        pattern=rf"""(?ai)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret){_ASSIGNMENT_PATTERN}[^\s"'<$*{{][^\s"';,]{{3,}}""",
        hints=(":", "="),
    ),
    Detector(
        "url_password",
        "secret",
        weak=True,
        pattern=r"(?<=://)[^\s:/@]+:[^\s/@]+(?=@)",
        hints=("://",),
    ),
    Detector(
        "random_word",
        "secret",
        weak=True,
        pattern="[A-Za-z0-9+/_-]{24,}={0,2}",
        accepts=_has_high_entropy,
    ),
    Detector(
        "url",
        "endpoint",
        weak=True,
        pattern=r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""",
        hints=("://",),
    ),
    Detector(
        "host",
        "endpoint",
        weak=True,
        pattern=rf"(?ai)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]+(?::[0-9]+)?(?![\w.:-])",
        hints=(":", "="),
    ),
)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if not detector.weak)


def credential_parts(text: str) -> list[CredentialPart]:
    """Return all candidate parts in a text, excluding weak matches contained in a strong match of the same role."""
    parts, strong_spans_by_role = [], {}
    for rank, detector in enumerate(DETECTORS):
        if any(hint in text for hint in detector.hints):
            spans = [
                found.span()
                for found in re.finditer(detector.pattern, text)
                if detector.accepts(found)
            ]
            strong_span_lists = strong_spans_by_role.setdefault(detector.role, [])
            if detector.weak:
                spans = [
                    span
                    for span in spans
                    if not any(_is_inside(span, outer) for outer in strong_span_lists)
                ]
            else:
                strong_span_lists.append(spans)
            parts += [
                (start, rank, end, detector.kind, detector.role, detector.weak)
                for start, end in spans
            ]
    scope_starts = (
        [found.end() for found in _SCOPE_BREAK.finditer(text)] if parts else []
    )
    return [
        CredentialPart(*part, bisect_right(scope_starts, part[0])) for part in parts
    ]


def _is_inside(span: tuple[int, int], sorted_spans: list[tuple[int, int]]) -> bool:
    insert_index = bisect_right(sorted_spans, (span[0], math.inf))
    return insert_index > 0 and span[1] <= sorted_spans[insert_index - 1][1]


def find_secrets(docs: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``role``, ``weak``, ``start``, ``end``), sorted by start.

    Offsets are in code points and ``end`` is exclusive. A weak part is reported only if it is within
    ``max_distance`` characters of a complementary part in the same scope: identifiers and endpoints
    require a secret, and secrets require an identifier or endpoint.

    Each row is scanned in full and independently, so rows with duplicate or null ids are never merged. Null
    or empty text yields no spans. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    parts_col = make_row_udf(credential_parts, _PARTS_SCHEMA)(sanitize_text())
    scanned_df = stage(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            parts_col.alias("parts"),
        )
    )
    linkable_df = scanned_df.filter(
        (size("parts") > 1) & exists("parts", lambda part: part.weak)
    )
    linked_df = _find_paired_weak_parts(
        linkable_df.select("row", explode("parts").alias("part")), max_distance
    )
    linked_by_row_df = linked_df.groupBy("row").agg(collect_set("part").alias("linked"))
    reported_parts = sort_array(
        concat(F.filter("parts", lambda part: ~part.weak), coalesce("linked", array()))
    )
    span_fields = ("kind", "role", "weak", "start", "end")
    spans = transform(
        reported_parts,
        lambda part: struct(*(part[name].alias(name) for name in span_fields)),
    )
    return scanned_df.join(linked_by_row_df.hint("merge"), "row", "left").select(
        "doc_id", spans.alias("spans")
    )


def _find_paired_weak_parts(parts_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the weak parts that have a complementary part nearby, using an interval join.

    Intervals are joined on fixed-width offset bins, so the cost stays linear even for credential-dense text.
    """
    part, other = col("part"), col("other")

    def explode_to_bins(df: DataFrame, padding: int) -> DataFrame:
        first, last = (
            integer_divide(bound, max_distance + 1)
            for bound in (part.start - padding, part.end + padding)
        )
        return df.select(
            "*",
            part.scope.alias("scope"),
            explode(sequence(first, last)).alias("stretch"),
        )

    weak_df = explode_to_bins(parts_df.filter(part.weak), max_distance)
    other_df = explode_to_bins(parts_df, 0).withColumnRenamed("part", "other")
    is_nearby = (other.start - part.end <= max_distance) & (
        part.start - other.end <= max_distance
    )
    is_complementary = (part.role == "secret") != (other.role == "secret")
    return weak_df.join(other_df.hint("merge"), ["row", "scope", "stretch"]).filter(
        is_nearby & is_complementary
    )
