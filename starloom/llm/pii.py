"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass over a text finds every at-sign, digit, URL scheme and cue word. A local parser
then expands each anchor to the boundaries of a value and validates it, so the runtime is linear in the
text length regardless of the number of rules. No shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from starloom.llm.pii_parsers import BASE_RULES, CUED_RULES, PiiRule
from starloom.llm.rows import make_row_udf, unique_column_name, sanitize_text

BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)
ALL_RULES = BASE_RULES + CUED_RULES


class AnchorScanner:
    """Applies PII rules to one text at a time."""

    def __init__(self, rules: Sequence[PiiRule] = ALL_RULES):
        self._rules = rules
        self._kinds = list(dict.fromkeys(rule.kind for rule in rules))
        rule_indexes_by_anchor = defaultdict(list)
        for index, rule in enumerate(rules):
            for anchor in rule.anchors:
                rule_indexes_by_anchor[anchor].append(index)
        self._automaton = ahocorasick.Automaton()
        for anchor, rule_indexes in rule_indexes_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), rule_indexes))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return the kind, start and end of each match, sorted by kind (in rule order) and then by start."""
        consumed_offsets = [0] * len(self._rules)
        matches = []
        # Lowercasing the bytes only affects A-Z, so character offsets are preserved.
        for last_pos, (length, rule_indexes) in self._automaton.iter(
            text.encode().lower().decode()
        ):
            start = last_pos + 1 - length
            for index in rule_indexes:
                floor = consumed_offsets[index]
                if start >= floor and (
                    result := self._rules[index].parse(text, start, last_pos + 1, floor)
                ):
                    consumed_offsets[index] = result.end
                    if result.valid:
                        matches.append(
                            (self._rules[index].kind, result.start, result.end)
                        )
        return sorted(matches, key=lambda span: (self._kinds.index(span[0]), span[1]))

    def redacted(self, text: str) -> str | None:
        """Replace each group of overlapping matches with one placeholder. Return ``None`` if nothing matches."""
        parts, position = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span[1], -span[2])
        ):
            if start >= position:
                parts += [text[position:start], f"[{kind.upper()}]"]
            position = max(position, end)
        return "".join([*parts, text[position:]]) if parts else None


def find_personal_data(
    docs: DataFrame, rules: Sequence[PiiRule] = ALL_RULES
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` (code points, exclusive) of each PII match in ``text``.

    Spans from the same rule are leftmost and never overlap; spans from different rules may overlap. Each row
    is scanned independently and in full, regardless of its id or length. Null or empty text has no spans.
    An existing ``spans`` column is overwritten, and other columns pass through.
    """
    spans_udf = make_row_udf(
        AnchorScanner(rules).spans, "array<struct<kind: string, start: int, end: int>>"
    )
    return docs.withColumn("spans", spans_udf(sanitize_text()))


def redact_personal_data(
    docs: DataFrame, rules: Sequence[PiiRule] = ALL_RULES
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, and update ``n_chars`` if it exists.

    All rows and columns are preserved. Rows without matches, including those with null text, are unchanged.
    """
    redacted_col = unique_column_name(docs, "redacted")
    updates = {"text": coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            F.length(redacted_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    redact_udf = make_row_udf(AnchorScanner(rules).redacted, "string")
    return (
        docs.withColumn(redacted_col, redact_udf(sanitize_text()))
        .withColumns(updates)
        .drop(redacted_col)
    )
