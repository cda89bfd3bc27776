"""Cleansing rules for keys, codes and other strings. "Space" means U+0020; other whitespace is not trimmed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    nullif,
    replace,
    rtrim,
    substr,
    substring,
    trim,
    try_element_at,
    upper,
    when,
)

from starloom.functions.columns import ColumnOrName, as_column

UNKNOWN = "n/a"


def normalize_for_comparison(text: ColumnOrName) -> Column:
    """Normalize text to match the source systems' collation, which ignores case and trailing spaces."""
    return upper(rtrim(text))


def _lookup_label(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    entries = [
        lit(item) for key, label in labels.items() for item in (key.upper(), label)
    ]
    return try_element_at(create_map(*entries), upper(trim(code)))


def decode(
    code: ColumnOrName, labels: Mapping[str, str], default: str = UNKNOWN
) -> Column:
    """Map a code to its label, ignoring case and surrounding spaces. Unmapped codes return ``default``."""
    return coalesce(_lookup_label(code, labels), lit(default))


def canonicalize(
    text: ColumnOrName, aliases: Mapping[str, str], blank: str = UNKNOWN
) -> Column:
    """Map aliases to canonical values and null or blank text to ``blank``. Other values are only trimmed."""
    return coalesce(
        _lookup_label(text, aliases), nullif(trim(text), lit("")), lit(blank)
    )


def split_key(key: ColumnOrName, prefix_length: int) -> tuple[Column, Column]:
    """Split a composite key into its prefix, with ``-`` replaced by ``_``, and the part after the separator."""
    prefix = replace(substring(key, 1, prefix_length), lit("-"), lit("_"))
    return prefix, substr(key, lit(prefix_length + 2))


def strip_prefix(text: ColumnOrName, prefix: str) -> Column:
    """Remove one occurrence of ``prefix`` from the start of the text, ignoring case."""
    has_prefix = upper(substring(text, 1, len(prefix))) == prefix.upper()
    return when(has_prefix, substr(text, lit(len(prefix) + 1))).otherwise(
        as_column(text)
    )


def remove_characters(text: ColumnOrName, characters: str) -> Column:
    """Remove all occurrences of each character in ``characters``."""
    return reduce(
        lambda acc, char: replace(acc, lit(char)), characters, as_column(text)
    )


def coalesce_known(*columns: ColumnOrName, unknown: str = UNKNOWN) -> Column:
    """Return the first value that is neither null nor ``unknown``, or ``unknown`` if there is none."""
    sentinel = lit(unknown)
    return coalesce(*(nullif(column, sentinel) for column in columns), sentinel)


def has_padding(
    text: ColumnOrName, sides: Literal["leading", "both"] = "leading"
) -> Column:
    """Check whether text is padded with spaces.

    By default only leading spaces on non-blank text count, since only those prevent a key from matching.
    """
    if sides not in ("leading", "both"):
        raise ValueError(f"sides must be 'leading' or 'both', not {sides!r}")
    return (rtrim(text) if sides == "leading" else as_column(text)) != trim(text)
