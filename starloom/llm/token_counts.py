"""Count tokens without materializing token ids.

A byte-level BPE tokenizer splits a text into pre-tokens and then applies merges within each one, so a text's
token count is the sum of frequency times piece count over its distinct pre-tokens. Piece counts are computed
once per distinct pre-token in the corpus. The most common pre-tokens would be hot join keys, so they are
resolved map-side from a broadcast cache, and only the rare ones are shuffled.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from functools import partial

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    length,
    monotonically_increasing_id,
    octet_length,
    when,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starloom.functions.columns import fill_null
from starloom.llm.rows import make_row_udf, broadcast_model, sanitize_text
from starloom.sources.scratch import stage

# Limits for the broadcast cache. Entries are chosen from a sample of about SAMPLE_DOCUMENTS texts, which affects
# only where a pre-token is joined, never its count. Pre-tokens longer than MAX_COMMON_PRE_TOKEN_LENGTH must occur
# in 1% of the sample, which bounds their combined length to that of 100 average texts.
MAX_COMMON_PRE_TOKENS = 300_000
MAX_COMMON_PRE_TOKEN_LENGTH = 32
SAMPLE_DOCUMENTS = 15_000

# Byte-level vocabularies map each unprintable byte to a code point starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}


def _pre_token_pattern() -> re.Pattern:
    """Build the byte-level pre-tokenization regex: words, contractions, numbers, other symbols and whitespace."""
    categories = "".join(
        unicodedata.category(chr(code_point))[0] for code_point in range(0x10000)
    )

    def build_ranges(category: str) -> str:
        return "".join(
            f"{chr(run.start())}-{chr(run.end() - 1)}"
            for run in re.finditer(f"{category}+", categories)
        )

    letter = build_ranges("L")
    number = build_ranges("N")
    space = rf"\t-\r\x85{build_ranges('Z')}"
    return re.compile(
        f" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


class PieceCounter:
    """Pre-tokenizes texts and counts pieces, matching the byte-level BPE tokenizer in a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        is_plain_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        added_tokens_supported = not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        if not (
            is_plain_byte_level
            and added_tokens_supported
            and self._tokenizer.normalizer is None
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._added = {token.content for token in added_tokens}
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_token = (
            re.compile(f"({'|'.join(longest_first)})") if added_tokens else None
        )
        self._pattern = _pre_token_pattern()
        self._checked, self._disputed = set(), set()

    def frequencies(self, text: str) -> Counter:
        """Count the occurrences of each pre-token. An added token is treated as a single pre-token."""
        split = (
            self._pattern.findall
            if self._pattern_agrees(text)
            else self._split_by_library
        )
        counts = Counter()
        for part in self._added_token.split(text) if self._added_token else [text]:
            counts.update([part] if part in self._added else split(part))
        return counts

    def pieces(self, pre_token: str) -> int:
        """Return the number of tokens a pre-token encodes to."""
        if pre_token in self._added:
            return 1
        return len(
            self._tokenizer.model.tokenize(
                pre_token.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
        )

    def _split_by_library(self, text: str) -> list[str]:
        return [
            text[start:end]
            for _, (start, end) in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _pattern_agrees(self, text: str) -> bool:
        """Check whether the regex splits this text the same way as the library.

        The regex is much faster, but classifies a few rare characters differently.
        """
        if text.isascii():
            return True
        characters = set(text)
        for character in characters - self._checked:
            test_text = character.join("a1!\t\t")
            if self._pattern.findall(test_text) != self._split_by_library(test_text):
                self._disputed.add(character)
            self._checked.add(character)
        return characters.isdisjoint(self._disputed)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, common_pre_tokens: int = MAX_COMMON_PRE_TOKENS
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` (UTF-8) and ``n_tokens`` of its full ``text``.

    No special tokens are added and no padding or truncation is applied. A special token's string inside a
    text counts as that token. Null text is treated as empty. Rows with duplicate or null ids are counted
    separately, and other columns are ignored. The tokenizer file is read once, on the driver.
    """
    counter = broadcast_model(docs.sparkSession, PieceCounter(tokenizer_path))
    piece_count_cache = broadcast_model(
        docs.sparkSession, _build_piece_count_cache(docs, counter, common_pre_tokens)
    )
    count_udf = make_row_udf(
        partial(_count_cached_tokens, counter, piece_count_cache),
        "struct<common: long, rare: map<string, int>>",
    )
    partial_counts = stage(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            octet_length(sanitize_text()).cast("long").alias("n_bytes"),
            count_udf(sanitize_text()).alias("tally"),
        )
    )
    frequencies = partial_counts.select(
        "row", explode("tally.rare").alias("pre_token", "frequency")
    )
    piece_counts = _with_piece_counts(
        frequencies.select("pre_token").distinct(), counter
    )
    joined = frequencies.join(piece_counts.hint("merge"), "pre_token")
    rare_counts = joined.groupBy("row").agg(
        F.sum(col("frequency") * col("pieces")).alias("rare")
    )
    n_tokens = col("tally.common") + fill_null("rare", 0)
    return partial_counts.join(rare_counts.hint("merge"), "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _with_piece_counts(pre_tokens: DataFrame, counter: Broadcast) -> DataFrame:
    piece_count_udf = make_row_udf(
        lambda pre_token: counter.value.pieces(pre_token), "long"
    )
    return pre_tokens.select("pre_token", piece_count_udf("pre_token").alias("pieces"))


def _build_piece_count_cache(
    docs: DataFrame, counter: Broadcast, limit: int
) -> dict[str, int]:
    sample = docs.select("text").sample(
        min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1)), seed=1
    )
    distinct_pre_tokens_udf = make_row_udf(
        lambda text: list(counter.value.frequencies(text)), "array<string>"
    )
    pre_tokens = sample.select(
        distinct_pre_tokens_udf(sanitize_text()).alias("seen")
    ).select(explode("seen").alias("pre_token"))
    min_doc_count = when(
        length("pre_token") <= MAX_COMMON_PRE_TOKEN_LENGTH, 2
    ).otherwise(SAMPLE_DOCUMENTS // 100)
    doc_counts = (
        pre_tokens.groupBy("pre_token").count().filter(col("count") >= min_doc_count)
    )
    table = _with_piece_counts(
        doc_counts.orderBy(desc("count"), "pre_token").limit(limit), counter
    ).toArrow()
    return dict(zip(table["pre_token"].to_pylist(), table["pieces"].to_pylist()))


def _count_cached_tokens(
    counter: Broadcast, common: Broadcast, text: str
) -> tuple[int, list[tuple[str, int]]]:
    """Return the token count of a text's cached pre-tokens and the frequencies of its uncached ones."""
    cache, token_count, uncached = common.value, 0, []
    for pre_token, frequency in counter.value.frequencies(text).items():
        if piece_count := cache.get(pre_token):
            token_count += frequency * piece_count
        else:
            uncached.append((pre_token, frequency))
    return token_count, uncached
