"""Test token counts against encoding each full text with the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.jobs import TOKENIZER_FILE, document_tokens
from starloom.llm.token_counts import PieceCounter, count_tokens
from tests.llm.support import random_words, read_sample_rows, create_text_df
from tests.support import collect_multiset, get_sample_dir, collect_tuples

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
COUNTER = PieceCounter(TOKENIZER_PATH)
FRAGMENTS = [
    "<|endoftext|>",
    "<|end",
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "the",
    "\x1c",
    "\x85",
    "\xa0",
    "\xad",
    "\0",
    "42",
]


def expected_token_count(text: str | None) -> int:
    return len(LIBRARY.encode(text or "", add_special_tokens=False))


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map("".join)
)
@example("a letter that only recent Unicode versions know: \U00010940's")
def test_frequency_weighted_piece_counts_sum_to_encoded_length(text):
    frequencies = COUNTER.frequencies(text)
    assert sum(
        count * COUNTER.pieces(pre_token) for pre_token, count in frequencies.items()
    ) == expected_token_count(text)


def test_pre_tokenization_matches_library_for_latin_and_control_characters():
    for text in (
        chr(code_point).join(["a", "'s", "1", "!", " ", " ", "b"])
        for code_point in range(0x250)
    ):
        pre_tokens = [
            text[start:end]
            for _, (start, end) in LIBRARY.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert COUNTER.frequencies(text) == Counter(pre_tokens)


@pytest.mark.parametrize(
    "common_pre_tokens", [0, 20], ids=["all shuffled", "some broadcast"]
)
def test_counts_tokens_per_row_for_edge_cases(spark, common_pre_tokens):
    rows = [(1, " ".join(random_words(1, 50)))] * 2 + [
        (1, "é😀 a<|endoftext|>\n\n b"),
        (None, "it's"),
        (None, None),
        (2, ""),
    ]
    rows += [(3, " ".join(random_words(1, 30_000))), (4, "x" * 100_000)]
    expected = Counter(
        (doc_id, len((text or "").encode()), expected_token_count(text))
        for doc_id, text in rows
    )
    assert (
        collect_multiset(
            count_tokens(create_text_df(spark, rows), TOKENIZER_PATH, common_pre_tokens)
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(count_tokens(create_text_df(spark, []), TOKENIZER_PATH)) == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        PieceCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_job_counts_tokens_in_sample_data(spark):
    rows = read_sample_rows("sf0.001", "documents", "doc_id", "text")
    expected_counts = [
        (doc_id, len(text.encode()), expected_token_count(text))
        for doc_id, text in rows
    ]
    assert collect_multiset(
        document_tokens(spark, get_sample_dir("sf0.001"))
    ) == Counter((*row, row[2] > 1024) for row in expected_counts)
