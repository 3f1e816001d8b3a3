"""Tests for the packer's word cache, using full-text tokenization as the reference."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

from ampyard.llm import packing
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_random_text,
    make_tokenizer_edge_cases,
    tokenizer_path,
)


@pytest.mark.parametrize(
    "texts",
    [
        [make_random_text(seed, 400, "abcéßЖ漢.,") for seed in range(5)],
        # A dotted capital I lowercases to a letter plus a combining mark, splitting its word into several pre-tokens.
        ["plain İstanbul. and İİ, words!"],
        [text or "" for text in EDGE_CASE_TEXTS],
        make_tokenizer_edge_cases(1, 300),
    ],
)
def test_word_cache_matches_full_text_tokenization(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    ids, offsets = packing._WordCache(tokenizer).ids_of(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_tokenizer_splits_period_from_every_letter_recognized_by_arrow():
    """Pre-token counting relies on this split, and Arrow and tokenizers ship separate Unicode tables."""
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    characters = pa.array(
        [
            chr(code_point)
            for code_point in range(sys.maxunicode + 1)
            if not 0xD800 <= code_point < 0xE000
        ]
    )
    letters = characters.filter(
        pc.match_substring_regex(characters, r"\pL")
    ).to_pylist()
    encodings = tokenizer.encode_batch_fast(
        [f"{letter}." for letter in letters], add_special_tokens=False
    )
    is_pretoken_end = packing._piece_end_mask(tokenizer)
    assert len(letters) > 100_000
    assert [
        letter
        for letter, encoding in zip(letters, encodings)
        if is_pretoken_end[encoding.ids].sum() < 2
    ] == []


def test_word_cache_resets_do_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(packing, "_LEXICON_BYTES", 2_000)
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    cache = packing._WordCache(tokenizer)
    for seed in (0, 0, 1, 2, 3, 0, 4, 1):
        text = make_random_text(seed, 100, "abc.")
        ids, _ = cache.ids_of(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
