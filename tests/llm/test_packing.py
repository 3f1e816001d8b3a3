"""Tests for sequence packing that compare reassembled documents with the tokenizers library's output."""

import itertools
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ampyard.llm import jobs, packing
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    make_tokenizer_edge_cases,
    read_texts,
    tokenizer_path,
)

WORD_BPE_FILE = tokenizer_path("word_bpe_49k.json")


def ids_of(row):
    return np.frombuffer(row.token_ids, "<u4").tolist()


def assert_packed_layout(segments, texts, tokenizer_file, sequence_length):
    """Assert that the segments fill the sequences contiguously and contain each document exactly once."""
    reference_tokenizer = Tokenizer.from_file(tokenizer_file)
    position = 0
    reassembled = defaultdict(list)
    expected = {
        doc_id: reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        + [2]
        for doc_id, text in texts.items()
    }
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(
            position, sequence_length
        )
        assert (
            0
            < segment.length
            == len(ids_of(segment))
            <= sequence_length - segment.offset
        )
        assert (segment.start, segment.doc_tokens) == (
            len(reassembled[segment.doc_id]),
            len(expected[segment.doc_id]),
        )
        reassembled[segment.doc_id] += ids_of(segment)
        position += segment.length
    assert reassembled == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_are_packed_contiguously(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_tokenizer_edge_cases(1, 500),
        make_random_text(2, 30_000),
        " ́a ᄀ ᅡ İ ẞ",
    ]
    segments_df = packing.pack(
        make_documents_df(spark, texts).repartition(5), tokenizer_path(name), 100, 2
    )
    assert_packed_layout(
        segments_df.collect(), dict(enumerate(texts)), tokenizer_path(name), 100
    )


def test_word_cache_resets_do_not_affect_packing(spark, monkeypatch):
    monkeypatch.setattr(packing, "_BYTES_PER_STEP", 100)
    monkeypatch.setattr(packing, "_LEXICON_BYTES", 1_000)
    texts = [make_random_text(seed, 20, "ab") for seed in range(200)]
    segments_df = packing.pack(make_documents_df(spark, texts), WORD_BPE_FILE, 64, 2)
    assert_packed_layout(
        segments_df.collect(), dict(enumerate(texts)), WORD_BPE_FILE, 64
    )


def test_pack_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, None, "x"), (1, "a", None), (1, "a", None)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, offset string")
    segments = packing.pack(docs_df, WORD_BPE_FILE, 8, 2).orderBy("offset").collect()
    assert [
        (segment.doc_id, segment.offset, segment.length) for segment in segments
    ] == [(None, 0, 1), (1, 1, 2), (1, 3, 2)]
    assert (
        packing.assemble(
            packing.pack(docs_df.limit(0), WORD_BPE_FILE, 8, 2), 8
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "n_words, last_sequence",
    [(8, [320, 320, 320, 2]), (7, [320, 320, 2, 9, 9, 9, 9, 9])],
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, n_words, last_sequence
):
    segments_df = packing.pack(
        make_documents_df(spark, ["a a", "a " * n_words]), WORD_BPE_FILE, 8, 2
    )
    first, last = (
        packing.assemble(segments_df, 8, pad_id=9).orderBy("sequence_id").collect()
    )
    assert ids_of(first) == [320, 320, 2, *itertools.repeat(320, 5)]
    assert list(map(tuple, first.boundaries)) == [(0, 3, 0, 0), (3, 5, 1, 0)]
    assert (ids_of(last), last.n_tokens) == (last_sequence, n_words - 4)


def test_packing_job(spark, corpus_dir):
    segments = jobs.pack_for_training(
        jobs.read_table(spark, corpus_dir, "documents")
    ).collect()
    assert_packed_layout(segments, read_texts(corpus_dir), WORD_BPE_FILE, 4_096)
    assert all(
        segment.ids_crc32 == zlib.crc32(segment.token_ids) for segment in segments
    )
    assert sorted(
        map(tuple, jobs.packed_sequences(spark, corpus_dir).collect())
    ) == sorted(segment[:-1] for segment in segments)
