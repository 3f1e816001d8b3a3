"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ampyard.llm import bpe, jobs
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    make_tokenizer_edge_cases,
    collect_sorted,
    read_texts,
    tokenizer_path,
)

# Pre-tokenization regex for the rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def load(name="byte_bpe_50k.tiktoken"):
    vocabulary = bpe.Vocabulary.from_rank_file(tokenizer_path(name))
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return vocabulary, tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "name, lexicon_words",
    [("byte_bpe_50k.tiktoken", 50), ("byte_bpe_multi_50k.tiktoken", 0)],
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name, lexicon_words):
    vocabulary, reference_tokenizer = load(name)
    long_texts = [
        "z" * 100_001,
        make_random_text(1, 400).replace(" ", ""),
        make_random_text(2, 20_000),
    ]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, *long_texts, *make_tokenizer_edge_cases(3, 300)]
    )
    encoded_df = bpe.encode(docs_df, vocabulary, lexicon_words)
    for row in encoded_df.withColumn(
        "decoded", bpe.decode(F.col("token_ids"), vocabulary)
    ).collect():
        assert row.token_ids == reference_tokenizer.encode_ordinary(
            row.text or ""
        ), row.text[:80]
        assert row.decoded == (row.text or "").encode()


def test_encode_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    vocabulary, reference_tokenizer = load()
    rows = [(None, "to be", "w", 1), (7, "to be", None, 2), (7, "to be", None, 2)]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, word string, token_ids int"
    )
    expected = [
        (*row[:3], reference_tokenizer.encode_ordinary("to be")) for row in rows
    ]
    assert list(map(tuple, bpe.encode(docs_df, vocabulary, 10).collect())) == expected
    assert bpe.encode(docs_df.limit(0), vocabulary, 10).collect() == []


def test_in_vocabulary_word_encodes_without_intermediate_merges(spark):
    vocabulary = bpe.Vocabulary(
        (*(bytes([byte]) for byte in range(256)), b"ab", "xéz".encode())
    )
    encoded_rows = bpe.encode(
        make_documents_df(spark, ["xéz", "abxéz"]), vocabulary, 0
    ).collect()
    assert [row.token_ids for row in encoded_rows] == [[257], [256, *"xéz".encode()]]


def test_decode_skips_unknown_ids(spark):
    vocabulary, _ = load()
    ids_df = spark.createDataFrame(
        [([64, None, -1, 10**6, 65],), (None,), ([],)], "ids array<int>"
    )
    assert [
        row[0] for row in ids_df.select(bpe.decode(F.col("ids"), vocabulary)).collect()
    ] == [b"ab", None, b""]


def test_round_trip_job_matches_tiktoken_without_python_udfs(spark, corpus_dir):
    _, reference_tokenizer = load()
    expected = []
    for doc_id, text in read_texts(corpus_dir).items():
        ids = np.array(reference_tokenizer.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    report_df = jobs.bpe_round_trip(spark, corpus_dir)
    assert collect_sorted(report_df) == sorted(expected)
    assert "EvalPython" not in report_df._jdf.queryExecution().executedPlan().toString()


def test_round_trip_job_plans_do_not_inline_vocabulary(spark, tmp_path, monkeypatch):
    make_documents_df(spark, ["to be or not to be"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    captured_dfs, materialize = [], bpe.materialize
    monkeypatch.setattr(
        bpe, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    captured_dfs.append(jobs.bpe_round_trip(spark, str(tmp_path)))
    plan_lengths = [
        len(df._jdf.queryExecution().executedPlan().toString()) for df in captured_dfs
    ]
    # Inlining even the smallest lookup table (the tokens) would take over 300,000 characters.
    assert max(plan_lengths) < 100_000


def test_map_ids_matches_reference_without_copying_lookup_tables_per_row(spark):
    vocabulary, reference_tokenizer = load()

    def build_output_struct(ids, lookup_tables):
        ids_with_unknown = F.concat(ids, F.array(F.lit(None), F.lit(-1), F.lit(10**6)))
        return F.struct(
            ids,
            bpe.little_endian(ids, lookup_tables),
            bpe.decode(ids_with_unknown, lookup_tables),
        )

    mapped_df = bpe.map_ids(
        bpe.encode(make_documents_df(spark, EDGE_CASE_TEXTS), vocabulary, 10),
        vocabulary,
        build_output_struct,
    )
    assert list(
        mapped_df._jdf.queryExecution().optimizedPlan().child().schema().names()
    ) == ["doc_id", "text"]
    expected = []
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        ids = reference_tokenizer.encode_ordinary(text or "")
        expected.append(
            (doc_id, text, (ids, np.array(ids, "<u4").tobytes(), (text or "").encode()))
        )
    assert collect_sorted(mapped_df) == expected
