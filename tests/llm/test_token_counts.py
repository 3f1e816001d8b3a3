"""Tests for prefix token counts, using the tokenizers library as the reference."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ampyard.llm import jobs, token_counts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    make_tokenizer_edge_cases,
    read_texts,
    tokenizer_path,
)

TOKENIZER_FILE = tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)


def count(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("partitions", [1, 8])
def test_prefix_counts_match_encoding_each_prefix_separately(spark, partitions):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *make_tokenizer_edge_cases(1, 1_000),
            *(make_random_text(seed, 30) for seed in range(20)),
        ],
    )
    for row in token_counts.with_prefix_counts(
        docs_df.repartition(partitions), TOKENIZER_FILE
    ).collect():
        text = row.text or ""
        assert row.prefix_tokens == [
            count(text[: i + 1]) for i in range(len(text))
        ], text[:80]


def test_handles_very_long_texts_and_words(spark):
    texts = [
        make_random_text(1, 400_000),
        make_random_text(2, 20_000).replace(" ", ""),
        "=" * 50_000 + " " * 50_000 + "x",
    ]
    counts_df = token_counts.with_prefix_counts(
        make_documents_df(spark, texts), TOKENIZER_FILE
    )
    totals = counts_df.select(
        token_counts.total_tokens(F.col("prefix_tokens"))
    ).collect()
    assert [total for total, in totals] == list(map(count, texts))


@pytest.mark.parametrize("budget", [0, 1, 7])
def test_truncate_returns_longest_prefix_within_budget(spark, budget):
    prefix_counts = F.col("prefix_tokens")
    result_df = token_counts.with_prefix_counts(
        make_documents_df(spark, EDGE_CASE_TEXTS), TOKENIZER_FILE
    ).select(
        "text",
        token_counts.truncate(F.col("text"), prefix_counts, budget),
        token_counts.tokens_in_prefix(prefix_counts, 9),
    )
    for text, truncated, n_prefix_tokens in result_df.collect():
        prefixes_within_budget = (
            [text[:n] for n in range(len(text) + 1) if count(text[:n]) <= budget]
            if text
            else [text]
        )
        assert truncated == prefixes_within_budget[-1]
        assert n_prefix_tokens == count((text or "")[:9])


def test_prefix_counts_handle_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs_df = spark.createDataFrame(
        [(None, "a b", "x")] * 2, "doc_id long, text string, prefix_tokens string"
    )
    assert (
        list(
            map(
                tuple,
                token_counts.with_prefix_counts(docs_df, TOKENIZER_FILE).collect(),
            )
        )
        == [(None, "a b", [1, 2, 2])] * 2
    )
    assert (
        token_counts.with_prefix_counts(docs_df.limit(0), TOKENIZER_FILE).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.with_prefix_counts(
            make_documents_df(spark, []), tokenizer_path("word_bpe_49k.json")
        )


def test_token_budget_job_matches_reference_tokenizer(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    report = jobs.token_budget(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        text = texts[row.doc_id]
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()),
            count(text),
            count(text) > 512,
        )
        assert count(text[: row.chars_within_limit]) <= 512
