"""Tests that operator output is unaffected by task retries and extra input columns."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ampyard.llm import (
    bpe,
    jaccard,
    language,
    packing,
    repeats,
    sharding,
    token_counts,
    warc,
)
from ampyard.llm.embedding_dedup import cluster_embeddings
from ampyard.llm.neighbours import nearest_neighbours
from tests.llm.samples import EDGE_CASE_TEXTS, make_random_text, tokenizer_path

SCHEMA = """doc_id long, vec_id long, page_id long, text string, html string, url string, lang string,
    label int, embedding array<float>"""
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id variant row key range size count salt block partners anchor passive fingerprint word ids level
    part begin start end offset length spans payload sha256 refers_to filter_word passes n_links""".split()


def encode(rows, _):
    vocabulary = bpe.Vocabulary.from_rank_file(tokenizer_path("byte_bpe_50k.tiktoken"))
    return bpe.encode(rows, vocabulary, lexicon_words=100)


def count_tokens(rows, _):
    return token_counts.with_prefix_counts(rows, tokenizer_path("byte_bpe_50k.json"))


def archive(rows, folder):
    warc.normalise(
        warc.write_archives(rows, str(folder / "raw")), str(folder / "indexed")
    )
    return warc.page_inventory(
        warc.read_records(warc.read_index(rows.sparkSession, str(folder / "indexed")))
    )


def search(rows, _):
    return nearest_neighbours(rows, rows, 3)


def remove_repeats(rows, _):
    return repeats.remove_repeats(rows)


def shard(rows, _):
    return sharding.assign_shards(
        rows, 3, F.octet_length("text"), F.col("text"), F.col("doc_id")
    )


def pack(rows, _):
    return packing.pack(rows, tokenizer_path("word_bpe_49k.json"), 64, 2)


def drop_near_duplicates(rows, _):
    return jaccard.drop_near_duplicates(rows)


def identify_languages(rows, _):
    return rows.select("doc_id", language.identify(language.train(rows)).alias("found"))


def link_embeddings(rows, _):
    return cluster_embeddings(rows)


OPERATORS = [
    encode,
    count_tokens,
    archive,
    search,
    remove_repeats,
    shard,
    pack,
    drop_near_duplicates,
    identify_languages,
    link_embeddings,
]


@pytest.fixture(scope="module")
def table(spark):
    """Return a DataFrame with document, vector and page columns in which each sample appears twice."""
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *(make_random_text(seed, 60) for seed in range(10))]
    samples = [
        (text, [rng.gauss(0, 1) for _ in range(3)] if text else None) for text in texts
    ] * 2
    rows = [
        (
            row_id,
            row_id,
            row_id,
            text,
            text,
            None,
            ("aa", "bb", None)[row_id % 3],
            0,
            vector,
        )
        for row_id, (text, vector) in enumerate(samples)
    ]
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


def fail_first_task_attempt(rows):
    """Pass rows through unchanged, failing each task's first attempt after it has yielded all its batches."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test.")

    return rows.mapInArrow(inject_failure, rows.schema)


@pytest.mark.parametrize("operator", OPERATORS)
def test_task_retries_and_conflicting_columns_do_not_affect_output(
    table, tmp_path, operator
):
    baseline_df = operator(table, tmp_path / "plain")
    conflicting_df = table.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS}
    )
    retried_df = operator(
        fail_first_task_attempt(conflicting_df), tmp_path / "disturbed"
    ).select(*baseline_df.columns)
    expected = sorted(map(repr, baseline_df.collect()))
    assert expected
    assert sorted(map(repr, retried_df.collect())) == expected


def test_failed_task_attempt_leaves_no_partial_archive(spark, settings, tmp_path):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    html = F.concat(F.col("id").cast("string"), F.lit(make_random_text(1, 1_000)))
    pages_df = spark.range(0, 4_000, 1, 2).select(
        "id", F.lit("http://example.org/"), html
    )
    archives_df = warc.write_archives(
        fail_first_task_attempt(pages_df.toDF("page_id", "url", "html")),
        str(tmp_path / "raw"),
    )
    assert sum(row.n_records for row in archives_df.collect()) == 4_000
    archive_names = sorted(
        row.archive.rpartition("/")[2] for row in archives_df.collect()
    )
    assert sorted(file.name for file in (tmp_path / "raw").iterdir()) == archive_names
