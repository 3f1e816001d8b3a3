"""Tests for language identification: held-out accuracy and agreement with exact trigram cosine similarity."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ampyard.llm import jobs, language
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, make_random_text

ALPHABETS = {"first": "abcdé", "second": "cdxyz", "third": "αβγδ"}
TRAINING_SAMPLES = [
    (lang, make_random_text(seed, 200, letters))
    for lang, letters in ALPHABETS.items()
    for seed in range(5)
]


@pytest.fixture(scope="module")
def labelled(spark):
    invalid_rows = [(None, "unlabelled"), ("silent", None), ("silent", "123")]
    return spark.createDataFrame(
        [*TRAINING_SAMPLES, *invalid_rows], "lang string, text string"
    ).withColumn("trigram", F.lit(0))


@pytest.fixture(scope="module")
def prototypes(labelled):
    return language.train(labelled)


def identify_languages(spark, prototypes, texts):
    return [
        prediction
        for prediction, in make_documents_df(spark, texts)
        .select(language.identify(prototypes))
        .collect()
    ]


def count_trigrams(text):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    return Counter(word[i : i + 3] for word in words for i in range(len(word) - 2))


def test_scores_approximate_trigram_cosine_similarity(spark, prototypes):
    texts = [make_random_text(9, 40, letters).upper() for letters in ALPHABETS.values()]
    for lang, text, prediction in zip(
        ALPHABETS, texts, identify_languages(spark, prototypes, texts)
    ):
        training_counts = count_trigrams(
            " ".join(sample for label, sample in TRAINING_SAMPLES if label == lang)
        )
        counts = count_trigrams(text)
        dot_product = sum(
            count * math.sqrt(training_counts[trigram])
            for trigram, count in counts.items()
        )
        assert (prediction.lang, prediction.n_letters) == (lang, counts.total())
        assert prediction.score == pytest.approx(
            dot_product / math.hypot(*counts.values()) / training_counts.total() ** 0.5,
            abs=0.05,
        )


def test_prediction_depends_on_letter_order(spark):
    model = language.train(
        spark.createDataFrame(
            [("up", "abc"), ("down", "cba")], "lang string, text string"
        )
    )
    assert [
        prediction.lang
        for prediction in identify_languages(spark, model, ["abc abc", "cba"])
    ] == ["up", "down"]


def test_handles_edge_case_texts(spark, prototypes):
    for text, prediction in zip(
        EDGE_CASE_TEXTS, identify_languages(spark, prototypes, EDGE_CASE_TEXTS)
    ):
        has_letters = any(map(str.isalpha, text or ""))
        assert prediction.lang in (ALPHABETS if has_letters else ["und"])
        assert 0 <= prediction.score <= has_letters


def test_long_text_is_classified_without_truncation(spark, prototypes):
    text = (
        make_random_text(1, 200_000, ALPHABETS["first"])
        + " "
        + make_random_text(2, 400_000, ALPHABETS["second"])
    )
    (prediction,) = identify_languages(spark, prototypes, [text])
    assert (prediction.lang, prediction.n_letters) == (
        "second",
        len(text.replace(" ", "")),
    )


def test_training_is_unaffected_by_partitioning_and_invalid_rows(labelled, prototypes):
    assert prototypes.languages == tuple(ALPHABETS)
    np.testing.assert_array_equal(
        language.train(labelled.repartition(3)).vectors, prototypes.vectors
    )


def test_handles_ties_and_empty_input(spark, labelled):
    tied_model = language.train(
        spark.createDataFrame(
            [("b", "same"), ("a", "same")], "lang string, text string"
        )
    )
    assert identify_languages(spark, tied_model, ["same"])[0].lang == "a"
    assert identify_languages(spark, tied_model, []) == []
    assert identify_languages(spark, language.train(labelled.limit(0)), ["word"]) == [
        ("und", 0, 4)
    ]


def test_filter_drops_unknown_languages_and_non_alphabetic_texts_but_keeps_short_texts(
    spark, prototypes
):
    texts = [
        make_random_text(7, 100, "abcdé"),
        "q",
        make_random_text(7, 100, "жзиклмн"),
        "12 345",
        None,
    ]
    filtered_df = language.keep_known_languages(
        make_documents_df(spark, texts).withColumn("score", F.lit("x")), prototypes
    )
    assert [(row.doc_id, row.score) for row in filtered_df.collect()] == [
        (0, "x"),
        (1, "x"),
    ]


def test_language_job_held_out_accuracy(spark, corpus_dir):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
    predictions = jobs.document_languages(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )
