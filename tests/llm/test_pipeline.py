"""Tests for the corpus pipeline, using synthetic documents with known data quality issues."""

import pytest

import corpus_pipeline
from tests.llm.samples import make_random_text
from tests.llm.test_packing import WORD_BPE_FILE, assert_packed_layout

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, `odd.name` int"
REPEATED_PASSAGE = make_random_text("passage", 60, "abcdé")
CLEAN_DOCS = {doc_id: make_random_text(doc_id, 150, "abcdé") for doc_id in range(10)}
DIRTY_DOCS = {
    10: None,
    11: "1234 5678",
    12: make_random_text(12, 150, "жзиклмн"),
    13: CLEAN_DOCS[1],
    14: CLEAN_DOCS[2] + " abc",
    15: f"{make_random_text(15, 99, 'abcdé')}<{REPEATED_PASSAGE}>",
    16: f"{make_random_text(16, 99, 'abcdé')}[{REPEATED_PASSAGE}]",
    17: REPEATED_PASSAGE,
}
EXPECTED_DOCS = CLEAN_DOCS | {
    doc_id: DIRTY_DOCS[doc_id].replace(REPEATED_PASSAGE, "") for doc_id in (15, 16)
}


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*CLEAN_DOCS.items(), *DIRTY_DOCS.items(), (0, CLEAN_DOCS[0])]
    rows = [
        (
            doc_id,
            text,
            "aa" if doc_id in CLEAN_DOCS else None,
            None,
            len(text or ""),
            "x",
            1,
        )
        for doc_id, text in texts
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, docs, tmp_path
):
    remaining_df, expected_ids = docs, set(CLEAN_DOCS | DIRTY_DOCS)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{10, 11, 12}, {13, 14}, {17}]
    ):
        stage(spark, remaining_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        remaining_df, expected_ids = (
            spark.read.parquet(str(tmp_path / name)),
            expected_ids - dropped_ids,
        )
        assert remaining_df.dtypes == docs.dtypes
        assert {row.doc_id for row in remaining_df.collect()} == expected_ids
    assert sorted(
        (row.doc_id, row.text, row.n_chars, row.kept) for row in remaining_df.collect()
    ) == [(doc_id, text, len(text), "x") for doc_id, text in EXPECTED_DOCS.items()]


def test_packs_cleaned_documents(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_packed_layout(
        corpus_pipeline.run(spark, str(tmp_path)).collect(),
        EXPECTED_DOCS,
        WORD_BPE_FILE,
        4_096,
    )


def test_empty_input_produces_empty_output(spark, docs, tmp_path):
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
