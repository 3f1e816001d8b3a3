"""Tests for the MinHash similarity join, using all-pairs comparison as the reference."""

import random

import pytest

from ampyard.llm import jaccard, jobs, specifications
from ampyard.llm.jaccard import Banding, drop_near_duplicates, cluster_by_jaccard
from ampyard.llm.support.linking import link_in_tiles
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents_df,
    make_random_text,
    collect_sorted,
    run_duckdb_query,
)


def brute_force_dedup(texts):
    tokenized_texts = [(text or "").lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}
        for words in tokenized_texts
    ]

    def is_near_duplicate(a, b):
        intersection_size = len(shingles[a] & shingles[b])
        return intersection_size > 0 and 5 * intersection_size >= 4 * (
            len(shingles[a]) + len(shingles[b]) - intersection_size
        )

    return [
        (doc_id, cluster_id, degree, doc_id == cluster_id)
        for doc_id, (cluster_id, degree) in brute_force_components(
            range(len(texts)), is_near_duplicate
        ).items()
    ]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.9), (1.0, 0.99), (0.01, 0.99)]
)
def test_banding_uses_minimum_bands_for_target_recall(threshold, recall):
    banding = Banding.for_recall(threshold, recall)
    assert (
        Banding(banding.bands - 1, banding.rows).recall(threshold)
        < recall
        <= banding.recall(threshold)
    )


@pytest.mark.parametrize("block_docs", [40, 1_024])
def test_deduplicates_cliques_chains_exact_duplicates_and_edge_cases(spark, block_docs):
    rng = random.Random(0)
    base_text = make_random_text(1, 150)
    borderline_words = make_random_text(2, 54).split()
    chain = [make_random_text(3, 150)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    texts = [
        *(apply_random_edits(base_text, rng, rng.randint(1, 3)) for _ in range(300)),
        *chain,
        *[base_text] * 300,
        # Jaccard similarity to the full text is exactly 0.8 for the prefix and just below for the suffix.
        *(" ".join(borderline_words[:n]) for n in (54, 44)),
        " ".join(borderline_words[11:]),
        *(
            make_random_text(4, 40) + " " + make_random_text(seed, 12)
            for seed in range(100, 160)
        ),
        *(apply_random_edits(make_random_text(5, 30_000), rng, 50) for _ in range(2)),
        "Two  Words",
        "two\nwords",
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    docs_df = make_documents_df(spark, texts)
    expected = brute_force_dedup(texts)
    assert (
        collect_sorted(cluster_by_jaccard(docs_df, block_docs=block_docs)) == expected
    )
    expected_deduplicated = [
        (doc_id, texts[doc_id])
        for doc_id, *_, is_representative in expected
        if is_representative
    ]
    assert (
        collect_sorted(drop_near_duplicates(docs_df, block_docs=block_docs))
        == expected_deduplicated
    )


def test_deduplication_bounds_tile_fanout_for_large_clusters(spark, monkeypatch):
    fanout_totals = []

    def spy_link_in_tiles(members, *args):
        fanout_totals.append(members.groupBy().sum("partners").first()[0] or 0)
        return link_in_tiles(members, *args)

    monkeypatch.setattr(jaccard, "link_in_tiles", spy_link_in_tiles)
    base_text = make_random_text(1, 200)
    texts = [f"{base_text} copy{i}" for i in range(3_000)]
    assert collect_sorted(
        drop_near_duplicates(make_documents_df(spark, texts), block_docs=30)
    ) == [(0, texts[0])]
    # Each document is sent to one tile in each of its few groups. All-pairs comparison would need 100 per group.
    anchor_fanout, member_fanout = fanout_totals
    assert anchor_fanout < 3 * len(texts)
    assert member_fanout == 0


def test_handles_null_ids_duplicates_and_conflicting_columns(spark):
    text_a, text_b, text_c = (make_random_text(seed, 30) for seed in range(3))
    rows = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (3, text_b),
        (3, text_c),
        (4, None),
    ]
    docs_df = spark.createDataFrame(
        [(*row, "x", 0) for row in rows],
        "doc_id long, text string, row string, kept int",
    )
    assert collect_sorted(cluster_by_jaccard(docs_df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 3, 0, True),
        (4, 4, 0, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        1,
        3,
        4,
    ]
    assert cluster_by_jaccard(docs_df.limit(0)).collect() == []


def test_near_duplicate_job_matches_reference_sql(spark, corpus_dir):
    expected = run_duckdb_query(specifications.NEAR_DUPLICATE_DOCUMENTS, corpus_dir)
    assert collect_sorted(jobs.near_duplicate_documents(spark, corpus_dir)) == expected
