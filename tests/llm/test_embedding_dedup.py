"""Tests for collision-counting LSH, using all-pairs cosine similarity as the reference."""

import math

import numpy as np
import pytest

from ampyard.llm import jobs, specifications
from ampyard.llm.embedding_dedup import SearchConfig, cluster_embeddings
from tests.llm.samples import brute_force_components, collect_sorted, run_duckdb_query

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int, size string"


def make_vectors_with_cosine(vectors, cosine, rng):
    """Return a random unit vector with exactly the given cosine similarity to each input vector."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(normalized.shape)
    orthogonal -= normalized * (orthogonal * normalized).sum(axis=1, keepdims=True)
    return cosine * normalized + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "block_rows, is_dealt", [(4, True), (100, False), (1_024, False)]
)
def test_clusters_cliques_chains_duplicates_and_borderline_pairs(
    spark, block_rows, is_dealt
):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((200, 24))
    chain = [rng.standard_normal((1, 24))]
    for _ in range(30):
        chain.append(make_vectors_with_cosine(chain[-1], 0.95, rng))
    dense_cluster = make_vectors_with_cosine(
        np.repeat(base_vectors[:1], 60, axis=0), 0.965, rng
    )
    borderline = [
        make_vectors_with_cosine(base_vectors[:80], 0.930001, rng) * 1e3,
        make_vectors_with_cosine(base_vectors[80:160], 0.929999, rng),
    ]
    matrix = rng.permutation(
        np.vstack(
            [
                base_vectors,
                *chain,
                dense_cluster,
                *borderline,
                np.repeat(base_vectors[:1], 300, axis=0),
            ]
        )
    )
    labels = (rng.random(len(matrix)) < 0.1).astype(int).tolist()
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_similar = normalized @ normalized.T >= 0.93
    expected = brute_force_components(
        range(len(matrix)), lambda a, b: is_similar[a, b] and labels[a] == labels[b]
    )

    config = SearchConfig(block_rows=block_rows)
    assert (config.dealing(380)[1] > 1) == is_dealt
    rows = [
        (vec_id, vector, labels[vec_id], "x")
        for vec_id, vector in enumerate(matrix.tolist())
    ]
    clusters_df = cluster_embeddings(spark.createDataFrame(rows, VECTOR_SCHEMA), config)
    assert collect_sorted(clusters_df) == [
        (vec_id, degree, cluster_id, vec_id == cluster_id)
        for vec_id, (cluster_id, degree) in expected.items()
    ]


def test_collision_threshold_meets_target_recall_with_few_false_positives():
    rng = np.random.default_rng(1)
    config = SearchConfig(recall=0.99)

    def estimate_candidate_rate(cosine):
        projected_diffs = rng.standard_normal(
            (100_000, config.projections)
        ) * math.sqrt(2 - 2 * cosine)
        return np.mean(
            (np.abs(projected_diffs) <= config.half_window).sum(axis=1)
            >= config.min_collisions
        )

    assert estimate_candidate_rate(0.93) >= 0.99
    assert estimate_candidate_rate(0.0) < 0.001


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *[(1, [1.0, 1.0], 0)] * 2,
        (1, None, 0),
        (2, [1e300, 1e300], 0),
        (None, [1.0, 1.0], 0),
        (3, [1.0, 1.0], None),
        (4, [1.0, 1.0], None),
        (5, [1.0, 1.0], 1),
        (6, [1.0, 1.0, 0.0], 0),
        *((vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors, 7)),
    ]
    vectors_df = spark.createDataFrame([(*row, None) for row in rows], VECTOR_SCHEMA)
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(3, 19)]
    assert collect_sorted(cluster_embeddings(vectors_df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *singletons,
    ]
    assert cluster_embeddings(vectors_df.limit(0)).collect() == []


def test_embedding_job_matches_reference_sql(spark, corpus_dir):
    expected = run_duckdb_query(specifications.NEAR_DUPLICATE_EMBEDDINGS, corpus_dir)
    assert collect_sorted(jobs.near_duplicate_embeddings(spark, corpus_dir)) == expected
