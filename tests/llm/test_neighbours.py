"""Tests for block matrix nearest-neighbour search, using brute-force search as the reference."""

import math

import numpy as np
import pytest

from ampyard.llm import jobs, specifications
from ampyard.llm.neighbours import Quantised, nearest_neighbours
from tests.llm.samples import collect_sorted, run_duckdb_query

VECTOR_SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force_knn(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        dot_products = {
            vec_id: float(
                np.cumsum(np.multiply(vectors[query_id], vector, dtype=float))[-1]
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_k_ids = sorted(
            dot_products, key=lambda vec_id: (-dot_products[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, dot_products[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return rows


@pytest.mark.parametrize("block_values", [500, 1 << 20])
def test_matches_brute_force_regardless_of_block_size(spark, block_values):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((400, 12)) * 10.0 ** rng.integers(-3, 3, (400, 1))
    # Exact duplicates tie, and near-duplicates differ by much less than one int8 quantisation step.
    matrix[100:150] = matrix[0] * 100
    matrix[150:250] = matrix[10] * 100 * (1 + 1e-5 * rng.standard_normal((100, 12)))
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    vectors_df = spark.createDataFrame(
        [(*row, "x") for row in vectors.items()], VECTOR_SCHEMA
    )
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 20, block_values
    )
    assert collect_sorted(neighbours_df) == brute_force_knn(
        vectors, range(0, 400, 5), 20
    )


@pytest.mark.parametrize("dimension", [1, 64, 2_000])
def test_dot_product_bounds_are_valid_and_tight(dimension):
    left, right = np.random.default_rng(1).standard_normal((2, 50, dimension))
    lower, upper = Quantised.of(left).product_bounds(Quantised.of(right))
    assert (lower <= left @ right.T).all() and (left @ right.T <= upper).all()
    assert (
        upper - lower
        < 0.06 * np.outer(*(np.linalg.norm(matrix, axis=1) for matrix in (left, right)))
    ).all()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (2, [5.0, 5.0]),
        (3, [1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = spark.createDataFrame(
        [(*row, None) for row in [*rows, *enumerate(invalid_vectors, 10)]],
        VECTOR_SCHEMA,
    )
    assert collect_sorted(nearest_neighbours(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, -2.0),
        (2, 1, 1, -2.0),
    ]
    assert nearest_neighbours(vectors_df, vectors_df.limit(0), 5).collect() == []
    assert nearest_neighbours(vectors_df.limit(0), vectors_df, 5).collect() == []


def test_neighbour_job_matches_reference_sql(spark, corpus_dir):
    actual = collect_sorted(jobs.embedding_neighbours(spark, corpus_dir))
    np.testing.assert_allclose(
        actual,
        run_duckdb_query(specifications.EMBEDDING_NEIGHBOURS, corpus_dir),
        rtol=1e-12,
    )
