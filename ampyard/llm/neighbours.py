"""Nearest neighbour search by inner product, using a block matrix join over int8-quantised vectors.

Queries and candidates are partitioned into blocks, and each task multiplies the int8 codes of a pair of blocks
(a tile). The quantisation errors bound how far each estimate can be from the true inner product. Only pairs
that could still be in a query's top k are rescored in double precision, and a heap merges each query's results
across tiles. Because the bounds are guaranteed, the result matches a brute-force search.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampyard.llm.support import arrays
from ampyard.llm.support.vectors import is_usable, paired_dot_products
from ampyard.session import get_shuffle_partitions

BLOCK_VALUES = 1 << 20

_PRODUCTS_PER_STEP = 1 << 20
# float32 represents integers exactly up to 2 ** 24, so dot products of codes are exact up to this dimension.
_MAX_EXACT_FLOAT32_DIMS = (1 << 24) // 127**2
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, breaking ties by smaller id.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. Each query is compared with
    candidates of the same dimension, excluding the one with its own id. Rows are dropped if the id is null or
    the vector is null, zero, or has a null or non-finite component. The remaining rows are deduplicated by id,
    keeping the lexicographically smallest vector. A query without candidates produces no rows.

    Args:
        block_values: approximate number of vector components per block. Each task holds two blocks in memory.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the inner product in double precision.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    n_query_blocks, n_candidate_blocks = (
        _count_blocks(df, block_values) for df in (queries, candidates)
    )
    join_keys = ["dimension", "query_block", "candidate_block"]
    n_partitions = get_shuffle_partitions(queries.sparkSession)

    def assign_tiles(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_col: str,
        n_other_blocks: int,
    ) -> DataFrame:
        valid_df = df.filter(
            F.col("vec_id").isNotNull() & is_usable(F.col("embedding"))
        )
        grouped_by_id = valid_df.groupBy(F.col("vec_id").cast("long").alias("id"))
        deduplicated_df = grouped_by_id.agg(F.min("embedding").alias("vector"))
        return deduplicated_df.select(
            "*",
            F.size("vector").alias("dimension"),
            F.pmod(F.xxhash64("id"), n_blocks).cast("int").alias(block_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1))).alias(other_col),
        ).repartition(n_partitions, *join_keys)

    left_df = assign_tiles(
        queries, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    )
    right_df = assign_tiles(
        candidates, "candidate_block", n_candidate_blocks, "query_block", n_query_blocks
    )
    partial_top_k_df = (
        left_df.groupBy(*join_keys)
        .cogroup(right_df.groupBy(*join_keys))
        .applyInArrow(
            lambda query_block, candidate_block: _top_k_in_tile(
                query_block, candidate_block, k
            ),
            "query_id long, ids array<long>, scores array<double>",
        )
    )
    return (
        partial_top_k_df.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            lambda batches: _merge_top_k(batches, k),
            "query_id long, rank int, vec_id long, score double",
        )
    )


@dataclass(frozen=True)
class Quantised:
    """Vectors approximated as int8 ``codes`` times ``scale``, with their ``norm`` and quantisation ``error`` norm."""

    codes: np.ndarray
    scale: np.ndarray
    norm: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Quantised:
        """Quantise vectors with a per-row scale. Codes are stored as floats because BLAS has no int8 product."""
        max_abs = np.abs(vectors).max(axis=1, keepdims=True)
        scaled = vectors / max_abs
        codes = np.rint(scaled * 127).astype(np.int8)
        norm, error = (
            np.linalg.norm(matrix, axis=1) * max_abs[:, 0]
            for matrix in (scaled, scaled - codes / 127)
        )
        exact_dtype = (
            np.float32 if vectors.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
        )
        # The last term allows for float64 rounding error.
        return cls(
            codes.astype(exact_dtype), max_abs[:, 0] / 127, norm, error + 1e-9 * norm
        )

    def product_bounds(self, other: Quantised) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise inner products, using the Cauchy-Schwarz inequality."""
        estimate = (self.codes @ other.codes.T) * np.outer(self.scale, other.scale)
        error_bound = np.column_stack([self.error, self.norm + self.error]) @ np.stack(
            [other.norm, other.error]
        )
        return estimate - error_bound, estimate + error_bound


def _count_blocks(vectors: DataFrame, block_values: int) -> int:
    n_values = vectors.agg(F.sum(F.array_size("embedding"))).first()[0]
    return max(1, math.ceil((n_values or 0) / block_values))


def _top_k_in_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    counts, ids, scores = (
        np.zeros(len(query_ids), np.int64),
        [candidate_ids[:0]],
        [np.empty(0)],
    )
    if len(query_ids) and len(candidate_ids):
        left, right = (
            arrays.to_matrix(table["vector"]).astype(np.float64)
            for table in (queries, candidates)
        )
        right_quantised = Quantised.of(right)
        kth = max(0, len(right) - k)
        for chunk in arrays.chunk_by_size(
            np.full(len(left), len(right)), _PRODUCTS_PER_STEP
        ):
            lower, upper = Quantised.of(left[chunk]).product_bounds(right_quantised)
            is_self_match = query_ids[chunk, None] == candidate_ids
            lower[is_self_match] = -np.inf
            lower.partition(kth, axis=1)
            rows, columns = np.nonzero(~((upper < lower[:, kth, None]) | is_self_match))

            exact_scores = paired_dot_products(left[chunk], rows, right, columns)
            order = np.lexsort((candidate_ids[columns], -exact_scores, rows))
            top_k_idx = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
            counts[chunk] = np.bincount(rows[top_k_idx], minlength=len(is_self_match))
            ids.append(candidate_ids[columns[top_k_idx]])
            scores.append(exact_scores[top_k_idx])
    offsets = arrays.lengths_to_offsets(counts)
    ids, scores = (
        arrays.list_array(np.concatenate(chunks), offsets) for chunks in (ids, scores)
    )
    return pa.table({"query_id": query_ids, "ids": ids, "scores": scores})


def _merge_top_k(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's per-tile results using a heap of size ``k``."""

    def iter_ranked_rows() -> Iterator[dict]:
        partial_results = itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        )
        for query_id, tiles in itertools.groupby(
            partial_results, itemgetter("query_id")
        ):
            heap_entries = (
                (-score, vec_id)
                for tile in tiles
                for score, vec_id in zip(tile["scores"], tile["ids"])
            )
            for rank, (negated_score, vec_id) in enumerate(
                heapq.nsmallest(k, heap_entries), 1
            ):
                yield {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": -negated_score,
                }

    rows = iter_ranked_rows()
    while batch := list(itertools.islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(batch, _RESULT_SCHEMA)
