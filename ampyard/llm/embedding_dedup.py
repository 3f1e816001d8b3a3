"""Near-duplicate embedding detection by LSH collision counting (based on Huang et al., 2015).

Unit vectors are projected onto many random directions. Each projection is sorted, and a vector collides with
those inside a window centred on it. Similar vectors collide on nearly all projections and dissimilar ones on
few, so cosine similarity is computed only for pairs that reach a collision count tuned to the target recall.

Each window holds a fixed fraction of all vectors, so collision counting alone is quadratic. When it reduces
the cost, each label's vectors are first partitioned into cells by random-hyperplane LSH, using as many
independent rounds as the recall requires. A pair is counted only in the first round where it shares a cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampyard.llm.support import arrays
from ampyard.llm.support.linking import (
    Tile,
    assign_block,
    link_in_tiles,
    cluster_by_links,
)
from ampyard.llm.support.skew import salted_join
from ampyard.llm.support.vectors import is_usable, paired_dot_products
from ampyard.llm.support.workspace import workspace
from ampyard.sources.storage import materialize


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for the similarity search.

    Attributes:
        threshold: minimum cosine similarity for two vectors to be linked.
        recall: probability of finding a pair exactly at the threshold; higher for more similar pairs.
        projections: number of random projections used to count collisions.
        block_rows: approximate number of vectors per block. A task compares one block with another.
        seed: random seed for the projections.
    """

    threshold: float = 0.93
    recall: float = 0.9999
    projections: int = 32
    block_rows: int = 1_024
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1.")

    @property
    def half_window(self) -> float:
        """Window half-width: two standard deviations of the projected difference of a pair at the threshold."""
        return 2 * math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        """Highest collision cutoff that keeps pairs at the threshold within the false-negative budget."""
        p_hit = math.erf(2 / math.sqrt(2))
        n_trials = self.projections
        miss_rate = 0.0
        for count in range(n_trials):
            miss_rate += (
                math.comb(n_trials, count)
                * p_hit**count
                * (1 - p_hit) ** (n_trials - count)
            )
            if miss_rate > self._allowed_misses:
                return count
        return n_trials

    def dealing(self, n_vectors: int) -> tuple[int, int]:
        """Return the numbers of LSH bits and rounds that meet the recall at the lowest cost for ``n_vectors``."""
        p_same_sign = 1 - math.acos(self.threshold) / math.pi
        rounds = {0: 1} | {
            bits: math.ceil(
                math.log(self._allowed_misses) / math.log1p(-(p_same_sign**bits))
            )
            for bits in range(1, 31)
        }
        # Assume that shuffling a vector to a cell costs as much as comparing it with two blocks.
        bits = min(
            rounds,
            key=lambda bits: rounds[bits] * (n_vectors / 2**bits + 2 * self.block_rows),
        )
        return bits, rounds[bits]

    @property
    def _allowed_misses(self) -> float:
        """False-negative budget per stage, split evenly between cell assignment and collision counting."""
        return (1 - self.recall) / 2


def cluster_embeddings(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster vectors with the same ``label`` and dimension by cosine similarity.

    Two vectors are linked if their similarity, computed in double precision, meets the threshold. A row is
    never linked if its label is null, or its ``embedding`` is null, zero, or has a null or non-finite element.
    Rows are deduplicated by ``vec_id``, keeping the valid vector with the smallest hash. Rows with a null id
    are dropped, and other columns are ignored.

    Returns:
        One row per vector: ``vec_id``; ``n_links``, the number of directly linked vectors; ``component_id``,
        the smallest id in its connected component; and ``kept``, true for the vector with that id.
    """
    label, vector = F.col("label"), F.col("embedding")
    fingerprint = F.struct(
        *(
            F.xxhash64(F.lit(half), label, vector).alias(half)
            for half in ("high", "low")
        )
    )
    content = F.struct(
        fingerprint.alias("fingerprint"),
        label,
        F.size(vector).alias("dimension"),
        vector,
    )
    vectors = (
        embeddings.filter(F.col("vec_id").isNotNull())
        .select(
            F.col("vec_id").cast("long"),
            F.when(label.isNotNull() & is_usable(vector), content),
        )
        .toDF("id", "content")
        .groupBy("id")
        .agg(F.min("content").alias("content"))
        .select("id", "content.*")
    )
    with workspace(embeddings.sparkSession) as retain:
        vectors = materialize(vectors)
        representative = F.min(F.struct("id", "label", "dimension", "embedding"))
        unique_vectors = materialize(
            vectors.filter(F.col("fingerprint").isNotNull())
            .groupBy("fingerprint")
            .agg(F.count("*").alias("size"), representative.alias("first"))
            .select("fingerprint", "size", "first.*")
        )
        cell_keys = ["label", "dimension", "round", "cell"]
        members = _with_group_sizes(_assign_cells(unique_vectors, config), cell_keys)
        n_blocks = F.ceil(F.col("size") / config.block_rows)
        members = members.withColumns(
            {"block": assign_block(n_blocks), "partners": n_blocks}
        )
        links = link_in_tiles(
            members, cell_keys, lambda tile: _find_similar_pairs(tile, config)
        )
        clusters = retain(
            cluster_by_links(vectors.select("id", "fingerprint"), unique_vectors, links)
        )
    vec_id = F.col("id")
    component = F.col("component")
    is_kept = (vec_id == component).alias("kept")
    return clusters.select(
        vec_id.alias("vec_id"), "n_links", component.alias("component_id"), is_kept
    )


def _with_group_sizes(df: DataFrame, keys: list[str]) -> DataFrame:
    return salted_join(
        df, materialize(df.groupBy(keys).agg(F.count("*").alias("size"))), keys
    )


def _assign_cells(unique_vectors: DataFrame, config: SearchConfig) -> DataFrame:
    """Return one row per vector and ``round``, with its LSH ``cell`` and its cells from ``earlier`` rounds."""

    def compute_cells(vectors: pa.Array, label_sizes: pa.Array) -> pa.Array:
        group_keys = np.column_stack(
            [vectors.value_lengths().to_numpy(), label_sizes.to_numpy()]
        )
        cells = np.empty(len(vectors), object)
        for (dimension, n_vectors), indices in _group_indices_by_value(group_keys):
            bits, rounds = config.dealing(n_vectors)
            hyperplanes = np.random.default_rng([config.seed, 1]).standard_normal(
                (rounds, dimension, bits)
            )
            matrix = _rescale_vectors(vectors.take(indices))
            codes = np.column_stack(
                [
                    (matrix @ planes > 0) @ (1 << np.arange(bits))
                    for planes in hyperplanes
                ]
            )
            cells[indices] = np.fromiter(codes.astype(np.int32), object)
        return pa.array(cells, pa.list_(pa.int32()))

    vectors = unique_vectors.select(
        "id", F.col("size").alias("copies"), "label", "dimension", "embedding"
    )
    cells = F.arrow_udf(compute_cells, "array<int>")("embedding", "size")
    hashed = materialize(
        _with_group_sizes(vectors, ["label", "dimension"])
        .withColumn("cells", cells)
        .drop("size")
    )
    exploded = hashed.select("*", F.posexplode("cells").alias("round", "cell"))
    return exploded.withColumn("earlier", F.slice("cells", 1, F.col("round"))).drop(
        "cells"
    )


def _find_similar_pairs(tile: Tile, config: SearchConfig) -> np.ndarray:
    vectors = _rescale_vectors(tile.rows["embedding"])
    indices = np.arange(len(vectors))
    norms = np.sqrt(paired_dot_products(vectors, indices, vectors, indices))
    directions = np.random.default_rng([config.seed, 0]).standard_normal(
        (config.projections, vectors.shape[1])
    )
    projected = directions @ vectors.T / norms

    collisions = _count_collisions(
        projected[:, tile.left], projected[:, tile.right], config.half_window
    )
    pair_mask = tile.pairs() & (collisions >= config.min_collisions)
    for earlier_cells in arrays.to_matrix(tile.rows["earlier"]).T:
        pair_mask &= earlier_cells[tile.left, None] != earlier_cells[tile.right]
    rows, columns = np.nonzero(pair_mask)
    left, right = tile.left[rows], tile.right[columns]
    similarities = paired_dot_products(vectors, left, vectors, right) / (
        norms[left] * norms[right]
    )
    pair_mask[rows, columns] = similarities >= config.threshold
    return pair_mask


def _count_collisions(
    queries: np.ndarray, candidates: np.ndarray, half_window: float
) -> np.ndarray:
    """For each query-candidate pair, count the projections where the candidate is in the query's window."""
    counts = np.zeros(
        (queries.shape[1], candidates.shape[1]), np.min_scalar_type(len(queries))
    )
    rank_dtype = np.min_scalar_type(2 * candidates.shape[1])
    for centres, values in zip(queries, candidates):
        order = np.argsort(values)
        ranks = np.empty(len(values), rank_dtype)
        ranks[order] = np.arange(len(values))
        start = np.searchsorted(values[order], centres - half_window, "left").astype(
            rank_dtype
        )
        end = np.searchsorted(values[order], centres + half_window, "right").astype(
            rank_dtype
        )
        # Unsigned subtraction wraps around, so one comparison checks both window bounds.
        counts += (ranks - start[:, None] < (end - start)[:, None]).view(np.uint8)
    return counts


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 and scale each by a power of two to avoid overflow or underflow when squaring."""
    matrix = arrays.to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _group_indices_by_value(
    values: np.ndarray,
) -> Iterator[tuple[list[int], np.ndarray]]:
    unique_values, inverse = np.unique(values, axis=0, return_inverse=True)
    return (
        (value, np.flatnonzero(inverse == i))
        for i, value in enumerate(unique_values.tolist())
    )
