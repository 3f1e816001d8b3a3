"""Helpers for embedding vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_VALUES_PER_STEP = 1 << 18


def is_usable(vector: Column) -> Column:
    """Check that a vector is non-null and non-zero, with no null or non-finite components."""
    all_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return vector.isNotNull() & all_finite & F.exists(vector, lambda value: value != 0)


def paired_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the dot product of ``left[left_idx[i]]`` and ``right[right_idx[i]]`` for each i.

    Terms are summed sequentially, so equal vectors get identical scores wherever they are compared.
    """
    products = np.empty(len(left_idx))
    chunk_size = max(1, _VALUES_PER_STEP // left.shape[1])
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.cumsum(
            left[left_idx[chunk]] * right[right_idx[chunk]], axis=1
        )[:, -1]
    return products
