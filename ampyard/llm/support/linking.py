"""Shared logic for the similarity joins, turning candidate groups into one result row per item.

Exact duplicates are reduced to one representative, with their count in ``copies``. Each candidate group is
split into blocks of bounded size, and a task compares one pair of blocks, a *tile*, at a time. A tile emits a
link count and a spanning edge per item rather than every matching pair, so a clique produces no more output
than a chain.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampyard.llm.support.arrays import release_memory
from ampyard.llm.support.components import connected_components, local_components
from ampyard.llm.support.skew import salted_join
from ampyard.session import get_shuffle_partitions
from ampyard.sources.storage import materialize

_LARGE_TILE_BYTES = 1 << 19


@dataclass(frozen=True)
class Tile:
    """The rows of two blocks, which may be the same block, and the row indices of each block."""

    rows: pa.Table
    left: np.ndarray
    right: np.ndarray
    same_block: bool

    def pairs(self) -> np.ndarray:
        """Return a left-by-right mask that selects each unordered pair of distinct rows once."""
        all_pairs = np.ones((len(self.left), len(self.right)), bool)
        return np.triu(all_pairs, 1) if self.same_block else all_pairs


def assign_block(n_blocks: Column) -> Column:
    """Assign each member to a zero-based block by hashing its ``id``."""
    return F.pmod(F.xxhash64("id"), n_blocks)


def link_in_tiles(
    members: DataFrame,
    group_cols: Sequence[str],
    match_fn: Callable[[Tile], np.ndarray],
) -> DataFrame:
    """Apply ``match_fn``, which returns the mask of a tile's linked pairs, to every tile of every group.

    ``members`` must contain ``group_cols``, ``id``, ``copies`` and any columns that ``match_fn`` reads. Each
    member belongs to a ``block``, which is compared with the group's first ``partners`` blocks. The result
    has one row per tile and linked id, with its ``n_links`` and component ``root`` within that tile.
    """
    block, partner = F.col("block"), F.col("partner")
    tiles = (
        members.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
        )
        .withColumns(
            {
                "left_block": F.least(block, partner),
                "right_block": F.greatest(block, partner),
            }
        )
        .drop("partner", "partners")
    )

    def summarise_tile(key: tuple, rows: pa.Table) -> pa.Table:
        left_block = key[-2].as_py()
        right_block = key[-1].as_py()
        rows = rows.sort_by("id")
        ids, copies, blocks = (
            rows[name].to_numpy() for name in ("id", "copies", "block")
        )
        left = np.flatnonzero(blocks == left_block)
        right = np.flatnonzero(blocks == right_block)
        n_links, roots = np.zeros(len(ids), np.int64), ids
        if len(left) and len(right):
            left_idx, right_idx = np.nonzero(
                match_fn(Tile(rows, left, right, left_block == right_block))
            )
            left = left.astype(np.int32)[left_idx]
            right = right.astype(np.int32)[right_idx]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = ids[local_components(len(ids), left, right)]
        if rows.nbytes > _LARGE_TILE_BYTES:
            release_memory()
        return pa.table({"id": ids, "n_links": n_links, "root": roots}).filter(
            n_links > 0
        )

    tile_keys = [*group_cols, "left_block", "right_block"]
    # Tiles are small but compute-heavy. An explicit partition count stops AQE from coalescing the partitions.
    partitioned_df = tiles.repartition(
        get_shuffle_partitions(members.sparkSession), *tile_keys
    )
    return partitioned_df.groupBy(*tile_keys).applyInArrow(
        summarise_tile, "id long, n_links long, root long"
    )


def cluster_by_links(
    items: DataFrame, representatives: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each item's ``id``, ``n_links`` and ``component``, the smallest id in its cluster.

    Args:
        items: ``id`` and ``fingerprint``, which is shared by exact duplicates and null for unmatchable items.
        representatives: a materialized table of each ``fingerprint``, its smallest ``id`` and its ``size``
            in items.
        links: the output of ``link_in_tiles`` for the representatives.
    """
    links = materialize(links)
    degrees = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(
        links.select(F.col("id").alias("node"), F.col("root").alias("other"))
    )
    clusters = (
        representatives.join(degrees, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "fingerprint",
            "size",
            (F.coalesce("n_links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    comparable = F.col("fingerprint").isNotNull()
    clustered = salted_join(
        items.filter(comparable), materialize(clusters), ["fingerprint"]
    )
    singletons = items.filter(~comparable).withColumns(
        {"n_links": F.lit(0).cast("long"), "component": F.col("id")}
    )
    return (
        clustered.drop("size")
        .unionByName(singletons)
        .select("id", "n_links", "component")
    )
