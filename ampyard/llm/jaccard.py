"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding.

Documents that match on every row of any band are candidates, and each candidate pair is verified against its
full n-gram sets. Near-duplicates collide in most bands, so shuffling texts to every bucket would replicate
them dozens of times. Instead, buckets with the same minimum id (the *anchor*) form one group. Each text is
sent once to each of its few groups, and a pair is verified in the group of its first shared band.

Counting links requires every pair in a group, but clustering does not. Members similar to the anchor are
already in the same cluster, so deduplication skips comparisons between them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampyard.llm.support import arrays
from ampyard.llm.support.bloom import possibly_in, surely_not_in
from ampyard.llm.support.expressions import sanitize_text
from ampyard.llm.support.linking import (
    Tile,
    assign_block,
    link_in_tiles,
    cluster_by_links,
)
from ampyard.llm.support.skew import salted_join
from ampyard.llm.support.workspace import workspace
from ampyard.sources.storage import materialize

RECALL = 0.9999
BLOCK_DOCS = 1_024
BLOCK_BYTES = 2 << 20

# Up to this many blocks, comparing all pairs in a group shuffles no more text than checking its anchor first.
_FEW_BLOCKS = 2
_BYTES_PER_STEP = 1 << 20
_CELLS_PER_STEP = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters for a MinHash signature of ``bands * rows`` hashes."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 192
    ) -> Banding:
        """Return the most selective banding that achieves ``recall`` for pairs at the threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        return cls(math.ceil(math.log1p(-recall) / math.log1p(-threshold)), 1)

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity collides in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def cluster_by_jaccard(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = RECALL,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Cluster documents by linking pairs whose word n-gram Jaccard similarity is at least ``threshold``.

    ``text`` is lowercased and split on whitespace, and n-grams are compared by 64-bit hash. A text with fewer
    than ``n`` words forms a single n-gram; one that is null or has no words is never linked. Rows are
    deduplicated by ``doc_id``, keeping the text with the smallest hash. Rows with a null id are dropped, and
    other columns are ignored.

    Args:
        recall: probability of finding a pair exactly at the threshold. Pairs below it are never linked.
        block_docs: approximate number of documents per block. A task compares two blocks of the same group.

    Returns:
        One row per document: ``doc_id``; ``class_id``, the smallest id in its connected component;
        ``n_links``, the number of directly linked documents; and ``kept``, true if ``doc_id == class_id``.
    """
    with workspace(docs.sparkSession) as retain:
        self_join = _SelfJoin(docs, n, threshold, recall, block_docs)
        clusters = retain(self_join.classes(self_join.all_links()))
    doc_id, class_id = F.col("id"), F.col("component")
    return clusters.select(
        doc_id.alias("doc_id"),
        class_id.alias("class_id"),
        "n_links",
        (doc_id == class_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = RECALL,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return the rows that ``cluster_by_jaccard`` marks as kept, one per id, plus all rows with a null id.

    Links are not counted, so the cost is linear for near-duplicates that are similar to their group's anchor.
    """
    with workspace(docs.sparkSession) as retain:
        self_join = _SelfJoin(docs, n, threshold, recall, block_docs)
        clusters = self_join.classes(self_join.spanning_links())
        drop_ids = retain(
            clusters.where(F.col("id") != F.col("component")).select(
                F.col("id").alias("doc_id")
            )
        )
    rows = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64(sanitize_text("text")), F.struct("*")
    )
    rows = rows.toDF("doc_id", "variant", "row").where(F.col("doc_id").isNotNull())
    duplicate_ids = (
        rows.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id")
    )
    affected_ids = materialize(drop_ids.union(duplicate_ids))
    deduplicated = (
        possibly_in(rows, affected_ids, "doc_id")
        .join(drop_ids, "doc_id", "left_anti")
        .groupBy("doc_id")
        .agg(F.min_by("row", "variant").alias("row"))
    )
    unaffected = surely_not_in(rows, affected_ids, "doc_id")
    return (
        deduplicated.select("row.*")
        .union(unaffected.select("row.*"))
        .union(docs.where("doc_id IS NULL"))
    )


class _SelfJoin:
    """A MinHash self-join whose signatures and candidates are materialized in the enclosing workspace."""

    def __init__(
        self, docs: DataFrame, n: int, threshold: float, recall: float, block_docs: int
    ):
        if n < 1:
            raise ValueError("An n-gram has at least one word.")
        self._n = n
        self._threshold = threshold
        self._block_docs = block_docs
        texts = docs.select(
            F.col("doc_id").cast("long").alias("id"),
            sanitize_text("text").alias("text"),
        ).dropna()
        self._texts = texts.withColumn("variant", F.xxhash64("text"))
        self._signed = materialize(
            _compute_signatures(self._texts, n, Banding.for_recall(threshold, recall))
        )
        self._originals = materialize(_originals(self._signed))
        self._candidates = _candidates(self._originals)
        self._members = self._candidates.select(
            "id", "n_bytes", F.explode("joins").alias("anchor")
        )

    def classes(self, links: DataFrame) -> DataFrame:
        """Group the documents into connected components with ``cluster_by_links``."""
        return cluster_by_links(
            self._signed.select("id", "fingerprint"), self._originals, links
        )

    def all_links(self) -> DataFrame:
        """Find all links between candidates, counting each once."""
        return self._links(
            self._members.withColumn("passive", F.lit(False)), _deduplicate_candidates
        )

    def spanning_links(self) -> DataFrame:
        """Find a subset of links that produces the same connected components as ``all_links``."""
        members = self._members
        group_sizes = members.groupBy("anchor").agg(
            F.count("*").alias("size"), self._blocks_for(F.lit(True)).alias("blocks")
        )
        large_groups = materialize(group_sizes.where(F.col("blocks") > _FEW_BLOCKS))
        if large_groups.isEmpty():
            return self.all_links()
        large_group_members = salted_join(members, large_groups, ["anchor"]).select(
            *members.columns
        )
        star_members = large_group_members.withColumn(
            "passive", F.col("id") != F.col("anchor")
        )
        star_links = materialize(self._links(star_members, Tile.pairs))
        # An anchor has the smallest id in its group, so it is the root of every document linked to it.
        linked = star_links.select(
            "id", F.col("root").alias("anchor"), F.lit(True).alias("passive")
        ).distinct()
        flagged_members = members.join(linked, ["id", "anchor"], "left").fillna(
            {"passive": False}
        )
        return star_links.union(self._links(flagged_members, _deduplicate_candidates))

    def _links(
        self, members: DataFrame, get_pairs: Callable[[Tile], np.ndarray]
    ) -> DataFrame:
        """Verify the selected pairs in each group's tiles. Two ``passive`` members are never compared."""
        n, threshold = self._n, self._threshold
        assignments = materialize(
            self._candidates.drop("joins", "n_bytes").join(self._places(members), "id")
        )
        with_texts = (
            possibly_in(self._texts, assignments, "id")
            .join(assignments, ["id", "variant"])
            .dropDuplicates(["id", "variant"])
            .select("id", "copies", "anchors", "text", F.inline("places"))
        )
        return link_in_tiles(
            with_texts,
            ["anchor"],
            lambda tile: _verify_pairs(tile, get_pairs(tile), n, threshold),
        )

    def _places(self, members: DataFrame) -> DataFrame:
        """Assign each id to a block in each of its groups. Passive blocks are numbered after active ones."""
        is_passive, n_active, n_passive = map(
            F.col, ("passive", "n_active", "n_passive")
        )
        groups = members.groupBy("anchor").agg(
            F.count("*").alias("size"),
            self._blocks_for(~is_passive).alias("n_active"),
            self._blocks_for(is_passive).alias("n_passive"),
        )
        with_sizes = salted_join(
            members, materialize(groups.where(n_active > 0)), ["anchor"]
        )
        block = F.when(is_passive, n_active + assign_block(n_passive)).otherwise(
            assign_block(n_active)
        )
        n_partner_blocks = F.when(is_passive, n_active).otherwise(n_active + n_passive)
        assignment = F.struct(
            "anchor", block.alias("block"), n_partner_blocks.alias("partners")
        )
        return with_sizes.groupBy("id").agg(F.collect_list(assignment).alias("places"))

    def _blocks_for(self, condition: Column) -> Column:
        """Build an aggregate for the number of blocks needed by the group members matching ``condition``."""
        n_docs = F.count_if(condition)
        n_bytes = F.sum(F.when(condition, F.col("n_bytes")))
        return F.least(
            F.ceil(F.greatest(n_docs / self._block_docs, n_bytes / BLOCK_BYTES)), n_docs
        )


def _compute_signatures(texts: DataFrame, n: int, banding: Banding) -> DataFrame:
    """Return one row per id with its hashed ``bands`` and a ``fingerprint`` shared by exact duplicates."""
    schema = "id long, variant long, fingerprint binary, n_bytes int, bands array<long>"
    signatures = texts.mapInArrow(
        lambda batches: _minhash_batches(batches, n, banding), schema
    )
    signature = F.struct("variant", "fingerprint", "n_bytes", "bands")
    return (
        signatures.groupBy("id")
        .agg(F.min(signature).alias("one"))
        .select("id", "one.*")
    )


def _originals(signatures: DataFrame) -> DataFrame:
    """Deduplicate by fingerprint, keeping the smallest id and recording the number of copies in ``size``."""
    representative = F.min(F.struct("id", "variant", "n_bytes", "bands"))
    return (
        signatures.where(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.count("*").alias("size"), representative.alias("first"))
        .select("fingerprint", "size", "first.*")
    )


def _candidates(unique_docs: DataFrame) -> DataFrame:
    """Find documents that share an LSH bucket, with their per-band ``anchors`` and their groups (``joins``)."""
    with workspace(unique_docs.sparkSession) as retain:
        entries = unique_docs.select(
            "id", F.posexplode("bands").alias("band", "bucket")
        )
        buckets = entries.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min("id").alias("anchor")
        )
        buckets = materialize(buckets.where(F.col("size") > 1))
        collisions = salted_join(
            possibly_in(entries, buckets, "bucket"), buckets, ["bucket"]
        )
        anchor_by_band = F.map_from_entries(F.collect_list(F.struct("band", "anchor")))
        with_anchors = (
            collisions.groupBy("id")
            .agg(anchor_by_band.alias("by_band"))
            .join(unique_docs, "id")
        )
        anchors = F.transform(
            "bands", lambda _, band: F.coalesce(F.col("by_band")[band], "id")
        )
        return retain(
            with_anchors.select(
                "id",
                "variant",
                "n_bytes",
                F.col("size").alias("copies"),
                F.array_distinct(F.map_values("by_band")).alias("joins"),
                anchors.alias("anchors"),
            )
        )


def _ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram hashes in order, including duplicates, and each text's offsets into them."""
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    is_word = arrays.byte_lengths(tokens.values) > 0
    encoded = pc.dictionary_encode(tokens.values.cast(pa.binary()))
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    word_offsets = arrays.lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    n_words = np.diff(word_offsets)

    # Zero-pad each text so that one with fewer than n words still forms a single n-gram.
    padded = np.insert(
        vocab_hashes[encoded.indices.to_numpy()[is_word]],
        np.repeat(word_offsets[1:], n),
        0,
    )
    hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for shift in range(n):
        hashes = _mix_hashes(hashes + padded[shift : shift + len(hashes)])
    ngram_counts = np.where(n_words > 0, np.maximum(n_words - n + 1, 1), 0)
    starts = word_offsets[:-1] + n * np.arange(len(texts))
    return hashes[
        arrays.concat_ranges(starts, ngram_counts)
    ], arrays.lengths_to_offsets(ngram_counts)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER


def _minhash_batches(
    batches: Iterable[pa.RecordBatch], n: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    n_hashes = banding.bands * banding.rows
    permutations = np.array(
        [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(n_hashes)], np.uint32
    )
    for batch in arrays.split_batches(batches, _BYTES_PER_STEP):
        hashes, offsets = _ngram_hashes(batch["text"], n)
        has_words, hashes32 = np.diff(offsets) > 0, (hashes >> np.uint64(32)).astype(
            np.uint32
        )
        starts = offsets[:-1][has_words]
        minhashes = np.stack(
            [np.minimum.reduceat(hashes32 * factor, starts) for factor in permutations]
        )
        bands = np.arange(banding.bands, dtype=np.uint64)[:, None] << np.uint64(32)
        for row in minhashes.reshape(banding.rows, banding.bands, len(starts)):
            bands = _mix_hashes(bands + row)
        doc_ngrams = np.split(hashes, offsets[1:-1])
        fingerprints = [
            xxhash.xxh3_128_digest(ngrams) if len(ngrams) else None
            for ngrams in doc_ngrams
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "variant": batch["variant"],
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "n_bytes": arrays.byte_lengths(batch["text"]).astype(np.int32),
                "bands": arrays.list_array(
                    bands.T.ravel().view(np.int64),
                    arrays.lengths_to_offsets(has_words * banding.bands),
                ),
            }
        )


def _deduplicate_candidates(tile: Tile) -> np.ndarray:
    """Return a mask of the pairs whose first shared bucket belongs to this tile's group."""
    anchors = arrays.to_matrix(tile.rows["anchors"])
    group_anchor = tile.rows["anchor"][0].as_py()
    unmatched = tile.pairs()
    selected = np.zeros_like(unmatched)
    for left, right in zip(anchors[tile.left].T.copy(), anchors[tile.right].T.copy()):
        matched = unmatched & (left[:, None] == right)
        selected |= matched & (right == group_anchor)
        unmatched ^= matched
    return selected


def _verify_pairs(
    tile: Tile, pairs: np.ndarray, n: int, threshold: float
) -> np.ndarray:
    """Filter the ``pairs`` mask to those with a Jaccard similarity of at least ``threshold``."""
    if not pairs.any():
        return pairs
    hashes, offsets = _ngram_hashes(tile.rows["text"].combine_chunks(), n)
    n_docs = len(offsets) - 1
    incidence = np.sort(
        pd.factorize(hashes)[0] * n_docs
        + np.repeat(np.arange(n_docs), np.diff(offsets))
    )
    ngrams, docs = np.divmod(incidence[np.diff(incidence, prepend=-1) > 0], n_docs)
    sizes = np.bincount(docs, minlength=n_docs)
    intersections = _count_intersections(ngrams, docs, tile)
    return pairs & (
        intersections / (sizes[tile.left, None] + sizes[tile.right] - intersections)
        >= threshold
    )


def _count_intersections(
    ngrams: np.ndarray, docs: np.ndarray, tile: Tile
) -> np.ndarray:
    """Count the n-grams shared by each pair, given distinct entries sorted by (n-gram, document).

    Frequent n-grams are counted by matrix multiplication, and rare ones by enumerating their document pairs.
    """
    postings = []
    for block in (tile.left, tile.right):
        pos = np.full(len(tile.rows), -1)
        pos[block] = np.arange(len(block))
        counts = np.bincount(ngrams[pos[docs] >= 0], minlength=ngrams[-1] + 1)
        postings.append(
            _Postings(
                pos[docs][pos[docs] >= 0],
                arrays.lengths_to_offsets(counts),
                counts,
                len(block),
            )
        )
    left, right = postings

    intersections = np.zeros((left.n_docs, right.n_docs), np.int64)
    n_pairs = left.counts * right.counts
    is_frequent = n_pairs * 1024 > intersections.size
    frequent = np.flatnonzero(is_frequent)
    rare = np.flatnonzero(~is_frequent & (n_pairs > 0))
    for chunk in arrays.chunk_by_size(
        np.full(len(frequent), len(tile.rows)), _CELLS_PER_STEP
    ):
        intersections += (
            left.matrix(frequent[chunk]).T @ right.matrix(frequent[chunk])
        ).astype(np.int64)
    for chunk in arrays.chunk_by_size(n_pairs[rare], _CELLS_PER_STEP):
        left_ngrams = np.repeat(rare[chunk], left.counts[rare[chunk]])
        row_offsets = np.repeat(
            left.docs_of(rare[chunk]) * right.n_docs, right.counts[left_ngrams]
        )
        np.add.at(intersections.ravel(), row_offsets + right.docs_of(left_ngrams), 1)
    return intersections


@dataclass(frozen=True)
class _Postings:
    """An inverted index from each n-gram to the documents in one block that contain it."""

    docs: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray
    n_docs: int

    def docs_of(self, ngrams: np.ndarray) -> np.ndarray:
        return self.docs[
            arrays.concat_ranges(self.offsets[ngrams], self.counts[ngrams])
        ]

    def matrix(self, ngrams: np.ndarray) -> np.ndarray:
        incidence = np.zeros((len(ngrams), self.n_docs), np.float32)
        incidence[
            np.repeat(np.arange(len(ngrams)), self.counts[ngrams]), self.docs_of(ngrams)
        ] = 1
        return incidence
