"""Sequence packing: concatenate tokenized documents and split them into fixed-length training sequences.

The first pass tokenizes the documents and computes token offsets within each partition. Prefix sums over the
partition totals convert these to global offsets, and the second pass splits each document into segments at
sequence boundaries. Tokens are never shuffled, and only the last sequence needs padding.

Token ids are stored as binary arrays of little-endian uint32, the format that trainers memory-map.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ampyard.llm.support import arrays
from ampyard.llm.support.expressions import (
    concat_bytes,
    large_literal,
    let,
    sanitize_text,
)
from ampyard.llm.support.workspace import workspace

ID_BYTES = 4

_LEXICON_BYTES = 16 << 20
_BYTES_PER_STEP = 2 << 20
_BYTES_PER_CALL = 2 << 10
_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = "It's a\tprobe:  two\r\nlines, 12 34 .\n\n End"


def pack(
    docs: DataFrame, tokenizer_file: str, sequence_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and pack the tokens into sequences of ``sequence_length``.

    Documents are packed in the order of ``docs``. Every row is treated as a document, including duplicates and
    rows with a null ``doc_id``; other columns are ignored. A null or empty text produces only ``eos_id``, and a
    long text spans as many sequences as needed.

    Args:
        tokenizer_file: path to a JSON tokenizer file for the tokenizers library. Its special tokens are not added.

    Returns:
        One row per document segment: ``doc_id``, ``doc_tokens``, ``start`` within the document, ``length``,
        ``sequence_id``, ``offset`` within the sequence and ``token_ids``.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    df = docs.select(F.col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    schema = "doc_id long, part int, in_part long, doc_tokens long, token_ids binary"
    # Materialize so that later recomputation cannot change a document's partition or offset.
    with workspace(docs.sparkSession) as materialize:
        tokenized_df = materialize(
            df.mapInArrow(
                lambda batches: _tokenize(batches, tokenizer_json, eos_id), schema
            )
        )
    totals = dict(tokenized_df.groupBy("part").sum("doc_tokens").collect())
    partition_offsets = itertools.accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    partition_offset = large_literal(list(partition_offsets), "array<long>")[
        F.col("part")
    ]

    doc_start = F.col("begin")
    doc_end = F.col("begin") + F.col("doc_tokens")
    first_seq, last_seq = (
        F.call_function("div", pos, F.lit(sequence_length))
        for pos in (doc_start, doc_end - 1)
    )

    def build_segment(ids: Column, seq_id: Column) -> Column:
        seq_start = seq_id * sequence_length
        start = F.greatest(doc_start, seq_start)
        length = F.least(doc_end, seq_start + sequence_length) - start
        return F.struct(
            (start - doc_start).alias("start"),
            length.alias("length"),
            seq_id.alias("sequence_id"),
            (start - seq_start).alias("offset"),
            F.substring(
                ids, (start - doc_start) * ID_BYTES + 1, length * ID_BYTES
            ).alias("token_ids"),
        )

    seq_ids = F.sequence(first_seq, last_seq)
    segments = let(
        F.col("token_ids"),
        lambda ids: F.transform(seq_ids, lambda seq_id: build_segment(ids, seq_id)),
    )
    with_offsets_df = tokenized_df.withColumn(
        "begin", partition_offset + F.col("in_part")
    )
    return with_offsets_df.select("doc_id", "doc_tokens", F.inline_outer(segments))


def assemble(
    segments_df: DataFrame, sequence_length: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate the segments from ``pack`` into one row per sequence.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.

    Returns:
        ``sequence_id``, ``n_tokens`` (excluding padding), ``token_ids`` (including padding) and ``boundaries``.
        The boundaries list each segment's ``offset``, ``length``, ``doc_id`` and ``start``, from which attention
        masks and position ids can be derived.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "token_ids"))
    )
    df = segments_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments.alias("pieces")
    )
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0)
        .otherwise(sequence_length - n_tokens)
        .cast("int")
    )
    padding = F.array_repeat(F.lit(pad_id.to_bytes(ID_BYTES, "little")), pad_length)
    return df.select(
        "sequence_id",
        "n_tokens",
        concat_bytes(
            F.concat(F.col("pieces.token_ids"), padding).cast("array<string>")
        ).alias("token_ids"),
        F.transform("pieces", lambda segment: segment.dropFields("token_ids")).alias(
            "boundaries"
        ),
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, eos_id: int
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because each task has only one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = (
        _WordCache(tokenizer).ids_of
        if _ignores_white_space(tokenizer)
        else partial(_encode_texts, tokenizer)
    )
    partition_id = TaskContext.get().partitionId()
    batch_offset = 0
    for batch in arrays.split_batches(batches, _BYTES_PER_STEP):
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(offsets) - 1, partition_id, np.int32),
                "in_part": batch_offset + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "token_ids": arrays.binary_array(ids, offsets * ID_BYTES),
            }
        )
        batch_offset += len(ids)
    del encode, tokenizer
    arrays.release_memory()


def _ignores_white_space(tokenizer: Tokenizer) -> bool:
    """Check whether encoding word by word matches encoding the full text, as when whitespace is discarded."""
    texts = [_PROBE_TEXT, *_PROBE_TEXT.split()]
    text_ids, *ids_per_word = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return text_ids == list(itertools.chain(*ids_per_word)) and all(
        token.split() == [token] for token in added_tokens
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``texts`` and return the concatenated token ids and per-text offsets."""
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    id_lists = pa.array(ids, pa.list_(pa.uint32()))
    return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()


class _WordCache:
    """Per-task cache of token ids by word, cleared when it exceeds its size limit."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._ends_piece = _piece_end_mask(tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def ids_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode like ``_encode_texts``, but several times faster by tokenizing only uncached words."""
        if self._words.nbytes > _LEXICON_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = pc.dictionary_encode(word_lists.values)
        dictionary_idx = pc.index_in(self._words, words.dictionary)
        cache_idx = np.full(len(words.dictionary), -1)
        cache_idx[dictionary_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            dictionary_idx.is_valid()
        ).to_numpy()
        if len(uncached_words := words.dictionary.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
            self._words = pa.concat_arrays([self._words, uncached_words])
            self._ids = pa.concat_arrays([self._ids, self._word_ids(uncached_words)])
        id_lists = self._ids.take(cache_idx).take(words.indices)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding plain words and other words in separate batches."""
        is_plain = pc.match_substring_regex(
            words, rf"^\pL+[{_PUNCTUATION}]?$"
        ).to_numpy(False)
        index_groups = (np.flatnonzero(is_plain), np.flatnonzero(~is_plain))
        id_lists = []
        for indices, encode in zip(
            index_groups, (self._split_by_counting, self._split_by_offsets)
        ):
            group_words = words.take(indices)
            chunks = arrays.chunk_by_size(
                arrays.byte_lengths(group_words) + 1, _BYTES_PER_CALL
            )
            id_lists += [encode(group_words[chunk].to_numpy(False)) for chunk in chunks]
        return pa.concat_arrays(id_lists).take(np.argsort(np.concatenate(index_groups)))

    def _split_by_counting(self, words: np.ndarray) -> pa.Array:
        """Encode plain words without offset tracking, which takes over a third of the tokenizer's time.

        A plain word has at least one pre-token for its letters and one more for any trailing punctuation.
        If the total matches that minimum, the end-of-word markers give the word boundaries. Otherwise, fall
        back to offsets.
        """
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        pretoken_ends = np.flatnonzero(self._ends_piece[ids]) + 1
        cumulative_pretokens = np.cumsum(
            [1 + (word[-1] in _PUNCTUATION) for word in words]
        )
        if len(pretoken_ends) != cumulative_pretokens[-1]:
            return self._split_by_offsets(words)
        return arrays.list_array(
            ids, np.append(0, pretoken_ends[cumulative_pretokens - 1])
        )

    def _split_by_offsets(self, words: np.ndarray) -> pa.Array:
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = arrays.lengths_to_offsets(
            np.array([len(word) + 1 for word in words])
        )
        token_offsets = np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        return arrays.list_array(np.array(encoding.ids, np.uint32), token_offsets)


def _piece_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the token ids that end a pre-token.

    The mask is all false unless the tokenizer has an end-of-word suffix and splits off trailing punctuation.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    end_mask = np.zeros(max(vocabulary.values()) + 1, bool)
    end_mask[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    probes = (
        tokenizer.encode(f"Word{punctuation}", add_special_tokens=False).ids
        for punctuation in _PUNCTUATION
    )
    return end_mask & all(end_mask[ids].sum() == 2 for ids in probes)
