"""Compute the exact token count of every prefix of a text with dynamic programming.

Removing the last token of a BPE encoding gives the encoding of the remaining text. The count of a prefix is
therefore one more than the count of the prefix before its last token, and that token can be derived from the
last tokens of shorter prefixes. ``with_prefix_counts`` precomputes these counts, so token budget checks and
truncation become column expressions that need no tokenizer.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from ampyard.llm.support import arrays
from ampyard.llm.support.expressions import sanitize_text

_BYTES_PER_STEP = 2 << 20

# Byte-level vocabularies map these bytes to themselves and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
# Suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
_CONTRACTIONS = re.compile("'(?:s|t|re|ve|m|ll|d)")
_OTHER, _LETTER, _DIGIT, _SPACE = range(4)


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``prefix_tokens``, whose n-th element is the token count of the first n characters of ``text``.

    Each count matches the tokenizers library's result for that prefix alone, without adding special tokens.
    A special token that appears in the text counts as one token. Rows are processed independently, regardless
    of length or other columns. Null or empty text yields an empty array. An existing ``prefix_tokens`` column
    is replaced.

    Args:
        tokenizer_path: Path to a byte-level BPE tokenizer in the tokenizers library's JSON format.
    """
    merges = _MergeTable(json.loads(Path(tokenizer_path).read_text("utf-8")))

    def count_prefix_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _prefix_counts(texts, merges)
            for texts in arrays.split_batches(batches, _BYTES_PER_STEP)
        )

    count_udf = F.arrow_udf(count_prefix_tokens, "array<int>")
    return docs.withColumn("prefix_tokens", count_udf(sanitize_text("text")))


def total_tokens(prefix_tokens: Column) -> Column:
    """Return the token count of the full text."""
    return tokens_in_prefix(prefix_tokens, F.size(prefix_tokens))


def tokens_in_prefix(prefix_tokens: Column, num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters."""
    last_idx = F.least(F.lit(num_chars), F.size(prefix_tokens)) - 1
    return F.coalesce(F.get(prefix_tokens, last_idx), F.lit(0)).cast("long")


def longest_prefix(prefix_tokens: Column, max_tokens: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most ``max_tokens`` tokens.

    Counts are not monotonic: appending a character can lower the count.
    """
    reverse_pos = F.array_position(
        F.reverse(F.transform(prefix_tokens, lambda n: n <= max_tokens)), True
    )
    return F.pmod(-reverse_pos, F.size(prefix_tokens) + 1).cast("int")


def truncate(text: Column, prefix_tokens: Column, max_tokens: Column | int) -> Column:
    """Truncate ``text`` to its longest prefix with at most ``max_tokens`` tokens."""
    return F.left(text, longest_prefix(prefix_tokens, max_tokens))


class _MergeTable:
    """A tokenizer's BPE merge rules. Token IDs are assigned to bytes first, then to merges in rank order."""

    def __init__(self, config: dict):
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "ignore_merges",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        if (
            (model["type"], pre_tokenizer.get("type"), config["normalizer"])
            != ("BPE", "ByteLevel", None)
            or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
            != (False, True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added
            )
        ):
            raise ValueError(
                "Prefix counts need a plain byte-level BPE without a normalizer."
            )
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        vocab = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        vocab |= {
            chr(code_point): byte for code_point, byte in enumerate(non_printable, 256)
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        for left, right in pairs:
            if left + right in vocab or left not in vocab or right not in vocab:
                raise ValueError(
                    f"The merge of {left!r} and {right!r} is repeated or out of order."
                )
            vocab[left + right] = len(vocab)

        self.never = len(vocab)
        self.length = np.array([len(token) for token in vocab])
        self.right_half = np.array([-1] * 256 + [vocab[right] for _, right in pairs])
        self.pairs = pd.Index(
            [vocab[left] * self.never + vocab[right] for left, right in pairs]
        )
        self.merged = {int(pair): token for token, pair in enumerate(self.pairs, 256)}
        special_tokens = sorted(
            (token["content"] for token in added), key=len, reverse=True
        )
        self.specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def count_changes(self, words: pa.Array) -> np.ndarray:
        """Return the change in prefix token count at each byte of each word."""
        encoded = pc.dictionary_encode(words)
        data, offsets = arrays.byte_buffer(encoded.dictionary)
        last_tokens = data.astype(np.int64)
        counts = np.ones(len(data), np.int32)
        # Vectorize across distinct words, then finish the last few individually, as they may be very long.
        start = offsets[:-1]
        pos = offsets[:-1] + 1
        end = offsets[1:]
        while np.count_nonzero(active := pos < end) > 64:
            start = start[active]
            pos = pos[active]
            end = end[active]
            self._extend_all(last_tokens, start, pos)
            prev_pos = pos - self.length[last_tokens[pos]]
            counts[pos] = np.where(prev_pos < start, 1, counts[prev_pos] + 1)
            pos = pos + 1
        for lo, resume_pos, hi in zip(
            start[active].tolist(), pos[active].tolist(), end[active].tolist()
        ):
            self._extend_one(
                last_tokens[lo:hi].data, counts[lo:hi].data, resume_pos - lo
            )
        deltas = np.diff(counts, prepend=0).astype(np.int16)
        deltas[offsets[:-1]] = 1
        return (
            arrays.list_array(deltas, offsets)
            .take(encoded.indices)
            .flatten()
            .to_numpy()
        )

    def _extend_all(
        self, last_tokens: np.ndarray, start: np.ndarray, pos: np.ndarray
    ) -> None:
        """Compute the last token of each prefix ending at ``pos``, updating ``last_tokens`` in place.

        When the text before a token is encoded alone, its last token grows with successive merges, each one
        being the right half of the next. The current token merges with the earliest of these for which the
        pair's rank precedes that neighbour's own next merge. This repeats until no merge applies.
        """
        while len(pos):
            token = last_tokens[pos]
            new_token = token.copy()
            rows = np.arange(len(pos))
            neighbour = last_tokens[pos - self.length[token]]
            rank_limit = np.full(len(pos), self.never)
            while len(rows):
                merged = (
                    self.pairs.get_indexer(neighbour * self.never + token[rows]) + 256
                )
                can_merge = (merged >= 256) & (merged < rank_limit)
                new_token[rows[can_merge]] = merged[can_merge]
                rows = rows[neighbour >= 256]
                rank_limit = neighbour[neighbour >= 256]
                neighbour = self.right_half[rank_limit]
            last_tokens[pos] = new_token
            active = (new_token != token) & (pos - self.length[new_token] >= start)
            start, pos = start[active], pos[active]

    def _extend_one(
        self, last_tokens: memoryview, counts: memoryview, resume_pos: int
    ) -> None:
        """Apply the ``_extend_all`` recurrence to a single word, starting at ``resume_pos``."""
        length = self.length.data
        right_half = self.right_half.data
        for pos in range(resume_pos, len(last_tokens)):
            token = -1
            while token != last_tokens[pos] and length[last_tokens[pos]] <= pos:
                token = last_tokens[pos]
                neighbour = last_tokens[pos - length[token]]
                rank_limit = self.never
                while neighbour >= 0:
                    if (
                        merged := self.merged.get(
                            neighbour * self.never + token, rank_limit
                        )
                    ) < rank_limit:
                        last_tokens[pos] = merged
                    neighbour, rank_limit = right_half[neighbour], neighbour
            counts[pos] = (
                counts[pos - length[last_tokens[pos]]] + 1
                if length[last_tokens[pos]] <= pos
                else 1
            )


def _prefix_counts(texts: pa.Array, merges: _MergeTable) -> pa.Array:
    data, _ = arrays.byte_buffer(texts)
    code_points = arrays.code_points(data)
    offsets = arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    if not len(code_points):
        return arrays.list_array(np.empty(0, np.int32), offsets)
    strings = texts.to_pylist()
    special_spans = _find_match_spans(merges.specials, strings, offsets)
    suffix_spans = _find_match_spans(_CONTRACTIONS, strings, offsets)
    starts, contractions, space_spans = _pretokenize(
        code_points, np.concatenate([offsets, special_spans[:, 1]]), suffix_spans
    )

    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    byte_deltas = merges.count_changes(arrays.binary_array(data, byte_offsets[starts]))
    cum_counts = np.append(np.int32(0), np.cumsum(byte_deltas, dtype=np.int32))[
        byte_offsets
    ]

    # Three cases split differently at the end of a prefix. First, trailing whitespace stays one pre-token.
    space_lengths = byte_offsets[space_spans[:, 1]] - byte_offsets[space_spans[:, 0]]
    space_offsets = arrays.lengths_to_offsets(space_lengths)
    space_runs = arrays.binary_array(
        data[arrays.concat_ranges(byte_offsets[space_spans[:, 0]], space_lengths)],
        space_offsets,
    )
    space_token_counts = np.diff(
        arrays.lengths_to_offsets(merges.count_changes(space_runs))[space_offsets]
    )
    cum_counts[space_spans[:, 1]] = cum_counts[space_spans[:, 0]] + space_token_counts
    # Second, a partial contraction splits into an apostrophe and a letter.
    partial_starts = contractions[contractions[:, 1] - contractions[:, 0] > 2, 0]
    cum_counts[partial_starts + 2] = cum_counts[partial_starts + 1] + 1
    # Third, a special token is ordinary text until its last character completes it as a single token.
    deltas = np.diff(cum_counts)
    deltas[special_spans[:, 1] - 1] = (
        cum_counts[special_spans[:, 0]] + 1 - cum_counts[special_spans[:, 1] - 1]
    )

    cum_counts = np.append(np.int32(0), np.cumsum(deltas, dtype=np.int32))
    return arrays.list_array(
        cum_counts[1:] - np.repeat(cum_counts[offsets[:-1]], np.diff(offsets)), offsets
    )


def _pretokenize(
    code_points: np.ndarray, boundaries: np.ndarray, suffix_spans: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Apply byte-level pre-tokenization to the independent texts delimited by ``boundaries``.

    Returns the word start offsets, the candidate ``suffix_spans`` that are contractions, and the spans of
    whitespace runs whose last character is split off because a word follows.
    """
    char_class = _classify_characters(code_points)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_class[1:] != char_class[:-1]

    last_spaces = np.flatnonzero(
        (char_class[:-1] == _SPACE) & (char_class[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    split_pos = last_spaces[~is_start[last_spaces]]
    run_starts = np.flatnonzero(is_start)
    space_spans = np.column_stack(
        [run_starts[np.searchsorted(run_starts, split_pos) - 1], split_pos + 1]
    )
    is_start[last_spaces] = True
    is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    contractions = suffix_spans[is_start[suffix_spans[:, 0]]]
    is_start[contractions[:, 0] + 1] = False
    is_start[contractions[:, 1]] = True
    return np.flatnonzero(is_start), contractions, space_spans


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, using the tokenizers library's Unicode tables."""
    distinct = np.flatnonzero(np.bincount(code_points))
    lookup = np.full(distinct[-1] + 1, _OTHER, np.uint8)
    for char_class, negated_class in (
        (_LETTER, r"\P{L}"),
        (_DIGIT, r"\P{N}"),
        (_SPACE, r"\S"),
    ):
        chars = normalizers.Replace(Regex(negated_class), "").normalize_str(
            "".join(map(chr, distinct))
        )
        lookup[[ord(char) for char in chars]] = char_class
    return lookup[code_points]


def _find_match_spans(
    pattern: re.Pattern, strings: list[str], offsets: np.ndarray
) -> np.ndarray:
    """Return each match's start and end as character offsets from the beginning of the first string."""
    spans = [
        (offset + match.start(), offset + match.end())
        for string, offset in zip(strings, offsets.tolist())
        for match in pattern.finditer(string)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)
