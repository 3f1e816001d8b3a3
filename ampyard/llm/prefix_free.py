"""Task-local steps of prefix-free parsing and suffix sorting from a parse (Boucher et al., 2019).

A *trigger* is a fixed-length string identified only by its own bytes. A *phrase* runs from just after the
start of one trigger to the end of the next. Phrase suffixes that contain the full trigger are prefix-free:
none is a proper prefix of another. Corpus suffixes can therefore be sorted first by their leading phrase
suffix, which is ranked once per distinct phrase, and then by the parse suffix that follows it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_GRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLAB_BYTES = 1 << 16


@dataclass(frozen=True)
class Parsing:
    """A parsing scheme in which every window of ``depth`` bytes contains a complete trigger.

    A string is a trigger if its first or last 8-byte n-gram has the minimum rolling hash of all its n-grams.
    Unlike the ``hash % p == 0`` rule, this bounds the phrase length for any input.
    """

    depth: int

    def __post_init__(self):
        if self.depth < 2 * _GRAM_BYTES:
            raise ValueError(f"Repeats must be at least {2 * _GRAM_BYTES} bytes long.")

    @property
    def trigger_bytes(self) -> int:
        """The trigger length in bytes."""
        return (self.depth + _GRAM_BYTES + 1) // 2

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split the concatenated texts in ``data`` into phrases.

        A phrase's *context* covers all windows of ``depth`` bytes that start in the phrase, up to and
        including the first byte of its trigger. Phrases too close to the end of their text to have a full
        window are dropped.

        Returns:
            Four arrays with one entry per phrase: the text index, and the offsets in ``data`` of the phrase
            start, trigger start and context end.
        """
        triggers = self._find_triggers(data)
        text_idx = np.searchsorted(offsets, triggers, "right") - 1
        in_bounds = triggers + self.trigger_bytes <= offsets[text_idx + 1]
        triggers = triggers[in_bounds]
        text_idx = text_idx[in_bounds]
        starts = np.maximum(np.append(0, triggers + 1)[:-1], offsets[text_idx])
        ends = np.minimum(triggers + self.depth, offsets[text_idx + 1])
        has_context = ends - starts >= self.depth
        return (
            text_idx[has_context],
            starts[has_context],
            triggers[has_context],
            ends[has_context],
        )

    def corpus_order(
        self, data: np.ndarray, offsets: np.ndarray, trigger_offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Sort the suffixes that start in a batch of phrases, given their concatenated contexts.

        ``trigger_offsets`` holds the number of bytes before the trigger in each phrase. Suffixes that share
        their first ``depth`` bytes have their first trigger at the same offset, so suffixes are sorted one
        trigger offset at a time.

        Yields:
            A trigger offset; the indices of the phrases that have a suffix of at least ``depth`` bytes with
            that offset, in suffix order; and a mask of the suffixes that share their first ``depth`` bytes
            with the previous one.
        """
        max_offset = int(trigger_offsets.max())
        tail_lengths = np.diff(offsets) - trigger_offsets
        columns = np.arange(-max_offset, self.depth)
        aligned = np.zeros((len(trigger_offsets), len(columns)), np.uint8)
        aligned[
            (columns >= -trigger_offsets[:, None]) & (columns < tail_lengths[:, None])
        ] = data

        parse_order, lcp = _sort_parse_suffixes(aligned[:, max_offset:], tail_lengths)
        phrase_keys = np.column_stack(
            [aligned[:, : max_offset + self.trigger_bytes], _as_bytes(trigger_offsets)]
        )
        _, unique_idx, phrase_ids = np.unique(
            _as_strings(phrase_keys), return_index=True, return_inverse=True
        )
        trigger_rank = np.empty(len(trigger_offsets), np.int64)
        trigger_rank[parse_order] = np.cumsum(lcp < self.trigger_bytes)
        dictionary = aligned[unique_idx, :max_offset]
        suffix_ranks = _rank_dictionary_suffixes(
            dictionary, trigger_offsets[unique_idx], trigger_rank[unique_idx]
        )

        phrase_ids = phrase_ids[parse_order]
        trigger_offsets = trigger_offsets[parse_order]
        tail_lengths = tail_lengths[parse_order]
        for trigger_offset, rank in enumerate(suffix_ranks):
            min_tail_length = self.depth - trigger_offset
            positions = np.flatnonzero(
                (trigger_offsets >= trigger_offset) & (tail_lengths >= min_tail_length)
            )
            # Sort into corpus order: by dictionary suffix rank, then by position in the parse's suffix array.
            sort_keys = np.sort(rank[phrase_ids[positions]] << 32 | positions)
            ranks = sort_keys >> 32
            positions = sort_keys & 0xFFFFFFFF
            lcp_interval = np.cumsum(lcp < min_tail_length)[positions]
            matches_previous = (np.diff(ranks, prepend=-1) == 0) & (
                np.diff(lcp_interval, prepend=-1) == 0
            )
            yield trigger_offset, parse_order[positions], matches_previous

    def _find_triggers(self, data: np.ndarray) -> np.ndarray:
        n_grams = self.trigger_bytes - _GRAM_BYTES + 1
        trigger_positions = [np.empty(0, np.int64)]
        for start in range(0, len(data) - self.trigger_bytes + 1, _SLAB_BYTES):
            chunk = data[start : start + _SLAB_BYTES + self.trigger_bytes - 1]
            # View each n-gram as a uint64, using a sliding window with a one-byte stride.
            grams = np.ndarray(len(chunk) - _GRAM_BYTES + 1, "<u8", chunk, strides=(1,))
            hashes = (grams * _HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32)
            window_min, width = hashes, 1
            while width < n_grams:
                shift = min(width, n_grams - width)
                window_min = np.minimum(window_min[:-shift], window_min[shift:])
                width = width + shift
            is_trigger = (hashes[: len(window_min)] == window_min) | (
                hashes[n_grams - 1 :] == window_min
            )
            trigger_positions.append(start + np.flatnonzero(is_trigger))
        return np.concatenate(trigger_positions)


def _sort_parse_suffixes(
    suffix_bytes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parse's suffix array in byte order and its longest common prefix (LCP) array in bytes."""
    order = np.lexsort((lengths, _as_strings(suffix_bytes)))
    suffix_bytes = suffix_bytes[order]
    lengths = lengths[order]
    mismatches = suffix_bytes[1:] != suffix_bytes[:-1]
    lcp = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), suffix_bytes.shape[1]
    )
    return order, np.append(0, np.minimum(lcp, np.minimum(lengths[1:], lengths[:-1])))


def _rank_dictionary_suffixes(
    prefix_bytes: np.ndarray, trigger_offsets: np.ndarray, rank: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield dictionary suffix ranks by increasing length, each induced from the suffixes one byte shorter."""
    yield rank
    for trigger_offset in range(1, prefix_bytes.shape[1] + 1):
        active_idx = np.flatnonzero(trigger_offsets >= trigger_offset)
        sort_keys = (
            prefix_bytes[active_idx, -trigger_offset].astype(np.int64) << 32
            | rank[active_idx]
        )
        rank[active_idx] = np.unique(sort_keys, return_inverse=True)[1]
        yield rank


def _as_bytes(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint32)[:, None].view(np.uint8)


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0]
