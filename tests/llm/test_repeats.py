"""Tests for repeated substring removal, using brute-force sliding window counts as the reference."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ampyard.llm import jobs
from ampyard.llm.prefix_free import Parsing
from ampyard.llm.repeats import remove_repeats
from ampyard.llm.support import arrays
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    collect_sorted,
    read_texts,
)


def remove_repeats_brute_force(texts, window_size):
    """Return the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + window_size])
        for data in encoded_texts
        for i in range(len(data) - window_size + 1)
    )
    results = []
    for data in encoded_texts:
        repeat_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window_size + 1):
            if window_counts[hash(data[i : i + window_size])] > 1:
                repeat_mask[i : i + window_size] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                list(zip(boundaries[::2], boundaries[1::2])),
                bytes(itertools.compress(data, ~repeat_mask)),
            )
        )
    return results


def removed(df):
    return [
        (list(map(tuple, row.removed)), row.kept)
        for row in df.orderBy("doc_id", "text").collect()
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0", b"a", b"\xff", b"abcabcab", b"\0" * 9]), max_size=40
        ),
        max_size=5,
    )
)
def test_prefix_free_parsing_sorts_every_window_exactly_once(texts):
    parsing, texts = Parsing(20), [b"".join(chunks) for chunks in texts]
    data, offsets = arrays.byte_buffer(pa.array(texts, pa.binary()))
    _, starts, triggers, ends = parsing.parse(data, offsets)
    actual_counts = []
    if len(starts):
        contexts = data[
            arrays.concat_ranges(starts, ends - starts)
        ], arrays.lengths_to_offsets(ends - starts)
        for trigger_offset, sort_order, matches_previous in parsing.corpus_order(
            *contexts, triggers - starts
        ):
            windows = [
                data[start : start + 20].tobytes()
                for start in triggers[sort_order] - trigger_offset
            ]
            assert windows == sorted(windows)
            assert list(matches_previous) == [
                window == previous
                for window, previous in zip(windows, [None, *windows])
            ]
            actual_counts += Counter(windows).items()
    expected_counts = Counter(
        text[i : i + 20] for text in texts for i in range(len(text) - 19)
    )
    assert sorted(actual_counts) == sorted(expected_counts.items())


def test_removes_repeats_at_exact_byte_offsets(spark):
    at_threshold, below_threshold, split_passage, intra_doc_repeat = (
        make_random_text(seed, 60)[:size]
        for seed, size in enumerate([200, 199, 300, 250])
    )
    texts = [
        *(
            f"{delimiter}{passage}{delimiter}"
            for passage in (at_threshold, below_threshold)
            for delimiter in "<>"
        ),
        split_passage,
        "#" + split_passage[:150],
        split_passage[150:] + "#",
        f"[{intra_doc_repeat}|{intra_doc_repeat}]",
        "q" * 200,
        "r" * 201,
        make_random_text(9, 60_000) + at_threshold,
        *EDGE_CASE_TEXTS,
    ]
    expected = remove_repeats_brute_force(texts, 200)
    assert [spans for spans, _ in expected[:10]] == [
        *[[(1, 201)]] * 2,
        *[[]] * 5,
        [(1, 251), (252, 502)],
        [],
        [(0, 201)],
    ]
    assert removed(remove_repeats(make_documents_df(spark, texts))) == expected


@pytest.mark.parametrize("size, slice_phrases", [(40, 3), (200, 50), (200, 32_768)])
def test_removes_overlapping_excerpts_of_frequent_passage(spark, size, slice_phrases):
    rng = random.Random(size)
    frequent_passage = make_random_text(1, 100)
    rare_passage = make_random_text(2, 6_000)
    texts = []
    for i in range(700):
        source = frequent_passage if i % 4 else rare_passage
        start = rng.randrange(len(source) // 2)
        excerpt = source[start : start + rng.randint(size - 5, 2 * size)]
        texts.append(
            make_random_text(i, rng.randint(0, 9), "ab")
            + excerpt
            + make_random_text(-i, rng.randint(0, 9), "ab")
        )
    result_df = remove_repeats(
        make_documents_df(spark, texts), size, slice_phrases=slice_phrases
    )
    assert removed(result_df) == remove_repeats_brute_force(texts, size)


def test_whole_characters_option_preserves_valid_utf8(spark):
    # The two-byte characters adjacent to the passage share a byte across documents, so the match splits them.
    passage = make_random_text(1, 60)
    docs_df = make_documents_df(spark, [f"1é{passage}é1", f"2©{passage}è2"])
    assert [
        remaining_bytes
        for _, remaining_bytes in removed(
            remove_repeats(docs_df, whole_characters=True)
        )
    ] == [b"11", b"22"]


def test_handles_null_ids_duplicates_and_conflicting_columns(spark):
    text_a, text_b, text_c = (
        prefix + make_random_text(prefix, 60)[:249] for prefix in "abc"
    )
    rows = [
        (None, text_a),
        (None, text_b),
        (1, text_a),
        (1, "short"),
        (2, text_c),
        (2, text_c),
    ]
    schema = "doc_id long, text string, id string, row string, kept int"
    docs_df = spark.createDataFrame([(*row, "x", None, 0) for row in rows], schema)
    result_df = remove_repeats(docs_df)
    fully_removed = ([(0, 250)], b"")
    assert result_df.columns == ["doc_id", "text", "id", "row", "removed", "kept"]
    assert removed(result_df) == [
        fully_removed,
        ([], text_b.encode()),
        fully_removed,
        ([], b"short"),
        fully_removed,
        fully_removed,
    ]
    assert remove_repeats(docs_df.limit(0)).collect() == []


def test_substring_job_matches_brute_force(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, remaining_bytes) in zip(
            texts.items(), remove_repeats_brute_force(texts.values(), 200)
        )
    ]
    assert collect_sorted(jobs.repeated_substrings(spark, corpus_dir)) == sorted(
        expected
    )
