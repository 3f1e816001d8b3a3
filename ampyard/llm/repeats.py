"""Exact substring deduplication, using a suffix order built by prefix-free parsing.

A substring is repeated if it is a common prefix of adjacent suffixes in the corpus's suffix order. Matching
suffixes share their first trigger (see ``prefix_free``), so the order can be partitioned into one bucket per
trigger, and tasks build the buckets independently:

1. Parse each text into phrases: narrow rows with a trigger hash and a context hash. Phrases with equal
   contexts are repeated in full, so they are deduplicated at each stage. That makes repetitive text cheap.
2. Count the phrases in each bucket. A bucket with a single distinct context needs no sorting.
3. Fetch the bytes of the remaining distinct contexts, and sort their suffixes within each bucket.
4. Sort buckets too large for one task in slices, then match distinct substrings across slices by fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ampyard.llm.prefix_free import Parsing
from ampyard.llm.support import arrays
from ampyard.llm.support.bloom import possibly_in, surely_not_in
from ampyard.llm.support.expressions import concat_bytes, let, to_utf8_bytes
from ampyard.llm.support.skew import MIN_ROWS_PER_SALT, salted_join
from ampyard.llm.support.workspace import workspace
from ampyard.operators.primitives.keyed import union_all
from ampyard.session import get_shuffle_partitions
from ampyard.sources.storage import materialize

MIN_BYTES = 200
SLICE_PHRASES = 32_768

_TEXT_KEY = ["id", "variant"]
_SPANS_TYPE = "array<struct<start:int,end:int>>"
_BYTES_PER_STEP = 2 << 20
_PHRASES_PER_STEP = 4_096


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    slice_phrases: int = SLICE_PHRASES,
) -> DataFrame:
    """Remove from ``text`` all substrings of at least ``min_bytes`` that occur more than once in the corpus.

    All occurrences are removed, including those within one text and those that overlap. Matches never cross
    text boundaries. Each row is a separate text, so duplicate rows match each other, and ``doc_id`` may be
    null or non-unique. Null text is treated as empty. Existing columns with the output names are overwritten.

    Args:
        whole_characters: also drop partial characters at span boundaries, so that ``kept`` is valid UTF-8.
        slice_phrases: approximate number of phrases from one bucket that a task sorts at a time.

    Returns:
        ``docs`` with ``removed``, the merged removed spans as byte offsets ``start`` and ``end`` (exclusive),
        and ``kept``, the remaining bytes.
    """
    parsing = Parsing(min_bytes)
    texts = docs.select(*_text_key(), to_utf8_bytes("text").alias("text"))
    with workspace(docs.sparkSession) as save_result:
        phrases = _find_shared_phrases(texts, parsing, slice_phrases)
        candidates = materialize(
            _sort_buckets(phrases.filter("to_sort"), texts, parsing)
        )
        slice_count = F.count("*").over(Window.partitionBy("fingerprint"))
        cross_slice = candidates.filter(F.col("fingerprint").isNotNull()).withColumn(
            "in_slices", slice_count
        )
        within_slice = candidates.filter(F.col("fingerprint").isNull())
        repeats = union_all(
            phrases.filter("repeats"),
            within_slice,
            cross_slice.filter(F.col("in_slices") > 1),
        )
        spans = repeats.groupBy(_TEXT_KEY).agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
        merged = F.arrow_udf(_maximal_runs, _SPANS_TYPE)("spans")
        spans = save_result(spans.select(*_TEXT_KEY, merged.alias("spans")))

    keyed_df = docs.drop("removed", "kept").select(
        *_text_key(), F.struct("*").alias("row")
    )
    joined_df = possibly_in(keyed_df, spans, "id").join(spans, _TEXT_KEY, "left")
    annotated_df = union_all(joined_df, surely_not_in(keyed_df, spans, "id")).select(
        "row.*", F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("removed")
    )
    cleaned = let(
        to_utf8_bytes("text"),
        lambda data: _remove_spans(data, F.col("removed"), whole_characters),
    )
    return annotated_df.withColumn("kept", cleaned)


def _text_key() -> list[Column]:
    """Build a text's join key. The hash separates texts that share an id; equal texts get the same result."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return [doc_id.alias("id"), F.hash("text").alias("variant")]


def _find_shared_phrases(
    texts: DataFrame, parsing: Parsing, slice_phrases: int
) -> DataFrame:
    """Return the phrases that share a bucket, flagged with ``repeats`` (repeated in full) and ``to_sort``."""
    schema = (
        "id long, variant int, start int, end int, lead int, trigger long, context long"
    )
    with workspace(texts.sparkSession) as save_result:
        parsed = materialize(
            texts.mapInArrow(lambda batches: _parse_phrases(batches, parsing), schema)
        )
        phrases = parsed.filter(F.col("trigger").isNotNull())
        known_repeats = parsed.filter(F.col("trigger").isNull()).withColumn(
            "repeats", F.lit(True)
        )
        buckets = phrases.groupBy("trigger").agg(
            F.count("*").alias("size"),
            (F.min("context") != F.max("context")).alias("mixed"),
        )
        buckets = materialize(buckets.filter(F.col("size") > 1))
        shared_phrases = salted_join(
            possibly_in(phrases, buckets, "trigger"), buckets, ["trigger"]
        )

        n_slices = F.ceil(F.col("size") / slice_phrases)
        # Deduplicate contexts in small salted groups, so no task receives even a full slice of duplicates.
        n_salts = F.greatest(n_slices, F.ceil(F.col("size") / MIN_ROWS_PER_SALT))
        salt = F.pmod(F.xxhash64("id", "start"), n_salts)
        sliced = shared_phrases.withColumns(
            {"lot": salt, "slice": (salt % n_slices).cast("int")}
        )
        context_window = Window.partitionBy("trigger", "lot", "context").orderBy(
            *_TEXT_KEY, "start"
        )
        is_first, is_last = (
            fn("start").over(context_window).isNull() for fn in (F.lag, F.lead)
        )
        flags = {
            "split": n_slices > 1,
            "repeats": ~(F.col("mixed") & is_first & is_last),
            "to_sort": F.col("mixed") & is_first,
        }
        return save_result(
            union_all(sliced.withColumns(flags), known_repeats).drop(
                "context", "size", "mixed", "lot"
            )
        )


def _parse_phrases(
    batches: Iterable[pa.RecordBatch], parsing: Parsing
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's phrases deduplicated by context, then the duplicated spans with a null trigger."""
    for batch in arrays.split_batches(batches, _BYTES_PER_STEP):
        data, offsets = arrays.byte_buffer(batch["text"])
        text_idx, starts, triggers, ends = parsing.parse(data, offsets)
        context_hashes = _hash_byte_slices(data, starts, ends)
        _, first, inverse, counts = np.unique_all(context_hashes)
        first = np.sort(first)
        spans = np.stack(
            [text_idx, starts - offsets[text_idx], ends - offsets[text_idx]]
        )
        phrase_cols = {
            "lead": pa.array(triggers[first] - starts[first], pa.int32()),
            "trigger": pa.array(
                _hash_byte_slices(
                    data, triggers[first], triggers[first] + parsing.trigger_bytes
                )
            ),
            "context": pa.array(context_hashes[first]),
        }
        repeats = _merge_spans(*spans[:, counts[inverse] > 1])
        null_cols = {
            name: pa.nulls(len(repeats[0]), values.type)
            for name, values in phrase_cols.items()
        }
        for (rows, start, end), extra_cols in (
            (spans[:, first], phrase_cols),
            (repeats, null_cols),
        ):
            span_cols = {"start": start.astype(np.int32), "end": end.astype(np.int32)}
            yield pa.record_batch(
                {key: batch[key].take(rows) for key in _TEXT_KEY}
                | span_cols
                | extra_cols
            )


def _sort_buckets(phrases: DataFrame, texts: DataFrame, parsing: Parsing) -> DataFrame:
    """Return the spans repeated within a slice, plus cross-slice candidates, which have a ``fingerprint``."""
    phrases_by_text = phrases.groupBy(_TEXT_KEY).agg(
        F.collect_list(
            F.struct("trigger", "slice", "split", "start", "end", "lead")
        ).alias("wanted")
    )

    def with_context(data: Column, phrase: Column) -> Column:
        context = F.substring(data, phrase.start + 1, phrase.end - phrase.start)
        return phrase.withField("context", context).dropFields("end")

    contexts = let(
        F.col("text"),
        lambda data: F.transform("wanted", lambda phrase: with_context(data, phrase)),
    )
    candidate_texts = possibly_in(texts, phrases, "id")
    context_df = candidate_texts.join(phrases_by_text, _TEXT_KEY).select(
        *_TEXT_KEY, F.inline_outer(contexts)
    )
    partitioned_df = context_df.repartition(
        get_shuffle_partitions(texts.sparkSession), "trigger", "slice"
    )

    def find_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_slices(batches):
            yield from _find_repeated_spans(batch, parsing)
        arrays.release_memory()

    schema = "id long, variant int, start int, end int, fingerprint binary"
    return partitioned_df.sortWithinPartitions("trigger", "slice").mapInArrow(
        find_repeats, schema
    )


def _align_batches_to_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no bucket slice is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, _PHRASES_PER_STEP):
            rows = batch.slice(start, _PHRASES_PER_STEP)
            bounds = np.flatnonzero(
                np.diff(rows["trigger"].to_numpy()) | np.diff(rows["slice"].to_numpy())
            )
            if len(bounds):
                yield pa.concat_batches([*pending, rows[: bounds[-1] + 1]])
                pending, rows = [], rows[bounds[-1] + 1 :]
            pending.append(rows)
    if pending:
        yield pa.concat_batches(pending)


def _find_repeated_spans(
    phrases: pa.RecordBatch, parsing: Parsing
) -> Iterator[pa.RecordBatch]:
    data, offsets = arrays.byte_buffer(phrases["context"])
    leads = phrases["lead"].to_numpy()
    is_split = phrases["split"].to_numpy(zero_copy_only=False)
    triggers = phrases["start"].to_numpy() + leads

    def to_spans(
        rows: np.ndarray,
        max_lead: np.ndarray | int,
        min_lead: np.ndarray | int,
        fingerprints: list,
    ):
        return pa.record_batch(
            {name: phrases[name].take(rows) for name in _TEXT_KEY}
            | {
                "start": triggers[rows] - max_lead,
                "end": triggers[rows] - min_lead + parsing.depth,
                "fingerprint": pa.array(fingerprints, pa.binary()),
            }
        )

    # A phrase's substrings overlap, so the repeats with the longest and shortest leads cover all the others.
    max_leads = np.full_like(leads, -1)
    min_leads = leads.copy()
    for lead, order, matches_prev in parsing.corpus_order(data, offsets, leads):
        repeated = order[matches_prev | np.roll(matches_prev, -1)]
        max_leads[repeated], min_leads[repeated] = lead, np.minimum(
            min_leads[repeated], lead
        )
        if len(distinct := order[~matches_prev & is_split[order]]):
            starts = offsets[distinct] + leads[distinct] - lead
            substrings = _iter_byte_slices(data, starts, starts + parsing.depth)
            yield to_spans(
                distinct, lead, lead, list(map(xxhash.xxh3_128_digest, substrings))
            )
    matched = np.flatnonzero(max_leads >= 0)
    yield to_spans(
        matched, max_leads[matched], min_leads[matched], [None] * len(matched)
    )


def _merge_spans(
    text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each text."""
    # Pack the text index into the high bits to process all texts in one sweep.
    starts = np.sort((text_idx << 32) + starts)
    ends = np.sort((text_idx << 32) + ends)
    is_new = starts > np.append(-1, ends)[:-1]
    return (
        starts[is_new] >> 32,
        starts[is_new].astype(np.int32),
        ends[np.roll(is_new, -1)].astype(np.int32),
    )


def _maximal_runs(spans: pa.Array) -> pa.Array:
    text_idx = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    text_idx, *bounds = _merge_spans(
        text_idx, *(field.to_numpy() for field in spans.flatten().flatten())
    )
    merged = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return arrays.list_array(
        merged, np.searchsorted(text_idx, np.arange(len(spans) + 1))
    )


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    def align_offset(offset: Column, direction: int) -> Column:
        """Optionally align to a character boundary in ``direction``. UTF-8 characters are at most 4 bytes."""
        if not whole_characters:
            return offset
        candidates = F.sequence(offset, offset + 3 * direction)
        return F.filter(
            candidates,
            lambda pos: ~F.substring(data, pos + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            ),
        )[0]

    def extract_segment(index: Column) -> Column:
        start = F.coalesce(align_offset(F.get(spans, index - 1).end, 1), F.lit(0))
        end = F.coalesce(align_offset(F.get(spans, index).start, -1), F.length(data))
        return F.substring(data, start + 1, end - start).cast("string")

    return concat_bytes(
        F.transform(F.sequence(F.lit(0), F.size(spans)), extract_segment)
    )


def _iter_byte_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[memoryview]:
    view = data.data
    return (view[start:end] for start, end in zip(starts.data, ends.data))


def _hash_byte_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, _iter_byte_slices(data, starts, ends))
    return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)
