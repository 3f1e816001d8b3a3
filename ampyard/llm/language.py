"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram vector is the element-wise product (binding)
of its letter vectors, each rotated by its position. A text's profile is the sum (bundling) of its trigram
vectors. Distinct trigrams are nearly orthogonal, so the cosine similarity of two profiles compares their
trigram counts in a fixed number of dimensions, regardless of alphabet. A language's prototype is the profile
of all its training texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampyard.llm.support import arrays
from ampyard.llm.support.expressions import sanitize_text
from ampyard.llm.support.workspace import workspace

UNDETERMINED = "und"
DIMENSIONS = 4_096
MAX_LANGUAGES = 2_048

_TEXTS_PER_STEP = 128
_CHARACTERS_PER_STEP = 1 << 19
_TRIGRAMS_PER_STEP = 256
_LETTER_BITS = 21
_WORD_SEPARATOR = ord(" ")


@dataclass(frozen=True)
class Prototypes:
    """Sorted language labels and their unit-length prototype vectors."""

    languages: tuple[str, ...]
    vectors: np.ndarray


def train(labelled_df: DataFrame, dimensions: int = DIMENSIONS) -> Prototypes:
    """Train one prototype per ``lang`` on the full ``text`` of its rows.

    Trigrams are weighted by the square root of their count, so that function words and heavily duplicated texts
    do not dominate a prototype. Rows with a null language or no letters are ignored, and rows are not
    deduplicated. All sums are over integers, so the result does not depend on the partitioning.
    """
    if dimensions < 64 or dimensions % 8:
        raise ValueError("The dimensions must be a multiple of 8, and at least 64.")
    texts_df = labelled_df.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text("text")
    )
    counts_df = texts_df.toDF("lang", "text").mapInArrow(
        _count_by_language, "lang string, trigram long, n long"
    )
    weights_df = counts_df.groupBy("lang", "trigram").agg(
        F.round(16 * F.sqrt(F.sum("n"))).alias("weight")
    )

    def build_partial_profiles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, rows in batch.to_pandas().groupby("lang"):
                profile = _bundle(
                    rows.trigram.to_numpy(), rows.weight.to_numpy()[None], dimensions
                )
                yield pa.record_batch(
                    {"lang": [language], "profile": list(profile.astype(np.int64))}
                )

    profiles_df = (
        weights_df.mapInArrow(
            build_partial_profiles, "lang string, profile array<long>"
        )
        .select("lang", F.posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "value"))).value.alias(
                "profile"
            )
        )
    )
    with workspace(labelled_df.sparkSession):
        profile_rows = profiles_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    profiles = np.array([row.profile for row in profile_rows], np.float64).reshape(
        len(profile_rows), dimensions
    )
    return Prototypes(
        tuple(row.lang for row in profile_rows), _normalise_rows(profiles)
    )


def identify(prototypes: Prototypes, column: str = "text") -> Column:
    """Predict each row's language from its full text, as a struct of ``lang``, ``score`` and ``n_letters``.

    The score is the cosine similarity to the nearest prototype, floored at 0. Ties go to the language that
    sorts first. Null texts and texts without letters get ``und`` with score 0, as do all texts if there are
    no prototypes.
    """

    def classify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.split_batches(
            batches, _CHARACTERS_PER_STEP, _CHARACTERS_PER_STEP // _TEXTS_PER_STEP
        ):
            yield _classify(texts, prototypes)

    schema = "lang string, score double, n_letters long"
    return F.arrow_udf(classify_batches, schema)(sanitize_text(column))


def keep_known_languages(
    docs: DataFrame,
    prototypes: Prototypes,
    min_score: float = 0.3,
    min_letters: int = 200,
) -> DataFrame:
    """Filter ``docs`` to the rows whose ``text`` may be in a known language.

    Null texts and texts without letters are always dropped. Texts with at least ``min_letters`` letters are
    also dropped if they score below ``min_score``. Shorter texts are kept because they score low in any
    language. The score filter is skipped if there are no prototypes.
    """
    prediction = identify(prototypes)
    skip_score_filter = (
        prediction.n_letters < min_letters if prototypes.languages else F.lit(True)
    )
    return docs.where(
        (prediction.n_letters > 0)
        & (skip_score_filter | (prediction.score >= min_score))
    )


def _extract_trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield integer-encoded trigrams and their text indices in chunks of bounded size.

    There is one trigram centred on each letter. Letters are lowercased, and all other characters become word
    separators.
    """
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    code_points = arrays.code_points(arrays.byte_buffer(padded)[0])
    offsets = arrays.lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    for start in range(0, len(code_points) - 2, _CHARACTERS_PER_STEP):
        chunk = code_points[start : start + _CHARACTERS_PER_STEP + 2].astype(np.int64)
        alphabet = np.flatnonzero(np.bincount(chunk))
        lookup = np.zeros(alphabet[-1] + 1, np.int64)
        lookup[alphabet] = [
            ord(char.lower()[0]) if char.isalpha() else _WORD_SEPARATOR
            for char in map(chr, alphabet)
        ]
        letters = lookup[chunk]
        trigrams = (
            letters[:-2] << 2 * _LETTER_BITS
            | letters[1:-1] << _LETTER_BITS
            | letters[2:]
        )
        centres = np.flatnonzero(letters[1:-1] != _WORD_SEPARATOR)
        trigrams_per_text = np.diff(np.searchsorted(centres, offsets - start - 1))
        yield trigrams[centres], np.repeat(np.arange(len(texts)), trigrams_per_text)


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, 2 * _CHARACTERS_PER_STEP):
        for language in batch["lang"].unique():
            for trigrams, _ in _extract_trigrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                unique_trigrams, counts = pc.value_counts(trigrams).flatten()
                languages = pa.repeat(language, len(unique_trigrams))
                yield pa.record_batch(
                    {"lang": languages, "trigram": unique_trigrams, "n": counts}
                )


def _bundle(trigrams: np.ndarray, weights: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the weighted sum of the trigram vectors for each row of ``weights``.

    Vectors are bit-packed, with a set bit representing -1, so binding is an XOR. Rotations are by whole bytes.
    """
    shifts = _LETTER_BITS * np.arange(3)[:, None]
    alphabet, letter_idx = np.unique(
        trigrams >> shifts & (1 << _LETTER_BITS) - 1, return_inverse=True
    )
    hash_bytes = b"".join(
        hashlib.shake_128(chr(letter).encode()).digest(dimensions // 8)
        for letter in alphabet
    )
    letter_bits = np.frombuffer(hash_bytes, np.uint8).reshape(
        len(alphabet), dimensions // 8
    )
    trigram_bits = np.bitwise_xor.reduce(
        [np.roll(letter_bits, i, axis=1)[letter_idx[i]] for i in range(3)]
    )

    negative_sums = np.zeros((len(weights), dimensions), weights.dtype)
    for start in range(0, len(trigrams), _TRIGRAMS_PER_STEP):
        chunk = slice(start, start + _TRIGRAMS_PER_STEP)
        negative_sums += weights[:, chunk] @ np.unpackbits(
            trigram_bits[chunk], axis=1
        ).astype(weights.dtype)
    return weights.sum(axis=1, keepdims=True) - 2 * negative_sums


def _classify(texts: pa.Array, prototypes: Prototypes) -> pa.Array:
    dimensions = prototypes.vectors.shape[1]
    profiles = np.zeros((len(texts), dimensions))
    n_letters = np.zeros(len(texts), np.int64)
    max_columns = 4 * _CHARACTERS_PER_STEP // len(texts)
    for trigrams, text_idx in _extract_trigrams(texts):
        n_letters += np.bincount(text_idx, minlength=len(texts))
        col_idx, unique_trigrams = pd.factorize(trigrams)
        for start in range(0, len(unique_trigrams), max_columns):
            chunk = unique_trigrams[start : start + max_columns]
            flat_idx = (text_idx * len(chunk) + col_idx - start)[
                (col_idx >= start) & (col_idx < start + len(chunk))
            ]
            counts = np.bincount(flat_idx, minlength=len(texts) * len(chunk)).reshape(
                len(texts), len(chunk)
            )
            # Chunks are small enough that every sum is exact in float32.
            profiles += _bundle(chunk, counts.astype(np.float32), dimensions)

    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if prototypes.languages:
        similarities = np.einsum(
            "td,ld->tl", _normalise_rows(profiles[n_letters > 0]), prototypes.vectors
        )
        languages[n_letters > 0] = np.array(prototypes.languages, object)[
            similarities.argmax(axis=1)
        ]
        scores[n_letters > 0] = similarities.max(axis=1).clip(0, 1)
    columns = {
        "lang": pa.array(languages, pa.string()),
        "score": scores,
        "n_letters": n_letters,
    }
    return pa.record_batch(columns).to_struct_array()


def _normalise_rows(profiles: np.ndarray) -> np.ndarray:
    return profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)
