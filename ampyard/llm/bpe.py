"""Byte-level BPE encoding and decoding with Spark higher-order functions; no Python runs on executors.

A word is encoded by applying merges to its bytes in rank order, using a rank map available to every task.
The most frequent words in the corpus are encoded once into a bounded cache that is sent to every task.
Uncached words are encoded inline. Texts are therefore never shuffled, and the cache size affects only
performance.

Vocabulary-sized lookup tables are passed as scalar subqueries. A literal would be rendered in full in each of
the many plan descriptions that Spark generates and retains, costing megabytes each time.
"""

from __future__ import annotations

import base64
import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ampyard.llm.support.expressions import (
    concat_bytes,
    large_literal,
    let,
    sanitize_text,
)
from ampyard.llm.support.workspace import workspace
from ampyard.sources.storage import materialize

MAX_CACHED_WORDS = 1 << 19
MAX_CACHED_WORD_BYTES = 32

_LEVELS_PER_DOUBLING = 64
_HASH_MULTIPLIER = 40_503
_ID_BITS, _PLACE_BITS = 24, 6
_NO_RANK = (1 << _ID_BITS) - 1

_WordEncoder = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. A token's index is both its id and its merge rank."""

    tokens: tuple[bytes, ...]

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Load a ``.tiktoken`` file, where each line holds a base64-encoded token and its rank."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if not {bytes([byte]) for byte in range(256)} <= set(tokens_by_rank.values()):
            raise ValueError(f"{path} lacks a token for some byte.")
        return cls(
            tuple(
                tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)
            )
        )

    def last_pieces(self) -> Iterator[tuple[int, list[int]]]:
        """Yield each token's rank and the ids of its pieces just before the final merge.

        Any merge that produces the token uses this same pair. More than two pieces means that the token is
        unreachable by merging.
        """
        ranks = {token: rank for rank, token in enumerate(self.tokens)}
        for token, rank in ranks.items():
            pieces = [bytes([byte]) for byte in token]
            while len(pieces) > 2:
                pair_ranks = [
                    ranks.get(left + right, _NO_RANK)
                    for left, right in itertools.pairwise(pieces)
                ]
                if min(pair_ranks) == _NO_RANK:
                    break
                i = pair_ranks.index(min(pair_ranks))
                pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
            yield rank, [ranks[piece] for piece in pieces]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_words: int = MAX_CACHED_WORDS
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, matching tiktoken's output without special tokens.

    Each row is encoded independently, regardless of its length or other columns. Null or empty text produces
    no ids. An existing ``token_ids`` column is replaced.
    """
    words = F.regexp_extract_all(sanitize_text("text"), F.lit(_split_pattern()), 0)
    rank_map, encode_word = _build_word_encoder(docs.sparkSession, vocabulary)
    word_cache = _WordCache(lexicon_words)
    cache_tables = word_cache.build(
        docs.select(F.explode_outer(words).alias("word")), rank_map, encode_word
    )

    def encode_words(tables: Column) -> Column:
        return F.transform(
            words,
            lambda word: F.coalesce(
                word_cache.look_up(tables, word), encode_word(tables.ranks, word)
            ),
        )

    # Spark does not allow subqueries inside higher-order functions, so pass the tables in as a column.
    lookup_tables = F.struct(*cache_tables, rank_map.alias("ranks"))
    ids = F.flatten(let(F.col("token_ids"), encode_words))
    return docs.withColumn("token_ids", lookup_tables).withColumn("token_ids", ids)


def decode(token_ids: Column, vocabulary: Vocabulary | Column) -> Column:
    """Decode an array of token ids to bytes, skipping null and unknown ids. A null array returns null.

    A ``Vocabulary`` is embedded in the plan as a literal. To avoid that, pass the column from ``map_ids``.
    """
    return _concat_token_bytes(token_ids, vocabulary, "tokens", F.get)


def little_endian(token_ids: Column, vocabulary: Vocabulary | Column) -> Column:
    """Serialize token ids as little-endian uint32 values, the format that trainers memory-map."""
    return _concat_token_bytes(
        token_ids, vocabulary, "little_endian", lambda table, token: table[token]
    )


def map_ids(
    docs: DataFrame, vocabulary: Vocabulary, func: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace ``token_ids`` with ``func(token_ids, tables)``, keeping the vocabulary out of the plan.

    Pass ``tables`` as the vocabulary to ``decode`` or ``little_endian``. Return a struct for multiple results.
    """
    tables = [
        _array_subquery(docs.sparkSession, table, pa.binary(), "array<string>").alias(
            name
        )
        for name, table in _build_byte_tables(vocabulary).items()
    ]
    # Reference the column only once so that Spark inlines it instead of copying the tables into every row.
    inputs = F.struct("token_ids", *tables)
    result = let(F.col("token_ids"), lambda bound: func(bound.token_ids, bound))
    return docs.withColumn("token_ids", inputs).withColumn("token_ids", result)


def _build_byte_tables(vocabulary: Vocabulary) -> dict[str, list[bytes]]:
    """Build lookup tables from each id to its token bytes and to its little-endian representation."""
    serialized_ids = [
        token.to_bytes(4, "little") for token in range(len(vocabulary.tokens))
    ]
    return {"tokens": list(vocabulary.tokens), "little_endian": serialized_ids}


def _concat_token_bytes(
    token_ids: Column,
    vocabulary: Vocabulary | Column,
    name: str,
    look_up: Callable[[Column, Column], Column],
) -> Column:
    """Look up each id in the named ``_build_byte_tables`` table and concatenate the results as binary."""

    def concat_entries(table: Column) -> Column:
        return concat_bytes(F.transform(token_ids, lambda token: look_up(table, token)))

    if isinstance(vocabulary, Column):
        return let(vocabulary[name], concat_entries)
    entries = [_base64(entry) for entry in _build_byte_tables(vocabulary)[name]]
    return concat_entries(large_literal(entries, "array<binary>").cast("array<string>"))


def _array_subquery(
    spark: SparkSession, entries: list, entry_type: pa.DataType, data_type: str
) -> Column:
    """Wrap a constant array in a scalar subquery, so tasks receive it as data and it stays out of the plan."""
    array_df = spark.createDataFrame(
        pa.table({"entries": pa.array([entries], pa.list_(entry_type))})
    )
    return array_df.select(F.col("entries").cast(data_type)).scalar()


def _build_word_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> tuple[Column, _WordEncoder]:
    """Return the rank map as a subquery, and a function that uses it to encode a word into token ids.

    Spark map lookups are linear scans, so the rank map is an array of small maps, bucketed by a hash of the
    pair. There are more buckets than ids, so the left id uniquely identifies a pair within its bucket.
    """
    n_buckets = 1 << len(vocabulary.tokens).bit_length()
    byte_ids = [0] * 256
    whole_word_tokens = {}
    buckets: dict[int, dict[int, int]] = defaultdict(dict)
    for rank, pieces in vocabulary.last_pieces():
        token = vocabulary.tokens[rank]
        if len(pieces) == 1:
            byte_ids[token[0]] = rank
        elif len(pieces) == 2:
            left, right = pieces
            buckets[(left * _HASH_MULTIPLIER ^ right) % n_buckets][left] = rank
        elif pieces:
            whole_word_tokens[token.decode("latin-1")] = [rank]
    maps = [buckets.get(bucket_id) for bucket_id in range(n_buckets)]
    byte_to_id = large_literal(byte_ids, "array<long>")

    def merge_ids(ranks: Column, ids: Column) -> Column:
        def get_rank(left: Column, right: Column) -> Column:
            return ranks[
                (left * _HASH_MULTIPLIER).bitwiseXOR(right).bitwiseAND(n_buckets - 1)
            ][left]

        return _apply_merges(ids, get_rank)

    def encode_word(rank_map: Column, word: Column) -> Column:
        latin1_word = F.decode(word.cast("binary"), "ISO-8859-1")
        ids = F.transform(
            F.split(latin1_word, ""), lambda byte: byte_to_id[F.ascii(byte)]
        )
        merged_ids = let(
            rank_map,
            lambda ranks: let(ids, lambda bound_ids: merge_ids(ranks, bound_ids)),
        )
        return F.coalesce(
            large_literal(whole_word_tokens, "map<string,array<int>>")[latin1_word],
            merged_ids,
        )

    return (
        _array_subquery(
            spark, maps, pa.map_(pa.int64(), pa.int64()), "array<map<long,long>>"
        ),
        encode_word,
    )


def _apply_merges(
    byte_ids: Column, get_rank: Callable[[Column, Column], Column]
) -> Column:
    """Apply BPE merges until no adjacent pair can merge, and return the resulting token ids.

    The state holds one bit-packed integer per piece. From high to low bits, it stores the rank of merging with
    the next piece, the position and the token id, so the minimum value is the next to merge. In long words
    every position is set to 1, so identical pairs have the same value and all merge in one step.
    """
    is_short = F.size(byte_ids) < (1 << _PLACE_BITS)
    rank_shift = _ID_BITS + _PLACE_BITS
    position_mask = ((1 << _PLACE_BITS) - 1) << _ID_BITS

    def pack_piece(token_id: Column, next_id: Column) -> Column:
        return (
            F.shiftleft(
                F.coalesce(get_rank(token_id, next_id), F.lit(_NO_RANK)), rank_shift
            )
            + token_id
        )

    def init_piece(token_id: Column, i: Column) -> Column:
        position = F.when(is_short, i + 1).otherwise(1)
        return pack_piece(token_id, F.get(byte_ids, i + 1)) + F.shiftleft(
            position, _ID_BITS
        )

    def drop_right_pieces(pieces: Column, best: Column) -> Column:
        matches = F.array_join(
            F.transform(pieces, lambda x: F.when(x == best, "1").otherwise("0")), ""
        )
        # When two pairs overlap, merge the left one. Shifting the mask by one flags each pair's right piece.
        drop_mask = F.concat(
            F.lit("0"), F.replace(matches, F.lit("11"), F.lit("10"))
        ).cast("binary")

        def drop_flagged(flags: Column) -> Column:
            return F.filter(
                pieces, lambda _, i: F.substring(flags, i + 1, 1) == F.lit(b"0")
            )

        without_next = F.array_remove(pieces, pieces[F.array_position(pieces, best)])
        return F.when(is_short, without_next).otherwise(let(drop_mask, drop_flagged))

    def update_pieces(pieces: Column, best: Column) -> Column:
        merged_id = F.shiftright(best, rank_shift)

        def update_piece(piece: Column, i: Column) -> Column:
            next_piece = F.get(pieces, i + 1)
            position = piece.bitwiseAND(position_mask)
            next_id = F.when(next_piece == best, merged_id).otherwise(
                next_piece.bitwiseAND(_NO_RANK)
            )
            return (
                F.when(piece == best, pack_piece(merged_id, next_id) + position)
                .when(
                    next_piece == best,
                    pack_piece(piece.bitwiseAND(_NO_RANK), merged_id) + position,
                )
                .otherwise(piece)
            )

        return F.transform(pieces, update_piece)

    def merge_best_pair(pieces: Column, best: Column) -> Column:
        merged = let(
            drop_right_pieces(pieces, best),
            lambda remaining: update_pieces(remaining, best),
        )
        # Unpacked ids are smaller than any packed piece. They signal completion, making later steps no-ops.
        ids = F.transform(pieces, lambda piece: piece.bitwiseAND(_NO_RANK))
        return F.when(best < (_NO_RANK << rank_shift), merged).otherwise(ids)

    def merge_step(pieces: Column, _: Column) -> Column:
        next_state = let(
            F.array_min(pieces), lambda best: merge_best_pair(pieces, best)
        )
        return F.when(pieces[0] > _NO_RANK, next_state).otherwise(pieces)

    return F.aggregate(byte_ids, F.transform(byte_ids, init_piece), merge_step).cast(
        "array<int>"
    )


class _WordCache:
    """A bounded cache of token ids for frequent words, stored in two hash tables.

    The ``common`` table uses maps for fast lookups. The ``other`` table uses strings, which take a third of the
    space: each word is delimited by two bytes that never occur in UTF-8 and followed by its ids in decimal.
    """

    def __init__(self, max_words: int):
        self._n_words = max_words
        self._n_common = max_words // 8
        self._buckets = {"common": self._n_common + 1, "other": max_words // 2 + 1}
        self._before, self._after = (
            F.lit(byte).cast("string") for byte in (b"\xff", b"\xfe")
        )

    def build(
        self, occurrences: DataFrame, rank_map: Column, encode_word: _WordEncoder
    ) -> list[Column]:
        """Encode the most frequent ``word`` values once each and return both tables as scalar subqueries."""
        spark = occurrences.sparkSession
        word = F.col("word")
        ids = F.col("ids")
        counts = (
            occurrences.filter(F.octet_length(word) <= MAX_CACHED_WORD_BYTES)
            .groupBy(word)
            .count()
        )
        # Bin by log frequency, breaking ties by hash, to find the top words without a single-task sort.
        level = F.floor(
            _LEVELS_PER_DOUBLING
            * F.log2(F.col("count") + F.pmod(F.xxhash64(word), 1024) / 1024)
        )
        with workspace(spark) as retain:
            recurring = materialize(
                counts.filter(F.col("count") > 1).select(word, level.alias("level"))
            )
            histogram = sorted(
                recurring.groupBy("level").count().collect(), reverse=True
            )
            top_words = recurring.filter(_is_in_top_levels(histogram, self._n_words))
            balanced = top_words.repartition(
                spark.sparkContext.defaultParallelism, word
            )
            with_ids = balanced.withColumn("ranks", rank_map).withColumn(
                "ids", encode_word(F.col("ranks"), word)
            )
            encoded = materialize(with_ids.drop("ranks"))
            common = encoded.filter(_is_in_top_levels(histogram, self._n_common))
            map_table = self._table(
                "common",
                common,
                F.map_from_entries(F.collect_list(F.struct(word, ids))),
            )
            entry = F.concat(
                self._key(word), F.array_join(ids.cast("array<string>"), ",")
            )
            string_table = self._table(
                "other", encoded, F.array_join(F.collect_list(entry), "")
            )
            return [
                retain(map_table).scalar().alias("common"),
                retain(string_table).scalar().alias("other"),
            ]

    def look_up(self, tables: Column, word: Column) -> Column:
        """Return a word's cached token ids, or null on a cache miss."""
        entries = tables.other[self._bucket("other", word)]
        after_key = F.call_function(
            "substring_index", entries, self._key(word), F.lit(-1)
        )
        ids_csv = F.call_function("substring_index", after_key, self._before, F.lit(1))
        return F.coalesce(
            tables.common[self._bucket("common", word)][word],
            let(
                ids_csv,
                lambda ids: F.when(ids != "", F.split(ids, ",").cast("array<int>")),
            ),
        )

    def _key(self, word: Column) -> Column:
        return F.concat(self._before, word, self._after)

    def _bucket(self, table_name: str, word: Column) -> Column:
        return F.pmod(F.hash(word), self._buckets[table_name])

    def _table(self, name: str, entries: DataFrame, agg_expr: Column) -> DataFrame:
        grouped = entries.groupBy(self._bucket(name, F.col("word")).alias("id")).agg(
            agg_expr.alias("content")
        )
        buckets = entries.sparkSession.range(self._buckets[name]).join(
            grouped, "id", "left"
        )
        bucket_list = F.collect_list(F.struct("id", "content"))
        sorted_buckets = F.array_sort(
            bucket_list, lambda left, right: (left.id - right.id).cast("int")
        )
        return buckets.agg(sorted_buckets.content.alias(name))


def _is_in_top_levels(histogram: list[tuple[int, int]], max_words: int) -> Column:
    """Build a filter for the highest frequency levels that together hold at most ``max_words`` words."""
    totals = itertools.accumulate(count for _, count in histogram)
    cutoff_level = next(
        (level for (level, _), total in zip(histogram, totals) if total > max_words), 0
    )
    return F.col("level") > cutoff_level


@cache
def _split_pattern() -> str:
    """Build the pre-tokenization regex in Java syntax, using tiktoken's letter and digit classes.

    Mutually exclusive alternatives are ordered with the most likely first.
    """
    letter = _character_class("L")
    digit = _character_class("N")
    space = r"\p{IsWhite_Space}"
    return (
        rf" [{letter}]+|[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[^{space}{letter}{digit}]+| ?[{digit}]+"
        rf"|{space}+(?![^{space}])|{space}+"
    )


def _character_class(category: str) -> str:
    """Build a regex class for a Unicode category, including code points that are unassigned on older JVMs."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        category,
        pat_str=rf"\p{{{category}}}",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    characters = "".join(
        map(chr, itertools.chain(range(0xD800), range(0xE000, 0x40000)))
    )
    code_points = map(ord, matcher.decode(matcher.encode_ordinary(characters)))
    runs = (
        list(run)
        for _, run in itertools.groupby(
            enumerate(code_points), lambda item: item[1] - item[0]
        )
    )
    ranges = "".join(rf"\x{{{run[0][1]:x}}}-\x{{{run[-1][1]:x}}}" for run in runs)
    return rf"\p{{{category}}}[\p{{Cn}}&&[{ranges}]]"


def _base64(data: bytes) -> str:
    return base64.b64encode(data).decode()
