"""Bloom filter pruning, to reduce the shuffle for joins where few rows have a match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 21


def possibly_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` is in ``wanted``, plus some false positives, without shuffling them."""
    return _probe_filter(rows, wanted, key).filter("passes").select(*rows.columns)


def surely_not_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return the rows rejected by the Bloom filter, the complement of ``possibly_in``."""
    return _probe_filter(rows, wanted, key).filter("NOT passes").select(*rows.columns)


def _probe_filter(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Test rows against a Bloom filter that sets three bits of one word per key.

    At most ``FILTER_WORDS`` words are broadcast, regardless of the key count. With tens of millions of keys
    or more, only the false positive rate grows.
    """
    key_hash = F.xxhash64(key)

    def bit_mask(shift: int) -> Column:
        bit_index = F.pmod(F.shiftright(key_hash, shift), 64).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    word_index = F.pmod(F.shiftright(key_hash, 18), FILTER_WORDS).alias("filter_word")
    mask = bit_mask(0).bitwiseOR(bit_mask(6)).bitwiseOR(bit_mask(12))
    filter_df = wanted.groupBy(word_index).agg(F.bit_or(mask).alias("filter_bits"))
    joined_df = rows.select("*", word_index).join(
        F.broadcast(filter_df), "filter_word", "left"
    )
    return joined_df.withColumn(
        "passes", F.col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)
    )
