"""Size-balanced sharding by range partitioning on sampled splitters.

Records are ordered by group hash, which randomizes their order and keeps each group together. Quantiles of a
size-weighted sample split that order into ranges, many per shard, whose exact sizes are then computed. A
range that crosses a shard boundary and is too large for either side is resampled and subdivided. Sampling
therefore affects the number of passes, but not the balance guarantee. A range with too many records for one
task is then subdivided in the same way, within its shard.
"""

from __future__ import annotations

import bisect
import itertools
from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ampyard.llm.support.expressions import large_literal
from ampyard.llm.support.workspace import workspace
from ampyard.session import get_shuffle_partitions
from ampyard.sources.storage import materialize

_SUBRANGES = 16
_SAMPLES_PER_SUBRANGE = 8
_FEW_ROWS = 256
# The sort key has 16 hex digits for the group, then 16 that order the records within the group.
_GROUP_DIGITS = 16
_HEX_UPPER_BOUND = "G"


@dataclass(frozen=True)
class _Range:
    number: int
    rows: int
    size: int
    first: str
    last: str
    size_before: int

    @property
    def is_one_group(self) -> bool:
        return self.first[:_GROUP_DIGITS] == self.last[:_GROUP_DIGITS]


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    group: Column,
    identity: Column,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the record's consecutive position within its shard.

    A shard's size deviates from the mean by at most the relative ``tolerance``, or by the largest indivisible
    unit. A ``group`` is indivisible unless it exceeds half a shard, in which case only records that also
    share an ``identity``, such as duplicate rows, stay together. With few units, some shards stay empty. Null
    is treated as a regular group or identity value, and a size that is null or below 1 counts as 1. The
    result is independent of input order. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    sort_key = F.concat(
        *(
            F.lpad(F.hex(F.xxhash64(col)), _GROUP_DIGITS, "0")
            for col in (group, identity)
        )
    )
    with workspace(df.sparkSession):
        weight = F.greatest(size.cast("long"), F.lit(1))
        keys = materialize(df.select(sort_key.alias("key"), weight.alias("size")))
        coarse_splitters, coarse_ranges = _choose_ranges(keys, n_shards, tolerance)
        splitters, ranges = _split_oversized_ranges(
            keys, coarse_splitters, coarse_ranges
        )

    total = sum(r.size for r in coarse_ranges)
    shard_by_range = {
        r.number: (2 * r.size_before + r.size) * n_shards // (2 * total)
        for r in coarse_ranges
    }
    assignments = [None] * (len(splitters) + 1)
    rows_per_shard = Counter()
    for key_range in ranges:
        shard = shard_by_range[bisect.bisect(coarse_splitters, key_range.first)]
        assignments[key_range.number] = {
            "shard": shard,
            "first_slot": rows_per_shard[shard],
        }
        rows_per_shard[shard] += key_range.rows

    assignment = large_literal(assignments, "array<struct<shard:int,first_slot:long>>")[
        F.col("range")
    ]
    slot = (
        assignment.first_slot
        + F.row_number().over(Window.partitionBy("range").orderBy("key"))
        - 1
    )
    keyed_df = df.select(F.struct("*").alias("row"), sort_key.alias("key"))
    bucketed_df = keyed_df.withColumn("range", _range_index(splitters))
    output_row = (
        F.col("row")
        .withField("shard", assignment.shard)
        .withField("slot", F.col("slot"))
    )
    return (
        bucketed_df.withColumn("slot", slot)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard with files in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _choose_ranges(
    keys: DataFrame, n_shards: int, tolerance: float
) -> tuple[list[str], list[_Range]]:
    splitters: list[str] = []
    ranges = _collect_range_stats(keys, splitters)
    total = sum(r.size for r in ranges)
    split_groups: set[str] = set()

    def is_splittable(key_range: _Range) -> bool:
        group = key_range.first[:_GROUP_DIGITS]
        if key_range.is_one_group and key_range.size > total / n_shards / 2:
            split_groups.add(group)
        return key_range.first != key_range.last and (
            not key_range.is_one_group or group in split_groups
        )

    def exceeds_tolerance(key_range: _Range) -> bool:
        start = key_range.size_before * n_shards
        end = (key_range.size_before + key_range.size) * n_shards
        return start // total != (end - 1) // total and end - start > tolerance * total

    oversized = list(filter(is_splittable, ranges))
    n_parts = max(n_shards * _SUBRANGES, get_shuffle_partitions(keys.sparkSession))
    while oversized:
        splitters = sorted(
            {*splitters, *_sample_splitters(keys, splitters, oversized, n_parts)}
        )
        ranges = _collect_range_stats(keys, splitters)
        oversized = [r for r in ranges if exceeds_tolerance(r) and is_splittable(r)]
        n_parts = _SUBRANGES
    return splitters, ranges


def _split_oversized_ranges(
    keys: DataFrame, splitters: list[str], ranges: list[_Range]
) -> tuple[list[str], list[_Range]]:
    """Split ranges that have too many rows for one task, such as a group of many small records."""
    max_rows = max(
        _FEW_ROWS,
        sum(r.rows for r in ranges) / get_shuffle_partitions(keys.sparkSession),
    )
    unweighted = keys.withColumn("size", F.lit(1))
    while oversized := [r for r in ranges if r.rows > max_rows and r.first != r.last]:
        oversized = [replace(r, size=r.rows) for r in oversized]
        splitters = sorted(
            {
                *splitters,
                *_sample_splitters(unweighted, splitters, oversized, _SUBRANGES),
            }
        )
        ranges = _collect_range_stats(keys, splitters)
    return splitters, ranges


def _collect_range_stats(keys: DataFrame, splitters: list[str]) -> list[_Range]:
    """Collect statistics for each non-empty range, in key order."""
    stats = keys.groupBy(_range_index(splitters)).agg(
        F.count("*"), F.sum("size"), F.min("key"), F.max("key")
    )
    rows = sorted(stats.collect())
    offsets = itertools.accumulate((size for _, _, size, _, _ in rows), initial=0)
    return [_Range(*row, offset) for row, offset in zip(rows, offsets)]


def _sample_splitters(
    keys: DataFrame, splitters: list[str], ranges: list[_Range], n_parts: int
) -> set[str]:
    """Sample keys that split each range into about ``n_parts`` equal-sized subranges, and at least two."""
    strides = [None] * (len(splitters) + 1)
    for key_range in ranges:
        strides[key_range.number] = key_range.size / (n_parts * _SAMPLES_PER_SUBRANGE)
    # Sample each record with probability size / stride, and weight it by max(size, stride).
    stride = large_literal(strides, "array<double>")[F.col("range")]
    uniform = F.shiftrightunsigned(F.xxhash64("key", F.lit(len(splitters))), 11) / 2**53
    sampled_df = keys.withColumn("range", _range_index(splitters)).filter(
        uniform * stride < F.col("size")
    )
    sample = sorted(
        sampled_df.groupBy("range", "key")
        .agg(F.sum(F.greatest("size", stride)))
        .collect()
    )
    samples_by_range = {
        index: list(rows)
        for index, rows in itertools.groupby(sample, lambda row: row.range)
    }

    new_splitters: set[str] = set()
    for key_range in ranges:
        split_keys = {key_range.last}
        if rows := samples_by_range.get(key_range.number):
            cumsum = list(itertools.accumulate(weight for _, _, weight in rows))
            split_keys |= {
                rows[bisect.bisect(cumsum, cumsum[-1] * n / n_parts)].key
                for n in range(1, n_parts)
            }
        if key_range.is_one_group:
            new_splitters |= split_keys
        else:
            new_splitters |= {
                key[:_GROUP_DIGITS] + suffix
                for key in split_keys
                for suffix in ("", _HEX_UPPER_BOUND)
            }
    return new_splitters


def _range_index(splitters: list[str]) -> Column:
    """Count the splitters less than or equal to ``key``, using binary search."""
    bounds = large_literal(splitters, "array<string>")
    steps = F.lit([1 << bit for bit in range(len(splitters).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= F.col("key"), index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
