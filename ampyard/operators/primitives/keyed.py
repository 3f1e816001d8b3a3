"""Skew-resistant per-key operations that stay parallel when a hot key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ampyard.functions.values import fill
from ampyard.session import TaskLimits, get_shuffle_partitions

_SAMPLES_PER_BUCKET = 16
_BUCKETS_PER_PARTITION = 4
_MAX_BUCKETS = 2**16


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def latest_value(value: Column | str, condition: Column | None = None) -> Column:
    """Aggregate to the value with the highest ``seq`` among the rows matching ``condition``."""
    return F.max_by(
        value, F.col("seq") if condition is None else F.when(condition, F.col("seq"))
    )


def latest_non_null(col_name: str) -> Column:
    """Aggregate to the latest non-null value of a column."""
    return latest_value(col_name, F.col(col_name).isNotNull())


def get_latest_rows(df: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Return the latest row per key. Partially aggregates before the shuffle and tolerates duplicates."""
    return df.groupBy(*keys).agg(*[latest_value(name).alias(name) for name in columns])


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so this is safe for skewed keys.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


class RunningAggregate(NamedTuple):
    """An aggregate whose partial results over two row ranges can be merged."""

    value: Column
    reduce: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Build a running sum that is 0 for an empty window."""
    return RunningAggregate(
        value, F.sum, lambda left, right: fill(left, 0) + fill(right, 0)
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running max that ignores nulls. For a struct starting with the sort key, this is the last value."""
    return RunningAggregate(value, F.max, F.greatest)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add per-key aggregates over the rows that strictly precede each row in ``order_by``.

    Unlike a plain window, this does not shuffle an entire key to one task. Hot keys are split into range
    buckets; each bucket runs its own window and merges in the aggregates of the preceding buckets. There
    are at most ``_MAX_BUCKETS`` boundaries regardless of input size, which bounds both broadcasts.
    """
    bucketed = _with_range_buckets(df, keys, order_by)
    preceding = (Window.unboundedPreceding, -1)
    bucket_window = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(*preceding)
    row_window = (
        Window.partitionBy(*keys, "_piece").orderBy(*order_by).rowsBetween(*preceding)
    )

    prefix_aggs = (
        bucketed.filter("_is_cut")
        .groupBy(*keys, "_piece")
        .agg(
            *[
                agg.reduce(agg.value).alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ]
        )
        .withColumns(
            {
                f"_carried_{name}": agg.reduce(F.col(f"_carried_{name}")).over(
                    bucket_window
                )
                for name, agg in aggregates.items()
            }
        )
    )
    local_aggs = bucketed.withColumns(
        {
            f"_local_{name}": agg.reduce(agg.value).over(row_window)
            for name, agg in aggregates.items()
        }
    )
    merged_cols = [
        agg.combine(F.col(f"_carried_{name}"), F.col(f"_local_{name}")).alias(name)
        for name, agg in aggregates.items()
    ]
    return _null_safe_left_join(local_aggs, prefix_aggs, [*keys, "_piece"]).select(
        *df.columns, *merged_cols
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key without shuffling an entire key to one task."""
    counted = with_preceding_aggregates(
        df, keys, order_by, **{output_col: total(F.lit(1))}
    )
    return counted.withColumn(output_col, F.col(output_col) + 1)


def _with_range_buckets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the bucket index ``_piece``, non-decreasing in ``order_by``, and flag multi-bucket keys as ``_is_cut``.

    Boundaries are quantiles of a hash-based sample, so they are deterministic across recomputations.
    They only affect how work is distributed: any boundaries give the same results.
    """
    spark = df.sparkSession
    max_boundaries = (
        min(_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark), _MAX_BUCKETS) - 1
    )
    sample_fraction = min(1.0, _SAMPLES_PER_BUCKET / TaskLimits.of(spark).window_rows)
    sort_key = F.struct(*order_by)
    samples = (
        df.select(
            *keys,
            sort_key.alias("_place"),
            F.shiftrightunsigned(F.xxhash64(*order_by), 1).alias("_lot"),
        )
        .filter(F.col("_lot") <= sample_fraction * 2.0**63)
        .orderBy("_lot", *keys, "_place")
        .limit(max_boundaries * _SAMPLES_PER_BUCKET)
    )
    quantiles = F.filter(
        F.sort_array(F.collect_list("_place")),
        lambda _, index: (index + 1) % _SAMPLES_PER_BUCKET == 0,
    )
    boundaries = (
        samples.groupBy(*keys).agg(quantiles.alias("_cuts")).filter(F.size("_cuts") > 0)
    )

    # Unroll the binary search so that it stays in codegen and never copies the boundary array.
    bucketed = _null_safe_left_join(df, boundaries, keys).withColumn("_piece", F.lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        next_bucket = F.col("_piece") + 2**power
        should_advance = F.get("_cuts", next_bucket - 1) <= sort_key
        bucketed = bucketed.withColumn(
            "_piece", F.when(should_advance, next_bucket).otherwise(F.col("_piece"))
        )
    return bucketed.withColumn("_is_cut", F.col("_cuts").isNotNull()).drop("_cuts")


def _null_safe_left_join(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on null-safe key equality. ``small_df`` is broadcast, so its size must be bounded."""
    key_aliases = {key: f"_key_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    lookup = F.broadcast(small_df.withColumnsRenamed(key_aliases))
    return df.join(lookup, join_conditions, "left").drop(*key_aliases.values())


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted inner join on ``keys`` for many-to-many exports.

    Both sides are salted to split each key's cross product into tiles of bounded size. Partitioning
    by tile instead of by key gives each task roughly the same number of output rows.
    """
    spark, keys = left.sparkSession, list(keys)
    num_salts = F.ceil(F.count("*") / TaskLimits.of(spark).tile_side).cast("int")
    grid = left.groupBy(*keys).agg(num_salts.alias("_rows"))
    grid = grid.join(right.groupBy(*keys).agg(num_salts.alias("_columns")), keys)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return df.join(grid, keys).select(
            *df.columns,
            F.pmod(F.hash(*df.columns), F.col(f"{salt_col}s")).alias(salt_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)).alias(
                replica_col
            ),
        )

    join_keys = [*keys, "_row", "_column"]
    salted_left = salt_and_replicate(left, "_row", "_column").repartition(
        get_shuffle_partitions(spark), *join_keys
    )
    return salted_left.join(
        salt_and_replicate(right, "_column", "_row"), join_keys
    ).drop("_row", "_column")


def upsert(target: DataFrame, updates: DataFrame, *keys: str) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing rows with matching keys and inserting the rest."""
    return (
        target.join(updates, list(keys), "left_anti")
        .select(*target.columns)
        .unionByName(updates.select(*target.columns))
    )


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column per key, preserving column names."""
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )
