"""Ordered, stateful folds for computations where each row depends on the results of earlier rows.

Spark partitions and sorts the rows, spilling to disk as needed. The fold processes one Arrow batch at a
time and keeps only its running state in memory.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import ampyard
from ampyard.functions.values import fill
from ampyard.operators.primitives.keyed import union_all
from ampyard.session import get_shuffle_partitions
from ampyard.sources.storage import materialize

# Pickle fold functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(ampyard)

ColumnBatch = dict[str, np.ndarray]
"""A columnar batch of rows. Nulls are NaN in numeric columns, empty lists in list columns, and otherwise None."""

KeyedGroup = tuple[list, Iterator[ColumnBatch]]
"""A group's key values and an iterator over its batch slices."""

_ROWS_PER_BATCH = 20_000

_log = logging.getLogger(__name__)


def fold_sorted(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fold_fn: Callable[[Iterator[ColumnBatch]], Iterable[ColumnBatch]],
    schema: str,
    heavy: bool = False,
) -> DataFrame:
    """Stream each key's rows through ``fold_fn``, sorted by ``order_by``.

    ``fold_fn`` is called once per key. It receives batch slices in which the first ``order_by`` column is
    constant, and yields batches matching ``schema``. Key columns are added automatically and omitted
    columns are null. Set ``heavy`` for compute-intensive folds over little data, to stop adaptive query
    execution from coalescing their small partitions.
    """

    def fold_groups(groups: Iterator[KeyedGroup]) -> Iterator[ColumnBatch]:
        for key, group in groups:
            for batch in fold_fn(group):
                yield batch | {
                    name: constant_column(value, count_rows(batch))
                    for name, value in zip(keys, key)
                }

    partition_args = [get_shuffle_partitions(df.sparkSession)] if heavy else []
    return fold_partitions(
        df.repartition(*partition_args, *keys), keys, order_by, fold_groups, schema
    )


def fold_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fold_fn: Callable[[Iterator[KeyedGroup]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Like ``fold_sorted``, but call ``fold_fn`` once per partition with all of its groups.

    ``df`` must already be partitioned so that each key's rows are in a single partition.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = _iter_slices(batches, [*keys, order_by[0]])
        groups = itertools.groupby(
            slices, lambda batch: [batch[name][0] for name in keys]
        )
        return to_arrow(fold_fn(groups), arrow_schema)

    # Spark checks the Arrow batch size after every row, which takes quadratic time for consecutive null arrays.
    filled_arrays = {
        name: fill(F.col(name), F.array())
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    }
    return (
        df.sortWithinPartitions(*keys, *order_by)
        .withColumns(filled_arrays)
        .mapInArrow(process_partition, spark_schema)
    )


def union_stages(*dfs: DataFrame) -> DataFrame:
    """Union a fold's inputs, tagging each with a zero-based ``stage`` index."""
    return union_all(
        *[df.withColumn("stage", F.lit(stage)) for stage, df in enumerate(dfs)]
    )


def collect_stages(
    slices: Iterable[ColumnBatch], column: str = "stage"
) -> Iterator[tuple[int, ColumnBatch]]:
    """Yield each stage with all of its rows in one batch. The caller must check that each stage fits in memory."""
    for stage, batches in itertools.groupby(slices, lambda batch: batch[column][0]):
        yield int(stage), _concat_batches(list(batches))


def count_rows(batch: ColumnBatch) -> int:
    """Return the number of rows in the batch."""
    return len(next(iter(batch.values()), ()))


def take_rows(batch: ColumnBatch, indices: np.ndarray) -> ColumnBatch:
    """Return a copy of the rows at the given indices."""
    return {name: values[indices] for name, values in batch.items()}


def constant_column(value: object, length: int) -> np.ndarray:
    """Create a column filled with a single value, which may be a string or a list."""
    column = np.empty(
        length, dtype=value.dtype if isinstance(value, np.number) else object
    )
    column.fill(value)
    return column


def to_column(values: Sequence) -> np.ndarray:
    """Convert Python values, which may be lists, to a one-dimensional object array."""
    return np.fromiter(values, dtype=object, count=len(values))


def from_records(records: Sequence[dict]) -> ColumnBatch:
    """Convert records to a column batch. Missing fields become null."""
    names = dict.fromkeys(itertools.chain.from_iterable(records))
    return {name: to_column([record.get(name) for record in records]) for name in names}


def from_arrow(batch: pa.RecordBatch) -> ColumnBatch:
    """Convert an Arrow batch to a column batch. The input must not contain null lists."""
    return {name: _to_numpy(batch[name]) for name in batch.schema.names}


def to_arrow(
    batches: Iterable[ColumnBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer small column batches and convert them to Arrow, concatenating those with the same columns."""
    buffers: dict[frozenset[str], list[ColumnBatch]] = {}
    buffered_rows = 0
    for batch in batches:
        buffers.setdefault(frozenset(batch), []).append(batch)
        buffered_rows += count_rows(batch)
        if buffered_rows >= _ROWS_PER_BATCH:
            yield from (
                _to_record_batch(_concat_batches(buffer), schema)
                for buffer in buffers.values()
            )
            buffers, buffered_rows = {}, 0
    yield from (
        _to_record_batch(_concat_batches(buffer), schema) for buffer in buffers.values()
    )


def find_large_fleets(*limits: tuple[DataFrame, int]) -> DataFrame | None:
    """Return the fleets that exceed the row limit in any of the DataFrames, or None if there are none."""
    over_limit = [
        df.groupBy("fleet_id").count().where(F.col("count") > limit).select("fleet_id")
        for df, limit in limits
    ]
    large_fleets = union_all(*over_limit)
    if large_fleets.isEmpty():
        return None
    _log.info(
        "Some fleets exceed the limits %s and are spread over tasks.",
        [limit for _, limit in limits],
    )
    return materialize(large_fleets.distinct())


def dispatch_by_fleet_size(
    large_fleets: DataFrame | None,
    dfs: Sequence[DataFrame],
    single_task_fn: Callable[..., DataFrame],
    distributed_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Apply ``distributed_fn`` to rows of ``large_fleets`` and ``single_task_fn`` to the rest, then union them."""
    if large_fleets is None:
        return single_task_fn(*dfs)
    small_results = single_task_fn(
        *[df.join(large_fleets, "fleet_id", "left_anti") for df in dfs]
    )
    return union_all(
        small_results,
        distributed_fn(*[df.join(large_fleets, "fleet_id", "left_semi") for df in dfs]),
    )


def _iter_slices(
    batches: Iterable[pa.RecordBatch], split_keys: Sequence[str]
) -> Iterator[ColumnBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = from_arrow(batch)
        is_boundary = np.logical_or.reduce(
            [columns[name][1:] != columns[name][:-1] for name in split_keys]
        )
        for start, end in itertools.pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1), batch.num_rows]
        ):
            yield {name: values[start:end] for name, values in columns.items()}


def _to_numpy(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type) and not len(column.values):
        return constant_column(np.empty(0), len(column))
    return column.to_numpy(zero_copy_only=False)


def _concat_batches(batches: list[ColumnBatch]) -> ColumnBatch:
    if len(batches) == 1:
        return batches[0]
    return {
        name: np.concatenate(list(map(itemgetter(name), batches)))
        for name in batches[0]
    }


def _to_record_batch(batch: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        (
            pa.array(batch[field.name], field.type, from_pandas=True)
            if field.name in batch
            else pa.nulls(count_rows(batch), field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
