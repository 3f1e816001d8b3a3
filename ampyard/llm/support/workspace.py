"""Scratch space for multi-pass operators."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ampyard.sources.storage import materialize, scratch_space

# Arrow buffers are off-heap, and executors retain much of their peak allocation. Buffers grow by doubling,
# and a batch includes the row that exceeds this limit, so the limit is set slightly below a power of two.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "1800k"

_SETTINGS = {
    # Delete shuffle files as soon as a pass is materialized, rather than waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    _BATCH_SETTING: _BATCH_BYTES,
}


def use_small_batches(spark: SparkSession) -> None:
    """Apply the Arrow batch size limit to DataFrames evaluated later, unless the session already sets one."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up intermediate data on exit, except for tables materialized with the yielded function.

    Each pass is materialized to a table in shared storage, which survives the loss of any executor.
    """
    save_result = partial(contextvars.copy_context().run, materialize)
    original_conf = {name: spark.conf.get(name, None) for name in _SETTINGS}
    for name, value in _SETTINGS.items():
        spark.conf.set(name, value)
    try:
        with scratch_space(spark):
            yield save_result
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
