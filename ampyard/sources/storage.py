"""Utilities for the cluster's shared file system. Outputs are never deleted or overwritten."""

from __future__ import annotations

import contextvars
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")

_scratch_paths: contextvars.ContextVar[list[str]] = contextvars.ContextVar(
    "made_in_block"
)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ampyard-"))
        folder = sc.getCheckpointDir()
    return folder


def resolve_output_folder(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return ``chosen`` if set, otherwise a unique path for this run under the shared folder."""
    return (
        str(chosen)
        if chosen
        else f"{shared_folder(spark)}/ampyard/{job}-{uuid.uuid4().hex}"
    )


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique shared path, cleaned up by the enclosing ``scratch_space`` or otherwise on exit."""
    path = resolve_output_folder(spark, None, "scratch")
    if (tracked_paths := _scratch_paths.get(None)) is not None:
        tracked_paths.append(path)
        return path
    make_folder(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return f"{path}/data"


def materialize(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder, so that it survives executor loss.

    ``DataFrame.checkpoint`` also truncates lineage, but it retains the plan's size estimate. Joins
    multiply these estimates, so in a loop they grow until planning stalls. A table reports its actual size.
    The result is bound to the ``reader`` session, which defaults to the DataFrame's own.
    """
    path = new_scratch_folder(frame.sparkSession)
    frame.write.parquet(path)
    return (reader or frame.sparkSession).read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Track the scratch tables that ``materialize`` creates in this context, and delete them on exit."""
    tracked_paths: list[str] = []
    token = _scratch_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for fs, hadoop_path in (
            _resolve_hadoop_path(spark, path) for path in tracked_paths
        ):
            fs.delete(hadoop_path, True)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including scheme and host, as Spark resolves it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder. Raises ``FileNotFoundError`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files at ``path`` recursively."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or below ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}.")


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder, and rename it to ``path`` if the block succeeds.

    Readers never see partial output. As with Structured Streaming checkpoints, this requires a
    file system with atomic rename.
    """
    fs, target_path = _resolve_hadoop_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    staging_path = f"{target_path.getParent().toString()}/draft-{uuid.uuid4().hex}"
    yield staging_path
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, staging_path)[1], target_path
    ):
        raise OSError(f"Could not publish {staging_path} as {path}.")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
