"""Registry of jobs and their reference SQL queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

from ampyard import plans, streaming
from ampyard.plans import (
    board,
    control,
    experiments,
    fleet,
    intake,
    learning,
    pricing,
    routing,
    scheduling,
)
from ampyard.streaming import cars, controller, monitor, stations

Job = Callable[..., DataFrame]

BATCH_JOB_MODULES = (
    control,
    intake,
    board,
    routing,
    pricing,
    learning,
    scheduling,
    experiments,
    fleet,
)
STREAMING_JOB_MODULES = (controller, stations, monitor, cars)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules, keyed by name. Each takes ``(spark, data_dir)``."""
    return {
        name: job
        for module in (*STREAMING_JOB_MODULES, *BATCH_JOB_MODULES)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_query(name: str) -> str:
    """Return the DuckDB query that computes a job's expected result from the input tables."""
    return _find_sql_files()[name].read_text("utf-8")


def get_reference_queries() -> dict[str, str]:
    """Return the reference query of every job that can be expressed in SQL, keyed by job name."""
    return {name: get_reference_query(name) for name in sorted(_find_sql_files())}


@cache
def _find_sql_files() -> dict[str, Traversable]:
    files = [
        file
        for package in (plans, streaming)
        for file in (resources.files(package) / "sql").iterdir()
    ]
    return {file.name.removesuffix(".sql"): file for file in files}
