"""SparkSession defaults and the size thresholds at which operators switch strategy."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

LIMIT_PREFIX = "spark.ampyard."

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by a large fleet, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every tick runs the same few hundred stages. These two settings avoid recompiling their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "ampyard") -> SparkSession.Builder:
    """Return a SparkSession builder with the recommended settings, none of which affect results."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class TaskLimits:
    """Per-key size limits for a single task, configurable via ``spark.ampyard.<name>``.

    When a key exceeds a limit, the operator splits it across multiple tasks; no rows are dropped.

    Attributes:
        window_rows: Maximum rows per key in a running total or row numbering.
        cell_stations: Maximum candidate stations per position in a spatial search.
        tile_side: Maximum rows per side in one tile of a join with quadratic output.
        task_cars: Maximum cars per fleet processed sequentially in one task.
        task_stations: Maximum stations per fleet whose reservation boards are held in one task.
        district_stations: Stations per district in relaxed planning.
        district_cars: Target cars to plan per district in relaxed planning, as far as the stations allow.
        model_links: Maximum distinct transitions per fleet for solving its shared policy in one task.
    """

    window_rows: int = 100_000
    cell_stations: int = 128
    tile_side: int = 1_024
    task_cars: int = 250_000
    task_stations: int = 50_000
    district_stations: int = 256
    district_cars: int = 2_000
    model_links: int = 2_000_000

    @classmethod
    def of(cls, spark: SparkSession) -> TaskLimits:
        """Load the limits from the session config, using defaults for any that are unset."""
        overrides = {
            field.name: spark.conf.get(LIMIT_PREFIX + field.name, None)
            for field in fields(cls)
        }
        return cls(
            **{
                name: int(value)
                for name, value in overrides.items()
                if value is not None
            }
        )
