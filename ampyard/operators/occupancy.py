"""Station occupancy derived from the command log.

A start adds a car to a station without removing it from any other. A stop removes it from all stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampyard.functions.labels import STOP, is_start
from ampyard.functions.values import fill

EVENT_COLUMNS = ["seq", "fleet_id", "car_id", "station_id"]
_CAR_KEYS = ["fleet_id", "car_id"]


def get_occupancy_events(charging_commands: DataFrame) -> DataFrame:
    """Return the events that affect occupancy: starts with their ``station_id``, and stops with it set to null."""
    events = charging_commands.filter(
        (F.col("action") == STOP) | (is_start() & F.col("station_id").isNotNull())
    )
    return events.withColumn(
        "station_id", F.when(is_start(), F.col("station_id"))
    ).select(*EVENT_COLUMNS)


def compact_occupancy_events(events: DataFrame) -> DataFrame:
    """Keep only each car's latest stop and its latest start per station since that stop."""
    latest = events.groupBy(*_CAR_KEYS, "station_id").agg(F.max("seq").alias("seq"))
    stops = latest.filter(F.col("station_id").isNull()).select(
        *_CAR_KEYS, F.col("seq").alias("stop_seq")
    )
    return (
        latest.join(stops, _CAR_KEYS, "left")
        .filter("stop_seq IS NULL OR seq >= stop_seq")
        .select(*EVENT_COLUMNS)
    )


def compute_station_occupancy(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the cars at each station as of the latest event."""
    cars_by_station = (
        compact_occupancy_events(events)
        .dropna()
        .groupBy("station_id")
        .agg(F.collect_list("car_id").alias("car_ids"))
    )
    car_ids = fill(F.sort_array("car_ids"), F.array())
    return stations.join(cars_by_station, "station_id", "left").select(
        "fleet_id",
        "station_id",
        F.size(car_ids).cast("long").alias("active_chargers"),
        car_ids.alias("car_ids"),
        (F.size(car_ids) > F.col("capacity")).alias("over_capacity"),
    )
