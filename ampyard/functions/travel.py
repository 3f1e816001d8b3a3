"""Positions, distances and travel costs on a fleet's map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ampyard.functions.values import (
    Value,
    clip_lower,
    clip_upper,
    ceil_int,
    case_when,
    fill,
    sqrt,
)

# Map dimensions and movement parameters.
MAP_KM = 20.0
DEFAULT_COORDINATE_KM = 5.0
ARRIVAL_KM = 0.3
STEP_KM = 0.2
KWH_PER_KM = 0.2


def coordinate_or_default(value: Value) -> Value:
    """Fill a missing x or y coordinate with the default."""
    return fill(value, DEFAULT_COORDINATE_KM)


def position_columns() -> list[Column]:
    """Return a car's ``x`` and ``y`` columns, with nulls replaced by the default coordinate."""
    return [coordinate_or_default(F.col(axis)).alias(axis) for axis in ("x", "y")]


def distance_km(x: Value, y: Value, to_x: Value, to_y: Value) -> Value:
    """Return the Euclidean distance between two positions."""
    dx, dy = x - to_x, y - to_y
    return sqrt(dx * dx + dy * dy)


def station_distance() -> Column:
    """Return the distance from ``x, y`` to ``station_x, station_y`` for each row."""
    return distance_km(F.col("x"), F.col("y"), F.col("station_x"), F.col("station_y"))


def travel_eur(distance: Value, base_price: Value) -> Value:
    """Return the round-trip energy cost at the station's base price."""
    return 2 * KWH_PER_KM * distance * base_price / 1000


def has_arrived(distance: Value) -> Value:
    """Return whether a car is close enough to a station to plug in."""
    return distance <= ARRIVAL_KM


def step_towards(origin: Value, target: Value, distance: Value) -> Value:
    """Advance a coordinate by one tick of driving, snapping to the target if the car has arrived."""
    next_coord = clip_lower(
        clip_upper(origin + (target - origin) / distance * STEP_KM, MAP_KM), 0.0
    )
    return case_when((has_arrived(distance), target), otherwise=next_coord)


def ticks_to_arrive(distance: Value) -> Value:
    """Return the travel time in ticks, including one extra tick for arrival."""
    return case_when(
        (has_arrived(distance), 1),
        otherwise=1 + ceil_int((distance - ARRIVAL_KM) / STEP_KM),
    )
