"""Batch jobs that quote charging routes. All cars are evaluated against the same reservation board snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ampyard.operators import board, routing
from ampyard.sources.tables import read_table, read_tables


def _load_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    return board.build_station_boards(
        *read_tables(spark, data_dir, "stations", "bookings")
    )


def best_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the station and slots that minimize travel plus charging cost for each car that needs charging.

    Covers cars between 15% and 50% charge. Only stations with enough free slots today are candidates; a
    car without a candidate gets no station and no slots. No bookings are made.
    """
    return routing.find_cheapest_routes(
        *read_tables(spark, data_dir, "fleets", "car_states"),
        _load_boards(spark, data_dir),
    )


def emergency_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each low-battery car to the nearest station with free capacity now, and quote its earliest slots.

    Covers cars below 15% charge, which get enough slots to reach 50% regardless of price. No bookings are
    made.
    """
    return routing.find_emergency_routes(
        *read_tables(spark, data_dir, "fleets", "car_states"),
        _load_boards(spark, data_dir),
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each car's three nearest stations, which are the candidates for a Q-learning car.

    ``choice`` is 0 for the nearest; ties are broken by lowest station id. Closed and fully booked stations
    are included.
    """
    return routing.nearest_stations(
        *read_tables(spark, data_dir, "car_states", "stations")
    )


def car_station_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the distance and travel cost from every car to every station in its fleet.

    The cost is the round-trip energy at the station's base price. The output is a per-fleet cross join of
    cars and stations; ``nearest_stations`` and ``best_station`` do not depend on it.
    """
    return routing.car_station_edges(
        *read_tables(spark, data_dir, "car_states", "stations")
    )


def urgent_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 25 planned cars with the lowest charge per fleet and policy, with their planned stations."""
    urgent_df = routing.rank_urgent_cars(
        *read_tables(spark, data_dir, "car_states", "car_plans")
    )
    return urgent_df.select(
        "fleet_id",
        "policy",
        "urgency",
        "car_id",
        "soc",
        "plan_station_id",
        "slot_count",
    )


def routing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the car-to-station cost matrix for each policy's 25 most urgent planned cars.

    Returns one row per car and station in its fleet. If ``is_best`` and ``is_planned`` differ, either the
    reservation board has changed since planning or the car's policy chose another station.
    """
    urgent_df = routing.rank_urgent_cars(
        *read_tables(spark, data_dir, "car_states", "car_plans")
    )
    return routing.routing_matrix(
        read_table(spark, data_dir, "fleets"), urgent_df, _load_boards(spark, data_dir)
    )


def plan_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each planned car's arrival status, next position and arrival time.

    A car moves 0.2 km per tick and counts as arrived within 0.3 km of its station. A car with a
    reservation is not assigned a charger until it arrives.
    """
    return routing.estimate_arrivals(
        *read_tables(spark, data_dir, "car_states", "car_plans", "stations")
    )
