"""The planning state as a directed graph of cars, stations and slots, represented by node and edge tables.

All joins here are shuffle joins. Spark estimates a table's size from its compressed files, even after it has
been exploded into slots, and would otherwise collect millions of rows on the driver to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampyard.functions.charging import soc_or_default, is_emergency
from ampyard.functions.clock import SLOTS_PER_DAY, all_slots
from ampyard.functions.values import fill
from ampyard.operators.board import explode_board_slots, build_station_boards
from ampyard.operators.primitives.keyed import union_all
from ampyard.operators.reservations import get_planned_slots
from ampyard.operators.routing import car_station_edges


def _slot_node_id() -> Column:
    return F.concat_ws(":slot:", "station_id", "slot_idx")


def build_reservation_edges(
    car_states: DataFrame, stations: DataFrame, car_plans: DataFrame
) -> DataFrame:
    """Return the planned slots, excluding those of unknown cars or stations."""
    plans = car_plans.join(stations.hint("merge"), "station_id", "left_semi")
    return get_planned_slots(plans).join(
        car_states.select("car_id", "fleet_id").hint("merge"), "car_id"
    )


def build_graph_edges(
    car_states: DataFrame, stations: DataFrame, car_plans: DataFrame
) -> DataFrame:
    """Build edges from cars to reachable stations, stations to their slots, and cars to reserved slots."""

    def to_edges(
        df: DataFrame, kind: str, source_col: str, target: Column, *attribute_cols: str
    ) -> DataFrame:
        endpoints = [F.col(source_col).alias("source"), target.alias("target")]
        return df.select(
            "fleet_id", *endpoints, F.lit(kind).alias("kind"), *attribute_cols
        )

    reachable = car_station_edges(car_states, stations)
    return union_all(
        to_edges(
            reachable,
            "can_reach",
            "car_id",
            F.col("station_id"),
            "distance_km",
            "travel_eur",
        ),
        to_edges(
            stations.withColumn("slot_idx", F.explode(all_slots())),
            "has_slot",
            "station_id",
            _slot_node_id(),
        ),
        to_edges(
            build_reservation_edges(car_states, stations, car_plans),
            "reserved",
            "car_id",
            _slot_node_id(),
        ),
    )


def build_graph_nodes(
    car_states: DataFrame,
    stations: DataFrame,
    car_plans: DataFrame,
    bookings: DataFrame,
) -> DataFrame:
    """Build the node table, deriving in- and out-degrees from counts to avoid scanning the edge table."""

    def count_by_keys(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count("*").alias(output_col)).hint("merge")

    def zero_if_null(col_name: str) -> Column:
        return fill(F.col(col_name), 0)

    def build_node_cols(
        node_type: str,
        node_id: Column,
        out_degree: Column | int,
        in_degree: Column | int,
    ) -> list[Column]:
        return [
            F.col("fleet_id"),
            F.lit(node_type).alias("node_type"),
            node_id.alias("node_id"),
            F.lit(out_degree).cast("long").alias("out_degree"),
            F.lit(in_degree).cast("long").alias("in_degree"),
        ]

    reservations = build_reservation_edges(car_states, stations, car_plans)
    car_nodes = (
        car_states.join(
            count_by_keys(stations, "stations", "fleet_id"), "fleet_id", "left"
        )
        .join(count_by_keys(reservations, "slots", "car_id"), "car_id", "left")
        .select(
            *build_node_cols(
                "car",
                F.col("car_id"),
                zero_if_null("stations") + zero_if_null("slots"),
                0,
            ),
            is_emergency(soc_or_default(F.col("current_soc"))).alias("emergency"),
        )
    )
    station_nodes = stations.join(
        count_by_keys(car_states, "cars", "fleet_id"), "fleet_id", "left"
    ).select(
        *build_node_cols(
            "station", F.col("station_id"), SLOTS_PER_DAY, zero_if_null("cars")
        )
    )
    slot_nodes = (
        explode_board_slots(build_station_boards(stations.hint("merge"), bookings))
        .join(
            count_by_keys(reservations, "plans", "station_id", "slot_idx"),
            ["station_id", "slot_idx"],
            "left",
        )
        .select(
            *build_node_cols("slot", _slot_node_id(), 0, 1 + zero_if_null("plans")),
            "reservation_count",
        )
    )
    return union_all(car_nodes, station_nodes, slot_nodes)
