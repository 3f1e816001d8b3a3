"""Charging station selection and cost quotes, computed against a fixed snapshot of the booking board."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampyard.functions import charging, travel
from ampyard.functions.labels import policy_of_id
from ampyard.functions.policy import STATION_CHOICES
from ampyard.functions.prices import energy_cost_eur
from ampyard.functions.values import (
    array_sum,
    case_when,
    comparable,
    fill,
    empty_slot_array,
)
from ampyard.operators import board
from ampyard.operators.primitives.keyed import top_n_per_key, tiled_join
from ampyard.operators.primitives.spatial import to_sites, find_top_k_sites
from ampyard.sources.storage import materialize

MAX_URGENT_CARS = 25

SITE_COLUMNS = ["fleet_id", "station_id", "station_x", "station_y", "base_price"]


def _select_car_positions(car_states: DataFrame, *columns: Column | str) -> DataFrame:
    return car_states.select("fleet_id", "car_id", *travel.position_columns(), *columns)


def _travel_cost_eur() -> Column:
    return travel.travel_eur(travel.station_distance(), F.col("base_price"))


def offer_cost(distance: Column) -> Column:
    """Return an offer's total cost, travel plus charging, for a car at the given distance."""
    return travel.travel_eur(distance, F.col("base_price")) + F.col("charge_eur")


def car_station_edges(car_states: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the distance and travel cost from every car to every station in its fleet.

    The result has one row per car-station pair and is for export only. No other operator depends on it.
    """
    edges = tiled_join(
        _select_car_positions(car_states),
        to_sites(stations).select(*SITE_COLUMNS),
        ["fleet_id"],
    )
    metric_cols = [
        travel.station_distance().alias("distance_km"),
        _travel_cost_eur().alias("travel_eur"),
    ]
    return edges.select("fleet_id", "car_id", "station_id", *metric_cols)


def nearest_stations(
    car_states: DataFrame, stations: DataFrame, count: int = STATION_CHOICES
) -> DataFrame:
    """Return each car's nearest stations regardless of availability, ranked from 0 in ``choice``."""
    nearest = find_top_k_sites(
        _select_car_positions(car_states),
        to_sites(stations).select(*SITE_COLUMNS),
        count,
    )
    return nearest.select("fleet_id", "car_id", "choice", "station_id", "distance_km")


def get_available_sites(boards: DataFrame) -> DataFrame:
    """Return the sites whose current slot is not fully booked."""
    return to_sites(boards).filter(board.has_room(F.col("interval_idx")))


def _get_cars_needing_charge(
    fleets: DataFrame, car_states: DataFrame, emergencies: bool
) -> DataFrame:
    soc = F.col("current_soc")
    low_soc_cars = car_states.filter(
        (soc < charging.PLANNING_SOC) & (charging.is_emergency(soc) == emergencies)
    )
    return _select_car_positions(
        low_soc_cars.join(fleets, "fleet_id", "left_semi"),
        charging.slots_needed(soc).alias("slots_needed"),
    )


def _with_quotes(cars: DataFrame, quotes: DataFrame) -> DataFrame:
    joined = cars.select("fleet_id", "car_id", "slots_needed").join(
        quotes, ["fleet_id", "car_id"], "left"
    )
    return joined.withColumn("slots", fill(F.col("slots"), empty_slot_array()))


def find_emergency_routes(
    fleets: DataFrame, car_states: DataFrame, boards: DataFrame
) -> DataFrame:
    """Find the nearest currently available station and its earliest free slots for each emergency car."""
    cars = _get_cars_needing_charge(fleets, car_states, emergencies=True)
    sites = get_available_sites(board.with_current_slot(boards, fleets)).select(
        *SITE_COLUMNS, board.free_slots().alias("free")
    )
    earliest_slots = F.slice("free", 1, F.col("slots_needed")).alias("slots")
    quotes = find_top_k_sites(cars, sites, stations=boards).select(
        "fleet_id", "car_id", "station_id", "distance_km", earliest_slots
    )
    return _with_quotes(cars, quotes)


def find_cheapest_routes(
    fleets: DataFrame, car_states: DataFrame, boards: DataFrame
) -> DataFrame:
    """Find the cheapest complete offer, including travel, for each non-emergency car that needs a charge."""
    cars = _get_cars_needing_charge(fleets, car_states, emergencies=False)
    offers = to_sites(
        board.slot_offers(board.with_current_slot(boards, fleets))
    ).filter("complete")
    sites = offers.select(*SITE_COLUMNS, "slots_needed", "slots", "charge_eur")
    best_offers = find_top_k_sites(
        cars, sites, keys=["fleet_id", "slots_needed"], cost=offer_cost, stations=boards
    )
    cost_cols = [
        _travel_cost_eur().alias("travel_eur"),
        "charge_eur",
        F.col("cost").alias("total_eur"),
    ]
    return _with_quotes(
        cars,
        best_offers.select("fleet_id", "car_id", "station_id", "slots", *cost_cols),
    )


def rank_urgent_cars(
    car_states: DataFrame, car_plans: DataFrame, count: int = MAX_URGENT_CARS
) -> DataFrame:
    """Return the lowest-SoC cars with reserved slots per fleet and policy, ranked from 1 in ``urgency``."""
    soc = charging.soc_or_default(F.col("current_soc")).alias("soc")
    plans = car_plans.select(
        "car_id",
        F.col("station_id").alias("plan_station_id"),
        F.size("reserved_slots").alias("slot_count"),
    )
    planned_cars = (
        _select_car_positions(
            car_states, policy_of_id(F.col("car_id")).alias("policy"), soc
        )
        .filter(F.col("policy").isNotNull())
        .join(plans.filter("slot_count > 0"), "car_id")
    )
    return top_n_per_key(
        planned_cars, ["fleet_id", "policy"], ["soc", "car_id"], count, "urgency"
    )


def routing_matrix(
    fleets: DataFrame, urgent_cars: DataFrame, boards: DataFrame
) -> DataFrame:
    """Price the plans from ``rank_urgent_cars`` at every station, flagging the cheapest and planned stations.

    Stations with no free slots fall back to their base price.
    """
    sites = to_sites(board.with_current_slot(boards, fleets)).select(
        *SITE_COLUMNS, board.free_slots_by_price()["price"].alias("prices")
    )
    slot_count = F.col("slot_count")
    price_sum = case_when(
        (F.size("prices") == 0, slot_count * F.col("base_price")),
        otherwise=array_sum(F.slice("prices", 1, slot_count)),
    )
    costs = (
        tiled_join(materialize(urgent_cars), sites, ["fleet_id"])
        .withColumns(
            {"travel_eur": _travel_cost_eur(), "charge_eur": energy_cost_eur(price_sum)}
        )
        .withColumn("total_eur", F.col("travel_eur") + F.col("charge_eur"))
    )
    best_station_id = F.min(F.struct(comparable(F.col("total_eur")), "station_id"))[
        "station_id"
    ]
    return costs.join(
        costs.groupBy("car_id").agg(best_station_id.alias("best_station_id")), "car_id"
    ).select(
        "fleet_id",
        "policy",
        "urgency",
        "car_id",
        "station_id",
        "travel_eur",
        "charge_eur",
        "total_eur",
        (F.col("station_id") == F.col("best_station_id")).alias("is_best"),
        (F.col("station_id") == F.col("plan_station_id")).alias("is_planned"),
    )


def estimate_arrivals(
    car_states: DataFrame, car_plans: DataFrame, stations: DataFrame
) -> DataFrame:
    """Estimate each car's distance to its planned station, its position at the next tick and its ETA."""
    distance = F.col("distance_km")
    return (
        _select_car_positions(car_states)
        .join(car_plans.select("car_id", "station_id"), "car_id")
        .join(to_sites(stations).drop("fleet_id"), "station_id")
        .withColumn("distance_km", travel.station_distance())
        .select(
            "fleet_id",
            "car_id",
            "station_id",
            distance,
            travel.has_arrived(distance).alias("arrived"),
            travel.step_towards(F.col("x"), F.col("station_x"), distance).alias(
                "next_x"
            ),
            travel.step_towards(F.col("y"), F.col("station_y"), distance).alias(
                "next_y"
            ),
            travel.ticks_to_arrive(distance).alias("eta_ticks"),
        )
    )
