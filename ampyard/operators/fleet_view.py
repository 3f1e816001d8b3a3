"""Current fleet snapshot: the latest report and command per car, and the dashboard panels derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampyard.functions import labels, travel
from ampyard.functions.clock import int_div
from ampyard.functions.labels import (
    OCCUPANCY_BAND,
    SOC_BAND,
    has_car_id,
    is_start_or_stop,
    policy_of_id,
)
from ampyard.functions.policy import POLICIES
from ampyard.functions.values import case_when, fill, empty_slot_array, ratio_or_zero
from ampyard.operators.primitives.keyed import (
    latest_value,
    latest_non_null,
    get_latest_rows,
    with_row_number,
)
from ampyard.operators.primitives.spatial import to_sites

# SoC shown on the map when a car's report has none.
DEFAULT_MAP_SOC = 0.5

_CAR_KEY = ["fleet_id", "car_id"]


def get_latest_reports(telemetry: DataFrame) -> DataFrame:
    """Return the latest report per car by arrival order. Columns not used downstream are pruned."""
    value_cols = [name for name in telemetry.columns if name not in _CAR_KEY]
    return get_latest_rows(telemetry.filter(has_car_id()), _CAR_KEY, *value_cols)


def car_assignments(charging_commands: DataFrame) -> DataFrame:
    """Return each car's last known station, reserved slots and the decision behind its latest command.

    ``first_seq`` identifies the first command that assigned the car to any station.
    """
    return charging_commands.groupBy(*_CAR_KEY).agg(
        latest_non_null("station_id").alias("station_id"),
        fill(
            latest_value("reserved_slots", is_start_or_stop()), empty_slot_array()
        ).alias("reserved_slots"),
        F.max("seq").alias("last_seq"),
        latest_value("reason").alias("reason"),
        labels.decision_label(latest_value("action"), latest_value("reason")).alias(
            "decision"
        ),
        F.min(F.when(F.col("station_id").isNotNull(), F.col("seq"))).alias("first_seq"),
    )


def car_points(reports: DataFrame) -> DataFrame:
    """Convert the output of ``get_latest_reports`` to points for the fleet map."""
    soc = fill(F.col("current_soc"), DEFAULT_MAP_SOC)
    policy = fill(policy_of_id(F.col("car_id")), "other").alias("policy")
    return reports.select(
        *_CAR_KEY,
        policy,
        "seq",
        "ts",
        soc.alias("soc"),
        SOC_BAND(soc).alias("soc_band"),
        *travel.position_columns(),
        "plugged_in",
        "in_transit",
    ).fillna(False, ["plugged_in", "in_transit"])


def station_points(stations: DataFrame, price_updates: DataFrame) -> DataFrame:
    """Return stations as points for the fleet map, with their last known price and metered occupancy."""
    latest_readings = price_updates.groupBy("station_id").agg(
        latest_non_null("current_price").alias("price"),
        latest_non_null("active_chargers").alias("active_chargers"),
    )
    price = F.coalesce("price", "base_price")
    active_chargers = fill(F.col("active_chargers"), 0)
    return stations.join(latest_readings, "station_id", "left").select(
        "fleet_id",
        "station_id",
        "station_name",
        "x",
        "y",
        "capacity",
        price.alias("price"),
        labels.price_band(price, F.col("base_price")).alias("price_band"),
        active_chargers.alias("active_chargers"),
        OCCUPANCY_BAND(ratio_or_zero(active_chargers, F.col("capacity"))).alias(
            "occupancy_band"
        ),
    )


def map_segments(
    reports: DataFrame, assignments: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build fleet map segments from plugged-in cars to their station and from in-transit cars to their target."""

    def build_segment(
        kind: str, condition: Column, station_id: Column, dest_prefix: str
    ) -> Column:
        endpoints = [
            travel.coordinate_or_default(F.col(axis)).alias(f"from_{axis}")
            for axis in "xy"
        ]
        endpoints += [
            F.col(f"{dest_prefix}_{axis}").alias(f"to_{axis}") for axis in "xy"
        ]
        return F.when(
            condition,
            F.struct(
                F.lit(kind).alias("kind"), station_id.alias("station_id"), *endpoints
            ),
        )

    positions = to_sites(stations).select("station_id", "station_x", "station_y")
    assigned_stations = assignments.select(*_CAR_KEY, "station_id").join(
        positions, "station_id"
    )
    segments = F.array(
        build_segment(
            "charging",
            F.col("plugged_in") & F.col("station_id").isNotNull(),
            F.col("station_id"),
            "station",
        ),
        build_segment(
            "transit",
            F.col("in_transit") & F.col("target_x").isNotNull(),
            F.lit(None).cast("string"),
            "target",
        ),
    )
    return reports.join(assigned_stations, _CAR_KEY, "left").select(
        *_CAR_KEY, F.inline(F.array_compact(segments))
    )


def fleet_status(reports: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per reporting car with its charge level, latest decision and assigned station."""
    return (
        reports.join(assignments, _CAR_KEY, "left")
        .fillna(
            {
                "current_soc": 0.0,
                "current_battery_kwh": 0.0,
                "plugged_in": False,
                "decision": "IDLE",
            }
        )
        .select(
            *_CAR_KEY,
            F.col("current_soc").alias("soc"),
            SOC_BAND(F.col("current_soc")).alias("soc_band"),
            F.col("current_battery_kwh").alias("battery_kwh"),
            "plugged_in",
            "decision",
            "reason",
            "station_id",
        )
    )


def summarize_fleet_status(status: DataFrame) -> DataFrame:
    """Aggregate the output of ``fleet_status`` by fleet, SoC band and decision."""
    return status.groupBy("fleet_id", "soc_band", "decision").agg(
        F.count("*").alias("cars"),
        F.count_if("plugged_in").alias("plugged_cars"),
        F.sum("battery_kwh").alias("stored_kwh"),
    )


def get_plugged_in_cars(reports: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the plugged-in cars under either policy, each with its last known station."""
    soc = fill(F.col("current_soc"), 0.0).alias("soc")
    plugged_in_cars = reports.filter("plugged_in").select(
        *_CAR_KEY, policy_of_id(F.col("car_id")).alias("policy"), soc
    )
    return (
        plugged_in_cars.join(
            assignments.select(*_CAR_KEY, "station_id", "first_seq"), _CAR_KEY
        )
        .drop("fleet_id")
        .dropna()
    )


def _explode_policies(stations: DataFrame) -> DataFrame:
    return stations.withColumn("policy", F.explode(F.lit(list(POLICIES))))


def build_station_cards(points: DataFrame, plugged_in_cars: DataFrame) -> DataFrame:
    """Return the price, plugged-in car count and occupancy per policy for each ``station_points`` row."""
    car_count = fill(F.col("count"), 0)
    capacity = F.col("capacity")
    return (
        _explode_policies(points)
        .join(
            plugged_in_cars.groupBy("station_id", "policy").count(),
            ["station_id", "policy"],
            "left",
        )
        .select(
            "fleet_id",
            "station_id",
            "policy",
            "price",
            "price_band",
            car_count.alias("plugged_cars"),
            case_when((capacity > 0, int_div(100 * car_count, capacity)), otherwise=0)
            .cast("int")
            .alias("used_pct"),
            OCCUPANCY_BAND(ratio_or_zero(car_count, capacity)).alias("occupancy_band"),
        )
    )


def charger_slots(stations: DataFrame, plugged_in_cars: DataFrame) -> DataFrame:
    """Return one row per charger and policy, allocating cars in order of their first station assignment."""
    partition_cols = ["station_id", "policy"]
    chargers = _explode_policies(stations.filter("capacity > 0")).withColumn(
        "charger_no", F.explode(F.sequence(F.lit(1), "capacity"))
    )
    ranked_cars = with_row_number(
        plugged_in_cars, partition_cols, ["first_seq"], "charger_no"
    )
    return chargers.join(ranked_cars, [*partition_cols, "charger_no"], "left").select(
        "fleet_id", *partition_cols, "charger_no", "car_id", "soc"
    )
