"""Vehicle transformations: discharge forecasts, station proximity and command-driven state updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampyard.functions import clock
from ampyard.functions.labels import (
    ID_PREFIX,
    SET_TARGET,
    has_car_id,
    is_start,
    is_start_or_stop,
    policy_of_group,
)
from ampyard.functions.travel import ARRIVAL_KM
from ampyard.functions.values import clip_lower, case_when
from ampyard.operators.primitives.keyed import (
    running_max,
    latest_value,
    latest_non_null,
    with_preceding_aggregates,
)
from ampyard.operators.primitives.spatial import to_sites, join_sites_within_radius

QUANTILES = {"soc_p10": 0.1, "soc_p50": 0.5, "soc_p90": 0.9}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Default clock (Monday noon), used until a command sets it.
INITIAL_CLOCK = {"interval_idx": 48, "day_of_week": clock.MONDAY}

_CAR_KEYS = ["fleet_id", "car_id"]


def _filter_valid_readings(telemetry: DataFrame, *required_cols: str) -> DataFrame:
    return telemetry.filter(has_car_id()).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in ("ts", *required_cols))
    )


def _driving_demand(timestamp: Column) -> Column:
    tick = clock.tick_of(timestamp)
    return clock.driving_demand(clock.slot_of(tick), clock.weekday_of(tick))


def discharge_forecast(telemetry: DataFrame) -> DataFrame:
    """Estimate each car's discharge rate and forecast its SoC one tick after its latest report.

    The rate is the SoC loss per 15 minutes at normal demand. It is estimated from legs: pairs of
    consecutive reports, at most 30 minutes apart, in which the car was unplugged and gained no charge.
    Duplicate reports share a timestamp, so they do not form a leg.
    """
    readings = _filter_valid_readings(telemetry, "current_soc").select(
        *_CAR_KEYS, "ts", "seq", "current_soc", "plugged_in"
    )
    report = F.struct("ts", "seq", "current_soc", "plugged_in")
    with_previous = with_preceding_aggregates(
        readings.fillna(False, "plugged_in"),
        _CAR_KEYS,
        ["ts", "seq"],
        before=running_max(report),
    )

    elapsed_slots = (
        clock.delay_micros(F.col("before.ts"), F.col("ts")) / clock.SLOT_MICROS
    )
    soc_drop = F.col("before.current_soc") - F.col("current_soc")
    is_leg = (
        ~F.col("plugged_in")
        & ~F.col("before.plugged_in")
        & (soc_drop >= 0)
        & (elapsed_slots > 0)
        & (elapsed_slots <= 2)
    )
    drain_rate = F.sum(F.when(is_leg, soc_drop)) / F.sum(
        F.when(is_leg, _driving_demand(F.col("ts")) * elapsed_slots)
    )
    car_stats = with_previous.groupBy(*_CAR_KEYS).agg(
        F.count_if(is_leg).alias("legs"),
        drain_rate.alias("drain_rate"),
        F.max(report).alias("last"),
    )
    soc = F.col("last.current_soc")
    demand = _driving_demand(F.col("last.ts"))
    next_soc = case_when(
        (F.col("last.plugged_in"), soc),
        otherwise=clip_lower(soc - F.col("drain_rate") * demand, 0.0),
    )
    return car_stats.filter("legs > 0").select(
        *_CAR_KEYS,
        "legs",
        "drain_rate",
        soc.alias("last_soc"),
        demand.alias("demand"),
        next_soc.alias("next_soc"),
    )


def compute_soc_quantiles(telemetry: DataFrame) -> DataFrame:
    """Compute approximate SoC quantiles per fleet, policy and day, using fixed-accuracy mergeable sketches."""
    group_cols = [
        policy_of_group(F.col("car_group")).alias("policy"),
        F.col("ts").cast("date").alias("report_date"),
    ]
    quantiles = F.percentile_approx(
        "current_soc", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _filter_valid_readings(telemetry, "current_soc")
        .select("seq", "fleet_id", *group_cols, "current_soc")
        .distinct()
        .groupBy("fleet_id", "policy", "report_date")
        .agg(
            F.count("*").alias("reports"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def compute_station_proximity(telemetry: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the reports, cars and plugged-in cars within arrival distance of each station, per hour.

    Reports are pre-aggregated by car, hour and position, so a parked car joins each station once per hour.
    """
    position_keys = [*_CAR_KEYS, "hour_start", "x", "y"]
    hourly_positions = (
        _filter_valid_readings(telemetry, "x", "y")
        .withColumn("hour_start", clock.hour_start(F.col("ts")))
        .groupBy(*position_keys)
        .agg(
            F.count_distinct("seq").alias("reports"),
            F.bool_or("plugged_in").alias("plugged_in"),
        )
    )
    sites = to_sites(stations).select(
        "fleet_id", "station_id", "station_x", "station_y"
    )
    station_hour_keys = ["fleet_id", "station_id", "hour_start"]
    return (
        join_sites_within_radius(hourly_positions, sites, ARRIVAL_KM)
        .groupBy(*station_hour_keys, "car_id")
        .agg(
            F.sum("reports").alias("reports"),
            F.bool_or("plugged_in").alias("plugged_in"),
        )
        .groupBy(*station_hour_keys)
        .agg(
            F.sum("reports").alias("reports"),
            F.count("*").alias("cars"),
            F.count_if("plugged_in").alias("plugged_cars"),
        )
    )


def aggregate_latest_commands(charging_commands: DataFrame) -> DataFrame:
    """Aggregate the commands into the latest value of each state field per car.

    Each field comes from the latest command that sets it, which is equivalent to applying the commands
    in order. The aggregation supports streaming and is unaffected by row order or duplicates.
    """
    has_position = F.col("station_x").isNotNull() & F.col("station_y").isNotNull()
    position = F.struct(F.col("station_x").alias("x"), F.col("station_y").alias("y"))
    sets_target = (F.col("action") == SET_TARGET) & has_position
    return charging_commands.groupBy(*_CAR_KEYS).agg(
        latest_value(
            "new_soc", is_start_or_stop() & F.col("new_soc").isNotNull()
        ).alias("new_soc"),
        latest_value(position, is_start() & has_position).alias("parked"),
        latest_value(F.when(sets_target, position), sets_target | is_start()).alias(
            "target"
        ),
        latest_value(is_start(), is_start_or_stop()).alias("started"),
    )


def apply_commands(car_states: DataFrame, latest_commands: DataFrame) -> DataFrame:
    """Apply the output of ``aggregate_latest_commands`` to the saved car states."""
    return car_states.join(latest_commands, _CAR_KEYS, "left").select(
        *_CAR_KEYS,
        F.coalesce("new_soc", "current_soc").alias("soc"),
        *[F.coalesce(f"parked.{axis}", axis).alias(axis) for axis in "xy"],
        *[F.col(f"target.{axis}").alias(f"target_{axis}") for axis in "xy"],
        F.coalesce("started", "plugged_in", F.lit(False)).alias("charging"),
    )


def get_fleet_clocks(charging_commands: DataFrame) -> DataFrame:
    """Return the latest slot and weekday from each fleet's commands. Supports streaming input."""
    clock_aggs = [latest_non_null(name).alias(name) for name in INITIAL_CLOCK]
    return charging_commands.groupBy("fleet_id").agg(*clock_aggs)


def with_fleet_clock(vehicles: DataFrame, clocks: DataFrame) -> DataFrame:
    """Add each vehicle's slot and weekday from ``get_fleet_clocks``, defaulting to ``INITIAL_CLOCK``."""
    return vehicles.join(clocks, "fleet_id", "left").fillna(INITIAL_CLOCK)


def build_paired_fleet(car_states: DataFrame) -> DataFrame:
    """Build the initial state of a paired experiment, with one unplugged copy of each car per policy.

    Each copy's id is the policy prefix followed by a pair number hashed from the source car's id.
    """
    pair_no = F.conv(F.substring(F.sha2("car_id", 256), 1, 16), 16, 10)
    policy_variants = [
        F.struct(
            F.concat(F.lit(prefix), pair_no).alias("twin_id"),
            F.lit(policy).alias("policy"),
        )
        for policy, prefix in ID_PREFIX.items()
    ]
    overrides = dict.fromkeys(
        ("plugged_in", "managed", "emergency_charging", "was_charging"), F.lit(False)
    )
    overrides |= {
        "car_id": F.col("twin_id"),
        "car_group": F.col("policy"),
        "sessions_used": F.lit(0),
    }
    paired_cars = car_states.select(
        "*", F.col("car_id").alias("source_car_id"), F.inline(F.array(*policy_variants))
    )
    return paired_cars.withColumns(overrides).select(
        *car_states.columns, "source_car_id"
    )
