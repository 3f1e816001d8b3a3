"""Jobs that report on car locations, status and behaviour over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ampyard.operators import fleet_view, metrics, vehicles
from ampyard.sources.storage import materialize
from ampyard.sources.tables import read_table, read_tables


def _load_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_view.get_latest_reports(read_table(spark, data_dir, "telemetry"))


def _load_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_view.car_assignments(read_table(spark, data_dir, "charging_commands"))


def _load_plugged_in_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_view.get_plugged_in_cars(
        _load_latest_reports(spark, data_dir), _load_assignments(spark, data_dir)
    )


def car_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's latest report and charge band as points for the fleet map.

    The latest report is chosen by arrival order, not event time. Missing values use the map's defaults
    and are never forward-filled from older reports.
    """
    return fleet_view.car_points(_load_latest_reports(spark, data_dir))


def car_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's last known station, reserved slots and decision from the command log.

    ``decision`` classifies the latest command as EMERGENCY, CHARGING, TRANSIT, DEFERRED_FULL,
    DEFERRED_PRICE or IDLE.
    """
    return _load_assignments(spark, data_dir).drop("first_seq")


def map_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every station, with its live price and metered usage, as points for the fleet map."""
    return fleet_view.station_points(
        *read_tables(spark, data_dir, "stations", "price_updates")
    )


def map_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build line segments for the fleet map, connecting cars to their station or target.

    A plugged-in car produces a ``charging`` segment to its last known station, and a travelling car a
    ``transit`` segment to its target. A car may produce both or neither.
    """
    stations = read_table(spark, data_dir, "stations")
    return fleet_view.map_segments(
        _load_latest_reports(spark, data_dir),
        _load_assignments(spark, data_dir),
        stations,
    )


def fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every reporting car with its charge band, latest decision and station."""
    return fleet_view.fleet_status(
        _load_latest_reports(spark, data_dir), _load_assignments(spark, data_dir)
    )


def fleet_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fleet's total and plugged-in cars by charge band and decision.

    Summarizes ``fleet_status`` to show how many low-battery cars are being denied charging.
    """
    return fleet_view.summarize_fleet_status(fleet_status(spark, data_dir))


def station_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's live price and band, and its plugged-in car count per policy.

    Two rows per station. A car is attributed to the latest station specified in any of its commands.
    ``used_pct`` may exceed 100, since reports lag behind commands.
    """
    return fleet_view.build_station_cards(
        map_stations(spark, data_dir), _load_plugged_in_cars(spark, data_dir)
    )


def charger_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every physical charger per policy, with the car plugged into it, if any.

    One row per station, policy and charger. Cars are assigned to chargers in the order in which they were
    first sent to any station.
    """
    return fleet_view.charger_slots(
        read_table(spark, data_dir, "stations"),
        materialize(_load_plugged_in_cars(spark, data_dir)),
    )


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each car's charging ticks, compute session costs, and flag sessions beyond three per day.

    A stop or a tick without a command ends a session; midnight or a change of station does not. A session
    is attributed to its start date.
    """
    return metrics.build_charging_sessions(
        read_table(spark, data_dir, "charging_commands")
    )


def station_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cars within arrival distance of each station per hour, over the full telemetry log.

    A report matches every station in its fleet within 0.3 km. Cars that are present but not plugged in
    indicate a queue.
    """
    return vehicles.compute_station_proximity(
        *read_tables(spark, data_dir, "telemetry", "stations")
    )


def discharge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each car's discharge rate, adjusted for weekly demand, and forecast its next state of charge.

    ``drain_rate`` is the fraction of battery capacity lost per 15 minutes at normal demand. Cars that
    were never observed driving between two reports are excluded.
    """
    return vehicles.discharge_forecast(read_table(spark, data_dir, "telemetry"))


def soc_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state-of-charge quantiles per fleet, policy and day, to expose the low tail that averages hide.

    The 10th, 50th and 90th percentiles are observed values with a rank error of at most 0.1%. The report
    count is exact.
    """
    return vehicles.compute_soc_quantiles(read_table(spark, data_dir, "telemetry"))
