"""Batch jobs for the hourly scheduler, which plans against a price outlook rather than the reservation board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ampyard.operators import scheduling
from ampyard.sources.tables import read_tables


def _load_cars_and_outlooks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    car_states, price_outlooks = read_tables(
        spark, data_dir, "car_states", "price_outlooks"
    )
    return car_states, scheduling.clean_outlooks(price_outlooks)


def fleet_optimal_schedule(
    spark: SparkSession, data_dir: str, all_or_nothing: bool = False
) -> DataFrame:
    """Find each fleet's minimum-cost joint schedule, falling back to emergency charging if infeasible.

    The constraints are charge targets, battery capacity, shared station capacity, three sessions per day
    and immediate emergency charging. See ``operators.scheduling.optimize_fleet_schedules`` for the columns.
    """
    return scheduling.optimize_fleet_schedules(
        *_load_cars_and_outlooks(spark, data_dir), all_or_nothing
    )


def car_optimal_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each car's minimum-cost schedule under its own constraints, ignoring shared charger capacity.

    A schedule is a set of hours, at 11 kWh each, that reaches the car's target within its battery capacity
    and remaining sessions today. Emergency charging starts immediately. ``feasible`` is false if no such
    schedule exists.
    """
    return scheduling.optimize_car_schedules(*_load_cars_and_outlooks(spark, data_dir))


def charge_lower_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lower bound on each car's cost to reach its target, as a baseline for any schedule.

    Uses the cheapest hours in the fleet's price outlook, ignoring session limits, battery capacity and
    other cars.
    """
    return scheduling.compute_lower_bounds(*_load_cars_and_outlooks(spark, data_dir))


def fallback_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fallback schedule, which charges low-battery cars in the next four hours.

    It applies when no joint schedule is feasible, and ignores price and capacity so that no car is stranded.
    Returns one row per car and hour.
    """
    return scheduling.build_fallback_schedule(*_load_cars_and_outlooks(spark, data_dir))


def schedule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved plan against the target, battery, capacity, session and emergency constraints.

    These are the hourly scheduler's constraints, which the slot planner does not enforce. Only current and
    future slots are checked. ``passed`` is true if all five checks pass.
    """
    return scheduling.audit_plans(
        *read_tables(spark, data_dir, "fleets", "car_states", "car_plans", "stations")
    )
