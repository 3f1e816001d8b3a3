"""Hourly schedule optimization over a price outlook, and plan audits against the same constraints."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampyard.functions import charging
from ampyard.functions.charging import BATTERY_KWH, HOUR_KWH
from ampyard.functions.prices import SLOT_KWH, energy_cost_eur
from ampyard.functions.values import (
    array_sum,
    clip_lower,
    ceil_int,
    case_when,
    fill,
    empty_slot_array,
)
from ampyard.operators.board import with_current_slot
from ampyard.operators.hour_patterns import (
    PatternSolver,
    ChargingRequirement,
    solve_min_cost_mix,
    get_charging_hours,
)
from ampyard.operators.primitives.folds import (
    ColumnBatch,
    from_records,
    fold_sorted,
    collect_stages,
)
from ampyard.operators.primitives.keyed import with_row_number, union_all
from ampyard.operators.reservations import get_planned_slots
from ampyard.sources.storage import materialize

# Defaults for a missing price (high enough to be a last resort) and a missing shared capacity.
UNKNOWN_PRICE = 999.0
DEFAULT_CAPACITY = 5
FALLBACK_HOURS = 4

_REQUIREMENT_COLUMNS = ["hours_needed", "sessions", "at_once"]
_DEMAND_KEYS = ["fleet_id", *_REQUIREMENT_COLUMNS, "feasible"]


def clean_outlooks(price_outlooks: DataFrame) -> DataFrame:
    """Return each fleet's ``capacity`` and ``prices`` from ``current_idx`` on, replacing missing or negative values."""
    upcoming_prices = F.slice("prices", F.col("current_idx") + 1, F.size("prices"))
    prices = F.transform(
        upcoming_prices,
        lambda price: clip_lower(
            fill(F.nanvl(price, F.lit(UNKNOWN_PRICE)), UNKNOWN_PRICE), 0.0
        ),
    )
    capacity = case_when(
        (F.col("station_capacity") > 0, F.col("station_capacity")),
        otherwise=DEFAULT_CAPACITY,
    )
    return price_outlooks.select(
        "fleet_id", "current_idx", prices.alias("prices"), capacity.alias("capacity")
    )


def _with_targets(car_states: DataFrame) -> DataFrame:
    """Return cars with non-null battery readings, with their target SoC and the ``hours_needed`` to reach it."""
    soc = F.col("current_soc")
    kwh = F.col("current_battery_kwh")
    target_soc = charging.HOURLY_TARGET_SOC(soc)
    return car_states.filter(soc.isNotNull() & kwh.isNotNull()).select(
        "fleet_id",
        "car_id",
        kwh.alias("kwh"),
        charging.is_emergency(soc).alias("emergency"),
        charging.sessions_left(F.col("sessions_used")).alias("sessions"),
        target_soc.alias("target_soc"),
        ceil_int(clip_lower(target_soc * BATTERY_KWH - kwh, 0.0) / HOUR_KWH).alias(
            "hours_needed"
        ),
    )


def _reaches_target(kwh: Column) -> Column:
    return kwh >= F.col("target_soc") * BATTERY_KWH


def _schedule_columns(offsets: Column) -> list[Column]:
    """Build ``hours`` and ``cost_eur`` from offsets into ``prices``. Null ``offsets`` means no schedule."""
    hours = F.transform(offsets, lambda offset: offset + F.col("current_idx"))
    cost = energy_cost_eur(
        array_sum(F.transform(offsets, lambda offset: F.get("prices", offset))),
        HOUR_KWH,
    )
    return [fill(hours, empty_slot_array()).alias("hours"), cost.alias("cost_eur")]


def _fallback_offsets() -> Column:
    return F.slice(F.sequence(F.lit(0), F.lit(FALLBACK_HOURS - 1)), 1, F.size("prices"))


def compute_lower_bounds(car_states: DataFrame, outlooks: DataFrame) -> DataFrame:
    """Select the cheapest hours that charge each car to its target, ignoring all other constraints."""
    indexed_prices = F.transform(
        "prices",
        lambda price, offset: F.struct(price.alias("price"), offset.alias("offset")),
    )
    ranked = outlooks.withColumn("by_price", F.sort_array(indexed_prices)["offset"])
    feasible = F.col("hours_needed") <= F.size("prices")
    offsets = F.when(
        feasible, F.sort_array(F.slice("by_price", 1, F.col("hours_needed")))
    )
    return (
        _with_targets(car_states)
        .join(ranked, "fleet_id")
        .select(
            "fleet_id",
            "car_id",
            "target_soc",
            "hours_needed",
            feasible.alias("feasible"),
            *_schedule_columns(offsets),
        )
    )


def build_fallback_schedule(car_states: DataFrame, outlooks: DataFrame) -> DataFrame:
    """Schedule emergency cars for the next ``FALLBACK_HOURS`` of the outlook, ignoring prices and constraints."""
    offset = F.col("offset")
    return (
        _with_targets(car_states)
        .filter("emergency")
        .join(outlooks, "fleet_id")
        .withColumn("offset", F.explode(_fallback_offsets()))
        .select(
            "fleet_id",
            "car_id",
            (F.col("current_idx") + offset).alias("hour_idx"),
            F.lit(charging.CHARGER_KW).alias("power_kw"),
            F.get("prices", offset).alias("price"),
        )
    )


def _needs(car_states: DataFrame, outlooks: DataFrame) -> DataFrame:
    """Compute each car's ``ChargingRequirement`` and whether it is ``feasible``, ignoring shared capacity.

    ``obstacle`` gives the reason a car is infeasible. Prices are non-negative, so a minimum-cost schedule
    uses the fewest hours that satisfy the constraints.
    """

    def kwh_after(hours: Column) -> Column:
        return F.col("kwh") + HOUR_KWH * hours

    estimate = F.col("hours_needed")
    must_start_now = F.col("emergency") & (F.col("horizon") > 0)
    # The estimate comes from a division, which may round differently from the sum at a boundary.
    min_hours = case_when(
        *[
            (_reaches_target(kwh_after(hours)), hours)
            for hours in (estimate - 1, estimate)
        ],
        otherwise=estimate + 1,
    )
    hours = F.col("hours_needed")
    infeasible_reason = case_when(
        (kwh_after(hours) > BATTERY_KWH, "battery_would_overfill"),
        (hours > F.col("horizon"), "outlook_too_short"),
        ((hours > 0) & (F.col("sessions") == 0), "no_session_left"),
        otherwise=None,
    )
    sessions = F.least("sessions", hours, F.lit(charging.SESSIONS_PER_DAY))
    return (
        _with_targets(car_states)
        .join(
            outlooks.select("fleet_id", F.size("prices").alias("horizon")), "fleet_id"
        )
        .withColumns(
            {
                "at_once": must_start_now,
                "hours_needed": F.greatest(min_hours, must_start_now.cast("int")),
            }
        )
        .withColumns(
            {
                "feasible": infeasible_reason.isNull(),
                "obstacle": infeasible_reason,
                "sessions": sessions,
            }
        )
        .select("fleet_id", "car_id", *_REQUIREMENT_COLUMNS, "feasible", "obstacle")
    )


def _extract_requirements(batch: ColumnBatch) -> list[ChargingRequirement]:
    return [
        ChargingRequirement(*values)
        for values in zip(*[batch[name].tolist() for name in _REQUIREMENT_COLUMNS])
    ]


def optimize_car_schedules(car_states: DataFrame, outlooks: DataFrame) -> DataFrame:
    """Find each car's cheapest schedule under its own constraints, solving once per fleet and requirement."""
    cars = _needs(car_states, outlooks)
    scheduled = cars.join(
        _build_independent_schedules(_aggregate_demand(cars, outlooks)),
        _DEMAND_KEYS,
        "left",
    ).join(outlooks, "fleet_id")
    return scheduled.select(
        "fleet_id", "car_id", "feasible", *_schedule_columns(F.col("offsets"))
    )


def _aggregate_demand(cars: DataFrame, outlooks: DataFrame) -> DataFrame:
    """Count ``cars`` by fleet, requirement and feasibility, and join each fleet's price outlook."""
    return (
        cars.groupBy(*_DEMAND_KEYS)
        .agg(F.count("*").alias("cars"))
        .join(outlooks, "fleet_id")
    )


def _build_independent_schedules(demand: DataFrame) -> DataFrame:
    schema = """fleet_id bigint, hours_needed int, sessions int, at_once boolean, feasible boolean,
        cars bigint, offsets array<int>"""
    return fold_sorted(
        demand.filter("feasible"),
        ["fleet_id"],
        ["feasible"],
        _solve_independently,
        schema,
    )


def _solve_independently(slices: Iterator[ColumnBatch]) -> Iterator[ColumnBatch]:
    for batch in slices:
        requirements = _extract_requirements(batch)
        solver = PatternSolver(batch["prices"][0], max(requirements).hours)
        yield batch | from_records(
            [
                {"offsets": get_charging_hours(solver.pattern(req))}
                for req in requirements
            ]
        )


def optimize_fleet_schedules(
    car_states: DataFrame, outlooks: DataFrame, all_or_nothing: bool = False
) -> DataFrame:
    """Find each fleet's cheapest joint schedule under per-car and shared capacity constraints, one row per car.

    If the independently optimized schedules fit within capacity, they are used as is. Only the remaining
    fleets run the joint solver, which finds a proven optimum.

    Whole hours rarely fill a battery exactly, so most fleets have individually infeasible cars. These are
    excluded from the joint schedule, and fallback hours for any emergencies among them are deducted from
    the shared capacity first. With ``all_or_nothing``, one such car makes its whole fleet infeasible.

    ``fleet_status`` is ``optimal``, ``partial`` (optimal for the cars that were not excluded) or
    ``infeasible``. ``source`` is ``joint`` for the joint schedule, ``fallback`` for the emergency fallback
    or ``none`` for an unscheduled car. For the last two, ``reason`` gives the cause.
    """
    cars = materialize(_needs(car_states, outlooks))
    incomplete_fleets = (
        cars.filter("NOT feasible")
        .select("fleet_id", F.lit(True).alias("incomplete"))
        .distinct()
    )
    demand = _aggregate_demand(
        (
            cars.join(incomplete_fleets, "fleet_id", "left_anti")
            if all_or_nothing
            else cars
        ),
        outlooks,
    )
    independent_schedules = materialize(_build_independent_schedules(demand))
    fallback_schedules = demand.filter("at_once AND NOT feasible").withColumn(
        "offsets", _fallback_offsets()
    )
    congested_hours = (
        union_all(independent_schedules, fallback_schedules)
        .select("fleet_id", "cars", F.explode("offsets").alias("offset"))
        .groupBy("fleet_id", "offset")
        .agg(F.sum("cars").alias("load"))
        .join(outlooks, "fleet_id")
        .filter("load > capacity")
    )
    schema = """fleet_id bigint, hours_needed int, sessions int, at_once boolean, first_place bigint,
        cars bigint, offsets array<int>, overloaded boolean"""
    congested_demand = demand.join(congested_hours, "fleet_id", "left_semi")
    joint_schedules = fold_sorted(
        congested_demand,
        ["fleet_id"],
        ["capacity", *_REQUIREMENT_COLUMNS],
        _solve_jointly,
        schema,
        heavy=True,
    )
    uncongested_schedules = independent_schedules.join(
        congested_hours, "fleet_id", "left_anti"
    ).withColumn("first_place", F.lit(1))
    allocations = materialize(
        union_all(joint_schedules, uncongested_schedules.drop("feasible"))
    )

    assignments = (
        with_row_number(
            cars.filter("feasible"),
            ["fleet_id", *_REQUIREMENT_COLUMNS],
            ["car_id"],
            "place",
        )
        .join(allocations, ["fleet_id", *_REQUIREMENT_COLUMNS])
        .filter("place >= first_place AND place < first_place + cars")
    )
    overloaded_fleets = allocations.filter("overloaded").select(
        "fleet_id", "overloaded"
    )
    fleets = outlooks.join(overloaded_fleets, "fleet_id", "left").join(
        incomplete_fleets, "fleet_id", "left"
    )
    is_assigned = F.col("offsets").isNotNull()
    must_start_now = F.col("at_once")
    status = case_when(
        (F.col("overloaded"), "infeasible"),
        (F.col("incomplete"), "infeasible" if all_or_nothing else "partial"),
        otherwise="optimal",
    )
    fleet_reason = case_when(
        (F.col("overloaded"), "too_few_chargers"), otherwise="another_car_infeasible"
    )
    return (
        cars.join(assignments.select("car_id", "offsets"), "car_id", "left")
        .join(fleets, "fleet_id")
        .select(
            "fleet_id",
            "car_id",
            status.alias("fleet_status"),
            case_when(
                (is_assigned, "joint"), (must_start_now, "fallback"), otherwise="none"
            ).alias("source"),
            F.when(~is_assigned, F.coalesce("obstacle", fleet_reason)).alias("reason"),
            *_schedule_columns(
                case_when(
                    (is_assigned, F.col("offsets")),
                    (must_start_now, _fallback_offsets()),
                    otherwise=empty_slot_array(),
                )
            ),
        )
    )


def _solve_jointly(slices: Iterator[ColumnBatch]) -> Iterator[ColumnBatch]:
    """Yield a fleet's overload flag and, if solvable, the hours for each range of car ranks per requirement."""
    for capacity, batch in collect_stages(slices, "capacity"):
        prices, feasible = batch["prices"][0], batch["feasible"]
        free_capacity = np.full(len(prices), capacity)
        free_capacity[:FALLBACK_HOURS] -= batch["cars"][
            batch["at_once"] & ~feasible
        ].sum()
        demand = {
            req: count
            for req, count, is_feasible in zip(
                _extract_requirements(batch), batch["cars"], feasible
            )
            if is_feasible
        }
        solution = (
            solve_min_cost_mix(prices, free_capacity, demand)
            if free_capacity.min(initial=0) >= 0
            else None
        )

        results = [{"overloaded": solution is None}]
        assigned_counts = Counter()
        for (req, pattern), count in sorted((solution or {}).items()):
            allocation = {
                "first_place": assigned_counts[req] + 1,
                "cars": count,
                "offsets": get_charging_hours(pattern),
            }
            results.append(dict(zip(_REQUIREMENT_COLUMNS, req)) | allocation)
            assigned_counts[req] += count
        yield from_records(results)


def audit_plans(
    fleets: DataFrame, car_states: DataFrame, car_plans: DataFrame, stations: DataFrame
) -> DataFrame:
    """Validate each plan's remaining slots against target, battery, session, emergency and capacity constraints."""
    overloaded_slots = (
        get_planned_slots(car_plans)
        .groupBy("station_id", "slot_idx")
        .count()
        .join(stations.select("station_id", "capacity"), "station_id", "left")
        .filter(F.col("count") > fill(F.col("capacity"), 0))
        .groupBy("station_id")
        .agg(F.collect_list("slot_idx").alias("overloaded"))
    )
    slots = F.col("slots")
    end_kwh = F.col("kwh") + SLOT_KWH * F.size(slots)
    sessions = charging.session_count(slots)
    audited = (
        with_current_slot(_with_targets(car_states), fleets)
        .join(car_plans, "car_id")
        .join(overloaded_slots, "station_id", "left")
        .withColumn(
            "slots",
            F.filter("reserved_slots", lambda slot: slot >= F.col("interval_idx")),
        )
        .select(
            "fleet_id",
            "car_id",
            end_kwh.alias("end_kwh"),
            _reaches_target(end_kwh).alias("target_met"),
            (end_kwh <= BATTERY_KWH).alias("battery_ok"),
            sessions.alias("sessions"),
            (sessions <= F.col("sessions")).alias("sessions_ok"),
            (
                ~F.col("emergency") | F.array_contains(slots, F.col("interval_idx"))
            ).alias("emergency_ok"),
            F.size(
                F.array_intersect(slots, fill(F.col("overloaded"), empty_slot_array()))
            ).alias("overloaded_slots"),
        )
    )
    return audited.withColumn(
        "passed",
        F.expr(
            "target_met AND battery_ok AND sessions_ok AND emergency_ok AND overloaded_slots = 0"
        ),
    )
