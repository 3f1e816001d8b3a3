"""Charging rules: replanning triggers, energy demand, price limits and per-tick state transitions."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ampyard.functions.prices import SLOT_KWH
from ampyard.functions.values import (
    Bands,
    Value,
    clip_lower,
    clip_upper,
    ceil_int,
    case_when,
    fill,
)

BATTERY_KWH = 60.0
CHARGER_KW = 11.0

# State of charge (SoC) thresholds for emergency charging, making a reservation and a full battery.
EMERGENCY_SOC = 0.15
PLANNING_SOC = 0.5
FULL_SOC = 0.99

# Reservations: target SoC (-1 for none), energy margin for driving before charging, and replan thresholds.
TARGET_SOC = Bands({EMERGENCY_SOC: 0.5, PLANNING_SOC: 1.0}, beyond=-1.0)
DRIVING_ENERGY_FACTOR = Bands({EMERGENCY_SOC: 1.0}, beyond=1.15)
REPLAN_SOC_DROP = 0.1
REPLAN_AFTER_SLOTS = 16
MAX_SLOTS_NEEDED = 22

# Willingness to pay as a multiple of the base price, plus a hysteresis margin for cars already charging.
PRICE_LIMIT_MULTIPLIER = Bands({0.3: 2.5, PLANNING_SOC: 1.8, 1.01: 0.0}, beyond=0.5)
PRICE_HYSTERESIS = 0.6

# Hourly schedules: target SoC, energy delivered per hour and daily session limit.
HOURLY_TARGET_SOC = Bands({EMERGENCY_SOC: 0.4, 0.4: 0.6, 0.6: 0.8}, beyond=1.0)
HOUR_KWH = CHARGER_KW
SESSIONS_PER_DAY = 3

# Priority buckets, highest priority first.
EMERGENCY, RESERVED, OPPORTUNISTIC = range(3)
BUCKET_NAMES = ("emergency", "reserved", "opportunistic")


def soc_or_default(soc: Value) -> Value:
    """Return the SoC used by the controller, treating a missing reading as a full battery."""
    return fill(soc, 1.0)


def is_emergency(soc: Value) -> Value:
    """Return whether the SoC is low enough that the car must charge regardless of price."""
    return soc < EMERGENCY_SOC


def slots_needed(soc: Value) -> Value:
    """Return the number of charging slots needed to reach the target SoC."""
    required_kwh = (TARGET_SOC(soc) - soc) * BATTERY_KWH * DRIVING_ENERGY_FACTOR(soc)
    return ceil_int(clip_lower(required_kwh, 0.0) / SLOT_KWH)


def _replan_triggers(
    soc: Value, now: Value, planned_soc: Value, planned_at: Value, last_slot: Value
) -> dict[str, Value]:
    return {
        "no_plan": last_slot < 0,
        "soc_drop": planned_soc - soc >= REPLAN_SOC_DROP,
        "periodic": now - planned_at >= REPLAN_AFTER_SLOTS,
        "past": last_slot < now,
    }


def replan_cause(
    soc: Value, now: Value, planned_soc: Value, planned_at: Value, last_slot: Value
) -> Value:
    """Return the first matching replan trigger, or ``keep``. ``last_slot`` is -1 if no slots are reserved."""
    triggers = _replan_triggers(soc, now, planned_soc, planned_at, last_slot)
    return case_when(
        *[(condition, cause) for cause, condition in triggers.items()], otherwise="keep"
    )


def must_replan(
    soc: Value, now: Value, planned_soc: Value, planned_at: Value, last_slot: Value
) -> Value:
    """Return whether any replan trigger applies. See ``replan_cause``."""
    return reduce(
        or_, _replan_triggers(soc, now, planned_soc, planned_at, last_slot).values()
    )


def price_limit(soc: Value, was_charging: Value, base_price: Value) -> Value:
    """Return the maximum price a car accepts. Hysteresis keeps small price changes from toggling charging."""
    hysteresis = case_when((was_charging, PRICE_HYSTERESIS), otherwise=0.0)
    return base_price * PRICE_LIMIT_MULTIPLIER(soc) + base_price * hysteresis


def wants_charge(soc: Value, price: Value, limit: Value) -> Value:
    """Return whether a car is not full and accepts the price. Emergencies ignore the ``price_limit``."""
    return (soc < FULL_SOC) & (is_emergency(soc) | (price <= limit))


def priority_bucket(
    soc: Value, emergency_charging: Value, reserved_now: Value
) -> Value:
    """Return a car's priority bucket. An emergency session keeps its priority until the SoC reaches 50%."""
    is_urgent = is_emergency(soc) | (emergency_charging & (soc < PLANNING_SOC))
    return case_when(
        (is_urgent, EMERGENCY), (reserved_now, RESERVED), otherwise=OPPORTUNISTIC
    )


def prefers_home_station(
    soc: Value, bucket: Value, has_plan: Value, arrived: Value
) -> Value:
    """Return whether a car tries its home station first. Emergencies need a plan but need not have arrived."""
    return (soc < FULL_SOC) & case_when(
        (bucket == EMERGENCY, has_plan), otherwise=arrived
    )


def uses_nearest_charger(bucket: Value, accepts_price: Value) -> Value:
    """Return whether a car uses the nearest available charger at any station."""
    return (bucket == OPPORTUNISTIC) & accepts_price


def outcome_reason(
    soc: Value,
    bucket: Value,
    arrived: Value,
    accepts_price: Value,
    charging: Value,
    at_home: Value,
) -> Value:
    """Return the reason a car is or is not charging in this tick."""
    return case_when(
        (soc >= FULL_SOC, "full"),
        (charging & (bucket == EMERGENCY), "emergency"),
        (charging & (bucket == RESERVED), "reserved"),
        (charging & at_home & arrived, "arrived"),
        (charging, "opportunistic"),
        ((bucket == RESERVED) & ~arrived, "in_transit"),
        ((bucket == OPPORTUNISTIC) & ~accepts_price, "price too high"),
        otherwise="station full",
    )


def next_car_state(
    car: dict[str, Value], bucket: Value, charging: Value
) -> dict[str, Value]:
    """Return a car's battery values and flags after applying its command, keyed by column name.

    The input flags must not be null. The controller owns the battery values (``managed``) from a start
    command until the car is unplugged.
    """
    current_kwh = fill(car["current_battery_kwh"], BATTERY_KWH)
    next_kwh = clip_lower(clip_upper(current_kwh + SLOT_KWH, BATTERY_KWH), current_kwh)
    interrupted = (
        car["plugged_in"]
        & (bucket != OPPORTUNISTIC)
        & (soc_or_default(car["current_soc"]) < FULL_SOC)
    )
    return {
        "current_soc": case_when(
            (charging, next_kwh / BATTERY_KWH), otherwise=car["current_soc"]
        ),
        "current_battery_kwh": case_when(
            (charging, next_kwh), otherwise=car["current_battery_kwh"]
        ),
        "plugged_in": charging,
        "managed": charging | (car["managed"] & ~car["plugged_in"]),
        "emergency_charging": case_when(
            (charging, bucket == EMERGENCY),
            otherwise=car["emergency_charging"] & ~interrupted,
        ),
        "was_charging": charging,
    }


def sessions_left(sessions_used: Column) -> Column:
    """Return the number of charging sessions a car can still start today."""
    return clip_lower(SESSIONS_PER_DAY - fill(sessions_used, 0), 0)


def session_count(slots: Column) -> Column:
    """Count the runs of consecutive slots in an array of distinct slots."""
    return F.size(F.array_except(slots, F.transform(slots, lambda slot: slot + 1)))
