"""Command constants, and the labels and bands used in reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ampyard.functions.policy import COST_RULE_GROUP, LEARNING_GROUP
from ampyard.functions.values import Bands, case_when, fill

SET_TARGET = "SET_TARGET"
START = "START_CHARGING"
STOP = "STOP_CHARGING"

# ID prefixes of the two cars in an experiment's matched pair.
ID_PREFIX = {COST_RULE_GROUP: "h_car_", LEARNING_GROUP: "a_car_"}

# Display bands for state of charge and charger occupancy.
SOC_BAND = Bands({0.15: "critical", 0.4: "low", 0.75: "good"}, beyond="high")
OCCUPANCY_BAND = Bands(
    {0.0: "empty", 0.4: "low", 0.8: "mid"}, beyond="high", inclusive=True
)


def has_car_id() -> Column:
    """Return a predicate for rows whose ``car_id`` is neither null nor empty."""
    return F.col("car_id") != ""


def is_start() -> Column:
    """Return a predicate for commands that start charging."""
    return F.col("action") == START


def is_start_or_stop() -> Column:
    """Return a predicate for commands that start or stop charging."""
    return F.col("action").isin(START, STOP)


def contains_ignore_case(reason: Column, pattern: str) -> Column:
    """Return whether a free-text reason contains a pattern, ignoring case."""
    return fill(reason.rlike(f"(?i){pattern}"), False)


def decision_label(action: Column, reason: Column) -> Column:
    """Map a command's action and reason to a decision label."""
    return case_when(
        ((action == START) & contains_ignore_case(reason, "emergency"), "EMERGENCY"),
        (action == START, "CHARGING"),
        (action == SET_TARGET, "TRANSIT"),
        ((action == STOP) & contains_ignore_case(reason, "transit"), "TRANSIT"),
        ((action == STOP) & contains_ignore_case(reason, "full"), "DEFERRED_FULL"),
        ((action == STOP) & contains_ignore_case(reason, "price"), "DEFERRED_PRICE"),
        otherwise="IDLE",
    )


def policy_of_group(car_group: Column) -> Column:
    """Map a car group to its controller policy. All groups except the learning group use the cost rule."""
    return case_when(
        (car_group == LEARNING_GROUP, LEARNING_GROUP), otherwise=COST_RULE_GROUP
    )


def policy_of_id(car_id: Column) -> Column:
    """Derive the policy from a car's ID prefix; null for cars outside the experiment."""
    cases = [
        (car_id.startswith(prefix), policy) for policy, prefix in ID_PREFIX.items()
    ]
    return case_when(*cases, otherwise=None)


def price_band(price: Column, base_price: Column) -> Column:
    """Classify a price as ``low``, ``mid`` or ``high`` relative to the station's base price."""
    return case_when(
        (price > base_price * 1.4, "high"),
        (price <= base_price * 1.05, "low"),
        otherwise="mid",
    )


def station_label(station_id: Column) -> Column:
    """Return a short station label for charts, e.g. ``A`` for ``station_a``."""
    return F.upper(F.replace(station_id, F.lit("station_")))


def format_signed(delta: Column, decimals: int, unit: str = "") -> Column:
    """Format a difference with an explicit sign."""
    sign = case_when((delta < 0, "\N{MINUS SIGN}"), otherwise="+")
    return F.concat(sign, F.format_string(f"%.{decimals}f", F.abs(delta)), F.lit(unit))


def code_to_name(code: Column, names: Sequence[str]) -> Column:
    """Look up the name at the zero-based index ``code``."""
    return F.get(F.lit(list(names)), code)


def pair_number(car_id: Column) -> Column:
    """Extract the matched-pair number from a car ID; an empty string for cars outside the experiment."""
    return F.regexp_extract(
        car_id, rf"^(?:{'|'.join(ID_PREFIX.values())})([0-9]+)\z", 1
    )
