"""Test business rules at boundary values. Shared rules must agree on columns, arrays and scalars."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from ampyard.functions import charging, clock, labels, policy, prices, travel

# Map each rule name to (rule, cases), where each case is (*args, expected).
SHARED_RULES = {
    "tier_price": (
        prices.tier_price,
        [
            (3, 10, 50.0, 30.0),
            (4, 10, 50.0, 50.0),
            (6, 10, 50.0, 50.0),
            (7, 10, 50.0, 90.0),
            (1, 0, 50.0, 90.0),
        ],
    ),
    "slots_needed": (
        charging.slots_needed,
        [(0.0, 11), (0.149, 8), (0.15, 22), (0.499, 13), (0.5, 0)],
    ),
    "price_limit": (
        lambda soc, was_charging: charging.price_limit(soc, was_charging, 50.0),
        [
            (0.29, False, 125.0),
            (0.3, False, 90.0),
            (0.5, False, 0.0),
            (0.5, True, 30.0),
            (1.01, False, 25.0),
        ],
    ),
    "wants_charge": (
        charging.wants_charge,
        [
            (0.14, 900.0, 1.0, True),
            (0.15, 2.0, 1.0, False),
            (0.4, 9.0, 9.0, True),
            (0.99, 1.0, 9.0, False),
        ],
    ),
    "replan_cause": (
        lambda soc, planned_at, last_slot: charging.replan_cause(
            soc, 40, 0.5, planned_at, last_slot
        ),
        [
            (0.5, 39, -1, "no_plan"),
            (0.375, 24, 39, "soc_drop"),
            (0.5, 24, 39, "periodic"),
            (0.5, 25, 39, "past"),
            (0.5, 25, 40, "keep"),
        ],
    ),
    "priority_bucket": (
        charging.priority_bucket,
        [
            (0.14, False, True, 0),
            (0.49, True, False, 0),
            (0.5, True, True, 1),
            (0.15, False, False, 2),
        ],
    ),
    "ticks_to_arrive": (
        travel.ticks_to_arrive,
        [(0.3, 1), (0.31, 2), (2.0, 10), (5.0, 25), (10.0, 50)],
    ),
    "travel_eur": (travel.travel_eur, [(0.0, 50.0, 0.0), (10.0, 50.0, 0.2)]),
    "trend_level": (
        policy.trend_level,
        [(0, 0.0, 1), (5, 6.0, 1), (5, 6.5, 2), (5, 4.0, 1), (5, 3.5, 0)],
    ),
    "booking_reward": (
        policy.booking_reward,
        [(0.29, 10, 30.0, 50.0, 10.0, 16.6), (0.3, 10, 90.0, 50.0, 0.0, 3.0)],
    ),
    "exploration_rate": (policy.exploration_rate, [(0, 0.8), (1, 0.7976), (693, 0.1)]),
}

COLUMN_RULES = {
    "driving_demand": (
        clock.driving_demand,
        [
            (31, 0, 0.3),
            (32, 0, 1.0),
            (63, 3, 1.0),
            (64, 3, 2.5),
            (79, 3, 2.5),
            (80, 3, 1.0),
        ]
        + [(10, 4, 1.0), (71, 4, 1.0), (72, 4, 0.4), (70, 5, 0.4), (70, 6, 0.7)],
    ),
    "slot_label": (clock.slot_label, [(0, "00:00"), (37, "09:15"), (95, "23:45")]),
    "blended_price": (
        lambda car_count, peak_freq: prices.blended_price(
            car_count, F.lit(10), F.lit(50.0), peak_freq
        )["current_price"],
        [
            (0, None, 30.0),
            (0, 1.0, 54.0),
            (7, 0.5, 78.0),
            (7, 0.6, 104.52),
            (7, 1.0, 117.0),
        ],
    ),
    "effective_price": (
        prices.effective_price,
        [(-4.0, 40.0, -4.0), (0.0, 40.0, 40.0), (0.0, None, 50.0)],
    ),
    "soc_band": (
        labels.SOC_BAND,
        [(0.149, "critical"), (0.15, "low"), (0.4, "good"), (0.75, "high")],
    ),
    "occupancy_band": (
        labels.OCCUPANCY_BAND,
        [(0.0, "empty"), (0.4, "low"), (0.8, "mid"), (0.81, "high")],
    ),
    "decision_label": (
        labels.decision_label,
        [
            ("START_CHARGING", "An Emergency", "EMERGENCY"),
            ("STOP_CHARGING", "full, in_transit", "TRANSIT"),
            ("STOP_CHARGING", "price too high", "DEFERRED_PRICE"),
            ("start_charging", "emergency", "IDLE"),
        ],
    ),
    "session_count": (
        charging.session_count,
        [([4], 1), ([0, 1, 2], 1), ([1, 2, 4, 7, 8], 3)],
    ),
}


@pytest.mark.parametrize("name", SHARED_RULES | COLUMN_RULES)
def test_rule_on_columns(spark, name):
    rule, cases = (SHARED_RULES | COLUMN_RULES)[name]
    results = (
        spark.range(1).select(*[rule(*map(F.lit, case[:-1])) for case in cases]).first()
    )
    assert list(results) == pytest.approx([case[-1] for case in cases])


@pytest.mark.parametrize("name", SHARED_RULES)
def test_rule_on_arrays_and_scalars(name):
    rule, cases = SHARED_RULES[name]
    *arguments, expected = zip(*cases)
    assert rule(*map(np.array, arguments)).tolist() == pytest.approx(list(expected))
    assert [rule(*case[:-1]) for case in cases] == pytest.approx(list(expected))


def test_ticks_are_15_minute_utc_intervals(spark):
    tick = clock.tick_of(F.expr("TIMESTAMP_NTZ '2024-02-29 23:59:59.999999'"))
    columns = [
        clock.tick_start(tick),
        clock.slot_of(tick),
        clock.weekday_of(tick),
        clock.weekday_of(tick + 1),
    ]
    assert tuple(spark.range(1).select(*columns).first()) == (
        datetime(2024, 2, 29, 23, 45),
        95,
        3,
        4,
    )
