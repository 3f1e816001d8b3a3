"""Worked example: a depot with two stations and two cars, small enough to verify job output by hand."""

import json
from datetime import datetime, timedelta

import pytest

from ampyard import catalog
from tests.support.rows import collect_rows, write_tables

JOBS = catalog.discover_jobs()
H, A = "h_car_1", "a_car_1"
START, STOP = "START_CHARGING", "STOP_CHARGING"


def minutes_after_noon(minutes):
    """Return the timestamp ``minutes`` after noon (slot 48) on Friday, 2024-03-01."""
    return datetime(2024, 3, 1, 12) + timedelta(minutes=minutes)


def table(columns, *rows):
    records = [{"fleet_id": 1} | dict(zip(columns.split(), row)) for row in rows]
    return [{"arrived_at": record.get("ts")} | record for record in records]


def make_raw_message(seq, minutes, topic, **payload):
    return seq, minutes_after_noon(minutes), topic, json.dumps(payload)


STATUS_MESSAGE = {
    "type": "RESERVATION_STATUS",
    "reservation_counts": {"49": 2},
    "projected_prices": list(range(96)),
    "reservation_counts_per_station": {"A": {"49": 2, "50": None}},
    "q_agent_stats": {
        "agent_count": 1,
        "steps": 2,
        "per_car": {A: {"epsilon": 0.75, "steps": 2}},
    },
    "group_metrics": {
        "ai": {"charge_count": 2, "avg_cost_eur": 0.25, "avg_soc": 0.5, "car_count": 4}
    },
}
HOURLY_PROFILE = {"12": {"peak_count": 1, "total_count": 4}}
PRICE_MESSAGE = {
    "type": "DYNAMIC_PRICE",
    "stations": {"A": {"current_price": 44, "hourly_profile": HOURLY_PROFILE}},
}

TABLES = {
    "fleets": table(
        "saved_at interval_idx day_of_week", (minutes_after_noon(0), 48, 4)
    ),
    "stations": table(
        "station_id x y base_price capacity", ("A", 0, 0, 40, 2), ("B", 3, 4, 50, 1)
    ),
    "station_prices": table("station_id price", ("A", 100)),
    "car_states": table(
        "car_id car_group current_soc current_battery_kwh x y managed was_charging",
        (H, "heuristic", 0.1, 6, 3, 4, False, False),
        (A, "ai", 0.4, 24, 0, 0, True, True),
    ),
    "car_plans": table(
        "car_id station_id reserved_slots planned_soc planned_at_idx",
        (H, "A", [47, 49], 0.3, 40),
        (A, "A", [48, 49], 0.4, 47),
    ),
    "bookings": table(
        "station_id slot_idx car_id",
        ("A", 48, A),
        ("A", 49, A),
        ("A", 49, H),
        ("B", 48, H),
    ),
    "price_outlooks": table("prices current_idx", ([50, None, -5, 20], 1)),
    "q_transitions": table(
        "car_id step state action reward next_state",
        (A, 5, [0] * 13, 0, -2, [0] * 13),
        (A, 1, [0] * 13, 0, 10, [0] * 13),
    ),
    "telemetry": table(
        "seq car_id ts current_soc current_battery_kwh x y plugged_in arrived_at",
        (1, H, minutes_after_noon(0), 0.5, 30, 3, 4, False),
        *[(2, H, minutes_after_noon(15), 0.4, 24, 3, 4.2, False)] * 2,
        (3, A, minutes_after_noon(-10), 0.9, 54, 0, 0.1, True, minutes_after_noon(20)),
    ),
    "price_updates": table(
        "seq ts interval_idx station_id current_price active_chargers capacity",
        *[
            (seq, minutes_after_noon(seq), 48, "A", 60 + seq, active, 2)
            for seq, active in enumerate([2, 2, 2, 0, 2], 1)
        ],
        (6, minutes_after_noon(6), 48, "B", 30, 0, 1),
    ),
    "charging_commands": table(
        "seq ts car_id car_group action station_id reason charging_price new_soc reserved_slots",
        (1, minutes_after_noon(0), H, "heuristic", "SET_TARGET", "B"),
        (
            2,
            minutes_after_noon(7),
            H,
            "heuristic",
            START,
            "B",
            "emergency",
            80,
            0.2,
            [48],
        ),
        (3, minutes_after_noon(8), A, "ai", START, "A", "reserved", 40, 0.5, [48, 49]),
        (
            4,
            minutes_after_noon(16),
            H,
            "heuristic",
            STOP,
            None,
            "station full",
            None,
            0.2,
            [],
        ),
        (5, minutes_after_noon(17), A, "ai", START, "A", "reserved", 80, 0.6, [49]),
    ),
    "topic_messages": table(
        "seq arrived_at topic payload",
        make_raw_message(1, 1, "cars_real", id=H, current_soc=0.25),
        make_raw_message(2, 2, "cars_real", current_soc=0.5),
        make_raw_message(
            3,
            3,
            "energy_data",
            interval_idx=63,
            hourly_profile=HOURLY_PROFILE,
            **PRICE_MESSAGE,
        ),
        make_raw_message(
            4,
            4,
            "charging_commands",
            car_id=H,
            action=START,
            station_id="B",
            reason="Emergency",
        ),
        make_raw_message(5, 25, "charging_commands", **STATUS_MESSAGE),
        make_raw_message(6, 26, "energy_data", interval_idx=64, **PRICE_MESSAGE),
    ),
}


@pytest.fixture(scope="module")
def depot(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("depot"), **TABLES)


def test_price_limits_match_charge_bids(spark, awkward_dir):
    cars_df = spark.read.parquet(f"{awkward_dir}/car_states.parquet").drop("fleet_id")
    bids_df = JOBS["charge_bids"](spark, awkward_dir).join(cars_df, "car_id")
    limits_df = JOBS["willingness_table"](spark, awkward_dir).filter(
        "band != 'emergency'"
    )
    rows = collect_rows(
        bids_df.join(limits_df, "fleet_id").filter(
            "current_soc >= soc_from AND current_soc < soc_below"
        )
    )
    assert len({(row["band"], bool(row["was_charging"])) for row in rows}) == 6
    assert all(
        row["max_price"] == row["keep_limit" if row["was_charging"] else "start_limit"]
        for row in rows
    )
