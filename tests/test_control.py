"""Test planning, allocation and full ticks against a sequential reference controller."""

import json
import math
import random
from collections import Counter
from datetime import datetime

import pytest

from ampyard.operators.control import districts
from ampyard.plans import control
from ampyard.plans.learning import policy_reward, policy_state
from tests.support.one_by_one import (
    TICK_INTERVAL,
    ReferenceController,
    sort_by_distance,
    count_slots_needed,
    get_soc,
)
from tests.support.rows import (
    INPUT_TABLES,
    assert_same_rows,
    group_rows,
    pick,
    read_rows,
    collect_rows,
)

NOON_FLEET = {
    "fleet_id": 1,
    "saved_at": datetime(2024, 3, 1, 12),
    "interval_idx": 48,
    "day_of_week": 4,
}


def get_choices_by_car(rows):
    return {row["car_id"]: row["choice"] for row in rows}


def make_fleet_tables(stations, cars, crowding=0.0, seed=1):
    """Build one fleet at noon whose cars all need charging; ``crowding`` is the fraction at one location."""
    rng = random.Random(seed)

    def make_location():
        return {"fleet_id": 1, "x": rng.uniform(0, 20), "y": rng.uniform(0, 20)}

    def make_car(index):
        location = make_location() | (
            {"x": 3.0, "y": 3.0} if rng.random() < crowding else {}
        )
        return location | {
            "car_id": f"car_{index}",
            "car_group": "ai",
            "managed": False,
            "current_soc": rng.uniform(0.05, 0.5),
        }

    def make_station(index):
        return make_location() | {
            "station_id": f"s{index}",
            "base_price": rng.uniform(40, 75),
            "capacity": rng.randint(2, 8),
        }

    return {
        "fleets": [NOON_FLEET],
        "stations": list(map(make_station, range(stations))),
        "car_states": list(map(make_car, range(cars))),
    }


def check_plan(result_df, input_dir, output_dir, learning):
    rows = collect_rows(result_df)
    reference = ReferenceController(input_dir)
    expected = reference.each_fleet(
        reference.plan, get_choices_by_car(rows) if learning else None
    )
    assert_same_rows(rows, pick(expected, *result_df.columns))
    assert_same_rows(read_rows(output_dir / "plan", "bookings"), reference.bookings())
    assert_same_rows(
        read_rows(output_dir / "plan", "car_plans"), list(reference.plans.values())
    )
    return rows, reference


def test_cost_rule_plan_matches_reference(spark, data_dir, tmp_path):
    rows, reference = check_plan(
        control.plan_tick(spark, data_dir, tmp_path), data_dir, tmp_path, learning=False
    )
    targets = [
        json.loads(row["payload"]) for row in read_rows(tmp_path / "plan", "messages")
    ]
    assignments = [
        (row["car_id"], reference.station[row["station_id"]])
        for row in rows
        if row["slots"]
    ]
    sent = [
        (t["action"], t["car_id"], t["station_id"], t["station_x"], t["station_y"])
        for t in targets
    ]
    assert Counter(sent) == Counter(
        ("SET_TARGET", car_id, station["station_id"], station["x"], station["y"])
        for car_id, station in assignments
    )


def test_learning_plan_matches_reference_given_same_choices(spark, data_dir, tmp_path):
    rows, _ = check_plan(
        control.plan_tick_learning(spark, data_dir, tmp_path),
        data_dir,
        tmp_path,
        learning=True,
    )
    learner_choices = {row["car_id"]: row["choice"] for row in rows if row["learner"]}
    transitions = read_rows(tmp_path / "plan", "q_transitions")
    assert {row["car_id"]: row["action"] for row in transitions} == learner_choices
    expected_q_values = [
        row
        | {
            "state_key": "".join(map(str, row["state"])),
            "q_value": 0.15 * row["reward"],
        }
        for row in transitions
    ]
    columns = ["fleet_id", "car_id", "state_key", "action", "q_value"]
    assert_same_rows(
        read_rows(tmp_path / "plan", "q_values"), pick(expected_q_values, *columns)
    )
    epsilon_by_car = {
        row["car_id"]: row["epsilon"]
        for row in read_rows(tmp_path / "plan", "learners")
    }
    assert epsilon_by_car == pytest.approx(dict.fromkeys(learner_choices, 0.8 * 0.997))


@pytest.mark.parametrize(
    "lowered",
    [{"task_cars": 17}, {"task_stations": 63}],
    ids=["many cars", "many stations"],
)
def test_block_planning_matches_reference(
    spark, awkward_dir, folder_of, limits, tmp_path, lowered
):
    tables = make_fleet_tables(stations=70, cars=24, crowding=0.7)
    tables["fleets"] = [NOON_FLEET | {"interval_idx": 74}]
    tables["stations"] = [row | {"capacity": 1} for row in tables["stations"]]
    tables["car_states"] = [
        row | {"car_group": "ai" if index % 4 == 0 else None}
        for index, row in enumerate(tables["car_states"])
    ]
    tables["bookings"] = [
        {"station_id": f"s{n}", "slot_idx": 74, "car_id": f"car_{n}"} for n in range(24)
    ]
    input_dir = folder_of(**tables) if "task_stations" in lowered else awkward_dir
    limits(**lowered)
    check_plan(
        control.plan_tick_learning(spark, input_dir, tmp_path),
        input_dir,
        tmp_path,
        learning=True,
    )


def compute_booking_cost(rows, input_dir):
    """Replay new bookings on top of the unreleased ones; return their count, cost and the controller."""
    reference = ReferenceController(input_dir)
    for row in rows:
        reference.release(row["car_id"])
    cost = 0.0
    for row in (row for row in rows if row["slots"]):
        station = reference.station[row["station_id"]]
        assert station["fleet_id"] == row["fleet_id"]
        assert all(reference.has_room(station, slot) for slot in row["slots"])
        cost += reference.total(
            reference.cars[row["fleet_id"]][row["car_id"]], station, row["slots"]
        )
        reference.book(row["car_id"], row["station_id"], row["slots"])
    return sum(len(row["slots"]) for row in rows), cost, reference


def check_relaxed(rows, exact_rows, input_dir, tolerance):
    demand_columns = ["fleet_id", "car_id", "slots_needed"]
    assert_same_rows(pick(rows, *demand_columns), pick(exact_rows, *demand_columns))
    slot_count, cost, reference = compute_booking_cost(rows, input_dir)
    slot_by_fleet = {
        fleet["fleet_id"]: fleet["interval_idx"] for fleet in reference.fleets
    }
    for row in rows:
        car, now, slots = (
            reference.cars[row["fleet_id"]][row["car_id"]],
            slot_by_fleet[row["fleet_id"]],
            row["slots"],
        )
        assert slots == sorted(set(slots)) and all(now <= slot <= 95 for slot in slots)
        if not slots:
            assert row["station_id"] is None and not reference.offers(car, now)
        elif get_soc(car) < 0.15:
            assert slots[0] == now
            # Late in the day, a car may book every remaining slot and still have too few.
            unused_slots = set(
                reference.free(reference.station[row["station_id"]], now)
            ) - set(slots)
            assert len(slots) == row["slots_needed"] or (
                len(slots) < row["slots_needed"] and not unused_slots
            )
        else:
            assert len(slots) == row["slots_needed"]
    exact_slot_count, exact_cost, _ = compute_booking_cost(exact_rows, input_dir)
    assert slot_count >= (1 - tolerance) * exact_slot_count
    assert cost / slot_count <= (1 + tolerance) * exact_cost / exact_slot_count
    return reference


def test_relaxed_plan_is_valid_and_within_cost_tolerance(spark, data_dir, tmp_path):
    rows = collect_rows(control.plan_tick_relaxed(spark, data_dir, tmp_path))
    reference = check_relaxed(
        rows, collect_rows(control.plan_tick(spark, data_dir)), data_dir, tolerance=0.05
    )
    assert_same_rows(read_rows(tmp_path / "plan", "bookings"), reference.bookings())


def test_default_district_size_is_within_cost_tolerance_under_spatial_skew(
    spark, folder_of
):
    input_dir = folder_of(**make_fleet_tables(stations=900, cars=9_000, crowding=0.33))
    exact_rows = collect_rows(control.plan_tick(spark, input_dir))
    check_relaxed(
        collect_rows(control.plan_tick_relaxed(spark, input_dir)),
        exact_rows,
        input_dir,
        tolerance=0.05,
    )


def test_undersized_districts_are_rejected_but_fill_capacity_if_allowed(
    spark, folder_of, limits, monkeypatch
):
    input_dir = folder_of(**make_fleet_tables(stations=12, cars=400))
    exact_rows = collect_rows(control.plan_tick(spark, input_dir))
    limits(district_stations=3, task_cars=50)
    with pytest.raises(ValueError, match="5% dearer"):
        control.plan_tick_relaxed(spark, input_dir)
    monkeypatch.setattr(districts, "LEAST_DISTRICT_STATIONS", 1)
    check_relaxed(
        collect_rows(control.plan_tick_relaxed(spark, input_dir)),
        exact_rows,
        input_dir,
        tolerance=0.2,
    )


def check_relaxed_tick(spark, input_dir, output_dir):
    result_df = control.charging_control_tick_relaxed(spark, input_dir, output_dir)
    rows = collect_rows(result_df)
    exact_rows = collect_rows(control.plan_tick_learning(spark, input_dir))
    plans = [
        row | {"station_id": row["plan_station_id"], "slots": row["reserved_slots"]}
        for row in rows
        if row["replanned"]
    ]
    assert get_choices_by_car(plans) == get_choices_by_car(exact_rows)
    *_, reference = compute_booking_cost(plans, input_dir)
    slot_by_fleet = {
        fleet["fleet_id"]: fleet["interval_idx"] for fleet in reference.fleets
    }
    for plan in plans:
        car = reference.cars[plan["fleet_id"]][plan["car_id"]]
        now = slot_by_fleet[plan["fleet_id"]]
        reference.plans.pop(plan["car_id"], None)
        assert len(plan["slots"]) <= count_slots_needed(get_soc(car))
        if not plan["slots"]:
            assert not reference.offers(car, now, plan["choice"])
            continue
        reference.plans[plan["car_id"]] = plan
        if plan["choice"] is not None:
            chosen_station = sort_by_distance(
                car, reference.stations[plan["fleet_id"]]
            )[plan["choice"]]
            assert plan["station_id"] == chosen_station["station_id"]
    columns = result_df.drop("replanned", "choice").columns
    assert_same_rows(
        pick(rows, *columns), pick(reference.each_fleet(reference.command), *columns)
    )

    large_fleets = [
        {fleet_id}
        for fleet_id in slot_by_fleet
        if len(reference.cars[fleet_id]) >= 1_000
    ]
    for fleet_ids in [set(slot_by_fleet), *large_fleets]:
        (slot_count, cost, _), (exact_slot_count, exact_cost, _) = (
            compute_booking_cost(
                [row for row in plan_rows if row["fleet_id"] in fleet_ids], input_dir
            )
            for plan_rows in (plans, exact_rows)
        )
        assert (
            slot_count >= 0.95 * exact_slot_count
            and cost / slot_count <= 1.05 * exact_cost / exact_slot_count
        )
    learned_actions = {
        (row["car_id"], row["action"])
        for row in read_rows(output_dir / "tick", "q_values")
    }
    assert learned_actions == {
        (row["car_id"], row["choice"]) for row in exact_rows if row["learner"]
    }


def test_relaxed_tick_is_valid_and_within_cost_tolerance(spark, data_dir, tmp_path):
    check_relaxed_tick(spark, data_dir, tmp_path)


def test_learners_in_districts_choose_from_all_fleet_stations(
    spark, folder_of, tmp_path
):
    tables = make_fleet_tables(stations=400, cars=7_000)
    for car in tables["car_states"][::2]:
        car["car_group"] = "heuristic"
    tables["bookings"] = [
        {"station_id": "s0", "slot_idx": 60 + n, "car_id": f"car_{n}"} for n in range(9)
    ]
    check_relaxed_tick(spark, folder_of(**tables), tmp_path)


def test_fleets_exceeding_task_limits_match_single_task_results(
    spark, awkward_dir, folder_of, limits
):
    tables = {name: read_rows(awkward_dir, name) for name in INPUT_TABLES}
    tables["car_states"] = [
        row for row in tables["car_states"] if row["fleet_id"] in (2, 3)
    ]
    tables["telemetry"] = [
        row
        for row in tables["telemetry"]
        if row["fleet_id"] in (2, 3) and row["arrived_at"] < datetime(2024, 3, 4, 0, 15)
    ]
    input_dir = folder_of(**tables)
    jobs = [control.charging_control_tick, control.cost_rule_backtest]
    single_task_results = [collect_rows(job(spark, input_dir)) for job in jobs]
    limits(task_cars=23)
    for job, expected in zip(jobs, single_task_results):
        assert_same_rows(job(spark, input_dir), expected)


def check_commands(spark, input_dir, output_dir):
    result_df = control.tick_commands(spark, input_dir, output_dir)
    reference = ReferenceController(input_dir)
    assert_same_rows(
        result_df, pick(reference.each_fleet(reference.command), *result_df.columns)
    )
    assert_same_rows(
        read_rows(output_dir / "commands", "car_states"),
        [car for cars in reference.cars.values() for car in cars.values()],
    )


def test_allocation_matches_reference(spark, data_dir):
    result_df = control.allocate_tick(spark, data_dir)
    reference = ReferenceController(data_dir)
    expected = [
        row if row["charging"] else row | {"station_id": None}
        for row in reference.each_fleet(reference.command)
    ]
    assert_same_rows(result_df, pick(expected, *result_df.columns))


def test_commands_update_soc_and_flags(spark, data_dir, tmp_path):
    check_commands(spark, data_dir, tmp_path)


def test_proposal_based_allocation_matches_reference(
    spark, awkward_dir, limits, tmp_path
):
    limits(task_cars=3)
    check_commands(spark, awkward_dir, tmp_path)


def test_full_tick_saves_next_state_and_publishes_all_messages(
    spark, data_dir, tmp_path
):
    result_df = control.charging_control_tick(spark, data_dir, tmp_path)
    reference = ReferenceController(data_dir)
    rows = collect_rows(result_df)
    expected = reference.each_fleet(reference.tick, get_choices_by_car(rows))
    assert_same_rows(rows, pick(expected, *result_df.columns))

    state_dir = tmp_path / "tick"
    messages = [
        json.loads(row["payload"]) | {"fleet_id": row["fleet_id"]}
        for row in read_rows(state_dir, "messages")
    ]
    commands = [message for message in messages if "reason" in message]
    fields = [
        "car_id",
        "action",
        "station_id",
        "reason",
        "power_kw",
        "charging_price",
        "reserved",
        "reserved_slots",
        "new_soc",
    ]
    assert_same_rows(pick(commands, *fields), pick(expected, *fields))
    targets = {
        m["car_id"]: m["station_id"]
        for m in messages
        if m.get("action") == "SET_TARGET"
    }
    assert targets == {
        row["car_id"]: row["plan_station_id"]
        for row in rows
        if row["replanned"] and row["reserved_slots"]
    }
    statuses = group_rows(
        [message for message in messages if "type" in message], "fleet_id"
    )
    assert len(statuses) == len(reference.fleets)
    for fleet_id, cars in group_rows(expected, "fleet_id").items():
        groups = [
            group
            for status in statuses[fleet_id]
            for group in status["group_metrics"].values()
        ]
        assert sum(group["car_count"] for group in groups) == len(cars)
        assert sum(group["charge_count"] for group in groups) == sum(
            car["charging"] for car in cars
        )
        reported_car_ids = sorted(
            car_id
            for status in statuses[fleet_id]
            for car_id in status["q_agent_stats"]["per_car"]
        )
        assert reported_car_ids == sorted(
            car["car_id"] for car in cars if car["choice"] is not None
        )

    saved_state, next_slot = ReferenceController(state_dir), {}
    for fleet in reference.fleets:
        start = fleet["saved_at"] + TICK_INTERVAL
        fleet.update(
            saved_at=start,
            interval_idx=(fleet["interval_idx"] + 1) % 96,
            day_of_week=start.weekday(),
        )
        car_and_station_ids = [
            *reference.cars[fleet["fleet_id"]],
            *(
                station["station_id"]
                for station in reference.stations[fleet["fleet_id"]]
            ),
        ]
        next_slot |= dict.fromkeys(car_and_station_ids, fleet["interval_idx"])
        if not fleet["interval_idx"]:
            reference.clear(fleet["fleet_id"], set(reference.cars[fleet["fleet_id"]]))
    unexpired_bookings = [
        b
        for b in reference.bookings()
        if b["slot_idx"]
        >= next_slot.get(b["station_id"], next_slot.get(b["car_id"], 0))
    ]
    assert_same_rows(saved_state.fleets, reference.fleets)
    assert_same_rows(saved_state.bookings(), unexpired_bookings)
    assert_same_rows(list(saved_state.plans.values()), list(reference.plans.values()))
    assert_same_rows(
        read_rows(state_dir, "car_states"),
        [car for cars in reference.cars.values() for car in cars.values()],
    )


def test_tick_is_idempotent_and_resumes_from_saved_state(spark, awkward_dir, tmp_path):
    first_rows = collect_rows(
        control.charging_control_tick(spark, awkward_dir, tmp_path / "first")
    )
    state_dir = tmp_path / "first" / "tick"
    messages = read_rows(state_dir, "messages")
    assert_same_rows(
        control.charging_control_tick(spark, awkward_dir, tmp_path / "first"),
        first_rows,
    )
    assert read_rows(state_dir, "messages") == messages

    result_df = control.charging_control_tick(
        spark, str(state_dir), tmp_path / "second"
    )
    reference = ReferenceController(state_dir)
    second_rows = collect_rows(result_df)
    assert_same_rows(
        second_rows,
        pick(
            reference.each_fleet(reference.tick, get_choices_by_car(second_rows)),
            *result_df.columns,
        ),
    )
    steps = {
        row["car_id"]: row["steps"]
        for row in read_rows(tmp_path / "second" / "tick", "learners")
    }
    assert steps == Counter(
        row["car_id"] for row in first_rows + second_rows if row["choice"] is not None
    )

    with pytest.raises(FileExistsError):
        control.charging_control_tick(spark, str(state_dir), tmp_path / "first")


def test_backtest_matches_reference(spark, data_dir):
    assert_same_rows(
        control.cost_rule_backtest(spark, data_dir),
        ReferenceController(data_dir).follow_logs()[1],
    )
