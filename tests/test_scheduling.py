"""Check hourly charging schedules against a brute-force search."""

import itertools
import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest

from ampyard.operators.hour_patterns import (
    ChargingRequirement,
    solve_min_cost_mix,
    get_charging_hours,
)
from ampyard.plans import scheduling
from tests.support.rows import group_rows, read_rows, collect_rows


def count_consecutive_runs(hours):
    return sum(hour - 1 not in hours for hour in hours)


def read_outlooks(data_dir):
    def clean_price(price):
        return 999.0 if price is None or math.isnan(price) else max(price, 0.0)

    outlooks = read_rows(data_dir, "price_outlooks")
    return {
        row["fleet_id"]: row
        | {"prices": [clean_price(price) for price in row["prices"]]}
        for row in outlooks
    }


def read_schedulable_cars(data_dir):
    outlooks = read_outlooks(data_dir)
    cars = [
        car
        for car in read_rows(data_dir, "car_states")
        if None not in (car["current_soc"], car["current_battery_kwh"])
    ]
    return {
        car["car_id"]: (car, outlooks[car["fleet_id"]])
        for car in cars
        if car["fleet_id"] in outlooks
    }


@cache
def choices(first, horizon, count, sessions, at_once):
    return [
        list(hours)
        for hours in itertools.combinations(range(first, horizon), count)
        if count_consecutive_runs(hours) <= sessions and (first in hours or not at_once)
    ]


def enumerate_valid_schedules(car, outlook):
    soc = car["current_soc"]
    first = outlook["current_idx"]
    horizon = len(outlook["prices"])
    target_kwh = 24 if soc < 0.15 else 36 if soc < 0.4 else 48 if soc < 0.6 else 60
    hour_counts = [
        count
        for count in range(7)
        if target_kwh <= car["current_battery_kwh"] + 11 * count <= 60
    ]
    constraints = (
        max(0, 3 - (car["sessions_used"] or 0)),
        soc < 0.15 and first < horizon,
    )
    return [
        hours
        for count in hour_counts
        for hours in choices(first, horizon, count, *constraints)
    ]


def compute_schedule_cost(hours, outlook):
    return sum(outlook["prices"][hour] * 11 / 1000 for hour in hours)


def find_min_cost_brute_force(prices, capacity, schedules_per_car):
    """Return the minimum total price of one schedule per car within capacity, or None if infeasible."""
    loads = {(0,) * len(prices)}
    for schedules in schedules_per_car:
        candidates = {
            tuple(used + (hour in hours) for hour, used in enumerate(load))
            for load in loads
            for hours in schedules
        }
        loads = {
            load
            for load in candidates
            if all(used <= limit for used, limit in zip(load, capacity))
        }
    return min((float(np.dot(load, prices)) for load in loads), default=None)


def test_car_schedule_is_valid_and_minimizes_cost(spark, data_dir):
    cars = read_schedulable_cars(data_dir)
    rows = collect_rows(scheduling.car_optimal_schedule(spark, data_dir))
    assert sorted(row["car_id"] for row in rows) == sorted(cars)
    for row in rows:
        car, outlook = cars[row["car_id"]]
        valid_schedules = enumerate_valid_schedules(car, outlook)
        assert row["feasible"] == bool(valid_schedules)
        if valid_schedules:
            assert row["hours"] in valid_schedules
            assert row["cost_eur"] == pytest.approx(
                compute_schedule_cost(row["hours"], outlook)
            )
            assert row["cost_eur"] == pytest.approx(
                min(compute_schedule_cost(hours, outlook) for hours in valid_schedules)
            )
        else:
            assert (row["hours"], row["cost_eur"]) == ([], None)


@pytest.mark.parametrize("seed", range(6))
def test_joint_schedule_matches_brute_force(seed):
    rng = random.Random(seed)
    for _ in range(60):
        horizon = rng.randint(4, 8)
        prices = np.array(
            [
                float(rng.choice([0, 10, 10, 35, 60, 999, rng.randrange(100)]))
                for _ in range(horizon)
            ]
        )
        capacity = np.array([rng.randint(1, 3) for _ in range(horizon)])
        durations = [rng.choice([1, 2, 2, 3, 3, 4]) for _ in range(rng.randint(1, 5))]
        car_counts = Counter(
            ChargingRequirement(
                duration, rng.randint(1, min(duration, 2)), rng.random() < 0.2
            )
            for duration in durations
        )
        expected = find_min_cost_brute_force(
            prices,
            capacity,
            [
                choices(0, horizon, *requirement)
                for requirement in car_counts.elements()
            ],
        )

        mix = solve_min_cost_mix(prices, capacity, car_counts)
        assert (mix is None) == (expected is None)
        if mix is not None:
            load = np.zeros(horizon)
            scheduled_counts = Counter()
            for (requirement, pattern), count in mix.items():
                assert get_charging_hours(pattern) in choices(0, horizon, *requirement)
                load[get_charging_hours(pattern)] += count
                scheduled_counts[requirement] += count
            assert scheduled_counts == car_counts and (load <= capacity).all()
            assert load @ prices == pytest.approx(expected)


def test_solver_scales_to_one_million_cars():
    prices = np.array([50.0, 20, 90, 10, 15, 70, 30, 80])
    car_counts = {
        ChargingRequirement(2, 1, False): 400_001,
        ChargingRequirement(3, 2, False): 500_003,
        ChargingRequirement(2, 2, True): 99_999,
    }
    assert sum(
        solve_min_cost_mix(prices, np.full(8, 450_000), car_counts).values()
    ) == sum(car_counts.values())


@pytest.mark.parametrize("seed", range(12))
def test_solver_handles_two_day_horizon_near_capacity(seed):
    rng = random.Random(seed)
    prices = np.array([rng.uniform(20, 120) for _ in range(48)])
    car_counts = Counter()
    while (
        total_hours := sum(
            requirement.hours * count for requirement, count in car_counts.items()
        )
    ) < 460:
        duration = rng.randint(2, 5)
        car_counts[
            ChargingRequirement(duration, rng.randint(1, min(duration, 3)), False)
        ] += 1
    load, scheduled_counts = np.zeros(48), Counter()
    for (requirement, pattern), count in solve_min_cost_mix(
        prices, np.full(48, 10), car_counts
    ).items():
        assert (
            len(set(get_charging_hours(pattern))) == requirement.hours
            and count_consecutive_runs(get_charging_hours(pattern))
            <= requirement.sessions
        )
        load[get_charging_hours(pattern)] += count
        scheduled_counts[requirement] += count
    # Filling the cheapest hours gives a lower bound on cost. With this many cars, the optimum is close to it.
    lower_bound = np.sort(prices).repeat(10)[:total_hours].sum()
    assert scheduled_counts == car_counts and load.max() <= 10
    assert lower_bound - 1e-6 <= load @ prices <= 1.001 * lower_bound


@pytest.mark.parametrize("all_or_nothing", [False, True])
def test_fleet_schedules_satisfy_constraints_or_fall_back(
    spark, data_dir, all_or_nothing
):
    cars = read_schedulable_cars(data_dir)
    rows = collect_rows(
        scheduling.fleet_optimal_schedule(spark, data_dir, all_or_nothing)
    )
    assert sorted(row["car_id"] for row in rows) == sorted(cars)
    for fleet_rows in group_rows(rows, "fleet_id").values():
        (status,) = {row["fleet_status"] for row in fleet_rows}
        if status != "infeasible":
            all_feasible = all(
                enumerate_valid_schedules(*cars[row["car_id"]]) for row in fleet_rows
            )
            assert status == ("optimal" if all_feasible else "partial")
        for row in fleet_rows:
            car, outlook = cars[row["car_id"]]
            valid_schedules = enumerate_valid_schedules(car, outlook)
            assert row["cost_eur"] == pytest.approx(
                compute_schedule_cost(row["hours"], outlook)
            )
            assert (row["reason"] is None) == (row["source"] == "joint")
            assert (
                row["reason"] in (None, "too_few_chargers", "another_car_infeasible")
            ) == bool(valid_schedules)
            if status != "infeasible" and (valid_schedules or all_or_nothing):
                assert row["source"] == "joint" and row["hours"] in valid_schedules
            else:
                fallback_hours = (
                    list(range(outlook["current_idx"], len(outlook["prices"]))[:4])
                    if car["current_soc"] < 0.15
                    else []
                )
                assert (row["source"], row["hours"]) == (
                    "fallback" if fallback_hours else "none",
                    fallback_hours,
                )
        if status != "infeasible":
            load = Counter(hour for row in fleet_rows for hour in row["hours"])
            assert max(load.values(), default=0) <= (outlook["station_capacity"] or 5)
    assert all_or_nothing or any(
        row["source"] == "joint" and row["hours"] for row in rows
    )


def test_fleet_schedule_minimizes_total_cost_on_shared_charger(spark, folder_of):
    def make_car(car_id, sessions_used):
        battery = {"current_soc": 0.25, "current_battery_kwh": 15.0}
        return battery | {
            "car_id": car_id,
            "fleet_id": 1,
            "managed": False,
            "sessions_used": sessions_used,
        }

    outlook = {
        "fleet_id": 1,
        "prices": [20.0, 10.0, 10.0, 500.0, 30.0],
        "current_idx": 0,
        "station_capacity": 1,
    }
    input_dir = folder_of(
        price_outlooks=[outlook],
        car_states=[make_car("flexible", 0), make_car("one_session", 2)],
    )
    rows = collect_rows(scheduling.fleet_optimal_schedule(spark, input_dir))
    assert sum(row["cost_eur"] for row in rows) == pytest.approx(70 * 11 / 1000)
    assert (
        count_consecutive_runs(
            next(row["hours"] for row in rows if row["car_id"] == "one_session")
        )
        == 1
    )
