"""Test training and serving against a sequential Q-learning reference implementation."""

import math
from collections import Counter, defaultdict

import pytest

from ampyard import catalog
from ampyard.functions.policy import draw_exploration
from ampyard.plans import learning
from ampyard.plans.control import plan_tick_learning
from ampyard.streaming.cars import stream_policy_updates
from tests.support.rows import (
    INPUT_TABLES,
    assert_same_rows,
    group_rows,
    pick,
    run_query,
    read_rows,
    collect_rows,
)


def make_state_key(state):
    return "".join(map(str, state))


def read_distinct_steps(input_dir):
    transitions = {
        (row["car_id"], row["step"]): row
        for row in read_rows(input_dir, "q_transitions")
    }
    return [
        transitions[key] | {"state_key": make_state_key(transitions[key]["state"])}
        for key in sorted(transitions)
    ]


def get_best_action(q_values):
    return max(range(4), key=lambda action: round(q_values[action], 9))


def learn(input_dir):
    """Run sequential Q-learning and return all updates and the final Q-values by car and state."""
    q_table = defaultdict(lambda: [0.0] * 4)
    steps = Counter()
    updates = []
    for row in read_distinct_steps(input_dir):
        q_values = q_table[row["car_id"], row["state_key"]]
        max_next_q = max(q_table[row["car_id"], make_state_key(row["next_state"])])
        q_before = q_values[row["action"]]
        q_values[row["action"]] = q_before + 0.15 * (
            row["reward"] + 0.85 * max_next_q - q_before
        )
        steps[row["car_id"]] += 1
        progress = {
            "update_no": steps[row["car_id"]],
            "epsilon": max(0.1, 0.8 * 0.997 ** steps[row["car_id"]]),
        }
        updates.append(
            row | progress | {"q_before": q_before, "q_after": q_values[row["action"]]}
        )
    return updates, q_table


def test_training_matches_reference_and_saves_policy(spark, data_dir, tmp_path):
    result_df, (updates, _) = learning.policy_training(
        spark, data_dir, tmp_path
    ), learn(data_dir)
    update_groups = group_rows(updates, "car_id", "state_key", "action").values()
    expected = pick(
        [
            rows[-1] | {"q_value": rows[-1]["q_after"], "visits": len(rows)}
            for rows in update_groups
        ],
        *result_df.columns
    )
    assert_same_rows(result_df, expected)
    assert_same_rows(read_rows(tmp_path / "policy", "q_values"), expected)
    latest_updates = [
        rows[-1] | {"steps": len(rows)}
        for rows in group_rows(updates, "car_id").values()
    ]
    columns = ["car_id", "steps", "epsilon"]
    assert_same_rows(
        pick(read_rows(tmp_path / "policy", "learners"), *columns),
        pick(latest_updates, *columns),
    )


def test_training_preserves_state_across_arrow_batches(spark, awkward_dir, settings):
    expected = collect_rows(learning.policy_training(spark, awkward_dir))
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    assert_same_rows(learning.policy_training(spark, awkward_dir), expected)


def test_online_training_logs_every_update(spark, data_dir):
    result_df = stream_policy_updates(spark, data_dir)
    assert_same_rows(result_df, pick(learn(data_dir)[0], *result_df.columns))


def test_greedy_policy_selects_best_action(spark, data_dir):
    result_df, (updates, q_table) = learning.greedy_policy(spark, data_dir), learn(
        data_dir
    )
    expected = [
        rows[0]
        | {
            "best_action": get_best_action(q_table[key]),
            "best_q": q_table[key][get_best_action(q_table[key])],
        }
        | {"actions_tried": len({row["action"] for row in rows})}
        for key, rows in group_rows(updates, "car_id", "state_key").items()
    ]
    assert_same_rows(result_df, pick(expected, *result_df.columns))


def test_serving_is_epsilon_greedy_per_car(spark, data_dir):
    result_df, (updates, q_table) = learning.policy_actions(spark, data_dir), learn(
        data_dir
    )
    nearest_stations = run_query(
        data_dir, catalog.get_reference_queries()["nearest_stations"]
    )
    stations = {
        (row["car_id"], row["choice"]): row["station_id"] for row in nearest_stations
    }
    expected = []
    for car_id, rows in group_rows(updates, "car_id").items():
        greedy_action = get_best_action(
            q_table[car_id, make_state_key(rows[-1]["next_state"])]
        )
        explored, random_action = draw_exploration(car_id, len(rows), seed=0)
        action = random_action if explored else greedy_action
        decision = {
            "greedy_action": greedy_action,
            "explored": bool(explored),
            "action": action,
        }
        expected.append(
            rows[-1] | decision | {"station_id": stations.get((car_id, action))}
        )
    assert_same_rows(result_df, pick(expected, *result_df.columns))

    draws = Counter(row["action"] for row in expected if row["explored"])
    assert (
        abs(draws.total() - sum(row["epsilon"] for row in expected))
        <= 2.5 * math.sqrt(len(expected)) + 1
    )
    assert all(
        abs(draws[action] - draws.total() / 4) <= 2.2 * math.sqrt(draws.total()) + 1
        for action in range(4)
    )


def test_controller_uses_saved_q_values(spark, awkward_dir, folder_of, tmp_path):
    tables = {name: read_rows(awkward_dir, name) for name in INPUT_TABLES}
    tables["stations"] = [row | {"capacity": 0} for row in tables["stations"]]
    plan_tick_learning(spark, folder_of(**tables), tmp_path)
    transitions = read_rows(tmp_path / "plan", "q_transitions")
    tables["q_values"] = [
        row | {"state_key": make_state_key(row["state"]), "action": 2, "q_value": 9.0}
        for row in transitions
    ]
    tables["learners"] = [
        row | {"steps": 900, "epsilon": 0.1, "rewards": [1.0]} for row in transitions
    ]
    choices = {
        row["car_id"]: row["choice"]
        for row in collect_rows(plan_tick_learning(spark, folder_of(**tables)))
    }
    greedy_car_ids = [
        row["car_id"]
        for row in transitions
        if not draw_exploration(row["car_id"], 900, seed=0)[0]
    ]
    assert greedy_car_ids and all(choices[car_id] == 2 for car_id in greedy_car_ids)


def check_pooled(spark, input_dir):
    transitions_by_key = group_rows(
        read_distinct_steps(input_dir), "fleet_id", "state_key", "action"
    )
    outcomes = {
        key: [(row["reward"], make_state_key(row["next_state"])) for row in rows]
        for key, rows in transitions_by_key.items()
    }
    q_table = {}
    for _ in range(120):
        max_q = {
            (fleet_id, state): max(
                q_table.get((fleet_id, state, action), 0.0) for action in range(4)
            )
            for fleet_id, state, _ in transitions_by_key
        }
        q_table = {
            key: sum(
                reward + 0.85 * max_q.get((key[0], next_state), 0.0)
                for reward, next_state in rows
            )
            / len(rows)
            for key, rows in outcomes.items()
        }
    result_df = learning.shared_policy_training(spark, input_dir)
    expected = [
        rows[0]
        | {
            "visits": len(rows),
            "cars": len({row["car_id"] for row in rows}),
            "q_value": q_table[key],
        }
        for key, rows in transitions_by_key.items()
    ]
    assert_same_rows(result_df, pick(expected, *result_df.columns), tolerance=0.001)


def test_pooled_policy_converges_to_fixed_point(spark, data_dir):
    check_pooled(spark, data_dir)


def test_pooled_policy_solves_large_model_with_joins(spark, awkward_dir, limits):
    limits(model_links=30)
    check_pooled(spark, awkward_dir)


def test_exploration_rate_decays_to_minimum(spark, awkward_dir):
    epsilon_by_steps = {
        row["steps"]: row["epsilon"]
        for row in collect_rows(learning.agent_stats(spark, awkward_dir))
    }
    assert epsilon_by_steps[720] == 0.1 and epsilon_by_steps[1] == pytest.approx(0.7976)
