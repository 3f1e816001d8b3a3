"""Offline Q-learning: state encoding, reward computation, training on history and policy serving."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampyard.functions import charging, policy, travel
from ampyard.functions.policy import ACTIONS, DISCOUNT, STATION_CHOICES
from ampyard.functions.values import array_sum, clip_lower, case_when, fill
from ampyard.operators import board
from ampyard.operators.control.state import FleetState
from ampyard.operators.control.tick import Q_KEY
from ampyard.operators.primitives.folds import (
    ColumnBatch,
    dispatch_by_fleet_size,
    find_large_fleets,
    fold_sorted,
    union_stages,
    collect_stages,
)
from ampyard.operators.primitives.keyed import top_n_per_key
from ampyard.operators.primitives.spatial import to_sites, find_top_k_sites
from ampyard.operators.routing import SITE_COLUMNS
from ampyard.operators.stations import with_live_price
from ampyard.session import TaskLimits
from ampyard.sources.storage import materialize

# Maximum error of a pooled Q-value compared with the exact solution.
VALUE_ITERATION_TOLERANCE = 0.001

_CAR_KEYS = ["fleet_id", "car_id"]


def _with_station_options(cars: DataFrame, state: FleetState) -> DataFrame:
    """Return each car's ``soc`` and ``options``, the features of its nearest stations sorted by distance."""
    current_slot = F.col("interval_idx")
    boards = board.build_station_boards(
        with_live_price(state.stations, state.station_prices), state.bookings
    )
    sites = to_sites(board.with_current_slot(boards, state.fleets)).select(
        *SITE_COLUMNS,
        "price",
        "capacity",
        array_sum(board.upcoming_counts()).alias("bookings"),
        policy.trend_level(
            board.booked_at(current_slot),
            board.mean_bookings_next_two_slots(current_slot),
        ).alias("trend"),
        F.size(board.free_slots()).alias("free"),
    )
    soc = charging.soc_or_default(F.col("current_soc")).alias("soc")
    cars = cars.join(state.fleets, "fleet_id", "left_semi").select(
        *_CAR_KEYS, *travel.position_columns(), soc
    )
    option = F.struct(
        "choice",
        "station_id",
        "price",
        "base_price",
        "bookings",
        "capacity",
        "distance_km",
        "trend",
        "free",
    )
    options = (
        find_top_k_sites(cars, sites, STATION_CHOICES, stations=state.stations)
        .groupBy("car_id")
        .agg(F.collect_list(option).alias("options"))
    )
    return cars.join(options, "car_id", "left").withColumn(
        "options", fill(F.sort_array("options"), F.array())
    )


def _state_expr() -> Column:
    """Build the discretized state: the SoC level, then four feature levels per station in ``options``."""
    state_parts = [F.array(policy.SOC_LEVEL(F.col("soc")))]
    for choice in range(STATION_CHOICES):
        option = F.get("options", choice)
        features = [
            option[name]
            for name in (
                "price",
                "base_price",
                "bookings",
                "capacity",
                "distance_km",
                "trend",
            )
        ]
        levels = F.array(*policy.discretize_station(*features))
        state_parts.append(
            case_when(
                (option.isNull(), F.lit(policy.MISSING_STATION_LEVELS)),
                otherwise=levels,
            )
        )
    return F.concat(*state_parts)


def _reward_expr(option: Column, slot_count: Column) -> Column:
    soc = F.col("soc")
    reward = policy.booking_reward(
        soc, slot_count, option["price"], option["base_price"], option["distance_km"]
    )
    return case_when((slot_count > 0, reward), otherwise=policy.NO_BOOKING_REWARD(soc))


def encode_states(state: FleetState) -> DataFrame:
    """Return the nearest stations and the encoded ``state`` of each car in the learning group."""
    cars = _with_station_options(
        state.car_states.filter(F.col("car_group") == policy.LEARNING_GROUP), state
    )
    return cars.select(
        *_CAR_KEYS,
        F.col("options.station_id").alias("top_stations"),
        _state_expr().alias("state"),
    )


def choose_stations(cars: DataFrame, state: FleetState, seed: int) -> DataFrame:
    """Select each car's epsilon-greedy ``choice`` and its ``option``, all from the same board snapshot."""
    car_options = _with_station_options(
        state.car_states.join(cars, "car_id", "left_semi"), state
    )
    q_tables = state.q_values.groupBy("car_id", "state_key").agg(
        policy.action_values().alias("values")
    )
    steps = fill(F.col("steps"), 0)
    q_values = fill(F.col("values"), F.array_repeat(F.lit(0.0), ACTIONS))
    should_explore, random_action = policy.draw_exploration(
        F.col("car_id"), steps, seed
    )
    choice = case_when(
        (should_explore, random_action.cast("int")),
        otherwise=policy.greedy_action(q_values),
    )
    return (
        car_options.withColumn("state_key", policy.state_key(_state_expr()))
        .join(q_tables, ["car_id", "state_key"], "left")
        .join(state.learners.select("car_id", "steps", "rewards"), "car_id", "left")
        .withColumns(
            {
                "choice": choice,
                "option": F.get("options", choice),
                "steps": steps,
                "values": q_values,
            }
        )
        .select("car_id", "choice", "option", "state_key", "values", "steps", "rewards")
    )


def with_learning_updates(placements: DataFrame) -> DataFrame:
    """Add a Q-learning update, based on the assigned ``slots``, to rows with ``choose_stations`` output."""
    state_key = F.col("state_key")
    reward = _reward_expr(F.col("option"), F.size("slots"))
    q_value = policy.updated_q_value(
        F.get("values", "choice"), reward, F.array_max("values")
    )
    rewards = F.array_append(fill(F.col("rewards"), F.array()), reward)
    updates = {
        "lesson": F.struct(
            state_key,
            reward.alias("reward"),
            state_key.alias("next_key"),
            q_value.alias("q_value"),
        ),
        "steps": F.col("steps") + 1,
        "rewards": F.reverse(
            F.slice(F.reverse(rewards), 1, policy.REWARD_AVERAGE_WINDOW)
        ),
    }
    return placements.withColumns(
        {
            name: F.when(state_key.isNotNull(), column)
            for name, column in updates.items()
        }
    )


def compute_action_rewards(state: FleetState) -> DataFrame:
    """Compute each agent's reward for each action, assuming no other car makes a booking."""
    agents = state.car_states.filter(
        policy.uses_learning_policy(F.col("car_group"), F.col("current_soc"))
    )
    soc = F.col("soc")
    option = F.get("options", F.col("action"))
    slot_count = F.least(charging.slots_needed(soc), fill(option["free"], 0))
    return (
        _with_station_options(agents, state)
        .withColumn("action", F.explode(F.sequence(F.lit(0), F.lit(ACTIONS - 1))))
        .select(
            *_CAR_KEYS,
            "action",
            option["station_id"].alias("station_id"),
            slot_count.alias("slot_count"),
            _reward_expr(option, slot_count).alias("reward"),
        )
    )


def with_state_keys(q_transitions: DataFrame) -> DataFrame:
    """Encode each transition's state and next state as ``state_key`` and ``next_key``."""
    keys = [
        policy.state_key(F.col("state")).alias("state_key"),
        policy.state_key(F.col("next_state")).alias("next_key"),
    ]
    return q_transitions.select(*_CAR_KEYS, "step", *keys, "action", "reward")


def compute_q_updates(transitions: DataFrame) -> DataFrame:
    """Run Q-learning over each car's transitions in step order and return one row per update.

    Expects deduplicated ``with_state_keys`` output. Each car's history is streamed, so a task only
    holds the current car's Q-table in memory.
    """
    schema = """fleet_id bigint, car_id string, step bigint, update_no bigint, state_key string, action int,
        q_before double, q_after double"""
    return fold_sorted(
        union_stages(transitions),
        _CAR_KEYS,
        ["stage", "step"],
        _run_q_learning,
        schema,
        heavy=True,
    )


def _run_q_learning(slices: Iterator[ColumnBatch]) -> Iterator[ColumnBatch]:
    q_table = policy.QTable()
    for batch in slices:
        first_update_no = q_table.steps + 1
        transition_columns = [
            batch[name].tolist()
            for name in ("state_key", "action", "reward", "next_key")
        ]
        q_values = np.array(list(map(q_table.learn, *transition_columns))).reshape(
            -1, 2
        )
        yield {name: batch[name] for name in ("step", "state_key", "action")} | {
            "update_no": np.arange(first_update_no, q_table.steps + 1),
            "q_before": q_values[:, 0],
            "q_after": q_values[:, 1],
        }


def build_q_table(updates: DataFrame) -> DataFrame:
    """Aggregate ``compute_q_updates`` output to the final ``q_value`` and ``visits`` per car, state and action."""
    return updates.groupBy(*Q_KEY).agg(
        F.max_by("q_after", "update_no").alias("q_value"), F.count("*").alias("visits")
    )


def extract_greedy_policy(q_values: DataFrame) -> DataFrame:
    """Return each car's best action in each state it has acted in. Untried actions have a Q-value of 0."""
    states = q_values.groupBy(*_CAR_KEYS, "state_key").agg(
        policy.action_values().alias("values"),
        F.count("*").cast("int").alias("actions_tried"),
    )
    best = policy.greedy_action(F.col("values"))
    return states.select(
        *_CAR_KEYS,
        "state_key",
        best.alias("best_action"),
        F.get("values", best).alias("best_q"),
        "actions_tried",
    )


def select_next_actions(
    transitions: DataFrame,
    greedy_policy: DataFrame,
    nearest_stations: DataFrame,
    seed: int = 0,
) -> DataFrame:
    """Select each car's next action and the corresponding station, given the state after its last transition.

    Each car explores with its own epsilon and otherwise follows ``greedy_policy``, the output of
    ``extract_greedy_policy``. The transitions must be deduplicated.
    """
    current_states = transitions.groupBy(*_CAR_KEYS).agg(
        F.count("*").alias("steps"), F.max_by("next_key", "step").alias("state_key")
    )
    should_explore, random_action = policy.draw_exploration(
        F.col("car_id"), F.col("steps"), seed
    )
    greedy_action = fill(F.col("best_action"), 0)
    actions = current_states.join(
        greedy_policy, [*_CAR_KEYS, "state_key"], "left"
    ).select(
        *_CAR_KEYS,
        policy.exploration_rate(F.col("steps")).alias("epsilon"),
        greedy_action.alias("greedy_action"),
        should_explore.alias("explored"),
        case_when(
            (should_explore, random_action.cast("int")), otherwise=greedy_action
        ).alias("action"),
    )
    stations = nearest_stations.select(
        "car_id", F.col("choice").alias("action"), "station_id"
    )
    return actions.join(stations, ["car_id", "action"], "left").select(
        *actions.columns, "station_id"
    )


def _get_distinct_rewards(q_transitions: DataFrame) -> DataFrame:
    return q_transitions.select(*_CAR_KEYS, "step", "reward").distinct()


def _count_steps(rewards: DataFrame) -> DataFrame:
    steps = F.count("*")
    return rewards.groupBy(*_CAR_KEYS).agg(
        steps.alias("steps"), policy.exploration_rate(steps).alias("epsilon")
    )


def _get_recent_rewards(rewards: DataFrame, limit: int) -> DataFrame:
    return top_n_per_key(rewards, _CAR_KEYS, [F.desc("step")], limit, "recency")


def learners(q_transitions: DataFrame) -> DataFrame:
    """Build the ``learners`` table: step count, exploration rate and recent rewards (oldest first) per car."""
    rewards = _get_distinct_rewards(q_transitions)
    sorted_rewards = F.sort_array(F.collect_list(F.struct("step", "reward")))[
        "reward"
    ].alias("rewards")
    return _count_steps(rewards).join(
        _get_recent_rewards(rewards, policy.REWARD_AVERAGE_WINDOW)
        .groupBy(*_CAR_KEYS)
        .agg(sorted_rewards),
        _CAR_KEYS,
    )


def compute_agent_stats(agents: DataFrame) -> DataFrame:
    """Compute the last reward and the mean recent reward for each row of the ``learners`` table."""
    rewards = F.col("rewards")
    avg_reward = array_sum(rewards) / F.size(rewards)
    return agents.select(
        *_CAR_KEYS,
        "steps",
        "epsilon",
        F.element_at(rewards, -1).alias("last_reward"),
        avg_reward.alias("avg_reward"),
    )


def summarize_agents(fleets: DataFrame, q_transitions: DataFrame) -> DataFrame:
    """Return the agent count, total update count and mean exploration rate per fleet."""
    totals = (
        _count_steps(q_transitions.select(*_CAR_KEYS, "step").distinct())
        .groupBy("fleet_id")
        .agg(
            F.count("*").alias("agent_count"),
            F.sum("steps").alias("steps"),
            F.avg("epsilon").alias("epsilon"),
        )
    )
    defaults = {"agent_count": 0, "steps": 0, "epsilon": policy.EPSILON_START}
    return fleets.select("fleet_id").join(totals, "fleet_id", "left").fillna(defaults)


def get_reward_history(q_transitions: DataFrame) -> DataFrame:
    """Return each car's most recent rewards.

    ``reported`` flags the fleet's top rewards among the last ``REWARDS_OFFERED`` of each car.
    """
    history = _get_recent_rewards(
        _get_distinct_rewards(q_transitions), policy.REWARD_HISTORY_SIZE
    )
    candidates = history.filter(F.col("recency") <= policy.REWARDS_OFFERED)
    top_rewards = top_n_per_key(
        candidates,
        ["fleet_id"],
        [F.desc("reward"), "car_id", F.desc("step")],
        policy.REWARDS_REPORTED,
        "place",
    )
    reported = top_rewards.groupBy(*_CAR_KEYS).agg(
        F.collect_list("step").alias("reported_steps")
    )
    is_reported = fill(F.array_contains("reported_steps", F.col("step")), False).alias(
        "reported"
    )
    return history.join(reported, _CAR_KEYS, "left").select(
        *_CAR_KEYS, "step", "recency", "reward", is_reported
    )


def train_pooled_policy(transitions: DataFrame) -> DataFrame:
    """Train one Q-table per fleet by value iteration over the transitions of all its cars.

    Expects deduplicated ``with_state_keys`` output, which is first aggregated into a transition model:
    the count and total reward per state, action and next state. Models within the task limit are solved
    in a single task, and larger ones with iterative joins.
    """
    state_action_keys = ["fleet_id", "state_key", "action"]
    model = materialize(
        transitions.groupBy(*state_action_keys, "next_key").agg(
            F.count("*").alias("times"), F.sum("reward").alias("reward")
        )
    )
    large_fleets = find_large_fleets(
        (model, TaskLimits.of(model.sparkSession).model_links)
    )
    q_values = dispatch_by_fleet_size(
        large_fleets, [model], _solve_in_tasks, _solve_with_joins
    )
    visit_counts = transitions.groupBy(*state_action_keys).agg(
        F.count("*").alias("visits"), F.count_distinct("car_id").alias("cars")
    )
    return visit_counts.join(q_values, state_action_keys)


def _estimate_iterations(max_abs_reward: float) -> int:
    """Return the number of iterations needed to converge within the tolerance.

    The error starts at no more than ``max_abs_reward / (1 - DISCOUNT)`` and shrinks by the discount
    factor on each iteration.
    """
    initial_error = max(max_abs_reward / (1 - DISCOUNT), 2 * VALUE_ITERATION_TOLERANCE)
    return math.ceil(math.log(VALUE_ITERATION_TOLERANCE / initial_error, DISCOUNT))


def _solve_in_tasks(model: DataFrame) -> DataFrame:
    schema = "fleet_id bigint, state_key string, action int, q_value double"
    order_by = ["stage", "state_key", "action", "next_key"]
    return fold_sorted(
        model.withColumn("stage", F.lit(0)),
        ["fleet_id"],
        order_by,
        _iterate_values,
        schema,
    )


def _iterate_values(slices: Iterator[ColumnBatch]) -> Iterator[ColumnBatch]:
    for _, model in collect_stages(slices):
        state_keys, state_ids = np.unique(
            np.stack([model["state_key"], model["next_key"]]), return_inverse=True
        )
        q_indices = state_ids[0] * ACTIONS + model["action"]
        table_size = len(state_keys) * ACTIONS
        visits = np.bincount(q_indices, model["times"], table_size)
        q_values = np.zeros(table_size)
        for _ in range(
            _estimate_iterations(np.abs(model["reward"] / model["times"]).max())
        ):
            state_values = q_values.reshape(-1, ACTIONS).max(axis=1)
            returns = (
                model["reward"] + DISCOUNT * model["times"] * state_values[state_ids[1]]
            )
            q_values = np.bincount(q_indices, returns, table_size) / clip_lower(
                visits, 1
            )
        visited = np.flatnonzero(visits)
        yield {
            "state_key": state_keys[visited // ACTIONS],
            "action": visited % ACTIONS,
            "q_value": q_values[visited],
        }


def _solve_with_joins(model: DataFrame) -> DataFrame:
    model = materialize(model)
    max_abs_reward = model.agg(F.max(F.abs(F.col("reward") / F.col("times")))).first()[
        0
    ]
    state_values = model.select(
        "fleet_id", "next_key", F.lit(0.0).alias("best")
    ).filter("false")
    returns = F.col("reward") + DISCOUNT * F.col("times") * fill(F.col("best"), 0.0)
    for _ in range(_estimate_iterations(max_abs_reward)):
        q_values = materialize(
            model.join(state_values, ["fleet_id", "next_key"], "left")
            .groupBy("fleet_id", "state_key", "action")
            .agg((F.sum(returns) / F.sum("times")).alias("q_value"))
        )
        by_state = q_values.groupBy("fleet_id", F.col("state_key").alias("next_key"))
        state_values = by_state.agg(F.array_max(policy.action_values()).alias("best"))
    return q_values
