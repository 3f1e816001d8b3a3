"""Q-learning policy: state discretization, rewards and epsilon-greedy exploration."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from ampyard.functions.charging import EMERGENCY_SOC, PLANNING_SOC
from ampyard.functions.travel import travel_eur
from ampyard.functions.values import Bands, Value, clip_lower, case_when, comparable

LEARNING_GROUP = "ai"
COST_RULE_GROUP = "heuristic"
POLICIES = (COST_RULE_GROUP, LEARNING_GROUP)

# Q-learning hyperparameters.
LEARNING_RATE = 0.15
DISCOUNT = 0.85
EPSILON_START = 0.8
EPSILON_FLOOR = 0.1
EPSILON_DECAY = 0.997

# Actions 0 to 2 book the nearest, second-nearest or third-nearest station; action 3 makes no booking.
STATION_CHOICES = 3
ACTIONS = STATION_CHOICES + 1

# Number of rewards retained per car, averaged per car, contributed per car and reported per fleet.
REWARD_HISTORY_SIZE = 200
REWARD_AVERAGE_WINDOW = 20
REWARDS_OFFERED = 5
REWARDS_REPORTED = 50

# State discretization bands and SoC-dependent rewards.
SOC_LEVEL = Bands({0.3: 0, 0.5: 1}, beyond=2)
DISTANCE_LEVEL = Bands({3.0: 0, 7.0: 1}, beyond=2)
MISSING_STATION_LEVELS = [1, 1, 1, 1]
TREND_NAMES = ("falling", "stable", "rising")
URGENCY_BONUS = Bands({0.3: 3.0, 0.5: 1.0}, beyond=0.0)
NO_BOOKING_REWARD = Bands({0.3: -5.0}, beyond=-1.0)


def uses_learning_policy(car_group: Value, soc: Value) -> Value:
    """Return whether Q-learning selects a car's station. Emergencies in either group use the nearest one."""
    return (car_group == LEARNING_GROUP) & (soc >= EMERGENCY_SOC) & (soc < PLANNING_SOC)


def trend_level(booked_now: Value, next_mean: Value) -> Value:
    """Return the booking trend as an index into ``TREND_NAMES``.

    The trend is stable unless the mean of the next two slots differs from the current slot by more than 20%.
    """
    return case_when(
        (next_mean > booked_now * 1.2, 2),
        (next_mean < booked_now * 0.8, 0),
        otherwise=1,
    )


def discretize_station(
    price: Value,
    base_price: Value,
    bookings: Value,
    capacity: Value,
    distance: Value,
    trend: Value,
) -> list[Value]:
    """Return a station's four discrete state features: price, occupancy, distance and trend."""
    return [
        case_when(
            (price < base_price * 0.9, 0), (price < base_price * 1.3, 1), otherwise=2
        ),
        case_when((bookings == 0, 0), (bookings < capacity * 0.6, 1), otherwise=2),
        DISTANCE_LEVEL(distance),
        trend,
    ]


def booking_reward(
    soc: Value, slots: Value, price: Value, base_price: Value, distance: Value
) -> Value:
    """Compute the reward for a booking, favoring low prices, short distances and low SoC."""
    base_reward = (2 - price / base_price) * slots - 2 * travel_eur(
        distance, base_price
    )
    return base_reward + URGENCY_BONUS(soc)


def updated_q_value(old_q: Value, reward: Value, max_next_q: Value) -> Value:
    """Apply the Q-learning update rule, given the reward and the next state's maximum Q-value."""
    return old_q + LEARNING_RATE * (reward + DISCOUNT * max_next_q - old_q)


def exploration_rate(steps: Value) -> Value:
    """Return epsilon, the probability of a random action, after ``steps`` updates."""
    return clip_lower(EPSILON_START * EPSILON_DECAY**steps, EPSILON_FLOOR)


def draw_exploration(
    car_id: Column | str, steps: Column | int, seed: int
) -> tuple[Value, Value]:
    """Return whether a car explores at its next decision, and the random action to take if it does.

    Both are derived from a hash of the seed, step count and car ID, so task retries are deterministic.
    """
    if isinstance(car_id, Column):
        digest = F.sha2(
            F.concat_ws(":", F.lit(str(seed)), steps.cast("string"), car_id), 256
        )
        explore_hash, action_hash = (
            F.conv(F.substring(digest, start, 8), 16, 10).cast("long")
            for start in (1, 9)
        )
    else:
        digest = hashlib.sha256(f"{seed}:{steps}:{car_id}".encode()).hexdigest()
        explore_hash = int(digest[:8], 16)
        action_hash = int(digest[8:16], 16)
    return explore_hash / 2**32 < exploration_rate(steps), action_hash % ACTIONS


def state_key(state: Column) -> Column:
    """Encode the 13 state features as a 13-digit string."""
    return F.concat_ws("", state.cast("array<string>"))


def decode_state_key(key: Column) -> Column:
    """Decode a ``state_key`` into an array of 13 state features."""
    return F.regexp_extract_all(key, F.lit("[0-9]"), 0).cast("array<int>")


def action_values() -> Column:
    """Aggregate ``q_value`` into an array indexed by ``action``, with 0 for untried actions."""
    q_values = [
        F.max(F.when(F.col("action") == action, F.col("q_value")))
        for action in range(ACTIONS)
    ]
    return F.array(*[F.coalesce(value, F.lit(0.0)) for value in q_values])


def greedy_action(q_values: Column) -> Column:
    """Return the action with the highest Q-value, breaking ties by lowest index."""
    sort_keys = F.transform(q_values, comparable)
    return (F.array_position(sort_keys, F.array_max(sort_keys)) - 1).cast("int")


class QTable:
    """Q-values, step count and recent rewards for a single car."""

    def __init__(
        self,
        entries: Iterable[dict] = (),
        steps: int = 0,
        rewards: Iterable[float] = (),
    ):
        self.steps = int(steps)
        self.rewards = list(rewards)
        self._values: dict[str, list[float]] = {}
        for entry in entries:
            self.values(entry["state_key"])[int(entry["action"])] = entry["q_value"]

    def entries(self) -> list[dict]:
        """Return the nonzero Q-values in the format accepted by the constructor."""
        return [
            {"state_key": key, "action": action, "q_value": value}
            for key, q_values in self._values.items()
            for action, value in enumerate(q_values)
            if value
        ]

    def values(self, key: str) -> list[float]:
        """Return the Q-value of each action in a state, with 0 for untried actions."""
        return self._values.setdefault(key, [0.0] * ACTIONS)

    def best_action(self, key: str) -> int:
        """Return the best action for a state, using the same rule as ``greedy_action``."""
        return int(comparable(np.array(self.values(key))).argmax())

    def learn(
        self, key: str, action: int, reward: float, next_key: str
    ) -> tuple[float, float]:
        """Update the table with one transition and return the action's old and new Q-values."""
        q_values = self.values(key)
        old_q = q_values[action]
        q_values[action] = updated_q_value(old_q, reward, max(self.values(next_key)))
        self.steps += 1
        self.rewards = [*self.rewards[1 - REWARD_AVERAGE_WINDOW :], reward]
        return old_q, q_values[action]
