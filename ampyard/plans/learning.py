"""Jobs that train, serve and inspect the station-selection policies of Q-learning cars (agents)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ampyard.operators import learning, message_reports, routing
from ampyard.operators.control.state import FleetState
from ampyard.sources.messages import read_statuses
from ampyard.sources.storage import resolve_output_folder
from ampyard.sources.tables import read_table, read_tables, write_table, write_tables


def _load_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.with_state_keys(
        read_table(spark, data_dir, "q_transitions")
    ).distinct()


def _train_q_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.build_q_table(
        learning.compute_q_updates(_load_transitions(spark, data_dir))
    )


def policy_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each agent's state of charge and three nearest stations as the policy's 13 discrete features.

    The first feature is the state of charge, followed by price, occupancy, distance and trend for each
    station, each 0, 1 or 2. All features of a missing station default to 1.
    """
    return learning.encode_states(FleetState.read(spark, data_dir))


def policy_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's immediate reward for each of its four actions.

    Actions 0 to 2 book at the three nearest stations and action 3 books nothing. Cheap, nearby and urgent
    bookings score highest; booking nothing is penalised. Shows which behaviour the reward encourages.
    """
    return learning.compute_action_rewards(FleetState.read(spark, data_dir))


def policy_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train each agent's policy on its own transition history, and return the Q-values.

    Writes ``q_values`` and ``learners`` to the ``policy`` folder. Add these two tables to a saved state
    to warm-start the controller with the trained agents.
    """
    tables = {
        "q_values": _train_q_table(spark, data_dir),
        "learners": learning.learners(read_table(spark, data_dir, "q_transitions")),
    }
    return write_tables(
        f"{resolve_output_folder(spark, output, 'policy_training')}/policy", tables
    )["q_values"]


def shared_policy_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train one policy per fleet on its cars' pooled transitions, and write it as ``fleet_q_values``.

    A single car takes too few steps for its own Q-values to converge.
    """
    pooled_q_values = learning.train_pooled_policy(_load_transitions(spark, data_dir))
    return write_table(
        pooled_q_values,
        resolve_output_folder(spark, output, "shared_policy"),
        "fleet_q_values",
    )


def greedy_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's greedy policy: its highest-valued action in every visited state.

    One row per car and state. Untried actions have a Q-value of 0 and can be selected. Ties go to the
    lowest action index.
    """
    return learning.extract_greedy_policy(_train_q_table(spark, data_dir))


def policy_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each agent's next station from its trained policy, using its own exploration rate.

    An agent's current state is the next state of its latest transition. Random draws depend only on the
    car and its step count, so the result is deterministic.
    """
    transitions = _load_transitions(spark, data_dir)
    car_states, stations = read_tables(spark, data_dir, "car_states", "stations")
    learners = car_states.join(
        transitions.select("car_id").distinct(), "car_id", "left_semi"
    )
    return learning.select_next_actions(
        transitions,
        greedy_policy(spark, data_dir),
        routing.nearest_stations(learners, stations),
    )


def agent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's training progress: steps, exploration rate and recent rewards.

    ``steps`` counts distinct decisions. The exploration rate decays from 0.8 to 0.1 as steps increase.
    ``avg_reward`` is the mean of the last 20 rewards.
    """
    return learning.compute_agent_stats(
        learning.learners(read_table(spark, data_dir, "q_transitions"))
    )


def reported_agent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's training progress as last reported in a controller status message."""
    return message_reports.reported_learners(
        read_statuses(spark, data_dir, message_reports.LEARNER_PATHS)
    )


def agent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each fleet's training progress: agent count, total updates and mean exploration rate.

    A fleet without agents defaults to the initial exploration rate, 0.8.
    """
    return learning.summarize_agents(
        *read_tables(spark, data_dir, "fleets", "q_transitions")
    )


def reported_agent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's training progress and top rewards as last reported by the controller."""
    statuses = read_statuses(spark, data_dir, message_reports.LEARNING_SUMMARY_PATHS)
    return message_reports.reported_learning_summary(statuses)


def reward_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each agent's last 200 rewards, flagging those included in its fleet's status message.

    ``recency`` is 1 for an agent's latest reward. The status message reports the fleet's top 50 among
    each agent's last five rewards.
    """
    return learning.get_reward_history(read_table(spark, data_dir, "q_transitions"))
