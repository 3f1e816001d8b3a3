"""Streaming jobs that track per-car state, commands and Q-learning updates."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampyard.functions.clock import epoch_micros, from_epoch_micros
from ampyard.functions.labels import is_start, is_start_or_stop
from ampyard.functions.policy import QTable, exploration_rate
from ampyard.functions.values import fill
from ampyard.operators import learning, occupancy, upserts, vehicles
from ampyard.operators.control.tick import Q_KEY
from ampyard.sources.tables import SCHEMAS, empty_table, read_table
from ampyard.streaming.ordered import Event, Fold, fold_in_order
from ampyard.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamJob, StreamOptions
from ampyard.streaming.sinks import WITHDRAWN

CAR_STATE_SCHEMA = """fleet_id bigint, car_id string, last_seq bigint, managed boolean, current_soc double,
    current_battery_kwh double, priority int, plugged_in boolean, x double, y double"""
VEHICLES_SCHEMA = """fleet_id bigint, car_id string, soc double, x double, y double, target_x double,
    target_y double, charging boolean, interval_idx int, day_of_week int"""
OCCUPANCY_CHANGES_SCHEMA = """seq bigint, fleet_id bigint, station_id string, car_id string, delta int,
    active_chargers bigint"""
SWITCHES_SCHEMA = """seq bigint, fleet_id bigint, car_id string, ts timestamp_ntz, reason string, charging boolean,
    held_commands bigint, flapping boolean"""
POLICY_UPDATES_SCHEMA = """fleet_id bigint, car_id string, step bigint, update_no bigint, action int,
    q_before double, q_after double, epsilon double"""

_CAR_KEYS = ["fleet_id", "car_id"]
_NULL_TIMESTAMP = -(2**63)


def stream_car_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert each reporting car's latest state into the ``cars`` table, starting from its saved state.

    Telemetry does not overwrite the battery values of controller-managed cars.
    """
    job = StreamJob(spark, "car_state", data_dir, output, checkpoint, options)
    saved_states = read_table(spark, data_dir, "car_states")
    cars = job.table("cars", *_CAR_KEYS)

    def upsert_cars(batch_df: DataFrame, version: int) -> None:
        merged_df = upserts.merge_reports(saved_states, batch_df).where(
            F.col("last_seq").isNotNull()
        )
        cars.write(job.result(merged_df, CAR_STATE_SCHEMA), version)

    job.run(cars=(upserts.report_digest(job.stream("telemetry")), upsert_cars))
    return job.result(cars.read(), CAR_STATE_SCHEMA)


def command_feedback(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Apply commands to each saved car's vehicle-side state: charge, position, target and clock.

    The ``vehicles`` table is initialized with all saved cars. The clock is stored once per fleet in
    ``clocks``, so that advancing to a new slot does not rewrite every car.
    """
    job = StreamJob(spark, "command_feedback", data_dir, output, checkpoint, options)
    saved_states = read_table(spark, data_dir, "car_states")
    cars = job.table("vehicles", *_CAR_KEYS)
    clocks = job.table("clocks", "fleet_id")
    commands = job.stream("charging_commands")

    def upsert_vehicles(batch_df: DataFrame, version: int) -> None:
        affected_cars = (
            saved_states.join(batch_df, _CAR_KEYS, "left_semi")
            if version
            else saved_states
        )
        cars.write(vehicles.apply_commands(affected_cars, batch_df), version)

    job.run(
        vehicles=(vehicles.aggregate_latest_commands(commands), upsert_vehicles),
        clocks=(vehicles.get_fleet_clocks(commands), clocks.write),
    )
    if (vehicles_df := cars.read()) is not None:
        return job.result(
            vehicles.with_fleet_clock(vehicles_df, clocks.read()), VEHICLES_SCHEMA
        )
    empty_commands = empty_table(spark, SCHEMAS["charging_commands"])
    initial_df = vehicles.apply_commands(
        saved_states, vehicles.aggregate_latest_commands(empty_commands)
    )
    return job.result(
        vehicles.with_fleet_clock(
            initial_df, vehicles.get_fleet_clocks(empty_commands)
        ),
        VEHICLES_SCHEMA,
    )


def stream_occupancy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Write station arrivals and departures to the ``changes`` table, with a running occupancy count.

    Emits one row per arrival (``delta`` 1) or departure (-1), in command ``seq`` order. A stop command
    removes its car from all stations.
    """
    job = StreamJob(spark, "occupancy", data_dir, output, checkpoint, options)
    known_stations = read_table(spark, data_dir, "stations").select(
        "station_id", F.lit(True).alias("is_known")
    )
    events = occupancy.get_occupancy_events(job.stream("charging_commands")).join(
        known_stations, "station_id", "left"
    )
    valid_events = events.where("station_id IS NULL OR is_known").drop("is_known")
    shards = job.shards()
    deltas = fold_in_order(valid_events, _CAR_KEYS, _OccupancyChangeFold(), shards)
    running_counts = fold_in_order(
        deltas.drop("revision"),
        ["fleet_id", "station_id"],
        _OccupancyCountFold(),
        shards,
    )
    changes = job.table("changes", "station_id", "seq")
    job.run(changes=(running_counts, changes.write))
    return job.result(changes.read(), OCCUPANCY_CHANGES_SCHEMA)


def stream_charging_switches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Write each car's charging status changes to the ``switches`` table, and flag flapping.

    A switch is ``flapping`` if the previous status lasted for only one command. The tolerance in the
    cars' price limit is meant to prevent this.
    """
    job = StreamJob(spark, "charging_switches", data_dir, output, checkpoint, options)
    commands = job.stream("charging_commands").where(is_start_or_stop())
    statuses = commands.select(
        "seq", *_CAR_KEYS, "ts", "reason", is_start().alias("charging")
    )
    # The fold only passes the timestamp through, so encode it as an integer to survive the pandas round trip.
    encoded_df = statuses.withColumn(
        "ts", fill(epoch_micros(F.col("ts")), _NULL_TIMESTAMP)
    )
    folded_df = fold_in_order(
        encoded_df, _CAR_KEYS, _ChargingSwitchFold(), job.shards()
    )
    decoded_df = folded_df.withColumn(
        "ts", from_epoch_micros(F.nullif("ts", F.lit(_NULL_TIMESTAMP)))
    )
    switches = job.table("switches", "seq")
    job.run(switches=(decoded_df, switches.write))
    return job.result(switches.read(), SWITCHES_SCHEMA)


def stream_policy_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Train each car's ``q_values`` on streaming transitions, and log each step to the ``updates`` table.

    Returns the learning curve: one row per car and step, with the Q-value before and after the update.
    Results match training in step order, even if steps arrive out of order.
    """
    job = StreamJob(spark, "policy_updates", data_dir, output, checkpoint, options)
    updates = job.table("updates", "car_id", "step")
    q_values = job.table("q_values", *Q_KEY)

    def write_updates(batch_df: DataFrame, version: int) -> None:
        learning_curve = batch_df.withColumn(
            "epsilon", exploration_rate(F.col("update_no"))
        )
        latest_q_values = batch_df.groupBy(*Q_KEY).agg(
            F.max_by("q_after", "update_no").alias("q_value")
        )
        job.write(version, {updates: learning_curve, q_values: latest_q_values})

    transitions = learning.with_state_keys(job.stream("q_transitions"))
    job.run(
        updates=(
            fold_in_order(transitions, _CAR_KEYS, _QLearningFold()).where(
                ~F.col(WITHDRAWN)
            ),
            write_updates,
        )
    )
    return job.result(updates.read(), POLICY_UPDATES_SCHEMA)


class _OccupancyChangeFold(Fold):
    """Derive a car's arrivals and departures from ``get_occupancy_events``. State keys are its current stations."""

    schema = "seq long, station_id string, delta int"

    def apply(self, state: dict, events: list[Event], through: int) -> Iterator[dict]:
        for event in events:
            if event["station_id"] is None:
                yield from (
                    event | {"station_id": station_id, "delta": -1}
                    for station_id in sorted(state)
                )
                state.clear()
            elif event["station_id"] not in state:
                state[event["station_id"]] = True
                yield event | {"delta": 1}


class _OccupancyCountFold(Fold):
    """Compute a station's running car count from the deltas emitted by ``_OccupancyChangeFold``."""

    schema = "seq long, car_id string, delta int, active_chargers long"

    def apply(self, state: dict, events: list[Event], through: int) -> Iterator[dict]:
        for change in events:
            if not change[WITHDRAWN]:
                state["active_chargers"] = (
                    state.get("active_chargers", 0) + change["delta"]
                )
                yield change | state


class _ChargingSwitchFold(Fold):
    """Emit the commands that change a car's charging status. ``ts`` is in epoch microseconds."""

    schema = "seq long, ts long, reason string, charging boolean, held_commands long, flapping boolean"

    def apply(self, state: dict, events: list[Event], through: int) -> Iterator[dict]:
        for command in events:
            if command["charging"] != state.get("charging", False):
                yield command | {
                    "held_commands": state.get("held"),
                    "flapping": state.get("held") == 1,
                }
                state.update(charging=command["charging"], held=0)
            if state:
                state["held"] += 1


class _QLearningFold(Fold):
    """Apply a car's Q-learning updates in step order."""

    position = "step"
    ids = ("step",)
    schema = "step long, update_no long, state_key string, action int, q_before double, q_after double"

    def apply(self, state: dict, events: list[Event], through: int) -> Iterator[dict]:
        q_table = QTable(**state)
        for event in events:
            q_before, q_after = q_table.learn(
                event["state_key"], event["action"], event["reward"], event["next_key"]
            )
            yield event | {
                "update_no": q_table.steps,
                "q_before": q_before,
                "q_after": q_after,
            }
        state.update(entries=q_table.entries(), steps=q_table.steps)
