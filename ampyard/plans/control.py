"""Controller batch jobs: a full tick, its individual steps, and a backtest over the logs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampyard.functions.clock import tick_of, tick_start
from ampyard.operators import outbox
from ampyard.operators.control import (
    allocation,
    districts,
    planning,
    replay,
    tick,
    turns,
)
from ampyard.operators.control.state import (
    BOTH_POLICIES,
    COST_RULE_ONLY,
    FleetState,
    Strategy,
)
from ampyard.operators.primitives.keyed import upsert
from ampyard.operators.reservations import advance_clocks
from ampyard.sources import storage
from ampyard.sources.storage import materialize, resolve_output_folder
from ampyard.sources.tables import read_table, read_tables, table_path, write_tables

_CAR_KEYS = ["fleet_id", "car_id"]


def charging_control_tick(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strategy: Strategy = BOTH_POLICIES,
) -> DataFrame:
    """Run one full tick from the saved state: plan, allocate, issue commands and save the next state.

    The ``tick`` folder is written atomically with the outgoing ``messages``, the ``decisions`` and all
    state tables, so it can be the next tick's ``data_dir``. The job is idempotent: if the folder already
    contains this tick, nothing is sent or written again. Returns each car's plan and command.
    """
    return _run_single_tick(
        spark, data_dir, output, lambda state: tick.run_tick(state, strategy)
    )


def charging_control_tick_relaxed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strategy: Strategy = BOTH_POLICIES,
) -> DataFrame:
    """Run one full tick, planning very large fleets in parallel by district, including learning agents.

    Only the planning differs from ``charging_control_tick``, at nearly the same cost per booking. All
    agents act on the same board snapshot, so their next state never reflects their own booking.
    """

    def run(state: FleetState) -> tick.Outcome:
        return tick.finish_tick(state, districts.plan_relaxed(state, strategy))

    return _run_single_tick(spark, data_dir, output, run)


def _run_single_tick(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    run: Callable[[FleetState], tick.Outcome],
) -> DataFrame:
    folder = f"{resolve_output_folder(spark, output, 'control_tick')}/tick"
    state = FleetState.read(spark, data_dir)
    clocks = advance_clocks(state.fleets)
    if not storage.exists(spark, folder):
        with storage.scratch_space(spark):
            outcome = run(state)
            updated_state = tick.with_decisions(
                state, outcome.decisions, tick.q_values_after(outcome.decisions)
            )
            output_tables = {
                "messages": outbox.controller_messages(outcome, state.stations),
                "decisions": outcome.decisions,
            }
            write_tables(
                folder,
                output_tables
                | updated_state.moved_to(clocks, state.car_states).tables(),
            )
    elif (
        not clocks.select(*state.fleets.columns)
        .exceptAll(read_table(spark, folder, "fleets"))
        .isEmpty()
    ):
        raise FileExistsError(
            f"{folder} holds another tick than the one that follows {data_dir}."
        )
    return allocation.with_actions(
        spark.read.parquet(table_path(folder, "decisions"))
    ).select(
        *_CAR_KEYS,
        "interval_idx",
        "replanned",
        "choice",
        "plan_station_id",
        "reserved_slots",
        "action",
        "reason",
        "station_id",
        "charging_price",
        "new_soc",
    )


def cost_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded telemetry and prices with every car on the cost rule, and compute tick metrics.

    Uses the live controller's tick logic but is deterministic, so runs are comparable. Telemetry is
    replayed as recorded and does not react to the new commands. One row per fleet and tick.
    """
    events = replay.controller_events(
        *read_tables(spark, data_dir, "telemetry", "price_updates")
    )
    totals = replay.tick_totals(
        replay.replay(FleetState.read(spark, data_dir), events, COST_RULE_ONLY)
    )
    return totals.withColumn("tick", tick_start(F.col("tick"))).withColumnRenamed(
        "tick", "tick_start"
    )


def replan_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each fleet's planning order: which cars must replan, why, and how many slots they need.

    The car with the lowest state of charge (SoC) has ``turn`` 1. ``cause`` is ``no_plan``, ``soc_drop``
    (by a tenth since planning), ``periodic`` (after 16 slots), ``past`` (all its slots have elapsed) or
    otherwise ``keep``.
    """
    causes = planning.replan_causes(
        *read_tables(spark, data_dir, "fleets", "car_states", "car_plans")
    )
    return turns.with_turns(causes).select(
        *_CAR_KEYS, "turn", "cause", "target_soc", "slots_needed"
    )


def plan_tick(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Plan one tick with the cost rule. Cars book in ascending SoC order, each against the updated board.

    Writes the new ``bookings`` and ``car_plans``, and the target ``messages``, to the ``plan`` folder.
    """
    state = FleetState.read(spark, data_dir)
    placements = materialize(
        planning.plan_in_turn(state, COST_RULE_ONLY, state.large_fleets())
    )
    target_messages = outbox.target_messages(
        _with_tick(placements, state), state.stations
    )
    _write_plan(state, placements, output, messages=target_messages)
    return placements.select(
        *_CAR_KEYS, "slots_needed", "station_id", "slots", "total_eur"
    )


def plan_tick_learning(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strategy: Strategy = BOTH_POLICIES,
) -> DataFrame:
    """Plan one tick with cost-rule cars and learning agents competing for slots on the same board.

    Writes the new ``bookings`` and ``car_plans`` to the ``plan`` folder, along with the agents'
    ``q_transitions``, updated ``q_values`` and exploration rates (``learners``).
    """
    state = FleetState.read(spark, data_dir)
    placements = materialize(
        planning.plan_in_turn(state, strategy, state.large_fleets())
    )
    _write_plan(
        state,
        placements,
        output,
        q_transitions=tick.transitions_of(placements),
        q_values=upsert(state.q_values, tick.q_values_after(placements), *tick.Q_KEY),
        learners=upsert(state.learners, tick.learners_after(placements), "car_id"),
    )
    return placements.select(
        *_CAR_KEYS,
        "slots_needed",
        "learner",
        "choice",
        "station_id",
        "slots",
        "total_eur",
    )


def plan_tick_relaxed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Plan very large fleets in parallel by district, at nearly the same cost as the exact plan.

    Writes the new ``bookings`` and ``car_plans`` to the ``plan`` folder.
    """
    state = FleetState.read(spark, data_dir)
    placements = materialize(districts.plan_relaxed(state, COST_RULE_ONLY))
    _write_plan(state, placements, output)
    return placements.select(*_CAR_KEYS, "slots_needed", "station_id", "slots")


def _write_plan(
    state: FleetState,
    placements: DataFrame,
    output: str | None,
    **extra_tables: DataFrame,
) -> None:
    planned_state = planning.apply_placements(state, placements)
    folder = (
        f"{resolve_output_folder(placements.sparkSession, output, 'plan_tick')}/plan"
    )
    write_tables(
        folder,
        {
            "bookings": planned_state.bookings,
            "car_plans": planned_state.car_plans,
            **extra_tables,
        },
    )


def _with_tick(cars: DataFrame, state: FleetState) -> DataFrame:
    return cars.join(
        state.fleets.select(
            "fleet_id", tick_of(F.col("saved_at")).alias("tick"), "day_of_week"
        ),
        "fleet_id",
    )


def _allocate_chargers(state: FleetState) -> DataFrame:
    return allocation.allocate(state, state.boards(), state.large_fleets())


def _load_cars_with_home(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation.with_home(
        *read_tables(spark, data_dir, "car_states", "car_plans", "stations")
    )


def priority_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the charger allocation order: emergencies, cars with a current reservation, then all others.

    Within a bucket, cars are ordered by ascending SoC. A car that started charging as an emergency keeps
    that priority until it reaches 50% SoC.
    """
    return allocation.serving_order(
        allocation.with_buckets(
            _load_cars_with_home(spark, data_dir), read_table(spark, data_dir, "fleets")
        )
    )


def charge_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's price limit, its home station's price, and whether it wants to charge.

    The home station is the one in the car's plan, falling back to its fleet's first station. Cars without
    a reservation for the current slot take a vacant charger only if ``wants_charge`` is true.
    """
    bids = allocation.with_bids(
        _load_cars_with_home(spark, data_dir),
        read_table(spark, data_dir, "station_prices"),
    )
    return bids.select(
        *_CAR_KEYS, "home_station_id", "price", "max_price", "wants_charge"
    )


def allocate_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each fleet's chargers to its cars in strict priority order, with a reason for every car.

    An emergency car tries its home station, then the nearest one that is not fully booked. A car with a
    reservation must have reached its station. Any other car charges at its home station if it is there,
    or at the nearest vacant charger if it accepts the price.
    """
    return _allocate_chargers(FleetState.read(spark, data_dir)).select(
        *_CAR_KEYS, "charging", "reason", "station_id"
    )


def tick_commands(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Generate a command for every car from one tick's allocation, and update its battery state and flags.

    Writes the ``messages`` and the new ``car_states`` to the ``commands`` folder.
    """
    state = FleetState.read(spark, data_dir)
    commands = materialize(allocation.issue_commands(_allocate_chargers(state), state))
    tables = {
        "messages": outbox.command_messages(
            _with_tick(commands, state), state.stations
        ),
        "car_states": upsert(state.car_states, commands, "car_id"),
    }
    write_tables(
        f"{resolve_output_folder(spark, output, 'tick_commands')}/commands", tables
    )
    return commands.withColumnRenamed("current_battery_kwh", "battery_kwh").select(
        *_CAR_KEYS,
        "action",
        "reason",
        "station_id",
        "power_kw",
        "charging_price",
        "reserved",
        "reserved_slots",
        "new_soc",
        "battery_kwh",
        "plugged_in",
        "managed",
        "emergency_charging",
    )
