"""Reporting and maintenance jobs for the reservation board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampyard.functions.clock import tick_of
from ampyard.functions.values import array_sum
from ampyard.operators import board, chargers, graph, outbox, reservations, stations
from ampyard.sources import messages
from ampyard.sources.storage import materialize, resolve_output_folder
from ampyard.sources.tables import read_table, read_tables, write_table, write_tables


def _load_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    return board.build_station_boards(
        *read_tables(spark, data_dir, "stations", "bookings")
    )


def station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each fleet's station settings and derive price limits from its cheapest station.

    One row per fleet. Closed stations are included. A fleet without stations has counts of 0 and no limits.
    """
    return stations.compute_station_totals(
        *read_tables(spark, data_dir, "fleets", "stations")
    )


def willingness_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum prices a car accepts to start and to continue charging, per fleet and charge band.

    Helps operators see why a car is waiting. The limit rises as the state of charge (SoC) falls, and is
    slightly higher for a car that is already charging, to prevent flapping.
    """
    return stations.willingness_table(read_table(spark, data_dir, "stations"))


def slot_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings, projected price and availability of every station and slot.

    One row per station and slot 0-95. The price is the base price times 0.6, 1 or 1.8 when up to 30%, up
    to 60% or over 60% of the chargers are booked, respectively. Cars plan against this view.
    """
    return board.slot_board(_load_boards(spark, data_dir))


def fleet_price_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's total bookings and capacity-weighted projected price for all 96 daily slots.

    Shows when fleet-wide demand raises the charging price. Bookings at unknown stations are ignored.
    """
    return board.price_curve(_load_boards(spark, data_dir))


def slot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the demand trend at each station over the next two slots.

    One row per station and slot. Demand is ``rising`` or ``falling`` if the mean of the next two slots
    differs by more than 20%. The trend is part of the learning agents' state.
    """
    return board.slot_trend(_load_boards(spark, data_dir))


def slot_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's cheapest available slots and their cost for every typical charging duration.

    One row per station and duration of 1 to 22 slots, starting from the fleet's current slot. Price ties
    go to the earlier slot. An offer with fewer slots than requested is not ``complete``.
    """
    offers = board.slot_offers(
        board.with_current_slot(
            _load_boards(spark, data_dir), read_table(spark, data_dir, "fleets")
        )
    )
    return offers.select(
        "fleet_id", "station_id", "slots_needed", "slots", "complete", "charge_eur"
    )


def reservation_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serialize each fleet's board as one status message and write the messages to ``status_outbox``.

    Returns the messages as read back, with station counts, booked slots and booking counts parsed from
    the payload.
    """
    fleets = read_table(spark, data_dir, "fleets")
    ticks = fleets.select(
        "fleet_id", tick_of(F.col("saved_at")).alias("tick"), "interval_idx"
    )
    boards = materialize(
        _load_boards(spark, data_dir)
        .join(ticks, "fleet_id")
        .withColumn("counts", board.upcoming_counts())
    )
    status = write_table(
        outbox.status_messages(ticks, boards),
        resolve_output_folder(spark, output, "status"),
        "status_outbox",
    )
    decoded = messages.with_fields(
        status, messages.STATUS_SCHEMA, "stations.capacity", "reservation_counts"
    )
    return decoded.select(
        "fleet_id",
        "interval_idx",
        F.col("payload").alias("message"),
        F.size("stations").cast("long").alias("station_count"),
        F.sort_array(F.map_keys("reservation_counts").cast("array<int>")).alias(
            "booked_slots"
        ),
        array_sum(F.map_values("reservation_counts"))
        .cast("long")
        .alias("reservation_count"),
    )


def slot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's planned load, load band and overflow for every slot in use.

    Load is computed from the cars' plans rather than from the board, so ``overflow`` identifies the slots
    in which planned cars outnumber chargers.
    """
    return chargers.slot_load(*read_tables(spark, data_dir, "car_plans", "stations"))


def plan_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plans at the same station that overlap in time and therefore cannot share a charger.

    One row per pair of cars, lower id first, with their overlapping slots. The pair count is quadratic in
    a station's bookings per slot; ``slot_load`` reports the same congestion in one row per slot.
    """
    return chargers.plan_conflicts(
        *read_tables(spark, data_dir, "car_plans", "stations")
    )


def charger_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station's plans to its physical chargers, keeping a car on one charger where possible.

    One row per plan and slot, for a Gantt chart of the station. ``charger_no`` is null when all chargers
    are occupied.
    """
    return chargers.build_charger_timeline(
        *read_tables(spark, data_dir, "car_plans", "stations")
    )


def board_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the saved state before a restart by listing mismatched or orphaned bookings and plan slots.

    ``problem`` is the first match among ``unknown_station``, ``unknown_car``, ``not_planned`` and
    ``not_booked``. Returns no rows if the state is consistent.
    """
    return reservations.find_board_inconsistencies(
        *read_tables(
            spark, data_dir, "bookings", "car_plans", "car_states", "stations", "fleets"
        )
    )


def board_apply(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the board with the plans announced in later commands, and write ``bookings``.

    Returns every old and new booking with its change type.
    """
    bookings, commands, car_plans = read_tables(
        spark, data_dir, "bookings", "charging_commands", "car_plans"
    )
    updated = reservations.replace_bookings(
        bookings, reservations.get_latest_announced_plans(commands, car_plans)
    )
    return reservations.diff_boards(
        bookings,
        write_table(
            updated, resolve_output_folder(spark, output, "board_apply"), "bookings"
        ),
    )


def board_export_restore(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the board as JSON key-value records to ``packed_board``, then restore it from the export."""
    bookings, known_stations = read_tables(spark, data_dir, "bookings", "stations")
    path = f"{resolve_output_folder(spark, output, 'board_export')}/packed_board"
    reservations.serialize_board(bookings).write.json(path)
    return reservations.deserialize_board(
        spark.read.schema("board_key string, value string").json(path), known_stations
    )


def clock_advance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Advance every fleet by one tick, and write its clock, bookings and plans together to ``state``.

    Past bookings expire, and all reservations are cleared at midnight. Returns a report of the retained
    and expired reservations.
    """
    fleets, known_stations, *reservation_tables = read_tables(
        spark, data_dir, "fleets", "stations", "bookings", "car_plans"
    )
    clocks = reservations.advance_clocks(fleets)
    bookings, car_plans = (
        reservations.with_expiry(df, clocks, known_stations)
        for df in reservation_tables
    )
    state = {
        "fleets": clocks.drop("rolled_over"),
        "bookings": reservations.drop_expired(bookings),
        "car_plans": reservations.drop_expired(car_plans),
    }
    write_tables(
        f"{resolve_output_folder(spark, output, 'clock_advance')}/state", state
    )
    return reservations.build_expiry_report(clocks, bookings, car_plans)


def graph_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the graph of cars, stations and slots to ``graph``, as ``nodes`` and ``links``.

    Cars link to every station in their fleet and to their reserved slots; stations link to their 96
    slots. Returns the nodes with their degrees, for graph tools and manual inspection of a saved state.
    """
    *graph_inputs, bookings = read_tables(
        spark, data_dir, "car_states", "stations", "car_plans", "bookings"
    )
    tables = {
        "nodes": graph.build_graph_nodes(*graph_inputs, bookings),
        "links": graph.build_graph_edges(*graph_inputs),
    }
    return write_tables(
        f"{resolve_output_folder(spark, output, 'graph_snapshot')}/graph", tables
    )["nodes"]
