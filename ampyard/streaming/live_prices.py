"""Streaming station usage and peak-hour counts, used to compute each tick's prices.

Each task pre-aggregates its commands to the latest start and stop per car, station and tick. A stateful step,
sharded by car within each fleet, then tracks where cars are charging and emits only per-station count deltas.
The fleet-level task therefore receives a few rows per tick, regardless of the number of cars and commands.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ampyard.functions.clock import (
    HOURS_PER_DAY,
    SLOTS_PER_DAY,
    SLOTS_PER_HOUR,
    tick_of,
)
from ampyard.functions.labels import STOP, is_start
from ampyard.functions.prices import is_peak
from ampyard.operators.primitives.keyed import union_all
from ampyard.sources import storage
from ampyard.sources.tables import empty_table, read_table, table_path, write_tables
from ampyard.streaming.ordered import (
    Event,
    Fold,
    TickFold,
    by_position,
    fold_in_bulk,
    in_lists,
)
from ampyard.streaming.runner import StreamJob
from ampyard.streaming.sinks import WITHDRAWN

# The shard is part of the state key, so this must not change while a checkpoint is in use.
CAR_SHARDS = 8

SMALL_FLEET_CARS = 2_000

_ROWS_PER_CHUNK = 1_000
_EVENT_KEYS = ["fleet_id", "car_id", "station_id", "tick"]


def build_usage_stream(
    job: StreamJob,
    commands: DataFrame,
    stations: DataFrame,
    statuses: DataFrame | None = None,
) -> DataFrame:
    """Build the input to ``pricing.compute_tick_prices`` for each tick in which a command or status arrived.

    Station rows also include the ``reservation_counts`` and ``status_seq`` of the latest status messages.
    Every row includes the ``revision`` of its tick.
    """
    tick = tick_of(F.col("arrived_at")).alias("tick")
    is_station_start = is_start() & F.col("station_id").isNotNull()
    car_events = commands.select(
        "fleet_id",
        F.when(is_station_start | (F.col("action") == STOP), F.col("car_id")).alias(
            "car_id"
        ),
        F.when(is_station_start, F.col("station_id")).alias("station_id"),
        tick,
        "seq",
    )
    sharded = (
        car_events.mapInArrow(_deduplicate_events, car_events.schema.toNullable())
        .join(_find_small_fleets(job).withColumn("shard", F.lit(0)), "fleet_id", "left")
        .withColumn("shard", F.coalesce("shard", F.pmod(F.hash("car_id"), CAR_SHARDS)))
    )
    changes = _apply_stateful_fold(
        sharded, ["fleet_id", "shard"], _PresenceFold(), _serialize_rows
    ).drop("revision")
    events = _with_capacity(changes, stations)
    if statuses is None:
        events = events.withColumn("seq", F.lit(None).cast("long"))
    else:
        reservations = F.map_entries("reservation_counts_per_station").alias("reserved")
        events = union_all(
            events, statuses.select("fleet_id", tick, "seq", reservations)
        )
    events = union_all(events.withColumn("log", F.lit("commands")), job.clock(stations))
    usage = _apply_stateful_fold(
        events, ["fleet_id"], _UsageFold(job.grace_ticks()), _serialize_active_rows
    )
    return usage.drop(WITHDRAWN)


def _deduplicate_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the highest ``seq`` per event key in each Arrow batch, so a high-volume car cannot skew its shard.

    A streaming aggregation would shuffle and store every event, even though most cars get one command per tick.
    """
    for batch in batches:
        latest_events = (
            pa.table(batch)
            .group_by(_EVENT_KEYS, use_threads=False)
            .aggregate([("seq", "max")])
        )
        # Sorting keeps each car's events adjacent, which improves compression.
        sorted_events = latest_events.sort_by(
            [(name, "ascending") for name in _EVENT_KEYS]
        )
        yield from sorted_events.rename_columns({"seq_max": "seq"}).select(
            batch.schema.names
        ).to_batches()


def _with_capacity(changes: DataFrame, stations: DataFrame) -> DataFrame:
    """Join station capacity onto the count deltas, which shuffles far fewer rows than joining the commands."""
    capacities = stations.select(F.col("station_id").alias("listed_id"), "capacity")
    # Null station IDs would all go to one partition. Their capacity is never read, so any join key works.
    join_key = F.coalesce("station_id", F.col("fleet_id").cast("string"))
    return changes.join(capacities, join_key == F.col("listed_id"), "left").drop(
        "listed_id"
    )


def _find_small_fleets(job: StreamJob) -> DataFrame:
    """Return the fleets that need only one shard, based on the log files present when the job first starts.

    Each state key has a fixed overhead per micro-batch, which outweighs the cost of processing a few dozen cars.
    """
    spark = job.spark
    snapshot_dir = f"{job.output}/opening"
    schema = "fleet_id long"
    if not storage.exists(spark, snapshot_dir):
        small_fleets = empty_table(spark, schema)
        if not job.options.kafka:
            commands_by_fleet = read_table(
                spark, job.data_dir, "charging_commands"
            ).groupBy("fleet_id")
            fleet_sizes = commands_by_fleet.agg(
                F.approx_count_distinct("car_id", 0.2).alias("cars")
            )
            small_fleets = fleet_sizes.filter(F.col("cars") <= SMALL_FLEET_CARS).select(
                "fleet_id"
            )
        write_tables(snapshot_dir, {"small_fleets": small_fleets})
    return spark.read.schema(schema).parquet(table_path(snapshot_dir, "small_fleets"))


def _apply_stateful_fold(
    events: DataFrame,
    keys: list[str],
    fold: Fold,
    serializer: Callable[[Iterator[dict]], Iterator[bytes]],
) -> DataFrame:
    """Apply ``fold`` per key and parse the serializer's JSON into rows with keys, ``revision`` and ``withdrawn``."""
    value_schema = StructType.fromDDL(
        f"{fold.schema}, revision int, {WITHDRAWN} boolean"
    )
    row_schema = StructType([*events.select(*keys).schema, *value_schema])
    rows = F.from_json(
        F.col("packed").cast("string"), ArrayType(row_schema), {"mode": "FAILFAST"}
    )
    return fold_in_bulk(events, keys, fold, serializer).select(F.inline(rows))


def _serialize_rows(rows: Iterator[dict]) -> Iterator[bytes]:
    return (
        json.dumps(chunk, separators=(",", ":")).encode()
        for chunk in in_lists(rows, _ROWS_PER_CHUNK)
    )


def _serialize_active_rows(rows: Iterator[dict]) -> Iterator[bytes]:
    return _serialize_rows(row for row in rows if not row.pop(WITHDRAWN))


class _PresenceFold(Fold):
    """Tracks occupancy: a car is at a station while its highest start ``seq`` there exceeds that of any stop so far.

    Each tick emits one row per station whose count changed, or a single row with a null station if none did.
    """

    position = "tick"
    ids = ("tick", "car_id", "station_id", "seq")
    schema = "tick long, station_id string, delta int"

    def apply(self, state: dict, events: list[Event], through: int) -> Iterator[dict]:
        car_states = state.setdefault("cars", {})
        for tick, tick_events in by_position(events, "tick").items():
            deltas = Counter()
            for event in tick_events:
                max_seqs = car_states.setdefault(event["car_id"], {})
                station_id = event["station_id"]
                before = _get_occupied_stations(max_seqs)
                if event["seq"] is not None:
                    max_seqs[station_id] = max(
                        event["seq"], max_seqs.get(station_id, event["seq"])
                    )
                if (after := _get_occupied_stations(max_seqs)) != before:
                    deltas.subtract(before)
                    deltas.update(after)
            changes = [
                {"tick": tick, "station_id": station_key, "delta": delta}
                for station_key, delta in sorted(deltas.items())
                if delta
            ]
            yield from changes or [{"tick": tick}]


def _get_occupied_stations(max_seqs: dict[str | None, int]) -> list[str]:
    """Return the stations whose highest start ``seq`` exceeds the highest stop ``seq`` (stored under ``None``)."""
    return [
        station
        for station, seq in max_seqs.items()
        if None not in max_seqs or seq > max_seqs[None]
    ]


class _UsageFold(TickFold):
    """Counts a fleet's cars per station, total ticks per hour, and peak ticks per station and hour."""

    ids = ("tick", "shard", "station_id", "seq")
    logs = ("commands",)
    schema = """tick long, total_counts array<long>, station_id string, active_chargers long,
        peak_counts array<long>, status_seq long, reservation_counts map<string, int>"""

    def apply(self, state: dict, events: list[Event], through: int) -> Iterator[dict]:
        totals = state.setdefault("totals", [0] * HOURS_PER_DAY)
        stations = state.setdefault("stations", {})
        car_counts = state.setdefault("cars", {})
        for tick, tick_events in by_position(events, "tick").items():
            for change in (
                event
                for event in tick_events
                if event["delta"] and not event[WITHDRAWN]
            ):
                station_key = change["station_id"]
                car_counts[station_key] = (
                    car_counts.get(station_key, 0) + change["delta"]
                )
                if change["capacity"] is not None:
                    station = stations.setdefault(
                        station_key, {"peaks": [0] * HOURS_PER_DAY}
                    )
                    station["is_peak"] = bool(
                        is_peak(car_counts[station_key], change["capacity"])
                    )
            if statuses := {
                event["seq"]: event for event in tick_events if event["seq"] is not None
            }:
                state["reserved"] = {
                    entry["key"]: {
                        "status_seq": seq,
                        "reservation_counts": entry["value"],
                    }
                    for seq in sorted(statuses)
                    for entry in statuses[seq]["reserved"] or ()
                    if entry["value"] is not None
                }

            hour, rows = tick % SLOTS_PER_DAY // SLOTS_PER_HOUR, dict(
                state.get("reserved", {})
            )
            totals[hour] += 1
            for station_id, station in stations.items():
                station["peaks"][hour] += station["is_peak"]
                usage = {
                    "active_chargers": car_counts[station_id],
                    "peak_counts": list(station["peaks"]),
                }
                rows[station_id] = rows.get(station_id, {}) | usage
            yield {"tick": tick, "total_counts": list(totals)}
            yield from (
                rows[station_key] | {"tick": tick, "station_id": station_key}
                for station_key in sorted(rows)
            )
