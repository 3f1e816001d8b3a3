"""Schemas, parsers and serializers for the JSON messages on the three topics.

Parsers take raw messages (``seq, fleet_id, arrived_at, topic, payload``) as a batch or streaming DataFrame.
They do not deduplicate redelivered messages, because the caller can do so more cheaply after projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ampyard.functions import json
from ampyard.functions.clock import epoch_seconds, from_epoch_seconds
from ampyard.functions.labels import has_car_id, is_start_or_stop
from ampyard.functions.policy import COST_RULE_GROUP
from ampyard.functions.values import fill, empty_slot_array
from ampyard.sources.tables import read_table

TELEMETRY_TOPIC = "cars_real"
PRICE_TOPIC = "energy_data"
COMMAND_TOPIC = "charging_commands"
TOPICS = (TELEMETRY_TOPIC, PRICE_TOPIC, COMMAND_TOPIC)

PRICE_TYPE = "DYNAMIC_PRICE"
STATUS_TYPE = "RESERVATION_STATUS"
# Status messages share the command topic, whose consumers expect a car id in every message.
STATUS_CAR_ID = "__reservation_status__"

_PROFILE_SCHEMA = "map<string, struct<peak_count: bigint, total_count: bigint>>"
_COUNTS_SCHEMA = "map<string, int>"

TELEMETRY_SCHEMA = """timestamp double, id string, group string, current_soc double,
    current_battery_kwh double, priority int, plugged_in boolean, x double, y double, in_transit boolean,
    target_x double, target_y double"""

COMMAND_SCHEMA = """type string, timestamp double, car_id string, group string, action string,
    station_id string, station_x double, station_y double, interval_idx int, day_of_week int, reason string,
    power_kw double, charging_price double, reserved boolean, reserved_slots array<int>, new_soc double"""

PRICE_SCHEMA = f"""type string, interval_idx int, sim_hour int, timestamp double, current_price double,
    instant_price double, hist_price double, compound_boost boolean, active_chargers int, total_chargers int,
    hourly_profile {_PROFILE_SCHEMA}, reservation_counts_per_station map<string, {_COUNTS_SCHEMA}>,
    stations map<string, struct<
        current_price: double, instant_price: double, hist_price: double, peak_freq: double,
        compound_boost: boolean, price_state: string, active_chargers: int, capacity: int,
        base_price: double, hourly_profile: {_PROFILE_SCHEMA}>>"""

STATUS_SCHEMA = f"""type string, interval_idx int, timestamp double, reservation_counts {_COUNTS_SCHEMA},
    projected_prices array<double>, reservation_counts_per_station map<string, {_COUNTS_SCHEMA}>,
    stations map<string, struct<
        reservation_counts: {_COUNTS_SCHEMA}, projected_prices: array<double>, capacity: int, base_price: double>>,
    group_metrics map<string, struct<
        charge_count: bigint, emergency_count: bigint, avg_cost_eur: double, avg_soc: double,
        car_count: bigint>>,
    q_agent_stats struct<
        epsilon: double, steps: bigint, reward_history: array<double>, agent_count: bigint,
        per_car: map<string, struct<
            epsilon: double, steps: bigint, last_reward: double, avg_reward: double>>>"""


def decoded(schema_ddl: str, paths: Sequence[str] = ()) -> Column:
    """Parse the payload into a struct, pruning the schema to ``paths`` if given."""
    schema = StructType.fromDDL(schema_ddl)
    return json.decode(
        F.col("payload"), json.prune_schema(schema, paths) if paths else schema
    )


def with_readable_flag(messages: DataFrame) -> DataFrame:
    """Add a ``readable`` flag for payloads that are a single valid JSON object. Downstream parsers reuse it."""
    return messages.withColumn(
        "readable", F.explode(F.array(json.is_json_object(F.col("payload"))))
    )


def parse_topic(
    messages: DataFrame, topic: str, schema_ddl: str, *paths: str
) -> DataFrame:
    """Parse a topic's messages as in ``with_fields``, dropping any that are not a single valid JSON object."""
    is_readable = (
        F.col("readable")
        if "readable" in messages.columns
        else json.is_json_object(F.col("payload"))
    )
    parsed_payload = F.when(is_readable, F.array(decoded(schema_ddl, paths)))
    return (
        messages.filter(F.col("topic") == topic)
        .select("*", F.inline(parsed_payload))
        .drop("readable")
    )


def with_fields(messages: DataFrame, schema_ddl: str, *paths: str) -> DataFrame:
    """Add the payload's top-level fields as columns, pruned to ``paths`` if given."""
    # Filters are not pushed below a generator, so the payload is parsed once regardless of downstream steps.
    return messages.select("*", F.inline(F.array(decoded(schema_ddl, paths))))


def telemetry_rows(messages: DataFrame) -> DataFrame:
    """Parse car reports into the ``telemetry`` table schema, dropping those without a car id."""
    reports = parse_topic(
        messages, TELEMETRY_TOPIC, TELEMETRY_SCHEMA
    ).withColumnRenamed("id", "car_id")
    return _to_log_schema(reports.filter(has_car_id()))


def command_rows(messages: DataFrame) -> DataFrame:
    """Parse commands into the ``charging_commands`` table schema, excluding status messages."""
    parsed_df = parse_topic(messages, COMMAND_TOPIC, COMMAND_SCHEMA)
    return _to_log_schema(
        parsed_df.filter(has_car_id() & ~F.col("type").eqNullSafe(STATUS_TYPE)).drop(
            "type"
        )
    )


def parse_price_updates(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Parse price messages of any type into the ``price_updates`` table schema, one row per station.

    Rows from the same message share its ``seq``. A message in the legacy single-station format yields one
    row with a null ``station_id``, provided it has a price.
    """
    legacy_fields = ["current_price", "active_chargers"]
    fields = [*legacy_fields, "capacity", "base_price", *extra_fields]
    paths = [
        "timestamp",
        "interval_idx",
        *legacy_fields,
        *[f"stations.{name}" for name in fields],
    ]
    is_legacy = F.col("station_id").isNull()

    def extract_field(name: str) -> Column:
        top_level = F.col(name) if name in legacy_fields else None
        return F.when(is_legacy, top_level).otherwise(F.col("entry")[name]).alias(name)

    return _to_log_schema(
        parse_topic(messages, PRICE_TOPIC, PRICE_SCHEMA, *paths)
        .select("*", F.explode_outer("stations").alias("station_id", "entry"))
        .filter(~is_legacy | F.col("current_price").isNotNull())
        .select(
            *messages.columns,
            "timestamp",
            "interval_idx",
            "station_id",
            *map(extract_field, fields),
        )
    )


def price_rows(messages: DataFrame, *paths: str) -> DataFrame:
    """Parse price messages into one row each, pruned to ``paths`` if given."""
    return _parse_messages_of_type(
        messages, PRICE_TOPIC, PRICE_TYPE, PRICE_SCHEMA, paths
    )


def status_rows(messages: DataFrame, *paths: str) -> DataFrame:
    """Parse status messages into one row each, pruned to ``paths`` if given."""
    return _parse_messages_of_type(
        messages, COMMAND_TOPIC, STATUS_TYPE, STATUS_SCHEMA, paths
    )


def read_prices(spark: SparkSession, folder: str, paths: Sequence[str]) -> DataFrame:
    """Read the selected price message fields from the ``topic_messages`` table in ``folder``."""
    return price_rows(read_table(spark, folder, "topic_messages"), *paths)


def read_statuses(spark: SparkSession, folder: str, paths: Sequence[str]) -> DataFrame:
    """Read the selected status message fields from the ``topic_messages`` table in ``folder``."""
    return status_rows(read_table(spark, folder, "topic_messages"), *paths)


def serialize_command() -> Column:
    """Serialize a ``charging_commands`` row to the JSON payload that cars expect."""
    detail_fields = [
        "interval_idx",
        "day_of_week",
        "reason",
        "power_kw",
        "charging_price",
        "reserved",
    ]
    slots = fill(F.col("reserved_slots"), empty_slot_array()).alias("reserved_slots")
    full_payload = json.encode(
        *_common_command_fields(), *detail_fields, slots, "new_soc"
    )
    return F.when(is_start_or_stop(), full_payload).otherwise(serialize_target())


def serialize_target() -> Column:
    """Serialize a command to the short JSON payload, which only specifies the destination."""
    return json.encode(*_common_command_fields())


def serialize_telemetry() -> Column:
    """Serialize a ``telemetry`` row to the JSON payload that a car sends."""
    reading_fields = [
        name
        for name in StructType.fromDDL(TELEMETRY_SCHEMA).names
        if name not in ("timestamp", "id", "group")
    ]
    sender_fields = [F.col("car_id").alias("id"), F.col("car_group").alias("group")]
    return json.encode(
        *sender_fields, *reading_fields, epoch_seconds(F.col("ts")).alias("timestamp")
    )


def _common_command_fields() -> list[Column | str]:
    group = fill(F.col("car_group"), COST_RULE_GROUP).alias("group")
    timestamp = epoch_seconds(F.col("ts")).alias("timestamp")
    return [
        "car_id",
        group,
        "action",
        "station_id",
        "station_x",
        "station_y",
        timestamp,
    ]


def _parse_messages_of_type(
    messages: DataFrame,
    topic: str,
    message_type: str,
    schema_ddl: str,
    paths: tuple[str, ...],
) -> DataFrame:
    parsed_df = parse_topic(
        messages, topic, schema_ddl, *(("type", *paths) if paths else ())
    )
    return parsed_df.filter(F.col("type") == message_type).drop(
        "topic", "payload", "type"
    )


def _to_log_schema(parsed_df: DataFrame) -> DataFrame:
    timestamped_df = parsed_df.withColumn(
        "timestamp", from_epoch_seconds(F.col("timestamp"))
    )
    return timestamped_df.withColumnsRenamed(
        {"timestamp": "ts", "group": "car_group"}
    ).drop("topic", "payload")
