"""Parse raw topic messages into typed logs and compute delivery quality metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampyard.functions import json
from ampyard.functions.clock import delay_micros, is_late
from ampyard.functions.labels import has_car_id
from ampyard.functions.values import case_when, fill
from ampyard.operators.message_reports import has_price
from ampyard.operators.primitives.keyed import (
    running_max,
    latest_value,
    with_row_number,
    union_all,
    with_preceding_aggregates,
)
from ampyard.operators.stations import get_default_stations
from ampyard.sources import messages
from ampyard.sources.messages import (
    COMMAND_TOPIC,
    PRICE_TOPIC,
    PRICE_TYPE,
    STATUS_TYPE,
    TELEMETRY_TOPIC,
)

# Maps each accepted outcome to its topic and parser.
ACCEPTED_MESSAGE_TYPES = {
    "telemetry": (TELEMETRY_TOPIC, messages.telemetry_rows),
    "price": (PRICE_TOPIC, messages.price_rows),
    "command": (COMMAND_TOPIC, messages.command_rows),
    "status": (COMMAND_TOPIC, messages.status_rows),
}


def with_outcome(topic_messages: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with the message type or rejection reason. Only the envelope is validated."""
    topic = F.col("topic")
    message_type = F.col("type")
    outcome = case_when(
        (~topic.isin(*messages.TOPICS), "unknown_topic"),
        (~json.is_json_object(F.col("payload")), "unreadable"),
        ((topic == TELEMETRY_TOPIC) & (F.col("id") != ""), "telemetry"),
        ((topic == PRICE_TOPIC) & (message_type == PRICE_TYPE), "price"),
        (topic == PRICE_TOPIC, "other_type"),
        ((topic == COMMAND_TOPIC) & (message_type == STATUS_TYPE), "status"),
        ((topic == COMMAND_TOPIC) & has_car_id(), "command"),
        otherwise="no_car_id",
    )
    parsed = messages.with_fields(
        topic_messages, "id string, car_id string, type string"
    )
    return parsed.select(*topic_messages.columns, outcome.alias("outcome"))


def explode_station_prices(topic_messages: DataFrame, stations: DataFrame) -> DataFrame:
    """Explode price messages into one row per message and station.

    Messages in the single-station ``legacy`` format are attributed to their fleet's default station.
    """
    value_cols = [
        "interval_idx",
        "current_price",
        "active_chargers",
        "capacity",
        "base_price",
        "price_state",
    ]
    station_id = F.coalesce("station_id", "default_station_id").alias("station_id")
    return (
        messages.parse_price_updates(topic_messages, "price_state")
        .select("seq", "fleet_id", "station_id", *value_cols)
        .distinct()
        .join(get_default_stations(stations), "fleet_id", "left")
        .select(
            "seq",
            "fleet_id",
            station_id,
            F.col("station_id").isNull().alias("legacy"),
            *value_cols,
        )
        .filter(F.col("station_id").isNotNull())
    )


def get_error_and_used_flags(
    sender_id: Column, message_type: Column, price: Column, stations: Column
) -> tuple[Column, Column]:
    """Return a message's error and used flags, based on the ``readable`` column and the given fields.

    ``sender_id`` is the report's id as a variant, since any id type is accepted here.
    """
    topic = F.col("topic")
    is_missing_id = (topic == TELEMETRY_TOPIC) & (
        sender_id.isNull() | F.is_variant_null(sender_id)
    )
    is_price_update = (
        (topic == PRICE_TOPIC)
        & (message_type == PRICE_TYPE)
        & has_price(price, stations)
    )
    is_error = ~F.col("readable") | is_missing_id
    return is_error, ~is_error & fill(
        topic.isin(TELEMETRY_TOPIC, COMMAND_TOPIC) | is_price_update, False
    )


def count_topic_messages(topic_messages: DataFrame) -> DataFrame:
    """Count received, used and invalid messages per fleet and topic, and include the latest invalid one."""
    envelope_schema = (
        "id variant, type string, current_price double, stations map<string, int>"
    )
    parsed = messages.with_fields(
        messages.with_readable_flag(topic_messages), envelope_schema
    )
    flags = get_error_and_used_flags(
        *map(F.col, ("id", "type", "current_price", "stations"))
    )
    is_error = F.col("error")
    flagged_messages = parsed.withColumns(dict(zip(("error", "used"), flags))).select(
        "seq",
        "fleet_id",
        "topic",
        is_error,
        "used",
        F.when(is_error, F.col("payload")).alias("payload"),
    )
    return (
        flagged_messages.distinct()
        .groupBy("fleet_id", "topic")
        .agg(
            F.count("*").alias("messages"),
            F.count_if("used").alias("used"),
            F.count_if(is_error).alias("errors"),
            latest_value("seq", is_error).alias("last_error_seq"),
            latest_value("payload", is_error).alias("last_error_payload"),
        )
    )


def build_event_feed(telemetry: DataFrame, price_updates: DataFrame) -> DataFrame:
    """Union the controller's two inputs into one feed per fleet, numbered by arrival with cars first on ties."""

    def to_events(
        log: DataFrame, kind: str, entity_col: str, reading_col: str
    ) -> DataFrame:
        event_cols = [
            F.col(entity_col).alias("entity_id"),
            F.col(reading_col).alias("reading"),
        ]
        return log.select(
            "fleet_id", F.lit(kind).alias("kind"), "seq", "arrived_at", *event_cols
        )

    events = union_all(
        to_events(telemetry, "CAR", "car_id", "current_soc"),
        to_events(price_updates, "PRICE", "station_id", "current_price"),
    ).distinct()
    feed = with_row_number(
        events, ["fleet_id"], ["arrived_at", "kind", "seq"], "event_no"
    )
    return feed.select(
        "fleet_id", "event_no", "kind", "seq", "arrived_at", "entity_id", "reading"
    )


def delivery_report(logs: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Report duplicate, late and out-of-order messages per log and fleet.

    ``logs`` maps each log name to its DataFrame and sender column. A message is out of order if its sender
    had already delivered one with a later timestamp.
    """
    deliveries = union_all(
        *[
            log.select(
                F.lit(name).alias("log_name"),
                "fleet_id",
                F.col(sender_col).alias("sender"),
                "seq",
                "arrived_at",
                "ts",
            )
            for name, (log, sender_col) in logs.items()
        ]
    )
    deduplicated = deliveries.groupBy(*deliveries.columns).agg(
        F.count("*").alias("deliveries")
    )
    sent_at = F.col("ts")
    arrived_at = F.col("arrived_at")
    is_out_of_order = fill(F.col("sender") != "", False) & (
        sent_at < F.col("newest_ts")
    )
    return (
        with_preceding_aggregates(
            deduplicated,
            ["log_name", "fleet_id", "sender"],
            ["seq"],
            newest_ts=running_max(sent_at),
        )
        .groupBy("log_name", "fleet_id")
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.col("deliveries") - 1).alias("repeats"),
            F.count_if(sent_at.isNull()).alias("missing_ts"),
            F.count_if(is_late(sent_at, arrived_at)).alias("late"),
            F.count_if(is_out_of_order).alias("out_of_order"),
            F.max(delay_micros(sent_at, arrived_at)).alias("max_delay_us"),
        )
    )
