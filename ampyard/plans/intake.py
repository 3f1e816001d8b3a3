"""Jobs that ingest raw topics into typed tables, publish messages and monitor their delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ampyard.functions.labels import SET_TARGET, START, STOP, has_car_id
from ampyard.operators import intake, upserts
from ampyard.operators.primitives.keyed import union_all
from ampyard.sources import messages
from ampyard.sources.storage import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    scratch_space,
)
from ampyard.sources.tables import append_new_rows, read_table, read_tables, write_table


def topic_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw topics into four typed tables and a quarantine, and return each message's outcome.

    The tables are ``<message_type>_messages`` for telemetry, price, command and status. ``quarantine``
    stores the payload and the rejection reason. Reruns append only new messages.
    """
    folder = resolve_output_folder(spark, output, "topic_intake")
    is_accepted = F.col("outcome").isin(*intake.ACCEPTED_MESSAGE_TYPES)

    def write_messages(message_type: str | None) -> DataFrame:
        if message_type is None:
            return append_new_rows(
                classified.filter(~is_accepted), folder, "quarantine", "seq"
            )
        topic, parse = intake.ACCEPTED_MESSAGE_TYPES[message_type]
        raw_messages = (
            classified.filter(F.col("outcome") == message_type)
            .drop("outcome")
            .withColumn("readable", F.lit(True))
        )
        written = append_new_rows(
            parse(raw_messages), folder, f"{message_type}_messages", "seq"
        )
        return written.select(
            "seq",
            "fleet_id",
            F.lit(topic).alias("topic"),
            F.lit(message_type).alias("outcome"),
        )

    with scratch_space(spark):
        classified = materialize(
            intake.with_outcome(
                read_table(spark, data_dir, "topic_messages").distinct()
            )
        )
        outcomes = union_all(
            *run_concurrently(
                spark, write_messages, [*intake.ACCEPTED_MESSAGE_TYPES, None]
            )
        )
    return outcomes.select(
        "seq", "fleet_id", "topic", "outcome", is_accepted.alias("accepted")
    )


def ingest_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw car messages into typed rows.

    One row per distinct message that is a complete JSON object with a car id. A field of the wrong type
    becomes null without affecting other fields. No defaults are applied and no ranges are validated.
    """
    return (
        messages.telemetry_rows(read_table(spark, data_dir, "topic_messages"))
        .drop("arrived_at")
        .distinct()
    )


def ingest_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw commands into typed rows, excluding the status messages on the same topic.

    One row per distinct message with a car id, regardless of action. A field of the wrong type becomes null.
    """
    return (
        messages.command_rows(read_table(spark, data_dir, "topic_messages"))
        .drop("arrived_at")
        .distinct()
    )


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the raw price messages into one row per station, including the legacy single-station format.

    A message without stations is marked ``legacy`` and applies to its fleet's first station.
    """
    return intake.explode_station_prices(
        *read_tables(spark, data_dir, "topic_messages", "stations")
    )


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the received, used and invalid messages per fleet and topic, and report the latest error.

    An error is a payload that is not one complete JSON object, or a car report without an id. Useful for
    identifying producers that send malformed messages.
    """
    return intake.count_topic_messages(read_table(spark, data_dir, "topic_messages"))


def publish_commands(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Idempotently write the command log as the JSON messages that cars expect.

    Returns the messages as read back, with their field names and recipient parsed from the payload.
    """
    commands = read_table(spark, data_dir, "charging_commands").filter(
        F.col("action").isin(SET_TARGET, START, STOP)
    )
    published = _publish(
        commands,
        messages.serialize_command(),
        resolve_output_folder(spark, output, "publish"),
        "command_outbox",
    )
    decoded = F.from_json("message", "car_id string, group string, action string")
    field_names = F.sort_array(F.json_object_keys("message")).alias("field_names")
    return published.select(
        "*", field_names, F.inline(F.array(decoded))
    ).withColumnRenamed("group", "car_group")


def publish_telemetry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the telemetry log as the JSON messages that cars send, for replay to a controller."""
    reports = read_table(spark, data_dir, "telemetry").filter(has_car_id())
    return _publish(
        reports,
        messages.serialize_telemetry(),
        resolve_output_folder(spark, output, "publish"),
        "telemetry_outbox",
    )


def _publish(log: DataFrame, message: Column, folder: str, table: str) -> DataFrame:
    return append_new_rows(
        log.distinct().select("seq", "fleet_id", message.alias("message")),
        folder,
        table,
        "seq",
    )


def event_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union telemetry and price updates into one event feed per fleet, numbered in arrival order.

    The controller consumes its input in this order, so the feed helps to debug its decisions. Only
    duplicate deliveries are dropped.
    """
    return intake.build_event_feed(
        *read_tables(spark, data_dir, "telemetry", "price_updates")
    )


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, late and out-of-order messages, since the controller relies on arrival order.

    One row per log and fleet. A message is late after 15 minutes, and out of order if its sender had
    already delivered one with a later timestamp.
    """
    sender_cols = {
        "telemetry": "car_id",
        "price_updates": "station_id",
        "charging_commands": "car_id",
    }
    return intake.delivery_report(
        {
            table: (read_table(spark, data_dir, table), sender_col)
            for table, sender_col in sender_cols.items()
        }
    )


def car_state_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the telemetry into the saved car states and write ``car_states``.

    Cars being charged by the controller keep their saved battery values, which are more current than
    their lagging reports. ``change`` is ``kept``, ``patched``, ``replaced`` or ``inserted``.
    """
    car_states, telemetry = read_tables(spark, data_dir, "car_states", "telemetry")
    merged = upserts.merge_reports(car_states, upserts.report_digest(telemetry)).drop(
        "last_seq"
    )
    return write_table(
        merged, resolve_output_folder(spark, output, "car_state_merge"), "car_states"
    )


def price_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the price updates into the saved prices and write ``station_prices``.

    Returns every station with the price that the controller would charge there.
    """
    merged = materialize(
        upserts.merge_prices(
            *read_tables(spark, data_dir, "station_prices", "price_updates", "stations")
        )
    )
    write_table(
        merged.filter(F.col("price").isNotNull()),
        resolve_output_folder(spark, output, "price_upsert"),
        "station_prices",
    )
    return merged
