"""Test strict message parsing and serialization round trips."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ampyard.functions.json import is_json_object
from ampyard.plans import board, intake
from ampyard.sources import messages
from tests.support.one_by_one import ReferenceController
from tests.support.rows import (
    assert_same_rows,
    group_rows,
    pick,
    read_rows,
    collect_rows,
)

ENVELOPE_FIELDS = {
    "car_id",
    "group",
    "action",
    "station_id",
    "station_x",
    "station_y",
    "timestamp",
}
OUTCOME_FIELDS = {
    "interval_idx",
    "day_of_week",
    "reason",
    "power_kw",
    "charging_price",
    "reserved",
    "reserved_slots",
    "new_soc",
}


def read_distinct_messages(input_dir, table_name):
    return list({row["seq"]: row for row in read_rows(input_dir, table_name)}.values())


def to_raw_messages(published_df, topic):
    return published_df.select(
        "seq",
        "fleet_id",
        F.lit(topic).alias("topic"),
        F.col("message").alias("payload"),
    )


def test_is_json_object_accepts_only_one_complete_object(spark):
    valid_payloads = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"_digest": "x"}',
        '{"a": "}]"}',
    ]
    # These synthetic payloads are intentionally invalid.
    invalid_payloads = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": 1',
        "{}{}",
        "{},{}",
        "{}]",
        "{} x",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    payloads_df = spark.createDataFrame(
        [(text,) for text in valid_payloads + invalid_payloads], "text string"
    )
    assert [
        row.text for row in payloads_df.filter(is_json_object(F.col("text"))).collect()
    ] == valid_payloads


def test_publish_commands_round_trips_and_is_idempotent(spark, data_dir, tmp_path):
    intake.publish_commands(spark, data_dir, tmp_path)
    published_df = intake.publish_commands(spark, data_dir, tmp_path)
    for row in collect_rows(published_df):
        assert row["field_names"] == sorted(
            ENVELOPE_FIELDS
            if row["action"] == "SET_TARGET"
            else ENVELOPE_FIELDS | OUTCOME_FIELDS
        )
        assert (
            "\n" not in row["message"]
            and json.loads(row["message"])["car_id"] == row["car_id"]
        )

    def normalize_command(command):
        group = "heuristic" if command["car_group"] is None else command["car_group"]
        with_defaults = command | {
            "car_group": group,
            "reserved_slots": command["reserved_slots"] or [],
        }
        return (
            with_defaults | dict.fromkeys(OUTCOME_FIELDS)
            if command["action"] == "SET_TARGET"
            else with_defaults
        )

    actions = ("SET_TARGET", "START_CHARGING", "STOP_CHARGING")
    expected = [
        normalize_command(row)
        for row in read_distinct_messages(data_dir, "charging_commands")
        if row["action"] in actions
    ]
    decoded_df = messages.command_rows(
        to_raw_messages(published_df, messages.COMMAND_TOPIC)
    )
    assert_same_rows(decoded_df, pick(expected, *decoded_df.columns))


def test_publish_telemetry_round_trips(spark, data_dir):
    published_df = intake.publish_telemetry(spark, data_dir)
    decoded_df = messages.telemetry_rows(
        to_raw_messages(published_df, messages.TELEMETRY_TOPIC)
    )
    expected = [
        row for row in read_distinct_messages(data_dir, "telemetry") if row["car_id"]
    ]
    assert_same_rows(decoded_df, pick(expected, *decoded_df.columns))


def test_incremental_ingestion_appends_only_new_messages(
    spark, awkward_dir, folder_of, tmp_path
):
    raw_by_seq = {row["seq"]: row for row in read_rows(awkward_dir, "topic_messages")}
    intake.topic_intake(
        spark, folder_of(topic_messages=list(raw_by_seq.values())[::2]), tmp_path
    )
    audit_rows = collect_rows(intake.topic_intake(spark, awkward_dir, tmp_path))
    assert sorted(row["seq"] for row in audit_rows) == sorted(raw_by_seq)

    rejected = [
        raw_by_seq[row["seq"]] | {"outcome": row["outcome"]}
        for row in audit_rows
        if not row["accepted"]
    ]
    assert_same_rows(read_rows(tmp_path, "quarantine"), rejected)
    parsed_df = intake.ingest_telemetry(spark, awkward_dir)
    assert_same_rows(
        pick(read_rows(tmp_path, "telemetry_messages"), *parsed_df.columns), parsed_df
    )


def test_status_message_reports_current_and_future_reservations(spark, data_dir):
    reference = ReferenceController(data_dir)
    rows_by_fleet = group_rows(
        collect_rows(board.reservation_status(spark, data_dir)), "fleet_id"
    )
    assert len(rows_by_fleet) == len(reference.fleets)
    for fleet in reference.fleets:
        (row,), stations = (
            rows_by_fleet[fleet["fleet_id"]],
            reference.stations[fleet["fleet_id"]],
        )
        message, fleet_counts, weighted_sums = (
            json.loads(row["message"]),
            Counter(),
            [0.0] * 96,
        )
        for station in stations:
            station_id = station["station_id"]
            for slot in range(fleet["interval_idx"]):
                reference.counts[station_id, slot] = 0
            counts = {
                str(slot): reference.counts[station_id, slot]
                for slot in range(96)
                if reference.counts[station_id, slot]
            }
            slot_prices = [reference.slot_price(station, slot) for slot in range(96)]
            assert message["reservation_counts_per_station"][station_id] == counts
            assert message["stations"][station_id] == {
                "reservation_counts": counts,
                "projected_prices": pytest.approx(slot_prices, abs=1e-4),
                "capacity": station["capacity"],
                "base_price": station["base_price"],
            }
            fleet_counts.update(counts)
            weighted_sums = [
                total + price * station["capacity"]
                for total, price in zip(weighted_sums, slot_prices)
            ]
        total_capacity = max(sum(station["capacity"] for station in stations), 1)
        assert message["projected_prices"] == pytest.approx(
            [total / total_capacity for total in weighted_sums], abs=1e-4
        )
        assert message["reservation_counts"] == fleet_counts
        assert row["station_count"] == len(message["stations"]) == len(stations)
        assert (row["booked_slots"], row["reservation_count"]) == (
            sorted(map(int, fleet_counts)),
            fleet_counts.total(),
        )


def test_non_object_station_entries_parse_as_nulls(spark, folder_of):
    entries = {
        "object": {"current_price": 7.5},
        "string": '{"current_price": 7.0}',
        "list": [{"capacity": 2}],
    }
    message = {
        "seq": 1,
        "fleet_id": 1,
        "topic": "energy_data",
        "payload": json.dumps({"stations": entries}),
    }
    rows = collect_rows(
        intake.ingest_prices(spark, folder_of(topic_messages=[message]))
    )
    assert {
        row["station_id"]: (row["current_price"], row["capacity"]) for row in rows
    } == {
        "object": (7.5, None),
        "string": (None, None),
        "list": (None, None),
    }


def test_ingestion_via_python_api_leaves_no_scratch_tables(
    spark, awkward_dir, tmp_path, scratch_tables
):
    assert intake.topic_intake(spark, awkward_dir, tmp_path).count()
    assert not scratch_tables()
