"""Check that streaming results are independent of batch size, restarts, crashes and delivery order."""

import io
import json
import random
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.streaming import DataStreamWriter

from ampyard import catalog
from ampyard.sources.tables import read_table
from ampyard.streaming import live_prices
from ampyard.streaming.runner import StreamJob, StreamOptions, read_output
from tests.support.one_by_one import TICK_INTERVAL, floor_to_quarter_hour
from tests.support.rows import (
    INPUT_TABLES,
    assert_same_rows,
    group_rows,
    pick,
    run_query,
    read_rows,
    collect_rows,
    write_rows,
)

JOBS = catalog.discover_jobs()
SPECIFICATIONS = catalog.get_reference_queries()


class IncrementalLogDataset:
    """A dataset copy in which selected log tables are directories populated one file at a time."""

    def __init__(self, source: str, target_dir: Path, log_names: list[str]):
        self.folder, self.deliveries = target_dir, 0
        self.rows = {log: read_rows(source, log) for log in log_names}
        target_dir.mkdir()
        for name in INPUT_TABLES:
            if name in log_names:
                (target_dir / f"{name}.parquet").mkdir()
            else:
                write_rows(
                    target_dir / f"{name}.parquet", name, read_rows(source, name)
                )

    def deliver(self, predicate) -> None:
        """Append the rows matching ``predicate(log, row)``. Matches already delivered are duplicated."""
        self.deliveries += 1
        for log, rows in self.rows.items():
            write_rows(
                self.folder / f"{log}.parquet" / f"{self.deliveries}.parquet",
                log,
                [r for r in rows if predicate(log, r)],
            )

    def deliver_until(self, cutoff: datetime, step: int = 0) -> None:
        self.deliver(
            lambda _, row: (
                row["arrived_at"] < cutoff
                if "arrived_at" in row
                else row["step"] < step
            )
        )


@pytest.fixture(scope="module")
def in_one_batch(spark, awkward_dir):
    """Return a function that computes and caches a job's result on the full edge-case dataset."""
    results = {}

    def get_result(name):
        if name not in results:
            has_reference_sql = name in SPECIFICATIONS
            results[name] = (
                run_query(awkward_dir, SPECIFICATIONS[name])
                if has_reference_sql
                else collect_rows(JOBS[name](spark, awkward_dir))
            )
        return results[name]

    return get_result


def filter_rows_before_watermark(
    dataset: IncrementalLogDataset, rows: list[dict], grace_ticks: int = 0
) -> list[dict]:
    """Return rows more than ``grace_ticks`` ticks behind their fleet's watermark, set by its slowest log."""
    delivered_logs = [
        group_rows(read_rows(dataset.folder, log), "fleet_id") for log in dataset.rows
    ]
    watermarks = {
        fleet_id: min(
            max((row["arrived_at"] for row in log[fleet_id]), default=datetime.min)
            for log in delivered_logs
        )
        for fleet_id in group_rows(rows, "fleet_id")
    }
    return [
        row
        for row in rows
        if row["tick_start"] + grace_ticks * TICK_INTERVAL
        < floor_to_quarter_hour(watermarks[row["fleet_id"]])
    ]


def read_sent_messages(spark, output_dir: Path) -> list[dict]:
    return collect_rows(
        spark.read.parquet(f"{output_dir}/tables/messages/*").drop("version")
    )


def test_price_messages_include_prices_profiles_and_totals(
    spark, awkward_dir, tmp_path
):
    prices = collect_rows(JOBS["price_service_stream"](spark, awkward_dir, tmp_path))
    by_tick = group_rows(prices, "fleet_id", "tick_start")
    by_station = group_rows(prices, "station_id")
    sent_messages = collect_rows(read_output(spark, tmp_path, "messages"))
    assert len(sent_messages) == len(by_tick)
    for row in sent_messages:
        message, stations = (
            json.loads(row["payload"]),
            by_tick[row["fleet_id"], row["tick_start"]],
        )
        assert (row["topic"], message["type"], message["sim_hour"]) == (
            "energy_data",
            "DYNAMIC_PRICE",
            row["tick_start"].hour,
        )
        assert message["active_chargers"] == sum(
            station["active_chargers"] for station in stations
        )
        assert list(message["stations"]) == sorted(
            station["station_id"] for station in stations
        )
        for station in stations:
            entry = message["stations"][station["station_id"]]
            assert entry["current_price"] == pytest.approx(
                station["current_price"], abs=1e-4
            )
            history = [
                tick
                for tick in by_station[station["station_id"]]
                if tick["tick_start"] <= row["tick_start"]
            ]
            peaks = Counter(
                str(tick["tick_start"].hour)
                for tick in history
                if tick["price_state"] == "peak"
            )
            assert (
                Counter(
                    {
                        hour: counts["peak_count"]
                        for hour, counts in entry["hourly_profile"].items()
                    }
                )
                == peaks
            )


def test_late_commands_are_quarantined(spark, awkward_dir, tmp_path):
    JOBS["stream_slot_metrics"](spark, awkward_dir, tmp_path)
    commands = {row["seq"]: row for row in read_rows(awkward_dir, "charging_commands")}
    late_commands = [
        row
        for row in commands.values()
        if row["arrived_at"] - row["ts"] > timedelta(minutes=15)
    ]
    assert_same_rows(read_output(spark, tmp_path, "late_commands"), late_commands)


def test_rejects_mismatched_output_and_checkpoint(spark, awkward_dir, tmp_path):
    JOBS["stream_car_state"](spark, awkward_dir, tmp_path / "out", tmp_path / "first")
    for output, checkpoint in (("out", "second"), ("elsewhere", "first")):
        with pytest.raises(ValueError, match="does not belong"):
            JOBS["stream_car_state"](
                spark, awkward_dir, tmp_path / output, tmp_path / checkpoint
            )


def test_grace_ticks_delay_output(spark, awkward_dir, tmp_path, in_one_batch):
    dataset = IncrementalLogDataset(awkward_dir, tmp_path / "in", ["charging_commands"])
    dataset.deliver_until(datetime.max)
    options = StreamOptions(input_complete=False, grace_ticks=2)
    partial_df = JOBS["price_service_stream"](
        spark, str(dataset.folder), options=options
    )
    assert_same_rows(
        partial_df,
        filter_rows_before_watermark(
            dataset, in_one_batch("price_service_stream"), grace_ticks=2
        ),
    )


def test_only_large_fleets_are_sharded_and_sharding_survives_restart(
    spark, awkward_dir, tmp_path, monkeypatch, in_one_batch
):
    monkeypatch.setattr(live_prices, "SMALL_FLEET_CARS", 1)
    dataset = IncrementalLogDataset(awkward_dir, tmp_path / "in", ["charging_commands"])
    output_dir = tmp_path / "out"
    first_car = next(
        row["car_id"]
        for row in dataset.rows["charging_commands"]
        if row["fleet_id"] == 2
    )
    dataset.deliver(
        lambda log, row: row["car_id"] == first_car
        or (row["fleet_id"] == 1 and row["seq"] % 3)
    )
    JOBS["price_service_stream"](spark, str(dataset.folder), output_dir)
    dataset.deliver(lambda log, row: True)
    prices_df = JOBS["price_service_stream"](spark, str(dataset.folder), output_dir)
    assert_same_rows(prices_df, in_one_batch("price_service_stream"))
    assert read_rows(output_dir / "opening", "small_fleets") == [{"fleet_id": 2}]


def run_commands_with_restart(
    spark, folder_of, settings, output_dir, name, first_batch, second_batch
):
    """Return a job's rows after two command batches, restarting with fewer shuffle partitions in between."""
    stations = [
        {"station_id": station_id, "fleet_id": 1, "capacity": 1} for station_id in "AB"
    ]
    dataset = IncrementalLogDataset(
        folder_of(stations=stations), output_dir / "in", ["charging_commands"]
    )
    for partitions, commands in ((2, first_batch), (1, second_batch)):
        settings({"spark.sql.shuffle.partitions": partitions})
        dataset.rows["charging_commands"] = commands
        dataset.deliver(lambda log, row: True)
        result_df = JOBS[name](spark, str(dataset.folder), output_dir)
    return sorted(tuple(row.values()) for row in collect_rows(result_df))


def count_state_keys(spark, checkpoint: Path, operator_id: int = 0) -> int:
    reader = spark.read.format("statestore").options(
        operatorId=operator_id, stateVarName="shard"
    )
    return reader.load(str(checkpoint)).count()


def command(seq, car_id, action, station_id=None, **fields):
    return {
        "seq": seq,
        "fleet_id": 1,
        "car_id": car_id,
        "action": action,
        "station_id": station_id,
    } | fields


def test_commands_and_prices_are_shuffled_once_without_station_broadcast(
    spark, awkward_dir, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": 2})
    queries = []
    published_dfs = []
    original_start = DataStreamWriter.start
    original_publish = StreamJob.publish
    monkeypatch.setattr(
        "ampyard.streaming.stations.read_table",
        lambda *args: read_table(*args).hint("merge"),
    )
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda *args, **kwargs: queries.append(original_start(*args, **kwargs))
        or queries[-1],
    )
    monkeypatch.setattr(
        StreamJob,
        "publish",
        lambda *args: published_dfs.append(args[2]) or original_publish(*args),
    )
    JOBS["price_service_stream"](spark, awkward_dir)
    upstream_plan = get_query_plan(queries[0]).rpartition(
        "TransformWithStateInPySpark"
    )[2]
    assert (
        upstream_plan.partition("FileScan")[0].count("Exchange hashpartitioning") == 1
    )
    scans = [
        line
        for line in get_query_plan(published_dfs[0]).splitlines()
        if "FileScan" in line
    ]
    assert sum("peak_counts" in scan for scan in scans) == 1


def get_query_plan(df_or_query) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df_or_query.explain()
    return plan.getvalue()


def test_commands_for_one_car_are_deduplicated_before_shuffle():
    event = {"fleet_id": 1, "car_id": "x", "station_id": "A", "tick": 5}
    batch = pa.RecordBatch.from_pylist([event | {"seq": seq} for seq in range(1_000)])
    (deduplicated,) = live_prices._deduplicate_events(iter([batch]))
    assert deduplicated.to_pylist() == [event | {"seq": 999}]
