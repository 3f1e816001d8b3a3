"""Table schemas and I/O. A deployment stores each table as ``<name>.parquet`` (file or folder) in one folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ampyard.sources import storage

# In every log, seq follows arrival order. Delivery is at-least-once: rows with the same seq are duplicates.
_LOG_BASE_SCHEMA = "seq bigint, fleet_id bigint, arrived_at timestamp_ntz"

SCHEMAS = {
    "fleets": "fleet_id bigint, saved_at timestamp_ntz, interval_idx int, day_of_week int",
    "stations": """station_id string, fleet_id bigint, station_name string, x double, y double,
        base_price double, capacity int""",
    "station_prices": "station_id string, price double",
    "car_states": """car_id string, fleet_id bigint, car_group string, current_soc double,
        current_battery_kwh double, priority int, plugged_in boolean, x double, y double, managed boolean,
        emergency_charging boolean, was_charging boolean, sessions_used int""",
    "car_plans": """car_id string, station_id string, reserved_slots array<int>, planned_soc double,
        planned_at_idx int""",
    "bookings": "station_id string, slot_idx int, car_id string",
    "learners": "fleet_id bigint, car_id string, steps bigint, epsilon double, rewards array<double>",
    "q_values": "fleet_id bigint, car_id string, state_key string, action int, q_value double",
    "applied_messages": "fleet_id bigint, arrived_before timestamp_ntz",
    "price_outlooks": "fleet_id bigint, prices array<double>, current_idx int, station_capacity int",
    "q_transitions": """car_id string, step bigint, fleet_id bigint, state array<int>, action int,
        reward double, next_state array<int>""",
    "telemetry": f"""{_LOG_BASE_SCHEMA}, ts timestamp_ntz, car_id string, car_group string, current_soc double,
        current_battery_kwh double, priority int, plugged_in boolean, x double, y double,
        in_transit boolean, target_x double, target_y double""",
    "price_updates": f"""{_LOG_BASE_SCHEMA}, ts timestamp_ntz, interval_idx int, station_id string,
        current_price double, active_chargers int, capacity int, base_price double""",
    "charging_commands": f"""{_LOG_BASE_SCHEMA}, ts timestamp_ntz, car_id string, car_group string, action string,
        station_id string, station_x double, station_y double, interval_idx int, day_of_week int,
        reason string, power_kw double, charging_price double, reserved boolean,
        reserved_slots array<int>, new_soc double""",
    "topic_messages": f"{_LOG_BASE_SCHEMA}, topic string, payload string",
}

# If these tables are missing, Q-learning cars start untrained and no logged message counts as already applied.
OPTIONAL_TABLES = ("learners", "q_values", "applied_messages")


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in ``folder``."""
    return f"{folder}/{name}.parquet"


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .selectExpr(f"inline(array(cast(null as struct<{schema}>)))")
        .filter("false")
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    path = table_path(folder, name)
    if name in OPTIONAL_TABLES and not storage.exists(spark, path):
        return empty_table(spark, SCHEMAS[name])
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if name == "topic_messages" and storage.count_files(spark, path) < parallelism:
        # JSON parsing costs far more than a shuffle, so repartition to use all cores when there are few files.
        return df.repartition(parallelism, "seq")
    return df


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_batch: int | None,
    bytes_per_batch: int,
) -> DataFrame:
    """Read a log table as a stream that picks up new files in its folder."""
    limit_option = "maxFilesPerTrigger" if files_per_batch else "maxBytesPerTrigger"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        limit_option, files_per_batch or bytes_per_batch
    )
    path = table_path(folder, name)
    if not storage.is_folder(spark, path):
        # The file source rejects a single-file path but accepts a glob pattern that matches it.
        path = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(folder)) + f"/{{{name}.parquet}}"
    return reader.parquet(path)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new table and read it back. Fails if the table already exists."""
    path = table_path(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(folder: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Atomically write tables to a new folder and read them back."""
    spark = next(iter(tables.values())).sparkSession
    with storage.new_folder(spark, folder) as staging_path:
        storage.run_concurrently(
            spark,
            lambda name: tables[name].write.parquet(table_path(staging_path, name)),
            tables,
        )
    return {
        name: spark.read.schema(df.schema).parquet(table_path(folder, name))
        for name, df in tables.items()
    }


def append_new_rows(df: DataFrame, folder: str, name: str, key: str) -> DataFrame:
    """Append rows whose key is not already in the table, and return the full table.

    This makes loads idempotent: rerunning one, even on a log that has grown, adds no duplicates.
    """
    spark = df.sparkSession
    path = table_path(folder, name)
    new_rows_df = df
    if storage.exists(spark, path):
        new_rows_df = df.join(
            spark.read.schema(df.schema).parquet(path).select(key), key, "left_anti"
        )
    new_rows_df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
