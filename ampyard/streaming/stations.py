"""Streaming jobs for stations: live prices, learned peak hours and activity per slot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampyard.functions.clock import all_slots, is_late, tick_start
from ampyard.operators import metrics, pricing
from ampyard.operators.outbox import price_messages, with_revisions
from ampyard.session import get_shuffle_partitions
from ampyard.sources import messages
from ampyard.sources.storage import materialize
from ampyard.sources.tables import read_table
from ampyard.streaming.live_prices import build_usage_stream
from ampyard.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamJob, StreamOptions

PRICES_SCHEMA = """fleet_id bigint, station_id string, tick_start timestamp_ntz, active_chargers bigint,
    price_state string, peak_freq double, instant_price double, hist_price double, compound_boost boolean,
    current_price double"""
RELAYED_PRICES_SCHEMA = """fleet_id bigint, station_id string, tick_start timestamp_ntz, active_chargers bigint,
    current_price double, status_seq bigint, booked_slots array<int>, booked_counts array<int>"""
PROFILE_SCHEMA = """fleet_id bigint, station_id string, hour_of_day int, total_count bigint, peak_count bigint,
    learned_price double"""
SLOT_METRICS_SCHEMA = """fleet_id bigint, station_id string, window_start timestamp_ntz, commands bigint,
    starts bigint, emergencies bigint, cost_eur double"""


def price_service_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Consume the command stream, learn each station's peak hours and publish its blended price per tick.

    A fleet's tick runs at the end of each 15-minute interval in which one of its commands arrived. The job
    writes the ``messages`` (``DYNAMIC_PRICE``, as JSON) and ``prices`` tables, and returns ``prices``.
    """
    job = StreamJob(spark, "price_service", data_dir, output, checkpoint, options)
    return job.result(
        _serve_prices(job, job.stream("charging_commands")), PRICES_SCHEMA
    )


def price_relay_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Publish prices from the raw command topic and forward each station's latest reservation counts.

    Extends ``price_service_stream`` with controller status messages, which also trigger ticks. Statuses from
    the latest tick that has any replace all earlier ones. Returns each station's price per tick, along with
    the reserved slots and counts parsed from the published message.
    """
    job = StreamJob(spark, "price_relay", data_dir, output, checkpoint, options)
    raw_messages = job.stream("topic_messages")
    counts_field = "reservation_counts_per_station"
    prices = _serve_prices(
        job,
        messages.command_rows(raw_messages),
        messages.status_rows(raw_messages, counts_field),
    )
    if prices is None:
        return job.result(None, RELAYED_PRICES_SCHEMA)
    published = messages.price_rows(job.table("messages").read(), counts_field)
    reservations = published.select(
        "tick_start", F.explode(counts_field).alias("station_id", "booked")
    )
    slots = F.filter(
        all_slots(), lambda slot: F.col("booked")[slot.cast("string")].isNotNull()
    )
    slot_counts = F.transform(slots, lambda slot: F.col("booked")[slot.cast("string")])
    joined = prices.join(reservations, ["station_id", "tick_start"], "left")
    return job.result(
        joined.withColumns({"booked_slots": slots, "booked_counts": slot_counts}),
        RELAYED_PRICES_SCHEMA,
    )


def stream_hourly_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Learn each station's peak hours and expected price from meter readings and upsert them into ``profile``.

    Returns one row per station and hour of day that has readings. Each reading is counted once, even if it
    arrives late or is duplicated.
    """
    job = StreamJob(spark, "hourly_profile", data_dir, output, checkpoint, options)
    stations = read_table(spark, data_dir, "stations")
    profile_table = job.table("profile", "station_id", "hour_of_day")

    def upsert_profile(hourly_counts: DataFrame, version: int) -> None:
        hourly_prices = pricing.with_learned_price(
            hourly_counts.join(stations, "station_id")
        )
        profile_table.write(job.result(hourly_prices, PROFILE_SCHEMA), version)

    readings = pricing.get_meter_readings(job.stream("price_updates"), stations)
    job.run(hours=(pricing.count_hourly_readings(readings), upsert_profile))
    return job.result(profile_table.read(), PROFILE_SCHEMA)


def stream_slot_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Aggregate charging activity and cost per station into 15-minute event-time ``windows``.

    Commands that arrive over 15 minutes late go to ``late_commands`` instead. Lateness is computed from each
    command's event and arrival times rather than a watermark, which would depend on micro-batch boundaries.
    """
    job = StreamJob(spark, "slot_metrics", data_dir, output, checkpoint, options)
    windows_table = job.table("windows", "fleet_id", "station_id", "window_start")
    commands = job.stream("charging_commands")
    late_commands = commands.filter(is_late(F.col("ts"), F.col("arrived_at")))
    job.run(
        windows=(
            metrics.compute_slot_metrics(commands.dropDuplicates(["seq"])),
            windows_table.write,
        ),
        late=(late_commands.dropDuplicates(["seq"]), job.table("late_commands").write),
    )
    return job.result(windows_table.read(), SLOT_METRICS_SCHEMA)


def _serve_prices(
    job: StreamJob, commands: DataFrame, statuses: DataFrame | None = None
) -> DataFrame | None:
    stations = read_table(job.spark, job.data_dir, "stations")
    prices_table = job.table("prices", "fleet_id", "tick_start")

    def publish_prices(usage: DataFrame, version: int) -> None:
        prices = materialize(pricing.compute_tick_prices(usage, stations))
        timestamped = prices.withColumn("tick_start", tick_start(F.col("tick")))
        # Shuffle the compact rows once for all steps. Fix the partition count, since messages are far larger.
        partitioned = prices.repartition(
            get_shuffle_partitions(job.spark), "fleet_id", "tick"
        )
        outbox = with_revisions(
            price_messages(partitioned), usage.filter(F.col("station_id").isNull())
        )
        job.publish(
            version,
            outbox,
            {
                prices_table: job.result(
                    timestamped, f"{PRICES_SCHEMA}, status_seq bigint"
                )
            },
        )

    job.run(
        prices=(build_usage_stream(job, commands, stations, statuses), publish_prices)
    )
    return prices_table.read()
