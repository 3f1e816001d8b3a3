"""Dynamic pricing: station peak-hour profiles, blending with current utilization, and price history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampyard.functions import prices
from ampyard.functions.clock import (
    HOURS_PER_DAY,
    all_hours,
    hour_of_slot,
    slot_label,
    slot_of,
    tick_of,
    tick_start,
)
from ampyard.functions.labels import is_start
from ampyard.functions.values import fill
from ampyard.operators.primitives.keyed import (
    top_n_per_key,
    running_max,
    get_latest_rows,
    tiled_join,
    total,
    union_all,
    with_preceding_aggregates,
)
from ampyard.operators.upserts import addressed_prices

HISTORY_LENGTH = 120


def get_meter_readings(price_updates: DataFrame, stations: DataFrame) -> DataFrame:
    """Return deduplicated meter readings for known stations, with ``hour_of_day`` and ``is_peak``.

    Capacity and base price come from ``stations``, not from the values sent in the update.
    """
    active_chargers = fill(F.col("active_chargers"), 0).alias("active_chargers")
    hour = hour_of_slot(F.col("interval_idx")).alias("hour_of_day")
    return (
        price_updates.select("seq", "station_id", hour, active_chargers)
        .dropDuplicates()
        .join(
            stations.select("station_id", "fleet_id", "capacity", "base_price"),
            "station_id",
        )
        .withColumn(
            "is_peak", prices.is_peak(F.col("active_chargers"), F.col("capacity"))
        )
    )


def count_hourly_readings(readings: DataFrame) -> DataFrame:
    """Count total and peak meter readings per station and hour of day."""
    return readings.groupBy("station_id", "hour_of_day").agg(
        F.count("*").alias("total_count"), F.count_if("is_peak").alias("peak_count")
    )


def with_learned_price(hourly_counts: DataFrame) -> DataFrame:
    """Add ``peak_freq`` and ``learned_price`` to hourly counts. Requires the station's ``base_price`` column."""
    frequency = prices.peak_frequency(F.col("peak_count"), F.col("total_count"))
    return hourly_counts.withColumns(
        {
            "peak_freq": frequency,
            "learned_price": prices.learned_price(F.col("base_price"), frequency),
        }
    )


def fill_missing_hours(hourly_counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Expand hourly counts to all 24 hours for every station, filling missing counts with 0."""
    hours = stations.withColumn("hour_of_day", F.explode(all_hours()))
    return hours.join(hourly_counts, ["station_id", "hour_of_day"], "left").fillna(
        0, ["total_count", "peak_count"]
    )


def build_peak_profile(hourly_counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return hourly reading counts per station, plus a fleet-level rollup with station ID ``*``."""
    is_fleet_total = F.grouping("station_id") == 1
    fleet_hour_keys = ["fleet_id", "hour_of_day"]
    return (
        fill_missing_hours(hourly_counts, stations)
        .groupingSets(
            [[*fleet_hour_keys, "station_id"], fleet_hour_keys],
            *fleet_hour_keys,
            "station_id",
        )
        .agg(
            F.when(is_fleet_total, "fleet").otherwise("station").alias("scope"),
            F.sum("total_count").alias("total_count"),
            F.sum("peak_count").alias("peak_count"),
        )
        .fillna("*", "station_id")
        .select(
            "fleet_id",
            "scope",
            "station_id",
            "hour_of_day",
            "total_count",
            "peak_count",
        )
    )


def _blended_price_columns(
    peak_count: Column, total_count: Column
) -> dict[str, Column]:
    station_columns = [
        F.col(name) for name in ("active_chargers", "capacity", "base_price")
    ]
    return prices.blended_price(
        *station_columns, prices.peak_frequency(peak_count, total_count)
    )


def replay_prices(readings: DataFrame) -> DataFrame:
    """Compute each meter reading's blended price, using only prior history for the same station and hour of day."""
    history_aggs = {
        "history_count": total(F.lit(1)),
        "earlier_peaks": total(F.col("is_peak").cast("int")),
    }
    price_columns = _blended_price_columns(
        F.col("earlier_peaks"), F.col("history_count")
    )
    price_columns["replayed_price"] = price_columns.pop("current_price")
    components = [name for name in price_columns if name != "price_state"]
    return (
        with_preceding_aggregates(
            readings, ["station_id", "hour_of_day"], ["seq"], **history_aggs
        )
        .withColumns(price_columns)
        .select(
            "seq", "fleet_id", "station_id", "price_state", "history_count", *components
        )
    )


def compute_tick_prices(usage: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the blended price of every station at each of its fleet's ticks.

    For each ``tick``, ``usage`` has a row with a null ``station_id`` whose ``total_counts`` holds the fleet's
    cumulative tick count by hour of day. Each station that has been used also has a row with its
    ``active_chargers`` and its ``peak_counts`` over those ticks. Both counts include the current tick.
    """
    is_tick_row = F.col("station_id").isNull()
    ticks = usage.filter(is_tick_row).select("fleet_id", "tick", "total_counts")
    # Force a sort-merge join: hourly counts compress so well that Spark would broadcast millions of rows.
    station_usage = (
        usage.filter(~is_tick_row).drop("fleet_id", "total_counts").hint("merge")
    )
    settings = stations.select("fleet_id", "station_id", "capacity", "base_price")
    usage_defaults = {
        "active_chargers": fill(F.col("active_chargers"), 0),
        "peak_counts": fill(
            F.col("peak_counts"), F.array_repeat(F.lit(0), HOURS_PER_DAY)
        ),
    }
    hour = hour_of_slot(slot_of(F.col("tick")))
    peak_flag = prices.is_peak(F.col("active_chargers"), F.col("capacity")).cast("int")
    return (
        tiled_join(ticks, settings, ["fleet_id"])
        .join(station_usage, ["station_id", "tick"], "left")
        .withColumns(usage_defaults)
        .withColumns(
            _blended_price_columns(
                F.get("peak_counts", hour) - peak_flag, F.get("total_counts", hour) - 1
            )
        )
    )


def compute_fleet_prices(price_updates: DataFrame) -> DataFrame:
    """Compute capacity-weighted price and charger usage per fleet and tick from each station's latest update."""
    updates = (
        price_updates.filter(F.col("station_id").isNotNull())
        .fillna(
            {"current_price": prices.DEFAULT_PRICE, "capacity": 1, "active_chargers": 0}
        )
        .withColumn("tick_start", tick_start(tick_of(F.col("ts"))))
    )
    return (
        get_latest_rows(
            updates,
            ["fleet_id", "tick_start", "station_id"],
            "current_price",
            "capacity",
            "active_chargers",
        )
        .groupBy("fleet_id", "tick_start")
        .agg(
            F.count("*").alias("station_count"),
            F.sum("active_chargers").alias("active_chargers"),
            F.sum("capacity").alias("total_chargers"),
            prices.capacity_weighted_mean(
                F.col("current_price"), F.col("capacity")
            ).alias("weighted_price"),
        )
    )


def get_price_points(price_updates: DataFrame) -> DataFrame:
    """Return deduplicated price updates that have a station ID, as chart data points."""
    station_updates = price_updates.filter(F.col("station_id").isNotNull()).fillna(
        0, "active_chargers"
    )
    return station_updates.select(
        "fleet_id",
        "station_id",
        "seq",
        "interval_idx",
        "current_price",
        "active_chargers",
    ).distinct()


def get_recent_points(
    points: DataFrame, *keys: str, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Return the most recent points per key. ``history_offset`` is 0 for the latest, -1 for the previous, etc."""
    recent = top_n_per_key(points, keys, [F.desc("seq")], length, "history_offset")
    return recent.withColumn("history_offset", 1 - F.col("history_offset"))


def build_price_history(points: DataFrame, *keys: str) -> DataFrame:
    """Build a rolling window of prices and charger counts per key, labelled with the time of day."""
    label = slot_label(F.col("interval_idx")).alias("time_label")
    price = F.col("current_price").alias("price")
    return get_recent_points(points, *keys).select(
        *keys, "history_offset", "seq", label, price, "active_chargers"
    )


def join_prices_as_of_starts(
    charging_commands: DataFrame,
    price_updates: DataFrame,
    stations: DataFrame,
    station_prices: DataFrame,
) -> DataFrame:
    """As-of join each start command to the latest price for its station that had arrived when it was issued.

    Starts and updates are unioned into one timeline per station, so each start matches at most one update.
    """
    start_columns = ["seq", "fleet_id", "car_id", "station_id", "charging_price"]
    starts = charging_commands.filter(is_start() & F.col("station_id").isNotNull())
    updates = addressed_prices(price_updates, stations)
    timeline = union_all(
        starts.select(
            *start_columns, F.col("ts").alias("time"), F.lit(True).alias("is_start")
        ),
        updates.select(
            "seq",
            "station_id",
            "current_price",
            F.col("arrived_at").alias("time"),
            F.lit(False).alias("is_start"),
        ),
    ).distinct()
    update = F.when(~F.col("is_start"), F.struct("time", "seq", "current_price"))
    live_price = F.coalesce("update.current_price", "price")
    effective_price = prices.effective_price(live_price, F.col("base_price"))
    return (
        with_preceding_aggregates(
            timeline,
            ["station_id"],
            ["time", "is_start", "seq"],
            update=running_max(update),
        )
        .filter("is_start")
        .join(station_prices, "station_id", "left")
        .join(stations.select("station_id", "base_price"), "station_id", "left")
        .select(
            *start_columns,
            F.col("update.seq").alias("price_seq"),
            live_price.alias("live_price"),
            effective_price.alias("effective_price"),
            prices.energy_cost_eur(effective_price).alias("slot_cost_eur"),
        )
    )
