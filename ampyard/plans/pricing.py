"""Batch jobs for station occupancy and pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ampyard.operators import message_reports, occupancy, pricing
from ampyard.sources.messages import read_prices, read_statuses
from ampyard.sources.tables import read_table, read_tables


def station_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cars that are charging at each station at the end of the command log.

    A start command adds a car to a station, and a stop command removes it from all stations. A missing
    stop therefore shows up as ``over_capacity`` and inflates the station's price.
    """
    commands, stations = read_tables(spark, data_dir, "charging_commands", "stations")
    return occupancy.compute_station_occupancy(
        occupancy.get_occupancy_events(commands), stations
    )


def hourly_peak_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count peak readings by hour of day, per station and per fleet.

    A meter reading is a peak if charger utilization exceeds 60%. Rows whose ``scope`` is fleet use
    the station id ``*``.
    """
    price_updates, stations = read_tables(spark, data_dir, "price_updates", "stations")
    return pricing.build_peak_profile(
        pricing.count_hourly_readings(
            pricing.get_meter_readings(price_updates, stations)
        ),
        stations,
    )


def learned_hourly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's expected hourly price from its latest learned profile.

    Returns one row per station and hour. The price scales from 0.6 to 1.8 times the base price with the
    peak frequency, and is unknown with fewer than four observations.
    """
    profiles = message_reports.station_profiles(
        read_prices(spark, data_dir, message_reports.PROFILE_PATHS)
    )
    return message_reports.learned_hourly_prices(
        profiles, read_table(spark, data_dir, "stations")
    )


def dynamic_price_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the blended pricing rule over the full meter history, without lookahead.

    The price weights current utilization at 60% and that hour's historical utilization at 40%, with a 30%
    surcharge when both are at peak. Returns one row per meter reading.
    """
    return pricing.replay_prices(
        pricing.get_meter_readings(
            *read_tables(spark, data_dir, "price_updates", "stations")
        )
    )


def fleet_price_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's capacity-weighted price and charger utilization per tick.

    Uses each station's latest update in each 15-minute interval. Stations without an update are not
    forward-filled.
    """
    return pricing.compute_fleet_prices(read_table(spark, data_dir, "price_updates"))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rolling window of each station's last 120 prices and charger counts.

    These feed the live price chart. ``history_offset`` is 0 for the latest row and decreases with age.
    """
    return pricing.build_price_history(
        pricing.get_price_points(read_table(spark, data_dir, "price_updates")),
        "fleet_id",
        "station_id",
    )


def fleet_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 120-tick rolling window of each fleet's published headline price and charger count."""
    headlines = message_reports.headline_prices(
        read_prices(spark, data_dir, message_reports.HEADLINE_PATHS)
    )
    return pricing.build_price_history(
        message_reports.headline_per_tick(headlines), "fleet_id"
    )


def price_components_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's latest headline price and components, from current and legacy message formats.

    If a message has no headline price, the capacity-weighted mean of its stations is used. Each
    component takes its latest available value across all messages.
    """
    headlines = message_reports.headline_prices(
        read_prices(spark, data_dir, message_reports.HEADLINE_PATHS)
    )
    return message_reports.latest_price_components(headlines)


def station_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest published price and components, falling back to its base price."""
    prices = read_prices(spark, data_dir, message_reports.STATION_PRICE_PATHS)
    entries = message_reports.station_price_entries(prices)
    return message_reports.latest_station_prices(
        entries, read_table(spark, data_dir, "stations")
    )


def price_asof_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join start commands to live prices, to compare the price paid with the price at issue time.

    A mismatch means that the controller used a different price from the published one. Falls back to the
    saved price if there is no earlier update. A price of 0 is treated as the base price.
    """
    tables = read_tables(
        spark,
        data_dir,
        "charging_commands",
        "price_updates",
        "stations",
        "station_prices",
    )
    return pricing.join_prices_as_of_starts(*tables)


def status_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each station's latest reservation counts and projected prices from the status messages.

    Returns one row per station and slot. A message may cover only some stations, so ``counts_seq`` and
    ``curve_seq`` identify the source messages.
    """
    statuses = read_statuses(spark, data_dir, message_reports.STATION_STATUS_PATHS)
    return message_reports.status_by_slot(message_reports.station_statuses(statuses))


def curve_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of each fleet's projected price curve at the last three eight-hour boundaries.

    Returns one row per snapshot and slot. Comparing the curves shows how bookings have shifted the
    expected prices. ``recency`` is 1 for the latest snapshot.
    """
    prices = read_prices(spark, data_dir, message_reports.HEADLINE_PATHS)
    statuses = read_statuses(spark, data_dir, message_reports.CURVE_PATHS)
    return message_reports.curve_snapshots(prices, statuses)
