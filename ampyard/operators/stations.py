"""Per-fleet defaults, totals and prices derived from the station configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampyard.functions.charging import (
    EMERGENCY_SOC,
    FULL_SOC,
    PLANNING_SOC,
    PRICE_LIMIT_MULTIPLIER,
    price_limit,
)
from ampyard.functions.prices import DEFAULT_PRICE, effective_price


def get_default_stations(stations: DataFrame) -> DataFrame:
    """Return each fleet's lowest station id, the default when a message or car specifies no station."""
    return stations.groupBy("fleet_id").agg(
        F.min("station_id").alias("default_station_id")
    )


def with_live_price(stations: DataFrame, station_prices: DataFrame) -> DataFrame:
    """Add ``price``, the effective price that the controller charges at ``station_id``."""
    joined = stations.join(station_prices, "station_id", "left")
    return joined.withColumn(
        "price", effective_price(F.col("price"), F.col("base_price"))
    )


def compute_station_totals(fleets: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate each fleet's station count, capacity, minimum base price and derived price limits."""
    totals = stations.groupBy("fleet_id").agg(
        F.count("*").alias("station_count"),
        F.sum("capacity").alias("total_capacity"),
        F.max("capacity").alias("max_capacity"),
        F.min("base_price").alias("min_base_price"),
        F.min("station_id").alias("default_station_id"),
        (PRICE_LIMIT_MULTIPLIER.steps[0.3] * F.min("base_price")).alias(
            "limit_below_30"
        ),
        (PRICE_LIMIT_MULTIPLIER.steps[0.5] * F.min("base_price")).alias(
            "limit_below_50"
        ),
    )
    return (
        fleets.select("fleet_id")
        .join(totals, "fleet_id", "left")
        .fillna(0, ["station_count", "total_capacity"])
    )


def willingness_table(stations: DataFrame) -> DataFrame:
    """Return the maximum prices at which a car starts and continues charging, per fleet and SoC band.

    These are the limits that the controller applies, which do not depend on a fleet's base prices. They
    are null for the emergency band, which has no price limit.
    """
    soc_bounds = [0.0, EMERGENCY_SOC, 0.3, PLANNING_SOC, FULL_SOC]
    bands = [
        F.struct(
            F.lit(name).alias("band"),
            F.lit(low).alias("soc_from"),
            F.lit(high).alias("soc_below"),
        )
        for name, low, high in zip(
            ("emergency", "critical", "low", "waiting"), soc_bounds, soc_bounds[1:]
        )
    ]
    soc = F.col("soc_from")
    limit_cols = [
        F.when(
            soc >= EMERGENCY_SOC, price_limit(soc, F.lit(is_charging), DEFAULT_PRICE)
        ).alias(name)
        for name, is_charging in (("start_limit", False), ("keep_limit", True))
    ]
    return (
        stations.select("fleet_id")
        .distinct()
        .select("*", F.inline(F.array(*bands)))
        .select("fleet_id", "band", "soc_from", "soc_below", *limit_cols)
    )
