"""The reservation board: occupancy and prices for each station's slots.

A station's board is one row whose ``counts`` array holds the booking count for each of the 96 slots. Once
bookings are aggregated, prices, trends and offers are array expressions that need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampyard.functions.charging import MAX_SLOTS_NEEDED
from ampyard.functions.clock import SLOTS_PER_DAY, all_slots, slot_label
from ampyard.functions.labels import code_to_name
from ampyard.functions.policy import TREND_NAMES, trend_level
from ampyard.functions.prices import capacity_weighted_mean, energy_cost_eur, tier_price
from ampyard.functions.values import array_sum, fill


def with_current_slot(df: DataFrame, fleets: DataFrame) -> DataFrame:
    """Add the fleet's current slot as ``interval_idx``, dropping rows with no match in ``fleets``."""
    return df.join(fleets.select("fleet_id", "interval_idx"), "fleet_id")


def build_station_boards(stations: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add per-slot booking ``counts`` to each station. Bookings at unknown stations are ignored."""
    slot_counts = (
        bookings.groupBy("station_id", "slot_idx")
        .agg(F.count("*").cast("int").alias("cars"))
        .groupBy("station_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot_idx", "cars"))).alias(
                "cars_by_slot"
            )
        )
    )
    # The outer transform binds the map once; otherwise Spark would rebuild it for each of the 96 slots.
    dense = F.transform(
        F.array("cars_by_slot"),
        lambda counts: F.transform(all_slots(), lambda slot: fill(counts[slot], 0)),
    )
    boards = stations.join(
        slot_counts.select("station_id", dense[0].alias("counts")), "station_id", "left"
    )
    return boards.withColumn(
        "counts", fill(F.col("counts"), F.array_repeat(F.lit(0), SLOTS_PER_DAY))
    )


def booked_at(slot: Column) -> Column:
    """Return the booking count for a slot, or 0 past the end of the day."""
    return fill(F.get("counts", slot), 0)


def price_at(slot: Column) -> Column:
    """Return the price of the next booking in a slot."""
    return tier_price(booked_at(slot), F.col("capacity"), F.col("base_price"))


def has_room(slot: Column) -> Column:
    """Return whether a slot has capacity for another booking."""
    return booked_at(slot) < F.col("capacity")


def mean_bookings_next_two_slots(slot: Column) -> Column:
    """Return the mean booking count of the two slots after ``slot``."""
    return (booked_at(slot + 1) + booked_at(slot + 2)) / 2


def upcoming_counts() -> Column:
    """Return ``counts`` with the slots before ``interval_idx`` set to zero."""
    return F.transform(
        "counts", lambda n, slot: F.when(slot >= F.col("interval_idx"), n).otherwise(0)
    )


def free_slots() -> Column:
    """Return the slots with spare capacity from ``interval_idx`` onward, earliest first."""
    return F.filter(F.sequence("interval_idx", F.lit(SLOTS_PER_DAY - 1)), has_room)


def free_slots_by_price() -> Column:
    """Return the free slots as ``(price, slot)`` structs, sorted by ascending price and then slot."""
    priced_slots = F.transform(
        free_slots(),
        lambda slot: F.struct(price_at(slot).alias("price"), slot.alias("slot")),
    )
    return F.sort_array(priced_slots)


def explode_board_slots(boards: DataFrame) -> DataFrame:
    """Explode each board to one row per ``slot_idx``, with ``reservation_count`` and ``projected_price``."""
    slot = F.col("slot_idx")
    return boards.withColumn("slot_idx", F.explode(all_slots())).withColumns(
        {
            "reservation_count": booked_at(slot).cast("long"),
            "projected_price": price_at(slot),
        }
    )


def slot_board(boards: DataFrame) -> DataFrame:
    """Return the booking count, projected price and availability for each station and slot."""
    return explode_board_slots(boards).select(
        "fleet_id",
        "station_id",
        "slot_idx",
        slot_label(F.col("slot_idx")).alias("time_label"),
        "reservation_count",
        "projected_price",
        (~has_room(F.col("slot_idx"))).alias("is_full"),
    )


def slot_trend(boards: DataFrame) -> DataFrame:
    """Classify each slot's demand trend by comparing it with the mean of the next two slots."""
    next_mean = mean_bookings_next_two_slots(F.col("slot_idx"))
    trend = code_to_name(
        trend_level(F.col("reservation_count"), next_mean), TREND_NAMES
    )
    return explode_board_slots(boards).select(
        "fleet_id",
        "station_id",
        "slot_idx",
        "reservation_count",
        next_mean.alias("next_mean"),
        trend.alias("trend"),
    )


def price_curve(boards: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate total bookings and capacity-weighted projected price by fleet, ``group_cols`` and slot."""
    return (
        explode_board_slots(boards)
        .groupBy("fleet_id", *group_cols, "slot_idx")
        .agg(
            F.sum("reservation_count").alias("reservation_count"),
            capacity_weighted_mean(F.col("projected_price"), F.col("capacity")).alias(
                "projected_price"
            ),
        )
    )


def slot_offers(boards: DataFrame) -> DataFrame:
    """Return the cheapest free ``slots`` and their ``charge_eur`` per station and ``slots_needed``.

    ``slots_needed`` ranges from 1 to ``MAX_SLOTS_NEEDED``. Offers do not depend on the requesting car, so they
    are computed once per station. An offer is ``complete`` if it has the requested number of slots.
    """
    cheapest_slots = F.slice("by_price", 1, F.col("slots_needed"))
    return (
        boards.withColumn("by_price", free_slots_by_price())
        .withColumn(
            "slots_needed", F.explode(F.sequence(F.lit(1), F.lit(MAX_SLOTS_NEEDED)))
        )
        .withColumns(
            {
                "slots": F.sort_array(cheapest_slots["slot"]),
                "complete": F.size("by_price") >= F.col("slots_needed"),
                "charge_eur": energy_cost_eur(array_sum(cheapest_slots["price"])),
            }
        )
        .drop("counts", "by_price")
    )
