"""Charger utilisation, conflicts and assignments derived from saved plans."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampyard.functions.clock import int_div
from ampyard.functions.labels import OCCUPANCY_BAND
from ampyard.functions.values import case_when
from ampyard.operators.primitives.folds import ColumnBatch, from_records, fold_sorted
from ampyard.operators.primitives.keyed import with_row_number, tiled_join
from ampyard.operators.reservations import get_planned_slots


def _plans_at_known_stations(car_plans: DataFrame, stations: DataFrame) -> DataFrame:
    plans = car_plans.join(stations, "station_id")
    return plans.select(
        "fleet_id", "station_id", "capacity", "car_id", "reserved_slots"
    )


def slot_load(car_plans: DataFrame, stations: DataFrame) -> DataFrame:
    """Count planned cars per station and reserved slot, split into used chargers and overflow."""
    capacity = F.col("capacity")
    used = F.least("planned_cars", "capacity")
    is_closed = capacity == 0
    return (
        get_planned_slots(car_plans)
        .groupBy("station_id", "slot_idx")
        .agg(F.count("*").alias("planned_cars"))
        .join(stations, "station_id")
        .select(
            "fleet_id",
            "station_id",
            "slot_idx",
            "planned_cars",
            used.alias("used_chargers"),
            (F.col("planned_cars") - used).alias("overflow"),
            case_when((is_closed, 0), otherwise=int_div(100 * used, capacity))
            .cast("int")
            .alias("load_pct"),
            case_when(
                (is_closed, "high"), otherwise=OCCUPANCY_BAND(used / capacity)
            ).alias("load_band"),
        )
    )


def plan_conflicts(car_plans: DataFrame, stations: DataFrame) -> DataFrame:
    """Find pairs of overlapping plans at the same station, along with their shared slots.

    Plans are self-joined on station and slot, so non-overlapping plans are never compared. Each pair is
    kept only at its first shared slot, which deduplicates the pairs without a shuffle.
    """
    plans = _plans_at_known_stations(car_plans, stations)
    join_keys = ["fleet_id", "station_id", "slot_idx"]

    def build_join_side(alias: str) -> DataFrame:
        slots = plans.withColumn("slot_idx", F.explode("reserved_slots"))
        return slots.select(
            *join_keys,
            F.col("car_id").alias(f"car_{alias}"),
            F.col("reserved_slots").alias(alias),
        )

    return (
        tiled_join(build_join_side("a"), build_join_side("b"), join_keys)
        .filter(F.col("car_a") < F.col("car_b"))
        .withColumn("shared_slots", F.sort_array(F.array_intersect("a", "b")))
        .filter(F.col("slot_idx") == F.array_min("shared_slots"))
        .select("fleet_id", "station_id", "car_a", "car_b", "shared_slots")
        .withColumn("shared_count", F.size("shared_slots"))
    )


def build_charger_timeline(car_plans: DataFrame, stations: DataFrame) -> DataFrame:
    """Assign each station's plans to chargers using first fit, in order of their first slot.

    A plan uses ``one_charger`` if one is free for all its slots; otherwise it is assigned slot by slot.
    Only the first ``capacity`` plans in a slot can get a charger for it, so at most 96 plans per charger
    enter the fold, however overbooked a station is. All others get a null ``charger_no``.
    """
    plans = _plans_at_known_stations(car_plans, stations).withColumn(
        "first_slot", F.array_min("reserved_slots")
    )
    sort_cols = ["first_slot", "car_id"]
    slots = plans.select(
        "station_id",
        "capacity",
        *sort_cols,
        F.explode("reserved_slots").alias("slot_idx"),
    )
    eligible = with_row_number(
        slots, ["station_id", "slot_idx"], sort_cols, "place"
    ).filter("place <= capacity")
    assignments = fold_sorted(
        plans.join(eligible.select("car_id"), "car_id", "left_semi"),
        ["station_id"],
        ["capacity", *sort_cols],
        _assign_first_fit,
        "car_id string, chargers array<int>, one_charger boolean",
    )
    return (
        plans.join(assignments, "car_id", "left")
        .select("*", F.posexplode("reserved_slots").alias("index", "slot_idx"))
        .withColumn("charger_no", F.get("chargers", F.col("index")))
        .select(
            "fleet_id", "station_id", "car_id", "slot_idx", "charger_no", "one_charger"
        )
        .fillna(False, "one_charger")
    )


def _assign_first_fit(slices: Iterator[ColumnBatch]) -> Iterator[ColumnBatch]:
    """Assign chargers to one station's plans, tracking each slot's occupied chargers in a bitmask."""
    occupied: dict[int, int] = defaultdict(int)

    def find_first_free(mask: int) -> int:
        return (~mask & (mask + 1)).bit_length()

    def assign(car_id: str, slots: list[int], capacity: int) -> dict:
        common_charger = find_first_free(
            reduce(or_, (occupied[slot] for slot in slots))
        )
        one_charger = common_charger <= capacity
        chargers = [
            common_charger if one_charger else find_first_free(occupied[slot])
            for slot in slots
        ]
        for slot, charger in zip(slots, chargers):
            occupied[slot] |= 1 << (min(charger, capacity) - 1)
        charger_numbers = [
            charger if charger <= capacity else None for charger in chargers
        ]
        return {
            "car_id": car_id,
            "chargers": charger_numbers,
            "one_charger": one_charger,
        }

    for plans in slices:
        rows = zip(plans["car_id"], plans["reserved_slots"], plans["capacity"].tolist())
        yield from_records(
            [
                assign(car_id, slots.tolist(), capacity)
                for car_id, slots, capacity in rows
            ]
        )
