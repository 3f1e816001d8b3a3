"""Plan and booking maintenance: applying commands, consistency checks, serialization and expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampyard.functions.clock import SLOTS_PER_DAY, slot_label, tick_of, tick_start
from ampyard.functions.labels import SET_TARGET, is_start_or_stop
from ampyard.functions.values import case_when, fill
from ampyard.operators.primitives.keyed import get_latest_rows, union_all

BOOKING_KEYS = ["station_id", "slot_idx", "car_id"]


def get_planned_slots(car_plans: DataFrame) -> DataFrame:
    """Explode plans into one booking per reserved slot."""
    return car_plans.select(
        "station_id", F.explode("reserved_slots").alias("slot_idx"), "car_id"
    )


def _compare_boards(**boards: DataFrame) -> DataFrame:
    """Return the distinct bookings across all boards, with one presence flag per board."""
    tagged = union_all(
        *[
            board.select(*BOOKING_KEYS, F.lit(name).alias("board"))
            for name, board in boards.items()
        ]
    )
    return tagged.groupBy(*BOOKING_KEYS).agg(
        *[F.bool_or(F.col("board") == name).alias(name) for name in boards]
    )


def get_latest_announced_plans(
    charging_commands: DataFrame, car_plans: DataFrame
) -> DataFrame:
    """Return the latest plan for each car that was sent a start or stop command.

    These commands include the plan's slots but not its station. The station comes from the latest
    preceding set-target command, falling back to the saved plan.
    """
    latest_commands = get_latest_rows(
        charging_commands.filter(is_start_or_stop()),
        ["car_id"],
        "seq",
        "reserved_slots",
    )
    latest_commands = latest_commands.withColumnRenamed("seq", "announced_seq")
    target_commands = (
        charging_commands.filter(
            (F.col("action") == SET_TARGET) & F.col("station_id").isNotNull()
        )
        .join(latest_commands.select("car_id", "announced_seq"), "car_id")
        .filter(F.col("seq") < F.col("announced_seq"))
    )
    return (
        latest_commands.join(
            get_latest_rows(target_commands, ["car_id"], "station_id"), "car_id", "left"
        )
        .join(
            car_plans.select("car_id", F.col("station_id").alias("saved_station_id")),
            "car_id",
            "left",
        )
        .select(
            "car_id",
            F.coalesce("station_id", "saved_station_id").alias("station_id"),
            "reserved_slots",
        )
    )


def replace_bookings(bookings: DataFrame, new_plans: DataFrame) -> DataFrame:
    """Replace all bookings of each car in ``new_plans`` with those of its new plan, which may be empty."""
    new_bookings = get_planned_slots(new_plans.filter(F.col("station_id").isNotNull()))
    return (
        bookings.join(new_plans, "car_id", "left_anti")
        .select(*BOOKING_KEYS)
        .unionByName(new_bookings)
    )


def diff_boards(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label every booking on either board as ``kept``, ``added`` or ``removed``."""
    change_type = case_when(
        (F.col("old") & F.col("new"), "kept"),
        (F.col("new"), "added"),
        otherwise="removed",
    )
    return _compare_boards(old=old, new=new).select(
        *BOOKING_KEYS, change_type.alias("change")
    )


def find_board_inconsistencies(
    bookings: DataFrame,
    car_plans: DataFrame,
    car_states: DataFrame,
    stations: DataFrame,
    fleets: DataFrame,
) -> DataFrame:
    """Find orphaned or mismatched bookings and planned slots. Plans may retain past slots without a booking."""
    station_clocks = stations.join(fleets, "fleet_id", "left").select(
        "station_id", fill(F.col("interval_idx"), 0).alias("now")
    )
    problem = case_when(
        (F.col("now").isNull(), "unknown_station"),
        (F.col("fleet_id").isNull(), "unknown_car"),
        (~F.col("in_plan"), "not_planned"),
        (~F.col("on_board") & (F.col("slot_idx") >= F.col("now")), "not_booked"),
        otherwise=None,
    )
    return (
        _compare_boards(in_plan=get_planned_slots(car_plans), on_board=bookings)
        .join(station_clocks, "station_id", "left")
        .join(car_states.select("car_id", "fleet_id"), "car_id", "left")
        .select(*BOOKING_KEYS, problem.alias("problem"), "in_plan", "on_board")
        .filter(F.col("problem").isNotNull())
    )


def serialize_board(bookings: DataFrame) -> DataFrame:
    """Serialize the board to key-value records that map ``station:slot`` to a JSON array of car ids."""
    return (
        bookings.groupBy("station_id", "slot_idx")
        .agg(F.to_json(F.sort_array(F.collect_list("car_id"))).alias("value"))
        .select(F.concat_ws(":", "station_id", "slot_idx").alias("board_key"), "value")
    )


def deserialize_board(serialized: DataFrame, stations: DataFrame) -> DataFrame:
    """Parse serialized board records, skipping unknown stations. Station ids may contain colons."""
    key = F.col("board_key")
    slot = F.substring_index(key, ":", -1)
    records = serialized.select(
        key,
        F.left(key, F.length(key) - F.length(slot) - 1).alias("station_id"),
        slot.try_cast("int").alias("slot_idx"),
        F.from_json("value", "array<string>").alias("car_ids"),
    )
    return records.join(stations.select("station_id", "fleet_id"), "station_id").select(
        "board_key",
        "fleet_id",
        "station_id",
        "slot_idx",
        "car_ids",
        F.size("car_ids").alias("reservation_count"),
    )


def advance_clocks(fleets: DataFrame) -> DataFrame:
    """Advance each fleet's clock by one tick, setting ``rolled_over`` at midnight."""
    rolled_over = F.col("interval_idx") >= SLOTS_PER_DAY - 1
    weekday = F.col("day_of_week")
    return fleets.select(
        "fleet_id",
        tick_start(tick_of(F.col("saved_at")) + 1).alias("saved_at"),
        case_when((rolled_over, 0), otherwise=F.col("interval_idx") + 1).alias(
            "interval_idx"
        ),
        case_when((rolled_over, (weekday + 1) % 7), otherwise=weekday).alias(
            "day_of_week"
        ),
        rolled_over.alias("rolled_over"),
    )


def with_expiry(
    reservations: DataFrame,
    clocks: DataFrame,
    stations: DataFrame,
    cars: DataFrame | None = None,
) -> DataFrame:
    """Add ``fleet_id`` and ``expired`` to plans or bookings, as of the given fleet clocks.

    Everything expires at midnight; otherwise only bookings for past slots expire. The fleet is looked
    up by station, falling back to the car's fleet if the station is unknown and ``cars`` is given.
    """
    with_fleet = reservations.join(
        stations.select("station_id", "fleet_id"), "station_id", "left"
    )
    if cars is not None:
        with_fleet = with_fleet.join(
            cars.select("car_id", F.col("fleet_id").alias("car_fleet_id")),
            "car_id",
            "left",
        )
        with_fleet = with_fleet.withColumn(
            "fleet_id", F.coalesce("fleet_id", "car_fleet_id")
        )
    is_expired = F.col("rolled_over")
    if "slot_idx" in reservations.columns:
        is_expired |= F.col("slot_idx") < F.col("interval_idx")
    with_clock = with_fleet.join(clocks, "fleet_id", "left")
    return with_clock.select(
        *reservations.columns, "fleet_id", fill(is_expired, False).alias("expired")
    )


def drop_expired(flagged: DataFrame) -> DataFrame:
    """Drop expired plans or bookings and remove the columns added by ``with_expiry``."""
    return flagged.filter(~F.col("expired")).drop("fleet_id", "expired")


def build_expiry_report(
    clocks: DataFrame, flagged_bookings: DataFrame, flagged_plans: DataFrame
) -> DataFrame:
    """Report each fleet's new clock and its counts of retained and expired bookings and plans."""

    def count_by_expiry(
        flagged: DataFrame, retained_col: str, expired_col: str
    ) -> DataFrame:
        is_expired = F.col("expired")
        return flagged.groupBy("fleet_id").agg(
            F.count_if(~is_expired).alias(retained_col),
            F.count_if(is_expired).alias(expired_col),
        )

    time_label = slot_label(F.col("interval_idx")).alias("time_label")
    return (
        clocks.select(
            "fleet_id", "interval_idx", "day_of_week", time_label, "rolled_over"
        )
        .join(
            count_by_expiry(flagged_bookings, "bookings_kept", "bookings_expired"),
            "fleet_id",
            "left",
        )
        .join(
            count_by_expiry(flagged_plans, "plans_kept", "plans_dropped"),
            "fleet_id",
            "left",
        )
        .fillna(0)
    )
