"""Relaxed planning: partition a very large fleet into districts and plan them in parallel."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampyard.functions.charging import is_emergency
from ampyard.functions.values import clip_lower, case_when
from ampyard.operators import board, learning
from ampyard.operators.control.planning import replanning_cars, with_outcomes
from ampyard.operators.control.state import COST_RULE_ONLY, FleetState, Strategy
from ampyard.operators.control.turns import take_turns, with_turns
from ampyard.operators.primitives.keyed import union_all
from ampyard.operators.reservations import get_planned_slots
from ampyard.session import TaskLimits
from ampyard.sources.storage import materialize

# With fewer stations per district, the extra travel can make a booking cost 5% more than in the exact plan.
LEAST_DISTRICT_STATIONS = 80

_log = logging.getLogger(__name__)


def plan_relaxed(state: FleetState, strategy: Strategy) -> DataFrame:
    """Assign each replanning car a new ``station_id`` and ``slots`` without a fleet-wide ordering.

    All replanning cars release their bookings at once, and learners choose among their fleet's nearest
    stations based on the resulting availability. Stations and cars are then hash-partitioned into districts,
    with each learner in its chosen station's district. Each district is therefore a sample of its fleet across
    the whole map, with the same demand per charger even where cars cluster. Districts are planned in parallel,
    each in order of urgency. Unassigned cars are repartitioned among the stations with remaining capacity
    until no station can accept them. A small fleet forms a single district.
    """
    limits = TaskLimits.of(state.fleets.sparkSession)
    if limits.district_stations < LEAST_DISTRICT_STATIONS:
        raise ValueError(
            f"Districts of under {LEAST_DISTRICT_STATIONS} stations make plans over 5% dearer."
        )
    queue = materialize(replanning_cars(state, strategy).drop("car_group"))
    released_state = replace(
        state, bookings=materialize(state.bookings.join(queue, "car_id", "left_anti"))
    )
    null_station_id = F.lit(None).cast("string")
    pending = queue.filter("slots_needed > 0 AND NOT learner").withColumn(
        "chosen_id", null_station_id
    )
    if not strategy.learning:
        return with_outcomes(queue, _book_in_waves(pending, released_state, limits))

    choices = materialize(
        learning.choose_stations(queue.filter("learner"), released_state, strategy.seed)
    )
    learners = queue.join(
        choices.select("car_id", F.col("option.station_id").alias("chosen_id")),
        "car_id",
    )
    turns = _book_in_waves(
        pending.unionByName(learners.dropna(subset="chosen_id")), released_state, limits
    )
    placements = with_outcomes(
        queue, turns.drop("choice", "lesson", "steps", "rewards")
    )
    return learning.with_learning_updates(placements.join(choices, "car_id", "left"))


def _book_in_waves(cars: DataFrame, state: FleetState, limits: TaskLimits) -> DataFrame:
    stations = board.with_current_slot(
        state.stations.withColumn("price", F.col("base_price")), state.fleets
    )
    bookings = state.bookings
    pending = with_turns(cars)
    waves = []
    while True:
        boards = board.build_station_boards(stations, bookings).withColumn(
            "free", F.size(board.free_slots())
        )
        boards = materialize(boards.filter("free > 0"))
        placeable = materialize(_filter_placeable_cars(pending, boards, limits))
        if waves and placeable.isEmpty():
            return union_all(*waves)

        district_inputs = _assign_districts(placeable, boards, len(waves), limits)
        turns = take_turns(*district_inputs, COST_RULE_ONLY, ["fleet_id", "district"])
        waves.append(materialize(turns.filter("settled")))
        bookings = bookings.unionByName(
            get_planned_slots(waves[-1].withColumnRenamed("slots", "reserved_slots"))
        )
        pending = placeable.join(waves[-1], "car_id", "left_anti").select(
            *pending.columns
        )
        _log.info("Planned wave %d of the districts.", len(waves))


def _filter_placeable_cars(
    cars: DataFrame, boards: DataFrame, limits: TaskLimits
) -> DataFrame:
    """Keep cars that a station can accept, adding it as ``fallback_id`` and the fleet's ``districts`` count.

    Available capacity only decreases, so the dropped cars could not be placed in a later wave either.
    """
    is_open = board.has_room(F.col("interval_idx"))
    availability = boards.groupBy("fleet_id").agg(
        F.count("*").alias("stations"),
        F.max(F.struct("free", "station_id")).alias("roomiest"),
        F.min(F.when(is_open, F.col("station_id"))).alias("open_station_id"),
    )
    fallback = case_when(
        (is_emergency(F.col("soc")), F.col("open_station_id")),
        (
            F.col("learner") | (F.col("slots_needed") <= F.col("roomiest.free")),
            F.col("roomiest.station_id"),
        ),
        otherwise=None,
    )
    target_count = F.greatest(
        F.col("stations") / limits.district_stations,
        F.col("count") / limits.district_cars,
    )
    num_districts = clip_lower(
        F.least(
            F.ceil(target_count), F.floor(F.col("stations") / LEAST_DISTRICT_STATIONS)
        ),
        1,
    )
    return (
        cars.join(
            availability.join(cars.groupBy("fleet_id").count(), "fleet_id"), "fleet_id"
        )
        .select(
            *cars.columns,
            num_districts.alias("districts"),
            fallback.alias("fallback_id"),
        )
        .filter(F.col("fallback_id").isNotNull())
    )


def _assign_districts(
    cars: DataFrame, boards: DataFrame, wave: int, limits: TaskLimits
) -> tuple[DataFrame, DataFrame]:
    """Return the most urgent cars within the task limit, and the boards, each with a ``district`` column.

    The first car and a station that can accept it both go to district 0, so every wave makes progress.
    """
    queue_heads = cars.groupBy("fleet_id", "districts").agg(
        F.min("turn").alias("front"),
        F.min_by("fallback_id", "turn").alias("front_station_id"),
    )

    def get_district(key_col: str, pin_condition: str) -> Column:
        hash_bucket = F.pmod(F.xxhash64(key_col, F.lit(wave)), F.col("districts"))
        return case_when((F.expr(pin_condition), 0), otherwise=hash_bucket)

    def get_station_district(key_col: str) -> Column:
        return get_district(key_col, f"{key_col} = front_station_id")

    is_in_batch = F.col("turn") < F.col("front") + F.col("districts") * limits.task_cars
    batch = cars.join(queue_heads, ["fleet_id", "districts"]).filter(is_in_batch)
    car_district = case_when(
        (F.col("learner"), get_station_district("chosen_id")),
        otherwise=get_district("car_id", "turn = front"),
    )
    return (
        batch.withColumn("district", car_district),
        boards.join(queue_heads, "fleet_id").withColumn(
            "district", get_station_district("station_id")
        ),
    )
