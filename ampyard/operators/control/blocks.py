"""Exact planning of fleets that are too large for one task, in blocks of consecutive turns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampyard.functions import charging
from ampyard.functions.values import case_when
from ampyard.operators import board
from ampyard.operators.control.state import FleetState, Strategy
from ampyard.operators.control.turns import take_turns, with_turns
from ampyard.operators.primitives.folds import dispatch_by_fleet_size, find_large_fleets
from ampyard.operators.primitives.keyed import union_all
from ampyard.operators.primitives.spatial import to_sites, find_top_k_sites
from ampyard.operators.reservations import replace_bookings
from ampyard.operators.routing import SITE_COLUMNS, offer_cost, get_available_sites
from ampyard.session import TaskLimits
from ampyard.sources.storage import materialize

# Number of candidate stations per car when a fleet has too many stations for one task.
_SHORTLIST_SIZE = 8
# Sentinel search keys. A positive key requests the cheapest offer for that number of slots.
_NEAREST_OPEN, _NEAREST_ANY = 0, -1

_log = logging.getLogger(__name__)


def plan_in_blocks(
    cars: DataFrame, stations: DataFrame, state: FleetState, strategy: Strategy
) -> DataFrame:
    """Plan fleets that exceed the task limits, processing one block of turns per fleet in each pass.

    Board state is materialized between passes. If a fleet has too many stations for one task, a distributed
    search selects the block's candidate stations. The block ends at the first car whose shortlist has been
    exhausted by earlier cars, and the next pass reruns the search. The first car of a block is always
    processed, which guarantees progress.
    """
    limits = TaskLimits.of(cars.sparkSession)
    bookings = materialize(state.bookings.join(stations, "station_id", "left_semi"))
    large_fleets = find_large_fleets((stations, limits.task_stations))
    pending = with_turns(cars).withColumn("block_size", F.lit(limits.task_cars))
    if large_fleets is not None:
        max_cars = max(
            1, min(limits.task_cars, limits.task_stations // (_SHORTLIST_SIZE + 1))
        )
        with_limit = pending.join(
            large_fleets.withColumn("searched_cars", F.lit(max_cars)),
            "fleet_id",
            "left",
        )
        pending = with_limit.withColumn(
            "block_size", F.coalesce("searched_cars", "block_size")
        )
    pending = materialize(pending)

    results = []
    while not results or not pending.isEmpty():
        block_starts = pending.groupBy("fleet_id", "interval_idx").agg(
            F.min("turn").alias("front")
        )
        block = pending.join(block_starts, ["fleet_id", "interval_idx"]).filter(
            "turn < front + block_size"
        )
        boards = board.build_station_boards(
            board.with_current_slot(stations, block_starts), bookings
        )
        block_plans = dispatch_by_fleet_size(
            large_fleets,
            [block, boards],
            lambda block, boards: take_turns(block, boards, strategy),
            lambda block, boards: take_turns(
                *_shortlist_stations(block, boards), strategy
            ),
        )
        results.append(materialize(block_plans))
        _log.info("Planned block %d of the large fleets.", len(results))
        bookings = materialize(
            replace_bookings(
                bookings, results[-1].withColumnRenamed("slots", "reserved_slots")
            )
        )
        pending = materialize(pending.join(results[-1], "car_id", "left_anti"))
    return union_all(*results)


def _shortlist_stations(
    block: DataFrame, boards: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the block with per-car cost bounds, and the boards of its shortlisted or already booked stations.

    The block cannot modify any other station, so none of them can outrank the last entry of a full shortlist.
    """
    block = materialize(block)
    boards = materialize(boards)
    search_col = F.col("search")
    offers = to_sites(board.slot_offers(boards)).filter("complete")
    sites = union_all(
        offers.select(
            *SITE_COLUMNS, "charge_eur", F.col("slots_needed").alias("search")
        ),
        get_available_sites(boards).select(
            *SITE_COLUMNS, F.lit(_NEAREST_OPEN).alias("search")
        ),
        to_sites(boards).select(*SITE_COLUMNS, F.lit(_NEAREST_ANY).alias("search")),
    )
    search_key = case_when(
        (F.col("learner"), _NEAREST_ANY),
        (charging.is_emergency(F.col("soc")), _NEAREST_OPEN),
        otherwise=F.col("slots_needed"),
    )
    queries = block.filter("slots_needed > 0").select(
        "fleet_id", "car_id", "x", "y", search_key.alias("search")
    )
    shortlists = find_top_k_sites(
        queries,
        sites,
        _SHORTLIST_SIZE,
        ["fleet_id", "search"],
        lambda distance: case_when(
            (search_col > 0, offer_cost(distance)), otherwise=distance
        ),
    )
    shortlists = materialize(
        shortlists.select("car_id", "station_id", "cost", "choice")
    )
    bounds = shortlists.filter(F.col("choice") == _SHORTLIST_SIZE - 1).select(
        "car_id",
        F.col("cost").alias("bound_cost"),
        F.col("station_id").alias("bound_station_id"),
    )
    relevant_stations = union_all(shortlists, block.select(F.inline("held")))
    return block.join(bounds, "car_id", "left"), boards.join(
        relevant_stations, "station_id", "left_semi"
    )
