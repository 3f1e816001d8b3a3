"""Exact spatial searches over a fleet's stations that avoid a cross join of cars and stations.

Cars have ``car_id, x, y``. Sites are stations with their coordinates renamed to ``station_x, station_y``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampyard.functions.travel import MAP_KM, distance_km, station_distance
from ampyard.functions.values import clip_lower, clip_upper, comparable
from ampyard.operators.primitives.keyed import top_n_per_key, union_all
from ampyard.session import TaskLimits
from ampyard.sources.storage import materialize

CostFunction = Callable[[Column], Column]

# A dense cell is split into 4 x 4 child cells. At the maximum depth a cell is 30 cm wide.
_SPLIT_FACTOR = 4
_MAX_DEPTH = 8
# Larger than the cost comparison precision, so that pruning never breaks a tie.
_TOLERANCE = 1e-8


def to_sites(stations: DataFrame) -> DataFrame:
    """Rename station coordinates so that they do not collide with car coordinates in a join."""
    return stations.withColumnsRenamed({"x": "station_x", "y": "station_y"})


def find_top_k_sites(
    cars: DataFrame,
    sites: DataFrame,
    count: int = 1,
    keys: Sequence[str] = ("fleet_id",),
    cost: CostFunction = lambda distance: distance,
    stations: DataFrame | None = None,
) -> DataFrame:
    """Return each car's ``count`` lowest-cost sites with matching ``keys``. Cost defaults to distance.

    ``cost`` maps a distance to a cost. It may reference site columns and must be a fixed amount
    plus a rate per km. Ties are broken by lowest ``station_id``. The result has the columns of both
    inputs, ``distance_km``, ``cost`` and the 0-based rank ``choice``.

    If ``sites`` is expensive to compute, pass the ``stations`` it derives from. When every fleet has
    few stations, this skips the spatial index without an extra evaluation of ``sites``.
    """
    keys = list(keys)
    if (
        stations is not None
        and _find_dense_keys(stations, ["fleet_id"], count).isEmpty()
    ):
        candidates, depth = sites.withColumn("_cell", _cell_id(0)), 0
    else:
        sites = sites if stations is None else materialize(sites)
        candidates, depth = _find_candidates_by_cell(cars, sites, count, keys, cost)
    indexed_cars = cars.withColumn(
        "_cell", F.explode(F.array(*[_cell_id(level) for level in range(depth + 1)]))
    )
    scored = (
        indexed_cars.join(candidates, [*keys, "_cell"])
        .drop("_cell")
        .withColumn("distance_km", station_distance())
        .withColumn("cost", cost(F.col("distance_km")))
    )
    ranked = top_n_per_key(
        scored, ["car_id"], [comparable(F.col("cost")), "station_id"], count, "choice"
    )
    return ranked.withColumn("choice", F.col("choice") - 1)


def join_sites_within_radius(
    points: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Join each point to every site in its fleet that is at most ``radius_km`` away.

    The map is divided into grid cells slightly wider than the radius. Each site is replicated to its
    own cell and the eight neighbours, so an equi-join on the point's cell finds every match.
    """
    cell_size = radius_km * 1.001

    def explode_neighbours(axis: str) -> Column:
        cell_idx = F.floor(F.col(axis) / cell_size)
        return F.explode(F.sequence(cell_idx - 1, cell_idx + 1))

    replicated_sites = sites.withColumn(
        "_across", explode_neighbours("station_x")
    ).withColumn("_up", explode_neighbours("station_y"))
    indexed_points = points.withColumns(
        {
            "_across": F.floor(F.col("x") / cell_size),
            "_up": F.floor(F.col("y") / cell_size),
        }
    )
    matches = indexed_points.join(
        replicated_sites, ["fleet_id", "_across", "_up"]
    ).filter(station_distance() <= radius_km)
    return matches.drop("_across", "_up")


def _cell_id(level: int) -> Column:
    """Return the id of the cell containing ``x, y``, unique across levels. Level 0 is the whole map."""
    grid_size = _SPLIT_FACTOR**level
    column, row = (
        clip_lower(
            clip_upper(F.floor(F.col(axis) / MAP_KM * grid_size), grid_size - 1), 0
        )
        for axis in "xy"
    )
    return (
        grid_size * grid_size + column * grid_size + row
        if level
        else F.lit(1).cast("long")
    )


def _find_dense_keys(sites: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Return the keys whose site count exceeds the per-car candidate limit."""
    limit = max(TaskLimits.of(sites.sparkSession).cell_stations, count)
    return sites.groupBy(*keys).count().filter(F.col("count") > limit).select(*keys)


def _find_candidates_by_cell(
    cars: DataFrame, sites: DataFrame, count: int, keys: list[str], cost: CostFunction
) -> tuple[DataFrame, int]:
    """Return the candidate sites per cell, for cells covering all cars, and the deepest level reached.

    Cells with too many candidates are split, and each child keeps only the sites that can be in its top k.
    """
    cell_keys = [*keys, "_cell"]
    candidates = sites.withColumn("_cell", _cell_id(0))
    leaves_by_level = []
    while len(leaves_by_level) < _MAX_DEPTH:
        dense_cells = _find_dense_keys(candidates, cell_keys, count)
        if dense_cells.isEmpty():
            break
        if not leaves_by_level:
            cars = materialize(
                cars.select(*keys, "x", "y").join(dense_cells, keys, "left_semi")
            )
        leaves_by_level.append(candidates.join(dense_cells, cell_keys, "left_anti"))
        to_split = candidates.join(dense_cells, cell_keys, "left_semi")
        candidates = materialize(
            _split_cells(cars, to_split, len(leaves_by_level), count, keys, cost)
        )
    return union_all(*leaves_by_level, candidates), len(leaves_by_level)


def _split_cells(
    cars: DataFrame,
    candidates: DataFrame,
    level: int,
    count: int,
    keys: list[str],
    cost: CostFunction,
) -> DataFrame:
    """Propagate each cell's candidates to its child cells at ``level`` that contain cars.

    A site is pruned from a child cell if its cost lower bound exceeds the upper bounds of ``count`` others.
    """
    bounding_boxes = cars.groupBy(
        *keys, _cell_id(level - 1).alias("_cell"), _cell_id(level).alias("_part")
    ).agg(
        *[F.min(axis).alias(f"_low_{axis}") for axis in "xy"],
        *[F.max(axis).alias(f"_high_{axis}") for axis in "xy"],
    )
    low_deltas = [F.col(f"_low_{axis}") - F.col(f"station_{axis}") for axis in "xy"]
    high_deltas = [F.col(f"station_{axis}") - F.col(f"_high_{axis}") for axis in "xy"]
    nearest_deltas = [
        F.greatest(low, high, F.lit(0.0)) for low, high in zip(low_deltas, high_deltas)
    ]
    farthest_deltas = [F.least(low, high) for low, high in zip(low_deltas, high_deltas)]
    cost_bounds = candidates.join(bounding_boxes, [*keys, "_cell"]).withColumns(
        {
            "_best": cost(distance_km(*nearest_deltas, 0, 0)),
            "_worst": cost(distance_km(*farthest_deltas, 0, 0)),
        }
    )

    child_keys = [*keys, "_part"]
    thresholds = (
        top_n_per_key(
            cost_bounds.select(*child_keys, "_worst"),
            child_keys,
            ["_worst"],
            count,
            "_place",
        )
        .groupBy(*child_keys)
        .agg(F.max("_worst").alias("_ceiling"))
    )
    viable = cost_bounds.join(thresholds, child_keys).filter(
        F.col("_best") <= F.col("_ceiling") + _TOLERANCE
    )
    # Splitting cannot separate sites with identical position and cost, so keep only the lowest ids.
    tie_keys = [*child_keys, "station_x", "station_y", "_best", "_worst"]
    child_candidates = top_n_per_key(viable, tie_keys, ["station_id"], count, "_place")
    return child_candidates.withColumn("_cell", F.col("_part")).select(
        *candidates.columns
    )
