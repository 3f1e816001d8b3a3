"""Test that primitive operators match naive implementations and distribute skewed keys."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ampyard.operators.primitives import folds, keyed, spatial
from tests.support.rows import group_rows, collect_rows


def test_running_totals_distribute_skewed_key_across_partitions(
    spark, limits, settings
):
    limits(window_rows=500)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key = F.when(F.col("id") % 10 > 1, "dominant").when(F.col("id") % 10 == 1, "other")
    input_df = spark.range(20_000).select(
        key.alias("key"), "id", (F.col("id") * 7 % 11).alias("value")
    )
    totals_df = keyed.with_preceding_aggregates(
        input_df, ["key"], ["id"], before=keyed.total(F.col("value"))
    )
    by_key = group_rows(
        collect_rows(totals_df.withColumn("task", F.spark_partition_id())), "key"
    )

    assert set(by_key) == {"dominant", "other", None}
    for group in by_key.values():
        group.sort(key=lambda row: row["id"])
        expected = itertools.accumulate((row["value"] for row in group[:-1]), initial=0)
        assert [row["before"] for row in group] == list(expected)
    assert (
        max(Counter(row["task"] for row in by_key["dominant"]).values())
        < len(by_key["dominant"]) / 2
    )


def test_tiled_join_distributes_skewed_key_across_partitions(spark, limits):
    limits(tile_side=10)
    left_df, right_df = (
        spark.range(100).select(F.lit(1).alias("key"), F.col("id").alias(name))
        for name in "ab"
    )
    rows = collect_rows(
        keyed.tiled_join(left_df, right_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert sorted((row["a"], row["b"]) for row in rows) == list(
        itertools.product(range(100), repeat=2)
    )
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 4


@pytest.fixture(scope="module")
def town():
    """Generate cars and stations, with a third at one location and some outside the map bounds."""
    rng = random.Random(5)

    def make_locations(prefix, count):
        points = [
            (rng.uniform(-2, 22), rng.uniform(-2, 22)) if n % 3 else (7.0, 7.0)
            for n in range(count)
        ]
        return [(1, f"{prefix}{index}", *point) for index, point in enumerate(points)]

    return make_locations("car", 300), make_locations("station", 600)


def make_car_and_site_dfs(spark, town):
    cars_df = spark.createDataFrame(
        town[0], "fleet_id long, car_id string, x double, y double"
    )
    stations_df = spark.createDataFrame(
        town[1], "fleet_id long, station_id string, x double, y double"
    )
    return cars_df, spatial.to_sites(stations_df)


def test_grid_search_finds_nearest_stations(spark, town):
    expected = {
        (car[1], choice, station[1])
        for car in town[0]
        for choice, station in enumerate(
            sorted(town[1], key=lambda s: (math.dist(car[2:], s[2:]), s[1]))[:3]
        )
    }
    result_df = spatial.find_top_k_sites(
        *make_car_and_site_dfs(spark, town), count=3
    ).select("car_id", "choice", "station_id")
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_radius_search_finds_all_matches_without_duplicates(spark, town):
    expected = [
        (car[1], s[1])
        for car, s in itertools.product(*town)
        if math.dist(car[2:], s[2:]) <= 0.8
    ]
    result_df = spatial.join_sites_within_radius(
        *make_car_and_site_dfs(spark, town), 0.8
    ).select("car_id", "station_id")
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_fold_preserves_order_per_key_across_arrow_batches(spark, settings):
    def count_items(batches):
        running_count = 0
        for batch in batches:
            totals = running_count + np.cumsum([len(items) for items in batch["items"]])
            running_count = totals[-1]
            yield {"id": batch["id"], "seen": totals}

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    items = F.when(F.col("id") >= 20, F.array("id", "id")).alias("items")
    input_df = folds.union_stages(
        spark.range(29, -1, -1).select("id", (F.col("id") % 2).alias("key"), items)
    )
    folded_df = folds.fold_sorted(
        input_df, ["key"], ["stage", "id"], count_items, "key long, id long, seen long"
    )
    expected = [(n % 2, n, max(0, n // 2 - 9) * 2) for n in range(30)]
    assert sorted(map(tuple, folded_df.collect())) == sorted(expected)
