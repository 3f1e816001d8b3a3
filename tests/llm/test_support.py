"""Tests for the utilities shared by the operators."""

import itertools
import os
import random

import numpy as np
from pyspark.sql import functions as F

from ampyard.llm.__main__ import main
from ampyard.llm.support import bloom
from ampyard.llm.support.components import connected_components, local_components
from ampyard.llm.support.skew import salted_join
from ampyard.llm.support.workspace import use_small_batches, workspace
from ampyard.sources.storage import materialize
from tests.llm.samples import brute_force_components


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(600), 600)
    edges = {
        *itertools.pairwise(nodes[:60]),
        *((nodes[60], leaf) for leaf in nodes[61:400]),
        *(tuple(rng.sample(nodes[400:], 2)) for _ in range(120)),
    }
    expected = brute_force_components(
        range(600), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert local_components(600, *np.array(list(edges)).T).tolist() == [
        component_id for component_id, _ in expected.values()
    ]
    components_df = connected_components(
        spark.createDataFrame(list(edges), "node long, other long")
    )
    assert dict(components_df.collect()) == {
        node: component_id
        for node, (component_id, degree) in expected.items()
        if degree
    }


def test_salted_join_spreads_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    skewed_df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    joined_df = salted_join(
        skewed_df,
        materialize(skewed_df.groupBy("key").agg(F.count("*").alias("size"))),
        ["key"],
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 2 * 60_000 / 8


def test_workspace_deletes_intermediate_files_and_retains_result(spark):
    with workspace(spark) as retain:
        intermediate_df = materialize(spark.range(3))
        result_df = retain(intermediate_df.filter("id > 0"))
        intermediate_files = [
            path.removeprefix("file://") for path in intermediate_df.inputFiles()
        ]
    assert result_df.count() == 2
    assert intermediate_files and not any(map(os.path.exists, intermediate_files))


def test_small_batch_size_is_workspace_scoped_unless_requested_and_respects_user_config(
    spark,
):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with workspace(session):
        small_batch_size = session.conf.get(config_key)
    assert session.conf.get(config_key, None) is None
    use_small_batches(session)
    assert session.conf.get(config_key) == small_batch_size
    session.conf.set(config_key, "9m")
    use_small_batches(session)
    assert session.conf.get(config_key) == "9m"


def test_bloom_filter_splits_rows_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "FILTER_WORDS", 32)
    df = spark.range(10_000)
    keys_df = spark.range(0, 10_000, 50)
    candidate_ids, rejected_ids = (
        {row.id for row in filter_fn(df, keys_df, "id").collect()}
        for filter_fn in (bloom.possibly_in, bloom.surely_not_in)
    )
    assert set(range(0, 10_000, 50)) < candidate_ids and len(candidate_ids) < 1_000
    assert rejected_ids == set(range(10_000)) - candidate_ids


def test_cli_runs_job(spark, settings, corpus_dir, tmp_path):
    settings({"spark.sql.session.timeZone": "UTC"})
    main(
        [
            "embedding_neighbours",
            "--input",
            corpus_dir,
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
