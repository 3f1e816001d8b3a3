"""Tests for sharding invariants: each record assigned once, balanced sizes, contiguous slots and co-located groups."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ampyard.llm import jobs
from ampyard.llm.sharding import assign_shards, write_shards
from tests.llm.samples import collect_sorted, read_texts


def run_shard(spark, rows, n_shards):
    """Assign shards using input column names that deliberately conflict with the operator's own."""
    records_df = spark.createDataFrame(
        rows, "key long, range string, size long"
    ).withColumn("slot", F.lit("x"))
    return assign_shards(
        records_df,
        n_shards,
        size=F.col("size"),
        group=F.col("range"),
        identity=F.col("key"),
    )


def get_shard_sizes(rows):
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row.shard] += row["size"] or 1
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_shard_sizes_are_balanced_despite_group_skew(spark):
    rng = random.Random(0)
    rows = [
        (i, f"pair {i // 3}" if i % 3 else "hot", rng.choice([1, 10, 100]))
        for i in range(30_000)
    ]
    assignments = run_shard(spark, rows, 7).collect()
    sizes = get_shard_sizes(assignments)
    mean_size = sum(size for *_, size in rows) / 7
    assert sorted(row[:3] for row in assignments) == rows
    assert set(sizes) == set(range(7))
    assert all(abs(size - mean_size) <= 0.01 * mean_size for size in sizes.values())
    shards_per_group = Counter(
        group for group, _ in {(row.range, row.shard) for row in assignments}
    )
    assert [group for group, count in shards_per_group.items() if count > 1] == ["hot"]
    assert collect_sorted(run_shard(spark, rows[::-1], 7)) == sorted(
        map(tuple, assignments)
    )


def test_group_of_tiny_records_stays_in_one_shard_with_parallel_slot_assignment(
    spark, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rows = [(i, str(i), 1_000) if i % 3 else (i, "tiny", 1) for i in range(12_000)]
    assignments = (
        run_shard(spark, rows, 4).withColumn("task", F.spark_partition_id()).collect()
    )
    assert set(get_shard_sizes(assignments)) == set(range(4))
    tiny_rows = [row for row in assignments if row.range == "tiny"]
    assert len({row.shard for row in tiny_rows}) == 1
    assert (
        max(row.slot for row in tiny_rows) - min(row.slot for row in tiny_rows)
        == len(tiny_rows) - 1
    )
    assert max(Counter(row.task for row in assignments).values()) < len(tiny_rows) / 2


def test_assigns_slots_to_all_edge_case_records(spark):
    rows = [
        (None, None, None),
        (1, "", 0),
        (2, "giant", 10**12),
        *[(3, "same", 5)] * 40,
    ]
    assignments = run_shard(spark, rows, 24).collect()
    assert Counter(row[:3] for row in assignments) == Counter(rows)
    assert set(get_shard_sizes(assignments)) <= set(range(24))
    assert run_shard(spark, [], 24).collect() == []


def test_writes_shard_records_in_slot_order(spark, tmp_path):
    write_shards(
        run_shard(spark, [(i, str(i), 1) for i in range(90)], 3),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))


def test_shard_job(spark, corpus_dir):
    texts = {doc_id: text.encode() for doc_id, text in read_texts(corpus_dir).items()}
    assignments = jobs.document_shards(spark, corpus_dir).collect()
    assert sorted(
        (row.doc_id, row["size"], row.text_crc32, row.law, row.grown_shard)
        for row in assignments
    ) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    sizes = get_shard_sizes(assignments)
    max_group_size = max(
        count * (len(text) + 8) for text, count in Counter(texts.values()).items()
    )
    assert set(sizes) == set(range(24))
    assert all(
        abs(size - sizes.total() / 24) <= max_group_size for size in sizes.values()
    )
