"""Tests for WARC archives, using round trips and direct file reads with the standard library."""

import gzip
import json
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ampyard.llm import jobs, specifications, warc
from ampyard.llm.warc_format import format_record, payload_digest
from tests.llm.samples import make_random_text, collect_sorted, run_duckdb_query

PAGES_SCHEMA = "page_id long, url string, html string, refers_to string"
# Synthetic payload that mimics a record terminator followed by the header of another record.
EMBEDDED_WARC_HEADER = "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\né"
RECORDS = [
    format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": f"http://example.org/{n}"},
        block.encode(),
    )
    for n, block in enumerate(
        [
            EMBEDDED_WARC_HEADER,
            "",
            make_random_text(1, 30_000),
            make_random_text(2, 3_000),
        ]
    )
]


def round_trip(spark, rows, base_dir, **options):
    streams = warc.write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA),
        str(base_dir / "raw files"),
        **options,
    )
    warc.normalise(streams, str(base_dir / "100% indexed"))
    return warc.read_records(warc.read_index(spark, str(base_dir / "100% indexed")))


def run_normalise(spark, base_dir, sources):
    (base_dir / "in put").mkdir()
    for name, content in sources.items():
        (base_dir / "in put" / name).write_bytes(content)
    report_df = warc.normalise(
        warc.find_archives(spark, str(base_dir / "in put")), str(base_dir / "out")
    )
    return {row.source.rpartition("/")[2]: row for row in report_df.collect()}


def test_round_trip_preserves_edge_case_payloads(spark, tmp_path):
    long_text = make_random_text(3, 300_000)
    rows = [
        (1, None, None, "x"),
        (2, "", "", None),
        (3, "http://example.org/a b\r\nWARC-Type: revisit", EMBEDDED_WARC_HEADER, None),
        (-4, "http://example.org/é", EMBEDDED_WARC_HEADER, None),
        (None, "http://example.org/", EMBEDDED_WARC_HEADER, None),
        *[(5, "http://example.org/5", long_text, None)] * 2,
    ]
    records_df = round_trip(spark, rows, tmp_path)

    def make_row(page_id, html, refers_to=None):
        record_type = "response" if refers_to is None else "revisit"
        return (
            page_id,
            len(html.encode()),
            payload_digest(html.encode()),
            record_type,
            refers_to,
        )

    assert Counter(map(tuple, warc.page_inventory(records_df).collect())) == Counter(
        [
            make_row(1, "", 2),
            make_row(2, ""),
            make_row(3, EMBEDDED_WARC_HEADER),
            make_row(-4, EMBEDDED_WARC_HEADER, 3),
            make_row(None, EMBEDDED_WARC_HEADER),
        ]
        + [make_row(5, long_text)] * 2
    )
    assert {row.payload.decode() for row in records_df.collect()} == {
        "",
        EMBEDDED_WARC_HEADER,
        long_text,
    }
    assert payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_deduplicates_payloads_unless_below_min_revisit_bytes(spark, tmp_path):
    rows = [(n, None, "large" if n < 700 else "tiny", None) for n in range(705)]
    inventory_df = warc.page_inventory(
        round_trip(spark, rows, tmp_path, min_revisit_bytes=5)
    )
    assert Counter(
        (row.payload_bytes, row.refers_to) for row in inventory_df.collect()
    ) == {
        (5, 699): 699,
        (5, None): 1,
        (4, None): 5,
    }


def test_empty_input_yields_no_records_and_existing_output_raises(spark, tmp_path):
    assert warc.page_inventory(round_trip(spark, [], tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        round_trip(spark, [], tmp_path)


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    warc_bytes = b"".join(RECORDS)
    sources = {
        "one.warc.gz": gzip.compress(warc_bytes),
        "two.warc.gz": gzip.compress(warc_bytes[:999])
        + gzip.compress(warc_bytes[999:]),
        "plain.warc": warc_bytes,
    }
    report = run_normalise(spark, tmp_path, sources)
    assert {
        name: (row.n_records, row.error) for name, row in report.items()
    } == dict.fromkeys(sources, (4, None))
    archives = list((tmp_path / "out").glob("*.warc.gz"))
    assert len(archives) == 3
    for archive in archives:
        data = archive.read_bytes()
        index = map(
            json.loads,
            archive.with_name(archive.name + warc.INDEX_SUFFIX)
            .read_text()
            .splitlines(),
        )
        members = [data[entry["offset"] :][: entry["length"]] for entry in index]
        assert [zlib.decompress(member, wbits=31) for member in members] == RECORDS
        assert b"".join(members) == data

    filtered_index_df = warc.read_index(spark, str(tmp_path / "out")).filter(
        F.col("url") == "http://example.org/0"
    )
    assert [row.payload for row in warc.read_records(filtered_index_df).collect()] == [
        EMBEDDED_WARC_HEADER.encode()
    ] * 3


def test_keeps_records_preceding_corruption(spark, tmp_path):
    # Archives corrupted on purpose for this test.
    sources = {
        "cut.warc.gz": gzip.compress(b"".join(RECORDS))[:-500],
        "junk.warc": RECORDS[0] + b"junk\r\n" + RECORDS[1],
        "length.warc": b"WARC/1.0\r\nContent-Length: 99999999999999\r\n\r\nshort",
    }
    report = run_normalise(spark, tmp_path, sources)
    assert [report[name].n_records for name in sources] == [3, 1, 0]
    assert all(row.error for row in report.values())
    assert warc.read_records(warc.read_index(spark, str(tmp_path / "out"))).count() == 4


def test_rewrite_archive_is_idempotent_on_task_retry(tmp_path):
    source = tmp_path / "one.warc.gz"
    output_dir = tmp_path / "out"
    source.write_bytes(gzip.compress(b"".join(RECORDS)))
    output_dir.mkdir()
    first, second = (
        warc._rewrite_archive(source.as_uri(), output_dir.as_uri(), 1) for _ in range(2)
    )
    assert first == second
    assert len(list(output_dir.iterdir())) == 2


def test_archive_pages_matches_reference_sql(spark, corpus_dir):
    assert collect_sorted(jobs.archive_pages(spark, corpus_dir)) == run_duckdb_query(
        specifications.ARCHIVE_PAGES, corpus_dir
    )
