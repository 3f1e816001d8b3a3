"""Write WARC archives, make them splittable, and read them in parallel.

An archive compressed as a single gzip stream can only be read sequentially, by one task. ``normalise``
decompresses it once, rewrites each record as a separate gzip member and writes a sidecar index of the
members. This allows random access to records and lets many tasks read a large archive.

Tasks stream files through ``pyarrow.fs``, so folders must be on storage shared by all executors. Files are
written under a hidden name and renamed when complete, so failed or retried tasks publish no partial files.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import json
import posixpath
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ampyard.llm.support.expressions import to_utf8_bytes
from ampyard.llm.support.skew import salted_join
from ampyard.llm.support.workspace import workspace
from ampyard.llm.warc_format import format_record, parse_records, payload_digest
from ampyard.session import get_shuffle_partitions
from ampyard.sources import storage

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, url string"
RECORD_SCHEMA = (
    "archive string, offset long, record_type string, url string, fields map<string,string>, "
    "payload binary, payload_digest string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 8 << 20
_READ_SPAN_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    gzip_level: int = 1,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder, one gzip stream per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` gets the response
    record and the others get revisit records. Null html becomes an empty payload, and a null or empty url
    becomes ``about:blank``. Rows with a null ID are always responses, and duplicate rows are all written.
    Other columns are ignored.

    Returns:
        One row per ``archive`` with its ``n_records``. Empty input produces no archives.
    """
    spark = pages.sparkSession
    output_uri = _create_folder(spark, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    run_id = uuid.uuid4()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        if (first_row := next(rows, None)) is None:
            return
        archive = f"{output_uri}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        n_records = 0
        with _atomic_write(archive) as sink, gzip.GzipFile(
            "", "wb", gzip_level, sink, mtime=0
        ) as stream:
            for page in itertools.chain([first_row], rows):
                stream.write(_format_page_record(page, run_id, warc_date))
                n_records += 1
        yield pa.record_batch({"archive": [archive], "n_records": [n_records]})

    payloads = pages.select(
        F.col("page_id").cast("long"), "url", to_utf8_bytes("html").alias("payload")
    )
    # Compare payloads by SHA-256 because SHA-1 has known collisions.
    payloads = payloads.withColumn("sha256", F.sha2("payload", 256))
    with workspace(spark) as keep_result:
        annotated = payloads.join(
            _find_revisits(payloads, min_revisit_bytes), ["page_id", "sha256"], "left"
        )
        return keep_result(
            annotated.mapInArrow(write_partition, "archive string, n_records long")
        )


def find_archives(
    spark: SparkSession, folder: str, pattern: str = "*.warc{,.gz}"
) -> DataFrame:
    """Recursively list files whose names match a glob, returning their paths in the ``archive`` column."""
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(F.col("_metadata.file_path").alias("archive"))


def normalise(archives: DataFrame, folder: str, gzip_level: int = 4) -> DataFrame:
    """Rewrite each ``archive`` to a new folder with one gzip member per record and a sidecar offset index.

    A source may be single-member gzip, multi-member gzip or uncompressed. It is streamed once, record by
    record, and record bytes are preserved. If a source is corrupt, the records before the corruption are kept
    and ``error`` describes the failure. Null and duplicate paths are skipped.

    Returns:
        One row per ``source`` with the new ``archive``, its ``n_records`` and the ``error``, if any.
    """
    spark = archives.sparkSession
    output_uri = _create_folder(spark, folder)
    schema = StructType.fromDDL(
        "source string, archive string, n_records long, error string"
    )
    arrow_schema = to_arrow_schema(schema)

    def rewrite_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield pa.RecordBatch.from_pylist(
                [_rewrite_archive(row["archive"], output_uri, gzip_level)], arrow_schema
            )

    sources = (
        archives.select("archive")
        .dropna()
        .distinct()
        .repartition(get_shuffle_partitions(spark))
    )
    return storage.materialize(sources.mapInArrow(rewrite_partition, schema))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's sidecar indexes: each record's ``archive``, byte range, type, ID and URL."""
    entries = spark.read.json(
        folder, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    archive_uri = F.concat(
        F.lit(f"{storage.get_qualified_uri(spark, folder)}/"), F.col("file")
    )
    return entries.withColumn("archive", archive_uri).drop("file")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``index`` as ``RECORD_SCHEMA``. Filter the index to read a subset.

    ``payload_digest`` is computed from the bytes read; the record's declared digest is in ``fields``.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for record in _fetch_records(_iter_rows(batches)):
            records.append(record)
            buffered_bytes += len(record["payload"]) + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, arrow_schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    split_id = F.floor(F.col("offset") / _READ_SPAN_BYTES)
    members = index.select("archive", "offset", "length")
    partitioned = members.repartition(
        get_shuffle_partitions(index.sparkSession), "archive", split_id
    )
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, schema
    )


def page_inventory(records: DataFrame) -> DataFrame:
    """Summarise the page records written by ``write_archives``, resolving each revisit to its response.

    Returns:
        ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and, for a revisit, the response's
        page ID as ``refers_to``. If a revisit's response is missing, the columns derived from it are null.
    """
    fields = F.col("fields")
    is_revisit = F.col("record_type") == "revisit"
    summary = records.where(F.col("record_type").isin("response", "revisit")).select(
        fields["warc-page-id"].try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
            "response"
        ),
    )
    with workspace(records.sparkSession) as keep_result:
        summary = storage.materialize(summary)
        metadata = F.struct(
            "payload_bytes", "payload_digest", F.col("page_id").alias("refers_to")
        )
        revisit_targets = (
            summary.groupBy("response")
            .agg(
                F.count_if(is_revisit).alias("size"),
                F.max(F.when(~is_revisit, metadata)).alias("held"),
            )
            .where(F.col("size") > 0)
        )
        revisits = summary.where(is_revisit).select(
            "page_id", "record_type", "response"
        )
        resolved = salted_join(
            revisits, storage.materialize(revisit_targets), ["response"], "left"
        )
        responses = summary.where(~is_revisit).drop("response")
        return keep_result(
            responses.unionByName(
                resolved.select("page_id", "record_type", "held.*"), True
            )
        )


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate the payload of a page with a larger ID, shuffling digests but not payloads."""
    eligible = payloads.where(
        (F.length("payload") >= min_bytes) & F.col("page_id").isNotNull()
    )
    digests = storage.materialize(eligible.select("page_id", "sha256").distinct())
    canonical = digests.groupBy("sha256").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("size")
    )
    duplicates = salted_join(
        digests, storage.materialize(canonical.where(F.col("size") > 1)), ["sha256"]
    )
    return storage.materialize(
        duplicates.where(F.col("page_id") != F.col("refers_to")).drop("size")
    )


def _format_page_record(page: dict, run_id: uuid.UUID, warc_date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{page_id}/{page['sha256']}"
        return f"<{uuid.uuid5(run_id, name).urn}>"

    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["refers_to"]) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        fields, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )


def _rewrite_archive(source: str, folder: str, gzip_level: int) -> dict:
    filename = f"{hashlib.sha256(source.encode()).hexdigest()[:24]}.warc.gz"
    archive = f"{folder}/{filename}"
    report = {"source": source, "archive": archive, "n_records": 0, "error": None}
    # Commit the index last so that it never references a missing archive.
    with _atomic_write(archive + INDEX_SUFFIX) as index, _atomic_write(
        archive
    ) as sink, _open(source) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(b"\x1f\x8b") else raw
        )
        try:
            for record in parse_records(stream):
                member = zlib.compress(bytes(record), gzip_level, wbits=31)
                entry = {
                    "file": filename,
                    "offset": sink.tell(),
                    "length": len(member),
                    "record_type": record.fields.get("warc-type"),
                    "record_id": record.fields.get("warc-record-id"),
                    "url": record.fields.get("warc-target-uri"),
                }
                sink.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                report["n_records"] += 1
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
            report["error"] = str(exc)
    return report


def _fetch_records(entries: Iterable[dict]) -> Iterator[dict]:
    for archive, members in itertools.groupby(entries, itemgetter("archive")):
        with _open(archive) as source:
            for member in members:
                source.seek(member["offset"])
                decompressed = zlib.decompress(source.read(member["length"]), wbits=31)
                (record,) = parse_records(io.BytesIO(decompressed))
                payload = record.payload
                yield member | {
                    "record_type": record.fields.get("warc-type"),
                    "url": record.fields.get("warc-target-uri"),
                    "fields": record.fields,
                    "payload": payload,
                    "payload_digest": payload_digest(payload),
                }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return itertools.chain.from_iterable(batch.to_pylist() for batch in batches)


def _create_folder(spark: SparkSession, folder: str) -> str:
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    storage.make_folder(spark, folder)
    return storage.get_qualified_uri(spark, folder)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open(uri: str) -> io.BufferedReader:
    filesystem, path = _resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), 1 << 20)


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, then rename it unless another task attempt has already committed."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as sink:
            yield sink
        if not filesystem.get_file_info(path).is_file:
            filesystem.move(temp_path, path)
    finally:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)
