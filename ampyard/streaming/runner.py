"""Run a job's streaming queries and manage their output tables, checkpoints and clock."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ampyard.functions.clock import SLOT_MINUTES
from ampyard.session import get_shuffle_partitions
from ampyard.sources import storage
from ampyard.sources.kafka import Kafka
from ampyard.sources.tables import empty_table, stream_table, table_path
from ampyard.streaming.ordered import END_OF_INPUT, even_shards
from ampyard.streaming.sinks import Table

# Stateful processors require RocksDB. These defaults apply only where the session has no explicit setting.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each partition's state store retains an off-heap write buffer between batches. The default is 64 MB.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
    # This check rejects stateful operators after an aggregation, as a watermark could drop updates. No job uses one.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}

_TICK_SECONDS = 60 * SLOT_MINUTES
_POLL_SECONDS = 0.1

_log = logging.getLogger(__name__)

Sink = Callable[[DataFrame, int], None]
"""Callback that receives a micro-batch's new or updated rows and the table version to write."""

Queries = dict[str, tuple[DataFrame, Sink]]


@dataclass(frozen=True)
class StreamOptions:
    """Source, trigger and rate limit options for a streaming job.

    Attributes:
        files_per_batch: maximum number of files read per log in a micro-batch. Overrides ``bytes_per_batch``.
        interval: processing-time trigger interval (e.g. "30 seconds"). If set, the job keeps running and
            closes each tick when its time has elapsed. By default the job stops once it has caught up.
        input_complete: treat the last 15-minute tick as complete and process it before the job stops.
            Disable this for scheduled runs on logs that are still growing.
        kafka: read the logs from this cluster's topics rather than from files, and publish the job's
            messages to it. Settings and saved state still come from the input directory.
        grace_ticks: number of extra 15-minute ticks to wait before closing a tick. With out-of-order
            messages, this trades latency for fewer corrections.
        bytes_per_batch: approximate maximum number of bytes read per log in a micro-batch.
        clock_start: UTC start time of a long-running job's clock. Defaults to the current time.
        tick_seconds: wall-clock seconds per 15-minute tick, for simulations that run faster than real time.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    input_complete: bool = True
    kafka: Kafka | None = None
    grace_ticks: int = 0
    bytes_per_batch: int = 256 << 20
    clock_start: datetime | None = None
    tick_seconds: float = _TICK_SECONDS


DEFAULT_STREAM_OPTIONS = StreamOptions()


class StreamJob:
    """Paths and options for a single run of a streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output: str | None,
        checkpoint: str | None,
        options: StreamOptions,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.options = options
        self.output = storage.resolve_output_folder(spark, output, name)
        self.checkpoint = str(checkpoint or f"{self.output}/checkpoint")
        self._fits_one_batch = not (options.files_per_batch or options.kafka)
        self._clocked_fleets: DataFrame | None = None

    def stream(self, log_name: str) -> DataFrame:
        """Read an input log as a streaming DataFrame."""
        options = self.options
        if options.kafka:
            return options.kafka.stream(self.spark, log_name)
        size_bytes = storage.get_size_bytes(
            self.spark, table_path(self.data_dir, log_name)
        )
        self._fits_one_batch &= size_bytes <= options.bytes_per_batch
        return stream_table(
            self.spark,
            self.data_dir,
            log_name,
            options.files_per_batch,
            options.bytes_per_batch,
        )

    def grace_ticks(self) -> int | None:
        """Return how many ticks the logs opened so far must advance past a tick to close it.

        ``None`` means only the clock closes ticks. Files may not be in time order, so when complete logs are
        batched purely by size, ticks wait for the last batch to avoid partial results and later corrections.
        """
        options = self.options
        is_incremental = options.files_per_batch or options.kafka or options.interval
        return (
            options.grace_ticks
            if is_incremental or self._fits_one_batch or not options.input_complete
            else None
        )

    def clock(self, fleets: DataFrame) -> DataFrame:
        """Return a stream of clock events with the last elapsed tick (``closed``) for each given fleet.

        Time is a replayable input like any other, so a retried micro-batch closes the same ticks.
        """
        self._clocked_fleets = fleets.select("fleet_id").distinct()
        storage.make_folder(self.spark, f"{self.output}/clock")
        return self.spark.readStream.schema("fleet_id long, closed long").parquet(
            f"{self.output}/clock"
        )

    def shards(self) -> list[str]:
        """Return the shards for ``fold_in_order``. Like state partitions, they are fixed on the first run."""
        partitions_dir = f"{self.checkpoint}/partitions"
        if not storage.list_folder(self.spark, partitions_dir):
            storage.make_folder(
                self.spark, f"{partitions_dir}/{get_shuffle_partitions(self.spark)}"
            )
        return even_shards(
            self.spark, int(storage.list_folder(self.spark, partitions_dir)[0])
        )

    def table(self, name: str, *keys: str) -> Table:
        """Return an output table. Rows are upserted on ``keys`` if given, and appended otherwise."""
        return Table(self.spark, _table_folder(self.output, name), keys)

    def write(
        self, version: int, rows_by_table: dict[Table, DataFrame]
    ) -> list[DataFrame]:
        """Write a micro-batch to several tables concurrently and return the stored rows."""
        return storage.run_concurrently(
            self.spark,
            lambda table: table.write(rows_by_table[table], version),
            rows_by_table,
        )

    def publish(
        self, version: int, messages: DataFrame, rows_by_table: dict[Table, DataFrame]
    ) -> None:
        """Write the ``messages`` outbox and other tables, then publish. A retry resends the same messages."""
        outbox = self.table("messages", "fleet_id", "tick_start")
        stored_messages, *_ = self.write(version, {outbox: messages} | rows_by_table)
        if self.options.kafka:
            self.options.kafka.send(stored_messages)

    def result(self, df: DataFrame | None, schema: str) -> DataFrame:
        """Select the columns in ``schema``, or return an empty DataFrame if no batch has been written yet."""
        if df is None:
            return empty_table(self.spark, schema)
        return df.select(*StructType.fromDDL(schema).names)

    def run(self, **queries: tuple[DataFrame, Sink]) -> None:
        """Write each named stream to its sink until the input is exhausted, or indefinitely with an interval."""
        self._check_locations(queries)
        options = self.options
        should_finalize = (
            self._clocked_fleets is not None
            and options.input_complete
            and not options.interval
        )
        if should_finalize and self._fits_one_batch:
            self._close_ticks(END_OF_INPUT)
        # Process the backlog first, or the clock would close ticks that still have unread messages.
        self._catch_up(queries)
        if options.interval:
            self._follow(queries)
        elif should_finalize and not self._fits_one_batch:
            self._close_ticks(END_OF_INPUT)
            self._catch_up(queries)

    def _catch_up(self, queries: Queries) -> None:
        with self._started(queries, availableNow=True) as active_queries:
            for query in active_queries:
                query.awaitTermination()

    def _follow(self, queries: Queries) -> None:
        options = self.options
        started_at = time.time()
        last_closed_tick = None
        clock_start = (
            options.clock_start.replace(tzinfo=UTC).timestamp()
            if options.clock_start
            else started_at
        )
        with self._started(queries, processingTime=options.interval) as active_queries:
            while not any(
                query.awaitTermination(_POLL_SECONDS) for query in active_queries
            ):
                tick = int(
                    clock_start / _TICK_SECONDS
                    + (time.time() - started_at) / options.tick_seconds
                )
                if (
                    self._clocked_fleets is not None
                    and last_closed_tick != tick - 1 - options.grace_ticks
                ):
                    last_closed_tick = tick - 1 - options.grace_ticks
                    self._close_ticks(last_closed_tick)

    def _close_ticks(self, last_tick: int) -> None:
        clock_events = self._clocked_fleets.withColumn(
            "closed", F.lit(last_tick).cast("long")
        )
        clock_events.write.mode("append").parquet(f"{self.output}/clock")

    @contextmanager
    def _started(self, queries: Queries, **trigger) -> Iterator[list[StreamingQuery]]:
        with ExitStack() as stack:
            active_queries = []
            with _use_default_settings(self.spark, STATE_STORE_DEFAULTS):
                for name, (stream, sink) in queries.items():
                    writer = stream.writeStream.outputMode("update").foreachBatch(
                        self._once_into(sink)
                    )
                    checkpoint = f"{self.checkpoint}/{name}"
                    active_queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
                    stack.callback(active_queries[-1].stop)
            yield active_queries

    def _once_into(self, sink: Sink) -> Sink:
        """Wrap ``sink`` to materialize each batch once and pass it in the job's session, where AQE is enabled."""

        def process_batch(batch_df: DataFrame, version: int) -> None:
            with storage.scratch_space(self.spark):
                sink(storage.materialize(batch_df, self.spark), version)
            _log.info("Wrote version %d of %s.", version, self.output)

        return process_batch

    def _check_locations(self, queries: Queries) -> None:
        """Reject tables without a checkpoint or vice versa. They share batch IDs, so input could be skipped or lost."""
        has_tables = storage.exists(self.spark, _table_folder(self.output, ""))
        has_offsets, has_commits = (
            any(
                storage.list_folder(self.spark, f"{self.checkpoint}/{name}/{log_name}")
                for name in queries
            )
            for log_name in ("offsets", "commits")
        )
        if (has_tables and not has_offsets) or (has_commits and not has_tables):
            raise ValueError(
                f"The checkpoint {self.checkpoint} does not belong to the output {self.output}."
            )


def read_output(spark: SparkSession, output: str, table_name: str) -> DataFrame:
    """Read the current rows of a table that a streaming job maintains under ``output``."""
    df = Table(spark, _table_folder(output, table_name)).read()
    if df is None:
        raise FileNotFoundError(_table_folder(output, table_name))
    return df


def _table_folder(output: str, name: str) -> str:
    return f"{output}/tables/{name}"


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
