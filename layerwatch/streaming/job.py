"""A streaming job: one or more queries that write to directories, where downstream queries read upstream outputs."""

import math
import posixpath
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain
from threading import Event

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from layerwatch.session import (
    SMALL_ARROW_BATCH_CONF,
    set_active_session,
    is_local_mode,
    session_defaults,
    session_settings,
)
from layerwatch.sinks.two_phase import (
    Attempt,
    WriteFiles,
    list_committed_files,
    get_last_committed_batch,
    recover_pending_commit,
    two_phase_writer,
)
from layerwatch.sources.commits import stream_committed_parquet
from layerwatch.sources.feed import Feed, range_count
from layerwatch.sources.ranges import build_table_feed
from layerwatch.sources.storage import Location, SharedFolder, new_scratch_path
from layerwatch.sources.tables import ARRIVAL_ORDER_COLUMNS, read_table, table_path
from layerwatch.streaming.counters import Counters, read_counters

CHECKPOINT_INTERVAL_S = 60
"""Seconds between full state snapshots. Progress and state deltas are also logged with every micro-batch."""

POLL_INTERVAL_S = 0.1
"""Seconds between polls for new input while a job is idle."""

STOP_MIDWAY = (0.5, 1)
"""The ``shares`` value that makes :func:`replay_tables` stop a job halfway through its input and then resume it."""

# On a local disk, renames are atomic and files already have checksums. Spark's default safeguards for remote
# storage would spawn several processes for every checkpoint file.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# State holds two images for every tile ever seen, so on a cluster keep it on executor disks instead of the heap.
CLUSTER_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamJob:
    """Manages a job's streaming outputs, each with its own subdirectory of ``output`` and its own checkpoint.

    Every output commits each micro-batch at most once. A job rebuilt with the same paths therefore restores its
    state and resumes where it stopped, without losing or duplicating rows.

    Attributes:
        after_commit: Callbacks that run in order whenever new micro-batches have been committed.
        on_close: Callbacks that publish full tables. They run when the job ends, and periodically while it is running.
        views: Derived tables that :meth:`read` computes from the stored outputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        parallelism: int | None = None,
    ) -> None:
        self.spark = spark
        self.output = output
        self.checkpoint = checkpoint
        self.after_commit: list[Callable[[], object]] = []
        self.on_close: list[Callable[[], object]] = []
        self.views: dict[str, Callable[[], DataFrame]] = {}
        self._parallelism = (
            {_SHUFFLE_PARTITIONS_KEY: str(parallelism)} if parallelism else {}
        )
        self._writers: dict[str, DataStreamWriter] = {}
        self._queries: dict[str, StreamingQuery] = {}
        self._schemas: dict[str, StructType] = {}
        self._tables: set[str] = set()
        self._counted: dict[str, Counters] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "StreamJob":
        """Create a job with its output and checkpoint directories under ``folder``."""
        return cls(spark, f"{folder}/output", f"{folder}/checkpoint")

    def folder(self, name: str) -> SharedFolder:
        """Return the directory of the named output."""
        return SharedFolder(self.spark, f"{self.output}/{name}")

    def write_table(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append a stream to a Parquet table that any Spark session can read in full. The job never reads it back."""
        self._schemas[name] = rows.schema
        self._tables.add(name)
        writer = rows.writeStream.format("parquet").partitionBy(*partition_by)
        self._add(name, writer.option("path", f"{self.output}/{name}"))

    def write_files(self, name: str, rows: DataFrame, write_files: WriteFiles) -> None:
        """Write a stream to files with custom names and formats; see :mod:`layerwatch.sinks.two_phase`."""
        self._add(name, two_phase_writer(rows, self.folder(name), write_files))

    def write_log(
        self,
        name: str,
        rows: DataFrame,
        also: Callable[[Attempt, pa.RecordBatch], pa.RecordBatch] | None = None,
        counters: Mapping[str, Column] | None = None,
    ) -> None:
        """Append a stream to a Parquet log, where the cost of reading a few micro-batches is independent of log size.

        ``also`` is a pre-write hook that may add files to the same commit and returns the record batch to log.
        ``counters`` are sum and count aggregates exposed by :meth:`counters`. Only one output per job may define them.
        """

        def write_parquet(attempt: Attempt, batches: Iterator[pa.RecordBatch]) -> None:
            output_batches = map(partial(also, attempt), batches) if also else batches
            if (first_batch := next(output_batches, None)) is not None:
                file = attempt.open(
                    f"batch={attempt.batch}/{attempt.part_name('.parquet')}"
                )
                with file, pq.ParquetWriter(file, first_batch.schema) as writer:
                    for batch in chain([first_batch], output_batches):
                        writer.write_batch(batch)

        self._schemas[name] = rows.schema
        self.write_files(
            name,
            self._observed(name, rows, counters) if counters else rows,
            write_parquet,
        )

    def follow(self, name: str, columns: Sequence[str] = ()) -> DataFrame:
        """Stream a log's committed rows, optionally limited to ``columns``. Upstream micro-batches are never split."""
        schema = self._schemas[name]
        read_schema = StructType([schema[column] for column in columns or schema.names])
        return stream_committed_parquet(
            self.spark, self.folder(name), "batch=", read_schema
        )

    def read(self, name: str) -> DataFrame:
        """Read the rows committed so far to one of the job's tables or logs, by this or any other process."""
        if name in self.views:
            return self.views[name]()
        if self._is_table(name):
            return self._reader(name).parquet(f"{self.output}/{name}")
        return self.read_batches(name, 0, self.last_batch(name))

    def read_batches(
        self, name: str, first_batch_id: int, last_batch_id: int
    ) -> DataFrame:
        """Read the rows committed to a log by an inclusive range of micro-batches."""
        return self._reader(name).parquet(
            *self.batch_folders(name, first_batch_id, last_batch_id)
        )

    def batch_folders(
        self, name: str, first_batch_id: int, last_batch_id: int
    ) -> list[str]:
        """Return the directories of a log's non-empty micro-batches in an inclusive range."""
        folders = {
            posixpath.dirname(file)
            for file in list_committed_files(
                self.folder(name), first_batch_id, last_batch_id
            )
        }
        return [
            f"{self.output}/{name}/{folder}"
            for folder in sorted(folders)
            if folder.startswith("batch=")
        ]

    def last_batch(self, name: str) -> int:
        """Return the ID of the last micro-batch committed to a log or a table's checkpoint, or -1 if there is none."""
        if not self._is_table(name):
            return get_last_committed_batch(self.folder(name))
        return self._last_entry(f"{self.checkpoint}/{name}/commits")

    def counters(self) -> dict[str, int]:
        """Return the job's cumulative counters without scanning any table."""
        return read_counters(self.spark, self.output)

    def drain(self) -> None:
        """Process all available input, then stop."""
        self._count({})
        with self._settings(CHECKPOINT_INTERVAL_S):
            for name, writer in self._writers.items():
                # Run twice after an interruption: a query that reads a log stops after retrying that micro-batch.
                for _ in range(1 + self._was_interrupted(name)):
                    query = writer.trigger(availableNow=True).start()
                    try:
                        query.awaitTermination()
                    finally:
                        query.stop()
                    self._count({name: query})
        _run_all(self.after_commit)

    def finish_interrupted(self) -> None:
        """Complete any micro-batch that a crash left uncommitted in the checkpoint, without consuming new input."""
        with self._settings(CHECKPOINT_INTERVAL_S):
            for name, writer in self._writers.items():
                recover_pending_commit(self.folder(name))
                if self._was_interrupted(name):
                    writer.trigger(once=True).start().awaitTermination()

    def close(self) -> None:
        """Run the ``on_close`` callbacks on the committed data."""
        _run_all(self.on_close)

    @contextmanager
    def running(
        self, checkpoint_interval_s: float = CHECKPOINT_INTERVAL_S
    ) -> Iterator[None]:
        """Run the queries for the duration of the ``with`` block, processing input as it arrives."""
        self._count({})
        try:
            with self._settings(checkpoint_interval_s):
                for name, writer in self._writers.items():
                    self._queries[name] = writer.trigger(
                        processingTime=f"{POLL_INTERVAL_S} seconds"
                    ).start()
            yield
        finally:
            while self._queries:
                self._queries.popitem()[1].stop()

    def catch_up(self) -> None:
        """Block until the running job has processed all available input."""
        for query in self._queries.values():
            query.processAllAvailable()
        self._count(self._queries)
        _run_all(self.after_commit)

    def run(
        self,
        checkpoint_interval_s: float = CHECKPOINT_INTERVAL_S,
        stop: Event | None = None,
        until: Mapping[str, int] | None = None,
    ) -> None:
        """Run until ``stop`` is set, the counters reach the thresholds in ``until``, or a query fails.

        New results are also published at every checkpoint interval.
        """
        if unknown_counters := set(until or ()).difference(
            *(counters.names for counters in self._counted.values())
        ):
            raise ValueError(
                f"the job has no counter named {', '.join(sorted(unknown_counters))}"
            )
        stop = stop or Event()
        seen_ids = None
        published_ids = None
        next_publish_at = time.monotonic() + checkpoint_interval_s
        with self.running(checkpoint_interval_s):
            while not stop.wait(5 * POLL_INTERVAL_S):
                for query in self._queries.values():
                    if error := query.exception():
                        raise error
                self._count(self._queries)
                if until and all(
                    self.counters().get(name, 0) >= threshold
                    for name, threshold in until.items()
                ):
                    self.catch_up()
                    return
                if (
                    committed_ids := list(map(self.last_batch, self._writers))
                ) != seen_ids:
                    seen_ids = committed_ids
                    _run_all(self.after_commit)
                if seen_ids != published_ids and time.monotonic() >= next_publish_at:
                    self.close()
                    published_ids, next_publish_at = (
                        seen_ids,
                        time.monotonic() + checkpoint_interval_s,
                    )

    def take(self, *feeds: Feed, share: float = 1) -> None:
        """Process the fraction ``share`` of the feeds' pending bursts, one burst per micro-batch."""
        num_bursts = math.ceil(share * max(feed.pending for feed in feeds))
        with self.running():
            for _ in range(max(num_bursts, 1)):
                for feed in feeds:
                    feed.deliver()
                self.catch_up()

    def replay(self, feed: Feed, interval_s: float = 0) -> float:
        """Run the job while a feed sends a burst every ``interval_s``, and return the first burst's scheduled time.

        Bursts that become due while the job is still busy are delivered together.
        """
        with self.running():
            self.catch_up()
            start_time, num_sent = time.time(), 0
            while feed.pending:
                time.sleep(max(start_time + num_sent * interval_s - time.time(), 0))
                num_overdue = (
                    math.floor((time.time() - start_time) / interval_s) - num_sent
                    if interval_s
                    else feed.pending
                )
                num_sent += feed.deliver(1 + max(num_overdue, 0) if num_sent else 1)
                self.catch_up()
        self.close()
        return start_time

    def _add(self, name: str, writer: DataStreamWriter) -> None:
        Location(self.spark, f"{self.output}/{name}").make_folder()
        self._writers[name] = writer.option(
            "checkpointLocation", f"{self.checkpoint}/{name}"
        )

    def _was_interrupted(self, name: str) -> bool:
        last_started, last_committed = (
            self._last_entry(f"{self.checkpoint}/{name}/{log}")
            for log in ("offsets", "commits")
        )
        return last_started > last_committed

    def _last_entry(self, log_path: str) -> int:
        """Return the highest batch ID in a checkpoint log, or -1 if empty. Spark retains only the latest entries."""
        return max(map(int, Location(self.spark, log_path).names("[0-9]*")), default=-1)

    def _is_table(self, name: str) -> bool:
        return name in self._tables or Location(self.spark, self.output).holds(
            f"{name}/_spark_metadata"
        )

    def _reader(self, name: str) -> DataFrameReader:
        return (
            self.spark.read.schema(self._schemas[name])
            if name in self._schemas
            else self.spark.read
        )

    def _observed(
        self, name: str, rows: DataFrame, metrics: Mapping[str, Column]
    ) -> DataFrame:
        counters = Counters(
            SharedFolder(self.spark, self.output),
            metrics,
            partial(self.read_batches, name),
        )
        self._counted = {name: counters}
        return counters.observe(rows)

    def _count(self, queries: Mapping[str, StreamingQuery]) -> None:
        for name, counters in self._counted.items():
            counters.update(self.last_batch(name), queries.get(name))

    @contextmanager
    def _settings(self, checkpoint_interval_s: float) -> Iterator[None]:
        defaults = {
            # A checkpoint pins its initial shuffle partition count, so default to the cluster's parallelism.
            _SHUFFLE_PARTITIONS_KEY: str(self.spark.sparkContext.defaultParallelism),
            "spark.sql.streaming.stateStore.maintenanceInterval": f"{round(1000 * checkpoint_interval_s)}ms",
            "spark.sql.streaming.stateStore.minDeltasForSnapshot": "1",
            **SMALL_ARROW_BATCH_CONF,
        }
        if not is_local_mode(self.spark):
            defaults |= CLUSTER_STATE_STORE_CONF
        elif Location(self.spark, self.checkpoint).is_local():
            defaults |= _LOCAL_CHECKPOINT_CONF
        set_active_session(self.spark)
        with session_settings(self.spark, self._parallelism), session_defaults(
            self.spark, defaults
        ):
            yield


def replay_tables(
    build_job: Callable[..., None],
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    folder: str | None = None,
    shares: Sequence[float] = (1,),
    without: Sequence[str] = (),
    **options: object,
) -> StreamJob:
    """Replay stored tables through the job defined by ``build_job``, split into ranges by arrival order.

    Args:
        folder: Directory for the range plan, checkpoint and output. Calling again with the same one resumes the job.
        shares: One fraction per run. Each run restores the job, processes that fraction of the remaining ranges,
            and stops.
        without: Columns to prune from the input because the job does not need them.
    """
    folder = folder or new_scratch_path(spark, build_job.__name__)
    num_ranges = range_count(spark, *(table_path(data_dir, name) for name in tables))
    for share in shares:
        source_dfs = {
            name: read_table(spark, data_dir, name).drop(*without) for name in tables
        }
        feeds = [
            build_table_feed(
                source_dfs[name],
                ARRIVAL_ORDER_COLUMNS[name],
                num_ranges,
                f"{folder}/feeds/{name}",
            )
            for name in tables
        ]
        job = StreamJob.in_folder(spark, folder)
        build_job(job, *(feed.stream() for feed in feeds), **options)
        job.take(*feeds, share=share)
        job.close()
    return job


def _run_all(callbacks: Sequence[Callable[[], object]]) -> None:
    for callback in callbacks:
        callback()
