"""Publish all three result channels in a single pass over the feed.

Lines are written to the job's ``outbox`` as JSON records, with one folder per channel. The outbox uses two-phase
commit, so each line is written exactly once even if tasks or micro-batches are retried. Lines can also be sent to a
broker, where task retries cause duplicate deliveries. A line that fails two publish attempts is written to the
dead-letter folder ``outbox/failed``.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.functions.lines import (
    CENTROID,
    CHANNELS,
    RANK,
    SATURATION,
    Channel,
    format_centroid_line,
    rank_line,
    saturation_line,
)
from layerwatch.functions.points import build_padded_ranking
from layerwatch.operators.arrow import iter_records
from layerwatch.operators.deviations import with_defects
from layerwatch.settings import Detection
from layerwatch.sinks.two_phase import Attempt
from layerwatch.sources.storage import Location
from layerwatch.streaming.detection import MESSAGE_KEY, build_message_windows
from layerwatch.streaming.job import STOP_MIDWAY, StreamJob, replay_tables
from layerwatch.streaming.line_log import MAX_FILE_BYTES, buffer_lines_by_group

OUTBOX, FAILED = "outbox", "failed"

_MAX_ATTEMPTS = 2
_RECORD_SCHEMA = "channel string, message_id bigint, seq_id bigint, print_id string, tile_id bigint, line string"


class Publisher(Protocol):
    """A connection to a message broker."""

    def send(self, channel: str, key: str, line: str) -> None:
        """Publish a line. Must be idempotent, because a retried task resends the same channel and key."""

    def close(self) -> None:
        """Release the connection."""


def build_channel_lines(
    messages: DataFrame, settings: Detection = Detection(), retire: bool = False
) -> DataFrame:
    """Build a saturation line for each decodable message, plus a rank line and a centroid line for each window."""

    def build_entry(channel: Channel, line: Column, condition: Column) -> Column:
        fields = (
            F.lit(channel.name).alias("channel"),
            *MESSAGE_KEY,
            "seq_id",
            "print_id",
            "tile_id",
            line.alias("line"),
        )
        return F.when(condition, F.struct(*fields))

    windows = build_message_windows(messages, settings, retire=retire)
    defects_df = with_defects(windows, settings).withColumnRenamed("batch_id", "seq_id")
    saturation_entry = build_entry(
        SATURATION, saturation_line(), F.col("saturated").isNotNull()
    ).alias("own")
    entries = F.array(
        "own",
        build_entry(
            RANK, rank_line(build_padded_ranking(F.col("points"))), F.col("is_full")
        ),
        build_entry(
            CENTROID, format_centroid_line(F.col("centroids")), F.col("is_full")
        ),
    )
    top_frames_df = defects_df.select(
        *MESSAGE_KEY, saturation_entry, "is_full", "top.*", "points", "centroids"
    )
    return top_frames_df.select(F.inline(F.array_compact(entries)))


def send_lines(lines: DataFrame, connect: Callable[[], Publisher]) -> DataFrame:
    """Send each line over a per-task connection and add an ``error`` column, which is null on success.

    A failed send is retried once on a new connection. If the retry also fails, the task continues with the next line.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = _RetryingSender(connect)
        try:
            for batch in batches:
                rows = iter_records(batch, "channel", *MESSAGE_KEY, "line")
                errors = [
                    sender.send(channel, f"{partition}/{message_id}", line)
                    for channel, partition, message_id, line in rows
                ]
                yield batch.append_column("error", pa.array(errors, pa.string()))
            sender.finish()
        finally:
            sender.disconnect()

    return lines.mapInArrow(
        send_partition, lines.schema.toNullable().add("error", "string")
    )


def fill_outbox(attempt: Attempt, batches: Iterator[pa.RecordBatch]) -> None:
    """Write a task's records to their outbox subfolders. A failed write is retried once, then dead-lettered."""
    for subfolder, data in buffer_lines_by_group(batches, MAX_FILE_BYTES):
        for _ in range(_MAX_ATTEMPTS):
            try:
                attempt.write(f"{subfolder}/{attempt.part_name('.jsonl')}", data)
                break
            except OSError as exc:
                error = repr(exc)
        else:
            failed_records = "".join(
                json.dumps({"error": error} | json.loads(record)) + "\n"
                for record in data.splitlines()
            )
            attempt.write(
                f"{FAILED}/{attempt.part_name('.jsonl')}", failed_records.encode()
            )


def publish_answers(
    job: StreamJob,
    messages: DataFrame,
    settings: Detection = Detection(),
    connect: Callable[[], Publisher] | None = None,
    retire: bool = False,
) -> None:
    """Publish every line to the job's outbox, first sending it to a broker if ``connect`` is given.

    With ``retire``, a print's end record evicts its images from state. The end record itself produces no line.
    """
    lines = build_channel_lines(messages, settings, retire)
    subfolder = F.col("channel")
    if connect:
        lines = send_lines(lines, connect)
        subfolder = F.when(F.col("error").isNull(), subfolder).otherwise(FAILED)
    record = F.to_json(F.struct(F.concat_ws("/", *MESSAGE_KEY).alias("key"), "*"))
    job.write_files(
        OUTBOX,
        lines.select(subfolder.alias("shelf"), record.alias("value")),
        fill_outbox,
    )
    for name in (FAILED, *(channel.name for channel in CHANNELS)):
        Location(job.spark, f"{job.output}/{OUTBOX}/{name}").make_folder()


def read_published_lines(job: StreamJob) -> DataFrame:
    """Read the published lines from the outbox."""
    return job.spark.read.schema(_RECORD_SCHEMA).json(
        [f"{job.output}/{OUTBOX}/{channel.name}" for channel in CHANNELS]
    )


def read_failed_lines(job: StreamJob) -> DataFrame:
    """Read the lines that failed to publish, with the ``error`` from the last attempt."""
    return job.spark.read.schema(f"{_RECORD_SCHEMA}, key string, error string").json(
        f"{job.output}/{OUTBOX}/{FAILED}"
    )


def resumable_publish_job(
    spark: SparkSession, data_dir: str, connect: Callable[[], Publisher] | None = None
) -> DataFrame:
    """Stream the stored feed through :func:`publish_answers`, stopping midway and resuming from the checkpoint."""
    job = replay_tables(
        publish_answers,
        spark,
        data_dir,
        "raw_messages",
        shares=STOP_MIDWAY,
        connect=connect,
    )
    return read_published_lines(job)


class _RetryingSender:
    def __init__(self, connect: Callable[[], Publisher]) -> None:
        self._connect = connect
        self._publisher: Publisher | None = None

    def send(self, channel: str, key: str, line: str) -> str | None:
        for _ in range(_MAX_ATTEMPTS):
            try:
                self._publisher = self._publisher or self._connect()
                self._publisher.send(channel, key, line)
                return None
            except Exception as exc:
                error = repr(exc)
                self.disconnect()
        return error

    def finish(self) -> None:
        """Close the connection. Errors must fail the task, because lines may not have been delivered."""
        publisher, self._publisher = self._publisher, None
        if publisher:
            publisher.close()

    def disconnect(self) -> None:
        with suppress(Exception):
            self.finish()
