"""Write each channel's lines verbatim to rolling CSV files that roll over by age, idle time or size.

A file spans many micro-batches, and shared storage does not support appends. The stream therefore spools the lines,
and each file is written from the spool once it has closed. Computing file boundaries is sequential, but needs only each
line's timestamp and size: a per-channel stateful operator processes these block by block and logs *segments*, which map
ranges of a block's lines to files. Spark then joins lines to segments and writes all pending files in parallel.

Files are named ``files/<channel>/part-<file_no>.csv``. The highest-numbered file may still be open and is refreshed
when the job publishes or stops. All other files are immutable.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.functions.lines import CHANNELS, Channel
from layerwatch.functions.numbers import MICROS_PER_SECOND, floor_div
from layerwatch.operators.arrow import iter_records
from layerwatch.operators.channels import is_data_message
from layerwatch.settings import RollingPolicy
from layerwatch.sinks.two_phase import get_task_batch_id
from layerwatch.sources.storage import SharedFolder
from layerwatch.streaming.job import STOP_MIDWAY, StreamJob, replay_tables
from layerwatch.streaming.line_log import stream_results
from layerwatch.streaming.state import fold_by_key, iter_tuples

SPOOL, FILES = "spool", "files"

BLOCK_LINES = 65_536
"""Number of line ids per block."""

_COMPACTION_PROGRESS = "_compacted"
_FILE_SCHEMA = "file_no bigint, first_batch bigint, first_line_id bigint, opened_us bigint, lines bigint, bytes bigint"
_SEGMENT_SCHEMA = f"{_FILE_SCHEMA}, block bigint, from_line_id bigint, last_line_id bigint, closed_by string"


class OpenFile(NamedTuple):
    """State of a channel's open file: its start position and time, and its line and byte counts so far."""

    file_no: int
    first_batch: int
    first_line_id: int
    opened_us: int
    lines: int = 0
    bytes: int = 0


def write_rolling_files(
    job: StreamJob,
    lines: DataFrame,
    rolling: RollingPolicy = RollingPolicy(),
    span: int = BLOCK_LINES,
) -> None:
    """Write a stream of non-null ``channel``, ``line_id``, ``at`` and ``line`` columns to rolling files.

    Lines are ordered by micro-batch, then by id. A line's effective timestamp is the running maximum of ``at`` for its
    channel, so a late line never reopens a file.
    """
    block_lines_df = lines.withColumn("block", floor_div(F.col("line_id"), span))
    size_col = (F.octet_length("line").cast("long") + 1).alias("size")
    headers = block_lines_df.select(
        "channel", "block", "line_id", F.unix_micros("at").alias("at"), size_col
    )
    blocks = headers.groupBy("channel", "block").applyInArrow(
        _pack_block_headers, "channel string, block bigint, headers binary"
    )

    def assign_files(
        _: tuple, rows: pd.DataFrame, state: tuple | None
    ) -> tuple[tuple, list[tuple]]:
        return assign_blocks_to_files(rolling, get_task_batch_id(), rows, state)

    segments = fold_by_key(
        blocks,
        ["channel"],
        assign_files,
        f"now_us bigint, {_FILE_SCHEMA}",
        _SEGMENT_SCHEMA,
    )
    job.write_log(
        SPOOL, block_lines_df.drop("at").unionByName(segments, allowMissingColumns=True)
    )
    job.after_commit.append(partial(_compact, job, with_open=False))
    job.on_close.append(partial(_compact, job, with_open=True))


def roll_channels(
    job: StreamJob,
    messages: DataFrame,
    rolling: RollingPolicy = RollingPolicy(),
    span: int = BLOCK_LINES,
) -> None:
    """Write every line received on the three result channels, valid or not, to rolling CSV files."""
    is_result_channel = F.col("channel").isin([channel.name for channel in CHANNELS])
    received_df = messages.where(
        is_data_message() & is_result_channel & F.col("line").isNotNull()
    )
    write_rolling_files(
        job,
        received_df.select(
            "channel", "line_id", F.col("received_at").alias("at"), "line"
        ),
        rolling,
        span,
    )


def write_rolling_results(
    job: StreamJob, channel: Channel, rolling: RollingPolicy
) -> None:
    """Copy a detector's lines to files that roll by processing time, with one file series per feed partition."""
    results_df = stream_results(
        job, "partition int, message_id bigint, line string"
    ).dropna()
    series_name = F.format_string(f"{channel.name}/%d", "partition")
    columns = {
        "channel": series_name,
        "line_id": F.col("message_id"),
        "at": F.current_timestamp(),
    }
    write_rolling_files(
        job, results_df.withColumns(columns).select(*columns, "line"), rolling
    )


def summarize_rolled_files(job: StreamJob) -> DataFrame:
    """Return one row per file with its line range, line count, size and rollover reason (``end`` if still open)."""
    segments = job.read(SPOOL).where(F.col("file_no").isNotNull())
    return segments.groupBy("channel", "file_no").agg(
        F.min("first_line_id").alias("first_line_id"),
        F.max(F.struct("lines", "last_line_id"))["last_line_id"].alias("last_line_id"),
        F.timestamp_micros(F.min("opened_us")).alias("opened_at"),
        F.max("lines").alias("lines"),
        F.max("bytes").alias("bytes"),
        F.coalesce(F.max("closed_by"), F.lit("end")).alias("closed_by"),
    )


def rolling_csv_job(
    spark: SparkSession, data_dir: str, rolling: RollingPolicy = RollingPolicy()
) -> DataFrame:
    """Stream the channel log through :func:`roll_channels`, restarting midway, and summarize the files."""
    job = replay_tables(
        roll_channels,
        spark,
        data_dir,
        "channel_messages",
        shares=STOP_MIDWAY,
        rolling=rolling,
    )
    return summarize_rolled_files(job)


def assign_blocks_to_files(
    rolling: RollingPolicy, batch_id: int, blocks: pd.DataFrame, state: tuple | None
) -> tuple[tuple, list[tuple]]:
    """Assign a channel's next blocks of lines to files. An empty segment records its file's rollover reason."""
    max_idle_us, max_age_us = (
        round(seconds * MICROS_PER_SECOND)
        for seconds in (rolling.max_idle_s, rolling.max_age_s)
    )
    now_us = state and state[0]
    file = state and OpenFile(*state[1:])
    segments = []
    for block, headers in sorted(iter_tuples(blocks, "block", "headers")):
        line_ids, timestamps, sizes = np.frombuffer(headers, np.int64).reshape(3, -1)
        running_max_us = np.maximum.accumulate(
            np.r_[now_us if file else timestamps[0], timestamps]
        )
        effective_times = running_max_us[1:]
        now_us = int(running_max_us[-1])
        byte_offsets = np.r_[0, np.cumsum(sizes)]
        idle_boundaries = np.r_[
            np.flatnonzero(np.diff(running_max_us) >= max_idle_us), len(effective_times)
        ]

        start = 0
        while start < len(effective_times):
            if not file or not file.lines:
                file = OpenFile(
                    file.file_no if file else 0,
                    batch_id,
                    int(line_ids[start]),
                    int(effective_times[start]),
                )
            # A file always accepts its first line, regardless of the limits.
            min_stop = start + (not file.lines)
            limits = {
                "idle": idle_boundaries[np.searchsorted(idle_boundaries, min_stop)],
                "age": np.searchsorted(effective_times, file.opened_us + max_age_us),
                "size": np.searchsorted(
                    byte_offsets[1:],
                    byte_offsets[start] + rolling.max_file_bytes - file.bytes,
                    "right",
                ),
            }
            reason, stop = min(
                ((name, max(int(limit), min_stop)) for name, limit in limits.items()),
                key=itemgetter(1),
            )
            if stop > start:
                file = file._replace(
                    lines=file.lines + stop - start,
                    bytes=file.bytes + int(byte_offsets[stop] - byte_offsets[start]),
                )
                segments.append(
                    (*file, block, int(line_ids[start]), int(line_ids[stop - 1]), None)
                )
            if stop < len(effective_times):
                segments.append((*file, None, None, None, reason))
                file = file._replace(file_no=file.file_no + 1, lines=0)
            start = stop
    return (now_us, *file), segments


def _pack_block_headers(block: pa.Table) -> pa.Table:
    sorted_block = block.sort_by("line_id")
    headers = np.array(
        [sorted_block.column(name) for name in ("line_id", "at", "size")], np.int64
    )
    return (
        block.select(["channel", "block"])
        .slice(0, 1)
        .append_column("headers", [[headers.tobytes()]])
    )


def _compact(job: StreamJob, with_open: bool) -> None:
    """Write the files closed since the last compaction, reading only the micro-batches they span."""
    spool = job.folder(SPOOL)
    last_batch = job.last_batch(SPOOL)
    last_compacted_batch, previous_open_files = spool.read_json(
        _COMPACTION_PROGRESS, (-1, {})
    )
    open_files = dict(previous_open_files)
    if last_batch > last_compacted_batch:
        new_segments = job.read_batches(
            SPOOL, last_compacted_batch + 1, last_batch
        ).where(F.col("file_no").isNotNull())
        open_files |= dict(
            new_segments.groupBy("channel")
            .agg(F.max(F.array("file_no", "first_batch")))
            .collect()
        )

    pending_files, first_batch = {}, last_batch
    for channel, (open_file_no, _) in open_files.items():
        from_file_no, from_batch = previous_open_files.get(
            channel, (0, last_compacted_batch + 1)
        )
        if file_numbers := range(from_file_no, open_file_no + with_open):
            pending_files[channel], first_batch = file_numbers, min(
                first_batch, from_batch
            )
    if pending_files:
        _write_files(
            job.read_batches(SPOOL, first_batch, last_batch),
            pending_files,
            job.folder(FILES),
        )
    spool.write_json(_COMPACTION_PROGRESS, (last_batch, open_files))


def _write_files(
    spool_df: DataFrame, pending_files: Mapping[str, range], folder: SharedFolder
) -> None:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            line
            for batch in batches
            for line in iter_records(batch, "channel", "file_no", "line")
        )
        for (channel, file_no), file_lines in groupby(lines, itemgetter(0, 1)):
            name, (staged, file) = f"{channel}/part-{file_no:010d}.csv", folder.stage()
            with pa.BufferedOutputStream(file, 2**20) as buffered:
                size = sum(buffered.write(line + b"\n") for *_, line in file_lines)
            # File contents are determined by the spool, so an existing file of at least this size is up to date.
            if size > (folder.size(name) or 0):
                folder.publish({name: staged})
        yield from ()

    is_pending = F.lit(False)
    for channel, file_numbers in pending_files.items():
        is_pending |= (F.col("channel") == channel) & F.col("file_no").between(
            file_numbers[0], file_numbers[-1]
        )
    join_keys = ["channel", "batch", "block"]
    spool_df = spool_df.withColumn(
        "batch", F.substring_index("_metadata.file_name", "-", 2)
    )
    segments = spool_df.where(is_pending).select(
        *join_keys, "file_no", "from_line_id", "last_line_id"
    )
    lines = spool_df.where(F.col("channel").isin(list(pending_files))).select(
        *join_keys, "line_id", F.col("line").cast("binary")
    )
    assigned_df = lines.join(segments, join_keys).where(
        F.col("line_id").between(F.col("from_line_id"), F.col("last_line_id"))
    )
    sorted_df = assigned_df.repartition("channel", "file_no").sortWithinPartitions(
        "channel", "file_no", "batch", "line_id"
    )
    write_df = sorted_df.select("channel", "file_no", "line").mapInArrow(
        write_partition, "nothing int"
    )
    write_df.write.save(format="noop", mode="append")
