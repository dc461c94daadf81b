"""Collectors that buffer out-of-order result lines and release each run's results in sequence, without gaps.

In-order release is inherently serial, so the work is split into a light serial stage and a heavy parallel one.
The state per run and channel tracks only the buffered ranges of sequence ids, and logs an *append* whenever a line
releases results. The sequence is also partitioned into blocks, and an append that completes a block opens the next.
Lines are buffered in the state of their block, and each open block releases them independently. This distributes an
unbounded run, or a large backlog behind a single gap, across the cluster.

The micro-batch that releases results also appends them to ``released/csv/<channel>/run-<id>/part-<seq_id>.csv``. A
file is sealed at the end of its block, or as soon as it has a few hundred results, and is immutable after that. An
append therefore rewrites at most one small open file, regardless of how many results were released before.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.functions.lines import CENTROID, CHANNELS, RANK, SATURATION, Channel
from layerwatch.functions.numbers import MICROS_PER_SECOND, floor_div
from layerwatch.operators.arrow import collect_within_batches, iter_records
from layerwatch.operators.channels import (
    value_by_channel,
    is_data_message,
    line_verdict,
    seq_id,
)
from layerwatch.sinks.two_phase import Attempt
from layerwatch.streaming.job import STOP_MIDWAY, StreamJob, replay_tables
from layerwatch.streaming.state import fold_by_key, iter_tuples

RESULTS_PER_BLOCK = 4096
"""Number of slots per block, one for each sequence id."""

SEAL_RESULTS = 256
"""A CSV file is sealed against further appends once it has this many results."""

NO_SLOT = -1

JOURNAL, RELEASED = "journal", "released"

_APPEND_KIND = "append"
_APPENDS_PER_ROW = 65_536
_LINES_PER_PASS = 65_536
_ALWAYS = np.iinfo(np.int64).min
_NEVER = np.iinfo(np.int64).max
_CHANNELS_BY_NAME = {channel.name: channel for channel in CHANNELS}
_SEQUENCE_KEY = ("bench_id", "channel")


def collect_results(
    job: StreamJob,
    messages: DataFrame,
    channels: Sequence[Channel] = CHANNELS,
    span: int = RESULTS_PER_BLOCK,
    seal_results: int = SEAL_RESULTS,
) -> None:
    """Append each run's results to CSV files as soon as all preceding results have arrived, and log every append.

    The job maintains the line counters ``heard`` (received), ``invalid`` and ``released``, both overall and as
    ``<channel>/<counter>``.
    """
    first_seq_id = value_by_channel(
        channels, lambda channel: F.lit(channel.first_seq_id)
    )
    data_messages = messages.where(
        is_data_message()
        & F.col("channel").isin([channel.name for channel in channels])
    )
    lines = data_messages.withColumn("kind", value_by_channel(channels, line_verdict))
    lines = lines.withColumn(
        "place", F.when(F.col("kind") == "ok", seq_id() - first_seq_id)
    )
    appends = _compute_appends(lines.where(F.col("place") >= 0)).withColumn(
        "kind", F.lit(_APPEND_KIND)
    )
    journal = lines.select(*_SEQUENCE_KEY, "line_id", "line", "kind", "place")
    job.write_log(
        JOURNAL,
        journal.unionByName(appends, allowMissingColumns=True),
        counters=_counter_aggregates(channels),
    )

    # Run ids may contain any character, so sanitize them for directory names and add a hash to avoid collisions.
    sanitized_id = F.substring(
        F.regexp_replace("bench_id", "[^A-Za-z0-9-]", "_"), 1, 64
    )
    file_path = F.format_string(
        "csv/%s/run-%s-%s/part-%019d.csv",
        "channel",
        sanitized_id,
        F.md5("bench_id"),
        "file_seq_id",
    )
    csv_bytes = value_by_channel(
        channels, lambda channel: channel.csv_records(F.col("lines"))
    ).cast("binary")
    journal_stream = job.follow(JOURNAL, [*journal.columns, "results"])
    released_ranges = _build_released_ranges(
        journal_stream, span, seal_results
    ).withColumns({"file": file_path, "csv": csv_bytes})
    job.write_log(RELEASED, released_ranges, also=_append_to_files)


def read_released_results(job: StreamJob, channel: Channel) -> DataFrame:
    """Read the results released so far, each with ``released_by``, the id of the line that triggered its release."""
    released_ranges = job.read(RELEASED).where(F.col("channel") == channel.name)
    results = released_ranges.select(
        "bench_id", F.inline(F.arrays_zip("lines", "released_by"))
    )
    return results.select("bench_id", *channel.parse(F.col("lines")), "released_by")


def read_append_log(job: StreamJob) -> DataFrame:
    """Return one row per line that released results: their range, the count still ``held``, and the longest wait."""
    first_seq_id = value_by_channel(
        CHANNELS, lambda channel: F.lit(channel.first_seq_id)
    )
    appends = job.read(JOURNAL).where(F.col("kind") == _APPEND_KIND)
    return appends.select(
        "line_id",
        *_SEQUENCE_KEY,
        (first_seq_id + F.col("place")).alias("first_seq_id"),
        (first_seq_id + F.col("place") + F.col("results") - 1).alias("last_seq_id"),
        "held",
        (F.col("wait_us") / MICROS_PER_SECOND).alias("longest_wait_s"),
    )


def read_skipped_counts(job: StreamJob) -> DataFrame:
    """Count the invalid lines so far by run and verdict. The lines themselves are stored in the journal."""
    invalid = job.read(JOURNAL).where(_is_invalid())
    return invalid.groupBy("bench_id", F.col("kind").alias("verdict")).agg(
        F.count("*").alias("lines")
    )


def collect_saturation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the channel log through the saturation collector, which deduplicates by keeping the first line."""
    return read_released_results(
        _run_collector(spark, data_dir, [SATURATION]), SATURATION
    )


def collect_rank_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the channel log through the rank collector, which keeps the latest line received before release."""
    return read_released_results(_run_collector(spark, data_dir, [RANK]), RANK)


def collect_centroid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the channel log through the centroid collector, with a restart midway."""
    return read_released_results(
        _run_collector(spark, data_dir, [CENTROID], shares=STOP_MIDWAY), CENTROID
    )


def live_collector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the channel log through all three collectors, with a restart midway, and return their append log."""
    return read_append_log(
        _run_collector(spark, data_dir, CHANNELS, shares=STOP_MIDWAY)
    )


def advance_run(
    _: tuple, bundles: pd.DataFrame, state: tuple | None
) -> tuple[tuple, list[tuple]]:
    """Apply the sequence offsets of a run's new lines and emit the resulting appends as a few rows of arrays.

    The state holds the next expected offset and, for each buffered range, its bounds and earliest arrival time.
    """
    next_offset, packed = state or (0, b"")
    buffered = np.frombuffer(packed, np.int64).reshape(3, -1)
    offsets, received_us, line_ids = (
        np.concatenate(bundles[name].tolist()) for name in ("place", "at", "line_id")
    )
    pending, rows = np.argsort(line_ids), []
    while len(pending):
        # Every pass re-sorts the buffered ranges, so process at least that many lines to amortize the cost.
        chunk, pending = np.split(pending, [max(_LINES_PER_PASS, buffered.shape[1])])
        next_offset, buffered, appends = _advance_reorder_buffer(
            next_offset,
            buffered,
            np.array([offsets[chunk], received_us[chunk], line_ids[chunk]]),
        )
        row_starts = range(0, appends.shape[1], _APPENDS_PER_ROW)
        rows += [
            tuple(appends[:, start : start + _APPENDS_PER_ROW]) for start in row_starts
        ]
    return (next_offset, buffered.tobytes()), rows


def release_block(
    span: int, seal_results: int, key: tuple, rows: pd.DataFrame, state: tuple | None
) -> tuple[tuple, list[tuple]]:
    """Apply a block's lines and its open marker (a ``NO_SLOT`` row), and emit the range that is ready for release."""
    channel, block = _CHANNELS_BY_NAME[key[1]], key[2]
    opened_by, next_slot, file_start, buffered = state or (
        _ALWAYS if block == 0 else _NEVER,
        0,
        0,
        [],
    )
    entries = [*buffered, *iter_tuples(rows, "line_id", "slot", "line")]
    line_ids, slots = (
        np.array([entry[field] for entry in entries]) for field in (0, 1)
    )
    opened_by = int(line_ids[slots == NO_SLOT].min(initial=opened_by))

    # A slot is released once the block is open and every slot up to and including it has received a line.
    first_line_ids = np.where(np.arange(span) < next_slot, _ALWAYS, _NEVER)
    is_pending = slots >= next_slot
    np.minimum.at(first_line_ids, slots[is_pending], line_ids[is_pending])
    released_by = np.maximum(np.maximum.accumulate(first_line_ids), opened_by)
    candidates = (
        entries[idx]
        for idx in np.flatnonzero(is_pending & (line_ids <= released_by[slots]))
    )
    entry_by_slot = {
        entry[1]: entry for entry in sorted(candidates, reverse=not channel.revisable)
    }

    end_slot = int(np.searchsorted(released_by, _NEVER))
    base_seq_id = channel.first_seq_id + block * span
    lines = [entry_by_slot.pop(slot)[2] for slot in range(next_slot, end_slot)]
    released_range = (
        base_seq_id + file_start,
        base_seq_id + next_slot,
        lines,
        released_by[next_slot:end_slot].tolist(),
    )
    file_start = end_slot if end_slot - file_start >= seal_results else file_start
    return (opened_by, end_slot, file_start, list(entry_by_slot.values())), (
        [released_range] if lines else []
    )


def _advance_reorder_buffer(
    next_offset: int, buffered: np.ndarray, lines: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Apply lines, given in arrival order, and return the next expected offset, the buffered ranges and the appends."""
    lines = lines[:, np.unique(lines[0], return_index=True)[1]]
    is_buffered = np.searchsorted(buffered[0], lines[0], "right") > np.searchsorted(
        buffered[1], lines[0], "right"
    )
    offsets, received_us, line_ids = lines[:, (lines[0] >= next_offset) & ~is_buffered]

    ranges = np.hstack(
        [
            np.vstack([buffered, np.full(buffered.shape[1], _ALWAYS)]),
            [offsets, offsets + 1, received_us, line_ids],
        ]
    )
    start, end, first_seen_us, arrival_ids = ranges[:, np.argsort(ranges[0])]
    after_gap_idx = np.flatnonzero(start != np.r_[next_offset, end][:-1])
    num_released = after_gap_idx.min(initial=len(start))

    # A line triggers a release if it arrived after all lower offsets; the release extends to the next such line.
    trigger_idx = np.flatnonzero(
        arrival_ids[:num_released] == np.maximum.accumulate(arrival_ids[:num_released])
    )
    release_end = end[np.r_[trigger_idx, num_released][1:] - 1]
    num_received = (buffered[1] - buffered[0]).sum() + np.searchsorted(
        np.sort(line_ids), arrival_ids[trigger_idx], "right"
    )
    wait_us = first_seen_us[trigger_idx] - np.minimum.reduceat(
        first_seen_us[:num_released], trigger_idx
    )
    appends = np.array(
        [
            arrival_ids[trigger_idx],
            start[trigger_idx],
            release_end - start[trigger_idx],
            num_received - (release_end - next_offset),
            wait_us,
        ]
    )

    buffered = np.array(
        [
            start[after_gap_idx],
            end[np.r_[after_gap_idx, len(end)][1:] - 1],
            np.minimum.reduceat(first_seen_us, after_gap_idx),
        ]
    )
    return int(release_end.max(initial=next_offset)), buffered, appends


def _run_collector(
    spark: SparkSession, data_dir: str, channels: Sequence[Channel], **options: object
) -> StreamJob:
    return replay_tables(
        collect_results,
        spark,
        data_dir,
        "channel_messages",
        channels=channels,
        **options,
    )


def _is_invalid() -> Column:
    return ~F.col("kind").isin("ok", _APPEND_KIND)


def _counter_aggregates(channels: Sequence[Channel]) -> dict[str, Column]:
    increments = {
        "heard": F.col("kind") != _APPEND_KIND,
        "invalid": _is_invalid(),
        "released": F.col("results"),
    }
    filters_by_prefix = {"": F.lit(True)} | {
        f"{channel.name}/": F.col("channel") == channel.name for channel in channels
    }
    return {
        prefix + name: F.sum(F.when(condition, increment.cast("long")))
        for prefix, condition in filters_by_prefix.items()
        for name, increment in increments.items()
    }


def _compute_appends(lines: DataFrame) -> DataFrame:
    """Return one row per line that releases results: first offset (``place``), count, number ``held`` and wait time."""
    arrivals = lines.select(
        *_SEQUENCE_KEY, "place", "line_id", F.unix_micros("received_at").alias("at")
    )
    fields = ["line_id", "place", "results", "held", "wait_us"]
    output_schema = ", ".join(f"{name} array<bigint>" for name in fields)
    grouped_arrivals = collect_within_batches(
        arrivals, _SEQUENCE_KEY, "place", "line_id"
    )
    appends = fold_by_key(
        grouped_arrivals,
        _SEQUENCE_KEY,
        advance_run,
        "due bigint, held binary",
        output_schema,
    )
    return appends.select(*_SEQUENCE_KEY, F.inline(F.arrays_zip(*fields)))


def _build_released_ranges(
    journal: DataFrame, span: int, seal_results: int
) -> DataFrame:
    """Return one row per block and micro-batch that released results, with their ``lines`` and ``released_by``."""
    # Route each line to its own block, and each append, as an open marker, to every later block that it reaches.
    is_append = F.col("kind") == _APPEND_KIND
    first_block = floor_div(F.col("place"), span)
    last_block = floor_div(F.col("place") + F.coalesce("results", F.lit(0)), span)
    routed = journal.where(F.col("place") >= 0).withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    slot = F.when(is_append, NO_SLOT).otherwise(F.col("place") % span).alias("slot")
    return fold_by_key(
        routed.where(~is_append | (F.col("block") > first_block)).select(
            *_SEQUENCE_KEY, "block", slot, "line_id", "line"
        ),
        [*_SEQUENCE_KEY, "block"],
        partial(release_block, span, seal_results),
        state="opened_by bigint, done int, file_start int, held array<struct<line_id:bigint,slot:bigint,line:string>>",
        output="file_seq_id bigint, from_seq_id bigint, lines array<string>, released_by array<bigint>",
    )


def _append_to_files(attempt: Attempt, stretches: pa.RecordBatch) -> pa.RecordBatch:
    for channel, file_path, file_seq_id, from_seq_id, csv_bytes in iter_records(
        stretches, "channel", "file", "file_seq_id", "from_seq_id", "csv"
    ):
        prefix = (
            _CHANNELS_BY_NAME[channel].csv_header.encode()
            if file_seq_id == from_seq_id
            else attempt.folder.read(file_path)
        )
        attempt.write(file_path, prefix + csv_bytes)
    return stretches.drop_columns("csv")
