"""Streaming monitors over the evaluation server's logs: progress, throughput and overdue batches.

Arbitrarily late rows still count, so results cannot be finalized with a watermark. Instead, each job incrementally
updates a table through ``change_log``, and the matching reader can be used while the job runs. All state is keyed by
block of batches, never by run alone, and rows are pre-aggregated within each task before the shuffle.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.functions.numbers import MICROS_PER_MINUTE, MICROS_PER_SECOND, floor_div
from layerwatch.operators.arrow import partial_aggregate
from layerwatch.operators.windows import NUM_PREDECESSORS
from layerwatch.settings import DEFECT_QUERY
from layerwatch.streaming.change_log import read_changes, write_changes
from layerwatch.streaming.job import StreamJob, replay_tables
from layerwatch.streaming.state import (
    fold_by_key,
    pack_flags,
    iter_tuples,
    unpack_flags,
)

_CHANGES_OUTPUT = "changes"
_SERVER_LOG_TABLES = ("batch_dispatches", "result_posts")
_BATCHES_PER_BLOCK = 4096
_WORD_BITS = 32
_MINUTE_KEY = ("bench_id", "query_no", "minute")
_BATCH_COLUMNS = ("batch_id", "print_id", "tile_id", "layer")


def track_progress(job: StreamJob, dispatches: DataFrame, posts: DataFrame) -> None:
    """Count each run's dispatched batches, posts, answered batches and tiles, regardless of which log is ahead.

    The job counters ``sent``, ``posts``, ``answered`` and ``tiles`` hold the totals across all runs.
    """
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    events_df = dispatches.select(
        "bench_id", "batch_id", one.alias("sent"), zero.alias("posts")
    ).unionByName(
        _filter_defect_posts(posts).select(
            "bench_id", "batch_id", zero.alias("sent"), one.alias("posts")
        )
    )
    batch_counts_df = fold_by_key(
        partial_aggregate(
            events_df, ["bench_id", "batch_id"], sent="max", posts="sum"
        ).withColumn("block", _block()),
        ["bench_id", "block"],
        _count_distinct_batches,
        state="sent binary, posted binary",
        output="sent bigint, posts bigint, answered bigint",
    )
    distinct_tiles_df = partial_aggregate(
        dispatches, ["bench_id", "print_id", "tile_id"]
    ).dropDuplicates()
    new_tiles_df = distinct_tiles_df.select("bench_id", one.alias("tiles"))
    changes = (
        batch_counts_df.drop("block")
        .unionByName(new_tiles_df, allowMissingColumns=True)
        .fillna(0)
    )
    counters = {name: F.sum(name) for name in changes.columns if name != "bench_id"}
    write_changes(
        job,
        _CHANGES_OUTPUT,
        changes,
        partial(_sum_by_key, keys=["bench_id"]),
        counters=counters,
    )


def progress_table(job: StreamJob) -> DataFrame:
    """Return each run's current counts and whether it has received all expected answers."""
    return (
        _sum_by_key(read_changes(job, _CHANGES_OUTPUT), ["bench_id"])
        .where(F.col("sent") > 0)
        .withColumn(
            "expected",
            F.greatest(F.col("sent") - NUM_PREDECESSORS * F.col("tiles"), F.lit(0)),
        )
        .withColumn("complete", F.col("answered") >= F.col("expected"))
        .drop("tiles")
    )


def run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs through :func:`track_progress`."""
    return progress_table(
        replay_tables(
            track_progress, spark, data_dir, *_SERVER_LOG_TABLES, without=["body"]
        )
    )


def track_throughput(job: StreamJob, posts: DataFrame) -> None:
    """Count each run's posts and distinct batches per query and minute. Late posts update their event-time minute."""
    has_defects = F.coalesce(F.array_size("body.centroids") > 0, F.lit(False))
    bucketed_df = posts.where(F.col("received_at").isNotNull()).withColumns(
        {
            "minute": floor_div(F.unix_micros("received_at"), MICROS_PER_MINUTE),
            "posts": F.lit(1).cast("long"),
            "with_defects": has_defects.cast("long"),
        }
    )
    post_counts_df = partial_aggregate(
        bucketed_df, _MINUTE_KEY, posts="sum", with_defects="sum"
    )
    batch_counts_df = fold_by_key(
        partial_aggregate(bucketed_df, [*_MINUTE_KEY, "batch_id"]).withColumn(
            "block", _block()
        ),
        ["bench_id", "query_no", "block"],
        _count_batches_per_minute,
        state="words array<bigint>, bits array<bigint>",
        output="minute bigint, batches bigint",
    )
    changes = post_counts_df.unionByName(
        batch_counts_df.drop("block"), allowMissingColumns=True
    )
    write_changes(job, _CHANGES_OUTPUT, changes, partial(_sum_by_key, keys=_MINUTE_KEY))


def throughput_table(job: StreamJob) -> DataFrame:
    """Return each run's current throughput per query and minute."""
    return _sum_by_key(read_changes(job, _CHANGES_OUTPUT), _MINUTE_KEY).select(
        "bench_id",
        "query_no",
        F.timestamp_micros(F.col("minute") * MICROS_PER_MINUTE).alias("minute_start"),
        "posts",
        "batches",
        (F.col("batches") / 60).alias("batches_per_second"),
        "with_defects",
    )


def stream_run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the posts through :func:`track_throughput`."""
    return throughput_table(
        replay_tables(track_throughput, spark, data_dir, "result_posts")
    )


def track_deadlines(
    job: StreamJob, dispatches: DataFrame, posts: DataFrame, allowed_s: int = 60
) -> None:
    """Open an entry for every batch with no post within its deadline, and close it if such a post is ingested later."""
    allowed_us = allowed_s * MICROS_PER_SECOND
    sent_df = dispatches.select(
        "bench_id", *_BATCH_COLUMNS, F.unix_micros("sent_at").alias("first")
    )
    posted_df = (
        _filter_defect_posts(posts)
        .select("bench_id", "batch_id", F.unix_micros("received_at").alias("first"))
        .dropna()
    )
    events_df = (
        sent_df.unionByName(posted_df, allowMissingColumns=True)
        .fillna(0)
        .withColumns(
            {
                "is_post": F.isnull("print_id"),
                "last": F.col("first"),
                "period": floor_div(F.col("first"), allowed_us),
            }
        )
    )
    # The deadline window spans the end of one period and the start of the next, so only a batch's first and last
    # post in each period can affect the result.
    aggregated_df = partial_aggregate(
        events_df,
        ["bench_id", *_BATCH_COLUMNS, "is_post", "period"],
        first="min",
        last="max",
    )
    changes = fold_by_key(
        aggregated_df.drop("period").withColumn("block", _block()),
        ["bench_id", "block"],
        partial(_reconcile_dispatches, allowed_us),
        state="sent binary, waiting array<array<bigint>>, early array<array<bigint>>",
        output="change bigint, due_us bigint, batch_id bigint, print_id string, tile_id bigint, layer int",
    )
    due_at = F.timestamp_micros("due_us").alias("due_at")
    write_changes(
        job,
        _CHANGES_OUTPUT,
        changes.select("bench_id", *_BATCH_COLUMNS, due_at, "change"),
        _get_open_entries,
    )


def overdue_table(job: StreamJob, now: datetime | None = None) -> DataFrame:
    """Return the batches with no on-time answer. If ``now`` is given, return only those whose deadline has passed."""
    entries_df = _get_open_entries(read_changes(job, _CHANGES_OUTPUT)).drop("change")
    return entries_df if now is None else entries_df.where(F.col("due_at") < now)


def stream_overdue_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs through :func:`track_deadlines`."""
    return overdue_table(
        replay_tables(
            track_deadlines, spark, data_dir, *_SERVER_LOG_TABLES, without=["body"]
        )
    )


def _sum_by_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return changes.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in changes.columns if name not in keys)
    )


def _get_open_entries(changes: DataFrame) -> DataFrame:
    detail_aggs = (F.max(name).alias(name) for name in (*_BATCH_COLUMNS[1:], "due_at"))
    entries_df = changes.groupBy("bench_id", "batch_id").agg(
        *detail_aggs, F.sum("change").alias("change")
    )
    return entries_df.where(F.col("change") > 0)


def _filter_defect_posts(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("query_no") == DEFECT_QUERY)


def _block() -> Column:
    return floor_div(F.col("batch_id"), _BATCHES_PER_BLOCK)


def _count_distinct_batches(
    _: tuple, rows: pd.DataFrame, state: tuple | None
) -> tuple[tuple, list[tuple]]:
    """Update a block's sent and posted bitmaps, and emit the counter deltas."""
    is_sent, is_posted = (
        unpack_flags(bitmap, _BATCHES_PER_BLOCK) for bitmap in state or (b"", b"")
    )
    prev_sent = int(is_sent.sum())
    prev_answered = int((is_sent & is_posted).sum())
    offsets = rows["batch_id"].to_numpy() % _BATCHES_PER_BLOCK
    is_sent[offsets[rows["sent"].to_numpy() > 0]] = True
    is_posted[offsets[rows["posts"].to_numpy() > 0]] = True
    deltas = (
        int(is_sent.sum()) - prev_sent,
        int(rows["posts"].sum()),
        int((is_sent & is_posted).sum()) - prev_answered,
    )
    return (pack_flags(is_sent), pack_flags(is_posted)), [deltas]


def _count_batches_per_minute(
    _: tuple, rows: pd.DataFrame, state: tuple | None
) -> tuple[tuple, list[tuple]]:
    """Update a block's sparse per-minute bitmaps (non-zero words only), and emit the counts of newly seen batches."""
    prev_word_ids, prev_bits = np.array(state or [[], []], np.int64)
    bit_positions = (
        rows["minute"].to_numpy() * _BATCHES_PER_BLOCK
        + rows["batch_id"].to_numpy() % _BATCHES_PER_BLOCK
    )
    word_ids = np.union1d(prev_word_ids, bit_positions // _WORD_BITS)
    bits = np.zeros_like(word_ids)
    bits[np.searchsorted(word_ids, prev_word_ids)] = prev_bits
    prev_counts = np.bitwise_count(bits)
    np.bitwise_or.at(
        bits,
        np.searchsorted(word_ids, bit_positions // _WORD_BITS),
        1 << bit_positions % _WORD_BITS,
    )
    deltas = np.column_stack(
        [
            word_ids * _WORD_BITS // _BATCHES_PER_BLOCK,
            np.bitwise_count(bits) - prev_counts,
        ]
    )
    return (word_ids.tolist(), bits.tolist()), deltas[deltas[:, 1] > 0].tolist()


def _reconcile_dispatches(
    allowed_us: int, key: tuple, rows: pd.DataFrame, state: tuple | None
) -> tuple[tuple, list[tuple]]:
    """Match a block's posts to its dispatches, and emit a change for each entry that opens (+1) or closes (-1).

    The state holds a bitmap of dispatched batches, the block offsets and deadlines of open entries, and the block
    offsets and timestamps of posts whose dispatch has not been seen yet.
    """
    bitmap, *state_arrays = state or (b"", [[], []], [[], []])
    is_sent, (pending, early_posts) = unpack_flags(bitmap, _BATCHES_PER_BLOCK), (
        np.array(pairs, np.int64) for pairs in state_arrays
    )
    offsets = rows["batch_id"].to_numpy() % _BATCHES_PER_BLOCK
    is_post = rows["is_post"].to_numpy()
    dispatch_idx = np.flatnonzero(~is_post & ~is_sent[offsets])
    dispatch_idx = dispatch_idx[np.unique(offsets[dispatch_idx], return_index=True)[1]]
    new_entries = np.array(
        [offsets[dispatch_idx], rows["first"].to_numpy()[dispatch_idx] + allowed_us]
    )

    is_open = np.zeros(_BATCHES_PER_BLOCK, bool)
    due_us = np.zeros(_BATCHES_PER_BLOCK, np.int64)
    for entry_offsets, deadlines in (pending, new_entries):
        is_sent[entry_offsets], is_open[entry_offsets], due_us[entry_offsets] = (
            True,
            True,
            deadlines,
        )
    posts = np.hstack(
        [
            early_posts,
            *(
                np.array([offsets, rows[column]])[:, is_post]
                for column in ("first", "last")
            ),
        ]
    )
    slack_us = due_us[posts[0]] - posts[1]
    is_open[posts[0, (slack_us >= 0) & (slack_us <= allowed_us)]] = False

    stays_open = is_open[new_entries[0]]
    opened_rows = rows.iloc[dispatch_idx[stays_open]].assign(
        change=1, due=new_entries[1, stays_open]
    )
    closed_ids = key[-1] * _BATCHES_PER_BLOCK + pending[0, ~is_open[pending[0]]]
    changes = [
        *iter_tuples(opened_rows, "change", "due", *_BATCH_COLUMNS),
        *((-1, None, batch_id, None, None, None) for batch_id in closed_ids),
    ]
    pending = np.array([np.flatnonzero(is_open), due_us[is_open]])
    early_posts = np.unique(posts[:, ~is_sent[posts[0]]], axis=1)
    return (pack_flags(is_sent), pending.tolist(), early_posts.tolist()), changes
