"""Close each run at the exact post that completes it, while other runs continue.

A run expects an answer to every dispatched batch except the first two of each tile, which are counted as ``spare``.
The dispatches are loaded once into state keyed by blocks of batches. A micro-batch then updates only the blocks and
runs that it has posts for, without rereading the dispatches or earlier answers.

While a block has more unanswered batches than the run's ``spare`` count, the run must still be open, so the block
emits one pre-aggregated update per micro-batch. Only its last few answers and any later posts are sent individually to
the run-level state. This distributes an unbounded run across the cluster. Posts must arrive in ``post_id`` order.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.functions.numbers import MICROS_PER_SECOND, floor_div
from layerwatch.operators.arrow import collect_within_batches
from layerwatch.operators.partitioning import prepare_for_skewed_join
from layerwatch.operators.sequences import first_per_key
from layerwatch.operators.windows import NUM_PREDECESSORS
from layerwatch.settings import DEFECT_QUERY
from layerwatch.sinks.snapshots import VersionedOutput, publish
from layerwatch.sinks.two_phase import Attempt
from layerwatch.sources.storage import Location
from layerwatch.sources.tables import read_table
from layerwatch.streaming.change_log import read_changes, write_changes
from layerwatch.streaming.job import StreamJob, replay_tables
from layerwatch.streaming.state import fold_by_key, iter_tuples

RUNS, STEPS = "runs", "steps"

BATCHES_PER_BLOCK = 4096

_CHANGES, _REPORTS = "run_changes", "reports"
_REPORT_SCHEMA = "bench_id string, expected bigint, answered bigint, closed_by bigint, latency_mean double, latency_max double"
_STATS_SCHEMA = "answered bigint, timed bigint, total_s double, longest_s double"
_RUN_STATE_SCHEMA = (
    "expected bigint, answered bigint, closed boolean, closed_by bigint, late_posts bigint, latency_mean double, "
    "latency_max double, closes_now boolean, revision bigint"
)

# Sentinels for a batch's minimum latency: it has no posts yet, or none of its posts has a valid timestamp.
_UNANSWERED = np.iinfo(np.int64).max
_UNTIMED = np.iinfo(np.int64).max - 1
_MIN_INT64 = np.iinfo(np.int64).min


class LatencyStats(NamedTuple):
    """Counts of answered batches and of batches with a latency, plus the sum and maximum of those latencies."""

    answered: int = 0
    timed: int = 0
    total_s: float = 0.0
    longest_s: float = 0.0


def close_runs(
    job: StreamJob,
    posts: DataFrame,
    dispatched: DataFrame,
    span: int = BATCHES_PER_BLOCK,
) -> None:
    """Match a stream of posts against the stored dispatches and write each run's report as soon as it closes.

    The dispatches are snapshotted when the job first starts. The ``runs`` view can be read at any time and holds each
    run's statistics (frozen once ``closed``) and its ``late_posts``. The ``closed`` counter counts the closed runs.
    """
    block_columns = {
        "block": floor_div(F.col("batch_id"), span),
        "slot": F.pmod("batch_id", F.lit(span)),
    }
    received_us = F.coalesce(F.unix_micros("received_at"), F.lit(_MIN_INT64)).alias(
        "at"
    )
    answers = posts.where(F.col("query_no") == DEFECT_QUERY).withColumns(block_columns)
    answers = answers.select("bench_id", *block_columns, "post_id", received_us)
    events = collect_within_batches(
        answers, ["bench_id", "block"], "post_id", "post_id"
    ).withColumn("is_schedule", F.lit(False))
    events = events.unionByName(
        _build_schedule_stream(job, dispatched.withColumns(block_columns)),
        allowMissingColumns=True,
    ).fillna(0)

    block_state_schema = "expected bigint, spare bigint, batches binary"
    step_schema = f"expected bigint, post_id bigint, posts bigint, {_STATS_SCHEMA}"
    job.write_log(
        STEPS,
        fold_by_key(
            events, ["bench_id", "block"], answer_block, block_state_schema, step_schema
        ),
    )

    run_state_schema = f"revision bigint, closed_by bigint, late_posts bigint, blocks array<struct<block bigint, {_STATS_SCHEMA}>>"
    changes = fold_by_key(
        job.follow(STEPS), ["bench_id"], settle_run, run_state_schema, _RUN_STATE_SCHEMA
    )
    write_changes(
        job,
        _CHANGES,
        changes,
        _latest,
        also=_write_reports,
        counters={"closed": F.count_if("closes_now")},
    )
    Location(job.spark, f"{job.output}/{_CHANGES}/{_REPORTS}").make_folder()
    job.views[RUNS] = lambda: _latest(read_changes(job, _CHANGES)).drop(
        "closes_now", "revision"
    )


def read_closing_reports(job: StreamJob) -> DataFrame:
    """Read the reports of closed runs. Each report is written exactly once, even across job restarts."""
    return job.spark.read.schema(_REPORT_SCHEMA).parquet(
        f"{job.output}/{_CHANGES}/{_REPORTS}"
    )


def run_closing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored posts through :func:`close_runs`."""
    dispatched = read_table(spark, data_dir, "batch_dispatches")
    return replay_tables(
        close_runs,
        spark,
        data_dir,
        "result_posts",
        without=["body"],
        dispatched=dispatched,
    ).read(RUNS)


def answer_block(
    _: tuple, rows: pd.DataFrame, state: tuple | None
) -> tuple[tuple | None, list[tuple]]:
    """Apply posts to a block's state and emit steps, each with its last post id and the block's stats at that post."""
    is_schedule = rows["is_schedule"].to_numpy()
    steps = []
    for expected, spare, slots, sent_us in iter_tuples(
        rows[is_schedule], "expected", "spare", "slot", "at"
    ):
        state = (
            expected,
            spare,
            np.array([slots, sent_us, [_UNANSWERED] * len(slots)], np.int64).tobytes(),
        )
        steps.append((_MIN_INT64, 0, *LatencyStats()))
    if state is None:
        return None, []

    expected, spare, packed = state
    batches = np.frombuffer(packed, np.int64).reshape(3, -1).copy()
    slots, sent_us, min_latencies = batches
    post_arrays = (
        np.array(posts, np.int64)
        for posts in iter_tuples(rows[~is_schedule], "post_id", "slot", "at")
    )
    posts = np.hstack([np.empty((3, 0), np.int64), *post_arrays])
    posts = posts[:, np.isin(posts[1], slots)]
    post_ids, post_slots, received_us = posts[
        :, np.unique(posts[0], return_index=True)[1]
    ]
    batch_idx = np.searchsorted(slots, post_slots)
    latencies = np.where(
        received_us >= sent_us[batch_idx], received_us - sent_us[batch_idx], _UNTIMED
    )

    # The run cannot close while this block has more than `spare` unanswered batches, so pre-aggregate those posts.
    first_answer_idx = np.sort(np.unique(batch_idx, return_index=True)[1])
    first_answer_idx = first_answer_idx[
        min_latencies[batch_idx[first_answer_idx]] == _UNANSWERED
    ]
    num_needed = np.count_nonzero(min_latencies == _UNANSWERED) - spare
    cutoff = (
        0
        if num_needed <= 0
        else (
            len(batch_idx)
            if num_needed > len(first_answer_idx)
            else int(first_answer_idx[num_needed - 1])
        )
    )
    np.minimum.at(min_latencies, batch_idx[:cutoff], latencies[:cutoff])
    stats = _compute_latency_stats(min_latencies)
    if cutoff:
        steps.append((post_ids[cutoff - 1], cutoff, *stats))
    for post_id, idx, latency_us in zip(
        post_ids[cutoff:].tolist(),
        batch_idx[cutoff:].tolist(),
        latencies[cutoff:].tolist(),
    ):
        if latency_us < min_latencies[idx]:
            min_latencies[idx] = latency_us
            stats = _compute_latency_stats(min_latencies)
        steps.append((post_id, 1, *stats))
    return (expected, spare, batches.tobytes()), [(expected, *step) for step in steps]


def settle_run(
    _: tuple, steps: pd.DataFrame, state: tuple | None
) -> tuple[tuple, list[tuple]]:
    """Apply block steps to a run's state until it closes, count later posts as late, and emit the updated row."""
    expected = int(steps["expected"].iloc[0])
    revision, closed_by, late_posts, stored_blocks = state or (0, None, 0, [])
    stats_by_block = {block: LatencyStats(*stats) for block, *stats in stored_blocks}
    answered = sum(stats.answered for stats in stats_by_block.values())
    was_closed = revision > 0 and answered >= expected
    for post_id, num_posts, block, *stats in sorted(
        iter_tuples(steps, "post_id", "posts", "block", *LatencyStats._fields)
    ):
        if answered >= expected:
            late_posts += num_posts
        else:
            previous, stats_by_block[block] = stats_by_block.get(
                block, LatencyStats()
            ), LatencyStats(*stats)
            answered += stats_by_block[block].answered - previous.answered
            closed_by = post_id if answered >= expected else None

    _, timed, total_s, longest_s = zip(LatencyStats(), *stats_by_block.values())
    total = LatencyStats(answered, sum(timed), sum(total_s), max(longest_s))
    closed = answered >= expected
    latencies = (
        (total.total_s / total.timed, total.longest_s) if total.timed else (None, None)
    )
    blocks_to_store = (
        [(0, *total)]
        if closed
        else [
            (block, *stats) for block, stats in stats_by_block.items() if stats.answered
        ]
    )
    row = (
        expected,
        answered,
        closed,
        closed_by,
        late_posts,
        *latencies,
        closed and not was_closed,
        revision + 1,
    )
    return (revision + 1, closed_by, late_posts, blocks_to_store), [row]


def _compute_latency_stats(min_latencies: np.ndarray) -> LatencyStats:
    seconds = min_latencies[min_latencies < _UNTIMED] / MICROS_PER_SECOND
    return LatencyStats(
        int((min_latencies < _UNANSWERED).sum()),
        len(seconds),
        float(seconds.sum()),
        float(seconds.max(initial=0)),
    )


def _build_schedule_stream(job: StreamJob, dispatched: DataFrame) -> DataFrame:
    """Build a stream whose first micro-batch has one row per block: slots, dispatch times and run-level counts."""
    batches = dispatched.groupBy("bench_id", "block", "slot").agg(
        F.unix_micros(F.min("sent_at")).alias("at")
    )
    sorted_dispatches = F.sort_array(F.collect_list(F.struct("slot", "at")))
    blocks = batches.groupBy("bench_id", "block").agg(sorted_dispatches.alias("sent"))
    spare = F.least(
        NUM_PREDECESSORS * F.count_distinct("print_id", "tile_id"),
        F.count_distinct("batch_id"),
    )
    expected = F.count_distinct("batch_id") - spare
    runs = dispatched.groupBy("bench_id").agg(
        expected.alias("expected"), spare.alias("spare")
    )
    schedule = blocks.join(prepare_for_skewed_join(runs), "bench_id").select(
        "bench_id",
        "block",
        "sent.slot",
        "sent.at",
        "expected",
        "spare",
        F.lit(True).alias("is_schedule"),
    )
    versions = VersionedOutput(job.spark, f"{job.output}/schedule")
    if not versions.newest():
        publish(schedule, f"{job.output}/schedule")
    return job.spark.readStream.schema(schedule.schema).parquet(versions.current())


def _latest(changes: DataFrame) -> DataFrame:
    return first_per_key(changes, ["bench_id"], F.desc("revision"))


def _write_reports(attempt: Attempt, changes: pa.RecordBatch) -> pa.RecordBatch:
    if len(newly_closed := changes.filter(changes.column("closes_now"))):
        with attempt.open(f"{_REPORTS}/{attempt.part_name('.parquet')}") as file:
            pq.write_table(
                pa.table(newly_closed).drop_columns(
                    ["closed", "late_posts", "closes_now", "revision"]
                ),
                file,
            )
    return changes
