"""Tests that runs close at the correct post and that a micro-batch's cost depends only on its own posts."""

import random
from statistics import mean

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layerwatch.sources.feed import Feed
from layerwatch.sources.tables import read_table
from layerwatch.streaming import change_log, closing, closing_sql
from tests.support import made_up
from tests.support.comparing import (
    assert_matches_sql,
    assert_same_rows,
    is_close,
    rows_of,
)
from tests.support.live import delete_last_commit
from tests.support.steps import KeyedStateHarness, split_into_micro_batches

STEP_COLUMNS = ("block", "expected", "post_id", "posts", *closing.LatencyStats._fields)


@settings(max_examples=200)
@given(
    st.integers().map(random.Random),
    st.integers(1, 9),
    st.integers(1, 30),
    st.integers(0, 5),
    st.integers(0, 120),
)
def test_block_partitioned_closing_matches_single_counter(
    rng, span, num_batches, num_spare, num_posts
):
    sent_at = {
        batch_id: rng.randrange(50)
        for batch_id in sorted(rng.sample(range(32), num_batches))
    }
    expected = num_batches - num_spare
    posts = [
        (post_id, rng.randrange(34), rng.randrange(90)) for post_id in range(num_posts)
    ]
    run = {
        "expected": max(expected, 0),
        "spare": min(num_spare, num_batches),
        "is_schedule": True,
        "post_id": None,
    }
    schedule_rows = [
        {
            **run,
            "block": block,
            "slot": [b % span for b in batch_ids],
            "at": [sent_at[b] for b in batch_ids],
        }
        for block in range(32)
        if (
            batch_ids := [batch_id for batch_id in sent_at if batch_id // span == block]
        )
    ]

    def update_block_state(key, rows, state):
        state, steps = closing.answer_block(key, rows, state)
        return state, [dict(zip(STEP_COLUMNS, (*key, *step))) for step in steps]

    block_harness = KeyedStateHarness(update_block_state, lambda row: (row["block"],))
    run_harness = KeyedStateHarness(closing.settle_run, lambda row: ())
    steps, changes = block_harness(schedule_rows), []
    for micro_batch in split_into_micro_batches(posts, rng):
        if rng.random() < 0.7:
            steps, changes = [], changes + run_harness(steps)
        post_rows = [
            {"block": b // span, "slot": [b % span], "post_id": [n], "at": [ts]}
            for n, b, ts in micro_batch
        ]
        steps += block_harness(
            [{**run, **post_row, "is_schedule": False} for post_row in post_rows]
        )
    changes += run_harness(steps)

    latencies, closed_by, late_posts = {}, None, 0
    for post_id, batch_id, ts in (post for post in posts if post[1] in sent_at):
        if len(latencies) >= expected:
            late_posts += 1
        else:
            latencies.setdefault(batch_id, []).extend(
                [(ts - sent_at[batch_id]) / 1e6] * (ts >= sent_at[batch_id])
            )
            closed_by = post_id if len(latencies) == expected else None
    min_latencies = [min(values) for values in latencies.values() if values]
    expected_stats = [
        len(latencies),
        len(latencies) >= expected,
        closed_by,
        late_posts,
        mean(min_latencies) if min_latencies else None,
    ]
    assert is_close(
        list(changes[-1][1:7]), [*expected_stats, max(min_latencies, default=None)]
    )
    assert sum(change[7] for change in changes) == (len(latencies) >= expected)


def test_runs_are_reported_exactly_once_on_close(
    spark, new_feed, new_job, made_up_dir, monkeypatch
):
    monkeypatch.setattr(change_log, "SNAPSHOT_BATCHES", 2)
    feed = new_feed("result_posts", 3)
    closed_counts = []
    while feed.deliver():
        job = new_job()
        closing.close_runs(
            job,
            feed.stream(),
            read_table(spark, made_up_dir, "batch_dispatches"),
            span=16,
        )
        job.drain()
        if feed.pending == 1:
            delete_last_commit(job, "run_changes")
            job.drain()
        closed_runs = rows_of(
            job.read(closing.RUNS).filter("closed").drop("closed", "late_posts")
        )
        assert_same_rows(
            rows_of(closing.read_closing_reports(job)), closed_runs, "bench_id"
        )
        assert job.counters() == {"closed": len(closed_runs)}
        closed_counts.append(len(closed_runs))
    assert closed_counts[0] < closed_counts[-1]
    assert_matches_sql(
        job.read(closing.RUNS), closing_sql.RUN_CLOSINGS_SQL, made_up_dir
    )


def test_input_rows_and_state_updates_do_not_grow_across_micro_batches(
    spark, new_job, tmp_path
):
    run_sizes = {"endless": 4000, **{f"quiet {index}": 100 for index in range(20)}}
    common_fields = {
        "print_id": "p",
        "tile_id": 0,
        "layer": 0,
        "query_no": 0,
        "sent_at": made_up.START_TIME,
    }
    dispatches = [
        {**common_fields, "bench_id": bench_id, "batch_id": batch_id}
        for bench_id in run_sizes
        for batch_id in range(run_sizes[bench_id])
    ]
    posts = [
        {**row, "post_id": row["batch_id"], "received_at": made_up.at(2)}
        for row in dispatches[:4000]
    ]
    data_dir = made_up.write_tables(
        tmp_path, batch_dispatches=dispatches, result_posts=posts
    )
    posts_df = read_table(spark, data_dir, "result_posts").withColumn(
        "burst", F.expr("post_id div 1000")
    )
    feed = Feed(posts_df, "burst", f"{tmp_path}/feed")
    job = new_job()
    batch_metrics = []
    closing.close_runs(
        job, feed.stream(), read_table(spark, data_dir, "batch_dispatches"), span=500
    )

    # The dispatches are never read again, so truncating the file must have no effect.
    (tmp_path / "batch_dispatches.parquet").write_bytes(b"")
    with job.running():
        while feed.deliver():
            job.catch_up()
            latest_progress = (
                [p for p in query.recentProgress if p.numInputRows][-1]
                for query in spark.streams.active
            )
            batch_metrics.append(
                sorted(
                    (p.numInputRows, p.stateOperators[0].numRowsUpdated)
                    for p in latest_progress
                )
            )
    assert batch_metrics[1] == batch_metrics[3] == [(8, 1), (1000, 2)]
    assert closing.read_closing_reports(job).collect() == [
        ("endless", 3998, 3998, 3997, 2.0, 2.0)
    ]
