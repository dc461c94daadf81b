"""Test that streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

import random
import time
from collections import defaultdict
from functools import partial
from operator import methodcaller
from pathlib import Path
from threading import Event
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from layerwatch.functions.lines import RANK
from layerwatch.session import session_defaults
from layerwatch.settings import Pacing
from layerwatch.sources.feed import (
    RECORD_SCHEMA,
    Feed,
    read_folder_stream,
    read_kafka_stream,
)
from layerwatch.sources.tables import SCHEMAS, read_table
from layerwatch.streaming import (
    change_log,
    detection,
    ingest,
    layers,
    layers_sql,
    line_log,
    measured_run,
    monitors,
    monitors_sql,
    repair,
    repair_sql,
    replay,
    subscribers,
    subscribers_sql,
)
from layerwatch.streaming.job import CLUSTER_STATE_STORE_CONF
from layerwatch.streaming.state import ANY_ORDER_SETTING
from tests.support import made_up, naive
from tests.support.comparing import (
    assert_matches_sql,
    assert_same_rows,
    select_fields,
    rows_of,
    read_stored_rows,
)
from tests.support.live import list_part_files, run_until, read_output_lines

SERVER_LOG_TABLES = ["batch_dispatches", "result_posts"]

# Job name -> (input tables, build function, output reader, reference SQL).
STATEFUL_JOBS = {
    "windows": (
        ["tile_batches"],
        partial(layers.slide_windows, span=20000),
        methodcaller("read", layers.WINDOWS_OUTPUT),
        layers_sql.ARRIVAL_WINDOWS_SQL,
    ),
    "completion": (
        ["tile_batches"],
        layers.track_completion,
        layers.completion_table,
        layers_sql.LAYER_COMPLETION_SQL,
    ),
    "alerts": (
        ["tile_batches"],
        layers.raise_alerts,
        methodcaller("read", layers.ALERTS_OUTPUT),
        layers_sql.SATURATION_ALERTS_SQL,
    ),
    "repair": (
        ["tile_batches"],
        repair.repair_windows,
        repair.window_table,
        repair_sql.WINDOW_OUTLIER_COUNTS_SQL,
    ),
    "match": (
        ["channel_messages"],
        subscribers.match_answers,
        methodcaller("read", subscribers.MATCHES),
        subscribers_sql.MATCHED_ANSWERS_SQL,
    ),
    "progress": (
        SERVER_LOG_TABLES,
        monitors.track_progress,
        monitors.progress_table,
        monitors_sql.RUN_PROGRESS_SQL,
    ),
    "deadlines": (
        SERVER_LOG_TABLES,
        monitors.track_deadlines,
        monitors.overdue_table,
        monitors_sql.OVERDUE_BATCHES_SQL,
    ),
    "throughput": (
        ["result_posts"],
        monitors.track_throughput,
        monitors.throughput_table,
        monitors_sql.MINUTE_THROUGHPUT_SQL,
    ),
}


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_state_persists_across_micro_batches_and_restarts(
    run_with_restart, made_up_dir, name
):
    tables, build, read_output, sql = STATEFUL_JOBS[name]
    assert_matches_sql(read_output(run_with_restart(build, tables)), sql, made_up_dir)


@pytest.mark.parametrize(
    "store", [{}, CLUSTER_STATE_STORE_CONF], ids=["in_memory", "on_disk"]
)
def test_windows_span_restarts_and_lines_are_written_exactly_once(
    spark, run_with_restart, made_up_dir, capsys, store
):
    with session_defaults(spark, store):
        job = run_with_restart(
            partial(detection.detect_defects, echo=True), ["raw_messages"]
        )
    assert any(Path(job.output).parent.rglob("*.changelog")) == bool(store)
    results = rows_of(job.read(detection.RESULTS).drop("partition"))
    lines = sorted(row.pop("line") for row in results)
    assert read_output_lines(f"{job.output}/answers/shelf=centroids") == lines
    assert sorted(capsys.readouterr().out.splitlines()) == lines
    assert_same_rows(
        results,
        [
            select_fields(window, *results[0])
            for window in naive.live_windows(made_up_dir)
        ],
        "message_id",
    )


def test_windows_are_independent_of_block_hierarchy(
    run_with_restart, made_up_dir, monkeypatch
):
    monkeypatch.setattr("layerwatch.streaming.state._WIDENING", 4)
    job = run_with_restart(
        partial(layers.slide_windows, span=15000), ["tile_batches"], bursts=3
    )
    assert_matches_sql(
        job.read(layers.WINDOWS_OUTPUT), layers_sql.ARRIVAL_WINDOWS_SQL, made_up_dir
    )


def test_repair_handles_out_of_order_layers(run_with_restart, tmp_path):
    rng = random.Random(2)
    tile_layers = [
        (tile, layer)
        for tile in range(4)
        for layer in range(-12, 50)
        if rng.random() < 1 - tile / 4
    ]
    tile_layers = rng.sample(tile_layers, len(tile_layers)) + rng.choices(
        tile_layers, k=20
    )
    rows = []
    for arrival_id, (tile_id, layer) in enumerate(tile_layers):
        width = 4 if rng.random() < 0.08 else 5
        image = {
            "height": 3,
            "width": width,
            "raster": sum(made_up.image(rng, 3, width), []),
        }
        ids = {
            "arrival_id": arrival_id,
            "print_id": "p",
            "batch_id": layer,
            "tile_id": tile_id,
            "layer": layer,
        }
        rows.append({**ids, **image, "captured_at": made_up.START_TIME})
    data_dir = made_up.write_tables(tmp_path, tile_batches=rows)
    job = run_with_restart(
        partial(repair.repair_windows, span=8, seam_parts=[2]),
        ["tile_batches"],
        6,
        data_dir,
    )
    assert_matches_sql(
        repair.window_table(job), repair_sql.WINDOW_OUTLIER_COUNTS_SQL, data_dir
    )


def test_every_message_is_ingested_or_quarantined_exactly_once(
    run_with_restart, made_up_dir
):
    job = run_with_restart(ingest.ingest_tiles, ["raw_messages"], bursts=3)
    messages = naive.messages(made_up_dir)
    ingested_ids = sorted(
        row.message_id for row in ingest.read_landed_tiles(job).collect()
    )
    assert ingested_ids == [
        message["message_id"] for message in messages if not message["fault"]
    ]
    expected = [
        {**select_fields(m, "message_id", "sent_at", "payload"), "reason": m["fault"]}
        for m in messages
        if m["fault"]
    ]
    assert_same_rows(
        rows_of(ingest.read_quarantined_messages(job)), expected, "message_id"
    )


def test_every_centroid_line_is_forwarded_or_rejected(run_with_restart, made_up_dir):
    job = run_with_restart(subscribers.forward_payloads, ["channel_messages"], bursts=3)
    centroid_rows = [
        row
        for row in read_stored_rows(made_up_dir, "channel_messages")
        if row["channel"] == "centroids"
    ]
    lines = {
        row["line_id"]: row["line"]
        for row in centroid_rows
        if row["msg_type"] == "message"
    }
    outbox = subscribers.outbox(job).collect()
    rejected = subscribers.rejected_lines(job).collect()
    assert sorted(row.line_id for row in outbox + rejected) == sorted(lines)
    assert all(row.line == lines[row.line_id] for row in rejected)
    assert {
        row.address for row in outbox if (row.bench_id, row.batch_id) == ("gear", 40)
    } == {"0/gear/40"}


def test_output_files_roll_over_before_exceeding_size_limit(new_feed, new_job):
    feed, job = new_feed("raw_messages", 2), new_job()
    detection.count_saturation(job, feed.stream(), max_file_bytes=300)
    job.replay(feed)
    output_dir = f"{job.output}/answers/shelf=saturated-pixels"
    assert read_output_lines(output_dir) == sorted(
        row.line for row in job.read(detection.RESULTS).dropna().collect()
    )
    assert 250 < max(file.stat().st_size for file in list_part_files(output_dir)) <= 300


def test_all_lines_are_written_and_echoed_verbatim(spark, new_job, tmp_path, capsys):
    lines = [
        '1, "a" \\ b\t\x00\x1f,#叶轮 ',
        '2,"",[{"x":1}]',
        '3,a"\nb\r,0,9',
        *map(str, range(1500)),
    ]
    (tmp_path / "heard").mkdir()
    made_up.write_rows(
        tmp_path / "heard/rows.parquet",
        "channel_messages",
        [{"line": line} for line in [*lines, None]],
    )
    job = new_job()
    messages_df = read_folder_stream(
        spark, f"{tmp_path}/heard", SCHEMAS["channel_messages"]
    )
    line_log.write_answers(job, messages_df.select("line"), RANK, echo=True)
    assert job.read(line_log.RESULTS).isEmpty()
    job.drain()
    (file,) = list_part_files(f"{job.output}/answers/shelf={RANK.name}")
    assert (
        file.read_bytes().decode()
        == capsys.readouterr().out
        == "".join(f"{line}\n" for line in lines)
    )
    assert [row.line for row in job.read(line_log.RESULTS).collect()] == [*lines, None]


@pytest.mark.parametrize("max_bytes", [None, 60_000], ids=["default", "small_batches"])
def test_live_job_drains_backlog_without_waiting(
    spark, new_job, made_up_dir, tmp_path, max_bytes
):
    num_files = 10 * spark.sparkContext.defaultParallelism
    read_table(spark, made_up_dir, "raw_messages").repartition(num_files).write.parquet(
        f"{tmp_path}/feed"
    )
    valid_count = sum(not message["fault"] for message in naive.messages(made_up_dir))
    job, drained = new_job(), Event()
    detection.count_saturation(
        job,
        read_folder_stream(
            spark, f"{tmp_path}/feed", SCHEMAS["raw_messages"], max_bytes
        ),
    )

    def stop_when_drained():
        if job.read(detection.RESULTS).dropna().count() == valid_count:
            drained.set()

    job.after_commit.append(stop_when_drained)
    assert run_until(job, drained)
    assert (job.last_batch(line_log.ANSWERS) > 0) == bool(max_bytes)
    assert (
        len(read_output_lines(f"{job.output}/answers/shelf=saturated-pixels"))
        == valid_count
    )


def test_current_table_is_readable_at_bounded_cost_while_job_runs(
    new_feed, new_job, made_up_dir, monkeypatch
):
    monkeypatch.setattr(change_log, "SNAPSHOT_BATCHES", 2)
    feed = new_feed("tile_batches", 4)
    job = new_job()
    tile_counts = []
    layers.track_completion(job, feed.stream())
    with job.running():
        while feed.deliver():
            job.catch_up()
            tile_counts.append(
                sum(row.tiles for row in layers.completion_table(new_job()).collect())
            )
    assert tile_counts == sorted(set(tile_counts)) and tile_counts[-1] == len(
        naive.frames(made_up_dir)
    )
    assert (
        change_log.read_changes(job, "layer_totals").count()
        == layers.completion_table(job).count()
    )


def test_live_job_publishes_at_checkpoint_interval(new_feed, new_job, made_up_dir):
    feed = new_feed("result_posts", 1)
    job = new_job()
    published = Event()
    monitors.track_throughput(job, feed.stream())
    job.on_close.append(
        lambda: monitors.throughput_table(job).isEmpty() or published.set()
    )
    feed.deliver()
    assert run_until(job, published, checkpoint_interval_s=1)
    assert_matches_sql(
        monitors.throughput_table(job), monitors_sql.MINUTE_THROUGHPUT_SQL, made_up_dir
    )


def test_out_of_order_input_fails_job_unless_allowed(spark, new_job, tmp_path):
    def ingest_and_get_windows(*arrival_ids):
        rows = [
            {"arrival_id": n, "print_id": "p", "batch_id": n, "tile_id": 0, "layer": n}
            for n in arrival_ids
        ]
        made_up.write_rows(
            tmp_path / f"tiles/{len(rows)}.parquet", "tile_batches", rows
        )
        job = new_job()
        layers.slide_windows(
            job, read_folder_stream(spark, f"{tmp_path}/tiles", SCHEMAS["tile_batches"])
        )
        job.drain()
        return {
            tuple(row.arrival_ids) for row in job.read(layers.WINDOWS_OUTPUT).collect()
        }

    (tmp_path / "tiles").mkdir()
    assert ingest_and_get_windows(5, 6) == set()
    with pytest.raises(StreamingQueryException, match="came after 6"):
        ingest_and_get_windows(2)
    with session_defaults(spark, {ANY_ORDER_SETTING: "true"}):
        assert ingest_and_get_windows() == {(2, 5, 6)}


def test_late_arriving_post_within_deadline_clears_overdue_batch(
    spark, new_job, tmp_path
):
    ids = {"bench_id": "run", "print_id": "p", "tile_id": 0, "layer": 0, "query_no": 0}
    job = new_job()
    for table in SERVER_LOG_TABLES:
        (tmp_path / table).mkdir()
    streams = (
        read_folder_stream(spark, f"{tmp_path}/{table}", SCHEMAS[table])
        for table in SERVER_LOG_TABLES
    )
    monitors.track_deadlines(job, *streams)

    def ingest_and_get_overdue(table, rows, now=None):
        made_up.write_rows(tmp_path / table / "rows.parquet", table, rows)
        job.drain()
        return sorted(
            row.batch_id for row in monitors.overdue_table(job, now).collect()
        )

    dispatches = [
        {**ids, "batch_id": batch, "sent_at": made_up.at(100 * batch)}
        for batch in range(3)
    ]
    assert ingest_and_get_overdue(
        "batch_dispatches", dispatches, now=made_up.at(200)
    ) == [0, 1]
    timestamps = [made_up.at(60), made_up.at(160.000001)]
    posts = [
        {**ids, "post_id": batch, "batch_id": batch, "received_at": ts}
        for batch, ts in enumerate(timestamps)
    ]
    assert ingest_and_get_overdue("result_posts", posts) == [1, 2]


def expected_replay_rows(data_dir, pacing):
    prints = defaultdict(dict)
    for row in read_stored_rows(data_dir, "tile_batches"):
        prints[row["print_id"]][row["arrival_id"]] = (
            None if row["raster"] is None else len(row["raster"])
        )
    return [
        {
            "arrival_id": arrival_id,
            "print_id": print_id,
            "position": position,
            "pixels": pixels,
        }
        | {
            "burst": position // pacing.burst_size,
            "due_s": position // pacing.burst_size * pacing.interval_s,
        }
        for print_id in prints.keys() - {None}
        for position, (arrival_id, pixels) in enumerate(
            sorted(prints[print_id].items())[: pacing.limit]
        )
    ]


def test_replay_sends_each_print_in_bursts(spark, data_dir):
    expected = expected_replay_rows(data_dir, Pacing(16, 15, 500))
    assert_same_rows(
        rows_of(replay.paced_replay_job(spark, data_dir)), expected, "arrival_id"
    )


def test_replay_respects_interval_and_limit(spark, new_job, made_up_dir, tmp_path):
    job = new_job()
    pacing = Pacing(burst_size=2, interval_s=1, limit=5)
    start_time = time.time()
    replay.replay_prints(
        job, read_table(spark, made_up_dir, "tile_batches"), f"{tmp_path}/feed", pacing
    )
    assert_same_rows(
        rows_of(job.read(replay.RECEIVED)),
        expected_replay_rows(made_up_dir, pacing),
        "arrival_id",
    )

    received_df = job.read(replay.RECEIVED).select(
        F.unix_millis("_metadata.file_modification_time") / 1000, "burst"
    )
    assert all(ts >= start_time + burst for ts, burst in received_df.collect())


def test_bursts_are_delivered_in_order_on_schedule(spark, new_job, tmp_path):
    job = new_job()
    feed = Feed(spark.range(3), "id", f"{tmp_path}/feed")
    deliveries = []
    job.after_commit.append(
        lambda: deliveries.append(
            (time.time(), sorted(tmp_path.glob("feed/inbox/*/*")))
        )
    )
    start_time = job.replay(feed, interval_s=1)
    assert [burst.name for burst in deliveries[-1][1]] == ["0", "1", "2"]
    assert all(ts >= start_time + len(bursts) - 1 for ts, bursts in deliveries[1:])


def test_measured_runs_are_added_to_history(spark, made_up_dir, tmp_path):
    run = measured_run.MeasuredRun(spark, str(tmp_path), "trial")
    run.start(
        read_table(spark, made_up_dir, "raw_messages"),
        Pacing(burst_size=40, interval_s=0, limit=80),
    )
    batch_count = sum(row.batches for row in run.end().collect())
    run.end()
    (entry,) = measured_run.open_run_history(spark, str(tmp_path)).read().collect()
    assert (entry.run_id, entry.run_name, entry.batches) == (
        run.run_id,
        "trial",
        batch_count,
    )
    assert entry.created_at <= entry.started_at <= entry.ended_at


def test_kafka_stream_reads_all_partitions_from_earliest_offset(spark):
    rows = [
        ("tiles", partition, offset, made_up.START_TIME, b"x")
        for offset in (0, 2**62)
        for partition in (0, 200)
    ]

    # Mock the session to stub out the Kafka connector and return records as a broker would.
    mock_session = Mock(**{"sparkContext.defaultParallelism": 8})
    connector = mock_session.readStream.format
    connector.return_value.options.return_value.load.return_value = (
        spark.createDataFrame(rows, RECORD_SCHEMA)
    )
    messages_df = read_kafka_stream(
        mock_session, "broker:9092", "tiles", max_bytes=5_000_000
    )
    connector.assert_called_once_with("kafka")
    assert connector.return_value.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "tiles",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 10,
        "minPartitions": 8,
    }
    assert (
        messages_df.drop("partition").dtypes
        == spark.createDataFrame([], SCHEMAS["raw_messages"]).dtypes
    )
    assert messages_df.select("partition", "message_id").collect() == [
        row[1:3] for row in rows
    ]
