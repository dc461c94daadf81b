"""Tests that synthetic end records evict a print's images from state and that the detector resumes after rescaling."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from layerwatch import cli
from layerwatch.functions.end_records import encode_end_record, parse_end_record
from layerwatch.functions.lines import CENTROID, CHANNELS, RANK
from layerwatch.session import session_defaults
from layerwatch.sources.ranges import build_range_feed
from layerwatch.sources.tables import read_table
from layerwatch.streaming import detection, publishing
from layerwatch.streaming.job import CLUSTER_STATE_STORE_CONF, StreamJob
from layerwatch.streaming.line_log import ANSWERS
from layerwatch.streaming.retirement import PrintDetector
from layerwatch.streaming.state import read_lag_state
from tests.support import naive, wire
from tests.support.comparing import assert_same_rows, select_fields, rows_of
from tests.support.live import delete_last_commit, read_output_lines


def read_messages_with_end_records(spark, data_dir, end_records):
    records_df = spark.createDataFrame(
        sorted(end_records), "message_id bigint, print_id string"
    )
    records_df = records_df.select(
        "message_id",
        F.lit(None).cast("timestamp"),
        encode_end_record(F.col("print_id")),
    )
    return read_table(spark, data_dir, "raw_messages").union(records_df)


def make_feed_with_end_records(spark, data_dir, end_records, num_ranges, feed_dir):
    return build_range_feed(
        read_messages_with_end_records(spark, data_dir, end_records),
        "message_id",
        num_ranges,
        feed_dir,
    )


def test_parse_end_record_accepts_all_string_widths_and_rejects_invalid_payloads(spark):
    rng = random.Random(1)
    print_ids = ["", "gear", "叶轮 /'", "x" * 31, "x" * 32, "y" * 300] * 6
    valid = [
        b"\x81\xacend_of_print" + wire.pack(print_id, rng) for print_id in print_ids
    ]
    invalid = [
        None,
        b"",
        valid[1][:14],
        valid[1][:-1],
        valid[1] + b"\0",
        valid[1][:14] + b"\xa1\xff",
    ]
    invalid += [
        valid[1][:14] + suffix
        for suffix in (b"\x07", b"\xdb\xff\xff\xff\xff", b"\xda\0")
    ]
    payloads_df = spark.createDataFrame(
        [(payload,) for payload in valid + invalid], "payload binary"
    )
    parsed_df = payloads_df.select(
        parse_end_record(F.col("payload")).alias("name")
    ).withColumn("again", encode_end_record(F.col("name")))
    rows = parsed_df.collect()
    assert [row.name for row in rows] == print_ids + [None] * len(invalid)
    assert [wire.unpack(row.again) for row in rows[: len(print_ids)]] == [
        {"end_of_print": print_id} for print_id in print_ids
    ]


@pytest.mark.parametrize(
    "store", [{}, CLUSTER_STATE_STORE_CONF], ids=["in_memory", "on_disk"]
)
def test_end_records_evict_state_and_rescaling_preserves_windows(
    spark, made_up_dir, tmp_path, monkeypatch, store
):
    if store:
        monkeypatch.setattr("layerwatch.streaming.state._WIDENING", 8)
    messages = naive.read_well_formed_messages(made_up_dir)
    rng = random.Random(2)
    end_records = {
        (message["message_id"], message["print_id"])
        for message in rng.sample(messages, 6)
    }
    end_records |= {
        (messages[-1]["message_id"], print_id)
        for print_id in {"unknown", *(m["print_id"] for m in messages)}
    }
    feed = make_feed_with_end_records(
        spark, made_up_dir, end_records, 4, f"{tmp_path}/feed"
    )

    for parallelism in (2, 2, 5, 3):
        detector = PrintDetector(spark, f"{tmp_path}/output", f"{tmp_path}/checkpoint")
        if parallelism == 3:
            detector.job(feed.stream(), 7)
        with session_defaults(spark, store):
            (job := detector.job(feed.stream(), parallelism)).take(feed, share=0.01)
        assert (
            len(list(Path(job.checkpoint).glob("answers/state/0/[0-9]*")))
            == parallelism
        )

        last_message_id = detector.results().agg(F.max("message_id")).first()[0]
        _, _, retained_ids = naive.simulate_retirement(
            messages, end_records, last_message_id
        )
        assert (
            sorted(row.message_id for row in detector.held_images().collect())
            == retained_ids
        )
        assert bool(retained_ids) == bool(feed.pending)
        if parallelism == 5:
            delete_last_commit(job, ANSWERS)
    assert spark.read.format("statestore").load(f"{job.checkpoint}/{ANSWERS}").isEmpty()

    windows, report, _ = naive.simulate_retirement(messages, end_records)
    assert 0 < len(windows) < len(naive.live_windows(made_up_dir))
    assert_same_rows(rows_of(detector.print_report()), report, "print_id")
    actual = rows_of(detector.results().dropna())
    fields = ("message_id", "seq_id", "tile_id", "saturated", "centroids")
    assert_same_rows(
        [select_fields(row, *fields) for row in actual],
        [select_fields(row, *fields) for row in windows],
        "message_id",
    )
    lines = [
        line
        for partition_dir in tmp_path.glob("output/*/answers/shelf=centroids")
        for line in read_output_lines(partition_dir)
    ]
    assert sorted(lines) == sorted(row["line"] for row in actual)


def test_all_channels_match_across_jobs_with_retirement_and_rescaling(
    spark, made_up_dir, tmp_path
):
    def run_command(command, *options):
        job = StreamJob.in_folder(spark, f"{tmp_path}/{command}")
        path_args = (
            "--feed",
            f"{tmp_path}/feed",
            "--output",
            job.output,
            "--checkpoint",
            job.checkpoint,
        )
        cli.main([command, *path_args, "--once", *options])
        return job

    messages = naive.read_well_formed_messages(made_up_dir)
    end_records = {
        (message["message_id"], message["print_id"])
        for message in random.Random(2).sample(messages, 6)
    }
    feed_df = read_messages_with_end_records(spark, made_up_dir, end_records)
    is_early = F.col("message_id") <= sorted(end_records)[2][0]
    for predicate, parallelism in ((is_early, "2"), (~is_early, "3")):
        feed_df.filter(predicate).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        rescaled_job = run_command(
            "detect-prints", "--parallelism", parallelism, "--all-answers"
        )
    publish_job = run_command("publish", "--retire")
    rank_job = run_command("rank", "--retire")

    windows, _, retained_ids = naive.simulate_retirement(messages, end_records)
    for job, query in ((publish_job, publishing.OUTBOX), (rank_job, ANSWERS)):
        state_df = read_lag_state(
            spark, f"{job.checkpoint}/{query}", job.last_batch(query)
        )
        assert sorted(row.message_id for row in state_df.collect()) == retained_ids
    published = publishing.read_published_lines(publish_job).collect()
    centroid_message_ids = sorted(
        row.message_id for row in published if row.channel == CENTROID.name
    )
    assert centroid_message_ids == sorted(window["message_id"] for window in windows)
    for job, channel in (
        (rank_job, RANK),
        *((rescaled_job, channel) for channel in CHANNELS),
    ):
        lines = [
            line
            for partition_dir in Path(job.output).rglob(f"shelf={channel.name}")
            for line in read_output_lines(partition_dir)
        ]
        assert lines and sorted(lines) == sorted(
            row.line for row in published if row.channel == channel.name
        )


def test_retirement_rejects_tile_only_window_key(spark, made_up_dir, new_job):
    messages_df = read_table(spark, made_up_dir, "raw_messages")
    with pytest.raises(ValueError, match="per print and tile"):
        detection.detect_defects(new_job(), messages_df, window_key="tile", retire=True)
