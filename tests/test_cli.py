"""Tests that the CLI passes its paths and settings to the jobs."""

import inspect
import json

import pytest
from pyspark.sql import functions as F

from layerwatch import cli
from layerwatch.plans.results import ResultStore
from layerwatch.plans.results_sql import CURRENT_ANSWERS_SQL
from layerwatch.settings import Detection, Pacing
from layerwatch.sinks.snapshots import read_published
from layerwatch.sources.tables import read_table, table_path
from layerwatch.streaming.measured_run import open_run_history
from layerwatch.streaming.monitors_sql import MINUTE_THROUGHPUT_SQL
from layerwatch.streaming.retirement import PrintDetector
from tests.support import naive, wire
from tests.support.comparing import (
    assert_matches_sql,
    assert_same_rows,
    select_fields,
    rows_of,
    run_sql,
)
from tests.support.live import list_part_files, read_output_lines


@pytest.mark.parametrize("command", [*cli.BATCH_JOBS, *cli.STREAM_JOBS])
def test_command_arguments_match_job_signature(command):
    job, *arg_names = {**cli.BATCH_JOBS, **cli.STREAM_JOBS}[command]
    inputs = [name for name in arg_names if name in cli.INPUT_TABLES]
    inspect.signature(job).bind(
        *inputs, "output", **{name: None for name in arg_names if name not in inputs}
    )
    assert command in cli.build_parser().format_help()


def test_report_rerun_with_new_settings_overwrites_output(spark, made_up_dir, tmp_path):
    command = [
        "report",
        "--tiles",
        table_path(made_up_dir, "tile_batches"),
        "--output",
        str(tmp_path),
    ]
    min_deviations = []
    for options in ([], ["--threshold", "12000", "--radius", "2"]):
        cli.main(command + options)
        min_deviations += (
            read_published(spark, str(tmp_path))
            .agg(F.min(F.array_min("top_points.deviation")))
            .first()
        )
    assert 6000 < min_deviations[0] < 12000 < min_deviations[1]


def test_streaming_job_runs_once_over_input_directory(spark, made_up_dir, tmp_path):
    read_table(spark, made_up_dir, "raw_messages").write.parquet(f"{tmp_path}/feed")
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("feed", "output", "checkpoint")
    ]
    cli.main(
        [
            "detect",
            *path_args,
            "--window-key=tile",
            "--saturation-limit=60000",
            "--once",
        ]
    )
    actual = (
        spark.read.json(f"{tmp_path}/output/answers/shelf=results")
        .select("message_id", "saturated")
        .collect()
    )
    expected = naive.live_windows(made_up_dir, ("tile_id",), 60000)
    assert sorted(actual) == [
        (window["message_id"], window["saturated"]) for window in expected
    ]


def test_detector_writes_multiple_micro_batches_to_one_rolling_file(
    spark, made_up_dir, tmp_path
):
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("feed", "output", "checkpoint")
    ]
    for split_df in read_table(spark, made_up_dir, "raw_messages").randomSplit(
        [0.5, 0.5], seed=1
    ):
        split_df.write.mode("append").parquet(f"{tmp_path}/feed")
        cli.main(["saturation", *path_args, "--max-idle-s=600", "--once"])
    (part_file,) = list_part_files(tmp_path / "output/files/saturated-pixels")
    assert part_file.name == "part-0000000000.csv"
    assert (
        read_output_lines(part_file.parent)
        == read_output_lines(tmp_path / "output/answers/shelf=saturated-pixels")
        != []
    )


def test_print_detector_matches_standard_detector_without_end_markers(
    spark, made_up_dir, tmp_path
):
    read_table(spark, made_up_dir, "raw_messages").write.parquet(f"{tmp_path}/feed")
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("feed", "output", "checkpoint")
    ]
    cli.main(["detect-prints", *path_args, "--parallelism=3", "--once"])
    results_df = (
        PrintDetector(spark, f"{tmp_path}/output", f"{tmp_path}/checkpoint")
        .results()
        .dropna()
    )
    expected = [
        select_fields(window, "message_id", "seq_id", "centroids")
        for window in naive.live_windows(made_up_dir)
    ]
    assert_same_rows(rows_of(results_df.select(*expected[0])), expected, "message_id")


def test_counters_command_prints_collector_counters(
    spark, made_up_dir, tmp_path, capsys
):
    (lines_df := read_table(spark, made_up_dir, "channel_messages")).write.parquet(
        f"{tmp_path}/lines"
    )
    expected_count = lines_df.filter(
        "msg_type = 'message' AND channel = 'centroids'"
    ).count()
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("lines", "output", "checkpoint")
    ]
    cli.main(["collect", *path_args, "--channels=centroids", "--until", "heard=1"])
    cli.main(["counters", path_args[1]])
    assert json.loads(capsys.readouterr().out)["heard"] == expected_count


def test_monitor_publishes_current_table_after_draining(spark, made_up_dir, tmp_path):
    read_table(spark, made_up_dir, "result_posts").write.parquet(f"{tmp_path}/posts")
    cli.main(
        [
            "throughput",
            *(
                f"--{name}={tmp_path}/{name}"
                for name in ("posts", "output", "checkpoint")
            ),
            "--once",
        ]
    )
    assert_matches_sql(
        read_published(spark, f"{tmp_path}/output/current"),
        MINUTE_THROUGHPUT_SQL,
        made_up_dir,
    )


def test_merged_posts_can_be_fetched_from_result_store(
    spark, made_up_dir, tmp_path, capsysbinary
):
    cli.main(
        [
            "merge-posts",
            f"--posts={table_path(made_up_dir, 'result_posts')}",
            f"--output={tmp_path}",
            "--compact",
        ]
    )
    assert_matches_sql(
        ResultStore(spark, str(tmp_path)).current(), CURRENT_ANSWERS_SQL, made_up_dir
    )

    expected = run_sql(
        f"FROM ({CURRENT_ANSWERS_SQL}) WHERE batch_id > 0", made_up_dir
    ).to_pylist()[0]
    cli.main(
        [
            "fetch",
            f"--store={tmp_path}",
            str(expected["query_no"]),
            expected["bench_id"],
            str(expected["batch_id"]),
        ]
    )
    assert (
        wire.unpack(capsysbinary.readouterr().out)["centroids"] == expected["centroids"]
    )
    with pytest.raises(SystemExit, match="not found"):
        cli.main(["fetch", f"--store={tmp_path}", "0", "no such run", "1"])


def test_replay_stops_at_limit(spark, made_up_dir, tmp_path):
    tiles_path = table_path(made_up_dir, "tile_batches")
    cli.main(
        [
            "replay-rows",
            f"--tiles={tiles_path}",
            f"--output={tmp_path}",
            "--burst-size=2",
            "--limit=3",
            "--no-wait",
        ]
    )
    received_df = (
        spark.read.parquet(f"{tmp_path}/received")
        .select("position", "burst", "due_s")
        .distinct()
    )
    assert sorted(received_df.collect()) == [(0, 0, 0), (1, 0, 0), (2, 1, 2)]


def test_detect_command_consumes_replay_output(spark, made_up_dir, tmp_path):
    tiles_path = table_path(made_up_dir, "tile_batches")
    cli.main(
        [
            "replay",
            f"--tiles={tiles_path}",
            f"--output={tmp_path}",
            "--burst-size=4",
            "--limit=9",
            "--no-wait",
        ]
    )
    records = sorted(
        spark.read.option("recursiveFileLookup", True)
        .parquet(f"{tmp_path}/feed/inbox")
        .collect()
    )
    assert [record[:3] for record in records] == [
        ("raw-batch", 0, offset) for offset in range(len(records))
    ]

    path_args = [
        f"--{name}={tmp_path}/detector/{name}" for name in ("output", "checkpoint")
    ]
    cli.main(["detect", f"--feed=replay:{tmp_path}/feed", *path_args, "--once"])
    expected = naive.build_feed_windows(
        {**naive.decode_message(record.value), "message_id": record.offset}
        for record in records
    )
    actual_df = spark.read.json(
        f"{tmp_path}/detector/output/answers/shelf=results"
    ).select("message_id", "seq_id")
    assert expected and sorted(actual_df.collect()) == [
        (window["message_id"], window["seq_id"]) for window in expected
    ]


def test_run_command_prints_metrics_and_records_history(
    spark, made_up_dir, tmp_path, capsys
):
    feed_path = table_path(made_up_dir, "raw_messages")
    cli.main(
        [
            "run",
            f"--feed={feed_path}",
            f"--output={tmp_path}",
            "--name=trial",
            "--burst-size=100",
            "--interval=0.5",
        ]
    )
    assert "latency_p99" in capsys.readouterr().out
    (entry,) = open_run_history(spark, str(tmp_path)).read().collect()
    batch_keys = {
        (message["print_id"], message["batch_id"])
        for message in naive.read_well_formed_messages(made_up_dir)
    }
    assert (entry.run_name, entry.batches) == ("trial", len(batch_keys))
    assert entry.created_at <= entry.started_at <= entry.ended_at


def test_query_command_runs_job_by_name(spark, made_up_dir, tmp_path):
    cli.main(
        ["query", "layer_windows", "--tables", made_up_dir, "--output", str(tmp_path)]
    )
    assert read_published(spark, str(tmp_path)).count() == len(
        naive.frames(made_up_dir)
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (Detection, {"radius": 0}),
        (Detection, {"empty_limit": 70000}),
        (Pacing, {"burst_size": 0}),
        (Pacing, {"limit": -1}),
    ],
)
def test_rejects_invalid_settings(kind, values):
    with pytest.raises(ValueError):
        kind(**values)
