"""Command-line interface: one subcommand per job, taking the job's paths and settings."""

import json
import pkgutil
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from layerwatch.catalog import discover_table_jobs
from layerwatch.functions.lines import CHANNELS
from layerwatch.operators.partitioning import spread
from layerwatch.plans import (
    archive,
    channels,
    defects,
    messages,
    outliers,
    results,
    runs,
)
from layerwatch.session import build_session
from layerwatch.settings import Detection, Pacing, RollingPolicy
from layerwatch.sinks.snapshots import publish
from layerwatch.sources.feed import (
    RECORD_SCHEMA,
    records_to_messages,
    read_folder_stream,
    read_inbox_stream,
    read_kafka_stream,
)
from layerwatch.sources.tables import SCHEMAS, read_as
from layerwatch.streaming import (
    closing,
    collectors,
    detection,
    ingest,
    layers,
    monitors,
    publishing,
    repair,
    replay,
    rolling,
    serving,
    subscribers,
)
from layerwatch.streaming.counters import read_counters
from layerwatch.streaming.job import CHECKPOINT_INTERVAL_S, StreamJob
from layerwatch.streaming.measured_run import MeasuredRun
from layerwatch.streaming.retirement import PrintDetector

KAFKA_SCHEME = "kafka://"
REPLAY_SCHEME = "replay:"

# Maps each input option to the table that defines its schema.
INPUT_TABLES = {
    "feed": "raw_messages",
    "tiles": "tile_batches",
    "lines": "channel_messages",
    "dispatches": "batch_dispatches",
    "posts": "result_posts",
    "requests": "result_requests",
    "runs": "bench_runs",
}

# Settings dataclasses whose fields are all exposed as command-line options.
SETTINGS_CLASSES = {"settings": Detection, "rolling": RollingPolicy}

# Options that are passed to a job as keyword arguments of the same name.
OPTIONS = {
    "shards": {"type": int, "default": 8},
    "window_key": {"choices": detection.WINDOW_KEYS, "default": "print_tile"},
    "echo": {"action": "store_true", "help": "show the lines on the console too"},
    "retire": {
        "action": "store_true",
        "help": "free a print's images at its end record; fixed for a checkpoint",
    },
    "all_answers": {
        "action": "store_true",
        "help": "write the saturation and rank lines too",
    },
    "channels": {
        "choices": [channel.name for channel in CHANNELS],
        "nargs": "+",
        "help": "by default all",
    },
    "store": {
        "required": True,
        "help": "folder of a result store, as merge-posts writes it",
    },
    "parallelism": {
        "type": int,
        "required": True,
        "help": "partitions of the state; may differ at each start",
    },
    "dispatched": {
        "required": True,
        "help": "stored Parquet files with the columns of batch_dispatches",
    },
    "connect": {
        "type": pkgutil.resolve_name,
        "help": "module:function that opens a connection to a broker",
    },
}

# Maps each command to its function and that function's arguments other than the output: inputs, options and settings.
BATCH_JOBS = {
    "report": (defects.write_defect_report, "tiles", "settings"),
    "outlier-lists": (outliers.write_outlier_lists, "tiles", "settings"),
    "baseline": (defects.write_baseline_answers, "feed", "settings"),
    "validate": (archive.write_validated_tiles, "tiles"),
    "shard": (archive.write_shards, "tiles", "shards"),
    "mask-images": (messages.write_masked_images, "feed", "settings"),
    "encode": (messages.write_archive_messages, "tiles"),
    "dead-letters": (messages.write_dead_letters, "feed"),
    "sort-lines": (channels.sort_lines, "lines"),
    "run-reports": (runs.write_run_reports, "dispatches", "posts", "runs"),
    "run-history": (runs.write_run_history, "runs", "dispatches"),
}
STREAM_JOBS = {
    "detect": (
        detection.detect_defects,
        "feed",
        "settings",
        "window_key",
        "echo",
        "rolling",
        "retire",
    ),
    "rank": (detection.rank_deviations, "feed", "settings", "rolling", "retire"),
    "saturation": (detection.count_saturation, "feed", "settings", "rolling"),
    "publish": (publishing.publish_answers, "feed", "settings", "connect", "retire"),
    "ingest": (ingest.ingest_tiles, "feed"),
    "collect": (collectors.collect_results, "lines", "channels"),
    "roll": (rolling.roll_channels, "lines", "rolling"),
    "serve": (serving.serve_results, "requests", "store"),
    "forward": (subscribers.forward_payloads, "lines"),
    "match": (subscribers.match_answers, "lines"),
    "windows": (layers.slide_windows, "tiles"),
    "completion": (layers.track_completion, "tiles", "settings"),
    "alerts": (layers.raise_alerts, "tiles", "settings"),
    "repair": (repair.repair_windows, "tiles", "settings"),
    "progress": (monitors.track_progress, "dispatches", "posts"),
    "throughput": (monitors.track_throughput, "posts"),
    "deadlines": (monitors.track_deadlines, "dispatches", "posts"),
    "close-runs": (closing.close_runs, "posts", "dispatched"),
}
REPLAY_JOBS = {
    "replay": (replay.send_prints, "tiles", "pacing"),
    "replay-rows": (replay.replay_prints, "tiles", "pacing"),
    "replay-detect": (replay.replay_into_detector, "tiles", "pacing", "settings"),
}
# Streaming commands whose results can be updated, and the table each publishes as ``current`` while it runs.
CURRENT_TABLES = {
    "completion": layers.completion_table,
    "repair": repair.window_table,
    "progress": monitors.progress_table,
    "throughput": monitors.throughput_table,
    "deadlines": monitors.overdue_table,
    "close-runs": lambda job: job.read(closing.RUNS),
}
STORES = {
    "merge-tiles": (archive.TileStore, "tiles"),
    "merge-posts": (results.ResultStore, "posts"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's arguments."""
    args = build_parser().parse_args(argv)
    args.run(build_session(f"layerwatch {args.command}"), args)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``run``."""
    parser = ArgumentParser(
        prog="layerwatch", description="Thermal defect monitoring for metal 3D prints."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, job: Callable, *arg_names: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(run=handler, job=job, needs=arg_names)
        subparser.add_argument("--output", required=True, help="folder for the results")
        for arg_name in arg_names:
            _add_arguments(subparser, arg_name)
        return subparser

    for name, spec in BATCH_JOBS.items():
        add_command(name, _run_batch, *spec)
    for name, spec in STORES.items():
        add_command(name, _merge, *spec).add_argument(
            "--compact", action="store_true", help="fold the loads together"
        )
    stream_parsers = [
        add_command(name, _run_stream, *spec) for name, spec in STREAM_JOBS.items()
    ]
    prints_parser = add_command(
        "detect-prints",
        _detect_prints,
        _detect_prints,
        "feed",
        "settings",
        "parallelism",
        "all_answers",
    )
    for stream_parser in (*stream_parsers, prints_parser):
        stream_parser.add_argument(
            "--checkpoint", required=True, help="folder for progress and state"
        )
        stream_parser.add_argument(
            "--interval",
            type=float,
            default=CHECKPOINT_INTERVAL_S,
            help="seconds per state snapshot",
        )
        stream_parser.add_argument(
            "--batch-bytes",
            type=int,
            help="most input per micro-batch; by default 128 MB per core",
        )
        stream_parser.add_argument(
            "--rebalance",
            action="store_true",
            help="share each micro-batch among all cores",
        )
        stream_parser.add_argument(
            "--once", action="store_true", help="process what has arrived, then stop"
        )
        stream_parser.add_argument(
            "--until",
            nargs="+",
            default=[],
            metavar="COUNTER=N",
            help="stop at these counts",
        )
    for name, spec in REPLAY_JOBS.items():
        add_command(name, _run_replay, *spec).add_argument(
            "--no-wait", dest="wait", action="store_false"
        )
    add_command(
        "run", _run_benchmark, MeasuredRun, "feed", "pacing", "settings"
    ).add_argument("--name", default="")

    query_parser = add_command("query", _run_query, _run_query)
    query_parser.add_argument(
        "name", choices=discover_table_jobs(), metavar="NAME", help="one of %(choices)s"
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder with the input tables"
    )
    add_command("counters", _show_counters, _show_counters)
    fetch_parser = subparsers.add_parser(
        "fetch", help=_fetch_result.__doc__, description=_fetch_result.__doc__
    )
    fetch_parser.set_defaults(run=_fetch_result)
    _add_arguments(fetch_parser, "store")
    for name, arg_type in {"query_no": int, "bench_id": str, "batch_id": int}.items():
        fetch_parser.add_argument(name, type=arg_type)
    return parser


def _add_arguments(parser: ArgumentParser, name: str) -> None:
    if name in INPUT_TABLES:
        parser.add_argument(
            f"--{name}",
            required=True,
            help=f"Parquet files with the columns of {INPUT_TABLES[name]}",
        )
    elif name in OPTIONS:
        parser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])
    elif name == "pacing":
        parser.add_argument("--burst-size", type=int, default=Pacing.burst_size)
        parser.add_argument(
            "--interval",
            type=float,
            default=Pacing.interval_s,
            help="seconds between bursts",
        )
        parser.add_argument("--limit", type=int, help="tiles to send in each run")
    else:
        for setting in fields(SETTINGS_CLASSES[name]):
            parser.add_argument(
                f"--{setting.name.replace('_', '-')}",
                type=setting.type,
                default=setting.default,
            )


def _build_job_options(spark: SparkSession, args: Namespace) -> Mapping[str, object]:
    options = {name: getattr(args, name) for name in args.needs if name in OPTIONS}
    if "channels" in options:
        options["channels"] = [
            channel
            for channel in CHANNELS
            if not args.channels or channel.name in args.channels
        ]
    if "store" in options:
        options["store"] = results.ResultStore(spark, args.store)
    if "dispatched" in options:
        options["dispatched"] = read_as(
            spark, args.dispatched, INPUT_TABLES["dispatches"]
        )
    if "pacing" in args.needs:
        options["pacing"] = Pacing(args.burst_size, args.interval, args.limit)
    for name, cls in SETTINGS_CLASSES.items():
        if name in args.needs:
            options[name] = cls(
                **{setting.name: getattr(args, setting.name) for setting in fields(cls)}
            )
    return options


def _read_inputs(
    spark: SparkSession, args: Namespace, reader: Callable = read_as
) -> list[DataFrame]:
    return [
        reader(spark, getattr(args, name), INPUT_TABLES[name])
        for name in args.needs
        if name in INPUT_TABLES
    ]


def _open_stream(
    spark: SparkSession, source: str, table: str, max_bytes: int | None
) -> DataFrame:
    if table == INPUT_TABLES["feed"] and source.startswith(KAFKA_SCHEME):
        servers, _, topic = source.removeprefix(KAFKA_SCHEME).partition("/")
        return read_kafka_stream(spark, servers, topic, max_bytes)
    if table == INPUT_TABLES["feed"] and source.startswith(REPLAY_SCHEME):
        return records_to_messages(
            read_inbox_stream(spark, source.removeprefix(REPLAY_SCHEME), RECORD_SCHEMA)
        )
    return read_folder_stream(spark, source, SCHEMAS[table], max_bytes)


def _run_batch(spark: SparkSession, args: Namespace) -> None:
    args.job(*_read_inputs(spark, args), args.output, **_build_job_options(spark, args))


def _merge(spark: SparkSession, args: Namespace) -> None:
    store = args.job(spark, args.output)
    store.merge(*_read_inputs(spark, args))
    if args.compact:
        store.compact()


def _open_input_streams(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    streams = _read_inputs(
        spark, args, partial(_open_stream, max_bytes=args.batch_bytes)
    )
    return list(map(spread, streams)) if args.rebalance else streams


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    job = StreamJob(spark, args.output, args.checkpoint)
    args.job(job, *_open_input_streams(spark, args), **_build_job_options(spark, args))
    if get_current_table := CURRENT_TABLES.get(args.command):
        job.on_close.append(
            lambda: publish(get_current_table(job), f"{args.output}/current")
        )
    _run_job(job, args)


def _detect_prints(spark: SparkSession, args: Namespace) -> None:
    """Detect defects in consecutive prints, evicting each print's images from state at its end record."""
    options = dict(_build_job_options(spark, args))
    detector = PrintDetector(
        spark, args.output, args.checkpoint, options.pop("all_answers")
    )
    _run_job(detector.job(*_open_input_streams(spark, args), **options), args)


def _run_job(job: StreamJob, args: Namespace) -> None:
    if args.once:
        job.drain()
    else:
        stop_conditions = (condition.rpartition("=") for condition in args.until)
        with suppress(KeyboardInterrupt):
            job.run(
                args.interval,
                until={name: int(count) for name, _, count in stop_conditions},
            )
    job.close()


def _show_counters(spark: SparkSession, args: Namespace) -> None:
    """Print the counters of the streaming job that writes to the output folder."""
    print(json.dumps(read_counters(spark, args.output)))


def _fetch_result(spark: SparkSession, args: Namespace) -> None:
    """Write one stored result to standard output as MessagePack, or fail with 'not found'."""
    payload = results.ResultStore(spark, args.store).fetch(
        args.query_no, args.bench_id, args.batch_id
    )
    if payload is None:
        raise SystemExit("not found")
    sys.stdout.buffer.write(payload)


def _run_replay(spark: SparkSession, args: Namespace) -> None:
    job = StreamJob(spark, args.output, f"{args.output}/checkpoint")
    args.job(
        job,
        *_read_inputs(spark, args),
        f"{args.output}/feed",
        wait=args.wait,
        **_build_job_options(spark, args),
    )


def _run_benchmark(spark: SparkSession, args: Namespace) -> None:
    run = MeasuredRun(spark, args.output, args.name)
    run.start(*_read_inputs(spark, args), **_build_job_options(spark, args))
    run.end().show(truncate=False)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a job by name on a folder of tables and publish its result."""
    publish(discover_table_jobs()[args.name](spark, args.tables), args.output)
