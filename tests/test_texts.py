"""Test that result lines, payloads and report files round-trip and that malformed input is rejected."""

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from layerwatch.functions.durations import parse_duration_nanos, format_duration
from layerwatch.plans import channels, clusters, rankings, runs
from layerwatch.sinks.snapshots import read_published
from layerwatch.sources.tables import read_table
from layerwatch.streaming import subscribers
from tests.support import naive
from tests.support.comparing import (
    assert_same_rows,
    select_fields,
    rows_of,
    read_stored_rows,
)


def parse_strict_json(text):
    """Parse standard JSON, returning None if the text is invalid or uses NaN or Infinity literals."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None


def whole(value, bits=64):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def number(value):
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def parse_nanos(text):
    units = {
        "h": 3600 * 10**9,
        "m": 60 * 10**9,
        "s": 10**9,
        "ms": 10**6,
        "µs": 10**3,
        "ns": 1,
    }
    groups = (
        re.findall("([0-9]+)(h|ms|m|s|µs|ns)", text) if isinstance(text, str) else []
    )
    used_units = [unit for _, unit in groups]
    if (
        groups
        and "".join(map("".join, groups)) == text
        and used_units == [unit for unit in units if unit in used_units]
    ):
        return whole(sum(int(amount) * units[unit] for amount, unit in groups))
    return None


def test_rank_lines_in_display_and_channel_formats(spark, data_dir):
    actual = {
        row["list_id"]: row for row in rows_of(rankings.rank_lines(spark, data_dir))
    }
    point_lists = read_stored_rows(data_dir, "point_lists")
    assert len(actual) == len(point_lists)
    for row in point_lists:
        ranked = [(-2, -2, -2)] * 5
        if naive.is_valid_point_list(row["points"]):
            sorted_points = sorted(row["points"], key=lambda point: -point["deviation"])
            ranked = (
                [tuple(point.values()) for point in sorted_points] + [(-1, -1, -1)] * 5
            )[:5]
        prefix = "{batch_id},{print_id},{tile_id},".format(**row)
        lines = actual[row["list_id"]]

        display_fields = (
            f"({x},{y}),{Decimal(d).quantize(Decimal('0.01'), ROUND_HALF_UP)}"
            for x, y, d in ranked
        )
        assert lines["display_line"] == prefix + ",".join(display_fields)
        assert lines["channel_line"].startswith(prefix)
        fields = lines["channel_line"].removeprefix(prefix).split(",")
        assert list(zip(fields[::2], map(np.float32, fields[1::2]))) == [
            (f"({x};{y})", d) for x, y, d in ranked
        ]


def test_centroid_lines_round_trip(spark, data_dir):
    expected = []
    for row in read_stored_rows(data_dir, "point_lists"):
        centroids = [{"x": -1, "y": -1, "count": -1}]
        if naive.is_valid_point_list(row["points"]):
            centroids = naive.centroids(
                [(point["x"], point["y"]) for point in row["points"]]
            )
        fields = {
            "seq_id": row["batch_id"],
            "saturated": row["saturated_count"],
            "centroids": centroids,
        }
        expected.append(
            {**select_fields(row, "list_id", "print_id", "tile_id"), **fields}
        )

    actual = rows_of(clusters.centroid_lines(spark, data_dir))
    for row in actual:
        prefix = "{seq_id},{print_id},{tile_id},{0},".format(
            "" if row["saturated"] is None else row["saturated"], **row
        )
        assert row["line"].startswith(prefix)
        assert json.loads(row.pop("line").removeprefix(prefix)) == row["centroids"]
    assert_same_rows(actual, expected, "list_id")


def read_valid_centroid_lines(data_dir):
    """Yield the IDs and parsed body of each centroid line whose fields and JSON are all valid."""
    for row in read_stored_rows(data_dir, "channel_messages"):
        fields = (row["line"] or "").split(",", 4)
        if (row["msg_type"], row["channel"], len(fields)) != (
            "message",
            "centroids",
            5,
        ):
            continue
        entries = parse_strict_json(fields[4])
        if not isinstance(entries, list) or not all(
            isinstance(entry, dict) for entry in entries
        ):
            continue
        centroids = [
            {
                "x": number(entry.get("x")),
                "y": number(entry.get("y")),
                "count": whole(entry.get("count"), 32),
            }
            for entry in entries
        ]
        is_numeric = all(
            re.fullmatch(" *[+-]?[0-9]{1,18} *", fields[index]) for index in (0, 2, 3)
        )
        if is_numeric and all(None not in centroid.values() for centroid in centroids):
            body = {
                "batch_id": int(fields[0]),
                "print_id": fields[1],
                "tile_id": int(fields[2]),
            }
            yield select_fields(row, "line_id", "bench_id"), {
                **body,
                "saturated": int(fields[3]),
                "centroids": centroids,
            }


def test_only_valid_centroid_lines_are_forwarded(spark, data_dir):
    lines = read_valid_centroid_lines(data_dir)
    expected = [
        {**ids, "query_no": 0, **body, "payload": {**body, "query": 0}}
        for ids, body in lines
    ]
    actual = rows_of(subscribers.forward_result_payloads(spark, data_dir))
    assert_same_rows(
        [{**row, "payload": json.loads(row["payload"])} for row in actual],
        expected,
        "line_id",
    )


def test_centroid_lines_explode_to_one_row_per_centroid(spark, data_dir):
    expected = [
        {
            **ids,
            "seq_id": body["batch_id"],
            **select_fields(body, "print_id", "tile_id", "saturated"),
            "centroid_no": n,
            **entry,
        }
        for ids, body in read_valid_centroid_lines(data_dir)
        for n, entry in enumerate(body["centroids"])
    ]
    assert_same_rows(
        rows_of(channels.parse_centroid_lines(spark, data_dir)),
        expected,
        "line_id",
        "centroid_no",
    )


def test_report_metrics_are_parsed_independently(spark, data_dir):
    expected = []
    for file in read_stored_rows(data_dir, "report_files"):
        report = parse_strict_json(file["report_text"])
        for key, entry in (
            report if report and isinstance(report, dict) else {"": None}
        ).items():
            entry = entry if isinstance(entry, dict) else {}
            row = {
                "file_path": file["file_path"],
                "query_key": key,
                "throughput": number(entry.get("throughput")),
            }
            row |= {
                "batches": whole(entry.get("count")),
                "missing": whole(entry.get("missing")),
            }
            expected.append(
                row
                | {
                    f"{name}_ns": parse_nanos(entry.get(f"latency_{name}"))
                    for name in runs.LATENCY_METRICS
                }
            )
    assert_same_rows(
        rows_of(runs.parse_run_reports(spark, data_dir)),
        expected,
        "file_path",
        "query_key",
    )


def test_report_metrics_round_trip(spark, made_up_dir, tmp_path):
    tables = (
        read_table(spark, made_up_dir, name)
        for name in ("batch_dispatches", "result_posts", "bench_runs")
    )
    metrics = rows_of(runs.write_run_reports(*tables, str(tmp_path)))
    documents = [
        json.loads(row.value)
        for row in read_published(spark, f"{tmp_path}/json", "text").collect()
    ]
    files = [
        (document["bench_id"], json.dumps(document["report"])) for document in documents
    ]
    parsed = rows_of(
        runs.parse_report_metrics(
            spark.createDataFrame(files, "file_path string, report_text string")
        )
    )

    parsed_by_key = {(row["file_path"], int(row["query_key"])): row for row in parsed}
    assert len(parsed) == len(metrics)
    for row in metrics:
        actual = parsed_by_key[row["bench_id"], row["query_no"]]
        assert select_fields(
            actual, "batches", "missing", "throughput"
        ) == select_fields(row, "batches", "missing", "throughput")
        for name in runs.LATENCY_METRICS:
            seconds = row[f"latency_{name}"]
            assert (
                actual[f"{name}_ns"] is None
                if seconds is None
                else abs(actual[f"{name}_ns"] - seconds * 1e9) <= 501
            )


def test_duration_strings_round_trip(spark):
    cases = {
        0: "0s",
        7: "7µs",
        62_030_007: "1m2s30ms7µs",
        100 * 3_600_000_000: "100h",
        None: None,
    }
    micros_df = spark.createDataFrame([(value,) for value in cases], "micros long")
    formatted_col = format_duration(F.col("micros"))
    result_df = micros_df.select(
        "micros", formatted_col, parse_duration_nanos(formatted_col)
    )
    assert result_df.collect() == [
        (value, text, value and value * 1000) for value, text in cases.items()
    ]
