"""Compare the binary feed jobs with reference implementations of decoding and detection."""

import json
from collections import defaultdict
from itertools import count

from layerwatch.plans import defects, messages
from layerwatch.sinks.snapshots import read_published
from layerwatch.sources.tables import read_table
from layerwatch.streaming import detection, ingest, measured_run, publishing, replay
from tests.support import made_up, naive, wire
from tests.support.comparing import (
    assert_same_rows,
    select_fields,
    rows_of,
    read_stored_rows,
)

ID_COLUMNS = ("message_id", "print_id", "batch_id", "tile_id", "layer")
TOP_FRAME_COLUMNS = ("message_id", "seq_id", "print_id", "tile_id")


def test_decodes_envelopes(spark, data_dir):
    expected = [
        {**select_fields(message, *ID_COLUMNS, "tif"), "decoded": "tif" in message}
        for message in naive.messages(data_dir)
    ]
    assert_same_rows(
        rows_of(messages.decode_messages(spark, data_dir)), expected, "message_id"
    )


def test_quarantines_invalid_messages_with_reason(spark, data_dir):
    passthrough_columns = ("message_id", "sent_at", "print_id")
    expected = [
        {
            **select_fields(m, *passthrough_columns),
            "reason": m["fault"],
            "payload_bytes": len(m["payload"] or b""),
        }
        for m in naive.messages(data_dir)
        if m["fault"]
    ]
    assert_same_rows(
        rows_of(messages.message_quarantine(spark, data_dir)), expected, "message_id"
    )


def test_export_masks_readable_images_and_passes_through_unreadable_ones(
    spark, data_dir
):
    expected = []
    for message in naive.read_well_formed_messages(data_dir):
        row = {
            **select_fields(
                message, *ID_COLUMNS, "tif", "saturated_count", "masked_sum"
            ),
            "readable": False,
        }
        if image := message["image"]:
            masked = [
                [value if 5000 <= value <= 65000 else 0 for value in pixel_row]
                for pixel_row in image
            ]
            row |= {
                "readable": True,
                "tif": masked,
                "masked_sum": sum(map(sum, masked)),
            }
            row |= {"saturated_count": naive.saturated(image)}
        expected.append(row)
    rows = rows_of(messages.masked_tiff_export(spark, data_dir))
    assert_same_rows(
        [{**row, "tif": wire.read_tiff(row["tif"]) or row["tif"]} for row in rows],
        expected,
        "message_id",
    )


def test_frame_encoding_round_trips(spark, data_dir):
    actual = [
        select_fields(naive.decode_message(row["payload"]), *ID_COLUMNS, "image")
        | {"message_id": row["message_id"], "captured_at": row["sent_at"]}
        for row in rows_of(messages.archive_messages(spark, data_dir))
    ]
    expected = filter(None, map(naive.as_message, naive.frames(data_dir).values()))
    assert_same_rows(
        actual,
        [select_fields(message, *actual[0]) for message in expected],
        "message_id",
    )


def test_detector_runs_on_encoded_archive_with_out_of_range_frames_quarantined(
    spark, made_up_dir, tmp_path
):
    frames = sorted(
        naive.frames(made_up_dir).values(), key=lambda frame: frame["arrival_id"]
    )
    frames[0] = {**frames[0], "batch_id": 2**31}
    archive_df = read_table(
        spark, made_up.write_tables(tmp_path, tile_batches=frames), "tile_batches"
    )
    messages.write_archive_messages(archive_df, f"{tmp_path}/out").write.parquet(
        f"{tmp_path}/raw_messages.parquet"
    )

    reasons = {
        row.arrival_id: row.reason
        for row in read_published(spark, f"{tmp_path}/out/quarantine").collect()
    }
    assert reasons.keys() == {
        frame["arrival_id"] for frame in frames if not naive.as_message(frame)
    }
    assert set(reasons.values()) == {"wide_id", "wide_pixel"}
    windows = naive.build_feed_windows(filter(None, map(naive.as_message, frames)))
    expected = [
        select_fields(window, *TOP_FRAME_COLUMNS, "saturated", "centroids")
        for window in windows
    ]
    assert_same_rows(
        rows_of(detection.defect_stream_job(spark, str(tmp_path))),
        expected,
        "message_id",
    )


def test_streaming_detector_emits_results_for_replayed_tiles(spark, data_dir):
    rows = {
        row["arrival_id"]: row for row in read_stored_rows(data_dir, "tile_batches")
    }
    sent_messages = list(
        filter(None, (naive.as_message(row) for _, row in sorted(rows.items())))
    )
    windows = {
        window["message_id"]: window
        for window in naive.build_feed_windows(sent_messages)
    }
    positions = defaultdict(count)
    expected = [
        select_fields(message, "arrival_id", "print_id", "tile_id")
        | select_fields(
            windows.get(message["arrival_id"], {}), "seq_id", "saturated", "centroids"
        )
        | {"burst": next(positions[message["print_id"]]) // 16}
        for message in sent_messages
    ]
    actual = rows_of(replay.replay_detection_job(spark, data_dir))
    latencies = {row["arrival_id"]: row.pop("latency_s") for row in actual}
    assert_same_rows(actual, expected, "arrival_id")
    assert all(
        0 < seconds < 600 if arrival_id in windows else seconds is None
        for arrival_id, seconds in latencies.items()
    )


def test_ingests_readable_messages_as_tiles(spark, data_dir):
    expected = [
        {
            **select_fields(m, *ID_COLUMNS, "sent_at"),
            "height": len(image),
            "width": len(image[0]),
            "raster": sum(image, []),
        }
        for m in naive.read_well_formed_messages(data_dir)
        if (image := m["image"])
    ]
    assert_same_rows(
        rows_of(ingest.ingest_tiles_job(spark, data_dir)), expected, "message_id"
    )


def test_counts_saturated_pixels_per_message(spark, data_dir):
    expected = []
    for m in naive.read_well_formed_messages(data_dir):
        saturated_count = naive.saturated(m["image"]) if m["image"] else None
        line = (
            f"{m['batch_id']},{m['print_id']},{m['tile_id']},{saturated_count}"
            if m["image"]
            else None
        )
        expected.append(
            {
                **select_fields(m, *TOP_FRAME_COLUMNS),
                "seq_id": m["batch_id"],
                "saturated": saturated_count,
                "line": line,
            }
        )
    assert_same_rows(
        rows_of(detection.saturation_stream_job(spark, data_dir)),
        expected,
        "message_id",
    )


def test_computes_centroids_per_window(spark, data_dir):
    expected = [
        select_fields(window, *TOP_FRAME_COLUMNS, "saturated", "centroids")
        for window in naive.live_windows(data_dir)
    ]
    assert any(row["centroids"] for row in expected)
    assert_same_rows(
        rows_of(detection.defect_stream_job(spark, data_dir)), expected, "message_id"
    )


def test_windows_keyed_by_tile_id_span_prints(spark, data_dir):
    windows = naive.live_windows(data_dir, ("tile_id",), 60000)
    expected = [
        select_fields(window, *TOP_FRAME_COLUMNS, "saturated", "prints", "centroids")
        for window in windows
    ]
    assert_same_rows(
        rows_of(detection.tile_keyed_stream_job(spark, data_dir)),
        expected,
        "message_id",
    )


def test_ranks_top_five_deviations_per_window(spark, data_dir):
    actual = [
        {
            **select_fields(row, *TOP_FRAME_COLUMNS),
            "ranked": [
                (row[f"p{n}_x"], row[f"p{n}_y"], row[f"dp{n}"]) for n in range(1, 6)
            ],
        }
        for row in rows_of(detection.rank_stream_job(spark, data_dir))
    ]
    assert_same_rows(
        actual,
        [
            select_fields(window, *TOP_FRAME_COLUMNS, "ranked")
            for window in naive.live_windows(data_dir)
        ],
        "message_id",
    )


def test_publishes_all_three_channels_across_restart(spark, data_dir):
    expected = [
        {
            **select_fields(m, *TOP_FRAME_COLUMNS),
            "seq_id": m["batch_id"],
            "channel": "saturated-pixels",
            "line": [naive.saturated(m["image"])],
        }
        for m in naive.read_well_formed_messages(data_dir)
        if m["image"]
    ]
    for window in naive.live_windows(data_dir):
        ranks = [
            value
            for x, y, deviation in window["ranked"]
            for value in ([x, y], deviation)
        ]
        lines = {
            "saturated-rank": ranks,
            "centroids": [window["saturated"], window["centroids"]],
        }
        expected += [
            {
                **select_fields(window, *TOP_FRAME_COLUMNS),
                "channel": channel,
                "line": line,
            }
            for channel, line in lines.items()
        ]

    actual = rows_of(publishing.resumable_publish_job(spark, data_dir))
    for row in actual:
        leading_text, _, values = row["line"].partition(
            "{seq_id},{print_id},{tile_id},".format(**row)
        )
        assert leading_text == ""
        row["line"] = json.loads(f"[{values}]".translate(str.maketrans("(;)", "[,]")))
    assert_same_rows(actual, expected, "channel", "message_id")


def test_baseline_emits_result_for_every_readable_message(spark, data_dir):
    histories, expected = defaultdict(list), []
    for message in naive.read_well_formed_messages(data_dir):
        if image := message["image"]:
            history = histories[message["print_id"], message["tile_id"]]
            history.append(image)
            has_full_window = [
                (len(frame), len(frame[0])) for frame in history[-3:]
            ] == [(len(image), len(image[0]))] * 3
            deviations = (
                naive.compute_padded_deviations(history[-3:]) if has_full_window else {}
            )
            outliers = sorted(
                (coords for coords in deviations if deviations[coords] > 6000),
                key=lambda p: p[::-1],
            )
            result = {
                "saturated": naive.saturated(image),
                "centroids": naive.centroids(outliers),
            }
            expected.append({**select_fields(message, *ID_COLUMNS[:-1]), **result})
    assert_same_rows(
        rows_of(defects.padded_defect_job(spark, data_dir)), expected, "message_id"
    )


def test_end_to_end_run_reports_metrics_for_every_print(spark, data_dir):
    sent_batches = defaultdict(set)
    answered_batches = defaultdict(set)
    for message in naive.read_well_formed_messages(data_dir):
        sent_batches[message["print_id"]].add(message["batch_id"])
    for window in naive.live_windows(data_dir):
        answered_batches[window["print_id"]].add(window["seq_id"])

    report = measured_run.end_to_end_run_job(spark, data_dir).collect()
    expected_counts = {
        print_id: (len(batches), len(batches - answered_batches[print_id]))
        for print_id, batches in sent_batches.items()
    }
    assert {
        row.print_id: (row.batches, row.missing) for row in report
    } == expected_counts
    for row in report:
        if answered_batches[row.print_id]:
            assert 0 < row.latency_min <= min(row.latency_mean, row.latency_p99)
            assert max(row.latency_mean, row.latency_p99) <= row.latency_max < 600
            assert (
                0
                < row.throughput * row.latency_max
                <= len(answered_batches[row.print_id]) + 1e-6
            )
        else:
            assert row[3:] == (None,) * 5
