"""Peak task memory does not scale with input size. All images and lines here are synthetic."""

import tracemalloc
import weakref
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from layerwatch.functions.lines import SATURATION
from layerwatch.kernels.envelope import pack
from layerwatch.kernels.pixels import pack_pixels
from layerwatch.kernels.stencil import masked_deviations
from layerwatch.kernels.tiff import write_tiff
from layerwatch.operators import mosaics, neighbourhoods
from layerwatch.plans.archive import stitch_layers
from layerwatch.plans.outliers import outlier_rule_agreement, seamless_outliers
from layerwatch.plans.quality import part_quality_report
from layerwatch.session import set_active_session
from layerwatch.settings import Detection
from layerwatch.sources.feed import Feed
from layerwatch.sources.tables import read_table
from layerwatch.streaming.collectors import (
    advance_run,
    collect_results,
    read_released_results,
)
from layerwatch.streaming.detection import saturation_stream_job
from layerwatch.streaming.ingest import ingest_tiles_job
from layerwatch.streaming.job import StreamJob
from layerwatch.streaming.measured_run import end_to_end_run_job
from layerwatch.streaming.publishing import publish_answers, read_published_lines
from layerwatch.streaming.replay import replay_detection_job
from layerwatch.streaming.state import fold_by_key
from tests.support import made_up

MB = 2**20
SIDE, TILES, LAYERS = 250, 16, 6
FRAMES = TILES * LAYERS
WINDOWS = TILES * (LAYERS - 2)
TILE_LAYOUT = [
    {"tile_id": tile, "grid_row": tile // 4, "grid_col": tile % 4}
    for tile in range(TILES)
]


def write_print(data_dir, side, tiles, layers):
    """Write a print with a uniform melt temperature as both an archive table and a message feed."""
    image = np.full((side, side), 30000, np.int32)
    archive = []
    messages = []
    for index, (layer, tile) in enumerate(product(range(layers), tiles)):
        ids = {"print_id": "even", "batch_id": index, "tile_id": tile, "layer": layer}
        timestamp = made_up.at(index)
        pixels = {"height": side, "width": side, "raster": image.ravel()}
        archive.append({"arrival_id": index, "captured_at": timestamp, **ids, **pixels})
        messages.append(
            {
                "message_id": index,
                "sent_at": timestamp,
                "payload": pack({**ids, "tif": write_tiff(image)}),
            }
        )
    return made_up.write_tables(
        data_dir, tile_batches=archive, raw_messages=messages, tile_layout=TILE_LAYOUT
    )


@pytest.fixture(scope="module")
def large_print(tmp_path_factory):
    """Write 12 MB of messages and 24 MB of rasters, in files small enough that each is read by a single task."""
    return write_print(tmp_path_factory.mktemp("large"), SIDE, range(TILES), LAYERS)


@pytest.fixture
def plain(spark):
    """Yield a Spark session without the library's recommended settings."""
    yield spark.newSession()
    set_active_session(spark)


@pytest.fixture
def in_one_task(plain, tmp_path):
    """Return a function that streams a DataFrame through a single-partition job in one micro-batch."""

    def run(build_job, df):
        feed = Feed(
            df.withColumn("burst", F.lit(0)),
            "burst",
            f"{tmp_path}/feed",
            lambda burst_df: burst_df.drop("burst"),
        )
        job = StreamJob(
            plain, f"{tmp_path}/output", f"{tmp_path}/checkpoint", parallelism=1
        )
        build_job(job, feed.stream())
        job.take(feed)
        return job

    return run


@pytest.fixture
def largest(spark, tmp_path, monkeypatch):
    """Return a function giving the size in bytes of the largest batch ``received`` or ``returned`` by mapInArrow."""
    dataframe_cls = type(spark.range(0))
    original = dataframe_cls.mapInArrow

    def record_batch_sizes(batches, direction):
        for batch in batches:
            with open(tmp_path / direction, "a") as sizes_file:
                sizes_file.write(f"{batch.nbytes}\n")
            yield batch

    def patched_map_in_arrow(df, func, schema):
        return original(
            df,
            lambda batches: record_batch_sizes(
                func(record_batch_sizes(batches, "received")), "returned"
            ),
            schema,
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)
    return lambda direction: max(map(int, (tmp_path / direction).read_text().split()))


def test_state_of_processed_keys_does_not_accumulate_in_worker(plain, in_one_task):
    num_keys, seen_keys = 80, []

    def update_state(key, rows, state):
        seen_keys.append(key)
        tracemalloc.start()
        allocated_bytes, _ = tracemalloc.get_traced_memory()
        if len(seen_keys) == num_keys:
            tracemalloc.stop()
        return (bytes(MB),), [(allocated_bytes,)]

    def build_job(job, df):
        job.write_table(
            "held",
            fold_by_key(df, ["id"], update_state, "pixels binary", "held bigint"),
        )

    actual = in_one_task(build_job, plain.range(num_keys)).read("held").collect()
    assert sorted(row.id for row in actual) == list(range(num_keys))
    assert max(row.held for row in actual) < 25 * MB


def test_publishing_decodes_messages_in_bounded_batches(
    plain, large_print, in_one_task, largest
):
    job = in_one_task(publish_answers, read_table(plain, large_print, "raw_messages"))
    assert read_published_lines(job).count() == FRAMES + 2 * WINDOWS
    assert largest("received") < 3 * MB and largest("returned") < 1.5 * MB


def test_replay_encodes_and_detects_in_bounded_batches(plain, large_print, largest):
    results = replay_detection_job(plain, large_print).collect()
    assert (
        len(results) == FRAMES
        and sum(row.centroids == [] for row in results) == WINDOWS
    )
    assert largest("received") < 3 * MB and largest("returned") < 1.5 * MB


def test_stored_feed_is_read_in_batches_bounded_by_bytes(plain, large_print, largest):
    assert [
        row.saturated for row in saturation_stream_job(plain, large_print).collect()
    ] == [0] * FRAMES
    assert largest("received") < 3 * MB and largest("returned") < 1.5 * MB


def test_end_to_end_run_processes_large_burst_in_bounded_batches(
    plain, large_print, largest
):
    (report,) = end_to_end_run_job(plain, large_print).collect()
    assert (report.batches, report.missing) == (FRAMES, FRAMES - WINDOWS)
    assert largest("received") < 3 * MB and largest("returned") < 1.5 * MB


def test_outlier_rule_agreement_packs_images_in_bounded_batches(
    plain, large_print, largest
):
    (report,) = outlier_rule_agreement(plain, large_print).collect()
    assert (report.both_rules, report.masked_only) == (0, 0)
    assert largest("returned") < 1.5 * MB


def test_partition_size_stays_bounded_as_readings_grow(plain, monkeypatch):
    monkeypatch.setattr(neighbourhoods, "TASK_READINGS", 1000)
    cell_exprs = [
        "id DIV 192 AS tile_id",
        "int(id DIV 64 % 3) AS layer",
        "int(id DIV 8 % 8) AS x",
        "int(id % 8) AS y",
    ]
    readings_df = plain.range(192 * 200).selectExpr(
        "string(id DIV 1920) AS print_id", *cell_exprs, "30000 AS temp"
    )
    means_df = neighbourhoods.compute_neighbour_means(readings_df)
    partition_sizes = [
        row["count"]
        for row in means_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 64 * 200 and max(partition_sizes) <= 1000


def test_quality_report_processes_frames_in_bounded_batches(
    plain, large_print, largest
):
    assert [
        row.pixels for row in part_quality_report(plain, large_print).collect()
    ] == [FRAMES * SIDE**2]
    assert largest("received") < 3 * MB and largest("returned") < 1.5 * MB


def test_sparse_plates_are_stitched_in_batches_bounded_by_output_size(
    plain, tmp_path, largest
):
    corner_tiles_dir = write_print(tmp_path, side=50, tiles=(0, 15), layers=60)
    plate_sizes_df = stitch_layers(plain, corner_tiles_dir).select(
        F.size("raster"), F.size(F.array_compact("raster"))
    )
    assert plate_sizes_df.collect() == [(16 * 50**2, 2 * 50**2)] * 60
    assert largest("returned") < 1.5 * MB


def test_released_lines_of_many_runs_do_not_accumulate_in_worker(
    plain, in_one_task, tmp_path, monkeypatch
):
    original = GroupedData.applyInPandasWithState
    num_runs = 80

    def patched_apply_with_state(grouped_data, func, *args):
        output_refs = []

        def track_outputs(key, pdf_iter, state):
            for pdf in func(key, pdf_iter, state):
                if "lines" in pdf:
                    output_refs.append(weakref.ref(pdf))
                yield pdf
            with open(tmp_path / "waiting", "a") as counts_file:
                counts_file.write(f"{sum(ref() is not None for ref in output_refs)}\n")

        return original(grouped_data, track_outputs, *args)

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", patched_apply_with_state)
    base_row = {
        "received_at": made_up.START_TIME,
        "msg_type": "message",
        "channel": SATURATION.name,
    }
    lines = [
        {
            **base_row,
            "line_id": run,
            "bench_id": str(run),
            "line": f"0,{'p' * 250_000},0,0",
        }
        for run in range(num_runs)
    ]
    messages_df = read_table(
        plain,
        made_up.write_tables(tmp_path, channel_messages=lines),
        "channel_messages",
    )
    job = in_one_task(
        lambda job, df: collect_results(job, df, [SATURATION]), messages_df
    )
    assert read_released_results(job, SATURATION).count() == num_runs
    assert max(map(int, (tmp_path / "waiting").read_text().split())) < num_runs / 3


def test_long_run_peak_memory_stays_close_to_input_and_output_size():
    line_ids = np.arange(1_000_000)
    # Each group of three lines arrives in reverse order, so the third line releases the whole group.
    columns = {
        "line_id": line_ids,
        "place": line_ids + 2 - 2 * (line_ids % 3),
        "at": 10 * line_ids,
    }
    packed_pdf = pd.DataFrame(
        {name: np.split(values, 100)[::-1] for name, values in columns.items()}
    )
    tracemalloc.start()
    (next_position, buffered), rows = advance_run(
        ("endless", SATURATION.name), packed_pdf, None
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.hstack(rows).T.tolist() == [
        [start + 2, start, 3, 0, 20] for start in range(0, 999_999, 3)
    ]
    assert (next_position, np.frombuffer(buffered, np.int64).tolist()) == (
        999_999,
        [1_000_001, 1_000_002, 9_999_990],
    )
    assert peak_bytes < 70 * MB


def test_single_key_output_is_emitted_in_bounded_batches(
    plain, in_one_task, tmp_path, monkeypatch
):
    original = GroupedData.applyInPandasWithState
    num_rows = 40

    def patched_apply_with_state(grouped_data, func, *args):
        def track_outputs(key, pdf_iter, state):
            output_refs = []
            for pdf in func(key, pdf_iter, state):
                output_refs.append((weakref.ref(pdf), pdf["number"].count()))
                with open(tmp_path / "waiting", "a") as counts_file:
                    counts_file.write(
                        f"{sum(size for ref, size in output_refs if ref() is not None)}\n"
                    )
                yield pdf

        return original(grouped_data, track_outputs, *args)

    def update_state(key, rows, state):
        return (num_rows,), [(i, bytes(MB)) for i in range(num_rows)]

    def build_job(job, df):
        job.write_table(
            "sent",
            fold_by_key(
                df, ["id"], update_state, "sent int", "number int, pixels binary"
            ),
        )

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", patched_apply_with_state)
    output_df = (
        in_one_task(build_job, plain.range(1))
        .read("sent")
        .select("number", F.length("pixels"))
    )
    assert sorted(output_df.collect()) == [(i, MB) for i in range(num_rows)]
    assert max(map(int, (tmp_path / "waiting").read_text().split())) < num_rows / 3


def test_tiles_are_ingested_in_bounded_batches(plain, large_print, largest):
    assert (
        ingest_tiles_job(plain, large_print).select(F.size("raster")).collect()
        == [(SIDE**2,)] * FRAMES
    )
    # A decoded raster is twice the size of its message.
    assert largest("received") < 3 * MB and largest("returned") < 2.5 * MB


def test_duplicate_payloads_are_ingested_in_bounded_batches_despite_dictionary_encoding(
    plain, tmp_path, largest
):
    image = write_tiff(np.full((SIDE, SIDE), 30000))
    payload = pack(
        {"print_id": "resent", "batch_id": 0, "tile_id": 0, "layer": 0, "tif": image}
    )
    messages = [
        {"message_id": i, "sent_at": made_up.at(i), "payload": payload}
        for i in range(200)
    ]
    tiles_df = ingest_tiles_job(
        plain, made_up.write_tables(tmp_path, raw_messages=messages)
    )
    assert sorted(tiles_df.select("message_id", F.size("raster")).collect()) == [
        (n, SIDE**2) for n in range(200)
    ]
    assert largest("returned") < 4 * MB


def test_outliers_across_tile_boundaries_are_detected_in_bounded_batches(
    plain, large_print, largest
):
    assert seamless_outliers(plain, large_print).collect() == []
    assert largest("returned") < 1.5 * MB


def test_chunked_mosaic_outliers_match_full_image_with_bounded_memory():
    is_powder = np.random.default_rng(1).random((3, 4 * SIDE, 4 * SIDE)) < 0.01
    plate = np.where(is_powder, 1000, 60000).astype(np.uint16)
    tile_stacks = []
    for tile in TILE_LAYOUT:
        stack = plate.reshape(3, 4, SIDE, 4, SIDE)[
            :, tile["grid_row"], :, tile["grid_col"]
        ]
        tile_stacks.append({**tile, "images": list(map(pack_pixels, stack))})
    tracemalloc.start()
    outliers = mosaics._find_mosaic_outliers(tile_stacks, SIDE, SIDE, Detection())
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    deviations = masked_deviations(plate, Detection())
    expected = [
        (x // SIDE * 4 + y // SIDE, x % SIDE, y % SIDE, deviations[x, y])
        for x, y in np.argwhere(deviations > Detection.threshold)
    ]
    assert expected and [
        tuple(point.values()) for point in outliers.to_pylist()
    ] == sorted(expected)
    assert peak_bytes < 6 * plate.nbytes
