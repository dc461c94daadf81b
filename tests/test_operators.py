"""Tests that operators which split large keys match their reference implementations, regardless of block boundaries."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from layerwatch.operators import sequences
from layerwatch.operators.components import find_layered_components
from layerwatch.operators.deviations import with_deviation_map, with_outliers
from layerwatch.operators.frames import FRAME_KEY, frames
from layerwatch.operators.graphs import find_connected_components
from layerwatch.operators.neighbourhoods import compute_neighbour_means
from layerwatch.operators.partitioning import split_by_range, spread
from layerwatch.operators.pixels import explode_pixels
from layerwatch.operators.quantiles import quantile, with_ranks
from layerwatch.operators.sites import cluster_sites
from layerwatch.operators.windows import build_archive_windows
from layerwatch.plans import plate
from layerwatch.settings import Detection
from layerwatch.sources.tables import read_table
from tests.support import made_up, naive
from tests.support.comparing import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def readings(spark):
    """Return skewed data: a hot key with dense ranges and long gaps, a sparse key and a single-row key."""
    rng = random.Random(3)
    steps = {
        "hot": rng.sample(range(-60, 300), 250) + [900, 2000, 2001],
        "sparse": range(-500, 2000, 170),
        "one": [7],
    }
    rows = [
        (key, step, rng.choice([None, *range(-5, 40)]))
        for key in steps
        for step in steps[key]
    ]
    return (
        spark.createDataFrame(rows, "key string, step int, value int")
        .repartition(3)
        .cache()
    )


@pytest.mark.parametrize(
    ("span", "extent"), [(8, 2001), (64, 2001), (64, 70), (4096, 2001)]
)
def test_predecessors_match_lag(readings, span, extent):
    key_window = Window.partitionBy("key").orderBy("step")
    expected = readings.withColumns(
        {
            f"value_{offset}": F.lag("value", offset).over(key_window)
            for offset in (1, 2)
        }
    )
    actual = sequences.with_predecessors(
        readings, ["key"], "step", ["value"], 2, extent, span
    )
    assert_same_rows(rows_of(actual), rows_of(expected), "key", "step")


@pytest.mark.parametrize("span", [1, 16, 4096])
def test_window_aggregates_match_native_window_functions(readings, span):
    aggs = {agg_fn.__name__: (agg_fn, "value") for agg_fn in (F.sum, F.min, F.max)}
    preceding = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = readings.withColumns(
        {
            name: agg_fn(column).over(preceding)
            for name, (agg_fn, column) in aggs.items()
        }
    )
    expected = expected.fillna({"sum": 0}).withColumn(
        "all", F.sum("value").over(Window.partitionBy("key"))
    )
    actual = sequences.with_window_aggregates(
        readings, ["key"], ["step"], aggs, {"all": (F.sum, "value")}, span
    )
    assert_same_rows(rows_of(actual), rows_of(expected), "key", "step")


def test_global_row_number_is_consecutive_across_range_partitions(spark, readings):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = rows_of(
            sequences.with_global_row_number(readings, ["key", "step"], "position")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows.sort(key=lambda row: (row["key"], row["step"]))
    assert [row["position"] for row in rows] == list(range(1, len(rows) + 1))


def test_quantiles_interpolate_between_ranks(readings):
    probabilities = [0, 0.37, 0.5, 0.99, 1]
    counts_df = (
        readings.dropna().groupBy("key", "value").agg(F.count("*").alias("occurrences"))
    )
    ranked_df = with_ranks(counts_df, ["key"], ["value"], span=4)
    actual = ranked_df.groupBy("key").agg(
        F.array(*(quantile(F.col("value"), p) for p in probabilities))
    )
    rows = rows_of(readings.dropna())
    for key, quantiles in actual.collect():
        assert quantiles == pytest.approx(
            np.quantile(
                [row["value"] for row in rows if row["key"] == key], probabilities
            )
        )


@pytest.mark.parametrize("loads", [1, 2, 5])
def test_split_by_range_includes_every_row_exactly_once(readings, loads):
    splits = [rows_of(split_df) for split_df in split_by_range(readings, "step", loads)]
    assert len(splits) == loads and all(splits)
    assert_same_rows(
        [row for split in splits for row in split], rows_of(readings), "key", "step"
    )


@pytest.mark.parametrize("slab_layers", [4, 128])
def test_components_are_merged_across_slabs(spark, slab_layers):
    rng = random.Random(5)
    edges = [
        (
            print_id,
            (layer << 31) + index,
            ((layer - 1) << 31) + (index if rng.random() < 0.9 else rng.randrange(6)),
        )
        for print_id in "ab"
        for layer in range(-20, 45)
        for index in [*range(6), rng.randrange(6)]
        if rng.random() < 0.93
    ]
    roots = {
        (print_id, node): node for print_id, *endpoints in edges for node in endpoints
    }
    while unmerged := [
        (print_id, a, b)
        for print_id, a, b in edges
        if roots[print_id, a] != roots[print_id, b]
    ]:
        for print_id, a, b in unmerged:
            roots[print_id, a] = roots[print_id, b] = min(
                roots[print_id, a], roots[print_id, b]
            )

    actual = find_layered_components(
        spark.createDataFrame(edges, "print_id string, node long, other long"),
        45,
        slab_layers,
    )
    assert sorted(map(tuple, actual.collect())) == sorted(
        (*key, root) for key, root in roots.items()
    )


@pytest.mark.parametrize(
    ("settings", "patch_side"),
    [(Detection(), 64), (Detection(radius=9.5, min_points=3), 15)],
)
def test_patch_partitioned_clustering_matches_reference_dbscan(
    spark, settings, patch_side
):
    rng, rows, expected = random.Random(8), [], []
    for layer, num_points in enumerate((150, 300, 900)):
        points = sorted(
            {
                (rng.randrange(-100, 200), rng.randrange(-150, 150))
                for _ in range(num_points)
            }
        )
        labels, _ = naive.dbscan(points, settings.radius, settings.min_points)
        rows += [("p", layer, *point) for point in points]
        expected += [
            ("p", layer, *point, label)
            for point, label in zip(points, labels)
            if label is not None
        ]
    sites_df = spark.createDataFrame(rows, "print_id string, layer int, x int, y int")
    assert sorted(cluster_sites(sites_df, settings, patch_side).collect()) == expected


def test_connected_components_use_min_node_for_chains_hubs_and_cycles(spark):
    nodes = random.Random(5).sample(range(-(2**62), 2**62 - 1), 700)
    chain = nodes[:100]
    hub = nodes[100:690]
    clique = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *((node, max(hub)) for node in hub * 2),
        *product(clique, clique),
        (0, 0),
    ]
    actual = find_connected_components(
        spark.createDataFrame(edges, "node long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, min(component))
        for component in (chain, hub, clique)
        for node in sorted(component)[1:]
    )


def test_plate_jobs_handle_dense_and_sparse_plates_in_one_table(spark, tmp_path):
    def make_square(print_id, layer, side):
        points = [
            {"x": x, "y": y, "deviation": 7000.0}
            for x in range(side)
            for y in range(side)
        ]
        return {
            "print_id": print_id,
            "tile_id": 12,
            "layers": [layer],
            "points": points,
        }

    rows = [
        make_square("crowded", 0, 270),
        make_square("crowded", 1, 3),
        make_square("plain", 0, 3),
        make_square("plain", 1, 3),
    ]
    data_dir = made_up.write_tables(
        tmp_path, point_lists=rows, tile_layout=made_up.TILE_LAYOUT
    )

    def run_job(job, *columns):
        return sorted(job(spark, data_dir).select("print_id", *columns).collect())

    expected_clusters = [
        ("crowded", 1, 9),
        ("crowded", 134.5, 72900),
        ("plain", 1, 9),
        ("plain", 1, 9),
    ]
    assert run_job(plate.plate_clusters, "x", "points") == expected_clusters
    assert run_job(plate.defect_volumes, "points") == [
        ("crowded", 72909),
        ("plain", 18),
    ]
    assert run_job(plate.defect_tracks, "origin_layer") == [
        ("crowded", 0),
        ("crowded", 1),
        ("plain", 0),
        ("plain", 0),
    ]


@pytest.mark.parametrize("splits_per_core", [0, 3])
def test_spread_repartitions_only_scans_with_too_few_splits(spark, splits_per_core):
    cores = spark.sparkContext.defaultParallelism
    df = spread(spark.range(30 * cores, numPartitions=splits_per_core * cores or 1))
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert partition_sizes == ([10] * 3 * cores if splits_per_core else [30] * cores)


def test_spread_repartitions_single_file_stream_across_all_cores(
    spark, new_job, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    job = new_job()
    spark.range(30 * cores, numPartitions=1).write.parquet(f"{tmp_path}/feed")
    stream_df = spread(spark.readStream.schema("id bigint").parquet(f"{tmp_path}/feed"))
    job.write_table("dealt", stream_df.withColumn("task", F.spark_partition_id()))
    job.drain()
    assert [
        row["count"] for row in job.read("dealt").groupBy("task").count().collect()
    ] == [30] * cores


def test_deviation_equal_to_threshold_is_not_an_outlier(spark, tmp_path):
    tile = {
        "print_id": "p",
        "batch_id": 0,
        "tile_id": 0,
        "height": 9,
        "width": 9,
        "captured_at": made_up.START_TIME,
    }
    rows = [
        {**tile, "arrival_id": layer, "layer": layer, "raster": [10000] * 81}
        for layer in range(3)
    ]
    # The centre pixel raises the 19-cell near-neighbour mean by exactly 1000, for itself and 12 surrounding pixels.
    rows[2]["raster"][40] += 19 * 1000
    windows_df = build_archive_windows(
        read_table(
            spark, made_up.write_tables(tmp_path, tile_batches=rows), "tile_batches"
        )
    )
    actual = [
        with_outliers(windows_df, Detection(threshold=threshold)).first().points
        for threshold in (1000, 999.999)
    ]
    assert [len(points) for points in actual] == [0, 13]


def test_relational_and_array_deviation_implementations_match(spark, made_up_dir):
    tiles_df = read_table(spark, made_up_dir, "tile_batches")
    maps_df = with_deviation_map(build_archive_windows(tiles_df)).withColumnRenamed(
        "deviations", "raster"
    )
    dense_df = explode_pixels(maps_df, *FRAME_KEY).withColumnRenamed(
        "temp", "deviation"
    )
    relational_df = compute_neighbour_means(
        explode_pixels(frames(tiles_df), *FRAME_KEY)
    ).join(maps_df, list(FRAME_KEY), "semi")
    assert_same_rows(
        rows_of(relational_df.select(*dense_df.columns)),
        rows_of(dense_df),
        *FRAME_KEY,
        "x",
        "y",
    )
