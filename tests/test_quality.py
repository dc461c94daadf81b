"""Tests for solid part detection and the accuracy curve against per-pixel reference implementations."""

import math
import random
from collections import defaultdict
from itertools import pairwise

import pytest

from layerwatch.operators.solids import find_solid_parts
from layerwatch.plans import quality
from layerwatch.sources.tables import read_table
from tests.support import made_up, naive
from tests.support.comparing import is_close, read_stored_rows


def flood_fill_parts(data_dir):
    frames = naive.frames(data_dir)
    layout = read_stored_rows(data_dir, "tile_layout")
    position_by_tile = {
        row["tile_id"]: (row["grid_row"], row["grid_col"]) for row in layout
    }
    tile_by_position = {pos: tile_id for tile_id, pos in position_by_tile.items()}
    vertical_neighbours = defaultdict(list)
    for lower, upper in pairwise(sorted(frames)):
        if lower[:2] == upper[:2]:
            vertical_neighbours[lower].append(upper)
            vertical_neighbours[upper].append(lower)
    shapes = {key: (frame["height"], frame["width"]) for key, frame in frames.items()}
    solid_pixels = {
        (key, *divmod(index, frame["width"])): value
        for key, frame in frames.items()
        for index, value in enumerate(frame["raster"])
        if value >= 5000
    }

    def iter_neighbours(key, x, y):
        yield from ((other_key, x, y) for other_key in vertical_neighbours[key])
        (print_id, tile_id, layer), (height, width) = key, shapes[key]
        for u, v in ((x - 1, y), (x + 1, y), (x, y - 1), (x, y + 1)):
            if 0 <= u < height and 0 <= v < width:
                yield key, u, v
            elif tile_id in position_by_tile:
                adjacent_tile = tile_by_position.get(
                    (
                        position_by_tile[tile_id][0] + u // height,
                        position_by_tile[tile_id][1] + v // width,
                    )
                )
                yield (print_id, adjacent_tile, layer), u % height, v % width

    while solid_pixels:
        part = [solid_pixels.popitem()]
        for pixel, _ in part:
            for neighbour in iter_neighbours(*pixel):
                if (
                    neighbour in solid_pixels
                    and shapes[neighbour[0]] == shapes[pixel[0]]
                ):
                    part.append((neighbour, solid_pixels.pop(neighbour)))
        coords = [
            (print_id, layer, tile_id, x, y)
            for ((print_id, tile_id, layer), x, y), _ in part
        ]
        values = [value for _, value in part]
        yield [
            *min(coords),
            max(coords)[1],
            len(part),
            sum(v > 65000 for v in values),
            sum(values) / len(part),
        ]


def test_parts_match_flood_fill(spark, data_dir):
    actual = sorted(map(list, quality.part_quality_report(spark, data_dir).collect()))
    assert is_close(actual, sorted(flood_fill_parts(data_dir)))


@pytest.mark.parametrize("slab_links", [2**20, 1], ids=["usual_slabs", "single_layers"])
def test_irregular_parts_are_merged_across_tiles_gaps_and_slabs(
    spark, tmp_path, monkeypatch, slab_links
):
    monkeypatch.setattr("layerwatch.operators.solids.SLAB_LINKS", slab_links)
    rng = random.Random(4)
    tile_layers = [
        (tile_id, layer)
        for tile_id in (0, 1, 4, 5, 99)
        for layer in range(-9, 30)
        if rng.random() < 0.7
    ]
    rows = [
        {
            "arrival_id": arrival_id,
            "print_id": "p",
            "batch_id": 0,
            "tile_id": tile_id,
            "layer": layer,
        }
        | dict(zip(("height", "width"), (4, 3) if rng.random() < 0.05 else (3, 4)))
        | {
            "raster": rng.choices([4999, 5000, 65001], [6, 3, 1], k=12),
            "captured_at": made_up.START_TIME,
        }
        for arrival_id, (tile_id, layer) in enumerate(tile_layers)
    ]
    data_dir = made_up.write_tables(
        tmp_path, tile_batches=rows, tile_layout=made_up.TILE_LAYOUT
    )
    tables = (
        read_table(spark, data_dir, name) for name in ("tile_batches", "tile_layout")
    )
    assert is_close(
        sorted(map(list, find_solid_parts(*tables, slab_layers=2).collect())),
        sorted(flood_fill_parts(data_dir)),
    )


def test_accuracy_curve_counts_labelled_windows_at_or_above_each_threshold(
    spark, made_up_dir
):
    inspections = sorted(
        read_stored_rows(made_up_dir, "tile_inspections"),
        key=lambda row: row["inspection_id"],
    )
    labels = {
        (r["print_id"], r["tile_id"], r["layer"]): r["porous"]
        for r in inspections
        if r["porous"] is not None
    }
    frames = sorted(naive.frames(made_up_dir).items())
    scored_windows = []
    for window in zip(frames, frames[1:], frames[2:]):
        top_key, width = window[-1][0], window[-1][1]["width"]
        if (
            top_key in labels
            and len(
                {(key[:2], frame["height"], frame["width"]) for key, frame in window}
            )
            == 1
        ):
            stack = [list(zip(*[iter(frame["raster"])] * width)) for _, frame in window]
            if deviations := naive.compute_masked_deviations(stack):
                scored_windows.append(
                    (math.floor(max(deviations.values())), labels[top_key])
                )

    expected = []
    num_porous = sum(label for _, label in scored_windows)
    for threshold in sorted({score for score, _ in scored_windows}):
        flagged = [label for score, label in scored_windows if score >= threshold]
        true_positives = sum(flagged)
        expected.append(
            [
                threshold,
                true_positives,
                len(flagged) - true_positives,
                true_positives / len(flagged),
                true_positives / num_porous,
            ]
        )
    actual = sorted(
        map(list, quality.detector_accuracy_curve(spark, made_up_dir).collect())
    )
    assert expected and is_close(actual, expected)
