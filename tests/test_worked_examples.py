"""Small hand-computed test cases covering each job's tie-breaking or boundary conditions."""

import pytest

from layerwatch.plans import (
    archive,
    channels,
    histories,
    outliers,
    plate,
    results,
    runs,
)
from layerwatch.streaming import closing
from tests.support import made_up
from tests.support.made_up import at

# Tiles 0 and 1 are horizontally adjacent, and tile 5 is below tile 1.
TILE_LAYOUT = [
    {"tile_id": tile, "grid_row": tile // 4, "grid_col": tile % 4} for tile in range(16)
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on tables given as lists of dicts and returns the sorted rows."""

    def run_job(job, **tables):
        return sorted(
            job(
                spark, made_up.write_tables(tmp_path, tile_layout=TILE_LAYOUT, **tables)
            ).collect()
        )

    return run_job


def frames(*images):
    """Build archive rows in arrival order from (print_id, tile_id, layer, image) tuples."""
    return [
        {
            "arrival_id": arrival_id,
            "print_id": print_id,
            "batch_id": 0,
            "tile_id": tile,
            "layer": layer,
        }
        | {
            "height": len(image),
            "width": len(image[0]),
            "raster": sum(image, []),
            "captured_at": at(arrival_id),
        }
        for arrival_id, (print_id, tile, layer, image) in enumerate(images)
    ]


def points(print_id, layer, coords, tile=0):
    return {
        "print_id": print_id,
        "tile_id": tile,
        "layers": [layer],
        "points": [{"x": x, "y": y} for x, y in coords],
    }


def make_cross_points(x, y):
    return [(x, y), (x - 1, y), (x + 1, y), (x, y - 1), (x, y + 1)]


def dispatches(bench_id, count):
    ids = {"bench_id": bench_id, "print_id": "p", "tile_id": 0}
    return [
        {**ids, "batch_id": batch, "layer": batch, "sent_at": at(10 * batch)}
        for batch in range(count)
    ]


def posts(*entries):
    """Build result posts in arrival order from (bench_id, batch_id, received time in seconds) tuples."""
    return [
        {
            "post_id": post_id,
            "bench_id": bench_id,
            "query_no": 0,
            "batch_id": batch,
            "received_at": seconds and at(seconds),
        }
        for post_id, (bench_id, batch, seconds) in enumerate(entries)
    ]


def test_neighbourhoods_cross_tile_boundary_only_when_window_layers_match(run):
    # In a row of four pixels, the first has 1 of 6 near neighbours and 2 of 3 outer neighbours across the tile boundary,
    # so its deviation is half the step. The second has 3 of 8 and 3 of 4, so its deviation is 3/8 of the step.
    steps = {"above": 16008, "equal": 16000, "apart": 30000}
    images = [
        (
            print_id,
            tile,
            layer - (print_id == "apart" and tile == 1 and layer == 1),
            [[20000 + tile * step] * 2],
        )
        for print_id, step in steps.items()
        for tile in (0, 1)
        for layer in (1, 2, 3)
    ]
    actual = run(outliers.seamless_outliers, tile_batches=frames(*images))
    assert [(row.print_id, row.tile_id, row.y, row.deviation) for row in actual] == [
        ("above", 0, 0, 8004),
        ("above", 0, 1, 6003),
        ("above", 1, 0, 6003),
        ("above", 1, 1, 8004),
        ("equal", 0, 0, 8000),
        ("equal", 1, 1, 8000),
    ]


def test_track_links_to_previous_layer_within_twenty_pixels_and_breaks_ties_by_lowest_number(
    run,
):
    point_lists = [
        points("p", 0, make_cross_points(100, 80) + make_cross_points(100, 120)),
        points("p", 1, make_cross_points(100, 100)),
        points("p", 2, make_cross_points(100, 121)),
        points("p", 4, make_cross_points(100, 121)),
    ]
    actual = run(plate.defect_tracks, point_lists=point_lists)
    assert [
        (row.layer, row.parent_no, row.origin_layer, row.origin_no) for row in actual
    ] == [
        (0, None, 0, 0),
        (0, None, 0, 1),
        (1, 0, 0, 0),
        (2, None, 2, 0),
        (4, None, 4, 0),
    ]


def test_volume_requires_five_distinct_points_linked_within_twenty_pixels_and_one_layer(
    run,
):
    chain = [(0, 450), (0, 470), (0, 490), (0, 490)]
    upper_layers = {
        "linked": (1, [(12, 6), (12, 26)]),
        "far": (1, [(13, 6), (13, 26)]),
        "high": (2, [(12, 6), (12, 26)]),
    }
    point_lists = [
        row
        for name, upper in upper_layers.items()
        for row in (points(name, 0, chain), points(name, *upper, tile=1))
    ]
    point_lists += [points("four", 0, chain), points("four", 1, [(0, 490)])]
    assert run(plate.defect_volumes, point_lists=point_lists) == [
        ("linked", 0, 0, 450, 1, 5, 24 / 5, 2442 / 5)
    ]


def test_stitched_layer_pads_grid_cells_to_largest_frame_size(run):
    tiles = frames(
        ("p", 1, 0, [[1, 2]]),
        ("p", 6, 0, [[3], [4]]),
        ("p", 1, 0, [[8, 8]]),
        ("p", 99, 0, [[9] * 5]),
    )
    raster = [
        1,
        2,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        3,
        None,
        None,
        None,
        4,
        None,
    ]
    assert run(archive.stitch_layers, tile_batches=tiles) == [
        ("p", 0, 2, 0, 1, 4, 4, raster)
    ]


def test_late_tile_detection_ignores_invalid_and_duplicate_rows(run):
    arrivals = [(9, None), (5, 1), (3, 1), (3, 2), (1, 1), (6, 1)]
    tiles = frames(*(("p", 0, layer, [[value]]) for layer, value in arrivals))
    expected = [("p", 0, 1, 4, 2, 4, -2_000_000), ("p", 0, 3, 2, 1, 2, -1_000_000)]
    assert run(histories.late_tiles, tile_batches=tiles) == expected


def test_backlog_starts_at_first_sequence_id_without_valid_line(run):
    messages = [
        ("centroids", f"{seq_id},p,0,0,[]") for seq_id in (31, 32, 36, 33, 35, 36)
    ]
    messages += [("centroids", "34,p,x,0,[]")]
    messages += [("saturated-pixels", f"{seq_id},p,0,0") for seq_id in (-1, -1, 1)] + [
        ("Saturated-Pixels", "0,p,0,0")
    ]
    rows = [
        {
            "line_id": n,
            "bench_id": "run",
            "received_at": at(n),
            "msg_type": "message",
            "channel": channel,
            "line": line,
        }
        for n, (channel, line) in enumerate(messages)
    ]
    actual = run(channels.release_backlog, channel_messages=rows)
    assert [
        (*row[1:5], row.oldest_held_at.timestamp(), row.below_start) for row in actual
    ] == [
        ("centroids", 34, 2, 2, at(2).timestamp(), 1),
        ("saturated-pixels", 0, 0, 1, at(9).timestamp(), 1),
    ]


def test_run_report_uses_earliest_post_at_or_after_dispatch(run):
    received_times = [
        (0, 9),
        (0, 4),
        (1, 10),
        (2, 19),
        (2, 30),
        (3, 29),
        (3, None),
        (7, 99),
    ]
    post_rows = posts(*(("run", batch, seconds) for batch, seconds in received_times))
    (report,) = run(
        runs.run_report,
        batch_dispatches=dispatches("run", 4) * 2,
        result_posts=post_rows,
        bench_runs=[],
    )
    assert report[1:] == pytest.approx((0, 4, 1, 3 / 30, 14 / 3, 0, 10, 4 + 0.98 * 6))


def test_run_closes_on_last_distinct_result_and_ignores_later_posts(run):
    dispatch_rows = (
        dispatches("closes", 4) + dispatches("open", 4) * 2 + dispatches("trivial", 2)
    )
    post_rows = posts(
        *[
            ("closes", 2, 29),
            ("closes", 9, 99),
            ("closes", 2, 23),
            ("open", 0, 5),
            ("open", 0, 7),
            ("trivial", 0, 1),
        ],
        *[("closes", 3, None), ("closes", 2, 21), ("closes", 1, 90)],
    )
    assert run(
        closing.run_closing_job, batch_dispatches=dispatch_rows, result_posts=post_rows
    ) == [
        ("closes", 2, 2, True, 6, 2, 3, 3),
        ("open", 2, 1, False, None, 0, 5, 5),
        ("trivial", 0, 0, True, None, 1, None, None),
    ]


def test_centroid_comparison_ignores_order_but_not_duplicates(run):
    a = {"x": 1.0, "y": 2.0, "count": 5}
    b = {"x": 2.0, "y": 1.0, "count": 5}
    entries = [("r", 0, [a]), ("r", 0, [a, b]), ("r", 0, [None]), ("s", 0, [b, a])]
    entries += [("r", 1, [a, a]), ("s", 1, [a]), ("r", 2, []), ("r", 2, [])]
    bodies = [
        {
            "body": {
                "print_id": "p",
                "tile_id": 0,
                "saturated": 7,
                "centroids": centroids,
            }
        }
        for *_, centroids in entries
    ]
    rows = [
        post | body
        for post, body in zip(
            posts(*((bench_id, batch, 1) for bench_id, batch, _ in entries)), bodies
        )
    ]
    actual = run(results.result_consistency, result_posts=rows)
    assert actual == [("p", 0, 2, 7, 7, 1, True), ("p", 1, 2, 7, 7, 2, False)]
