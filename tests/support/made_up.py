"""Small synthetic tables for the tests.

All data is synthetic, including the team tokens and the deliberately corrupted messages, lines and reports.
IDs and layers are distributed so that the data crosses the operators' block boundaries.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from itertools import accumulate, product

import pyarrow as pa
import pyarrow.parquet as pq

from layerwatch.sources.tables import table_path
from tests.support import wire

START_TIME = datetime(2025, 3, 1, 23, 58, tzinfo=timezone.utc)
EDGE_CASE_NAMES = ["gear", "Gear", "", ' 叶轮 "a"/b ', "Düse's=1%"]

_TIMESTAMP = pa.timestamp("us", "UTC")
_INT = pa.int32()
_LONG = pa.int64()
_TEXT = pa.string()
_ID_FIELDS = {"print_id": _TEXT, "batch_id": _LONG, "tile_id": _LONG}
_CENTROIDS_TYPE = pa.list_(
    pa.struct({"x": pa.float64(), "y": pa.float64(), "count": _INT})
)
_TABLE_SCHEMAS = {
    "raw_messages": {
        "message_id": _LONG,
        "sent_at": _TIMESTAMP,
        "payload": pa.binary(),
    },
    "tile_batches": {
        "arrival_id": _LONG,
        **_ID_FIELDS,
        "layer": _INT,
        "height": _INT,
        "width": _INT,
        "raster": pa.list_(_INT),
        "captured_at": _TIMESTAMP,
    },
    "pixel_readings": {**_ID_FIELDS, "layer": _INT, "x": _INT, "y": _INT, "temp": _INT},
    "point_lists": {
        "list_id": _LONG,
        **_ID_FIELDS,
        "layers": pa.list_(_INT),
        "saturated_count": _INT,
        "points": pa.list_(
            pa.struct({"x": _INT, "y": _INT, "deviation": pa.float32()})
        ),
    },
    "tile_inspections": {
        "inspection_id": _LONG,
        "print_id": _TEXT,
        "tile_id": _LONG,
        "layer": _INT,
        "porous": pa.bool_(),
        "inspected_at": _TIMESTAMP,
    },
    "tile_layout": {"tile_id": _LONG, "grid_row": _INT, "grid_col": _INT},
    "bench_runs": {
        "bench_id": _TEXT,
        "apitoken": _TEXT,
        "run_name": _TEXT,
        "is_test": pa.bool_(),
        "queries": pa.list_(_INT),
        "max_batches": _INT,
        "engine": _TEXT,
        "parallelism": _INT,
        "burst_size": _INT,
        "interval_s": _INT,
        "created_at": _TIMESTAMP,
        "started_at": _TIMESTAMP,
        "ended_at": _TIMESTAMP,
    },
    "channel_messages": {
        "line_id": _LONG,
        "bench_id": _TEXT,
        "received_at": _TIMESTAMP,
        "msg_type": _TEXT,
        "channel": _TEXT,
        "line": _TEXT,
    },
    "batch_dispatches": {
        "bench_id": _TEXT,
        "batch_id": _LONG,
        "print_id": _TEXT,
        "tile_id": _LONG,
        "layer": _INT,
        "sent_at": _TIMESTAMP,
    },
    "result_posts": {
        "post_id": _LONG,
        "bench_id": _TEXT,
        "query_no": _INT,
        "batch_id": _LONG,
        "received_at": _TIMESTAMP,
        "body": pa.struct(
            {
                "print_id": _TEXT,
                "tile_id": _LONG,
                "saturated": _INT,
                "centroids": _CENTROIDS_TYPE,
            }
        ),
    },
    "result_requests": {
        "request_id": _LONG,
        "bench_id": _TEXT,
        "query_no": _INT,
        "batch_id": _LONG,
        "requested_at": _TIMESTAMP,
    },
    "report_files": {"file_path": _TEXT, "report_text": _TEXT},
}

TILE_LAYOUT = [
    {"tile_id": tile_id, "grid_row": tile_id % 4, "grid_col": 3 - tile_id // 4}
    for tile_id in range(16)
]


def at(seconds):
    """Return the timestamp ``seconds`` after ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds)


def write_rows(path, table_name, rows):
    """Write dicts to a Parquet file using the table's schema. Missing columns are null."""
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(_TABLE_SCHEMAS[table_name])), path
    )


def write_tables(folder, **tables):
    """Write each list of dicts as a table under ``folder`` and return the folder path."""
    for table_name, rows in tables.items():
        write_rows(table_path(str(folder), table_name), table_name, rows)
    return str(folder)


def generate_adversarial_tables(seed):
    """Generate all input tables with their rows shuffled."""
    rng = random.Random(seed)
    tiles = tile_batches(rng)
    dispatches, posts, requests = _generate_server_logs(rng)
    tables = {
        "raw_messages": _generate_raw_messages(rng),
        "tile_batches": tiles,
        "pixel_readings": _generate_pixel_readings(rng),
        "point_lists": _generate_point_lists(rng),
        "tile_inspections": _generate_inspections(rng, tiles),
        "tile_layout": TILE_LAYOUT,
        "bench_runs": _generate_runs(rng),
        "channel_messages": channel_messages(rng),
        "batch_dispatches": dispatches,
        "result_posts": posts,
        "result_requests": requests,
        "report_files": _generate_report_files(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def image(rng, height, width):
    """Generate a nearly uniform melt image with a few patches at and around the thresholds."""
    pixels = [
        [rng.choice([30000, 30000, 31000]) for _ in range(width)] for _ in range(height)
    ]
    for _ in range(rng.randrange(5)):
        x, y = rng.randrange(height), rng.randrange(width)
        value = rng.choice([0, 4999, 5000, 60000, 60001, 65000, 65001, 65535])
        for i, j in product(
            range(x, min(x + rng.randint(1, 3), height)),
            range(y, min(y + rng.randint(1, 4), width)),
        ):
            pixels[i][j] = value
    pixels[0][min(1, width - 1)] = rng.choice([65535, 65535, 65535, 20000])
    return pixels


def tile_batches(rng):
    """Generate archive rows with every kind of corruption, plus duplicates, gaps and late arrivals."""
    rows = []
    for tile in _generate_tiles(rng):
        pixels = tile.pop("image")
        raster = [value for row in pixels for value in row]
        row = {**tile, "height": len(pixels), "width": len(pixels[0]), "raster": raster}
        corruptions = [{column: None} for column in row]
        bad_rasters = [[], raster[1:], [*raster, 0], [-1, None, *raster[2:]]]
        bad_rasters += [[first_pixel, *raster[1:]] for first_pixel in (None, -1, 99000)]
        corruptions += [{"raster": bad_raster} for bad_raster in bad_rasters] + [
            {"height": 0, "raster": []}
        ]
        corruptions += [
            {"height": -row["height"], "width": -row["width"]},
            {"height": 2**31 - 1, "width": 2**31 - 1},
        ]
        rows.append(
            {
                **row,
                **_maybe_replace(rng, {}, *corruptions),
                "captured_at": at(rng.randrange(4)),
            }
        )
    rows = _assign_out_of_order_ids(rng, rows, "arrival_id", step=900)
    return rows + rng.choices(rows, k=40)


def channel_messages(rng, first_run_length=1100):
    """Generate out-of-order, duplicate, missing and malformed result lines. The first run is longest and has no gaps."""
    rows = []
    for bench_id, length, drop_rate in zip(
        EDGE_CASE_NAMES, (first_run_length, 70, 70, 50, 20), (0, 0, 0.04, 0.1, 0)
    ):
        for seq, channel in product(
            range(-1, length), ("saturated-pixels", "saturated-rank", "centroids")
        ):
            row = {"bench_id": bench_id, "msg_type": "message", "channel": channel}
            for _ in range((rng.random() >= drop_rate) * rng.choice([1, 1, 1, 2, 3])):
                rows.append(
                    {
                        **row,
                        "line": _generate_channel_line(rng, channel, seq),
                        "received_at": at(seq + rng.random()),
                    }
                )
            if rng.random() < 0.2:
                line = _generate_channel_line(rng, channel, seq)
                malformed = [
                    None,
                    "",
                    line + ",",
                    line + "\n",
                    line[: rng.randrange(len(line))],
                    "\t" + line,
                ]
                malformed += [
                    line.replace("1", "١"),
                    line.replace(",", ".0,", 1),
                    line.replace("7", "nan"),
                ]
                malformed += ["1" * 18 + line]
                corruptions = [{"line": bad} for bad in malformed] + [
                    {"msg_type": "subscribe"},
                    {"channel": channel.title()},
                ]
                rows.append(
                    {
                        **row,
                        "line": line,
                        "received_at": at(seq),
                        **rng.choice(corruptions),
                    }
                )
    rows.sort(
        key=lambda row: (row["received_at"] - START_TIME)
        / (first_run_length if row["bench_id"] == EDGE_CASE_NAMES[0] else 70)
    )
    return _assign_out_of_order_ids(rng, rows, "line_id", step=3)


def _maybe_replace(rng, default, *alternatives, chance=0.12):
    return rng.choice(alternatives) if rng.random() < chance else default


def _assign_out_of_order_ids(rng, rows, id_column, step):
    """Assign increasing IDs with gaps in roughly the input order: most rows shift slightly and some arrive very late.

    The IDs exceed double precision, so they expose any accidental cast to floating point.
    """
    keyed_rows = [
        (index + _maybe_replace(rng, 6, len(rows), chance=0.06) * rng.random(), row)
        for index, row in enumerate(rows)
    ]
    ids = accumulate((rng.randint(1, step) for _ in rows), initial=2**60)
    return [
        {id_column: row_id, **row}
        for row_id, (_, row) in zip(ids, sorted(keyed_rows, key=lambda pair: pair[0]))
    ]


def _generate_tiles(rng):
    sparse_layers = [
        -513,
        -2,
        0,
        1,
        2,
        62,
        63,
        64,
        65,
        510,
        511,
        512,
        513,
        514,
        1500,
        3000,
        65535,
        65536,
        65537,
        70000,
    ]
    print_specs = [
        (sparse_layers, (0, 1), (5, 48)),
        (range(5), range(17), (4, 6)),
        (range(4), (0, 1, 2, 4, 5), (1, 1)),
    ]
    print_specs += [(range(9), (-3, 5, 6, 10), (2, 7)), (range(4), (3,), (30, 30))]
    tiles = []
    for print_id, (layers, tile_ids, shape) in zip(EDGE_CASE_NAMES, print_specs):
        for batch_id, (layer, tile_id) in enumerate(product(layers, tile_ids)):
            pixels = image(rng, *_maybe_replace(rng, shape, shape[::-1], chance=0.04))
            for _ in range(_maybe_replace(rng, 1, 0, 2, 2, 3, chance=0.2)):
                ids = {
                    "print_id": print_id,
                    "batch_id": batch_id,
                    "tile_id": tile_id,
                    "layer": layer,
                }
                tiles.append(
                    (batch_id / len(layers) / len(tile_ids), {**ids, "image": pixels})
                )
                pixels = rng.choice([pixels, image(rng, *shape)])
    return [tile for _, tile in sorted(tiles, key=lambda pair: pair[0])]


def _generate_raw_messages(rng):
    rows = []
    for tile in _generate_tiles(rng):
        unsupported_tags = [
            {258: [8]},
            {259: [5]},
            {277: [3]},
            {339: [2]},
            {257: [0]},
            {256: [99]},
        ]
        layout = rng.choice("<>"), rng.choice([None, 1, 3]), rng.random() < 0.5
        tif = wire.write_tiff(
            tile.pop("image"),
            *layout,
            _maybe_replace(rng, None, *unsupported_tags, chance=0.03),
        )
        fields = {
            **tile,
            "tif": _maybe_replace(
                rng, tif, b"", tif[: len(tif) // 2], bytes(4) + tif[4:], chance=0.03
            ),
        }
        bad_layers = [
            {"layer": bad} for bad in (None, True, 1.0, "1", 2**31, -(2**31) - 1)
        ]
        fields |= _maybe_replace(
            rng,
            {},
            *bad_layers,
            {"print_id": b"x"},
            {"print_id": "\udcff"},
            {"tif": "text"},
            chance=0.06,
        )
        extra_fields = [
            ("meta", {"layer": 9, "more": [1.5, None, bytearray(4), bytearray(3)]}),
            (7, []),
            (b"layer", 3),
        ]
        pairs = [*fields.items(), *rng.sample(extra_fields, rng.randrange(3))]
        pairs = _maybe_replace(rng, [], [("tile_id", "overruled")]) + rng.sample(
            pairs, len(pairs)
        )
        payload = wire.pack(tuple(pairs), rng)
        bad_payloads = [
            None,
            b"",
            payload[:-1],
            payload + b"\0",
            b"\xc1",
            b'{"a": 1}',
            b"\x91\x01",
            b"\xdf\xff\xff\xff\xff",
        ]
        rows.append(
            {
                "sent_at": at(rng.random()),
                "payload": _maybe_replace(rng, payload, *bad_payloads, chance=0.08),
            }
        )
    return _assign_out_of_order_ids(rng, rows, "message_id", step=150)


def _generate_pixel_readings(rng):
    rows = []
    for print_id, tile_id, layer in product(
        EDGE_CASE_NAMES[:3], (0, 1), (-1, 0, 1, 5, 65535, 65536, 200000)
    ):
        density = rng.choice([0, 0.05, 0.5, 1, 1])
        for x, y in product(range(7), range(493, 500)):
            for _ in range((rng.random() < density) * rng.choice([1, 1, 2])):
                temp = rng.choice([None, 0, 4999, 5000, 30000, 41234, 65000, 65001])
                ids = {
                    "print_id": print_id,
                    "batch_id": rng.randrange(3),
                    "tile_id": tile_id,
                    "layer": layer,
                }
                rows.append(
                    {
                        **ids,
                        "x": x,
                        "y": y,
                        "temp": None if (tile_id, layer) == (1, 1) else temp,
                    }
                )
    return rows


def _generate_point_lists(rng):
    rows = []
    layers = [*range(-2, 4), *range(124, 132), 300, *range(16381, 16387)]
    deviations = [7000.125, 7000.375, 6500.5, -3.0, 1e7]
    bad_points = [None, {"x": 1, "deviation": 1.0}]
    bad_points += [{"x": 1, "y": 2, "deviation": float(bad)} for bad in ("nan", "-inf")]
    for print_id, layer, tile_id in product(EDGE_CASE_NAMES[:3], layers, (0, 1, 99)):
        centers = [
            center
            for center in [(495, 100), (4, 100), (200, 200), (200, 240), (225, 215)]
            if rng.random() < 0.7
        ]
        points = [
            {
                "x": min(max(x + 4 * rng.randint(-3, 3), 0), 499),
                "y": y + 4 * rng.randint(-3, 3),
                "deviation": deviation,
            }
            for x, y in centers
            for deviation in rng.choices(
                [*deviations, 6000 + rng.random()], k=rng.randrange(9)
            )
        ]
        rng.shuffle(points)
        row = {
            "print_id": print_id,
            "batch_id": layer,
            "tile_id": tile_id,
            "saturated_count": _maybe_replace(rng, 3, None),
        }
        row["layers"] = _maybe_replace(
            rng,
            [layer - 2, layer - 1, layer],
            None,
            [],
            [None],
            [layer, None],
            chance=0.06,
        )
        row["points"] = _maybe_replace(
            rng, points, None, [], points[:3], *([*points, bad] for bad in bad_points)
        )
        rows += [row] * _maybe_replace(rng, 1, 2)
    int_bounds = [-(2**31), 2**31 - 1]
    extreme_points = [
        {"x": x, "y": y, "deviation": 1.0}
        for x, y in product(int_bounds, [0, *int_bounds])
    ]
    rows += [
        {
            "print_id": EDGE_CASE_NAMES[3],
            "batch_id": 0,
            "tile_id": 99,
            "points": extreme_points * copies,
        }
        for copies in (1, 5)
    ]
    rows.append(
        {
            "print_id": EDGE_CASE_NAMES[4],
            "batch_id": -1,
            "tile_id": -1,
            "layers": [],
            "points": [],
        }
    )
    return _assign_out_of_order_ids(rng, rows, "list_id", step=3)


def _generate_inspections(rng, tiles):
    tiles_with_keys = [
        row
        for row in tiles
        if None not in (row["print_id"], row["tile_id"], row["layer"])
    ]
    inspected_tiles = rng.choices(tiles_with_keys, k=200)
    rows = [
        {**row, "porous": rng.choice([True, False, None]), "inspected_at": START_TIME}
        for row in inspected_tiles
    ]
    return _assign_out_of_order_ids(rng, rows, "inspection_id", step=3)


def _generate_runs(rng):
    query_lists = [None, [0, 1, 1, None], [], [1]]
    return [
        {
            "bench_id": bench_id,
            "apitoken": _maybe_replace(rng, "made-up-team", None, ""),
            "run_name": rng.choice([None, "", "trial"]),
            "is_test": rng.choice([True, True, False, None]),
            "queries": query_lists[index % 4],
            "max_batches": rng.choice([None, 5]),
            "engine": rng.choice([None, "java", "Java"]),
            "parallelism": rng.choice([None, 0, 2]),
            "burst_size": rng.choice([None, 1]),
            "interval_s": rng.choice([None, 2]),
            "created_at": at(rng.randrange(3)),
            "started_at": rng.choice([None, at(5.5)]),
            "ended_at": rng.choice([None, at(3), at(90)]),
        }
        for index, bench_id in enumerate(
            [*EDGE_CASE_NAMES[:4], "￿", "\U0001f600", *(f"run-{n}" for n in range(30))]
        )
    ]


def _generate_server_logs(rng):
    dispatches, posts, requests = [], [], []
    centroids = [
        {"x": 1.5, "y": 0.0, "count": 5},
        {"x": 1.5, "y": -0.0, "count": 5},
        {"x": 9.0, "y": 2.0, "count": 7},
    ]
    centroid_variants = [[], centroids[:1], centroids[1:2], centroids * 2]
    for bench_id, batch_id in product(
        [*EDGE_CASE_NAMES, "run-1", "run-2", "silent", "stranger"],
        [*range(-2, 20), *range(4090, 4100)],
    ):
        ids = {"bench_id": bench_id, "batch_id": batch_id}
        sent_s = batch_id % 50 // 2 * 15
        if bench_id != "stranger":
            row = {
                **ids,
                "print_id": EDGE_CASE_NAMES[batch_id % 2],
                "tile_id": batch_id % 3,
                "layer": batch_id // 3,
                "sent_at": at(sent_s),
            }
            dispatches += [row] * _maybe_replace(rng, 1, 0, 2)
        for _ in range(0 if bench_id == "silent" else rng.choice([0, 1, 1, 2, 5])):
            body = {
                "print_id": EDGE_CASE_NAMES[batch_id % 2],
                "tile_id": 1,
                "saturated": _maybe_replace(rng, 4, 5),
            }
            body["centroids"] = _maybe_replace(
                rng, rng.sample(centroids, 3), *centroid_variants
            )
            invalid_bodies = [
                None,
                *({**body, field: None} for field in body),
                {**body, "centroids": [None]},
            ]
            delay_s = rng.choice(
                [
                    None,
                    -70,
                    -1e-6,
                    0,
                    0.25,
                    15,
                    60,
                    60.000001,
                    3725.030007,
                    rng.random() * 40,
                ]
            )
            post = {**ids, "query_no": _maybe_replace(rng, 0, 1, chance=0.25)}
            received_at = None if delay_s is None else at(sent_s + delay_s)
            body = _maybe_replace(
                rng,
                body,
                *invalid_bodies,
                {**body, "centroids": [{"x": 1.0, "y": 1.0}]},
            )
            posts.append({**post, "received_at": received_at, "body": body})
            requests += [
                {
                    **post,
                    "requested_at": at(sent_s + rng.choice([-100, 0, 15, 61, 9000])),
                }
            ] * rng.randrange(3)
    return (
        dispatches,
        _assign_out_of_order_ids(rng, posts, "post_id", step=9000),
        _assign_out_of_order_ids(rng, requests, "request_id", step=3),
    )


def _generate_channel_line(rng, channel, seq):
    def format_int(value):
        return _maybe_replace(
            rng, str(value), f" {value} ", f"{value:+d}", f"{value:05d}"
        )

    ids = [
        format_int(seq),
        rng.choice(EDGE_CASE_NAMES + ["#", "a\\b", "two\nlines"]),
        format_int(seq % 16),
    ]
    if channel == "saturated-rank":
        points = [
            "(3;17)",
            "(-1;-1)",
            "(-2;-2)",
            " (1;2)",
            "(1234567890;1)",
            "",
            "(007;0)",
        ]
        deviations = ["7000.5", "-1.0", " 1e3 ", "+.5", "7.", "6.1E-2", "12"]
        return ",".join(
            ids
            + [
                rng.choice(options)
                for _ in range(5)
                for options in (points, deviations)
            ]
        )
    if channel == "saturated-pixels":
        return ",".join([*ids, format_int(rng.randrange(99))])
    valid = [
        "[]",
        ' [ {"count": 5, "y": 1e2, "x": -3, "z": [{}], "y": 2} ] ',
        '[{"x":1.5,"y":2.25,"count":7}]',
    ]
    invalid = [
        "",
        "null",
        "{}",
        "[1]",
        "[null]",
        "[[]]",
        "[]]",
        "[],[]",
        "[] x",
        '[],"a":1',
        "[]}",
        '[{"x":1,"y":2}]',
    ]
    invalid += [
        '{"x":1,"y":2,"count":3}',
        "[{'x':1,'y':2,'count':3}]",
        '[{"x":1,"y":2,"count":3},]',
        '"[]"',
    ]
    invalid += [
        f'[{{"x":{x},"y":2,"count":3}}]'
        for x in ('"1"', '"NaN"', "NaN", "null", "true", "01", '""', "[1]")
    ]
    bad_counts = ("3.0", "2147483648", '"3"', "3,\"z\":'a'", '3,"z":"\t"')
    invalid += [f'[{{"x":1,"y":2,"count":{count}}}]' for count in bad_counts]
    return ",".join(
        [
            *ids,
            format_int(rng.randrange(99)),
            _maybe_replace(rng, rng.choice(valid), *invalid, chance=0.2),
        ]
    )


def _generate_report_files(rng):
    numbers = [
        "7",
        "-7",
        "0",
        "7.0",
        "1e2",
        "1e999",
        '"7"',
        "null",
        "true",
        "[7]",
        '{"count": 7}',
    ]
    numbers += [str(2**63), str(2**63 - 1)]
    latencies = [
        "0s",
        "1m2s30ms7µs5ns",
        "5ms",
        "90m",
        "2562047h",
        "2562048h",
        "0" * 30 + "1ns",
        "9" * 20 + "ns",
    ]
    latencies += [
        "",
        "1s1m",
        "1s1s",
        "1us",
        "1μs",
        "1.5s",
        " 1s",
        "1s\n",
        "-1s",
        "s",
        "5",
        5,
        None,
        ["1s"],
    ]

    def generate_entry():
        metrics = [
            f'"{name}": {rng.choice(numbers)}'
            for name in ("count", "missing", "throughput", "count", "Count")
        ]
        metrics += [
            f'"latency_{name}": {json.dumps(rng.choice(latencies), ensure_ascii=rng.random() < 0.5)}'
            for name in ("mean", "min", "max", "p99")
        ]
        text = "{" + ",\r\n\t".join(rng.sample(metrics, rng.randint(6, 9))) + "}"
        return _maybe_replace(
            rng, text, "null", "7", "{}", f"[{text}]", json.dumps(text)
        )

    keys = ['"0"', '"\\u0030"', '"1"', '""', '"a\\"b"', '"_"']
    reports = (
        [f"{key}: {generate_entry()}" for key in rng.choices(keys, k=rng.randint(1, 3))]
        for _ in range(80)
    )
    texts = ["{" + ", ".join(entries) + "}\n" for entries in reports]
    texts += [None, "", " ", "{}", "null", "7", "not json"]
    texts += [f"[{texts[0]}]", json.dumps(texts[0]), texts[0].replace('"', "'")]
    texts += [texts[1] + suffix for suffix in ("x", "}", "]", ",", texts[2], ',"a":1')]
    texts += [text[: len(text) * 3 // 4] for text in texts[:5]]
    texts += [
        '{"0": {"count": 1}, "1": {"count": NaN}}',
        '{"0": {"count": 1}, \'1\': {}}',
        '{"0": {"count": 1},}',
    ]
    return [
        {"file_path": f"reports/{index}.txt", "report_text": text}
        for index, text in enumerate(texts)
    ]
