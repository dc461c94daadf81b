"""Unoptimized pure-Python reference implementations that define the expected results."""

import math
from collections import defaultdict
from fractions import Fraction
from functools import cache
from itertools import product

from tests.support import wire
from tests.support.comparing import read_stored_rows

FIELD_TYPES = {
    "print_id": str,
    "batch_id": int,
    "tile_id": int,
    "layer": int,
    "tif": bytes,
}


def decode_message(payload):
    """Decode a payload into its five fields and image, reporting any failure under ``fault``."""
    if not payload:
        return {"fault": "empty"}
    try:
        fields = wire.unpack(payload)
    except ValueError:
        return {"fault": "malformed"}
    if not isinstance(fields, dict):
        return {"fault": "malformed"}
    for name, field_type in FIELD_TYPES.items():
        if type(fields.get(name)) is not field_type or (
            field_type is int and not -(2**31) <= fields[name] < 2**31
        ):
            return {"fault": "bad_field"}
    image = wire.read_tiff(fields["tif"])
    return {
        **{name: fields[name] for name in FIELD_TYPES},
        "image": image,
        "fault": None if image else "bad_image",
    }


@cache
def messages(data_dir):
    """Read and decode all stored raw messages in arrival order."""
    rows = sorted(
        read_stored_rows(data_dir, "raw_messages"), key=lambda row: row["message_id"]
    )
    return [{**row, **decode_message(row["payload"])} for row in rows]


def read_well_formed_messages(data_dir):
    """Return the decoded messages that have a valid envelope."""
    return [message for message in messages(data_dir) if "tif" in message]


@cache
def frames(data_dir):
    """Return the earliest valid archive row for each (print_id, tile_id, layer) key."""
    frames_by_key = {}
    for row in sorted(
        read_stored_rows(data_dir, "tile_batches"), key=lambda row: row["arrival_id"]
    ):
        if (
            None not in row.values()
            and None not in row["raster"]
            and min(row["height"], row["width"]) > 0
        ):
            if len(row["raster"]) == row["height"] * row["width"]:
                frames_by_key.setdefault(
                    (row["print_id"], row["tile_id"], row["layer"]), row
                )
    return frames_by_key


def saturated(image, limit=65000):
    """Count the pixels above the saturation limit."""
    return sum(value > limit for row in image for value in row)


def compute_masked_deviations(stack, saturation_limit=65000, empty_limit=5000):
    """Compute the exact deviation of every top-layer pixel that has outer neighbours."""
    height, width = len(stack[0]), len(stack[0][0])
    deviations = {}
    for x, y in product(range(height), range(width)):
        near, outer = [], []
        rows = range(max(x - 2, 0), min(x + 3, height))
        columns = range(max(y - 2, 0), min(y + 3, width))
        for depth, i, j in product(range(3), rows, columns):
            distance = depth + abs(i - x) + abs(j - y)
            value = stack[2 - depth][i][j]
            if distance <= 4:
                (near if distance <= 2 else outer).append(
                    value if empty_limit <= value <= saturation_limit else 0
                )
        if outer:
            deviations[x, y] = abs(
                Fraction(sum(near), len(near)) - Fraction(sum(outer), len(outer))
            )
    return deviations


def compute_padded_deviations(stack):
    """Compute the exact deviation of every top-layer melt pixel using the baseline rule (zero padding)."""
    height, width = len(stack[0]), len(stack[0][0])
    offsets = [
        offset
        for offset in product(range(3), range(-4, 5), range(-4, 5))
        if sum(map(abs, offset)) <= 4
    ]
    deviations = {}
    for x, y in product(range(height), range(width)):
        if 5000 < stack[2][x][y] < 65000:
            near, outer = [], []
            for depth, dx, dy in offsets:
                in_bounds = 0 <= x + dx < height and 0 <= y + dy < width
                ring = near if depth + abs(dx) + abs(dy) <= 2 else outer
                ring.append(stack[2 - depth][x + dx][y + dy] if in_bounds else 0)
            deviations[x, y] = abs(
                Fraction(sum(near), len(near)) - Fraction(sum(outer), len(outer))
            )
    return deviations


def is_valid_point_list(points):
    """Check that the list is non-null and every point has non-null fields and a finite deviation."""
    return points is not None and all(
        p and None not in p.values() and math.isfinite(p["deviation"]) for p in points
    )


def find_neighbours(points, radius):
    """Return, for each point, the indices of all points within the radius."""
    return [
        [
            k
            for k, (u, v) in enumerate(points)
            if (x - u) ** 2 + (y - v) ** 2 <= radius**2
        ]
        for x, y in points
    ]


def dbscan(points, radius=20, min_points=5):
    """Run textbook DBSCAN and return the cluster labels (None for noise) and core-point flags."""
    neighbours = find_neighbours(points, radius)
    is_core = [len(indices) >= min_points for indices in neighbours]
    labels, cluster_id = [None] * len(points), 0
    for seed in range(len(points)):
        if is_core[seed] and labels[seed] is None:
            labels[seed], frontier = cluster_id, [seed]
            while frontier:
                for neighbour in neighbours[frontier.pop()]:
                    if labels[neighbour] is None:
                        labels[neighbour] = cluster_id
                        frontier += [neighbour] if is_core[neighbour] else []
            cluster_id += 1
    return labels, is_core


def centroids(points, radius=20, min_points=5):
    """Return the centroid and size of each cluster, in discovery order."""
    members = defaultdict(list)
    for point, label in zip(points, dbscan(points, radius, min_points)[0]):
        members[label].append(point)
    clusters = [members[label] for label in sorted(members.keys() - {None})]
    return [
        {
            "x": sum(x for x, _ in c) / len(c),
            "y": sum(y for _, y in c) / len(c),
            "count": len(c),
        }
        for c in clusters
    ]


def as_message(row):
    """Convert an archive row to a decoded message, or return None if the row cannot be encoded as one."""
    height = row["height"]
    width = row["width"]
    raster = row["raster"]
    if None in row.values() or min(height, width) <= 0 or len(raster) != height * width:
        return None
    ids_fit_int32 = all(
        -(2**31) <= row[column] < 2**31 for column in ("batch_id", "tile_id")
    )
    if ids_fit_int32 and all(
        value is not None and 0 <= value < 2**16 for value in raster
    ):
        image = [
            raster[start : start + width] for start in range(0, len(raster), width)
        ]
        return {**row, "message_id": row["arrival_id"], "image": image}
    return None


@cache
def live_windows(data_dir, keys=("print_id", "tile_id"), limit=65000):
    """Return the expected streaming detector output for each window of the stored feed."""
    return build_feed_windows(read_well_formed_messages(data_dir), keys, limit)


def build_feed_windows(feed, keys=("print_id", "tile_id"), limit=65000):
    """Compute the expected detector output for each window, given decoded messages in arrival order."""
    histories, windows = defaultdict(list), []
    for message in feed:
        history = histories[tuple(message[key] for key in keys)]
        history.append(message)
        members = sorted(history[-3:], key=lambda member: member["layer"])
        images = [member["image"] for member in members]
        if (
            len(images) == 3
            and all(images)
            and len({(len(image), len(image[0])) for image in images}) == 1
        ):
            outliers = {
                point: value
                for point, value in compute_masked_deviations(images, limit).items()
                if value > 6000
            }
            ranked = [
                (*point, float(outliers[point]))
                for point in sorted(outliers, key=lambda p: (-outliers[p], p))
            ]
            top_layer = members[-1]
            windows.append(
                {
                    "message_id": message["message_id"],
                    "seq_id": top_layer["batch_id"],
                    "print_id": top_layer["print_id"],
                    "tile_id": top_layer["tile_id"],
                    "saturated": saturated(top_layer["image"], limit),
                    "prints": len({member["print_id"] for member in members}),
                    "ranked": (ranked + [(-1, -1, -1.0)] * 5)[:5],
                    "centroids": centroids(sorted(outliers)),
                }
            )
    return windows


def simulate_retirement(feed, end_markers, max_message_id=math.inf):
    """Apply (message_id, print_id) end markers to a feed. Return the windows, per-print stats and IDs still in state."""
    events = [
        (message["message_id"], False, message["print_id"], message) for message in feed
    ]
    events += [
        (message_id, True, print_id, None) for message_id, print_id in end_markers
    ]
    active_ids = defaultdict(lambda: defaultdict(list))
    stats_by_print = {}
    keyed_messages = []
    for message_id, is_end, print_id, message in sorted(
        event for event in events if event[0] <= max_message_id
    ):
        counts = dict.fromkeys(
            [
                "messages",
                "stragglers",
                "freed",
                "windows",
                "clusters",
                "clustered_points",
            ],
            0,
        )
        row = stats_by_print.setdefault(
            print_id, {"print_id": print_id, "ended_after": None, **counts}
        )
        if is_end:
            row["ended_after"] = (
                message_id if row["ended_after"] is None else row["ended_after"]
            )
            row["freed"] += sum(
                len(ids[-2:]) for ids in active_ids.pop(print_id, {}).values()
            )
        else:
            row["messages"] += 1
            row["stragglers"] += row["ended_after"] is not None
            active_ids[print_id][message["tile_id"]].append(message_id)
            keyed_messages.append(
                {**message, "era": active_ids[print_id][message["tile_id"]][0]}
            )

    windows = (
        build_feed_windows(keyed_messages, ("era",))
        if max_message_id == math.inf
        else []
    )
    for window in windows:
        row = stats_by_print[window["print_id"]]
        row["windows"] += 1
        row["clusters"] += len(window["centroids"])
        row["clustered_points"] += sum(
            centroid["count"] for centroid in window["centroids"]
        )
    retained_ids = sorted(
        message_id
        for tiles in active_ids.values()
        for ids in tiles.values()
        for message_id in ids[-2:]
    )
    return (
        windows,
        [row for row in stats_by_print.values() if row["messages"]],
        retained_ids,
    )
