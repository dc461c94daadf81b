"""Maintain correct per-window outlier counts when tiles arrive out of order.

A late frame is inserted between existing frames and changes up to three windows. Only frames near a gap can be needed
again, so only their pixels are kept in state. A tile's history is partitioned into blocks of layers, each with its own
state for the windows inside it. The first two and last two frames of each block are forwarded to a second query, which
handles the few windows that cross block boundaries (seams). That query is hierarchical: boundaries within a group of
blocks share one state, boundaries between groups share a state at the next level, and so on. Each state holds the edge
frames of at most a fixed number of layer ranges, regardless of how many layers the tile has.

Every window update is written to a change log with a revision number. A deleted window is logged as a tombstone, a row
with a null count. The current table is the latest revision of each window; its snapshots contain no images.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise
from operator import mul
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.functions.numbers import floor_div
from layerwatch.operators.deviations import with_outliers
from layerwatch.operators.frames import FRAME_KEY, TILE_KEY, pack_tiles
from layerwatch.operators.sequences import first_per_key
from layerwatch.operators.windows import NUM_PREDECESSORS
from layerwatch.settings import Detection
from layerwatch.streaming.change_log import read_changes, write_changes
from layerwatch.streaming.job import StreamJob, replay_tables
from layerwatch.streaming.state import fold_by_key, iter_tuples

BLOCK_LAYERS = 64

BOUNDARY_SPANS = (16, 128, 128)
"""Number of lower-level ranges that share a state at each boundary level. A final level merges all remaining ranges."""

_BLOCK_CHANGES = "block_changes"
_SEAM_CHANGES = "seam_changes"
_STATE_SCHEMA = "revision bigint, frames array<struct<layer:int,height:int,width:int,pixels:binary>>"
_CHANGE_SCHEMA = "layer int, height int, width int, pixels binary, revision bigint, layers array<int>, images array<binary>"


class _Frame(NamedTuple):
    layer: int
    height: int
    width: int
    pixels: bytes | None


class Change(NamedTuple):
    """Either a frame's ``pixels`` forwarded to the boundary query, or a ``revision`` of the window ending at it."""

    layer: int
    height: int
    width: int
    pixels: bytes | None
    revision: int | None = None
    layers: list[int] | None = None
    images: list[bytes] | None = None


def repair_windows(
    job: StreamJob,
    tiles: DataFrame,
    settings: Detection = Detection(),
    span: int = BLOCK_LAYERS,
    seam_parts: Sequence[int] = BOUNDARY_SPANS,
) -> None:
    """Log the windows that each micro-batch inserts, updates or deletes."""

    def with_outlier_metrics(changes: DataFrame) -> DataFrame:
        metrics = {
            "outliers": F.array_size("points"),
            "max_deviation": F.array_max("points.deviation"),
        }
        return (
            with_outliers(changes, settings)
            .withColumns(metrics)
            .drop("points", "block")
        )

    frames_df = pack_tiles(tiles, settings).withColumn(
        "block", floor_div(F.col("layer"), span)
    )
    block_changes = fold_by_key(
        frames_df,
        [*TILE_KEY, "block"],
        partial(update_block, span),
        _STATE_SCHEMA,
        _CHANGE_SCHEMA,
    )
    write_changes(
        job,
        _BLOCK_CHANGES,
        with_outlier_metrics(block_changes).withColumn("span", F.lit(1).cast("long")),
        _get_latest_revisions,
    )

    edge_frames = job.follow(_BLOCK_CHANGES, [*TILE_KEY, *_Frame._fields]).where(
        F.col("pixels").isNotNull()
    )
    routed_df = _route_to_boundaries(
        edge_frames, list(accumulate(seam_parts, mul, initial=span))
    )
    boundary_changes = fold_by_key(
        routed_df,
        [*TILE_KEY, "block", "span"],
        update_seams,
        _STATE_SCHEMA,
        _CHANGE_SCHEMA,
    )
    write_changes(
        job,
        _SEAM_CHANGES,
        with_outlier_metrics(boundary_changes),
        _get_latest_revisions,
    )


def window_table(job: StreamJob) -> DataFrame:
    """Return the outlier count and maximum deviation of each window over the frames received so far."""
    latest_df = _get_latest_revisions(
        read_changes(job, _BLOCK_CHANGES).unionByName(read_changes(job, _SEAM_CHANGES))
    )
    return latest_df.where(F.col("outliers").isNotNull()).select(
        *FRAME_KEY, "layers", "outliers", "max_deviation"
    )


def stream_late_tile_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive through :func:`repair_windows`."""
    return window_table(replay_tables(repair_windows, spark, data_dir, "tile_batches"))


def compute_boundary_routes(
    frames: pd.DataFrame, spans: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each boundary level, yield the required row indices, each row's target block, and the span of its ranges.

    A frame with two others on each side within its layer range cannot be an edge frame, so it is filtered out.
    """
    layers = frames["layer"].astype("int64")
    for span, block_span in pairwise([*spans, None]):
        grouped = layers.groupby([*(frames[key] for key in TILE_KEY), layers // span])
        rows = np.flatnonzero(
            np.minimum(grouped.rank("dense"), grouped.rank("dense", ascending=False))
            <= NUM_PREDECESSORS
        )
        yield rows, (
            layers.to_numpy()[rows] // block_span if block_span else np.zeros_like(rows)
        ), span


def update_block(
    span: int, key: tuple, rows: pd.DataFrame, state: tuple | None
) -> tuple[tuple, list[Change]]:
    """Merge incoming frames into a block's state and emit its changed windows and new edge frames."""
    *_, block = key
    incoming_frames = (
        frame for _, *frame in sorted(iter_tuples(rows, "arrival_id", *_Frame._fields))
    )
    revision, frames, new_layers = _merge_frames(state, incoming_frames)
    changes = _build_changed_windows(frames, new_layers, range(len(frames)), revision)
    edge_frames = (
        frames[:NUM_PREDECESSORS] + frames[NUM_PREDECESSORS:][-NUM_PREDECESSORS:]
    )
    forwarded_frames = [
        Change(*frame) for frame in edge_frames if frame.layer in new_layers
    ]

    bounds = [block * span - 1, *(frame.layer for frame in frames), (block + 1) * span]
    gaps = [upper - lower > 1 for lower, upper in pairwise(bounds)]
    return (revision, _evict_unneeded_pixels(frames, gaps)), changes + forwarded_frames


def update_seams(
    key: tuple, rows: pd.DataFrame, state: tuple | None
) -> tuple[tuple, list[Change]]:
    """Merge edge frames, in any order, into the state and emit the changed windows that cross range boundaries."""
    *_, span = key
    revision, frames, new_layers = _merge_frames(
        state, iter_tuples(rows, *_Frame._fields)
    )
    # After later arrivals, a frame may no longer be at the edge of its range.
    frames = [
        frame
        for frame, rank in zip(frames, _compute_block_ranks(frames, span))
        if min(rank) < NUM_PREDECESSORS
    ]
    ranks = _compute_block_ranks(frames, span)
    top_indices = [
        index
        for index, (num_below, _) in enumerate(ranks)
        if num_below < NUM_PREDECESSORS
    ]
    changes = _build_changed_windows(frames, new_layers, top_indices, revision)

    # Frames that arrive between a block's first two and last two frames cannot affect a boundary window.
    trailing_edge_rank = (NUM_PREDECESSORS, NUM_PREDECESSORS - 1)
    layer_diffs = (upper.layer - lower.layer for lower, upper in pairwise(frames))
    gaps = [
        diff > 1 and rank != trailing_edge_rank
        for diff, rank in zip(layer_diffs, ranks[1:])
    ]
    return (revision, _evict_unneeded_pixels(frames, [True, *gaps, True])), changes


def _route_to_boundaries(edge_frames: DataFrame, spans: Sequence[int]) -> DataFrame:
    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, blocks, span in compute_boundary_routes(
                batch.select(list(FRAME_KEY)).to_pandas(), spans
            ):
                routed_batch = batch.take(rows).append_column("block", pa.array(blocks))
                yield routed_batch.append_column("span", pa.repeat(span, len(rows)))

    return edge_frames.mapInArrow(
        route_partition,
        edge_frames.schema.toNullable().add("block", "long").add("span", "long"),
    )


def _get_latest_revisions(changes: DataFrame) -> DataFrame:
    # Frames are never removed, so once a window fits within a narrower span it stays there.
    return first_per_key(
        changes.where(F.col("revision").isNotNull()),
        FRAME_KEY,
        "span",
        F.desc("revision"),
    )


def _merge_frames(
    state: tuple | None, incoming_frames: Iterable[Sequence]
) -> tuple[int, list[_Frame], set[int]]:
    """Return the next revision, all frames sorted by layer, and the new layers. Keeps the first frame per layer."""
    revision, stored_frames = state or (0, [])
    frames_by_layer = {}
    for frame in map(_Frame._make, (*stored_frames, *incoming_frames)):
        frames_by_layer.setdefault(frame.layer, frame)
    return (
        revision + 1,
        sorted(frames_by_layer.values()),
        frames_by_layer.keys() - {layer for layer, *_ in stored_frames},
    )


def _build_changed_windows(
    frames: list[_Frame],
    new_layers: set[int],
    top_indices: Iterable[int],
    revision: int,
) -> list[Change]:
    changes = []
    for top_index in top_indices:
        window_frames = (
            frames[top_index - NUM_PREDECESSORS : top_index + 1]
            if top_index >= NUM_PREDECESSORS
            else []
        )
        if any(frame.layer in new_layers for frame in window_frames):
            layers, heights, widths, images = map(list, zip(*window_frames))
            image_stack = images if len(set(zip(heights, widths))) == 1 else None
            changes.append(
                Change(
                    layers[-1],
                    heights[-1],
                    widths[-1],
                    None,
                    revision,
                    layers,
                    image_stack,
                )
            )
    return changes


def _evict_unneeded_pixels(frames: list[_Frame], gaps: list[bool]) -> list[tuple]:
    """Keep pixels only for frames that could share a window with a gap. ``gaps[i]`` flags a gap below frame ``i``."""
    keep_mask = (
        any(gaps[max(index - NUM_PREDECESSORS + 1, 0) : index + NUM_PREDECESSORS + 1])
        for index in range(len(frames))
    )
    return [
        (*frame[:-1], frame.pixels if keep else None)
        for frame, keep in zip(frames, keep_mask)
    ]


def _compute_block_ranks(frames: list[_Frame], span: int) -> list[tuple[int, int]]:
    """For each frame, return the number of frames below and above it in its block."""
    blocks = [frame.layer // span for frame in frames]
    return [
        (index - bisect_left(blocks, block), bisect_left(blocks, block + 1) - index - 1)
        for index, block in enumerate(blocks)
    ]
