"""Frames: the archive's images, deduplicated by print, tile and layer.

A row is valid if it has all its ids and a complete raster. The frame is the earliest-arriving valid row for a print,
tile and layer. A tile's history is the sequence of frames for one print and tile, ordered by layer.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from layerwatch.functions.rasters import has_ids, has_valid_raster
from layerwatch.kernels.pixels import count_saturated, pack_pixels
from layerwatch.operators.arrow import CHUNK_BYTES, append_columns, earliest_row_indices
from layerwatch.operators.sequences import first_per_key
from layerwatch.settings import Detection

TILE_KEY = ("print_id", "tile_id")
FRAME_KEY = (*TILE_KEY, "layer")


def intact(tiles: DataFrame) -> DataFrame:
    """Filter the archive to valid rows: those with all their ids and a complete raster."""
    return tiles.filter(has_ids() & has_valid_raster())


def deduplicate_frames(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Deduplicate rows derived from valid tiles, keeping the earliest arrival for each frame key.

    If ``df`` is already partitioned by columns derived from the frame key, pass them to avoid a shuffle.
    """
    return first_per_key(df, [*FRAME_KEY, *partition_cols], "arrival_id")


def frames(tiles: DataFrame, **metrics: Column) -> DataFrame:
    """Return the frames of an archive, with ``metrics`` as extra columns.

    Metrics are computed before the shuffle, so rasters are not shuffled unless the caller selects them.
    """
    return deduplicate_frames(intact(tiles).withColumns(metrics))


def join_arrival_details(tiles: DataFrame, details: DataFrame) -> DataFrame:
    """Deduplicate tiles by ``arrival_id`` and inner join them with ``details``, shuffling the images only once."""
    # Images are far larger in memory than on disk, so force a shuffle hash join to prevent broadcasting them.
    return tiles.dropDuplicates(["arrival_id"]).join(
        details.hint("shuffle_hash"), "arrival_id"
    )


def compute_frame_metric(
    tiles: DataFrame, metric_fn: Callable[[np.ndarray], object], ddl: str
) -> DataFrame:
    """Return frame ids and the column defined by ``ddl``, applying ``metric_fn`` to each raster before the shuffle."""
    valid = intact(tiles).select(*FRAME_KEY, "arrival_id", "raster")
    metrics = append_columns(
        valid,
        lambda batch: [list(map(metric_fn, raster_views(batch)))],
        ddl,
        ["raster"],
    )
    return deduplicate_frames(metrics)


def pack_tiles(tiles: DataFrame, settings: Detection = Detection()) -> DataFrame:
    """Return valid rows with their ``saturated`` count and their raster packed into ``pixels`` for shuffling.

    Frames are deduplicated only within each Arrow batch, so duplicates may remain. Supports streaming DataFrames.
    """
    valid = intact(tiles).select(
        *FRAME_KEY, "arrival_id", "batch_id", "height", "width", "raster"
    )
    schema = (
        valid.drop("raster")
        .schema.toNullable()
        .add("saturated", "integer")
        .add("pixels", "binary")
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rasters, earliest_indices = raster_views(batch), earliest_row_indices(
                batch, FRAME_KEY, "arrival_id"
            )
            chunk_ids = (
                np.cumsum([rasters[i].nbytes for i in earliest_indices]) // CHUNK_BYTES
            )
            for chunk_indices in np.split(
                earliest_indices, np.flatnonzero(np.diff(chunk_ids)) + 1
            ):
                metadata = batch.drop_columns("raster").take(chunk_indices)
                saturated = pa.array(
                    [count_saturated(rasters[i], settings) for i in chunk_indices],
                    pa.int32(),
                )
                pixels = pa.array(
                    [pack_pixels(rasters[i]) for i in chunk_indices], pa.binary()
                )
                yield pa.record_batch(
                    [*metadata.columns, saturated, pixels], schema.names
                )

    return valid.mapInArrow(pack_batches, schema)


def raster_views(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return zero-copy NumPy views of the batch's rasters."""
    column = batch.column("raster")
    values = column.values.to_numpy()
    return [values[start:stop] for start, stop in pairwise(column.offsets.to_pylist())]
