"""Operations across the tiles of a layer. The layout has one tile per grid position, which bounds group sizes."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwatch.kernels.pixels import unpack_pixels, unpack_stack
from layerwatch.kernels.stencil import PATCH_MARGIN, masked_deviations
from layerwatch.operators.arrow import (
    CHUNK_BYTES,
    ArrowStep,
    append_columns,
    apply_arrow_steps,
    to_list_array,
    iter_records,
    to_struct_array,
)
from layerwatch.operators.frames import deduplicate_frames, pack_tiles
from layerwatch.operators.partitioning import broadcast_if_small
from layerwatch.settings import WINDOW_LAYERS, Detection


def build_plate_images(tiles: DataFrame, layout: DataFrame) -> DataFrame:
    """Stitch frames into one image per print and layer, covering the bounding box of their grid positions.

    Each grid cell is sized to the layer's largest frame; pixels not covered by any frame are null.
    """
    positioned = (
        pack_tiles(tiles)
        .join(broadcast_if_small(layout), "tile_id")
        .repartition("print_id", "layer")
    )
    plates = (
        deduplicate_frames(positioned)
        .groupBy("print_id", "layer")
        .agg(
            F.count("*").cast("int").alias("tiles"),
            F.min("grid_row").alias("first_row"),
            F.min("grid_col").alias("first_col"),
            ((F.max("grid_row") - F.min("grid_row") + 1) * F.max("height")).alias(
                "height"
            ),
            ((F.max("grid_col") - F.min("grid_col") + 1) * F.max("width")).alias(
                "width"
            ),
            F.collect_list(
                F.struct("grid_row", "grid_col", "height", "width", "pixels")
            ).alias("parts"),
        )
    )

    def stitch(batch: pa.RecordBatch) -> Sequence:
        images = [
            _stitch_tiles(*plate)
            for plate in iter_records(
                batch, "parts", "first_row", "first_col", "height", "width"
            )
        ]
        return [
            to_list_array(
                [len(image) for image in images],
                pa.concat_arrays(images),
                like=batch.column("parts"),
            )
        ]

    return apply_arrow_steps(
        plates,
        ArrowStep(stitch, "raster array<int>", drop=["parts"]),
        weigh=_estimate_raster_bytes,
    )


def find_cross_tile_outliers(
    windows: DataFrame, layout: DataFrame, settings: Detection = Detection()
) -> DataFrame:
    """Return one row per outlier, using neighbourhoods that extend into the eight adjacent windows.

    Only windows with the same print, layers and size are combined. Tiles missing from the layout are processed
    in isolation.
    """
    positioned = windows.join(
        broadcast_if_small(layout), "tile_id", "left"
    ).repartition("print_id", "layer")
    unmatched_tile_id = F.when(F.col("grid_row").isNull(), F.col("tile_id")).alias(
        "alone"
    )
    position_cols = (
        F.coalesce(axis, F.lit(0)).alias(axis) for axis in ("grid_row", "grid_col")
    )
    mosaics = positioned.groupBy(
        "print_id", "layer", "layers", "height", "width", unmatched_tile_id
    ).agg(F.collect_list(F.struct("tile_id", *position_cols, "images")).alias("parts"))

    def find_outliers(batch: pa.RecordBatch) -> Sequence:
        outliers = [
            _find_mosaic_outliers(*mosaic, settings)
            for mosaic in iter_records(batch, "parts", "height", "width")
        ]
        return [
            to_list_array(
                [len(points) for points in outliers],
                pa.concat_arrays(outliers),
                like=batch.column("parts"),
            )
        ]

    ddl = "points array<struct<tile_id:bigint,x:int,y:int,deviation:double>>"
    points = append_columns(mosaics, find_outliers, ddl, drop=["parts"]).select(
        "print_id", "layer", F.inline("points")
    )
    return points.select("print_id", "tile_id", "layer", "x", "y", "deviation")


def _estimate_raster_bytes(plates: pa.RecordBatch) -> int:
    """Estimate the size of the stitched images, which far exceeds that of the input frames if the grid is sparse."""
    return sum(
        4 * height * width for height, width in iter_records(plates, "height", "width")
    )


def _stitch_tiles(
    tiles: list[dict], first_row: int, first_col: int, height: int, width: int
) -> pa.Array:
    image = np.zeros((height, width), np.int32)
    null_mask = np.ones((height, width), bool)
    cell_height, cell_width = (
        max(tile[dim] for tile in tiles) for dim in ("height", "width")
    )
    for tile in tiles:
        x = (tile["grid_row"] - first_row) * cell_height
        y = (tile["grid_col"] - first_col) * cell_width
        region = np.s_[x : x + tile["height"], y : y + tile["width"]]
        image[region], null_mask[region] = (
            unpack_pixels(tile["pixels"], tile["height"], tile["width"]),
            False,
        )
    return pa.array(image.ravel(), mask=null_mask.ravel())


def _find_mosaic_outliers(
    tiles: list[dict], height: int, width: int, settings: Detection
) -> pa.StructArray:
    stacks = {
        (tile["grid_row"], tile["grid_col"]): unpack_stack(
            tile["images"], height, width
        )
        for tile in tiles
    }
    # The stencil needs over ten times the memory of its input images, so process the tiles in small chunks.
    chunk_size = 1 + CHUNK_BYTES // max(stack.nbytes for stack in stacks.values())
    chunks = (
        tiles[start : start + chunk_size] for start in range(0, len(tiles), chunk_size)
    )
    return pa.concat_arrays(
        [
            _find_tile_outliers(chunk, stacks, height, width, settings)
            for chunk in chunks
        ]
    )


def _find_tile_outliers(
    tiles: list[dict],
    stacks: dict[tuple, np.ndarray],
    height: int,
    width: int,
    settings: Detection,
) -> pa.StructArray:
    """Find the outliers in a subset of a mosaic's tiles, given all its ``stacks`` keyed by grid position."""
    valid_mask = np.zeros(
        (len(tiles), height + 2 * PATCH_MARGIN, width + 2 * PATCH_MARGIN), bool
    )
    padded = np.zeros(
        (WINDOW_LAYERS, *valid_mask.shape), np.result_type(*stacks.values())
    )
    for (tile_idx, tile), row_offset, col_offset in product(
        enumerate(tiles), (-1, 0, 1), (-1, 0, 1)
    ):
        if (
            stack := stacks.get(
                (tile["grid_row"] + row_offset, tile["grid_col"] + col_offset)
            )
        ) is not None:
            (rows, src_rows), (cols, src_cols) = _overlap_slices(
                row_offset, height
            ), _overlap_slices(col_offset, width)
            padded[:, tile_idx, rows, cols], valid_mask[tile_idx, rows, cols] = (
                stack[:, src_rows, src_cols],
                True,
            )
    deviations = masked_deviations(padded, settings, valid_mask)[
        :, PATCH_MARGIN:-PATCH_MARGIN, PATCH_MARGIN:-PATCH_MARGIN
    ]
    tile_idx, x, y = np.nonzero(deviations > settings.threshold)
    tile_ids = np.array([tile["tile_id"] for tile in tiles])
    return to_struct_array(
        tile_id=tile_ids[tile_idx], x=x, y=y, deviation=deviations[tile_idx, x, y]
    )


def _overlap_slices(offset: int, size: int) -> tuple[slice, slice]:
    """Return the (destination, source) slices for copying the tile at grid ``offset`` into a tile's padded image."""
    origin = PATCH_MARGIN + offset * size
    start = max(origin, 0)
    stop = min(origin + size, size + 2 * PATCH_MARGIN)
    return slice(start, stop), slice(start - origin, stop - origin)
