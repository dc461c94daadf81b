"""Find the solid parts of a print as the 3D connected components of its solid pixels.

Pixels are never exploded into rows. Each frame is reduced to its 2D regions, with edges to the regions they touch in
the frame below and in adjacent tiles. A region is identified by its first pixel in (layer, tile, row, column) order,
so the minimum id in a component is the first pixel of the part.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwatch.kernels.density import label_connected_components
from layerwatch.kernels.pixels import unpack_pixels
from layerwatch.operators.arrow import (
    append_columns,
    to_list_array,
    iter_records,
    to_struct_array,
)
from layerwatch.operators.frames import FRAME_KEY, TILE_KEY, pack_tiles
from layerwatch.operators.graphs import find_connected_components
from layerwatch.operators.partitioning import broadcast_if_small
from layerwatch.operators.sequences import (
    IMAGE_BLOCK_SPAN,
    compute_extent,
    with_predecessors,
)
from layerwatch.operators.windows import IMAGE_COLUMNS
from layerwatch.session import SMALL_ARROW_BATCH_CONF, session_defaults
from layerwatch.settings import Detection
from layerwatch.sources.storage import materialise

SLAB_LAYERS = 32

SLAB_LINKS = 2**20
"""Maximum number of edges that a task processes at once, unless a single layer has more."""

_POWDER_LABEL = -1
_REGION_ID_TYPE = "struct<print_id:string,layer:bigint,tile_id:bigint,pixel:bigint>"
_SIDE_SLICES = {
    "top": np.s_[0],
    "bottom": np.s_[-1],
    "left": np.s_[:, 0],
    "right": np.s_[:, -1],
}


def find_solid_parts(
    tiles: DataFrame,
    layout: DataFrame,
    settings: Detection = Detection(),
    slab_layers: int = SLAB_LAYERS,
) -> DataFrame:
    """Return one row per part: first pixel, last layer, ``pixels`` and ``saturated`` counts, and ``mean_temp``.

    Pixels are connected if they share a side within a layer or have the same position in consecutive frames of a
    tile. Frames of different sizes are never connected, and a tile missing from the layout has no adjacent tiles.
    """
    with session_defaults(tiles.sparkSession, SMALL_ARROW_BATCH_CONF):
        frames = materialise(
            _extract_frame_regions(tiles, settings).join(
                broadcast_if_small(layout), "tile_id", "left"
            )
        )
    edges = _build_vertical_edges(frames).unionByName(_build_horizontal_edges(frames))

    # Find components locally in slabs of a few layers, so only cross-slab edges need the distributed algorithm.
    edges = edges.select("*", "node.print_id").join(
        _compute_slab_size_overrides(frames, slab_layers), "print_id", "left"
    )
    slab_start = F.col("node.layer") - F.pmod(
        "node.layer", F.coalesce("slab_layers", F.lit(slab_layers))
    )
    slabs = edges.withColumn("slab_start", slab_start).groupBy(
        "print_id", "slab_start", "unlisted_tile"
    )
    slabs = materialise(
        slabs.applyInArrow(
            _find_slab_roots,
            f"node {_REGION_ID_TYPE}, slab_root {_REGION_ID_TYPE}, is_own boolean",
        )
    )
    slab_roots = slabs.filter("is_own").drop("is_own")
    cross_slab_edges = (
        slabs.filter("NOT is_own")
        .select("node", F.col("slab_root").alias("other"))
        .join(slab_roots, "node", "left")
    )
    roots = find_connected_components(
        cross_slab_edges.select(F.coalesce("slab_root", "node").alias("node"), "other")
    )

    regions = frames.select(*FRAME_KEY, "width", F.inline("regions")).withColumn(
        "node", _region_id("layer", "pixel")
    )
    regions = regions.join(slab_roots, "node", "left").withColumn(
        "node", F.coalesce("slab_root", "node")
    )
    parts = (
        regions.join(roots, "node", "left")
        .groupBy(F.coalesce("root", "node").alias("first"), "width")
        .agg(
            F.max("layer").alias("last_layer"),
            F.sum("pixels").alias("pixels"),
            F.sum("saturated").alias("saturated"),
            (F.sum("heat") / F.sum("pixels")).alias("mean_temp"),
        )
    )
    return parts.select(
        "first.print_id",
        F.col("first.layer").cast("int").alias("first_layer"),
        F.col("first.tile_id").alias("first_tile_id"),
        F.expr("first.pixel DIV width").cast("int").alias("first_x"),
        F.expr("first.pixel % width").cast("int").alias("first_y"),
        *parts.columns[2:],
    )


def _region_id(layer_col: str, pixel_col: str, tile_id_col: str = "tile_id") -> Column:
    return F.struct("print_id", layer_col, tile_id_col, pixel_col).cast(_REGION_ID_TYPE)


def _extract_frame_regions(tiles: DataFrame, settings: Detection) -> DataFrame:
    """Return each frame's ``regions``, their ``contacts`` with the frame below, and the labels along its sides."""
    packed = pack_tiles(tiles, settings)
    extent = compute_extent(tiles, "layer")
    lagged = with_predecessors(
        packed,
        TILE_KEY,
        "layer",
        ["layer", *IMAGE_COLUMNS],
        1,
        extent,
        IMAGE_BLOCK_SPAN,
        "arrival_id",
    )
    pixels_below = F.when(
        F.expr("height = height_1 AND width = width_1"), F.col("pixels_1")
    ).alias("below")

    def segment_frame(
        pixels: bytes, pixels_below: bytes | None, height: int, width: int
    ) -> list[pa.Array]:
        image = unpack_pixels(pixels, height, width)
        labels = _label_regions(image >= settings.empty_limit)
        solid_mask = labels != _POWDER_LABEL
        region_ids, region_index = np.unique(labels[solid_mask], return_inverse=True)
        metric_weights = {
            "pixels": None,
            "saturated": image[solid_mask] > settings.saturation_limit,
            "heat": image[solid_mask],
        }
        regions = to_struct_array(
            pixel=region_ids,
            **{
                name: np.bincount(region_index, weights).astype(int)
                for name, weights in metric_weights.items()
            },
        )

        lower_labels = _label_regions(
            unpack_pixels(pixels_below, height, width) >= settings.empty_limit
            if pixels_below
            else np.zeros_like(solid_mask)
        )
        upper_labels, lower_labels = np.divmod(
            np.unique(
                (labels * image.size + lower_labels)[
                    solid_mask & (lower_labels != _POWDER_LABEL)
                ]
            ),
            image.size,
        )
        return [
            regions,
            to_struct_array(pixel=upper_labels, lower=lower_labels),
            *(pa.array(labels[side]) for side in _SIDE_SLICES.values()),
        ]

    def segment_batch(batch: pa.RecordBatch) -> Sequence:
        columns = zip(
            *(
                segment_frame(*row)
                for row in iter_records(batch, "pixels", "below", "height", "width")
            )
        )
        return [
            to_list_array(
                list(map(len, arrays)),
                pa.concat_arrays(arrays),
                like=batch.column("pixels"),
            )
            for arrays in columns
        ]

    output_fields = [
        "regions array<struct<pixel:bigint,pixels:bigint,saturated:bigint,heat:bigint>>",
        "contacts array<struct<pixel:bigint,lower:bigint>>",
        *(f"{side}_side array<bigint>" for side in _SIDE_SLICES),
    ]
    frames = lagged.select(*FRAME_KEY, "layer_1", *IMAGE_COLUMNS, pixels_below)
    return append_columns(
        frames, segment_batch, ", ".join(output_fields), drop=["pixels", "below"]
    )


def _label_regions(solid_mask: np.ndarray) -> np.ndarray:
    """Label each solid pixel with the row-major index of the first pixel of its region."""
    is_run_start = solid_mask.copy()
    is_run_start[:, 1:] &= ~solid_mask[:, :-1]
    run_ids = is_run_start.cumsum().reshape(solid_mask.shape) * solid_mask
    is_overlap_start = (
        solid_mask[1:] & solid_mask[:-1] & (is_run_start[1:] | is_run_start[:-1])
    )
    run_starts = np.r_[_POWDER_LABEL, np.flatnonzero(is_run_start)]
    return run_starts[
        label_connected_components(
            len(run_starts),
            run_ids[1:][is_overlap_start],
            run_ids[:-1][is_overlap_start],
        )
    ][run_ids]


def _build_vertical_edges(frames: DataFrame) -> DataFrame:
    return frames.select(
        *FRAME_KEY, "layer_1", "grid_row", F.inline("contacts")
    ).select(
        _region_id("layer", "pixel").alias("node"),
        _region_id("layer_1", "lower").alias("other"),
        F.when(F.col("grid_row").isNull(), F.col("tile_id")).alias("unlisted_tile"),
    )


def _build_horizontal_edges(frames: DataFrame) -> DataFrame:
    def unpivot_sides(
        horizontal_side: str, vertical_side: str, offset: int
    ) -> DataFrame:
        """Unpivot two sides of each frame, keying each by the grid position below it or to its right."""
        stack_expr = f"stack(2, grid_row + {offset}, grid_col, 'x', {horizontal_side}, grid_row, grid_col + {offset}, 'y', {vertical_side})"
        side_columns = F.expr(stack_expr).alias("seam_row", "seam_col", "axis", "pixel")
        return frames.select(*FRAME_KEY, "height", "width", side_columns)

    neighbour_sides = unpivot_sides("bottom_side", "right_side", 1).withColumnsRenamed(
        {"tile_id": "other_tile", "pixel": "other"}
    )
    join_keys = ["print_id", "layer", "height", "width", "seam_row", "seam_col", "axis"]
    label_pairs = F.inline(F.array_distinct(F.arrays_zip("pixel", "other")))
    adjacent_labels = (
        unpivot_sides("top_side", "left_side", 0)
        .join(neighbour_sides, join_keys)
        .select(*FRAME_KEY, "other_tile", label_pairs)
    )
    return adjacent_labels.filter(F.least("pixel", "other") != _POWDER_LABEL).select(
        _region_id("layer", "pixel").alias("node"),
        _region_id("layer", "other", "other_tile").alias("other"),
        F.lit(None).cast("long").alias("unlisted_tile"),
    )


def _compute_slab_size_overrides(frames: DataFrame, slab_layers: int) -> DataFrame:
    """Return a reduced ``slab_layers`` for prints so porous that a regular slab could exceed :data:`SLAB_LINKS`."""
    max_edges = F.sum(F.size("contacts") + F.size("top_side") + F.size("left_side"))
    max_layers = F.greatest(F.floor(SLAB_LINKS / max_edges), F.lit(1)).alias("fitting")
    oversized_layers = (
        frames.groupBy("print_id", "layer")
        .agg(max_layers)
        .filter(F.col("fitting") < slab_layers)
    )
    return broadcast_if_small(
        materialise(
            oversized_layers.groupBy("print_id").agg(
                F.min("fitting").alias("slab_layers")
            )
        )
    )


def _find_slab_roots(links: pa.Table) -> pa.Table:
    """Map each region in a slab's edges, including those below the slab, to the minimum id of its local component."""
    endpoints = pa.concat_arrays(
        [*links.column("node").chunks, *links.column("other").chunks]
    )
    region_ids = np.column_stack(
        [endpoints.field(name).to_numpy() for name in ("layer", "tile_id", "pixel")]
    )
    unique_ids, first_index, inverse_index = np.unique(
        region_ids, axis=0, return_index=True, return_inverse=True
    )
    root_index = label_connected_components(
        len(unique_ids), *np.split(inverse_index.ravel(), 2)
    )
    is_own = unique_ids[:, 0] >= links.column("slab_start")[0].as_py()
    return pa.table(
        {
            "node": endpoints.take(first_index),
            "slab_root": endpoints.take(first_index[root_index]),
            "is_own": is_own,
        }
    )
