"""Three-layer sliding windows, the unit on which deviations are computed.

A window row has ``images``, the three packed images from bottom to top, and their ``height`` and ``width``.
``images`` is null if a predecessor is missing, an image is unreadable or the sizes differ.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwatch.operators.frames import FRAME_KEY, TILE_KEY, pack_tiles
from layerwatch.operators.sequences import (
    IMAGE_BLOCK_SPAN,
    compute_extent,
    with_predecessors,
)
from layerwatch.settings import WINDOW_LAYERS, Detection

NUM_PREDECESSORS = WINDOW_LAYERS - 1
IMAGE_COLUMNS = ("height", "width", "pixels")

_LAG_SUFFIXES = [*(f"_{offset}" for offset in range(NUM_PREDECESSORS, 0, -1)), ""]


def window_values(column: str) -> Column:
    """Return an array of a column's values in the two preceding rows and the current row, oldest first."""
    return F.array(*(column + suffix for suffix in _LAG_SUFFIXES))


def members_by_layer(order: str, columns: Sequence[str]) -> Column:
    """Return a row and its two predecessors as an array of structs, sorted ascending by layer, then by ``order``."""
    fields = ["layer", order, *columns]
    select_lists = (
        ", ".join(f"{name}{suffix} AS {name}" for name in fields)
        for suffix in _LAG_SUFFIXES
    )
    return F.sort_array(
        F.array(*(F.expr(f"struct({select_list})") for select_list in select_lists))
    )


def has_matching_sizes() -> Column:
    """Return whether a row has both predecessors and all three images are the same size; never null."""
    conditions = (
        f"{dimension} = {dimension}{suffix}"
        for dimension in ("height", "width")
        for suffix in _LAG_SUFFIXES[:-1]
    )
    return F.expr(f"coalesce(height > 0 AND {' AND '.join(conditions)}, false)")


def build_frame_windows(
    tiles: DataFrame, settings: Detection = Detection(), span: int = IMAGE_BLOCK_SPAN
) -> DataFrame:
    """Return every frame of an archive with its ``saturated`` count and the window that ends at that frame.

    The window includes the tile's two nearest lower frames, regardless of layer gaps. Images are shuffled once, by
    tile and block of ``span`` layers, and deduplicated in the same shuffle.
    """
    packed = pack_tiles(tiles, settings)
    extent = compute_extent(tiles, "layer")
    lagged = with_predecessors(
        packed,
        TILE_KEY,
        "layer",
        ["layer", *IMAGE_COLUMNS],
        NUM_PREDECESSORS,
        extent,
        span,
        "arrival_id",
    )
    layers = window_values("layer").alias("layers")
    images = F.when(has_matching_sizes(), window_values("pixels")).alias("images")
    return lagged.select(
        *FRAME_KEY, "batch_id", layers, "saturated", "height", "width", images
    )


def build_archive_windows(
    tiles: DataFrame, settings: Detection = Detection(), span: int = IMAGE_BLOCK_SPAN
) -> DataFrame:
    """Return the archive's windows with non-null ``images``, with the ids and saturated count of their top frame."""
    return build_frame_windows(tiles, settings, span).filter(
        F.col("images").isNotNull()
    )
