"""Stencil computation of the near and outer neighbourhood means for each pixel in the top layer of a stack.

A stack's first axis is the layer, bottom first, and its last two are row and column. An optional batch axis in between
allows many small windows to be processed in one call.

A neighbourhood consists of one diamond per layer, and each diamond decomposes into horizontal runs of pixels. The stack
is padded and flattened, so every run sum, and in turn every diamond, is a sum of shifted views of one contiguous array.
All sums use integer arithmetic with a single final division, so ties and threshold comparisons are exact.
"""

import math

import numpy as np

from layerwatch.kernels.pixels import is_melt
from layerwatch.settings import Detection

NEAR_DISTANCE = 2
"""Maximum Manhattan distance of a near cell, including depth."""

OUTER_DISTANCE = 4
"""Maximum Manhattan distance of an outer cell."""

PATCH_MARGIN = 2
"""Number of rows and columns on each side of a pixel that the masked rule includes."""

_MAX_CACHED_SHAPES = 64
_cell_count_cache: dict[tuple[int, ...], tuple[np.ndarray, np.ndarray]] = {}


def masked_deviations(
    stack: np.ndarray, settings: Detection, inside: np.ndarray | None = None
) -> np.ndarray:
    """Compute deviations with the standard rule: zero powder and saturated values, and exclude out-of-bounds cells.

    ``inside`` is a mask of the pixels that belong to the image, for images that do not fill the whole rectangle.
    Pixels with no outer cells get NaN.
    """
    sums = _ring_sums(stack * is_melt(stack, settings), PATCH_MARGIN)
    if inside is not None:
        return _difference_of_means(
            sums, _ring_sums(np.broadcast_to(inside, stack.shape), PATCH_MARGIN)
        )
    shape = (len(stack), *stack.shape[-2:])
    if shape not in _cell_count_cache:
        if len(_cell_count_cache) == _MAX_CACHED_SHAPES:
            _cell_count_cache.clear()
        _cell_count_cache[shape] = _ring_sums(np.ones(shape, bool), PATCH_MARGIN)
    return _difference_of_means(sums, _cell_count_cache[shape])


def padded_deviations(stack: np.ndarray, settings: Detection) -> np.ndarray:
    """Compute deviations with the baseline rule: raw values, zero padding and the full outer ring.

    Only pixels strictly between the empty and saturation limits are evaluated; the rest get NaN.
    """
    n_near, n_total = (
        sum(
            2 * half_width + 1
            for _, _, half_width in _neighbourhood_runs(
                len(stack), distance, OUTER_DISTANCE
            )
        )
        for distance in (NEAR_DISTANCE, OUTER_DISTANCE)
    )
    deviations = _difference_of_means(
        _ring_sums(stack, OUTER_DISTANCE), (n_near, n_total - n_near)
    )
    deviations[
        (stack[-1] <= settings.empty_limit) | (stack[-1] >= settings.saturation_limit)
    ] = np.nan
    return deviations


def _neighbourhood_runs(
    n_layers: int, distance: int, margin: int
) -> list[tuple[int, int, int]]:
    """Return the depth, row offset and half-width of each horizontal run in a neighbourhood."""
    return [
        (depth, row_offset, min(margin, distance - depth - abs(row_offset)))
        for depth in range(n_layers)
        for row_offset in range(-margin, margin + 1)
        if depth + abs(row_offset) <= distance
    ]


def _ring_sums(stack: np.ndarray, margin: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum the near and the outer cells within ``margin`` rows and columns of each top-layer pixel."""
    n_layers, *batch_shape, height, width = stack.shape
    layer_shape = (*batch_shape, height + margin, width + margin)
    layer_size = math.prod(layer_shape)
    padding = margin * layer_shape[-1]
    flat = np.zeros(
        n_layers * layer_size + 2 * padding,
        np.int32 if stack.itemsize <= 2 else np.int64,
    )
    flat[padding:-padding].reshape(n_layers, *layer_shape)[..., :height, :width] = (
        stack[::-1]
    )

    run_sums = [flat]
    for half_width in range(1, margin + 1):
        next_sums = run_sums[-1].copy()
        next_sums[half_width:] += flat[:-half_width]
        next_sums[:-half_width] += flat[half_width:]
        run_sums.append(next_sums)

    def sum_within(distance: int) -> np.ndarray:
        total = np.zeros(layer_size, flat.dtype)
        for depth, row_offset, half_width in _neighbourhood_runs(
            n_layers, distance, margin
        ):
            start = padding + depth * layer_size + row_offset * layer_shape[-1]
            total += run_sums[half_width][start : start + layer_size]
        return total.reshape(layer_shape)[..., :height, :width].copy()

    near_sum = sum_within(NEAR_DISTANCE)
    return near_sum, sum_within(OUTER_DISTANCE) - near_sum


def _difference_of_means(sums: tuple, counts: tuple) -> np.ndarray:
    (near_sum, outer_sum), (n_near, n_outer) = sums, counts
    with np.errstate(invalid="ignore"):
        return np.abs(near_sum * n_outer - outer_sum * n_near) / (n_near * n_outer)
