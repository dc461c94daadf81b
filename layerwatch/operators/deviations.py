"""Temperature deviations of windows. These transforms need no shuffle and support batch and streaming DataFrames.

Each transform drops the ``images`` column and produces null results for rows where it is null.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from layerwatch.kernels.pixels import unpack_stack
from layerwatch.kernels.stencil import masked_deviations
from layerwatch.operators.arrow import (
    ArrowStep,
    append_columns,
    apply_arrow_steps,
    to_list_array,
    iter_records,
    to_struct_array,
)
from layerwatch.operators.clustering import centroid_step
from layerwatch.settings import WINDOW_LAYERS, Detection

DeviationRule = Callable[[np.ndarray, Detection], np.ndarray]
"""A function that computes the deviation of each top-layer pixel from a stack of layers."""

_MAX_STACK_PIXELS = 2**15
"""Top-layer pixels per stack: large enough to amortise call overhead, small enough to fit in the CPU cache."""


def with_outliers(
    windows: DataFrame,
    settings: Detection = Detection(),
    rule: DeviationRule = masked_deviations,
) -> DataFrame:
    """Add ``points``, the top-layer pixels whose deviation exceeds the threshold, in row-major order."""
    return apply_arrow_steps(windows, _outlier_step(settings, rule, by_column=False))


def with_defects(
    windows: DataFrame,
    settings: Detection = Detection(),
    rule: DeviationRule = masked_deviations,
    by_column: bool = False,
) -> DataFrame:
    """Add outlier ``points`` and their cluster ``centroids``; order is row-major, or column-major if ``by_column``."""
    return apply_arrow_steps(
        windows, _outlier_step(settings, rule, by_column), centroid_step(settings)
    )


def with_deviation_map(
    windows: DataFrame, settings: Detection = Detection()
) -> DataFrame:
    """Add ``deviations``, row-major like the top-layer raster, with null for pixels that have no outer cells."""

    def compute_flat_deviations(stack: np.ndarray) -> np.ndarray:
        return masked_deviations(stack, settings).reshape(stack.shape[1], -1)

    return with_window_metrics(
        windows, compute_flat_deviations, "deviations array<double>"
    )


def with_window_metrics(
    windows: DataFrame, metric_fn: Callable[[np.ndarray], np.ndarray], ddl: str
) -> DataFrame:
    """Add the array column defined by ``ddl``, holding the metrics computed by ``metric_fn``.

    ``metric_fn`` maps a layers x windows x height x width stack to one row of metrics per window. NaN becomes null.
    """

    def compute_metrics(batch: pa.RecordBatch) -> Sequence:
        metrics = [
            row for stack in _iter_window_stacks(batch) for row in metric_fn(stack)
        ]
        values = pa.array(np.concatenate(metrics) if metrics else [], from_pandas=True)
        return [_to_window_lists(batch, list(map(len, metrics)), values)]

    return append_columns(windows, compute_metrics, ddl, drop=["images"])


def _outlier_step(
    settings: Detection, rule: DeviationRule, by_column: bool
) -> ArrowStep:
    def find_outliers(batch: pa.RecordBatch) -> Sequence:
        outliers = [(np.empty(0, int),) * 4]
        for stack in _iter_window_stacks(batch):
            deviations = rule(stack, settings)
            window_idx, x, y = np.unravel_index(
                np.flatnonzero(deviations > settings.threshold), deviations.shape
            )
            if by_column:
                order = np.lexsort((x, y, window_idx))
                x, y = x[order], y[order]
            outliers.append(
                (
                    np.bincount(window_idx, minlength=len(deviations)),
                    x,
                    y,
                    deviations[window_idx, x, y],
                )
            )
        lengths, x, y, deviation = map(np.concatenate, zip(*outliers))
        return [
            _to_window_lists(
                batch, lengths, to_struct_array(x=x, y=y, deviation=deviation)
            )
        ]

    return ArrowStep(
        find_outliers,
        "points array<struct<x:int,y:int,deviation:double>>",
        drop=["images"],
    )


def _iter_window_stacks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the batch's non-null windows in order, stacking consecutive windows of the same size."""
    windows = (
        row
        for row in iter_records(batch, "images", "height", "width")
        if row[0] is not None
    )
    for (height, width), same_size in groupby(windows, key=lambda row: row[1:]):
        while chunk := list(
            islice(same_size, 1 + _MAX_STACK_PIXELS // (height * width))
        ):
            images = [row[0][layer] for layer in range(WINDOW_LAYERS) for row in chunk]
            yield unpack_stack(images, height, width).reshape(
                WINDOW_LAYERS, len(chunk), height, width
            )


def _to_window_lists(
    batch: pa.RecordBatch, lengths: Sequence[int], values: pa.Array
) -> pa.ListArray:
    """Split ``values`` into one list per row with non-null ``images``."""
    images = batch.column("images")
    row_lengths = np.zeros(len(batch), int)
    row_lengths[images.is_valid().to_numpy(zero_copy_only=False)] = lengths
    return to_list_array(row_lengths, values, like=images)
