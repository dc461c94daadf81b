"""Predict a pixel's temperature from the two layers below it, with one ridge regression per print."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.kernels.pixels import is_melt
from layerwatch.operators.deviations import with_window_metrics
from layerwatch.operators.windows import build_archive_windows
from layerwatch.settings import Detection
from layerwatch.sources.tables import read_table

_LAYERS = ("bottom", "middle", "top")
_LAYER_PAIRS = list(combinations_with_replacement(_LAYERS, 2))


def fit_carryover(
    windows: DataFrame,
    settings: Detection = Detection(),
    l2_penalty: float = 10000.0,
    min_samples: int = 100,
) -> DataFrame:
    """Fit ``top = intercept + w_middle * middle + w_bottom * bottom`` per print and return the coefficients and RMSE.

    Samples are the pixel positions classified as melt in all three layers. The fit minimises the mean squared error
    plus ``l2_penalty`` times the squared weights. Each window is reduced to ten exact sums, so one aggregation and a
    closed-form solution fit all prints at once.
    """

    def compute_moments(stack: np.ndarray) -> np.ndarray:
        pixels = stack.reshape(*stack.shape[:2], -1)
        is_sample = is_melt(pixels, settings).all(axis=0)
        samples = (pixels * is_sample).astype(np.int64)
        products = (
            np.einsum("wp,wp->w", a, b)
            for a, b in combinations_with_replacement(samples, 2)
        )
        return np.column_stack([is_sample.sum(axis=1), *samples.sum(axis=2), *products])

    moment_names = ["samples", *_LAYERS, *map("_".join, _LAYER_PAIRS)]
    sums = (
        with_window_metrics(windows, compute_moments, "moments array<bigint>")
        .groupBy("print_id")
        .agg(
            *(
                F.sum(F.col("moments")[index].cast("decimal(28,0)")).alias(name)
                for index, name in enumerate(moment_names)
            )
        )
        .filter(F.col("samples") >= min_samples)
    )
    count = F.col("samples").cast("double")

    def covariance(a: str, b: str) -> Column:
        return (
            (F.col("samples") * F.col(f"{a}_{b}") - F.col(a) * F.col(b)).cast("double")
            / count
            / count
        )

    stats = sums.withColumns(
        {
            **{name: F.col(name).cast("double") / count for name in _LAYERS},
            **{f"{a}_{b}": covariance(a, b) for a, b in _LAYER_PAIRS},
        }
    )
    bb, bm, bt, mm, mt, tt = (F.col("_".join(pair)) for pair in _LAYER_PAIRS)
    determinant = (mm + l2_penalty) * (bb + l2_penalty) - bm * bm
    weights = {
        "w_middle": (mt * (bb + l2_penalty) - bt * bm) / determinant,
        "w_bottom": (bt * (mm + l2_penalty) - mt * bm) / determinant,
    }
    wm, wb = F.col("w_middle"), F.col("w_bottom")
    mse = tt - 2 * (wm * mt + wb * bt) + wm * wm * mm + 2 * wm * wb * bm + wb * wb * bb
    return stats.withColumns(weights).select(
        "print_id",
        F.col("samples").cast("long").alias("samples"),
        (F.col("top") - wm * F.col("middle") - wb * F.col("bottom")).alias("intercept"),
        *weights,
        F.sqrt(F.greatest(mse, F.lit(0.0))).alias("rmse"),
    )


def next_layer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the heat carry-over model for every print in the archive that has enough samples."""
    return fit_carryover(
        build_archive_windows(read_table(spark, data_dir, "tile_batches"))
    )
