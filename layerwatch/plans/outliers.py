"""Batch jobs for detecting outlier pixels in the archive and comparing neighbourhood rules and thresholds."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.kernels.stencil import masked_deviations, padded_deviations
from layerwatch.operators.deviations import (
    DeviationRule,
    with_window_metrics,
    with_deviation_map,
    with_outliers,
)
from layerwatch.operators.frames import FRAME_KEY
from layerwatch.operators.mosaics import find_cross_tile_outliers
from layerwatch.operators.neighbourhoods import compute_neighbour_means
from layerwatch.operators.windows import build_archive_windows
from layerwatch.settings import LOW_SATURATION_LIMIT, Detection
from layerwatch.sinks.snapshots import publish
from layerwatch.sources.storage import new_scratch_path
from layerwatch.sources.tables import read_table


def outlier_points(
    spark: SparkSession,
    data_dir: str,
    settings: Detection = Detection(),
    rule: DeviationRule = masked_deviations,
) -> DataFrame:
    """Return one row per top-layer pixel whose near and outer neighbourhoods differ by more than the threshold."""
    windows = build_archive_windows(
        read_table(spark, data_dir, "tile_batches"), settings
    )
    return with_outliers(windows, settings, rule).select(
        *FRAME_KEY, "batch_id", F.inline("points")
    )


def outlier_points_padded(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Return outliers under the baseline rule, which uses unmasked values, zero padding and the full outer ring."""
    return outlier_points(spark, data_dir, settings, padded_deviations)


def write_outlier_lists(
    tiles: DataFrame, output: str, settings: Detection = Detection()
) -> DataFrame:
    """Publish one record per window with its outliers in row-major order, as input for ranking and clustering."""
    point_lists = with_outliers(
        build_archive_windows(tiles, settings), settings
    ).withColumnRenamed("saturated", "saturated_count")
    return publish(
        point_lists.select(
            *FRAME_KEY, "batch_id", "layers", "saturated_count", "points"
        ),
        output,
    )


def outlier_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outlier lists of all archive windows to a scratch path and return them."""
    return write_outlier_lists(
        read_table(spark, data_dir, "tile_batches"),
        new_scratch_path(spark, "outlier-lists"),
    )


def deviation_maps(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Return the full deviation map of each window so any threshold can be applied downstream."""
    maps = with_deviation_map(
        build_archive_windows(read_table(spark, data_dir, "tile_batches"), settings),
        settings,
    )
    return maps.select(
        *FRAME_KEY,
        "height",
        "width",
        F.array_max("deviations").alias("max_deviation"),
        "deviations",
    )


def seamless_outliers(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Detect outliers using cross-tile neighbourhoods to avoid false positives and negatives at tile borders."""
    windows = build_archive_windows(
        read_table(spark, data_dir, "tile_batches"), settings
    )
    return find_cross_tile_outliers(
        windows, read_table(spark, data_dir, "tile_layout"), settings
    )


def sparse_neighbour_means(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Compute near and outer neighbourhood means for sparse pixel readings, ignoring missing cells."""
    return compute_neighbour_means(
        read_table(spark, data_dir, "pixel_readings"), settings
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    limits: Sequence[int] = (LOW_SATURATION_LIMIT, Detection.saturation_limit),
    thresholds: Sequence[int] = (4000, 6000, 9000, 12000, 18000),
) -> DataFrame:
    """Count outliers and flagged windows per print for each (saturation limit, threshold) pair in a single pass."""
    settings_variants = [
        replace(Detection(), saturation_limit=limit) for limit in limits
    ]

    def count_outliers(stack: np.ndarray) -> np.ndarray:
        maps = (masked_deviations(stack, settings) for settings in settings_variants)
        return _count_flagged_pixels(
            deviations > threshold for deviations in maps for threshold in thresholds
        )

    sweep_structs = (
        F.expr(
            f"struct({limit} AS saturation_limit, {threshold} AS threshold, counts[{index}] AS found)"
        )
        for index, (limit, threshold) in enumerate(product(limits, thresholds))
    )
    windows = build_archive_windows(read_table(spark, data_dir, "tile_batches"))
    return (
        with_window_metrics(windows, count_outliers, "counts array<int>")
        .select("print_id", F.inline(F.array(*sweep_structs)))
        .groupBy("print_id", "saturation_limit", "threshold")
        .agg(
            F.count("*").alias("windows"),
            F.count_if(F.col("found") > 0).alias("flagged_windows"),
            F.sum("found").alias("outliers"),
        )
    )


def outlier_rule_agreement(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Count the pixels per print flagged by the masked rule only, the baseline rule only, and both."""
    outcomes = ("both_rules", "masked_only", "padded_only")

    def compare_rules(stack: np.ndarray) -> np.ndarray:
        masked, padded = (
            rule(stack, settings) > settings.threshold
            for rule in (masked_deviations, padded_deviations)
        )
        return _count_flagged_pixels(
            [masked & padded, masked & ~padded, padded & ~masked]
        )

    windows = build_archive_windows(
        read_table(spark, data_dir, "tile_batches"), settings
    )
    totals = (
        F.sum(F.col("counts")[index]).alias(name) for index, name in enumerate(outcomes)
    )
    return (
        with_window_metrics(windows, compare_rules, "counts array<int>")
        .groupBy("print_id")
        .agg(*totals)
    )


def _count_flagged_pixels(masks: Iterable[np.ndarray]) -> np.ndarray:
    """Return flagged pixel counts as an array with one row per window and one column per mask."""
    return np.array([list(map(np.count_nonzero, mask)) for mask in masks]).T
