"""Reports on printed part quality and detector accuracy."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerwatch.kernels.stencil import masked_deviations
from layerwatch.operators.deviations import with_window_metrics
from layerwatch.operators.frames import FRAME_KEY
from layerwatch.operators.solids import find_solid_parts
from layerwatch.operators.windows import build_archive_windows
from layerwatch.settings import Detection
from layerwatch.sources.tables import read_table


def part_quality_report(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Report size and overheating for each solid part of a print so defective parts can be scrapped individually."""
    tiles, layout = (
        read_table(spark, data_dir, name) for name in ("tile_batches", "tile_layout")
    )
    return find_solid_parts(tiles, layout, settings)


def compute_accuracy_curve(
    tiles: DataFrame, inspections: DataFrame, settings: Detection = Detection()
) -> DataFrame:
    """Compute true positives, false positives, precision and recall at each alarm ``level``.

    A window's level is the floor of its maximum deviation, and it counts as positive at or below that level. Its label
    is the latest X-ray result for its top frame. Windows with no label or no defined deviation are excluded.
    """

    def compute_max_deviation(stack: np.ndarray) -> np.ndarray:
        return np.fmax.reduce(masked_deviations(stack, settings), axis=(1, 2))[:, None]

    valid_inspections = inspections.filter(F.col("porous").isNotNull())
    labels = valid_inspections.groupBy(*FRAME_KEY).agg(
        F.max_by("porous", "inspection_id").alias("porous")
    )
    peaks = with_window_metrics(
        build_archive_windows(tiles, settings),
        compute_max_deviation,
        "peak array<double>",
    )
    levels = peaks.select(
        *FRAME_KEY, F.floor(F.col("peak")[0]).cast("int").alias("level")
    ).dropna()
    level_counts = levels.join(labels, list(FRAME_KEY)).groupBy("level")
    level_counts = level_counts.agg(
        F.count_if("porous").alias("porous"),
        F.count_if(~F.col("porous")).alias("sound"),
    )

    # Unpartitioned windows are safe: the saturation limit bounds the number of levels, regardless of archive size.
    cumulative_window = Window.orderBy(F.desc("level"))
    true_positives = F.sum("porous").over(cumulative_window)
    false_positives = F.sum("sound").over(cumulative_window)
    return level_counts.select(
        "level",
        true_positives.alias("true_alarms"),
        false_positives.alias("false_alarms"),
        (true_positives / (true_positives + false_positives)).alias("precision"),
        F.try_divide(true_positives, F.sum("porous").over(Window.partitionBy())).alias(
            "recall"
        ),
    )


def detector_accuracy_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation detector's precision-recall curve from the stored tiles and inspections."""
    return compute_accuracy_curve(
        read_table(spark, data_dir, "tile_batches"),
        read_table(spark, data_dir, "tile_inspections"),
    )
