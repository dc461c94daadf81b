"""Temperature distributions per print. Pixels are pre-aggregated within tasks rather than exploded into rows."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerwatch.functions.numbers import floor_div
from layerwatch.kernels.pixels import is_melt, unpack_pixels
from layerwatch.operators.arrow import iter_records
from layerwatch.operators.frames import (
    deduplicate_frames,
    compute_frame_metric,
    pack_tiles,
)
from layerwatch.settings import Detection
from layerwatch.sources.tables import read_table

_LAYERS_PER_SUMMARY = 32


def temperature_histogram(
    spark: SparkSession, data_dir: str, bin_width: int = 1000
) -> DataFrame:
    """Compute each print's pixel count and cumulative share per temperature bin, to help assess detection limits."""

    def compute_histogram(raster: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bins = raster // bin_width
        min_bin = bins.min()
        counts = np.bincount(bins - min_bin)
        nonempty_bins = np.flatnonzero(counts)
        return (nonempty_bins + min_bin) * bin_width, counts[nonempty_bins]

    column_ddl = "bins struct<bin_start:array<bigint>,pixels:array<bigint>>"
    bin_counts = (
        compute_frame_metric(
            read_table(spark, data_dir, "tile_batches"), compute_histogram, column_ddl
        )
        .select("print_id", F.inline(F.arrays_zip("bins.bin_start", "bins.pixels")))
        .groupBy("print_id", F.col("bin_start").cast("int").alias("bin_start"))
        .agg(F.sum("pixels").alias("pixels"))
    )
    print_window = Window.partitionBy("print_id")
    cumulative_share = F.sum("pixels").over(print_window.orderBy("bin_start")) / F.sum(
        "pixels"
    ).over(print_window)
    return bin_counts.withColumn("cumulative_share", cumulative_share)


def approx_temperature_quantiles(
    spark: SparkSession,
    data_dir: str,
    settings: Detection = Detection(),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate each print's p1, p50 and p99 melt temperatures, with a rank error of at most 1 / ``accuracy``.

    Each task sorts its pixels per print, splits them into ``accuracy`` equal-frequency buckets and emits only each
    bucket's maximum and count. Merging these summaries by value leaves at most one row per print and temperature.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for print_id, images in groupby(
                iter_records(batch, "print_id", "pixels", "height", "width"),
                itemgetter(0),
            ):
                values = np.concatenate(
                    [unpack_pixels(*image).ravel() for _, *image in images]
                )
                melt_temps = np.sort(values[is_melt(values, settings)])
                boundaries = np.unique(
                    np.arange(accuracy + 1) * len(melt_temps) // accuracy
                )
                max_temps = melt_temps[boundaries[1:] - 1].astype(np.int32)
                counts = np.diff(boundaries)
                yield pa.record_batch(
                    {
                        "print_id": pa.repeat(print_id, len(counts)),
                        "temp": max_temps,
                        "pixels": counts,
                    }
                )

    packed = pack_tiles(read_table(spark, data_dir, "tile_batches"), settings)
    partitioned = packed.withColumn(
        "band", floor_div(F.col("layer"), _LAYERS_PER_SUMMARY)
    ).repartition("print_id", "band")
    merged = (
        deduplicate_frames(partitioned, "band")
        .mapInArrow(summarise_partition, "print_id string, temp int, pixels bigint")
        .groupBy("print_id", "temp")
        .agg(F.sum("pixels").alias("pixels"))
    )
    print_window = Window.partitionBy("print_id")
    cumulative_share = F.sum("pixels").over(print_window.orderBy("temp")) / F.sum(
        "pixels"
    ).over(print_window)
    percentiles = (
        F.min(F.when(F.col("share") >= p / 100, F.col("temp"))).alias(f"p{p:02d}")
        for p in (1, 50, 99)
    )
    return (
        merged.withColumn("share", cumulative_share)
        .groupBy("print_id")
        .agg(F.sum("pixels").alias("pixels"), *percentiles)
    )
