"""Batch jobs for the end-to-end detection pipeline: saturation, outlier detection, ranking and clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.functions.points import top_points_by_deviation
from layerwatch.kernels.stencil import padded_deviations
from layerwatch.operators.deviations import with_defects, with_outliers
from layerwatch.operators.frames import FRAME_KEY, TILE_KEY
from layerwatch.operators.messages import decode_tiles, with_payload
from layerwatch.operators.sequences import (
    IMAGE_BLOCK_SPAN,
    compute_extent,
    with_predecessors,
)
from layerwatch.operators.windows import (
    IMAGE_COLUMNS,
    NUM_PREDECESSORS,
    build_archive_windows,
    window_values,
    has_matching_sizes,
    build_frame_windows,
)
from layerwatch.settings import DEFECT_QUERY, Detection
from layerwatch.sinks.snapshots import publish
from layerwatch.sources.storage import new_scratch_path
from layerwatch.sources.tables import read_table


def write_defect_report(
    tiles: DataFrame, output: str, settings: Detection = Detection()
) -> DataFrame:
    """Publish each window's saturated pixel count, five largest deviations and defect centroids.

    Invalid and duplicate rows are skipped. A rerun overwrites the report.
    """
    defects_df = with_defects(build_archive_windows(tiles, settings), settings)
    top_points = top_points_by_deviation(F.col("points")).alias("top_points")
    return publish(
        defects_df.select(
            *FRAME_KEY, "batch_id", "layers", "saturated", top_points, "centroids"
        ),
        output,
    )


def defect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the defect report for the tile archive with the default settings."""
    return write_defect_report(
        read_table(spark, data_dir, "tile_batches"),
        new_scratch_path(spark, "defect-report"),
    )


def write_baseline_answers(
    messages: DataFrame,
    output: str,
    settings: Detection = Detection(),
    span: int = IMAGE_BLOCK_SPAN,
) -> DataFrame:
    """Publish the baseline answer to every decodable message, as columns and as a MessagePack ``payload``.

    Windows are built in arrival order and scored with the zero-padded deviation kernel. A message that does not
    complete a window still gets an answer, with an empty centroid list.
    """
    tiles_df = decode_tiles(
        messages.select("message_id", "payload"),
        "pixels",
        "saturated",
        settings=settings,
    )
    valid_df = tiles_df.filter(F.col("fault").isNull())
    extent = compute_extent(messages, "message_id")
    lagged_df = with_predecessors(
        valid_df, TILE_KEY, "message_id", IMAGE_COLUMNS, NUM_PREDECESSORS, extent, span
    )

    base_columns = ["message_id", "batch_id", *TILE_KEY, "saturated"]
    windows_df = lagged_df.select(
        *base_columns,
        "height",
        "width",
        F.when(has_matching_sizes(), window_values("pixels")).alias("images")
    )
    defects_df = with_defects(windows_df, settings, padded_deviations, by_column=True)
    answers_df = defects_df.select(
        *base_columns, F.coalesce("centroids", F.array()).alias("centroids")
    )
    payload_struct = F.struct(
        "batch_id",
        F.lit(DEFECT_QUERY).alias("query"),
        *TILE_KEY,
        "saturated",
        "centroids"
    )
    return publish(with_payload(answers_df, payload_struct), output)


def padded_defect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline answers for the stored raw messages."""
    messages_df = read_table(spark, data_dir, "raw_messages")
    return write_baseline_answers(
        messages_df, new_scratch_path(spark, "baseline")
    ).drop("payload")


def layer_summary(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Summarise saturation and outliers per print and layer, with the change in saturation from the previous layer."""
    tiles_df = read_table(spark, data_dir, "tile_batches")
    outlier_count = F.col("found")
    layers_df = (
        with_outliers(build_frame_windows(tiles_df, settings), settings)
        .select(*FRAME_KEY, "saturated", F.array_size("points").alias("found"))
        .groupBy("print_id", "layer")
        .agg(
            F.count("*").alias("tiles"),
            F.sum("saturated").alias("saturated"),
            F.count(outlier_count).alias("windows"),
            F.coalesce(F.sum(outlier_count), F.lit(0)).alias("outliers"),
            F.min(F.when(outlier_count > 0, F.struct(-outlier_count, "tile_id")))[
                "tile_id"
            ].alias("worst_tile_id"),
        )
    )
    saturated_change = (F.col("saturated") - F.col("saturated_1")).alias(
        "saturated_change"
    )
    lagged_df = with_predecessors(
        layers_df,
        ["print_id"],
        "layer",
        ["saturated"],
        1,
        compute_extent(tiles_df, "layer"),
    )
    return lagged_df.select(
        "print_id",
        "layer",
        "tiles",
        "saturated",
        saturated_change,
        "windows",
        "outliers",
        "worst_tile_id",
    )


def print_summary(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Summarise quality per print: window, outlier and defect cluster counts, and the first layer with a defect."""
    windows_df = build_frame_windows(
        read_table(spark, data_dir, "tile_batches"), settings
    )
    cluster_count = F.array_size("centroids")
    return (
        with_defects(windows_df, settings)
        .groupBy("print_id")
        .agg(
            F.count("*").alias("frames"),
            F.count("points").alias("windows"),
            F.coalesce(F.sum(F.array_size("points")), F.lit(0)).alias("outliers"),
            F.coalesce(F.sum(cluster_count), F.lit(0)).alias("clusters"),
            F.max(F.array_max("centroids.count")).alias("largest_cluster"),
            F.min(F.when(cluster_count > 0, F.col("layer"))).alias(
                "first_defect_layer"
            ),
        )
    )
