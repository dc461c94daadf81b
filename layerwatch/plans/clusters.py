"""Reports on defect clusters within individual tiles, and diagnostics for tuning the clustering parameters."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerwatch.functions.lines import format_centroid_line
from layerwatch.functions.points import failure_centroids, is_valid_point_list
from layerwatch.functions.rasters import saturated_points
from layerwatch.operators import clustering
from layerwatch.operators.frames import FRAME_KEY, frames
from layerwatch.operators.partitioning import spread
from layerwatch.operators.quantiles import quantile, with_ranks
from layerwatch.settings import Detection
from layerwatch.sources.tables import read_table

ADJACENCY_RADIUS = 1.5
"""A radius that reaches the eight pixels around a pixel and no others."""


def point_density(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Return each point's neighbour count within the cluster radius and whether it is a core point."""
    points_df = clustering.explode_neighbour_counts(
        _read_valid_point_lists(spark, data_dir, "list_id"), settings
    )
    is_core = (F.col("neighbours") >= settings.min_points).alias("is_core")
    return points_df.select("list_id", "point_no", "x", "y", "neighbours", is_core)


def cluster_labels(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Return each point's cluster label and DBSCAN role: core, border or noise."""
    points_df = clustering.explode_labelled_points(
        _read_valid_point_lists(spark, data_dir, "list_id"), settings
    )
    role = (
        F.when(F.col("is_core"), "core")
        .when(F.col("cluster_no").isNotNull(), "border")
        .otherwise("noise")
    )
    return points_df.select(
        "list_id", "point_no", "x", "y", role.alias("role"), "cluster_no"
    )


def approx_cluster_labels(
    spark: SparkSession,
    data_dir: str,
    settings: Detection = Detection(),
    tolerance: float = 0.1,
) -> DataFrame:
    """Return approximate cluster labels, which are cheaper to compute for very dense point lists.

    The result lies between the exact clusterings at ``radius`` and at ``radius * (1 + tolerance)``.
    """
    point_lists_df = _read_valid_point_lists(spark, data_dir, "list_id")
    points_df = clustering.explode_labelled_points(
        point_lists_df, settings, slack=tolerance * settings.radius
    )
    return points_df.select("list_id", "point_no", "x", "y", "cluster_no")


def cluster_centroids(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Return each cluster's centroid, size, peak deviation and size rank within its point list."""
    size_rank_window = Window.partitionBy("list_id").orderBy(
        F.desc("points"), "cluster_no"
    )
    return (
        clustering.explode_labelled_points(
            _read_valid_point_lists(spark, data_dir, "list_id"), settings
        )
        .filter(F.col("cluster_no").isNotNull())
        .groupBy("list_id", "cluster_no")
        .agg(
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
            F.count("*").cast("int").alias("points"),
            F.max("deviation").alias("peak_deviation"),
        )
        .withColumn("size_rank", F.row_number().over(size_rank_window))
    )


def centroid_lines(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Return each point list's centroids and centroid channel line, using the failure sentinel for invalid lists."""
    point_lists_df = read_table(spark, data_dir, "point_lists").select(
        "list_id",
        F.col("batch_id").alias("seq_id"),
        "print_id",
        "tile_id",
        F.col("saturated_count").alias("saturated"),
        F.when(is_valid_point_list(F.col("points")), F.col("points")).alias("points"),
    )
    return (
        clustering.with_centroids(spread(point_lists_df), settings)
        .withColumn("centroids", F.coalesce("centroids", failure_centroids()))
        .withColumn("line", format_centroid_line(F.col("centroids")))
    )


def cluster_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    radii: Sequence[int] = (5, 10, 20, 30),
    minimums: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Count clusters and core, border and noise points per print for each combination of radius and ``min_points``."""
    count_columns = ("clusters", "core_points", "border_points", "noise_points")
    return (
        clustering.with_parameter_trials(
            _read_valid_point_lists(spark, data_dir, "print_id"), radii, minimums
        )
        .select("print_id", F.inline("trials"))
        .groupBy("print_id", F.col("radius").cast("int").alias("radius"), "min_points")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def core_radius_profile(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Summarise each print's core distances: the smallest radius at which each point becomes a core point."""
    point_lists_df = _read_valid_point_lists(spark, data_dir, "print_id").filter(
        F.array_size("points") >= settings.min_points
    )
    radius = F.sqrt("squared")
    occurrences = F.col("occurrences")
    histogram_df = (
        clustering.with_squared_core_radii(point_lists_df, settings)
        .select("print_id", F.explode("squared_radii").alias("squared"))
        .groupBy("print_id", "squared")
        .agg(F.count("*").alias("occurrences"), F.floor(radius).alias("pixels"))
    )
    count_within_radius = F.when(
        F.col("squared") <= settings.radius**2, occurrences
    ).otherwise(0)
    return (
        with_ranks(histogram_df, ["print_id"], ["pixels", "squared"], span=64)
        .groupBy("print_id")
        .agg(
            F.sum(occurrences).alias("points"),
            quantile(radius, 0.5).alias("median_radius"),
            quantile(radius, 0.9).alias("p90_radius"),
            F.sum(count_within_radius).alias(f"within_{settings.radius:g}"),
        )
    )


def saturated_regions(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Group each frame's saturated pixels into connected components to distinguish overheated areas from sparks."""
    frames_df = frames(
        read_table(spark, data_dir, "tile_batches"), points=saturated_points(settings)
    )
    pixels_df = clustering.explode_labelled_points(
        frames_df.select(*FRAME_KEY, "height", "width", "points"),
        replace(settings, radius=ADJACENCY_RADIUS, min_points=1),
    )
    return (
        pixels_df.groupBy(*FRAME_KEY, "cluster_no")
        .agg(
            F.min("x").alias("first_x"),
            F.min_by("y", "point_no").alias("first_y"),
            F.count("*").cast("int").alias("pixels"),
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
            F.expr("bool_or(x IN (0, height - 1) OR y IN (0, width - 1))").alias(
                "touches_edge"
            ),
        )
        .drop("cluster_no")
    )


def _read_valid_point_lists(
    spark: SparkSession, data_dir: str, key_column: str
) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "point_lists")
        .select(key_column, "points")
        .filter(is_valid_point_list(F.col("points")))
    )
