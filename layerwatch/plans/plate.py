"""Reports on defect locations on the build plate and their extent across tiles and layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.functions.numbers import floor_div
from layerwatch.operators.plate import (
    find_layer_clusters,
    track_clusters,
    find_defect_volumes,
)
from layerwatch.operators.sites import build_plate_sites, explode_reported_points
from layerwatch.settings import Detection
from layerwatch.sources.tables import read_table


def plate_clusters(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Cluster each layer across the whole plate so a defect on a tile border is counted once."""
    return find_layer_clusters(_read_plate_sites(spark, data_dir), settings).drop(
        "sum_x", "sum_y"
    )


def defect_volumes(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Group outlier points across layers and tiles into 3D defects and return their extent, size and centroid."""
    return find_defect_volumes(_read_plate_sites(spark, data_dir), settings)


def defect_tracks(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Trace each cluster back to the layer where its defect originated."""
    return track_clusters(_read_plate_sites(spark, data_dir), settings)


def plate_heatmap(spark: SparkSession, data_dir: str, side: int = 20) -> DataFrame:
    """Count defect sites, affected layers and affected prints per grid cell to locate the machine's problem areas."""
    cell_cols = [
        floor_div(F.col(axis), side).cast("int").alias(f"cell_{axis}") for axis in "xy"
    ]
    return (
        _read_plate_sites(spark, data_dir)
        .groupBy(*cell_cols, "print_id", "layer")
        .agg(F.count("*").alias("points"))
        .groupBy("cell_x", "cell_y")
        .agg(
            F.sum("points").alias("points"),
            F.count("*").alias("layers"),
            F.count_distinct("print_id").alias("prints"),
        )
    )


def approx_defect_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct flagged pixels in each print.

    Pixels are aggregated into 64-bit bitmaps before the shuffle. The bitmaps are mergeable like a sketch and
    bounded by the plate size, but give an exact count.
    """
    bitmaps = (
        explode_reported_points(read_table(spark, data_dir, "point_lists"))
        .groupBy("print_id", "tile_id", "x", F.shiftright("y", 6))
        .agg(
            F.count("*").alias("points"),
            F.expr("bit_or(shiftleft(1L, y & 63))").alias("flagged"),
        )
    )
    footprint = F.sum(F.bit_count("flagged")).alias("footprint")
    return bitmaps.groupBy("print_id").agg(F.sum("points").alias("points"), footprint)


def frequent_defect_pixels(
    spark: SparkSession, data_dir: str, one_in: int = 20000
) -> DataFrame:
    """Return the camera pixels that account for at least 1 / ``one_in`` of all reported points.

    Key cardinality is bounded by the camera resolution, so exact counting is as cheap as a sketch.
    """
    points = explode_reported_points(read_table(spark, data_dir, "point_lists"))
    hit_counts = points.groupBy("tile_id", "x", "y").agg(F.count("*").alias("hits"))
    total_points = hit_counts.agg(F.sum("hits")).scalar()
    return hit_counts.withColumn("total_points", total_points).filter(
        F.col("hits") * one_in >= F.col("total_points")
    )


def _read_plate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_plate_sites(
        read_table(spark, data_dir, "point_lists"),
        read_table(spark, data_dir, "tile_layout"),
    )
