"""Conversion between rasters and tables with one row per pixel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwatch.functions.rasters import area, index_to_coordinates
from layerwatch.operators.frames import FRAME_KEY


def explode_pixels(images: DataFrame, *columns: str) -> DataFrame:
    """Explode rasters to one row per pixel with the given columns, ``x``, ``y`` and ``temp``."""
    exploded = images.select(
        *columns, "width", F.posexplode("raster").alias("index", "temp")
    )
    return exploded.select(*columns, *index_to_coordinates(F.col("index")), "temp")


def rasters_from_pixels(readings: DataFrame) -> DataFrame:
    """Build one raster per print, tile and layer, covering its readings' bounding box with origin ``x0``, ``y0``.

    Each pixel takes its maximum reading, or null if it has none. Readings are deduplicated first, so no group is
    larger than its tile.
    """
    cells = (
        readings.filter(F.col("temp").isNotNull())
        .groupBy(*FRAME_KEY, "x", "y")
        .agg(F.max("temp").alias("temp"))
    )
    regions = (
        cells.repartition(*FRAME_KEY)
        # Spark sorts groups by the first key before comparing the rest, so a leading hash makes comparisons cheap.
        .groupBy(F.xxhash64(*FRAME_KEY), *FRAME_KEY).agg(
            F.min("x").alias("x0"),
            F.min("y").alias("y0"),
            (F.max("x") - F.min("x") + 1).alias("height"),
            (F.max("y") - F.min("y") + 1).alias("width"),
            F.collect_list(F.struct("x", "y", "temp")).alias("cells"),
        )
    )

    def to_indexed_cell(cell: Column) -> Column:
        index = (cell["x"] - F.col("x0")) * F.col("width") + (cell["y"] - F.col("y0"))
        return F.struct(index.alias("index"), cell["temp"].alias("temp"))

    def null_array(length: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("int"), length.cast("int"))

    def pad_to_next_cell(cell: Column, position: Column) -> Column:
        next_index = F.coalesce(F.get("cells", position + 1)["index"], area())
        return F.concat(
            F.array(cell["temp"]), null_array(next_index - cell["index"] - 1)
        )

    raster = F.concat(
        null_array(F.col("cells")[0]["index"]),
        F.flatten(F.transform("cells", pad_to_next_cell)),
    )
    null_count = (area() - F.array_size("cells")).cast("int")
    ordered = regions.withColumn(
        "cells", F.sort_array(F.transform("cells", to_indexed_cell))
    )
    return ordered.select(
        *FRAME_KEY,
        "x0",
        "y0",
        "height",
        "width",
        null_count.alias("absent"),
        raster.alias("raster")
    )
