"""Expressions on archive rows, whose image is the row-major array ``raster`` of ``height`` x ``width`` values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from layerwatch.settings import Detection


def has_ids() -> Column:
    """Check that the print, batch, tile and layer identifiers are all non-null."""
    return F.expr(
        "print_id IS NOT NULL AND batch_id IS NOT NULL AND tile_id IS NOT NULL AND layer IS NOT NULL"
    )


def has_valid_size() -> Column:
    """Check that height and width are positive; never null."""
    return F.expr("coalesce(height > 0 AND width > 0, false)")


def area() -> Column:
    """Return the expected pixel count, ``height * width``."""
    return F.col("height").cast("long") * F.col("width")


def has_valid_raster() -> Column:
    """Check that the raster has exactly the expected number of pixels and contains no nulls; never null."""
    # Searching for a value that no camera produces returns false only for an array without nulls. This is several
    # times faster than testing each element with a lambda, which is the fallback for the few remaining arrays.
    has_no_nulls = F.when(~F.array_contains("raster", -1), True).otherwise(
        F.forall("raster", F.isnotnull)
    )
    return F.coalesce(
        has_valid_size() & (F.array_size("raster") == area()) & has_no_nulls,
        F.lit(False),
    )


def validation_error() -> Column:
    """Return the row's error code: ``missing_id``, ``bad_size`` or ``bad_raster``; null if the row is valid."""
    return (
        F.when(~has_ids(), "missing_id")
        .when(~has_valid_size(), "bad_size")
        .when(~has_valid_raster(), "bad_raster")
    )


def values_above(values: Column, threshold: int) -> Column:
    """Return the values above a threshold. Most images have none, so a cheap check of the maximum skips the filter."""
    return F.when(
        F.array_max(values) > threshold,
        F.filter(values, lambda value: value > threshold),
    ).otherwise(F.array())


def values_below(values: Column, threshold: int) -> Column:
    """Return the values below a threshold."""
    return F.when(
        F.array_min(values) < threshold,
        F.filter(values, lambda value: value < threshold),
    ).otherwise(F.array())


def count_saturated(settings: Detection) -> Column:
    """Count the raster values above the saturation limit."""
    return F.array_size(values_above(F.col("raster"), settings.saturation_limit))


def is_melt(value: Column, settings: Detection) -> Column:
    """Check that a temperature is in the melt range, meaning neither powder nor saturated."""
    return value.between(settings.empty_limit, settings.saturation_limit)


def mask_non_melt(value: Column, settings: Detection) -> Column:
    """Replace powder and saturated temperatures with 0."""
    return F.when(is_melt(value, settings), value).otherwise(0)


def index_to_coordinates(index: Column) -> list[Column]:
    """Convert a zero-based raster index to row ``x`` and column ``y``."""
    return [
        F.call_function("div", index, F.col("width")).cast("int").alias("x"),
        (index % F.col("width")).alias("y"),
    ]


def saturated_points(settings: Detection) -> Column:
    """Return the coordinates of the saturated pixels, in row-major order."""
    threshold = settings.saturation_limit
    indices = F.transform(
        "raster", lambda value, index: F.when(value > threshold, index).otherwise(-1)
    )
    points = F.transform(
        F.array_remove(indices, -1),
        lambda index: F.struct(*index_to_coordinates(index)),
    )
    return F.when(F.array_max("raster") > threshold, points).otherwise(F.array())
