"""The masked deviation rule for tables with one row per pixel, implemented using only joins and aggregations.

Missing pixels have no row, so they are excluded from both the sums and the counts. Replicating each pixel to all 59
pixels whose neighbourhood contains it would multiply the row count by 59. Instead, pixels are pivoted into short
horizontal strips, and each strip is replicated to the five rows of the three windows that it contributes to.

A task holds the aggregation state of all its strips in memory, where it is far larger than on disk or in a shuffle.
The partition count therefore scales with the number of readings, and aggregation runs only after repartitioning.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwatch.functions.numbers import floor_div
from layerwatch.functions.rasters import mask_non_melt
from layerwatch.kernels.stencil import NEAR_DISTANCE, OUTER_DISTANCE, PATCH_MARGIN
from layerwatch.operators.frames import FRAME_KEY, TILE_KEY
from layerwatch.operators.sequences import compute_extent, with_predecessors
from layerwatch.operators.windows import NUM_PREDECESSORS, window_values
from layerwatch.settings import Detection

TASK_READINGS = 2**19
"""Upper bound on the average number of readings per task."""

_STRIP_SIZE = 8
"""Pixels per strip."""

# A packed total holds a temperature sum in its high bits and a cell count in its low bits; one addition updates both.
_COUNT_BITS = 6
_PACKED_TOTAL_BITS = 32


def compute_neighbour_means(
    readings: DataFrame, settings: Detection = Detection()
) -> DataFrame:
    """Compute near and outer cell counts, means and their ``deviation`` for each cell with two preceding layers.

    Duplicate readings of a cell resolve to the maximum, and null readings are ignored.
    """
    non_null = readings.filter(F.col("temp").isNotNull())
    num_partitions = max(
        math.ceil(non_null.count() / TASK_READINGS),
        readings.sparkSession.sparkContext.defaultParallelism,
    )
    # Readings are far larger in memory than on disk, so force a shuffle hash join to prevent broadcasting them.
    replicated_strips = (
        _build_strips(non_null.repartition(num_partitions, *FRAME_KEY), settings)
        .join(_build_window_membership(non_null).hint("shuffle_hash"), list(FRAME_KEY))
        .withColumn("layer", F.col("top"))
        .repartition(num_partitions, *FRAME_KEY, "strip")
        .withColumn(
            "dx", F.explode(F.sequence(F.lit(-PATCH_MARGIN), F.lit(PATCH_MARGIN)))
        )
        .withColumns({"x": F.try_add("x", "dx"), "distance": F.expr("depth + abs(dx)")})
    )
    cells = (
        replicated_strips.groupBy(*FRAME_KEY, "x", "strip")
        .agg(
            F.array(*map(_aggregate_packed_totals, range(_STRIP_SIZE))).alias("tallies")
        )
        .select(
            *FRAME_KEY, "x", "strip", F.posexplode("tallies").alias("slot", "tally")
        )
        .filter(F.col("tally.own") > 0)
    )

    packed_totals = F.col("tally.near"), F.col("tally.whole") - F.col("tally.near")
    near_sum, outer_sum = (F.shiftright(total, _COUNT_BITS) for total in packed_totals)
    near_cells, outer_cells = (
        (total % 2**_COUNT_BITS).cast("int") for total in packed_totals
    )
    scaled_difference = F.abs(near_sum * outer_cells - outer_sum * near_cells)
    return cells.select(
        *FRAME_KEY,
        "x",
        (F.col("strip") * _STRIP_SIZE + F.col("slot")).cast("int").alias("y"),
        near_cells.alias("near_cells"),
        (near_sum / near_cells).alias("near_mean"),
        outer_cells.alias("outer_cells"),
        F.try_divide(outer_sum, outer_cells).alias("outer_mean"),
        F.try_divide(scaled_difference, near_cells * outer_cells).alias("deviation"),
    )


def _build_strips(readings: DataFrame, settings: Detection) -> DataFrame:
    """Pivot readings to one row per strip, with a packed total ``cell_<n>`` per strip or halo pixel (0 if missing)."""
    y = F.col("y").cast("long")
    temp = F.greatest("temp", F.lit(0)).cast("long")
    strip = F.explode(
        F.sequence(
            floor_div(y - PATCH_MARGIN, _STRIP_SIZE),
            floor_div(y + PATCH_MARGIN, _STRIP_SIZE),
        )
    )
    # Store the raw temperature in the bits above the packed total so that max() selects a cell's highest reading.
    packed_reading = (
        temp * 2**_PACKED_TOTAL_BITS
        + mask_non_melt(temp, settings) * 2**_COUNT_BITS
        + 1
    )
    positioned = readings.withColumn("strip", strip).withColumns(
        {
            "place": y - F.col("strip") * _STRIP_SIZE + PATCH_MARGIN,
            "reading": packed_reading,
        }
    )
    positions = range(_STRIP_SIZE + 2 * PATCH_MARGIN)
    agg_exprs = (
        F.expr(
            f"max(if(place = {pos}, reading, 0)) % {2**_PACKED_TOTAL_BITS} AS cell_{pos}"
        )
        for pos in positions
    )
    return positioned.groupBy(*FRAME_KEY, "x", "strip").agg(*agg_exprs)


def _aggregate_packed_totals(slot: int) -> Column:
    """Aggregate strips by their ``distance`` into one pixel's ``own``, ``near`` and ``whole`` packed totals."""

    def total_sql(radius: int) -> str:
        offsets = (
            dy for dy in range(-PATCH_MARGIN, PATCH_MARGIN + 1) if abs(dy) <= radius
        )
        return " + ".join(
            f"if(distance <= {radius - abs(dy)}, cell_{slot + PATCH_MARGIN + dy}, 0)"
            for dy in offsets
        )

    return F.expr(
        f"struct(sum({total_sql(0)}) AS own, sum({total_sql(NEAR_DISTANCE)}) AS near, sum({total_sql(OUTER_DISTANCE)}) AS whole)"
    )


def _build_window_membership(readings: DataFrame) -> DataFrame:
    """Map each layer with readings to the ``top`` layer of every window containing it and its ``depth`` there."""
    layers = readings.select(*FRAME_KEY).distinct()
    lagged = with_predecessors(
        layers,
        TILE_KEY,
        "layer",
        ["layer"],
        NUM_PREDECESSORS,
        compute_extent(readings, "layer"),
    )
    complete_windows = lagged.filter(F.col(f"layer_{NUM_PREDECESSORS}").isNotNull())
    members = F.posexplode(F.reverse(window_values("layer"))).alias("depth", "layer")
    return complete_windows.select(*TILE_KEY, F.col("layer").alias("top"), members)
