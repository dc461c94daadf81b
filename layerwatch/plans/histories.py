"""Reports on each tile's layer history: sliding windows, gaps, late arrivals and persistent hot spots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.functions import rasters
from layerwatch.operators.frames import FRAME_KEY, TILE_KEY, frames
from layerwatch.operators.partitioning import prepare_for_skewed_join
from layerwatch.operators.sequences import (
    compute_extent,
    with_predecessors,
    with_window_aggregates,
)
from layerwatch.operators.windows import (
    NUM_PREDECESSORS,
    window_values,
    has_matching_sizes,
)
from layerwatch.settings import WINDOW_LAYERS, Detection
from layerwatch.sources.storage import materialise
from layerwatch.sources.tables import read_table


def layer_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layers in each frame's sliding window and its status: ``warm_up``, ``size_mismatch`` or ``full``."""
    tiles_df = read_table(spark, data_dir, "tile_batches")
    lag_columns = ["layer", "batch_id", "height", "width"]
    headers_df = frames(tiles_df).select(*TILE_KEY, *lag_columns)
    lagged_df = with_predecessors(
        headers_df,
        TILE_KEY,
        "layer",
        lag_columns,
        NUM_PREDECESSORS,
        compute_extent(tiles_df, "layer"),
    )

    layers = F.array_compact(window_values("layer"))
    layer_count = F.array_size(layers)
    status = (
        F.when(layer_count < WINDOW_LAYERS, "warm_up")
        .when(has_matching_sizes(), "full")
        .otherwise("size_mismatch")
    )
    return lagged_df.select(
        *FRAME_KEY,
        "batch_id",
        layers.alias("layers"),
        F.array_compact(window_values("batch_id")).alias("batch_ids"),
        status.alias("status"),
        (F.col("layer").cast("long") - layers[0] >= layer_count).alias("has_gap"),
    )


def layer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of a print's layers in which a tile has no frame, with the number of damaged layers in each."""
    layers_df = materialise(
        read_table(spark, data_dir, "tile_batches")
        .dropna(subset=list(FRAME_KEY))
        .select(
            *FRAME_KEY, (rasters.has_ids() & rasters.has_valid_raster()).alias("usable")
        )
        .groupBy(*FRAME_KEY)
        .agg(F.when(F.bool_or("usable"), F.col("layer").cast("long")).alias("frame"))
    )
    bounds_df = layers_df.groupBy("print_id").agg(
        F.min("frame").alias("lowest"), F.max("frame").alias("highest")
    )
    in_range_df = layers_df.join(prepare_for_skewed_join(bounds_df), "print_id").filter(
        "layer BETWEEN lowest AND highest"
    )
    with_previous_df = with_window_aggregates(
        in_range_df, TILE_KEY, ["layer"], before={"below": (F.max, "frame")}
    )

    # Each gap is keyed by the preceding valid frame (`under`). Each frame ends one candidate gap and starts the next.
    gap_markers = F.expr("""IF(frame IS NULL,
              array(struct(below AS under, NULL AS over, 1 AS damaged)),
              array(struct(below AS under, frame AS over, 0 AS damaged),
                    struct(frame AS under, NULL AS over, 0 AS damaged)))""")
    gaps_df = (
        with_previous_df.select(*TILE_KEY, "lowest", "highest", F.inline(gap_markers))
        .groupBy(*TILE_KEY, "lowest", "highest", "under")
        .agg(F.max("over").alias("over"), F.sum("damaged").alias("damaged_layers"))
    )
    first_layer = F.coalesce(F.col("under") + 1, "lowest")
    last_layer = F.coalesce(F.col("over") - 1, "highest")
    return gaps_df.filter(
        F.coalesce("under", "over").isNotNull() & (first_layer <= last_layer)
    ).select(
        *TILE_KEY,
        first_layer.cast("int").alias("first_layer"),
        last_layer.cast("int").alias("last_layer"),
        (last_layer - first_layer + 1).alias("missing_layers"),
        "damaged_layers",
    )


def late_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frames that arrived after higher layers of their tile, with the count of those layers and the maximum lag.

    To avoid a self-join, each tile's layer range is recursively bisected. Any two layers are split at exactly one
    level, where a running aggregate over the upper half, in arrival order, covers all frames in the lower half.
    """
    headers_df = frames(
        read_table(spark, data_dir, "tile_batches"),
        captured=F.unix_micros("captured_at"),
    )
    headers_df = materialise(headers_df.select(*FRAME_KEY, "arrival_id", "captured"))
    bounds_df = headers_df.groupBy(*TILE_KEY).agg(
        F.min("layer").alias("lowest"), F.max("layer").alias("highest")
    )
    with_bounds_df = headers_df.join(prepare_for_skewed_join(bounds_df), list(TILE_KEY))
    levels_df = with_bounds_df.withColumn(
        "bit", F.expr("explode(sequence(0, length(bin(bigint(highest) - lowest)) - 1))")
    )
    half_index = F.expr("shiftright(bigint(layer) - lowest, bit)")
    bisected_df = levels_df.withColumns(
        {"range": F.shiftright(half_index, 1), "upper": half_index % 2 == 1}
    )

    is_upper_half = F.col("upper")
    upper_half_aggs = {
        "ahead": (F.sum, is_upper_half.cast("int")),
        "top_layer": (F.max, F.when(is_upper_half, F.col("layer").cast("long"))),
        "last_capture": (F.max, F.when(is_upper_half, F.col("captured"))),
    }
    return (
        with_window_aggregates(
            bisected_df,
            [*TILE_KEY, "bit", "range"],
            ["arrival_id"],
            before=upper_half_aggs,
        )
        .filter(~is_upper_half & (F.col("ahead") > 0))
        .groupBy(*FRAME_KEY, "arrival_id")
        .agg(
            F.sum("ahead").alias("overtaken_by"),
            F.max(F.col("top_layer") - F.col("layer")).alias("layers_behind"),
            F.max(F.col("last_capture") - F.col("captured")).alias("lag_us"),
        )
    )


def saturation_streaks(
    spark: SparkSession,
    data_dir: str,
    settings: Detection = Detection(),
    shortest: int = 3,
) -> DataFrame:
    """Find pixels saturated in consecutive frames of a tile, indicating persistent hot spots or stuck sensor cells."""
    frames_df = frames(
        read_table(spark, data_dir, "tile_batches"),
        points=rasters.saturated_points(settings),
    )
    count_agg = (F.sum, F.lit(1))
    numbered_df = with_window_aggregates(
        materialise(frames_df.select(*FRAME_KEY, "points")),
        TILE_KEY,
        ["layer"],
        {"position": count_agg},
        {"history": count_agg},
    )
    pixels_df = numbered_df.select(
        *FRAME_KEY, "position", "history", F.inline("points")
    )
    # Gaps and islands: the number of earlier frames in which the pixel was not saturated is constant within a streak.
    streak_id = (F.col("position") - F.col("hits")).alias("misses")
    return (
        with_window_aggregates(
            pixels_df, [*TILE_KEY, "x", "y"], ["layer"], before={"hits": count_agg}
        )
        .groupBy(*TILE_KEY, "x", "y", streak_id)
        .agg(
            F.min("layer").alias("first_layer"),
            F.max("layer").alias("last_layer"),
            F.count("*").cast("int").alias("frames"),
            (F.count("*") == F.max("history")).alias("whole_history"),
        )
        .filter(F.col("frames") >= shortest)
        .drop("misses")
    )
