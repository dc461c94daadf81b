"""Streaming jobs over archive rows. Rasters are reduced to counts map-side, so only metadata is shuffled."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.functions.numbers import floor_div
from layerwatch.functions.rasters import count_saturated, has_ids
from layerwatch.operators.arrow import (
    collect_within_batches,
    deduplicate_within_batches,
)
from layerwatch.operators.frames import FRAME_KEY, TILE_KEY, intact
from layerwatch.operators.sequences import NARROW_ROW_BLOCK_SPAN
from layerwatch.operators.windows import NUM_PREDECESSORS, members_by_layer
from layerwatch.settings import TILES_PER_LAYER, Detection
from layerwatch.streaming.change_log import read_changes, write_changes
from layerwatch.streaming.detection import WINDOW_KEYS
from layerwatch.streaming.job import StreamJob, replay_tables
from layerwatch.streaming.state import fold_by_key, with_streaming_lags, iter_tuples

WINDOWS_OUTPUT = "windows"
ALERTS_OUTPUT = "alerts"

_LAYER_TOTALS_OUTPUT = "layer_totals"
_LAYERS_PER_BLOCK = 128


def slide_windows(
    job: StreamJob, tiles: DataFrame, span: int = NARROW_ROW_BLOCK_SPAN
) -> None:
    """Append to ``windows`` the sliding window of three arrivals that ends at each row, for both window key modes."""
    key_modes = (
        F.struct(
            F.lit(mode).alias("key_mode"),
            (F.col("print_id") if "print_id" in keys else F.lit("")).alias("scope"),
        )
        for mode, keys in WINDOW_KEYS.items()
    )
    metadata_df = deduplicate_within_batches(
        tiles.where(has_ids()).select(*FRAME_KEY, "arrival_id", "batch_id"),
        ["arrival_id"],
        "layer",
    )
    lagged_df = with_streaming_lags(
        metadata_df.select("*", F.inline(F.array(*key_modes))),
        ["key_mode", "scope", "tile_id"],
        "arrival_id",
        ["layer", "print_id", "batch_id"],
        NUM_PREDECESSORS,
        span,
    )
    complete_df = lagged_df.where(F.col(f"arrival_id_{NUM_PREDECESSORS}").isNotNull())
    top_member = F.col("members")[NUM_PREDECESSORS]
    windows_df = complete_df.withColumn(
        "members", members_by_layer("arrival_id", ["print_id", "batch_id"])
    ).select(
        "key_mode",
        "arrival_id",
        top_member["print_id"].alias("print_id"),
        top_member["batch_id"].alias("batch_id"),
        "tile_id",
        F.col("members.layer").alias("layers"),
        F.col("members.arrival_id").alias("arrival_ids"),
    )
    job.write_table(WINDOWS_OUTPUT, windows_df)


def stream_layer_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through :func:`slide_windows`."""
    return replay_tables(slide_windows, spark, data_dir, "tile_batches").read(
        WINDOWS_OUTPUT
    )


def track_completion(
    job: StreamJob, tiles: DataFrame, settings: Detection = Detection()
) -> None:
    """Count the frames in each layer. The state stores each layer's tile IDs to deduplicate resent frames."""
    metadata_df = deduplicate_within_batches(
        _select_tile_metadata(tiles, settings), FRAME_KEY, "arrival_id"
    )
    new_frames_df = fold_by_key(
        metadata_df.withColumn("block", floor_div(F.col("layer"), _LAYERS_PER_BLOCK)),
        ["print_id", "block"],
        _emit_new_frames,
        state="layers array<bigint>, tiles array<bigint>",
        output="number int, layer int, arrival_id bigint, saturated bigint, captured_us bigint",
    )
    changes = new_frames_df.select(
        "print_id",
        "layer",
        F.lit(1).alias("tiles"),
        "saturated",
        F.timestamp_micros("captured_us").alias("first_captured_at"),
        F.timestamp_micros("captured_us").alias("last_captured_at"),
        F.when(F.col("number") == TILES_PER_LAYER, F.col("arrival_id")).alias(
            "completed_by"
        ),
    )
    write_changes(job, _LAYER_TOTALS_OUTPUT, changes, _aggregate_layer_totals)


def completion_table(job: StreamJob) -> DataFrame:
    """Return each layer's current tile count, saturation, capture times and the arrival that completed it, if any."""
    return _aggregate_layer_totals(read_changes(job, _LAYER_TOTALS_OUTPUT))


def stream_layer_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through :func:`track_completion`."""
    return completion_table(
        replay_tables(track_completion, spark, data_dir, "tile_batches")
    )


def raise_alerts(
    job: StreamJob, tiles: DataFrame, settings: Detection = Detection()
) -> None:
    """Append to ``alerts`` whenever a tile's saturated count increases twice in a row. Late frames are ignored."""
    alerts_df = fold_by_key(
        collect_within_batches(
            _select_tile_metadata(tiles, settings).drop("captured_us"),
            TILE_KEY,
            "layer",
            "arrival_id",
        ),
        TILE_KEY,
        _detect_saturation_increases,
        state="layers array<int>, arrival_ids array<bigint>, counts array<int>",
        output="layer int, arrival_id bigint, saturated int, from_layer int, from_saturated int",
    )
    job.write_table(ALERTS_OUTPUT, alerts_df)


def stream_saturation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through :func:`raise_alerts`."""
    return replay_tables(raise_alerts, spark, data_dir, "tile_batches").read(
        ALERTS_OUTPUT
    )


def _select_tile_metadata(tiles: DataFrame, settings: Detection) -> DataFrame:
    derived_columns = F.unix_micros("captured_at").alias(
        "captured_us"
    ), count_saturated(settings).alias("saturated")
    return intact(tiles).select(*FRAME_KEY, "arrival_id", *derived_columns)


def _aggregate_layer_totals(changes: DataFrame) -> DataFrame:
    return changes.groupBy("print_id", "layer").agg(
        F.sum("tiles").cast("int").alias("tiles"),
        F.sum("saturated").alias("saturated"),
        F.min("first_captured_at").alias("first_captured_at"),
        F.max("last_captured_at").alias("last_captured_at"),
        F.max("completed_by").alias("completed_by"),
    )


def _emit_new_frames(
    _: tuple, rows: pd.DataFrame, state: tuple | None
) -> tuple[tuple, list[tuple]]:
    """Emit the first arrival of each (layer, tile) pair, with its 1-based arrival rank within the layer."""
    rows = rows.sort_values("arrival_id")
    seen_keys = np.array(state or [[], []], np.int64)
    all_keys = np.hstack([seen_keys, [rows["layer"], rows["tile_id"]]])
    first_idx = np.unique(all_keys, axis=1, return_index=True)[1]
    first_idx = first_idx[np.lexsort((first_idx, all_keys[0, first_idx]))]
    ranks = (
        np.arange(len(first_idx))
        - np.searchsorted(all_keys[0, first_idx], all_keys[0, first_idx])
        + 1
    )
    is_new = first_idx >= seen_keys.shape[1]
    new_rows = rows.iloc[first_idx[is_new] - seen_keys.shape[1]].assign(
        number=ranks[is_new]
    )
    output_rows = iter_tuples(
        new_rows, "number", "layer", "arrival_id", "saturated", "captured_us"
    )
    return tuple(all_keys[:, first_idx].tolist()), list(output_rows)


def _detect_saturation_increases(
    _: tuple, bundles: pd.DataFrame, state: tuple | None
) -> tuple[tuple, list[tuple]]:
    """Emit an alert for every two consecutive increases. The state holds the tile's last two accepted frames."""
    columns = [
        np.concatenate(bundles[name].tolist())
        for name in ("layer", "arrival_id", "saturated")
    ]
    arrival_order = np.argsort(columns[1], kind="stable")
    frames = np.hstack(
        [
            np.array(state or [[], [], []], np.int64),
            [column[arrival_order] for column in columns],
        ]
    )

    is_new_max_layer = np.append(
        True, frames[0, 1:] > np.maximum.accumulate(frames[0, :-1])
    )
    layers, _, counts = accepted_frames = frames[:, is_new_max_layer]
    is_increase = np.diff(counts) > 0
    start_idx = np.flatnonzero(is_increase[:-1] & is_increase[1:])
    alerts = np.vstack(
        [accepted_frames[:, start_idx + 2], layers[start_idx], counts[start_idx]]
    )
    return tuple(accepted_frames[:, -2:].tolist()), alerts.T.tolist()
