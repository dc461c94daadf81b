"""Streaming detectors for saturation, top deviations and defect centroids in the binary tile feed.

Each job commits its lines together with its typed ``results`` (see ``line_log``) as soon as a tile arrives. Given a
``rolling`` policy, it also compacts the lines into a few large CSV files. With ``retire``, a windowed job evicts a
print's images from state at its end record; this setting must stay the same for the lifetime of a checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.functions.end_records import parse_end_record
from layerwatch.functions.lines import (
    CENTROID,
    RANK,
    SATURATION,
    format_centroid_line,
    rank_line,
    saturation_line,
)
from layerwatch.functions.points import rank_columns, build_padded_ranking
from layerwatch.operators.deviations import with_defects, with_outliers
from layerwatch.operators.frames import TILE_KEY
from layerwatch.operators.messages import decode_tiles, is_well_formed
from layerwatch.operators.windows import (
    IMAGE_COLUMNS,
    NUM_PREDECESSORS,
    members_by_layer,
    has_matching_sizes,
)
from layerwatch.settings import (
    LOW_SATURATION_LIMIT,
    TILE_BYTES,
    TILES_PER_LAYER,
    Detection,
    RollingPolicy,
)
from layerwatch.sources.feed import with_partition
from layerwatch.streaming.job import StreamJob, replay_tables
from layerwatch.streaming.line_log import MAX_FILE_BYTES, RESULTS, write_answers
from layerwatch.streaming.rolling import write_rolling_results
from layerwatch.streaming.state import FREED, IS_END, with_streaming_lags

WINDOW_KEYS = {"print_tile": TILE_KEY, "tile": ("tile_id",)}
"""Window partition keys: per print and tile, or per tile position across all prints."""

BLOCK_BYTES = 64_000_000
"""Maximum bytes of pixel data that a task holds at once."""

BLOCK_MESSAGES = BLOCK_BYTES // TILE_BYTES
"""Message ids per block: the number of full-size images that fit in ``BLOCK_BYTES``."""

MESSAGE_KEY = ("partition", "message_id")


def build_message_windows(
    messages: DataFrame,
    settings: Detection = Detection(),
    keys: Sequence[str] = TILE_KEY,
    span: int = BLOCK_MESSAGES,
    retire: bool = False,
    held: DataFrame | None = None,
) -> DataFrame:
    """Return one row per well-formed message, with its ids, its ``saturated`` count and the window ending at it.

    A window is a message plus the previous two with the same key, sorted by layer. ``top`` describes the highest
    layer. Both ``top`` and ``images`` are null unless all three images are readable and have the same size.

    Args:
        retire: Build windows per print and tile, and evict a print's state at its end record. The end record yields
            one row per tile position, with ``is_end`` and the number of evicted messages in ``freed``.
        held: Messages still in the state of a previous query; see :func:`with_streaming_lags`.
    """
    if retire and tuple(keys) != tuple(TILE_KEY):
        raise ValueError(
            "a print can be retired only if windows are formed per print and tile"
        )
    if retire:
        tiles, keys = _decode_tiles_with_end_markers(messages, settings), (
            "print_id",
            "position",
        )
    else:
        tiles = (
            _decode_well_formed(messages, settings, "pixels", "saturated")
            .drop("fault", "payload")
            .fillna({"saturated": 0})
        )
    metadata_columns = ["batch_id", "print_name", "saturated"]
    lagged = with_streaming_lags(
        tiles.withColumn("print_name", F.col("print_id")),
        ["partition", *keys],
        "message_id",
        ["layer", *metadata_columns, *IMAGE_COLUMNS],
        NUM_PREDECESSORS,
        span,
        strand="tile_id" if retire else None,
        held=held,
    ).withColumn("is_full", has_matching_sizes())
    members = F.when(
        F.col("is_full"), members_by_layer("message_id", [*metadata_columns, "pixels"])
    )

    top_member = F.col("members")[NUM_PREDECESSORS]
    top = F.struct(
        top_member["batch_id"].alias("seq_id"),
        top_member["print_name"].alias("print_id"),
        "tile_id",
        top_member["saturated"].alias("saturated"),
        F.array_size(F.array_distinct("members.print_name")).alias("prints"),
    )
    return lagged.withColumn("members", members).select(
        *(name for name in tiles.columns if name not in ("pixels", "saturated")),
        F.when(F.col("height") > 0, F.col("saturated")).alias("saturated"),
        "is_full",
        F.when(F.col("is_full"), top).alias("top"),
        F.col("members.pixels").alias("images"),
        *([FREED] if retire else []),
    )


def build_complete_windows(
    messages: DataFrame,
    settings: Detection,
    keys: Sequence[str] = TILE_KEY,
    retire: bool = False,
) -> DataFrame:
    """Return the complete windows, each with the ``message_id`` that completed it and the fields of its top layer."""
    windows = build_message_windows(messages, settings, keys, retire=retire).filter(
        F.col("is_full")
    )
    return windows.select(*MESSAGE_KEY, "top.*", "height", "width", "images")


def count_saturation(
    job: StreamJob,
    messages: DataFrame,
    settings: Detection = Detection(),
    max_file_bytes: int = MAX_FILE_BYTES,
    rolling: RollingPolicy | None = None,
) -> None:
    """Count each message's saturated pixels. An unreadable image yields a result with a null count and no line."""
    tiles = _decode_well_formed(messages, settings, "saturated")
    counts = tiles.select(
        *MESSAGE_KEY,
        F.col("batch_id").alias("seq_id"),
        "print_id",
        "tile_id",
        "saturated",
    )
    line = F.when(F.col("saturated").isNotNull(), saturation_line())
    write_answers(job, counts.withColumn("line", line), SATURATION, max_file_bytes)
    if rolling:
        write_rolling_results(job, SATURATION, rolling)


def rank_deviations(
    job: StreamJob,
    messages: DataFrame,
    settings: Detection = Detection(),
    rolling: RollingPolicy | None = None,
    retire: bool = False,
) -> None:
    """Report the five largest deviations in each window."""
    ranked = F.col("ranked")
    windows = build_complete_windows(messages, settings, retire=retire)
    rankings = with_outliers(windows, settings).withColumn(
        "ranked", build_padded_ranking(F.col("points"))
    )
    line = rank_line(ranked).alias("line")
    write_answers(
        job,
        rankings.select(
            *MESSAGE_KEY, "seq_id", "print_id", "tile_id", *rank_columns(ranked), line
        ),
        RANK,
    )
    if rolling:
        write_rolling_results(job, RANK, rolling)


def detect_defects(
    job: StreamJob,
    messages: DataFrame,
    settings: Detection = Detection(),
    window_key: str = "print_tile",
    echo: bool = False,
    rolling: RollingPolicy | None = None,
    retire: bool = False,
) -> None:
    """Cluster each window's outliers and publish their centroids; ``echo`` also prints the lines to the console."""
    defects = with_defects(
        build_complete_windows(messages, settings, WINDOW_KEYS[window_key], retire),
        settings,
    )
    line = format_centroid_line(F.col("centroids"))
    write_answers(
        job,
        defects.drop("height", "width", "points").withColumn("line", line),
        CENTROID,
        echo=echo,
    )
    if rolling:
        write_rolling_results(job, CENTROID, rolling)


def saturation_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :func:`count_saturation`."""
    return _run_and_read_results(count_saturation, spark, data_dir)


def rank_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :func:`rank_deviations`."""
    return _run_and_read_results(rank_deviations, spark, data_dir).drop("line")


def defect_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :func:`detect_defects`."""
    return _run_and_read_results(detect_defects, spark, data_dir).drop("prints", "line")


def tile_keyed_stream_job(
    spark: SparkSession, data_dir: str, echo: bool = False
) -> DataFrame:
    """Like :func:`defect_stream_job`, but with the low saturation limit and windows keyed by tile position."""
    options = {
        "settings": Detection(saturation_limit=LOW_SATURATION_LIMIT),
        "window_key": "tile",
        "echo": echo,
    }
    return _run_and_read_results(detect_defects, spark, data_dir, **options).drop(
        "line"
    )


def _decode_well_formed(
    messages: DataFrame, settings: Detection, *image_columns: str
) -> DataFrame:
    tiles = decode_tiles(
        with_partition(messages).drop("sent_at"), *image_columns, settings=settings
    )
    return tiles.filter(is_well_formed())


def _decode_tiles_with_end_markers(
    messages: DataFrame, settings: Detection
) -> DataFrame:
    """Decode tiles and fan out each end record to every ``position`` that a print's tile state is keyed by."""
    parsed = (
        with_partition(messages)
        .drop("sent_at")
        .withColumn("ended", parse_end_record(F.col("payload")))
    )
    decoded = decode_tiles(
        parsed, "pixels", "saturated", settings=settings
    ).withColumns(
        {
            IS_END: F.col("ended").isNotNull(),
            "print_id": F.coalesce("print_id", "ended"),
        }
    )
    all_positions = F.lit(list(range(TILES_PER_LAYER)))
    tile_position = F.array(F.pmod("tile_id", F.lit(TILES_PER_LAYER)))
    positions = F.when(F.col(IS_END), all_positions).otherwise(tile_position)
    exploded = decoded.filter(is_well_formed()).withColumn(
        "position", F.explode(positions)
    )
    return (
        exploded.withColumn("tile_id", F.coalesce("tile_id", "position"))
        .drop("ended", "fault", "payload")
        .fillna(0)
    )


def _run_and_read_results(
    build_job: Callable[..., None],
    spark: SparkSession,
    data_dir: str,
    **options: object,
) -> DataFrame:
    return (
        replay_tables(build_job, spark, data_dir, "raw_messages", **options)
        .read(RESULTS)
        .drop("partition")
    )
