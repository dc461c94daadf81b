"""Replay archived prints in rate-limited bursts, either unchanged or as a binary topic feed for the live detector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.functions.lines import CENTROID, format_centroid_line
from layerwatch.functions.numbers import MICROS_PER_SECOND, floor_div, micros_between
from layerwatch.operators.answers import compute_summary_metrics
from layerwatch.operators.deviations import with_defects
from layerwatch.operators.frames import join_arrival_details
from layerwatch.operators.messages import encode_tiles, unencodable_reason
from layerwatch.operators.sequences import (
    with_global_row_number,
    with_window_aggregates,
)
from layerwatch.settings import Detection, Pacing
from layerwatch.sinks.snapshots import publish
from layerwatch.sources.feed import Feed, records_to_messages
from layerwatch.sources.storage import new_scratch_path
from layerwatch.sources.tables import read_table
from layerwatch.streaming.detection import build_message_windows
from layerwatch.streaming.job import StreamJob
from layerwatch.streaming.line_log import TIMED_RESULTS, write_answers

RECEIVED = "received"
TOPIC = "raw-batch"


def build_replay_schedule(tiles: DataFrame, pacing: Pacing) -> DataFrame:
    """Return the ``position`` within its print, the ``burst`` and the ``due_s`` of each ``arrival_id`` to send.

    Each print is scheduled independently, and all prints start at the same time.
    """
    ids_df = (
        tiles.filter(F.col("print_id").isNotNull())
        .select("print_id", "arrival_id")
        .distinct()
    )
    positions_df = with_window_aggregates(
        ids_df, ["print_id"], ["arrival_id"], before={"position": (F.sum, F.lit(1))}
    )
    if pacing.limit is not None:
        positions_df = positions_df.filter(F.col("position") < pacing.limit)
    burst = floor_div(F.col("position"), pacing.burst_size)
    return positions_df.select(
        "arrival_id",
        "position",
        burst.alias("burst"),
        (burst * pacing.interval_s).alias("due_s"),
    )


def replay_prints(
    job: StreamJob,
    tiles: DataFrame,
    feed_folder: str,
    pacing: Pacing,
    wait: bool = True,
) -> None:
    """Replay the rows unchanged to the feed folder, and log the rows streamed from it to the ``received`` table.

    If ``wait`` is false, bursts are sent without delay but still in order.
    """
    feed = Feed(
        join_arrival_details(tiles, build_replay_schedule(tiles, pacing)),
        "burst",
        feed_folder,
    )
    schedule_cols = (
        F.col(name).cast("int").alias(name) for name in ("position", "burst", "due_s")
    )
    pixel_count = F.array_size("raster").alias("pixels")
    job.write_table(
        RECEIVED,
        feed.stream().select("arrival_id", "print_id", *schedule_cols, pixel_count),
    )
    job.replay(feed, pacing.interval_s if wait else 0)


def paced_replay_job(
    spark: SparkSession, data_dir: str, pacing: Pacing = Pacing(16, 15, limit=500)
) -> DataFrame:
    """Replay the archive in bursts of one layer's worth of tiles, skipping the delay between bursts."""
    folder = new_scratch_path(spark, "replay")
    job = StreamJob.in_folder(spark, folder)
    replay_prints(
        job,
        read_table(spark, data_dir, "tile_batches"),
        f"{folder}/feed",
        pacing,
        wait=False,
    )
    return job.read(RECEIVED)


def stage_topic_feed(
    tiles: DataFrame, feed_folder: str, pacing: Pacing
) -> tuple[Feed, DataFrame]:
    """Stage the archive as records of a single-partition topic; no broker is needed.

    Returns the feed and its schedule: each record's ``offset``, ``arrival_id`` and ``burst``. Also writes two tables to
    the feed folder: that ``schedule``, and a ``quarantine`` of the rows that cannot be encoded, with the reason.
    """
    validated_df = tiles.withColumn("reason", unencodable_reason())
    publish(
        validated_df.filter(F.col("reason").isNotNull()).dropDuplicates(["arrival_id"]),
        f"{feed_folder}/quarantine",
    )

    bursts_df = build_replay_schedule(
        validated_df.filter(F.col("reason").isNull()), pacing
    ).select("arrival_id", "burst")
    offsets_df = with_global_row_number(
        bursts_df, ["burst", "arrival_id"], "offset"
    ).withColumn("offset", F.col("offset") - 1)
    schedule = publish(offsets_df, f"{feed_folder}/schedule")
    records = encode_tiles(join_arrival_details(tiles, schedule)).select(
        F.lit(TOPIC).alias("topic"),
        F.lit(0).alias("partition"),
        "offset",
        F.col("captured_at").alias("timestamp"),
        F.col("payload").alias("value"),
        "burst",
    )
    return Feed(records, "burst", feed_folder), schedule


def send_prints(
    job: StreamJob,
    tiles: DataFrame,
    feed_folder: str,
    pacing: Pacing,
    wait: bool = True,
) -> None:
    """Send the archive as topic records to the feed folder, for detectors that read it as ``replay:<folder>``."""
    job.replay(
        stage_topic_feed(tiles, feed_folder, pacing)[0],
        pacing.interval_s if wait else 0,
    )


def replay_into_detector(
    job: StreamJob,
    tiles: DataFrame,
    feed_folder: str,
    pacing: Pacing,
    wait: bool = True,
    settings: Detection = Detection(),
) -> DataFrame:
    """Replay the archive through a topic feed into the running detector, which publishes each line immediately.

    Publishes per-print throughput and latency to ``report``, and returns every message with the result of the window
    it completed, if any. Latency is measured from the burst's scheduled send time, so it includes queueing delay.
    """
    feed, schedule = stage_topic_feed(tiles, feed_folder, pacing)
    defects_df = with_defects(
        build_message_windows(records_to_messages(feed.stream()), settings), settings
    )
    results_df = defects_df.select(
        "message_id", "print_id", "tile_id", "top.seq_id", "top.saturated", "centroids"
    )
    has_result = F.col("centroids").isNotNull()
    write_answers(
        job,
        results_df.withColumn(
            "line", F.when(has_result, format_centroid_line(F.col("centroids")))
        ),
        CENTROID,
    )

    interval_s = pacing.interval_s if wait else 0
    sent_at = F.timestamp_seconds(
        job.replay(feed, interval_s) + F.col("burst") * interval_s
    )
    # The storage clock may have a lower resolution than the sender's, or lag behind it.
    timestamp_cols = {
        "sent_at": sent_at,
        "answered_at": F.when(has_result, F.greatest("published_at", sent_at)),
    }
    timed_df = (
        job.read(TIMED_RESULTS)
        .join(schedule, F.col("message_id") == F.col("offset"))
        .withColumns(timestamp_cols)
    )
    timed_df = timed_df.withColumn(
        "latency_us", micros_between("sent_at", "answered_at")
    )
    publish(compute_summary_metrics(timed_df, ["print_id"]), f"{job.output}/report")
    return timed_df.select(
        "arrival_id",
        "print_id",
        "tile_id",
        F.col("burst").cast("int"),
        "seq_id",
        "saturated",
        "centroids",
        (F.col("latency_us") / MICROS_PER_SECOND).alias("latency_s"),
    )


def replay_detection_job(
    spark: SparkSession, data_dir: str, pacing: Pacing = Pacing(16, 15)
) -> DataFrame:
    """Run the archive through :func:`replay_into_detector`, skipping the delay between bursts."""
    folder = new_scratch_path(spark, "replay-detection")
    tiles = read_table(spark, data_dir, "tile_batches")
    return replay_into_detector(
        StreamJob.in_folder(spark, folder), tiles, f"{folder}/feed", pacing, wait=False
    )
