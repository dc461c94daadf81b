"""A long-running, rescalable detector that evicts a print's images from state when its end record arrives.

Spark fixes the number of state partitions when a query first starts. To resume with a different parallelism, the
detector therefore starts a new *generation* with its own checkpoint and output folder. It reads the previous
generation's images through Spark's state data source and streams them into the new generation's first micro-batch. The
feed resumes after the previous generation's last committed row, so each partition must be ordered by ``message_id``.
"""

import json
import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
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
from layerwatch.functions.points import build_padded_ranking
from layerwatch.operators.deviations import with_defects
from layerwatch.operators.partitioning import prepare_for_skewed_join
from layerwatch.settings import Detection
from layerwatch.sinks.snapshots import VersionedOutput
from layerwatch.sources.feed import with_partition
from layerwatch.sources.ranges import build_range_feed
from layerwatch.sources.storage import Location, SharedFolder, new_scratch_path
from layerwatch.sources.tables import CENTROIDS_TYPE
from layerwatch.streaming.detection import MESSAGE_KEY, build_message_windows
from layerwatch.streaming.job import STOP_MIDWAY, StreamJob
from layerwatch.streaming.line_log import ANSWERS, read_results, write_answers
from layerwatch.streaming.state import FREED, IS_END, read_lag_state

_START, _HELD = "_start", "held"
_EXTRA_LINE_COLUMNS = {SATURATION.name: "saturation_line", RANK.name: "rank_line"}
_RESULT_SCHEMA = (
    f"partition int, message_id bigint, print_id string, tile_id bigint, {IS_END} boolean, {FREED} bigint, "
    f"seq_id bigint, saturated int, centroids {CENTROIDS_TYPE}, line string"
)


class PrintDetector:
    """Manage a detector's generations under its output and checkpoint paths. Only one generation may run at a time.

    Args:
        all_answers: Commit the saturation and rank lines together with the centroid lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        all_answers: bool = False,
    ) -> None:
        self._spark, self._output = spark, output
        self._other_lines = _EXTRA_LINE_COLUMNS if all_answers else {}
        self._generations = VersionedOutput(spark, checkpoint)

    def job(
        self, feed: DataFrame, parallelism: int, settings: Detection = Detection()
    ) -> StreamJob:
        """Build a job that resumes a stream of messages and end records from saved state at the given parallelism."""
        checkpoint = self._generations.newest()
        if not checkpoint or self._start(checkpoint)["parallelism"] != parallelism:
            if checkpoint:
                self._build(checkpoint, feed, settings).finish_interrupted()
            checkpoint = self._hand_over(parallelism)
        return self._build(checkpoint, feed, settings)

    def results(self) -> DataFrame:
        """Return the committed results of all generations.

        Each message has one row, with the ``centroids`` of the window it completed, if any. Each end record has one row
        per tile position, with the number of images evicted for that position in ``freed``.
        """
        committed_dfs = (
            read_results(self._stored_job(checkpoint), _RESULT_SCHEMA)
            for checkpoint in self._generations.marked()
        )
        return reduce(
            DataFrame.union,
            committed_dfs,
            self._spark.createDataFrame([], _RESULT_SCHEMA),
        )

    def held_images(self) -> DataFrame | None:
        """Return the messages whose images are in the checkpointed state, or None if nothing has been committed."""
        for checkpoint in reversed(self._generations.marked()):
            if (batch_id := self._stored_job(checkpoint).last_batch(ANSWERS)) >= 0:
                return read_lag_state(self._spark, f"{checkpoint}/{ANSWERS}", batch_id)
        return None

    def print_report(self) -> DataFrame:
        """Summarize each print: first end record position, total and late messages, evicted images, and defects."""
        results = self.results()
        is_message = ~F.col(IS_END)
        centroids = F.coalesce("centroids", F.array())
        first_ends_df = (
            results.filter(IS_END)
            .groupBy("partition", "print_id")
            .agg(F.min("message_id").alias("ended_after"))
        )
        point_count = F.aggregate(
            centroids,
            F.lit(0).cast("long"),
            lambda acc, centroid: acc + centroid["count"],
        )
        return (
            results.join(
                prepare_for_skewed_join(first_ends_df),
                ["partition", "print_id"],
                "left",
            )
            .groupBy("print_id")
            .agg(
                F.min("ended_after").alias("ended_after"),
                F.count_if(is_message).alias("messages"),
                F.count_if(
                    is_message & (F.col("message_id") > F.col("ended_after"))
                ).alias("stragglers"),
                F.sum(FREED).alias(FREED),
                F.count("centroids").alias("windows"),
                F.sum(F.size(centroids)).alias("clusters"),
                F.sum(point_count).alias("clustered_points"),
            )
            .filter(F.col("messages") > 0)
        )

    def _start(self, checkpoint: str) -> dict:
        return SharedFolder(self._spark, checkpoint).read_json(_START)

    def _stored_job(self, checkpoint: str) -> StreamJob:
        output = f"{self._output}/{posixpath.basename(checkpoint)}"
        return StreamJob(
            self._spark, output, checkpoint, self._start(checkpoint)["parallelism"]
        )

    def _build(
        self, checkpoint: str, feed: DataFrame, settings: Detection
    ) -> StreamJob:
        job = self._stored_job(checkpoint)
        start_metadata = self._start(checkpoint)

        initial_state_df = None
        if start_metadata["holds_images"]:
            schema = self._spark.read.parquet(f"{checkpoint}/{_HELD}").schema
            initial_state_df = self._spark.readStream.schema(schema).parquet(
                f"{checkpoint}/{_HELD}"
            )
        unprocessed_df = reduce(
            DataFrame.where,
            (_is_after_position(*position) for position in start_metadata["marks"]),
            with_partition(feed),
        )
        defects_df = with_defects(
            build_message_windows(
                unprocessed_df, settings, retire=True, held=initial_state_df
            ),
            settings,
        )
        output_cols = (
            *MESSAGE_KEY,
            "print_id",
            "tile_id",
            IS_END,
            FREED,
            "seq_id",
            "saturated",
            "centroids",
            "line",
        )
        output_df = _with_channel_lines(defects_df).select(
            *output_cols, *self._other_lines.values()
        )
        write_answers(job, output_df, CENTROID, other_lines=self._other_lines)
        return job

    def _hand_over(self, parallelism: int) -> str:
        """Start a new generation from the previous one's committed state and positions, and return its checkpoint."""
        checkpoint = self._generations.next_folder()
        positions = []
        if (state_df := self.held_images()) is not None:
            state_df.write.parquet(f"{checkpoint}/{_HELD}")
            positions = self._reached(self._generations.current())
        start_metadata = {
            "parallelism": parallelism,
            "marks": positions,
            "holds_images": state_df is not None,
        }
        Location(self._spark, checkpoint).write(_START, json.dumps(start_metadata))
        self._generations.commit(checkpoint)
        return checkpoint

    def _reached(self, checkpoint: str) -> list[tuple[int, int, bool]]:
        """Return the last committed position per feed partition, without reading earlier generations' outputs."""
        results = read_results(
            self._stored_job(checkpoint),
            f"partition int, message_id bigint, {IS_END} boolean",
        )
        last_positions_df = results.groupBy("partition").agg(
            F.max(F.struct("message_id", IS_END)).alias("last")
        )
        positions = [
            *self._start(checkpoint)["marks"],
            *last_positions_df.select("partition", "last.*").collect(),
        ]
        return list({position[0]: tuple(position) for position in positions}.values())


def detect_with_rescaling(feed_rows: DataFrame, num_ranges: int) -> PrintDetector:
    """Stream messages and end records through a detector that stops halfway and resumes at twice the parallelism."""
    spark = feed_rows.sparkSession
    folder = new_scratch_path(spark, "print-detector")
    initial_parallelism = max(spark.sparkContext.defaultParallelism // 2, 1)
    for fraction, parallelism in zip(
        STOP_MIDWAY, (initial_parallelism, 2 * initial_parallelism)
    ):
        feed = build_range_feed(feed_rows, "message_id", num_ranges, f"{folder}/feed")
        detector = PrintDetector(spark, f"{folder}/output", f"{folder}/checkpoint")
        detector.job(feed.stream(), parallelism).take(feed, share=fraction)
    return detector


def _with_channel_lines(defects_df: DataFrame) -> DataFrame:
    """Add each message's saturation line, and the rank and centroid lines of the window it completed."""
    saturation_col = F.when(F.col("saturated").isNotNull(), saturation_line())
    saturation_df = defects_df.withColumn("seq_id", F.col("batch_id")).withColumn(
        "saturation_line", saturation_col
    )
    top_frames_df = saturation_df.withColumns(
        {"seq_id": F.col("top.seq_id"), "saturated": F.col("top.saturated")}
    )
    line_cols = {
        "rank_line": rank_line(build_padded_ranking(F.col("points"))),
        "line": format_centroid_line(F.col("centroids")),
    }
    return top_frames_df.withColumns(
        {
            name: F.when(F.col("centroids").isNotNull(), line)
            for name, line in line_cols.items()
        }
    )


def _is_after_position(partition: int, message_id: int, is_end_record: bool) -> Column:
    """Match feed rows after the given position or in other partitions. The id bound is pushed down to the file scan."""
    is_new = (F.col("message_id") > message_id) | (
        parse_end_record(F.col("payload")).isNotNull() & F.lit(not is_end_record)
    )
    return (F.col("partition") != partition) | (
        (F.col("message_id") >= message_id) & is_new
    )
