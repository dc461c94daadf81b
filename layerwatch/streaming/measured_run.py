"""End-to-end benchmark run: replay tiles, detect defects, write the answers and report latency."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.functions.numbers import floor_div, micros_between
from layerwatch.operators.answers import compute_summary_metrics
from layerwatch.operators.deviations import with_defects
from layerwatch.operators.sequences import with_global_row_number
from layerwatch.settings import TILE_BYTES, Detection, Pacing
from layerwatch.sinks.keyed_table import KeyedTable
from layerwatch.sinks.snapshots import publish
from layerwatch.sources.feed import Feed, batch_bytes
from layerwatch.sources.storage import new_scratch_path
from layerwatch.sources.tables import read_table
from layerwatch.streaming.detection import build_message_windows
from layerwatch.streaming.job import StreamJob

_ANSWERS_OUTPUT = "answers"
_FILE_MTIME_COLUMN = "_metadata.file_modification_time"
_HISTORY_SCHEMA = (
    "run_id string, run_name string, created_at timestamp, started_at timestamp, ended_at timestamp, "
    "prints bigint, batches bigint, missing bigint, latency_max double"
)


def open_run_history(spark: SparkSession, workspace: str) -> KeyedTable:
    """Return the history table of a workspace's completed runs."""
    return KeyedTable(
        spark, f"{workspace}/history", _HISTORY_SCHEMA, ["run_id"], ["ended_at"]
    )


class MeasuredRun:
    """One timed replay of a feed through the detector. Each run gets its own ID and directory in the workspace.

    A batch's latency is measured from its burst's scheduled time until the file containing its answer is written, so
    it includes queueing, detection and write time.
    """

    def __init__(self, spark: SparkSession, workspace: str, name: str = "") -> None:
        self.run_id = uuid.uuid4().hex
        self._name = name
        self._folder = f"{workspace}/runs/{self.run_id}"
        self._history = open_run_history(spark, workspace)
        self._job = StreamJob(spark, self._folder, f"{self._folder}/checkpoint")
        self._times = {"created_at": datetime.now(timezone.utc)}
        self._interval_s = 0

    def start(
        self, messages_df: DataFrame, pacing: Pacing, settings: Detection = Detection()
    ) -> None:
        """Replay the messages in order at the given rate, and block until all of them have been processed."""
        positions_df = with_global_row_number(
            messages_df.select("message_id"), ["message_id"], "position"
        )
        if pacing.limit is not None:
            positions_df = positions_df.filter(F.col("position") <= pacing.limit)
        bursts_df = positions_df.select(
            "message_id",
            floor_div(F.col("position") - 1, pacing.burst_size).alias("burst"),
        )
        feed = Feed(
            messages_df.join(bursts_df.hint("shuffle_hash"), "message_id"),
            "burst",
            f"{self._folder}/feed",
        )

        answers_df = with_defects(
            build_message_windows(feed.stream(), settings), settings
        )
        self._job.write_table(
            _ANSWERS_OUTPUT,
            answers_df.select("print_id", "batch_id", "burst", "top", "centroids"),
        )
        self._interval_s = pacing.interval_s
        self._times["started_at"] = datetime.fromtimestamp(
            self._job.replay(feed, pacing.interval_s), timezone.utc
        )

    def end(self) -> DataFrame:
        """Publish and return the summary metrics for each print, and upsert the run into the history table."""
        self._times["ended_at"] = datetime.now(timezone.utc)
        report_df = publish(
            compute_summary_metrics(self._answer_times(), ["print_id"]),
            f"{self._folder}/report",
        )
        run_metadata = {"run_id": self.run_id, "run_name": self._name, **self._times}
        history_entry_df = report_df.agg(
            *(F.lit(value).alias(name) for name, value in run_metadata.items()),
            F.count("*").alias("prints"),
            F.sum("batches").alias("batches"),
            F.sum("missing").alias("missing"),
            F.max("latency_max").alias("latency_max"),
        )
        self._history.merge(history_entry_df)
        return report_df

    def _answer_times(self) -> DataFrame:
        """Return the send time, answer time and latency of each batch.

        Each message sends its own batch but may answer a different one: the top layer of the window it completes.
        """
        events = F.expr(
            f"""array(struct(batch_id, fed_at, NULL AS stored_at),
                      struct(top.seq_id AS batch_id, NULL AS fed_at, {_FILE_MTIME_COLUMN} AS stored_at))"""
        )
        # Clamp to the send time, because the storage clock may be coarser than the producer's or lag behind it.
        answered_at = F.when(
            F.count("stored_at") > 0, F.greatest(F.min("stored_at"), F.min("fed_at"))
        )
        scheduled_at = F.timestamp_seconds(
            self._times["started_at"].timestamp() + F.col("burst") * self._interval_s
        )
        return (
            self._job.read(_ANSWERS_OUTPUT)
            .withColumn("fed_at", scheduled_at)
            .select("print_id", F.inline(events))
            .filter(F.col("batch_id").isNotNull())
            .groupBy("print_id", "batch_id")
            .agg(F.min("fed_at").alias("sent_at"), answered_at.alias("answered_at"))
            .withColumn("latency_us", micros_between("sent_at", "answered_at"))
        )


def end_to_end_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark an unthrottled replay of the stored messages, in bursts no larger than one micro-batch."""
    run = MeasuredRun(spark, new_scratch_path(spark, "runs"))
    run.start(
        read_table(spark, data_dir, "raw_messages"),
        Pacing(batch_bytes(spark) // TILE_BYTES, 0),
    )
    return run.end()
