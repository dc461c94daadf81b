"""Detector latency and throughput reports, per batch and across runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerwatch.functions.durations import format_duration
from layerwatch.functions.numbers import MICROS_PER_MINUTE, to_utc_date
from layerwatch.operators.answers import (
    compute_summary_metrics,
    compute_defect_answer_times,
    throughput,
)
from layerwatch.operators.sequences import with_window_aggregates
from layerwatch.operators.windows import NUM_PREDECESSORS
from layerwatch.settings import Pacing
from layerwatch.sources.storage import materialise
from layerwatch.sources.tables import read_table

SETUP_DEFAULTS = {
    "engine": "unknown",
    "parallelism": 0,
    "burst_size": Pacing.burst_size,
    "interval_s": Pacing.interval_s,
}
"""Run configuration columns and the defaults used to fill their null values."""


def read_dispatches_with_answers(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return every dispatched batch with ``extra_columns`` and the time its defect query was answered."""
    dispatches_df = read_table(spark, data_dir, "batch_dispatches").select(
        "bench_id", "batch_id", *extra_columns, "sent_at"
    )
    return compute_defect_answer_times(
        dispatches_df, read_table(spark, data_dir, "result_posts")
    )


def batch_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency of each answered batch, in microseconds and as a formatted duration."""
    answered_df = read_dispatches_with_answers(
        spark, data_dir, "tile_id", "layer"
    ).filter(F.col("answered_at").isNotNull())
    latency_text = format_duration(F.col("latency_us")).alias("latency_text")
    return answered_df.select(
        "bench_id", "batch_id", "tile_id", "layer", "latency_us", latency_text
    )


def missing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unanswered batches, labelled ``warm_up`` for a tile's first two (no full window yet), else ``lost``."""
    batch_key = ["bench_id", "batch_id"]
    row_number = F.row_number().over(
        Window.partitionBy("bench_id", "print_id", "tile_id").orderBy("batch_id")
    )
    warm_up_df = (
        read_table(spark, data_dir, "batch_dispatches")
        .select(*batch_key, "print_id", "tile_id")
        .distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= NUM_PREDECESSORS)
        .select(*batch_key, F.lit("warm_up").alias("reason"))
    )
    answers_df = read_dispatches_with_answers(
        spark, data_dir, "print_id", "tile_id", "layer"
    )
    missing_df = answers_df.filter(F.col("answered_at").isNull()).drop(
        "answered_at", "latency_us"
    )
    return missing_df.join(warm_up_df, batch_key, "left").fillna({"reason": "lost"})


def peak_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's peak number of in-flight batches, when it was first reached, and the total busy time."""
    in_flight_delta = F.coalesce(F.col("latency_us") > 0, F.lit(False)).cast("int")
    events = F.array(
        F.struct(
            F.unix_micros("sent_at").alias("instant"), in_flight_delta.alias("change")
        ),
        F.struct(
            F.unix_micros(F.coalesce("answered_at", "sent_at")).alias("instant"),
            (-in_flight_delta).alias("change"),
        ),
    )
    deltas_df = materialise(
        read_dispatches_with_answers(spark, data_dir)
        .select("bench_id", F.inline(events))
        .groupBy("bench_id", "instant")
        .agg(F.sum("change").alias("change"))
    )
    count_before = F.col("before")
    count_after = F.col("before") + F.col("change")
    event_time = F.col("instant")
    # Total busy time is the sum of the busy intervals' end times minus the sum of their start times.
    boundary_sign = (count_before > 0).cast("int") - (count_after > 0).cast("int")
    first_peak_at = F.timestamp_micros(
        F.min(F.struct(-count_after, event_time))["instant"]
    )
    return (
        with_window_aggregates(
            deltas_df,
            ["bench_id"],
            ["instant"],
            {"before": (F.sum, "change")},
            span=MICROS_PER_MINUTE,
        )
        .groupBy("bench_id")
        .agg(
            F.max(count_after).alias("peak"),
            F.when(F.max(count_after) > 0, first_peak_at).alias("peak_at"),
            F.sum((boundary_sign * event_time).cast("decimal(28,0)"))
            .cast("long")
            .alias("busy_us"),
        )
    )


def approx_latency_percentiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Estimate median and tail latency per UTC day over all runs, using mergeable sketches (rank error 1 / accuracy)."""
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        "latency_us", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        read_dispatches_with_answers(spark, data_dir)
        .filter(F.col("answered_at").isNotNull())
        .groupBy(to_utc_date("sent_at").alias("day"))
        .agg(
            F.count("*").alias("answered"),
            *(estimates[i].alias(f"p{p}_us") for i, p in enumerate(percentiles)),
        )
    )


def pacing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency and throughput for each combination of engine, parallelism and pacing that was run."""
    config_columns = list(SETUP_DEFAULTS)
    runs_df = read_table(spark, data_dir, "bench_runs").select(
        "bench_id", *config_columns
    )
    answers_df = materialise(
        read_dispatches_with_answers(spark, data_dir)
        .join(runs_df, "bench_id", "left")
        .fillna(SETUP_DEFAULTS)
    )
    throughput_df = (
        answers_df.groupBy(*config_columns, "bench_id")
        .agg(
            throughput(
                F.count("answered_at"), F.min("sent_at"), F.max("answered_at")
            ).alias("rate")
        )
        .groupBy(*config_columns)
        .agg(F.count("*").alias("runs"), F.avg("rate").alias("mean_throughput"))
    )
    answered_count = (F.col("batches") - F.col("missing")).alias("answered")
    metrics_df = compute_summary_metrics(answers_df, config_columns).join(
        throughput_df, config_columns
    )
    return metrics_df.select(
        *config_columns,
        "runs",
        "batches",
        answered_count,
        "latency_mean",
        "latency_p99",
        "mean_throughput",
    )
