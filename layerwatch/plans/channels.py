"""Batch reports on the channel messages received by the result collectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.functions.lines import (
    CENTROID,
    CHANNELS,
    RANK,
    SATURATION,
    is_valid_centroid_list,
    parse_centroids,
)
from layerwatch.operators.channels import (
    RESULT_KEY,
    parse_channel_results,
    seq_id,
    filter_valid_results,
    verdict,
)
from layerwatch.operators.sequences import with_window_aggregates
from layerwatch.settings import RANKED_POINTS
from layerwatch.sinks.snapshots import publish
from layerwatch.sources.storage import materialise, new_scratch_path
from layerwatch.sources.tables import read_table

_POINT_PATTERN = r"\A\(([0-9]{1,9});([0-9]{1,9})\)\z"


def sort_lines(messages: DataFrame, quarantine: str) -> DataFrame:
    """Classify each message with a ``verdict`` and write rejected lines unchanged to the quarantine path."""
    classified_df = messages.withColumn("verdict", verdict())
    publish(
        classified_df.filter(F.col("verdict").isin("field_count", "bad_number")),
        quarantine,
    )
    valid_seq_id = F.when(F.col("verdict") == "ok", seq_id()).alias("seq_id")
    return classified_df.select(
        "line_id", "bench_id", "channel", "verdict", valid_seq_id
    )


def line_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the channel log into results, control messages and rejected lines."""
    return sort_lines(
        read_table(spark, data_dir, "channel_messages"),
        new_scratch_path(spark, "rejected-lines"),
    )


def parse_saturation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid saturation channel lines into typed rows, keeping duplicates."""
    return parse_channel_results(
        read_table(spark, data_dir, "channel_messages"), SATURATION
    )


def parse_rank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid top-five lines into one typed row per ranked point, skipping padding and failure sentinels."""
    rank_structs = (
        F.expr(
            f"struct({rank} AS point_rank, p_{rank} AS point, dp_{rank} AS deviation)"
        )
        for rank in range(1, RANKED_POINTS + 1)
    )
    id_columns = ["bench_id", "seq_id", "print_id", "tile_id"]
    x, y = (
        F.regexp_extract("point", _POINT_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return (
        parse_channel_results(read_table(spark, data_dir, "channel_messages"), RANK)
        .select("line_id", *id_columns, F.inline(F.array(*rank_structs)))
        .filter(F.col("point").rlike(_POINT_PATTERN))
        .select(
            "line_id",
            "point_rank",
            *id_columns,
            x.alias("x"),
            y.alias("y"),
            "deviation",
        )
    )


def parse_centroid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse centroid channel lines into one typed row per centroid, skipping lines with invalid fields or JSON."""
    lines_df = parse_channel_results(
        read_table(spark, data_dir, "channel_messages"), CENTROID
    )
    line_columns = lines_df.drop("centroids").columns
    centroids = F.col("centroids")
    return (
        lines_df.withColumn("centroids", parse_centroids(centroids))
        .select(
            *line_columns,
            F.posexplode(F.when(is_valid_centroid_list(centroids), centroids)).alias(
                "centroid_no", "centroid"
            ),
        )
        .select(*line_columns, "centroid_no", "centroid.*")
    )


def duplicate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results published more than once, with the lines that keep-first and keep-last deduplication retain."""
    variants_df = (
        filter_valid_results(read_table(spark, data_dir, "channel_messages"))
        .groupBy(*RESULT_KEY, "line")
        .agg(
            F.count("*").alias("copies"),
            F.min("line_id").alias("first_id"),
            F.max("line_id").alias("last_id"),
        )
    )
    results_df = variants_df.groupBy(*RESULT_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
        F.min("first_id").alias("first_line_id"),
        F.min_by("line", "first_id").alias("first_line"),
        F.max("last_id").alias("last_line_id"),
        F.max_by("line", "last_id").alias("last_line"),
    )
    return results_df.filter(F.col("copies") > 1)


def release_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first missing sequence ID per run and channel, and how many results it blocks from in-order release."""
    start_seq_ids = F.create_map(
        *(
            F.lit(value)
            for channel in CHANNELS
            for value in (channel.name, channel.first_seq_id)
        )
    )
    start_seq = start_seq_ids[F.col("channel")]
    current_seq = F.col("seq_id")
    results_df = materialise(
        filter_valid_results(read_table(spark, data_dir, "channel_messages"))
        .groupBy(*RESULT_KEY)
        .agg(F.min("received_at").alias("received_at"))
    )
    # A result is released if and only if no ID is missing before it: its offset equals the count of preceding results.
    preceding_aggs = {"preceding": (F.sum, (current_seq >= start_seq).cast("int"))}
    is_released = current_seq - start_seq == F.col("preceding")
    is_held = current_seq - start_seq > F.col("preceding")
    return (
        with_window_aggregates(
            results_df, ["bench_id", "channel"], ["seq_id"], before=preceding_aggs
        )
        .groupBy("bench_id", "channel")
        .agg(
            (start_seq + F.count_if(is_released)).alias("next_seq_id"),
            F.count_if(is_released).alias("released"),
            F.count_if(is_held).alias("held"),
            F.min(F.when(is_held, F.col("received_at"))).alias("oldest_held_at"),
            F.count_if(current_seq < start_seq).alias("below_start"),
        )
    )
