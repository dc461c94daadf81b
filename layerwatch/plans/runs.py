"""Batch jobs for run history, run summary reports and parsing historical report files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.functions.durations import parse_duration_nanos, format_duration
from layerwatch.functions.numbers import MICROS_PER_SECOND, is_finite, micros_between
from layerwatch.functions.strict_json import (
    STRING_TAG,
    as_integer,
    as_string,
    parse_json,
    tag_strings,
)
from layerwatch.operators.answers import with_answer_times, compute_summary_metrics
from layerwatch.operators.sequences import with_global_row_number
from layerwatch.settings import DEFECT_QUERY, Pacing
from layerwatch.sinks.snapshots import publish
from layerwatch.sources.storage import new_scratch_path
from layerwatch.sources.tables import read_table

# Latency metrics, in the order they appear in a report.
LATENCY_METRICS = ("mean", "min", "max", "p99")


def build_report_documents(metrics: DataFrame, group_col: str) -> DataFrame:
    """Nest summary metrics into one ``report`` map per ``group_col``, keyed by query number, with latencies as text."""
    latency_cols = (
        format_duration(F.rint(F.col(name) * MICROS_PER_SECOND).cast("long")).alias(
            name
        )
        for name in (f"latency_{metric}" for metric in LATENCY_METRICS)
    )
    entry = F.struct(
        "query_no",
        F.struct(
            F.col("batches").alias("count"), "missing", "throughput", *latency_cols
        ),
    )
    return metrics.groupBy(group_col).agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("report")
    )


def write_run_reports(
    dispatches: DataFrame, posts: DataFrame, runs: DataFrame, output: str
) -> DataFrame:
    """Publish summary metrics per run and query under ``figures``, and one JSON line per run under ``json``."""
    query_numbers = F.array_distinct(
        F.array_compact(F.coalesce("queries", F.array(F.lit(DEFECT_QUERY))))
    )
    query_dispatches = dispatches.join(
        runs.select("bench_id", "queries"), "bench_id", "left"
    ).select(
        "bench_id", F.explode(query_numbers).alias("query_no"), "batch_id", "sent_at"
    )
    metrics = publish(
        compute_summary_metrics(
            with_answer_times(query_dispatches, posts), ["bench_id", "query_no"]
        ),
        f"{output}/figures",
    )
    report_json = F.to_json(
        F.struct("bench_id", "report"), {"ignoreNullFields": "false"}
    ).alias("value")
    publish(
        build_report_documents(metrics, "bench_id").select(report_json),
        f"{output}/json",
        file_format="text",
    )
    return metrics


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report batch count, missing results, throughput and latency for each logged run and query."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("batch_dispatches", "result_posts", "bench_runs")
    )
    return write_run_reports(*tables, new_scratch_path(spark, "run-reports"))


def write_run_history(runs: DataFrame, dispatches: DataFrame, output: str) -> DataFrame:
    """Publish valid runs under ``history``, numbered in creation order and with defaults filled in.

    Runs with a null API token or test flag are written to ``rejected``. Rerunning overwrites both tables.
    """
    is_valid = F.col("apitoken").isNotNull() & F.col("is_test").isNotNull()
    publish(runs.filter(~is_valid), f"{output}/rejected")

    batch_counts = dispatches.groupBy("bench_id").agg(
        F.count_distinct("batch_id").alias("batches")
    )
    status = (
        F.when(F.isnotnull("ended_at"), "ended")
        .when(F.isnotnull("started_at"), "running")
        .otherwise("created")
    )
    history = (
        with_global_row_number(
            runs.filter(is_valid), ["created_at", "bench_id"], "position"
        )
        .join(batch_counts, "bench_id", "left")
        .fillna(
            {
                "run_name": "",
                "burst_size": Pacing.burst_size,
                "interval_s": Pacing.interval_s,
                "batches": 0,
            }
        )
        .select(
            "bench_id",
            "position",
            "run_name",
            "is_test",
            F.coalesce("queries", F.array(F.lit(DEFECT_QUERY))).alias("queries"),
            "max_batches",
            "burst_size",
            "interval_s",
            status.alias("status"),
            (micros_between("started_at", "ended_at") / MICROS_PER_SECOND).alias(
                "duration_s"
            ),
            "batches",
        )
    )
    return publish(history, f"{output}/history")


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of the logged runs to a scratch path and return it."""
    runs = read_table(spark, data_dir, "bench_runs")
    dispatches = read_table(spark, data_dir, "batch_dispatches")
    return write_run_history(runs, dispatches, new_scratch_path(spark, "run-history"))


def parse_report_metrics(report_files: DataFrame) -> DataFrame:
    """Parse each JSON report entry into typed metrics, with latencies in nanoseconds.

    Missing, mistyped or malformed metrics become null. A file with no entries yields one row with an empty key.
    """
    entries = F.posexplode_outer(
        parse_json(tag_strings(F.col("report_text")), "map<string,string>")
    )
    field_names = [
        "count",
        "missing",
        "throughput",
        *(f"latency_{metric}" for metric in LATENCY_METRICS),
    ]
    schema = ", ".join(f"{STRING_TAG}{name} string" for name in field_names)
    count, missing, throughput, *latencies = (
        F.col("figures")[STRING_TAG + name] for name in field_names
    )
    return (
        report_files.select("file_path", entries.alias("place", "key", "entry"))
        .groupBy(
            "file_path",
            F.coalesce(as_string(F.col("key")), F.lit("")).alias("query_key"),
        )
        .agg(F.max_by("entry", "place").alias("entry"))
        .withColumn(
            "figures",
            F.when(F.col("entry").startswith("{"), F.from_json("entry", schema)),
        )
        .select(
            "file_path",
            "query_key",
            as_integer(count).alias("batches"),
            as_integer(missing).alias("missing"),
            F.when(
                is_finite(throughput.try_cast("double")), throughput.try_cast("double")
            ).alias("throughput"),
            *(
                parse_duration_nanos(as_string(text)).alias(f"{name}_ns")
                for name, text in zip(LATENCY_METRICS, latencies)
            ),
        )
    )


def parse_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the metrics from the stored report files of past runs."""
    return parse_report_metrics(read_table(spark, data_dir, "report_files"))
