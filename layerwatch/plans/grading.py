"""Grade detector runs against the answers of the baseline client."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.kernels.matching import max_matching_size
from layerwatch.operators.answers import is_valid_post
from layerwatch.operators.arrow import append_columns
from layerwatch.operators.sequences import first_per_key
from layerwatch.settings import DEFECT_QUERY, Detection
from layerwatch.sources.tables import read_table

BASELINE_ENGINE = "client"


def grade_answers(
    posts_df: DataFrame, runs_df: DataFrame, tolerance: float = Detection.radius
) -> DataFrame:
    """Compare each detector answer with its baseline, dropping answers that have no baseline.

    A run's answer to a batch is its latest valid post. The baseline is the latest answer of any baseline run to the
    same batch of the same print. ``matched`` is the size of a maximum bipartite (one-to-one) matching between
    reported and expected defects that are at most ``tolerance`` pixels apart.
    """
    valid_df = posts_df.filter((F.col("query_no") == DEFECT_QUERY) & is_valid_post())
    valid_df = valid_df.select("bench_id", "batch_id", "post_id", "body.*")
    answers_df = first_per_key(valid_df, ["bench_id", "batch_id"], F.desc("post_id"))
    baseline_runs_df = runs_df.filter(F.col("engine") == BASELINE_ENGINE).select(
        "bench_id"
    )
    batch_key = ["print_id", "batch_id"]
    baselines_df = first_per_key(
        answers_df.join(baseline_runs_df, "bench_id", "semi"),
        batch_key,
        F.desc("post_id"),
    )
    baselines_df = baselines_df.select(
        *batch_key,
        F.col("saturated").alias("true_saturated"),
        F.col("centroids").alias("truth"),
    )
    joined_df = answers_df.join(baseline_runs_df, "bench_id", "anti").join(
        baselines_df, batch_key
    )

    def count_matches(batch: pa.RecordBatch) -> Sequence:
        pairs = zip(
            _split_point_lists(batch.column("centroids")),
            _split_point_lists(batch.column("truth")),
        )
        return [
            [
                (
                    max_matching_size(reported, expected, tolerance)
                    if len(reported) and len(expected)
                    else 0
                )
                for reported, expected in pairs
            ]
        ]

    metrics = {
        "saturated_right": F.col("saturated") == F.col("true_saturated"),
        "expected": F.size("truth"),
        "reported": F.size("centroids"),
    }
    metrics_df = joined_df.withColumns(metrics).select(
        "bench_id", *batch_key, *metrics, "centroids", "truth"
    )
    return append_columns(
        metrics_df, count_matches, "matched int", drop=["centroids", "truth"]
    )


def run_grading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate :func:`grade_answers` per run: answers with the correct saturated count, defect precision and recall."""
    graded_df = grade_answers(
        read_table(spark, data_dir, "result_posts"),
        read_table(spark, data_dir, "bench_runs"),
    )
    return (
        graded_df.groupBy("bench_id")
        .agg(
            F.count("*").alias("compared"),
            F.count_if("saturated_right").alias("saturated_right"),
            *(F.sum(name).alias(name) for name in ("expected", "reported", "matched")),
        )
        .withColumns(
            {
                "precision": F.try_divide("matched", "reported"),
                "recall": F.try_divide("matched", "expected"),
            }
        )
    )


def _split_point_lists(point_lists: pa.ListArray) -> list[np.ndarray]:
    centroids = point_lists.flatten()
    points = np.column_stack([centroids.field(axis).to_numpy() for axis in "xy"])
    return np.split(points, np.cumsum(point_lists.value_lengths().to_numpy())[:-1])
