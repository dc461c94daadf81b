"""Predict a run's median latency from its engine, parallelism, pacing and length.

The detector is modelled as a queue. A batch waits for half of its burst and, if the arrival rate exceeds the service
rate, for a backlog that grows throughout the run. The model has three parameters per engine, so a few runs are enough
to fit it, and it captures the sharp rise in latency at overload that a linear model would smooth over.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.operators.answers import compute_latency_histogram
from layerwatch.operators.quantiles import quantile
from layerwatch.plans.latencies import SETUP_DEFAULTS, read_dispatches_with_answers
from layerwatch.sources.storage import materialise
from layerwatch.sources.tables import read_table

# Grid search values for each parameter: seconds per batch with one worker, the exponent by which parallelism reduces
# that time, and the latency of an idle detector as a multiple of the service time.
PARAM_GRID = {
    "service_s": [2 ** (step / 4) for step in range(-28, 25)],
    "scaling": [0.0, 0.25, 0.5, 0.75, 1.0],
    "depth": [1.0, 2.0, 4.0],
}


def compute_run_medians(answers: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the settings, ``batches``, ``median_s`` and ``split`` of each run in ``runs`` that has answers."""
    medians = (
        compute_latency_histogram(answers, ["bench_id"])
        .groupBy("bench_id")
        .agg(
            F.sum("batches").alias("batches"),
            quantile(F.col("seconds"), 0.5).alias("median_s"),
        )
        .filter(F.col("median_s").isNotNull())
    )
    split = F.when(F.col("is_test"), "train").otherwise("holdout").alias("split")
    return medians.join(
        runs.select("bench_id", *SETUP_DEFAULTS, split).fillna(SETUP_DEFAULTS),
        "bench_id",
    )


def fit_queue_models(train_runs: DataFrame) -> DataFrame:
    """Grid-search the ``queue`` with the lowest absolute log error per ``engine``, and globally under a null engine."""
    trials = train_runs
    for name, values in PARAM_GRID.items():
        trials = trials.withColumn(name, F.explode(F.lit(values)))
    trials = trials.withColumn("queue", F.struct(*PARAM_GRID))
    error = F.abs(F.log1p(expected_latency(F.col("queue"))) - F.log1p("median_s"))
    errors = trials.groupingSets(
        [["engine", "queue"], ["queue"]], "engine", "queue"
    ).agg(F.sum(error).alias("error"))
    return errors.groupBy("engine").agg(
        F.min(F.struct("error", "queue"))["queue"].alias("queue")
    )


def expected_latency(queue_params: Column) -> Column:
    """Return the median latency in seconds that the queue model predicts for the row's run settings."""
    service_time = queue_params["service_s"] / F.pow(
        F.greatest("parallelism", F.lit(1)), queue_params["scaling"]
    )
    burst_size = F.greatest("burst_size", F.lit(1))
    overload = F.greatest(service_time - F.col("interval_s") / burst_size, F.lit(0.0))
    return (
        service_time * (queue_params["depth"] + (burst_size - 1) / 2)
        + overload * F.col("batches") / 2
    )


def with_predictions(runs: DataFrame) -> DataFrame:
    """Add ``predicted_s``, fitted on the train split only. Engines without training runs use the global model."""
    queue_models = materialise(fit_queue_models(runs.filter(F.col("split") == "train")))
    global_model = (
        queue_models.filter(F.col("engine").isNull()).select("queue").scalar()
    )
    fitted = runs.join(queue_models, "engine", "left").withColumn(
        "queue", F.coalesce("queue", global_model)
    )
    return fitted.withColumn(
        "predicted_s", F.coalesce(expected_latency(F.col("queue")), F.lit(0.0))
    ).drop("queue")


def run_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measured and predicted median latency of every logged run, training on the ``is_test`` runs."""
    runs = materialise(
        compute_run_medians(
            read_dispatches_with_answers(spark, data_dir),
            read_table(spark, data_dir, "bench_runs"),
        )
    )
    return with_predictions(runs).select("bench_id", "split", "median_s", "predicted_s")
