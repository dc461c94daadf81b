"""Answer times for the batches of a run, and the latency and throughput metrics derived from them.

A batch's answer time is the earliest time, at or after its dispatch, at which a post for it was received.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwatch.functions.numbers import MICROS_PER_SECOND, micros_between
from layerwatch.operators.quantiles import quantile, with_ranks
from layerwatch.settings import DEFECT_QUERY

RESULT_KEY = ("bench_id", "query_no", "batch_id")

_SALT_BUCKETS = 1024
_SALT_SHIFT = 12


def is_valid_post() -> Column:
    """Check that a post has a body with all its fields, centroids and centroid fields. Never returns null."""
    return F.expr(
        "coalesce(body.print_id IS NOT NULL AND body.tile_id IS NOT NULL AND body.saturated IS NOT NULL"
        " AND forall(body.centroids, c -> c.x IS NOT NULL AND c.y IS NOT NULL AND c.count IS NOT NULL), false)"
    )


def with_answer_times(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """Add ``answered_at`` and ``latency_us`` to each distinct request. Both are null if it has no answer.

    Posts are aggregated to their first and last timestamp per request before the join, so a batch with many duplicate
    posts does not skew it. Individual posts are searched, with a salted join, only when the dispatch time falls
    between those two timestamps.

    Args:
        requests: Dispatch rows with the ``query_no`` to be answered.
    """
    join_keys = list(RESULT_KEY)
    # Posts that arrive close together share a salt, so most requests probe only one salt bucket.
    salt = F.pmod(F.shiftright("post_id", _SALT_SHIFT), F.lit(_SALT_BUCKETS)).alias(
        "salt"
    )
    post_times = posts.filter(F.col("received_at").isNotNull()).select(
        *join_keys, "received_at", salt
    )
    post_ranges = post_times.groupBy(*join_keys).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.sequence(F.min("salt"), F.max("salt")).alias("salts"),
    )
    straddles_dispatch = F.expr("first_at < sent_at AND sent_at <= last_at")
    # Apply the inner join's implicit null filter up front so that both branches below share one scan and shuffle.
    unique_requests = requests.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in join_keys)
    ).dropDuplicates(join_keys)
    matched = unique_requests.join(post_ranges, join_keys, "left").withColumn(
        "salts", F.when(straddles_dispatch, F.col("salts"))
    )

    first_answer_at = F.when(F.col("first_at") >= F.col("sent_at"), F.col("first_at"))
    direct_answers = matched.filter(F.col("salts").isNull()).select(
        *requests.columns, first_answer_at.alias("answered_at")
    )
    salted_answers = (
        matched.select(*requests.columns, F.explode("salts").alias("salt"))
        .hint("shuffle_hash")
        .join(post_times, [*join_keys, "salt"])
        .filter(F.col("received_at") >= F.col("sent_at"))
        .groupBy(*requests.columns)
        .agg(F.min("received_at").alias("answered_at"))
    )
    return direct_answers.unionByName(salted_answers).withColumn(
        "latency_us", micros_between("sent_at", "answered_at")
    )


def compute_defect_answer_times(dispatches: DataFrame, posts: DataFrame) -> DataFrame:
    """Apply :func:`with_answer_times` to every dispatched batch for the defect query."""
    requests = dispatches.withColumn("query_no", F.lit(DEFECT_QUERY))
    return with_answer_times(
        requests, posts.filter(F.col("query_no") == DEFECT_QUERY)
    ).drop("query_no")


def throughput(
    answer_count: Column, first_sent_at: Column, last_answered_at: Column
) -> Column:
    """Return answers per second, or null if there are no answers or the elapsed time is zero."""
    return F.try_divide(
        answer_count,
        micros_between(first_sent_at, last_answered_at) / MICROS_PER_SECOND,
    )


def compute_latency_histogram(answers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count batches per key and latency, ranked for exact quantiles. ``occurrences`` excludes unanswered batches."""
    histogram = answers.groupBy(
        *keys, F.coalesce("latency_us", F.lit(-1)).alias("latency")
    ).agg(
        F.count("*").alias("batches"),
        F.count("latency_us").alias("occurrences"),
        F.min("sent_at").alias("sent_at"),
        F.max("answered_at").alias("answered_at"),
    )
    seconds = F.when(F.col("occurrences") > 0, F.col("latency") / MICROS_PER_SECOND)
    return with_ranks(histogram, keys, ["latency"], span=MICROS_PER_SECOND).withColumn(
        "seconds", seconds
    )


def compute_summary_metrics(answers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute batch count, missing answers, throughput, and mean, min, max and p99 latency in seconds per key."""
    answer_count = F.sum("occurrences")
    seconds = F.col("seconds")
    return (
        compute_latency_histogram(answers, keys)
        .groupBy(*keys)
        .agg(
            F.sum("batches").alias("batches"),
            (F.sum("batches") - answer_count).alias("missing"),
            throughput(answer_count, F.min("sent_at"), F.max("answered_at")).alias(
                "throughput"
            ),
            F.try_divide(F.sum(seconds * F.col("occurrences")), answer_count).alias(
                "latency_mean"
            ),
            F.min(seconds).alias("latency_min"),
            F.max(seconds).alias("latency_max"),
            quantile(seconds, 0.99).alias("latency_p99"),
        )
        # Clamp the mean: floating-point rounding can push the mean of equal latencies just outside [min, max].
        .withColumn(
            "latency_mean",
            F.least(F.greatest("latency_mean", "latency_min"), "latency_max"),
        )
    )
