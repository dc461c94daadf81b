"""Helpers for repartitioning, broadcasting, handling join skew and splitting DataFrames by range."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores unless it already has more partitions than there are cores.

    A stream's partition count is not known in advance, so every micro-batch is repartitioned.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if rows.isStreaming or rows.rdd.getNumPartitions() <= num_cores
        else rows
    )


def broadcast_if_small(lookup: DataFrame, max_rows: int = 4096) -> DataFrame:
    """Add a broadcast hint to a lookup table if it has at most ``max_rows`` rows; otherwise return it unchanged."""
    return F.broadcast(lookup) if len(lookup.take(max_rows + 1)) <= max_rows else lookup


def prepare_for_skewed_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back, on its grouping keys, to a DataFrame with skewed keys.

    Spark splits a join's hot keys only if both sides come directly from a shuffle. Coalescing to more partitions
    than exist is a no-op, except that Spark no longer reuses the aggregate's output partitioning.
    """
    return aggregated.coalesce(2**31 - 1)


def split_by_range(rows: DataFrame, order: str, num_splits: int = 2) -> list[DataFrame]:
    """Split a DataFrame into consecutive, similarly sized ranges of a non-null column, together covering every row."""
    quantiles = [i / num_splits for i in range(1, num_splits)]
    boundaries = (
        rows.agg(F.percentile_approx(order, quantiles)).first()[0] if quantiles else []
    )
    if boundaries is None:
        return [rows] * num_splits
    start_conditions = [
        F.lit(True),
        *(F.col(order) > boundary for boundary in boundaries),
        F.lit(False),
    ]
    return [
        rows.filter(start & ~next_start)
        for start, next_start in pairwise(start_conditions)
    ]
