"""Exact quantiles that, unlike Spark's ``percentile``, never collect a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwatch.operators.sequences import NARROW_ROW_BLOCK_SPAN, with_window_aggregates
from layerwatch.sources.storage import materialise


def with_ranks(
    value_counts: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    span: int = NARROW_ROW_BLOCK_SPAN,
) -> DataFrame:
    """Add the cumulative and total counts that :func:`quantile` needs.

    ``value_counts`` must have one row per key and distinct value, with its count in ``occurrences``.
    """
    sum_occurrences = (F.sum, "occurrences")
    return with_window_aggregates(
        materialise(value_counts),
        keys,
        order,
        {"_below": sum_occurrences},
        {"_values": sum_occurrences},
        span,
    )


def quantile(value: Column, probability: float) -> Column:
    """Aggregate ranked value counts to the quantile interpolated at zero-based rank ``probability * (n - 1)``."""
    rank = probability * (F.col("_values") - 1)

    def value_at(index: Column) -> Column:
        return F.max(
            F.when((F.col("occurrences") > 0) & (F.col("_below") <= index), value)
        )

    lower = value_at(F.floor(rank))
    upper = value_at(F.ceil(rank))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))
