"""Skew-resistant window functions for keys with too many rows for one task.

A regular window shuffles all rows of a key to one task, and a single tall print or long run can make up a large
share of a table. These operators split each key's rows into blocks of bounded size, process the blocks in parallel
and exchange only the data needed across block boundaries. Keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerwatch.functions.numbers import floor_div
from layerwatch.sources.storage import materialise

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]
"""An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its input column."""

NARROW_ROW_BLOCK_SPAN = 2**16
"""Number of ordering column values per block, for rows of a few dozen bytes."""

IMAGE_BLOCK_SPAN = 512
"""Number of ordering column values per block, for rows that contain an image."""


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Keep the first row per key in the given order. Spark drops each task's other rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def compute_extent(df: DataFrame, column: Column | str) -> int:
    """Return the range (max - min) of an integer column, reading only that column."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return (max_value or 0) - (min_value or 0)


def with_predecessors(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    lag_columns: Sequence[str],
    count: int,
    extent: int,
    span: int = NARROW_ROW_BLOCK_SPAN,
    tiebreaker: str | None = None,
) -> DataFrame:
    """Add ``<column>_1`` to ``<column>_<count>``: the values of ``lag_columns`` in the key's preceding rows, or null.

    Most rows have their predecessors in the same block. The rest are resolved recursively, with wider blocks, over
    the much shorter sequence formed by the first and last ``count`` rows of each block.

    Args:
        order: Integer column that orders each key's rows.
        extent: Estimated range of ``order``. It sets the recursion depth, so a wrong estimate affects load
            balancing but never the result.
        span: Maximum number of rows that one task has to process together.
        tiebreaker: If set, deduplicate by key and ``order``, keeping the row with the lowest value in this column.
    """
    if span < 4 * count:
        raise ValueError("span must be at least four times count")
    sort_columns = [order, tiebreaker] if tiebreaker else [order]

    def resolve_lags(level_df: DataFrame, block_span: int) -> DataFrame:
        is_last_level = block_span > extent
        if not is_last_level:
            level_df = level_df.withColumn(
                "_block", floor_div(F.col(order), block_span)
            )
        window = Window.partitionBy(
            *keys, *([] if is_last_level else ["_block"])
        ).orderBy(*sort_columns)
        if tiebreaker and block_span == span:
            is_duplicate = F.lag(order).over(window).eqNullSafe(F.col(order))
            level_df = (
                level_df.withColumn("_repeat", is_duplicate)
                .filter("NOT _repeat")
                .drop("_repeat")
            )

        lagged = {
            f"{name}_{offset}": F.lag(name, offset).over(window)
            for offset in range(1, count + 1)
            for name in lag_columns
        }
        if is_last_level:
            return level_df.withColumns(lagged).filter("_unresolved").drop("_block")
        boundary_flags = {
            "_head": F.lag(order, count).over(window).isNull(),
            "_tail": F.lead(order, count).over(window).isNull(),
        }
        resolved_df = (
            level_df.withColumns({**lagged, **boundary_flags})
            .filter("_unresolved AND NOT _head")
            .drop("_block", *boundary_flags)
        )
        boundary_df = level_df.withColumns(boundary_flags).filter("_head OR _tail")
        boundary_df = boundary_df.withColumn(
            "_unresolved", F.expr("_unresolved AND _head")
        ).drop(*boundary_flags)
        return resolved_df.unionByName(
            resolve_lags(boundary_df, block_span * (span // (2 * count)))
        )

    return resolve_lags(df.withColumn("_unresolved", F.lit(True)), span).drop(
        "_unresolved"
    )


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: Mapping[str, AggregateSpec] | None = None,
    overall: Mapping[str, AggregateSpec] | None = None,
    span: int = NARROW_ROW_BLOCK_SPAN,
) -> DataFrame:
    """Add per-key window aggregates: ``before`` over the preceding rows, ``overall`` over all rows of the key.

    The per-key window processes only one summary row per block. A sum over no rows is 0; a minimum or maximum is
    null. ``df`` is read twice, so materialise it first if it is expensive to compute.

    Args:
        order: Columns that order each key's rows. The first must be a non-null integer.
        span: Number of values of the first ordering column per block.
    """
    before, overall = before or {}, overall or {}
    blocked_df = df.withColumn("_block", floor_div(F.col(order[0]), span))
    key_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_aggregates = (
        blocked_df.groupBy(*keys, "_block")
        .agg(
            *(
                agg_fn(value).alias(name)
                for name, (agg_fn, value) in {**before, **overall}.items()
            )
        )
        .select(
            *keys,
            "_block",
            *(
                agg_fn(name).over(preceding_blocks).alias(name)
                for name, (agg_fn, _) in before.items()
            ),
            *(
                agg_fn(name).over(all_blocks).alias(name)
                for name, (agg_fn, _) in overall.items()
            ),
        )
    )

    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    combiners = {
        F.sum: lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
        F.min: F.least,
        F.max: F.greatest,
    }
    running_aggregates = {
        name: combiners[agg_fn](name, agg_fn(value).over(preceding_rows))
        for name, (agg_fn, value) in before.items()
    }
    # The window already needs the rows shuffled and sorted by block, so a sort-merge join adds almost no cost.
    return (
        blocked_df.join(block_aggregates.hint("merge"), [*keys, "_block"])
        .withColumns(running_aggregates)
        .drop("_block")
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based global row number, ordered by columns of any type, using Spark's range partitions as blocks."""
    partitioned_df = df.repartitionByRange(*order).withColumns(
        {"_range": F.spark_partition_id(), "_table": F.lit(0)}
    )
    numbered_df = with_window_aggregates(
        materialise(partitioned_df),
        ["_table"],
        ["_range", *order],
        {output_column: (F.sum, F.lit(1))},
        span=1,
    )
    return numbered_df.withColumn(output_column, F.col(output_column) + 1).drop(
        "_range", "_table"
    )
