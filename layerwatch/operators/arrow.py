"""Helpers for processing Arrow batches inside tasks. None of them shuffles, and all support streaming DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**20
"""Bytes a step processes at once, regardless of Spark's batch size. Copies and results use several times this."""

BatchSizeFn = Callable[[pa.RecordBatch], int]
"""Estimates the size of a batch in bytes."""

_BATCH_NBYTES: BatchSizeFn = attrgetter("nbytes")


class ArrowStep(NamedTuple):
    """A batch transformation that adds ``columns``, given as DDL, and removes the columns in ``drop``.

    ``compute`` takes a non-empty batch and returns one array or list of the same length per new column.
    """

    compute: Callable[[pa.RecordBatch], Sequence]
    columns: str
    drop: Sequence[str] = ()


def split_batches(
    batches: Iterable[pa.RecordBatch], weigh: BatchSizeFn = _BATCH_NBYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty zero-copy slices, in order. Only single-row slices exceed :data:`CHUNK_BYTES`."""
    for batch in filter(len, batches):
        if len(batch) == 1 or weigh(batch) <= CHUNK_BYTES:
            yield batch
        else:
            middle = len(batch) // 2
            yield from split_batches([batch[:middle], batch[middle:]], weigh)


def apply_arrow_steps(
    df: DataFrame, *steps: ArrowStep, weigh: BatchSizeFn = _BATCH_NBYTES
) -> DataFrame:
    """Apply steps in order, one chunk at a time, in a single ``mapInArrow`` pass.

    Args:
        weigh: Batch size estimator. Override it for steps whose output can be much larger than their input.
    """
    fields, plan = df.schema.fields, []
    for compute, columns_ddl, drop in steps:
        retained, added_schema = [
            field for field in fields if field.name not in drop
        ], StructType.fromDDL(columns_ddl)
        plan.append(
            (compute, [field.name for field in retained], to_arrow_schema(added_schema))
        )
        fields = retained + added_schema.fields

    def apply_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, weigh):
            for compute, retained, added_schema in plan:
                arrays = [
                    (
                        values.cast(arrow_type)
                        if isinstance(values, pa.Array)
                        else pa.array(values, arrow_type)
                    )
                    for values, arrow_type in zip(
                        compute(batch), added_schema.types, strict=True
                    )
                ]
                batch = pa.record_batch(
                    batch.select(retained).columns + arrays,
                    retained + added_schema.names,
                )
            yield batch

    return df.mapInArrow(apply_steps, StructType(fields).toNullable())


def append_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    columns_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Apply a single :class:`ArrowStep`."""
    return apply_arrow_steps(df, ArrowStep(compute, columns_ddl, drop))


def iter_records(batch: pa.RecordBatch | pa.Table, *columns: str) -> Iterator[tuple]:
    """Iterate over the rows as tuples of the given columns."""
    return zip(*(batch.column(name).to_pylist() for name in columns))


def to_list_array(
    lengths: Sequence[int], values: pa.Array, like: pa.Array
) -> pa.ListArray:
    """Split flat values into one list per row. A row is null where ``like`` is null."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=like.is_null()
    )


def to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    """Zip arrays of equal length into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def earliest_row_indices(
    batch: pa.RecordBatch, keys: Sequence[str], order: str
) -> np.ndarray:
    """Return the index of the row with the lowest ``order`` for each key in the batch."""
    sorted_indices = pc.sort_indices(batch.column(order))
    ranked = (
        pa.table(batch.select(list(keys)))
        .take(sorted_indices)
        .append_column("_rank", [np.arange(len(batch))])
    )
    min_ranks = ranked.group_by(list(keys), use_threads=False).aggregate(
        [("_rank", "min")]
    )
    return sorted_indices.to_numpy()[min_ranks.column("_rank_min").to_numpy()].astype(
        np.int64
    )


def deduplicate_within_batches(
    df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Keep the earliest row per key within each Arrow batch, to avoid shuffling large numbers of duplicates."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.take(earliest_row_indices(batch, keys, order))

    return df.mapInArrow(deduplicate, df.schema.toNullable())


def collect_within_batches(
    df: DataFrame, keys: Sequence[str], item_col: str, order: str
) -> DataFrame:
    """Collect each key's rows within an Arrow batch into one row of arrays, keeping the earliest per ``item_col``.

    A downstream task that needs all rows for a key then receives a few long arrays instead of many short rows.
    """
    value_cols = [name for name in df.columns if name not in keys]
    schema = df.select(
        *keys, *(F.array(name).alias(name) for name in value_cols)
    ).schema.toNullable()

    def collect_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            deduplicated = pa.table(
                batch.take(earliest_row_indices(batch, [*keys, item_col], order))
            )
            collected = deduplicated.group_by(list(keys), use_threads=False).aggregate(
                [(name, "list") for name in value_cols]
            )
            yield from collected.rename_columns(schema.names).to_batches()

    return df.mapInArrow(collect_lists, schema)


def partial_aggregate(df: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    """Aggregate ``bigint`` measures by ``sum``, ``min`` or ``max`` per Arrow batch. Keys may repeat across batches.

    This provides the map-side partial aggregation that Spark's stateful operators lack.
    """
    projected = df.select(*keys, *measures)
    column_names = projected.columns

    def aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partials = (
                pa.table(batch)
                .group_by(list(keys), use_threads=False)
                .aggregate(list(measures.items()))
            )
            yield from partials.rename_columns(column_names).to_batches()

    return projected.mapInArrow(aggregate, projected.schema.toNullable())
