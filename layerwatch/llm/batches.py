"""Helpers for running corpus operators on Arrow batches, in chunks small enough to fit in worker memory."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from layerwatch.llm.columns import stashed_column_names, stash_columns, restore_columns

CHUNK_BYTES = 1 << 20


def split_batch(
    batch: pa.RecordBatch, column: str, chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks with about ``chunk_size`` bytes, or list items, in ``column``."""
    values = batch.column(column)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    for start, stop in pairwise(
        find_run_boundaries((np.cumsum(sizes) - sizes) // chunk_size)
    ):
        yield batch.slice(start, stop - start)


def extend(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence],
    added_ddl: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append the columns declared in ``added_ddl`` to all columns of ``df``, or only to those in ``keep``.

    ``func`` receives one Arrow array per input, chunked by the size of the first input, and returns an array or list
    per added column.
    """
    passthrough_df = df if keep is None else df.select(*keep)
    stashed_names = stashed_column_names(passthrough_df)
    input_names = [f"_input_{i}" for i in range(len(inputs))]
    input_df = stash_columns(df, keep, **dict(zip(input_names, inputs)))
    added_schema = StructType.fromDDL(added_ddl)
    added_names = added_schema.names
    added_types = to_arrow_schema(added_schema).types

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, input_names[0]):
                results = zip(
                    func(*chunk.select(input_names).columns), added_types, strict=True
                )
                arrays = [
                    pa.array(values, arrow_type) for values, arrow_type in results
                ]
                yield pa.record_batch(
                    chunk.select(stashed_names).columns + arrays,
                    stashed_names + added_names,
                )

    schema = StructType(
        input_df.schema.fields[: len(stashed_names)] + added_schema.fields
    ).toNullable()
    return restore_columns(
        input_df.mapInArrow(process_partition, schema), passthrough_df, added_names
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Sequence],
    output_ddl: str,
    chunk_rows: int = 4096,
) -> DataFrame:
    """Like ``groupBy(keys).applyInArrow``, but batches many small groups per call. Keys must be non-null integers.

    ``func`` receives a batch of complete groups and their boundaries (see :func:`find_run_boundaries`), and returns an
    array per output column.
    """
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def process_chunk(chunk: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        results = zip(func(chunk, bounds), schema.types, strict=True)
        return pa.record_batch(
            [pa.array(values, arrow_type) for values, arrow_type in results],
            schema=schema,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for start in range(0, len(batch), chunk_rows):
                chunk = pa.concat_batches([*pending, batch.slice(start, chunk_rows)])
                bounds = find_run_boundaries(
                    *(chunk.column(key).to_numpy() for key in keys)
                )[:-1]
                if len(bounds) > 1:
                    yield process_chunk(chunk.slice(0, bounds[-1]), bounds)
                pending = [chunk.slice(bounds[-1])]
        for chunk in pending:
            yield process_chunk(chunk, np.array([0, len(chunk)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, output_ddl)
    )


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end index of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given ``counts[i]`` items in row ``i``, return each item's row index and its position within that row."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(counts) - counts)[row_indices],
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective multiply-xorshift hash to unsigned 64-bit integers."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed
