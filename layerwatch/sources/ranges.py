"""Replay stored tables as streams, split into consecutive ranges by arrival order.

Ranges are planned once and persisted, and the stream's offsets record which ones have been consumed. A single query
can therefore process all ranges, and a new process can resume where a previous one stopped.

A roughly sorted table is read in place, using a manifest that lists the file splits overlapping each range. Any other
table would be rescanned for every range, so it is rewritten once, partitioned by range.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType, TimestampType

from layerwatch.operators.arrow import CHUNK_BYTES, iter_records
from layerwatch.sources.feed import Feed
from layerwatch.sources.storage import arrow_path

MAX_REREADS = 2
"""Maximum read amplification (average number of ranges per split) at which a table is still read in place."""

_IMAGE_BATCH_ROWS = 32
"""Maximum batch size for rows with images. Average row size underestimates memory use for skewed or repeated values."""

_RANGE_COLUMN = "_range"
_MANIFEST_COLUMNS = ("path", "first_row", "last_row", "low", "high")


def build_table_feed(
    table: DataFrame, order: str, num_ranges: int, folder: str
) -> Feed:
    """Build a feed of up to ``num_ranges`` ranges from a Parquet table projection, or resume the one in ``folder``.

    ``order`` must be a non-null integer or timestamp column. Rows with the same ``order`` value share a range.
    """
    spark = table.sparkSession
    manifest_dir = f"{folder}/manifest"
    num_tasks = 1 + math.ceil(table.rdd.getNumPartitions() / num_ranges)
    read_splits = partial(
        _read_splits, schema=table.schema, order=order, tasks=num_tasks
    )
    if feed := Feed.resume(spark, manifest_dir, read_splits) or Feed.resume(
        spark, folder, _drop_range_column
    ):
        return feed

    boundaries = _cuts(table, order, num_ranges)
    manifest_df = _build_manifest(table, order, boundaries)
    is_ordered = (
        len(boundaries) < MAX_REREADS
        or _read_amplification(manifest_df, len(boundaries)) <= MAX_REREADS
    )
    if is_ordered and _is_arrow_readable(table):
        return Feed(manifest_df, _RANGE_COLUMN, manifest_dir, read_splits)
    return _build_partitioned_feed(table, order, boundaries, folder)


def build_range_feed(rows: DataFrame, order: str, num_ranges: int, folder: str) -> Feed:
    """Like :func:`build_table_feed`, but for a computed DataFrame rather than a stored table."""
    resumed_feed = Feed.resume(rows.sparkSession, folder, _drop_range_column)
    return resumed_feed or _build_partitioned_feed(
        rows, order, _cuts(rows, order, num_ranges), folder
    )


def _order_as_long(rows: DataFrame, order: str) -> Column:
    return (
        F.unix_micros(order)
        if rows.schema[order].dataType == TimestampType()
        else F.col(order).cast("long")
    )


def _cuts(rows: DataFrame, order: str, num_ranges: int) -> list[int]:
    """Return the range boundaries: the inclusive upper bound of every range except the last."""
    position = _order_as_long(rows, order)
    probabilities = [i / num_ranges for i in range(1, num_ranges + 1)]

    def approx_quantiles(column: Column) -> list[int]:
        return (
            rows.agg(
                F.percentile_approx(column, probabilities, max(10_000, 10 * num_ranges))
            ).first()[0]
            or []
        )

    # Quantiles are computed as doubles, so recompute very large values relative to the first bound to keep precision.
    if (bounds := approx_quantiles(position)) and abs(bounds[0]) > 2**53:
        bounds = [
            bounds[0] + int(offset)
            for offset in approx_quantiles(position.cast("decimal(20,0)") - bounds[0])
        ]
    return sorted(set(bounds))[:-1]


def _range_index(position: Column, boundaries: Sequence[int], first: int = 0) -> Column:
    """Build a binary search expression for the index of the range that contains ``position``."""
    if not boundaries:
        return F.lit(first)
    mid = len(boundaries) // 2
    upper_half = _range_index(position, boundaries[mid + 1 :], first + mid + 1)
    return F.when(
        position <= boundaries[mid], _range_index(position, boundaries[:mid], first)
    ).otherwise(upper_half)


def _build_partitioned_feed(
    rows: DataFrame, order: str, boundaries: Sequence[int], folder: str
) -> Feed:
    return Feed(
        rows.withColumn(
            _RANGE_COLUMN, _range_index(_order_as_long(rows, order), boundaries)
        ),
        _RANGE_COLUMN,
        folder,
        _drop_range_column,
    )


def _drop_range_column(rows: DataFrame) -> DataFrame:
    return rows.drop(_RANGE_COLUMN)


def _build_manifest(
    table: DataFrame, order: str, boundaries: Sequence[int]
) -> DataFrame:
    """Return one row per overlapping range and split: file path, row span, and inclusive ``low``/``high`` bounds."""
    position = _order_as_long(table, order)
    splits_df = table.groupBy(
        F.col("_metadata.file_path").alias("path"), "_metadata.file_block_start"
    ).agg(
        F.min("_metadata.row_index").alias("first_row"),
        F.max("_metadata.row_index").alias("last_row"),
        F.min(position).alias("low"),
        F.max(position).alias("high"),
    )
    range_idx = F.explode(
        F.sequence(
            _range_index(F.col("low"), boundaries),
            _range_index(F.col("high"), boundaries),
        )
    )
    range_ends = F.lit(list(boundaries)).cast("array<bigint>")
    previous_end = F.get(range_ends, F.col(_RANGE_COLUMN) - 1)
    current_end = F.get(range_ends, _RANGE_COLUMN)
    bounds = {
        "low": F.greatest("low", previous_end + 1),
        "high": F.least("high", current_end),
    }
    return (
        splits_df.withColumn(_RANGE_COLUMN, range_idx)
        .withColumns(bounds)
        .select(*_MANIFEST_COLUMNS, _RANGE_COLUMN)
    )


def _read_amplification(manifest_df: DataFrame, num_boundaries: int) -> float:
    """Return the average number of reads per split, excluding the one extra read expected at each range boundary."""
    num_reads, num_splits = manifest_df.agg(
        F.count("*"), F.count_distinct("path", "first_row")
    ).first()
    return (num_reads - num_boundaries) / num_splits


def _is_arrow_readable(table: DataFrame) -> bool:
    try:
        return all(
            fs.get_file_info(path).is_file
            for fs, path in map(arrow_path, table.inputFiles()[:1])
        )
    except (OSError, pa.ArrowException):
        return False


def _read_row_groups(
    file: pq.ParquetFile,
    row_groups: Sequence[int],
    column_names: Sequence[str],
    max_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Read the given row groups and columns in batches of about :data:`CHUNK_BYTES`, based on average row size."""
    for row_group in row_groups:
        metadata = file.metadata.row_group(row_group)
        columns = map(metadata.column, range(metadata.num_columns))
        selected_columns = (
            column
            for column in columns
            if column.path_in_schema.partition(".")[0] in column_names
        )
        # Add 4 bytes per value, since even uncompressed Parquet may encode a number in just a few bits.
        estimated_bytes = sum(
            column.total_uncompressed_size + 4 * column.num_values
            for column in selected_columns
        )
        batch_size = min(
            1 + CHUNK_BYTES * metadata.num_rows // max(estimated_bytes, 1), max_rows
        )
        yield from file.iter_batches(
            batch_size, [row_group], column_names, use_threads=False
        )


def _read_splits(
    pieces: DataFrame, schema: StructType, order: str, tasks: int
) -> DataFrame:
    """Read the table rows referenced by a stream of manifest entries."""
    arrow_schema = to_arrow_schema(schema)
    max_batch_rows = int(
        pieces.sparkSession.conf.get("spark.sql.parquet.columnarReaderBatchSize")
    )
    if any(isinstance(field.dataType, (ArrayType, BinaryType)) for field in schema):
        max_batch_rows = min(max_batch_rows, _IMAGE_BATCH_ROWS)

    def read_split(
        uri: str, first_row: int, last_row: int, low: int, high: int
    ) -> Iterator[pa.RecordBatch]:
        fs, path = arrow_path(uri)
        # Use buffered reads and disable pre-buffering to avoid loading entire column chunks into memory.
        read_options = {"buffer_size": CHUNK_BYTES, "pre_buffer": False}
        with pq.ParquetFile(
            path, filesystem=fs, coerce_int96_timestamp_unit="us", **read_options
        ) as file:
            row_offsets = np.cumsum(
                [
                    0,
                    *(
                        file.metadata.row_group(i).num_rows
                        for i in range(file.num_row_groups)
                    ),
                ]
            )
            row_groups = np.flatnonzero(
                (first_row <= row_offsets) & (row_offsets <= last_row)
            ).tolist()
            for raw_batch in _read_row_groups(
                file, row_groups, arrow_schema.names, max_batch_rows
            ):
                arrays = dict(zip(raw_batch.schema.names, raw_batch.columns))
                batch = pa.record_batch(
                    {
                        name: arrays.get(name, pa.nulls(len(raw_batch)))
                        for name in arrow_schema.names
                    }
                )
                batch = batch.cast(arrow_schema)
                position = batch.column(order).cast(pa.int64())
                yield batch.filter(
                    pc.and_(
                        pc.greater_equal(position, low), pc.less_equal(position, high)
                    )
                )

    def read_partition(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for manifest_batch in manifest_batches:
            for entry in iter_records(manifest_batch, *_MANIFEST_COLUMNS):
                yield from filter(len, read_split(*entry))

    return pieces.repartition(tasks).mapInArrow(read_partition, schema)
