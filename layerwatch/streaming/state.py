"""Stateful per-key processing for Structured Streaming."""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructField, StructType

from layerwatch.functions.numbers import floor_div
from layerwatch.sources.feed import batch_bytes

StateUpdateFn = Callable[
    [tuple, pd.DataFrame, tuple | None], tuple[tuple | None, list[tuple]]
]
"""Maps (key, unordered micro-batch rows, current state or None) to (new state or None, output rows)."""

IS_END, FREED = "is_end", "freed"

_NUM_BUCKETS = 512
"""Growth factor for hash buckets per level. At the first level, all keys in a block share one Python call."""

_WIDENING = 32
"""Growth factor for the block width per level."""

_TASK_BYTES = 32 * 2**20
"""Maximum bytes of a full micro-batch that may reach the state update of a single key."""

_OUTPUT_BYTES = 4 * 2**20
"""Input bytes processed per output chunk."""

_BUFFER_BYTES = 4 * 2**20
"""Bytes of new state and output that a Python worker may buffer before flushing to Spark."""

_KEY_BYTES = 4096
"""Estimated buffer overhead per key, excluding its values."""

_IS_BLANK = "_is_blank"

ANY_ORDER_SETTING = "spark.layerwatch.acceptAnyOrder"


def fold_by_key(
    stream: DataFrame,
    keys: Sequence[str],
    update_fn: StateUpdateFn,
    state: str,
    output: str,
) -> DataFrame:
    """Apply ``update_fn`` to each key in each micro-batch and return the key columns plus the ``output`` columns.

    State is removed only when ``update_fn`` returns None for it. There is no timeout, because no feed bounds lateness.
    Integer columns of the stream must not contain nulls, or pandas would cast them to floats.
    """
    schema = StructType(
        [stream.schema[key] for key in keys] + StructType.fromDDL(output).fields
    ).toNullable()
    schema = schema.add(_IS_BLANK, "boolean")
    column_names, buffered_bytes = schema.names, 0
    max_batch_rows = max(
        int(
            stream.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        ),
        0,
    )

    def process_group(
        key: tuple, chunks: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        nonlocal buffered_bytes
        key = tuple(
            part.item() if isinstance(part, np.generic) else part for part in key
        )
        first, *rest = chunks
        new_state, output_rows = update_fn(
            key, pd.concat([first, *rest]) if rest else first, group_state.getOption
        )
        if new_state is None:
            group_state.remove()
        else:
            group_state.update(new_state)
        buffered_bytes += _KEY_BYTES + _size(new_state)
        for rows, chunk_bytes in _chunk_rows(output_rows):
            if rows:
                yield pd.DataFrame(
                    [(*key, *row, None) for row in rows],
                    columns=column_names,
                    dtype=object,
                )

            # Spark flushes state and output only when the row count exceeds a batch, regardless of byte size. Keys with
            # large or no output would stay buffered until the task ends, so emit padding rows to force a flush.
            buffered_bytes += chunk_bytes
            if buffered_bytes > _BUFFER_BYTES:
                buffered_bytes = 0
                padding = np.full(
                    (max_batch_rows + 1, len(column_names)), None, order="F"
                )
                padding[:, -1] = True
                yield pd.DataFrame(padding, columns=column_names, dtype=object)

    result_df = stream.groupBy(*keys).applyInPandasWithState(
        process_group, schema, state, "append", GroupStateTimeout.NoTimeout
    )
    return result_df.where(F.col(_IS_BLANK).isNull()).drop(_IS_BLANK)


def iter_tuples(pdf: pd.DataFrame, *columns: str) -> Iterator[tuple]:
    """Iterate over the given columns as tuples of native Python values, which can be stored in state."""
    return zip(*(pdf[name].tolist() for name in columns))


def unpack_flags(bitmap: bytes, count: int) -> np.ndarray:
    """Unpack a state bitmap into ``count`` booleans. An empty bitmap unpacks to all False."""
    return np.unpackbits(np.frombuffer(bitmap or b"\0", np.uint8), count=count).astype(
        bool
    )


def pack_flags(flags: np.ndarray) -> bytes:
    """Pack booleans into a bitmap for storage in state."""
    return np.packbits(flags).tobytes()


def with_streaming_lags(
    stream: DataFrame,
    keys: Sequence[str],
    order: str,
    value_columns: Sequence[str],
    num_lags: int,
    span: int,
    strand: str | None = None,
    held: DataFrame | None = None,
) -> DataFrame:
    """Add per-key lags of ``order`` and ``value_columns``, named ``<column>_1`` to ``<column>_<num_lags>``.

    Each micro-batch is split into blocks covering ``span`` values of ``order``. Lags are computed within each block,
    so the work is parallel even with few keys. Only the first and last ``num_lags`` rows of each block go through
    the key's state, which stores its latest ``num_lags`` rows. On a large cluster even these boundary rows would
    overload a single task, so they are first reduced in the same way using wider blocks.

    Adjacent rows with the same ``order`` are deduplicated. If a key's rows arrive out of order across micro-batches,
    the query fails rather than produce incorrect windows, unless the session sets ``spark.layerwatch.acceptAnyOrder``.

    Args:
        strand: Column that splits a key into separate sequences, all terminated by a row whose ``is_end`` is true.
            This end marker sorts after other rows with the same ``order``, clears the key's state, and reports the
            number of evicted rows in ``freed``.
        held: Initial state, as a stream of the rows that :func:`read_lag_state` read from a previous query. It must
            arrive in the first micro-batch.
    """
    lag_columns = [order, *value_columns, *([strand] if strand else [])]
    stream = stream.withColumn(FREED, F.lit(0).cast("long")) if strand else stream
    sort_columns = [order, IS_END] if strand else [order]
    data_columns = [name for name in stream.columns if name not in keys]
    lag_fields = [
        StructField(f"{name}_{lag}", stream.schema[name].dataType)
        for lag in range(1, num_lags + 1)
        for name in lag_columns
    ]
    input_df = stream.select(*keys, *data_columns)
    schema = StructType(input_df.schema.fields + lag_fields).toNullable()
    output_columns = schema.names
    accept_any_order = (
        stream.sparkSession.conf.get(ANY_ORDER_SETTING, "false").lower() == "true"
    )

    def sort_and_deduplicate(
        block: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct rows' indices sorted by key and order, plus masks for each sequence's head and tail."""
        sort_keys = block.select([*keys, *sort_columns])
        indices = _argsort_rows(sort_keys)
        indices = indices[_differs_from_lag(sort_keys.take(indices), 1)]
        sequence_keys = block.select(keys).take(indices)
        if strand:
            # An end marker forms its own sequence, between the sequences it terminates and those that start after it.
            is_end = block.column(IS_END).to_numpy()[indices]
            sequence_keys = sequence_keys.append_column(
                "_era", [2 * np.cumsum(is_end) - is_end]
            )
            sequence_keys = sequence_keys.append_column(
                strand, block.column(strand).take(indices)
            )
            permutation = _argsort_rows(sequence_keys)
            indices = indices[permutation]
            sequence_keys = sequence_keys.take(permutation)
        is_head = _differs_from_lag(sequence_keys, num_lags)
        return indices, is_head, np.roll(is_head, -num_lags)

    def compute_block_lags(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches).combine_chunks()
        indices, is_head, _ = sort_and_deduplicate(block)
        resolvable = np.flatnonzero(
            block.column("_unresolved").to_numpy()[indices] & ~is_head
        )
        for chunk in np.array_split(resolvable, 1 + block.nbytes // _OUTPUT_BYTES):
            lags = [
                block.column(name).take(indices[chunk - lag])
                for lag in range(1, num_lags + 1)
                for name in lag_columns
            ]
            yield from pa.table(
                block.select([*keys, *data_columns]).take(indices[chunk]).columns
                + lags,
                output_columns,
            ).to_batches()

    def select_boundary_rows(block: pa.Table) -> pa.Table:
        indices, is_head, is_tail = sort_and_deduplicate(block)
        unresolved = block.column("_unresolved").to_numpy()[indices] & is_head
        is_boundary = is_head | is_tail
        return (
            block.select([*keys, *data_columns])
            .take(indices[is_boundary])
            .append_column("_unresolved", [unresolved[is_boundary]])
        )

    def update_lag_state(
        key: tuple, boundary_rows: pd.DataFrame, state: tuple | None
    ) -> tuple[tuple | None, list[tuple]]:
        sequences, output_rows = defaultdict(list), []
        for previous in state[0] if state else ():
            sequences[previous[-1] if strand else None].append(previous)
        for unresolved, *values in iter_tuples(
            boundary_rows.sort_values([*sort_columns, "_unresolved"]),
            "_unresolved",
            *data_columns,
        ):
            row = dict(zip(data_columns, values))
            position, latest = row[order], sequences[row.get(strand)]
            if strand and row[IS_END]:
                output_rows.append(
                    (
                        *(row | {FREED: sum(map(len, sequences.values()))}).values(),
                        *[None] * len(lag_fields),
                    )
                )
                sequences.clear()
            elif all(position != previous[0] for previous in latest):
                if not accept_any_order and latest and position < latest[0][0]:
                    raise ValueError(
                        f"{order} {position} of {key} came after {latest[0][0]}; see {ANY_ORDER_SETTING}"
                    )
                if unresolved:
                    lag_values = [value for previous in latest for value in previous]
                    output_rows.append(
                        (
                            *values,
                            *lag_values,
                            *[None] * (len(lag_fields) - len(lag_values)),
                        )
                    )
                latest[:] = [
                    tuple(row[name] for name in lag_columns),
                    *latest[: num_lags - 1],
                ]
        state_rows = [previous for latest in sequences.values() for previous in latest]
        return (state_rows,) if state_rows else None, output_rows

    resolved_dfs = []
    pending_df = input_df.withColumn("_unresolved", F.lit(True))
    for level in range(
        max(
            1,
            math.ceil(
                math.log(batch_bytes(stream.sparkSession) / _TASK_BYTES, _WIDENING)
            ),
        )
    ):
        block_width = span * _WIDENING**level
        num_buckets = _NUM_BUCKETS**level
        group_keys = {
            "_block": floor_div(F.col(order), block_width),
            "_lane": F.pmod(F.xxhash64(*keys), F.lit(num_buckets)),
        }
        blocks = pending_df.withColumns(group_keys).groupBy(*group_keys)
        resolved_dfs.append(blocks.applyInArrow(compute_block_lags, schema))
        pending_df = blocks.applyInArrow(
            select_boundary_rows, pending_df.schema.toNullable()
        )

    if held is not None:
        pending_df = (
            pending_df.unionByName(held, allowMissingColumns=True)
            .fillna(0)
            .fillna(False)
        )
    state_schema = f"latest array<{stream.select(*lag_columns).schema.simpleString()}>"
    head_df = fold_by_key(
        pending_df,
        keys,
        update_lag_state,
        state_schema,
        output=StructType(schema.fields[len(keys) :]).toDDL(),
    )
    return reduce(DataFrame.unionByName, [*resolved_dfs, head_df])


def read_lag_state(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """Read the keys and lag source columns stored in :func:`with_streaming_lags` state after a micro-batch."""
    state_df = (
        spark.read.format("statestore").option("batchId", batch_id).load(checkpoint)
    )
    return state_df.select("key.*", F.inline("value.groupState.latest"))


def _chunk_rows(rows: Sequence[tuple]) -> Iterator[tuple[list[tuple], int]]:
    """Yield ``(chunk, size in bytes)`` pairs of about ``_BUFFER_BYTES`` each. Empty input yields one empty chunk."""
    chunk, chunk_bytes = [], 0
    for row in rows:
        if chunk_bytes > _BUFFER_BYTES:
            yield chunk, chunk_bytes
            chunk, chunk_bytes = [], 0
        chunk.append(row)
        chunk_bytes += _size(row)
    yield chunk, chunk_bytes


def _size(value: object) -> int:
    """Estimate the size in bytes of the values in nested lists, tuples and arrays."""
    if isinstance(value, np.ndarray):
        return value.nbytes
    return (
        sum(map(_size, value))
        if isinstance(value, (list, tuple))
        else sys.getsizeof(value)
    )


def _argsort_rows(table: pa.Table) -> np.ndarray:
    """Return the row indices of a stable sort by all columns."""
    return pc.sort_indices(
        table, [(name, "ascending") for name in table.column_names]
    ).to_numpy()


def _differs_from_lag(table: pa.Table, lag: int) -> np.ndarray:
    """Return a mask of rows that differ from the row ``lag`` positions earlier. The first ``lag`` rows are True."""
    differs = np.arange(len(table)) < lag
    if len(table) > lag:
        for column in table.columns:
            differs[lag:] |= pc.not_equal(column[lag:], column[:-lag]).to_numpy()
    return differs
