"""A streaming source that reads the output of a two-phase sink, using the sink's micro-batch IDs as offsets.

Spark's file source lists a directory, or reads a file sink's entire log, on every trigger, and tracks every file it has
seen. This source reads only the last committed batch ID and the manifests of new micro-batches. As a result, planning
time and checkpoint size do not grow over the lifetime of the job, consumed files can be archived, and the sink's
micro-batches arrive complete and in order. Each file is read by its own task.
"""

import io
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from layerwatch.session import set_active_session
from layerwatch.sinks.two_phase import list_committed_files, get_last_committed_batch
from layerwatch.sources.storage import SharedFolder

ReadFile = Callable[[pa.NativeFile], Iterator[pa.RecordBatch]]
"""Callback that reads one committed file as record batches."""

_LINE_CHUNK_BYTES = 4 * 2**20
"""Approximate number of bytes of text a task buffers at a time, unless a single line is longer."""


class CommittedFileReader(DataSourceStreamReader):
    """Stream reader for the committed files in ``folder`` whose names start with ``prefix``."""

    def __init__(self, folder: SharedFolder, prefix: str, read_file: ReadFile) -> None:
        self._folder = folder
        self._prefix = prefix
        self._read_file = read_file
        self._latest = -1

    def initialOffset(self) -> dict:
        """Return the offset before the first micro-batch."""
        return {"batch": -1}

    def latestOffset(self) -> dict:
        """Return the last committed batch's offset. It never decreases, even while the marker is being replaced."""
        self._latest = max(self._latest, get_last_committed_batch(self._folder))
        return {"batch": self._latest}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Return one partition per file in the offset range ``(start, end]``. The result is deterministic."""
        if end["batch"] < start["batch"]:
            raise ValueError(
                f"the checkpoint is past micro-batch {start['batch']}, which the followed output lacks"
            )
        file_names = list_committed_files(
            self._folder, start["batch"] + 1, end["batch"]
        )
        return [
            InputPartition(name) for name in file_names if name.startswith(self._prefix)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield the record batches of the partition's file."""
        with self._folder.open(partition.value) as file:
            yield from self._read_file(file)


def stream_committed_parquet(
    spark: SparkSession, folder: SharedFolder, prefix: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files committed by a sink, reading only the columns in ``schema``."""
    column_names = schema.names

    def read_row_groups(file: pa.NativeFile) -> Iterator[pa.RecordBatch]:
        parquet_file = pq.ParquetFile(file)
        for row_group in range(parquet_file.num_row_groups):
            yield from parquet_file.read_row_group(
                row_group, column_names, use_threads=False
            ).to_batches()

    return _load_stream(
        spark, CommittedFileReader(folder, prefix, read_row_groups), schema.toNullable()
    )


def stream_committed_lines(
    spark: SparkSession, folder: SharedFolder, prefix: str
) -> DataFrame:
    """Stream the lines of the UTF-8 files committed by a sink as a ``value`` column. LF is the only line separator."""

    def read_lines(file: pa.NativeFile) -> Iterator[pa.RecordBatch]:
        reader = io.BufferedReader(file)
        while lines := reader.readlines(_LINE_CHUNK_BYTES):
            yield pa.record_batch(
                {"value": [line.removesuffix(b"\n").decode() for line in lines]}
            )

    return _load_stream(
        spark, CommittedFileReader(folder, prefix, read_lines), "value string"
    )


def _load_stream(
    spark: SparkSession, reader: CommittedFileReader, source_schema: StructType | str
) -> DataFrame:
    format_name = f"commits_{uuid.uuid4().hex}"

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> StructType | str:
            return source_schema

        def streamReader(self, schema: StructType) -> CommittedFileReader:
            return reader

    set_active_session(spark)
    spark.dataSource.register(Source)
    return spark.readStream.format(format_name).load()
