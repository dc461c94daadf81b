"""A streaming file sink with two-phase commit, for jobs that control their own file names and contents.

1. Each task attempt writes uniquely named staging files, invisible to readers, and reports them to Spark.
2. Once every task has a successful attempt, a manifest listing only those attempts' files is written for the
   micro-batch. This is the commit point, after which the files are moved to their final paths.

Failed or duplicate attempts therefore never affect the output. A retried micro-batch finds its existing manifest and
only completes the remaining moves. A commit never reads or lists the output of earlier micro-batches, so its cost does
not grow over the lifetime of the job.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from layerwatch.sources.storage import SharedFolder

MANIFEST_DIR = "_manifests"

_LAST_BATCH_FILE = "_last_batch"


@dataclass
class Attempt(WriterCommitMessage):
    """Commit message for one task attempt. ``staged`` maps each final file name to its staging path."""

    folder: SharedFolder
    batch: int
    task: int
    staged: dict[str, str]

    def part_name(self, suffix: str) -> str:
        """Return a part file name that is unique across micro-batches, tasks and this attempt's staged files."""
        return f"part-{self.batch:010d}-{self.task:05d}-{len(self.staged):05d}{suffix}"

    def open(self, name: str) -> pa.NativeFile:
        """Open a staging file for writing. The task must close it before finishing."""
        self.staged[name], file = self.folder.stage()
        return file

    def write(self, name: str, data: bytes) -> None:
        """Stage a complete file, replacing any with the same name. A failed write is excluded from the commit."""
        staging_path, file = self.folder.stage()
        with file:
            file.write(data)
        self.staged[name] = staging_path


WriteFiles = Callable[[Attempt, Iterator[pa.RecordBatch]], None]
"""Callback that writes one task's record batches to files."""


class TwoPhaseWriter(DataSourceStreamArrowWriter):
    """Stream writer that implements the two-phase commit protocol."""

    def __init__(self, folder: SharedFolder, write_files: WriteFiles) -> None:
        self._folder = folder
        self._write_files = write_files

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Attempt:
        """Stage the files for one task attempt."""
        attempt = Attempt(
            self._folder, get_task_batch_id(), TaskContext.get().partitionId(), {}
        )
        self._write_files(attempt, filter(len, iterator))
        return attempt

    def commit(self, messages: list[Attempt], batchId: int) -> None:
        """Publish the successful attempts' files or, on a retry, the files listed in the existing manifest."""
        folder = self._folder
        manifest_path = f"{MANIFEST_DIR}/{batchId}.json"
        if batchId > get_last_committed_batch(folder) + 1:
            raise ValueError(
                f"the checkpoint is at micro-batch {batchId}, but the output lacks earlier ones"
            )
        if folder.size(manifest_path) is None:
            folder.write_json(
                manifest_path,
                {name: path for msg in messages for name, path in msg.staged.items()},
            )
        recover_pending_commit(folder)


def two_phase_writer(
    df: DataFrame, folder: SharedFolder, write_files: WriteFiles
) -> DataStreamWriter:
    """Return a stream writer that commits the files produced by ``write_files`` to ``folder``."""
    format_name = f"two_phase_{uuid.uuid4().hex}"

    class Sink(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def streamWriter(self, schema: StructType, overwrite: bool) -> TwoPhaseWriter:
            return TwoPhaseWriter(folder, write_files)

    df.sparkSession.dataSource.register(Sink)
    return df.writeStream.format(format_name)


def recover_pending_commit(folder: SharedFolder) -> None:
    """Complete the next micro-batch's commit by publishing its staged files, if its manifest exists."""
    batch_id = get_last_committed_batch(folder) + 1
    if (
        staged_files := folder.read_json(f"{MANIFEST_DIR}/{batch_id}.json")
    ) is not None:
        folder.publish(staged_files)
        folder.write_json(_LAST_BATCH_FILE, batch_id)


def get_last_committed_batch(folder: SharedFolder) -> int:
    """Return the ID of the last fully published micro-batch, or -1 if there is none."""
    return folder.read_json(_LAST_BATCH_FILE, -1)


def list_committed_files(
    folder: SharedFolder, first_id: int, last_id: int
) -> list[str]:
    """List the files published by committed micro-batches ``first_id`` to ``last_id``, inclusive."""
    return [
        name
        for batch in range(first_id, last_id + 1)
        for name in folder.read_json(f"{MANIFEST_DIR}/{batch}.json")
    ]


def get_task_batch_id() -> int:
    """Return the current micro-batch ID. Must be called from a task of a streaming query."""
    return int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
