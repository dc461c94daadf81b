"""Mutable tables that a stream maintains as a change log with periodic snapshots.

Each micro-batch appends its changes to the log, and every few micro-batches the job compacts them into a snapshot.
Readers load the latest snapshot plus the changes after it, without any directory listing, so read cost does not grow
with the age of the job. Older snapshots and ``batch=...`` directories are not read again and may be archived.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from layerwatch.streaming.job import StreamJob

SNAPSHOT_BATCHES = 8

_SNAPSHOT_POINTER = "_snapshot"


def write_changes(
    job: StreamJob,
    name: str,
    changes: DataFrame,
    compact: Callable[[DataFrame], DataFrame],
    **options: object,
) -> None:
    """Write a stream of changes to a change log, passing ``options`` to :meth:`StreamJob.write_log`.

    ``compact`` reduces the changes to a smaller, equivalent set with the same columns.
    """
    job.write_log(name, changes, **options)

    def write_snapshot_if_due() -> None:
        last_batch_id = job.last_batch(name)
        if last_batch_id - _snapshot(job, name)[1] >= SNAPSHOT_BATCHES:
            snapshot_dir = f"{name}_snapshots/{last_batch_id:010d}-{uuid.uuid4().hex}"
            compact(read_changes(job, name, last_batch_id)).select(
                *changes.columns
            ).write.parquet(f"{job.output}/{snapshot_dir}")
            job.folder(name).write_json(
                _SNAPSHOT_POINTER, [snapshot_dir, last_batch_id]
            )

    job.after_commit.append(write_snapshot_if_due)


def read_changes(job: StreamJob, name: str, through: int | None = None) -> DataFrame:
    """Read the latest snapshot and the changes committed after it, optionally only up to micro-batch ``through``."""
    snapshot_dir, snapshot_batch_id = _snapshot(job, name)
    last_batch_id = job.last_batch(name) if through is None else through
    if not snapshot_dir:
        return job.read_batches(name, 0, last_batch_id)
    snapshot = job.spark.read.parquet(f"{job.output}/{snapshot_dir}")
    recent_dirs = job.batch_folders(name, snapshot_batch_id + 1, last_batch_id)
    return (
        snapshot.unionByName(
            job.read_batches(name, snapshot_batch_id + 1, last_batch_id)
        )
        if recent_dirs
        else snapshot
    )


def _snapshot(job: StreamJob, name: str) -> tuple[str | None, int]:
    """Return the directory and last micro-batch id of the latest snapshot, or ``(None, -1)`` if there is none."""
    return job.folder(name).read_json(_SNAPSHOT_POINTER, (None, -1))
