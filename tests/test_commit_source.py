"""A query streaming from a sink reads each committed row exactly once, in whole micro-batches, without rereading."""

import json
from pathlib import Path

import pytest

from layerwatch.sinks.two_phase import (
    MANIFEST_DIR,
    Attempt,
    TwoPhaseWriter,
    recover_pending_commit,
)
from layerwatch.sources.commits import CommittedFileReader
from layerwatch.sources.storage import SharedFolder
from layerwatch.sources.tables import read_table
from tests.support.live import delete_last_commit

COLUMNS = ["received_at", "line_id", "line"]


def staged(folder, batch_id, *file_names):
    attempt = Attempt(folder, batch_id, 0, {})
    for name in file_names:
        attempt.write(name, b"")
    return attempt


def plan_partitions(reader, start_offset):
    return [
        partition.value
        for partition in reader.partitions(start_offset, reader.latestOffset())
    ]


def test_plans_partitions_only_for_completed_commits(spark, tmp_path):
    folder = SharedFolder(spark, str(tmp_path))
    reader = CommittedFileReader(folder, "rows/", read_file=None)
    assert plan_partitions(reader, reader.initialOffset()) == []

    staged(folder, 0, "rows/of a failed attempt")
    TwoPhaseWriter(folder, write_files=None).commit(
        [staged(folder, 0, "rows/a", "reports/a")], 0
    )
    # Simulate a commit that is interrupted after publishing the first of its two files.
    attempt = staged(folder, 1, "rows/b", "rows/c")
    folder.write_json(f"{MANIFEST_DIR}/1.json", attempt.staged)
    folder.publish({"rows/b": attempt.staged["rows/b"]})
    assert plan_partitions(reader, reader.initialOffset()) == ["rows/a"]

    recover_pending_commit(folder)
    assert plan_partitions(reader, {"batch": 0}) == ["rows/b", "rows/c"]
    with pytest.raises(ValueError, match="past micro-batch 2"):
        plan_partitions(reader, {"batch": 2})


def test_downstream_query_recovers_from_crash_without_rereading_consumed_batches(
    spark, new_feed, new_job, made_up_dir
):
    feed = new_feed("channel_messages", 3)

    def run_next_batch():
        feed.deliver()
        job = new_job()
        job.write_log("heard", feed.stream())
        job.write_log("copied", job.follow("heard", COLUMNS))
        job.drain()
        return job

    upstream_dir = Path(run_next_batch().output, "heard")
    for file in [
        *upstream_dir.glob("batch=*/*"),
        *upstream_dir.glob(f"{MANIFEST_DIR}/*"),
    ]:
        file.write_bytes(b"spoilt for the test")
    delete_last_commit(run_next_batch(), "copied")
    job = run_next_batch()

    expected_df = read_table(spark, made_up_dir, "channel_messages").select(COLUMNS)
    assert (
        job.read("copied").orderBy("line_id").collect()
        == expected_df.orderBy("line_id").collect()
    )
    checkpoint_dir = Path(job.checkpoint, "copied")
    assert json.loads((checkpoint_dir / "offsets/2").read_text().splitlines()[-1]) == {
        "batch": 2
    }
    assert not (checkpoint_dir / "sources").exists()
