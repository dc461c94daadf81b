"""Test that stored tables are replayed in order through a single query and that a new process can resume the replay."""

import random
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from layerwatch.session import session_defaults
from layerwatch.sources import ranges
from layerwatch.sources.feed import Feed
from layerwatch.sources.storage import Location
from layerwatch.streaming.job import replay_tables
from tests.support import made_up

IDS = [2**62 + 7 * (i // 3) for i in range(240)]


def write_log(folder, ids):
    """Write six Parquet files of four row groups each, with file names that do not follow the row order."""
    (table_dir := folder / "odd name%20/raw_messages.parquet").mkdir(parents=True)
    for part in range(6):
        rows = [
            {"message_id": message_id, "payload": b"%d" % message_id}
            for message_id in ids[40 * part : 40 * part + 40]
        ]
        made_up.write_rows(
            path := table_dir / f"{5 * part % 6}.parquet", "raw_messages", rows
        )
        pq.write_table(pq.read_table(path), path, row_group_size=10)
    return str(table_dir.parent)


@pytest.fixture
def stream_log(spark, tmp_path, monkeypatch):
    """Provide a function that streams a log in six ranges, returning IDs per micro-batch so far and its query run IDs."""
    monkeypatch.setattr("layerwatch.streaming.job.range_count", lambda *_: 6)

    def run(data_dir, fraction):
        run_ids = set()

        def build_job(job, messages_df):
            job.write_table(
                "seen",
                messages_df.select(
                    F.current_timestamp().alias("at"), "message_id", "payload"
                ),
            )
            job.after_commit.append(
                lambda: run_ids.update(query.runId for query in spark.streams.active)
            )

        job = replay_tables(
            build_job,
            spark,
            data_dir,
            "raw_messages",
            folder=f"{tmp_path}/job",
            shares=[fraction],
        )
        output_rows = sorted(job.read("seen").collect())
        assert all(row.payload == b"%d" % row.message_id for row in output_rows)
        return [
            [row.message_id for row in rows]
            for _, rows in groupby(output_rows, lambda row: row.at)
        ], run_ids

    return run


def count_copied_rows(folder):
    tables = [pq.read_table(file) for file in Path(folder).rglob("*.parquet")]
    return sum(len(table) for table in tables if "payload" in table.column_names)


@pytest.mark.parametrize("layout", ["ordered", "shuffled", "foreign_store"])
def test_single_query_reads_ranges_and_resumes_after_restart(
    spark, stream_log, tmp_path, monkeypatch, layout
):
    data_dir = write_log(
        tmp_path,
        random.Random(1).sample(IDS, len(IDS)) if layout == "shuffled" else IDS,
    )
    if layout == "foreign_store":
        monkeypatch.setattr(
            ranges,
            "arrow_path",
            lambda uri, original=ranges.arrow_path: original(f"unknown{uri}"),
        )
    with session_defaults(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        initial_batches, _ = stream_log(data_dir, 0.5)
    assert len(initial_batches) == 3

    # Ranges must not be recomputed: the second call relies only on what the first one persisted.
    monkeypatch.delattr(ranges, "_cuts")
    batches, run_ids = stream_log(data_dir, 1)
    assert (
        batches[:3] == initial_batches and len(batches) == 6 and sum(batches, []) == IDS
    )
    assert len(run_ids) == 1 and all(
        previous[-1] < current[0] for previous, current in zip(batches, batches[1:])
    )
    assert count_copied_rows(tmp_path / "job/feeds") == (
        0 if layout == "ordered" else len(IDS)
    )


def test_empty_table_produces_no_micro_batches(stream_log, tmp_path):
    assert stream_log(write_log(tmp_path, []), 1)[0] == []


def test_interrupted_delivery_completes_on_resume(spark, tmp_path, monkeypatch):
    def fail_on_inbox_move(self, name, target, original_move=Location.move):
        if target.startswith("inbox"):
            raise OSError("a made-up crash")
        original_move(self, name, target)

    feed = Feed(spark.range(3), "id", str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move", fail_on_inbox_move)
        feed.deliver()
    assert Feed.resume(spark, str(tmp_path)).pending == 2
    assert [burst.name for burst in tmp_path.glob("inbox/*/*")] == ["0"]
