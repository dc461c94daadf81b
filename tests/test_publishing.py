"""Fault-injection tests for the two-phase commit sink and the outbox. All failures are simulated."""

import json

import pyarrow as pa
import pytest
from pyspark import TaskContext

from layerwatch.sinks import two_phase
from layerwatch.sources.storage import SharedFolder
from layerwatch.streaming import publishing
from tests.support import naive
from tests.support.comparing import assert_same_rows, rows_of
from tests.support.live import delete_last_commit, list_part_files


def expected_keys(data_dir):
    count_keys = [
        ("saturated-pixels", m["message_id"])
        for m in naive.messages(data_dir)
        if not m["fault"]
    ]
    window_ids = [window["message_id"] for window in naive.live_windows(data_dir)]
    return sorted(
        count_keys
        + [
            (channel, message_id)
            for channel in ("saturated-rank", "centroids")
            for message_id in window_ids
        ]
    )


def test_first_commit_wins_even_if_interrupted(spark, tmp_path, monkeypatch):
    folder = SharedFolder(spark, str(tmp_path))
    writer = two_phase.TwoPhaseWriter(folder, None)

    def stage_attempt(batch_id, data):
        attempt = two_phase.Attempt(folder, batch_id, 0, {})
        for name in ("a/part-1", "b/part-2"):
            attempt.write(name, data)
        return attempt

    def publish_one_file_and_crash(self, staged, original_publish=SharedFolder.publish):
        original_publish(self, dict(list(staged.items())[:1]))
        if len(staged) > 1:
            raise OSError("crash")

    def get_visible_state():
        return two_phase.get_last_committed_batch(folder), [
            file.read_bytes() for file in list_part_files(tmp_path)
        ]

    stage_attempt(0, b"lost task")
    assert get_visible_state() == (-1, [])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SharedFolder, "publish", publish_one_file_and_crash)
        writer.commit([stage_attempt(0, b"first")], 0)
    assert get_visible_state() == (-1, [b"first"])
    writer.commit([stage_attempt(0, b"repeated")], 0)
    assert get_visible_state() == (0, [b"first"] * 2)
    writer.commit([stage_attempt(1, b"next")], 1)
    writer.commit([stage_attempt(1, b"repeated")], 1)
    with pytest.raises(ValueError, match="lacks earlier ones"):
        writer.commit([stage_attempt(3, b"from another checkpoint")], 3)
    assert get_visible_state() == (1, [b"next"] * 2)


def test_outbox_is_exactly_once_after_reconnect_and_task_retry(
    new_feed, new_job, made_up_dir, tmp_path
):
    sent_keys = []

    class FlakyConnection:
        """Fake connection that fails its second send, then fails the task once on close, after all lines are emitted."""

        def send(self, channel, key, line):
            sent_keys.append(key)
            if len(sent_keys) == 2 and not TaskContext.get().attemptNumber():
                (tmp_path / "reconnected").touch()
                raise ConnectionError(key)

        def close(self):
            if len(sent_keys) > 2 and not TaskContext.get().attemptNumber():
                (tmp_path / "retried").touch()
                raise ConnectionError("lost")

    feed, job = new_feed("raw_messages", 2), new_job()
    publishing.publish_answers(job, feed.stream(), connect=FlakyConnection)
    job.take(feed)
    published = rows_of(publishing.read_published_lines(job))
    assert (tmp_path / "reconnected").exists() and (tmp_path / "retried").exists()
    assert sorted(
        (row["channel"], row["message_id"]) for row in published
    ) == expected_keys(made_up_dir)

    delete_last_commit(job, publishing.OUTBOX)
    job.drain()
    assert (tmp_path / "checkpoint/outbox/commits/1").exists()
    assert_same_rows(
        rows_of(publishing.read_published_lines(job)),
        published,
        "channel",
        "message_id",
    )
    files = list_part_files(tmp_path / "output/outbox")
    records = [
        (file.parent.name, json.loads(line))
        for file in files
        for line in file.read_bytes().splitlines()
    ]
    assert sorted(
        (channel, record["key"], record["line"]) for channel, record in records
    ) == sorted(
        (row["channel"], f"0/{row['message_id']}", row["line"]) for row in published
    )


def test_files_from_failed_attempt_are_never_published(new_feed, new_job, tmp_path):
    def write_then_fail_once(attempt, batches):
        attempt_number = TaskContext.get().attemptNumber()
        attempt.write(
            f"part-{attempt.task}-attempt-{attempt_number}",
            b"%d" % sum(map(len, batches)),
        )
        if not attempt_number:
            raise OSError("executor lost")

    feed, job = new_feed("result_posts", 1), new_job()
    job.write_files("files", feed.stream(), write_then_fail_once)
    job.take(feed)
    assert {file.name[-9:] for file in list_part_files(tmp_path / "output/files")} == {
        "attempt-1"
    }


def test_failed_file_write_is_retried_once_then_recorded():
    class FlakyTaskAttempt(two_phase.Attempt):
        def write(self, name, data):
            write_attempts.append(subdir := name.partition("/")[0])
            if subdir == "never" or write_attempts == ["once"]:
                raise OSError(subdir)
            written[subdir] = json.loads(data)

    write_attempts = []
    written = {}
    subdirs = ["once", "never", "fine"]
    batch = pa.record_batch(
        {
            "shelf": subdirs,
            "value": [json.dumps({"line": subdir}) for subdir in subdirs],
        }
    )
    publishing.fill_outbox(FlakyTaskAttempt(None, 0, 0, {}), [batch])
    assert write_attempts == ["once", "once", "never", "never", "failed", "fine"]
    assert written.pop("failed") == {"line": "never", "error": "OSError('never')"}
    assert written == {"once": {"line": "once"}, "fine": {"line": "fine"}}


def test_failed_publish_is_retried_once_then_recorded(spark, tmp_path):
    log_path = tmp_path / "attempts"
    log_path.touch()

    class FlakyBroker:
        """Fake broker that rejects the line 'once' on the first attempt and the line 'never' on every attempt."""

        def send(self, channel, key, line):
            attempts = log_path.read_text().split()
            log_path.write_text(" ".join([*attempts, line]))
            if line == "never" or (line == "once" and line not in attempts):
                raise ConnectionError(line)

        def close(self):
            log_path.write_text(log_path.read_text() + " closed")

    rows = [
        ("centroids", 0, message_id, line)
        for message_id, line in enumerate(["once", "never", "fine"])
    ]
    lines_df = spark.createDataFrame(
        rows, "channel string, partition int, message_id long, line string"
    ).coalesce(1)
    errors = [
        row.error for row in publishing.send_lines(lines_df, FlakyBroker).collect()
    ]
    assert errors == [None, "ConnectionError('never')", None]
    assert (
        log_path.read_text() == "once closed once never closed never closed fine closed"
    )


def test_channel_outage_does_not_block_other_channels(new_feed, new_job, made_up_dir):
    class RankOutageBroker:
        """Fake broker that rejects every send to the saturated-rank channel."""

        def send(self, channel, key, line):
            if channel == "saturated-rank":
                raise ConnectionError(channel)

        def close(self):
            pass

    feed, job = new_feed("raw_messages", 1), new_job()
    publishing.publish_answers(job, feed.stream(), connect=RankOutageBroker)
    job.replay(feed)
    assert {row.channel for row in publishing.read_published_lines(job).collect()} == {
        "saturated-pixels",
        "centroids",
    }
    failed = sorted(
        (row.channel, row.message_id)
        for row in publishing.read_failed_lines(new_job()).collect()
    )
    assert failed == [
        ("saturated-rank", window["message_id"])
        for window in naive.live_windows(made_up_dir)
    ]
