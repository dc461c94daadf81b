"""Compare rolling file output with a sequential, line-by-line reference implementation."""

import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from layerwatch.functions.lines import CHANNELS
from layerwatch.settings import RollingPolicy
from layerwatch.streaming import rolling
from tests.support import made_up
from tests.support.comparing import assert_same_rows, rows_of, read_stored_rows
from tests.support.live import delete_last_commit, list_part_files
from tests.support.steps import KeyedStateHarness, split_into_micro_batches


def compute_expected_files(lines, policy):
    """Return each file's open time, lines and close reason, given (id, microseconds, bytes) tuples."""
    files, now = [], None
    for line in lines:
        previous_time = now
        now = max(line[1], line[1] if now is None else now)
        if files:
            opened_at, file_lines, _ = files[-1]
            reasons = {
                "idle": now - previous_time >= round(policy.max_idle_s * 1e6),
                "age": now - opened_at >= round(policy.max_age_s * 1e6),
                "size": sum(len(data) for *_, data in [*file_lines, line])
                > policy.max_file_bytes,
            }
            files[-1][2] = next(
                (name for name, applies in reasons.items() if applies), "end"
            )
        if not files or files[-1][2] != "end":
            files.append([now, [], "end"])
        files[-1][1].append(line)
    return files


@settings(max_examples=300)
@given(st.integers().map(random.Random), st.integers(1, 80), st.integers(1, 12))
def test_file_boundaries_are_independent_of_blocks_and_micro_batches(
    rng, num_lines, span
):
    policy = RollingPolicy(
        rng.randint(1, 30) / 1e6, rng.randint(1, 8) / 1e6, rng.randint(1, 40)
    )
    timestamps = np.cumsum(rng.choices([-4, 0, 1, 2, 8], k=num_lines)).tolist()
    lines = [
        (line_id, ts, b"x" * rng.randint(1, 9)) for line_id, ts in enumerate(timestamps)
    ]
    harness = KeyedStateHarness(
        lambda _, *args: rolling.assign_blocks_to_files(policy, 0, *args),
        lambda row: (),
    )
    segments = []
    for batch in split_into_micro_batches(lines, rng):
        headers = np.array(
            sorted((line_id, ts, len(data)) for line_id, ts, data in batch)
        )
        blocks = headers[:, 0] // span
        segments += harness(
            [
                {"block": n, "headers": headers[blocks == n].T.tobytes()}
                for n in set(blocks.tolist())
            ]
        )

    files = {}
    for (
        file_no,
        _,
        _,
        opened_at,
        line_count,
        byte_count,
        block,
        first_id,
        last_id,
        reason,
    ) in segments:
        file = files.setdefault(file_no, [opened_at, [], "end"])
        file[1:] = (
            (file[1], reason)
            if reason
            else (file[1] + lines[first_id : last_id + 1], "end")
        )
        assert (line_count, byte_count) == (
            len(file[1]),
            sum(len(data) for *_, data in file[1]),
        )
        assert reason or first_id // span == last_id // span == block
    assert list(files.values()) == compute_expected_files(lines, policy)


def test_lines_are_written_verbatim_and_closed_files_are_immutable(
    new_feed, new_job, made_up_dir
):
    rows = sorted(
        read_stored_rows(made_up_dir, "channel_messages"),
        key=lambda row: row["line_id"],
    )
    micros = {
        row["line_id"]: (row["received_at"] - made_up.START_TIME)
        // timedelta.resolution
        for row in rows
    }
    policy = RollingPolicy(3, 2, max_file_bytes=9000)
    feed = new_feed("channel_messages", 4)
    closed_inodes = {}
    build = partial(rolling.roll_channels, rolling=policy, span=2000)
    for _ in range(2):
        build(job := new_job(), feed.stream())
        with job.running():
            for _ in range(2):
                feed.deliver()
                job.catch_up()
                for file in (
                    rolling.summarize_rolled_files(job)
                    .filter("closed_by <> 'end'")
                    .collect()
                ):
                    stat = Path(
                        job.output,
                        "files",
                        file.channel,
                        f"part-{file.file_no:010d}.csv",
                    ).stat()
                    assert (
                        stat.st_size == file.bytes
                        and closed_inodes.setdefault(file[:2], stat.st_ino)
                        == stat.st_ino
                    )
        job.close()
        # Simulate a crash that loses both the last commit and the record of which files have been written.
        delete_last_commit(job, rolling.SPOOL)
        job.folder(rolling.SPOOL).write_json("_compacted", (-1, {}))

    expected = []
    for channel in CHANNELS:
        messages = [
            row
            for row in rows
            if (row["msg_type"], row["channel"]) == ("message", channel.name)
        ]
        text_by_id = {
            row["line_id"]: row["line"] for row in messages if row["line"] is not None
        }
        lines = [
            (line_id, micros[line_id], f"{text}\n".encode())
            for line_id, text in text_by_id.items()
        ]
        files = compute_expected_files(lines, policy)
        contents = [
            b"".join(data for *_, data in file_lines) for _, file_lines, _ in files
        ]
        assert [
            file.read_bytes()
            for file in list_part_files(f"{job.output}/files/{channel.name}")
        ] == contents
        expected += [
            {
                "channel": channel.name,
                "file_no": file_no,
                "first_line_id": file_lines[0][0],
                "last_line_id": file_lines[-1][0],
            }
            | {
                "opened_at": made_up.at(opened_at / 1e6),
                "lines": len(file_lines),
                "bytes": len(data),
                "closed_by": reason,
            }
            for file_no, ((opened_at, file_lines, reason), data) in enumerate(
                zip(files, contents)
            )
        ]
    assert len(closed_inodes) > 6
    assert_same_rows(
        rows_of(rolling.summarize_rolled_files(job)), expected, "channel", "file_no"
    )
