"""Tests for collector output ordering, bounded CSV append cost and message counters."""

import csv
import random
from collections import Counter, defaultdict
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layerwatch.functions.lines import CENTROID, CHANNELS, RANK, SATURATION
from layerwatch.plans.channels_sql import LINE_VERDICTS_SQL
from layerwatch.sinks.two_phase import list_committed_files
from layerwatch.sources.feed import Feed
from layerwatch.sources.tables import read_table
from layerwatch.streaming import collectors, collectors_sql
from tests.support import made_up
from tests.support.comparing import assert_matches_sql, run_sql
from tests.support.live import delete_last_commit, list_part_files
from tests.support.steps import KeyedStateHarness, split_into_micro_batches

RELEASED_SQL = {
    SATURATION: collectors_sql.RELEASED_SATURATION_SQL,
    RANK: collectors_sql.RELEASED_RANKS_SQL,
    CENTROID: collectors_sql.RELEASED_CENTROIDS_SQL,
}


@settings(max_examples=300)
@given(
    st.integers().map(random.Random),
    st.sampled_from([SATURATION, RANK]),
    st.integers(1, 9),
    st.integers(1, 90),
)
def test_block_releases_and_append_log_match_single_reorder_buffer(
    rng, channel, block_size, num_lines
):
    positions = rng.choices(range(rng.randint(1, 25)), k=num_lines)
    times = rng.choices(range(50), k=num_lines)
    rows = [
        {
            "line_id": n,
            "block": p // block_size,
            "slot": p % block_size,
            "line": f"line {n}",
        }
        for n, p in enumerate(positions)
    ]
    run_harness = KeyedStateHarness(
        collectors.advance_run, lambda row: ("run", channel.name)
    )
    block_harness = KeyedStateHarness(
        partial(collectors.release_block, block_size, 3),
        lambda row: ("run", channel.name, row["block"]),
    )
    released, appends = [], []
    for batch in split_into_micro_batches(rows, rng):
        packed_rows = [
            {"line_id": [n], "place": [positions[n]], "at": [times[n]]}
            for n in (row["line_id"] for row in batch)
        ]
        appends += (
            new_appends := [
                append for arrays in run_harness(packed_rows) for append in zip(*arrays)
            ]
        )
        block_open_events = [
            {
                "line_id": line_id,
                "block": block,
                "slot": collectors.NO_SLOT,
                "line": None,
            }
            for line_id, position, num_results, *_ in new_appends
            for block in range(
                position // block_size + 1, (position + num_results) // block_size + 1
            )
        ]
        for file_start, start, lines, trigger_line_ids in block_harness(
            batch + block_open_events
        ):
            assert 0 <= start - file_start < 3
            released += zip(range(start, start + len(lines)), lines, trigger_line_ids)

    expected = []
    expected_appends = []
    buffered = {}
    first_seen_at = {}
    for line_id, position in enumerate(positions):
        first_seen_at.setdefault(position, times[line_id])
        if position >= (next_position := len(expected)) and (
            channel.revisable or position not in buffered
        ):
            buffered[position] = f"line {line_id}"
        while len(expected) in buffered:
            expected.append(
                (
                    channel.first_seq_id + len(expected),
                    buffered.pop(len(expected)),
                    line_id,
                )
            )
        if wait_times := [
            times[line_id] - first_seen_at[p]
            for p in range(next_position, len(expected))
        ]:
            expected_appends.append(
                (
                    line_id,
                    next_position,
                    len(wait_times),
                    len(buffered),
                    max(wait_times),
                )
            )
    assert sorted(released) == expected and appends == expected_appends


def test_collects_all_channels_across_blocks_restarts_and_replayed_batches(
    run_with_restart, made_up_dir
):
    job = run_with_restart(
        partial(collectors.collect_results, span=11, seal_results=4),
        ["channel_messages"],
    )
    for name in (collectors.JOURNAL, collectors.RELEASED):
        delete_last_commit(job, name)
    job.drain()
    assert_matches_sql(
        collectors.read_append_log(job), collectors_sql.APPEND_LOG_SQL, made_up_dir
    )

    expected_counters = Counter()
    parsers = {"bigint": int, "double": float, "string": str}
    for channel in CHANNELS:
        released_df = collectors.read_released_results(job, channel)
        expected_counters[f"{channel.name}/released"] = assert_matches_sql(
            released_df, RELEASED_SQL[channel], made_up_dir
        )
        columns, column_parsers = zip(
            *((name, parsers[data_type]) for name, data_type in channel.fields)
        )
        expected = defaultdict(list)
        written = defaultdict(list)
        for row in sorted(released_df.collect()):
            expected[row.bench_id].append([row[name] for name in columns])
        for file in list_part_files(f"{job.output}/released/csv/{channel.name}"):
            assert file.suffix == ".csv"
            with file.open(newline="", encoding="utf-8") as csv_file:
                header, *records = csv.reader(csv_file)
            assert tuple(header) == columns
            written[file.parent] += [
                [parse(field) for parse, field in zip(column_parsers, record)]
                for record in records
            ]
        assert sorted(written.values()) == sorted(expected.values())

    received_sql = (
        f"FROM ({LINE_VERDICTS_SQL}) WHERE verdict NOT IN ('control', 'other_channel')"
    )
    invalid_counts_sql = f"SELECT bench_id, verdict, count(*) AS lines {received_sql} AND verdict <> 'ok' GROUP BY ALL"
    assert_matches_sql(
        collectors.read_skipped_counts(job), invalid_counts_sql, made_up_dir
    )
    for row in run_sql(received_sql, made_up_dir).to_pylist():
        expected_counters.update(
            {
                f"{row['channel']}/heard": 1,
                f"{row['channel']}/invalid": row["verdict"] != "ok",
            }
        )
    for name, count in list(expected_counters.items()):
        expected_counters[name.partition("/")[2]] += count
    assert job.counters() == expected_counters


def test_appends_are_immediately_readable_and_write_cost_does_not_grow(
    spark, new_job, tmp_path
):
    base_row = {
        "bench_id": "run",
        "received_at": made_up.START_TIME,
        "msg_type": "message",
        "channel": SATURATION.name,
    }
    rows = [
        {**base_row, "line_id": seq, "line": f"{seq},{'p' * 99},0,0"}
        for seq in range(900)
    ]
    lines_df = read_table(
        spark, made_up.write_tables(tmp_path, channel_messages=rows), "channel_messages"
    )
    feed = Feed(
        lines_df.withColumn("burst", F.expr("line_id div 150")),
        "burst",
        f"{tmp_path}/feed",
    )
    job = new_job()
    collectors.collect_results(job, feed.stream(), [SATURATION])

    folder = job.folder(collectors.RELEASED)
    written_sizes = []
    sealed_inodes = {}
    with job.running():
        while feed.deliver():
            job.catch_up()
            batch_id, files = job.last_batch(collectors.RELEASED), list_part_files(
                f"{job.output}/released/csv"
            )
            written_sizes.append(
                [
                    folder.size(name)
                    for name in list_committed_files(folder, batch_id, batch_id)
                    if ".csv" in name
                ]
            )
            csv_lines = [
                record for file in files for record in file.read_text().splitlines()[1:]
            ]
            assert csv_lines == [
                row["line"] for row in rows[: 150 * len(written_sizes)]
            ]
            assert new_job().counters()["released"] == len(csv_lines)
            assert all(
                sealed_inodes.setdefault(file, file.stat().st_ino) == file.stat().st_ino
                for file in files[:-1]
            )
    assert len(files) == 3 and written_sizes[4] + written_sizes[5] == pytest.approx(
        written_sizes[0] + written_sizes[1], rel=0.02
    )
