"""Test point-in-time URL list matching on hand-computed cases and against a per-capture replay of the change log."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import accumulate

from pyspark.sql import functions as F

from layerwatch.llm.url_lists import (
    explode_time_bins,
    build_validity_intervals,
    with_verdicts,
)
from tests.llm import made_up

ENTRY_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp"
CAPTURE_SCHEMA = "number int, url string, fetched_at timestamp"


def day(offset):
    return (
        None
        if offset is None
        else datetime(1969, 12, 1, tzinfo=timezone.utc) + timedelta(days=offset)
    )


def collect_verdicts(spark, entries, captures):
    log_df = spark.createDataFrame(
        [(*entry[:3], day(entry[3])) for entry in entries], ENTRY_SCHEMA
    ).coalesce(2)
    rows = [
        (index, url, day(fetch_day))
        for index, (url, fetch_day, *_) in enumerate(captures)
    ]
    captures_df = made_up.with_conflicting_columns(
        spark.createDataFrame(rows, CAPTURE_SCHEMA).coalesce(2)
    )
    return (
        with_verdicts(
            captures_df,
            build_validity_intervals(made_up.with_conflicting_columns(log_df)),
        )
        .orderBy("number")
        .collect()
    )


def test_verdicts_match_hand_computed_cases(spark):
    entries = [
        ("spam", "Bad.example", "block", 10),
        ("spam", "*.bad.example.", "remove", 40),
        ("spam", "bad.example", "BLOCK", 90),
        ("spam", "bad.example", "remove", 90),
        (None, "https://bad.example/wiki/", "allow", 20),
        *[
            ("spam", None, "block", 0),
            ("spam", "/x", "block", 0),
            ("spam", "example", "ban", 0),
        ],
        *[("spam", "example", None, 0), ("spam", "example", "block", None)],
    ]
    captures = [
        ("http://bad.example/", 9.999, False, None),
        *[("http://bad.example/", 10, True, "bad.example")] * 2,
        (" HTTPS://me:pw@WWW.Bad.Example.:8080/a?b#c", 39.999, True, "bad.example"),
        ("bad.example", 40, False, None),
        ("//bad.example/" + "a/" * 50_000, 5000, True, "bad.example"),
        ("http://bad.example/wiki/page", 19, True, "bad.example"),
        ("http://bad.example//wiki?x", 20, False, "bad.example/wiki"),
        ("http://bad.example/wikis", 20, True, "bad.example"),
        ("http://notbad.example/?to=bad.example", 20, False, None),
        ("http://bad.example@good.example/", 20, False, None),
        *[
            ("http://bad.example/", None, False, None),
            (None, 20, False, None),
            ("", 20, False, None),
        ],
    ]
    rows = collect_verdicts(spark, entries, captures)
    assert [(row.blocked, row.rule) for row in rows] == [
        capture[2:] for capture in captures
    ]
    assert (
        rows[1].valid_to - rows[1].valid_from == timedelta(days=30)
        and rows[5].valid_to is None
    )
    made_up.assert_conflicting_columns_preserved(rows, "host", "rule")


def test_empty_log_blocks_nothing_and_empty_captures_return_no_rows(spark):
    assert [
        row.blocked for row in collect_verdicts(spark, [], [("http://a.example", 1)])
    ] == [False]
    assert collect_verdicts(spark, [("spam", "a.example", "block", 0)], []) == []


def test_dense_history_has_bounded_bin_sizes_and_microsecond_precision(spark):
    rng = random.Random(2)
    timestamps = list(
        accumulate(
            (rng.randint(1, 2 ** rng.randrange(40)) for _ in range(2001)),
            initial=-(2**42),
        )
    )
    toggles_df = spark.createDataFrame(
        [(timestamp, index % 2 == 1) for index, timestamp in enumerate(timestamps)],
        "time long, on boolean",
    )
    action = F.when(F.col("on"), "block").otherwise("allow")
    listed_at = F.timestamp_micros("time")
    log_df = toggles_df.select(F.lit("spam"), F.lit("a.test"), action, listed_at)
    intervals_df = build_validity_intervals(
        log_df.toDF("list_name", "pattern", "action", "listed_at")
    )
    bin_sizes = Counter(
        (row.shift, row.bin) for row in explode_time_bins(intervals_df).collect()
    )
    assert max(bin_sizes.values()) <= 9 and bin_sizes.total() <= 2 * len(timestamps)

    boundary_df = toggles_df.select(
        "*", F.lit("a.test").alias("url"), F.explode(F.lit([-1, 0])).alias("offset")
    )
    verdicts_df = with_verdicts(
        boundary_df.withColumn("fetched_at", F.expr("timestamp_micros(time + offset)")),
        intervals_df,
    )
    assert (
        verdicts_df.filter(
            F.col("blocked") == (F.col("on") == (F.col("offset") == 0))
        ).count()
        == 2 * len(timestamps) - 1
    )
    assert [
        (row.time, row.offset) for row in verdicts_df.filter(F.isnull("rule")).collect()
    ] == [(timestamps[0], -1)]


def test_verdicts_match_log_replay(spark):
    rng = random.Random(1)
    actions = ["remove", "allow", "block"]
    hosts = ["a.test", "x.a.test", "y.x.a.test", "b.test"]
    paths = ["", "", "/p", "/p/q", "/r"]
    entries = [
        (
            rng.choice("mn"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(actions),
            rng.randrange(100),
        )
        for _ in range(300)
    ]
    captures = [
        (rng.choice(hosts) + rng.choice(paths), rng.randrange(-5, 120))
        for _ in range(400)
    ]

    def replay_log(url, fetch_day):
        (host, _, path), matches = url.partition("/"), []
        sorted_entries = sorted(
            entries, key=lambda entry: (entry[3], actions.index(entry[2]))
        )
        for (list_name, rule), action in {
            entry[:2]: entry[2] for entry in sorted_entries if entry[3] <= fetch_day
        }.items():
            domain, _, prefix = rule.partition("/")
            if (
                action != "remove"
                and f".{host}".endswith(f".{domain}")
                and path.startswith(prefix)
            ):
                matches.append(
                    (len(domain), len(prefix), action == "block", list_name, rule)
                )
        return max(matches)[2:] if matches else (False, None, None)

    rows = collect_verdicts(spark, entries, captures)
    assert [(row.blocked, row.list_name, row.rule) for row in rows] == [
        replay_log(*capture) for capture in captures
    ]
