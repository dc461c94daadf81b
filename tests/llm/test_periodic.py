"""Test periodic run detection on synthetic texts against a brute-force word comparison at every offset."""

import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from layerwatch.llm import periodic
from layerwatch.llm.audits import audit_periodic_runs
from tests.llm import made_up, naive

# Build sequences by repeating and concatenating shorter ones, so that runs nest and overlap.
nested_loops = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda inner: st.builds(
        lambda pattern, repeats, suffix: (pattern * repeats + suffix)[:600],
        inner,
        st.integers(1, 9),
        inner,
    ),
    max_leaves=8,
)


@settings(max_examples=400)
@given(
    nested_loops, st.sampled_from([(24, 3), (1, 3), (5, 3), (11, 3), (10, 4), (40, 7)])
)
def test_finds_every_run_with_its_smallest_period(words, thresholds):
    assert periodic.find_runs(
        np.array(words, int), *thresholds
    ) == naive.find_periodic_runs(words, *thresholds)


def test_finds_run_when_all_short_ngrams_recur_within_one_period():
    words = ([0] * 20 + [1] + [0] * 21 + [1]) * 3
    assert periodic.find_runs(np.array(words)) == [(0, 129, 43)]


def test_finds_overlapping_runs_in_fibonacci_words():
    previous, words = [0], [0, 1]
    while len(words) < 2000:
        previous, words = words, words + previous
    runs = periodic.find_runs(np.array(words))
    assert len(runs) > 100 and runs == naive.find_periodic_runs(words)


def test_long_run_is_extended_only_once(monkeypatch):
    calls = []
    original_first_mismatch = periodic._first_mismatch
    monkeypatch.setattr(
        periodic,
        "_first_mismatch",
        lambda *args: calls.append(args) or original_first_mismatch(*args),
    )
    start_time = time.process_time()
    assert periodic.find_runs(np.arange(300_000) % 2) == [(0, 300_000, 2)]
    assert len(calls) == 1 and time.process_time() - start_time < 10


def test_collapses_runs_and_preserves_other_text(spark):
    cases = {
        "Intro:\n\n" + "é  叶\t" * 12 + "\nThe end.\n": "Intro:\n\né  叶\t\nThe end.\n",
        " no" * 24: " no",
        **{
            text: text
            for text in [
                "no " * 23,
                "no " * 12,
                "no No " * 11,
                "a\xa0" * 99,
                *made_up.EDGE_CASE_TEXTS,
            ]
        },
    }
    texts = [*cases, *cases]
    docs_df = made_up.with_conflicting_columns(
        made_up.documents(spark, texts, [None] * len(texts))
    )
    rows = periodic.with_periodic_runs(
        docs_df.withColumn("runs", docs_df.lang)
    ).collect()
    assert [(row.text, row.collapsed_text) for row in rows] == 2 * list(cases.items())
    assert [row.runs for row in rows] == 2 * [
        [(1, 24, 2)],
        [(0, 24, 1)],
        *[[]] * (len(cases) - 2),
    ]
    made_up.assert_conflicting_columns_preserved(rows)


def test_audit_reports_first_run_when_repeat_counts_tie(spark):
    long_text = made_up.prose(1, 2000)
    texts = [
        "a b " * 15 + "c d e " * 15,
        ("x " * 30 + "y ") * 4,
        f"{long_text} {long_text} {long_text} z",
        *made_up.EDGE_CASE_TEXTS,
    ]
    actual = sorted(audit_periodic_runs(made_up.documents(spark, texts)).collect())
    assert actual == [
        naive.run_audit(doc_id, naive.words(text)) for doc_id, text in enumerate(texts)
    ]
    assert [row[1:6] for row in actual[:3]] == [
        (2, 0, 30, 2, 15000),
        (5, 0, 30, 1, 30000),
        (1, 0, 6000, 2000, 3000),
    ]
    assert audit_periodic_runs(made_up.documents(spark, [])).collect() == []


def test_rejects_min_repeats_of_two(spark):
    with pytest.raises(ValueError):
        periodic.with_periodic_runs(made_up.documents(spark, []), min_repeats=2)
