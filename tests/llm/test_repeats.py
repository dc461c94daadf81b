"""Test substring deduplication and the LCP interval tree against brute-force references."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from layerwatch.llm import repeats, segments, suffix_array
from tests.llm import made_up, naive


def collect_dedup_results(docs_df, **options):
    rows = repeats.remove_repeats(docs_df, **options).orderBy("doc_id").collect()
    return [(list(map(tuple, row.removed)), row.kept_bytes) for row in rows]


def small_alphabet_bytes(min_size, max_size):
    return st.text("ab\0", min_size=min_size, max_size=max_size).map(str.encode)


@given(st.lists(small_alphabet_bytes(3, 14), min_size=1, max_size=6))
def test_interval_scan_yields_every_maximal_repeat_with_all_occurrences(strings):
    occurrences_by_substring = defaultdict(set)
    for index, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + 3, len(string) + 1):
                occurrences_by_substring[string[start:end]].add((index, start))

    def is_diverse(occurrences, shift):
        adjacent_bytes = [
            strings[index][start + shift : start + shift + 1]
            for index, start in occurrences
        ]
        return b"" in adjacent_bytes or len(set(adjacent_bytes)) > 1

    expected = [
        (len(substring), sorted(occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if len(occurrences) > 1
        and is_diverse(occurrences, -1)
        and is_diverse(occurrences, len(substring))
    ]
    suffix_counts = np.array([len(string) - 2 for string in strings])
    suffixes = suffix_array.filter_left_diverse_subtrees(
        suffix_array.build_suffix_array(strings, 0 * suffix_counts, suffix_counts), 3
    )
    positions = list(zip(suffixes.string, suffixes.offset))
    intervals = suffix_array.iter_maximal_intervals(suffixes, positions)
    actual = [
        (interval.length, sorted(positions[interval.begin : interval.end]))
        for interval in intervals
        if interval.end - interval.begin > 1
    ]
    assert sorted(actual) == sorted(expected)


@given(st.lists(small_alphabet_bytes(16, 90), min_size=1, max_size=4))
def test_each_window_is_in_exactly_one_segment_and_equal_windows_share_an_anchor(texts):
    anchors_by_window = defaultdict(set)
    window_counts = Counter()
    for index, start, size, anchor, *_ in zip(*segments.cut(texts, 16)):
        for offset in range(start, start + size - 15):
            window_counts[index, offset] += 1
            anchors_by_window[texts[index][offset : offset + 16]].add(anchor)
    assert window_counts == {
        (index, offset): 1
        for index, text in enumerate(texts)
        for offset in range(len(text) - 15)
    }
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


@pytest.mark.parametrize(
    ("min_length", "part_strings"), [(100, repeats.STRINGS_PER_PART), (20, 3)]
)
def test_removes_later_occurrences_regardless_of_anchor_partitioning(
    spark, min_length, part_strings
):
    rng = random.Random(3)
    base_text = made_up.prose(0, 120, "etaoiné叶")
    edited_texts = [
        base_text[: (offset := rng.randrange(len(base_text)))]
        + "#"
        + base_text[offset + rng.randrange(3) :]
        for _ in range(40)
    ]
    snippet = made_up.prose(1, 40)[:100]
    boundary_texts = [
        f"<{snippet}>",
        f"[{snippet}]",
        f"({snippet[:99]})",
        snippet[:50],
        snippet[50:],
    ]
    periodic_texts = [
        "a" * 99,
        "a" * 100,
        "a" * 400,
        "xyz" * 90,
        "\0" * 150 + "q",
        "\0" * 130,
    ]
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        *edited_texts,
        *[base_text] * 20,
        *boundary_texts,
        *periodic_texts,
        made_up.prose(2, 40_000) + base_text,
    ]
    rng.shuffle(texts)
    doc_ids = [2**60 + 7 * (index - 30) for index in range(len(texts))]
    docs_df = made_up.documents(spark, texts[::-1], doc_ids[::-1])
    assert collect_dedup_results(
        docs_df, min_length=min_length, part_strings=part_strings
    ) == naive.remove_repeated_substrings(texts, min_length)


@pytest.mark.parametrize("unit", [b"\0", b"-=", b"na na hey "])
def test_long_periodic_run_yields_bounded_number_of_segments(unit):
    result = segments.cut([b"<" + unit * 300_000 + b">"], 100, fold_runs=True)
    assert len(result.start) <= 6 and result.surplus.sum() > len(unit) * 300_000 - 400


def test_long_and_interrupted_runs_keep_only_first_period(spark):
    rng = random.Random(7)
    units = [
        made_up.prose(seed, 30)[: rng.choice([1, 2, 3, 9, 33, 68, 70, 120])]
        for seed in range(8)
    ]
    runs = [
        rng.choice(units) * rng.randrange(130) + rng.choice(["", "#"])
        for _ in range(240)
    ]
    texts = ["".join(runs[start : start + 6]) for start in range(0, 240, 6)]
    texts += ["=" * 3_000_000, "é" * 5000 + "=" * 101]
    assert collect_dedup_results(
        made_up.documents(spark, texts)
    ) == naive.remove_repeated_substrings(texts, 100)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    first_text = made_up.prose(1)
    second_text = made_up.prose(2)
    docs_df = made_up.documents(
        spark,
        [first_text, first_text, first_text, second_text, second_text],
        [None, 5, 5, 5, 6],
    )
    rows = repeats.remove_repeats(made_up.with_conflicting_columns(docs_df)).collect()
    row_counts = Counter((row.doc_id, row.kept_bytes.decode()) for row in rows)
    assert row_counts == {
        (None, ""): 1,
        (5, first_text): 2,
        (5, second_text): 1,
        (6, ""): 1,
    }
    made_up.assert_conflicting_columns_preserved(rows, "removed")


def find_maximal_repeats(texts, min_length):
    """Find maximal repeats by extending each repeated window byte by byte, recording left- and right-diverse ones."""

    def find_left_diverse_repeats(occurrences, length):
        by_substring = defaultdict(list)
        for index, offset in occurrences:
            if offset + length <= len(texts[index]):
                by_substring[texts[index][offset : offset + length]].append(
                    (index, offset)
                )
        return [
            (length, group)
            for group in by_substring.values()
            if len(group) > 1 and is_diverse(group, -1)
        ]

    def is_diverse(occurrences, shift):
        adjacent_bytes = {
            texts[index][offset + shift : offset + shift + 1]
            for index, offset in occurrences
        }
        return b"" in adjacent_bytes or len(adjacent_bytes) > 1

    rows = []
    pending = find_left_diverse_repeats(
        [
            (index, offset)
            for index, text in enumerate(texts)
            for offset in range(len(text))
        ],
        min_length,
    )
    while pending:
        length, occurrences = pending.pop()
        if is_diverse(occurrences, length):
            rows += [
                (*occurrences[0], length, len(occurrences), *occurrence)
                for occurrence in occurrences
            ]
        pending += find_left_diverse_repeats(occurrences, length + 1)
    return rows
