"""Test that data mixes meet their targets up to document granularity and are nested across budgets."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from layerwatch.llm import mixing
from tests.llm import made_up, naive

# Sorted by code point, which differs from UTF-16 order for the last two strings.
SOURCES = ["", "Z", "a", "empty", "hot", "é", "～", "😀", None]
MIXTURE = mixing.MixtureConfig(budgets=(0.3, 1.5, 9))
DOC_SIZE_SCHEMA = "doc_id long, source string, size long"


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(1)
    sources = rng.choices(SOURCES, [1, 3, 2, 1, 12, 1, 2, 1, 2], k=6000)
    rows = [
        (doc_id, source, None if source == "empty" else rng.randrange(100))
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(
        [*rows, rows[0], (None, "a", 3)], DOC_SIZE_SCHEMA
    ).coalesce(2)


@pytest.fixture(scope="module")
def plan(sized):
    return mixing.build_mix_plan(made_up.with_conflicting_columns(sized), MIXTURE)


def test_each_source_meets_target_within_half_a_document(sized, plan):
    source_sizes = Counter()
    sampled_sizes = Counter()
    planned_targets = {}
    for row in sized.collect():
        source_sizes[row.source] += row.size or 0
    for row in mixing.with_copy_counts(sized, plan).collect():
        assert 0 <= row.copies <= 2 and row.source_size == source_sizes[row.source]
        sampled_sizes[row.budget, row.source] += row.copies * (row.size or 0)
        planned_targets[row.budget, row.source] = row.target
    for budget in MIXTURE.budgets:
        for source, target in naive.compute_mixture_targets(
            source_sizes, dict(zip(SOURCES, cycle([5, 2, 1]))), budget, 2
        ).items():
            assert planned_targets[budget, source] == pytest.approx(target)
            assert abs(sampled_sizes[budget, source] - target) <= 50


def test_smaller_mix_is_subset_of_larger_mix(sized, plan):
    copies_by_doc = defaultdict(dict)
    for row in mixing.with_copy_counts(sized, plan).collect():
        copies_by_doc[row.doc_id][row.budget] = row.copies
    assert all(
        by_budget[0.3] <= by_budget[1.5] <= by_budget[9]
        for by_budget in copies_by_doc.values()
    )


def test_mix_replicates_rows_by_copy_count_regardless_of_partitioning(sized, plan):
    expected = Counter()
    for row in mixing.with_copy_counts(sized, plan).filter("budget = 1.5").collect():
        expected[row.doc_id] += row.copies
    rows = mixing.apply_mix_plan(
        made_up.with_conflicting_columns(sized.repartition(5)), plan, 1.5
    ).collect()
    assert Counter(row.doc_id for row in rows) == +expected
    made_up.assert_conflicting_columns_preserved(rows[:5], "size")


def test_explicit_weights_override_defaults_and_exclude_unweighted_sources(spark):
    docs_df = spark.createDataFrame(
        [(doc_id, "abc"[doc_id % 3], 1) for doc_id in range(300)], DOC_SIZE_SCHEMA
    )
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 4.0)], "source string, weight double"
    )
    mix_df = mixing.apply_mix_plan(
        docs_df,
        mixing.build_mix_plan(docs_df, mixing.MixtureConfig(budgets=[0.5]), weights_df),
        0.5,
    )
    assert Counter(row.source for row in mix_df.collect()) == {"a": 30, "b": 120}
