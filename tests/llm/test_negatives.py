"""Test the R-tree and hard negative mining against brute-force scoring."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from layerwatch.llm import negatives, rtree
from layerwatch.llm.tables import LABELLED_EMBEDDINGS_SCHEMA
from layerwatch.session import session_defaults
from tests.llm import made_up, naive


def collect_hard_negatives(spark, rows, anchor_filter="true", **options):
    df = made_up.with_conflicting_columns(
        spark.createDataFrame(rows, LABELLED_EMBEDDINGS_SCHEMA).coalesce(2)
    )
    return sorted(
        negatives.mine_hard_negatives(df, df.filter(anchor_filter), **options).collect()
    )


def collect_subtree_points(node):
    return (
        np.vstack([collect_subtree_points(child) for child in node.children])
        if node.children
        else node.rows.points
    )


@given(st.integers(0, 2**32), st.integers(1, 200), st.integers(1, 5))
def test_leaves_are_full_and_bounding_boxes_are_minimal(seed, count, dimensions):
    points = np.random.default_rng(seed).integers(-9, 9, (count, dimensions))
    nodes = [
        rtree.bulk_load(
            rtree.LabelledVectors(np.arange(count), np.zeros(count, int), points),
            leaf_vectors=4,
            fan_out=3,
        )
    ]
    assert sorted(collect_subtree_points(nodes[0]).tolist()) == sorted(points.tolist())
    for node in nodes:
        nodes += node.children
        assert np.array_equal(
            [node.low, node.high],
            [
                collect_subtree_points(node).min(axis=0),
                collect_subtree_points(node).max(axis=0),
            ],
        )
    assert sum(not node.children for node in nodes) == math.ceil(count / 4)


@given(
    st.integers(0, 2**32),
    st.integers(1, 120),
    st.integers(1, 4),
    st.booleans(),
    st.sampled_from([1, 2**28 + 1]),
)
def test_search_returns_top_k_per_score_window_with_many_ties(
    seed, count, k, same_label, scale
):
    rng = np.random.default_rng(seed)
    vectors = rtree.LabelledVectors(
        rng.permutation(count),
        rng.integers(0, 3, count),
        rng.integers(-3, 4, (count, 3)) * scale,
    )
    min_scores = rng.integers(-20, 10, count) * scale**2 + rng.integers(0, 2, count)
    searches = rtree.SearchBatch(
        *vectors, min_scores, min_scores + rng.integers(-1, 30, count) * scale**2
    )
    hits = rtree.best_first_search(
        rtree.bulk_load(vectors, leaf_vectors=3, fan_out=2), searches, k, same_label
    )

    expected = []
    for search_index, (query_id, label, point, min_score, max_score) in enumerate(
        zip(*searches)
    ):
        scores = vectors.points @ point
        mask = (
            ((vectors.labels == label) == same_label)
            & (vectors.ids != query_id)
            & (min_score <= scores)
            & (scores <= max_score)
        )
        expected += [
            (search_index, vec_id, -neg_score)
            for neg_score, vec_id in sorted(zip(-scores[mask], vectors.ids[mask]))[:k]
        ]
    assert list(zip(*hits[:3])) == expected


def test_bounding_boxes_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(1)
    points = rng.integers(-200, 200, (40, 4))[
        rng.integers(0, 40, 20_000)
    ] + rng.integers(-5, 6, (20_000, 4))
    vectors = rtree.LabelledVectors(
        np.arange(20_000), rng.integers(0, 5, 20_000), points
    )
    searches = rtree.SearchBatch(
        *(column[:200] for column in vectors),
        np.full(200, -(10**9)),
        np.full(200, 10**9),
    )
    assert (
        rtree.best_first_search(
            rtree.bulk_load(vectors), searches, 5, same_label=True
        ).scored
        < 0.25 * 200 * 20_000
    )


def test_partitioning_preserves_results_with_label_skew_and_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 16)
    rng = np.random.default_rng(2)
    matrix = rng.normal(scale=0.2, size=(1500, 8)).astype(np.float32)
    matrix[::3] = matrix[0]
    rows = list(
        zip(
            range(-700, 800),
            matrix.tolist(),
            np.maximum(rng.integers(-150, 300, 1500), 0).tolist(),
        )
    )
    expected = naive.hard_negatives(rows, range(-700, 800, 25))
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            len(expected) > 400
            and collect_hard_negatives(spark, rows, "vec_id % 25 = 0", slab_vectors=300)
            == expected
        )


def test_score_windows_are_inclusive_and_invalid_rows_are_ignored(spark):
    def make_row(vec_id, label, *point):
        return vec_id, [value / 256 for value in point], label

    same_label_rows = [
        make_row(0, 1, 1, 0),
        make_row(1, 1, 100, 5),
        make_row(2, 1, 0, 2**30),
        make_row(3, 1, -40, 0),
    ]
    other_label_rows = [
        make_row(4, 2, 96),
        make_row(5, 2, 95, 7, 7),
        make_row(6, 3, 50, 0),
        make_row(7, 2, 49.9, 2**29),
        make_row(8, 2),
        make_row(9, 2, -30),
    ]
    invalid_vectors = [None, [0.3, None], [0.3, math.nan], [math.inf], [0.3, 3e38]]
    invalid_rows = [
        *((vec_id, vector, 2) for vec_id, vector in enumerate(invalid_vectors, 10)),
        make_row(20, None, 70),
        make_row(None, 2, 70),
    ]
    actual = collect_hard_negatives(
        spark,
        [
            *same_label_rows,
            *other_label_rows,
            *invalid_rows,
            *same_label_rows,
            make_row(6, 4, 80),
        ],
    )
    assert actual[:3] == [
        (0, 1, 1, 5, 100, 95),
        (0, 1, 2, 6, 100, 50),
        (0, 2, 1, 8, 0, 0),
    ]
    assert actual == naive.hard_negatives(same_label_rows + other_label_rows, range(30))


def test_empty_input_returns_no_triplets(spark):
    assert collect_hard_negatives(spark, []) == []


def test_rejects_score_window_above_positive_score():
    with pytest.raises(ValueError):
        negatives.MiningConfig(max_percent=101)
