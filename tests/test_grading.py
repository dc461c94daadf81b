"""Compare grading with a reference implementation of maximum bipartite matching."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from layerwatch.kernels.matching import max_matching_size
from layerwatch.plans.grading import run_grading_report
from tests.support import made_up
from tests.support.comparing import assert_same_rows, rows_of, read_stored_rows

COORDINATES = [
    0.0,
    12.0,
    16.0,
    20.0,
    28.0,
    32.0,
    40.0,
    40.000001,
    1e308,
    math.inf,
    math.nan,
]
point_lists = st.lists(
    st.tuples(*[st.sampled_from(COORDINATES[:7] * 3 + COORDINATES)] * 2), max_size=12
)


def most_pairs(reported_points, baseline_points):
    """Return the maximum matching size: the rank of a matrix with a random entry for each pair within the radius."""
    adjacency = np.array(
        [[math.dist(p, q) <= 20 for q in baseline_points] for p in reported_points]
    )
    return (
        int(
            np.linalg.matrix_rank(
                adjacency * np.random.default_rng(0).normal(size=adjacency.shape)
            )
        )
        if adjacency.size
        else 0
    )


def compute_expected_grades(data_dir):
    baseline_runs = {
        run["bench_id"]
        for run in read_stored_rows(data_dir, "bench_runs")
        if run["engine"] == "client"
    }
    answers = {}
    baselines = {}
    grades = defaultdict(Counter)
    for post in sorted(
        read_stored_rows(data_dir, "result_posts"), key=lambda post: post["post_id"]
    ):
        if (
            post["query_no"] == 0
            and (body := post["body"])
            and None not in body.values()
        ):
            if all(
                centroid and None not in centroid.values()
                for centroid in body["centroids"]
            ):
                answers[post["bench_id"], post["batch_id"]] = post | body
    for answer in sorted(
        answers.values(),
        key=lambda post: (post["bench_id"] not in baseline_runs, post["post_id"]),
    ):
        answer["points"] = [
            (centroid["x"], centroid["y"]) for centroid in answer["centroids"]
        ]
        if answer["bench_id"] in baseline_runs:
            baselines[answer["print_id"], answer["batch_id"]] = answer
        elif baseline := baselines.get((answer["print_id"], answer["batch_id"])):
            grades[answer["bench_id"]].update(
                compared=1,
                saturated_right=int(answer["saturated"] == baseline["saturated"]),
                expected=len(baseline["points"]),
                reported=len(answer["points"]),
                matched=most_pairs(answer["points"], baseline["points"]),
            )
    denominators = {"precision": "reported", "recall": "expected"}
    return [
        {"bench_id": bench_id, **totals}
        | {
            metric: totals["matched"] / totals[column] if totals[column] else None
            for metric, column in denominators.items()
        }
        for bench_id, totals in grades.items()
    ]


@settings(max_examples=500)
@given(point_lists, point_lists)
def test_max_matching_size_equals_reference(reported_points, baseline_points):
    assert max_matching_size(
        np.reshape(reported_points, (-1, 2)), np.reshape(baseline_points, (-1, 2)), 20
    ) == most_pairs(reported_points, baseline_points)


def test_matching_handles_long_chains_and_dense_clusters():
    rng = np.random.default_rng(1)
    reported_points, baseline_points = rng.uniform(0, 250, (2, 250, 2))
    assert max_matching_size(reported_points, baseline_points, 20) == most_pairs(
        reported_points, baseline_points
    )
    assert (
        max_matching_size(
            rng.uniform(0, 5, (5000, 2)), rng.uniform(0, 5, (4000, 2)), 20
        )
        == 4000
    )


def test_grades_stored_runs(spark, stored_tables):
    expected = compute_expected_grades(data_dir := stored_tables("sf0.01"))
    assert expected
    assert_same_rows(rows_of(run_grading_report(spark, data_dir)), expected, "bench_id")


def test_grading_handles_revised_invalid_and_unknown_run_posts(spark, tmp_path):
    rng = random.Random(3)
    engines = {"a": "client", "b": "client", "A": "Client", "c": None, "d": "java"}

    def make_body():
        points = [
            {"x": rng.choice(COORDINATES), "y": rng.choice(COORDINATES[:4]), "count": 5}
            for _ in range(4)
        ]
        valid_body = {
            "print_id": rng.choice("pP"),
            "tile_id": 0,
            "saturated": rng.randrange(2),
            "centroids": points,
        }
        return rng.choice(
            [
                valid_body,
                valid_body,
                valid_body | {"centroids": []},
                valid_body | {"centroids": [None]},
                None,
            ]
        )

    keys = (
        {"bench_id": rng.choice([*engines, "unknown"]), "batch_id": rng.randrange(25)}
        for _ in range(500)
    )
    posts = [
        {**key, "post_id": n, "query_no": rng.choice([0, 0, 1]), "body": make_body()}
        for n, key in enumerate(keys)
    ]
    empty_post = {
        "query_no": 0,
        "batch_id": 99,
        "body": {"print_id": "q", "tile_id": 0, "saturated": 0, "centroids": []},
    }
    posts += [
        {"post_id": -n, "bench_id": bench_id, **empty_post}
        for n, bench_id in enumerate("ae", 1)
    ]
    runs = [
        {"bench_id": bench_id, "engine": engine} for bench_id, engine in engines.items()
    ]
    data_dir = made_up.write_tables(tmp_path, result_posts=posts[::-1], bench_runs=runs)
    actual = rows_of(run_grading_report(spark, data_dir))
    assert_same_rows(actual, compute_expected_grades(data_dir), "bench_id")
    assert {row["bench_id"] for row in actual} == {*"Acde", "unknown"}
    assert [row["bench_id"] for row in actual if row["recall"] is None] == ["e"]
