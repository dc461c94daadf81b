"""Approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from layerwatch.plans import clusters, latencies, temperatures
from layerwatch.plans.common_sql import ANSWERS_SQL
from tests.support import naive
from tests.support.comparing import run_sql, read_stored_rows


def assert_quantiles(rows, values_by_key, probabilities):
    """Assert that the estimates in each ``(key, count, *estimates)`` row are input values within the rank tolerance."""
    assert sorted(row[0] for row in rows) == sorted(
        key for key, values in values_by_key.items() if values
    )
    for key, count, *estimates in rows:
        values = sorted(values_by_key[key])
        assert count == len(values) and estimates == sorted(estimates)
        for probability, estimate in zip(probabilities, estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_temperature_quantiles(spark, data_dir):
    melt_temps_by_print = defaultdict(list)
    for frame in naive.frames(data_dir).values():
        melt_temps_by_print[frame["print_id"]] += [
            value for value in frame["raster"] if 5000 <= value <= 65000
        ]
    assert_quantiles(
        temperatures.approx_temperature_quantiles(spark, data_dir).collect(),
        melt_temps_by_print,
        (0.01, 0.5, 0.99),
    )


def test_daily_latency_percentiles(spark, data_dir):
    sql = f"WITH {ANSWERS_SQL} SELECT sent_at::DATE, list(latency_us) FROM answers WHERE latency_us >= 0 GROUP BY 1"
    latencies_by_day = dict(zip(*run_sql(sql, data_dir).to_pydict().values()))
    assert_quantiles(
        latencies.approx_latency_percentiles(spark, data_dir).collect(),
        latencies_by_day,
        (0.5, 0.95, 0.99),
    )


def test_approx_cluster_labels_are_bounded_by_exact_dbscan_at_inner_and_outer_radius(
    spark, data_dir
):
    actual = defaultdict(list)
    for row in sorted(clusters.approx_cluster_labels(spark, data_dir).collect()):
        actual[row.list_id].append(row)
    for row in read_stored_rows(data_dir, "point_lists"):
        points = (
            [(p["x"], p["y"]) for p in row["points"]]
            if naive.is_valid_point_list(row["points"])
            else []
        )
        assert [(p.point_no, (p.x, p.y)) for p in actual[row["list_id"]]] == list(
            enumerate(points)
        )
        labels = [point.cluster_no for point in actual[row["list_id"]]]

        inner_labels, inner_is_core = naive.dbscan(points, 20)
        assert all(
            label is not None
            for label, inner_label in zip(labels, inner_labels)
            if inner_label is not None
        )
        label_pairs = {
            (inner_label, label)
            for inner_label, label, is_core in zip(inner_labels, labels, inner_is_core)
            if is_core
        }
        assert len(label_pairs) == len(dict(label_pairs))

        (outer_labels, outer_is_core), neighbour_lists = naive.dbscan(
            points, 22
        ), naive.find_neighbours(points, 22)
        reachable_clusters = [
            {outer_labels[i] for i in neighbours if outer_is_core[i]}
            for neighbours in neighbour_lists
        ]
        for label in set(labels) - {None}:
            assert set.intersection(
                *(
                    cluster_ids
                    for cluster_ids, point_label in zip(reachable_clusters, labels)
                    if point_label == label
                )
            )
