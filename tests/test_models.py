"""Tests for the ML models: holdout accuracy, absence of data leakage, and handling of degenerate input."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerwatch.models import heat_carryover, porosity, regimes, run_latency
from layerwatch.operators.frames import FRAME_KEY
from layerwatch.plans.common_sql import ANSWERS_SQL
from layerwatch.plans.latencies import read_dispatches_with_answers
from layerwatch.sources.storage import materialise
from layerwatch.sources.tables import read_table
from tests.support import naive
from tests.support.comparing import assert_same_rows, rows_of, run_sql, read_stored_rows


def test_porosity_classifier_meets_auc_threshold_on_test_split(spark, stored_tables):
    scores = (
        porosity.porosity_classifier(spark, stored_tables("sf0.01"))
        .filter("split = 'test'")
        .collect()
    )
    positives, negatives = (
        np.array([row.score for row in scores if row.porous is label])
        for label in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 15
    assert np.mean(np.sign(positives[:, None] - negatives) + 1) / 2 >= 0.8


def test_every_frame_has_latest_label_and_score(spark, made_up_dir):
    inspections = sorted(
        read_stored_rows(made_up_dir, "tile_inspections"),
        key=lambda row: row["inspection_id"],
    )
    labels = {
        tuple(row[name] for name in FRAME_KEY): row["porous"]
        for row in inspections
        if row["porous"] is not None
    }
    expected = {
        key: (
            (
                "unlabelled"
                if key not in labels
                else "train" if (key[2] + 1) % 4 else "test"
            ),
            labels.get(key),
        )
        for key in naive.frames(made_up_dir)
    }
    rows = porosity.porosity_classifier(spark, made_up_dir).collect()
    assert {row[:3]: row[3:5] for row in rows} == expected
    assert all(0 <= row.score <= 1 for row in rows)


def test_holdout_labels_do_not_leak_into_scores(spark, made_up_dir, tmp_path):
    tables = (
        read_table(spark, made_up_dir, name)
        for name in ("tile_batches", "tile_inspections")
    )
    frames_df = materialise(porosity.build_labelled_frames(*tables))
    scores = []
    for labelled_df in (
        frames_df,
        frames_df.withColumn("porous", F.col("porous") != (F.col("split") == "test")),
    ):
        porosity.train_porosity_model(labelled_df, str(tmp_path))
        scores.append(
            rows_of(
                porosity.score_frames(frames_df, str(tmp_path)).select(
                    *FRAME_KEY, "score"
                )
            )
        )
    assert_same_rows(*scores, *FRAME_KEY)


def best_kmeans_inertia(features, n_init=40):
    """Return the lowest k-means inertia (k=4) that Lloyd's algorithm finds over `n_init` random initialisations."""
    rng = np.random.default_rng(0)
    unique_features = np.unique(features, axis=0)
    inertias = []
    for _ in range(n_init):
        centroids = rng.choice(unique_features, 4, replace=False)
        for _ in range(30):
            sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [features[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(sq_distances.min(axis=1).sum())
    return min(inertias)


def test_regimes_have_low_inertia_and_are_ordered_by_level(spark, data_dir):
    rows = regimes.thermal_regimes(spark, data_dir).collect()
    rasters = [np.array(naive.frames(data_dir)[row[:3]]["raster"]) for row in rows]
    features = np.array(
        [
            [(r < 5000).mean(), (r > 65000).mean(), r.mean() / 65535, r.std() / 65535]
            for r in rasters
        ]
    )
    assert len(rows) == len(naive.frames(data_dir))
    assert np.array([row[3:7] for row in rows]) == pytest.approx(features)

    labels = np.array([row.regime for row in rows])
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 2]) >= 0).all()
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert sq_distances[
        np.arange(len(rows)), labels
    ].sum() <= 1.5 * best_kmeans_inertia(features)


@pytest.mark.parametrize("levels", [[], [0.5], [0.9, 0.1], [0.4, 0.1, 0.3, 0.2]])
def test_few_distinct_images_get_separate_regimes(spark, levels):
    rows = [(0.0, 0.0, level, 0.1) for level in levels + levels[:1] * 50]
    frames_df = spark.createDataFrame(
        rows, ", ".join(f"{name} double" for name in regimes.FEATURES)
    )
    actual = (
        regimes.with_regimes(frames_df).select("regime", "level").distinct().collect()
    )
    assert sorted(actual) == list(enumerate(sorted(levels)))


def test_carryover_matches_ridge_regression_on_all_samples(spark, data_dir):
    histories = defaultdict(list)
    samples = defaultdict(list)
    for key, frame in sorted(naive.frames(data_dir).items()):
        histories[key[:2]].append(frame)
        window = histories[key[:2]][-3:]
        if [(member["height"], member["width"]) for member in window] == [
            (frame["height"], frame["width"])
        ] * 3:
            pixel_series = zip(*(member["raster"] for member in window))
            samples[key[0]] += [
                temps
                for temps in pixel_series
                if 5000 <= min(temps) and max(temps) <= 65000
            ]

    actual = {
        row.print_id: row
        for row in heat_carryover.next_layer_model(spark, data_dir).collect()
    }
    assert actual.keys() == {
        print_id for print_id, rows in samples.items() if len(rows) >= 100
    }
    for print_id, row in actual.items():
        bottom, middle, top = np.array(samples[print_id], float).T
        design = np.column_stack([np.ones(len(top)), middle, bottom])
        penalty = np.sqrt(10000 * len(top)) * np.eye(3)[1:]
        coefs = np.linalg.lstsq(np.vstack([design, penalty]), [*top, 0, 0], rcond=None)[
            0
        ]
        assert row[1:] == pytest.approx(
            (len(top), *coefs, np.sqrt(np.mean((design @ coefs - top) ** 2))), rel=1e-7
        )


def test_latency_model_beats_mean_baseline_on_holdout(spark, stored_tables):
    rows = run_latency.run_latency_model(spark, stored_tables("sf0.1")).collect()
    train, holdout = (
        np.log1p([row[2:] for row in rows if row.split == split])
        for split in ("train", "holdout")
    )
    assert min(len(train), len(holdout)) >= 20
    model_mae, baseline_mae = (
        np.abs(holdout[:, 0] - pred).mean()
        for pred in (holdout[:, 1], train[:, 0].mean())
    )
    assert model_mae <= 0.4 * baseline_mae


def test_every_answered_run_has_median_and_prediction(spark, data_dir):
    sql = f"""
        WITH {ANSWERS_SQL}
        SELECT bench_id, if(is_test, 'train', 'holdout') AS split, median(latency_us / 1e6) AS median_s
        FROM answers JOIN bench_runs USING (bench_id) WHERE latency_us >= 0 GROUP BY ALL"""
    rows = rows_of(run_latency.run_latency_model(spark, data_dir))
    assert all(0 <= row.pop("predicted_s") < np.inf for row in rows)
    assert_same_rows(rows, run_sql(sql, data_dir).to_pylist(), "bench_id")


def test_holdout_latencies_do_not_leak_into_predictions(spark, stored_tables):
    data_dir = stored_tables("sf0.01")
    runs_df = run_latency.compute_run_medians(
        read_dispatches_with_answers(spark, data_dir),
        read_table(spark, data_dir, "bench_runs"),
    )
    runs_df = materialise(runs_df)
    perturbed_df = runs_df.withColumn(
        "median_s", F.when(F.col("split") == "train", F.col("median_s")).otherwise(1e6)
    )
    predictions = (
        run_latency.with_predictions(df).select("bench_id", "predicted_s")
        for df in (runs_df, perturbed_df)
    )
    assert_same_rows(*map(rows_of, predictions), "bench_id")
