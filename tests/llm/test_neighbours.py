"""Test graph-based approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from layerwatch.llm import neighbours
from layerwatch.llm.cells import IvfConfig, train_ivf_cells
from layerwatch.llm.neighbour_graph import (
    NNDescentConfig,
    build_knn_graph,
    pack_direction,
)
from layerwatch.llm.tables import SCHEMAS
from tests.llm import made_up, naive


def test_recall_stays_high_across_shards_with_duplicates_and_near_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 16)).astype(np.float32)
    matrix[::3] = matrix[0]
    matrix[1::9] = matrix[1] + rng.normal(scale=0.02, size=matrix[1::9].shape)
    vectors = dict(enumerate(matrix.tolist()))
    df = spark.createDataFrame(list(vectors.items()), SCHEMAS["embeddings"]).coalesce(2)

    index = neighbours.build_index(
        df, shard_vectors=1200, descent=NNDescentConfig(neighbours=12)
    )
    assert index.members.count() == 3000 and index.graph.count() == 2001
    actual = neighbours.search(
        index, df.filter("vec_id % 20 = 0"), k=5, beam=48
    ).collect()
    ground_truth = naive.nearest(vectors, range(0, 3000, 20), 5)
    scores = {
        (query_id, vec_id): score
        for query_id in ground_truth
        for vec_id, score in ground_truth[query_id]
    }
    hits = [row for row in actual if (row.query_id, row.vec_id) in scores]
    assert len(actual) == len(scores) and len(hits) >= 0.95 * len(scores)
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], abs=1e-14)
        for row in hits
    )
    assert sorted(row[1:3] for row in actual if row.query_id == 0) == [
        (1, 3),
        (2, 6),
        (3, 9),
        (4, 12),
        (5, 15),
    ]
    assert neighbours.measure_recall(
        index, df.filter("vec_id % 20 = 0"), k=5, beam=48
    ) == len(hits) / len(scores)


def test_nn_descent_finds_true_neighbours_regardless_of_block_size(spark):
    matrix = np.random.default_rng(5).normal(size=(1500, 8))
    rows = [
        (node, node, pack_direction(vector), 0, len(matrix))
        for node, vector in enumerate(matrix)
    ]
    nodes_df = spark.createDataFrame(
        rows, "node long, first_id long, direction binary, shard long, shard_size long"
    )
    single_block_graph, multi_block_graph = (
        dict(
            build_knn_graph(
                nodes_df, NNDescentConfig(neighbours=10, block_hubs=block_size)
            ).collect()
        )
        for block_size in (1500, 200)
    )
    assert single_block_graph == multi_block_graph
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ground_truth = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:6]
    assert (
        np.mean(
            [
                np.isin(neighbour_ids, single_block_graph[node])
                for node, neighbour_ids in enumerate(ground_truth)
            ]
        )
        >= 0.99
    )


def test_clustered_vectors_need_few_probes_and_oversized_cells_are_sharded(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 16)
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(60, 24))[np.maximum(rng.integers(-30, 60, 6000), 0)]
    vectors = dict(
        enumerate(
            (centroids + rng.normal(scale=0.2, size=centroids.shape))
            .astype(np.float32)
            .tolist()
        )
    )
    df = spark.createDataFrame(list(vectors.items()), SCHEMAS["embeddings"]).coalesce(2)

    index = neighbours.build_index(
        df,
        100,
        NNDescentConfig(neighbours=8, max_steps=1),
        IvfConfig(sample_vectors=3000),
    )
    assert index.cells.probes <= len(index.cells.centres) / 3
    shards = index.graph.groupBy("cell", "shard").count().collect()
    assert (
        len(shards) > len({row.cell for row in shards})
        and max(row["count"] for row in shards) < 130
    )
    actual_df = neighbours.search(
        index, df.filter("vec_id % 50 = 0"), k=5, beam=32
    ).select("query_id", "vec_id")
    ground_truth = naive.nearest(vectors, range(0, 6000, 50), 5)
    assert (
        len(
            set(actual_df.collect())
            & {
                (query_id, vec_id)
                for query_id in ground_truth
                for vec_id, _ in ground_truth[query_id]
            }
        )
        >= 0.97 * 600
    )


def test_unclustered_vectors_require_probing_nearly_all_cells(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(2000, 128)).tolist()))
    cells = train_ivf_cells(
        spark.createDataFrame(rows, SCHEMAS["embeddings"]), cell_vectors=100
    )
    assert len(cells.centres) == 20 and cells.probes >= 19


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [0.0, 2.0]),
        (2, [0.0, -1.0]),
        (4, [-3e38, 0.0]),
        (5, [1.0] * 3),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    df = made_up.with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["embeddings"]).coalesce(2)
    )
    actual = sorted(neighbours.search(neighbours.build_index(df), df, k=5).collect())
    assert actual[:3] == [(1, 1, 2, 0.0), (1, 2, 3, 0.0), (1, 3, 4, -1.0)]
    assert [row.query_id for row in actual] == sorted([1, 2, 3, 4] * 3)


@pytest.mark.parametrize("beam", [neighbours.BEAM, 16])
def test_breaks_ties_by_smallest_id_regardless_of_tie_count(spark, beam):
    matrix = np.random.default_rng(4).normal(size=(200, 16)).astype(np.float32)
    matrix[1:40] = matrix[0] * 2.0 ** np.arange(1, 40)[:, None]
    # ID 51 also has many vectors close to row 50; they must not displace other IDs from the top k.
    rows = [
        *enumerate(matrix.tolist()),
        *((51, (matrix[50] + shift / 1000).tolist()) for shift in range(1, 9)),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["embeddings"]).coalesce(2)
    index = neighbours.build_index(df)
    queries_df = df.filter("vec_id IN (0, 50)")
    actual_ids = [
        row.vec_id
        for row in sorted(
            neighbours.search(index, queries_df, k=5, beam=beam).collect()
        )
    ]
    assert actual_ids == [
        1,
        2,
        3,
        4,
        5,
        *(vec_id for vec_id, _ in naive.nearest(dict(rows), [50], 5)[50]),
    ]
    assert neighbours.measure_recall(index, queries_df, k=5, beam=beam) == 1
