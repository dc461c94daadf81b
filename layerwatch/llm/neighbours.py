"""Approximate nearest neighbour search by cosine similarity, using greedy search over NN-descent graphs.

Vectors are clustered into IVF cells (``cells.py``). Large cells are split into several shards, and each shard has its
own k-NN graph. A query probes only the cells likely to contain its neighbours. Each task searches one shard for one
block of queries, so task memory is independent of table size. Candidates are rescored exactly on the original vectors.

Rows with a null id are ignored, as are vectors that are null, empty or zero, or have a null or non-finite component.
Vectors of different dimensions are never neighbours.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerwatch.llm.batches import extend, expand_counts
from layerwatch.llm.cells import IvfCells, IvfConfig, train_ivf_cells, to_matrix, unit
from layerwatch.llm.neighbour_graph import (
    NNDescentConfig,
    build_knn_graph,
    pack_direction,
)
from layerwatch.operators.partitioning import prepare_for_skewed_join
from layerwatch.sources.storage import materialise

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4096
BEAM = 256

# Number of queries that traverse a graph in one vectorised batch.
_QUERY_BATCH_SIZE = 128

# Unit-vector scores within this tolerance of each other may tie or swap order when rescored on the original vectors.
_ROUNDING_TOLERANCE = 1e-12


class VectorIndex(NamedTuple):
    """A sharded graph index for approximate nearest neighbour search.

    Attributes:
        graph: A ``node`` per distinct vector, with its ``first_id``, ``embedding``, ``cell``, ``shard`` and ``links``.
        members: The mapping from ``vec_id`` to ``node``.
        cells: The IVF centroids and the number of cells to probe per query.
    """

    graph: DataFrame
    members: DataFrame
    cells: IvfCells


def build_index(
    vectors: DataFrame,
    shard_vectors: int = SHARD_VECTORS,
    descent: NNDescentConfig = NNDescentConfig(),
    ivf_config: IvfConfig = IvfConfig(),
) -> VectorIndex:
    """Build an index from ``vec_id`` and ``embedding``. Vectors are deduplicated into nodes by their 64-bit hash."""
    valid_df = _filter_valid_vectors(vectors).withColumn(
        "node", F.xxhash64("embedding")
    )
    distinct_df = materialise(
        valid_df.groupBy("node", "embedding").agg(F.min("vec_id").alias("first_id"))
    )
    cells = train_ivf_cells(distinct_df, shard_vectors, ivf_config)

    def assign_cells(embeddings: pa.Array) -> list:
        directions = list(
            map(pack_direction, embeddings.to_numpy(zero_copy_only=False))
        )
        return [directions, np.concatenate(cells.nearest(embeddings, 1))]

    assigned_df = materialise(
        extend(
            distinct_df,
            [F.col("embedding")],
            assign_cells,
            "direction binary, cell bigint",
        )
    )
    cell_sizes_df = (
        assigned_df.groupBy("cell")
        .count()
        .withColumn("shards", F.ceil(F.col("count") / shard_vectors))
    )
    shard_cols = {
        "shard": F.xxhash64("cell", F.pmod("node", "shards")),
        "shard_size": F.col("count") / F.col("shards"),
    }
    nodes_df = materialise(
        assigned_df.join(prepare_for_skewed_join(cell_sizes_df), "cell").withColumns(
            shard_cols
        )
    )
    links_df = build_knn_graph(nodes_df, descent)
    graph_df = nodes_df.select("node", "first_id", "embedding", "cell", "shard").join(
        links_df, "node", "left"
    )
    return VectorIndex(
        materialise(graph_df), valid_df.select("node", "vec_id").distinct(), cells
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int, beam: int = BEAM
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query, excluding the query's own ``vec_id``.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the cosine ``score``; the smaller id breaks ties.
    If there are fewer than ``k`` candidates, all are returned. An id with several vectors, in the queries or the index,
    is ranked by its best score. A wider ``beam`` improves recall at the cost of speed.
    """

    def beam_search(
        vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, top_n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return greedy_search(
            vectors, links, queries, min(max(beam, top_n), len(vectors))
        )

    # No cell is empty, so probing k + 1 cells yields enough candidates.
    return _find_nearest(index, queries, k, max(index.cells.probes, k + 1), beam_search)


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int, beam: int = BEAM
) -> float:
    """Return the recall@k of :func:`search`, or 1 if the queries have no true neighbours.

    The ground truth is computed block by block with a brute-force scan of every vector, so keep the query set small.
    """

    def exact_search(
        vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, top_n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.argsort(-(scores := queries @ vectors.T), axis=1)
        return nodes, np.take_along_axis(scores, nodes, axis=1)

    exact_df = _find_nearest(index, queries, k, len(index.cells.centres), exact_search)
    approx_df = search(index, queries, k, beam).select(
        "query_id", "vec_id", F.lit(True).alias("found")
    )
    hits, total = (
        exact_df.join(approx_df, ["query_id", "vec_id"], "left")
        .agg(F.count("found"), F.count("*"))
        .first()
    )
    return hits / total if total else 1.0


def greedy_search(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run a best-first graph search and return the top ``beam`` nodes for each query, with their scores.

    Row ``i`` of ``links`` lists distinct nodes, padded with ``i``. The graph must have at least ``beam`` nodes.
    """
    rows = np.arange(len(queries))[:, None]
    entry_points = np.arange(beam) * len(vectors) // beam
    nodes = np.tile(entry_points, (len(queries), 1))
    scores = np.einsum("ij,kj->ik", queries, vectors[entry_points])
    unexpanded = np.ones(nodes.shape, bool)
    visited = np.zeros((len(queries), len(vectors)), bool)
    visited[:, entry_points] = True
    while unexpanded.any():
        best = np.where(unexpanded, scores, -np.inf).argmax(axis=1, keepdims=True)
        unexpanded[rows, best] = False
        neighbours = links[nodes[rows, best].ravel()]
        is_new = ~visited[rows, neighbours]
        visited[rows, neighbours] = True
        new_scores = np.full(neighbours.shape, -np.inf)
        new_scores[is_new] = np.einsum(
            "ij,ij->i", vectors[neighbours[is_new]], queries[np.nonzero(is_new)[0]]
        )

        candidates = (
            np.hstack([nodes, neighbours]),
            np.hstack([scores, new_scores]),
            np.hstack([unexpanded, is_new]),
        )
        order = np.argsort(-candidates[1], axis=1, kind="stable")
        # Break ties at the beam cutoff in favour of the lower node index.
        tied_rows = np.flatnonzero(
            np.diff(candidates[1][rows, order[:, beam - 1 : beam + 1]]) == 0
        )
        order[tied_rows] = np.lexsort(
            (candidates[0][tied_rows], -candidates[1][tied_rows])
        )
        order = order[:, :beam]
        nodes, scores, unexpanded = (values[rows, order] for values in candidates)
    return nodes, scores


def _find_nearest(
    index: VectorIndex, queries: DataFrame, k: int, probes: int, search_fn: Callable
) -> DataFrame:
    """Route each query to the shards of its ``probes`` nearest cells and rank the candidates from ``search_fn``."""
    cells = index.cells
    query_df = (
        _filter_valid_vectors(queries)
        .select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
        .distinct()
    )
    routed_df = extend(
        query_df,
        [F.col("query")],
        lambda batch: [cells.nearest(batch, probes)],
        "cells array<bigint>",
    )
    probes_df = materialise(routed_df).select(
        "query_id", "query", F.explode("cells").alias("cell")
    )

    # Replicate hot cells once per query block to keep the blocks small.
    block_counts_df = materialise(
        probes_df.groupBy("cell").agg(
            F.ceil(F.count("*") / BLOCK_QUERIES).alias("blocks")
        )
    )
    probed_df = index.graph.join(block_counts_df, "cell")
    query_blocks_df = probes_df.join(
        materialise(probed_df.select("cell", "shard", "blocks").distinct()), "cell"
    ).select(
        F.col("shard").alias("visited"),
        F.pmod(F.xxhash64("query_id"), "blocks").alias("block"),
        "query_id",
        "query",
    )
    replicas_df = probed_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )

    def search_group(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, search_fn)

    cogrouped = query_blocks_df.groupBy("visited", "block").cogroup(
        replicas_df.groupBy("shard", "block")
    )
    candidates_df = cogrouped.applyInArrow(
        search_group, "query_id bigint, node bigint, score double"
    )

    # Only the k lowest ids of a duplicated vector can make the top k; keep one extra in case the query is among them.
    duplicate_rank = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    members_df = index.members.withColumn("copy", duplicate_rank).filter(
        F.col("copy") <= k + 1
    )
    matches_df = candidates_df.join(members_df, "node").filter(
        F.col("vec_id") != F.col("query_id")
    )
    scores_df = matches_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, search_fn: Callable
) -> pa.Table:
    """Run ``search_fn`` on one shard and return the nodes that could make each query's top ``k``, rescored exactly."""
    results = [
        pa.schema(
            {"query_id": pa.int64(), "node": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    shard = shard.sort_by(
        [("first_id", "ascending"), ("node", "ascending")]
    ).combine_chunks()
    node_ids = shard.column("node").to_numpy()
    adjacency = shard.column("links").chunk(0)
    embeddings = to_matrix(shard.column("embedding").chunk(0))
    unit_vectors = unit(embeddings)
    # Take enough nodes to cover at least k ids besides the query's own, even if some ids have several vectors.
    top_n = min(
        k + 1 + len(node_ids) - len(shard.column("first_id").unique()), len(node_ids)
    )

    row, col = expand_counts(adjacency.value_lengths().fill_null(0).to_numpy())
    links = np.tile(np.arange(len(node_ids))[:, None], col.max(initial=0) + 1)
    id_order = np.argsort(node_ids)
    links[row, col] = id_order[
        np.searchsorted(node_ids[id_order], adjacency.flatten().to_numpy())
    ]

    for start in range(0, len(block), _QUERY_BATCH_SIZE):
        batch = block.slice(start, _QUERY_BATCH_SIZE)
        queries = to_matrix(batch.column("query").combine_chunks())
        nodes, scores = search_fn(unit_vectors, links, unit(queries), top_n)
        query_idx, rank = np.nonzero(
            scores >= scores[:, [top_n - 1]] - _ROUNDING_TOLERANCE
        )
        candidate = embeddings[nodes[query_idx, rank]]
        query = queries[query_idx]
        cosines = (candidate * query).sum(axis=1) / (
            np.linalg.norm(candidate, axis=1) * np.linalg.norm(query, axis=1)
        )
        query_ids = batch.column("query_id").to_numpy()[query_idx]
        results.append(
            pa.table(
                {
                    "query_id": query_ids,
                    "node": node_ids[nodes[query_idx, rank]],
                    "score": cosines,
                }
            )
        )
    return pa.concat_tables(results)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(
        F.col("vec_id").isNotNull() & _squared_norm("embedding").between(5e-324, 1e308)
    )


def _squared_norm(vector_col: str) -> Column:
    return F.aggregate(
        vector_col, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
