"""An R-tree over labelled integer vectors, with best-first search for the top-k inner products in a score range.

The tree is bulk-loaded with sort-tile-recursive (Leutenegger, Lopez and Edgington, 1997). Within a bounding box, each
coordinate's contribution to a score lies between its values at the box's two faces, which gives lower and upper bounds
on all scores in the box. A node is expanded only if those bounds overlap the score range and the upper bound is at
least the current k-th best score, since an equal score may still win the tie-break on id. All arithmetic is exact.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from layerwatch.llm.batches import find_run_boundaries, expand_counts

LEAF_VECTORS, FAN_OUT = 256, 8

# Number of similar queries that share a priority queue, so that expanding a node is a single matrix product.
_SEARCH_BATCH_SIZE = 512


class LabelledVectors(NamedTuple):
    """Vectors with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray


class SearchBatch(NamedTuple):
    """A batch of query vectors, each with its minimum (``floor``) and maximum (``ceiling``) accepted score."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    floor: np.ndarray
    ceiling: np.ndarray


class Node(NamedTuple):
    """A minimum bounding box and label range, with ``children`` for an internal node or ``rows`` for a leaf."""

    low: np.ndarray
    high: np.ndarray
    first_label: int
    last_label: int
    children: Sequence["Node"] = ()
    rows: LabelledVectors | None = None


class SearchHits(NamedTuple):
    """Search results: the query index, id and score of each hit, plus the total number of pairs scored."""

    search: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    scored: int


def tiles(points: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Partition row indices into tiles by recursively sorting and slicing along each axis, highest variance first."""
    axes = np.argsort(-points.astype(float).var(axis=0), kind="stable")

    def split_rows(rows: np.ndarray, depth: int) -> Iterator[np.ndarray]:
        if (num_tiles := math.ceil(len(rows) / capacity)) == 1:
            yield rows
            return
        num_slabs = math.ceil(num_tiles ** (1 / (len(axes) - depth)))
        rows = rows[np.argsort(points[rows, axes[depth]], kind="stable")]
        slab_size = capacity * math.ceil(num_tiles / num_slabs)
        for start in range(0, len(rows), slab_size):
            yield from split_rows(rows[start : start + slab_size], depth + 1)

    return list(split_rows(np.arange(len(points)), 0))


def bulk_load(
    vectors: LabelledVectors, leaf_vectors: int = LEAF_VECTORS, fan_out: int = FAN_OUT
) -> Node:
    """Build a tree from one or more vectors and return its root. Each level is tiled by its child boxes' centres."""

    def build_leaf(rows: LabelledVectors) -> Node:
        return Node(
            rows.points.min(axis=0),
            rows.points.max(axis=0),
            rows.labels.min(),
            rows.labels.max(),
            rows=rows,
        )

    def build_parent(children: list[Node]) -> Node:
        low, high, first_label, last_label = _stack_bounding_boxes(children)
        return Node(
            low.min(axis=0),
            high.max(axis=0),
            first_label.min(),
            last_label.max(),
            children,
        )

    level = [
        build_leaf(_take_rows(vectors, rows))
        for rows in tiles(vectors.points, leaf_vectors)
    ]
    while len(level) > 1:
        centres = np.array([node.low + node.high for node in level])
        level = [
            build_parent([level[index] for index in indices])
            for indices in tiles(centres, fan_out)
        ]
    return level[0]


def best_first_search(
    root: Node, queries: SearchBatch, k: int, same_label: bool
) -> SearchHits:
    """Return the top ``k`` hits within each query's score range, breaking ties by the smaller id.

    Candidates are the other rows with the query's label if ``same_label`` is set, otherwise rows with any other label.
    """
    # float64 represents integers exactly up to 2**53; fall back to Python integers for larger scores.
    max_abs_scores = np.abs(queries.points).astype(float) @ np.maximum(
        -root.low, root.high
    ).astype(float)
    dtype = float if max_abs_scores.max() < 2**52 else object
    cast_queries = SearchBatch(
        *queries[:2], *(values.astype(dtype) for values in queries[2:])
    )

    results = []
    for query_indices in tiles(queries.points, _SEARCH_BATCH_SIZE):
        hits = _SearchState(
            _take_rows(cast_queries, query_indices), k, same_label
        ).through(root)
        results.append(hits._replace(search=query_indices[hits.search]))
    *columns, scored_counts = zip(*results)
    return SearchHits(*map(np.concatenate, columns), sum(scored_counts))


class _SearchState:
    """Traversal state for a batch of queries: their current top-k hits and a shared priority queue of nodes."""

    def __init__(self, queries: SearchBatch, k: int, same_label: bool) -> None:
        self._searches = queries
        self._same_label = same_label
        self._scores = np.full((len(queries.ids), k), -np.inf, queries.points.dtype)
        self._ids = np.zeros(self._scores.shape, np.int64)
        self._queue: list[tuple] = []
        self._arrivals = count()

    def through(self, root: Node) -> SearchHits:
        self._enqueue([root], np.arange(len(self._ids)))
        num_scored = 0
        while self._queue:
            *_, node, query_indices, upper_bounds = heapq.heappop(self._queue)
            query_indices = query_indices[
                upper_bounds >= self._scores[query_indices, -1]
            ]
            if len(query_indices) and node.children:
                self._enqueue(node.children, query_indices)
            elif len(query_indices):
                self._score(node.rows, query_indices)
                num_scored += len(query_indices) * len(node.rows.ids)
        has_hit = self._scores > -np.inf
        return SearchHits(
            np.nonzero(has_hit)[0],
            self._ids[has_hit],
            self._scores[has_hit].astype(np.int64),
            num_scored,
        )

    def _enqueue(self, nodes: Sequence[Node], query_indices: np.ndarray) -> None:
        """Enqueue each node with the queries it may match, prioritised by their highest upper bound on the score."""
        _, labels, points, min_scores, max_scores = _take_rows(
            self._searches, query_indices
        )
        low, high, first_label, last_label = _stack_bounding_boxes(nodes)
        positive_part = np.maximum(points, 0).T
        negative_part = np.minimum(points, 0).T
        lower_bounds = np.maximum(
            low @ positive_part + high @ negative_part, min_scores
        )
        upper_bounds = np.minimum(
            high @ positive_part + low @ negative_part, max_scores
        )
        if self._same_label:
            has_candidates = (first_label[:, None] <= labels) & (
                labels <= last_label[:, None]
            )
        else:
            has_candidates = (first_label[:, None] != labels) | (
                labels != last_label[:, None]
            )
        for node, node_bounds, may_match in zip(
            nodes, upper_bounds, has_candidates & (lower_bounds <= upper_bounds)
        ):
            if may_match.any():
                entry = (
                    -node_bounds[may_match].max(),
                    next(self._arrivals),
                    node,
                    query_indices[may_match],
                    node_bounds[may_match],
                )
                heapq.heappush(self._queue, entry)

    def _score(self, rows: LabelledVectors, query_indices: np.ndarray) -> None:
        """Score a leaf's rows and merge the eligible ones into each query's top-k hits."""
        query_ids, labels, points, min_scores, max_scores = _take_rows(
            self._searches, query_indices
        )
        scores = points @ rows.points.T
        thresholds = np.maximum(min_scores, self._scores[query_indices, -1])
        hit_queries, hit_rows = np.nonzero(
            (scores >= thresholds[:, None]) & (scores <= max_scores[:, None])
        )
        is_eligible = (
            (labels[hit_queries] == rows.labels[hit_rows]) == self._same_label
        ) & (query_ids[hit_queries] != rows.ids[hit_rows])
        hit_queries = hit_queries[is_eligible]
        hit_rows = hit_rows[is_eligible]

        updated_queries = query_indices[np.unique(hit_queries)]
        k = self._ids.shape[1]
        merged_queries = np.concatenate(
            [np.repeat(updated_queries, k), query_indices[hit_queries]]
        )
        merged_scores = np.concatenate(
            [self._scores[updated_queries].ravel(), scores[hit_queries, hit_rows]]
        )
        merged_ids = np.concatenate(
            [self._ids[updated_queries].ravel(), rows.ids[hit_rows]]
        )
        order = np.lexsort((merged_ids, -merged_scores, merged_queries))
        top_k = order[
            expand_counts(np.diff(find_run_boundaries(merged_queries[order])))[1] < k
        ].reshape(-1, k)
        self._scores[updated_queries], self._ids[updated_queries] = (
            merged_scores[top_k],
            merged_ids[top_k],
        )


def _stack_bounding_boxes(nodes: Sequence[Node]) -> list[np.ndarray]:
    return [np.array(column) for column in zip(*(node[:4] for node in nodes))]


def _take_rows(
    table: LabelledVectors | SearchBatch, indices: np.ndarray
) -> LabelledVectors | SearchBatch:
    return table._make(column[indices] for column in table)
