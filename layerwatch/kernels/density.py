"""Density clustering (DBSCAN) of pixel coordinates without enumerating point pairs.

The routines process many independent groups at once; group ids must be in ascending order. Points are sorted by a
one-dimensional row-major key. A disc then decomposes into a few dozen chords, one per row, and the points on a chord
form a contiguous range found by two binary searches. The cost scales with the number of points, regardless of density.
"""

import math

import numpy as np

NOISE = -1


def disc_half_chords(radius: float, band: int = 1) -> list[int]:
    """Return the half-lengths of a disc's chords, from the centre outwards.

    When ``band`` rows are merged into one, each chord is the longest over all pairs of rows from the two bands.
    """
    row_gaps = [0, *range(1, math.floor(radius) + 1, band)]
    return [math.isqrt(math.floor(radius * radius) - gap * gap) for gap in row_gaps]


class NeighbourGrid:
    """Spatial index for fixed-radius neighbour searches."""

    def __init__(
        self,
        group_ids: np.ndarray,
        x: np.ndarray,
        y: np.ndarray,
        half_chords: list[int],
    ) -> None:
        rows = _compress_coordinates(
            (group_ids.astype(np.int64) << 33) + x, len(half_chords)
        )
        columns = _compress_coordinates(y.astype(np.int64), half_chords[0] + 1)
        self._pitch = int(columns.max(initial=0)) + half_chords[0] + 1
        keys = rows * self._pitch + columns
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        self._chords = half_chords
        self._row_offsets = sorted(
            range(1 - len(half_chords), len(half_chords)), key=abs
        )

    def neighbours(self) -> np.ndarray:
        """Count the points within the radius of each point, including the point itself."""
        return self._in_input_order(self._count(math.inf))

    def clusters(self, min_points: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's cluster label and whether it is a core point.

        A cluster's label is the input index of its first core point; noise is labelled ``NOISE``. A border point
        reachable from several clusters is assigned to the one with the lowest label.
        """
        is_core = self._count(min_points) >= min_points
        core_keys = self._keys[is_core]
        non_core_keys = self._keys[~is_core]
        unassigned = len(self._keys)

        components = self._link(core_keys)
        component_labels = np.full(len(core_keys), unassigned)
        np.minimum.at(component_labels, components, self._order[is_core])
        core_labels = component_labels[components]

        non_core_labels = np.full(len(non_core_keys), unassigned)
        for dx in self._row_offsets:
            for query_idx, core_idx in self._chord_ends(core_keys, non_core_keys, dx):
                non_core_labels[query_idx] = np.minimum(
                    non_core_labels[query_idx], core_labels[core_idx]
                )

        labels = np.empty(len(self._keys), np.int64)
        labels[is_core] = core_labels
        labels[~is_core] = np.where(
            non_core_labels == unassigned, NOISE, non_core_labels
        )
        return self._in_input_order(labels), self._in_input_order(is_core)

    def _count(self, threshold: float) -> np.ndarray:
        """Count neighbours from the nearest rows outwards, stopping early for points that reach ``threshold``."""
        counts = np.zeros(len(self._keys), np.int64)
        active = np.arange(len(self._keys))
        for dx in self._row_offsets:
            start, stop = self._chord(self._keys, self._keys[active], dx)
            counts[active] += stop - start
            active = active[counts[active] < threshold]
        return counts

    def _link(self, core_keys: np.ndarray) -> np.ndarray:
        """Label the connected components of the core points, linking points within the radius of each other."""
        segment_ids = np.cumsum(
            np.diff(core_keys, prepend=core_keys[:1]) > self._chords[0]
        )
        below_idx = np.minimum(
            np.searchsorted(core_keys, core_keys + self._pitch), len(core_keys) - 1
        )
        has_core_below = core_keys[below_idx] == core_keys + self._pitch
        # A core point directly below another covers all of the upper one's neighbours in lower rows.
        sources = [segment_ids[has_core_below]]
        targets = [segment_ids[below_idx[has_core_below]]]
        boundary_keys = core_keys[~has_core_below]
        boundary_segment_ids = segment_ids[~has_core_below]
        for dx in range(1, len(self._chords)):
            for query_idx, core_idx in self._chord_ends(core_keys, boundary_keys, dx):
                sources.append(boundary_segment_ids[query_idx])
                targets.append(segment_ids[core_idx])
        return label_connected_components(
            len(core_keys), np.concatenate(sources), np.concatenate(targets)
        )[segment_ids]

    def _chord(
        self, keys: np.ndarray, centres: np.ndarray, dx: int
    ) -> tuple[np.ndarray, np.ndarray]:
        midpoints = centres + dx * self._pitch
        half_length = self._chords[abs(dx)]
        return np.searchsorted(keys, midpoints - half_length), np.searchsorted(
            keys, midpoints + half_length, side="right"
        )

    def _chord_ends(
        self, core_keys: np.ndarray, centres: np.ndarray, dx: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Find the first and last core point on each chord. Any core point in between is within the radius of one."""
        start, stop = self._chord(core_keys, centres, dx)
        query_idx = np.flatnonzero(stop > start)
        return [(query_idx, start[query_idx]), (query_idx, stop[query_idx] - 1)]

    def _in_input_order(self, values: np.ndarray) -> np.ndarray:
        restored = np.empty_like(values)
        restored[self._order] = values
        return restored


def label_connected_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node in ``0..num_nodes-1`` with the lowest node id in its connected component."""
    root = np.arange(num_nodes)
    while len(sources):
        np.minimum.at(root, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        unmerged = root[sources] != root[targets]
        sources = root[sources[unmerged]]
        targets = root[targets[unmerged]]
    return root


def squared_core_radii(
    group_ids: np.ndarray, x: np.ndarray, y: np.ndarray, min_points: int
) -> np.ndarray:
    """Return the squared radius at which each point has ``min_points`` neighbours, itself included, in row-major order.

    Each point searches its group's non-empty rows outwards from its own, stopping once they are too far away.
    """
    row_keys, row = np.unique(
        (group_ids.astype(np.int64) << 33) + x + 2**31, return_inverse=True
    )
    keys = np.sort((row << 32) + y + 2**31)
    row, column = keys >> 32, keys & 0xFFFFFFFF
    knn_dist_sq = np.full((min_points, len(keys)), np.inf)

    def scan_row(
        active: np.ndarray,
        dx_sq: np.ndarray,
        cursor: np.ndarray,
        row_offset: int,
        direction: int,
    ) -> None:
        """Scan a row in one direction while its points are closer than the current k-th nearest neighbour."""
        while len(active):
            candidate = cursor.clip(0, len(keys) - 1)
            dist_sq = dx_sq + np.square(column[candidate] - column[active], dtype=float)
            is_closer = (
                (candidate == cursor)
                & (row[candidate] == row[active] + row_offset)
                & (dist_sq < knn_dist_sq[-1][active])
            )
            active = active[is_closer]
            dx_sq = dx_sq[is_closer]
            cursor = cursor[is_closer] + direction
            dist_sq = dist_sq[is_closer]
            for kth_dist_sq in knn_dist_sq:
                previous = kth_dist_sq[active]
                kth_dist_sq[active], dist_sq = np.minimum(
                    previous, dist_sq
                ), np.maximum(previous, dist_sq)

    def search_row(active: np.ndarray, row_offset: int) -> np.ndarray:
        active = active[
            (row[active] + row_offset >= 0) & (row[active] + row_offset < len(row_keys))
        ]
        source_row = row_keys[row[active]]
        target_row = row_keys[row[active] + row_offset]
        dx_sq = np.square(target_row - source_row, dtype=float)
        in_range = (source_row >> 33 == target_row >> 33) & (
            dx_sq < knn_dist_sq[-1][active]
        )
        active, dx_sq = active[in_range], dx_sq[in_range]
        start = np.searchsorted(keys, keys[active] + (row_offset << 32))
        scan_row(active, dx_sq, start, row_offset, 1)
        scan_row(active, dx_sq, start - 1, row_offset, -1)
        return active

    active_up = active_down = search_row(np.arange(len(keys)), 0)
    row_offset = 1
    while len(active_up) or len(active_down):
        active_up, active_down, row_offset = (
            search_row(active_up, -row_offset),
            search_row(active_down, row_offset),
            row_offset + 1,
        )
    return knn_dist_sq[-1]


def _compress_coordinates(values: np.ndarray, max_gap: int) -> np.ndarray:
    """Renumber coordinates from 0, capping gaps at ``max_gap`` so that keys cannot overflow."""
    distinct, index = np.unique(values, return_inverse=True)
    return np.cumsum(np.minimum(np.diff(distinct, prepend=distinct[:1]), max_gap))[
        index
    ]
