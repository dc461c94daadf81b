"""Maximum bipartite matching between two point sets within a distance threshold."""

import numpy as np

_UNMATCHED = -1


def max_matching_size(left: np.ndarray, right: np.ndarray, radius: float) -> int:
    """Return the size of a maximum matching between two arrays of (x, y) rows. Non-finite points never match.

    Runs a breadth-first search for an augmenting path from each left point. Neighbours are looked up on demand in an
    x range of the sorted right points, so the edge list is never materialised.
    """
    left, right = (points[np.isfinite(points).all(axis=1)] for points in (left, right))
    left, right = (points[np.lexsort(points.T[::-1])] for points in (left, right))
    if np.array_equal(left, right):
        return len(left)
    starts = np.searchsorted(right[:, 0], left[:, 0] - 2 * radius).tolist()
    stops = np.searchsorted(right[:, 0], left[:, 0] + 2 * radius, "right").tolist()
    left_match = [_UNMATCHED] * len(left)
    right_match = np.full(len(right), _UNMATCHED)
    unvisited = np.ones(len(right), bool)

    def find_unvisited_neighbours(left_idx: int) -> np.ndarray:
        candidates = starts[left_idx] + np.flatnonzero(
            unvisited[starts[left_idx] : stops[left_idx]]
        )
        with np.errstate(over="ignore"):
            return candidates[
                ((right[candidates] - left[left_idx]) ** 2).sum(axis=1) <= radius**2
            ]

    def augment(root: int) -> bool:
        queue, predecessors = [root], {}
        for left_idx in queue:
            neighbours = find_unvisited_neighbours(left_idx)
            if len(unmatched := neighbours[right_match[neighbours] == _UNMATCHED]):
                right_idx = int(unmatched[0])
                while right_idx != _UNMATCHED:
                    right_match[right_idx], left_match[left_idx], right_idx = (
                        left_idx,
                        right_idx,
                        left_match[left_idx],
                    )
                    left_idx = predecessors.get(right_idx)
                unvisited[list(predecessors)] = True
                return True
            unvisited[neighbours] = False
            predecessors |= dict.fromkeys(neighbours.tolist(), left_idx)
            queue += right_match[neighbours].tolist()
        # Points visited by a failed search cannot be on any later augmenting path, so they stay marked as visited.
        return False

    return sum(map(augment, range(len(left))))
