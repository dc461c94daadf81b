"""Inverted file (IVF) cells, which cluster similar vectors so that a query searches only part of an index.

Centroids are trained with spherical k-means on half of a bounded sample. The held-out half is used to estimate how many
cells a query must probe: few if the vectors are well clustered, and nearly all if they are uniformly distributed.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Minimum number of sampled vectors per cell, and number of k-means iterations.
_SAMPLES_PER_CELL, _STEPS = 16, 10

# Block size for similarity computations (also the number of validation queries), and neighbours per validation query.
_ROWS, _TRIAL_NEIGHBOURS = 512, 5


@dataclass(frozen=True)
class IvfConfig:
    """Settings for training IVF cells.

    Attributes:
        sample_vectors: Approximate size of the hash-based training sample, which is processed in a single task.
            Limits the number of cells to one per 16 sampled vectors.
        coverage: Target recall, the fraction of true neighbours that must be in the cells their query probes.
    """

    sample_vectors: int = 16_384
    coverage: float = 0.99


class IvfCells(NamedTuple):
    """Unit-length cell centroids (``centres``) and the number of nearest cells to search per query (``probes``)."""

    centres: np.ndarray
    probes: int

    def nearest(self, embeddings: pa.Array, k: int) -> list[np.ndarray]:
        """Return the ids of each vector's ``k`` nearest cells.

        Vectors whose dimension differs from the centroids' are assigned to one fallback cell per dimension.
        """
        dims = embeddings.value_lengths().to_numpy().astype(np.int64)
        cell_ids = list(-dims[:, None])
        if len(rows := np.flatnonzero(dims == self.centres.shape[1])):
            for row, cells in zip(
                rows,
                _nearest_indices(
                    unit(to_matrix(embeddings.take(rows))), self.centres, k
                ),
            ):
                cell_ids[row] = cells
        return cell_ids


def train_ivf_cells(
    vectors: DataFrame, cell_vectors: int, config: IvfConfig = IvfConfig()
) -> IvfCells:
    """Train cells of about ``cell_vectors`` vectors each on the ``embedding`` values of the most common dimension.

    The embeddings are expected to be distinct and non-zero.
    """
    length = F.size("embedding").alias("length")
    n_vectors, dim = vectors.groupBy(length).count().agg(
        F.max(F.struct("count", "length"))
    ).first()[0] or (1, 0)
    n_cells = min(
        math.ceil(n_vectors / cell_vectors),
        math.ceil(config.sample_vectors / _SAMPLES_PER_CELL),
    )

    def fit_sample(sample: pa.Table) -> pa.Table:
        matrix = unit(
            to_matrix(sample.sort_by("draw").column("embedding").combine_chunks())
        )
        centroids = _fit_k_means(matrix[: (len(matrix) + 1) // 2], n_cells)
        n_probes = _estimate_probe_count(
            matrix[len(matrix) // 2 :], centroids, config.coverage
        )
        return pa.table({"centres": [centroids.tobytes()], "probes": [n_probes]})

    sampled = vectors.select(
        length, "embedding", F.xxhash64(F.lit("sample"), "embedding").alias("draw")
    )
    sampled = sampled.filter(
        (F.col("length") == dim)
        & (F.pmod("draw", F.lit(n_vectors)) < config.sample_vectors)
    )
    for centroids, n_probes in (
        sampled.groupBy("length")
        .applyInArrow(fit_sample, "centres binary, probes bigint")
        .collect()
    ):
        return IvfCells(np.frombuffer(centroids).reshape(-1, dim), n_probes)
    return IvfCells(np.empty((0, 0)), 1)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero vectors."""
    return vectors / np.linalg.norm(vectors.astype(float), axis=-1, keepdims=True)


def _nearest_indices(vectors: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    blocks = (vectors[start : start + _ROWS] for start in range(0, len(vectors), _ROWS))
    return np.vstack(
        [np.argsort(-block @ targets.T, axis=1)[:, :k].copy() for block in blocks]
    )


def _fit_k_means(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run spherical k-means and return up to ``n_clusters`` centroids, dropping empty clusters."""
    centroids = vectors[:n_clusters]
    for _ in range(_STEPS):
        sums = centroids.copy()
        np.add.at(sums, _nearest_indices(vectors, centroids, 1).ravel(), vectors)
        centroids = unit(np.where(sums.any(axis=1, keepdims=True), sums, centroids))
    return centroids[np.unique(_nearest_indices(vectors, centroids, 1))]


def _estimate_probe_count(
    vectors: np.ndarray, centroids: np.ndarray, coverage: float
) -> int:
    """Estimate how many cells a query must probe to reach the target recall.

    Neighbours are farther apart in a sample than in the full dataset, so this tends to overestimate.
    """
    queries = vectors[:_ROWS]
    assignments = _nearest_indices(vectors, centroids, 1).ravel()
    neighbours = _nearest_indices(queries, vectors, _TRIAL_NEIGHBOURS + 1)[
        :, -_TRIAL_NEIGHBOURS:
    ]
    cell_ranks = np.argsort(
        _nearest_indices(queries, centroids, len(centroids)), axis=1
    )
    return 1 + math.ceil(
        np.quantile(
            np.take_along_axis(cell_ranks, assignments[neighbours], axis=1), coverage
        )
    )
