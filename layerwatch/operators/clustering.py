"""Density-based clustering (DBSCAN) of the list column ``points``, whose elements have non-null ``x`` and ``y``.

A core point has at least ``min_points`` points of its list, itself included, within ``radius``. Core points within
the radius of one another form a cluster, and clusters are numbered from 0 in order of their first core point. Any
other point within the radius of a core point joins the lowest-numbered such cluster; the rest are noise.

Each list is clustered independently, so these transforms need no shuffle and support both batch and streaming
DataFrames. A null list produces null.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwatch.kernels.density import (
    NOISE,
    NeighbourGrid,
    disc_half_chords,
    squared_core_radii,
)
from layerwatch.operators.arrow import (
    ArrowStep,
    append_columns,
    apply_arrow_steps,
    to_list_array,
    to_struct_array,
)
from layerwatch.settings import Detection
from layerwatch.sources.tables import CENTROIDS_TYPE


class _PointListBatch:
    """The point lists of one Arrow batch, flattened into NumPy arrays."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.column = batch.column("points")
        self.lengths = self.column.value_lengths().fill_null(0).to_numpy()
        self.owner = np.repeat(np.arange(len(batch)), self.lengths)
        points = self.column.flatten()
        self.x = points.field("x").to_numpy()
        self.y = points.field("y").to_numpy()

    def lattice(self, radius: float, band_height: int = 1) -> NeighbourGrid:
        return NeighbourGrid(
            self.owner,
            self.x // band_height,
            self.y,
            disc_half_chords(radius, band_height),
        )

    def per_point(self, values: pa.Array) -> pa.ListArray:
        return to_list_array(self.lengths, values, like=self.column)

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected points in each list; ``selection`` is a boolean mask or an index array."""
        return np.bincount(self.owner[selection], minlength=len(self.lengths))


def with_centroids(df: DataFrame, settings: Detection = Detection()) -> DataFrame:
    """Replace ``points`` with ``centroids``: each cluster's mean ``x``, mean ``y`` and ``count``, in cluster order."""
    return apply_arrow_steps(df, centroid_step(settings)._replace(drop=["points"]))


def centroid_step(settings: Detection) -> ArrowStep:
    """Build the Arrow step that adds the ``centroids`` column."""

    def compute_centroids(batch: pa.RecordBatch) -> Sequence:
        points = _PointListBatch(batch)
        roots, _ = points.lattice(settings.radius).clusters(settings.min_points)
        is_clustered = roots != NOISE
        unique_roots, labels, sizes = np.unique(
            roots[is_clustered], return_inverse=True, return_counts=True
        )
        x, y = (
            np.bincount(labels, coords[is_clustered]) / sizes
            for coords in (points.x, points.y)
        )
        return [
            to_list_array(
                points.count(unique_roots),
                to_struct_array(x=x, y=y, count=sizes),
                like=points.column,
            )
        ]

    return ArrowStep(compute_centroids, f"centroids {CENTROIDS_TYPE}")


def explode_labelled_points(
    df: DataFrame, settings: Detection = Detection(), slack: float = 0.0
) -> DataFrame:
    """Return one row per point with its fields, ``point_no``, ``is_core`` and ``cluster_no`` (null for noise).

    With ``slack``, points up to that many pixels beyond the radius may also count as neighbours. Pixel rows are
    then searched in bands, which reduces the work by a factor of ``1 + slack // 2``.
    """
    band_height = 1 + int(slack // 2)

    def label_points(batch: pa.RecordBatch) -> Sequence:
        points = _PointListBatch(batch)
        roots, is_core = points.lattice(settings.radius, band_height).clusters(
            settings.min_points
        )
        clusters_before = np.concatenate(
            [[0], np.cumsum(roots == np.arange(len(roots)))]
        )
        list_start = (np.cumsum(points.lengths) - points.lengths)[points.owner]
        labels = np.ma.masked_array(
            clusters_before[roots] - clusters_before[list_start], roots == NOISE
        )
        return [points.per_point(to_struct_array(is_core=is_core, cluster_no=labels))]

    return _explode_points(
        append_columns(
            df, label_points, "_found array<struct<is_core:boolean,cluster_no:int>>"
        )
    )


def explode_neighbour_counts(
    df: DataFrame, settings: Detection = Detection()
) -> DataFrame:
    """Return one row per point with its fields, ``point_no`` and ``neighbours`` (point count within the radius)."""

    def count_neighbours(batch: pa.RecordBatch) -> Sequence:
        points = _PointListBatch(batch)
        return [
            points.per_point(
                to_struct_array(neighbours=points.lattice(settings.radius).neighbours())
            )
        ]

    return _explode_points(
        append_columns(df, count_neighbours, "_found array<struct<neighbours:int>>")
    )


def with_parameter_trials(
    df: DataFrame, radii: Sequence[float], min_points_values: Sequence[int]
) -> DataFrame:
    """Replace ``points`` with ``trials``: cluster and point counts for each ``radius`` and ``min_points`` pair."""

    def run_trials(batch: pa.RecordBatch) -> Sequence:
        points, trials = _PointListBatch(batch), []
        for radius in radii:
            grid = points.lattice(radius)
            for min_points in min_points_values:
                roots, is_core = grid.clusters(min_points)
                trial = to_struct_array(
                    radius=np.full(len(batch), radius),
                    min_points=np.full(len(batch), min_points),
                    clusters=points.count(roots == np.arange(len(roots))),
                    core_points=points.count(is_core),
                    border_points=points.count(~is_core & (roots != NOISE)),
                    noise_points=points.count(roots == NOISE),
                )
                trials.append(trial)
        indices = (
            np.arange(len(trials) * len(batch))
            .reshape(len(trials), len(batch))
            .T.ravel()
        )
        return [
            to_list_array(
                [len(trials)] * len(batch),
                pa.concat_arrays(trials).take(indices),
                like=points.column,
            )
        ]

    count_ddl = (
        "clusters:bigint,core_points:bigint,border_points:bigint,noise_points:bigint"
    )
    return append_columns(
        df,
        run_trials,
        f"trials array<struct<radius:double,min_points:int,{count_ddl}>>",
        ["points"],
    )


def with_squared_core_radii(
    df: DataFrame, settings: Detection = Detection()
) -> DataFrame:
    """Replace ``points`` with ``squared_radii``: the smallest squared radius at which each point is a core point."""

    def compute_radii(batch: pa.RecordBatch) -> Sequence:
        points = _PointListBatch(batch)
        return [
            points.per_point(
                pa.array(
                    squared_core_radii(
                        points.owner, points.x, points.y, settings.min_points
                    )
                )
            )
        ]

    return append_columns(
        df, compute_radii, "squared_radii array<double>", drop=["points"]
    )


def _explode_points(df: DataFrame) -> DataFrame:
    other_cols = [name for name in df.columns if name not in ("points", "_found")]
    exploded = df.select(
        *other_cols,
        F.posexplode(F.arrays_zip("points", "_found")).alias("point_no", "_pair"),
    )
    return exploded.select(*other_cols, "point_no", "_pair.points.*", "_pair._found.*")
