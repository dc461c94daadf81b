"""Density clustering of sites, the reported pixels in build plate coordinates.

A plate is the set of sites of one print and layer. Each plate is split into overlapping patches that are clustered
in parallel and then merged, so a dense plate does not overload a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerwatch.functions.numbers import floor_div
from layerwatch.operators.clustering import explode_labelled_points
from layerwatch.operators.components import find_components_per_group
from layerwatch.operators.partitioning import broadcast_if_small
from layerwatch.settings import TILE_SIDE, Detection
from layerwatch.sources.storage import materialise

PLATE_KEY = ("print_id", "layer")

PATCH_SIDE = 256
"""Side length of a patch, in pixels."""


def explode_reported_points(point_lists: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per point with non-null coordinates; ``layer`` is the list's highest, or null if it has none."""
    points = point_lists.select(
        "print_id",
        F.array_max("layers").alias("layer"),
        "tile_id",
        *columns,
        F.inline("points"),
    )
    return points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def build_plate_sites(point_lists: DataFrame, layout: DataFrame) -> DataFrame:
    """Return the distinct sites per print and layer, with plate coordinates ``x`` and ``y`` and their ``tile_id``."""
    with_layout = point_lists.join(broadcast_if_small(layout), "tile_id")
    points = explode_reported_points(with_layout, "grid_row", "grid_col").filter(
        F.col("layer").isNotNull()
    )
    x = TILE_SIDE * F.col("grid_row") + F.col("x")
    y = TILE_SIDE * F.col("grid_col") + F.col("y")
    return points.groupBy(*PLATE_KEY, x.alias("x"), y.alias("y")).agg(
        F.min("tile_id").alias("tile_id")
    )


def cluster_sites(
    sites: DataFrame, settings: Detection, patch_side: int = PATCH_SIDE
) -> DataFrame:
    """Cluster each plate in row-major order and return the non-noise sites with their ``cluster_no``.

    The result does not depend on ``patch_side``.
    """
    site_key = [*PLATE_KEY, "x", "y"]
    packed_position = F.shiftleft(F.col("x").cast("long"), 32) + F.col("y")
    patch_key = [*PLATE_KEY, "cell_x", "cell_y"]
    # With two radii of overlap, a patch contains all neighbours of its own sites and all of their neighbours. Core
    # status is therefore exact for its own sites and their neighbours, and has no false positives further out.
    # A patch-local cluster is identified by the position of its first core point.
    local_cluster_id = F.min(F.when(F.col("is_core"), packed_position)).over(
        Window.partitionBy(*patch_key, "cluster_no")
    )
    labelled = _cluster_groups(
        replicate_to_grid_cells(sites, patch_side, 2 * settings.radius),
        patch_key,
        settings,
    )
    is_own = (F.col("cell_x") == _cell_index("x", patch_side)) & (
        F.col("cell_y") == _cell_index("y", patch_side)
    )
    labelled = materialise(
        labelled.select(
            *sites.columns,
            "is_core",
            is_own.alias("is_own"),
            local_cluster_id.alias("node"),
        )
    )

    # Merge local clusters that share a core point. Their minimum id is the merged cluster's first core point.
    cores = labelled.filter("is_own AND is_core")
    core_replicas = labelled.filter("is_core").select(
        *site_key, F.col("node").alias("other")
    )
    edges = (
        cores.join(core_replicas, site_key)
        .select(*PLATE_KEY, "node", "other")
        .distinct()
    )
    cluster_no = F.dense_rank().over(Window.partitionBy(*PLATE_KEY).orderBy("root")) - 1
    cluster_mapping = find_components_per_group(edges, PLATE_KEY).withColumn(
        "cluster_no", cluster_no
    )
    cores = materialise(
        cores.join(cluster_mapping, [*PLATE_KEY, "node"]).select(
            *sites.columns, "cluster_no"
        )
    )
    borders = labelled.filter("is_own AND NOT is_core").select(*sites.columns)
    return cores.unionByName(_assign_border_sites(borders, cores, settings.radius))


def replicate_to_grid_cells(
    df: DataFrame, cell_size: int, reach: float = 0
) -> DataFrame:
    """Replicate each row to every grid cell (``cell_x``, ``cell_y``) within ``reach`` of its ``x`` and ``y``."""
    for axis in "xy":
        first_cell, last_cell = (
            _cell_index(axis, cell_size, offset) for offset in (-reach, reach)
        )
        df = df.withColumn(
            f"cell_{axis}",
            F.explode(F.sequence(first_cell, last_cell)) if reach else first_cell,
        )
    return df


def _cell_index(axis: str, cell_size: int, offset: float = 0) -> Column:
    return floor_div(F.floor(F.col(axis) + float(offset)), cell_size)


def _cluster_groups(
    sites: DataFrame, keys: Sequence[str], settings: Detection
) -> DataFrame:
    """Cluster each group as one point list in row-major order and drop the noise points."""
    extra_columns = [name for name in sites.columns if name not in (*keys, "x", "y")]
    points = F.sort_array(F.collect_list(F.struct("x", "y", *extra_columns))).alias(
        "points"
    )
    # Partial aggregation would not shrink the collected lists, so shuffle the raw rows first.
    point_lists = sites.repartition(*keys).groupBy(*keys).agg(points)
    return explode_labelled_points(point_lists, settings).filter(
        F.col("cluster_no").isNotNull()
    )


def _assign_border_sites(
    borders: DataFrame, cores: DataFrame, radius: float
) -> DataFrame:
    """Assign each border site the lowest ``cluster_no`` among the few core points within the radius."""
    cell_size = math.ceil(radius)
    core = F.struct("x", "y", "cluster_no").alias("core")
    within_radius = (
        F.pow(F.col("x") - F.col("core.x"), 2) + F.pow(F.col("y") - F.col("core.y"), 2)
        <= radius * radius
    )
    cell_key = [*PLATE_KEY, "cell_x", "cell_y"]
    return (
        replicate_to_grid_cells(borders, cell_size, radius)
        .join(
            replicate_to_grid_cells(cores, cell_size)
            .select(*cell_key, core)
            .hint("merge"),
            cell_key,
        )
        .filter(within_radius)
        .groupBy(*borders.columns)
        .agg(F.min("core.cluster_no").alias("cluster_no"))
    )
