"""Plate-level defect detection across tile boundaries and layers.

Sites within a layer are clustered by :mod:`layerwatch.operators.sites`, which receives ``patch_side``. Clusters are
connected across layers by :mod:`layerwatch.operators.components`. This keeps a dense layer or a tall print from
being processed by a single task.
"""

import math
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwatch.operators.components import (
    extract_layer,
    find_layered_components,
    node,
    extract_node_number,
)
from layerwatch.operators.sequences import compute_extent
from layerwatch.operators.sites import (
    PATCH_SIDE,
    PLATE_KEY,
    cluster_sites,
    replicate_to_grid_cells,
)
from layerwatch.settings import Detection
from layerwatch.sources.storage import materialise

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def find_layer_clusters(
    sites: DataFrame, settings: Detection, patch_side: int = PATCH_SIDE
) -> DataFrame:
    """Return the density clusters per print and layer, with centroid, coordinate sums, ``points`` and ``tiles``."""
    clustered_sites = cluster_sites(sites, settings, patch_side)
    tile_totals = clustered_sites.groupBy(*PLATE_KEY, "cluster_no", "tile_id").agg(
        *_site_aggregates()
    )
    return tile_totals.groupBy(*PLATE_KEY, "cluster_no").agg(
        *_centroid_columns(),
        F.sum("points").cast("int").alias("points"),
        F.count("*").cast("int").alias("tiles"),
        F.sum("sum_x").alias("sum_x"),
        F.sum("sum_y").alias("sum_y"),
    )


def find_defect_volumes(
    sites: DataFrame, settings: Detection, patch_side: int = PATCH_SIDE
) -> DataFrame:
    """Find connected components of at least ``min_points`` sites, within a layer or across adjacent layers.

    Sites in the same or adjacent layers are connected if their plate distance is within the radius, so each pair of
    adjacent layers is clustered as one 2D image. Every site belongs to two pairs and therefore defines an edge
    between a cluster of one pair and a cluster of the other.
    """
    upper_layer = F.col("layer").cast("long") + F.col("depth")
    layer_pairs = sites.withColumn(
        "depth", F.explode(F.array(F.lit(0), F.lit(1)))
    ).withColumn("layer", upper_layer)
    pair_clusters = cluster_sites(
        layer_pairs.drop("tile_id"), replace(settings, min_points=1), patch_side
    )

    node_id = node(F.col("layer"), F.col("cluster_no"))
    source_layer = (F.col("layer") - F.col("depth")).cast("int")
    edges = materialise(
        pair_clusters.groupBy("print_id", source_layer.alias("own_layer"), "x", "y")
        .agg(F.max(node_id).alias("node"), F.min(node_id).alias("other"))
        .groupBy("print_id", F.col("own_layer").alias("layer"), "node", "other")
        .agg(F.min(F.struct("x", "y")).alias("first"), *_site_aggregates())
    )
    return (
        edges.join(
            find_layered_components(edges, compute_extent(edges, "layer") + 1),
            ["print_id", "node"],
        )
        .groupBy("print_id", "root")
        .agg(
            F.expr(
                "min(struct(layer AS first_layer, first.x AS first_x, first.y AS first_y))"
            ).alias("first"),
            F.max("layer").alias("last_layer"),
            F.sum("points").alias("points"),
            *_centroid_columns(),
        )
        .filter(F.col("points") >= settings.min_points)
        .select("print_id", "first.*", "last_layer", "points", "x", "y")
    )


def track_clusters(
    sites: DataFrame, settings: Detection, patch_side: int = PATCH_SIDE
) -> DataFrame:
    """Return each layer cluster with its parent and its origin (root ancestor).

    The parent is the nearest cluster within the radius in the layer below. All ancestors are in lower layers, so
    the origin is the minimum node of the cluster's connected component.
    """
    clusters = materialise(
        find_layer_clusters(sites, settings, patch_side).drop("tiles")
    )
    with_parents = materialise(
        clusters.join(
            _find_parent_clusters(clusters, settings.radius),
            [*PLATE_KEY, "cluster_no"],
            "left",
        ).withColumns(
            {
                "node": node(F.col("layer"), F.col("cluster_no")),
                "other": node(F.col("layer").cast("long") - 1, F.col("parent_no")),
            }
        )
    )
    roots = find_layered_components(
        with_parents.filter(F.col("other").isNotNull()),
        compute_extent(clusters, "layer"),
    )
    origin = F.coalesce("root", "node")
    return with_parents.join(roots, ["print_id", "node"], "left").select(
        *PLATE_KEY,
        "cluster_no",
        "x",
        "y",
        "points",
        "parent_no",
        extract_layer(origin).cast("int").alias("origin_layer"),
        extract_node_number(origin).cast("int").alias("origin_no"),
    )


def _site_aggregates() -> list[Column]:
    return [
        F.count("*").alias("points"),
        F.sum("x").alias("sum_x"),
        F.sum("y").alias("sum_y"),
    ]


def _centroid_columns() -> list[Column]:
    """Return aggregate expressions that compute the centroid from partial coordinate sums and point counts."""
    return [(F.sum(f"sum_{axis}") / F.sum("points")).alias(axis) for axis in "xy"]


def _find_parent_clusters(clusters: DataFrame, radius: float) -> DataFrame:
    """Return ``parent_no`` for each cluster that has a parent, joining candidates on radius-sized grid cells."""
    cell_size = math.ceil(radius)
    parent_candidates = replicate_to_grid_cells(
        clusters, cell_size, reach=radius + 1
    ).select(
        "print_id",
        (F.col("layer").cast("long") + 1).alias("layer"),
        "cell_x",
        "cell_y",
        F.struct("cluster_no", "points", "sum_x", "sum_y").alias("parent"),
    )

    # Centroids are rational, so scaling by both cluster sizes makes the squared distance an exact integer.
    size = F.col("points").cast("long")
    parent_size = F.col("parent.points").cast("long")
    dx, dy = (
        (F.col(sum_col) * parent_size - F.col(f"parent.{sum_col}") * size)
        for sum_col in ("sum_x", "sum_y")
    )
    scale = (size * parent_size).cast(_EXACT_DECIMAL_TYPE)
    radius_squared = Fraction(str(radius)) ** 2
    return (
        replicate_to_grid_cells(clusters, cell_size)
        .join(parent_candidates.hint("merge"), [*PLATE_KEY, "cell_x", "cell_y"])
        .withColumn(
            "squared",
            dx.cast(_EXACT_DECIMAL_TYPE) * dx + dy.cast(_EXACT_DECIMAL_TYPE) * dy,
        )
        .filter(
            F.col("squared") * radius_squared.denominator
            <= scale * scale * radius_squared.numerator
        )
        .groupBy(*PLATE_KEY, "cluster_no")
        .agg(
            F.min(
                F.struct(
                    *_fraction_sort_key(F.col("squared"), parent_size * parent_size),
                    "parent.cluster_no",
                )
            ).alias("best")
        )
        .select(*PLATE_KEY, "cluster_no", F.col("best.cluster_no").alias("parent_no"))
    )


def _fraction_sort_key(numerator: Column, denominator: Column) -> list[Column]:
    """Return a fraction's integer part and 36 decimals as a sort key, exact for denominators below 10^18."""
    digit_groups = []
    for _ in range(3):
        digit_groups.append(
            F.call_function("div", numerator, denominator.cast(_EXACT_DECIMAL_TYPE))
        )
        numerator = (numerator % denominator) * 10**18
    return digit_groups
