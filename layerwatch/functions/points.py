"""Expressions on arrays of outlier points, each a struct of ``x``, ``y`` and ``deviation``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from layerwatch.functions.numbers import is_finite
from layerwatch.settings import RANKED_POINTS

# Sentinels that fill every field of an empty rank (PADDING) and of every rank of an invalid list (RANK_FAILURE).
PADDING = -1
RANK_FAILURE = -2

# Sentinel that fills every field of the single centroid emitted for an invalid list.
CLUSTER_FAILURE = -1


def is_valid_point_list(points: Column) -> Column:
    """Check that a list is non-null and every point has coordinates and a finite deviation; never null."""
    all_valid = F.forall(
        points,
        lambda p: p["x"].isNotNull() & p["y"].isNotNull() & is_finite(p["deviation"]),
    )
    return F.coalesce(all_valid, F.lit(False))


def top_points_by_deviation(points: Column) -> Column:
    """Return up to five points in descending order of deviation; ties keep their input order."""
    sort_keys = F.transform(
        points,
        lambda p, index: F.struct((-p["deviation"]).alias("key"), index.alias("place")),
    )
    return F.transform(
        F.slice(F.sort_array(sort_keys), 1, RANKED_POINTS),
        lambda entry: F.get(points, entry["place"]),
    )


def build_padded_ranking(points: Column) -> Column:
    """Return the top points padded to exactly five entries, or five failure sentinels for an invalid list."""

    def sentinel_points(value: int) -> Column:
        sentinel = F.lit(value)
        point = F.struct(
            sentinel.alias("x"),
            sentinel.alias("y"),
            sentinel.cast("float").alias("deviation"),
        )
        return F.array_repeat(point, RANKED_POINTS)

    padded = F.slice(
        F.concat(top_points_by_deviation(points), sentinel_points(PADDING)),
        1,
        RANKED_POINTS,
    )
    return F.when(is_valid_point_list(points), padded).otherwise(
        sentinel_points(RANK_FAILURE)
    )


def rank_columns(ranked: Column) -> list[Column]:
    """Flatten a ranking into the columns ``p1_x, p1_y, dp1`` to ``p5_x, p5_y, dp5``."""
    return [
        ranked[rank - 1][field].alias(name)
        for rank in range(1, RANKED_POINTS + 1)
        for field, name in (
            ("x", f"p{rank}_x"),
            ("y", f"p{rank}_y"),
            ("deviation", f"dp{rank}"),
        )
    ]


def failure_centroids() -> Column:
    """Return the sentinel centroid list that tells consumers the points could not be clustered."""
    sentinel = F.lit(CLUSTER_FAILURE)
    return F.array(
        F.struct(
            sentinel.cast("double").alias("x"),
            sentinel.cast("double").alias("y"),
            sentinel.alias("count"),
        )
    )
