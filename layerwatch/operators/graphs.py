"""Connected components of arbitrary graphs, using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so Spark can partially aggregate and split the edges of high-degree nodes.
No step increases the edge count, and in practice the number of steps is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwatch.operators.partitioning import prepare_for_skewed_join
from layerwatch.sources.storage import materialise


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node id in its connected component.

    Edges connect ``node`` and ``other``. Root nodes are omitted from the result.
    """
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    edges = materialise(
        input_edges.select(*endpoints).filter(F.col("node") != F.col("other"))
    )
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), F.count("*").alias("degree"))
    )
    return not nodes.filter(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    ).count()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skewed_join(
        edges.groupBy("node").agg(F.min("other").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    return edges.join(min_neighbours, "other", "left").select(
        "node", F.coalesce("lowest", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("other")
    ).distinct()
