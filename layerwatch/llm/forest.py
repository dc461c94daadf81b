"""A random forest trained with Spark ML and flattened into NumPy arrays so that tasks can score rows locally."""

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwatch.sources.storage import new_scratch_path


class RandomForest(NamedTuple):
    """Node arrays for all trees. A leaf has itself as both children and stores its fraction of positive examples."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    depth: int

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each feature row, averaged over all trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            go_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(go_left, self.low[nodes], self.high[nodes])
        return self.share[nodes].mean(axis=1)


def fit_forest(
    examples: DataFrame, num_trees: int = 40, max_depth: int = 10, seed: int = 7
) -> RandomForest:
    """Train a random forest on ``features``, an array of doubles, and the boolean ``label``."""
    spark = examples.sparkSession
    train_df = examples.select(
        array_to_vector("features").alias("features"), F.col("label").cast("double")
    )
    model = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    ).fit(train_df)

    # Saving the model is the only public way to access its nodes.
    model_path = new_scratch_path(spark, "forest")
    model.write().save(model_path)
    nodes = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes.sort(key=lambda node: (node.treeID, node.id))

    def unpack_node(index: int) -> tuple:
        node = nodes[index]
        root = index - node.id
        positive_rate = 1 - node.impurityStats[0] / max(sum(node.impurityStats), 1)
        if node.leftChild < 0:
            return 0, 0.0, index, index, positive_rate
        feature, (threshold,), _ = node.split
        return (
            feature,
            threshold,
            root + node.leftChild,
            root + node.rightChild,
            positive_rate,
        )

    roots = np.flatnonzero([node.id == 0 for node in nodes])
    return RandomForest(
        roots, *map(np.array, zip(*map(unpack_node, range(len(nodes))))), max_depth
    )
