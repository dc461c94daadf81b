"""Cluster tile images with k-means into thermal regimes, ranging from loose powder to overheated melt."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.kernels.pixels import count_saturated
from layerwatch.operators.frames import FRAME_KEY, compute_frame_metric
from layerwatch.settings import Detection
from layerwatch.sources.storage import materialise
from layerwatch.sources.tables import read_table

FEATURES = ("empty_share", "saturated_share", "level", "spread")

_FULL_SCALE = 65535


def compute_thermal_features(
    tiles: DataFrame, settings: Detection = Detection()
) -> DataFrame:
    """Compute each frame's powder and saturated pixel fractions, and its mean and standard deviation scaled to 0-1."""

    def extract_features(raster: np.ndarray) -> tuple[float, ...]:
        empty_count = np.count_nonzero(raster < settings.empty_limit)
        saturated_count = count_saturated(raster, settings)
        return (
            empty_count / len(raster),
            saturated_count / len(raster),
            raster.mean() / _FULL_SCALE,
            raster.std() / _FULL_SCALE,
        )

    features_ddl = f"features struct<{','.join(f'{name}:double' for name in FEATURES)}>"
    return compute_frame_metric(tiles, extract_features, features_ddl).select(
        *FRAME_KEY, "features.*"
    )


def with_regimes(
    frames: DataFrame, num_regimes: int = 4, num_restarts: int = 6
) -> DataFrame:
    """Add ``regime``, the cluster index numbered from 0 in ascending order of mean ``level``.

    K-means can converge to a poor local optimum, so several seeds run in parallel and the lowest-cost model is kept.
    """
    frames = materialise(frames)
    if frames.isEmpty():
        return frames.withColumn("regime", F.lit(0))
    vectors = frames.withColumn("features", array_to_vector(F.array(*FEATURES)))

    @inheritable_thread_target(frames.sparkSession)
    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_regimes, seed=seed, initSteps=3, maxIter=50).fit(vectors)

    with ThreadPoolExecutor(num_restarts) as pool:
        model = min(
            pool.map(fit_kmeans, range(num_restarts)),
            key=lambda candidate: candidate.summary.trainingCost,
        )
    predictions = model.transform(vectors)
    clusters = (
        predictions.groupBy("prediction").agg(F.avg("level").alias("level")).collect()
    )
    ids_by_level = [
        cluster.prediction
        for cluster in sorted(clusters, key=lambda cluster: cluster.level)
    ]
    regime = F.array_position(F.lit(ids_by_level), F.col("prediction")).cast("int") - 1
    return predictions.select(*frames.columns, regime.alias("regime"))


def thermal_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's frames with their thermal features and regime."""
    return with_regimes(
        compute_thermal_features(read_table(spark, data_dir, "tile_batches"))
    )
