"""Score tile images for porosity risk with a logistic regression trained on X-ray inspection labels.

Pores form where the melt was too cold to fuse or hot enough to boil, so the features count cold and hot pixels
relative to each image's mean melt temperature.
"""

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.kernels.pixels import count_saturated, is_melt
from layerwatch.operators.frames import FRAME_KEY, compute_frame_metric
from layerwatch.settings import Detection
from layerwatch.sinks.snapshots import VersionedOutput
from layerwatch.sources.storage import materialise, new_scratch_path
from layerwatch.sources.tables import read_table

FEATURES = (
    "saturated_pixels",
    "cold_pixels",
    "hot_pixels",
    "powder_share",
    "melt_level",
    "melt_spread",
)

TEST_EVERY = 4
"""Every fourth layer is held out for testing."""


def build_labelled_frames(
    tiles: DataFrame, inspections: DataFrame, settings: Detection = Detection()
) -> DataFrame:
    """Return each frame's ``features``, latest ``porous`` label and ``split`` (train, test or unlabelled)."""

    def extract_features(raster: np.ndarray) -> list[float]:
        melt = raster[is_melt(raster, settings)]
        melt_mean, melt_std = (melt.mean(), melt.std()) if len(melt) else (0.0, 0.0)
        cold_count, hot_count = (
            np.count_nonzero(sign * (melt - melt_mean) > settings.threshold)
            for sign in (-1, 1)
        )
        powder_share = np.count_nonzero(raster < settings.empty_limit) / len(raster)
        return [
            *np.log1p([count_saturated(raster, settings), cold_count, hot_count]),
            powder_share,
            melt_mean,
            melt_std,
        ]

    labelled_inspections = inspections.filter(F.col("porous").isNotNull())
    labels = labelled_inspections.groupBy(*FRAME_KEY).agg(
        F.max_by("porous", "inspection_id").alias("porous")
    )
    is_test = F.pmod("layer", F.lit(TEST_EVERY)) == TEST_EVERY - 1
    split = (
        F.when(F.col("porous").isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    frames = compute_frame_metric(
        tiles, extract_features, "features array<double>"
    ).join(labels, list(FRAME_KEY), "left")
    return frames.select(
        *FRAME_KEY,
        split.alias("split"),
        "porous",
        array_to_vector("features").alias("features")
    )


def train_porosity_model(frames: DataFrame, model_path: str) -> None:
    """Fit the model on the train split and save it as the latest version at ``model_path``."""
    spark = frames.sparkSession
    examples = frames.filter(F.col("split") == "train").select(
        "features", F.col("porous").cast("double").alias("label")
    )
    # One low-weight example per class keeps the fit well defined when there are no labels or only one class.
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(FEATURES)))
    prior = spark.range(2, numPartitions=1).select(
        zero_vector, F.col("id").cast("double"), F.lit(1e-6)
    )
    weighted = examples.withColumn("weight", F.lit(1.0)).union(prior)

    model = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4).fit(
        weighted
    )
    versions = VersionedOutput(spark, model_path)
    version_dir = versions.next_folder()
    model.save(version_dir)
    versions.commit(version_dir)


def score_frames(frames: DataFrame, model_path: str) -> DataFrame:
    """Add ``score``, the probability of porosity predicted by the latest model saved at ``model_path``."""
    model = LogisticRegressionModel.load(
        VersionedOutput(frames.sparkSession, model_path).current()
    )
    return model.transform(frames).select(
        *frames.columns, vector_to_array("probability")[1].alias("score")
    )


def porosity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the archive's inspected frames, and score every frame with the saved model."""
    tiles = read_table(spark, data_dir, "tile_batches")
    inspections = read_table(spark, data_dir, "tile_inspections")
    frames = materialise(build_labelled_frames(tiles, inspections))
    model_path = new_scratch_path(spark, "porosity-model")
    train_porosity_model(frames, model_path)
    return score_frames(frames, model_path).drop("features")
