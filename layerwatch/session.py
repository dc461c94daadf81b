"""Spark session setup, tuned for tables that store a full image in each row."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Performance tuning only; none of these settings affects results.
RECOMMENDED_CONF = {
    # A row can hold a megabyte of pixels, so the default batch size of 4096 rows would not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Pixel data compresses well and is expensive to process, so even small files and shuffles are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Small Arrow batches let Python process one batch while the JVM prepares the next.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Above this row count, window functions switch to a spillable buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "256",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# For jobs triggered by the library itself. A task may chain several Python workers, each buffering a few batches.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def build_session(
    app_name: str = "layerwatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session and apply any recommended settings that are not already configured."""
    # Capturing the Python call site of every column operation doubles the time it takes to build a plan.
    builder = SparkSession.builder.appName(app_name).config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    _apply_conf_defaults(spark, RECOMMENDED_CONF)
    return spark


def set_active_session(spark: SparkSession) -> None:
    """Set the current thread's active session, the only one in which Spark looks up Python data sources."""
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that are already configured."""
    applied_keys = _apply_conf_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the given settings, restoring their previous values on exit."""
    previous_conf = {
        key: value
        for key in settings
        if (value := spark.conf.get(key, None)) is not None
    }
    for key in previous_conf:
        spark.conf.unset(key)
    try:
        with session_defaults(spark, settings):
            yield
    finally:
        _apply_conf_defaults(spark, previous_conf)


def _apply_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys
