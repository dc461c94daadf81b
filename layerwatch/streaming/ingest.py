"""Ingest the binary feed into a table of decoded tiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.operators.messages import decode_tiles
from layerwatch.streaming.job import StreamJob, replay_tables

_LANDED_OUTPUT = "landed"


def ingest_tiles(job: StreamJob, messages: DataFrame) -> None:
    """Decode each message and write it to ``shelf=tiles``, or to ``shelf=quarantine`` if it is invalid.

    Both are partitions of one table, so a micro-batch commits to them atomically.
    """
    decoded = decode_tiles(messages, "raster").withColumnRenamed("fault", "reason")
    target_partition = F.when(F.col("reason").isNull(), "tiles").otherwise("quarantine")
    job.write_table(
        _LANDED_OUTPUT, decoded.withColumn("shelf", target_partition), ["shelf"]
    )


def read_landed_tiles(job: StreamJob) -> DataFrame:
    """Read the tiles decoded so far, with their unmasked rasters."""
    columns = [
        "message_id",
        "sent_at",
        "print_id",
        "batch_id",
        "tile_id",
        "layer",
        "height",
        "width",
        "raster",
    ]
    return job.read(_LANDED_OUTPUT).filter(F.col("shelf") == "tiles").select(*columns)


def read_quarantined_messages(job: StreamJob) -> DataFrame:
    """Read the messages quarantined so far, with their raw payload and rejection reason."""
    return (
        job.read(_LANDED_OUTPUT)
        .filter(F.col("shelf") == "quarantine")
        .select("message_id", "sent_at", "reason", "payload")
    )


def ingest_tiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :func:`ingest_tiles`."""
    return read_landed_tiles(
        replay_tables(ingest_tiles, spark, data_dir, "raw_messages")
    )
