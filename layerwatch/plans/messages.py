"""Batch jobs for decoding, validating and exporting binary feed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.operators.frames import FRAME_KEY, frames
from layerwatch.operators.messages import (
    decode_envelopes,
    decode_tiles,
    encode_tiles,
    mask_images,
    unencodable_reason,
)
from layerwatch.settings import Detection
from layerwatch.sinks.snapshots import publish
from layerwatch.sources.storage import new_scratch_path
from layerwatch.sources.tables import read_table


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into five typed fields. Malformed envelopes yield nulls and ``decoded`` set to false."""
    envelopes = decode_envelopes(
        read_table(spark, data_dir, "raw_messages").select("message_id", "payload")
    )
    is_decoded = F.col("tif").isNotNull().alias("decoded")
    return envelopes.select(
        "message_id", is_decoded, "print_id", "batch_id", "tile_id", "layer", "tif"
    )


def write_dead_letters(messages: DataFrame, output: str) -> DataFrame:
    """Publish invalid messages with their raw payload and failure ``reason`` to help debug producers."""
    dead_letters = (
        decode_tiles(messages)
        .filter(F.col("fault").isNotNull())
        .withColumnRenamed("fault", "reason")
    )
    payload_bytes = F.coalesce(F.length("payload"), F.lit(0)).alias("payload_bytes")
    return publish(
        dead_letters.select(
            "message_id", "sent_at", "reason", payload_bytes, "print_id", "payload"
        ),
        output,
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored feed's dead letters to a scratch path and return them without payloads."""
    messages = read_table(spark, data_dir, "raw_messages")
    return write_dead_letters(messages, new_scratch_path(spark, "dead-letters")).drop(
        "payload"
    )


def write_masked_images(
    messages: DataFrame, output: str, settings: Detection = Detection()
) -> DataFrame:
    """Publish each message's image as a TIFF with powder and saturated pixels set to 0."""
    return publish(
        mask_images(messages.select("message_id", "payload"), settings), output
    )


def masked_tiff_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored feed's masked images to a scratch path and return them."""
    return write_masked_images(
        read_table(spark, data_dir, "raw_messages"),
        new_scratch_path(spark, "masked-images"),
    )


def write_archive_messages(tiles: DataFrame, output: str) -> DataFrame:
    """Publish archived frames as feed ``messages`` so past prints can be replayed through the streaming detectors.

    Frames whose IDs or pixel values overflow the message format are written to ``quarantine`` with the reason.
    """
    validated = frames(tiles, reason=unencodable_reason())
    publish(validated.filter(F.col("reason").isNotNull()), f"{output}/quarantine")
    encoded = encode_tiles(validated.filter(F.col("reason").isNull()))
    messages = encoded.withColumnsRenamed(
        {"arrival_id": "message_id", "captured_at": "sent_at"}
    )
    return publish(
        messages.select("message_id", "sent_at", *FRAME_KEY, "payload"),
        f"{output}/messages",
    )


def archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the stored archive as feed messages, write them to a scratch path and return them."""
    return write_archive_messages(
        read_table(spark, data_dir, "tile_batches"), new_scratch_path(spark, "messages")
    )
