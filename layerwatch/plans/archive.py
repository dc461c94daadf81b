"""Tile archive maintenance: validation, masking, conversion between rasters and pixels, upserts and sharding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.functions import rasters
from layerwatch.operators.frames import (
    FRAME_KEY,
    TILE_KEY,
    frames,
    intact,
    join_arrival_details,
)
from layerwatch.operators.mosaics import build_plate_images
from layerwatch.operators.partitioning import split_by_range
from layerwatch.operators.pixels import explode_pixels, rasters_from_pixels
from layerwatch.operators.sequences import with_window_aggregates
from layerwatch.settings import LOW_SATURATION_LIMIT, Detection
from layerwatch.sinks.keyed_table import KeyedTable
from layerwatch.sinks.snapshots import publish
from layerwatch.sources.storage import materialise, new_scratch_path
from layerwatch.sources.tables import SCHEMAS, read_table


def classify_tile_arrivals(tiles: DataFrame) -> DataFrame:
    """Return each arrival's ``copies``, its ``status`` and, if it is valid, its frame's ``first_arrival_id``.

    Invalid rows are ``missing_id``, ``bad_size`` or ``bad_raster``. A frame's first valid arrival is ``ok``; a later
    one is ``resent`` if it has the same image, compared by a 96-bit fingerprint, and ``retaken`` otherwise.
    """
    fingerprint = F.struct(
        "height",
        "width",
        F.xxhash64("raster").alias("high"),
        F.hash("raster").alias("low"),
    )
    metadata_df = tiles.select(
        "arrival_id",
        *FRAME_KEY,
        rasters.validation_error().alias("status"),
        fingerprint.alias("image"),
    )
    arrivals = materialise(
        metadata_df.groupBy(*metadata_df.columns).agg(
            F.count("*").cast("int").alias("copies")
        )
    )

    first_arrival_agg = {"first": (F.min, F.struct("arrival_id", "image"))}
    valid_df = with_window_aggregates(
        arrivals.filter(F.col("status").isNull()),
        FRAME_KEY,
        ["arrival_id"],
        overall=first_arrival_agg,
    ).select(
        "arrival_id",
        "copies",
        F.when(F.col("arrival_id") == F.col("first.arrival_id"), "ok")
        .when(F.col("image") == F.col("first.image"), "resent")
        .otherwise("retaken")
        .alias("status"),
        F.col("first.arrival_id").alias("first_arrival_id"),
    )
    invalid_df = arrivals.filter(F.col("status").isNotNull()).select(
        "arrival_id", "copies", "status"
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def write_validated_tiles(tiles: DataFrame, output: str) -> DataFrame:
    """Write each arrival once with its status: ``ok`` rows to ``shelf=clean``, the rest to ``shelf=quarantine``."""
    partition_value = F.when(F.col("status") == "ok", "clean").otherwise("quarantine")
    classified_df = join_arrival_details(tiles, classify_tile_arrivals(tiles))
    return publish(
        classified_df.withColumn("shelf", partition_value), output, ["shelf"]
    )


def validate_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into clean and quarantine partitions and return the status of each arrival."""
    written_df = write_validated_tiles(
        read_table(spark, data_dir, "tile_batches"),
        new_scratch_path(spark, "validated"),
    )
    return written_df.select("arrival_id", "copies", "status", "first_arrival_id")


def saturated_counts(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Count each arrival's saturated pixels (at both thresholds) and powder pixels; null if it is unreadable."""
    raster, hot_pixels = F.col("raster"), F.col("hot")
    pixels_by_metric = {
        "saturated": rasters.values_above(hot_pixels, settings.saturation_limit),
        f"saturated_{LOW_SATURATION_LIMIT}": rasters.values_above(
            hot_pixels, LOW_SATURATION_LIMIT
        ),
        "empty_pixels": rasters.values_below(raster, settings.empty_limit),
    }
    lower_limit = min(settings.saturation_limit, LOW_SATURATION_LIMIT)
    return (
        read_table(spark, data_dir, "tile_batches")
        .withColumns(
            {
                "readable": rasters.has_valid_raster(),
                "hot": rasters.values_above(raster, lower_limit),
            }
        )
        .withColumns(
            {
                name: F.when(F.col("readable"), F.array_size(values))
                for name, values in pixels_by_metric.items()
            }
        )
        .select(
            "arrival_id",
            "print_id",
            "batch_id",
            "tile_id",
            "layer",
            "readable",
            *pixels_by_metric,
        )
        .distinct()
    )


def mask_rasters(
    spark: SparkSession, data_dir: str, settings: Detection = Detection()
) -> DataFrame:
    """Return every frame with its powder and saturated pixels set to 0."""
    masked_raster = F.transform(
        "raster", lambda value: rasters.mask_non_melt(value, settings)
    )
    return (
        frames(read_table(spark, data_dir, "tile_batches"))
        .withColumns(
            {
                "saturated_count": rasters.count_saturated(settings),
                "raster": masked_raster,
            }
        )
        .withColumn("kept_pixels", F.array_size(F.array_remove("raster", 0)))
        .select(
            *FRAME_KEY,
            "batch_id",
            "height",
            "width",
            "saturated_count",
            "kept_pixels",
            "raster",
        )
    )


def tile_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the frames into a long-format table with one row per pixel."""
    return explode_pixels(
        frames(read_table(spark, data_dir, "tile_batches")), *FRAME_KEY, "batch_id"
    )


def assemble_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble pixel readings into rasters over their bounding box, with null for missing readings."""
    return rasters_from_pixels(read_table(spark, data_dir, "pixel_readings"))


def stitch_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch the frames of each print and layer into one plate image."""
    return build_plate_images(
        read_table(spark, data_dir, "tile_batches"),
        read_table(spark, data_dir, "tile_layout"),
    )


class TileStore:
    """Stores the latest valid capture per print, tile and layer, with invalid rows in a separate table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = SCHEMAS["tile_batches"]
        version_columns = ["captured_at", "arrival_id"]
        self.current = KeyedTable(
            spark,
            f"{path}/current",
            f"{schema}, raster_sum bigint",
            FRAME_KEY,
            version_columns,
        )
        self.damaged = KeyedTable(
            spark, f"{path}/damaged", schema, ["arrival_id"], ["captured_at"]
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of archive rows. Merging is idempotent, and batches may arrive in any order."""
        raster_sum = F.aggregate(
            "raster", F.lit(0).cast("long"), lambda acc, value: acc + value
        )
        self.current.merge(intact(batch_df).withColumn("raster_sum", raster_sum))
        self.damaged.merge(
            batch_df.filter(~(rasters.has_ids() & rasters.has_valid_raster()))
        )

    def compact(self) -> None:
        """Compact the batches merged so far to make reads cheaper."""
        self.current.compact()
        self.damaged.compact()


def tile_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive into a :class:`TileStore` in batches and return its latest captures."""
    store = TileStore(spark, new_scratch_path(spark, "tile-store"))
    for batch_df in split_by_range(
        read_table(spark, data_dir, "tile_batches"), "arrival_id"
    ):
        store.merge(batch_df)
    return store.current.read().select(
        *FRAME_KEY,
        "arrival_id",
        "batch_id",
        "captured_at",
        "height",
        "width",
        "raster_sum",
    )


def write_shards(tiles: DataFrame, output: str, shards: int = 8) -> DataFrame:
    """Write the frames partitioned by ``slot``, keeping each tile's history in one shard, and return per-shard counts.

    Every task writes to every shard, so the number of shards does not limit parallelism.
    """
    sharded_df = frames(tiles).withColumn(
        "slot", F.pmod("tile_id", F.lit(shards)).cast("int")
    )
    tile_stats = (
        publish(sharded_df, output, ["slot"])
        .groupBy("slot", *TILE_KEY)
        .agg(F.count("*").alias("frames"), F.sum(rasters.area()).alias("pixels"))
    )
    shard_stats = tile_stats.groupBy("slot").agg(
        F.sum("frames").alias("frames"),
        F.count("*").alias("tile_histories"),
        F.sum("pixels").alias("pixels"),
    )
    all_shards = tiles.sparkSession.range(shards, numPartitions=1).select(
        F.col("id").cast("int").alias("slot")
    )
    return all_shards.join(shard_stats, "slot", "left").fillna(0)


def shard_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into eight shards by ``tile_id``."""
    return write_shards(
        read_table(spark, data_dir, "tile_batches"), new_scratch_path(spark, "shards")
    )
