"""Streaming sources: a watched directory, a Kafka topic, or a replay of a stored table."""

import math
import uuid
from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerwatch.session import SMALL_ARROW_BATCH_CONF, session_defaults
from layerwatch.settings import TILE_BYTES
from layerwatch.sources.storage import Location, SharedFolder

BATCH_BYTES_PER_CORE = 128 * 2**20

RECORD_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, value binary"
)


def batch_bytes(spark: SparkSession) -> int:
    """Return the target micro-batch size in bytes. Not a rate limit: with a backlog, batches run back to back."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def range_count(spark: SparkSession, *paths: str) -> int:
    """Return how many micro-batches to split stored tables into; at least two, so that state always carries over."""
    return 1 + math.ceil(
        sum(Location(spark, path).size() for path in paths) / batch_bytes(spark)
    )


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in a directory, in micro-batches of up to ``max_bytes``."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes or batch_bytes(spark)
    )
    return reader.parquet(folder)


def read_inbox_stream(
    spark: SparkSession, feed_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream the rows delivered by a :class:`Feed` in any process. A delivery is never split across micro-batches."""
    inbox_dir = f"{feed_dir}/inbox"
    Location(spark, inbox_dir).make_folder()
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox_dir)
    )


def read_kafka_stream(
    spark: SparkSession, servers: str, topic: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream tile messages from a Kafka topic's earliest offsets. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": math.ceil(
            (max_bytes or batch_bytes(spark)) / TILE_BYTES
        ),
        # Parallelise decoding across all cores even if the topic has a single partition.
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    return records_to_messages(
        spark.readStream.format("kafka").options(**options).load()
    )


def records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to feed messages, using the offset within each ``partition`` as ``message_id``.

    Kafka guarantees ordering only within a partition, so producers must key their records by tile.
    """
    selected_df = records_df.select("offset", "timestamp", "value", "partition")
    return selected_df.toDF("message_id", "sent_at", "payload", "partition")


def with_partition(df: DataFrame) -> DataFrame:
    """Ensure messages have a ``partition`` column, defaulting to 0 for non-Kafka feeds."""
    return df if "partition" in df.columns else df.withColumn("partition", F.lit(0))


class Feed:
    """Stages rows in a directory and delivers them to a running stream in bursts.

    A single Spark job writes one partition directory per burst. Each delivery is published with one rename, regardless
    of the number of files, so the stream sees complete bursts in order without relying on modification times. Progress
    is tracked entirely by the directory layout, so if ``folder`` already contains a feed, that feed is resumed.

    Args:
        transform: Optional transformation applied to the delivered rows to produce the output stream.
    """

    def __init__(
        self,
        rows: DataFrame,
        burst: str,
        folder: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = folder
        self._unpack = transform
        self._location = Location(self._spark, folder)
        if not self._location.holds("staged"):
            temp_dir = f"staging-{uuid.uuid4().hex}"
            deliveries_df = rows.withColumn("delivery", F.col(burst)).hint(
                "rebalance", "delivery"
            )
            with session_defaults(self._spark, SMALL_ARROW_BATCH_CONF):
                deliveries_df.write.partitionBy("delivery").parquet(
                    f"{folder}/{temp_dir}"
                )
            self._location.write(f"{temp_dir}/_schema", self._schema.json())
            self._location.move(temp_dir, "staged")
        self._bursts = deque(
            sorted(
                int(name.split("=")[1])
                for name in self._location.names("staged/delivery=*")
            )
        )
        Location(self._spark, f"{folder}/inbox").make_folder()
        for interrupted_delivery in self._location.names("parcel-*"):
            self._location.move(interrupted_delivery, f"inbox/{interrupted_delivery}")

    @classmethod
    def resume(
        cls,
        spark: SparkSession,
        folder: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "Feed | None":
        """Resume the feed staged in ``folder`` by this or another process, or return None if there is none."""
        if schema_json := SharedFolder(spark, folder).read_json("staged/_schema"):
            return cls(
                spark.createDataFrame([], StructType.fromJson(schema_json)),
                "",
                folder,
                transform,
            )
        return None

    @property
    def pending(self) -> int:
        """Number of bursts not yet delivered."""
        return len(self._bursts)

    def stream(self) -> DataFrame:
        """Return the delivered rows as a streaming DataFrame."""
        delivered_df = read_inbox_stream(self._spark, self._folder, self._schema)
        return self._unpack(delivered_df) if self._unpack else delivered_df

    def deliver(self, max_bursts: int = 1) -> int:
        """Atomically deliver up to ``max_bursts`` bursts, stopping once a micro-batch is full, and return the count."""
        initial_pending = self.pending
        if not initial_pending:
            return 0
        delivery_dir = f"parcel-{self._bursts[0]:012d}-{uuid.uuid4().hex}"
        remaining_bytes = batch_bytes(self._spark)
        Location(self._spark, f"{self._folder}/{delivery_dir}").make_folder()
        while (
            self._bursts
            and initial_pending - self.pending < max_bursts
            and remaining_bytes > 0
        ):
            burst_id = self._bursts.popleft()
            remaining_bytes -= Location(
                self._spark, f"{self._folder}/staged/delivery={burst_id}"
            ).size()
            self._location.move(
                f"staged/delivery={burst_id}", f"{delivery_dir}/{burst_id}"
            )
        self._location.move(delivery_dir, f"inbox/{delivery_dir}")
        return initial_pending - self.pending
