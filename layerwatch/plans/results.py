"""Storage, lookup and cross-run comparison of results posted to the evaluation server."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.functions.numbers import MICROS_PER_MINUTE, floor_div
from layerwatch.operators.answers import RESULT_KEY, is_valid_post
from layerwatch.operators.messages import with_payload
from layerwatch.operators.partitioning import split_by_range
from layerwatch.operators.sequences import first_per_key, with_window_aggregates
from layerwatch.settings import DEFECT_QUERY
from layerwatch.sinks.keyed_table import KeyedTable
from layerwatch.sources.storage import materialise, new_scratch_path
from layerwatch.sources.tables import SCHEMAS, read_table

RESPONSE_SCHEMA = "request_id bigint, bench_id string, query_no int, batch_id bigint, status int, post_id bigint, content binary"

FOUND, NOT_FOUND = 200, 404

_BATCHES_PER_BUCKET = 1024


class ResultStore:
    """Stores the current result per run, query and batch: the valid post with the highest ``post_id``.

    Every post is also logged in a receipts table, deduplicated by ``post_id``. Both tables are hash-partitioned by
    query, run and batch range, so a lookup reads one bucket and merging a few runs touches only a few buckets.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = SCHEMAS["result_posts"]
        bucket_cols = [
            F.col("query_no").cast("int"),
            F.col("bench_id"),
            floor_div(F.col("batch_id"), _BATCHES_PER_BUCKET),
        ]
        self._spark = spark
        self._answers = KeyedTable(
            spark, f"{path}/answers", schema, RESULT_KEY, ["post_id"], bucket_cols
        )
        receipt_schema = f"{schema}, valid boolean"
        self._receipts = KeyedTable(
            spark,
            f"{path}/receipts",
            receipt_schema,
            ["post_id"],
            ["post_id"],
            bucket_cols,
        )

    def merge(self, posts: DataFrame) -> None:
        """Upsert a load of posts. Loads may overlap, repeat or arrive out of order."""
        self._receipts.merge(posts.withColumn("valid", is_valid_post()))
        self._answers.merge(posts.filter(is_valid_post()))

    def fetch(self, query_no: int, bench_id: str, batch_id: int) -> bytes | None:
        """Return the current result for one key as a MessagePack map, or None if not found."""
        key_values = {
            "query_no": F.lit(query_no),
            "bench_id": F.lit(bench_id),
            "batch_id": F.lit(batch_id),
        }
        request = (
            self._spark.range(1, numPartitions=1)
            .toDF("request_id")
            .withColumns(key_values)
        )
        return self.respond(request).first().content

    def respond(self, requests: DataFrame) -> DataFrame:
        """Return a ``status`` for each request, plus the current result's ``post_id`` and ``content`` if found."""
        key_cols = list(RESULT_KEY)
        matched = self._answers.read(near=requests).join(
            requests.select(key_cols).distinct(), key_cols, "semi"
        )
        result_struct = F.struct("batch_id", F.col("query_no").alias("query"), "body.*")
        encoded = with_payload(
            matched.select(*key_cols, "post_id", "body"), result_struct
        ).drop("body")
        status = (
            F.when(F.col("post_id").isNull(), NOT_FOUND)
            .otherwise(FOUND)
            .alias("status")
        )
        responses = requests.select("request_id", *key_cols).join(
            encoded, key_cols, "left"
        )
        return responses.select(
            "request_id",
            *key_cols,
            status,
            "post_id",
            F.col("payload").alias("content"),
        )

    def as_of(self, requests: DataFrame) -> DataFrame:
        """Run :func:`lookup_results_as_of` on the receipts, reading only the buckets for the requested keys."""
        return lookup_results_as_of(requests, self._receipts.changes(near=requests))

    def current(self) -> DataFrame:
        """Return the current result and the number of valid posts for each key."""
        version_counts = (
            self._receipts.changes()
            .filter("valid")
            .groupBy(*RESULT_KEY)
            .agg(F.count("*").alias("versions"))
        )
        results = self._answers.read().join(version_counts, list(RESULT_KEY))
        return results.select(
            *RESULT_KEY, "post_id", "received_at", "body.*", "versions"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected posts unmodified."""
        return self._receipts.changes().filter("NOT valid").drop("valid")

    def compact(self) -> None:
        """Compact both tables to reduce read cost."""
        self._answers.compact()
        self._receipts.compact()


def build_result_store(
    spark: SparkSession, data_dir: str, loads: int = 2
) -> ResultStore:
    """Create a store in the shared scratch directory and incrementally upsert the stored posts into it."""
    store = ResultStore(spark, new_scratch_path(spark, "result-store"))
    for load in split_by_range(
        read_table(spark, data_dir, "result_posts"), "post_id", loads
    ):
        store.merge(load)
    return store


def result_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the posts into a :class:`ResultStore` and return its current results."""
    return build_result_store(spark, data_dir).current()


def lookup_results_as_of(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """As-of join each request to the latest valid post received at or before it, dropping unmatched requests.

    Requests and posts are unioned into one timeline per result key to avoid a many-to-many range join.
    """
    key_cols = list(RESULT_KEY)
    valid_posts = posts.filter(is_valid_post() & F.col("received_at").isNotNull())
    request_times = requests.select(
        "request_id", *key_cols, F.unix_micros("requested_at").alias("instant")
    )
    timeline = materialise(
        valid_posts.select(
            *key_cols, F.unix_micros("received_at").alias("instant"), "post_id"
        )
        .unionByName(request_times, allowMissingColumns=True)
        .groupBy(*key_cols, "instant")
        .agg(F.max("post_id").alias("post_id"), F.count("request_id").alias("requests"))
    )
    previous_post_agg = {
        "earlier": (
            F.max,
            F.when(F.col("post_id").isNotNull(), F.struct("instant", "post_id")),
        )
    }
    latest_post_ids = (
        with_window_aggregates(
            timeline,
            key_cols,
            ["instant"],
            before=previous_post_agg,
            span=MICROS_PER_MINUTE,
        )
        .filter(F.col("requests") > 0)
        .select(
            *key_cols,
            "instant",
            F.coalesce("post_id", "earlier.post_id").alias("post_id"),
        )
    )
    matched = request_times.join(latest_post_ids, [*key_cols, "instant"]).join(
        valid_posts.select("post_id", "body"), "post_id"
    )
    return matched.select("request_id", *key_cols, "post_id", "body.*")


def result_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time lookup against the result store for each logged request."""
    return build_result_store(spark, data_dir, loads=1).as_of(
        read_table(spark, data_dir, "result_requests")
    )


def result_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether runs posted the same result for the same print and batch, ignoring centroid order."""
    posts = read_table(spark, data_dir, "result_posts").filter(
        (F.col("query_no") == DEFECT_QUERY) & is_valid_post()
    )
    return (
        first_per_key(posts, ["bench_id", "batch_id"], F.desc("post_id"))
        .select("batch_id", "body.*")
        .groupBy("print_id", "batch_id")
        .agg(
            F.count("*").alias("runs"),
            F.min("saturated").alias("min_saturated"),
            F.max("saturated").alias("max_saturated"),
            F.count_distinct(F.sort_array("centroids")).alias("centroid_variants"),
        )
        .filter(F.col("runs") > 1)
        .withColumn(
            "consistent",
            F.expr("centroid_variants = 1 AND min_saturated = max_saturated"),
        )
    )
