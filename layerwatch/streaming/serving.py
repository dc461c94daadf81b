"""Serve a stream of requests from a result store.

A stream-static join would scan the entire store in every micro-batch. Instead, the stream only logs the requests, and
after each commit the new requests are joined with only the buckets they reference.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from layerwatch.plans.results import RESPONSE_SCHEMA, ResultStore, build_result_store
from layerwatch.sources.storage import Location
from layerwatch.streaming.job import StreamJob, replay_tables

REQUESTS, RESPONSES = "requests", "responses"

_RESPONSE_IN_PROGRESS = "_answering"


def serve_results(job: StreamJob, requests: DataFrame, store: ResultStore) -> None:
    """Write exactly one response per request to the job's ``responses`` table, using the store's state at that time."""
    job.write_log(REQUESTS, requests)
    request_log = job.folder(REQUESTS)
    responses_dir = Location(job.spark, f"{job.output}/{RESPONSES}")
    responses_dir.make_folder()

    def write_responses(first_batch: int, last_batch: int) -> None:
        if first_batch <= last_batch and not responses_dir.holds(
            name := f"{first_batch:010d}-{last_batch:010d}"
        ):
            staging_dir = f"_attempt-{uuid.uuid4().hex}"
            store.respond(
                job.read_batches(REQUESTS, first_batch, last_batch)
            ).write.parquet(f"{job.output}/{RESPONSES}/{staging_dir}")
            responses_dir.move(staging_dir, name)

    def process_new_requests() -> None:
        # Record the micro-batch range before processing it, so that crash recovery retries exactly the same range.
        first_batch, last_batch = request_log.read_json(_RESPONSE_IN_PROGRESS, (0, -1))
        write_responses(first_batch, last_batch)
        if (last_committed_batch := job.last_batch(REQUESTS)) > last_batch:
            request_log.write_json(
                _RESPONSE_IN_PROGRESS, (last_batch + 1, last_committed_batch)
            )
            write_responses(last_batch + 1, last_committed_batch)

    job.after_commit.append(process_new_requests)
    job.views[RESPONSES] = lambda: job.spark.read.schema(RESPONSE_SCHEMA).parquet(
        f"{job.output}/{RESPONSES}", recursiveFileLookup=True
    )


def result_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the posted results into a store, and stream the logged requests through :func:`serve_results`."""
    store = build_result_store(spark, data_dir)
    return replay_tables(
        serve_results, spark, data_dir, "result_requests", store=store
    ).read(RESPONSES)
