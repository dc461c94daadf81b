"""Streaming jobs that consume the result channels without reordering messages."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.functions.lines import (
    CENTROID,
    CHANNELS,
    SATURATION,
    is_valid_centroid_list,
    parse_centroids,
)
from layerwatch.functions.numbers import floor_div
from layerwatch.operators.arrow import deduplicate_within_batches
from layerwatch.operators.channels import (
    RESULT_KEY,
    filter_channel_messages,
    line_verdict,
    filter_valid_results,
)
from layerwatch.settings import DEFECT_QUERY
from layerwatch.streaming.job import StreamJob, replay_tables
from layerwatch.streaming.state import fold_by_key, pack_flags, unpack_flags

MATCHES = "matches"

_FORWARDED = "forwarded"
_BLOCK_BATCHES = 1024


def forward_payloads(job: StreamJob, messages: DataFrame) -> None:
    """Convert each centroid line to a JSON payload for the evaluation server.

    Payloads are written to the ``shelf=outbox`` partition with ``address`` set to ``query/run/batch``. Lines missing
    a required field are written to ``shelf=rejected`` with the rejection reason in ``verdict``.
    """
    line = F.col("line")
    parsed_df = (
        filter_channel_messages(messages, CENTROID)
        .select(
            "line_id",
            "bench_id",
            "line",
            line_verdict(CENTROID).alias("verdict"),
            *CENTROID.parse(line)
        )
        .withColumnRenamed("seq_id", "batch_id")
        .withColumns(
            {
                "query_no": F.lit(DEFECT_QUERY),
                "centroids": parse_centroids(F.col("centroids")),
            }
        )
    )
    has_valid_centroids = is_valid_centroid_list(F.col("centroids"))
    verdict = (
        F.when(F.col("verdict") != "ok", F.col("verdict"))
        .when(has_valid_centroids, "ok")
        .otherwise("bad_centroids")
    )

    is_valid = F.col("verdict") == "ok"
    payload = F.struct(
        "batch_id",
        F.col("query_no").alias("query"),
        "print_id",
        "tile_id",
        "saturated",
        "centroids",
    )
    output_columns = {
        "shelf": F.when(is_valid, "outbox").otherwise("rejected"),
        "address": F.when(
            is_valid,
            F.format_string(
                "%d/%s/%d", "query_no", F.url_encode("bench_id"), "batch_id"
            ),
        ),
        "payload": F.when(is_valid, F.to_json(payload)),
        "line": F.when(~is_valid, line),
    }
    job.write_table(
        _FORWARDED,
        parsed_df.withColumn("verdict", verdict).withColumns(output_columns),
        ["shelf"],
    )


def outbox(job: StreamJob) -> DataFrame:
    """Return the payloads written so far."""
    fields = ["query_no", "batch_id", "print_id", "tile_id", "saturated", "centroids"]
    payloads_df = job.read(_FORWARDED).where(F.col("shelf") == "outbox")
    return payloads_df.select("line_id", "bench_id", *fields, "payload", "address")


def rejected_lines(job: StreamJob) -> DataFrame:
    """Return the raw lines that failed validation and were not forwarded."""
    return (
        job.read(_FORWARDED)
        .where(F.col("shelf") == "rejected")
        .select("line_id", "bench_id", "verdict", "line")
    )


def forward_result_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the channel log through :func:`forward_payloads`."""
    return outbox(
        replay_tables(forward_payloads, spark, data_dir, "channel_messages")
    ).drop("address")


def match_answers(job: StreamJob, messages: DataFrame) -> None:
    """Join the three result channels by batch and append each complete batch to ``matches``.

    Each row includes the delays of the rank and centroid lines relative to the saturation line. Lines can arrive
    arbitrarily far apart, so two stream-stream joins would have to retain every line indefinitely. This job buffers
    a line only until its batch is matched, then keeps a single bit for the batch.
    """
    saturation_line = F.when(F.col("channel") == SATURATION.name, F.col("line")).alias(
        "line"
    )
    results_df = filter_valid_results(messages).select(
        *RESULT_KEY,
        "line_id",
        F.unix_micros("received_at").alias("at"),
        saturation_line
    )
    channel_index = (
        F.array_position(
            F.lit([channel.name for channel in CHANNELS]), F.col("channel")
        )
        - 1
    )
    slot_columns = {
        "block": floor_div(F.col("seq_id"), _BLOCK_BATCHES),
        "place": F.pmod("seq_id", F.lit(_BLOCK_BATCHES)) * len(CHANNELS)
        + channel_index,
    }
    matches_df = fold_by_key(
        deduplicate_within_batches(results_df, RESULT_KEY, "line_id")
        .withColumns(slot_columns)
        .drop("seq_id", "channel"),
        ["bench_id", "block"],
        _match_channel_lines,
        state="matched binary, places array<bigint>, times array<bigint>, lines array<string>",
        output="line string, rank_lag_us bigint, centroid_lag_us bigint",
    )
    fields = SATURATION.parse(F.col("line"))
    job.write_table(
        MATCHES,
        matches_df.select("bench_id", *fields, "rank_lag_us", "centroid_lag_us").drop(
            "tile_id"
        ),
    )


def stream_channel_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the channel log through :func:`match_answers`."""
    return replay_tables(match_answers, spark, data_dir, "channel_messages").read(
        MATCHES
    )


def _match_channel_lines(
    _: tuple, rows: pd.DataFrame, state: tuple | None
) -> tuple[tuple, list[tuple]]:
    """Update a block's state and emit newly complete batches, keeping the earliest line per (batch, channel) slot."""
    bitmap, *buffers = state or (b"", [], [], [])
    arrival_order = np.argsort(rows["line_id"].to_numpy())
    dtypes = {"place": np.int64, "at": np.int64, "line": object}
    slots, times, lines = (
        np.concatenate(
            [np.array(buffered, dtype), rows[name].to_numpy(dtype)[arrival_order]]
        )
        for buffered, (name, dtype) in zip(buffers, dtypes.items())
    )
    is_matched = unpack_flags(bitmap, _BLOCK_BATCHES)
    batches = slots // len(CHANNELS)
    first_idx = np.unique(slots, return_index=True)[1]
    first_idx = first_idx[~is_matched[batches[first_idx]]]
    is_complete = np.bincount(batches[first_idx], minlength=_BLOCK_BATCHES) == len(
        CHANNELS
    )
    ready_idx = first_idx[is_complete[batches[first_idx]]]
    pending_idx = first_idx[~is_complete[batches[first_idx]]]

    saturation_idx, rank_idx, centroid_idx = ready_idx.reshape(-1, len(CHANNELS)).T
    output_rows = zip(
        lines[saturation_idx],
        (times[rank_idx] - times[saturation_idx]).tolist(),
        (times[centroid_idx] - times[saturation_idx]).tolist(),
    )
    return (
        pack_flags(is_matched | is_complete),
        *(column[pending_idx].tolist() for column in (slots, times, lines)),
    ), list(output_rows)
