"""Detector output as channel lines and typed results, committed together in the same micro-batch.

Both are stored under ``answers``: lines verbatim as CSV files in the ``shelf=<channel>`` partition, and results as
JSON files in ``shelf=results``. Every micro-batch writes new files; ``rolling`` compacts the lines into fewer files.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerwatch.functions.lines import Channel
from layerwatch.operators.arrow import iter_records
from layerwatch.sinks.two_phase import MANIFEST_DIR, Attempt, list_committed_files
from layerwatch.sources.commits import stream_committed_lines
from layerwatch.sources.storage import Location
from layerwatch.streaming.job import StreamJob

ANSWERS, RESULTS, TIMED_RESULTS = "answers", "results", "timed_results"

MAX_FILE_BYTES = 32_000_000
"""Maximum number of bytes a task buffers for one file."""


def write_answers(
    job: StreamJob,
    df: DataFrame,
    channel: Channel,
    max_file_bytes: int = MAX_FILE_BYTES,
    echo: bool = False,
    other_lines: Mapping[str, str] | None = None,
) -> None:
    """Write the rows, and append non-null ``line`` values to files that roll over before exceeding the size limit.

    Registers the job views ``results`` and ``timed_results``, which adds a ``published_at`` column. If ``echo`` is set,
    each line is also printed once committed. ``other_lines`` maps additional channels, written in the same commit, to
    the columns that hold their lines.
    """

    def write_files(attempt: Attempt, batches: Iterator[pa.RecordBatch]) -> None:
        for partition, data in buffer_lines_by_group(batches, max_file_bytes):
            attempt.write(
                f"shelf={partition}/{attempt.part_name('.json' if partition == RESULTS else '.csv')}",
                data,
            )

    value_columns = {
        RESULTS: F.to_json(F.struct("*")),
        channel.name: "line",
        **(other_lines or {}),
    }
    partition_map = F.create_map(
        *(
            col
            for partition, value in value_columns.items()
            for col in (F.lit(partition), value)
        )
    )
    job.write_files(
        ANSWERS,
        df.select(F.explode(partition_map).alias("shelf", "value")).dropna(),
        write_files,
    )

    def read_timed_results() -> DataFrame:
        manifests_df = job.spark.read.format("binaryFile").load(
            _subfolder(job, MANIFEST_DIR)
        )
        commits_df = manifests_df.select(
            _batch_id_from_file_name().alias("batch"),
            F.col("modificationTime").alias("published_at"),
        )
        return (
            _read_committed_results(job, df.schema)
            .join(commits_df, "batch")
            .drop("batch")
        )

    job.views |= {
        TIMED_RESULTS: read_timed_results,
        RESULTS: lambda: read_results(job, df.schema),
    }
    last_printed_id = job.last_batch(ANSWERS)

    def print_new_lines() -> None:
        nonlocal last_printed_id
        first_batch_id, last_printed_id = last_printed_id + 1, job.last_batch(ANSWERS)
        for path in list_committed_files(
            job.folder(ANSWERS), first_batch_id, last_printed_id
        ):
            if path.startswith(f"shelf={channel.name}/"):
                print(job.folder(ANSWERS).read(path).decode(), end="")

    if echo:
        job.after_commit.append(print_new_lines)


def read_results(job: StreamJob, schema: StructType | str) -> DataFrame:
    """Read the ``schema`` columns of the results committed by a detector in this or any other process."""
    return _read_committed_results(job, schema).drop("batch")


def stream_results(job: StreamJob, schema: StructType | str) -> DataFrame:
    """Stream the ``schema`` columns of a detector's committed results."""
    raw_df = stream_committed_lines(job.spark, job.folder(ANSWERS), f"shelf={RESULTS}/")
    return raw_df.select(F.from_json("value", schema).alias("row")).select("row.*")


def buffer_lines_by_group(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[str, bytearray]]:
    """Yield chunks of newline-terminated values per ``shelf``. Only a single-line chunk can exceed ``max_bytes``."""
    buffers: dict[str, bytearray] = defaultdict(bytearray)
    for batch in batches:
        for partition, value in iter_records(batch, "shelf", "value"):
            line = f"{value}\n".encode()
            if buffers[partition] and len(buffers[partition]) + len(line) > max_bytes:
                yield partition, buffers.pop(partition)
            buffers[partition] += line
    yield from buffers.items()


def _read_committed_results(job: StreamJob, schema: StructType | str) -> DataFrame:
    last_batch_id = job.last_batch(ANSWERS)
    raw_df = job.spark.read.text(_subfolder(job, f"shelf={RESULTS}"), lineSep="\n")
    committed_df = raw_df.withColumn("batch", _batch_id_from_file_name()).filter(
        F.col("batch") <= last_batch_id
    )
    return committed_df.withColumn("row", F.from_json("value", schema)).select(
        "row.*", "batch"
    )


def _subfolder(job: StreamJob, name: str) -> str:
    folder = f"{job.output}/{ANSWERS}/{name}"
    Location(job.spark, folder).make_folder()
    return folder


def _batch_id_from_file_name() -> Column:
    return F.regexp_substr("_metadata.file_name", F.lit("[0-9]+")).cast("long")
