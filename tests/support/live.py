"""Helpers for testing streaming jobs and their output files."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path


def run_until(job, stop_event, **options):
    """Run a job until ``stop_event`` is set or 50 seconds pass, and return whether it was set before the timeout."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, stop=stop_event, **options)
        set_before_timeout = stop_event.wait(50)
        stop_event.set()
        future.result()
    return set_before_timeout


def list_part_files(directory):
    return sorted(Path(directory).rglob("part-*"))


def read_output_lines(directory):
    """Return the sorted lines of all part files. Assumes that names in synthetic tiles contain no line breaks."""
    return sorted(
        line
        for file in list_part_files(directory)
        for line in file.read_text("utf-8").splitlines()
    )


def delete_last_commit(job, query_name):
    """Delete the last checkpoint commit to simulate a crash just after the output write, replaying the micro-batch."""
    (
        Path(job.checkpoint) / query_name / "commits" / str(job.last_batch(query_name))
    ).unlink()
