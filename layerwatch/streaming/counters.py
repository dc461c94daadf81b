"""Running counters of a streaming job, stored in one small file that any process can read.

Spark collects the counts as observed metrics while it writes a micro-batch, so no extra pass over the rows is needed.
The job adds them to its totals after each commit. A micro-batch is recounted from storage only if its metrics were
lost, for example in a crash.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from layerwatch.sources.storage import SharedFolder

_OBSERVATION, _FILE = "counters", "counters.json"


class Counters:
    """Running totals of additive aggregates over all rows committed by one streaming query."""

    def __init__(
        self,
        folder: SharedFolder,
        measures: Mapping[str, Column],
        read_batches: Callable[[int, int], DataFrame],
    ) -> None:
        self.names = list(measures)
        self._folder = folder
        self._read_batches = read_batches
        self._measures = [measure.alias(name) for name, measure in measures.items()]
        self._nothing = {"through": -1, "totals": dict.fromkeys(measures, 0)}

    def observe(self, df: DataFrame) -> DataFrame:
        """Attach the counters to the stream as observed metrics."""
        return df.observe(_OBSERVATION, *self._measures)

    def update(
        self, committed_batch_id: int, query: StreamingQuery | None = None
    ) -> None:
        """Update the totals through ``committed_batch_id`` or, given a query, only as far as its reported progress."""
        stored = self._folder.read_json(_FILE, self._nothing)
        last_counted_id = stored["through"]
        if last_counted_id >= committed_batch_id:
            return
        observed = _get_observed_metrics(query, last_counted_id) if query else {}
        first_observed_id = (
            min(observed, default=last_counted_id + 1)
            if query
            else committed_batch_id + 1
        )
        counts = list(observed.values())
        if first_observed_id > last_counted_id + 1:
            counts.append(
                self._read_batches(last_counted_id + 1, first_observed_id - 1)
                .agg(*self._measures)
                .first()
            )
        totals = {
            name: total + sum(row[name] or 0 for row in counts)
            for name, total in stored["totals"].items()
        }
        self._folder.write_json(
            _FILE,
            {"through": max(observed, default=first_observed_id - 1), "totals": totals},
        )


def read_counters(spark: SparkSession, output: str) -> dict[str, int]:
    """Read the counters of the job writing to ``output`` as of its latest commit; empty before the first commit."""
    return SharedFolder(spark, output).read_json(_FILE, {"totals": {}})["totals"]


def _get_observed_metrics(query: StreamingQuery, after_batch_id: int) -> dict[int, Row]:
    """Return the observed metrics still in the query's progress history for micro-batches after ``after_batch_id``."""
    latest = query.lastProgress
    progress_updates = (
        [latest]
        if latest and latest.batchId <= after_batch_id + 1 and latest.observedMetrics
        else query.recentProgress
    )
    return {
        progress.batchId: progress.observedMetrics[_OBSERVATION]
        for progress in progress_updates
        if progress.batchId > after_batch_id
        and _OBSERVATION in progress.observedMetrics
    }
