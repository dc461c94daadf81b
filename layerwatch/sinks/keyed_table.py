"""Upserts into plain Parquet files, hash-bucketed so that lookups and small merges read only the relevant buckets."""

import json
import math
import posixpath
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerwatch.operators.sequences import first_per_key
from layerwatch.sinks.snapshots import VersionedOutput
from layerwatch.sources.storage import Location, SharedFolder

MAX_LOADS = 32
"""Maximum number of incremental writes a bucket can accumulate before it is compacted."""

_BUCKET, _LAYOUT = "key_bucket", "_layout"


@dataclass
class _Layout:
    """Table metadata: the bucket count and each bucket's list of (version, row count) pairs.

    ``coarser`` holds the layouts of data written when the table had fewer buckets. Their bucket counts divide the
    current one, so each current bucket maps to exactly one bucket in every coarser level.
    """

    buckets: int = 1
    parts: dict[int, list[tuple[str, int]]] = field(default_factory=dict)
    coarser: list["_Layout"] = field(default_factory=list)

    @classmethod
    def from_json(cls, data: list) -> "_Layout":
        num_buckets, parts, *coarser = data
        return cls(num_buckets, dict(parts), list(map(cls.from_json, coarser)))

    def to_json(self) -> list:
        return [
            self.buckets,
            list(self.parts.items()),
            *(level.to_json() for level in self.coarser),
        ]

    def rows(self) -> int:
        return sum(
            count
            for level in (self, *self.coarser)
            for parts in level.parts.values()
            for _, count in parts
        )

    def refined(self, num_buckets: int) -> "_Layout":
        """Return a layout with an empty top level of ``num_buckets`` buckets, keeping existing levels as coarser."""
        return _Layout(num_buckets, coarser=[replace(self, coarser=[]), *self.coarser])

    def folders(self, bucket: int) -> list[str]:
        """Return the partition directories, across all levels, that may contain the bucket's rows."""
        level_buckets = (
            (level, bucket % level.buckets) for level in (self, *self.coarser)
        )
        return [
            f"{version}/{_BUCKET}={idx}"
            for level, idx in level_buckets
            for version, _ in level.parts.get(idx, ())
        ]


class KeyedTable:
    """A merge-on-read table with one current row per key: the row with the highest ``precedence`` values.

    Rows are stored in hash buckets. A merge reads only the buckets its source rows hash to, and writes only inserted
    or updated rows. Reads deduplicate these changes by key, and a bucket that accumulates too many writes is compacted
    individually. The bucket count scales with the square root of the row count, doubling whenever the table grows
    fourfold, which keeps both the buckets and the metadata small. Existing rows are rebucketed only if the source has
    at least as many rows; otherwise they stay in their coarser buckets, which held fewer rows anyway. A small merge
    therefore never triggers a full table rewrite.

    Args:
        bucket_by: Bucketing columns, by default the keys. Rows with the same key must have the same values in them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        precedence: Sequence[str],
        bucket_by: Sequence[Column | str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._precedence = list(precedence)
        self._hash = F.xxhash64(*(bucket_by or keys))
        self._versions = VersionedOutput(spark, path)

    def merge(self, source_df: DataFrame) -> None:
        """Upsert rows: insert new keys and update those where the source has higher precedence. Idempotent."""
        layout = self._layout()
        affected_buckets = self._tally(source_df, layout)
        existing_count = layout.rows()
        source_count = sum(affected_buckets.values())
        num_buckets = 2 ** max(
            math.ceil(math.log(1 + existing_count + source_count, 4)) - 3, 0
        )
        if num_buckets > layout.buckets and source_count < existing_count:
            layout = layout.refined(num_buckets)
            affected_buckets = self._tally(source_df, layout)
        elif num_buckets > layout.buckets:
            layout = (
                self._write(self._read(layout), _Layout(num_buckets))
                if existing_count
                else _Layout(num_buckets)
            )
            affected_buckets = layout.parts

        changes_df = self._current(source_df)
        if any(map(layout.folders, affected_buckets)):
            precedence = F.struct(*self._precedence)
            target_df = (
                self._scan(layout, affected_buckets)
                .groupBy(*self._keys)
                .agg(F.max(precedence).alias("_stored"))
            )
            should_upsert = F.col("_stored").isNull() | (precedence > F.col("_stored"))
            changes_df = (
                changes_df.join(target_df, self._keys, "left")
                .filter(should_upsert)
                .select(*source_df.columns)
            )
        layout = self._write(changes_df, layout)
        if buckets_to_compact := [
            bucket for bucket, parts in layout.parts.items() if len(parts) > MAX_LOADS
        ]:
            self._compact(layout, buckets_to_compact)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally pruned to the buckets that the rows of ``near`` hash to."""
        layout = self._layout()
        return self._read(layout, None if near is None else self._tally(near, layout))

    def changes(self, near: DataFrame | None = None) -> DataFrame:
        """Like :meth:`read`, but include rows superseded since the last compaction, which avoids a shuffle."""
        layout = self._layout()
        return self._scan(layout, None if near is None else self._tally(near, layout))

    def compact(self) -> None:
        """Rewrite the current rows as a new version. Earlier versions are no longer read and can be archived."""
        layout = self._layout()
        self._write(self._read(layout), _Layout(layout.buckets))

    def _compact(self, layout: _Layout, buckets: Sequence[int]) -> None:
        """Compact the given buckets. Coarser levels receive no new writes and are left unchanged."""
        current_df = self._read(replace(layout, coarser=[]), buckets)
        for bucket in buckets:
            del layout.parts[bucket]
        self._write(current_df, layout)

    def _current(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self._keys, *map(F.desc, self._precedence))

    def _bucket(self, layout: _Layout) -> Column:
        return F.pmod(self._hash, F.lit(layout.buckets))

    def _tally(self, df: DataFrame, layout: _Layout) -> dict[int, int]:
        return dict(df.groupBy(self._bucket(layout)).count().collect())

    def _layout(self) -> _Layout:
        if version_dir := self._versions.newest():
            return _Layout.from_json(
                SharedFolder(self._spark, version_dir).read_json(_LAYOUT)
            )
        return _Layout()

    def _read(
        self, layout: _Layout, buckets: Collection[int] | None = None
    ) -> DataFrame:
        buckets = range(layout.buckets) if buckets is None else buckets
        df = self._scan(layout, buckets)
        return (
            self._current(df)
            if any(len(layout.folders(bucket)) > 1 for bucket in buckets)
            else df
        )

    def _scan(
        self, layout: _Layout, buckets: Collection[int] | None = None
    ) -> DataFrame:
        buckets = range(layout.buckets) if buckets is None else buckets
        paths = sorted(
            {
                f"{self._path}/{folder}"
                for bucket in buckets
                for folder in layout.folders(bucket)
            }
        )
        df = self._spark.read.schema(self._schema).parquet(*paths)
        if not layout.coarser or len(buckets) == layout.buckets:
            return df
        # Coarser buckets also contain rows from other buckets. Those may be stale, as their updates are not scanned.
        return df.filter(self._bucket(layout).isin(list(buckets)))

    def _write(self, df: DataFrame, layout: _Layout) -> _Layout:
        """Write the rows, record them in the layout, and commit both as the next version."""
        version_dir = self._versions.next_folder()
        bucketed_df = df.withColumn(_BUCKET, self._bucket(layout)).hint(
            "rebalance", _BUCKET
        )
        bucketed_df.sortWithinPartitions(_BUCKET, *self._keys).write.partitionBy(
            _BUCKET
        ).parquet(version_dir)
        bucket_counts_df = (
            self._spark.read.schema(bucketed_df.schema)
            .parquet(version_dir)
            .groupBy(_BUCKET)
            .count()
        )
        for bucket, count in bucket_counts_df.collect():
            layout.parts.setdefault(bucket, []).append(
                (posixpath.basename(version_dir), count)
            )
        Location(self._spark, version_dir).write(_LAYOUT, json.dumps(layout.to_json()))
        self._versions.commit(version_dir)
        return layout
