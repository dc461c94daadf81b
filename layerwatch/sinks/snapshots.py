"""Versioned snapshot outputs that are replaced atomically on each run.

Each write goes to a new version directory and is committed with a marker file. Readers use the latest committed
version, so they never see a partial write and a failed run leaves the last good result in place. Nothing is deleted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from layerwatch.sources.storage import Location

_VERSION_DIGITS = 8
_VERSION_PATTERN = "v" + "[0-9]" * _VERSION_DIGITS

COMMIT_MARKER = "_COMMITTED"


class VersionedOutput:
    """Manages the version directories of an output. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._root = Location(spark, path)

    def next_folder(self) -> str:
        """Return the path of the next version, numbered after all existing ones, including uncommitted ones."""
        last_version = max(
            (int(name[1:]) for name in self._root.names(_VERSION_PATTERN)), default=0
        )
        return f"{self._path}/v{last_version + 1:0{_VERSION_DIGITS}d}"

    def commit(self, version_dir: str, marker: str = COMMIT_MARKER) -> None:
        """Write the marker file that makes a fully written version visible to readers."""
        Location(self._spark, version_dir).write(marker)

    def marked(self, marker: str = COMMIT_MARKER) -> list[str]:
        """List the version directories that contain the marker file, oldest first."""
        versions = self._root.names(_VERSION_PATTERN)
        return [
            f"{self._path}/{name}"
            for name in versions
            if self._root.holds(f"{name}/{marker}")
        ]

    def newest(self, marker: str = COMMIT_MARKER) -> str | None:
        """Return the latest version directory that contains the marker file, or None."""
        versions = reversed(self._root.names(_VERSION_PATTERN))
        return next(
            (
                f"{self._path}/{name}"
                for name in versions
                if self._root.holds(f"{name}/{marker}")
            ),
            None,
        )

    def current(self) -> str:
        """Return the latest committed version directory, raising ``FileNotFoundError`` if there is none."""
        if version_dir := self.newest():
            return version_dir
        raise FileNotFoundError(f"nothing has been published at {self._path}")


def publish(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Write and commit the next version of a table, and return a DataFrame that reads it back."""
    spark = df.sparkSession
    output = VersionedOutput(spark, path)
    version_dir = output.next_folder()
    df.write.format(file_format).partitionBy(*partition_by).save(version_dir)
    output.commit(version_dir)
    return (
        spark.read.format(file_format)
        .schema(df.schema)
        .load(version_dir)
        .select(*df.columns)
    )


def read_published(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the latest committed version of a table."""
    return spark.read.format(file_format).load(VersionedOutput(spark, path).current())
