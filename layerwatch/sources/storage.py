"""Helpers for accessing the cluster's shared file system and checkpointing intermediate results."""

import json
import posixpath
import re
import tempfile
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from layerwatch.session import is_local_mode, session_defaults

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MAX_CONCURRENT_MOVES = 32


class Location:
    """A file or directory on any Hadoop-compatible file system available to Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_local(self) -> bool:
        """Return whether the path is on a locally mounted file system rather than distributed storage."""
        return self._fs.getUri().getScheme() == "file"

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching a glob pattern, or an empty list if the directory is missing."""
        matches = self._fs.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in matches)

    def holds(self, name: str) -> bool:
        """Return whether the relative path exists."""
        return self._fs.exists(self._child(name))

    def write(self, name: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._fs.create(self._child(name), False)
        stream.write(text.encode())
        stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory from one relative path to another."""
        if not self._fs.rename(self._child(source), self._child(target)):
            raise OSError(
                f"could not move {source} to {target} in {self._path.toString()}"
            )

    def _child(self, name: str):
        return self._to_path(self._path, name)


class SharedFolder:
    """A directory writable from both the driver and executors. Files are staged, then published atomically.

    Files left behind by failed writers remain in ``_staged`` and are never read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store, self._root = arrow_path(Location(spark, path).uri())

    def size(self, name: str) -> int | None:
        """Return the file size in bytes, or None if the file does not exist."""
        return self._store.get_file_info(f"{self._root}/{name}").size

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self._store.open_input_file(f"{self._root}/{name}")

    def read(self, name: str) -> bytes:
        """Return the contents of a file."""
        with self.open(name) as file:
            return file.read()

    def stage(self) -> tuple[str, pa.NativeFile]:
        """Create a uniquely named staging file and return its relative path and output stream."""
        staging_path = f"_staged/{uuid.uuid4().hex}"
        self._store.create_dir(f"{self._root}/_staged")
        return staging_path, self._store.open_output_stream(
            f"{self._root}/{staging_path}", compression=None
        )

    def publish(self, staged_files: Mapping[str, str]) -> None:
        """Move files into place, given a mapping of final name to staging path. Files already moved are skipped."""

        def move_file(name: str) -> None:
            if self.size(staged_files[name]) is not None:
                self._store.create_dir(posixpath.dirname(f"{self._root}/{name}"))
                self._store.move(
                    f"{self._root}/{staged_files[name]}", f"{self._root}/{name}"
                )
            elif self.size(name) is None:
                raise FileNotFoundError(
                    f"the staged copy of {self._root}/{name} is gone"
                )

        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(move_file, staged_files))

    def read_json(self, name: str, default: Any = None) -> Any:
        """Parse a small JSON file, or return ``default`` if it does not exist."""
        return default if self.size(name) is None else json.loads(self.read(name))

    def write_json(self, name: str, value: Any) -> None:
        """Create or overwrite a small JSON file."""
        staging_path, file = self.stage()
        with file:
            file.write(json.dumps(value).encode())
        self.publish({name: staging_path})


def arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``, or a temporary one on a single machine."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="layerwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root, for jobs with no configured output location."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so that it survives executor loss.

    Upstream shuffle files are no longer needed afterwards, so shuffle cleanup is enabled to free their disk space.
    """
    get_shared_root(df.sparkSession)
    with session_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return df.select("*").checkpoint()
