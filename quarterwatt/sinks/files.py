"""Utilities for directories and small text files on any file system that Spark can write to."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Location:
    """A path accessed through the Hadoop FileSystem API, supporting HDFS and object stores."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists; it may be a glob pattern."""
        return len(self._matches()) > 0

    def names(self, pattern: str = "*") -> list[str]:
        """List the names in this directory that match a glob pattern, in sorted order."""
        return sorted(
            status.getPath().getName() for status in (self / pattern)._matches()
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name, or None, without fetching the others from the JVM."""
        matches = (self / pattern)._matches()
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def size(self) -> int:
        """Return the total size in bytes."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def stamp(self) -> list[int] | None:
        """Return size and modification time for change detection; None if the path is missing."""
        matches = self._matches()
        return [self.size(), matches[0].getModificationTime()] if len(matches) else None

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Create a small JSON file atomically."""
        file_system, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(
                f"{self.path} was written by another job in the meantime"
            )

    def for_tasks(self) -> tuple[FileSystem, str]:
        """Return an Arrow file system and path for accessing this location from executors."""
        file_system, path = self._resolve()
        uri = file_system.makeQualified(path).toUri().toASCIIString()
        return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))

    def remove_own(self) -> None:
        """Recursively delete this path, which the caller must have created in this run."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def _matches(self):
        file_system, path = self._resolve()
        return file_system.globStatus(path) or []

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class CommitLog:
    """A directory of numbered JSON entries. Adding an entry atomically commits a write."""

    folder: Location

    def __len__(self) -> int:
        return int((self.folder.last_name("*.json") or "0").removesuffix(".json"))

    def entry(self, version: int) -> Any:
        """Read the entry for a version; versions start at 1."""
        return self._file(version).read_json()

    def last(self) -> Any:
        """Return the latest entry, or None if the log is empty."""
        version = len(self)
        return self.entry(version) if version else None

    def add(self, content: Any, version: int | None = None) -> Location:
        """Append an entry; if ``version`` is given, fail if another writer has committed it."""
        file = self._file(version or len(self) + 1)
        file.create_json(content)
        return file

    def _file(self, version: int) -> Location:
        return self.folder / f"{version:08d}.json"


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """Return the checkpoint directory; only local mode falls back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quarterwatt-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


def create_scratch_dir(spark: SparkSession) -> Location:
    """Create a scratch directory under the checkpoint directory, deleted when Spark exits."""
    scratch_dir = get_checkpoint_dir(spark) / f"quarterwatt-{uuid.uuid4().hex}"
    file_system, path = scratch_dir._resolve()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared scratch storage, so it survives executor loss."""
    return _materialize_to_parquet(frame, create_scratch_dir(frame.sparkSession))


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch directory on exit. Use for large DataFrames."""
    scratch_dir = create_scratch_dir(frame.sparkSession)
    try:
        yield _materialize_to_parquet(frame, scratch_dir)
    finally:
        scratch_dir.remove_own()


def _materialize_to_parquet(frame: DataFrame, scratch_dir: Location) -> DataFrame:
    path = (scratch_dir / "rows").path
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
