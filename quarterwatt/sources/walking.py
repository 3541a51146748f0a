"""List and read large numbers of small files on executors, without a file index on the driver."""

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

FILE_COLUMNS = ("file_name", "file_bytes", "modified")
FILES_PER_TASK = 20_000
BYTES_PER_TASK = 128 << 20

_FILE_LISTING_SCHEMA = "file_name string, file_bytes bigint, modified bigint"
_BATCH_FILES = 10_000
_BATCH_BYTES = 8 << 20

Batches = Iterator[pa.RecordBatch]


def list_files(
    spark: SparkSession, file_system: FileSystem, root: str, suffix: str
) -> DataFrame:
    """List files recursively as ``file_name`` (relative to root), ``file_bytes`` and ``modified``.

    Top-level subdirectories are traversed in parallel. Paths Spark treats as hidden are skipped.
    """
    root = root.rstrip("/")

    def list_directory(directory: str, recursive: bool) -> Batches:
        """List a directory's files. Unless ``recursive``, list subdirectories with a null size."""
        pending_dirs, rows = [directory], []
        while pending_dirs:
            selector = FileSelector(
                f"{root}/{pending_dirs.pop()}".rstrip("/"), allow_not_found=True
            )
            for entry in file_system.get_file_info(selector):
                relative_path = entry.path[len(root) + 1 :]
                base_name = entry.base_name
                if base_name.startswith(".") or (
                    base_name.startswith("_") and "=" not in base_name
                ):
                    continue
                if entry.type == FileType.File and base_name.endswith(suffix):
                    rows.append((relative_path, entry.size, entry.mtime_ns // 10**6))
                elif entry.type == FileType.Directory and recursive:
                    pending_dirs.append(relative_path)
                elif entry.type == FileType.Directory:
                    rows.append((relative_path, None, None))
                if len(rows) == _BATCH_FILES:
                    yield to_record_batch(rows)
                    rows = []
        if rows:
            yield to_record_batch(rows)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        schema = pa.schema(zip(FILE_COLUMNS, ("string", "int64", "int64")))
        return pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    def expand_directories(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(batch["file_bytes"].is_valid())
            for directory in (
                batch["file_name"].filter(batch["file_bytes"].is_null()).to_pylist()
            ):
                yield from list_directory(directory, True)

    top_level_df = spark.range(1, numPartitions=1).mapInArrow(
        lambda _: list_directory("", False), _FILE_LISTING_SCHEMA
    )
    partitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "file_name"
    )
    return partitioned_df.mapInArrow(expand_directories, _FILE_LISTING_SCHEMA)


def with_file_content(
    files_df: DataFrame, file_system: FileSystem, root: str, decoded: bool
) -> DataFrame:
    """Add a ``content`` column, dropping files that are empty, missing or have changed in size.

    If ``decoded`` is set, JSON is transcoded to UTF-8 and undecodable content becomes empty.
    """

    def read_file(name: str, expected_size: int) -> bytes | None:
        try:
            with file_system.open_input_stream(
                f"{root}/{name}", compression=None
            ) as file:
                content = file.read()
        except FileNotFoundError:
            return None
        if len(content) != expected_size:
            return None
        try:
            return (
                content.decode(json.detect_encoding(content)).encode()
                if decoded
                else content
            )
        except UnicodeError:
            return b""

    def add_content(batches: Batches) -> Batches:
        for batch in batches:
            contents, buffered_bytes = [], 0
            names = batch["file_name"].to_pylist()
            sizes = batch["file_bytes"].to_pylist()
            for end, (name, size) in enumerate(zip(names, sizes), start=1):
                contents.append(read_file(name, size))
                buffered_bytes += size
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    chunk = batch[end - len(contents) : end]
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    files_df = files_df.filter(col("file_bytes") > 0).select(*FILE_COLUMNS)
    file_count, total_bytes = files_df.agg(count("*"), F.sum("file_bytes")).first()
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(file_count / FILES_PER_TASK),
        math.ceil((total_bytes or 0) / BYTES_PER_TASK),
        parallelism,
    )
    content_df = files_df.repartition(num_partitions, "file_name").mapInArrow(
        add_content, f"{_FILE_LISTING_SCHEMA}, content binary"
    )
    return content_df.filter(col("content").isNotNull())
