"""Spark session setup and helpers for partitioning, caching and concurrent actions."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterwatt.sinks.files import Location

MAX_CONCURRENT_ACTIONS = 8
# Prices and readings compress well: a task's input is about 50 times this size in memory.
FILE_BYTES_PER_TASK = 4 << 20
_SIZE_SAMPLE_FILES = 32

# These settings affect performance only, never results.
RECOMMENDED_SETTINGS = {
    # Feeds and price rows expand a lot after reading, so even small inputs need several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Tables are read from an explicit list of partition directories.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # A single job generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Boosting runs hundreds of short Python tasks, each of which would incur a TCP delay.
    "spark.python.unix.domain.socket.enabled": "true",
    # Capturing the Python call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "quarterwatt") -> SparkSession:
    """Get or create a session for the CLI; master and resources come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def estimate_num_partitions(frame: DataFrame, file_bytes: int | None = None) -> int:
    """Estimate a partition count from input file size, no lower than the session's parallelism.

    When there are many files, the total size is extrapolated from a sample.
    """
    spark = frame.sparkSession
    files = [] if frame.isStreaming else sorted(frame.inputFiles())
    sample = files[:: len(files) // _SIZE_SAMPLE_FILES + 1]
    size = sum(
        Location(spark, unquote(file)).size() * len(files) / len(sample)
        for file in sample
    )
    return max(
        math.ceil(size / (file_bytes or FILE_BYTES_PER_TASK)),
        _get_min_partitions(spark),
    )


def repartition_adaptive(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by keys, scaling with input size. AQE may coalesce partitions of small inputs."""
    num_partitions = estimate_num_partitions(frame)
    is_small = num_partitions == _get_min_partitions(frame.sparkSession)
    return (
        frame.repartition(*keys)
        if is_small
        else frame.repartition(num_partitions, *keys)
    )


def repartition_fixed(
    frame: DataFrame, *keys: str, file_bytes: int | None = None
) -> DataFrame:
    """Repartition by keys with an explicit, size-based partition count to prevent AQE coalescing.

    AQE sizes partitions by bytes, which leaves too few tasks for compute-heavy stages such as
    parsing, exploding arrays or fitting models.
    """
    return frame.repartition(estimate_num_partitions(frame, file_bytes), *keys)


def run_in_parallel(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently on the cluster and return their results in order.

    All actions run to completion; the first error, if any, is raised afterwards.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        wrap_target = inheritable_thread_target(SparkSession.active())
        futures = [pool.submit(wrap_target(action)) for action in actions]
    return [future.result() for future in futures]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is kept, so lost blocks can be recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _get_min_partitions(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
