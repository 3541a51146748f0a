"""DataFrame and Arrow utilities shared by the corpus operators."""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterwatt.llm.arrays import iter_bounded_slices, reuse_freed_memory, run_offsets

Batches = Iterator[pa.RecordBatch]

# Texts are processed in chunks of this size, which bounds task memory and is CPU cache friendly.
CHUNK_BYTES = 2 << 20
# Maximum number of narrow rows (a few numeric columns each) to broadcast.
BROADCAST_ROWS = 1_000_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_OVERHEAD = 64
_ARRAY_SLICES = 256
_NARROW_ROWS_PER_TASK = 250_000
_SUMMED_AT_ONCE = 1_000_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def set_aside(
    df: DataFrame, *input_cols: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Temporarily rename all columns except ``input_cols`` so an operator cannot overwrite them.

    Returns the renamed DataFrame and a function that restores the original columns on a result,
    followed by the requested output columns.
    """
    temp_names = [
        name if name in input_cols else f"aside_{n}"
        for n, name in enumerate(df.columns)
    ]

    def restore_columns(result_df: DataFrame, *output_cols: str) -> DataFrame:
        return result_df.select(*temp_names, *output_cols).toDF(
            *df.columns, *output_cols
        )

    return df.toDF(*temp_names), restore_columns


def get_task_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, if any, but at least one task per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_partition_count(total_size: float, partition_size: float) -> int:
    """Return the number of partitions needed to hold ``total_size``, at least one."""
    return max(math.ceil(total_size / partition_size), 1)


def coalesce_for_row_count(df: DataFrame, rows: int) -> DataFrame:
    """Coalesce the final stage to the tasks needed for ``rows`` narrow rows, or to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(get_partition_count(rows, _NARROW_ROWS_PER_TASK), num_cores))


def hash_partition_id(column: Column | str, parts: Column | int) -> Column:
    """Hash a value to a partition ID below ``parts``; deterministic, so task retries are safe."""
    return pmod(xxhash64(column), lit(parts)).cast("int")


def repartition_round_robin(df: DataFrame, part: str, parts: int) -> DataFrame:
    """Assign partition IDs to tasks round-robin, which avoids the skew of hashing a few IDs."""
    return df.repartitionById(min(parts, get_task_count(df.sparkSession)), part)


def compute_corpus_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus a per-row overhead so empty texts count too."""
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_OVERHEAD
    return docs.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized DataFrame of narrow rows and add a broadcast hint if it is small."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to about one chunk, unless a size is already configured.

    This does not affect results. The default of 10,000 texts per batch needs buffers too large for
    the JVM's pool, so their memory is mapped again for every batch.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, CHUNK_BYTES * 7 // 8)
    return df


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over row slices of about ``CHUNK_BYTES`` each, without splitting any text."""
    reuse_freed_memory()
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return iter_bounded_slices(sizes + _ROW_OVERHEAD, CHUNK_BYTES)


def iter_text_chunks(batches: Batches) -> Batches:
    """Split batches into chunks with about ``CHUNK_BYTES`` of ``text`` each."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in iter_text_slices(batch["text"]))


def iter_pages(batches: Batches, rows: int) -> Iterator[pa.Table]:
    """Concatenate batches into tables of about ``rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def with_partial_sums(
    count_fn: Callable[[Batches], Batches], *keys: str
) -> Callable[[Batches], Batches]:
    """Wrap ``count_fn`` with a map-side sum by ``keys``, which must be its first output columns."""

    def count_and_sum(batches: Batches) -> Batches:
        for page in iter_pages(count_fn(batches), _SUMMED_AT_ONCE):
            aggregations = [(name, "sum") for name in page.column_names[len(keys) :]]
            totals = page.group_by(keys, use_threads=False).aggregate(aggregations)
            yield from totals.rename_columns(page.column_names).to_batches()

    return count_and_sum


def groups(batches: Batches, *keys: str) -> Iterator[pa.Table]:
    """Group sorted batches by numeric ``keys``; cheaper than one Spark group per key."""
    buffer, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        offsets = run_offsets(*key_columns)
        for start, stop in zip(offsets, offsets[1:]):
            key = [column[start] for column in key_columns]
            if buffer and key != current_key:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch[start:stop])
            current_key = key
    if buffer:
        yield pa.Table.from_batches(buffer)


def with_text_results(
    docs: DataFrame, compute_fn: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to each chunk of texts."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def results_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                yield pa.record_batch(
                    list(compute_fn(texts[row_slice])), arrow_schema
                ).to_struct_array()

    struct_col = unique_column_name(docs, "results")
    result_df = with_small_arrow_batches(docs).withColumn(
        struct_col, results_udf(col("text").cast("string"))
    )
    return result_df.withColumns(
        {name: col(struct_col)[name] for name in spark_schema.names}
    ).drop(struct_col)


def reduce_arrays(
    df: DataFrame,
    partition_fn: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    merge_fn: np.ufunc,
) -> np.ndarray:
    """Reduce the fixed-shape arrays that ``partition_fn`` computes for each partition.

    Executors merge them slice by slice, so the driver collects one array regardless of task count.
    """
    result = partition_fn([])
    dtype = result.dtype
    schema = "slice int, values binary"

    def encode_slices(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
        compressed = [zlib.compress(values.tobytes(), 1) for values in slices.values()]
        columns = [
            pa.array(list(slices), pa.int32()),
            pa.array(compressed, pa.binary()),
        ]
        return pa.record_batch(columns, ["slice", "values"])

    def compute_slices(batches: Batches) -> Batches:
        yield encode_slices(
            dict(
                enumerate(np.array_split(partition_fn(batches).ravel(), _ARRAY_SLICES))
            )
        )

    def merge_slices(batches: Batches) -> Batches:
        merged = {}
        for batch in batches:
            for slice_id, compressed in zip(
                batch["slice"].to_pylist(), batch["values"]
            ):
                values = np.frombuffer(zlib.decompress(compressed.as_py()), dtype)
                merged[slice_id] = (
                    merge_fn(merged[slice_id], values) if slice_id in merged else values
                )
        yield encode_slices(merged)

    slices = np.array_split(result.reshape(-1), _ARRAY_SLICES)
    slices_df = repartition_round_robin(
        df.mapInArrow(compute_slices, schema), "slice", _ARRAY_SLICES
    )
    for slice_id, compressed in slices_df.mapInArrow(merge_slices, schema).collect():
        slices[slice_id][:] = np.frombuffer(zlib.decompress(compressed), dtype)
    return result
