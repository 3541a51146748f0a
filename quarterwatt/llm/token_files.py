"""Write a tokenised corpus to Arrow files of fixed-length sequences, and read it back.

Documents are range-partitioned by id, with about the same amount of text in each range. Texts are
tokenised map-side, so only the compact token ids are shuffled, once, to the task that sorts and
writes their range. See ``sequence_format`` for the file format.

Each file is written under a hidden temporary name and then renamed. File contents depend only on
the documents, so writes are idempotent and failed or retried task attempts are safe.
"""

import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    asc,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from tokenizers import Tokenizer

from quarterwatt.llm import sequence_format
from quarterwatt.llm.arrays import (
    iter_bounded_slices,
    from_binary,
    run_offsets,
    to_binary,
)
from quarterwatt.llm.encoding import SpanEncoder
from quarterwatt.llm.frames import (
    BROADCAST_ROWS,
    CHUNK_BYTES,
    Batches,
    repartition_round_robin,
    with_small_arrow_batches,
    get_partition_count,
    get_task_count,
    iter_text_chunks,
)
from quarterwatt.llm.ordering import exclusive_running_sum, with_row_numbers
from quarterwatt.llm.sequence_format import MANIFEST
from quarterwatt.llm.stretches import SpanCache
from quarterwatt.sinks.files import Location, materialized

SEQUENCE_TOKENS = 2048
RANGE_BYTES = 32 << 20

# Runtime is dominated by misses in each task's word cache, so use large tasks to amortise them.
_TOKENIZE_BYTES_PER_TASK = 256 << 20
_SAMPLES_PER_RANGE = 64
_ROW_BYTES = 16
_NULL_SORT_KEY = -(2**63)
_MANIFEST_SCHEMA = "file string, documents long, tokens long, sequences long"


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str | Path,
    eos_id: int,
    sequence_length: int = SEQUENCE_TOKENS,
    pad_id: int = 0,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Write each document's tokens followed by ``eos_id``, in ascending ``doc_id`` order.

    Returns the manifest: one row per ``file`` with its ``documents``, ``tokens`` and ``sequences``
    counts, and its global ``first_token`` and ``first_sequence`` offsets.

    A null or empty text produces only ``eos_id``, and a long text spans multiple sequences. Every
    row is written: null ids sort first, and ties on id are broken by the token bytes. Other columns
    are ignored. Empty input produces an empty manifest and no token files.

    Args:
        directory: a new or empty directory accessible to Spark and ``pyarrow.fs`` on every node,
            such as a shared mount or an 'hdfs://', 's3a://' or 'gs://' URI.
        tokenizer_path: a ``tokenizers`` JSON file. Its tokens must never extend from a word into
            the following whitespace, full stop or comma.
        range_bytes: approximate bytes of input text per file.

    Raises:
        FileExistsError: if the directory is not empty.
    """
    spark = docs.sparkSession
    target = Location(docs.sparkSession, directory)
    if target.names():
        raise FileExistsError(f"{directory} is not empty")
    file_system, root = target.for_tasks()
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(
        Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1, eos_id, pad_id
    )
    token_dtype = np.min_scalar_type(max_token_id)
    texts = with_small_arrow_batches(docs).select(col("doc_id").cast("long"), "text")
    corpus_bytes, range_bounds = _compute_range_bounds(texts, range_bytes)

    def tokenize(batches: Batches) -> Batches:
        cache = None
        for chunk in iter_text_chunks(batches):
            cache = cache or SpanCache(SpanEncoder(tokenizer_json))
            token_ids, offsets = cache.ids(chunk["text"])
            ids_with_eos = np.insert(token_ids, offsets[1:], eos_id).astype(token_dtype)
            sort_keys = chunk["doc_id"].fill_null(_NULL_SORT_KEY).to_numpy()
            yield pa.record_batch(
                {
                    "range": range_bounds.searchsorted(sort_keys).astype(np.int32),
                    "doc_id": chunk["doc_id"],
                    "ids": to_binary(ids_with_eos, offsets + np.arange(len(offsets))),
                }
            )

    def write_files(batches: Batches) -> Batches:
        for file_name, rows in _split_into_files(batches, 2 * range_bytes):
            token_ids, offsets = from_binary(rows["ids"], token_dtype)
            doc_ids = rows["doc_id"].combine_chunks()
            sequences = sequence_format.documents_to_sequences(
                doc_ids, token_ids, offsets, sequence_length, pad_id
            )
            temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
            file_system.create_dir(root)
            sequence_format.write_file(file_system, temp_path, sequences)
            file_system.move(temp_path, f"{root}/{file_name}")
            counts = {
                "documents": len(rows),
                "tokens": len(token_ids),
                "sequences": len(sequences),
            }
            yield pa.RecordBatch.from_pylist([{"file": file_name} | counts])

    num_tasks = max(
        get_partition_count(corpus_bytes, _TOKENIZE_BYTES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    tokens = texts.coalesce(num_tasks).mapInArrow(
        tokenize, "range int, doc_id long, ids binary"
    )
    ordered = repartition_round_robin(
        tokens, "range", len(range_bounds) + 1
    ).sortWithinPartitions("range", "doc_id", "ids")
    offset_columns = {
        f"first_{unit}": exclusive_running_sum(f"{unit}s", "file")
        for unit in ("token", "sequence")
    }
    ordered.mapInArrow(write_files, _MANIFEST_SCHEMA).withColumns(
        offset_columns
    ).write.parquet((target / MANIFEST).path)
    return read_manifest(spark, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory's token file manifest. Fails unless the write has completed."""
    return spark.read.parquet(
        (Location(spark, directory) / MANIFEST / "*.parquet").path
    )


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read all documents in a directory, using only its token files and manifest.

    Returns ``doc_id``, ``start`` (the total token count of all preceding documents), ``n_tokens``
    and ``ids`` (token ids as little-endian 32-bit integers). Padding is excluded.
    """
    file_system, root = Location(spark, directory).for_tasks()

    def read_files(batches: Batches) -> Batches:
        for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
            reader = sequence_format.open_file(
                file_system, f"{root}/{manifest_entry['file']}"
            )
            doc_ids, token_ids, offsets = sequence_format.sequences_to_documents(
                reader.read_all()
            )
            for doc_slice in iter_bounded_slices(np.diff(offsets), CHUNK_BYTES // 4):
                chunk_offsets = offsets[doc_slice.start : doc_slice.stop + 1]
                chunk_tokens = (
                    token_ids[chunk_offsets[0] : chunk_offsets[-1]]
                    .to_numpy()
                    .astype("<u4")
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[doc_slice],
                        "start": manifest_entry["first_token"] + chunk_offsets[:-1],
                        "n_tokens": np.diff(chunk_offsets),
                        "ids": to_binary(
                            chunk_tokens, chunk_offsets - chunk_offsets[0]
                        ),
                    }
                )

    files = read_manifest(spark, directory).select("file", "first_token")
    num_tasks = max(min(files.count(), get_task_count(spark)), 1)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return files.repartition(num_tasks).mapInArrow(read_files, schema)


def _compute_range_bounds(texts: DataFrame, range_bytes: int) -> tuple[int, np.ndarray]:
    """Estimate the corpus size and the inclusive upper id of each range of about ``range_bytes``.

    Documents are sampled in proportion to their size, and evenly spaced samples become the bounds.
    At most ``BROADCAST_ROWS`` bounds are collected; ranges that are oversized because of this cap
    are written as multiple files.
    """
    bytes_per_sample = get_partition_count(range_bytes, _SAMPLES_PER_RANGE)
    doc_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
    samples_per_doc = (
        (doc_bytes + pmod(xxhash64("doc_id"), lit(bytes_per_sample))) / bytes_per_sample
    ).cast("int")
    repeated_ids = array_repeat(
        coalesce("doc_id", lit(_NULL_SORT_KEY)), samples_per_doc
    )
    with materialized(texts.select(explode(repeated_ids).alias("doc_id"))) as samples:
        num_samples = samples.count()
        stride = max(
            _SAMPLES_PER_RANGE, get_partition_count(num_samples, BROADCAST_ROWS)
        )
        if num_samples <= stride:
            return num_samples * bytes_per_sample, np.zeros(0, np.int64)
        numbered_samples = with_row_numbers(
            samples, [asc("doc_id")], "mark", num_samples
        )
        range_bounds = numbered_samples.filter(col("mark") % stride == 0).toArrow()[
            "doc_id"
        ]
        return num_samples * bytes_per_sample, np.unique(range_bounds)


def _split_into_files(
    batches: Batches, max_bytes: int
) -> Iterator[tuple[str, pa.Table]]:
    """Yield (file name, rows) for each sorted range, splitting ranges larger than ``max_bytes``."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch["range"].to_numpy()))
    )
    for range_id, range_batches in groupby(runs, lambda run: run["range"][0].as_py()):
        for part, rows in enumerate(_chunk_batches(range_batches, max_bytes)):
            yield f"{range_id:07d}-{part:07d}.arrow", rows


def _chunk_batches(batches: Batches, max_bytes: int) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    yield pa.Table.from_batches(buffer)
