"""Storage format for a folder of token sequences, with a random-access reader for training.

Each data file is an Arrow IPC file: a stream of record batches followed by a footer with their
offsets. Files are uncompressed, so memory-mapped reads are zero-copy. Each row holds one
sequence:

- ``ids``: a fixed-size list of token ids, using the narrowest type that fits the vocabulary;
- ``mask``: a fixed-size list of booleans, false for the padding in a file's last sequence;
- ``documents``: the ``doc_id`` and ``offset`` of each document that starts in the sequence.

Documents are stored contiguously and may span sequences, but never files. The Parquet table
``_manifest`` lists the files in order. It is written last, so its presence marks the folder as
complete.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem

MANIFEST = "_manifest"
# Number of sequences in every record batch except the last of each file.
SEQUENCES_PER_BATCH = 256

_MAX_OPEN_FILES = 64


class TokenSequence(NamedTuple):
    """One row of a data file. ``ids`` and ``mask`` are zero-copy views of the file's bytes."""

    ids: np.ndarray
    mask: pa.BooleanArray
    documents: list[dict]


class TokenSequences:
    """Random access by index to all sequences in a folder. Does not require a Spark session."""

    def __init__(self, folder: str):
        file_system, root = FileSystem.from_uri(folder)
        manifest = pq.read_table(f"{root}/{MANIFEST}", filesystem=file_system).sort_by(
            "file"
        )
        self._paths = [f"{root}/{name}" for name in manifest["file"].to_pylist()]
        self._firsts = manifest["first_sequence"].to_numpy()
        self._count = pc.sum(manifest["sequences"], min_count=0).as_py()
        self._open = lru_cache(_MAX_OPEN_FILES)(
            lambda path: open_file(file_system, path)
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, number: int) -> TokenSequence:
        number = range(self._count)[number]
        file_index = int(self._firsts.searchsorted(number, "right")) - 1
        batch_index, row_index = divmod(
            number - int(self._firsts[file_index]), SEQUENCES_PER_BATCH
        )
        columns = self._open(self._paths[file_index]).get_batch(batch_index).columns
        ids, mask, documents = (column[row_index].values for column in columns)
        return TokenSequence(ids.to_numpy(), mask, documents.to_pylist())


def documents_to_sequences(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    sequence_length: int,
    pad_id: int,
) -> pa.Table:
    """Build a data file's rows from concatenated token ``ids`` and per-document ``offsets``."""
    padding = -len(ids) % sequence_length
    mask = np.pad(np.ones(len(ids), bool), (0, padding))
    padded_ids = np.pad(ids, (0, padding), constant_values=pad_id)
    row_indices, positions = np.divmod(offsets[:-1], sequence_length)
    doc_starts = pa.StructArray.from_arrays(
        [doc_ids, positions.astype(np.int32)], ["doc_id", "offset"]
    )
    list_offsets = row_indices.searchsorted(
        np.arange(len(padded_ids) // sequence_length + 1)
    ).astype(np.int32)
    return pa.table(
        {
            "ids": pa.FixedSizeListArray.from_arrays(padded_ids, sequence_length),
            "mask": pa.FixedSizeListArray.from_arrays(mask, sequence_length),
            "documents": pa.ListArray.from_arrays(list_offsets, doc_starts),
        }
    )


def sequences_to_documents(
    sequences: pa.Table,
) -> tuple[pa.Array, pa.ChunkedArray, np.ndarray]:
    """Invert ``documents_to_sequences``. The token ids are not copied and may end in padding."""
    documents = sequences["documents"].combine_chunks()
    doc_ids, positions = documents.flatten().flatten()
    row_indices = documents.value_parent_indices().to_numpy()
    starts = row_indices * sequences["ids"].type.list_size + positions.to_numpy()
    num_tokens = pc.sum(pc.list_flatten(sequences["mask"])).as_py()
    return doc_ids, pc.list_flatten(sequences["ids"]), np.append(starts, num_tokens)


def write_file(file_system: FileSystem, path: str, sequences: pa.Table) -> None:
    """Write ``sequences`` to an Arrow IPC file."""
    with file_system.open_output_stream(path) as sink:
        with pa.ipc.new_file(sink, sequences.schema) as writer:
            writer.write_table(sequences, SEQUENCES_PER_BATCH)


def open_file(file_system: FileSystem, path: str) -> pa.RecordBatchFileReader:
    """Open a data file, memory-mapping it if local and otherwise reading batches on demand."""
    is_local = isinstance(file_system, LocalFileSystem)
    source = pa.memory_map(path) if is_local else file_system.open_input_file(path)
    return pa.ipc.open_file(source)
