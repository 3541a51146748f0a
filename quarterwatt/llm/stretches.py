"""Cache tokenisation results so that repeated spans of text are encoded only once.

Texts are split into spans before each whitespace run, and between a letter and a full stop or
comma. Tokenizers that pre-tokenise into words never merge across these boundaries, so a text's ids
are the concatenation of its spans' ids. More than 90% of spans are repeats.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from quarterwatt.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from quarterwatt.llm.words import Words

# Number of cache slots. The cache is cleared once more than this many spans have been inserted.
CACHE_SLOTS = 1 << 21
# The cache is also cleared once it holds more than this many token ids.
CACHE_IDS = 12_000_000

_SPACES = bytes(bytes([byte]).isspace() for byte in range(256))
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def split_into_spans(texts: pa.Array) -> Words:
    """Split texts into contiguous spans that cover every byte."""
    data, text_offsets = from_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    punct_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_byte = data.take(punct_positions - 1, mode="clip")
    lead_byte = data.take(punct_positions - 2, mode="clip")
    # UTF-8 characters with lead byte C3 are letters, except the multiplication and division signs.
    is_boundary[
        punct_positions[
            _IS_ASCII_LETTER[prev_byte]
            | (lead_byte == 0xC3) & (prev_byte != 0x97) & (prev_byte != 0xB7)
        ]
    ] = True

    is_space = np.frombuffer(data.tobytes().translate(_SPACES), bool)
    space_starts = np.flatnonzero(is_space[1:] > is_space[:-1]) + 1
    # Never split a whitespace run; non-ASCII whitespace has lead byte C2 or E1 to E3.
    two_byte_lead = data.take(space_starts - 2, mode="clip")
    three_byte_lead = data.take(space_starts - 3, mode="clip")
    is_boundary[
        space_starts[
            (two_byte_lead != 0xC2)
            & ((three_byte_lead < 0xE1) | (three_byte_lead > 0xE3))
        ]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(
        np.pad(data, (0, 8)),
        boundaries[:-1],
        np.diff(boundaries),
        boundaries.searchsorted(text_offsets),
    )


class SpanCache:
    """A direct-mapped cache for ``encode``, which maps spans to concatenated token ids and counts.

    Spans are keyed by their 64-bit hash, and a new span evicts any existing entry in its slot.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._clear()

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        _, counts, offsets = self._look_up(texts)
        return segment_sums(counts, offsets)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        starts, counts, offsets = self._look_up(texts)
        return (
            self._ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[offsets],
        )

    def _clear(self) -> None:
        # Each slot holds a hash and an int64 packing the ids' start (high 32 bits) and count (low).
        self._slots = np.zeros((CACHE_SLOTS, 2), np.int64)
        self._ids, self._taken_in = np.zeros(0, np.int32), 0

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        if self._taken_in > CACHE_SLOTS or len(self._ids) > CACHE_IDS:
            self._clear()
        spans = split_into_spans(texts)
        hashes = spans.hashes().view(np.int64)
        slots = hashes & (CACHE_SLOTS - 1)
        cached_hashes, id_ranges = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(cached_hashes != hashes)
        if len(misses):
            _, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[first_indices]
            data = spans.data.tobytes()
            byte_ranges = zip(
                spans.starts[unique_misses].tolist(),
                spans.lengths[unique_misses].tolist(),
            )
            ids, counts = self._encode(
                [
                    data[start : start + n].decode(errors="replace")
                    for start, n in byte_ranges
                ]
            )
            new_id_ranges = (
                len(self._ids) + lengths_to_offsets(counts)[:-1]
            ) << 32 | counts
            id_ranges[misses] = new_id_ranges[inverse]
            target_slots, first_per_slot = np.unique(
                slots[unique_misses], return_index=True
            )
            self._slots[target_slots] = np.column_stack(
                [hashes[unique_misses], new_id_ranges]
            )[first_per_slot]
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
            self._taken_in += len(unique_misses)
        return id_ranges >> 32, id_ranges & 0xFFFFFFFF, spans.offsets
