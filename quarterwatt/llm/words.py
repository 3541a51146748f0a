"""Vectorized tokenization and word hashing for batches of texts, without creating Python strings."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterwatt.llm.arrays import (
    from_binary,
    hash_pair,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mix64,
    segment_sums,
)

# Lookup tables marking which byte values belong to a word. Non-ASCII bytes always do.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS = bytes(byte > 127 or bytes([byte]).isalpha() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges in a shared buffer.

    Attributes:
        data: the texts' UTF-8 bytes, with a space before each text and padding at the end.
        starts: each word's byte offset in ``data``.
        lengths: each word's length in bytes.
        offsets: the index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, word_bytes: bytes = NON_SPACE
    ) -> "Words":
        """Tokenize each text into maximal runs of ``word_bytes``. Null texts yield no words."""
        raw, text_offsets = from_binary(texts)
        data = np.insert(raw, text_offsets[:-1], ord(" ")).tobytes() + b" " * 9
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        offsets = starts.searchsorted(text_offsets + np.arange(len(text_offsets)))
        return cls(
            np.frombuffer(data, np.uint8), starts, boundaries[1::2] - starts, offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.offsets)

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to the first eight bytes of each range of ``data`` as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        hashes = hash_pair(mix64(self.read(self.starts, self.lengths)), self.lengths)
        long_ids = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_ids] - 1) // 8
        word_ids = np.repeat(long_ids, n_tail_chunks)
        byte_pos = 8 * concat_ranges(1, n_tail_chunks)
        tails = self.read(
            self.starts[word_ids] + byte_pos, self.lengths[word_ids] - byte_pos
        )
        tails = segment_sums(
            hash_pair(mix64(tails), byte_pos), lengths_to_offsets(n_tail_chunks)
        )
        hashes[long_ids] = hash_pair(hashes[long_ids], tails)
        return hashes

    def distinct(self) -> tuple["Words", np.ndarray]:
        """Deduplicate by hash, returning the unique words and each word's index into them."""
        encoded = pc.dictionary_encode(pa.array(self.hashes()))
        inverse = encoded.indices.to_numpy().astype(np.intp)
        unique_ids = np.empty(len(encoded.dictionary), np.intp)
        unique_ids[inverse] = np.arange(len(inverse))
        starts = self.starts[unique_ids]
        lengths = self.lengths[unique_ids]
        offsets = np.array([0, len(unique_ids)])
        return replace(self, starts=starts, lengths=lengths, offsets=offsets), inverse
