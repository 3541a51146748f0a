"""Vectorized CRC-32 over many byte ranges.

Ranges of equal length form the rows of one byte matrix, and their CRC registers are updated together,
one column at a time. The number of steps therefore depends on the range lengths, not the range count.

Matrices are at most ``CRC_BLOCK_BYTES`` wide. A longer range is split into a head followed by full
blocks, which form the rows of another matrix. Because a CRC is linear, the result is the XOR of the
registers of these parts, each advanced over as many zero bytes as there are bytes after it.
"""

from functools import reduce
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quarterwatt.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

CRC_BLOCK_BYTES = 64

# The reflected generator polynomial of the CRC-32 in zlib, gzip and Ethernet.
_POLYNOMIAL = np.uint32(0xEDB88320)
_BYTES = np.arange(256, dtype=np.uint32)
_TABLE = reduce(lambda crc, _: crc >> 1 ^ (crc & 1) * _POLYNOMIAL, range(8), _BYTES)
_BYTE_SHIFTS = np.array([0, 8, 16, 24], np.uint32)


def crc32_of_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the unsigned checksum of each byte range of ``data``, matching ``zlib.crc32``."""
    block_counts = np.maximum(lengths - 1, 0) // CRC_BLOCK_BYTES
    head_lengths = (lengths - block_counts * CRC_BLOCK_BYTES).astype(np.uint8)
    registers = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    sort_order = head_lengths.argsort(kind="stable")
    for run_start, run_end in pairwise(run_offsets(head_lengths[sort_order])):
        indices = sort_order[run_start:run_end]
        matrix = sliding_window_view(data, int(head_lengths[indices[0]]))[
            starts[indices]
        ]
        registers[indices] = _update_registers(registers[indices], matrix)
    if len(long_ranges := np.flatnonzero(block_counts)):
        block_starts = starts[long_ranges] + head_lengths[long_ranges]
        registers[long_ranges] = _update_registers_by_blocks(
            registers[long_ranges], data, block_starts, block_counts[long_ranges]
        )
    return ~registers


def _update_registers(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Update each CRC register with the bytes in its row of ``matrix``."""
    for column in matrix.T:
        registers = _TABLE.take(registers.astype(np.uint8) ^ column) ^ registers >> 8
    return registers


def _update_registers_by_blocks(
    registers: np.ndarray,
    data: np.ndarray,
    starts: np.ndarray,
    block_counts: np.ndarray,
) -> np.ndarray:
    """Update each CRC register with its full blocks, in a logarithmic number of steps."""
    block_indices = concat_ranges(0, block_counts)
    matrix = sliding_window_view(data, CRC_BLOCK_BYTES)[
        np.repeat(starts, block_counts) + block_indices * CRC_BLOCK_BYTES
    ]
    partial_crcs = np.concatenate(
        [registers, _update_registers(np.zeros(len(matrix), np.uint32), matrix)]
    )
    trailing_blocks = np.concatenate(
        [block_counts, np.repeat(block_counts, block_counts) - 1 - block_indices]
    )
    # Lookup table that advances each register byte over a run of zeros. The run doubles each iteration.
    skip_table = _update_registers(
        _BYTES << _BYTE_SHIFTS[:, None], np.zeros((1, CRC_BLOCK_BYTES), np.uint8)
    )
    while trailing_blocks.any():
        partial_crcs = np.where(
            trailing_blocks & 1,
            _apply_skip_table(skip_table, partial_crcs),
            partial_crcs,
        )
        skip_table = _apply_skip_table(skip_table, skip_table)
        trailing_blocks = trailing_blocks >> 1
    head_crcs, block_crcs = np.split(partial_crcs, [len(registers)])
    return head_crcs ^ np.bitwise_xor.reduceat(
        block_crcs, lengths_to_offsets(block_counts)[:-1]
    )


def _apply_skip_table(skip_table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    byte_lookups = [
        table.take(registers >> shift & 0xFF)
        for table, shift in zip(skip_table, _BYTE_SHIFTS)
    ]
    return np.bitwise_xor.reduce(byte_lookups)
