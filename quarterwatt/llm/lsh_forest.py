"""MinHash signatures and an LSH forest for finding similar document candidates (Bawa et al. 2005).

A signature is split into one key of eight labels per tree, and each tree is represented by its
sorted keys. Keys are grouped into regions by prefix, which grows from four labels to eight until
the region holds only a few documents; these all become candidate pairs. Sparse regions therefore
match on short prefixes and dense regions on long ones. If a region is still oversized at eight
labels, adjacent documents are paired in a chain so that none is dropped. A pair with similarity s
is thus missed with a probability of at most (1 - s ** 8) ** trees, or (1 - s ** 4) ** trees outside
dense regions; for s = 0.8 and 48 trees, that is 1.5e-4 and 1e-11 respectively.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, lit

from quarterwatt.llm.arrays import (
    hash_pair,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
)
from quarterwatt.llm.frames import Batches, iter_pages, get_task_count
from quarterwatt.llm.words import Words

NUM_TREES = 48
REGION_ROWS = 8
PAGE_ROWS = 500_000

_DEPTH = 8
_LABEL_BITS = 16
_PREFIX_DEPTH = 4
_SKETCH_DEVIATIONS = 5
_SCAN_ARROW_SCHEMA = pa.schema(
    {
        "one": "int64",
        "other": "int64",
        "in_crowd": "bool",
        "stem": "int64",
        "twig": "int64",
    }
)
_SCAN_SCHEMA = "one long, other long, in_crowd boolean, stem long, twig long"


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles, and their offsets.

    A to Z are lowercased. A text with fewer than ``shingle_size`` words yields one shingle, and a
    text without words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    word_counts = np.repeat(words.counts, counts)
    shingles = hashes[starts]
    for step in range(1, shingle_size):
        extended = hash_pair(shingles, hashes.take(starts + step, mode="clip"))
        shingles = np.where(word_counts > step, extended, shingles)
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets, offsets[1:]):
        shingles[start:stop].sort()
    unique_indices = run_offsets(shingles, np.repeat(offsets[:-1], counts))[:-1]
    return shingles[unique_indices], unique_indices.searchsorted(offsets)


def compute_minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, trees: int
) -> tuple[pa.Array, pa.Array]:
    """Compute the ``keys`` and ``sketch`` of each shingle set.

    A tree's key is two integers of four labels each: the prefix (``stem``) and the suffix
    (``twig``). The sketch holds one more bit per MinHash value, for cheap similarity estimation.
    """
    seeds = np.arange(1, trees * _DEPTH + 1, dtype=np.uint64)
    values = (shingles >> 32).astype(np.uint32)
    nonempty_sets = np.flatnonzero(np.diff(offsets))
    minhashes = np.zeros((len(offsets) - 1, len(seeds)), np.uint64)
    permuted = np.empty_like(values)
    starts = offsets[nonempty_sets]
    for i, multiplier in enumerate(mix64(seeds).astype(np.uint32) | 1):
        np.multiply(values, multiplier, out=permuted)
        minhashes[nonempty_sets, i] = np.minimum.reduceat(permuted, starts)
    hashed = hash_pair(minhashes, seeds)
    sketch_bits = np.pad(hashed >> 63 > 0, [(0, 0), (0, -len(seeds) % 64)])
    return _to_int64_lists(hashed.astype(np.uint16)), _to_int64_lists(
        np.packbits(sketch_bits, axis=1)
    )


def scan_trees(
    signatures_df: DataFrame, trees: int, page_rows: int = PAGE_ROWS
) -> DataFrame:
    """Sort all keys and scan them in pages; materialize the result for ``find_candidate_pairs``.

    Labels are hashed with their position in the signature, so all trees share one sort order
    without colliding. Rows are range-partitioned evenly, even if that splits a run of equal keys.
    """
    keys, tree = col("keys"), col("tree")
    entries_df = signatures_df.withColumn(
        "tree", explode(lit(list(range(trees))))
    ).select(
        keys[2 * tree].alias("stem"),
        keys[2 * tree + 1].alias("twig"),
        col("doc_id").alias("one"),
    )

    def scan_partition(batches: Batches) -> Batches:
        for page in iter_pages(batches, page_rows):
            yield _pair_neighbours(page)
            for boundary_rows in (
                page[:REGION_ROWS],
                page[REGION_ROWS:][-REGION_ROWS:],
            ):
                yield from pa.concat_tables(
                    [_SCAN_ARROW_SCHEMA.empty_table(), boundary_rows],
                    promote_options="default",
                ).to_batches()

    partitioned_df = entries_df.repartitionByRange(
        get_task_count(signatures_df.sparkSession), *entries_df.columns
    )
    return partitioned_df.sortWithinPartitions(*entries_df.columns).mapInArrow(
        scan_partition, _SCAN_SCHEMA
    )


def find_candidate_pairs(
    scanned_df: DataFrame, signatures_df: DataFrame, trees: int, threshold: float
) -> DataFrame:
    """Return (``one``, ``other``) pairs chained in an oversized region or with similar sketches.

    Rows at page boundaries are rescanned to recover pairs from regions split across pages.
    """

    def scan_boundaries(batches: Batches) -> Batches:
        yield from map(_pair_neighbours, iter_pages(batches, math.inf))

    boundary_df = scanned_df.filter("other IS NULL").repartition("stem")
    rescanned_df = boundary_df.sortWithinPartitions("stem", "twig", "one").mapInArrow(
        scan_boundaries, _SCAN_SCHEMA
    )
    pairs = (
        scanned_df.filter("other IS NOT NULL")
        .unionByName(rescanned_df)
        .groupBy("one", "other")
    )
    pairs = pairs.agg(F.max("in_crowd").alias("in_crowd"))
    for side in ("one", "other"):
        pairs = pairs.join(
            signatures_df.select("doc_id", "sketch").toDF(side, f"{side}_sketch"), side
        )

    num_bits = trees * _DEPTH
    mismatch_prob = (1 - threshold) / 2
    max_distance = num_bits * mismatch_prob + _SKETCH_DEVIATIONS * math.sqrt(
        num_bits * mismatch_prob * (1 - mismatch_prob)
    )
    hamming_distance = sum(
        bit_count(col("one_sketch")[i].bitwiseXOR(col("other_sketch")[i]))
        for i in range(math.ceil(num_bits / 64))
    )
    return pairs.filter(col("in_crowd") | (hamming_distance <= max_distance)).select(
        "one", "other"
    )


def _pair_neighbours(page: pa.Table) -> pa.RecordBatch:
    """Pair each sorted row with the next row of the same ``stem`` and the rest of its region."""
    stems, twigs, ids = (page[name].to_numpy() for name in ("stem", "twig", "one"))
    # Number of subsequent rows in each row's region; -1 while the region is oversized.
    rows_after = np.full(len(ids), -1)
    for depth in range(_PREFIX_DEPTH, _DEPTH + 1):
        prefixes = twigs.view(np.uint64) >> np.uint64(_LABEL_BITS * (_DEPTH - depth))
        offsets = run_offsets(stems, prefixes)
        sizes = np.diff(offsets)
        newly_resolved = (rows_after < 0) & np.repeat(sizes <= REGION_ROWS, sizes)
        rows_after[newly_resolved] = (
            np.repeat(offsets[1:] - 1, sizes) - np.arange(len(ids))
        )[newly_resolved]
    same_stem = np.append(stems[1:] == stems[:-1], False)
    same_key = same_stem & np.append(twigs[1:] == twigs[:-1], False)
    pair_counts = np.maximum(rows_after, same_stem)
    row_indices = np.repeat(np.arange(len(ids)), pair_counts)
    left_ids = ids[row_indices]
    right_ids = ids[row_indices + concat_ranges(1, pair_counts)]
    columns = [
        np.minimum(left_ids, right_ids),
        np.maximum(left_ids, right_ids),
        (same_key & (rows_after < 0))[row_indices],
    ]
    return pa.record_batch(
        columns + [pa.nulls(len(row_indices), pa.int64())] * 2, _SCAN_ARROW_SCHEMA
    )


def _to_int64_lists(matrix: np.ndarray) -> pa.Array:
    """Reinterpret the bytes of each row as a list of 64-bit integers."""
    rows = np.ascontiguousarray(matrix).view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )
