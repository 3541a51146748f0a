"""Approximate maximum inner product search with an LSH forest (Bawa et al. 2005).

Each tree hashes a vector to a long string of random-hyperplane bits and is stored as a sorted array
of those hashes. A query descends each tree to its longest matching prefix. All trees then ascend
in sync, one bit at a time, until they yield enough distinct candidates, which are scored exactly.
Rows are augmented with an extra dimension that equalizes their norms, so a small angle implies a
large inner product (Neyshabur and Srebro 2015).

The number of candidates needed depends on the data: a few percent of a shard for clustered vectors,
and a third or more for unstructured ones. Each shard therefore calibrates it on a sample of its rows.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min

from quarterwatt.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    reuse_freed_memory,
)
from quarterwatt.llm.vector_search import SHARD_ROWS, search_shards

NUM_TREES = 192
TARGET_RECALL = 0.96
CALIBRATION_ROWS = 64

_STRING_BITS = 32
# Prefixes that drop at least this many bits use a lookup table instead of binary search.
_UNLISTED_BITS = 19
_CANDIDATES_PER_RESULT = 8
_VECTOR_BATCH_SIZE = 256
_ENTRY_BATCH_SIZE = 2_000_000


def approximate_top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    trees: int = NUM_TREES,
    target_recall: float = TARGET_RECALL,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top k.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. The score is the
    double-precision inner product, ties go to the smaller id, and a query never matches its own id.
    Rows with a null id or a null, empty, all-zero or non-finite vector are excluded. Only vectors
    of the same dimension are compared, and duplicate rows count once. If either input is empty, the
    result is empty.

    Args:
        target_recall: the recall relative to brute-force search that each shard must reach, using
            up to ``CALIBRATION_ROWS`` of its own rows as queries. All rows are indexed.
    """
    is_nonzero = (array_max("embedding") != 0) | (array_min("embedding") != 0)
    build_index = partial(PrefixForest, k=k, trees=trees, target_recall=target_recall)
    queries = queries.filter(is_nonzero)
    rows = rows.filter(is_nonzero)
    return search_shards(queries, rows, k, build_index, "double", shard_rows)


class PrefixForest:
    """LSH forest index for one shard. Call the instance to search a batch of queries."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        trees: int,
        target_recall: float,
    ):
        reuse_freed_memory()
        self.ids, self.vectors, self.k = ids, vectors, k
        shape = vectors.shape[1] + 1, trees * _STRING_BITS
        self.planes = np.random.default_rng(0).standard_normal(shape, np.float32)

        scaled = vectors / np.abs(vectors).max()
        squared_norms = (scaled**2).sum(axis=1)
        hashes = self._strings(
            np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
        ).ravel()
        self.rough_vectors = (scaled / np.sqrt(squared_norms.max())).astype(np.float32)
        order = hashes.argsort()
        self.strings = hashes[order]
        self.rows = (order // trees).astype(np.int32)
        num_buckets = trees << (_STRING_BITS - _UNLISTED_BITS)
        self.starts = lengths_to_offsets(
            np.bincount(hashes >> _UNLISTED_BITS, minlength=num_buckets)
        )
        self.wanted = min(_CANDIDATES_PER_RESULT * k, len(ids))
        self._calibrate(target_recall)

    def __call__(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        results = []
        for start in range(0, len(queries), _VECTOR_BATCH_SIZE):
            candidate_mask = self.candidates(
                queries[start : start + _VECTOR_BATCH_SIZE]
            )
            for query_index, is_candidate in enumerate(candidate_mask, start):
                rows = np.flatnonzero(
                    is_candidate & (self.ids != query_ids[query_index])
                )
                rows = self._contenders(rows, queries[query_index])
                scores = np.einsum("rc,c->r", self.vectors[rows], queries[query_index])
                top_k = np.lexsort((self.ids[rows], -scores))[: self.k]
                results.append(
                    (
                        np.full(len(top_k), query_index),
                        self.ids[rows[top_k]],
                        scores[top_k],
                    )
                )
        return tuple(map(np.concatenate, zip(*results)))

    def candidates(self, queries: np.ndarray) -> np.ndarray:
        """Return a boolean (query, row) mask of the candidates found by ascending the trees."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        hashes = self._strings(np.pad(scaled, [(0, 0), (0, 1)]))
        # The longest prefix match is one of the two hashes adjacent to the query's insertion point.
        low = self.strings.searchsorted(hashes.T).T
        adjacent_hashes = self.strings.take([low - 1, low], mode="clip")
        unmatched_bits = np.frexp((adjacent_hashes ^ hashes).min(axis=0))[1]

        high = low.copy()
        needs_more = np.ones(len(queries), bool)
        candidate_mask = np.zeros((len(queries), len(self.ids)), bool)
        for dropped_bits in range(unmatched_bits.min(), _STRING_BITS + 1):
            tree, query = np.nonzero(
                (needs_more[:, None] & (unmatched_bits <= dropped_bits)).T
            )
            prefixes = hashes[query, tree] >> dropped_bits << dropped_bits
            bounds = np.array([prefixes, prefixes + (1 << dropped_bits)])
            if dropped_bits >= _UNLISTED_BITS:
                new_low, new_high = self.starts[bounds >> _UNLISTED_BITS]
            else:
                new_low, new_high = self.strings.searchsorted(bounds)
            self._offer(candidate_mask, query, new_low, low[query, tree])
            self._offer(candidate_mask, query, high[query, tree], new_high)
            low[query, tree], high[query, tree] = new_low, new_high
            # Counting duplicates gives a cheap upper bound; skip queries still below the target.
            for query_index in np.flatnonzero(
                needs_more & ((high - low).sum(axis=1) >= self.wanted)
            ):
                needs_more[query_index] = (
                    np.count_nonzero(candidate_mask[query_index]) < self.wanted
                )
            if not needs_more.any():
                break
        return candidate_mask

    def _contenders(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Prune candidates using float32 scores, allowing for worst-case rounding error."""
        if len(rows) <= self.k:
            return rows
        query = (query / np.abs(query).max()).astype(np.float32)
        scores = self.rough_vectors.take(rows, axis=0) @ query
        tolerance = (
            2 * (len(query) + 2) * np.finfo(np.float32).eps * np.linalg.norm(query)
        )
        return rows[scores >= np.partition(scores, -self.k)[-self.k] - tolerance]

    def _calibrate(self, target_recall: float) -> None:
        """Increase the candidate count until recall on the sampled rows reaches the target."""
        num_rows = len(self.ids)
        sample_rows = np.random.default_rng(0).permutation(num_rows)[:CALIBRATION_ROWS]
        scores = self.vectors[sample_rows] @ self.vectors.T
        scores[np.arange(len(sample_rows)), sample_rows] = -np.inf
        true_neighbors = np.argsort(-scores, axis=1, kind="stable")[:, : self.k]
        while self.wanted < num_rows:
            candidate_mask = self.candidates(self.vectors[sample_rows])
            if (
                np.take_along_axis(candidate_mask, true_neighbors, axis=1).mean()
                >= target_recall
            ):
                break
            self.wanted = min(self.wanted * 5 // 4, num_rows)

    def _offer(
        self,
        candidate_mask: np.ndarray,
        query_indices: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ):
        sizes = stops - starts
        for chunk in iter_bounded_slices(sizes, _ENTRY_BATCH_SIZE):
            rows = self.rows[concat_ranges(starts[chunk], sizes[chunk])]
            candidate_mask[np.repeat(query_indices[chunk], sizes[chunk]), rows] = True

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        """Hash each vector for each tree, prefixing the tree index so hashes sort by tree first."""
        batches = np.array_split(
            vectors.astype(np.float32), len(vectors) // _VECTOR_BATCH_SIZE + 1
        )
        bits = np.concatenate(
            [np.packbits(batch @ self.planes > 0, axis=1) for batch in batches]
        )
        hashes = bits.view(">u4").astype(np.int64)
        return hashes | np.arange(hashes.shape[1]) << _STRING_BITS
