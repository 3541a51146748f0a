"""Queries for the statistics that a booster needs during training.

Each block of rows computes partial statistics for a query with ``tally``. Spark sums them by query,
and the reducing task calls ``decide`` on the total, so histograms never leave the executors.
Statistics are integers and sampling depends only on the row key, so the decisions are independent
of how the rows are partitioned.

A block is a dict with quantized feature ``codes``, the ``target``, 32-bit row ``keys`` and an
``is_valid`` flag for validation rows, which are evaluated but not trained on.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
from pyspark import cloudpickle

from quarterwatt.models.trees import (
    CODE_RANGE,
    Tree,
    count_dropped_bits,
    make_leaf_nodes,
    merit,
    compute_node_output,
)

PartialStats = Sequence[np.ndarray]
SparseStats = tuple[np.ndarray | None, PartialStats]

BLOCK_ROWS = 1 << 16
# Split finding uses gradients quantized to this many steps across the target range.
GRADIENT_STEPS = 1 << 18

# Each row adds 2**_ONE_ROW_BITS to its gradient, so one exact block sum also encodes the row count.
_ONE_ROW_BITS = 36
_FRACTION = 2.0**24
_ERROR_UNITS = np.array([2.0**10, 2.0**30])
_ERROR_BINS = 512
_ERROR_BINS_PER_LOG = 20
# Minimum rows per cell for two features to share a joint histogram.
_ROWS_PER_PAIRED_CELL = 2
# If more than this fraction of a block is selected, zero-weighting the rest is cheaper than
# filtering it out.
_MOST_PICKED_ROWS = 0.75
# A histogram is shuffled in dense form if at least this fraction of its cells is non-empty.
_MOST_THINNED_CELLS = 0.7


@dataclass(frozen=True)
class ErrorQuery:
    """Query for the training and validation error of the first ``after`` trees."""

    after: int
    trees = ()
    cells = 4

    def tally(self, block: dict, errors: np.ndarray, _: list) -> PartialStats:
        """Return error sums (squared for training, relative for validation) and row counts."""
        dataset_idx = int(block["is_valid"])
        totals = np.zeros((2, 2))
        losses = np.abs(errors / block["target"]) if dataset_idx else errors**2
        totals[:, dataset_idx] = np.rint(losses * _ERROR_UNITS[dataset_idx]).sum(), len(
            errors
        )
        return list(totals)

    def decide(self, totals: PartialStats) -> tuple[float, float | None]:
        """Return the training RMSE and the validation MAPE (None without validation rows)."""
        sums, counts = totals
        mse, relative_error = (sums / _ERROR_UNITS / np.maximum(counts, 1)).tolist()
        return mse**0.5, 100 * relative_error if counts[1] else None


@dataclass(frozen=True)
class SplitQuery:
    """Query for the best splits of one tree's ``nodes``, given the residuals of ``after`` trees."""

    after: int
    trees: tuple[Tree]
    settings: SimpleNamespace
    nodes: np.ndarray
    unit: float

    @property
    def cells(self) -> int:
        """The number of histogram cells."""
        return len(self.nodes) * len(self.trees[0].columns) * self.settings.max_bins

    def tally(
        self, block: dict, errors: np.ndarray, leaf_ids: list[np.ndarray]
    ) -> PartialStats:
        """Return counts and gradient sums of the sampled rows by feature, node and bin."""
        (tree,), bins, quantile = (
            self.trees,
            self.settings.max_bins,
            self.settings.quantile,
        )
        size = len(self.nodes) * bins
        codes = block["codes"]
        offsets = np.full(len(tree.nodes), size, np.min_scalar_type(size))
        offsets[self.nodes] = np.arange(0, size, bins)
        offsets = _take_unchecked(offsets, leaf_ids[0])
        is_used = (offsets < size) & _is_sampled(block, tree, self.settings)
        num_used = np.count_nonzero(is_used)
        row_idx = (
            None
            if num_used > _MOST_PICKED_ROWS * len(is_used)
            else np.flatnonzero(is_used)
        )
        offsets = _take_unchecked(offsets, row_idx)
        gradients = _take_unchecked(errors, row_idx)
        gradients = quantile - (gradients <= 0) if quantile else gradients
        weights = np.rint(gradients * (1 / self.unit)).clip(
            -GRADIENT_STEPS, GRADIENT_STEPS
        )
        weights += 2.0**_ONE_ROW_BITS
        if num_used < len(weights):
            weights *= is_used
            offsets *= is_used

        packed = np.empty((len(tree.columns), size), np.int64)
        width = self._bin_width >> count_dropped_bits(codes.dtype)
        binned = (
            _take_unchecked(codes[column], row_idx) // width for column in tree.columns
        )
        # Build a joint histogram of two features in one scan, then take its marginal for each.
        num_pairs = (
            len(packed) // 2
            if size * bins * _ROWS_PER_PAIRED_CELL <= len(weights)
            else 0
        )
        for hist_a, hist_b in packed[: 2 * num_pairs].reshape(
            num_pairs, 2, len(self.nodes), bins
        ):
            cells = np.add(offsets, next(binned), dtype=np.uint16) * bins + next(binned)
            joint = np.bincount(cells, weights, size * bins).reshape(-1, bins, bins)
            hist_a[:], hist_b[:] = np.einsum("nab->na", joint), np.einsum(
                "nab->nb", joint
            )
        for hist, column_bins in zip(packed[2 * num_pairs :], binned):
            hist[:] = np.bincount(offsets + column_bins, weights, size)
        counts = packed + (1 << _ONE_ROW_BITS - 1) >> _ONE_ROW_BITS
        return counts, packed - (counts << _ONE_ROW_BITS)

    def decide(self, totals: PartialStats) -> tuple[np.ndarray, ...]:
        """Return the IDs, updated records and children of nodes whose gain exceeds ``min_gain``."""
        (tree,), settings = self.trees, self.settings
        shape = len(tree.columns), len(self.nodes), settings.max_bins
        counts, sums = (
            total.reshape(shape).cumsum(axis=2, dtype=np.int64) for total in totals
        )
        node_stats = counts[0, :, -1], sums[0, :, -1] * self.unit

        def get_child_stats(cells: np.ndarray) -> tuple[tuple, tuple]:
            node_idx = cells // settings.max_bins % len(self.nodes)
            left = counts.take(cells), sums.take(cells) * self.unit
            return left, (
                node_stats[0].take(node_idx) - left[0],
                node_stats[1].take(node_idx) - left[1],
            )

        # Skip empty bins: they give the same split as the previous bin, which wins the tie.
        is_candidate = (totals[0].reshape(shape) > 0) & (
            counts >= settings.min_leaf_rows
        )
        candidates = np.flatnonzero(
            is_candidate & (counts <= node_stats[0][:, None] - settings.min_leaf_rows)
        )
        scores, (left, right) = np.full(shape, -np.inf), get_child_stats(candidates)
        scores.put(candidates, merit(*left, settings) + merit(*right, settings))

        node_indices = np.arange(len(self.nodes))
        columns = scores.max(axis=2).argmax(axis=0)
        best = columns, node_indices, scores[columns, node_indices].argmax(axis=1)
        gains = scores[best] - merit(*node_stats, settings)
        should_split = gains > settings.min_gain
        best = tuple(index[should_split] for index in best)

        parents = tree.nodes[self.nodes[should_split]]
        parents["feature"], parents["gain"] = tree.columns[best[0]], gains[should_split]
        parents["cut"] = (best[2] + 1) * self._bin_width - 1
        child_stats = zip(*get_child_stats(np.ravel_multi_index(best, shape)))
        row_counts, residuals = (np.column_stack(pair).ravel() for pair in child_stats)
        children = make_leaf_nodes(row_counts, tree.nodes["depth"][-1] + 1)
        if not settings.quantile:
            children["output"] = compute_node_output(row_counts, residuals, settings)
        return self.nodes[should_split], parents, children

    @property
    def _bin_width(self) -> int:
        return -(-CODE_RANGE // self.settings.max_bins)


@dataclass(frozen=True)
class LeafMeanQuery:
    """Query for the leaf values of consecutive ``trees``, once all earlier trees are finalized.

    Each tree fits the residuals of the previous one. Counting the rows shared by each pair of
    leaves gives those residuals exactly, without another pass.
    """

    after: int
    trees: Sequence[Tree]
    settings: SimpleNamespace

    @property
    def cells(self) -> int:
        """The number of cells in the partial statistics."""
        leaf_counts = np.array([_leaf_count(tree) for tree in self.trees])
        return int(leaf_counts @ (leaf_counts.cumsum() - leaf_counts + 3))

    def tally(
        self, block: dict, errors: np.ndarray, leaf_ids: list[np.ndarray]
    ) -> PartialStats:
        """Return per-leaf statistics for each tree.

        In order: row counts, sums of the residuals' integer and fractional parts, and
        co-occurrence counts with the leaves of each earlier tree.
        """
        int_part = np.trunc(errors)
        parts = (int_part, np.rint((errors - int_part) * _FRACTION))
        totals = []
        previous = []
        for tree, nodes in zip(self.trees, leaf_ids):
            num_leaves, leaf_idx = _leaf_count(tree), _get_leaf_indices(tree, nodes)
            row_idx = np.flatnonzero(_is_sampled(block, tree, self.settings))
            sampled_leaves = _take_unchecked(leaf_idx, row_idx)
            totals.append(np.bincount(sampled_leaves, minlength=num_leaves))
            totals += [
                np.bincount(sampled_leaves, part.take(row_idx), num_leaves).astype(
                    np.int64
                )
                for part in parts
            ]
            for prev_num_leaves, prev_leaf_idx in previous:
                pairs = (
                    _take_unchecked(prev_leaf_idx, row_idx) * np.uint32(num_leaves)
                    + sampled_leaves
                )
                totals.append(
                    np.bincount(pairs, minlength=prev_num_leaves * num_leaves).reshape(
                        -1, num_leaves
                    )
                )
            previous.append((num_leaves, leaf_idx))
        return totals

    def decide(self, totals: PartialStats) -> list[Tree]:
        """Return the finalized trees, pruned to the splits that best-first growth would make."""
        totals = iter(totals)
        finalized = []
        leaf_outputs = []
        for unpruned in self.trees:
            counts = next(totals)
            residuals = next(totals) + next(totals) / _FRACTION
            for prev_outputs in leaf_outputs:
                residuals -= (prev_outputs[:, None] * next(totals)).sum(axis=0)
            tree, node_map = unpruned.measured(
                counts, residuals, self.settings
            ).best_first(self.settings)
            finalized.append(tree)
            leaf_outputs.append(tree.nodes["output"][node_map[~unpruned.is_split]])
        return finalized


@dataclass(frozen=True)
class LeafQuantileQuery:
    """Query for the residual quantile in each leaf of ``trees``."""

    after: int
    trees: Sequence[Tree]
    settings: SimpleNamespace

    @property
    def cells(self) -> int:
        """The number of histogram cells."""
        return sum(map(_leaf_count, self.trees)) * _ERROR_BINS

    def tally(
        self, block: dict, errors: np.ndarray, leaf_ids: list[np.ndarray]
    ) -> PartialStats:
        """Return each tree's residual counts and sums by leaf and log-scale bin."""
        scaled_errors = np.arcsinh(errors) * _ERROR_BINS_PER_LOG + _ERROR_BINS // 2
        bins = np.rint(scaled_errors).clip(0, _ERROR_BINS - 1).astype(np.intp)
        totals = []
        for tree, nodes in zip(self.trees, leaf_ids):
            row_idx = np.flatnonzero(_is_sampled(block, tree, self.settings))
            cells = (
                _get_leaf_indices(tree, nodes) * np.uint32(_ERROR_BINS) + bins
            ).take(row_idx)
            for weights in (None, np.rint(errors.take(row_idx) * _ERROR_UNITS[0])):
                total = np.bincount(cells, weights, _leaf_count(tree) * _ERROR_BINS)
                totals.append(total.astype(np.int64).reshape(-1, _ERROR_BINS))
        return totals

    def decide(self, totals: PartialStats) -> list[Tree]:
        """Return the finalized trees.

        Each leaf outputs the mean residual of its quantile bin, scaled by the learning rate.
        """
        finalized = []
        for tree, counts, sums in zip(self.trees, totals[::2], totals[1::2]):
            cum_counts = counts.cumsum(axis=1)
            nodes = tree.nodes.copy()
            reaches_quantile = cum_counts >= self.settings.quantile * cum_counts[:, -1:]
            cells = np.arange(len(counts)), reaches_quantile.argmax(axis=1)
            errors = sums[cells] / _ERROR_UNITS[0] / np.maximum(counts[cells], 1)
            nodes["output"][~tree.is_split] = self.settings.learning_rate * errors
            finalized.append(tree.with_nodes(nodes))
        return finalized


StatsQuery = ErrorQuery | SplitQuery | LeafMeanQuery | LeafQuantileQuery


def predicted(
    block: dict, outputs: np.ndarray | float, trees: Sequence[Tree]
) -> np.ndarray:
    """Return a block's predictions after adding the contributions of ``trees`` to ``outputs``."""
    tree_outputs = (
        _take_unchecked(tree.nodes["output"], tree.reach(block["codes"]))
        for tree in trees
    )
    return sum(tree_outputs, outputs)


def compute_block_stats(
    block: dict,
    outputs: np.ndarray | float,
    pending: Sequence[Tree],
    queries: Mapping[int, StatsQuery],
) -> Iterator[tuple[int, PartialStats]]:
    """Yield a block's (query ID, partial statistics) pairs for one model.

    ``queries`` must be ordered by ``after``. ``pending`` lists the trees, finalized or not, that
    follow those already included in ``outputs``.
    """
    errors = block["target"] - outputs
    queue = list(pending)
    leaf_cache = {}
    for query_id, query in queries.items():
        if block["is_valid"] and query.trees:
            return
        while queue and queue[0].number <= query.after:
            tree = queue.pop(0)
            nodes = leaf_cache.pop(tree.number, None)
            nodes = tree.reach(block["codes"]) if nodes is None else nodes
            errors -= _take_unchecked(tree.nodes["output"], nodes)
        for tree in query.trees:
            if tree.number not in leaf_cache:
                leaf_cache[tree.number] = tree.reach(block["codes"])
        yield query_id, query.tally(
            block, errors, [leaf_cache[t.number] for t in query.trees]
        )


def merge_stats(one: PartialStats, other: PartialStats) -> PartialStats:
    """Sum two sets of partial statistics, widening any types narrowed by ``downcast_stats``."""
    return [
        np.add(a, b, dtype=np.promote_types(a.dtype, np.int64))
        for a, b in zip(one, other)
    ]


def downcast_stats(stats: PartialStats) -> PartialStats:
    """Downcast int64 arrays to the smallest type that holds them, to reduce shuffle size."""
    return [
        (
            part.astype(np.min_scalar_type(-1 - np.abs(part).max()))
            if part.dtype == np.int64
            else part
        )
        for part in stats
    ]


def sparsify_stats(query: StatsQuery, stats: PartialStats) -> SparseStats:
    """Return a bitmask of the retained cells (None for all) and their downcast statistics.

    At deep levels a task has few rows per node, so most of its histogram bins are empty.
    """
    if isinstance(query, SplitQuery):
        has_rows = stats[0].ravel() > 0
        if 0 < np.count_nonzero(has_rows) < _MOST_THINNED_CELLS * len(has_rows):
            cells = np.flatnonzero(has_rows)
            return np.packbits(has_rows), downcast_stats(
                [_take_unchecked(part, cells) for part in stats]
            )
    return None, downcast_stats(stats)


def accumulate_stats(
    query: StatsQuery, total: PartialStats | None, update: SparseStats
) -> PartialStats:
    """Add a ``sparsify_stats`` result to the running total, if any. Mutates split histograms."""
    bitmask, stats = update
    if not isinstance(query, SplitQuery):
        return stats if total is None else merge_stats(total, stats)
    total = np.zeros((2, query.cells), np.int64) if total is None else total
    cells = (
        None if bitmask is None else np.flatnonzero(np.unpackbits(bitmask).view(bool))
    )
    for acc, part in zip(total, stats):
        if cells is None:
            acc += part.ravel()
        else:
            np.add.at(acc, cells, part.astype(np.int64))
    return total


def _take_unchecked(values: np.ndarray, indices: np.ndarray | None) -> np.ndarray:
    """Return the values at ``indices``, which must be in bounds, or all values if it is None."""
    return values if indices is None else values.take(indices, mode="wrap")


def _is_sampled(block: dict, tree: Tree, settings: SimpleNamespace) -> np.ndarray:
    return block["keys"] * tree.draw <= int(settings.row_fraction * (2**32 - 1))


def _leaf_count(tree: Tree) -> int:
    return (len(tree.nodes) + 1) // 2


def _get_leaf_indices(tree: Tree, nodes: np.ndarray) -> np.ndarray:
    leaf_idx = (~tree.is_split).cumsum() - 1
    return _take_unchecked(leaf_idx.astype(np.min_scalar_type(len(leaf_idx))), nodes)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
