"""Gradient boosting training state, updated from statistics query results instead of raw rows.

Each pass over the data is a Spark job, so consecutive trees are pipelined. In each pass, one wave
(batch) of trees starts, every tree with open nodes gains a level, and the oldest wave is finalized.
A wave is sized so that its learning rates sum to about ``WAVE_RATE``, so a low learning rate needs
no more passes than a high one.

A tree selects its splits using residuals from the partial predictions of earlier, unfinished waves.
For mean regression, that is the only approximation: all sums, outputs and gains, the split order
and the leaf budget are based on the exact residuals of the earlier trees. For quantile regression,
the trees in a wave also compute their outputs from the same residuals.
"""

import math
import sys
from collections.abc import Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from quarterwatt.models.questions import (
    GRADIENT_STEPS,
    ErrorQuery,
    LeafMeanQuery,
    LeafQuantileQuery,
    StatsQuery,
    SplitQuery,
)
from quarterwatt.models.trees import Tree, make_leaf_nodes, build_node_table

# Stop early after this many rounds without an improvement in validation error.
PATIENCE = 10
WAVE_RATE = 0.3

# Cap the leaves per wave, because shared rows are counted for every pair of leaves.
_WAVE_LEAVES = 4096
_QUESTION_CELLS = 1 << 18


class Booster:
    """A gradient-boosted model, initialized with the target mean or quantile.

    Args:
        target_stats: the ``train_rows`` count, and the target ``mean`` and ``spread``.
        sample: a sample of target values, used to estimate the initial quantile.

    Attributes:
        trees: the finished trees, each scaled by the learning rate.
        train_rmse: the training RMSE after each evaluated tree.
        valid_mape: the validation MAPE after each evaluated tree, if there is validation data.
    """

    def __init__(
        self, settings: SimpleNamespace, width: int, target_stats, sample: np.ndarray
    ):
        self.settings = settings
        self._width = width
        quantile = settings.quantile
        self.start = (
            float(np.quantile(sample, quantile)) if quantile else target_stats.mean
        )
        self._unit = (1 if quantile else target_stats.spread or 1) / GRADIENT_STEPS
        self._columns = math.ceil(round(width * settings.feature_fraction, 9))
        leaf_limit = math.ceil(
            target_stats.train_rows * settings.row_fraction / settings.min_leaf_rows
        )
        max_wave_size = _WAVE_LEAVES // min(
            leaf_limit, settings.max_leaves, 2**settings.max_depth
        )
        wave_size = min(
            int(round(WAVE_RATE / settings.learning_rate, 9)), max_wave_size
        )
        self._wave_size = max(wave_size, 1) if settings.overlap else 1
        self.trees = []
        self.train_rmse = []
        self.valid_mape = []
        self._growing: dict[int, Tree] = {}
        self._open_nodes: dict[int, np.ndarray] = {}
        self._start_wave()

    @classmethod
    def restored(cls, state: dict) -> "Booster":
        """Restore a booster from the output of ``state()``."""
        booster = cls.__new__(cls)
        growing = [Tree(**tree) for tree in state["_growing"]]
        vars(booster).update(state, trees=[Tree(**tree) for tree in state["trees"]])
        booster._growing = {tree.number: tree for tree in growing}
        return booster

    def state(self) -> dict:
        """Return the state as plain data, to avoid serializing class definitions on every save."""
        trees, growing = (
            list(map(vars, group)) for group in (self.trees, self._growing.values())
        )
        return vars(self) | {"trees": trees, "_growing": growing}

    @property
    def best_round(self) -> int:
        """The first round with the lowest validation error, or the last without validation data."""
        return (
            int(np.argmin(self.valid_mape)) + 1
            if self.valid_mape
            else len(self.train_rmse)
        )

    @property
    def is_done(self) -> bool:
        """Whether all rounds have completed or early stopping has triggered."""
        return len(self.train_rmse) == min(
            self.settings.n_trees, self.best_round + PATIENCE
        )

    @property
    def measured(self) -> list[Tree]:
        """The finished trees that have been evaluated."""
        return self.trees[: len(self.train_rmse)]

    @property
    def pending(self) -> list[Tree]:
        """The trees that are awaiting evaluation or still growing, in boosting order."""
        return [*self.trees[len(self.train_rmse) :], *self._growing.values()]

    @property
    def work_per_row(self) -> float:
        """The estimated number of histogram cell updates per row in one pass."""
        settings = self.settings
        return (
            self._wave_size * settings.max_depth * self._columns * settings.row_fraction
        )

    def questions(self) -> list[StatsQuery]:
        """Build the statistics queries for the next pass."""
        settings = self.settings
        n_finished = len(self.trees)
        queries = [
            ErrorQuery(index + 1) for index in range(len(self.train_rmse), n_finished)
        ]
        oldest_wave = list(self._growing.values())[: self._wave_size]
        if oldest_wave and not any(
            tree.number in self._open_nodes for tree in oldest_wave
        ):
            leaf_query_cls = LeafQuantileQuery if settings.quantile else LeafMeanQuery
            queries.append(leaf_query_cls(n_finished, oldest_wave, settings))
        batch_size = max(_QUESTION_CELLS // (self._columns * settings.max_bins), 1)
        for tree_id, node_ids in self._open_nodes.items():
            n_prior, tree = (
                tree_id - 1
            ) // self._wave_size * self._wave_size, self._growing[tree_id]
            for batch in (
                node_ids[i : i + batch_size]
                for i in range(0, len(node_ids), batch_size)
            ):
                queries.append(
                    SplitQuery(n_prior, (tree,), settings, batch, self._unit)
                )
        return queries

    def advance(self, results: Sequence) -> None:
        """Apply the results of a pass, one per query in ``questions()`` order."""
        splits_by_tree = {tree_id: [] for tree_id in self._open_nodes}
        for query, result in zip(self.questions(), results, strict=True):
            if isinstance(query, SplitQuery):
                splits_by_tree[query.trees[0].number].append(result)
            elif isinstance(query, ErrorQuery):
                self._record(*result)
            else:
                self.trees += result
                self._growing = dict(list(self._growing.items())[len(result) :])
        for tree_id, splits in splits_by_tree.items():
            self._add_level(self._growing[tree_id], splits)
        if self.settings.overlap or not self._growing:
            self._start_wave()

    def nodes(self, edges: np.ndarray) -> pa.Table:
        """Return the model's node table (see ``build_node_table``) as of its best round."""
        base_tree = Tree(0, np.zeros(0, int), 0, make_leaf_nodes(np.zeros(1), 0))
        base_tree.nodes["output"] = self.start
        return build_node_table([base_tree, *self.trees[: self.best_round]], edges)

    def _record(self, rmse: float, mape: float | None) -> None:
        if not self.is_done:
            self.train_rmse.append(rmse)
            self.valid_mape += [] if mape is None else [mape]

    def _start_wave(self) -> None:
        settings = self.settings
        n_started = len(self.trees) + len(self._growing)
        for tree_id in range(
            n_started + 1, min(n_started + self._wave_size, settings.n_trees) + 1
        ):
            shuffled = np.random.default_rng([settings.seed, tree_id]).permutation(
                self._width
            )
            row_rng = np.random.default_rng(
                [settings.seed, (tree_id - 1) // settings.redraw_rounds]
            )
            columns = np.sort(shuffled[: self._columns])
            row_seed = int(row_rng.integers(2**32)) | 1
            self._growing[tree_id] = Tree(
                tree_id, columns, row_seed, make_leaf_nodes(np.zeros(1), 0)
            )
            self._open_nodes[tree_id] = np.zeros(1, np.intp)

    def _add_level(self, tree: Tree, splits: list[tuple]) -> None:
        settings = self.settings
        depth = tree.nodes["depth"][-1] + 1
        nodes = np.concatenate(
            [tree.nodes, *(split[2] for split in splits)], dtype=tree.nodes.dtype
        )
        for parent_ids, parents, _ in splits:
            nodes[parent_ids] = parents
        tree = tree.with_nodes(nodes)
        if len(nodes) >= 2 * settings.max_leaves:
            # Safe to prune now: deeper splits can only push pruned ones further past the leaf budget.
            tree, _ = tree.best_first(settings)
        has_enough_rows = tree.nodes["node_rows"] >= 2 * settings.min_leaf_rows
        open_node_ids = np.flatnonzero(has_enough_rows & (tree.nodes["depth"] == depth))
        self._growing[tree.number], self._open_nodes[tree.number] = tree, open_node_ids
        if depth >= settings.max_depth or not len(open_node_ids):
            del self._open_nodes[tree.number]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
