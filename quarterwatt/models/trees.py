"""Regression trees on quantized features, and the node table that stores trained models.

Like ``questions`` and ``growth``, this module is pickled by value for the executors.
"""

import heapq
import sys
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Features are quantized into this many quantile codes, which each model merges into its own bins.
NUM_CODES = 2048
# Codes span the full 16-bit range, so integer division yields any number of equal-width bins.
CODE_RANGE = 1 << 16
CODE_STEP = CODE_RANGE // NUM_CODES
LEAF = -1
# A row goes to child ``left`` if its feature is at most ``value``, and otherwise to ``left + 1``.
# A leaf adds its ``value`` to the prediction. Tree 0 is a single leaf that holds the base score.
NODE_SCHEMA = pa.schema(
    {
        "tree": "int32",
        "node": "int32",
        "feature": "int32",
        "left": "int32",
        "value": "double",
    }
)

_NODE_DTYPE = np.dtype(
    [
        *((name, np.float64) for name in ("residual", "output", "gain")),
        ("node_rows", np.int64),
        *((name, np.int32) for name in ("feature", "split_no")),
        *((name, np.uint16) for name in ("cut", "depth")),
    ]
)
# Maximum number of splits whose child node IDs fit in a byte.
_MAX_SWEEP_SPLITS = 127
# Evaluating this many splits over all rows costs about as much as one per-row split lookup.
_SWEEP_SPLITS_PER_LEVEL = 16


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists of doubles to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    """Return each feature's inclusive upper edge for every code except the last."""
    return np.sort(sample.T)[:, np.arange(1, NUM_CODES) * len(sample) // NUM_CODES]


def select_code_dtype(bin_counts: Iterable[int]) -> type:
    """Return uint8 if a code's high byte is enough for all ``bin_counts``, otherwise uint16."""
    return (
        np.uint8
        if all(bins > 1 and 256 % bins == 0 for bins in bin_counts)
        else np.uint16
    )


def count_dropped_bits(dtype: np.dtype | type) -> int:
    """Return the number of low bits dropped when a 16-bit code is stored as ``dtype``."""
    return 16 - 8 * np.dtype(dtype).itemsize


def quantize_features(
    values: np.ndarray, edges: np.ndarray, dtype: type = np.uint16
) -> np.ndarray:
    """Quantize a feature matrix into codes of shape (features, rows)."""
    # Codes that differ only in dropped bits are merged, so skip the edges between them.
    stride = max((1 << count_dropped_bits(dtype)) // CODE_STEP, 1)
    codes = np.empty(values.shape[::-1], dtype)
    for column_codes, column_edges, column in zip(
        codes, edges[:, stride - 1 :: stride], values.T
    ):
        column_codes[:] = column_edges.searchsorted(column)
    codes *= CODE_STEP * stride >> count_dropped_bits(dtype)
    return codes


def merit(rows: np.ndarray, residual: np.ndarray, settings) -> np.ndarray:
    """Return each node's reduction in regularized squared error from fitting its residual."""
    return _soft_threshold(residual, settings) ** 2 / np.maximum(rows + settings.l2, 1)


def compute_node_output(rows: np.ndarray, residual: np.ndarray, settings) -> np.ndarray:
    """Return each node's mean residual, with L1/L2 regularization and the learning rate applied."""
    return (
        settings.learning_rate
        * _soft_threshold(residual, settings)
        / np.maximum(rows + settings.l2, 1)
    )


def make_leaf_nodes(rows: np.ndarray, depth: int) -> np.ndarray:
    """Create leaf nodes with the given row counts and depth."""
    nodes = np.zeros(len(rows), _NODE_DTYPE)
    nodes["feature"], nodes["node_rows"], nodes["depth"] = LEAF, rows, depth
    return nodes


@dataclass(frozen=True)
class Tree:
    """The regression tree of one boosting round.

    Attributes:
        columns: indices of the features that it may split on.
        draw: hash multiplier for row keys; rows with the lowest hashes form the tree's sample.
        nodes: nodes in level order, so that split n has the children 2n + 1 and 2n + 2.
    """

    number: int
    columns: np.ndarray
    draw: int
    nodes: np.ndarray

    @property
    def is_split(self) -> np.ndarray:
        """Whether each node has children."""
        return self.nodes["feature"] != LEAF

    @property
    def left(self) -> np.ndarray:
        """The ID of each node's left child, or its own ID for a leaf."""
        return np.where(
            self.is_split, 2 * self.is_split.cumsum() - 1, np.arange(len(self.nodes))
        )

    def with_nodes(self, nodes: np.ndarray) -> "Tree":
        """Return a copy of this tree with its nodes replaced."""
        return Tree(self.number, self.columns, self.draw, nodes)

    def reach(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf node ID of each row.

        In the top levels, each split is evaluated over all rows using cheap byte arithmetic. From
        the first wide level on, a per-row lookup makes the cost independent of the split count.
        """
        feature = self.nodes["feature"]
        is_split = self.is_split
        thresholds = (self.nodes["cut"] >> count_dropped_bits(codes.dtype)).astype(
            codes.dtype
        )
        splits = np.flatnonzero(is_split)
        node_ids = np.zeros(codes.shape[1], np.uint8)
        level_widths = np.bincount(self.nodes["depth"][splits])
        is_swept = (np.maximum.accumulate(level_widths) <= _SWEEP_SPLITS_PER_LEVEL) & (
            level_widths.cumsum() <= _MAX_SWEEP_SPLITS
        )
        for split_idx, node in enumerate(
            splits[: level_widths[is_swept].sum()].tolist()
        ):
            deltas = (codes[feature[node]] > thresholds[node]).view(np.uint8)
            deltas += 2 * split_idx + 1 - node
            deltas *= (node_ids == node).view(np.uint8)
            node_ids += deltas
        node_ids = node_ids.astype(np.intp)
        return (
            node_ids
            if is_swept.all()
            else self._descend(codes, thresholds, node_ids, is_swept.sum())
        )

    def _descend(
        self,
        codes: np.ndarray,
        thresholds: np.ndarray,
        node_ids: np.ndarray,
        depth: int,
    ) -> np.ndarray:
        """Traverse from ``node_ids`` at ``depth`` and return the leaf node ID of each row.

        A node's transition packs its left child ID above 16 low bits, which overflow into the ID
        when a code above the threshold is added. Leaves point to themselves, so rows at leaves are
        only filtered out once they are the majority.
        """
        nodes = self.nodes
        is_split = self.is_split
        num_rows = len(node_ids)
        offsets = np.where(is_split, nodes["feature"].astype(np.intp) * num_rows, 0)
        transitions = self.left * CODE_RANGE + np.where(
            is_split, CODE_RANGE - 1 - thresholds.astype(np.intp), 0
        )
        active_by_depth = np.bincount(
            nodes["depth"][is_split], nodes["node_rows"][is_split]
        )
        current = node_ids
        row_idx = np.arange(num_rows)
        num_tracked = nodes["node_rows"][1:3].sum()
        for num_active in active_by_depth[depth:]:
            if 2 * num_active < num_tracked:
                node_ids[row_idx], active_idx = current, np.flatnonzero(
                    is_split.take(current)
                )
                current = current.take(active_idx)
                row_idx = row_idx.take(active_idx)
                num_tracked = num_active
            code_idx = offsets.take(current)
            code_idx += row_idx
            current = transitions.take(current)
            current += codes.take(code_idx)
            current >>= 16
        if len(row_idx) == num_rows:
            return current
        node_ids[row_idx] = current
        return node_ids

    def best_first(self, settings) -> tuple["Tree", np.ndarray]:
        """Prune to the splits that best-first growth makes within ``min_gain`` and ``max_leaves``.

        Returns the pruned tree and a mapping from old to new node IDs. A removed node maps to the
        leaf that now holds its rows.
        """
        gains = np.where(self.is_split, self.nodes["gain"], -np.inf).tolist()
        left = self.left.tolist()
        split_order = []
        heap = [(-gains[0], 0)]
        while -heap[0][0] > settings.min_gain and len(heap) < settings.max_leaves:
            split_order.append(heapq.heappop(heap)[1])
            for child in (left[split_order[-1]], left[split_order[-1]] + 1):
                heapq.heappush(heap, (-gains[child], child))
        nodes = self.nodes.copy()
        node_map = np.arange(len(left))
        nodes["split_no"] = 0
        nodes["split_no"][split_order] = np.arange(1, len(split_order) + 1)
        for pruned_id in np.flatnonzero(
            self.is_split & (nodes["split_no"] == 0)
        ).tolist():
            node_map[left[pruned_id] : left[pruned_id] + 2] = node_map[pruned_id]
        nodes["feature"][nodes["split_no"] == 0] = LEAF
        retained_ids, node_map = np.unique(node_map, return_inverse=True)
        return self.with_nodes(nodes[retained_ids]), node_map

    def measured(self, rows: np.ndarray, residuals: np.ndarray, settings) -> "Tree":
        """Return a copy with node totals, outputs and gains recomputed from the leaf totals."""
        nodes = self.nodes.copy()
        is_split = self.is_split
        left = self.left
        sums = nodes["node_rows"], nodes["residual"]
        for total, leaf_totals in zip(sums, (rows, residuals)):
            total[~is_split] = leaf_totals
            for depth in reversed(range(nodes["depth"][-1])):
                level = np.flatnonzero(is_split & (nodes["depth"] == depth))
                total[level] = total[left[level]] + total[left[level] + 1]
        scores, nodes["output"] = merit(*sums, settings), compute_node_output(
            *sums, settings
        )
        nodes["gain"][is_split] = scores[1::2] + scores[2::2] - scores[is_split]
        return self.with_nodes(nodes)


def build_node_table(trees: list[Tree], edges: np.ndarray) -> pa.Table:
    """Build a table of the ``NODE_SCHEMA`` columns followed by per-node training statistics."""
    nodes = np.concatenate([tree.nodes for tree in trees], dtype=_NODE_DTYPE)
    values = nodes["output"].copy()
    is_split = nodes["feature"] != LEAF
    values[is_split] = edges[
        nodes["feature"][is_split], nodes["cut"][is_split] // CODE_STEP
    ]
    columns = {
        "tree": np.repeat(
            [tree.number for tree in trees], [len(tree.nodes) for tree in trees]
        ),
        "node": np.concatenate([np.arange(len(tree.nodes)) for tree in trees]),
        "feature": nodes["feature"].copy(),
        "left": np.concatenate([tree.left for tree in trees]),
        "value": values,
    }
    table = pa.table(columns, NODE_SCHEMA)
    for name in ("split_no", "node_rows", "residual", "output", "gain"):
        table = table.append_column(name, [nodes[name].copy()])
    return table


def predict(nodes: pa.Table, values: np.ndarray) -> np.ndarray:
    """Predict each row of ``values`` from a ``NODE_SCHEMA`` table sorted by tree and node."""
    _, node, feature, left, value = (
        nodes[name].to_numpy() for name in NODE_SCHEMA.names
    )
    is_split = feature != LEAF
    global_ids = np.arange(len(node))
    # Leaves point to themselves, so all rows take the same number of steps without filtering.
    left = np.where(is_split, left + global_ids - node, global_ids)
    thresholds = np.where(is_split, value, np.inf)
    columns = feature.clip(0).astype(np.intp)
    roots = np.flatnonzero(node == 0)
    flat = values.ravel()
    offsets = np.arange(len(values)) * values.shape[1]
    predictions = np.zeros(len(values))
    for root, depth in zip(
        roots.tolist(), _compute_tree_depths(roots, left, is_split).tolist()
    ):
        node_ids = root
        for _ in range(depth):
            goes_right = flat.take(offsets + columns.take(node_ids)) > thresholds.take(
                node_ids
            )
            node_ids = left.take(node_ids) + goes_right
        predictions += value.take(node_ids)
    return predictions


def _compute_tree_depths(
    roots: np.ndarray, left: np.ndarray, is_split: np.ndarray
) -> np.ndarray:
    """Return the maximum root-to-leaf depth of each tree."""
    depths = np.zeros(len(roots), int)
    level = roots
    tree_idx = np.arange(len(roots))
    while (is_internal := is_split[level]).any():
        level = left[level[is_internal]]
        tree_idx = tree_idx[is_internal]
        depths[tree_idx] += 1
        level = np.concatenate([level, level + 1])
        tree_idx = np.tile(tree_idx, 2)
    return depths


def _soft_threshold(residual: np.ndarray, settings) -> np.ndarray:
    return residual - residual.clip(-settings.l1, settings.l1)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
