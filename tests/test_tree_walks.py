"""Traversal of synthetic trees finds the correct leaves at a cost that scales with depth."""

import numpy as np
import pytest

from quarterwatt.models.trees import (
    CODE_STEP,
    NUM_CODES,
    Tree,
    count_dropped_bits,
    make_leaf_nodes,
)

WIDTH, ROWS = 5, 3000


class AccessCountingArray(np.ndarray):
    """An array that counts how often it is indexed."""

    reads = 0

    def __getitem__(self, index):
        self.reads += 1
        return np.asarray(self)[index]


def random_tree(depth: int, split_share: float, seed: int = 0) -> Tree:
    """Build a tree with three fully split levels, then split with probability `split_share`."""
    rng = np.random.default_rng(seed)
    levels = [make_leaf_nodes(np.array([2**depth]), 0)]
    for level in range(depth):
        nodes = levels[-1]
        is_split = rng.random(len(nodes)) < (split_share if level > 2 else 1)
        is_split[0] = True
        nodes["feature"][is_split] = rng.integers(0, WIDTH, is_split.sum())
        nodes["cut"] = rng.integers(1, NUM_CODES, len(nodes)) * CODE_STEP - 1
        levels.append(
            make_leaf_nodes(nodes["node_rows"][is_split].repeat(2) // 2, level + 1)
        )
    nodes = np.concatenate(levels)
    nodes["output"] = rng.random(len(nodes))
    return Tree(seed, np.arange(WIDTH), 1, nodes)


def random_codes(dtype: type = np.uint16) -> np.ndarray:
    return np.random.default_rng(1).integers(
        0, np.iinfo(dtype).max + 1, (WIDTH, ROWS), dtype
    )


def reference_leaves(tree: Tree, codes: np.ndarray) -> list[int]:
    """Return each row's leaf index using a naive row-by-row traversal."""
    features = tree.nodes["feature"].tolist()
    left_children = tree.left.tolist()
    thresholds = (tree.nodes["cut"] >> count_dropped_bits(codes.dtype)).tolist()
    leaves = []
    for row in codes.T.tolist():
        node = 0
        while left_children[node] != node:
            node = left_children[node] + (row[features[node]] > thresholds[node])
        leaves.append(node)
    return leaves


@pytest.mark.parametrize("dtype", [np.uint8, np.uint16])
@pytest.mark.parametrize(
    "depth, split_share", [(0, 1), (3, 1), (9, 1), (15, 0.7), (30, 0.5)]
)
def test_leaves_match_reference_traversal(depth, split_share, dtype):
    tree = random_tree(depth, split_share)
    codes = random_codes(dtype)
    assert tree.reach(codes).tolist() == reference_leaves(tree, codes)


def test_wide_levels_avoid_per_split_scans():
    codes = random_codes().view(AccessCountingArray)
    random_tree(9, 1).reach(codes)
    assert codes.reads == 1 + 2 + 4 + 8 + 16
