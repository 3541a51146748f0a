"""Tests for scoring rows with a node table built from synthetic trees."""

import numpy as np

from quarterwatt.models.trees import (
    CODE_STEP,
    NUM_CODES,
    quantize_features,
    build_node_table,
    predict,
)
from tests.test_tree_walks import (
    ROWS,
    WIDTH,
    AccessCountingArray,
    random_tree,
    reference_leaves,
)

BIN_EDGES = np.tile(np.arange(1.0, NUM_CODES), (WIDTH, 1))
TREE_SHAPES = [(0, 1), (1, 1), (6, 1), (14, 0.6)]
TREES = [random_tree(*shape, seed) for seed, shape in enumerate(TREE_SHAPES)]


def random_values() -> np.ndarray:
    return (
        np.random.default_rng(2).integers(0, NUM_CODES + 1, (ROWS, WIDTH)).astype(float)
    )


def test_prediction_equals_sum_of_reference_leaf_outputs():
    values = random_values()
    values[::7, 0], values[::11, 1] = np.inf, -np.inf
    codes = quantize_features(values, BIN_EDGES)
    assert codes.max() == (NUM_CODES - 1) * CODE_STEP
    expected = sum(
        tree.nodes["output"][reference_leaves(tree, codes)] for tree in TREES
    )
    assert np.array_equal(predict(build_node_table(TREES, BIN_EDGES), values), expected)


def test_nan_is_routed_to_left_child():
    nodes = build_node_table(TREES, BIN_EDGES)
    min_values = np.full((1, WIDTH), -np.inf)
    assert predict(nodes, np.full((1, WIDTH), np.nan)) == predict(nodes, min_values)


def test_predict_does_not_index_input_rows_per_level():
    values = random_values().view(AccessCountingArray)
    predict(build_node_table(TREES, BIN_EDGES), values)
    assert values.reads == 0
