"""Test the histograms used for split finding on synthetic data."""

import numpy as np
import pytest

from quarterwatt.models import questions
from quarterwatt.models.questions import GRADIENT_STEPS, SplitQuery
from quarterwatt.models.settings import BoostingParams
from quarterwatt.models.trees import (
    Tree,
    compute_bin_edges,
    quantize_features,
    make_leaf_nodes,
)


@pytest.mark.parametrize("dtype", [np.uint8, np.uint16])
def test_features_with_few_bins_are_aggregated_in_pairs(dtype, monkeypatch):
    rng = np.random.default_rng(0)
    num_codes = np.iinfo(dtype).max + 1
    bins = 32
    num_rows = 20_000
    codes = rng.integers(0, num_codes, (7, num_rows)).astype(dtype)
    block = {"codes": codes, "keys": np.zeros(num_rows, np.uint32)}
    residuals = rng.integers(-GRADIENT_STEPS, GRADIENT_STEPS, num_rows).astype(float)
    row_nodes = rng.integers(0, 4, num_rows)
    active_nodes = np.array([1, 3])
    tree = Tree(1, np.array([0, 2, 3, 5, 6]), 1, make_leaf_nodes(np.zeros(4), 0))
    query = SplitQuery(
        0, (tree,), BoostingParams(1, 2, 1.0, 1, bins).plain(), active_nodes, 1.0
    )

    expected = np.zeros((2, len(tree.columns), 4, bins), np.int64)
    for i, column in enumerate(tree.columns):
        cells = row_nodes, codes[column] // (num_codes // bins)
        np.add.at(expected[0, i], cells, 1)
        np.add.at(expected[1, i], cells, residuals.astype(np.int64))

    calls, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or original_bincount(*args)
    )
    histogram = query.tally(block, residuals, [row_nodes])
    assert np.array_equal(
        histogram, expected[:, :, active_nodes].reshape(2, len(tree.columns), -1)
    )
    assert len(calls) == 3


def test_only_viable_split_candidates_are_scored(monkeypatch):
    counts, sums = np.zeros((2, 1, 256), np.int64)
    counts[0, [3, 40, 90, 200]], sums[0, [3, 40, 90, 200]] = (2, 10, 10, 10), (
        900,
        10,
        20,
        -400,
    )
    tree = Tree(1, np.array([6]), 1, make_leaf_nodes(np.zeros(1), 0))
    query = SplitQuery(
        0, (tree,), BoostingParams(1, 2, 1.0, 5, 256).plain(), np.array([0]), 1.0
    )

    scored_counts, score_fn = [], questions.merit
    monkeypatch.setattr(
        questions,
        "merit",
        lambda *args: scored_counts.append(args[0].size) or score_fn(*args),
    )
    _, (parent,), children = query.decide([counts, sums])
    assert (parent["feature"], parent["cut"]) == (6, 41 * 256 - 1)
    assert parent["gain"] == pytest.approx(910**2 / 12 + 380**2 / 20 - 530**2 / 32)
    assert children[["node_rows", "output"]].tolist() == [
        (12, 910 / 12),
        (20, -380 / 20),
    ]
    assert max(scored_counts) == 2


@pytest.mark.parametrize("bins", [32, 256])
def test_features_are_not_copied_when_few_rows_are_in_inactive_nodes(bins, monkeypatch):
    rng, num_rows = np.random.default_rng(0), 20_000
    codes = rng.integers(0, 256, (5, num_rows)).astype(np.uint8)
    block = {"codes": codes, "keys": np.zeros(num_rows, np.uint32)}
    residuals = rng.integers(-999, 999, num_rows)
    row_nodes = rng.choice(3, num_rows, p=[0.6, 0.01, 0.39])
    tree = Tree(1, np.arange(5), 1, make_leaf_nodes(np.zeros(3), 0))
    active_nodes = np.array([0, 2])
    query = SplitQuery(
        0, (tree,), BoostingParams(1, 2, 1.0, 1, bins).plain(), active_nodes, 1.0
    )

    expected = np.zeros((2, 5, 3, bins), np.int64)
    for column, column_codes in enumerate(codes):
        for total, values in zip(expected, (1, residuals)):
            np.add.at(total[column], (row_nodes, column_codes // (256 // bins)), values)

    calls, original_flatnonzero = [], np.flatnonzero
    monkeypatch.setattr(
        np, "flatnonzero", lambda mask: calls.append(1) or original_flatnonzero(mask)
    )
    histogram = query.tally(block, residuals.astype(float), [row_nodes])
    assert np.array_equal(histogram, expected[:, :, active_nodes].reshape(2, 5, -1))
    assert not calls


def test_uint8_codes_equal_high_byte_of_full_precision_codes():
    values = np.random.default_rng(0).normal(size=(9000, 3)) * (1, 1000, 0)
    values[:, 0], values[-3:] = values[:, 0].round(1), [[np.nan], [np.inf], [-np.inf]]
    bin_edges = compute_bin_edges(values[:5000])
    full_codes = np.stack(
        [edges.searchsorted(column) * 32 for edges, column in zip(bin_edges, values.T)]
    )
    assert np.array_equal(quantize_features(values, bin_edges), full_codes)
    assert np.array_equal(
        quantize_features(values, bin_edges, np.uint8), full_codes >> 8
    )
