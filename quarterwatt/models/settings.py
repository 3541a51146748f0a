"""Hyperparameters and default features for gradient boosting models."""

from dataclasses import asdict, dataclass
from types import SimpleNamespace

from quarterwatt.features.matrix import MarketInputs


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters of a gradient-boosted tree model.

    Attributes:
        n_trees: maximum number of trees.
        max_depth: maximum number of splits between a tree's root and a leaf.
        learning_rate: shrinkage factor applied to each tree's output.
        min_leaf_rows: minimum number of rows per leaf.
        max_bins: maximum number of bins per feature.
        feature_fraction: fraction of features sampled for each tree.
        row_fraction: fraction of rows sampled for each tree.
        min_gain: minimum reduction in the sum of squared gradients required to split.
        l1: L1 regularization, which shrinks a node's residual sum towards zero.
        l2: L2 regularization, equivalent to adding this many zero-residual rows to every node.
        max_leaves: maximum number of leaves per tree; the highest-gain splits are made first.
        redraw_rounds: number of consecutive trees that share one row sample.
        overlap: whether a tree may start before earlier trees are finalized. If disabled, every
            split is chosen on exact residuals, at the cost of one pass per level of each tree.
        linear_start: whether to boost from a linear fit. Trees need many rounds to learn an
            average of several past prices, so this gives a good model with few trees.
        quantile: target quantile to predict; by default the mean is predicted.
        seed: random seed.
    """

    n_trees: int
    max_depth: int
    learning_rate: float
    min_leaf_rows: int
    max_bins: int
    feature_fraction: float = 1.0
    row_fraction: float = 1.0
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    max_leaves: int = 10_000
    redraw_rounds: int = 1
    overlap: bool = True
    linear_start: bool = False
    quantile: float | None = None
    seed: int = 0

    def plain(self) -> SimpleNamespace:
        """Return a copy that executors can unpickle without having the library installed."""
        return SimpleNamespace(**asdict(self))


DEFAULT_PARAMS = BoostingParams(
    n_trees=20,
    max_depth=4,
    learning_rate=0.2,
    min_leaf_rows=100,
    max_bins=64,
    linear_start=True,
)


def get_default_features(inputs: MarketInputs) -> list[str]:
    """Return the ten price, time and temperature-change features used without a feature ranking.

    These and ``DEFAULT_PARAMS`` come from forward selection on training and validation days only.
    """
    market = inputs.market
    return [
        *(f"{market.price}_mean_{days}d" for days in (2, 3, 5)),
        f"daily_mean_{market.price}",
        f"daily_mean_mcp_{market.other}",
        "tb",
        "sin_tb",
        "cos_tb",
        "dow",
        f"{inputs.sites.groups['temp'][0]}_diff_1d",
    ]
