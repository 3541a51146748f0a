"""A quantile regression forest (Meinshausen 2006) that predicts any quantile from a single fit.

Spark ML trains a random forest, and every training row is then assigned to its leaves. For a new
row, each tree weights the training targets in the row's leaf equally. All quantiles come from the
same pooled distribution, so they never cross.

A leaf can hold billions of rows, so its distribution is summarized by ``POINTS`` of its targets at
evenly spaced ranks, using a sketch built map-side. All points then have equal weight, and a quantile
is a lookup in the sorted points of a row's leaves. The error in quantile level is below 0.005.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    element_at,
    percentile_approx,
    posexplode,
    sort_array,
)

from quarterwatt.models.bundle import BundleStore, plain_features
from quarterwatt.operators.columns import with_expensive_columns

POINTS = 128
FOREST_PARAMS = {
    "numTrees": 16,
    "maxDepth": 9,
    "maxBins": 64,
    "minInstancesPerNode": 40,
    "featureSubsetStrategy": "0.5",
    "seed": 0,
}
# Broadcast threshold in leaves (64 MB of points); larger forests use a shuffle join.
MAX_BROADCAST_LEAVES = 62_500

_SKETCH_ACCURACY = 5000


@dataclass(frozen=True)
class QuantileForest:
    """Fitted ``trees``, with the ``train_rows`` and ``points`` of each (``tree``, ``leaf``)."""

    trees: PipelineModel
    distributions: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        store: BundleStore,
        **overrides,
    ) -> "QuantileForest":
        """Fit the forest to ``target``, save it, and return the reloaded model.

        Args:
            overrides: ``RandomForestRegressor`` parameters that override ``FOREST_PARAMS``.
        """
        col_params = {
            "featuresCol": "inputs",
            "leafCol": "leaves",
            "predictionCol": "forest_mean",
        }
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="inputs"),
            RandomForestRegressor(
                labelCol="target", **col_params, **FOREST_PARAMS | overrides
            ),
        ]
        trees = Pipeline(stages=stages).fit(train_df)
        percentiles = [(i + 0.5) / POINTS for i in range(POINTS)]
        distributions = (
            _with_leaf_indices(trees, train_df)
            .select("target", posexplode("leaves").alias("tree", "leaf"))
            .groupBy("tree", "leaf")
            .agg(
                count("*").alias("train_rows"),
                percentile_approx("target", percentiles, _SKETCH_ACCURACY).alias(
                    "points"
                ),
            )
        )
        return cls.load(store.save(trees, distributions=distributions))

    @classmethod
    def load(cls, store: BundleStore) -> "QuantileForest":
        """Load the latest forest from the store."""
        version_dir = store.newest()
        distributions = version_dir.spark.read.parquet(
            (version_dir / "distributions").path
        )
        return cls(PipelineModel.load(version_dir.path), distributions)

    @property
    def features(self) -> list[str]:
        """The names of the required feature columns."""
        return plain_features(self.trees)

    def with_leaves(self, df: DataFrame) -> DataFrame:
        """Add a ``leaves`` column with the row's leaf index in each tree."""
        return _with_leaf_indices(self.trees, df)

    def with_quantiles(self, df: DataFrame, levels: Sequence[float]) -> DataFrame:
        """Add ``leaves``, and a ``quantiles`` array with one training target per level in [0, 1]."""
        if not all(0 <= level <= 1 for level in levels):
            raise ValueError("levels must be from 0 to 1")
        point_cols = [
            f"points_of_tree_{tree}"
            for tree in range(self.trees.stages[-1].getNumTrees)
        ]
        can_broadcast = self.distributions.count() <= MAX_BROADCAST_LEAVES
        joined_df = self.with_leaves(df)
        # Join once per tree instead of exploding rows, to avoid a shuffle to regroup their points.
        for tree, name in enumerate(point_cols):
            leaf_df = self.distributions.filter(col("tree") == tree)
            leaf_df = leaf_df.select("leaf", "points").toDF(f"{name}_at", name)
            join_cond = col("leaves")[tree] == col(f"{name}_at")
            joined_df = joined_df.join(
                broadcast(leaf_df) if can_broadcast else leaf_df, join_cond, "left"
            )
        pooled_df = with_expensive_columns(
            joined_df, pooled_points=sort_array(concat(*point_cols))
        )
        ranks = (
            max(math.ceil(level * len(point_cols) * POINTS), 1) for level in levels
        )
        quantiles = array(*(element_at("pooled_points", rank) for rank in ranks))
        return pooled_df.select(*df.columns, "leaves", quantiles.alias("quantiles"))


def _with_leaf_indices(trees: PipelineModel, df: DataFrame) -> DataFrame:
    leaves = vector_to_array(col("leaves")).cast("array<bigint>")
    return trees.transform(df).select(*df.columns, leaves.alias("leaves"))
