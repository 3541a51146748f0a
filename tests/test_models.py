"""Tests for model fitting, tuning and persistence, using synthetic data with a known signal."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, lit, monotonically_increasing_id

from quarterwatt.models import boosting, lineage, per_zone, trees
from quarterwatt.models.model import ModelStore, PriceModel
from quarterwatt.models.settings import DEFAULT_PARAMS, BoostingParams
from quarterwatt.operators.splits import split_by_fraction
from quarterwatt.sinks.files import materialize
from tests.compare import assert_tables_equal
from tests.landing import slots

FEATURES = ["level", "step", "noise", "constant"]
SMALL_MODEL_SETTINGS = BoostingParams(
    n_trees=8, max_depth=2, learning_rate=0.5, min_leaf_rows=50, max_bins=32
)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    timestamps = slots(datetime(2023, 1, 1), 30 * 96)
    pdf = pd.DataFrame(
        {"zone_id": np.repeat([1, 2], len(timestamps)), "slot_ts": timestamps * 2}
    )
    pdf[FEATURES] = np.c_[rng.random((len(pdf), 3)), np.ones(len(pdf))]
    target_noise = rng.normal(0, 10 + 100 * pdf.level)
    pdf["target"] = 1000 + 1000 * pdf.level + 500 * (pdf.step > 0.5) + target_noise
    columns_ddl = ", ".join(f"{name} double" for name in [*FEATURES, "target"])
    schema = f"zone_id bigint, slot_ts timestamp_ntz, {columns_ddl}"
    return materialize(spark.createDataFrame(pa.table(pdf), schema).coalesce(2))


@pytest.fixture(scope="module")
def split(rows):
    return materialize(split_by_fraction(rows, ["zone_id"]))


@pytest.fixture(scope="module")
def banded(rows):
    params = replace(SMALL_MODEL_SETTINGS, n_trees=30, linear_start=True)
    return boosting.fit(rows, FEATURES, params, boosting.POINT_AND_BAND)


def fit_single_tree(
    spark, features: np.ndarray, target: np.ndarray, **overrides
) -> pa.Table:
    """Fit a single tree without shrinkage and return its nodes."""
    pdf = pd.DataFrame(features, columns=list("abc")).assign(target=target, zone_id=1)
    pdf["slot_ts"] = slots(datetime(2023, 1, 1), len(pdf))
    params = replace(SMALL_MODEL_SETTINGS, n_trees=1, learning_rate=1.0, **overrides)
    return boosting.fit(spark.createDataFrame(pa.table(pdf)), "abc", params).outputs[
        "raw_point"
    ]


def valid_mape(model: PriceModel, split_df) -> float:
    scored_df = model.score(split_df.where("split = 'valid'"))
    return scored_df.selectExpr("100 * avg(abs(raw_point / target - 1))").first()[0]


def test_stump_selects_best_split_satisfying_min_leaf_rows(spark):
    rng = np.random.default_rng(1)
    features = rng.integers(0, 12, (300, 3)).astype(float)
    target = 100 * (features[:, 1] > 10) + features[:, 2] + rng.random(300)
    prediction = trees.predict(
        fit_single_tree(spark, features, target, max_depth=1), features
    )

    left_masks = [
        features[:, column] <= threshold
        for column in range(3)
        for threshold in range(12)
    ]
    squared_errors = [
        target[left].var() * left.sum() + target[~left].var() * (~left).sum()
        for left in left_masks
        if 50 <= left.sum() <= 250
    ]
    assert ((target - prediction) ** 2).sum() == pytest.approx(min(squared_errors))


def test_deep_trees_respect_depth_leaf_size_and_gain(spark):
    rng = np.random.default_rng(2)
    features = rng.random((2000, 3))
    target = 1000 * rng.random(2000)
    nodes = fit_single_tree(spark, features, target, max_depth=6)
    depths = {0: 0}
    for node in nodes.to_pylist():
        if node["feature"] != trees.LEAF:
            depths |= dict.fromkeys(
                [node["left"], node["left"] + 1], depths[node["node"]] + 1
            )
    assert max(depths.values()) == 6
    prediction = trees.predict(nodes, features)
    for leaf_value in np.unique(prediction):
        assert (prediction == leaf_value).sum() >= 50
        assert target[prediction == leaf_value].mean() == pytest.approx(leaf_value)
    assert len(fit_single_tree(spark, features, target, max_depth=6, min_gain=1e9)) == 2


def test_save_and_load_preserves_predictions(rows, workspace):
    store = ModelStore(workspace.location("model"))
    scored_df = store.save(boosting.fit(rows, FEATURES, SMALL_MODEL_SETTINGS)).score(
        rows
    )
    assert_tables_equal(store.load().score(rows), scored_df)
    assert scored_df.agg(avg(F.abs(col("raw_point") - col("target")))).first()[0] < 70
    assert store.split_counts().orderBy(desc("splits")).first().feature == "level"


@pytest.mark.parametrize("size", [1, 3])
def test_tiny_training_set_produces_finite_predictions(rows, size):
    train_df = materialize(rows.limit(size))
    untuned_model = boosting.fit(
        train_df, FEATURES, replace(DEFAULT_PARAMS, n_trees=2), boosting.POINT_AND_BAND
    )
    for model in (
        untuned_model,
        boosting.fit(train_df, FEATURES, SMALL_MODEL_SETTINGS),
    ):
        outputs = model.score(rows).select(*model.outputs).toPandas()
        assert np.isfinite(outputs.to_numpy()).all()


def test_quantile_band_has_80_percent_coverage_and_widens_with_noise(rows, banded):
    is_covered = col("target").between(col("raw_lower"), col("raw_upper")).cast("int")
    by_level = banded.score(rows).groupBy(col("level") > 0.5)
    low_noise, high_noise = sorted(
        by_level.agg(avg(is_covered), avg(expr("raw_upper - raw_lower"))).collect()
    )
    assert (low_noise[1], high_noise[1]) == pytest.approx((0.8, 0.8), abs=0.04)
    assert high_noise[2] > 1.8 * low_noise[2]


def test_saved_model_resolves_features_by_name(rows, banded, workspace):
    store = ModelStore(workspace.location("model"))
    store.save(banded)
    loaded_model = store.load()
    expected_df = banded.score(rows)
    assert loaded_model.features == FEATURES
    reordered_df = rows.select(*reversed(rows.columns), lit("extra")).orderBy("noise")
    assert_tables_equal(
        loaded_model.score(reordered_df).select(expected_df.columns), expected_df
    )
    with pytest.raises(ValueError, match="lack the model's features step"):
        loaded_model.score(rows.drop("step"))


def test_interrupted_save_preserves_previous_model(banded, workspace, stopped_before):
    store = ModelStore(workspace.location("model"))
    store.save(banded)
    with stopped_before("model"):
        store.save(banded.in_stages([1]))
    assert list(store.load().outputs) == ["raw_point", "raw_lower", "raw_upper"]


def test_zone_model_is_independent_of_other_zones(rows):
    single_zone_model = per_zone.fit_zone_models(
        rows.where("zone_id = 1").orderBy("noise"), FEATURES
    )
    all_zone_models = materialize(per_zone.fit_zone_models(rows, FEATURES))
    assert_tables_equal(
        per_zone.score_zones(rows, materialize(single_zone_model), FEATURES),
        per_zone.score_zones(rows.where("zone_id = 1"), all_zone_models, FEATURES),
    )


def test_zone_model_matches_pooled_model_on_same_rows(rows):
    (zone_model,) = (
        per_zone.fit_zone_models(rows, FEATURES, SMALL_MODEL_SETTINGS)
        .where("zone_id = 2")
        .collect()
    )
    pooled_nodes = boosting.fit(
        rows.where("zone_id = 2"), FEATURES, SMALL_MODEL_SETTINGS
    ).outputs["raw_point"]
    assert zone_model.features == FEATURES
    assert [node.asDict() for node in zone_model.nodes] == pooled_nodes.to_pylist()


def test_large_zone_is_fitted_in_blocks_across_partitions(rows, monkeypatch):
    expected_df = materialize(
        per_zone.fit_zone_models(rows, FEATURES, SMALL_MODEL_SETTINGS)
    )
    original_run_pass = per_zone._run_pass
    partitions = []

    def spy_run_pass(blocks):
        if not partitions:
            block_sizes = blocks.map(lambda item: (item[0][0], len(item[1]["target"])))
            partitions.extend(block_sizes.glom().collect())
        return original_run_pass(blocks)

    monkeypatch.setattr(per_zone, "_run_pass", spy_run_pass)
    monkeypatch.setattr(per_zone, "_BLOCK_ROWS", 500)
    monkeypatch.setattr(per_zone, "_MOST_TASK_ROWS", 2000)
    assert sorted(
        per_zone.fit_zone_models(rows, FEATURES, SMALL_MODEL_SETTINGS).collect()
    ) == sorted(expected_df.collect())
    assert sum(1 in dict(blocks) for blocks in partitions) > 1
    assert sum(size for blocks in partitions for _, size in blocks) == rows.count()


def test_job_count_does_not_grow_with_zone_count(spark, rows):
    def count_jobs(num_zones: int) -> int:
        df = rows.withColumn("zone_id", monotonically_increasing_id() % num_zones)
        df = materialize(df)
        params = replace(SMALL_MODEL_SETTINGS, n_trees=2, min_leaf_rows=1)
        spark.sparkContext.setJobGroup(f"{num_zones} zones", "")
        assert per_zone.fit_zone_models(df, FEATURES, params).count() == num_zones
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"{num_zones} zones")
        )

    # Adaptive query execution may add a job for each of the four joins.
    assert count_jobs(1000) <= count_jobs(10) + 4


def test_single_block_zones_skip_distributed_passes(rows, monkeypatch):
    monkeypatch.setattr(per_zone, "_run_pass", None)
    assert per_zone.fit_zone_models(rows, FEATURES, SMALL_MODEL_SETTINGS).count() == 2


def test_single_and_multi_block_zones_are_fitted_together(rows, monkeypatch):
    skewed_df = rows.where("zone_id = 1 OR day(slot_ts) < 8")
    expected = sorted(
        per_zone.fit_zone_models(skewed_df, FEATURES, SMALL_MODEL_SETTINGS).collect()
    )
    monkeypatch.setattr(per_zone, "_BLOCK_ROWS", 1000)
    assert (
        sorted(
            per_zone.fit_zone_models(
                skewed_df, FEATURES, SMALL_MODEL_SETTINGS
            ).collect()
        )
        == expected
    )


def test_tree_reevaluation_is_bounded_for_narrow_rows(rows, monkeypatch):
    original_caught_up = boosting._caught_up
    tree_counts = []

    def spy_caught_up(pairs, new_trees):
        tree_counts.append(sum(map(len, new_trees.values())))
        return original_caught_up(pairs, new_trees)

    monkeypatch.setattr(boosting, "_caught_up", spy_caught_up)
    boosting.fit(rows, FEATURES, replace(SMALL_MODEL_SETTINGS, n_trees=12, max_depth=4))
    assert max(tree_counts) == 3
