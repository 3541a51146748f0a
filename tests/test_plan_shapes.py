"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from quarterwatt import DAM
from quarterwatt.plans import accuracy, market, sites
from quarterwatt.plans.inputs import HISTORY_AS_OF, load_market_inputs
from tests.compare import assert_tables_equal


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    "query",
    [
        market.market_gap_fill,
    ],
)
def test_history_is_scanned_once_without_python_udfs(
    spark, small_tables, final_plan, query
):
    plan = final_plan(query(spark, small_tables))
    assert len(re.findall(r"FileScan parquet \[row_id", plan)) == 1
    assert not re.search("Python|InArrow|CartesianProduct|NestedLoop", plan)


def test_site_values_are_joined_after_last_shuffle(spark, small_tables, final_plan):
    inputs = load_market_inputs(spark, small_tables, DAM, HISTORY_AS_OF)
    plan = final_plan(inputs.training_matrix(["daily_mean_temp_arv", "mcp_dam_lag_1d"]))
    post_shuffle_plan = plan.split("Exchange hashpartitioning")[0]
    assert "Join [slot_ts" in post_shuffle_plan
    assert post_shuffle_plan.count("Sort [") == 1


def test_features_are_unchanged_with_broadcast_joins_disabled(
    spark, small_tables, final_plan, monkeypatch
):
    features = ["ewma_5d", "mcp_rtm_lag_5d", "temp_arv_diff_3d", "daily_mean_rh_pel"]
    expected_df = load_market_inputs(
        spark, small_tables, DAM, HISTORY_AS_OF
    ).training_matrix(features)
    monkeypatch.setattr("quarterwatt.features.matrix.MAX_BROADCAST_VALUES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled_df = load_market_inputs(
        session, small_tables, DAM, HISTORY_AS_OF
    ).training_matrix(features)
    assert "Broadcast" not in final_plan(shuffled_df)
    assert_tables_equal(shuffled_df, expected_df)


def test_unused_features_are_not_computed(spark, small_tables, final_plan):
    inputs = load_market_inputs(spark, small_tables, DAM, HISTORY_AS_OF)
    plan = final_plan(inputs.training_matrix(["mcp_dam_lag_2d"]))
    assert plan.count("lag(") == 1
    assert "ewma" not in plan


def test_market_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_tables, final_plan
):
    plan = final_plan(accuracy.dam_forecast_errors(spark, small_tables))
    (scan,) = re.findall(r"FileScan parquet \[row_id.*", plan)
    assert "EqualTo(market,dam)" in scan and "clearedvolume" not in scan


def test_rows_are_partially_deduplicated_before_shuffle(
    spark, small_tables, final_plan
):
    plan = final_plan(accuracy.recent_mape(spark, small_tables))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_site_arrays_are_exploded_after_last_shuffle(spark, small_tables, final_plan):
    plan = final_plan(sites.site_grid_interpolation(spark, small_tables))
    assert "explode(" not in plan.split("Exchange hashpartitioning", 1)[1]
