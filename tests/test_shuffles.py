"""Tests for shuffle and partition counts with broadcast joins disabled."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import trunc

from quarterwatt import RTM, Workspace
from quarterwatt.features.incremental import summarize_periods, with_price_features
from quarterwatt.jobs import studies
from quarterwatt.jobs.corrections import get_corrected_prices_table
from quarterwatt.plans import market, sites
from quarterwatt.plans.inputs import HISTORY_AS_OF, read_input, load_market_inputs
from quarterwatt.sources import market_history
from quarterwatt.sources.landing import LandingZone
from tests.compare import assert_tables_equal


@pytest.fixture
def large(spark):
    """Return a session with auto-broadcast and AQE disabled to mimic plans for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def bytes_per_task(num_tasks: int, tables_dir: str, table_name: str) -> float:
    return Path(tables_dir, f"{table_name}.parquet").stat().st_size / (num_tasks - 0.5)


def assert_history_shuffled_once(plan: str) -> None:
    """Assert that the history is shuffled by day and not reshuffled by slot."""
    assert re.search(r"Exchange hashpartitioning\([^)]*gathered_day", plan)
    assert not re.search(r"Exchange hashpartitioning\([^)]*slot_ts", plan)


def assert_block_size_scales(query, session, tables_dir, plan_of, monkeypatch) -> None:
    task_bytes = bytes_per_task(300, tables_dir, "market_history")
    monkeypatch.setattr("quarterwatt.session.FILE_BYTES_PER_TASK", task_bytes)
    plan = plan_of(query(session, tables_dir))
    assert_history_shuffled_once(plan)
    assert re.search(r"block#\d+L, 300\), REPARTITION_BY_NUM", plan)


def test_price_feature_partitions_scale_with_input_size(
    large, small_tables, plan_of, monkeypatch
):
    def build_features(session, tables_dir):
        return with_price_features(
            LandingZone(session, tables_dir).read("market_history")
        )

    assert_block_size_scales(build_features, large, small_tables, plan_of, monkeypatch)


def test_real_time_scoring_rows_shuffle_history_once(large, small_tables, plan_of):
    inputs = load_market_inputs(large, small_tables, RTM, HISTORY_AS_OF)
    assert_history_shuffled_once(plan_of(inputs.scoring_rows(["ewma_1d"])))


def test_price_deduplication_reuses_day_partitioning(large, small_tables, plan_of):
    history_df = read_input(large, small_tables, "market_history")
    assert_history_shuffled_once(plan_of(market_history.get_current_prices(history_df)))


def test_gap_fill_partitions_scale_with_input_size(
    large, small_tables, plan_of, monkeypatch
):
    assert_block_size_scales(
        market.market_gap_fill, large, small_tables, plan_of, monkeypatch
    )


def test_history_compaction_reuses_day_partitioning(large, small_tables, plan_of):
    history_df = read_input(large, small_tables, "market_history")
    assert_history_shuffled_once(plan_of(market_history.compact_history(history_df)))


def get_block_shuffle_input(plan: str) -> str:
    """Return the child plan node of the exchange that repartitions by block."""
    return re.search(r"block#\d+L, \d+\), REPARTITION_BY_NUM.*\n(.*)", plan)[1]


def assert_only_prices_are_aggregated(plan: str) -> None:
    """Assert that max_by skips volumes and bids, which are read only to check row completeness."""
    assert "max_by(mcp" in plan
    assert not re.search(r"max_by\((clearedvolume|pb|sb)#", plan)


def test_record_with_missing_bids_supersedes_earlier_version(spark):
    rows = [
        (1, 0, 1.0),
        (2, 0, None),
        (3, 15, None),
        (4, 15, 1.0),
        (5, 30, float("nan")),
    ]
    history_df = spark.createDataFrame(
        rows, "row_id bigint, minute int, sb double"
    ).selectExpr(
        "*",
        "1L AS zone_id",
        "'dam' AS market",
        "make_timestamp_ntz(2023, 1, 1, 0, minute, 0) AS slot_ts",
        *(f"double(row_id) AS {name}" for name in ("mcp", "clearedvolume", "pb")),
    )
    assert [
        row.mcp
        for row in market_history.get_clearing_series_by_day(history_df).collect()
    ] == [4.0]


def test_period_summary_partitions_scale_with_input_size(
    large, small_tables, plan_of, monkeypatch
):
    task_bytes = bytes_per_task(300, small_tables, "market_history")
    monkeypatch.setattr("quarterwatt.session.FILE_BYTES_PER_TASK", task_bytes)
    history_df = read_input(large, small_tables, "market_history")
    plan = plan_of(summarize_periods(history_df, trunc("slot_ts", "month")))
    assert plan.count("Exchange") == 1 and ", 300), REPARTITION_BY_NUM" in plan
    assert plan.rindex("collect_list") < plan.index("Exchange")


def test_corrected_prices_initial_load_shuffles_once(
    large, small_tables, plan_of, monkeypatch
):
    plans, original_save = [], DataFrameWriter.save

    def spy_save(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    stored_df = get_corrected_prices_table(
        Workspace.scratch(large, small_tables)
    ).read()
    assert [plan.count("Exchange") for plan in plans] == [1]
    expected_df = market_history.get_current_prices(
        read_input(large, small_tables, "market_history")
    )
    assert_tables_equal(stored_df.drop("outcome", "changed_in"), expected_df)


def test_price_only_features_shuffle_only_prices(large, small_tables, plan_of):
    inputs = load_market_inputs(large, small_tables, RTM, HISTORY_AS_OF)
    features = ["mcp_rtm_mean_2d", "daily_mean_mcp_dam", "mcp_dam_lag_1d", "sin_tb"]
    pruned_df = inputs.narrowed_to(features).training_matrix(features)
    assert_only_prices_are_aggregated(plan_of(pruned_df))
    assert (
        sorted(pruned_df.collect())
        == sorted(inputs.training_matrix(features).collect())
        != []
    )
    assert inputs.narrowed_to([*features, "pb_rtm_lag_1d"]) is inputs


def test_backtests_shuffle_only_prices(large, small_tables, plan_of, monkeypatch):
    monkeypatch.setattr(studies, "materialize", lambda df: df)
    workspace = Workspace.scratch(large, small_tables)
    matrix_df, _ = studies._build_untuned_matrix(workspace, RTM, HISTORY_AS_OF)
    assert_only_prices_are_aggregated(plan_of(matrix_df))
