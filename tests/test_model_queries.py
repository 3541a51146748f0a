"""Model queries return the expected rows and beat a persistence baseline on holdout days."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from quarterwatt import DAM, RTM, Workspace
from quarterwatt.jobs.matrices import training_matrix
from quarterwatt.plans import matrices_sql, models
from quarterwatt.plans.accuracy_sql import ACTUAL_DIRECTIONS
from quarterwatt.plans.inputs import HISTORY_AS_OF
from tests.compare import run_sql

JOIN_KEYS = ["zone_id", "slot_ts"]
parametrize_markets = pytest.mark.parametrize("market", [DAM, RTM], ids=["dam", "rtm"])
ALIGNED_INPUTS_SQL = {
    DAM: matrices_sql.ALIGNED_DAM_INPUTS,
    RTM: matrices_sql.ALIGNED_RTM_INPUTS,
}


def reference_labelled_rows(tables_dir: str, market) -> pd.DataFrame:
    """Compute reference matrix rows, shifted to their delivery slot and split for holdout."""
    lead_slots = market.horizon_days * 96
    holdout_days = market.holdout_days
    statement = f"""
        SELECT zone_id, slot_ts + INTERVAL {market.horizon_days} DAY AS slot_ts,
               a.slot_ts::DATE AS day,
               {market.price} AS today, lead({market.price}, {lead_slots}) OVER zone AS target,
               lead(a.slot_ts::DATE, {lead_slots}) OVER zone AS target_day
        FROM ({ALIGNED_INPUTS_SQL[market]}) a WINDOW zone AS (PARTITION BY zone_id ORDER BY a.slot_ts)
        QUALIFY row_number() OVER zone > 480 AND target IS NOT NULL ORDER BY 1, 2
    """
    rows = run_sql(tables_dir, statement).to_pandas().assign(part="")
    for _, zone_rows in rows.groupby("zone_id"):
        day_markers = zone_rows.day.iloc[::96]
        if len(day_markers) > holdout_days:
            is_train = zone_rows.day < day_markers.iloc[-holdout_days - 1]
            test_rows = zone_rows[~is_train & (zone_rows.day < HISTORY_AS_OF)]
            rows.loc[zone_rows.index[is_train], "part"] = "train"
            rows.loc[test_rows.index[-96 * holdout_days :], "part"] = "evaluated"
    return rows


@pytest.fixture(scope="module")
def dam_rows(tables) -> pd.DataFrame:
    return reference_labelled_rows(tables, DAM)


def join_with_expected(result_df, expected: pd.DataFrame) -> pd.DataFrame:
    """Join a result with the expected rows and assert that they match one-to-one."""
    actual = result_df.toArrow().to_pandas()
    joined = actual.merge(expected, on=[*JOIN_KEYS, "target"], validate="one_to_one")
    assert len(joined) == len(actual) == len(expected) >= 2000
    return joined


def assert_beats_naive_baseline(rows: pd.DataFrame) -> None:
    assert np.isfinite(rows.prediction).all()
    assert (rows.prediction - rows.target).abs().mean() < (
        rows.today - rows.target
    ).abs().mean()


def test_quantile_band_covers_most_holdout_prices_and_is_narrow(
    spark, tables, dam_rows
):
    rows = join_with_expected(
        models.quantile_band_model(spark, tables), dam_rows.query("part == 'evaluated'")
    )
    assert (rows.lower_bound <= rows.upper_bound).all()
    assert (
        0.65 <= rows.target.between(rows.lower_bound, rows.upper_bound).mean() <= 0.92
    )
    p10, p90 = dam_rows.query("part == 'train'").target.quantile([0.1, 0.9])
    assert (rows.upper_bound - rows.lower_bound).mean() < p90 - p10


def test_loaded_model_scores_every_matrix_row(spark, tables, dam_rows):
    unshifted = dam_rows.assign(slot_ts=dam_rows.slot_ts - timedelta(1))
    rows = join_with_expected(models.saved_model_scoring(spark, tables), unshifted)
    for split in ("train", "valid", "test"):
        assert_beats_naive_baseline(rows[rows.split == split])


def test_per_zone_models_require_ten_training_days(spark, tables, dam_rows):
    train_counts = dam_rows.query("part == 'train'").zone_id.value_counts()
    expected = dam_rows[
        dam_rows.zone_id.map(train_counts).ge(960) & (dam_rows.part == "evaluated")
    ]
    rows = join_with_expected(models.per_zone_models(spark, tables), expected)
    assert (rows.train_rows == rows.zone_id.map(train_counts)).all()
    assert_beats_naive_baseline(rows)


def test_walk_forward_backtest_trains_on_data_available_at_run_date(
    spark, tables, dam_rows
):
    expected = dam_rows[dam_rows.day.between(date(2023, 4, 13), date(2023, 4, 20))]
    rows = join_with_expected(models.walk_forward_backtest(spark, tables), expected)
    assert (rows.run_date == rows.day).all()
    for run_date, scored in rows.groupby("run_date"):
        is_available = (dam_rows.day < run_date) & (dam_rows.target_day <= run_date)
        assert set(scored.train_rows) == {is_available.sum()}
    assert_beats_naive_baseline(rows)


def test_direction_forecasts_beat_chance(spark, tables, dam_rows):
    actuals = run_sql(
        tables, f"{ACTUAL_DIRECTIONS} AND slot_ts >= DATE '2023-04-11'"
    ).to_pandas()
    expected = actuals.merge(dam_rows[JOIN_KEYS]).merge(
        reference_labelled_rows(tables, RTM)[JOIN_KEYS]
    )
    rows = models.direction_backtest(spark, tables).toArrow().to_pandas()
    assert (
        len(rows.merge(expected, on=[*JOIN_KEYS, "actual"]))
        == len(rows)
        == len(expected)
    )
    assert (rows.hit == (rows.dir_forecast == rows.actual)).all()
    assert rows.hit.mean() >= 0.55


@pytest.mark.parametrize(
    "query",
    [
        models.daily_cycle,
        models.quantile_band_model,
        models.saved_model_scoring,
        models.per_zone_models,
        models.walk_forward_backtest,
        models.direction_backtest,
        models.holdout_mape_report,
        models.feature_drift_report,
    ],
)
def test_empty_history_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()
