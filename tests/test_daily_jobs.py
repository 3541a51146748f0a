"""Test the forecast and report jobs, the daily pipeline and the CLI on persistent workspaces."""

import re
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd

from quarterwatt import DAM, RTM, Workspace
from quarterwatt.__main__ import main
from quarterwatt.jobs import daily
from quarterwatt.jobs.reports import extend_dam_report, extend_direction_report
from quarterwatt.jobs.studies import evaluate_zone_models
from quarterwatt.plans import accuracy_sql, market_sql, matrices_sql
from quarterwatt.plans.inputs import FEEDS_AS_OF, HISTORY_AS_OF
from tests.compare import assert_tables_equal, run_sql

SCORING_ROWS = {DAM: matrices_sql.DAM_SCORING_ROWS, RTM: matrices_sql.RTM_SCORING_ROWS}


def load_upcoming_slots(data_dir: str, market) -> pd.DataFrame:
    """Return a market's next forecast slots with today's price and the actual clearing price."""
    query = f"""
        SELECT * FROM (
            SELECT zone_id, slot_ts + INTERVAL {market.horizon_days} DAY AS slot_ts,
                   {market.price} AS today FROM ({SCORING_ROWS[market]}))
        LEFT JOIN (
            SELECT zone_id, slot_ts, mcp AS cleared FROM ({market_sql.MARKET_HISTORY_UPSERT})
            WHERE market = '{market.name}') USING (zone_id, slot_ts)
    """
    return run_sql(data_dir, query).to_pandas()


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of every part file under a directory, as an external consumer would."""
    return [
        line
        for file in output_dir.rglob("part-*")
        for line in file.read_text().splitlines()
    ]


def assert_beats_naive_baseline(pdf: pd.DataFrame, forecast_col: str) -> None:
    assert pdf.cleared.count() >= 900
    assert (pdf[forecast_col] - pdf.cleared).abs().mean() < (
        pdf.today - pdf.cleared
    ).abs().mean()


def assert_publishable(pdf: pd.DataFrame) -> None:
    values = pdf[["lower_bound", "dam_forecast", "upper_bound"]].to_numpy()
    assert (np.diff(values) >= 0).all() and (values == values.round(1)).all()
    assert ((pdf.dam_forecast <= 9000) | (pdf.dam_forecast == 10000)).all()
    assert ((pdf.upper_bound <= 8500) | (pdf.upper_bound == 10000)).all()


def test_reports_resume_after_last_reported_day(
    spark, tables, tmp_path, stopped_before
):
    workspace = Workspace(spark, str(tmp_path), tables)
    initial_df = extend_direction_report(workspace, HISTORY_AS_OF - timedelta(2))
    sheets_dir = tmp_path / "outbox/sheets/dir_accuracy"
    march_files = set(sheets_dir.glob("period=202303/*.csv"))
    report_df = extend_direction_report(workspace, HISTORY_AS_OF)
    assert set(sheets_dir.glob("period=202303/*.csv")) == march_files
    assert (
        sum(line[0].isdigit() for line in read_output_lines(sheets_dir))
        == report_df.count()
    )
    assert 0 < initial_df.count() < report_df.count()
    assert_tables_equal(
        report_df, run_sql(tables, accuracy_sql.DIRECTION_ACCURACY_REPORT)
    )

    with stopped_before("runs/dam_accuracy_exports"):
        extend_dam_report(workspace, HISTORY_AS_OF)
    report_df = extend_dam_report(workspace, HISTORY_AS_OF)
    assert_tables_equal(
        report_df, run_sql(tables, accuracy_sql.DAM_ACCURACY_REPORT), tolerance=0.010001
    )
    assert not workspace.table("reports/dam_incomplete_days").read().isEmpty()
    csv_text = "\n".join(read_output_lines(tmp_path / "outbox/sheets/dam_accuracy"))
    assert csv_text.startswith("zone_id,report_date,mae,")
    assert (
        len(re.findall(r"^\d+,\d\d-\d\d-\d{4},", csv_text, re.MULTILINE))
        == report_df.count()
    )


def test_interrupted_daily_run_resumes_at_failed_job(
    spark, small_tables, tmp_path, stopped_before
):
    workspace = Workspace(spark, str(tmp_path), small_tables)
    with stopped_before("forecasts/dam_documents"):
        daily.run_day(workspace, FEEDS_AS_OF)
    forecasts = daily.run_day(workspace, FEEDS_AS_OF).toArrow().to_pandas()

    journals = {
        job: daily.get_outcome_journal(workspace, FEEDS_AS_OF, job)
        for job in daily.JOBS
    }
    assert [len(journal) for journal in journals.values()] == [1, 2, 1, 1, 1]
    assert journals["forecast_dam"].entry(1)["outcome"] == "failed"
    assert_publishable(forecasts)
    assert not forecasts.duplicated(["zone_id", "slot_ts"]).any()
    assert forecasts.slot_ts.max().date() > HISTORY_AS_OF + timedelta(1)
    assert (forecasts.rtm_forecast.isna() == forecasts.dir_forecast.isna()).all()
    sheet_lines = read_output_lines(tmp_path / "outbox/sheets/dam_forecast")
    assert sum(line[0].isdigit() for line in sheet_lines) == len(forecasts)
    documents = read_output_lines(tmp_path / "outbox/documents/dam")
    assert (
        len(documents)
        == len(set(documents))
        == 3 * (forecasts.zone_id.value_counts() == 96).sum()
    )


def test_zone_models_are_saved_with_their_features(spark, small_tables, tmp_path):
    workspace = Workspace(spark, str(tmp_path), small_tables)
    predictions_df = evaluate_zone_models(workspace, HISTORY_AS_OF)
    assert predictions_df.where("prediction > 0").count() == 8 * 96
    (model,) = workspace.table("models/dam/zones").read().collect()
    assert model.zone_id == 1 and len(model.features) == 10 and model.nodes
    assert workspace.table("reports/dam_short_zones").read().count() == 3


def test_cli_runs_job(spark, small_tables, tmp_path, capsys):
    main(
        [
            "report-dam",
            f"--base={tmp_path}",
            f"--landing={small_tables}",
            "--as-of=2023-04-21",
        ]
    )
    assert "morning_mae" in capsys.readouterr().out
    assert Workspace(spark, str(tmp_path)).table("reports/dam_accuracy").exists()
