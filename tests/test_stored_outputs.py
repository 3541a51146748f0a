"""Tests for the outputs that the point-in-time and export jobs persist for downstream readers."""

from dataclasses import replace
from datetime import datetime

import pandas as pd
from pyspark.sql.functions import col, dayofmonth, expr, when

from quarterwatt import DAM, Workspace
from quarterwatt.jobs.ingest_sites import point_in_time_table, rebuild_point_in_time
from quarterwatt.jobs.matrices import load_model_inputs
from quarterwatt.jobs.sheets import DAM_SHEET_PREFIX, export_sheets
from quarterwatt.plans.inputs import HISTORY_AS_OF
from tests import landing


def test_point_in_time_table_can_replace_weather_history(spark, tables, tmp_path):
    default_workspace = Workspace(spark, str(tmp_path), tables)
    readings = (
        rebuild_point_in_time(default_workspace)
        .toArrow()
        .to_pandas()
        .dropna(subset="reading")
    )
    stored_df = point_in_time_table(default_workspace).read()
    assert dict(stored_df.dtypes) == dict(
        default_workspace.landing.read("weather_history").dtypes
    )

    site_names = (
        pd.read_parquet(f"{tables}/sites.parquet").set_index("site_id").site_name
    )
    readings["column"] = (
        readings.feature + "_" + readings.site_id.map(site_names).str[:3]
    )
    expected = readings.pivot(index="slot_ts", columns="column", values="reading")
    actual = stored_df.toArrow().to_pandas().set_index("slot_ts").dropna(how="all")
    pd.testing.assert_frame_equal(actual, expected, check_like=True, check_names=False)

    def get_temperatures(workspace: Workspace) -> pd.Series:
        matrix_df = (
            load_model_inputs(workspace, DAM, HISTORY_AS_OF)
            .training_matrix()
            .where("zone_id = 1")
        )
        delivery_ts = (col("slot_ts") + expr("INTERVAL 1 DAY")).alias("due")
        return (
            matrix_df.select(delivery_ts, "temp_arv")
            .toArrow()
            .to_pandas()
            .set_index("due")
            .temp_arv
        )

    as_of_workspace = replace(default_workspace, sites_as_known=True)
    aligned_df = (
        load_model_inputs(as_of_workspace, DAM, HISTORY_AS_OF)
        .aligned()
        .where("zone_id = 1")
    )
    as_of_temps = get_temperatures(as_of_workspace)
    revised_temps = get_temperatures(default_workspace)
    # The longest lag drops five days of rows, and the target lead drops one more.
    assert len(as_of_temps) == aligned_df.count() - 6 * 96 > 0
    assert (as_of_temps == actual.temp_arv[as_of_temps.index]).all()
    assert (as_of_temps - revised_temps).abs().max() > 0


def test_daily_sheet_contains_only_current_rows(workspace, tmp_path):
    timestamps = landing.slots(datetime(2023, 4, 18), 3 * 96)
    rows = [
        (n, 1, "dam", slot, 100.0, 90.0, 110.0) for n, slot in enumerate(timestamps)
    ]
    landing.land_rows(tmp_path / "landing", "model_scores", rows)

    def read_sheet(day: int) -> dict[str, list[str]]:
        files = (tmp_path / f"{DAM_SHEET_PREFIX}2023-04-{day}").rglob("part-*")
        return {file.name: file.read_text().splitlines()[1:] for file in files}

    def read_lines(day: int) -> list[str]:
        return sorted(
            line for file_lines in read_sheet(day).values() for line in file_lines
        )

    assert export_sheets(workspace, HISTORY_AS_OF).count() == 3 * 96
    unchanged_sheet = read_sheet(18)
    deleted_lines = read_lines(19)
    scores_df = workspace.landing.read("model_scores")
    day = dayofmonth("slot_ts")
    point_forecast = when(day == 20, 105.0).otherwise(col("raw_point"))
    revised_df = scores_df.where(day != 19).withColumn("raw_point", point_forecast)
    assert export_sheets(workspace, HISTORY_AS_OF, revised_df).count() == 2 * 96
    assert read_sheet(18) == unchanged_sheet and read_lines(19) == []
    assert len(read_lines(20)) == 96 and all(
        ",105.0," in line for line in read_lines(20)
    )

    export_sheets(workspace, HISTORY_AS_OF)
    assert len(deleted_lines) == 96 and read_lines(19) == deleted_lines
