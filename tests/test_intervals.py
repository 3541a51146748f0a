"""Timestamps join to exactly the intervals that contain them, even when intervals overlap."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa

from quarterwatt import DAM, Workspace
from quarterwatt.features.regimes import with_capping
from quarterwatt.jobs.matrices import load_model_inputs
from quarterwatt.jobs.regimes import get_interval_table, report_periods
from quarterwatt.operators.intervals import join_intervals
from quarterwatt.plans.inputs import HISTORY_AS_OF
from quarterwatt.session import create_small_df
from quarterwatt.sources.landing import INTERVALS_SCHEMA
from tests.landing import (
    SLOT_DURATION,
    TODAY,
    land_rows,
    land_table,
    make_exchange_record,
    slots,
)


def test_interval_join_matches_brute_force_without_nested_loop(spark):
    rng = random.Random(0)
    max_offset_days = (2, 20, 400, 600_000)
    times = [
        TODAY + timedelta(rng.uniform(-days, days)) for days in max_offset_days * 40
    ]
    bounds = [*times, *[None] * 20]
    intervals = [
        dict(zip(("start_ts", "end_ts"), rng.choices(bounds, k=2))) for _ in range(300)
    ]
    intervals.append({"start_ts": times[0], "end_ts": times[0]})
    interval_rows = [
        interval | {"number": number} for number, interval in enumerate(intervals)
    ]
    schema = "number int, start_ts timestamp_ntz, end_ts timestamp_ntz"
    intervals_df = create_small_df(spark, interval_rows, schema)
    times_df = create_small_df(
        spark, [{"time": time} for time in [*times, None]], "time timestamp_ntz"
    )

    joined_df = join_intervals(times_df, "time", intervals_df)
    expected = [
        (time, interval["number"])
        for time in times
        for interval in interval_rows
        if (interval["start_ts"] or datetime.min)
        <= time
        < (interval["end_ts"] or datetime.max)
    ]
    assert sorted(joined_df.select("time", "number").collect()) == sorted(expected)
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_period_report_handles_overlapping_landed_intervals(workspace):
    landing_dir = workspace.landing.folder
    times = slots(TODAY, 6)
    prices = [100.0, 200.0, 300.0, 10000.0, 500.0, None]
    land_rows(
        landing_dir,
        "market_history",
        [(n, 1, "dam", times[n], prices[n], 1, 1, 1) for n in range(6)],
    )
    day, time_block, *_ = make_exchange_record(times[1]).values()
    land_rows(
        landing_dir,
        "forecast_feed",
        [(1, 1, "dam", day, time_block, 230.0, "forecast", 0)],
    )
    intervals = {
        "kind": ["outage", "outage", "outage", "strike"],
        "period_name": ["north", "north", "south", "never"],
        "start_ts": [None, times[1], times[2], TODAY + SLOT_DURATION],
        "end_ts": [times[2], times[3], times[3] + timedelta(seconds=1), TODAY],
    }
    land_table(landing_dir, "intervals", pa.table(intervals))

    report = {row[2:4]: row[4:] for row in report_periods(workspace).collect()}
    assert report == {
        ("outage", "north"): (3, times[0], times[2], 200.0, 0, 1, 30.0),
        ("outage", "south"): (2, times[2], times[3], 5150.0, 1, 0, None),
        ("outage", "none"): (1, times[4], times[4], 500.0, 0, 0, None),
        ("strike", "none"): (5, times[0], times[4], 2220.0, 1, 1, 30.0),
    }
    assert get_interval_table(workspace).read().count() == 4


def test_default_price_caps_apply_without_intervals(spark):
    times = [datetime(2022, 4, 2, 23, 45), datetime(2022, 4, 3), TODAY]
    slots_df = create_small_df(
        spark, [{"slot_ts": time} for time in times], "slot_ts timestamp_ntz"
    )
    capped_df = with_capping(slots_df, create_small_df(spark, [], INTERVALS_SCHEMA))
    assert sorted(capped_df.collect()) == list(zip(times, [20000, 12000, 10000]))


def test_landed_price_caps_propagate_to_training_and_scoring_rows(
    spark, small_tables, tmp_path
):
    (tmp_path / "landing").mkdir()
    for table_path in Path(small_tables).iterdir():
        (tmp_path / "landing" / table_path.name).symlink_to(table_path)
    workspace = Workspace(spark, str(tmp_path))

    def collect_caps() -> list[tuple]:
        inputs = load_model_inputs(workspace, DAM, HISTORY_AS_OF)
        with inputs.aligned_once():
            scoring_df = inputs.scoring_rows(["capping"])
            combined_df = inputs.training_matrix(["capping"]).unionByName(
                scoring_df, True
            )
            return sorted(combined_df.select("zone_id", "slot_ts", "capping").collect())

    default_caps = collect_caps()
    start = TODAY - timedelta(3)
    intervals = {
        "kind": ["cap", "cap", "outage"],
        "period_name": ["raised", "emergency", "north"],
        "start_ts": [start, start + SLOT_DURATION, None],
        "end_ts": [None, start + 3 * SLOT_DURATION, None],
        "price_cap": pa.array([15000, 7000, None], pa.int32()),
    }
    land_table(workspace.landing.folder, "intervals", pa.table(intervals))
    emergency_caps = dict.fromkeys(
        [start + SLOT_DURATION, start + 2 * SLOT_DURATION], 7000
    )
    expected = [
        (zone, slot, cap if slot < start else emergency_caps.get(slot, 15000))
        for zone, slot, cap in default_caps
    ]
    assert collect_caps() == expected and {7000, 10000, 15000} <= {
        cap for *_, cap in expected
    }
