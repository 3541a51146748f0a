"""Streaming results match batch results regardless of row order, batch boundaries and restarts."""

import json
from contextlib import suppress
from datetime import timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from quarterwatt import Workspace
from quarterwatt.plans import streams_sql as sql
from quarterwatt.sinks.table import SORTED_PAGE_ROWS
from quarterwatt.streaming import forecasts, prices, readings
from quarterwatt.streaming.upserts import Pace
from tests.compare import assert_tables_equal, run_sql
from tests.landing import TODAY, land_rows, land_table, slots, write_empty_inputs

HISTORY = "market_history"
PUBLISHED = "forecast_feed"
STREAMS = [
    (prices.follow_market_feed, ["market_feed"], sql.STREAM_MARKET_INGEST),
    (prices.follow_directions, [HISTORY], sql.STREAM_ACTUAL_DIRECTIONS),
    (prices.follow_daily_stats, [HISTORY], sql.STREAM_DAILY_PRICE_STATS),
    (prices.follow_newest_features, [HISTORY], sql.STREAM_LATEST_FEATURES),
    (forecasts.follow_direction_calls, [PUBLISHED], sql.STREAM_LATEST_REVISION),
    (forecasts.follow_dam_accuracy, [PUBLISHED, HISTORY], sql.STREAM_DAM_ACCURACY),
    (forecasts.follow_scores, ["model_scores"], sql.STREAM_PUBLISH_FORECASTS),
    (readings.follow_site_feed, ["site_feed"], sql.STREAM_SITE_CUTOVER),
    (readings.follow_ticks, ["events"], sql.STREAM_TICK_SLOTS),
]


@pytest.mark.parametrize(
    ("follow", "inputs", "statement"),
    STREAMS,
    ids=[case[0].__name__ for case in STREAMS],
)
def test_stream_matches_batch_result_with_out_of_order_input_and_restart(
    workspace, awkward_tables, stopped_before, follow, inputs, statement
):
    def land_chunk(chunk_index: int) -> None:
        for name in inputs:
            table = pq.read_table(f"{awkward_tables}/{name}.parquet")
            order = np.random.default_rng(0).permutation(len(table))
            land_table(
                workspace.landing.folder, name, table.take(order[chunk_index::3])
            )

    land_chunk(0)
    result = follow(workspace)
    land_chunk(1)
    land_chunk(2)
    with stopped_before(getattr(result, "table", result).location.path):
        follow(workspace, Pace(files_per_batch=1))
    actual_df = follow(workspace, Pace(files_per_batch=1)).read()

    expected = run_sql(awkward_tables, statement)
    stored_cols = [
        name for name in expected.column_names if name not in ("diff_sb_pb", "doc_date")
    ]
    assert_tables_equal(actual_df.select(stored_cols), expected.select(stored_cols))


@pytest.mark.parametrize(
    "follow",
    [
        prices.follow_directions,
        prices.follow_daily_stats,
        prices.follow_newest_features,
    ],
)
def test_single_row_batch_writes_stay_constant_as_zones_and_history_grow(
    spark, tmp_path, follow
):
    def count_rows_written(size: int) -> int:
        workspace = Workspace(spark, str(tmp_path / str(size)))
        times = slots(TODAY - timedelta(size - 1), size * 96)
        keys = [
            (z, market, t)
            for z in range(size)
            for market in ("dam", "rtm")
            for t in times
        ]
        history = [
            (row_id, *key, 1.0, 1.0, 1.0, 1.0) for row_id, key in enumerate(keys)
        ]
        land_rows(workspace.landing.folder, HISTORY, history)
        follow(workspace)
        streams_dir = Path(workspace.base, "streams")
        existing_files = set(streams_dir.rglob("*.parquet"))
        land_rows(
            workspace.landing.folder,
            HISTORY,
            [(len(keys), 0, "dam", TODAY, 2.0, 1.0, 1.0, 1.0)],
        )
        follow(workspace)
        new_files = set(streams_dir.rglob("*.parquet")) - existing_files
        return sum(pq.read_metadata(file).num_rows for file in new_files)

    assert 2 <= count_rows_written(10) == count_rows_written(1) <= 97


def count_rows_scanned(spark, action) -> int:
    """Return the total number of rows that tasks read from files while the action runs."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    row_count = 0
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        # Long sessions quickly evict skipped stages from the status store; these read no rows.
        with suppress(Py4JJavaError):
            row_count += context.statusStore().lastStageAttempt(stage_id).inputRecords()
    return row_count


ROW_FACTORIES = {
    HISTORY: lambda zone, market, slot: (zone, market, slot, 1.0, 1.0, 1.0, 1.0),
    "model_scores": lambda zone, market, slot: (zone, market, slot, 1.0, None, None),
    "events": lambda zone, market, slot: (slot, f"{market} {zone}", 1.0),
}


@pytest.mark.parametrize(
    ("follow", "name"),
    [
        (prices.follow_directions, HISTORY),
        (prices.follow_daily_stats, HISTORY),
        (prices.follow_newest_features, HISTORY),
        (forecasts.follow_dam_accuracy, HISTORY),
        (forecasts.follow_scores, "model_scores"),
        (readings.follow_ticks, "events"),
    ],
)
def test_single_row_batch_reads_stay_bounded_as_zones_and_history_grow(
    spark, small_tables, tmp_path, follow, name
):
    def count_rows_read(zones: int, days: int) -> int:
        base = tmp_path / str(zones)
        workspace = Workspace(
            spark, str(base), write_empty_inputs(base / "in", Path(small_tables))
        )
        times = slots(TODAY - timedelta(days - 1), days * 96)
        keys = product(range(zones), ("dam", "rtm"), times)
        rows = [(row_id, *ROW_FACTORIES[name](*key)) for row_id, key in enumerate(keys)]
        land_rows(workspace.landing.folder, name, rows)
        follow(workspace)
        land_rows(
            workspace.landing.folder,
            name,
            [(len(rows), *ROW_FACTORIES[name](1, "dam", TODAY))],
        )
        return count_rows_scanned(spark, lambda: follow(workspace))

    small_scan = count_rows_read(zones=3, days=4)
    large_scan = count_rows_read(zones=30, days=40)
    # With 100x the data, the affected rows may fall on different Parquet pages. A latest-features
    # digest covers the whole month of its series, which also has more rows in the larger dataset.
    month_rows = TODAY.day * 96 * (follow is prices.follow_newest_features)
    assert (
        0 < small_scan and large_scan <= small_scan + month_rows + 4 * SORTED_PAGE_ROWS
    )
