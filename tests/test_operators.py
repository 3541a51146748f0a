"""Compare distributed operators with reference results, using small blocks to test boundaries."""

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarterwatt.operators.blocks import BlockWindows
from quarterwatt.operators.columns import with_expressions
from quarterwatt.operators.positions import SeriesIndex
from quarterwatt.operators.smoothing import (
    EWMA_BLOCK_ROWS,
    with_ewma,
    with_rolling_means,
)
from quarterwatt.operators.versions import get_earliest_records, get_latest_records
from tests.landing import slots

KEYS = ["name"]
SERIES_SCHEMA = "name string, slot_ts timestamp_ntz, x double"


@pytest.fixture(scope="module")
def series() -> pd.DataFrame:
    rng = random.Random(1)
    grid = slots(datetime(2023, 2, 1, 7, 30), 7000)
    timestamps = {
        "dense": grid,
        "gapped": [slot for slot in grid if slot.day % 5 and rng.random() < 0.9],
        "single": grid[:1],
        "sparse": grid[::41],
    }
    rows = [
        (name, slot, rng.uniform(-100, 1e4))
        for name in timestamps
        for slot in timestamps[name]
    ]
    return pd.DataFrame(rows, columns=["name", "slot_ts", "x"])


@pytest.fixture(scope="module")
def positioned(spark, series):
    shuffled = series.sample(frac=1, random_state=1)
    return SeriesIndex(
        spark.createDataFrame(shuffled, SERIES_SCHEMA), KEYS
    ).positioned()


def collect_home_rows(blocked_df) -> pd.DataFrame:
    return blocked_df.where("is_home").orderBy("name", "slot_ts").toArrow().to_pandas()


@pytest.mark.parametrize("size", [96, 250, 2304])
def test_block_windows_match_full_series_windows(series, positioned, size):
    blocks = BlockWindows(KEYS, back=480, ahead=192, size=size)
    window_exprs = {
        "back": f"lag(x, 480) {blocks.over()}",
        "ahead": f"lead(x, 192) {blocks.over()}",
        "day_max": f"max(x) {blocks.over_day}",
    }
    blocked_df = with_rolling_means(
        blocks.spread(positioned), blocks, "x", {"long": 480, "short": 36}
    )
    result = collect_home_rows(with_expressions(blocked_df, window_exprs))

    by_name = series.groupby("name").x
    np.testing.assert_array_equal(result.position, by_name.cumcount())
    np.testing.assert_array_equal(result.back, by_name.shift(480))
    np.testing.assert_array_equal(result.ahead, by_name.shift(-192))
    by_day = series.groupby(["name", series.slot_ts.dt.date]).x
    np.testing.assert_array_equal(result.day_max, by_day.transform("max"))
    np.testing.assert_allclose(result.long, by_name.rolling(480).mean(), rtol=1e-12)
    np.testing.assert_allclose(result.short, by_name.rolling(36).mean(), rtol=1e-12)


@pytest.mark.parametrize("size", [96, EWMA_BLOCK_ROWS])
def test_ewma_includes_all_preceding_blocks(series, positioned, size):
    blocks = BlockWindows(KEYS, back=480, ahead=96, size=size)
    spans = {"fast": 4, "slow": 4000}
    result = collect_home_rows(
        with_ewma(blocks.spread(positioned), positioned, blocks, "x", spans)
    )
    for name, span in spans.items():
        expected = series.groupby("name").x.ewm(span=span).mean()
        np.testing.assert_allclose(result[name], expected, rtol=1e-11)


def test_ewma_rejects_block_size_too_large_for_span(positioned):
    blocks = BlockWindows(KEYS, size=EWMA_BLOCK_ROWS)
    with pytest.raises(ValueError, match="too long"):
        with_ewma(blocks.spread(positioned), positioned, blocks, "x", {"fast": 2})


def test_block_size_is_bounded_regardless_of_series_length(positioned):
    blocks = BlockWindows(KEYS, back=100, ahead=50, size=500)
    block_sizes_df = blocks.spread(positioned).groupBy("name", "block").count()
    max_block_size = block_sizes_df.agg(F.max("count")).first()[0]
    assert max_block_size < 500 + 100 + 50 + 96


def test_duplicate_slot_raises_error(spark):
    df = spark.createDataFrame([("a", datetime(2023, 1, 1), 1.0)] * 2, SERIES_SCHEMA)
    with pytest.raises(Exception, match="more than one row in a quarter hour"):
        SeriesIndex(df, KEYS).positioned().collect()


def test_deduplication_preserves_nulls_in_selected_record(spark):
    df = spark.createDataFrame(
        [("a", 2, 1, 1.0), ("a", 2, 2, None), ("a", None, 3, 3.0)],
        "name string, revision int, id int, x double",
    )
    assert get_latest_records(df, KEYS, "revision", "id").first() == ("a", 2, 2, None)
    assert get_latest_records(df, KEYS, "id").first() == ("a", None, 3, 3.0)
    assert get_earliest_records(df, KEYS, "id").first() == ("a", 2, 1, 1.0)
