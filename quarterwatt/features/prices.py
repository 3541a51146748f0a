"""Lag and window features for price series, and the forecast target.

Offsets are measured in rows unless a name says otherwise, so they cover more time across gaps.
"""

from collections.abc import Iterable

from quarterwatt.functions.slots import SLOTS_PER_DAY, SLOTS_PER_HOUR
from quarterwatt.markets import DAM, MARKETS, RTM, Market
from quarterwatt.operators.blocks import BlockWindows, PackedColumns
from quarterwatt.operators.columns import Expressions


def durations_to_rows(
    *, days: Iterable[int] = (), hours: Iterable[int] = ()
) -> dict[str, int]:
    """Map duration labels such as '2d' or '12h' to row counts."""
    return {
        **{f"{count}d": count * SLOTS_PER_DAY for count in days},
        **{f"{count}h": count * SLOTS_PER_HOUR for count in hours},
    }


LAGS = durations_to_rows(days=(1, 2, 3, 4, 5), hours=(1, 2, 4, 8, 12, 18))
ROLLING_LENGTHS = durations_to_rows(days=(2, 3, 5))
EWMA_SPANS = {
    f"ewma_{name}": span
    for name, span in (
        durations_to_rows(hours=(1, 3, 6, 12)) | durations_to_rows(days=(1, 3, 5))
    ).items()
}

# Number of leading rows in a series for which some lags or rolling means are unavailable.
WARM_UP_ROWS = max(*LAGS.values(), *ROLLING_LENGTHS.values())
MAX_HORIZON_SLOTS = (
    max(market.horizon_days for market in MARKETS.values()) * SLOTS_PER_DAY
)


def lag_features(packed: PackedColumns, columns: Iterable[str]) -> Expressions:
    """Return expressions for the given packed columns at every lag in ``LAGS``."""
    return {f"{c}_lag_{lag}": packed.value(c, lag) for c in columns for lag in LAGS}


def time_based_lag_features(
    blocks: BlockWindows, column: str, slot_number: str
) -> Expressions:
    """Return lags at exact time offsets, and a ``shifted`` flag for gaps that affect row lags.

    A row n slots earlier is at most n rows earlier, so the same blocks work for both time-based
    and row-based lags.
    """

    def lag_window(offset: int) -> str:
        return blocks.over(
            f"RANGE BETWEEN {offset} PRECEDING AND {offset} PRECEDING", slot_number
        )

    max_lag = max(LAGS.values())
    elapsed_slots = f"{slot_number} - lag({slot_number}, {max_lag}) {blocks.over(order=slot_number)}"
    return {
        **{
            f"{column}_lag_{name}": f"max({column}) {lag_window(n)}"
            for name, n in LAGS.items()
        },
        "shifted": f"coalesce({elapsed_slots} != {max_lag}, false)",
    }


def day_and_hour_stats(blocks: BlockWindows, columns: Iterable[str]) -> Expressions:
    """Return expressions for each column's hourly mean and daily mean, minimum and maximum."""
    aggregations = {
        "hour_mean": ("avg", blocks.over_hour),
        "daily_mean": ("avg", blocks.over_day),
        "daily_min": ("min", blocks.over_day),
        "daily_max": ("max", blocks.over_day),
    }
    return {
        f"{name}_{column}": f"{agg_fn}({column}) {window}"
        for column in columns
        for name, (agg_fn, window) in aggregations.items()
    }


def get_rolling_lengths(price_col: str) -> dict[str, int]:
    """Map each rolling-mean feature name for a price column to its window size in rows."""
    return {
        f"{price_col}_mean_{name}": window_size
        for name, window_size in ROLLING_LENGTHS.items()
    }


def lead_at_horizon_sql(
    blocks: BlockWindows, column: str, market: Market | None = None
) -> str:
    """Return SQL for a column's value at the forecast horizon of ``market`` (default: the row's)."""
    if market is None:
        dam_sql = lead_at_horizon_sql(blocks, column, DAM)
        rtm_sql = lead_at_horizon_sql(blocks, column, RTM)
        return f"IF(market = '{DAM.name}', {dam_sql}, {rtm_sql})"
    return f"lead({column}, {market.horizon_days * SLOTS_PER_DAY}) {blocks.over()}"
