"""Weather and interaction features built from the packed site columns."""

from collections.abc import Iterable

from quarterwatt.features.calendar import CALENDAR_FIELDS
from quarterwatt.features.prices import durations_to_rows
from quarterwatt.operators.blocks import BlockWindows, PackedColumns
from quarterwatt.operators.columns import Expressions

DIFF_LAGS = durations_to_rows(days=(1, 2, 3))
INTERACTION_FIELDS = ("dom", "month", "dow", "doy", "tb")


def daily_means(
    blocks: BlockWindows, sites: PackedColumns, columns: Iterable[str]
) -> Expressions:
    """Return expressions for each site column's mean over the series' rows for that day."""
    return {
        f"daily_mean_{c}": f"avg({sites.value(c)}) {blocks.over_day}" for c in columns
    }


def diff_features(
    sites: PackedColumns, columns: Iterable[str], lag: str
) -> Expressions:
    """Return expressions for each site column minus its value at ``lag``, a ``DIFF_LAGS`` key."""
    return {
        f"{column}_diff_{lag}": f"{sites.value(column)} - {sites.value(column, lag)}"
        for column in columns
    }


def total_precipitation(sites: PackedColumns, columns: Iterable[str]) -> Expressions:
    """Return the expression for ``prec_tb``, the per-slot sum of the precipitation columns."""
    return {"prec_tb": " + ".join(map(sites.value, columns))}


def calendar_interactions(price_col: str) -> Expressions:
    """Return interaction terms that multiply the price by each field in ``INTERACTION_FIELDS``."""
    return {
        f"{price_col}_with_{field}": f"{price_col} * {CALENDAR_FIELDS[field]}"
        for field in INTERACTION_FIELDS
    }


def weather_interactions(
    price_col: str, sites: PackedColumns, columns: Iterable[str]
) -> Expressions:
    """Return interaction terms that multiply the price by each site column."""
    return {
        f"{price_col}_with_{column}": f"{price_col} * {sites.value(column)}"
        for column in columns
    }
