"""Views of the append-only price history. A slot's latest record has the highest ``row_id``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when

from quarterwatt.functions.numbers import all_not_null
from quarterwatt.functions.prices import bid_spread
from quarterwatt.functions.slots import format_day, shift_days, shift_slots
from quarterwatt.markets import (
    MARKETS,
    MEASURES,
    SERIES_KEYS,
    SERIES_SLOT_KEYS,
    ZONE_SLOT_KEYS,
    Market,
)
from quarterwatt.operators.columns import nan_to_null
from quarterwatt.operators.positions import DAY_PARTITION_COL, repartition_by_day
from quarterwatt.operators.versions import get_latest_records, pivot_latest_records

FETCH_WINDOW_DAYS = 30


def get_current_prices(history_df: DataFrame) -> DataFrame:
    """Return the latest measures per zone, market and slot, including nulls."""
    return _deduplicate_by_day(history_df).drop(DAY_PARTITION_COL)


def filter_complete_rows(prices_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter current prices to rows with all four measures and add the bid spread."""
    return prices_df.filter(all_not_null(MEASURES)).select(
        *SERIES_SLOT_KEYS, *MEASURES, bid_spread(), *extra_cols
    )


def get_price_series(history_df: DataFrame) -> DataFrame:
    """Return the input rows for features: the latest record per slot, if it is complete."""
    return filter_complete_rows(get_current_prices(history_df))


def get_price_series_by_day(history_df: DataFrame) -> DataFrame:
    """Return ``get_price_series`` with ``repartition_by_day`` applied, for row-number features."""
    return filter_complete_rows(_deduplicate_by_day(history_df), DAY_PARTITION_COL)


def select_price_only(history_df: DataFrame) -> DataFrame:
    """Select ``mcp`` as the only measure, setting it to null if any of the four is missing.

    This is enough to identify complete rows and avoids shuffling the volume and bid columns.
    """
    price = when(all_not_null(MEASURES), col("mcp")).alias("mcp")
    return nan_to_null(history_df).select(*SERIES_SLOT_KEYS, "row_id", price)


def get_clearing_series_by_day(history_df: DataFrame) -> DataFrame:
    """Return the rows of ``get_price_series_by_day`` with clearing price as the only measure."""
    return _deduplicate_by_day(select_price_only(history_df), ["mcp"]).filter(
        col("mcp").isNotNull()
    )


def get_market_prices(history_df: DataFrame, market: Market) -> DataFrame:
    """Return the latest measures per zone and slot for one market."""
    market_df = history_df.filter(col("market") == market.name).select(
        *ZONE_SLOT_KEYS, "row_id", *MEASURES
    )
    return get_latest_records(nan_to_null(market_df), ZONE_SLOT_KEYS, "row_id").drop(
        "row_id"
    )


def get_cleared_prices(prices_df: DataFrame) -> DataFrame:
    """Select the non-null clearing prices from one market's current prices as ``actual``."""
    return prices_df.filter(col("mcp").isNotNull()).select(
        *ZONE_SLOT_KEYS, col("mcp").alias("actual")
    )


def pivot_markets(
    history_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Pivot measures into market-suffixed columns, keeping slots that have them in both markets.

    Preserves any existing partitioning from ``repartition_by_day``.
    """
    columns = {
        f"{name}_{market}": (market, name) for market in MARKETS for name in measures
    }
    keys = (
        [*ZONE_SLOT_KEYS, DAY_PARTITION_COL]
        if DAY_PARTITION_COL in history_df.columns
        else ZONE_SLOT_KEYS
    )
    pivoted_df = pivot_latest_records(
        nan_to_null(history_df), keys, "row_id", "market", columns
    )
    return pivoted_df.filter(all_not_null(columns))


def compact_history(history_df: DataFrame) -> DataFrame:
    """Return each slot's latest record, with a ``versions`` count and a price ``revised`` flag."""
    return (
        repartition_by_day(nan_to_null(history_df), SERIES_KEYS)
        .groupBy(*SERIES_SLOT_KEYS, DAY_PARTITION_COL)
        .agg(
            F.max("row_id").alias("row_id"),
            *(max_by(name, "row_id").alias(name) for name in MEASURES),
            count("*").alias("versions"),
            coalesce(F.min("mcp") != F.max("mcp"), lit(False)).alias("revised"),
        )
        .select(
            *SERIES_SLOT_KEYS, "row_id", *MEASURES, bid_spread(), "versions", "revised"
        )
    )


def get_fetch_windows(history_df: DataFrame) -> DataFrame:
    """Return the next request window for each series: the 30 days after its last stored slot."""
    start = shift_slots("last_slot", 1)
    end = shift_days(start, FETCH_WINDOW_DAYS)
    return (
        history_df.groupBy(*SERIES_KEYS)
        .agg(F.max("slot_ts").alias("last_slot"))
        .withColumns(
            {
                "window_start": start,
                "window_end": end,
                "start_date": format_day(start),
                "end_date": format_day(end),
            }
        )
    )


def _deduplicate_by_day(
    history_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    # Slots rarely have multiple versions, so map-side aggregation would only cause spills.
    partitioned_df = repartition_by_day(
        nan_to_null(history_df.select(*SERIES_SLOT_KEYS, "row_id", *measures)),
        SERIES_KEYS,
    )
    return get_latest_records(
        partitioned_df, [*SERIES_SLOT_KEYS, DAY_PARTITION_COL], "row_id"
    ).drop("row_id")
