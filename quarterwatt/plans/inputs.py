"""Shared loaders for query inputs in the landing folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.features.matrix import MarketInputs
from quarterwatt.markets import Market
from quarterwatt.sources.landing import LandingZone
from quarterwatt.sources.market_history import (
    get_clearing_series_by_day,
    get_price_series_by_day,
)

# Default as-of dates for queries: the end of the stored history and the end of the feeds.
HISTORY_AS_OF = date(2023, 4, 21)
FEEDS_AS_OF = date(2023, 4, 25)


def read_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table from the landing folder."""
    return LandingZone(spark, folder).read(table_name)


def load_series_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest version of each price series row, excluding incomplete rows."""
    return get_price_series_by_day(read_input(spark, folder, "market_history"))


def load_series_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Load the same rows as ``load_series_rows`` for features that only need the price."""
    return get_clearing_series_by_day(read_input(spark, folder, "market_history"))


def load_market_inputs(
    spark: SparkSession, folder: str, market: Market, as_of: date
) -> MarketInputs:
    """Load a market's model inputs from the market and weather history tables."""
    history_df = read_input(spark, folder, "market_history")
    return MarketInputs(
        history_df, read_input(spark, folder, "weather_history"), market, as_of
    )
