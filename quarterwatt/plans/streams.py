"""Queries that run a stream over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.functions.prices import bid_spread
from quarterwatt.functions.slots import format_day
from quarterwatt.markets import MEASURES, SERIES_SLOT_KEYS
from quarterwatt.streaming import forecasts, prices, readings
from quarterwatt.workspace import Workspace


def stream_market_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest exchange responses into a price table, with corrections replacing earlier values."""
    table = prices.follow_market_feed(Workspace.scratch(spark, folder))
    return table.read().select(
        *SERIES_SLOT_KEYS, "response_id", *MEASURES, bid_spread()
    )


def stream_site_cutover(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current site forecasts, cutting over whenever the stream completes a batch."""
    return readings.follow_site_feed(Workspace.scratch(spark, folder)).read()


def stream_latest_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest revision of each directional call in the stream of published records."""
    return forecasts.follow_direction_calls(Workspace.scratch(spark, folder)).read()


def stream_actual_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Label each slot with the higher-priced market once both markets' results have arrived."""
    return prices.follow_directions(Workspace.scratch(spark, folder)).read()


def stream_dam_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily day-ahead error from the forecast and cleared price streams."""
    return forecasts.follow_dam_accuracy(Workspace.scratch(spark, folder)).read()


def stream_daily_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily mean, min and max price and mean volume from the results stream."""
    return prices.follow_daily_stats(Workspace.scratch(spark, folder)).read()


def stream_latest_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' latest lag, rolling mean and EWMA price features for scoring."""
    return prices.follow_newest_features(Workspace.scratch(spark, folder)).read()


def stream_tick_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Resample a stream of irregularly timed readings to 15-minute slots."""
    return readings.follow_ticks(Workspace.scratch(spark, folder)).read()


def stream_publish_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current day-ahead forecasts published from the stream of model scores."""
    published_df = forecasts.follow_scores(Workspace.scratch(spark, folder)).read()
    doc_date = format_day("delivery_day").alias("doc_date")
    return published_df.select("zone_id", doc_date, "prices", "last_score_id")
