"""Queries that turn raw model scores into published documents and sheets, and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterwatt.forecasting.documents import (
    dam_documents,
    direction_documents,
    hour_blocks,
)
from quarterwatt.forecasting.postprocess import (
    current_scores,
    directions_of_scores,
    publishable,
)
from quarterwatt.jobs import publish
from quarterwatt.markets import DAM
from quarterwatt.plans.inputs import read_input
from quarterwatt.sources import forecast_feed
from quarterwatt.workspace import Workspace


def postprocess_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Snap high scores to the price cap, correct interval bounds, then round and store them."""
    stored_df = publish.store_forecasts(
        Workspace.scratch(spark, folder), _load_publishable_forecasts(spark, folder)
    )
    return stored_df.drop("delivery_day")


def direction_from_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return which market has the higher forecast price for each slot scored by both models."""
    return directions_of_scores(read_input(spark, folder, "model_scores"))


def publish_dam_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each day's forecast and bounds as three documents and read them back by hour."""
    forecasts_df = _load_publishable_forecasts(spark, folder).filter(
        col("market") == DAM.name
    )
    return _published(
        Workspace.scratch(spark, folder), "dam", dam_documents(forecasts_df)
    )


def publish_direction_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each day's direction forecasts as one document and read it back by hour."""
    directions_df = direction_from_scores(spark, folder)
    hourly_df = _published(
        Workspace.scratch(spark, folder), "dir", direction_documents(directions_df)
    )
    return hourly_df.select("zone_id", "doc_date", "hour_block", "revision", "entries")


def forecast_sheet_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the published day-ahead forecasts as daily sheets for traders and read them back."""
    forecasts_df = forecast_feed.get_dam_forecasts(
        read_input(spark, folder, "forecast_feed")
    )
    export = publish.daily_sheets(Workspace.scratch(spark, folder), "published_dam")
    return export.overwrite(forecasts_df).read(forecasts_df.schema)


def published_dam_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published forecast and bounds for each slot, quarantining invalid records."""
    feed_df = read_input(spark, folder, "forecast_feed")
    quarantine_table = Workspace.scratch(spark, folder).table(
        "quarantine/dam_forecast_records"
    )
    quarantine_table.overwrite(forecast_feed.get_invalid_dam_records(feed_df))
    return forecast_feed.get_dam_forecasts(feed_df)


def published_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest revision of each published direction forecast."""
    records_df = forecast_feed.direction_records(
        read_input(spark, folder, "forecast_feed")
    )
    return forecast_feed.get_latest_calls_with_edition_counts(records_df)


def _load_publishable_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return publishable(current_scores(read_input(spark, folder, "model_scores"))).drop(
        "score_id"
    )


def _published(workspace: Workspace, name: str, documents_df: DataFrame) -> DataFrame:
    return hour_blocks(publish.Publisher(workspace, name).publish(documents_df).read())
