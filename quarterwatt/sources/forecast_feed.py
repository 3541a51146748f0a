"""Parse previously published forecasts returned by the publishing service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from quarterwatt.functions.numbers import nan_to_null
from quarterwatt.functions.slots import parse_slot
from quarterwatt.markets import DAM, RTM, ZONE_SLOT_KEYS, Market
from quarterwatt.operators.columns import with_expensive_columns
from quarterwatt.operators.versions import get_latest_records, pivot_latest_records

# Day-ahead series labels, ordered by the revision code under which each is published.
DAM_LABELS = ("forecast", "lower_bound", "upper_bound")


def get_published_records(feed: DataFrame, market: Market) -> DataFrame:
    """Return a market's records that have a parseable slot."""
    market_df = feed.filter(col("market") == market.name)
    return (
        with_expensive_columns(
            market_df, slot_ts=parse_slot("delivery_date", "time_block")
        )
        .filter(col("slot_ts").isNotNull())
        .select(
            "record_id",
            *ZONE_SLOT_KEYS,
            nan_to_null("price").alias("price"),
            "label",
            "revision"
        )
    )


def get_dam_forecasts(feed: DataFrame) -> DataFrame:
    """Return the latest point forecast and bounds per zone and slot; bounds are not corrected."""
    pivot_columns = {label: (label, "price") for label in DAM_LABELS}
    records = get_published_records(feed, DAM)
    return pivot_latest_records(
        records, ZONE_SLOT_KEYS, "record_id", "label", pivot_columns
    )


def dam_point_records(feed: DataFrame) -> DataFrame:
    """Return all published versions of the day-ahead point forecasts."""
    records = get_published_records(feed, DAM).filter(col("label") == "forecast")
    return records.select(*ZONE_SLOT_KEYS, "record_id", col("price").alias("forecast"))


def get_latest_forecasts(records: DataFrame) -> DataFrame:
    """Keep the latest ``dam_point_records`` row per zone and slot, then drop null forecasts."""
    latest_df = get_latest_records(records, ZONE_SLOT_KEYS, "record_id")
    return latest_df.filter(col("forecast").isNotNull()).drop("record_id")


def get_invalid_dam_records(feed: DataFrame) -> DataFrame:
    """Return day-ahead records with an invalid slot or label, along with the ``reason``."""
    reason = when(parse_slot("delivery_date", "time_block").isNull(), "bad_slot").when(
        col("label").isNull() | ~col("label").isin(*DAM_LABELS), "unknown_label"
    )
    invalid_df = feed.filter((col("market") == DAM.name) & reason.isNotNull())
    return invalid_df.withColumn("reason", reason).distinct()


def direction_records(feed: DataFrame) -> DataFrame:
    """Return all published versions of the directional calls."""
    records = get_published_records(feed, RTM)
    return records.select(
        *ZONE_SLOT_KEYS, col("price").alias("forecast"), "revision", "record_id"
    )


def get_latest_calls(records: DataFrame) -> DataFrame:
    """Keep the latest ``direction_records`` row per zone and slot, by revision then record ID."""
    return get_latest_records(records, ZONE_SLOT_KEYS, "revision", "record_id")


def get_latest_calls_with_edition_counts(records: DataFrame) -> DataFrame:
    """Return the latest call per zone and slot, with its published version count as ``editions``."""
    return (
        records.distinct()
        .groupBy(*ZONE_SLOT_KEYS)
        .agg(
            F.max(struct("revision", "record_id", "forecast")).alias("standing"),
            count("*").alias("editions"),
        )
        .select(*ZONE_SLOT_KEYS, "standing.forecast", "standing.revision", "editions")
    )
