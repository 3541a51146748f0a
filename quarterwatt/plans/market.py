"""Queries on the exchange feed and the stored price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour

from quarterwatt.jobs.corrections import merge_corrections
from quarterwatt.jobs.ingest import ingest_all
from quarterwatt.jobs.ingest_markets import ingest_market, with_market_suffix
from quarterwatt.markets import DAM, MEASURES, RTM, SERIES_KEYS
from quarterwatt.operators.gaps import fill_gaps, gap_runs
from quarterwatt.operators.quantiles import approximate_quantiles
from quarterwatt.plans.inputs import read_input, load_series_rows
from quarterwatt.sources import market_feed, market_history
from quarterwatt.sources.landing import deduplicate_responses
from quarterwatt.workspace import Workspace

PRICE_BAND_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def ingest_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Update both price tables and all four site tables, and return the status of each."""
    return ingest_all(Workspace.scratch(spark, folder))


def ingest_dam_market(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest new day-ahead slots, assigning records to slots by position, and return the table."""
    return with_market_suffix(
        ingest_market(Workspace.scratch(spark, folder), DAM).read(), DAM
    )


def ingest_rtm_market(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest real-time slots after each zone's last stored slot and return the table.

    Responses containing invalid numeric values are skipped.
    """
    return with_market_suffix(
        ingest_market(Workspace.scratch(spark, folder), RTM).read(), RTM
    )


def next_fetch_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next date range to fetch for each zone and market."""
    return market_history.get_fetch_windows(read_input(spark, folder, "market_history"))


def market_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse exchange responses into a raw table of typed records, with nulls for invalid values."""
    table = Workspace.scratch(spark, folder).table("raw/market_records")
    return table.overwrite(
        market_feed.records(_load_market_records(spark, folder))
    ).read()


def market_feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each response's status and error counts, and quarantine invalid ones for refetch."""
    workspace = Workspace.scratch(spark, folder)
    table = workspace.table("reports/market_feed_grades")
    validation_df = table.overwrite(
        market_feed.grade(_load_market_records(spark, folder))
    ).read()
    invalid_df = validation_df.filter(~col("status").isin("ok", "empty")).select(
        "response_id", "status"
    )
    quarantine_df = workspace.landing.read("market_feed").join(
        invalid_df, "response_id"
    )
    workspace.table("quarantine/market_feed").overwrite(
        deduplicate_responses(quarantine_df)
    )
    return validation_df


def dam_position_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records in each day-ahead response that positional slot assignment would shift."""
    return market_feed.audit_positions(_load_market_records(spark, folder))


def market_history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert both feeds into the price history by declared slot; return it with row outcomes."""
    return merge_corrections(Workspace.scratch(spark, folder))


def market_history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the price history to one row per slot, with version and price revision metadata."""
    table = Workspace.scratch(spark, folder).table(
        "processed/compacted_prices", by="slot_ts"
    )
    return table.overwrite(
        market_history.compact_history(read_input(spark, folder, "market_history"))
    ).read()


def market_gap_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of missing slots in each price series, which misalign its lags and targets."""
    return gap_runs(load_series_rows(spark, folder), SERIES_KEYS)


def market_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing slots in each price series so that row-based lags match time-based lags."""
    return fill_gaps(load_series_rows(spark, folder), SERIES_KEYS, MEASURES)


def approx_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate historical P10, P50 and P90 prices for each series and hour of day."""
    grouped = load_series_rows(spark, folder).groupBy(
        *SERIES_KEYS, (hour("slot_ts") + 1).alias("hour_block")
    )
    return approximate_quantiles(grouped, "mcp", PRICE_BAND_QUANTILES, rank_error=0.01)


def _load_market_records(spark: SparkSession, folder: str) -> DataFrame:
    return market_feed.unpack(
        deduplicate_responses(read_input(spark, folder, "market_feed"))
    )
