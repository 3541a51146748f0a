"""Upsert late corrections into a price table and incrementally refresh its feature table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from quarterwatt.features.incremental import (
    compute_changed_features,
    get_periods_to_read,
    with_price_features,
)
from quarterwatt.functions.prices import bid_spread
from quarterwatt.markets import MEASURES, SERIES_KEYS, SERIES_SLOT_KEYS
from quarterwatt.operators.columns import nan_to_null
from quarterwatt.operators.versions import get_latest_records
from quarterwatt.session import repartition_adaptive, run_in_parallel
from quarterwatt.sinks.files import materialize, materialized
from quarterwatt.sinks.table import RANGED_PERIOD_COL, Table
from quarterwatt.sources.landing import deduplicate_responses
from quarterwatt.sources.market_feed import newest_by_stated_slot, unpack
from quarterwatt.sources.market_history import filter_complete_rows
from quarterwatt.workspace import Workspace


def get_corrected_prices_table(workspace: Workspace) -> Table:
    """Return the price table for both markets, seeding it from the landed history if missing.

    Each row records the table version it last changed in (``changed_in``) and how (``outcome``).
    """
    table = workspace.table("processed/corrected_prices", by="slot_ts")
    if not table.exists():
        history = workspace.landing.read("market_history").select(
            *SERIES_SLOT_KEYS, "row_id", *MEASURES
        )
        partitioned = table.in_ranges(nan_to_null(history), SERIES_SLOT_KEYS)
        prices = get_latest_records(
            partitioned, [RANGED_PERIOD_COL, *SERIES_SLOT_KEYS], "row_id"
        ).drop("row_id")
        table.overwrite(
            prices.withColumns({"outcome": lit("kept"), "changed_in": lit(1)})
        )
    return table


def merge_corrections(workspace: Workspace) -> DataFrame:
    """Upsert the feed's latest complete record for each slot, rewriting only changed partitions.

    Returns the merged table, with this merge's action on each row in ``outcome``.
    """
    merge_keys = list(SERIES_SLOT_KEYS)
    feed = deduplicate_responses(workspace.landing.read("market_feed"))
    table, updates = run_in_parallel(
        lambda: get_corrected_prices_table(workspace),
        lambda: materialize(newest_by_stated_slot(unpack(feed))),
    )
    version = table.version + 1
    existing = repartition_adaptive(table.read(table.periods_of(updates)), *merge_keys)
    joined = existing.join(
        updates.select(*merge_keys, struct(*MEASURES).alias("fed")), merge_keys, "full"
    )
    is_new = col("changed_in").isNull()
    incoming = col("fed")
    is_changed = is_new | (
        incoming.isNotNull() & ~incoming.eqNullSafe(struct(*MEASURES))
    )
    new_values = {name: incoming[name] for name in MEASURES} | {
        "outcome": when(is_new, "inserted").otherwise("updated"),
        "changed_in": lit(version),
    }
    columns = (
        when(is_changed, value).otherwise(col(name)).alias(name)
        for name, value in new_values.items()
    )
    with materialized(joined.select(*merge_keys, *columns)) as merged:
        periods = table.periods_of(merged.filter(col("changed_in") == version))
        table.replace_periods(merged.filter(table.period.isin(*periods)), periods)
    merge_outcome = when(col("changed_in") == version, col("outcome")).otherwise("kept")
    return table.read().select(
        *merge_keys, *MEASURES, bid_spread(), merge_outcome.alias("outcome")
    )


def refresh_price_features(workspace: Workspace) -> DataFrame:
    """Build the price feature table, or update it with the changes merged since its last write.

    A small table of row counts per series and partition determines the lookback an update needs.
    """
    prices = get_corrected_prices_table(workspace)
    features = workspace.table("features/prices", by="slot_ts")
    row_counts = workspace.table("features/price_counts", by="slot_ts")
    version = prices.version
    processed_version = features.note("price_version", 0)
    period = features.period.alias("period")

    def read_prices(periods: set[str] | None) -> DataFrame:
        return filter_complete_rows(prices.read(periods)).select(
            *SERIES_SLOT_KEYS, "mcp"
        )

    def update_row_counts() -> None:
        periods = prices.changed_since(row_counts.note("price_version", 0))
        grouped = read_prices(periods).groupBy(*SERIES_KEYS, period)
        counts = grouped.agg(
            F.min("slot_ts").alias("slot_ts"), count("*").alias("rows")
        )
        row_counts.replace_periods(
            counts.drop("period"), periods, price_version=version
        )

    if not processed_version:
        all_features = with_price_features(read_prices(None))
        run_in_parallel(
            update_row_counts,
            lambda: features.overwrite(all_features, price_version=version),
        )
    elif processed_version < version:
        update_row_counts()
        changed = prices.read(after_version=processed_version).filter(
            col("changed_in") > processed_version
        )
        periods = get_periods_to_read(
            row_counts.read().select("*", period), changed.select("*", period)
        )
        recomputed = compute_changed_features(
            features.read(periods), read_prices(periods), changed
        )
        with materialized(recomputed) as updates:
            features.replace_groups(
                updates, updates.select(*SERIES_SLOT_KEYS), price_version=version
            )
    return features.read()
