"""Streaming jobs for auction results."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from quarterwatt.features.incremental import compute_latest_features, summarize_periods
from quarterwatt.forecasting.directions import compute_actual_directions
from quarterwatt.functions.slots import day_of
from quarterwatt.markets import MARKETS, SERIES_KEYS, SERIES_SLOT_KEYS, ZONE_SLOT_KEYS
from quarterwatt.operators.columns import nan_to_null
from quarterwatt.session import cached, run_in_parallel
from quarterwatt.sinks.keyed import SLOT_DAY, KeyedTable, Touched
from quarterwatt.sources import market_feed
from quarterwatt.sources.landing import deduplicate_responses
from quarterwatt.sources.market_history import filter_complete_rows
from quarterwatt.streaming.upserts import AVAILABLE_NOW, Pace, Stream
from quarterwatt.workspace import Workspace


def follow_market_feed(workspace: Workspace, pace: Pace = AVAILABLE_NOW) -> KeyedTable:
    """Upsert the latest complete record for each slot and quarantine invalid records."""
    stream = Stream(workspace, "market_feed", pace)
    prices_table = stream.keyed(
        "prices", "slot_ts", SERIES_SLOT_KEYS, "response_id", "ordinal"
    )
    quarantine_table = workspace.table("quarantine/streamed_market_responses")

    def process_batch(responses_df: DataFrame) -> None:
        with cached(
            market_feed.unpack(deduplicate_responses(responses_df))
        ) as parsed_df:
            reason = market_feed.stated_slot_fault()
            rejected_df = parsed_df.filter(reason.isNotNull()).select(
                "response_id",
                *SERIES_KEYS,
                "ordinal",
                reason.alias("reason"),
                "bad_token",
            )
            valid_df = market_feed.faultless_records(parsed_df)
            run_in_parallel(
                lambda: quarantine_table.append_unseen(rejected_df, ["response_id"]),
                lambda: prices_table.upsert(valid_df),
            )

    return stream.follow(stream.source("market_feed"), process_batch, prices_table)


def follow_directions(workspace: Workspace, pace: Pace = AVAILABLE_NOW) -> KeyedTable:
    """Maintain direction labels for slots priced in both markets, regardless of arrival order."""
    stream = Stream(workspace, "directions", pace)
    labels_table = stream.keyed("labels", "slot_ts", ZONE_SLOT_KEYS)
    history_df = stream.source("market_history").filter(col("market").isin(*MARKETS))

    def update_labels(current_df: DataFrame, affected: Touched) -> None:
        labels_table.replace(
            compute_actual_directions(current_df).drop("spread"), affected
        )

    prices_df = history_df.select(*SERIES_SLOT_KEYS, "row_id", "mcp")
    return _upsert_history_stream(
        stream, prices_df, ["zone_id", SLOT_DAY], update_labels, labels_table
    )


def follow_daily_stats(workspace: Workspace, pace: Pace = AVAILABLE_NOW) -> KeyedTable:
    """Maintain daily price and volume statistics per series, excluding superseded values."""
    stream = Stream(workspace, "daily_stats", pace)
    stats_table = stream.keyed("days", "delivery_day", [*SERIES_KEYS, "delivery_day"])

    def update_stats(current_df: DataFrame, affected: Touched) -> None:
        grouped_by_day = filter_complete_rows(current_df).groupBy(
            *SERIES_KEYS, day_of().alias("delivery_day")
        )
        stats_df = grouped_by_day.agg(
            count("*").alias("slots"),
            avg("mcp").alias("mean_mcp"),
            F.min("mcp").alias("min_mcp"),
            F.max("mcp").alias("max_mcp"),
            avg("clearedvolume").alias("mean_clearedvolume"),
        )
        stats_table.replace(stats_df, affected, stats_table.keys)

    history_df = stream.source("market_history")
    return _upsert_history_stream(
        stream, history_df, [*SERIES_KEYS, SLOT_DAY], update_stats, stats_table
    )


def follow_newest_features(
    workspace: Workspace, pace: Pace = AVAILABLE_NOW
) -> KeyedTable:
    """Maintain the features for the latest row of each series.

    Each period is aggregated into one summary per series. A correction of any age recomputes only
    one summary, and features are derived from the summaries without rescanning the prices.
    """
    stream = Stream(workspace, "newest_features", pace)
    summaries_table = stream.keyed(
        "digests", "period_start", [*SERIES_KEYS, "period_start"]
    )
    features_table = stream.keyed("features", None, SERIES_KEYS)
    day_expr = "date(slot_ts)"
    period_start_expr = (
        f"trunc({day_expr}, 'month')" if workspace.grain == "month" else day_expr
    )

    def update_features(current_df: DataFrame, affected: Touched) -> None:
        summaries_df = summarize_periods(
            filter_complete_rows(current_df), expr(period_start_expr)
        )
        summaries_df = summaries_df.withColumn("period_start", expr(period_start_expr))
        summaries_table.replace(summaries_df, affected, summaries_table.keys)
        affected_series = affected.throughout(len(SERIES_KEYS))
        features_table.replace(
            compute_latest_features(summaries_table.read(affected_series)),
            affected_series,
        )

    history_df = stream.source("market_history")
    return _upsert_history_stream(
        stream,
        history_df,
        [*SERIES_KEYS, period_start_expr],
        update_features,
        features_table,
    )


def _upsert_history_stream(
    stream: Stream,
    history_df: DataFrame,
    group_keys: Sequence[str],
    update_fn: Callable[[DataFrame, Touched], None],
    output_table: KeyedTable,
) -> KeyedTable:
    """Upsert each slot's latest row and pass the rows of all affected groups to ``update_fn``."""
    current_table = stream.keyed("current", "slot_ts", SERIES_SLOT_KEYS, "row_id")

    def process_batch(batch_df: DataFrame) -> None:
        with current_table.upserted(batch_df, *group_keys) as affected:
            update_fn(current_table.read(affected), affected)

    return stream.follow(nan_to_null(history_df), process_batch, output_table)
