"""Streaming jobs for model scores and published forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from quarterwatt.forecasting.accuracy import compute_daily_errors, compute_slot_errors
from quarterwatt.forecasting.documents import dam_documents, day_prices
from quarterwatt.forecasting.postprocess import point_forecast
from quarterwatt.functions.slots import SLOTS_PER_DAY
from quarterwatt.jobs.publish import Publisher, with_delivery_day
from quarterwatt.markets import DAM, ZONE_DAY_KEYS, ZONE_SLOT_KEYS
from quarterwatt.operators.columns import nan_to_null
from quarterwatt.session import run_in_parallel
from quarterwatt.sinks.keyed import SLOT_DAY, KeyedTable
from quarterwatt.sources.forecast_feed import dam_point_records, direction_records
from quarterwatt.streaming.upserts import AVAILABLE_NOW, Pace, Stream
from quarterwatt.workspace import Workspace

# Number of directories per day for streamed documents; a changed document rewrites only one.
FOLDERS_PER_DAY = 8


def follow_direction_calls(
    workspace: Workspace, pace: Pace = AVAILABLE_NOW
) -> KeyedTable:
    """Upsert published directional calls, keeping the highest revision of each."""
    stream = Stream(workspace, "direction_calls", pace)
    calls_table = stream.keyed(
        "calls", "slot_ts", ZONE_SLOT_KEYS, "revision", "record_id"
    )
    return stream.follow(
        direction_records(stream.source("forecast_feed")),
        calls_table.upsert,
        calls_table,
    )


def follow_dam_accuracy(workspace: Workspace, pace: Pace = AVAILABLE_NOW) -> KeyedTable:
    """Maintain daily day-ahead error metrics as forecasts and prices arrive in any order.

    The two streams are unioned so that they share a checkpoint and the report has a single writer.
    """
    stream = Stream(workspace, "dam_accuracy", pace)
    prices_table = stream.keyed(
        "sides", "slot_ts", [*ZONE_SLOT_KEYS, "side"], "version"
    )
    report_table = stream.keyed("report", "delivery_day", ZONE_DAY_KEYS)
    forecast_stream_df = dam_point_records(stream.source("forecast_feed")).selectExpr(
        *ZONE_SLOT_KEYS,
        "'forecast' AS side",
        "record_id AS version",
        "forecast AS price"
    )
    actual_stream_df = (
        nan_to_null(stream.source("market_history"))
        .filter(col("market") == DAM.name)
        .selectExpr(
            *ZONE_SLOT_KEYS, "'actual' AS side", "row_id AS version", "mcp AS price"
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        with prices_table.upserted(batch_df, "zone_id", SLOT_DAY) as affected:
            prices_df = prices_table.read(affected).filter(col("price").isNotNull())
            forecast_df, actual_df = (
                prices_df.filter(col("side") == side).select(
                    *ZONE_SLOT_KEYS, col("price").alias(side)
                )
                for side in ("forecast", "actual")
            )
            daily_errors_df = compute_daily_errors(
                compute_slot_errors(forecast_df, actual_df)
            )
            metrics_df = daily_errors_df.select(
                *ZONE_DAY_KEYS, "slots", "complete", "mae", "mape"
            )
            report_table.replace(metrics_df, affected, ZONE_DAY_KEYS)

    return stream.follow(
        forecast_stream_df.unionByName(actual_stream_df), process_batch, report_table
    )


def follow_scores(workspace: Workspace, pace: Pace = AVAILABLE_NOW) -> KeyedTable:
    """Publish a zone's day-ahead forecast once it has 96 slots; update or retract it on reruns.

    Documents are written to the 'dam_streamed' directory. Returns a table with each document's
    ``prices`` and ``last_score_id``.
    """
    stream = Stream(workspace, "scores", pace)
    scores_table = stream.keyed("scores", "slot_ts", ZONE_SLOT_KEYS, "score_id")
    published_table = stream.keyed("published", "delivery_day", ZONE_DAY_KEYS)
    publisher = Publisher(workspace, "dam_streamed", FOLDERS_PER_DAY)
    scores_df = nan_to_null(stream.source("model_scores")).filter(
        col("market") == DAM.name
    )

    def process_batch(batch_df: DataFrame) -> None:
        with scores_table.upserted(batch_df, "zone_id", SLOT_DAY) as affected:
            current_df = with_delivery_day(scores_table.read(affected))
            forecast_df = current_df.withColumn("forecast", point_forecast("raw_point"))
            daily_df = forecast_df.groupBy(*ZONE_DAY_KEYS).agg(
                day_prices("forecast").alias("prices"),
                F.max("score_id").alias("last_score_id"),
            )
            complete_df = daily_df.filter(array_size("prices") == SLOTS_PER_DAY)
            run_in_parallel(
                lambda: published_table.replace(complete_df, affected, ZONE_DAY_KEYS),
                lambda: publisher.publish(dam_documents(forecast_df, ["forecast"])),
            )

    return stream.follow(
        scores_df.select(*ZONE_SLOT_KEYS, "score_id", "raw_point"),
        process_batch,
        published_table,
    )
