"""Accuracy queries for published forecasts and stored model scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterwatt.forecasting import accuracy, directions
from quarterwatt.forecasting.postprocess import current_scores
from quarterwatt.functions.numbers import all_not_null
from quarterwatt.functions.prices import snap_to_cap
from quarterwatt.functions.slots import month_of
from quarterwatt.jobs.regimes import report_periods
from quarterwatt.jobs.reports import extend_dam_report, extend_direction_report
from quarterwatt.markets import DAM, SERIES_SLOT_KEYS
from quarterwatt.operators.quantiles import approximate_quantiles
from quarterwatt.plans.inputs import HISTORY_AS_OF, read_input
from quarterwatt.sources import forecast_feed
from quarterwatt.sources.market_history import (
    get_cleared_prices,
    get_current_prices,
    get_market_prices,
)
from quarterwatt.workspace import Workspace

ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def dam_accuracy_report(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Report daily and time-of-day errors for complete days after each zone's last report date."""
    return extend_dam_report(Workspace.scratch(spark, folder), as_of)


def direction_accuracy_report(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Count correctly predicted slots per day after each zone's last report date."""
    return extend_direction_report(Workspace.scratch(spark, folder), as_of)


def actual_directions(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Label each slot before ``as_of`` by which market had the higher clearing price."""
    return directions.compute_actual_directions(
        read_input(spark, folder, "market_history"), before=as_of
    )


def dam_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Join published day-ahead forecasts to clearing prices and compute per-slot errors."""
    return accuracy.compute_slot_errors(
        _load_dam_forecasts(spark, folder), _load_dam_actuals(spark, folder)
    )


def recent_mape(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and overall MAPE for the most recent days of stored model scores."""
    scores_df = current_scores(read_input(spark, folder, "model_scores"))
    prices_df = get_current_prices(read_input(spark, folder, "market_history"))
    joined_df = accuracy.join_slots(scores_df, prices_df, keys=SERIES_SLOT_KEYS).select(
        *SERIES_SLOT_KEYS,
        snap_to_cap("raw_point").alias("prediction"),
        col("mcp").alias("actual")
    )
    return accuracy.compute_recent_days_mape(
        joined_df.filter(all_not_null(["prediction", "actual"]))
    )


def incomplete_report_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast days that the day-ahead report cannot evaluate, with their missing slots."""
    return accuracy.find_incomplete_days(
        _load_dam_forecasts(spark, folder), _load_dam_actuals(spark, folder)
    )


def accuracy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up all historical day-ahead errors by zone, month and time of day, with subtotals."""
    return accuracy.compute_error_rollup(dam_forecast_errors(spark, folder))


def regime_period_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each series' prices and day-ahead errors by cap period, epidemic wave and holiday."""
    return report_periods(Workspace.scratch(spark, folder))


def band_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly coverage of clearing prices by the published P10-P90 prediction interval."""
    forecasts_df = forecast_feed.get_dam_forecasts(
        read_input(spark, folder, "forecast_feed")
    )
    return accuracy.compute_monthly_band_coverage(
        forecasts_df, _load_dam_actuals(spark, folder)
    )


def naive_baseline_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Compare published forecasts against a previous-day persistence baseline for each zone."""
    errors_df = dam_forecast_errors(spark, folder)
    return accuracy.compute_skill_vs_persistence(
        errors_df, _load_dam_actuals(spark, folder)
    )


def direction_confusion(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Compute the confusion matrix of predicted versus actual directions for each zone."""
    predictions_df = forecast_feed.get_latest_calls(
        _load_direction_records(spark, folder)
    )
    return directions.compute_confusion_matrix(
        predictions_df, actual_directions(spark, folder, as_of)
    )


def direction_revision_accuracy(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Compare the accuracy of each directional forecast revision with the previous revision."""
    actuals_df = actual_directions(spark, folder, as_of)
    return directions.compute_revision_outcomes(
        _load_direction_records(spark, folder), actuals_df
    )


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate day-ahead absolute error quantiles across all zones, by month and time of day."""
    grouped = dam_forecast_errors(spark, folder).groupBy(
        month_of().alias("month_start"), "day_part"
    )
    return approximate_quantiles(
        grouped, "abs_error", ERROR_QUANTILES, rank_error=0.002
    )


def _load_dam_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    records_df = forecast_feed.dam_point_records(
        read_input(spark, folder, "forecast_feed")
    )
    return forecast_feed.get_latest_forecasts(records_df)


def _load_dam_actuals(spark: SparkSession, folder: str) -> DataFrame:
    return get_cleared_prices(
        get_market_prices(read_input(spark, folder, "market_history"), DAM)
    )


def _load_direction_records(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_feed.direction_records(read_input(spark, folder, "forecast_feed"))
