"""The two accuracy reports, each extended by the days after a zone's last reported day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quarterwatt.forecasting.accuracy import (
    compute_daily_errors,
    find_incomplete_days,
    join_slots,
    compute_slot_errors,
)
from quarterwatt.forecasting.directions import compute_daily_accuracy
from quarterwatt.functions.prices import direction
from quarterwatt.functions.slots import day_of, format_day, parse_day
from quarterwatt.jobs.forecast_archive import ForecastArchive
from quarterwatt.jobs.ingest_markets import ingest_market
from quarterwatt.markets import DAM, RTM, ZONE_SLOT_KEYS
from quarterwatt.session import run_in_parallel
from quarterwatt.sinks import outbox
from quarterwatt.sinks.files import CommitLog, materialize
from quarterwatt.sinks.table import Table
from quarterwatt.sources import forecast_feed
from quarterwatt.sources.market_history import get_cleared_prices
from quarterwatt.workspace import Workspace, format_period

# How many days past the as-of date the day-ahead report may reach.
DAM_REPORT_LOOKBACK_DAYS = 28
DAM_METRICS = ("mae", "morning_mae", "day_mae", "evening_mae", "night_mae", "mape")
DIRECTION_METRICS = ("slots", "accuracy")


def get_report_table(workspace: Workspace, name: str) -> Table:
    """The stored report 'dam' or 'dir': one row per zone and ``report_date``."""
    return workspace.table(f"reports/{name}_accuracy", "report_date", "month")


def extend_dam_report(workspace: Workspace, as_of: date) -> DataFrame:
    """Refresh day-ahead prices, append the newly complete days and return the whole report.

    Days that cannot be graded are listed in 'reports/dam_incomplete_days'.
    """

    def due_forecasts() -> DataFrame:
        archive = ForecastArchive(
            workspace, "dam", forecast_feed.dam_point_records, "record_id"
        )
        records = _get_unreported_records(workspace, "dam", archive)
        due = records.filter(day_of() <= as_of + timedelta(DAM_REPORT_LOOKBACK_DAYS))
        return materialize(forecast_feed.get_latest_forecasts(due))

    prices, forecasts = run_in_parallel(
        lambda: ingest_market(workspace, DAM), due_forecasts
    )
    actuals = get_cleared_prices(prices.read(prices.periods_of(forecasts)))
    days = compute_daily_errors(compute_slot_errors(forecasts, actuals)).filter(
        "complete"
    )
    figures = [F.round(name, 2).alias(name) for name in DAM_METRICS]
    incomplete = workspace.table("reports/dam_incomplete_days")
    report, _ = run_in_parallel(
        lambda: _append_and_export(
            workspace, "dam", days.select("zone_id", "delivery_day", *figures)
        ),
        lambda: incomplete.overwrite(find_incomplete_days(forecasts, actuals)),
    )
    return report


def extend_direction_report(workspace: Workspace, as_of: date) -> DataFrame:
    """Refresh both markets, append the finished days with any call and return the whole report."""

    def due_calls() -> DataFrame:
        parse = forecast_feed.direction_records
        archive = ForecastArchive(workspace, "dir", parse, "revision", "record_id")
        due = _get_unreported_records(workspace, "dir", archive).filter(
            day_of() < as_of
        )
        return materialize(forecast_feed.get_latest_calls(due))

    dam, rtm, calls = run_in_parallel(
        lambda: ingest_market(workspace, DAM),
        lambda: ingest_market(workspace, RTM),
        due_calls,
    )
    periods = dam.periods_of(calls)
    prices = join_slots(
        get_cleared_prices(dam.read(periods)).withColumnRenamed("actual", DAM.price),
        get_cleared_prices(rtm.read(periods)).withColumnRenamed("actual", RTM.price),
    )
    actuals = prices.select(
        *ZONE_SLOT_KEYS, direction(DAM.price, RTM.price).alias("actual")
    )
    return _append_and_export(workspace, "dir", compute_daily_accuracy(calls, actuals))


def with_sheet_dates(report: DataFrame) -> DataFrame:
    """A report with its dates as the text that its sheets show."""
    return report.withColumn("report_date", format_day("report_date"))


def _get_unreported_records(
    workspace: Workspace, name: str, archive: ForecastArchive
) -> DataFrame:
    """The records of days after all that their zone has in the log or the report."""
    log = workspace.landing.read("report_log").filter(col("report") == name)
    reported = log.select("zone_id", parse_day("report_date").alias("report_date"))
    report = get_report_table(workspace, name)
    if report.exists():
        reported = reported.unionByName(report.read().select(reported.columns))
    last_days = reported.groupBy("zone_id").agg(F.max("report_date").alias("last_day"))
    # Once stored, the zones' days have a known size; if it is small, records are not shuffled here.
    stored_days, _ = run_in_parallel(lambda: materialize(last_days), archive.take_in)
    return archive.after(stored_days)


def _append_and_export(workspace: Workspace, name: str, days: DataFrame) -> DataFrame:
    """Append days, and export the months that have gained any since the last finished export."""
    report = get_report_table(workspace, name)
    report.append(days.withColumnRenamed("delivery_day", "report_date"))
    exports = CommitLog(workspace.location(f"runs/{name}_accuracy_exports"))
    if months := report.changed_since(exports.last() or 0):
        month = format_period(parse_day("report_date"), "month")
        sheets = outbox.sheets(
            workspace.location(f"outbox/sheets/{name}_accuracy"), month
        )
        sheets.replace_periods(with_sheet_dates(report.read(months)))
        exports.add(report.version)
    return report.read()
