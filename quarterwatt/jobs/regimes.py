"""Price and forecast error metrics for each period of an interval table.

All zones share one calendar, so intervals are matched against the distinct slots only. Price rows
are then joined to that small lookup table on slot, and partially aggregated before the last shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
)
from pyspark.sql.types import StructType

from quarterwatt.features.regimes import (
    assign_periods_to_slots,
    build_standard_intervals,
)
from quarterwatt.forecasting.accuracy import join_slots
from quarterwatt.jobs.ingest_markets import load_price_history
from quarterwatt.markets import DAM, SERIES_KEYS, SERIES_SLOT_KEYS
from quarterwatt.sinks.files import materialized
from quarterwatt.sinks.table import Table
from quarterwatt.sources.forecast_feed import dam_point_records, get_latest_forecasts
from quarterwatt.sources.holidays import long_calendar
from quarterwatt.sources.landing import INTERVALS_SCHEMA
from quarterwatt.sources.market_history import get_price_series
from quarterwatt.workspace import Workspace

# Maximum number of (slot, period) pairs to broadcast; above this, a shuffle join is used.
MAX_BROADCAST_PERIODS = 1_000_000


def get_interval_table(workspace: Workspace) -> Table:
    """Return the table of intervals used by the latest report."""
    return workspace.table("processed/intervals")


def load_landed_intervals(workspace: Workspace) -> DataFrame | None:
    """Read the optional 'intervals' input from the landing area, or return None if it is absent."""
    landing = workspace.landing
    return landing.read("intervals") if landing.location("intervals").exists() else None


def report_periods(
    workspace: Workspace, intervals: DataFrame | None = None
) -> DataFrame:
    """Aggregate prices and day-ahead forecast errors by series and period.

    ``intervals`` defaults to the landed 'intervals' input, falling back to the price caps, epidemic
    waves and holidays. A price row counts towards every period that contains it. ``at_cap`` counts
    prices at or above their cap, ``graded`` counts rows with a forecast, and ``mae`` is the mean
    absolute error of those rows.
    """
    landing = workspace.landing
    history = load_price_history(workspace)
    if intervals is None:
        intervals = load_landed_intervals(workspace)
    if intervals is None:
        intervals = build_standard_intervals(long_calendar(landing.read("holidays")))
    interval_table = get_interval_table(workspace).overwrite(
        intervals.to(StructType.fromDDL(INTERVALS_SCHEMA))
    )

    forecasts = get_latest_forecasts(dam_point_records(landing.read("forecast_feed")))
    forecasts = forecasts.withColumn("market", lit(DAM.name))
    prices = join_slots(get_price_series(history), forecasts, "left", SERIES_SLOT_KEYS)
    with materialized(
        assign_periods_to_slots(history, interval_table.read())
    ) as slot_periods:
        can_broadcast = (
            slot_periods.agg(F.sum(size("periods"))).first()[0] or 0
        ) <= MAX_BROADCAST_PERIODS
        prices_with_periods = prices.join(
            broadcast(slot_periods) if can_broadcast else slot_periods, "slot_ts"
        )
        report = (
            prices_with_periods.select("*", inline("periods"))
            .groupBy(*SERIES_KEYS, "kind", "period_name")
            .agg(
                count("*").alias("slots"),
                F.min("slot_ts").alias("first_slot"),
                F.max("slot_ts").alias("last_slot"),
                avg("mcp").alias("mean_mcp"),
                count_if(col("mcp") >= col("capping")).alias("at_cap"),
                count("forecast").alias("graded"),
                avg(F.abs(col("forecast") - col("mcp"))).alias("mae"),
            )
        )
        return workspace.table("reports/periods").overwrite(report).read()
