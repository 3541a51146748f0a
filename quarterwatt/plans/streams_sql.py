"""Batch equivalents of the ``streams`` queries, in DuckDB SQL."""

from quarterwatt.plans.accuracy_sql import CLEARED_DIRECTIONS, DAM_FORECAST_ERRORS
from quarterwatt.plans.inputs_sql import SERIES_ROWS, nan_to_null_sql
from quarterwatt.plans.market_sql import NEWEST_RECORDS
from quarterwatt.plans.publishing_sql import SCORED_FORECASTS, STANDING_CALLS
from quarterwatt.plans.series_sql import (
    SMOOTHED_ROWS,
    rolling_mean_exprs,
    window_clause,
)
from quarterwatt.plans.sites_sql import SURVIVING_GRID

STREAM_MARKET_INGEST = NEWEST_RECORDS

STREAM_SITE_CUTOVER = (
    f"SELECT site_id, feature, slot_ts, run_id, reading FROM ({SURVIVING_GRID})"
)

STREAM_LATEST_REVISION = f"SELECT * EXCLUDE (editions) FROM ({STANDING_CALLS})"

STREAM_ACTUAL_DIRECTIONS = f"SELECT * EXCLUDE (spread) FROM ({CLEARED_DIRECTIONS})"

STREAM_DAM_ACCURACY = f"""
SELECT zone_id, slot_ts::DATE AS delivery_day, count(*) AS slots, count(*) = 96 AS complete,
       avg(abs_error) AS mae, CASE WHEN NOT bool_or(actual = 0) THEN avg(pct_error) END AS mape
FROM ({DAM_FORECAST_ERRORS}) GROUP BY zone_id, delivery_day
"""

STREAM_DAILY_PRICE_STATS = f"""
SELECT zone_id, market, slot_ts::DATE AS delivery_day, count(*) AS slots, avg(mcp) AS mean_mcp,
       min(mcp) AS min_mcp, max(mcp) AS max_mcp, avg(clearedvolume) AS mean_clearedvolume
FROM ({SERIES_ROWS}) GROUP BY ALL
"""

STREAM_LATEST_FEATURES = f"""
SELECT zone_id, market, slot_ts AS last_slot, n AS series_rows, mcp,
       lag(mcp, 96) OVER ordered AS mcp_lag_1d,
       {rolling_mean_exprs("mcp")["mcp_mean_5d"]} AS mcp_mean_5d, ewma_1h, ewma_1d, ewma_5d
FROM ({SMOOTHED_ROWS}) {window_clause("zone_id, market")}
QUALIFY n = count(*) OVER whole
"""

STREAM_TICK_SLOTS = f"""
SELECT event_type, time_bucket(INTERVAL 15 MINUTE, ts) AS slot_ts, count(*) AS readings,
       avg(value) AS mean_reading
FROM (SELECT DISTINCT event_id, event_type, ts, value FROM events)
WHERE ts IS NOT NULL AND isfinite({nan_to_null_sql("value")}) GROUP BY ALL
"""

STREAM_PUBLISH_FORECASTS = f"""
SELECT zone_id, strftime(slot_ts, '%d-%m-%Y') AS doc_date,
       list(forecast ORDER BY slot_ts) AS prices, max(score_id) AS last_score_id
FROM ({SCORED_FORECASTS}) WHERE market = 'dam' GROUP BY ALL HAVING count(*) = 96
"""
