"""DuckDB reference queries for ``accuracy``."""

from quarterwatt.plans.inputs_sql import (
    AS_OF,
    CURRENT_PRICES,
    day,
    direction_sql,
    expand_template,
)
from quarterwatt.plans.market_sql import INGEST_DAM_MARKET, INGEST_RTM_MARKET
from quarterwatt.plans.publishing_sql import (
    CURRENT_SCORES,
    PUBLISHED_DAM_FORECASTS,
    PUBLISHED_DIRECTIONS,
    PUBLISHED_RECORDS,
)
from quarterwatt.plans.series_sql import HOLIDAY_CALENDAR, REGIME_FEATURES

_PARTS = ("morning", "day", "evening", "night")
_DAY_PART = """
CASE WHEN hour(slot_ts) BETWEEN 6 AND 9 THEN 'morning'
     WHEN hour(slot_ts) BETWEEN 10 AND 16 THEN 'day'
     WHEN hour(slot_ts) BETWEEN 17 AND 22 THEN 'evening' ELSE 'night' END
"""
_DAM_ACTUALS = f"""
SELECT zone_id, slot_ts, mcp AS actual FROM ({CURRENT_PRICES})
WHERE market = 'dam' AND mcp IS NOT NULL
"""


def _errors_sql(actuals_sql: str) -> str:
    return f"""
    SELECT zone_id, slot_ts, forecast, actual, abs(forecast - actual) AS abs_error,
           100 * abs(forecast - actual) / nullif(actual, 0) AS pct_error, {_DAY_PART} AS day_part
    FROM ({PUBLISHED_DAM_FORECASTS}) JOIN ({actuals_sql}) USING (zone_id, slot_ts)
    WHERE forecast IS NOT NULL AND actual IS NOT NULL
    """


def _is_unreported(report_name: str) -> str:
    return f"""NOT EXISTS (
        SELECT 1 FROM report_log l WHERE l.zone_id = p.zone_id AND l.report = '{report_name}'
        AND {day("l.report_date")} >= p.slot_ts::DATE)"""


DAM_ACCURACY_REPORT = f"""
SELECT zone_id, slot_ts::DATE AS report_date, round(avg(abs_error), 2) AS mae,
       {expand_template("round(avg(abs_error) FILTER (day_part = '{0}'), 2) AS {0}_mae", _PARTS)},
       CASE WHEN NOT bool_or(actual = 0) THEN round(avg(pct_error), 2) END AS mape
FROM ({_errors_sql(f"SELECT zone_id, slot_ts, mcp_dam AS actual FROM ({INGEST_DAM_MARKET})")}) p
WHERE slot_ts::DATE <= {AS_OF} + 28 AND {_is_unreported("dam")}
GROUP BY ALL HAVING count(*) = 96
"""

DIRECTION_ACCURACY_REPORT = f"""
SELECT zone_id, slot_ts::DATE AS report_date, count(*) AS slots,
       count(*) FILTER (forecast = {direction_sql("mcp_dam", "mcp_rtm")}) AS accuracy
FROM ({PUBLISHED_DIRECTIONS}) p
JOIN ({INGEST_DAM_MARKET}) USING (zone_id, slot_ts)
JOIN ({INGEST_RTM_MARKET}) USING (zone_id, slot_ts)
WHERE forecast + mcp_dam + mcp_rtm IS NOT NULL AND slot_ts < {AS_OF} AND {_is_unreported("dir")}
GROUP BY ALL
"""

CLEARED_DIRECTIONS = f"""
SELECT zone_id, slot_ts, d.mcp AS mcp_dam, r.mcp AS mcp_rtm, d.mcp - r.mcp AS spread,
       {direction_sql("d.mcp", "r.mcp")} AS actual
FROM ({CURRENT_PRICES}) d JOIN ({CURRENT_PRICES}) r USING (zone_id, slot_ts)
WHERE d.market = 'dam' AND r.market = 'rtm' AND d.mcp IS NOT NULL AND r.mcp IS NOT NULL
"""

ACTUAL_DIRECTIONS = f"SELECT * FROM ({CLEARED_DIRECTIONS}) WHERE slot_ts < {AS_OF}"

DAM_FORECAST_ERRORS = _errors_sql(_DAM_ACTUALS)

RECENT_MAPE = f"""
WITH kept AS (
    SELECT zone_id, market, slot_ts::DATE AS delivery_day,
           CASE WHEN market = 'dam' THEN 8 ELSE 10 END AS days,
           abs(prediction - mcp) / greatest(abs(mcp), 2.220446049250313e-16) AS miss
    FROM ({CURRENT_SCORES}) JOIN ({CURRENT_PRICES}) USING (zone_id, market, slot_ts)
    WHERE mcp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id, market ORDER BY slot_ts DESC) <= 96 * days)
SELECT zone_id, market, delivery_day, count(*) AS slots, round(100 * avg(miss), 2) AS day_mape,
       overall_mape
FROM kept
JOIN (SELECT zone_id, market, max(delivery_day) AS last_day,
             round(100 * avg(miss), 2) AS overall_mape
      FROM kept GROUP BY ALL) USING (zone_id, market)
WHERE delivery_day > last_day - days GROUP BY ALL
"""

INCOMPLETE_REPORT_DAYS = f"""
SELECT zone_id, delivery_day, count(forecast) AS forecast_slots, count(actual) AS actual_slots,
       count(forecast + actual) AS paired_slots,
       list(block::INTEGER ORDER BY block) FILTER (forecast + actual IS NULL) AS missing_blocks
FROM (SELECT *, delivery_day + to_minutes(15 * (block - 1)) AS slot_ts
      FROM (SELECT *, unnest(range(1, 97)) AS block
            FROM (SELECT DISTINCT zone_id, slot_ts::DATE AS delivery_day
                  FROM ({PUBLISHED_DAM_FORECASTS}) WHERE forecast IS NOT NULL)))
LEFT JOIN ({PUBLISHED_DAM_FORECASTS}) USING (zone_id, slot_ts)
LEFT JOIN ({_DAM_ACTUALS}) USING (zone_id, slot_ts)
GROUP BY ALL HAVING paired_slots < 96
"""

ACCURACY_ROLLUP = f"""
SELECT (3 - grouping(zone_id) - grouping(month_start) - grouping(day_part))::INTEGER AS depth,
       zone_id, month_start, day_part, count(*) AS slots, avg(abs_error) AS mae,
       avg(forecast - actual) AS bias, avg(pct_error) AS mape
FROM (SELECT *, date_trunc('month', slot_ts)::DATE AS month_start FROM ({DAM_FORECAST_ERRORS}))
GROUP BY ROLLUP (zone_id, month_start, day_part) HAVING count(*) > 0
"""

BAND_COVERAGE = f"""
SELECT zone_id, date_trunc('month', slot_ts)::DATE AS month_start, count(*) AS slots,
       {expand_template("count(*) FILTER (side = '{0}') AS {0}", ("below", "above", "inside"))},
       count(*) FILTER (lower_bound > upper_bound) AS crossed,
       avg(upper_bound - lower_bound) AS mean_width,
       avg(greatest(0.1 * (actual - lower_bound), -0.9 * (actual - lower_bound))) AS lower_loss,
       avg(greatest(0.9 * (actual - upper_bound), -0.1 * (actual - upper_bound))) AS upper_loss
FROM (SELECT *, CASE WHEN actual < lower_bound THEN 'below' WHEN actual > upper_bound THEN 'above'
                     ELSE 'inside' END AS side
      FROM ({PUBLISHED_DAM_FORECASTS}) JOIN ({_DAM_ACTUALS}) USING (zone_id, slot_ts))
WHERE lower_bound IS NOT NULL AND upper_bound IS NOT NULL GROUP BY ALL
"""

NAIVE_BASELINE_SKILL = f"""
SELECT zone_id, count(*) AS slots, avg(abs_error) AS model_mae, avg(naive_error) AS naive_mae,
       avg(abs_error) / nullif(avg(naive_error), 0) AS mae_ratio,
       count(*) FILTER (abs_error < naive_error) AS wins
FROM (SELECT e.zone_id, abs_error, abs(y.actual - e.actual) AS naive_error
      FROM ({DAM_FORECAST_ERRORS}) e
      JOIN ({_DAM_ACTUALS}) y ON y.zone_id = e.zone_id AND y.slot_ts = e.slot_ts - INTERVAL 1 DAY)
GROUP BY zone_id
"""

DIRECTION_CONFUSION = f"""
WITH pairs AS (
    SELECT zone_id, slot_ts, forecast::INTEGER AS called, actual
    FROM ({PUBLISHED_DIRECTIONS}) JOIN ({ACTUAL_DIRECTIONS}) USING (zone_id, slot_ts)
    WHERE forecast IN (1, 0, -1))
SELECT zone_id, called, actual, count(slot_ts) AS slots,
       count(slot_ts) / nullif(sum(count(slot_ts)) OVER (PARTITION BY zone_id, called), 0) AS share
FROM (SELECT *, unnest([1, 0, -1]) AS actual
      FROM (SELECT DISTINCT zone_id, unnest([1, 0, -1]) AS called FROM pairs))
LEFT JOIN pairs USING (zone_id, called, actual)
GROUP BY zone_id, called, actual
"""

DIRECTION_REVISION_ACCURACY = f"""
SELECT zone_id, revision, count(*) AS calls, count(*) FILTER (hit) AS matches,
       count(*) FILTER (hit AND NOT earlier_hit) AS repaired,
       count(*) FILTER (earlier_hit AND NOT hit) AS spoiled
FROM (SELECT zone_id, revision, price = actual AS hit,
             lag(hit) OVER (PARTITION BY zone_id, slot_ts ORDER BY revision) AS earlier_hit
      FROM (SELECT * FROM ({PUBLISHED_RECORDS}) WHERE market = 'rtm' AND revision IS NOT NULL
            QUALIFY record_id = max(record_id) OVER (PARTITION BY zone_id, slot_ts, revision))
      JOIN ({ACTUAL_DIRECTIONS}) USING (zone_id, slot_ts) WHERE price IS NOT NULL)
GROUP BY ALL
"""

REGIME_PERIOD_REPORT = f"""
WITH priced AS (
    SELECT r.*, abs_error FROM ({REGIME_FEATURES}) r
    LEFT JOIN (SELECT *, 'dam' AS market FROM ({DAM_FORECAST_ERRORS}))
    USING (zone_id, market, slot_ts)
),
placed AS (
    SELECT *, 'cap' AS kind, capping::VARCHAR AS period_name FROM priced
    UNION ALL
    SELECT *, 'wave', CASE WHEN first_wave = 1 THEN 'first_wave'
                           WHEN second_wave = 1 THEN 'second_wave' ELSE 'none' END FROM priced
    UNION ALL
    SELECT DISTINCT priced.*, 'holiday', coalesce(holiday, 'none') FROM priced
    LEFT JOIN ({HOLIDAY_CALENDAR}) ON slot_ts::DATE BETWEEN rtm_date AND holiday_date
)
SELECT zone_id, market, kind, period_name, count(*) AS slots, min(slot_ts) AS first_slot,
       max(slot_ts) AS last_slot, avg(mcp) AS mean_mcp, count(*) FILTER (mcp >= capping) AS at_cap,
       count(abs_error) AS graded, avg(abs_error) AS mae
FROM placed GROUP BY ALL
"""
