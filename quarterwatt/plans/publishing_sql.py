"""DuckDB reference SQL for the queries in ``publishing``."""

from quarterwatt.plans.inputs_sql import (
    nan_to_null_sql,
    direction_sql,
    expand_template,
    slot,
)

_LABELS = ("forecast", "lower_bound", "upper_bound")
_BLOCK = "strftime(slot_ts, '%H:%M') || '-' || strftime(slot_ts + INTERVAL 15 MINUTE, '%H:%M')"


def _round_price_sql(value: str) -> str:
    return f"round_even(round_even(({value}) * 100, 0) / 100 * 10, 0) / 10"


CURRENT_SCORES = f"""
SELECT *, CASE WHEN raw_point > 9000 THEN 10000 ELSE raw_point END AS prediction
FROM (SELECT * FROM model_scores
      QUALIFY row_number() OVER (PARTITION BY zone_id, market, slot_ts ORDER BY score_id DESC) = 1)
WHERE {nan_to_null_sql("raw_point")} IS NOT NULL
"""

SCORED_FORECASTS = f"""
SELECT zone_id, market, slot_ts, score_id, {_round_price_sql("prediction")} AS forecast,
       CASE WHEN market = 'dam' AND {nan_to_null_sql("raw_lower")} IS NOT NULL
            THEN {_round_price_sql("least(raw_lower, prediction)")} END AS lower_bound,
       CASE WHEN market <> 'dam' OR {nan_to_null_sql("raw_upper")} IS NULL THEN NULL
            WHEN greatest(raw_upper, prediction) > 8500 THEN 10000
            ELSE {_round_price_sql("greatest(raw_upper, prediction)")} END AS upper_bound
FROM ({CURRENT_SCORES})
"""

POSTPROCESS_FORECASTS = f"SELECT * EXCLUDE (score_id) FROM ({SCORED_FORECASTS})"

DIRECTION_FROM_SCORES = f"""
SELECT zone_id, slot_ts, d.forecast AS dam_forecast, r.forecast AS rtm_forecast,
       {direction_sql("d.forecast", "r.forecast")} AS dir_forecast
FROM ({SCORED_FORECASTS}) d JOIN ({SCORED_FORECASTS}) r USING (zone_id, slot_ts)
WHERE d.market = 'dam' AND r.market = 'rtm'
"""

PUBLISH_DAM_DOCUMENTS = f"""
SELECT zone_id, strftime(slot_ts, '%d-%m-%Y') AS doc_date,
       (list_position({list(_LABELS)}, label) - 1)::INTEGER AS revision,
       (hour(slot_ts) + 1)::INTEGER AS hour_block,
       list({{'time_block': {_BLOCK}, 'price': price, 'label': label}} ORDER BY slot_ts) AS entries
FROM (SELECT *
      FROM (UNPIVOT ({SCORED_FORECASTS}) ON {", ".join(_LABELS)} INTO NAME label VALUE price)
      WHERE market = 'dam'
      QUALIFY count(price) OVER (PARTITION BY zone_id, slot_ts::DATE, label) = 96)
GROUP BY ALL
"""

PUBLISH_DIRECTION_DOCUMENTS = f"""
SELECT zone_id, strftime(slot_ts, '%d-%m-%Y') AS doc_date,
       (hour(slot_ts) + 1)::INTEGER AS hour_block, 1 AS revision,
       list({{'time_block': {_BLOCK}, 'price': dir_forecast::DOUBLE,
              'session_id': (hour(slot_ts) * 2 + minute(slot_ts) // 30 + 1)::INTEGER}}
            ORDER BY slot_ts) AS entries
FROM (SELECT * FROM ({DIRECTION_FROM_SCORES})
      QUALIFY count(*) OVER (PARTITION BY zone_id, slot_ts::DATE) = 96)
GROUP BY zone_id, doc_date, hour_block
"""

PUBLISHED_RECORDS = f"""
SELECT * FROM (
    SELECT DISTINCT record_id, zone_id, market, label, revision, {nan_to_null_sql("price")} AS price,
           {slot("delivery_date", "time_block")} AS slot_ts
    FROM forecast_feed)
WHERE slot_ts IS NOT NULL
"""

PUBLISHED_DAM_FORECASTS = f"""
SELECT zone_id, slot_ts, {expand_template("max(price) FILTER (label = '{0}') AS {0}", _LABELS)}
FROM (SELECT * FROM ({PUBLISHED_RECORDS}) WHERE market = 'dam' AND label IN {_LABELS}
      QUALIFY row_number() OVER (PARTITION BY zone_id, slot_ts, label ORDER BY record_id DESC) = 1)
GROUP BY ALL
"""

STANDING_CALLS = f"""
SELECT zone_id, slot_ts, price AS forecast, revision, record_id,
       count(*) OVER (PARTITION BY zone_id, slot_ts) AS editions
FROM ({PUBLISHED_RECORDS}) WHERE market = 'rtm'
QUALIFY row_number() OVER (
    PARTITION BY zone_id, slot_ts ORDER BY revision DESC NULLS LAST, record_id DESC) = 1
"""

PUBLISHED_DIRECTIONS = f"SELECT * EXCLUDE (record_id) FROM ({STANDING_CALLS})"

FORECAST_SHEET_ROUNDTRIP = PUBLISHED_DAM_FORECASTS
