"""DuckDB reference SQL for the queries in ``market``."""

from quarterwatt.plans.inputs_sql import (
    IS_COMPLETE,
    CURRENT_PRICES,
    MEASURES,
    SERIES_ROWS,
    nan_to_null_sql,
    day,
    expand_template,
    slot,
)
from quarterwatt.plans.sites_sql import STORED_SITE_VALUES, UPDATED_SITE_VALUES

_FIELDS = dict(zip(MEASURES, ("mcp", "mcv", "purchase_bid", "sell_bid")))
_VALUES = ", ".join(MEASURES)


def _extract_token(field: str) -> str:
    return f"trim(json_extract_string(record, '$.{field}'), ' ')"


def _is_number(field: str) -> str:
    return rf"regexp_full_match({_extract_token(field)}, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')"


_NUMBERS = ", ".join(
    f"CASE WHEN {_is_number(field)} THEN try_cast({_extract_token(field)} AS DOUBLE) END AS {name}"
    for name, field in _FIELDS.items()
)
_IS_FLAWED = " OR ".join(
    f"({_extract_token(f)} <> '' AND NOT {_is_number(f)})" for f in _FIELDS.values()
)
_STATED_SLOT = slot(
    "json_extract_string(record, '$.date')",
    "json_extract_string(record, '$.time_block')",
)

_RESPONSES = """
SELECT *, CASE WHEN json_type(document, '$.data') = 'ARRAY'
               THEN json_extract(document, '$.data[*]') END AS items
FROM (SELECT DISTINCT response_id, zone_id, market, start_date,
             CASE WHEN json_valid(body) THEN body END AS document
      FROM market_feed)
"""

RECORDS = f"""
SELECT response_id, ordinal::INTEGER AS ordinal, zone_id, market, {_STATED_SLOT} AS slot_ts,
       {_NUMBERS}, coalesce({_IS_FLAWED}, false) AS is_flawed,
       {day("start_date")} + to_minutes(15 * ordinal) AS position_slot
FROM (SELECT response_id, zone_id, market, start_date,
             unnest(items) AS record, unnest(range(len(items))) AS ordinal
      FROM ({_RESPONSES}))
"""

NEWEST_RECORDS = f"""
SELECT zone_id, market, slot_ts, response_id, {_VALUES}, pb - sb AS diff_sb_pb
FROM ({RECORDS})
WHERE market IN ('dam', 'rtm') AND slot_ts IS NOT NULL AND {IS_COMPLETE}
QUALIFY row_number() OVER (
    PARTITION BY zone_id, market, slot_ts ORDER BY response_id DESC, ordinal DESC) = 1
"""

INGEST_DAM_MARKET = f"""
SELECT zone_id, slot_ts, {expand_template("{0} AS {0}_dam", MEASURES)}, pb - sb AS diff_sb_pb_dam
FROM (SELECT zone_id, slot_ts, NULL AS response_id, {_VALUES}
      FROM ({CURRENT_PRICES}) WHERE market = 'dam'
      UNION ALL
      SELECT zone_id, position_slot, response_id, {_VALUES} FROM ({RECORDS})
      WHERE market = 'dam' AND position_slot IS NOT NULL AND ordinal < 2880 AND {IS_COMPLETE})
QUALIFY row_number() OVER (PARTITION BY zone_id, slot_ts ORDER BY response_id NULLS FIRST) = 1
"""

INGEST_RTM_MARKET = f"""
WITH RECURSIVE
stored AS MATERIALIZED (SELECT * FROM ({CURRENT_PRICES}) WHERE market = 'rtm'),
offered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (PARTITION BY zone_id ORDER BY response_id) AS turn
    FROM ({RECORDS}) WHERE market = 'rtm' AND slot_ts IS NOT NULL),
turns AS MATERIALIZED (
    SELECT zone_id, turn, max(slot_ts) AS reach, max(slot_ts) FILTER (is_flawed) AS flaw
    FROM offered GROUP BY ALL),
marks AS (
    SELECT zone_id, 1::BIGINT AS turn, coalesce(max(stored.slot_ts), TIMESTAMP '0001-01-01') AS mark
    FROM (SELECT DISTINCT zone_id FROM turns) LEFT JOIN stored USING (zone_id) GROUP BY zone_id
    UNION ALL
    SELECT zone_id, turn + 1, CASE WHEN flaw > mark THEN mark ELSE greatest(mark, reach) END
    FROM marks JOIN turns USING (zone_id, turn))
SELECT zone_id, slot_ts, {expand_template("{0} AS {0}_rtm", MEASURES)}, pb - sb AS diff_sb_pb_rtm
FROM (SELECT zone_id, slot_ts, {_VALUES} FROM stored
      UNION ALL
      SELECT zone_id, slot_ts, {_VALUES}
      FROM offered JOIN marks USING (zone_id, turn) JOIN turns USING (zone_id, turn)
      WHERE slot_ts > mark AND (flaw IS NULL OR flaw <= mark)
      QUALIFY row_number() OVER (PARTITION BY zone_id, slot_ts ORDER BY ordinal) = 1)
"""

INGEST_ALL_FEEDS = f"""
WITH cells AS (
    SELECT market AS dataset, false AS updated, zone_id, slot_ts, mcp AS cell
    FROM ({CURRENT_PRICES})
    UNION ALL SELECT 'dam', true, zone_id, slot_ts, mcp_dam FROM ({INGEST_DAM_MARKET})
    UNION ALL SELECT 'rtm', true, zone_id, slot_ts, mcp_rtm FROM ({INGEST_RTM_MARKET})
    UNION ALL SELECT kind, false, 0, slot_ts, reading FROM ({STORED_SITE_VALUES})
    UNION ALL SELECT kind, true, 0, slot_ts, reading FROM ({UPDATED_SITE_VALUES}))
SELECT dataset,
       count(DISTINCT (zone_id, slot_ts)) FILTER (NOT updated) AS rows_before,
       count(DISTINCT (zone_id, slot_ts)) FILTER (updated) AS rows_after,
       max(slot_ts) FILTER (updated) AS last_slot,
       count(cell) FILTER (updated) AS value_count,
       sum(cell) FILTER (updated) AS value_sum
FROM (SELECT unnest(['dam', 'rtm', 'weather', 'hydro', 'solar', 'wind']) AS dataset)
LEFT JOIN cells USING (dataset)
GROUP BY dataset
"""

NEXT_FETCH_WINDOWS = """
SELECT *, strftime(window_start, '%d-%m-%Y') AS start_date,
       strftime(window_end, '%d-%m-%Y') AS end_date
FROM (SELECT zone_id, market, max(slot_ts) AS last_slot,
             max(slot_ts) + INTERVAL 15 MINUTE AS window_start,
             max(slot_ts) + INTERVAL 15 MINUTE + INTERVAL 30 DAY AS window_end
      FROM market_history GROUP BY zone_id, market)
"""

MARKET_FEED_RECORDS = f"""
SELECT response_id, ordinal, zone_id, market, slot_ts, {_VALUES}, pb - sb AS diff_sb_pb
FROM ({RECORDS})
"""

MARKET_FEED_VALIDATION = f"""
SELECT response_id, zone_id,
       CASE WHEN market NOT IN ('dam', 'rtm') THEN 'unknown_market'
            WHEN malformed THEN 'malformed'
            WHEN no_data THEN 'no_data'
            WHEN records = 0 THEN 'empty'
            WHEN bad_slots + bad_numbers + repeated_slots > 0 THEN 'dirty'
            ELSE 'ok' END AS status,
       records, bad_slots, bad_numbers, repeated_slots
FROM (SELECT response_id, r.zone_id, r.market,
             document IS NULL AS malformed, items IS NULL AS no_data,
             count(ordinal) AS records,
             count(ordinal) - count(slot_ts) AS bad_slots,
             count(ordinal) FILTER (NOT ({IS_COMPLETE})) AS bad_numbers,
             count(slot_ts) - count(DISTINCT slot_ts) AS repeated_slots
      FROM ({_RESPONSES}) r LEFT JOIN ({RECORDS}) USING (response_id) GROUP BY ALL)
"""

DAM_POSITION_AUDIT = f"""
SELECT response_id, zone_id, count(*) AS records,
       count(*) FILTER (slot_ts <> position_slot) AS misplaced,
       min(ordinal) FILTER (slot_ts <> position_slot) AS first_misplaced,
       coalesce(max(abs(date_diff('minute', slot_ts, position_slot))), 0) AS max_shift_minutes,
       count(*) FILTER (ordinal >= 2880) AS beyond_window
FROM ({RECORDS}) WHERE market = 'dam' AND position_slot IS NOT NULL GROUP BY ALL
"""

MARKET_HISTORY_UPSERT = f"""
SELECT zone_id, market, slot_ts, {expand_template("coalesce(fed.{0}, stored.{0}) AS {0}", MEASURES)},
       coalesce(fed.diff_sb_pb, stored.pb - stored.sb) AS diff_sb_pb,
       CASE WHEN row_id IS NULL THEN 'inserted'
            WHEN response_id IS NULL THEN 'kept'
            WHEN {expand_template("fed.{0} = stored.{0}", MEASURES, " AND ")} THEN 'kept'
            ELSE 'updated' END AS outcome
FROM ({CURRENT_PRICES}) stored FULL JOIN ({NEWEST_RECORDS}) fed USING (zone_id, market, slot_ts)
"""

MARKET_HISTORY_COMPACTION = f"""
SELECT zone_id, market, slot_ts, row_id, {_VALUES}, pb - sb AS diff_sb_pb, versions, revised
FROM ({CURRENT_PRICES})
JOIN (SELECT zone_id, market, slot_ts, count(*) AS versions,
             count(DISTINCT {nan_to_null_sql("mcp")}) > 1 AS revised
      FROM market_history GROUP BY ALL) USING (zone_id, market, slot_ts)
"""

_FULL_GRID = f"""
SELECT zone_id, market, slot_ts, {_VALUES}, row_id IS NULL AS filled,
       CASE WHEN row_id IS NOT NULL THEN epoch(slot_ts) END AS known_at
FROM (SELECT zone_id, market,
             unnest(generate_series(min(slot_ts), max(slot_ts), INTERVAL 15 MINUTE)) AS slot_ts
      FROM ({SERIES_ROWS}) GROUP BY zone_id, market)
LEFT JOIN ({SERIES_ROWS}) USING (zone_id, market, slot_ts)
"""

MARKET_GAP_RUNS = f"""
SELECT zone_id, market, min(slot_ts) AS gap_start, max(slot_ts) AS gap_end,
       count(*) AS missing_slots, count(*) FILTER (known_today = 0) // 96 AS whole_days
FROM (SELECT *, count(known_at) OVER (PARTITION BY zone_id, market ORDER BY slot_ts) AS gap,
             count(known_at) OVER (PARTITION BY zone_id, market, slot_ts::DATE) AS known_today
      FROM ({_FULL_GRID}))
WHERE filled GROUP BY zone_id, market, gap
"""

_ON_LINE = """
coalesce({0}, last_value({0} IGNORE NULLS) OVER up
    + (last_value({0} IGNORE NULLS) OVER down - last_value({0} IGNORE NULLS) OVER up)
    * (epoch(slot_ts) - max(known_at) OVER up) / (min(known_at) OVER down - max(known_at) OVER up)
) AS {0}
"""

MARKET_GAP_FILL = f"""
SELECT zone_id, market, slot_ts, {expand_template(_ON_LINE, MEASURES)}, filled
FROM ({_FULL_GRID})
WINDOW up AS (PARTITION BY zone_id, market ORDER BY slot_ts),
       down AS (PARTITION BY zone_id, market ORDER BY slot_ts DESC)
"""
