"""DuckDB reference SQL for the queries in ``series``, using plain windows over each full series."""

from quarterwatt.plans.inputs_sql import AS_OF, IS_COMPLETE, INPUTS, SERIES_ROWS
from quarterwatt.plans.market_sql import MARKET_HISTORY_UPSERT

LAG_ROWS = {f"{n}d": 96 * n for n in range(1, 6)} | {
    f"{n}h": 4 * n for n in (1, 2, 4, 8, 12, 18)
}
SPANS = {"1h": 4, "3h": 12, "6h": 24, "12h": 48, "1d": 96, "3d": 288, "5d": 480}

CALENDAR = {
    name: f"({expr})::INTEGER"
    for name, expr in {
        "hour": "hour(slot_ts) + 1",
        "dom": "day(slot_ts)",
        "month": "month(slot_ts)",
        "year": "year(slot_ts)",
        "dow": "isodow(slot_ts) - 1",
        "doy": "dayofyear(slot_ts)",
        "tb": "hour(slot_ts) * 4 + minute(slot_ts) // 15 + 1",
        "next_day_sunday": "isodow(slot_ts) = 6",
        "hour_dow": "(hour(slot_ts) + 1) * (isodow(slot_ts) - 1)",
        "is_morning": "hour(slot_ts) BETWEEN 6 AND 9",
        "is_day": "hour(slot_ts) BETWEEN 10 AND 16",
        "is_evening": "hour(slot_ts) >= 17",
        "is_night": "hour(slot_ts) BETWEEN 1 AND 5",
        "winter": "month(slot_ts) IN (12, 1, 2)",
        "summer": "month(slot_ts) BETWEEN 3 AND 6",
        "monsoon": "month(slot_ts) IN (7, 8)",
        "autumn": "month(slot_ts) = 11",
    }.items()
}
CAPPING = """
CASE WHEN slot_ts <= TIMESTAMP '2022-04-02 23:45:00' THEN 20000
     WHEN slot_ts <= TIMESTAMP '2023-04-03 23:45:00' THEN 12000 ELSE 10000 END
"""
CYCLIC = {
    f"{trig_fn}_{x}": f"{trig_fn}(2 * pi() * {CALENDAR[x]} / nullif(max({CALENDAR[x]}) OVER whole, 0))"
    for x in ("tb", "hour", "dow", "doy")
    for trig_fn in ("cos", "sin")
}


def to_select_list(exprs: dict[str, str]) -> str:
    """Build a SELECT list from a mapping of column aliases to SQL expressions."""
    return ", ".join(f'{expr} AS "{name}"' for name, expr in exprs.items())


def window_clause(partition_keys: str) -> str:
    """Build the WINDOW clause defining the named windows used by the feature expressions."""
    return f"""
    WINDOW whole AS (PARTITION BY {partition_keys}), ordered AS (PARTITION BY {partition_keys} ORDER BY slot_ts),
           same_day AS (PARTITION BY {partition_keys}, slot_ts::DATE),
           same_hour AS (PARTITION BY {partition_keys}, date_trunc('hour', slot_ts))
    """


def lag_exprs(input_cols) -> dict[str, str]:
    """Build row-based lag expressions for each input column."""
    return {
        f"{c}_lag_{name}": f"lag({c}, {offset}) OVER ordered"
        for c in input_cols
        for name, offset in LAG_ROWS.items()
    }


def day_hour_stat_exprs(input_cols) -> dict[str, str]:
    """Build hourly mean and daily mean, min and max expressions for each input column."""
    templates = {
        "hour_mean": "avg({}) OVER same_hour",
        "daily_mean": "avg({}) OVER same_day",
        "daily_min": "min({}) OVER same_day",
        "daily_max": "max({}) OVER same_day",
    }
    return {
        f"{name}_{c}": template.format(c)
        for c in input_cols
        for name, template in templates.items()
    }


def rolling_mean_exprs(price_col: str) -> dict[str, str]:
    """Build 2-, 3- and 5-day trailing mean expressions, each null until its window is full."""
    return {
        f"{price_col}_mean_{days}d": f"CASE WHEN row_number() OVER ordered >= {96 * days}"
        f" THEN avg({price_col}) OVER (ordered ROWS {96 * days - 1} PRECEDING) END"
        for days in (2, 3, 5)
    }


def ewma_sql(source_sql: str, partition_keys: str, price_col: str) -> str:
    """Build a query adding EWMAs directly from weighted sums of the current and all prior days."""
    daily_sums, prior_sums, ewma_exprs = {}, {}, {}
    for name, span in SPANS.items():
        decay = f"({span - 1} / {span + 1})"
        daily_sums[f"own_{name}"] = f"sum({price_col} * pow({decay}, day_start - n))"
        row_offset = "later.day_start - days.day_start"
        prior_sums[f"past_{name}"] = (
            f"sum(days.own_{name} * pow({decay}, {row_offset}))"
        )
        ewma_exprs[f"ewma_{name}"] = (
            f"(coalesce(past_{name}, 0) + {daily_sums[f'own_{name}']} OVER today)"
            f" * pow({decay}, n - day_start) * (1 - {decay}) / (1 - pow({decay}, n))"
        )
    return f"""
    WITH numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY {partition_keys} ORDER BY slot_ts) AS n,
               rank() OVER (PARTITION BY {partition_keys} ORDER BY slot_ts::DATE) AS day_start
        FROM ({source_sql})),
    days AS (SELECT {partition_keys}, day_start, {to_select_list(daily_sums)} FROM numbered GROUP BY ALL),
    pasts AS (
        SELECT {partition_keys}, later.day_start, {to_select_list(prior_sums)}
        FROM days later JOIN days USING ({partition_keys})
        WHERE days.day_start < later.day_start GROUP BY ALL)
    SELECT numbered.*, {to_select_list(ewma_exprs)} FROM numbered LEFT JOIN pasts USING ({partition_keys}, day_start)
    WINDOW today AS (PARTITION BY {partition_keys}, day_start ORDER BY n)
    """


def _select_features_sql(exprs: dict[str, str], source_sql: str = SERIES_ROWS) -> str:
    partition_keys = "zone_id, market"
    return f"SELECT {partition_keys}, slot_ts, {to_select_list(exprs)} FROM ({source_sql}) {window_clause(partition_keys)}"


def _lead_by_horizon(column: str) -> str:
    return f"lead({column}, CASE WHEN market = 'dam' THEN 96 ELSE 192 END) OVER ordered"


_HORIZON_DAYS = "CASE WHEN market = 'dam' THEN 1 ELSE 2 END"

HOLIDAY_CALENDAR = """
SELECT DISTINCT holiday, holiday_date, holiday_date - 1 AS dam_date, holiday_date - 2 AS rtm_date
FROM (UNPIVOT holidays ON COLUMNS(*) INTO NAME holiday VALUE holiday_date)
WHERE holiday_date BETWEEN DATE '2020-07-01' AND DATE '2023-12-31'
"""

HOLIDAY_FEATURES = f"""
SELECT *, CASE WHEN holiday_next_day IS NOT NULL
               THEN (dense_rank() OVER (ORDER BY holiday_next_day NULLS LAST) - 1)::INTEGER
          END AS holiday_code
FROM (SELECT zone_id, market, slot_ts, min(holiday) AS holiday_next_day
      FROM ({SERIES_ROWS})
      LEFT JOIN ({HOLIDAY_CALENDAR}) ON holiday_date = slot_ts::DATE + {_HORIZON_DAYS}
      GROUP BY ALL)
"""

CALENDAR_FEATURES = _select_features_sql(CALENDAR)

REGIME_FEATURES = _select_features_sql(
    {
        "mcp": "mcp",
        "capping": CAPPING,
        "first_wave": "(year(slot_ts) = 2020 AND month(slot_ts) BETWEEN 3 AND 9)::INTEGER",
        "second_wave": "(year(slot_ts) = 2021 AND month(slot_ts) BETWEEN 3 AND 6)::INTEGER",
    }
)

CYCLIC_FEATURES = _select_features_sql(CYCLIC)

LAG_FEATURES = _select_features_sql(lag_exprs(INPUTS))

_CLOCK_LAG_EXPRS = {
    f"mcp_lag_{name}": "(SELECT mcp FROM series p"
    " WHERE p.zone_id = s.zone_id AND p.market = s.market"
    f" AND p.slot_ts = s.slot_ts - INTERVAL {15 * offset} MINUTE)"
    for name, offset in LAG_ROWS.items()
}

CLOCK_LAG_FEATURES = f"""
WITH series AS MATERIALIZED ({SERIES_ROWS})
SELECT zone_id, market, slot_ts, {to_select_list(_CLOCK_LAG_EXPRS)},
       coalesce(lag(slot_ts, 480) OVER ordered <> slot_ts - INTERVAL 5 DAY, false) AS shifted
FROM series s {window_clause("zone_id, market")}
"""

LEAD_TARGETS = _select_features_sql(
    {
        "target": _lead_by_horizon("mcp"),
        "target_slot": _lead_by_horizon("slot_ts"),
        "on_time": f"{_lead_by_horizon('slot_ts')} = slot_ts + to_days({_HORIZON_DAYS})",
    }
)

DAY_HOUR_STATS = _select_features_sql(day_hour_stat_exprs(INPUTS))

SMOOTHED_ROWS = ewma_sql(SERIES_ROWS, "zone_id, market", "mcp")

EWMA_FEATURES = _select_features_sql(
    {f"ewma_{name}": f"ewma_{name}" for name in SPANS}, SMOOTHED_ROWS
)

ROLLING_MEAN_FEATURES = _select_features_sql(rolling_mean_exprs("mcp"))

FEATURE_TABLE_REFRESH = _select_features_sql(
    {
        "mcp": "mcp",
        "mcp_lag_1d": "lag(mcp, 96) OVER ordered",
        "mcp_lag_5d": "lag(mcp, 480) OVER ordered",
        "mcp_mean_5d": rolling_mean_exprs("mcp")["mcp_mean_5d"],
        "daily_mean_mcp": "avg(mcp) OVER same_day",
        "ewma_5d": "ewma_5d",
        "target": _lead_by_horizon("mcp"),
    },
    ewma_sql(
        f"FROM ({MARKET_HISTORY_UPSERT}) WHERE {IS_COMPLETE}", "zone_id, market", "mcp"
    ),
)

_NUMBERED_ROWS = _select_features_sql(
    {"n": "row_number() OVER ordered - 1", "size": "count(*) OVER whole"}
)

FRACTION_SPLIT = f"""
SELECT zone_id, market, slot_ts,
       CASE WHEN slot_ts < valid_from THEN 'train' WHEN slot_ts < test_from THEN 'valid'
            ELSE 'test' END AS split,
       valid_from, test_from
FROM (SELECT *,
             max(slot_ts::DATE) FILTER (n = floor(size * 0.7::DOUBLE)) OVER whole AS valid_from,
             max(slot_ts::DATE) FILTER (n = floor(size * 0.85::DOUBLE)) OVER whole AS test_from
      FROM ({_NUMBERED_ROWS}) {window_clause("zone_id, market")})
"""

HOLDOUT_SPLIT = f"""
WITH cutoffs AS (
    SELECT zone_id, market, slot_ts::DATE AS cutoff,
           CASE WHEN market = 'dam' THEN 8 ELSE 10 END AS held_out
    FROM ({_NUMBERED_ROWS}) WHERE n % 96 = 0
    QUALIFY row_number() OVER (PARTITION BY zone_id, market ORDER BY n DESC) = held_out + 1)
SELECT zone_id, market, slot_ts, cutoff, split,
       split = 'test' AND row_number() OVER (
           PARTITION BY zone_id, market, split ORDER BY slot_ts DESC) <= 96 * held_out AS evaluated
FROM (SELECT *, CASE WHEN slot_ts < cutoff THEN 'train' WHEN slot_ts < {AS_OF} THEN 'test'
                     ELSE 'later' END AS split
      FROM ({SERIES_ROWS}) JOIN cutoffs USING (zone_id, market))
"""
