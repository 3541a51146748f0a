"""DuckDB reference SQL for the queries in ``matrices``. Assumes a catalog with 16 weather sites."""

from quarterwatt.plans import series_sql
from quarterwatt.plans.inputs_sql import AS_OF, INPUTS, SERIES_ROWS, expand_template
from quarterwatt.plans.series_sql import CALENDAR, to_select_list, window_clause
from quarterwatt.plans.sites_sql import COMPLETE_SITE_LISTS, WEATHER_LISTS
from quarterwatt.sources.sites import GROUPS

_SITES = range(1, 17)


def _aligned_inputs_sql(
    market: str, other_market: str, site_offset_days: int, condition: str
) -> str:
    return f"""
    WITH series AS MATERIALIZED ({SERIES_ROWS})
    SELECT a.zone_id, a.slot_ts, {expand_template(f"a.{{0}} AS {{0}}_{market}", INPUTS)},
           {expand_template(f"b.{{0}} AS {{0}}_{other_market}", INPUTS)}, {expand_template("w.{}", GROUPS)}
    FROM series a
    JOIN series b ON b.zone_id = a.zone_id AND b.slot_ts = a.slot_ts - INTERVAL 1 DAY
    JOIN ({COMPLETE_SITE_LISTS}) w ON w.slot_ts = a.slot_ts + to_days({site_offset_days})
    WHERE a.market = '{market}' AND b.market = '{other_market}' AND {condition}
    """


def _list_literal(exprs: dict[str, str]) -> str:
    return f"[{', '.join(exprs.values())}]"


def _weather() -> dict[str, str]:
    exprs = {}
    for name in WEATHER_LISTS:
        exprs[f"daily_mean_{name}"] = (
            f"[{expand_template(f'avg({name}[{{}}]) OVER same_day', _SITES)}]"
        )
        for days in (1, 2, 3):
            diff_template = (
                f"{name}[{{0}}] - lag({name}[{{0}}], {96 * days}) OVER ordered"
            )
            exprs[f"{name}_diff_{days}d"] = (
                f"[{expand_template(diff_template, _SITES)}]"
            )
    return exprs | {"prec_tb": "list_sum(prec) + list_sum(hydro_prec)"}


def _interaction_exprs(price_col: str) -> dict[str, str]:
    fields = ("dom", "month", "dow", "doy", "tb")
    return {
        f"{price_col}_with_{name}": f"{price_col} * {CALENDAR[name]}" for name in fields
    } | {
        f"{price_col}_with_{name}": f"[{price_col} * x FOR x IN {name}]"
        for name in WEATHER_LISTS
    }


def _feature_exprs(market: str, other_market: str) -> dict[str, str]:
    input_cols = {m: [f"{name}_{m}" for name in INPUTS] for m in (market, other_market)}
    return {
        **{
            name: name
            for name in (*input_cols[market], *input_cols[other_market], *GROUPS)
        },
        "capping": series_sql.CAPPING,
        "calendar": _list_literal(CALENDAR),
        **{
            f"lags_{m}": _list_literal(series_sql.lag_exprs(input_cols[m]))
            for m in input_cols
        },
        **{
            f"stats_{m}": _list_literal(series_sql.day_hour_stat_exprs(input_cols[m]))
            for m in input_cols
        },
        "ewma": f"[{expand_template('ewma_{}', series_sql.SPANS)}]",
        "rolling_means": _list_literal(series_sql.rolling_mean_exprs(f"mcp_{market}")),
        "cyclic": _list_literal(series_sql.CYCLIC),
        **_weather(),
        **_interaction_exprs(f"mcp_{market}"),
    }


def _select_features_sql(exprs: dict[str, str], source_sql: str) -> str:
    return f"SELECT zone_id, slot_ts, {to_select_list(exprs)} FROM ({source_sql}) {window_clause('zone_id')}"


def _training_matrix_sql(
    aligned_sql: str, market: str, other_market: str, horizon_days: int
) -> str:
    exprs = _feature_exprs(market, other_market) | {
        "target": f"lead(mcp_{market}, {96 * horizon_days}) OVER ordered"
    }
    features_sql = _select_features_sql(
        exprs, series_sql.ewma_sql(aligned_sql, "zone_id", f"mcp_{market}")
    )
    return f"{features_sql} QUALIFY n > 480 AND target IS NOT NULL"


def _scoring_rows_sql(
    aligned_sql: str, market: str, other_market: str, horizon_days: int
) -> str:
    exprs = {"forecast_date": f"slot_ts::DATE + {horizon_days}"} | _feature_exprs(
        market, other_market
    )
    features_sql = _select_features_sql(
        exprs, series_sql.ewma_sql(aligned_sql, "zone_id", f"mcp_{market}")
    )
    return f"{features_sql} QUALIFY n > 480 AND slot_ts::DATE = max(slot_ts::DATE) OVER whole"


def _next_forecast_sql(aligned_sql: str, market: str, horizon_days: int) -> str:
    return f"""
    SELECT zone_id, slot_ts::DATE + {horizon_days} AS {market}_date, count(*) AS {market}_slots
    FROM (SELECT zone_id, slot_ts FROM ({aligned_sql})
          QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY slot_ts) > 480)
    GROUP BY zone_id, {market}_date
    QUALIFY {market}_date = max({market}_date) OVER (PARTITION BY zone_id)
    """


ALIGNED_DAM_INPUTS = _aligned_inputs_sql("dam", "rtm", 1, "true")
ALIGNED_RTM_INPUTS = _aligned_inputs_sql("rtm", "dam", -2, f"a.slot_ts < {AS_OF}")
WEATHER_FEATURES = _select_features_sql(_weather(), ALIGNED_DAM_INPUTS)
INTERACTION_FEATURES = _select_features_sql(
    _interaction_exprs("mcp_dam"), ALIGNED_DAM_INPUTS
)
DAM_TRAINING_MATRIX = _training_matrix_sql(ALIGNED_DAM_INPUTS, "dam", "rtm", 1)
RTM_TRAINING_MATRIX = _training_matrix_sql(ALIGNED_RTM_INPUTS, "rtm", "dam", 2)
DAM_SCORING_ROWS = _scoring_rows_sql(ALIGNED_DAM_INPUTS, "dam", "rtm", 1)
RTM_SCORING_ROWS = _scoring_rows_sql(ALIGNED_RTM_INPUTS, "rtm", "dam", 2)

FORECAST_READINESS = f"""
SELECT zone_id, dam_date, coalesce(d.dam_slots, 0) AS dam_slots,
       rtm_date, coalesce(r.rtm_slots, 0) AS rtm_slots,
       coalesce(dam_date = rtm_date AND d.dam_slots = 96 AND r.rtm_slots = 96, false)
           AS direction_ready
FROM (SELECT DISTINCT zone_id FROM market_history)
LEFT JOIN ({_next_forecast_sql(ALIGNED_DAM_INPUTS, "dam", 1)}) d USING (zone_id)
LEFT JOIN ({_next_forecast_sql(ALIGNED_RTM_INPUTS, "rtm", 2)}) r USING (zone_id)
"""
