"""DuckDB reference SQL for the queries in ``sites``."""

from quarterwatt.plans.inputs_sql import nan_to_null_sql, expand_template
from quarterwatt.sources.landing import HOURLY_FIELDS
from quarterwatt.sources.sites import GROUPS, SHORT_NAMES

WEATHER_LISTS = ("temp", "atemp", "rh", "prec")

_SHORT_NAME = " ".join(
    f"WHEN '{name}' THEN '{short_name}'" for name, short_name in SHORT_NAMES.items()
)
_IS_TIME = (
    r"regexp_full_match(t, '\d{4}-\d\d-\d\d \d\d:\d\d')"
    " AND try_strptime(t, '%Y-%m-%d %H:%M') IS NOT NULL"
)

_REQUIRED_LISTS = f"""
SELECT response_id, run_id, site_id, fetched_at, kind, CASE name {_SHORT_NAME} END AS feature,
       CASE WHEN kind = 'solar' THEN data_xmin.time ELSE data_1h.time END AS times,
       CASE WHEN kind = 'solar' THEN CASE name WHEN 'ghi_instant' THEN data_xmin.ghi_instant END
            ELSE CASE name {expand_template("WHEN '{0}' THEN data_1h.{0}", HOURLY_FIELDS, " ")} END
       END AS readings
FROM (SELECT DISTINCT ON (response_id) * FROM site_feed)
LEFT JOIN (SELECT site_id, kind, unnest(required_features) AS name FROM sites) USING (site_id)
"""

SITE_FEED_VALIDATION = f"""
SELECT response_id, run_id, site_id, status,
       CASE WHEN status = 'ok' THEN len(times) END AS points,
       CASE WHEN status = 'ok' THEN len(times) - len(list_distinct(times)) END AS repeated_times,
       CASE WHEN status = 'ok' THEN missing::BIGINT END AS missing_values
FROM (SELECT *, CASE
          WHEN kind IS NULL THEN 'unknown_site'
          WHEN coalesce(len(times), 0) = 0 THEN 'no_data'
          WHEN lacking THEN 'missing_feature'
          WHEN ragged THEN 'ragged'
          WHEN len([t FOR t IN times IF {_IS_TIME}]) < len(times) THEN 'bad_time'
          ELSE 'ok' END AS status
      FROM (SELECT response_id, run_id, site_id, kind, times,
                   bool_or(readings IS NULL) AS lacking,
                   bool_or(len(readings) <> len(times)) AS ragged,
                   sum(len([x FOR x IN readings IF {nan_to_null_sql("x")} IS NULL])) AS missing
            FROM ({_REQUIRED_LISTS}) GROUP BY ALL))
"""

_STANDING = f"""
SELECT run_id, site_id, max(response_id) AS response_id
FROM ({SITE_FEED_VALIDATION}) WHERE status = 'ok' GROUP BY ALL
"""

_OBSERVED = f"""
SELECT run_id, site_id, feature, kind, fetched_at, {nan_to_null_sql("element")} AS reading,
       try_strptime(utc, '%Y-%m-%d %H:%M') + INTERVAL 330 MINUTE AS local_ts
FROM (SELECT run_id, site_id, feature, kind, fetched_at, unnest(times) AS utc,
             unnest(readings) AS element, unnest(range(len(times))) AS place
      FROM ({_REQUIRED_LISTS}) SEMI JOIN ({_STANDING}) USING (response_id))
QUALIFY row_number() OVER (PARTITION BY run_id, site_id, feature, utc ORDER BY place) = 1
"""

SITE_OBSERVATIONS = (
    f"SELECT run_id, site_id, feature, local_ts, reading FROM ({_OBSERVED})"
)

_BATCHES = f"""
SELECT *, min(first_slot) OVER (
    PARTITION BY kind ORDER BY run_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
) AS replaced_from
FROM (SELECT run_id, kind,
             time_bucket(INTERVAL 15 MINUTE, min(local_ts)) AS first_slot,
             time_bucket(INTERVAL 15 MINUTE, max(local_ts)) AS last_slot
      FROM ({_OBSERVED}) o GROUP BY run_id, kind
      HAVING count(DISTINCT site_id) = (SELECT count(*) FROM sites WHERE sites.kind = o.kind))
"""

GRID = f"""
SELECT run_id, site_id, feature, slot_ts, kind, replaced_from, known IS NOT NULL AS measured,
       CASE WHEN known IS NOT NULL OR next_value IS NULL THEN last_known
            ELSE last_known
                 + (next_value - last_known) * (epoch(slot_ts) - last_at) / (next_at - last_at)
       END AS reading
FROM (SELECT *, last_value(known IGNORE NULLS) OVER up AS last_known,
             last_value(known IGNORE NULLS) OVER down AS next_value,
             max(known_at) OVER up AS last_at, min(known_at) OVER down AS next_at
      FROM (SELECT run_id, kind, replaced_from,
                   unnest(generate_series(first_slot, last_slot, INTERVAL 15 MINUTE)) AS slot_ts
            FROM ({_BATCHES}))
      JOIN (SELECT DISTINCT run_id, kind, site_id, feature FROM ({_OBSERVED})) USING (run_id, kind)
      LEFT JOIN (SELECT run_id, site_id, feature, local_ts AS slot_ts, reading AS known,
                        epoch(local_ts) AS known_at
                 FROM ({_OBSERVED}) WHERE reading IS NOT NULL)
      USING (run_id, site_id, feature, slot_ts)
      WINDOW up AS (PARTITION BY run_id, site_id, feature ORDER BY slot_ts),
             down AS (PARTITION BY run_id, site_id, feature ORDER BY slot_ts DESC))
"""

SITE_GRID_INTERPOLATION = f"""
SELECT run_id, site_id, feature, slot_ts, reading, measured FROM ({GRID})
"""

SURVIVING_GRID = (
    f"SELECT * FROM ({GRID}) WHERE replaced_from IS NULL OR slot_ts < replaced_from"
)

_BATCHES_KNOWN = f"""
SELECT * FROM ({_BATCHES})
JOIN (SELECT run_id, kind, max(fetched_at) AS known_at FROM ({_OBSERVED}) GROUP BY ALL)
USING (run_id, kind)
"""

POINT_IN_TIME_SITE_TABLE = f"""
WITH grid AS MATERIALIZED ({GRID})
SELECT site_id, feature, slot_ts, run_id, known_at, reading FROM grid
JOIN (SELECT kind, slot_ts, max(run_id) AS run_id, arg_max(known_at, run_id) AS known_at
      FROM (SELECT DISTINCT kind, slot_ts FROM grid) JOIN ({_BATCHES_KNOWN}) USING (kind)
      WHERE first_slot <= slot_ts AND known_at <= slot_ts::DATE - INTERVAL 14 HOUR
      GROUP BY kind, slot_ts)
USING (kind, slot_ts, run_id)
"""

WEATHER_RUN_SNAPSHOTS = f"""
SELECT run_id, slot_ts,
       {expand_template("list(reading ORDER BY site_name) FILTER (feature = '{0}') AS {0}", WEATHER_LISTS)}
FROM ({GRID}) JOIN sites USING (site_id, kind) WHERE kind = 'weather' GROUP BY ALL
"""

SITE_BATCH_LINEAGE = f"""
SELECT run_id, kind, missing_sites, first_slot, last_slot, replaced_from,
       coalesce(len([s FOR s IN generate_series(first_slot, last_slot, INTERVAL 15 MINUTE)
                     IF replaced_from IS NULL OR s < replaced_from]), 0) AS surviving_slots
FROM (SELECT run_id, kind, count(*) - count(response_id) AS missing_sites
      FROM (SELECT run_id, unnest((SELECT list(site_id) FROM sites)) AS site_id
            FROM (SELECT DISTINCT run_id FROM site_feed))
      JOIN sites USING (site_id) LEFT JOIN ({_STANDING}) USING (run_id, site_id) GROUP BY ALL)
LEFT JOIN ({_BATCHES}) USING (run_id, kind)
"""

WEATHER_REVISION_DRIFT = f"""
SELECT site_id, feature, (local_ts::DATE - fetched_at::DATE)::INTEGER AS lead_days,
       count(*) AS readings, avg(drift) AS mean_abs_drift, max(drift) AS max_abs_drift
FROM (SELECT *, abs(reading - first_value(reading) OVER newest) AS drift,
             row_number() OVER newest AS age
      FROM ({_OBSERVED}) WHERE reading IS NOT NULL
      WINDOW newest AS (PARTITION BY site_id, feature, local_ts ORDER BY run_id DESC))
WHERE age > 1 GROUP BY ALL
"""

_CELLS = f"""
SELECT site_id, kind, site_name, CASE name {_SHORT_NAME} END AS feature
FROM (SELECT *, unnest(required_features) AS name FROM sites)
"""

STORED_SITE_VALUES = f"""
SELECT slot_ts, site_id, kind, feature, reading
FROM (UNPIVOT weather_history ON COLUMNS(* EXCLUDE slot_ts) INTO NAME cell VALUE reading)
JOIN ({_CELLS}) ON cell = feature || '_' || left(site_name, 3)
WHERE {nan_to_null_sql("reading")} IS NOT NULL
"""

UPDATED_SITE_VALUES = f"""
SELECT slot_ts, site_id, kind, feature, reading
FROM ({STORED_SITE_VALUES})
LEFT JOIN (SELECT kind, min(first_slot) AS cut FROM ({_BATCHES}) GROUP BY kind) USING (kind)
WHERE cut IS NULL OR slot_ts < cut
UNION ALL
SELECT slot_ts, site_id, kind, feature, reading FROM ({SURVIVING_GRID}) WHERE reading IS NOT NULL
"""

_SITE_LISTS = ", ".join(
    f"list(reading ORDER BY site_name) FILTER (kind = '{kind}' AND feature = '{feature}')"
    f" AS {group}"
    for group, (kind, feature) in GROUPS.items()
)

INGEST_SITE_FEEDS = f"""
WITH updated AS MATERIALIZED ({UPDATED_SITE_VALUES})
SELECT slot_ts, {_SITE_LISTS}
FROM (SELECT slot_ts, unnest((SELECT list(site_id) FROM sites)) AS site_id
      FROM (SELECT DISTINCT slot_ts FROM updated))
JOIN ({_CELLS}) USING (site_id) LEFT JOIN updated USING (slot_ts, site_id, kind, feature)
GROUP BY slot_ts
"""

COMPLETE_SITE_LISTS = f"""
SELECT slot_ts, {_SITE_LISTS}
FROM ({STORED_SITE_VALUES}) JOIN sites USING (site_id, kind)
GROUP BY slot_ts HAVING count(*) = (SELECT count(*) FROM ({_CELLS}))
"""
