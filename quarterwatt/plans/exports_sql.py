"""DuckDB reference query for ``exports``."""

from quarterwatt.plans.accuracy_sql import (
    DAM_ACCURACY_REPORT,
    DIRECTION_ACCURACY_REPORT,
)
from quarterwatt.plans.publishing_sql import (
    DIRECTION_FROM_SCORES,
    POSTPROCESS_FORECASTS,
)

CURRENT_SHEETS = f"""
SELECT 'forecasts/day_ahead/dam_forecast_' || slot_ts::DATE AS sheet, zone_id, slot_ts AS row_ts,
       [forecast, lower_bound, upper_bound] AS figures
FROM ({POSTPROCESS_FORECASTS}) WHERE market = 'dam'
UNION ALL
SELECT 'forecasts/directional/dir_forecast_' || slot_ts::DATE, zone_id, slot_ts, [dir_forecast]
FROM ({DIRECTION_FROM_SCORES})
UNION ALL
SELECT 'reports/dam_accuracy_report', zone_id, report_date,
       [mae, morning_mae, day_mae, evening_mae, night_mae, mape]
FROM ({DAM_ACCURACY_REPORT})
UNION ALL
SELECT 'reports/dir_accuracy_report', zone_id, report_date, [slots, accuracy]
FROM ({DIRECTION_ACCURACY_REPORT})
"""
