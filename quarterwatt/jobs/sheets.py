"""Job that exports forecast sheets and accuracy reports to fixed paths."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    input_file_name,
    lit,
    regexp_extract,
    struct,
    to_json,
    xxhash64,
)

from quarterwatt.forecasting.postprocess import (
    current_scores,
    directions_of_scores,
    publishable,
)
from quarterwatt.functions.slots import day_of, midnight, parse_day
from quarterwatt.jobs import reports
from quarterwatt.markets import DAM, ZONE_SLOT_KEYS
from quarterwatt.session import run_in_parallel
from quarterwatt.sinks import outbox
from quarterwatt.sinks.files import CommitLog, create_scratch_dir
from quarterwatt.sinks.table import Table
from quarterwatt.sources.forecast_feed import DAM_LABELS
from quarterwatt.workspace import Workspace

# Sheet paths relative to the base directory. Forecast sheet paths end with the date as yyyy-MM-dd.
DAM_SHEET_PREFIX = "forecasts/day_ahead/dam_forecast_"
DIRECTION_SHEET_PREFIX = "forecasts/directional/dir_forecast_"
REPORT_SHEET_TEMPLATE = "reports/{}_accuracy_report"

_REPORT_JOBS = {
    "dam": reports.extend_dam_report,
    "dir": reports.extend_direction_report,
}
_REPORT_METRICS = {"dam": reports.DAM_METRICS, "dir": reports.DIRECTION_METRICS}
_FORECAST_VALUE_COLUMNS = {
    DAM_SHEET_PREFIX: DAM_LABELS,
    DIRECTION_SHEET_PREFIX: ("dir_forecast",),
}


def export_sheets(
    workspace: Workspace, as_of: date, scores: DataFrame | None = None
) -> DataFrame:
    """Update the forecast sheets and both accuracy reports at their fixed paths.

    Forecasts use the latest score for each slot; ``scores`` defaults to the landed model scores.
    A report that does not exist yet is built first. Returns the result of ``read_sheets``.
    """
    scores = workspace.landing.read("model_scores") if scores is None else scores
    forecasts = publishable(current_scores(scores)).filter(col("market") == DAM.name)

    def export_reports() -> None:
        for name, job in _REPORT_JOBS.items():
            report_table = reports.get_report_table(workspace, name)
            report = (
                report_table.read() if report_table.exists() else job(workspace, as_of)
            )
            sheet = outbox.sheets(
                workspace.location(REPORT_SHEET_TEMPLATE.format(name))
            )
            sheet.overwrite(reports.with_sheet_dates(report).hint("rebalance"))

    run_in_parallel(
        export_reports,
        partial(_export_days, workspace, DAM_SHEET_PREFIX, forecasts),
        partial(
            _export_days,
            workspace,
            DIRECTION_SHEET_PREFIX,
            directions_of_scores(scores),
        ),
    )
    return read_sheets(workspace)


def read_sheets(workspace: Workspace) -> DataFrame:
    """Read all exported rows as ``sheet``, ``zone_id``, ``row_ts`` and ``figures``."""

    def read_rows(
        pattern: str, sheet: Column, time_field: str, row_ts: Column, value_cols
    ) -> DataFrame:
        fields = [
            "zone_id bigint",
            time_field,
            *(f"{name} double" for name in value_cols),
        ]
        df = outbox.sheets(workspace.location(pattern)).read(", ".join(fields))
        return df.select(sheet, "zone_id", row_ts, array(*value_cols))

    file_date = regexp_extract(input_file_name(), r"_([\d-]+)/[^/]*$", 1)
    slot_time_args = "slot_ts timestamp_ntz", col("slot_ts")
    sheet_dfs = [
        read_rows(
            f"{prefix}*", concat(lit(prefix), file_date), *slot_time_args, value_cols
        )
        for prefix, value_cols in _FORECAST_VALUE_COLUMNS.items()
    ]
    for name, value_cols in _REPORT_METRICS.items():
        path = REPORT_SHEET_TEMPLATE.format(name)
        day_start = midnight(parse_day("report_date"))
        sheet_dfs.append(
            read_rows(path, lit(path), "report_date string", day_start, value_cols)
        )
    return reduce(lambda a, b: a.union(b), sheet_dfs).toDF(
        "sheet", "zone_id", "row_ts", "figures"
    )


def _export_days(workspace: Workspace, prefix: str, rows: DataFrame) -> None:
    """Overwrite the daily sheets whose checksums have changed since the last export.

    One checksum per calendar day is small enough to collect. A day's logged checksum is cleared
    before its sheet is written, so an interrupted export is always retried.
    """
    rows = rows.select(*ZONE_SLOT_KEYS, *_FORECAST_VALUE_COLUMNS[prefix])
    staging_table = Table(
        create_scratch_dir(workspace.spark), day_of().cast("string")
    ).overwrite(rows)
    checksum = bit_xor(xxhash64(to_json(struct(*rows.columns))))
    checksums = dict(
        staging_table.read().groupBy(staging_table.period).agg(checksum).collect()
    )
    export_log = CommitLog(workspace.location(f"runs/sheets/{prefix}exports"))
    last_checksums = export_log.last() or {}
    changed_days = [
        day
        for day in checksums | last_checksums
        if checksums.get(day, 0) != last_checksums.get(day)
    ]

    def export_day(day: str) -> None:
        outbox.sheets(workspace.location(prefix + day)).overwrite(
            staging_table.read([day])
        )

    if changed_days:
        export_log.add(last_checksums | dict.fromkeys(changed_days))
        run_in_parallel(*(partial(export_day, day) for day in changed_days))
        export_log.add(checksums)
    staging_table.location.remove_own()
