"""The daily pipeline: ingest landed feeds, publish forecasts and update the reports."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from quarterwatt.jobs.forecast import forecast_dam, forecast_direction, newest_forecasts
from quarterwatt.jobs.ingest import ingest_all
from quarterwatt.jobs.reports import extend_dam_report, extend_direction_report
from quarterwatt.sinks.files import CommitLog
from quarterwatt.workspace import Workspace

log = logging.getLogger(__name__)

# Listed in dependency order. Jobs exchange data only through the workspace's tables.
JOBS: dict[str, Callable[[Workspace, date], object]] = {
    "ingest": lambda workspace, _: ingest_all(workspace),
    "forecast_dam": forecast_dam,
    "forecast_direction": forecast_direction,
    "report_dam": extend_dam_report,
    "report_direction": extend_direction_report,
}


def get_outcome_journal(workspace: Workspace, as_of: date, job_name: str) -> CommitLog:
    """Return the log that records the outcome of each attempt at a job for the given day."""
    return CommitLog(workspace.location(f"runs/{as_of}/{job_name}"))


def run_day(workspace: Workspace, as_of: date) -> DataFrame:
    """Run the day's unfinished jobs and return the latest stored forecasts.

    Errors are recorded and re-raised so that downstream jobs do not run on stale tables.
    """
    for name, job in JOBS.items():
        attempts = get_outcome_journal(workspace, as_of, name)
        if attempts and attempts.last()["outcome"] == "finished":
            log.info("%s has already finished for %s", name, as_of)
            continue
        try:
            job(workspace, as_of)
        except Exception as error:
            attempts.add(
                {"outcome": "failed", "error": f"{type(error).__name__}: {error}"}
            )
            raise
        attempts.add({"outcome": "finished"})
    return newest_forecasts(workspace)
