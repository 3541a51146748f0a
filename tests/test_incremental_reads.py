"""Incremental runs read and rewrite only data affected by new input. All rows are synthetic."""

import os
from datetime import timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from quarterwatt import DAM, RTM
from quarterwatt.jobs.ingest_markets import ingest_market
from quarterwatt.jobs.ingest_sites import SiteArchive
from quarterwatt.jobs.reports import extend_direction_report
from quarterwatt.sources.landing import LandingZone
from quarterwatt.streaming.readings import follow_site_feed
from tests.landing import (
    TODAY,
    land_rows,
    land_table,
    make_exchange_record,
    make_market_response,
)

JANUARY = TODAY.replace(month=1)
YESTERDAY = TODAY - timedelta(1)


def land_prices(workspace, *zone_days: tuple) -> None:
    """Land each (zone, day)'s first slot in both markets, with the day-ahead price higher."""
    keys = [(zone, market, day) for zone, day in zone_days for market in ("dam", "rtm")]
    rows = [
        (n, *key, 2.0 if "dam" in key else 1.0, 1.0, 1.0, 1.0)
        for n, key in enumerate(keys)
    ]
    land_rows(workspace.landing.folder, "market_history", rows)


def land_forecasts(workspace, *forecasts: tuple, modified: int) -> None:
    """Land (record ID, zone, day, value) forecasts in one file and set its mtime to `modified`."""
    feed_dir = Path(workspace.landing.location("forecast_feed").path)
    existing_files = set(feed_dir.iterdir())
    rows = [
        (record_id, zone, "rtm", f"{day:%d-%m-%Y}", "00:00-00:15", value, None, 1)
        for record_id, zone, day, value in forecasts
    ]
    land_rows(workspace.landing.folder, "forecast_feed", rows)
    (new_file,) = set(feed_dir.iterdir()) - existing_files
    os.utime(new_file, (modified, modified))


def corrupt_files(workspace, pattern: str) -> None:
    """Corrupt matching files, preserving size and mtime, so any job that reads one fails."""
    files = list(Path(workspace.base).glob(pattern))
    assert files
    for file in files:
        file_stat = file.stat()
        file.write_bytes(b"x" * file_stat.st_size)
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def collect_accuracy_report(workspace) -> list[tuple]:
    report_df = extend_direction_report(workspace, TODAY.date())
    return sorted(report_df.select("zone_id", "report_date", "accuracy").collect())


def test_incremental_report_skips_parsed_files_and_reported_months(workspace):
    land_prices(workspace, (1, JANUARY), (2, JANUARY), (1, YESTERDAY))
    land_forecasts(workspace, (1, 1, JANUARY, 1.0), (2, 2, JANUARY, 0.0), modified=1000)
    initial_rows = [(1, JANUARY.date(), 1), (2, JANUARY.date(), 0)]
    assert collect_accuracy_report(workspace) == initial_rows

    corrupt_files(workspace, "processed/*/*/period=202301/*.parquet")
    landed_files = Path(workspace.landing.location("forecast_feed").path).iterdir()
    corrupt_files(
        workspace, f"landing/*/{min(landed_files, key=os.path.getmtime).name}"
    )
    land_forecasts(workspace, (3, 1, YESTERDAY, 1.0), modified=2000)
    assert collect_accuracy_report(workspace) == sorted(
        [*initial_rows, (1, YESTERDAY.date(), 1)]
    )


def test_late_arriving_file_with_old_mtime_is_processed_after_restart(
    workspace, stopped_before
):
    land_prices(workspace, (1, YESTERDAY), (2, JANUARY))
    land_forecasts(workspace, (5, 1, YESTERDAY, 1.0), modified=2000)
    assert collect_accuracy_report(workspace) == [(1, YESTERDAY.date(), 1)]

    land_forecasts(workspace, (1, 2, JANUARY, 0.0), (2, 2, JANUARY, 1.0), modified=1000)
    with stopped_before("dir_published_last_slots"):
        collect_accuracy_report(workspace)
    assert collect_accuracy_report(workspace) == [
        (1, YESTERDAY.date(), 1),
        (2, JANUARY.date(), 1),
    ]


def test_market_ingest_does_not_read_earlier_months(workspace):
    land_prices(workspace, (1, JANUARY), (1, YESTERDAY))
    for response_id, market in enumerate((DAM, RTM)):
        ingest_market(workspace, market)
        corrupt_files(workspace, f"processed/{market.name}/*/period=202301/*.parquet")
        response = make_market_response(
            response_id, market.name, TODAY, [make_exchange_record(TODAY)]
        )
        land_rows(workspace.landing.folder, "market_feed", [response])
        april_df = ingest_market(workspace, market).read(["202304"])
        assert sorted(row.slot_ts for row in april_df.collect()) == [YESTERDAY, TODAY]


def test_cutover_rewrites_only_partitions_from_its_first_slot_onward(workspace, tables):
    feed = pq.read_table(f"{tables}/site_feed.parquet")
    first_late_run = sorted(set(feed["run_id"].to_pylist()))[-2]
    is_late = pc.field("run_id") >= first_late_run
    land_table(workspace.landing.folder, "site_feed", feed.filter(~is_late))
    initial_dirs = follow_site_feed(workspace).folders()
    land_table(workspace.landing.folder, "site_feed", feed.filter(is_late))
    table = follow_site_feed(workspace)

    (cutover_ts,) = (
        table.read()
        .filter(f"run_id >= {first_late_run}")
        .agg({"slot_ts": "min"})
        .first()
    )
    unchanged = {
        day for day, dirs in table.folders().items() if dirs == initial_dirs.get(day)
    }
    assert unchanged and unchanged == {
        day for day in initial_dirs if day < f"{cutover_ts:%Y%m%d}"
    }


def test_sparse_run_ids_map_to_bounded_number_of_partitions(workspace, small_tables):
    spark = workspace.spark
    sample_df = (
        LandingZone(spark, small_tables)
        .read("site_feed")
        .orderBy("response_id")
        .limit(3)
    )
    runs_df = sample_df.crossJoin(spark.range(80)).withColumns(
        {"run_id": col("id") * 64, "response_id": col("response_id") * 100 + col("id")}
    )
    archive = SiteArchive(workspace)
    archive.add(runs_df.filter("id < 70").drop("id"))
    archive.add(runs_df.drop("id"))
    assert len(archive.responses.folders()) == 64
    stored_df = archive.responses.read()
    assert stored_df.count() == stored_df.select("response_id").distinct().count()
    assert archive.batches.read().select("run_id").distinct().count() == 80
