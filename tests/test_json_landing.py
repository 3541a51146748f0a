"""JSON feeds produce the same results as Parquet feeds. All test files are synthetic."""

import json
from pathlib import Path
from urllib.parse import urlencode

import pyarrow.parquet as pq
import pytest

from quarterwatt import RTM, Workspace
from quarterwatt.jobs.ingest_markets import ingest_market, with_market_suffix
from quarterwatt.jobs.reports import extend_dam_report
from quarterwatt.plans import accuracy_sql, market_sql, streams_sql
from quarterwatt.plans.inputs import HISTORY_AS_OF
from quarterwatt.sources.json_landing import PATH_FIELDS
from quarterwatt.streaming.forecasts import follow_direction_calls
from tests.compare import assert_tables_equal, run_sql
from tests.landing import TODAY, make_exchange_record, slots

BODY = json.dumps(
    {"data": [make_exchange_record(slot) for slot in slots(TODAY, 3)]}, indent=2
)


def write_landing_file(directory: str | Path, name: str, content: str | None) -> None:
    path = Path(directory, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content or "")


def market_file_path(response_id: int) -> str:
    params = {
        "response_id": response_id,
        "fetched_at": TODAY,
        "start_date": "21-04-2023",
    }
    return f"market=dam/zone_id=1/{urlencode(params)}.json"


@pytest.fixture(scope="module")
def awkward_files(awkward_tables, tmp_path_factory) -> str:
    json_dir = tmp_path_factory.mktemp("json")
    for name, fields in PATH_FIELDS.items():
        rows = pq.read_table(f"{awkward_tables}/{name}.parquet").to_pylist()
        for row in rows if fields else []:
            query_string = urlencode({field: row.pop(field) for field in fields})
            write_landing_file(
                json_dir,
                f"{name}/{query_string}.json",
                row.get("body", json.dumps(row)),
            )
    for page in range(3):
        write_landing_file(
            json_dir,
            f"forecast_feed/page {page}.json",
            json.dumps({"data": rows[page::3]}),
        )
    return str(json_dir)


@pytest.fixture
def awkward(spark, awkward_tables, awkward_files, tmp_path) -> Workspace:
    """Return a workspace whose landing directory has every input except the three feeds."""
    (tmp_path / "landing").mkdir()
    for table_path in Path(awkward_tables).iterdir():
        if table_path.stem not in PATH_FIELDS:
            (tmp_path / "landing" / table_path.name).symlink_to(table_path)
    return Workspace(spark, str(tmp_path), json_feeds=awkward_files)


@pytest.fixture
def fresh(spark, small_tables, tmp_path) -> Workspace:
    return Workspace(
        spark, str(tmp_path), small_tables, json_feeds=str(tmp_path / "in box")
    )


def test_ingest_and_accuracy_jobs_read_json_feeds(awkward, awkward_tables):
    report_df = extend_dam_report(awkward, HISTORY_AS_OF)
    assert_tables_equal(
        report_df, run_sql(awkward_tables, accuracy_sql.DAM_ACCURACY_REPORT), 0.010001
    )
    prices_df = with_market_suffix(ingest_market(awkward, RTM).read(), RTM)
    assert_tables_equal(
        prices_df, run_sql(awkward_tables, market_sql.INGEST_RTM_MARKET)
    )


def test_stream_reads_json_feeds(awkward, awkward_tables):
    expected = run_sql(awkward_tables, streams_sql.STREAM_LATEST_REVISION)
    assert_tables_equal(follow_direction_calls(awkward).read(), expected)


def test_files_are_listed_and_read_without_driver_file_index(fresh):
    feed_dir = f"{fresh.json_feeds}/market_feed"
    for name in (
        market_file_path(1),
        market_file_path(2),
        f"_drafts/{market_file_path(3)}",
        ".hidden.json",
    ):
        write_landing_file(feed_dir, name, BODY)
    listing_df = fresh.landing.listing("market_feed")
    contents_df = fresh.landing.opened("market_feed", listing_df)
    assert listing_df.inputFiles() == contents_df.inputFiles() == []
    assert sorted(contents_df.select("response_id", "body").collect()) == [
        (1, BODY),
        (2, BODY),
    ]


def test_task_side_reads_match_spark_json_source(fresh, monkeypatch):
    valid = json.dumps({"data": [{"record_id": 1, "zone_id": 1, "market": "dam"}]})
    contents = [
        valid,
        f"[{valid}, {valid}]",
        "﻿" + valid,
        valid + " again",
        valid[:-4],
        " ",
        "7",
    ]
    for index, content in enumerate(contents):
        write_landing_file(fresh.json_feeds, f"forecast_feed/{index}.json", content)

    def read_feed() -> list:
        files_df = fresh.landing.opened(
            "forecast_feed", fresh.landing.listing("forecast_feed")
        )
        return (
            files_df.select("file_name", "data", "file_fault")
            .orderBy("file_name")
            .collect()
        )

    task_side_rows = read_feed()
    monkeypatch.setattr(type(fresh.landing), "_for_tasks", lambda *_: None)
    assert task_side_rows == read_feed()
