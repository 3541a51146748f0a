"""Across runs, ingest jobs reject invalid input and recover from interruption without data loss."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit

from quarterwatt import DAM, RTM, Workspace
from quarterwatt.features.incremental import with_price_features
from quarterwatt.jobs.corrections import (
    get_corrected_prices_table,
    merge_corrections,
    refresh_price_features,
)
from quarterwatt.jobs.ingest_markets import ingest_market
from quarterwatt.jobs.ingest_sites import ingest_sites
from quarterwatt.markets import SERIES_SLOT_KEYS
from quarterwatt.operators.columns import to_array_exprs
from quarterwatt.plans import sites_sql
from quarterwatt.sinks.table import Table
from quarterwatt.sources.market_history import filter_complete_rows
from quarterwatt.sources.sites import SiteCatalog, SiteColumns
from tests.compare import assert_tables_equal, run_sql
from tests.landing import (
    SLOT_DURATION,
    TODAY,
    land_rows,
    land_table,
    make_exchange_record,
    make_market_response,
    slots,
)


def collect_prices_by_slot(table) -> dict[int, float]:
    """Return stored prices keyed by 15-minute slot index, counted from the start of today."""
    rows = table.read().collect()
    assert len({row.slot_ts for row in rows}) == len(rows)
    return {(row.slot_ts - TODAY) // SLOT_DURATION: row.mcp for row in rows}


def records(prices_by_slot: dict) -> list[dict]:
    return [
        make_exchange_record(TODAY + slot * SLOT_DURATION, price)
        for slot, price in prices_by_slot.items()
    ]


def collect_rejected_responses(workspace, market) -> list[tuple]:
    rejected_df = workspace.table(f"quarantine/{market.name}_responses").read()
    return sorted(rejected_df.select("response_id", "reason", "bad_token").collect())


def test_day_ahead_ingest_preserves_record_positions_and_never_overwrites_slots(
    workspace,
):
    landing_dir = workspace.landing.folder
    land_rows(landing_dir, "market_history", [(1, 1, "dam", TODAY, 1.0, 1.0, 1.0, 1.0)])
    shifted = make_market_response(1, "dam", TODAY, records({7: "10", 8: "-", 9: "30"}))
    later = make_market_response(2, "dam", TODAY, records({0: "40", 1: "50", 2: "60"}))
    malformed = (3, 1, "dam", TODAY, "21-04-2023", "<p>made up for this test")
    land_rows(landing_dir, "market_feed", [shifted, shifted, later, malformed])

    for _ in range(2):
        assert collect_prices_by_slot(ingest_market(workspace, DAM)) == {
            0: 1.0,
            1: 50.0,
            2: 30.0,
        }
        assert collect_rejected_responses(workspace, DAM) == [
            (1, "bad_number", "-"),
            (3, "malformed", None),
        ]
        assert workspace.table("raw/dam_responses").read().count() == 3


def test_rejected_real_time_response_stays_quarantined_after_restart(
    workspace, stopped_before
):
    landing_dir = workspace.landing.folder
    invalid = make_market_response(
        1, "rtm", TODAY, records({0: "N/A", 1: "11", 2: "12"})
    )
    land_rows(
        landing_dir,
        "market_feed",
        [invalid, make_market_response(2, "rtm", TODAY, records({0: "20", 1: ""}))],
    )
    with stopped_before("processed/rtm", after=1):
        ingest_market(workspace, RTM)
    assert collect_prices_by_slot(ingest_market(workspace, RTM)) == {0: 20.0, 1: None}

    land_rows(
        landing_dir,
        "market_feed",
        [make_market_response(3, "rtm", TODAY, records({1: "-", 3: "33"}))],
    )
    assert collect_prices_by_slot(ingest_market(workspace, RTM)) == {
        0: 20.0,
        1: None,
        3: 33.0,
    }
    assert collect_rejected_responses(workspace, RTM) == [(1, "bad_number", "N/A")]


def test_site_ingest_handles_out_of_order_responses_across_runs(
    workspace, awkward_tables
):
    feed = pq.read_table(f"{awkward_tables}/site_feed.parquet").sort_by("response_id")
    for batch in (feed.slice(0, len(feed) * 3 // 4), feed.slice(len(feed) * 3 // 4)):
        land_table(workspace.landing.folder, "site_feed", batch)
        wide_df = ingest_sites(workspace)
    arrays_df = wide_df.selectExpr(
        "slot_ts", *to_array_exprs(SiteColumns.of(wide_df).groups)
    )
    assert_tables_equal(arrays_df, run_sql(awkward_tables, sites_sql.INGEST_SITE_FEEDS))

    lineage_sql = (
        f"SELECT run_id, kind, missing_sites FROM ({sites_sql.SITE_BATCH_LINEAGE})"
    )
    skipped_df = workspace.table("reports/skipped_site_batches").read()
    assert_tables_equal(
        skipped_df, run_sql(awkward_tables, f"{lineage_sql} WHERE missing_sites > 0")
    )
    validation_sql = (
        f"SELECT response_id, status FROM ({sites_sql.SITE_FEED_VALIDATION})"
    )
    rejected_df = (
        workspace.table("quarantine/site_responses")
        .read()
        .select("response_id", "status")
    )
    assert_tables_equal(
        rejected_df, run_sql(awkward_tables, f"{validation_sql} WHERE status <> 'ok'")
    )


def test_rejects_sites_with_colliding_column_names(workspace):
    sites_df = workspace.landing.read("sites")
    colliding_df = sites_df.withColumn("site_name", concat(lit("new"), "site_name"))
    with pytest.raises(ValueError, match="would share"):
        SiteCatalog(colliding_df).columns("weather")


def test_incremental_feature_refresh_matches_rebuild_and_skips_older_partitions(
    workspace, stopped_before, monkeypatch
):
    landing_dir = workspace.landing.folder
    gap_ts = TODAY - timedelta(19, hours=23)
    times = [slot for slot in slots(TODAY - timedelta(70), 70 * 96) if slot != gap_ts]
    land_rows(
        landing_dir,
        "market_history",
        [(n, 1, "rtm", t, n % 89, 5, 7, 3) for n, t in enumerate(times)],
    )
    refresh_price_features(workspace)
    features = workspace.table("features/prices")
    prices = get_corrected_prices_table(workspace)
    february_dirs = features.folders()["202302"]
    march_dirs = prices.folders()["202303"]

    changes = [
        make_exchange_record(gap_ts),
        make_exchange_record(times[-1]),
        make_exchange_record(times[0], "0"),
        make_exchange_record(TODAY),
    ]
    land_rows(
        landing_dir, "market_feed", [make_market_response(1, "rtm", TODAY, changes)]
    )
    outcomes_df = merge_corrections(workspace).groupBy("outcome").count()
    assert dict(outcomes_df.collect()) == {
        "inserted": 2,
        "updated": 1,
        "kept": len(times) - 1,
    }
    with stopped_before("features/prices"):
        refresh_price_features(workspace)
    assert merge_corrections(workspace).filter("outcome != 'kept'").isEmpty()

    rebuilt_df = with_price_features(
        filter_complete_rows(prices.read()).select(*SERIES_SLOT_KEYS, "mcp")
    )
    original_read, periods_read = Table.read, set()

    def read_spy(table, periods=None, after_version=0):
        if (
            table.location in (features.location, prices.location)
            and features.version == 1
        ):
            periods_read.update(
                table.changed_since(after_version) if periods is None else periods
            )
        return original_read(table, periods, after_version)

    monkeypatch.setattr(Table, "read", read_spy)
    assert_tables_equal(refresh_price_features(workspace), rebuilt_df)
    assert periods_read == {"202303", "202304"}
    assert (features.folders()["202302"], prices.folders()["202303"]) == (
        february_dirs,
        march_dirs,
    )
