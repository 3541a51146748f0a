"""Tests for table sinks, the commit log and scratch directories."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from quarterwatt.sinks.files import CommitLog, create_scratch_dir, get_checkpoint_dir
from quarterwatt.sinks.keyed import WRITES_PER_MERGE, KeyedTable

MARCH = datetime(2023, 3, 12, 2, 30)
APRIL = datetime(2023, 4, 1)


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        records, "id int, slot_ts timestamp_ntz, x double"
    )


@pytest.fixture
def table(workspace, rows):
    initial_df = rows((1, MARCH, 1.0), (1, APRIL, 2.0), (2, APRIL, 3.0))
    return workspace.table("prices", by="slot_ts").overwrite(initial_df, source=1)


def values(df) -> list[float]:
    return sorted(row.x for row in df.collect())


def test_replace_groups_rewrites_only_affected_partitions(table, rows):
    march_dirs = table.folders()["202303"]
    updates_df = rows((1, APRIL, 9.0))
    assert table.replace_groups(updates_df, updates_df.select("id", "slot_ts")) == {
        "202304"
    }
    assert values(table.read()) == [1.0, 3.0, 9.0]
    assert table.folders()["202303"] == march_dirs


def test_emptying_partition_preserves_earlier_snapshot(table, rows):
    snapshot_df = table.read()
    table.replace_periods(rows(), ["202304"])
    assert values(table.read()) == [1.0]
    assert values(snapshot_df) == [1.0, 2.0, 3.0]


def test_only_unseen_keys_are_appended(table, rows):
    table.append_unseen(rows((2, APRIL, 8.0), (3, APRIL, 9.0)), ["id"])
    assert values(table.read(after_version=1)) == [9.0]
    assert table.note("source") == 1


def test_interrupted_write_preserves_rows_and_metadata(table, rows, stopped_before):
    with stopped_before("prices"):
        table.overwrite(rows((5, MARCH, 5.0)), source=2)
    assert (values(table.read()), table.note("source")) == ([1.0, 2.0, 3.0], 1)


def test_superseded_writes_are_listed_but_not_deleted(table, rows):
    table.replace_periods(rows((1, APRIL, 4.0)), ["202304"])
    assert table.superseded() == []
    table.replace_periods(rows((1, MARCH, 5.0)), ["202303"])
    (first_write,) = map(Path, table.superseded())
    assert first_write.name.startswith("00000001") and first_write.exists()


def test_commit_log_rejects_duplicate_version(workspace):
    commit_log = CommitLog(workspace.location("journal"))
    commit_log.add("first", 1)
    with pytest.raises(FileExistsError):
        commit_log.add("second", 1)
    assert (len(commit_log), commit_log.last()) == (1, "first")


def test_reading_missing_table_raises_error(workspace):
    with pytest.raises(FileNotFoundError):
        workspace.table("missing").read()


def test_small_upserts_are_compacted_and_vacuumed_without_rewriting_large_write(
    workspace, rows
):
    table = workspace.table("keyed", by="slot_ts")
    keyed_table = KeyedTable(table, ["id", "slot_ts"], ["x"])
    keyed_table.upsert(rows(*((n, APRIL, n / 1e6) for n in range(20_000))))
    (large_write,) = table.folders()["202304"]
    for version in range(1, 3 * WRITES_PER_MERGE):
        keyed_table.upsert(rows((version % 2, APRIL, float(version))).coalesce(1))
    writes = table.folders()["202304"]
    table_dir = Path(table.location.path)
    assert writes[0] == large_write and len(writes) <= WRITES_PER_MERGE
    assert len(list(table_dir.glob("0*"))) <= 2 * WRITES_PER_MERGE
    assert (
        len(list(table_dir.glob("_journal/*.json")))
        <= 2 * WRITES_PER_MERGE
        < table.version
    )
    assert keyed_table.read().count() == 20_000 and values(
        keyed_table.read().filter("id < 2")
    ) == [22.0, 23.0]


def test_writer_does_not_vacuum_writes_from_previous_runs(workspace, table, rows):
    reopened_table = workspace.table("prices", by="slot_ts")
    for _ in range(7):
        reopened_table.overwrite(rows((1, MARCH, 5.0)).coalesce(1)).free_own_writes()
    versions = [int(Path(path).name[:8]) for path in reopened_table.superseded()]
    assert versions == [1, 4, 5, 6, 7]


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_dir(spark)
    second = create_scratch_dir(spark)
    assert first.path != second.path
    assert first.path.startswith(get_checkpoint_dir(spark).path)


def test_large_upsert_is_deduplicated_range_partitioned_and_sorted(
    workspace, rows, monkeypatch
):
    monkeypatch.setattr("quarterwatt.sinks.table.ROWS_PER_RANGE", 100)
    table = replace(workspace.table("keyed", by="slot_ts"), sorted_by=["id", "slot_ts"])
    keyed_table = KeyedTable(table, table.sorted_by, ["x"])
    stored_df = keyed_table.upsert(
        rows(*((n % 200, APRIL, float(n)) for n in range(400)))
    )
    assert values(keyed_table.read()) == list(range(200, 400))
    assert keyed_table.read().columns == rows().columns
    files = sorted(Path(table.location.path).rglob("*.parquet"))
    assert len(files) == len(stored_df.inputFiles()) == 4
    assert [n for file in files for n in pq.read_table(file)["id"].to_pylist()] == list(
        range(200)
    )


def test_partitions_created_by_batch_are_read_without_join(workspace, rows, capsys):
    keyed_table = KeyedTable(
        workspace.table("keyed", by="slot_ts"), ["id", "slot_ts"], ["x"]
    )
    with keyed_table.upserted(rows((1, MARCH, 1.0), (2, MARCH, 2.0)), "id") as affected:
        keyed_table.read(affected).explain()
        assert "Join" not in capsys.readouterr().out
        assert values(keyed_table.read(affected)) == [1.0, 2.0]
    with keyed_table.upserted(rows((1, MARCH, 3.0), (3, APRIL, 4.0)), "id") as affected:
        assert values(keyed_table.read(affected)) == [3.0, 4.0]
