"""Watermarked streams emit exactly once, evict state, retain late data and recover on restart."""

import os
from datetime import datetime, timedelta
from pathlib import Path

from quarterwatt.streaming.closed_slots import close_slots
from quarterwatt.streaming.responses import forward_responses
from quarterwatt.streaming.upserts import Pace
from tests.landing import NAN, land_rows

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
# DST starts on this date in the session time zone: clocks jump from 02:00 to 03:00.
START = datetime(2023, 3, 12)


def land_batches(workspace, name: str, *batches: list[tuple]) -> None:
    """Land one file per batch, with increasing modification times to enforce processing order."""
    folder = Path(workspace.landing.location(name).path)
    for rows in batches:
        existing_files = set(folder.iterdir())
        land_rows(workspace.landing.folder, name, rows)
        (new_file,) = set(folder.iterdir()) - existing_files
        os.utime(
            new_file, (0, max(path.stat().st_mtime for path in existing_files) + 1)
        )


def time_at(hours: float = 0, **timedelta_kwargs) -> datetime:
    return START + timedelta(hours=hours, **timedelta_kwargs)


def test_forward_responses_deduplicates_evicts_state_and_keeps_late_rows(
    workspace, stopped_at_file
):
    times = {
        1: time_at(0),
        2: time_at(1),
        3: time_at(1, microseconds=1),
        4: time_at(7),
        5: time_at(-30),
        6: time_at(40),
    }

    def make_responses(*ids: int) -> list[tuple]:
        return [
            (n, 1, "dam", times[n], "12-03-2023", "é" * n if n > 1 else None)
            for n in ids
        ]

    def read_state_keys() -> set[int]:
        checkpoint = workspace.location("streams/responses/checkpoint").path
        return {
            row.key[0]
            for row in workspace.spark.read.load(checkpoint, "statestore").collect()
        }

    land_batches(
        workspace,
        "market_feed",
        make_responses(1, 1, 2, 4),
        make_responses(1, 2, 3, 3, 4, 5),
    )
    with stopped_at_file("responses/late/0000000002"):
        forward_responses(workspace, ONE_FILE_PER_BATCH)
    assert read_state_keys() == {1, 2, 4}
    land_batches(workspace, "market_feed", make_responses(3, 4, 5, 6))
    tables = forward_responses(workspace, ONE_FILE_PER_BATCH)

    assert read_state_keys() == {6}
    assert sorted(tables.forwarded.read().collect()) == make_responses(1, 2, 3, 4, 6)
    assert sorted(tables.late.read().collect()) == make_responses(1, 2, 5, 5)
    assert [row[4:] for row in sorted(tables.read().collect())] == [
        (None, 3, [1, 1, 2], 1, 1),
        (2, 2, [1, 2], 1, 1),
        (3, 3, [2, 2, 3], 1, 0),
        (4, 3, [1, 2, 3], 1, 0),
        (5, 2, [2, 3], 0, 2),
        (6, 1, [3], 1, 0),
    ]


def test_slot_is_emitted_once_after_watermark_delay(workspace, stopped_at_file):
    def make_readings(*rows: tuple) -> list[tuple]:
        return [(1, event_time, series, value) for series, event_time, value in rows]

    def run_and_collect() -> dict:
        return {
            row[:2]: row[2:]
            for row in close_slots(workspace, ONE_FILE_PER_BATCH).read().collect()
        }

    pre_epoch = datetime(1969, 12, 31, 23, 45)
    invalid_rows = [
        ("a", time_at(50), NAN),
        ("a", time_at(50), float("inf")),
        ("a", None, 1.0),
    ]
    initial_rows = [
        ("a", time_at(2), 1.0),
        ("a", time_at(2), 1.0),
        ("a", time_at(2.2), 4.0),
        (None, pre_epoch, 7.0),
    ]
    row_before_close = ("b", time_at(3.25, microseconds=-1), 5.0)
    land_batches(
        workspace,
        "events",
        make_readings(*initial_rows, row_before_close, *invalid_rows),
    )
    assert run_and_collect() == {
        (None, pre_epoch): (True, 1, 1, 0, 0, 7.0),
        ("a", time_at(2)): (False, 3, 0, 3, 0, None),
        ("b", time_at(3)): (False, 1, 0, 1, 0, None),
    }

    closing_rows = [("b", time_at(3.25), 6.0)]
    next_rows = [(None, time_at(2), 3.0), (None, pre_epoch, 9.0)]
    late_rows = [
        ("a", time_at(2), 100.0),
        (None, time_at(2), 100.0),
        ("c", time_at(1), 100.0),
        ("b", time_at(3), 1.0),
    ]
    land_batches(
        workspace,
        "events",
        make_readings(*closing_rows),
        make_readings(*next_rows),
        make_readings(*late_rows),
    )
    with stopped_at_file("closed_slots/progress", after=1):
        close_slots(workspace, ONE_FILE_PER_BATCH)
    appended_files = set(
        Path(workspace.base, "streams/closed_slots/closed").rglob("*.parquet")
    )
    assert run_and_collect() == {
        (None, pre_epoch): (True, 2, 1, 0, 1, 7.0),
        (None, time_at(2)): (True, 2, 1, 0, 1, 3.0),
        ("a", time_at(2)): (True, 4, 3, 0, 1, 2.0),
        ("b", time_at(3)): (False, 2, 0, 2, 0, None),
        ("b", time_at(3.25)): (False, 1, 0, 1, 0, None),
        ("c", time_at(1)): (True, 1, 0, 0, 1, None),
    }
    assert all(file.exists() for file in appended_files)
