"""Landing zone test data. All rows, including the malformed responses, are synthetic."""

import json
import math
import random
import shutil
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterwatt.sources.landing import SCHEMAS

NAN = float("nan")
SLOT_DURATION = timedelta(minutes=15)
TODAY = datetime(2023, 4, 21)
STATIC_TABLES = ("sites", "weather_history", "holidays")

BAD_TOKENS = [
    "-",
    "N/A",
    "NaN",
    "4,120.50",
    "1e",
    "12\n",
    "0x10",
    "7d",
    "٣",
    True,
    {"v": 1},
]
BLANK_TOKENS = [None, "", "  "]
EDGE_CASE_NUMBERS = [" 12.5 ", "+3", "-0.25", "1e3", "2E-1", 41, 7.25]
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"data":[{"mcp":"1"}',
    '{"data":[]} trailing',
    '{"data":[]}}',
    '{"data":[{"mcp":"1"}]},"x":1',
    '{"data":[{"mcp":"1"}]},{"data":[]}',
    '{"data":[{"mcp":"1"}]}],"x":[1',
    '{"data":[]}],"closed":true} trailing',
    "{'data':[]}",
    '{"data":null}',
    '{"data":{"mcp":"1"}}',
    '[{"data":[]}]',
    "42",
    '{"data":[]}',
    '{"data":[5,null,"text",[1]]}',
]


def land_rows(landing_dir: str | Path, name: str, rows: Iterable[tuple]) -> None:
    """Append rows to an input as a new Parquet file. Values must be in schema order."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row)) for row in rows]
    land_table(landing_dir, name, pa.Table.from_pylist(records, schema))


def land_table(landing_dir: str | Path, name: str, table: pa.Table) -> None:
    """Append an Arrow table to an input as a new Parquet file."""
    table_dir = Path(landing_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def slots(start: datetime, count: int) -> list[datetime]:
    """Return the start times of ``count`` consecutive 15-minute slots."""
    return [start + i * SLOT_DURATION for i in range(count)]


def make_exchange_record(slot: datetime, price="100", **overrides) -> dict:
    """Build a power exchange record for a slot."""
    time_fields = {
        "date": f"{slot:%d-%m-%Y}",
        "time_block": f"{slot:%H:%M}-{slot + SLOT_DURATION:%H:%M}",
    }
    return (
        time_fields
        | {"mcp": price, "mcv": "5", "purchase_bid": "7", "sell_bid": "3"}
        | overrides
    )


def make_market_response(
    response_id: int, market: str, start: datetime, records: list, zone: int = 1
) -> tuple:
    """Build a market_feed row with ``records`` in its JSON body."""
    return (
        response_id,
        zone,
        market,
        TODAY,
        f"{start:%d-%m-%Y}",
        json.dumps({"data": records}),
    )


def write_empty_inputs(landing_dir: Path, source_dir: Path) -> str:
    """Copy the catalogs and site history from ``source_dir`` and write all other inputs empty."""
    _copy_static_tables(landing_dir, source_dir)
    for name in SCHEMAS.keys() - STATIC_TABLES:
        land_rows(landing_dir, name, [])
    return str(landing_dir)


def write_dirty_inputs(landing_dir: Path, source_dir: Path) -> str:
    """Copy the catalogs and site history from ``source_dir`` and write unusually dirty inputs."""
    _copy_static_tables(landing_dir, source_dir)
    rng = random.Random(7)
    sites = pq.read_table(source_dir / "sites.parquet").sort_by("site_id").to_pylist()
    inputs = {
        "market_history": _with_random_ids(_history(rng), rng),
        "market_feed": _with_duplicates(_generate_market_feed(rng), rng),
        "site_feed": _with_duplicates(
            _with_random_ids(_generate_site_feed(rng, sites), rng), rng
        ),
        "forecast_feed": _with_duplicates(
            _with_random_ids(_generate_forecast_feed(rng), rng), rng
        ),
        "model_scores": _with_random_ids(_generate_scores(rng), rng),
        "events": _with_duplicates(_generate_events(rng), rng),
        "report_log": [
            (1, "dam", "31-03-2023"),
            (1, "dam", "14-04-2023"),
            (1, "dam", "31-04-2023"),
            (1, "dir", "16-04-2023"),
            (1, "dir", "16-04-2023"),
            (2, "dir", "2023-04-30"),
        ],
    }
    for name, rows in inputs.items():
        land_rows(landing_dir, name, rows)
    return str(landing_dir)


def _copy_static_tables(landing_dir: Path, source_dir: Path) -> None:
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name in STATIC_TABLES:
        shutil.copyfile(source_dir / f"{name}.parquet", landing_dir / f"{name}.parquet")


def _with_random_ids(rows: Iterable[tuple], rng: random.Random) -> list[tuple]:
    rows = list(rows)
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(10**12), len(rows)), rows)
    ]


def _with_duplicates(rows: Iterable[tuple], rng: random.Random) -> list[tuple]:
    rows = list(rows)
    return rows + rng.sample(rows, len(rows) // 10)


def _maybe_replace(rng: random.Random, probability: float, replacements: list, value):
    return rng.choice(replacements) if rng.random() < probability else value


def _random_price(rng: random.Random, slot: datetime) -> float:
    return round(5000 + 2000 * math.sin(slot.hour / 4) + rng.gauss(0, 300), -1)


def _history(rng: random.Random) -> Iterator[tuple]:
    history_slots = slots(TODAY - timedelta(75), 75 * 96 + 40)
    slots_by_zone = {
        1: [slot for slot in history_slots if not 20 < (TODAY - slot).days < 28],
        2: slots(TODAY - timedelta(9), 10 * 96),
        3: [slot for slot in history_slots if slot.weekday() == 0],
        4: history_slots[::7],
        5: [
            datetime(2020, 2, 29, 23, 45),
            datetime(2020, 3, 1),
            datetime(2021, 7, 1, 12),
        ],
        6: [datetime(2022, 4, 2, 23, 45)],
    }
    for zone, times in slots_by_zone.items():
        for market in ("dam", "rtm", "tam")[: 3 if zone == 2 else 2]:
            for slot in (
                times + rng.choices(times, k=len(times) // 20) + [times[0]] * 200
            ):
                price = _maybe_replace(
                    rng, 0.002, [0.0, 10000.0, -50.0], _random_price(rng, slot)
                )
                values = (price, *(round(rng.uniform(100, 900), 2) for _ in range(3)))
                values = [
                    _maybe_replace(rng, 0.002, [None, NAN], value) for value in values
                ]
                yield zone, market, slot, *values


def _generate_market_feed(rng: random.Random) -> Iterator[tuple]:
    def make_dirty_record(slot: datetime) -> dict:
        record = make_exchange_record(slot, str(_random_price(rng, slot)))
        dirty_overrides = [
            {rng.choice(["mcp", "sell_bid"]): rng.choice(BAD_TOKENS)},
            {"mcv": rng.choice(BLANK_TOKENS + EDGE_CASE_NUMBERS)},
            {
                "date": rng.choice(
                    [None, "31-04-2023", "2023-04-22", "1-4-2023", "22-04-2023\n"]
                )
            },
            {
                "time_block": rng.choice(
                    ["", "24:00-00:15", "10:07-10:22", "10:15", "9:00-9:15"]
                )
            },
        ]
        return record | _maybe_replace(rng, 0.12, dirty_overrides, {})

    for response_id in range(300):
        zone = rng.choice([1, 2, 9])
        market = rng.choice(["dam", "rtm", "rtm", "rtm ", "DAM"])
        start = TODAY + SLOT_DURATION * (response_id // 3 + rng.randint(20, 36))
        times = slots(start, rng.randint(1, 24))
        times += rng.sample(times, rng.randint(0, 1))
        yield make_market_response(
            response_id,
            market,
            start,
            [make_dirty_record(slot) for slot in times],
            zone,
        )
    start = TODAY - timedelta(25)
    yield make_market_response(
        300, "dam", start, [make_exchange_record(slot) for slot in slots(start, 2890)]
    )
    yield 301, 1, "dam", TODAY, "31-04-2023", json.dumps(
        {"data": [make_exchange_record(TODAY)]}
    )
    for response_id, body in enumerate(MALFORMED_BODIES * 2, start=400):
        yield response_id, 1, ("dam", "rtm")[response_id % 2], TODAY, "23-04-2023", body


def _generate_site_feed(rng: random.Random, sites: list[dict]) -> Iterator[tuple]:
    # Run IDs are sparse and start dates are out of order; one is the day before the DST change.
    start_dates = [(3, 30), (3, 11), (3, 31), (4, 1), (4, 22), (4, 29)]
    runs = dict(zip([1, 2, 70_000, 70_001, 10**11, 10**12], start_dates))
    for run_id, (month, day) in runs.items():
        for site in [*sites, *sites, {**sites[0], "site_id": 999}]:
            is_solar = site["kind"] == "solar"
            start = datetime(2023, month, day, rng.randint(8, 10))
            times = slots(start, rng.randint(100, 120))[:: 1 if is_solar else 4]
            times += [rng.choice(times), rng.choice(times) - timedelta(minutes=7)]
            rng.shuffle(times)
            payload = {"time": [f"{time:%Y-%m-%d %H:%M}" for time in times]}
            for feature in site["required_features"]:
                missing_rate = rng.choice([0, 0.2, 0.2, 0.9, 1])
                payload[feature] = [
                    _maybe_replace(rng, missing_rate, [None, NAN], rng.random())
                    for _ in times
                ]
            first_feature = site["required_features"][0]
            invalid_payloads = [
                None,
                payload | {"time": []},
                payload | {first_feature: None},
                payload | {first_feature: payload[first_feature][1:]},
                payload
                | {
                    "time": [
                        rng.choice([None, "2023-02-30 10:00"]),
                        *payload["time"][1:],
                    ]
                },
            ]
            payload = _maybe_replace(rng, 0.12, invalid_payloads, payload)
            yield run_id, site["site_id"], start, *(
                (None, payload) if is_solar else (payload, None)
            )


def _generate_forecast_feed(rng: random.Random) -> Iterator[tuple]:
    for zone in (1, 2, 9):
        for slot in slots(TODAY - timedelta(8), 10 * 96) + slots(
            datetime(2023, 3, 12), 96
        ):
            day, time_block, *_ = make_exchange_record(slot).values()
            for _ in range(rng.choice([1, 1, 2, 3])):
                for revision, label in enumerate(
                    ("forecast", "lower_bound", "upper_bound")
                ):
                    price = _maybe_replace(
                        rng, 0.002, [None, NAN], _random_price(rng, slot)
                    )
                    yield zone, "dam", day, time_block, price, label, revision
                direction = rng.choice([1, 0, -1, 0.5, None, NAN])
                revision = rng.choice([None, 1, 2, 5])
                yield zone, "rtm", day, time_block, direction, None, revision
    for label in (None, "Forecast", "forecast "):
        yield 1, "dam", "18-04-2023", "00:00-00:15", 1.0, label, 0
    for day, time_block in (
        ("31-04-2023", "00:00-00:15"),
        (None, None),
        ("18-04-2023", "24:00-00:15"),
    ):
        yield 1, "dam", day, time_block, 1.0, "forecast", 0


def _generate_scores(rng: random.Random) -> Iterator[tuple]:
    edge_cases = [
        8500.0,
        8500.004,
        9000.0,
        9000.004,
        12000.0,
        0.575,
        100.249,
        100.25,
        100.349,
        -3.15,
    ]
    times = slots(TODAY - timedelta(12), 13 * 96) + slots(datetime(2023, 3, 12), 96)
    for zone, market in ((1, "dam"), (1, "rtm"), (2, "dam"), (2, "tam")):
        for slot in times + rng.sample(times, 200):
            values = (
                _maybe_replace(rng, 0.1, edge_cases, _random_price(rng, slot) / 0.9)
                for _ in range(3)
            )
            yield zone, market, slot, *(
                _maybe_replace(rng, 0.003, [None, NAN], v) for v in values
            )


def _generate_events(rng: random.Random) -> Iterator[tuple]:
    for i in range(600):
        event_time = datetime(2023, 3, 12) + timedelta(
            seconds=rng.randrange(0, 14400, 450)
        )
        event_time = _maybe_replace(
            rng, 0.1, [None, event_time - timedelta(microseconds=1)], event_time
        )
        value = _maybe_replace(
            rng, 0.1, [None, NAN, math.inf, -math.inf], rng.randint(1, 3)
        )
        yield i // 2, event_time, rng.choice(["a", "A", None]), value
