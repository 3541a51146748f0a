"""Incremental ingestion of exchange responses into the day-ahead and real-time price tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from quarterwatt.functions.numbers import all_not_null
from quarterwatt.functions.prices import bid_spread
from quarterwatt.markets import (
    MARKETS,
    MEASURES,
    ZONE_SLOT_KEYS,
    Market,
    suffixed_inputs,
)
from quarterwatt.operators.high_water import settle_deliveries
from quarterwatt.operators.versions import get_earliest_records
from quarterwatt.session import cached, run_in_parallel
from quarterwatt.sinks.table import Table
from quarterwatt.sources.landing import deduplicate_responses
from quarterwatt.sources.market_feed import WINDOW_RECORDS, unpack
from quarterwatt.sources.market_history import get_market_prices
from quarterwatt.workspace import Workspace

_QUARANTINE_COLUMNS = ("response_id", "zone_id", "ordinal", "reason", "bad_token")


def get_price_table(workspace: Workspace, market: Market) -> Table:
    """Return a market's price table, which has one row of measures per zone and slot."""
    return workspace.table(f"processed/{market.name}", by="slot_ts")


def seed_prices(workspace: Workspace, market: Market) -> Table:
    """Return a market's price table, seeding it from the landed history if missing."""
    table = get_price_table(workspace, market)
    if not table.exists():
        table.overwrite(
            get_market_prices(workspace.landing.read("market_history"), market)
        )
    return table


def ingest_market(workspace: Workspace, market: Market) -> Table:
    """Ingest a market's unprocessed responses and return its price table.

    Responses are first copied to the raw layer. The price table commits the processed raw version
    atomically with the new rows, so each response is applied exactly once.
    """
    raw_table = workspace.table(f"raw/{market.name}_responses")
    landed = workspace.landing.read("market_feed").filter(col("market") == market.name)
    table, _ = run_in_parallel(
        lambda: seed_prices(workspace, market),
        lambda: _copy_new_responses(landed, raw_table),
    )
    pending = raw_table.read(after_version=table.note("raw_version", 0))
    if pending.isEmpty():
        return table
    split_records = place_by_position if market.clears_ahead else place_after_last_slot
    with cached(unpack(pending)) as unpacked:
        new_rows, rejected = split_records(unpacked, table)
        quarantine = workspace.table(f"quarantine/{market.name}_responses")
        quarantine.append_unseen(rejected, ["response_id"])
        return table.append(
            new_rows.select(*ZONE_SLOT_KEYS, *MEASURES), raw_version=raw_table.version
        )


def place_by_position(unpacked: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Assign slots by record position; return valid records for new slots, and rejected records."""
    reason = (
        when(col("body_fault").isNotNull(), col("body_fault"))
        .when(col("start_ts").isNull(), "bad_start_date")
        .when(col("ordinal") >= WINDOW_RECORDS, "beyond_window")
        .when(col("ordinal").isNotNull() & ~all_not_null(MEASURES), "bad_number")
    )
    valid = unpacked.filter(reason.isNull() & col("ordinal").isNotNull()).select(
        "zone_id", col("position_slot").alias("slot_ts"), "response_id", *MEASURES
    )
    existing_keys = table.read(table.periods_of(valid)).select(*ZONE_SLOT_KEYS)
    new_rows = get_earliest_records(valid, ZONE_SLOT_KEYS, "response_id").join(
        existing_keys, list(ZONE_SLOT_KEYS), "left_anti"
    )
    rejected = unpacked.withColumn("reason", reason).filter(reason.isNotNull())
    return new_rows, rejected.select(*_QUARANTINE_COLUMNS)


def place_after_last_slot(
    unpacked: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the records past each zone's running high-water mark, and the rejected responses."""
    records = unpacked.filter(col("slot_ts").isNotNull())
    # Skip older partitions: a zone whose last slot precedes all these records accepts them all,
    # just like an empty zone.
    first_period = min(table.periods_of(records), default=None)
    recent = table.read(
        [p for p in table.folders() if first_period and p >= first_period]
    )
    high_water_marks = recent.groupBy("zone_id").agg(
        F.max("slot_ts").alias("stored_mark")
    )

    invalid_slot = when(col("bad_token").isNotNull(), col("slot_ts"))
    responses = records.groupBy("response_id", "zone_id").agg(
        F.max("slot_ts").alias("last_slot"),
        F.max(invalid_slot).alias("last_flawed_slot"),
        max_by("ordinal", invalid_slot).alias("ordinal"),
    )
    accepted_responses, rejected_responses = settle_deliveries(
        responses.join(high_water_marks, "zone_id", "left"), ["zone_id"], "response_id"
    )
    after_mark = records.join(accepted_responses, "response_id").filter(
        col("mark").isNull() | (col("slot_ts") > col("mark"))
    )
    new_rows = get_earliest_records(
        after_mark.select(*ZONE_SLOT_KEYS, "ordinal", *MEASURES),
        ZONE_SLOT_KEYS,
        "ordinal",
    )
    rejected = (
        unpacked.join(rejected_responses, ["response_id", "ordinal"], "left_semi")
        .unionByName(unpacked.filter(col("body_fault").isNotNull()))
        .withColumn("reason", coalesce("body_fault", lit("bad_number")))
    )
    return new_rows, rejected.select(*_QUARANTINE_COLUMNS)


def quarantine_unknown_markets(workspace: Workspace) -> Table:
    """Quarantine responses with an unknown market, which neither market's ingestion reads."""
    unknown = workspace.landing.read("market_feed").filter(
        ~col("market").isin(*MARKETS)
    )
    rejected = deduplicate_responses(unknown).withColumn(
        "reason", lit("unknown_market")
    )
    return workspace.table("quarantine/unknown_markets").append_unseen(
        rejected, ["response_id"]
    )


def with_market_suffix(prices: DataFrame, market: Market) -> DataFrame:
    """Add the bid spread and suffix every value column with the market name."""
    with_spread = prices.select(*ZONE_SLOT_KEYS, *MEASURES, bid_spread())
    return with_spread.toDF(*ZONE_SLOT_KEYS, *suffixed_inputs(market.name))


def load_price_history(workspace: Workspace) -> DataFrame:
    """Union both markets' price tables, falling back to the landed history for a missing table."""
    tables = {
        name: get_price_table(workspace, market) for name, market in MARKETS.items()
    }
    if not any(table.exists() for table in tables.values()):
        return workspace.landing.read("market_history")
    dam, rtm = (
        (
            table.read().withColumns({"market": lit(name), "row_id": lit(0)})
            if table.exists()
            else workspace.landing.read("market_history").filter(col("market") == name)
        )
        for name, table in tables.items()
    )
    return dam.unionByName(rtm)


def _copy_new_responses(landed: DataFrame, raw_table: Table) -> None:
    """Copy new responses to the raw table, comparing IDs first to avoid reading old payloads."""
    if raw_table.exists():
        new_ids = landed.select("response_id").join(
            raw_table.read(), "response_id", "left_anti"
        )
        (min_new_id,) = new_ids.agg(F.min("response_id")).first()
        if min_new_id is None:
            return
        landed = landed.filter(col("response_id") >= min_new_id)
    raw_table.append_unseen(deduplicate_responses(landed), ["response_id"])
