"""Compute finalized 15-minute means over an unbounded stream of readings."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, window

from quarterwatt.functions.numbers import is_finite
from quarterwatt.functions.slots import SLOT_MINUTES, shift_slots, slot_start
from quarterwatt.session import run_in_parallel, create_small_df
from quarterwatt.sinks.batches import MicroBatchTable
from quarterwatt.sinks.files import Location
from quarterwatt.sources.landing import SCHEMAS
from quarterwatt.streaming.upserts import AVAILABLE_NOW, Pace, Stream
from quarterwatt.streaming.watermarks import (
    EVENT_TIME,
    MicroBatch,
    run_stateful_stream,
    with_watermark,
)
from quarterwatt.workspace import Workspace

ALLOWED_LATENESS = timedelta(hours=1)

_SLOT_KEYS = ["event_type", "slot_ts"]
_SLOT_COUNTS_SCHEMA = "event_type string, slot_ts timestamp_ntz, readings bigint"


@dataclass(frozen=True)
class SlotTables:
    """Tables of ``closed`` slots and ``late`` readings, plus the checkpoint holding open slots."""

    closed: MicroBatchTable
    late: MicroBatchTable
    checkpoint: Location

    def still_open(self) -> DataFrame:
        """Read the open slots and their ``readings`` counts from the state store."""
        spark = self.checkpoint.spark
        if not (self.checkpoint / "commits" / "[0-9]*").exists():
            return create_small_df(spark, [], _SLOT_COUNTS_SCHEMA)
        state_df = spark.read.load(self.checkpoint.path, "statestore")
        return state_df.selectExpr(
            "key.event_type", "key.slot_ts", "value.count AS readings"
        )

    def read(self) -> DataFrame:
        """Return each slot's ``readings`` count, split by ``emitted``, ``pending`` and ``late``."""
        emitted_df = self.closed.read().selectExpr(
            *_SLOT_KEYS, "readings", "0", "0", "mean_reading"
        )
        pending_df = self.still_open().selectExpr(
            *_SLOT_KEYS, "0", "readings", "0", "NULL"
        )
        late_df = self.late.read().selectExpr(*_SLOT_KEYS, "0", "0", "1", "NULL")
        status_cols = ["emitted", "pending", "late"]
        combined_df = (
            emitted_df.union(pending_df)
            .union(late_df)
            .toDF(*_SLOT_KEYS, *status_cols, "mean_reading")
        )
        return combined_df.groupBy(*_SLOT_KEYS).agg(
            (F.sum("pending") == 0).alias("closed"),
            F.sum(expr(" + ".join(status_cols))).alias("readings"),
            *(F.sum(status).alias(status) for status in status_cols),
            F.max("mean_reading").alias("mean_reading"),
        )


def close_slots(
    workspace: Workspace,
    pace: Pace = AVAILABLE_NOW,
    waiting_time: timedelta = ALLOWED_LATENESS,
) -> SlotTables:
    """Append the count and mean per series and 15-minute slot once, when the slot closes.

    A slot closes once any series has a reading at least ``waiting_time`` after its end, and its
    state is then evicted. Readings that arrive after it was emitted go to the late table.
    Duplicates are counted. Rows with a null timestamp or a non-finite value are ignored and do
    not advance the watermark.
    """
    stream = Stream(workspace, "closed_slots", pace)
    tables = SlotTables(
        MicroBatchTable(
            stream.location("closed"), f"{_SLOT_COUNTS_SCHEMA}, mean_reading double"
        ),
        MicroBatchTable(
            stream.location("late"), f"{SCHEMAS['events']}, slot_ts timestamp_ntz"
        ),
        stream.checkpoint,
    )

    def process_batch(batch: MicroBatch) -> None:
        # Spark emits a closed slot at the end of the next batch, including that batch's readings.
        overdue_df = batch.arrived.filter(
            batch.had_passed(shift_slots("slot_ts", 1), by=waiting_time)
        )
        emitted_keys_df = batch.emitted.select(struct(*_SLOT_KEYS).alias("slot"))
        late_df = overdue_df.join(
            emitted_keys_df, struct(*_SLOT_KEYS) == col("slot"), "left_anti"
        )
        run_in_parallel(
            partial(tables.closed.append, batch.emitted, batch.id),
            partial(tables.late.append, late_df, batch.id),
        )

    valid_df = stream.source("events").filter(
        col("ts").isNotNull() & is_finite("value")
    )
    readings_df = valid_df.withColumn("slot_ts", slot_start("ts"))
    slot_stats_df = (
        with_watermark(readings_df, "ts", waiting_time)
        .groupBy(window(EVENT_TIME, f"{SLOT_MINUTES} minutes"), *_SLOT_KEYS)
        .agg(count("*").alias("readings"), F.sum("value").alias("total"))
        .select(
            *_SLOT_KEYS,
            "readings",
            (col("total") / col("readings")).alias("mean_reading"),
        )
    )
    run_stateful_stream(stream, readings_df, "ts", slot_stats_df, process_batch)
    return tables
