"""Shared utilities for stateful streams with a watermark.

Spark evicts state older than the watermark and silently drops late rows. To avoid data loss, the
input is unioned with the stateful output in each micro-batch, and the maximum event time seen is
recorded after every batch, so that late rows can be identified and retained. A batch that is
replayed after a restart produces the same result.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, timestamp_micros

from quarterwatt.functions.slots import as_column
from quarterwatt.session import cached
from quarterwatt.streaming.upserts import Stream

EVENT_TIME = "event_time"

_MICROSECOND = timedelta(microseconds=1)
_INITIAL_STATE = {"batches": 0, "newest": 0}


@dataclass(frozen=True)
class MicroBatch:
    """The input and output of one micro-batch of a stateful stream.

    Attributes:
        id: Spark's batch ID. Spark also runs no-data batches to apply the watermark.
        number: 1-based sequence number among the batches that have input.
        arrived: the input rows.
        emitted: the output rows of the stateful query.
    """

    id: int
    number: int
    arrived: DataFrame
    emitted: DataFrame
    _newest_before: int

    def had_passed(self, time_col: Column | str, by: timedelta) -> Column:
        """Return whether an earlier batch had an event time at least ``by`` after ``time_col``."""
        return _to_microseconds(time_col) <= self._newest_before - by // _MICROSECOND


def with_watermark(df: DataFrame, time_col: str, delay: timedelta) -> DataFrame:
    """Derive ``EVENT_TIME`` from a wall-clock timestamp and set a watermark of ``delay`` on it."""
    event_time_df = df.withColumn(
        EVENT_TIME, timestamp_micros(_to_microseconds(time_col))
    )
    return event_time_df.withWatermark(
        EVENT_TIME, f"{delay // _MICROSECOND} microseconds"
    )


def run_stateful_stream(
    stream: Stream,
    input_df: DataFrame,
    time_col: str,
    stateful_df: DataFrame,
    process_batch: Callable[[MicroBatch], object],
) -> None:
    """Process each micro-batch of a stateful query on ``input_df``, resuming from a checkpoint."""
    progress_dir = stream.location("progress")
    combined_df = input_df.withColumn("is_input", lit(True)).unionByName(
        stateful_df.withColumn("is_input", lit(False)), allowMissingColumns=True
    )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = (
            (progress_dir / f"{batch_id - 1}.json").read_json()
            if batch_id
            else _INITIAL_STATE
        )
        with cached(batch_df):
            incoming_df = batch_df.filter("is_input").select(input_df.columns)
            output_df = batch_df.filter("NOT is_input").select(stateful_df.columns)
            (max_event_time,) = incoming_df.agg(
                F.max(_to_microseconds(time_col))
            ).first()
            process_batch(
                MicroBatch(
                    batch_id,
                    state["batches"] + 1,
                    incoming_df,
                    output_df,
                    state["newest"],
                )
            )
        if max_event_time is not None:
            state = {
                "batches": state["batches"] + 1,
                "newest": max(state["newest"], max_event_time),
            }
        if not (progress_file := progress_dir / f"{batch_id}.json").exists():
            progress_file.create_json(state)

    stream.run(combined_df, handle_batch)


def _to_microseconds(time_col: Column | str) -> Column:
    # Count from year 0: the watermark starts at zero and must not depend on the session time zone.
    elapsed = as_column(time_col) - expr("TIMESTAMP_NTZ '0000-01-01 00:00:00'")
    return (elapsed.cast("decimal(20, 6)") * 1_000_000).cast("bigint")
