"""Streaming jobs for non-price model inputs: site forecasts and irregular readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from quarterwatt.functions.numbers import is_finite
from quarterwatt.functions.slots import slot_start
from quarterwatt.jobs.ingest_sites import SiteArchive
from quarterwatt.sinks.keyed import SLOT_DAY, KeyedTable
from quarterwatt.sinks.table import Table
from quarterwatt.streaming.upserts import AVAILABLE_NOW, Pace, Stream
from quarterwatt.workspace import Workspace

_SITE_READINGS_SCHEMA = "site_id bigint, feature string, slot_ts timestamp_ntz, run_id bigint, reading double"


def follow_site_feed(workspace: Workspace, pace: Pace = AVAILABLE_NOW) -> Table:
    """Maintain current site forecasts, cutting over whenever a batch is completed or revised."""
    stream = Stream(workspace, "site_feed", pace)
    # Partition by day so that a cutover rewrites little more than the slots it replaces.
    current_table = stream.table("current", by="slot_ts", grain="day")
    archive = SiteArchive(workspace, "streamed_site_responses")
    empty_df = workspace.spark.createDataFrame([], _SITE_READINGS_SCHEMA)

    def process_batch(responses_df: DataFrame) -> None:
        archive.add(responses_df)
        cutover = archive.cut_over(current_table)
        if cutover:
            updated_df = cutover.rows.select(empty_df.columns)
            periods = cutover.periods(current_table)
            current_table.replace_periods(
                updated_df, periods, raw_version=archive.responses.version
            )
            current_table.free_own_writes()
        elif not current_table.exists():
            current_table.overwrite(empty_df)

    return stream.follow(stream.source("site_feed"), process_batch, current_table)


def follow_ticks(workspace: Workspace, pace: Pace = AVAILABLE_NOW) -> KeyedTable:
    """Maintain the count and mean of deduplicated readings per series and 15-minute slot."""
    stream = Stream(workspace, "ticks", pace)
    slots_table = stream.keyed("slots", "slot_ts", ["event_type", "slot_ts"])
    dedup_keys = ["event_id", "event_type", "ts", "value"]
    ticks_table = stream.keyed(
        "ticks", "ts", dedup_keys, "slot_ts", sorted_by=slots_table.keys
    )

    def process_batch(batch_df: DataFrame) -> None:
        upserted = ticks_table.upsert(batch_df.withColumn("slot_ts", slot_start("ts")))
        with ticks_table.touched_by(upserted, "event_type", SLOT_DAY) as affected:
            grouped_by_slot = ticks_table.read(affected).groupBy(*slots_table.keys)
            agg_exprs = count("*").alias("readings"), avg("value").alias("mean_reading")
            slots_table.replace(grouped_by_slot.agg(*agg_exprs), affected)

    readings_df = stream.source("events").filter(
        col("ts").isNotNull() & is_finite("value")
    )
    return stream.follow(readings_df, process_batch, slots_table)
