"""Deduplicate an unbounded stream of exchange responses, forwarding each response once."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    sort_array,
)

from quarterwatt.session import run_in_parallel
from quarterwatt.sinks.batches import MicroBatchTable
from quarterwatt.sources.landing import SCHEMAS
from quarterwatt.streaming.upserts import AVAILABLE_NOW, Pace, Stream
from quarterwatt.streaming.watermarks import (
    EVENT_TIME,
    MicroBatch,
    run_stateful_stream,
    with_watermark,
)
from quarterwatt.workspace import Workspace

LATE_THRESHOLD = timedelta(hours=6)


@dataclass(frozen=True)
class ResponseBatches:
    """Tables of full ``forwarded`` and ``late`` responses, plus delivery counts per batch."""

    forwarded: MicroBatchTable
    late: MicroBatchTable
    deliveries: MicroBatchTable

    def read(self) -> DataFrame:
        """Return each response's ``deliveries``, ``batches``, and forwarded and late row counts."""
        metadata_cols = [
            "zone_id",
            "market",
            "fetched_at",
            "bigint(length(body)) AS body_length",
        ]
        forwarded_df, late_df = (
            table.read().selectExpr(
                "response_id", *metadata_cols, f"{table is self.late} AS is_late"
            )
            for table in (self.forwarded, self.late)
        )
        outcomes = forwarded_df.union(late_df).groupBy(*forwarded_df.columns[:-1])
        outcomes = outcomes.agg(
            count_if(~col("is_late")).alias("forwarded"),
            count_if("is_late").alias("set_aside"),
        )
        delivery_counts = self.deliveries.read().groupBy("response_id")
        batch_numbers = flatten(
            collect_list(array_repeat("batch", col("copies").cast("int")))
        )
        delivery_counts = delivery_counts.agg(
            F.sum("copies").alias("deliveries"),
            sort_array(batch_numbers).alias("batches"),
        )
        return outcomes.join(delivery_counts, "response_id").select(
            *forwarded_df.columns[:-1],
            "deliveries",
            "batches",
            "forwarded",
            "set_aside",
        )


def forward_responses(
    workspace: Workspace,
    pace: Pace = AVAILABLE_NOW,
    late_after: timedelta = LATE_THRESHOLD,
) -> ResponseBatches:
    """Append the first delivery of each response to one table, and late deliveries to another.

    A delivery is late if an earlier batch contained one fetched at least ``late_after`` later.
    The state store holds only response IDs and evicts them after twice that interval, by which
    time any duplicate is already late. A late response may or may not have been forwarded before.
    """
    stream = Stream(workspace, "responses", pace)
    response_schema = SCHEMAS["market_feed"]
    tables = ResponseBatches(
        MicroBatchTable(stream.location("forwarded"), response_schema),
        MicroBatchTable(stream.location("late"), response_schema),
        MicroBatchTable(
            stream.location("deliveries"),
            "response_id bigint, batch int, copies bigint",
        ),
    )

    def process_batch(batch: MicroBatch) -> None:
        is_late = batch.had_passed("fetched_at", by=late_after)
        delivery_counts_df = batch.arrived.groupBy("response_id").agg(
            lit(batch.number).alias("batch"), count("*").alias("copies")
        )
        run_in_parallel(
            partial(tables.forwarded.append, batch.emitted.filter(~is_late), batch.id),
            partial(tables.late.append, batch.arrived.filter(is_late), batch.id),
            partial(tables.deliveries.append, delivery_counts_df, batch.id),
        )

    deliveries_df = stream.source("market_feed")
    watermarked_df = with_watermark(deliveries_df, "fetched_at", late_after)
    deduplicated_df = watermarked_df.dropDuplicatesWithinWatermark(
        ["response_id"]
    ).drop(EVENT_TIME)
    run_stateful_stream(
        stream, deliveries_df, "fetched_at", deduplicated_df, process_batch
    )
    return tables
