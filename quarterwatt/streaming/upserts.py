"""Shared streaming utilities: file sources and the tables that micro-batches are upserted into.

An upsert keeps the highest version of each key, so it is order-independent and idempotent.
A micro-batch that Spark replays after a restart therefore causes no data loss or duplicates.
Results are recomputed only for the zones and days affected by a batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from quarterwatt.sinks.files import Location
from quarterwatt.sinks.keyed import KeyedTable
from quarterwatt.sinks.table import Table
from quarterwatt.workspace import Workspace


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    Attributes:
        files_per_batch: maximum files per input in one micro-batch; defaults to all new files.
        interval: processing-time trigger interval, such as '1 minute'. By default the stream
            processes all available files and then stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class Stream:
    """A stream's sources, tables and checkpoint, under 'streams/NAME' in a workspace."""

    workspace: Workspace
    name: str
    pace: Pace = AVAILABLE_NOW

    @property
    def checkpoint(self) -> Location:
        """The checkpoint location, where Spark stores the stream's offsets and state."""
        return self.location("checkpoint")

    def location(self, name: str) -> Location:
        """Return the location of one of the stream's subdirectories."""
        return self.workspace.location(f"streams/{self.name}/{name}")

    def source(self, name: str) -> DataFrame:
        """Read a landing zone input as a streaming DataFrame."""
        return self.workspace.landing.stream(name, self.pace.files_per_batch)

    def table(
        self, name: str, by: str | None = None, grain: str | None = None
    ) -> Table:
        """Return a table under the stream's directory."""
        return self.workspace.table(f"streams/{self.name}/{name}", by, grain)

    def keyed(
        self,
        name: str,
        by: str | None,
        keys: Sequence[str],
        *version_cols: str,
        sorted_by=None,
    ) -> KeyedTable:
        """Return a stream table that keeps the latest row per key, sorted by key by default."""
        return KeyedTable(
            replace(self.table(name, by), sorted_by=sorted_by or keys),
            keys,
            version_cols,
        )

    def follow[T: (Table, KeyedTable)](
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], object],
        target_table: T,
    ) -> T:
        """Process each micro-batch, resuming from the checkpoint, and return ``target_table``."""
        self.run(stream_df, lambda batch_df, _: process_batch(batch_df))
        if not target_table.exists():
            process_batch(self.workspace.spark.createDataFrame([], stream_df.schema))
        return target_table

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID, using the configured trigger."""
        interval = self.pace.interval
        query = (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self.checkpoint.path)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )
        query.awaitTermination()
