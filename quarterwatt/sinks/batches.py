"""Append-only tables for unbounded streams, with write cost independent of table size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quarterwatt.sinks.files import Location


@dataclass(frozen=True)
class MicroBatchTable:
    """A Parquet table with the given ``schema`` and one directory per micro-batch."""

    location: Location
    schema: str

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently: replaying a committed batch is a no-op."""
        batch_dir = self.location / f"{batch_id:010d}"
        commit_marker = batch_dir / "_finished.json"
        if not commit_marker.exists():
            rows.hint("rebalance").write.mode("overwrite").parquet(batch_dir.path)
            commit_marker.create_json(batch_id)

    def read(self) -> DataFrame:
        """Read the rows of all micro-batches."""
        paths = [self.location.path] if self.location.exists() else []
        reader = self.location.spark.read.option("recursiveFileLookup", "true")
        return reader.load(paths, "parquet", self.schema)
