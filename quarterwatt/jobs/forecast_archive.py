"""Archive of published forecasts, parsed once and partitioned by delivery period."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quarterwatt.functions.slots import day_of
from quarterwatt.markets import ZONE_SLOT_KEYS
from quarterwatt.sinks.keyed import KeyedTable
from quarterwatt.workspace import Workspace

_FEED = "forecast_feed"


class ForecastArchive:
    """One series of the forecast feed, stored so that reports read only unprocessed partitions.

    Args:
        name: prefix for the archive's table names.
        parse: converts raw feed rows to the series' records, keyed by zone and slot.
        version: the columns that order the versions of a slot's record.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        parse: Callable[[DataFrame], DataFrame],
        *version: str,
    ):
        self._landing = workspace.landing
        self._parse = parse
        self._table = workspace.table(f"processed/{name}_published", by="slot_ts")
        self._records = KeyedTable(self._table, ZONE_SLOT_KEYS, version)
        self._last_slots = workspace.table(f"processed/{name}_published_last_slots")
        self._seen_files = workspace.table(f"raw/{name}_published_files")

    def take_in(self) -> "ForecastArchive":
        """Ingest the files that were added or modified since the last run.

        Files are marked as processed last and reprocessing is idempotent, so interruption is safe.
        """
        landed_files = self._landing.files(_FEED)
        is_first_run = not self._seen_files.exists()
        new_files = (
            landed_files
            if is_first_run
            else landed_files.subtract(self._seen_files.read())
        )
        (min_modified,) = new_files.agg(F.min("modified")).first()
        if is_first_run or min_modified is not None:
            upserted = self._records.upsert(
                self._parse(self._landing.read_since(_FEED, min_modified or 0))
            )
            by_period = upserted.groupBy("zone_id", self._table.period)
            last_slots = by_period.agg(F.max("slot_ts").alias("slot_ts")).select(
                *ZONE_SLOT_KEYS
            )
            self._last_slots.append(last_slots)
            self._seen_files.append(new_files)
        return self

    def after(self, watermarks: DataFrame) -> DataFrame:
        """Return the records after each zone's ``last_day``, or all records for zones without one."""

        def filter_after_watermark(df: DataFrame) -> DataFrame:
            is_after_watermark = col("last_day").isNull() | (day_of() > col("last_day"))
            return (
                df.join(watermarks, "zone_id", "left")
                .filter(is_after_watermark)
                .select(df.columns)
            )

        return filter_after_watermark(
            self._table.read(
                self._table.periods_of(filter_after_watermark(self._last_slots.read()))
            )
        )
