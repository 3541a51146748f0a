"""Read the landing zone, which has one Parquet file or directory, NAME.parquet, per input."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis
from pyspark.sql.streaming import DataStreamReader

from quarterwatt.sinks.files import Location

HOURLY_FIELDS = (
    "temperature",
    "felttemperature",
    "relativehumidity",
    "precipitation",
    "windspeed",
    "winddirection",
)
QUARTER_HOURLY_FIELDS = ("ghi_instant",)


def _parallel_arrays_schema(field_names: tuple[str, ...]) -> str:
    return f"struct<time array<string>, {', '.join(f'{name} array<double>' for name in field_names)}>"


# weather_history and holidays are omitted: their columns depend on the site catalog and the sheet.
SCHEMAS = {
    "market_history": (
        "row_id bigint, zone_id bigint, market string, slot_ts timestamp_ntz,"
        " mcp double, clearedvolume double, pb double, sb double"
    ),
    "market_feed": (
        "response_id bigint, zone_id bigint, market string, fetched_at timestamp_ntz,"
        " start_date string, body string"
    ),
    "site_feed": (
        "response_id bigint, run_id bigint, site_id bigint, fetched_at timestamp_ntz,"
        f" data_1h {_parallel_arrays_schema(HOURLY_FIELDS)},"
        f" data_xmin {_parallel_arrays_schema(QUARTER_HOURLY_FIELDS)}"
    ),
    "forecast_feed": (
        "record_id bigint, zone_id bigint, market string, delivery_date string,"
        " time_block string, price double, label string, revision int"
    ),
    "model_scores": (
        "score_id bigint, zone_id bigint, market string, slot_ts timestamp_ntz,"
        " raw_point double, raw_lower double, raw_upper double"
    ),
    "report_log": "zone_id bigint, report string, report_date string",
    "sites": (
        "site_id bigint, kind string, site_name string, lat double, lon double, altitude int,"
        " required_features array<string>"
    ),
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
}
# This input is optional, as is its price_cap column.
INTERVALS_SCHEMA = (
    "kind string, period_name string, start_ts timestamp_ntz, end_ts timestamp_ntz,"
    " price_cap double"
)


def deduplicate_responses(feed_df: DataFrame) -> DataFrame:
    """Deduplicate a feed by ``response_id``; each task drops its duplicates before the shuffle."""
    return feed_df.dropDuplicates(["response_id"])


@dataclass(frozen=True)
class LandingZone:
    """Read-only access to the directory where feeds and historical data are delivered.

    If ``fetched_by`` is set, ``read`` excludes responses fetched after that time.
    """

    spark: SparkSession
    folder: str
    fetched_by: datetime | None = None

    def location(self, name: str) -> Location:
        """Return the location of an input's file or directory."""
        return Location(self.spark, self.folder) / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an input as a batch DataFrame."""
        df = self._read(name)
        if self.fetched_by and "fetched_at" in df.columns:
            return df.filter(f"fetched_at <= TIMESTAMP_NTZ '{self.fetched_by}'")
        return df

    def files(self, name: str) -> DataFrame:
        """List an input's file metadata: ``path``, ``length`` and ``modified`` (epoch ms)."""
        path = self.location(name).path
        listing_df = self.spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        return listing_df.select(
            "path", "length", unix_millis("modificationTime").alias("modified")
        )

    def read_since(self, name: str, min_modified_ms: int) -> DataFrame:
        """Read files modified at or after ``min_modified_ms``, without opening older ones."""
        cutoff_ts = timestamp_millis(lit(min_modified_ms))
        return self.read(name).filter(
            col("_metadata.file_modification_time") >= cutoff_ts
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input as a file stream."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._stream(name, reader)

    def _read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self.location(name).path)

    def _stream(self, name: str, reader: DataStreamReader) -> DataFrame:
        # The file stream source accepts a single file only if its path is a glob pattern.
        return reader.schema(SCHEMAS[name]).parquet(f"{self.folder}/{{{name}.parquet}}")
