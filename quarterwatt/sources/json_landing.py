"""Read the three feeds directly from raw JSON files.

Each feed has a directory named after it, with one response per '.json' file. Responses do not
include their request parameters, so these are stored in the file path as URL-encoded ``key=value``
pairs, separated by '&' or split across subdirectories:

    market_feed/market=dam/zone_id=1&response_id=7&start_date=22-04-2023&fetched_at=2023-04-21.json
    site_feed/run_id=3/site_id=12&response_id=9&fetched_at=2023-04-21T06%3A00.json
    forecast_feed/any-name.json

Filters on path fields or on the modification time prune files without opening them.

Site and forecast files use Spark's JSON source, which stops after a file's first JSON value.
Exchange response bodies must be stored verbatim and are rejected if they have trailing content,
so they are read as text, and ``market_feed.unpack`` applies their schema.

Spark's file sources keep the full file index on the driver. To avoid that, ``listing`` and
``opened`` list and read files on the executors whenever Arrow can access the file system.
"""

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    explode,
    from_json,
    get,
    inline,
    lit,
    regexp_extract_all,
    replace,
    substring_index,
    transform,
    try_url_decode,
    unix_millis,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from quarterwatt.sinks.files import Location
from quarterwatt.sources import walking
from quarterwatt.sources.landing import SCHEMAS, LandingZone

MARKET_FEED, SITE_FEED, FORECAST_FEED = FEEDS = (
    "market_feed",
    "site_feed",
    "forecast_feed",
)
# Columns parsed from the file path, per feed.
PATH_FIELDS = {
    MARKET_FEED: ("response_id", "zone_id", "market", "fetched_at", "start_date"),
    SITE_FEED: ("response_id", "run_id", "site_id", "fetched_at"),
    FORECAST_FEED: (),
}

# Maximum number of file names to broadcast; larger listings use a shuffle join.
MAX_BROADCAST_FILES = 200_000

_CORRUPT_RECORD_COL = "corrupt_record"
_FILE_LISTING_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}
_JSON_READ_OPTIONS = {
    "multiLine": "true",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SITE_BLOCKS = ("data_1h", "data_xmin")


@dataclass(frozen=True)
class JsonLanding(LandingZone):
    """A landing zone that reads feeds from ``json_folder`` and all other inputs from Parquet."""

    _: KW_ONLY
    json_folder: str

    def location(self, name: str) -> Location:
        """Return the location of an input's file or directory."""
        if name not in FEEDS:
            return super().location(name)
        return Location(self.spark, self.json_folder) / name

    def scan(self, name: str) -> DataFrame:
        """Read a feed's non-empty files, returning their content and the ``listing`` columns.

        Here ``file_fault`` can also be 'malformed' for JSON that does not match the schema, or
        'bad_record' for forecasts with a missing ID, zone or market.
        """
        return self._scan(name, self.spark.read, self._paths(name))

    def opened(self, name: str, listing_df: DataFrame) -> DataFrame:
        """Read a subset of ``listing`` as ``scan`` would, skipping files whose size has changed."""
        arrow_location = self._for_tasks(name)
        if not arrow_location:
            file_count, min_modified = listing_df.agg(
                count("*"), F.min("modified")
            ).first()
            lookup_df = (
                broadcast(listing_df)
                if file_count <= MAX_BROADCAST_FILES
                else listing_df
            )
            recent_df = self.scan(name).filter(col("modified") >= lit(min_modified))
            return recent_df.join(lookup_df, ["file_name", "file_bytes"], "left_semi")
        files_df = walking.with_file_content(
            listing_df, *arrow_location, decoded=name != MARKET_FEED
        )
        if name != MARKET_FEED:
            # Match Spark's JSON source: each element of a top-level array is a separate record.
            text = col("content").cast("string")
            elements = when(text.rlike(r"^\s*\["), from_json(text, "array<string>"))
            values = coalesce(elements, array(text))
            parsed = transform(
                values, lambda x: from_json(x, _json_schema(name), _JSON_READ_OPTIONS)
            )
            files_df = files_df.select(
                *walking.FILE_COLUMNS, explode(parsed).alias("value")
            )
            files_df = files_df.filter("value IS NOT NULL").select(
                *walking.FILE_COLUMNS, "value.*"
            )
        return _with_file_metadata(files_df, name, walking.FILE_COLUMNS)

    def listing(self, name: str) -> DataFrame:
        """List all of a feed's files and their path fields without reading their content.

        Also includes ``file_name`` (relative to the feed directory), ``file_bytes``, ``modified``
        and ``file_fault``, which is 'bad_name' if a path field is missing or invalid.
        """
        if arrow_location := self._for_tasks(name):
            return _with_path_fields(
                walking.list_files(self.spark, *arrow_location, ".json"), name
            )
        files_df = self.spark.read.load(
            self._paths(name),
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            **_FILE_LISTING_OPTIONS,
        )
        # Scans skip zero-byte files, but Spark's file index includes them.
        indexed_paths = pa.table({"path": pa.array(files_df.inputFiles(), pa.string())})
        names_df = self.spark.createDataFrame(indexed_paths).select(
            _relative_file_name(name, col("path"))
        )
        metadata_df = names_df.join(
            files_df.select(*_metadata_columns(name)), "file_name", "left"
        )
        return _with_path_fields(metadata_df.fillna({"file_bytes": 0}), name)

    def files(self, name: str) -> DataFrame:
        """List an input's file metadata: ``path``, ``length`` and ``modified`` (epoch ms)."""
        if name not in FEEDS:
            return super().files(name)
        listing_df = self.listing(name)
        return listing_df.selectExpr(
            "file_name AS path", "file_bytes AS length", "modified"
        )

    def read_since(self, name: str, min_modified_ms: int) -> DataFrame:
        """Read files modified at or after ``min_modified_ms``, without opening older ones."""
        if name not in FEEDS:
            return super().read_since(name, min_modified_ms)
        return _to_feed_rows(
            self.scan(name).filter(col("modified") >= min_modified_ms), name
        )

    def _read(self, name: str) -> DataFrame:
        return (
            _to_feed_rows(self.scan(name), name)
            if name in FEEDS
            else super()._read(name)
        )

    def _stream(self, name: str, reader: DataStreamReader) -> DataFrame:
        if name not in FEEDS:
            return super()._stream(name, reader)
        return _to_feed_rows(self._scan(name, reader, self.location(name).path), name)

    def _for_tasks(self, name: str) -> tuple[FileSystem, str] | None:
        try:
            return self.location(name).for_tasks()
        except (pa.ArrowException, OSError):
            return None

    def _paths(self, name: str) -> list[str]:
        return [self.location(name).path] if self.location(name).exists() else []

    def _scan(
        self,
        name: str,
        reader: DataFrameReader | DataStreamReader,
        paths: str | list[str],
    ) -> DataFrame:
        if name == MARKET_FEED:
            files_df = reader.load(
                paths, "binaryFile", _BINARY_FILE_SCHEMA, **_FILE_LISTING_OPTIONS
            )
        else:
            files_df = reader.load(
                paths,
                "json",
                _json_schema(name),
                **_FILE_LISTING_OPTIONS,
                **_JSON_READ_OPTIONS,
            )
        return _with_file_metadata(files_df, name, _metadata_columns(name))


def _json_types(name: str) -> dict[str, str]:
    schema = StructType.fromDDL(SCHEMAS[name])
    if name == SITE_FEED:
        return {block: schema[block].dataType.simpleString() for block in _SITE_BLOCKS}
    return {"data": f"array<{schema.simpleString()}>"}


def _json_schema(name: str) -> str:
    return ", ".join(
        map(" ".join, [*_json_types(name).items(), (_CORRUPT_RECORD_COL, "string")])
    )


def _with_file_metadata(
    files_df: DataFrame, name: str, metadata_cols: Sequence[Column | str]
) -> DataFrame:
    """Select each file's content and metadata, and add its path fields and ``file_fault``."""
    if name == MARKET_FEED:
        content, error_reason = {"body": col("content").cast("string")}, lit(None)
    else:
        is_parsed = col(_CORRUPT_RECORD_COL).isNull()
        content = {column: when(is_parsed, col(column)) for column in _json_types(name)}
        error_reason = when(~is_parsed, "malformed")
    if name == FORECAST_FEED:
        error_reason = error_reason.when(exists("data", _has_null_keys), "bad_record")
    content_cols = (column.alias(alias) for alias, column in content.items())
    df = _with_path_fields(
        files_df.select(*metadata_cols, *content_cols, error_reason.alias("fault")),
        name,
    )
    return df.withColumn("file_fault", coalesce("file_fault", "fault")).drop("fault")


def _to_feed_rows(scanned_df: DataFrame, name: str) -> DataFrame:
    """Convert scanned files to rows that match the feed's Parquet schema."""
    if name == FORECAST_FEED:
        return scanned_df.select(inline(when(col("file_fault").isNull(), col("data"))))
    return scanned_df.dropna(subset=PATH_FIELDS[name]).select(
        StructType.fromDDL(SCHEMAS[name]).names
    )


def _metadata_columns(name: str) -> list[Column]:
    return [
        _relative_file_name(name, col("_metadata.file_path")),
        col("_metadata.file_size").alias("file_bytes"),
        unix_millis("_metadata.file_modification_time").alias("modified"),
    ]


def _relative_file_name(name: str, uri: Column) -> Column:
    relative_path = substring_index(uri, f"/{name}/", -1)
    return url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name")


def _with_path_fields(files_df: DataFrame, name: str) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[name])
    is_invalid = lit(False)
    for field in PATH_FIELDS[name]:
        pattern = lit(rf"(?:^|[/&]){field}=(.*?)(?=[/&]|\.json$)")
        raw_value = try_url_decode(get(regexp_extract_all("file_name", pattern), 0))
        files_df = files_df.withColumn(
            field, raw_value.try_cast(schema[field].dataType)
        )
        is_invalid |= col(field).isNull()
    return files_df.withColumn("file_fault", when(is_invalid, "bad_name"))


def _has_null_keys(record: Column) -> Column:
    return (
        record["record_id"].isNull()
        | record["zone_id"].isNull()
        | record["market"].isNull()
    )
