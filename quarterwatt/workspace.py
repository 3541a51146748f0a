"""The directory layout that jobs use to share data."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, lpad, year

from quarterwatt.functions.slots import day_of
from quarterwatt.sinks.files import Location, create_scratch_dir
from quarterwatt.sinks.table import Table
from quarterwatt.sources.json_landing import JsonLanding
from quarterwatt.sources.landing import LandingZone

GRAINS = ("month", "day")


def format_period(time_col: Column | str, grain: str) -> Column:
    """Format a timestamp or date as yyyyMM or yyyyMMdd, so the strings sort chronologically."""
    day = day_of(time_col)
    month = year(day) * 100 + F.month(day)
    period, width = (
        (month, 6) if grain == "month" else (month * 100 + dayofmonth(day), 8)
    )
    return lpad(period.cast("string"), width, "0")


@dataclass(frozen=True)
class Workspace:
    """A base directory with one subdirectory per pipeline stage.

    ``raw`` stores ingested responses and ``quarantine`` stores rejected records with the reason.
    ``processed`` holds the price and site tables; ``features``, ``models``, ``forecasts`` and
    ``reports`` hold those stages' outputs. ``outbox`` holds sheets and documents for external
    consumers, ``runs`` the results of daily cycles and ``streams`` the streaming tables.

    Attributes:
        base: the base directory, on a file system shared by all executors.
        landing_folder: the landing zone directory; defaults to ``landing`` under the base.
        grain: the partition granularity of slot tables, 'month' or 'day'. Choose 'day' if a monthly
            partition is too large to rewrite for one correction. Do not change it for the life of
            the workspace.
        sites_as_known: whether models read the point-in-time site table instead of the current
            site values. That table excludes revisions that arrived after a forecast was due.
        json_feeds: a directory of JSON files from which all jobs read the three feeds.
        fetched_by: a cutoff time; batch jobs read only responses fetched at or before it.
    """

    spark: SparkSession
    base: str
    landing_folder: str | None = None
    grain: str = "month"
    sites_as_known: bool = False
    json_feeds: str | None = None
    fetched_by: datetime | None = None

    def __post_init__(self):
        if self.grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, not {self.grain!r}")

    @classmethod
    def scratch(cls, spark: SparkSession, landing_folder: str) -> "Workspace":
        """Create an empty temporary workspace for a landing zone. It lasts until Spark exits."""
        return cls(spark, create_scratch_dir(spark).path, landing_folder)

    @property
    def landing(self) -> LandingZone:
        """The landing zone that inputs are read from."""
        landing_dir = self.landing_folder or self.location("landing").path
        if self.json_feeds:
            return JsonLanding(
                self.spark, landing_dir, self.fetched_by, json_folder=self.json_feeds
            )
        return LandingZone(self.spark, landing_dir, self.fetched_by)

    def location(self, name: str) -> Location:
        """Return the location of a file or directory under the base, such as 'models/dam'."""
        return Location(self.spark, self.base) / name

    def table(
        self, name: str, by: str | None = None, grain: str | None = None
    ) -> Table:
        """Return a table under the base, partitioned by period of time column ``by`` if given."""
        return Table(
            self.location(name), format_period(by, grain or self.grain) if by else None
        )
