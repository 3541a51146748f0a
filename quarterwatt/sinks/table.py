"""Versioned tables with atomic commits, so an interrupted job never exposes a partial write.

Spark cannot overwrite files that it is reading, and its own appends and overwrites are not atomic.
Each write therefore goes to a new directory, partitioned by period, and is committed by one log
entry listing the table's current directories. Files are immutable, so a DataFrame read earlier
stays valid until a long-running writer vacuums its own old writes. Concurrent writers are not
supported.
"""

import math
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from quarterwatt.sinks.files import CommitLog, Location

_PERIOD_COL = "period"
_DEFAULT_PERIOD = "all"
_EMPTY_STATE = {"version": 0, "folders": {}, "notes": {}}
# Number of previous versions that stay readable when a writer vacuums its old writes.
RETAINED_VERSIONS = 4
# Parquet's page index lets a filter on the sort columns skip all but a few pages of this size.
SORTED_PAGE_ROWS = 512
# Temporary period column that ``Table.in_ranges`` adds for range partitioning.
RANGED_PERIOD_COL = "ranged_period"
ROWS_PER_RANGE = 400_000


@dataclass(frozen=True, eq=False)
class Table:
    """A versioned table backed by a commit log.

    Writes accept commit metadata, such as input offsets, as keyword ``notes``. These are committed
    atomically with the rows, so a restarted job can rely on them.

    Attributes:
        location: the table's root directory.
        period: string expression for a row's partition, the unit of overwriting and pruning.
        file_format: the format of a new table. It is logged, so readers need not specify it.
        rebalance: whether to shuffle rows to reduce the number of files per partition.
        sorted_by: columns used to range-partition and sort each write into files with small pages.
        runs_of: columns by which each task sorts the rows of a period, without a shuffle.
        options: format-specific writer options.
    """

    location: Location
    period: Column | None = None
    file_format: str = "parquet"
    rebalance: bool = True
    sorted_by: Sequence[str] = ()
    runs_of: Sequence[str] = ()
    options: Mapping[str, Any] = field(default_factory=dict)
    _own_files: dict[str, Location] = field(
        default_factory=dict, init=False, repr=False
    )

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return len(self._journal)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version > 0

    def note(self, key: str, default: Any = None) -> Any:
        """Return the latest commit metadata value for ``key``."""
        return self._state()["notes"].get(key, default)

    def folders(self) -> dict[str, list[str]]:
        """Return a mapping from each stored period to its data directories."""
        return self._state()["folders"]

    def changed_since(self, version: int) -> set[str]:
        """Return the periods containing rows written after ``version``."""
        return {
            p
            for p, dirs in self.folders().items()
            if _parse_version(dirs[-1]) > version
        }

    def superseded(self) -> list[str]:
        """List the paths of earlier writes no longer referenced, for a retention job to delete."""
        state = self._state()
        referenced = _get_referenced_writes(state)
        return [
            (self.location / name).path
            for name in self.location.names("[0-9]*")
            if name not in referenced and _parse_version(name) <= state["version"]
        ]

    def free_own_writes(self) -> None:
        """Vacuum expired data directories and commit log entries written by this instance."""
        oldest_retained = self.version - RETAINED_VERSIONS
        if oldest_retained > 0:
            referenced = _get_referenced_writes(self._journal.entry(oldest_retained))
            for name in list(self._own_files):
                if _parse_version(name) < oldest_retained and name not in referenced:
                    self._own_files.pop(name).remove_own()

    def periods_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct periods in ``rows``; their number is bounded by the date range."""
        if self.period is None:
            return {_DEFAULT_PERIOD}
        return {row[0] for row in rows.select(self.period).distinct().collect()}

    def in_ranges(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Range-partition rows by period and keys, targeting ``ROWS_PER_RANGE`` rows per partition.

        As long as the rows keep ``RANGED_PERIOD_COL``, they can be grouped by it and the keys, or
        written, without another shuffle.
        """
        num_partitions = max(math.ceil(rows.count() / ROWS_PER_RANGE), 1)
        df = rows.withColumn(RANGED_PERIOD_COL, self.period)
        return df.repartitionByRange(num_partitions, RANGED_PERIOD_COL, *keys)

    def read(
        self, periods: Collection[str] | None = None, after_version: int = 0
    ) -> DataFrame:
        """Read the current rows, optionally limited to given periods or writes after a version."""
        state = self._state()
        if not state["version"]:
            raise FileNotFoundError(f"no table has been stored at {self.location.path}")
        data_dirs = [
            data_dir
            for period, dirs in state["folders"].items()
            if periods is None or period in periods or period == _DEFAULT_PERIOD
            for data_dir in dirs
            if _parse_version(data_dir) > after_version
        ]
        return self._load(state, data_dirs)

    def overwrite(self, rows: DataFrame, **notes: Any) -> "Table":
        """Overwrite the entire table with ``rows``."""
        return self._write(rows, self.folders(), notes)

    def append(self, rows: DataFrame, **notes: Any) -> "Table":
        """Append rows to the table."""
        return self._write(rows, (), notes)

    def append_unseen(
        self, rows: DataFrame, keys: Sequence[str], **notes: Any
    ) -> "Table":
        """Append only rows whose keys are not yet in the table, making the call idempotent."""
        if self.exists():
            rows = rows.join(self.read(), list(keys), "left_anti").select(rows.columns)
        return self.append(rows, **notes)

    def replace_periods(
        self, rows: DataFrame, periods: Collection[str], **notes: Any
    ) -> "Table":
        """Overwrite the given period partitions with ``rows``, leaving the others unchanged."""
        return self._write(rows, periods, notes)

    def replace_groups(
        self, rows: DataFrame, groups: DataFrame, **notes: Any
    ) -> set[str]:
        """Replace the stored rows that match a row of ``groups`` with ``rows``.

        ``groups`` must have the columns that the period derives from. Returns the periods written.
        """
        if not self.exists():
            return set(self.append(rows, **notes).folders())
        periods = self.periods_of(groups)
        unmatched_df = self.read(periods).join(
            groups.distinct(), groups.columns, "left_anti"
        )
        self.replace_periods(rows.unionByName(unmatched_df), periods, **notes)
        return periods

    def rewrite(
        self, data_dirs: Collection[str], merge: Callable[[DataFrame], DataFrame]
    ) -> "Table":
        """Replace ``data_dirs`` with the result of applying ``merge`` to their rows."""
        return self._write(merge(self._load(self._state(), data_dirs)), data_dirs, {})

    def restore(self, version: int) -> "Table":
        """Restore the rows and commit metadata of an earlier version without copying data."""
        if version != (current := self.version):
            self._journal.add(
                self._journal.entry(version) | {"version": current + 1}, current + 1
            )
        return self

    @property
    def _journal(self) -> CommitLog:
        return CommitLog(self.location / "_journal")

    def _state(self) -> dict[str, Any]:
        return self._journal.last() or _EMPTY_STATE

    def _load(self, state: dict[str, Any], data_dirs: Collection[str]) -> DataFrame:
        paths = [(self.location / data_dir).path for data_dir in data_dirs]
        schema = StructType.fromJson(state["schema"])
        return self.location.spark.read.load(
            paths, state.get("format", self.file_format), schema
        )

    def _write(
        self, rows: DataFrame, replaced: Collection[str], notes: Mapping[str, Any]
    ) -> "Table":
        """Write rows and commit a version that drops the ``replaced`` periods or directories."""
        state = self._state()
        version = state["version"] + 1
        file_format = state.get("format", self.file_format)
        dirs_by_period = {
            period: retained_dirs
            for period, dirs in state["folders"].items()
            if period not in replaced
            and (retained_dirs := [d for d in dirs if d not in replaced])
        }
        write_dir = f"{version:08d}-{uuid.uuid4().hex[:12]}"
        written_dirs = self._write_files(rows, write_dir, file_format)
        for period, data_dir in written_dirs.items():
            dirs_by_period[period] = [*dirs_by_period.get(period, []), data_dir]
        entry = {
            "version": version,
            "format": file_format,
            "schema": rows.drop(RANGED_PERIOD_COL).schema.jsonValue(),
            "folders": dirs_by_period,
            "notes": {**state["notes"], **notes},
        }
        self._own_files[f"{version}-entry"] = self._journal.add(entry, version)
        self._own_files[write_dir] = self.location / write_dir
        return self

    def _write_files(
        self, rows: DataFrame, write_dir: str, file_format: str
    ) -> dict[str, str]:
        target = self.location / write_dir
        options = (
            {"parquet.page.row.count.limit": SORTED_PAGE_ROWS} if self.sorted_by else {}
        )
        options |= self.options
        if self.period is None:
            output_df = rows.orderBy(*self.sorted_by) if self.sorted_by else rows
            output_df.write.save(target.path, file_format, **options)
            return {_DEFAULT_PERIOD: write_dir}
        df = rows.withColumn(_PERIOD_COL, self.period)
        if RANGED_PERIOD_COL in rows.columns:
            df = df.drop(RANGED_PERIOD_COL).sortWithinPartitions(
                _PERIOD_COL, *self.sorted_by
            )
        elif self.sorted_by:
            df = df.orderBy(_PERIOD_COL, *self.sorted_by)
        elif self.rebalance:
            # Coalesce small partitions into few files and split large ones across tasks.
            df = df.hint("rebalance", _PERIOD_COL)
        if self.runs_of:
            df = df.sortWithinPartitions(_PERIOD_COL, *self.runs_of)
        df.write.partitionBy(_PERIOD_COL).save(target.path, file_format, **options)
        return {
            unquote(name.removeprefix(f"{_PERIOD_COL}=")): f"{write_dir}/{name}"
            for name in target.names(f"{_PERIOD_COL}=*")
        }


def _get_referenced_writes(state: dict[str, Any]) -> set[str]:
    return {
        data_dir.split("/")[0]
        for dirs in state["folders"].values()
        for data_dir in dirs
    }


def _parse_version(name: str) -> int:
    return int(name.split("-")[0])
