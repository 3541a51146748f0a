"""Merge-on-read tables whose upsert cost scales with the size of the change, not of the table.

Upserts only append rows, and reads keep the highest version of each key. Once a period partition
has accumulated several writes, the latest ones are compacted; an older write is included only when
the newer ones add up to its size. Each row is therefore rewritten a logarithmic number of times.

Reading specific groups pushes simple predicates down to the scan. If the table is sorted by the
grouping columns, only the pages containing those groups are decoded, regardless of how many other
groups the partition holds.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, every, expr, lit, struct, when

from quarterwatt.functions.slots import day_of
from quarterwatt.operators.versions import get_latest_records
from quarterwatt.session import cached
from quarterwatt.sinks.table import RANGED_PERIOD_COL, Table

WRITES_PER_MERGE = 8
# Maximum number of group keys to broadcast; larger sets use a shuffle join, with the same result.
MAX_BROADCAST_GROUPS = 200_000
# Maximum number of groups to list in a filter; larger sets use a min/max range per column.
MAX_LISTED_GROUPS = 32
# Parquet predicate pushdown supports dates but not TIMESTAMP_NTZ, so tables sorted by slot also
# store each slot's date in this column for use in group keys.
SLOT_DAY = "slot_day"

_WRITTEN_IN = "written_in"
_IS_REMOVED = "is_removed"


@dataclass(frozen=True)
class Touched:
    """The groups affected by a batch, such as (zone, day) pairs, and their period partitions.

    Every group falls within one of the ``boxes``, which hold (min, max) bounds for each key
    component. A lower bound of None also matches nulls. ``whole_folders`` lists directories of the
    changed table that contain only rows of the affected groups.
    """

    group: Sequence[str]
    keys: DataFrame
    periods: Collection[str] | None
    boxes: Collection[tuple[tuple, ...]]
    whole_folders: Collection[str] = ()

    def among(
        self, rows: DataFrame, group_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Filter rows to the affected groups; pass ``group_by`` if the grouping columns differ."""
        group_by = group_by or self.group
        predicates = (
            reduce(and_, map(_is_within_bounds, group_by, bounds))
            for bounds in self.boxes
        )
        candidates_df = rows.filter(reduce(or_, predicates, lit(False)))
        return candidates_df.join(
            self.keys, _group_key(group_by) == col("touched"), "left_semi"
        )

    def throughout(self, prefix_len: int) -> "Touched":
        """Widen the groups to a key prefix, such as the zone, across all periods."""
        prefix_key = _group_key([f"touched.part_{n}" for n in range(prefix_len)]).alias(
            "touched"
        )
        prefix_bounds = {bounds[:prefix_len] for bounds in self.boxes}
        return Touched(
            self.group[:prefix_len], self.keys.select(prefix_key), None, prefix_bounds
        )


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per key. The ``keys`` columns must determine a row's period.

    Attributes:
        version: the columns that order rows with the same key. If empty, the most recently written
            row is current and deletes are also supported.
    """

    table: Table
    keys: Sequence[str]
    version: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.table.exists()

    def read(
        self, touched: Touched | None = None, group_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to the affected groups."""
        dirs_by_period = self.table.folders()
        periods = touched and touched.periods
        # Partitions whose only write is the batch itself need no filtering or deduplication.
        new_periods = {
            p
            for p, dirs in dirs_by_period.items()
            if touched and dirs[0] in touched.whole_folders
        }
        new_periods = {
            period for period in new_periods if len(dirs_by_period[period]) == 1
        }
        if new_periods and new_periods == set(periods):
            rows = self.table.read(new_periods)
        else:
            rows = self.table.read(
                set(periods) - new_periods if new_periods else periods
            )
            rows = touched.among(rows, group_by) if touched else rows
            if any(len(dirs) > 1 for dirs in dirs_by_period.values()):
                rows = self._current(rows)
            if new_periods:
                rows = rows.unionByName(self.table.read(new_periods))
        if not self.version:
            rows = rows.filter(~col(_IS_REMOVED))
        return rows.drop(_WRITTEN_IN, _IS_REMOVED, SLOT_DAY)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert rows and return them as written. Higher stored versions take precedence on read."""
        self._compact()
        previous_version = self.table.version
        sort_cols = self.table.sorted_by
        if (
            self.table.period is not None
            and sort_cols
            and set(sort_cols) <= set(self.keys)
        ):
            # Keys rarely repeat within a batch, so use one shuffle to both deduplicate and sort.
            rows = self.table.in_ranges(rows, sort_cols)
        return self._append(self._current(rows)).read(after_version=previous_version)

    @contextmanager
    def upserted(self, rows: DataFrame, *group_by: str) -> Iterator[Touched]:
        """Upsert rows and yield the affected groups (see ``touched_by``)."""
        with self.touched_by(self.upsert(rows), *group_by) as touched:
            dirs_by_period = self.table.folders()
            written_dirs = {
                dirs_by_period[p][-1] for p in touched.periods if p in dirs_by_period
            }
            yield replace(touched, whole_folders=written_dirs)

    @contextmanager
    def touched_by(self, rows: DataFrame, *group_by: str) -> Iterator[Touched]:
        """Yield the groups that ``rows`` belong to, keyed by the ``group_by`` SQL expressions."""
        keys = rows.select(
            _group_key(group_by).alias("touched"), self.table.period.alias("period")
        )
        with cached(keys.distinct()) as keys:
            counts = dict(keys.groupBy("period").count().collect())
            num_groups, keys = sum(counts.values()), keys.select("touched")
            join_keys = broadcast(keys) if num_groups <= MAX_BROADCAST_GROUPS else keys
            yield Touched(
                group_by,
                join_keys,
                list(counts),
                _compute_key_bounds(keys.select("touched.*"), num_groups),
            )

    def replace(
        self, rows: DataFrame, touched: Touched, group_by: Sequence[str] | None = None
    ) -> None:
        """Replace the affected groups with ``rows``, writing tombstones for deleted keys."""
        self._compact()
        changes = rows.withColumn(_IS_REMOVED, lit(False))
        if self.exists():
            key = struct(*self.keys).alias("key")
            deleted_keys = (
                self.read(touched, group_by).select(key).subtract(rows.select(key))
            )
            tombstones = deleted_keys.select("key.*", lit(True).alias(_IS_REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        with cached(rows):
            self._append(changes.withColumn(_WRITTEN_IN, lit(self.table.version + 1)))

    def _append(self, rows: DataFrame) -> Table:
        is_sorted_by_slot = "slot_ts" in self.table.sorted_by
        return self.table.append(
            rows.withColumn(SLOT_DAY, day_of()) if is_sorted_by_slot else rows
        )

    def _current(self, rows: DataFrame) -> DataFrame:
        keys = (
            [RANGED_PERIOD_COL, *self.keys]
            if RANGED_PERIOD_COL in rows.columns
            else self.keys
        )
        return get_latest_records(rows, keys, *(self.version or [_WRITTEN_IN]))

    def _compact(self) -> None:
        dirs_to_compact = []
        for dirs in self.table.folders().values():
            if len(dirs) >= WRITES_PER_MERGE:
                sizes = [(self.table.location / data_dir).size() for data_dir in dirs]
                eligible = (
                    size <= sum(sizes) - cumsum
                    for size, cumsum in zip(sizes, accumulate(sizes))
                )
                candidates = next(
                    (dirs[n:] for n, is_eligible in enumerate(eligible) if is_eligible),
                    [],
                )
                dirs_to_compact += (
                    candidates if len(candidates) >= WRITES_PER_MERGE // 2 else []
                )
        if dirs_to_compact:
            self.table.rewrite(dirs_to_compact, self._current).free_own_writes()


def _compute_key_bounds(keys: DataFrame, num_groups: int) -> list[tuple[tuple, ...]]:
    if num_groups <= MAX_LISTED_GROUPS:
        return [tuple(zip(key, key)) for key in keys.collect()]
    lower_bounds = (
        when(every(col(part).isNotNull()), F.min(part)) for part in keys.columns
    )
    bounds = keys.agg(struct(*lower_bounds), struct(*map(F.max, keys.columns))).first()
    return [tuple(zip(*bounds))]


def _is_within_bounds(part: str, ends: tuple) -> Column:
    value, (lower, upper) = expr(part), ends
    if lower is None:
        return value.isNull() if upper is None else value.isNull() | (value <= upper)
    return value == lower if lower == upper else value.between(lower, upper)


def _group_key(group_by: Sequence[str]) -> Column:
    # Struct equality is null-safe for fields, so null works as a group key like any other value.
    return struct(*(expr(part).alias(f"part_{n}") for n, part in enumerate(group_by)))
