"""Ordered window functions over series of any length, computed in fixed-size blocks.

Partitioning a window by series sends each entire series to one task. This module instead splits a
series into blocks of whole days and replicates boundary rows into neighbouring blocks as overlap.
Windows partitioned by series and block then match a single window over the series, and the overlap
rows are dropped afterwards. Lookback and lookahead are counted in rows, so time gaps are safe.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import hour, lit, unix_date

from quarterwatt.functions.slots import SLOTS_PER_DAY, SLOTS_PER_HOUR, day_of
from quarterwatt.operators.columns import Expressions, to_select_exprs, with_expressions
from quarterwatt.operators.positions import SeriesIndex
from quarterwatt.session import repartition_fixed

DEFAULT_BLOCK_ROWS = 64 * SLOTS_PER_DAY


@dataclass(frozen=True)
class BlockWindows:
    """Partitions series into blocks and builds SQL window clauses over them.

    All windows share one shuffle and one sort, because day and hour are the leading sort keys.

    Attributes:
        keys: columns that identify a series.
        back: maximum window lookback, in rows.
        ahead: maximum window lookahead, in rows.
        size: target rows per block; a block may exceed it by less than a day to keep days intact.
        by_time: whether to add ``block_day``, so that the windows can also run on date-range
            partitions, each holding blocks from many series.
    """

    keys: Sequence[str]
    back: int = 0
    ahead: int = 0
    size: int = DEFAULT_BLOCK_ROWS
    by_time: bool = False

    def __post_init__(self):
        if self.size < SLOTS_PER_DAY:
            raise ValueError(
                f"a block must hold at least {SLOTS_PER_DAY} rows, not {self.size}"
            )

    @property
    def home_block(self) -> str:
        """SQL for the block that an indexed row belongs to."""
        return f"(rows_before DIV {self.size})"

    @property
    def block_day(self) -> str:
        """SQL for the start day of a row's ``block``, assuming its series has no later gaps."""
        return f"unix_date(last_day) - (series_rows - block * {self.size}) DIV {SLOTS_PER_DAY}"

    def cut(self, df: DataFrame) -> DataFrame:
        """Index the rows of each slot series and assign them to blocks with ``spread``."""
        return self.spread(SeriesIndex(df, self.keys).positioned())

    def spread(self, indexed_df: DataFrame) -> DataFrame:
        """Replicate each row into every ``block`` that needs it; ``is_home`` marks the original."""
        max_extra_rows = SLOTS_PER_DAY - 1
        first_block = (
            f"greatest(position - {self.ahead + max_extra_rows}, 0) DIV {self.size}"
        )
        last_block = f"least(position + {self.back}, series_rows - 1) DIV {self.size}"
        first_block = first_block if self.ahead else self.home_block
        last_block = last_block if self.back else self.home_block
        exploded_df = with_expressions(
            indexed_df, {"block": f"explode(sequence({first_block}, {last_block}))"}
        )
        helper_exprs = {
            "is_home": f"block = {self.home_block}",
            "clock_hour": f"quarter DIV {SLOTS_PER_HOUR}",
        }
        if self.by_time:
            exploded_df = with_expressions(exploded_df, {"block_day": self.block_day})
        return with_expressions(
            repartition_fixed(exploded_df, *self.keys, "block"), helper_exprs
        )

    def whole_days(self, df: DataFrame) -> DataFrame:
        """Assign one block per day, which is enough for intraday windows and needs no index."""
        return df.withColumns(
            {
                "day": day_of(),
                "block": unix_date(day_of()),
                "is_home": lit(True),
                "clock_hour": hour("slot_ts"),
            }
        ).repartition(*self.keys, "block")

    def finish(
        self, blocks_df: DataFrame, features: Expressions, condition: str = "true"
    ) -> DataFrame:
        """Drop overlap rows, filter by ``condition``, and select the keys, slot and features.

        Features may use the ``over_hour`` or ``over_day`` windows. A window copies every input
        column, so these features are computed first, while the rows are still narrow.
        """
        df = blocks_df.filter("is_home")
        for window in (self.over_hour, self.over_day):
            window_exprs = {
                name: sql for name, sql in features.items() if sql.endswith(window)
            }
            df = with_expressions(df, window_exprs) if window_exprs else df
            features = features | {name: f"`{name}`" for name in window_exprs}
        return df.filter(condition).selectExpr(
            *self.keys, "slot_ts", *to_select_exprs(features)
        )

    def over(self, frame: str = "", order: str = "day, clock_hour, slot_ts") -> str:
        """Return SQL for a window over a block, in time order by default."""
        return f"OVER ({self._partition()} ORDER BY {order} {frame})"

    @property
    def over_day(self) -> str:
        """SQL for the window over a row's day, which is complete for ``is_home`` rows."""
        return f"OVER ({self._partition('day')})"

    @property
    def over_hour(self) -> str:
        """SQL for the window over a row's clock hour, which is complete for ``is_home`` rows."""
        return f"OVER ({self._partition('day', 'clock_hour')})"

    def _partition(self, *extra_keys: str) -> str:
        block_keys = ["block", "block_day"] if self.by_time else ["block"]
        return f"PARTITION BY {', '.join([*self.keys, *block_keys, *extra_keys])}"


@dataclass(frozen=True)
class PackedColumns:
    """Double columns packed into one array, which Spark copies through windows as a single field.

    With hundreds of lags, this keeps the generated code small and makes it about twice as fast.
    """

    name: str
    columns: Sequence[str]

    @property
    def packing(self) -> Expressions:
        """The named expression that packs the columns into an array."""
        return {
            self.name: f"array({', '.join(f'`{column}`' for column in self.columns)})"
        }

    def earlier(self, windows: BlockWindows, lags: Mapping[str, int]) -> Expressions:
        """Return a lag expression on the array for each named row offset in ``lags``."""
        return {
            f"{self.name}_{lag_name}": f"lag({self.name}, {offset}) {windows.over()}"
            for lag_name, offset in lags.items()
        }

    def value(self, column: str, lag_name: str | None = None) -> str:
        """Return SQL for a column's value in the current row or at a lag defined by ``earlier``."""
        array_col = f"{self.name}_{lag_name}" if lag_name else self.name
        return f"get({array_col}, {self.columns.index(column)})"
