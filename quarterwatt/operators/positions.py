"""Compute exact row numbers per time series without a full sort or a single-task window.

A series has at most one row per 15-minute slot, so two 48-bit masks encode which slots of a day
are populated. The masks are aggregated map-side into a day index with one small row per series and
day. A cumulative sum over that index gives each day's row offset, and a bit count of the masks
gives each row's offset within its day.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    getbit,
    greatest,
    least,
    lit,
    raise_error,
    sequence,
    when,
)

from quarterwatt.functions.numbers import all_not_null
from quarterwatt.functions.slots import SLOTS_PER_DAY, day_of, quarter_of_day
from quarterwatt.session import repartition_adaptive

# Partition column added by ``repartition_by_day``, holding the day of each row's slot.
DAY_PARTITION_COL = "gathered_day"

_SLOTS_PER_HALF_DAY = SLOTS_PER_DAY // 2


def repartition_by_day(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``DAY_PARTITION_COL`` and repartition by series keys and day.

    As long as that column is retained, grouping by slot or day and numbering rows with a
    ``SeriesIndex`` require no further shuffle of the rows.
    """
    return repartition_adaptive(
        rows.withColumn(DAY_PARTITION_COL, day_of()), *keys, DAY_PARTITION_COL
    )


class SeriesIndex:
    """Day-level index of the time series in ``rows``.

    Args:
        rows: one row per key and ``slot_ts``. Rows with a null key or slot are excluded.
        keys: the columns that identify a series.
        maxima: named expressions over ``rows`` to aggregate with ``max`` per series.

    Attributes:
        days: one row per series and ``day``, with ``day_rows``, ``rows_before`` (the day's row
            offset), ``series_rows``, the series' ``last_day`` and the requested maxima.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        maxima: Mapping[str, Column] | None = None,
    ):
        self.keys = list(keys)
        day = col(DAY_PARTITION_COL) if DAY_PARTITION_COL in rows.columns else day_of()
        # Apply the join's null filters up front so both sides can reuse one upstream shuffle.
        self._rows = rows.withColumns({"day": day, "quarter": quarter_of_day()}).filter(
            all_not_null([*keys, "slot_ts", "day"])
        )
        self.days = self._index_days(maxima or {})

    @property
    def whole_series(self):
        """Window over ``days`` partitioned by series, with 365 rows per year of history."""
        return Window.partitionBy(*self.keys)

    def positioned(self, days: DataFrame | None = None) -> DataFrame:
        """Return the rows with their zero-based series ``position`` and day index columns.

        Pass ``self.days`` with extra columns as ``days`` to join those columns as well.
        """
        quarter = col("quarter")
        offset_in_day = _count_bits_below(
            "first_half", least(quarter, lit(_SLOTS_PER_HALF_DAY))
        ) + _count_bits_below(
            "second_half", greatest(quarter - _SLOTS_PER_HALF_DAY, lit(0))
        )
        # Every row matches, but a left join ensures that only the index can be broadcast.
        return (
            self._rows.join(
                self.days if days is None else days, [*self.keys, "day"], "left"
            )
            .withColumn("position", col("rows_before") + offset_in_day)
            .drop("first_half", "second_half")
        )

    def _index_days(self, maxima: Mapping[str, Column]) -> DataFrame:
        quarter = col("quarter")
        daily_df = self._rows.groupBy(*self.keys, "day").agg(
            count("*").alias("day_rows"),
            bit_or(
                when(quarter < _SLOTS_PER_HALF_DAY, _bit_mask(quarter)).otherwise(0)
            ).alias("first_half"),
            bit_or(
                when(
                    quarter >= _SLOTS_PER_HALF_DAY,
                    _bit_mask(quarter - _SLOTS_PER_HALF_DAY),
                ).otherwise(0)
            ).alias("second_half"),
            *(F.max(expr).alias(name) for name, expr in maxima.items()),
        )
        populated_slots = bit_count("first_half") + bit_count("second_half")
        validated_day_rows = when(
            col("day_rows") == populated_slots, col("day_rows")
        ).otherwise(raise_error("a series has more than one row in a quarter hour"))
        ordered_window = self.whole_series.orderBy("day")
        cumulative_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return daily_df.withColumns(
            {
                "rows_before": F.sum(validated_day_rows).over(cumulative_window)
                - col("day_rows"),
                "series_rows": F.sum("day_rows").over(unbounded_window),
                "last_day": F.max("day").over(unbounded_window),
                **{name: F.max(name).over(unbounded_window) for name in maxima},
            }
        )


def populated_quarter_hours() -> Column:
    """Return a sorted array of the populated quarter hours (0 to 95) for a day index row."""

    def is_populated(quarter: Column) -> Column:
        mask = when(quarter < _SLOTS_PER_HALF_DAY, col("first_half")).otherwise(
            col("second_half")
        )
        return getbit(mask, quarter % _SLOTS_PER_HALF_DAY) == 1

    return F.filter(sequence(lit(0), lit(SLOTS_PER_DAY - 1)), is_populated)


def _bit_mask(bit_index: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)


def _count_bits_below(mask_col: str, bit_index: Column) -> Column:
    return bit_count(col(mask_col).bitwiseAND(_bit_mask(bit_index) - 1))
