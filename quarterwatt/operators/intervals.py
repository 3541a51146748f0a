"""Point-in-interval range join, implemented as an equi-join on hierarchical day bins.

Bins are one day wide at the first level, sixteen days at the next, and so on. Each interval is
assigned to the finest level at which it spans at most sixteen bins, and each timestamp probes one
bin per level. Any interval, even an unbounded one, therefore expands to only a few rows, and no
nested loop join is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    unix_date,
    when,
)

from quarterwatt.functions.slots import day_of

_BITS_PER_LEVEL = 4
_DAY_BITS = 32
_LEVELS = list(range(0, _DAY_BITS, _BITS_PER_LEVEL))


def join_intervals(df: DataFrame, time_col: str, intervals_df: DataFrame) -> DataFrame:
    """Inner join each row to every interval ``[start_ts, end_ts)`` that contains its timestamp.

    A null start or end is unbounded. Null timestamps and intervals with ``end_ts <= start_ts``
    match nothing.
    """
    start = col("start_ts")
    end = col("end_ts")
    level = col("bin_level")
    first_day = coalesce(_day_number(start), lit(0))
    last_day = coalesce(_day_number(end), lit(2**_DAY_BITS - 1))
    candidate_levels = (
        when(
            shiftright(last_day, bits) - shiftright(first_day, bits)
            < 2**_BITS_PER_LEVEL,
            bits,
        )
        for bits in _LEVELS
    )
    interval_bins_df = (
        intervals_df.filter(first_day <= last_day)
        .withColumn("bin_level", coalesce(*candidate_levels))
        .withColumn(
            "bin",
            explode(
                sequence(_bin_index(first_day, level), _bin_index(last_day, level))
            ),
        )
    )
    probe_df = df.withColumn("bin_level", explode(lit(_LEVELS)))
    probe_df = probe_df.withColumn("bin", _bin_index(_day_number(col(time_col)), level))
    in_interval = (start.isNull() | (start <= col(time_col))) & (
        end.isNull() | (col(time_col) < end)
    )
    return (
        probe_df.join(interval_bins_df, ["bin_level", "bin"])
        .filter(in_interval)
        .drop("bin_level", "bin")
    )


def _day_number(timestamp: Column) -> Column:
    return unix_date(day_of(timestamp)).cast("bigint") + 2 ** (_DAY_BITS - 1)


def _bin_index(day_number: Column, level: Column) -> Column:
    return call_function("shiftright", day_number, level)
