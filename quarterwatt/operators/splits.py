"""Chronological dataset splits. Cutoffs come from the day index and fall on day boundaries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from quarterwatt.functions.slots import SLOTS_PER_DAY
from quarterwatt.operators.positions import SeriesIndex

VALID_FROM_SHARE = 0.7
TEST_FROM_SHARE = 0.85


def split_days_by_fraction(index: SeriesIndex) -> DataFrame:
    """Add ``split`` ('train', 'valid' or 'test'), ``valid_from`` and ``test_from`` to a day index.

    The two cutoffs are the days containing the rows at 70% and 85% of each series.
    """
    row_count = col("series_rows")
    day = col("day")
    days_df = index.days.withColumns(
        {
            "valid_from": _day_of_row(index, floor(row_count * VALID_FROM_SHARE)),
            "test_from": _day_of_row(index, floor(row_count * TEST_FROM_SHARE)),
        }
    )
    split = when(day < col("valid_from"), "train").when(day < col("test_from"), "valid")
    return days_df.withColumn("split", split.otherwise("test"))


def split_by_fraction(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``split``, ``valid_from`` and ``test_from`` to rows using ``split_days_by_fraction``."""
    index = SeriesIndex(df, keys)
    split_df = index.positioned(split_days_by_fraction(index))
    return split_df.select(*df.columns, "split", "valid_from", "test_from")


def split_by_holdout(
    df: DataFrame, keys: Sequence[str], holdout_days: Column | int, as_of: date
) -> DataFrame:
    """Add ``cutoff``, ``split`` ('train', 'test' or 'later') and ``evaluated``.

    Each series is divided into 96-row chunks. The cutoff is the start day of the chunk followed by
    ``holdout_days`` more chunks; series too short for a cutoff are dropped. The test set covers
    ``[cutoff, as_of)``, and its latest ``holdout_days * 96`` rows are flagged as evaluated.
    """
    index = SeriesIndex(df, keys)
    day = col("day")
    last_chunk = floor((col("series_rows") - 1) / SLOTS_PER_DAY)
    days_df = index.days.withColumns(
        {
            "cutoff": _day_of_row(index, (last_chunk - holdout_days) * SLOTS_PER_DAY),
            "past_rows": F.sum(when(day < as_of, col("day_rows"))).over(
                index.whole_series
            ),
        }
    )
    split = (
        when(day < col("cutoff"), "train").when(day < as_of, "test").otherwise("later")
    )
    in_eval_window = col("position") >= col("past_rows") - holdout_days * SLOTS_PER_DAY
    return (
        index.positioned(days_df)
        .filter(col("cutoff").isNotNull())
        .select(
            *df.columns,
            "cutoff",
            split.alias("split"),
            ((split == "test") & in_eval_window).alias("evaluated"),
        )
    )


def _day_of_row(index: SeriesIndex, position: Column) -> Column:
    """Return a day index window expression for the day containing the row at ``position``."""
    start_position = col("rows_before")
    contains_row = (start_position <= position) & (
        position < start_position + col("day_rows")
    )
    return F.max(when(contains_row, col("day"))).over(index.whole_series)
