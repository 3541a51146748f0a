"""Numeric parsing, cleaning and rounding. Missing values are always null within the library."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nanvl, rint, when

from quarterwatt.functions.slots import as_column

_NUMBER_PATTERN = r"^ *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *\z"


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double; return null for tokens such as '-', 'NaN' or '4,120.50'."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(as_column(value), lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all the given columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def count_non_null(columns: Iterable[str]) -> Column:
    """Count how many of the given columns are non-null in each row."""
    return expr(" + ".join(f"int(`{name}` IS NOT NULL)" for name in columns))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round the scaled binary value half to even; ``bround`` would round its decimal form instead."""
    scale = float(10**decimals)
    return rint(value * scale) / scale
