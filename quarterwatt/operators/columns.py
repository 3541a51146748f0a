"""Projections with hundreds of columns.

Wide feature families are written as SQL text and applied in one ``selectExpr``: that is a single
projection to analyse, and it spares several calls into the JVM for each column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import DoubleType

# Column names with the SQL expressions that compute them, in column order.
Expressions = dict[str, str]


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Select-list items for named expressions."""
    return [f"{sql} AS `{name}`" for name, sql in expressions.items()]


def with_expressions(frame: DataFrame, *families: Mapping[str, str]) -> DataFrame:
    """Add named expressions after the frame's columns."""
    return frame.selectExpr(
        "*", *(item for family in families for item in to_select_exprs(family))
    )


def with_expensive_columns(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, however often they are used.

    Catalyst copies a projected expression into each filter that mentions it, but leaves the output
    of a generator alone.
    """
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select("*", inline(array(row)))


def to_array_exprs(groups: Mapping[str, Sequence[str]]) -> list[str]:
    """Select-list items that pack each group of columns into one list."""
    return to_select_exprs(
        {
            name: f"array({', '.join(f'`{column}`' for column in columns)})"
            for name, columns in groups.items()
        }
    )


def nan_to_null(frame: DataFrame) -> DataFrame:
    """Turn NaN into null in every double column."""
    return frame.selectExpr(
        *(
            (
                f"nanvl(`{field.name}`, NULL) AS `{field.name}`"
                if isinstance(field.dataType, DoubleType)
                else f"`{field.name}`"
            )
            for field in frame.schema
        )
    )
