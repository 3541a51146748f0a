"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(landing_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a landing directory."""
    with duckdb.connect() as connection:
        for path in Path(landing_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def assert_tables_equal(
    actual: DataFrame, expected: DataFrame | pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert that columns, types and rows match, comparing floats within a tolerance."""
    left = actual.toArrow()
    right = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert left.column_names == right.column_names
    assert left.num_rows == right.num_rows
    left, right = _sort_rows(left), _sort_rows(right)
    for name in left.column_names:
        _assert_columns_equal(
            left[name].combine_chunks(), right[name].combine_chunks(), name, tolerance
        )


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = [
        f
        for f in table.schema
        if not (pa.types.is_floating(f.type) or f.type.num_fields)
    ]
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_columns_equal(
    left: pa.Array, right: pa.Array, name: str, tolerance: float
) -> None:
    assert left.is_null().equals(right.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(left.type):
        lengths = pc.list_value_length(left), pc.list_value_length(right)
        assert lengths[0].equals(lengths[1]), f"{name}: list lengths differ"
        _assert_columns_equal(left.flatten(), right.flatten(), name, tolerance)
    elif pa.types.is_struct(left.type):
        assert [field.name for field in left.type] == [
            field.name for field in right.type
        ]
        for field, left_values, right_values in zip(
            left.type, left.flatten(), right.flatten()
        ):
            _assert_columns_equal(
                left_values, right_values, f"{name}.{field.name}", tolerance
            )
    else:
        assert left.type == right.type, f"{name}: {left.type} is not {right.type}"
        left_values, right_values = (
            array.drop_null().to_numpy(zero_copy_only=False) for array in (left, right)
        )
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left_values, right_values, rtol=1e-10, atol=tolerance, err_msg=name
            )
        else:
            np.testing.assert_array_equal(left_values, right_values, err_msg=name)
