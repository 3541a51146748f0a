"""Every query with a SQL equivalent returns the same rows as its DuckDB reference."""

import inspect

import pytest

from quarterwatt.plans import (
    accuracy,
    accuracy_sql,
    exports,
    exports_sql,
    market,
    market_sql,
    publishing,
    publishing_sql,
    sites,
    sites_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_tables_equal, run_sql

SQL_MODULES = {
    market: market_sql,
    sites: sites_sql,
    publishing: publishing_sql,
    accuracy: accuracy_sql,
    exports: exports_sql,
    streams: streams_sql,
}
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in SQL_MODULES.items()
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith(("_", "approx_"))
]

# Means at a rounding midpoint may round either way, depending on summation order.
ROUNDED_TO_CENTS = (
    accuracy.dam_accuracy_report,
    accuracy.recent_mape,
    exports.current_sheets,
)


@pytest.mark.parametrize("landing", ["tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_sql(spark, request, query, statement, landing):
    tables_dir = request.getfixturevalue(landing)
    expected = run_sql(tables_dir, statement)
    assert expected.num_rows or landing == "empty_tables"
    tolerance = 0.010001 if query in ROUNDED_TO_CENTS else 1e-8
    assert_tables_equal(query(spark, tables_dir), expected, tolerance)
