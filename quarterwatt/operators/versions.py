"""Deduplicate versioned records by key.

These operators use aggregations rather than ranking windows. Partial aggregation reduces each
task's versions before the shuffle, so heavily duplicated keys do not cause skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, when


def get_latest_records(
    df: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Return the highest-version row per key, comparing version columns in order, nulls lowest."""
    return _deduplicate_by_version(df, keys, version_cols, F.max, max_by)


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Return the lowest-version row per key."""
    return _deduplicate_by_version(df, keys, version_cols, F.min, min_by)


def pivot_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    pivot_col: str,
    column_mapping: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Pivot the latest records on ``pivot_col`` into one row per key, using a single shuffle.

    ``column_mapping`` maps each output column to a (pivot value, source column) pair.
    A null in the latest version is preserved, with no fallback to older versions.
    """

    def get_latest_value(pivot_value: str, source_col: str) -> Column:
        return max_by(source_col, when(col(pivot_col) == pivot_value, col(version_col)))

    pivot_values = sorted({pivot_value for pivot_value, _ in column_mapping.values()})
    return (
        df.filter(col(pivot_col).isin(pivot_values))
        .groupBy(*keys)
        .agg(
            *(
                get_latest_value(*spec).alias(name)
                for name, spec in column_mapping.items()
            )
        )
    )


def _deduplicate_by_version(
    df, keys, version_cols, version_agg, value_agg
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    grouped = df.groupBy(*keys)
    if len(version_cols) == 1:
        # Scalar buffers allow a hash aggregate; a struct buffer forces a sort aggregate.
        deduplicated_df = grouped.agg(
            version_agg(version_cols[0]).alias(version_cols[0]),
            *(value_agg(name, version_cols[0]).alias(name) for name in value_cols),
        )
    else:
        deduplicated_df = grouped.agg(
            version_agg(struct(*version_cols, *value_cols)).alias("winner")
        )
        deduplicated_df = deduplicated_df.select(*keys, "winner.*")
    return deduplicated_df.select(*df.columns)
