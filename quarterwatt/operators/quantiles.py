"""Approximate quantiles for large groups, using mergeable sketches built map-side."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, count, percentile_approx

# Merging sketches loses precision, so use a higher accuracy than the requested rank error implies.
_SAFETY_FACTOR = 5


def approximate_quantiles(
    grouped: GroupedData,
    value_col: Column | str,
    quantiles: Mapping[str, float],
    rank_error: float,
    count_col: str = "slots",
) -> DataFrame:
    """Return each group's exact row count and named approximate quantiles (not interpolated)."""
    accuracy = round(_SAFETY_FACTOR / rank_error)
    aggregated_df = grouped.agg(
        count("*").alias(count_col),
        percentile_approx(value_col, list(quantiles.values()), accuracy).alias(
            "points"
        ),
    )
    quantile_cols = {name: col("points")[i] for i, name in enumerate(quantiles)}
    return aggregated_df.withColumns(quantile_cols).drop("points")
