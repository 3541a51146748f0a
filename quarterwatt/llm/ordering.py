"""Global row numbering without moving the DataFrame into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from quarterwatt.llm.frames import (
    BROADCAST_ROWS,
    get_partition_count,
    unique_column_name,
    get_task_count,
)
from quarterwatt.sinks.files import materialize

ROWS_PER_RANGE = 250_000
_MIN_ROWS_PER_TASK = 5_000


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str,
    approx_count: int,
    range_rows: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add 1-based row numbers to a materialized DataFrame of about ``approx_count`` rows.

    Rows are range-partitioned and sorted, then each partition is offset by the row count of the
    preceding ones. Tied rows get consecutive numbers, and a large tie can span several partitions.
    """
    partition_col = unique_column_name(df, f"{name}_range")
    offset_col = unique_column_name(df, f"{name}_shift")
    min_partitions = min(
        get_partition_count(approx_count, _MIN_ROWS_PER_TASK),
        get_task_count(df.sparkSession),
    )
    num_partitions = min(
        max(get_partition_count(approx_count, range_rows), min_partitions),
        BROADCAST_ROWS,
    )
    sorted_df = materialize(
        df.withColumn(name, monotonically_increasing_id())
        .repartitionByRange(num_partitions, *order_by, name)
        .sortWithinPartitions(*order_by, name)
        .withColumns(
            {name: monotonically_increasing_id(), partition_col: spark_partition_id()}
        )
    )
    sizes_df = sorted_df.groupBy(partition_col).agg(
        count("*").alias("size"), F.min(name).alias("first")
    )
    offsets_df = sizes_df.select(
        partition_col,
        (exclusive_running_sum("size", partition_col) - col("first") + 1).alias(
            offset_col
        ),
    )
    numbered_df = sorted_df.join(broadcast(offsets_df), partition_col).withColumn(
        name, col(name) + col(offset_col)
    )
    return numbered_df.drop(partition_col, offset_col)


def exclusive_running_sum(value_col: str, order_col: str) -> Column:
    """Sum ``value_col`` over all preceding rows, for a DataFrame with one row per range partition."""
    window = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value_col).over(window), lit(0))
