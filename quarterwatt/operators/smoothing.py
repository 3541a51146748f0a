"""Moving averages over block-partitioned time series, computed using only window sums."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quarterwatt.functions.slots import SLOTS_PER_DAY
from quarterwatt.operators.blocks import BlockWindows
from quarterwatt.operators.columns import to_select_exprs, with_expressions

# Largest block size, in whole days, whose weights fit in a double for spans of four rows or more.
EWMA_BLOCK_ROWS = 24 * SLOTS_PER_DAY

# Above the maximum, weighted values risk overflow; below the minimum, exp() underflows to 0.
_MAX_EXPONENT = 650
_MIN_EXPONENT = -746

_MAX_SEGMENT_ROWS = SLOTS_PER_DAY // 2


def log_decay(span: int) -> float:
    """Return the natural log of the per-row decay factor for ``span``."""
    return math.log((span - 1) / (span + 1))


def decay_weight_sql(span: int, lag: str | int) -> str:
    """Return SQL for the exponential decay weight at a lag of ``lag`` rows."""
    return f"exp({log_decay(span)!r}D * ({lag}))"


def total_weight_sql(span: int, row_count: str) -> str:
    """Return SQL for the total weight of the first ``row_count`` rows, as of the last of them."""
    rate = log_decay(span)
    return f"(expm1({rate!r}D * ({row_count})) / expm1({rate!r}D))"


def with_rolling_means(
    blocked_df: DataFrame,
    blocks: BlockWindows,
    value_col: str,
    window_sizes: Mapping[str, int],
) -> DataFrame:
    """Add a trailing mean of ``value_col`` per named window size, null until the window is full.

    Spark recomputes a sliding frame for every row, so long windows are built from lagged sums of a
    short segment. Unlike differencing a cumulative sum, this avoids catastrophic cancellation.
    """
    segment_size = math.gcd(_MAX_SEGMENT_ROWS, *window_sizes.values())
    frame = f"ROWS BETWEEN {segment_size - 1} PRECEDING AND CURRENT ROW"
    lag_exprs = {
        f"piece_{offset}": f"lag(piece_0, {offset}) {blocks.over()}"
        for offset in range(segment_size, max(window_sizes.values()), segment_size)
    }
    mean_exprs = {}
    for name, window_size in window_sizes.items():
        total = " + ".join(
            f"piece_{offset}" for offset in range(0, window_size, segment_size)
        )
        mean_exprs[name] = (
            f"IF(position >= {window_size - 1}, ({total}) / {window_size}, NULL)"
        )
    summed_df = with_expressions(
        blocked_df, {"piece_0": f"sum({value_col}) {blocks.over(frame)}"}
    )
    return with_expressions(with_expressions(summed_df, lag_exprs), mean_exprs).drop(
        "piece_0", *lag_exprs
    )


def with_ewma(
    blocked_df: DataFrame,
    positioned_df: DataFrame,
    blocks: BlockWindows,
    value_col: str,
    spans: Mapping[str, int],
) -> DataFrame:
    """Add exponentially weighted moving averages of ``value_col`` over each series' full history.

    Within a block, the weighted sum is a cumulative sum with weights relative to the block
    midpoint to avoid overflow and underflow. Prior blocks contribute through totals aggregated
    from ``positioned_df``, the source of ``blocked_df``. The result is normalized by a geometric
    series that counts every row, so ``value_col`` must not contain nulls.
    """
    with_totals_df = with_prior_block_totals(
        blocked_df, positioned_df, blocks, value_col, spans
    )
    return ewma_from_totals(with_totals_df, blocks, value_col, spans)


def with_prior_block_totals(
    blocked_df: DataFrame,
    positioned_df: DataFrame,
    blocks: BlockWindows,
    value_col: str,
    spans: Mapping[str, int],
) -> DataFrame:
    """Join the weighted totals of all prior blocks to each block (step 1 of ``with_ewma``).

    The totals are constant within a block, so unlike the averages they add little shuffle data.
    """
    prior_totals_df = _compute_prior_block_totals(
        positioned_df, blocks, value_col, spans
    )
    return blocked_df.join(prior_totals_df, [*blocks.keys, "block"], "left")


def ewma_from_totals(
    with_totals_df: DataFrame,
    blocks: BlockWindows,
    value_col: str,
    spans: Mapping[str, int],
) -> DataFrame:
    """Compute the EWMA columns and drop the prior block totals (step 2 of ``with_ewma``)."""
    midpoint = blocks.size // 2
    for span in spans.values():
        if -log_decay(span) * (midpoint + SLOTS_PER_DAY) > _MAX_EXPONENT:
            raise ValueError(
                f"blocks of {blocks.size} rows are too long for a span of {span}"
            )

    cumulative_window = blocks.over("ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")
    rows_to_midpoint = f"block * {blocks.size} + {midpoint} - position"
    weight_exprs, mean_exprs = {}, {}
    for name, span in spans.items():
        weight_exprs[f"{name}_weight"] = (
            f"IF(is_home, {decay_weight_sql(span, rows_to_midpoint)}, NULL)"
        )
        weighted_sum = f"sum({value_col} * {name}_weight) {cumulative_window} + {name}_past * {decay_weight_sql(span, midpoint)}"
        mean_exprs[name] = (
            f"({weighted_sum}) / {name}_weight / {total_weight_sql(span, 'position + 1')}"
        )
    weighted_df = with_expressions(with_totals_df, weight_exprs)
    return with_expressions(weighted_df, mean_exprs).drop(
        *weight_exprs, *(f"{name}_past" for name in spans)
    )


def _compute_prior_block_totals(
    positioned_df: DataFrame,
    blocks: BlockWindows,
    value_col: str,
    spans: Mapping[str, int],
) -> DataFrame:
    """Return, for each block, the weighted sum of all prior rows decayed to the block's start."""
    rows_to_end = f"({blocks.home_block} + 1) * {blocks.size} - position"
    # Weights of older blocks underflow to 0 in double precision, which bounds collect_list below.
    lookback_blocks = (
        math.ceil(_MIN_EXPONENT / (log_decay(max(spans.values())) * blocks.size)) + 1
    )
    lookback_window = (
        f"OVER (PARTITION BY {', '.join(blocks.keys)} ORDER BY block"
        f" ROWS BETWEEN {lookback_blocks} PRECEDING AND 1 PRECEDING)"
    )
    block_total_exprs, prior_total_exprs = {}, {}
    for name, span in spans.items():
        block_total_exprs[f"{name}_own"] = (
            f"sum({value_col} * {decay_weight_sql(span, rows_to_end)})"
        )
        merge_expr = (
            f"(total, later) -> total * {decay_weight_sql(span, blocks.size)} + later"
        )
        prior_total_exprs[f"{name}_past"] = (
            f"aggregate(collect_list({name}_own) {lookback_window}, 0D, {merge_expr})"
        )
    return (
        positioned_df.groupBy(*blocks.keys, expr(blocks.home_block).alias("block"))
        .agg(*map(expr, to_select_exprs(block_total_exprs)))
        .selectExpr(*blocks.keys, "block", *to_select_exprs(prior_total_exprs))
    )
