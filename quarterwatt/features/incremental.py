"""A compact set of price features that can be brought up to date without starting over."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    sort_array,
    struct,
    when,
)

from quarterwatt.features.prices import (
    EWMA_SPANS,
    LAGS,
    MAX_HORIZON_SLOTS,
    ROLLING_LENGTHS,
    WARM_UP_ROWS,
    lead_at_horizon_sql,
)
from quarterwatt.functions.slots import day_of
from quarterwatt.markets import SERIES_KEYS, SERIES_SLOT_KEYS
from quarterwatt.operators.blocks import BlockWindows
from quarterwatt.operators.columns import (
    to_select_exprs,
    with_expensive_columns,
    with_expressions,
)
from quarterwatt.operators.positions import SeriesIndex, repartition_by_day
from quarterwatt.operators.smoothing import (
    EWMA_BLOCK_ROWS,
    decay_weight_sql,
    total_weight_sql,
    with_ewma,
    with_rolling_means,
)
from quarterwatt.session import repartition_adaptive
from quarterwatt.sinks.files import materialize

FEATURES = (
    "mcp_lag_1d",
    "mcp_lag_5d",
    "mcp_mean_5d",
    "daily_mean_mcp",
    "ewma_5d",
    "target",
)
LATEST_EWMA_SPANS = {
    name: EWMA_SPANS[name] for name in ("ewma_1h", "ewma_1d", "ewma_5d")
}


def with_price_features(rows: DataFrame) -> DataFrame:
    """Add each series row's ``position`` and ``FEATURES``."""
    blocks = BlockWindows(
        SERIES_KEYS, back=WARM_UP_ROWS, ahead=MAX_HORIZON_SLOTS, size=EWMA_BLOCK_ROWS
    )
    positioned = SeriesIndex(
        repartition_by_day(rows, SERIES_KEYS), SERIES_KEYS
    ).positioned()
    blocked = blocks.spread(positioned)
    blocked = with_ewma(
        blocked, positioned, blocks, "mcp", {"ewma_5d": EWMA_SPANS["ewma_5d"]}
    )
    blocked = with_rolling_means(
        blocked, blocks, "mcp", {"mcp_mean_5d": ROLLING_LENGTHS["5d"]}
    )
    windows = {
        "mcp_lag_1d": f"lag(mcp, {LAGS['1d']}) {blocks.over()}",
        "mcp_lag_5d": f"lag(mcp, {LAGS['5d']}) {blocks.over()}",
        "target": lead_at_horizon_sql(blocks, "mcp"),
        "daily_mean_mcp": f"avg(mcp) {blocks.over_day}",
    }
    features = with_expressions(blocked, windows).filter("is_home")
    return features.select(*rows.columns, "position", *FEATURES)


def compute_changed_features(
    stored: DataFrame, rows: DataFrame, changed: DataFrame
) -> DataFrame:
    """The feature rows that differ from ``stored`` now that the ``changed`` slots are in ``rows``.

    A change reaches back to the targets that point at it, and forward without end. So a changed
    series is rebuilt from an anchor row that lies far enough before its first change to warm up the
    lags. The anchor's stored position and weighted mean stand for everything up to it.
    """
    series = list(SERIES_KEYS)
    # Stored, these per-series tables have a known size; if it is small, no slot table is shuffled.
    changes = materialize(
        changed.groupBy(*series).agg(F.min(day_of()).alias("changed_day"))
    )
    anchor_positions = materialize(
        stored.join(changes, series)
        .filter(day_of() < col("changed_day"))
        .groupBy(*series)
        .agg((F.max("position") - MAX_HORIZON_SLOTS - WARM_UP_ROWS).alias("position"))
    )
    anchors = stored.join(anchor_positions, [*series, "position"]).selectExpr(
        *series, "slot_ts AS anchor", "position + 1 AS skipped", "ewma_5d AS carried"
    )
    starts = (
        changes.select(*series)
        .join(anchors, series, "left")
        .fillna(0, ["skipped", "carried"])
    )
    tails = rows.join(materialize(starts), series).filter(
        "anchor IS NULL OR slot_ts > anchor"
    )

    span = EWMA_SPANS["ewma_5d"]
    tail_weight = total_weight_sql(span, "position + 1")
    tail_share = f"{tail_weight} / {total_weight_sql(span, 'skipped + position + 1')}"
    return (
        with_price_features(tails)
        .filter(f"anchor IS NULL OR position >= {WARM_UP_ROWS}")
        .withColumns(
            {
                "ewma_5d": expr(f"carried + (ewma_5d - carried) * ({tail_share})"),
                "position": col("skipped") + col("position"),
            }
        )
        .select(stored.columns)
    )


def get_periods_to_read(sizes: DataFrame, changed: DataFrame) -> set[str]:
    """The periods that hold the changed series' anchors and all that follows them.

    Both frames have a series and a ``period``; ``sizes`` also has the series' ``rows`` in it.
    """
    firsts = changed.groupBy(*SERIES_KEYS).agg(F.min("period").alias("first_changed"))
    earlier_rows = when(col("period") < col("first_changed"), col("rows")).otherwise(0)
    backwards = Window.partitionBy(*SERIES_KEYS).orderBy(desc("period"))
    in_between = (F.sum(earlier_rows).over(backwards) - earlier_rows).alias(
        "in_between"
    )
    needed = sizes.join(firsts, list(SERIES_KEYS)).select("period", in_between)
    needed = needed.filter(col("in_between") <= MAX_HORIZON_SLOTS + WARM_UP_ROWS)
    return {period for (period,) in needed.select("period").distinct().collect()}


def summarize_periods(rows: DataFrame, period: Column) -> DataFrame:
    """Per series and calendar period, all that the series' newest features need from it."""
    timed = sort_array(collect_list(struct("slot_ts", "mcp")))
    # Lists are collected by sorting a task's rows, so the tasks must grow in number with the rows.
    prices = rows.select(*SERIES_SLOT_KEYS, "mcp", period.alias("period"))
    periods = repartition_adaptive(prices, *SERIES_KEYS, "period").groupBy(
        *SERIES_KEYS, "period"
    )
    periods = periods.agg(
        F.max("slot_ts").alias("slot_ts"),
        count("*").alias("rows"),
        timed["mcp"].alias("prices"),
    )
    sums = {
        f"{name}_sum": f"aggregate(prices, 0D, (total, mcp) -> total * {decay_weight_sql(span, 1)} + mcp)"
        for name, span in LATEST_EWMA_SPANS.items()
    }
    newest = f"slice(reverse(prices), 1, {WARM_UP_ROWS}) AS newest_first"
    return periods.selectExpr(*SERIES_SLOT_KEYS, "rows", newest, *to_select_exprs(sums))


def compute_latest_features(digests: DataFrame) -> DataFrame:
    """The features of each series' last row, from its ``period_digests``."""
    later = Window.partitionBy(*SERIES_KEYS).orderBy(desc("slot_ts"))
    recent = when(
        col("rows_after") < WARM_UP_ROWS, struct("rows_after", "newest_first")
    )
    means = {
        name: f"sum({name}_sum * {decay_weight_sql(span, 'rows_after')})"
        f" / {total_weight_sql(span, 'sum(rows)')}"
        for name, span in LATEST_EWMA_SPANS.items()
    }
    series = (
        digests.withColumn("rows_after", F.sum("rows").over(later) - col("rows"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max("slot_ts").alias("last_slot"),
            F.sum("rows").alias("series_rows"),
            sort_array(collect_list(recent)).alias("recent"),
            *map(expr, to_select_exprs(means)),
        )
    )
    length = ROLLING_LENGTHS["5d"]
    total = f"aggregate(slice(prices, 1, {length}), 0D, (total, mcp) -> total + mcp)"
    return with_expensive_columns(
        series, prices=flatten("recent.newest_first")
    ).selectExpr(
        *SERIES_KEYS,
        "last_slot",
        "series_rows",
        "prices[0] AS mcp",
        f"get(prices, {LAGS['1d']}) AS mcp_lag_1d",
        f"IF(series_rows >= {length}, {total} / {length}, NULL) AS mcp_mean_5d",
        *means,
    )
