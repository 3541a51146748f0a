"""Accuracy metrics for day-ahead forecasts and model predictions against actual clearing prices."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    bit_count,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    grouping_id,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from quarterwatt.functions.prices import (
    LOWER_QUANTILE,
    NIGHT,
    REPORT_DAY_PARTS,
    UPPER_QUANTILE,
    by_market,
    day_part,
    pinball_loss,
)
from quarterwatt.functions.slots import (
    SLOTS_PER_DAY,
    day_of,
    month_of,
    quarter_of_day,
    shift_days,
)
from quarterwatt.markets import (
    MARKETS,
    SERIES_KEYS,
    ZONE_DAY_KEYS,
    ZONE_SLOT_KEYS,
    Market,
)


def join_slots(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    keys: Sequence[str] = ZONE_SLOT_KEYS,
) -> DataFrame:
    """Sort-merge join two slot-level tables. Both grow with the data, so neither is broadcast."""
    return left.join(right.hint("merge"), list(keys), how)


def compute_slot_errors(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Join forecasts to actuals and add each slot's absolute error, percentage error and day part."""
    abs_error = F.abs(col("forecast") - col("actual"))
    return join_slots(forecasts, actuals).select(
        *ZONE_SLOT_KEYS,
        "forecast",
        "actual",
        abs_error.alias("abs_error"),
        try_divide(100 * abs_error, "actual").alias("pct_error"),
        day_part().alias("day_part"),
    )


def compute_daily_errors(errors: DataFrame) -> DataFrame:
    """Compute mean errors per zone and day, overall and by day part.

    ``mape`` is null if any price was zero, since skipping those slots would understate the error.
    """
    slot_count = count("*")
    return errors.groupBy("zone_id", day_of().alias("delivery_day")).agg(
        slot_count.alias("slots"),
        (slot_count == SLOTS_PER_DAY).alias("complete"),
        avg("abs_error").alias("mae"),
        *(
            avg(when(col("day_part") == part, col("abs_error"))).alias(f"{part}_mae")
            for part in (*REPORT_DAY_PARTS, NIGHT)
        ),
        when(count("pct_error") == slot_count, avg("pct_error")).alias("mape"),
    )


def find_incomplete_days(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Return forecast days with fewer than 96 forecast/actual pairs, listing the missing blocks."""
    is_paired = col("forecast").isNotNull() & col("actual").isNotNull()
    daily_counts = (
        join_slots(forecasts, actuals, "full")
        .groupBy("zone_id", day_of().alias("delivery_day"))
        .agg(
            count("forecast").alias("forecast_slots"),
            count("actual").alias("actual_slots"),
            count_if(is_paired).alias("paired_slots"),
            collect_list(when(is_paired, quarter_of_day() + 1)).alias("paired_blocks"),
        )
    )
    missing = array_except(sequence(lit(1), lit(SLOTS_PER_DAY)), "paired_blocks")
    is_incomplete = (col("forecast_slots") > 0) & (col("paired_slots") < SLOTS_PER_DAY)
    return daily_counts.filter(is_incomplete).select(
        *ZONE_DAY_KEYS,
        "forecast_slots",
        "actual_slots",
        "paired_slots",
        missing.alias("missing_blocks"),
    )


def compute_error_rollup(errors: DataFrame) -> DataFrame:
    """Roll up mean errors by zone, month and day part; ``depth`` 0 is the grand total."""
    dimensions = ["zone_id", "month_start", "day_part"]
    # Pre-aggregate at the finest grain so the rollup does not duplicate every slot row per level.
    pre_aggregated = (
        errors.withColumn("month_start", month_of())
        .groupBy(*dimensions)
        .agg(
            count("*").alias("slots"),
            F.sum("abs_error").alias("abs_sum"),
            F.sum(col("forecast") - col("actual")).alias("signed_sum"),
            F.sum("pct_error").alias("pct_sum"),
            count("pct_error").alias("pct_slots"),
        )
    )
    totals = pre_aggregated.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        F.sum("slots").alias("slots"),
        (F.sum("abs_sum") / F.sum("slots")).alias("mae"),
        (F.sum("signed_sum") / F.sum("slots")).alias("bias"),
        try_divide(F.sum("pct_sum"), F.sum("pct_slots")).alias("mape"),
    )
    return totals.select("depth", *dimensions, "slots", "mae", "bias", "mape")


def compute_monthly_band_coverage(
    forecasts: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Compute prediction interval coverage, mean width and pinball losses per zone and month."""
    actual = col("actual")
    lower = col("lower_bound")
    upper = col("upper_bound")
    return (
        join_slots(forecasts.filter(lower.isNotNull() & upper.isNotNull()), actuals)
        .groupBy("zone_id", month_of().alias("month_start"))
        .agg(
            count("*").alias("slots"),
            count_if(actual < lower).alias("below"),
            count_if((actual >= lower) & (actual > upper)).alias("above"),
            count_if(actual.between(lower, upper)).alias("inside"),
            count_if(lower > upper).alias("crossed"),
            avg(upper - lower).alias("mean_width"),
            avg(pinball_loss(actual, lower, LOWER_QUANTILE)).alias("lower_loss"),
            avg(pinball_loss(actual, upper, UPPER_QUANTILE)).alias("upper_loss"),
        )
    )


def compute_skill_vs_persistence(errors: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compare each zone's forecast error with a persistence baseline (the previous day's price)."""
    baseline = actuals.select(
        "zone_id",
        shift_days("slot_ts", 1).alias("slot_ts"),
        col("actual").alias("naive"),
    )
    naive_error = F.abs(col("naive") - col("actual"))
    return (
        join_slots(errors, baseline)
        .groupBy("zone_id")
        .agg(
            count("*").alias("slots"),
            avg("abs_error").alias("model_mae"),
            avg(naive_error).alias("naive_mae"),
            try_divide(avg("abs_error"), avg(naive_error)).alias("mae_ratio"),
            count_if(col("abs_error") < naive_error).alias("wins"),
        )
    )


def compute_recent_days_mape(pairs: DataFrame) -> DataFrame:
    """Compute the MAPE of ``prediction`` against ``actual`` over each series' holdout days.

    The denominator is floored at machine epsilon, so missing a zero price gives a very large error.
    """
    holdout_days = by_market(lambda market: market.holdout_days)
    max_rows = max(market.holdout_days for market in MARKETS.values()) * SLOTS_PER_DAY
    series_window = Window.partitionBy(*SERIES_KEYS)
    row_num = col("age")
    # The literal limit lets each task keep only its latest rows before the shuffle.
    latest = pairs.withColumn(
        "age", row_number().over(series_window.orderBy(desc("slot_ts")))
    ).filter((row_num <= max_rows) & (row_num <= holdout_days * SLOTS_PER_DAY))
    return _compute_daily_mape(latest).filter("recent").drop("recent")


def compute_holdout_mape(predictions: DataFrame, market: Market) -> DataFrame:
    """Compute a model's daily and overall MAPE per zone, with each day's targets and predictions."""
    pairs = predictions.withColumns(
        {"market": lit(market.name), "actual": col("target")}
    )
    sorted_pairs = sort_array(collect_list(struct("slot_ts", "target", "prediction")))
    return _compute_daily_mape(pairs, sorted_pairs.alias("pairs")).select(
        *SERIES_KEYS,
        "delivery_day",
        "recent",
        "slots",
        col("pairs.target").alias("targets"),
        col("pairs.prediction").alias("predictions"),
        "day_mape",
        "overall_mape",
    )


def _compute_daily_mape(pairs: DataFrame, *extra_aggs: Column) -> DataFrame:
    series_window = Window.partitionBy(*SERIES_KEYS)
    denominator = greatest(F.abs("actual"), lit(sys.float_info.epsilon))
    daily = pairs.groupBy(*SERIES_KEYS, day_of().alias("delivery_day")).agg(
        count("*").alias("slots"),
        F.sum(F.abs(col("prediction") - col("actual")) / denominator).alias("error"),
        *extra_aggs,
    )
    overall_error = F.sum("error").over(series_window) / F.sum("slots").over(
        series_window
    )
    days_back = datediff(F.max("delivery_day").over(series_window), "delivery_day")
    return daily.withColumns(
        {
            "day_mape": F.round(100 * (col("error") / col("slots")), 2),
            "overall_mape": F.round(100 * overall_error, 2),
            "recent": days_back < by_market(lambda market: market.holdout_days),
        }
    ).drop("error")
