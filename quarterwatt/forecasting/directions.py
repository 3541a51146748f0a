"""Accuracy metrics for direction forecasts, which predict which market will clear higher."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    try_divide,
)

from quarterwatt.forecasting.accuracy import join_slots
from quarterwatt.functions.prices import DIRECTIONS, direction
from quarterwatt.functions.slots import day_of, midnight
from quarterwatt.markets import DAM, RTM, ZONE_SLOT_KEYS
from quarterwatt.operators.versions import get_latest_records
from quarterwatt.sources.market_history import pivot_markets


def compute_actual_directions(
    history: DataFrame, before: date | None = None
) -> DataFrame:
    """Return the slots priced in both markets, with their ``spread`` and ``actual`` direction."""
    if before:
        history = history.filter(col("slot_ts") < midnight(before))
    dam, rtm = col(DAM.price), col(RTM.price)
    return pivot_markets(history, ["mcp"]).withColumns(
        {"spread": dam - rtm, "actual": direction(dam, rtm)}
    )


def evaluate_predictions(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Join non-null predictions to actuals and flag the correct ones in ``is_right``."""
    non_null = predictions.filter(col("forecast").isNotNull())
    return join_slots(non_null, actuals).withColumn(
        "is_right", col("forecast") == col("actual")
    )


def compute_daily_accuracy(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Count evaluated ``slots`` and correct predictions (``accuracy``) per zone and day."""
    by_day = evaluate_predictions(predictions, actuals).groupBy(
        "zone_id", day_of().alias("delivery_day")
    )
    return by_day.agg(count("*").alias("slots"), count_if("is_right").alias("accuracy"))


def compute_confusion_matrix(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute the full 3x3 confusion matrix per zone; ``share`` is normalised by predicted class."""

    def build_cell(predicted: int, actual: int):
        is_predicted = col("forecast") == predicted
        slot_count = count_if(is_predicted & (col("actual") == actual))
        return struct(
            lit(predicted).alias("called"),
            lit(actual).alias("actual"),
            slot_count.alias("slots"),
            try_divide(slot_count, count_if(is_predicted)).alias("share"),
        )

    cells = array(
        *(
            build_cell(predicted, actual)
            for predicted in DIRECTIONS
            for actual in DIRECTIONS
        )
    )
    return (
        evaluate_predictions(
            predictions.filter(col("forecast").isin(*DIRECTIONS)), actuals
        )
        .groupBy("zone_id")
        .agg(cells.alias("cells"))
        .select("zone_id", inline("cells"))
    )


def compute_revision_outcomes(records: DataFrame, actuals: DataFrame) -> DataFrame:
    """Count correct predictions, and fixes and regressions of the prior one, per zone and revision."""
    revisions = get_latest_records(
        records.filter(col("revision").isNotNull()),
        [*ZONE_SLOT_KEYS, "revision"],
        "record_id",
    )
    is_right = col("is_right")
    was_right = col("was_right")
    revision_window = Window.partitionBy(*ZONE_SLOT_KEYS).orderBy("revision")
    return (
        evaluate_predictions(revisions, actuals)
        .withColumn("was_right", lag(is_right).over(revision_window))
        .groupBy("zone_id", "revision")
        .agg(
            count("*").alias("calls"),
            count_if(is_right).alias("matches"),
            count_if(is_right & ~was_right).alias("repaired"),
            count_if(~is_right & was_right).alias("spoiled"),
        )
    )
