"""Offline model studies on historical data: prediction bands, backfills, zone models and backtests.

Studies save their models to separate paths and never overwrite those used by the forecast jobs.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, least, lit

from quarterwatt.forecasting.accuracy import join_slots
from quarterwatt.forecasting.directions import compute_actual_directions
from quarterwatt.forecasting.postprocess import point_forecast, with_direction
from quarterwatt.functions.slots import SLOTS_PER_DAY, day_of, shift_days
from quarterwatt.jobs.ingest_markets import load_price_history
from quarterwatt.jobs.matrices import load_model_inputs
from quarterwatt.jobs.train import at_delivery
from quarterwatt.markets import DAM, RTM, ZONE_KEYS, ZONE_SLOT_KEYS, Market
from quarterwatt.models import boosting, per_zone
from quarterwatt.models.model import ModelStore
from quarterwatt.models.settings import DEFAULT_PARAMS, get_default_features
from quarterwatt.operators.splits import split_by_fraction, split_by_holdout
from quarterwatt.session import run_in_parallel
from quarterwatt.sinks.files import materialize
from quarterwatt.workspace import Workspace

MIN_ZONE_ROWS = 10 * SLOTS_PER_DAY


def evaluate_band(workspace: Workspace, as_of: date) -> DataFrame:
    """Fit and save the day-ahead quantile model, and predict bounds for the recent holdout days."""
    matrix, features = _build_untuned_matrix(workspace, DAM, as_of)
    split_df = materialize(split_by_holdout(matrix, ZONE_KEYS, DAM.holdout_days, as_of))
    train_df = split_df.filter("split = 'train'")
    scored_df = _empty_predictions(split_df)
    if not train_df.isEmpty():
        model = boosting.fit(
            train_df, features, DEFAULT_PARAMS, boosting.BAND_QUANTILES
        )
        ModelStore(workspace.location("models/dam/band_study")).save(model)
        scored_df = model.score(split_df.filter("evaluated"))
    return scored_df.select(
        "zone_id",
        shift_days("slot_ts", DAM.horizon_days).alias("slot_ts"),
        "target",
        least("raw_lower", "raw_upper").alias("lower_bound"),
        greatest("raw_lower", "raw_upper").alias("upper_bound"),
    )


def backfill_scores(workspace: Workspace, as_of: date) -> DataFrame:
    """Fit and save a day-ahead model on the train split, then reload it and store scores for all rows."""
    matrix, features = _build_untuned_matrix(workspace, DAM, as_of)
    split_df = materialize(split_by_fraction(matrix, ZONE_KEYS))
    train_df = split_df.filter("split = 'train'")
    scored_df = _empty_predictions(split_df)
    if not train_df.isEmpty():
        store = ModelStore(workspace.location("models/dam/backfill"))
        store.save(boosting.fit(train_df, features, DEFAULT_PARAMS))
        scored_df = store.load().score(split_df)
    scores = scored_df.select(
        *ZONE_SLOT_KEYS, "split", "target", col("raw_point").alias("prediction")
    )
    return workspace.table("forecasts/dam_backfill").overwrite(scores).read()


def evaluate_zone_models(workspace: Workspace, as_of: date) -> DataFrame:
    """Fit a day-ahead model per zone, and predict each zone's holdout days.

    The models are saved as rows of 'models/dam/zones'. Zones with too few training rows are
    written to 'reports/dam_short_zones'.
    """
    features = per_zone.get_zone_features(DAM)
    inputs = load_model_inputs(workspace, DAM, as_of).narrowed_to(features)
    matrix = materialize(inputs.training_matrix(features))
    split_df = materialize(split_by_holdout(matrix, ZONE_KEYS, DAM.holdout_days, as_of))
    train_df = split_df.filter("split = 'train'")
    train_counts = materialize(
        train_df.groupBy(*ZONE_KEYS).agg(count("*").alias("train_rows"))
    )
    holdout_df = split_df.filter("evaluated").join(train_counts, "zone_id")
    eligible_zones = train_counts.filter(col("train_rows") >= MIN_ZONE_ROWS)

    zones = (
        load_price_history(workspace)
        .select(*ZONE_KEYS)
        .distinct()
        .join(train_counts, "zone_id", "left")
    )
    ineligible_zones = zones.fillna({"train_rows": 0}).filter(
        col("train_rows") < MIN_ZONE_ROWS
    )
    zone_models = per_zone.fit_zone_models(
        train_df.join(eligible_zones, "zone_id", "left_semi"), features
    )
    model_table, _ = run_in_parallel(
        lambda: workspace.table("models/dam/zones").overwrite(zone_models),
        lambda: workspace.table("reports/dam_short_zones").overwrite(ineligible_zones),
    )
    scored_df = per_zone.score_zones(holdout_df, model_table.read(), features)
    return at_delivery(scored_df, DAM).select(
        *ZONE_SLOT_KEYS, "train_rows", "target", "prediction"
    )


def run_walk_forward(
    workspace: Workspace, as_of: date, days: int = DAM.holdout_days
) -> DataFrame:
    """Backtest the days before ``as_of``: refit on each day's available data and forecast the next day."""
    matrix, features = _build_untuned_matrix(workspace, DAM, as_of)

    def run_fold(run_date: date) -> DataFrame:
        # After a data gap a target is more than a day ahead, so filter on it too to prevent leakage.
        train_df = matrix.filter(
            (day_of() < run_date) & (day_of("target_slot") <= run_date)
        )
        test_df = matrix.filter(day_of() == run_date)
        train_count = train_df.count()
        scored_df = (
            boosting.fit(train_df, features, DEFAULT_PARAMS).score(test_df)
            if train_count
            else _empty_predictions(test_df)
        )
        return at_delivery(scored_df, DAM).select(
            *ZONE_SLOT_KEYS,
            lit(run_date).alias("run_date"),
            lit(train_count).cast("bigint").alias("train_rows"),
            "target",
            "prediction",
        )

    result, *remaining_folds = run_in_parallel(
        *(partial(run_fold, as_of - timedelta(n + 1)) for n in range(days))
    )
    for fold_df in remaining_folds:
        result = result.unionByName(fold_df)
    return result


def backtest_directions(
    workspace: Workspace, as_of: date, days: int = RTM.holdout_days
) -> DataFrame:
    """Backtest direction forecasts for the days before ``as_of``; ``hit`` flags the correct ones.

    The day-ahead and real-time models are each fitted once, on data before the backtest window.
    """
    first_day = as_of - timedelta(days)
    train_cutoff = first_day - timedelta(RTM.horizon_days)

    def forecast_market(market: Market) -> DataFrame:
        matrix, features = _build_untuned_matrix(workspace, market, as_of)
        train_df = matrix.filter(day_of() < train_cutoff)
        scored_df = _empty_predictions(matrix)
        if not train_df.isEmpty():
            model = boosting.fit(train_df, features, DEFAULT_PARAMS)
            scored_df = model.score(matrix.filter(day_of() >= train_cutoff))
        forecast = point_forecast("raw_point").alias(market.forecast)
        return at_delivery(scored_df, market).select(*ZONE_SLOT_KEYS, forecast)

    dam, rtm = run_in_parallel(
        partial(forecast_market, DAM), partial(forecast_market, RTM)
    )
    actuals = compute_actual_directions(
        load_price_history(workspace).filter(day_of() >= first_day), as_of
    )
    directions = with_direction(
        join_slots(join_slots(actuals.select(*ZONE_SLOT_KEYS, "actual"), dam), rtm)
    )
    return directions.withColumn(
        "hit", (col("dir_forecast") == col("actual")).cast("int")
    )


def _build_untuned_matrix(
    workspace: Workspace, market: Market, as_of: date
) -> tuple[DataFrame, list[str]]:
    inputs = load_model_inputs(workspace, market, as_of)
    features = get_default_features(inputs)
    return materialize(inputs.narrowed_to(features).training_matrix(features)), features


def _empty_predictions(rows: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the scored schema, for when there is no training data."""
    null_double = lit(None).cast("double")
    return rows.limit(0).withColumns(
        dict.fromkeys(boosting.POINT_AND_BAND, null_double)
    )
