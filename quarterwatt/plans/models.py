"""Queries that fit models. These have no SQL equivalent, so the tests check holdout accuracy."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.jobs import portable, studies
from quarterwatt.jobs.daily import run_day
from quarterwatt.jobs.forecast import forecast_dam, forecast_direction
from quarterwatt.jobs.monitoring import report_drift
from quarterwatt.jobs.replay import replay_days
from quarterwatt.jobs.train import Training, holdout_report
from quarterwatt.markets import DAM, RTM
from quarterwatt.plans.inputs import FEEDS_AS_OF, HISTORY_AS_OF
from quarterwatt.session import run_in_parallel
from quarterwatt.workspace import Workspace


def train_dam_models(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Select, tune and save the day-ahead point and interval models; return holdout predictions."""
    return Training(Workspace.scratch(spark, folder), DAM, as_of).run()


def train_rtm_model(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Select, tune and save the real-time model; return holdout predictions."""
    return Training(Workspace.scratch(spark, folder), RTM, as_of).run()


def holdout_mape_report(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Report daily and overall holdout MAPE for both markets, along with the predictions."""
    build_report = partial(
        holdout_report, Workspace.scratch(spark, folder), as_of=as_of
    )
    dam_df, rtm_df = run_in_parallel(
        partial(build_report, DAM), partial(build_report, RTM)
    )
    return dam_df.unionByName(rtm_df)


def tuned_quantile_models(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Fit and save the tuned P10 and P90 models; return their boosting progress for each row."""
    return Training(Workspace.scratch(spark, folder), DAM, as_of).tuned_band()


def feature_drift_report(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Report feature drift between the training period and the latest days for both markets."""
    return report_drift(Workspace.scratch(spark, folder), as_of)


def forecast_dam_day(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Forecast, store and publish each zone's next day-ahead prices with prediction intervals."""
    return forecast_dam(Workspace.scratch(spark, folder), as_of)


def forecast_direction_day(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Forecast the higher-priced market per zone and upcoming slot; store and publish the result."""
    return forecast_direction(Workspace.scratch(spark, folder), as_of)


def daily_cycle(
    spark: SparkSession, folder: str, as_of: date = FEEDS_AS_OF
) -> DataFrame:
    """Run the daily pipeline (ingestion, both forecasts, both reports) and return the forecasts."""
    return run_day(Workspace.scratch(spark, folder), as_of)


def feature_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all day-ahead features by boosted-tree split count and identify the top ten."""
    return Training(Workspace.scratch(spark, folder), DAM, HISTORY_AS_OF).ranking()


def boosting_early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Train on all features with early stopping on validation error; return the learning curve."""
    return Training(
        Workspace.scratch(spark, folder), DAM, HISTORY_AS_OF
    ).learning_curve()


def hyperparameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return 50 day-ahead hyperparameter trials with their validation errors, flagging the best."""
    trials_df = Training(Workspace.scratch(spark, folder), DAM, HISTORY_AS_OF).trials()
    return trials_df.drop("l1", "l2", "max_leaves", "redraw_rounds")


def penalised_tree_export(spark: SparkSession, folder: str) -> DataFrame:
    """Tune all twelve hyperparameters and export the best model's tree nodes for auditing."""
    return Training(Workspace.scratch(spark, folder), DAM, HISTORY_AS_OF).best_trees()


def quantile_band_model(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Predict the P10 and P90 bounds of the next-day price on the holdout days."""
    return studies.evaluate_band(Workspace.scratch(spark, folder), as_of)


def saved_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Load a saved model and score the full feature history, for backfills and audits."""
    return studies.backfill_scores(Workspace.scratch(spark, folder), HISTORY_AS_OF)


def per_zone_models(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Fit one day-ahead model per zone with enough history; return holdout predictions."""
    return studies.evaluate_zone_models(Workspace.scratch(spark, folder), as_of)


def walk_forward_backtest(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Backtest the last eight operating days, training each model only on data available then."""
    return studies.run_walk_forward(Workspace.scratch(spark, folder), as_of)


def direction_backtest(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Compare the direction forecast from the two models with actuals on ten holdout days."""
    return studies.backtest_directions(Workspace.scratch(spark, folder), as_of)


def portable_model_bundle(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Encode and score the feature matrix with a saved bundle of fitted encoders and trees."""
    return portable.build_bundle(Workspace.scratch(spark, folder), as_of)


def quantile_forest_fan(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Return seven next-day price quantiles and the forest's leaf assignments per holdout row."""
    return portable.build_fan(Workspace.scratch(spark, folder), as_of)


def replay_and_grade_days(
    spark: SparkSession,
    folder: str,
    start_date: date = HISTORY_AS_OF,
    end_date: date = FEEDS_AS_OF,
) -> DataFrame:
    """Replay missed days and evaluate their forecast documents against actual clearing prices."""
    return replay_days(Workspace.scratch(spark, folder), start_date, end_date)
