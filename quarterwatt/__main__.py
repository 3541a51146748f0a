"""Command-line entry point: ``python -m quarterwatt JOB --base FOLDER``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from quarterwatt.jobs import (
    corrections,
    daily,
    forecast,
    ingest,
    ingest_sites,
    load_json,
    matrices,
    monitoring,
    portable,
    regimes,
    replay,
    reports,
    sheets,
    train,
)
from quarterwatt.markets import MARKETS
from quarterwatt.models.selection import N_FEATURES, N_TRIALS
from quarterwatt.session import build_session
from quarterwatt.sources.site_feed import UTC_OFFSET_MINUTES
from quarterwatt.streaming import closed_slots, forecasts, prices, readings, responses
from quarterwatt.streaming.upserts import Pace
from quarterwatt.workspace import GRAINS, Workspace

DATED_JOBS = {
    "forecast-dam": forecast.forecast_dam,
    "forecast-direction": forecast.forecast_direction,
    "report-dam": reports.extend_dam_report,
    "report-direction": reports.extend_direction_report,
    "daily": daily.run_day,
    "export-sheets": sheets.export_sheets,
    "drift": monitoring.report_drift,
    "bundle": portable.build_bundle,
    "forest": portable.build_fan,
}
UNDATED_JOBS = {
    "ingest": ingest.ingest_all,
    "load-json": load_json.load_json_feeds,
    "report-periods": regimes.report_periods,
    "sites-as-known": ingest_sites.rebuild_point_in_time,
    "merge-corrections": corrections.merge_corrections,
    "refresh-features": corrections.refresh_price_features,
}
STREAMS = {
    "market-feed": prices.follow_market_feed,
    "directions": prices.follow_directions,
    "daily-stats": prices.follow_daily_stats,
    "newest-features": prices.follow_newest_features,
    "direction-calls": forecasts.follow_direction_calls,
    "dam-accuracy": forecasts.follow_dam_accuracy,
    "scores": forecasts.follow_scores,
    "site-feed": readings.follow_site_feed,
    "ticks": readings.follow_ticks,
    "responses": responses.forward_responses,
    "closed-slots": closed_slots.close_slots,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    today = (datetime.now(UTC) + timedelta(minutes=UTC_OFFSET_MINUTES)).date()
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--base", required=True, help="the workspace folder")
    common.add_argument(
        "--landing", help="the folder of the inputs (default: BASE/landing)"
    )
    common.add_argument(
        "--json-feeds", help="take the three feeds from this folder of JSON files"
    )
    common.add_argument(
        "--grain", choices=GRAINS, default="month", help="period of stored tables"
    )
    common.add_argument(
        "--as-of", type=date.fromisoformat, default=today, help="default: today"
    )
    common.add_argument(
        "--sites-as-known", action="store_true", help="use point-in-time weather"
    )

    parser = argparse.ArgumentParser(
        prog="quarterwatt", description="Electricity price forecasts."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (UNDATED_JOBS | DATED_JOBS).items():
        subparsers.add_parser(name, parents=[common], help=job.__doc__.splitlines()[0])
    matrix_parser = subparsers.add_parser(
        "matrix", parents=[common], help="Store a market's training matrix."
    )
    matrix_parser.add_argument("market", choices=MARKETS)
    train_parser = subparsers.add_parser(
        "train", parents=[common], help="Train and save a market's model."
    )
    train_parser.add_argument("market", choices=MARKETS)
    train_parser.add_argument(
        "--trials", type=int, default=N_TRIALS, help="settings to try"
    )
    train_parser.add_argument(
        "--features", type=int, default=N_FEATURES, help="features to select"
    )
    train_parser.add_argument(
        "--export", action="store_true", help="only tune; store the best trees"
    )
    fan_parser = subparsers.add_parser(
        "fan", parents=[common], help="Serve quantiles from the saved forest."
    )
    fan_parser.add_argument(
        "--levels", type=float, nargs="+", default=portable.FAN_LEVELS
    )
    replay_parser = subparsers.add_parser(
        "replay", parents=[common], help="Catch up on missed operating days."
    )
    replay_parser.add_argument(
        "first", type=date.fromisoformat, help="the first day; --as-of is the last"
    )
    stream_parser = subparsers.add_parser(
        "stream", parents=[common], help="Keep a table current from a stream."
    )
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="default: all new files"
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute' (default: catch up and end)"
    )
    return parser


def run(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Run the selected job and return its result."""
    if args.job in UNDATED_JOBS:
        return UNDATED_JOBS[args.job](workspace)
    if args.job in DATED_JOBS:
        return DATED_JOBS[args.job](workspace, args.as_of)
    if args.job == "stream":
        trigger = Pace(args.files_per_batch, args.interval)
        return STREAMS[args.stream](workspace, trigger).read()
    if args.job == "fan":
        return portable.forecast_fan(workspace, args.as_of, args.levels)
    if args.job == "replay":
        return replay.replay_days(workspace, args.first, args.as_of)
    market = MARKETS[args.market]
    if args.job == "matrix":
        return matrices.training_matrix(workspace, market, args.as_of)
    training = train.Training(workspace, market, args.as_of, args.trials, args.features)
    return training.best_trees() if args.export else training.run()


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quarterwatt").setLevel(logging.INFO)
    workspace_args = args.base, args.landing, args.grain, args.sites_as_known
    run(Workspace(build_session(), *workspace_args, args.json_feeds), args).show()


if __name__ == "__main__":
    main()
