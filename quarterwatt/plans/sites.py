"""Queries on the weather service's feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterwatt.jobs.ingest_sites import ingest_sites, rebuild_point_in_time
from quarterwatt.operators.columns import to_array_exprs
from quarterwatt.plans.inputs import read_input
from quarterwatt.sources import site_feed
from quarterwatt.sources.sites import WEATHER, SiteCatalog, SiteColumns
from quarterwatt.workspace import Workspace


def ingest_site_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite stored site values from each complete batch's first slot on; return the result."""
    wide_df = ingest_sites(Workspace.scratch(spark, folder))
    return wide_df.selectExpr(
        "slot_ts", *to_array_exprs(SiteColumns.of(wide_df).groups)
    )


def site_feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate responses against the site catalog, quarantine failures and return all statuses."""
    workspace = Workspace.scratch(spark, folder)
    feed_df = read_input(spark, folder, "site_feed")
    table = workspace.table("reports/site_feed_grades")
    status_df = table.overwrite(
        site_feed.grade(site_feed.check(feed_df, _load_site_catalog(spark, folder)))
    ).read()
    feed_with_status_df = feed_df.join(
        status_df.select("response_id", "status"), "response_id"
    )
    workspace.table("quarantine/site_feed").overwrite(
        site_feed.refused(feed_with_status_df)
    )
    return status_df


def site_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the readings for each run and site in long format, in local time."""
    observations_df = site_feed.observations(
        _load_current_site_values(spark, folder, _load_site_catalog(spark, folder))
    )
    table = Workspace.scratch(spark, folder).table("processed/site_observations")
    return table.overwrite(observations_df.drop("fetched_at")).read()


def site_grid_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each complete batch of site forecasts to a 15-minute grid, interpolating gaps."""
    catalog = _load_site_catalog(spark, folder)
    responses_df = site_feed.in_complete_batches(
        _load_current_site_values(spark, folder, catalog), catalog
    )
    return site_feed.grid(responses_df).drop("kind", "slot")


def weather_run_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot each complete weather run in wide format to record what was known at each fetch."""
    catalog = _load_site_catalog(spark, folder)
    responses_df = _load_current_site_values(spark, folder, catalog).filter(
        col("kind") == WEATHER
    )
    grid_df = site_feed.grid(site_feed.in_complete_batches(responses_df, catalog))
    wide_df = site_feed.side_by_side(grid_df, catalog.columns(WEATHER))
    table = Workspace.scratch(spark, folder).table("processed/weather_runs")
    stored_df = table.overwrite(wide_df).read()
    array_exprs = to_array_exprs(SiteColumns.of(stored_df).of_kind(WEATHER).groups)
    return stored_df.selectExpr("run_id", "slot_ts", *array_exprs)


def site_batch_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Report completeness and the count of slots not overwritten later, per run and site kind."""
    catalog = _load_site_catalog(spark, folder)
    batches_df = site_feed.batches(
        _load_current_site_values(spark, folder, catalog), catalog
    )
    return site_feed.lineage(
        read_input(spark, folder, "site_feed"), batches_df, catalog
    )


def weather_revision_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure site forecast drift from the revision used for training, by lead time in days."""
    responses_df = _load_current_site_values(
        spark, folder, _load_site_catalog(spark, folder)
    )
    return site_feed.revision_drift(site_feed.observations(responses_df))


def point_in_time_site_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and store each slot's site readings as of 10:00 on the previous day."""
    return rebuild_point_in_time(Workspace.scratch(spark, folder))


def _load_site_catalog(spark: SparkSession, folder: str) -> SiteCatalog:
    return SiteCatalog(read_input(spark, folder, "sites"))


def _load_current_site_values(
    spark: SparkSession, folder: str, catalog: SiteCatalog
) -> DataFrame:
    validation_df = site_feed.check(read_input(spark, folder, "site_feed"), catalog)
    return site_feed.standing(site_feed.usable(validation_df))
