"""Incremental ingestion of site forecasts into the weather, hydro, solar and wind tables."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from quarterwatt.functions.slots import time_at_slot
from quarterwatt.operators.columns import nan_to_null
from quarterwatt.session import cached, run_in_parallel
from quarterwatt.sinks.files import materialize
from quarterwatt.sinks.table import Table
from quarterwatt.sources import site_feed
from quarterwatt.sources.landing import deduplicate_responses
from quarterwatt.sources.site_feed import BATCH
from quarterwatt.sources.sites import SITE_KINDS, SiteCatalog, SiteColumns
from quarterwatt.workspace import Workspace

RUNS_PER_PERIOD = 64
# Run ID ranges map round-robin to this many partitions, so sparse IDs cannot inflate the file count.
RUN_FOLDERS = 64


@dataclass(frozen=True)
class RewriteBoundary:
    """The range of a table to rewrite for newly stored responses, and its replacement rows.

    Attributes:
        first_period: the earliest partition to rewrite.
        first_slot: the slot number from which batches replace all previously stored history.
        rows: the non-superseded grid rows from ``first_period`` onwards.
    """

    first_period: str
    first_slot: int
    rows: DataFrame

    def periods(self, table: Table) -> list[str]:
        """Return the existing partitions that ``rows`` replace."""
        return [period for period in table.folders() if period >= self.first_period]


class SiteArchive:
    """Archive of valid site responses and the batches they belong to.

    Incomplete batches are retained, so a late response can still complete or revise its batch.
    Responses are partitioned by run ID range, and only partitions affected by new data are read.
    """

    def __init__(self, workspace: Workspace, name: str = "site_responses"):
        self.catalog = SiteCatalog(workspace.landing.read("sites"))
        run_partition = expr(
            f"string(pmod(run_id DIV {RUNS_PER_PERIOD}, {RUN_FOLDERS}))"
        )
        self.responses = Table(workspace.location(f"raw/{name}"), run_partition)
        self.batches = workspace.table(f"raw/{name}_batches")
        self._quarantine = workspace.table(f"quarantine/{name}")

    def add(self, feed: DataFrame) -> None:
        """Validate new responses, store the valid ones and quarantine the rest."""
        if self.responses.exists():
            existing = self.responses.read(self.responses.periods_of(feed))
            feed = feed.join(existing, "response_id", "left_anti")
        next_version = lit(self.responses.version + 1)
        with cached(
            site_feed.check(deduplicate_responses(feed), self.catalog)
        ) as checked:
            valid = site_feed.usable(checked).withColumn("arrived_in", next_version)
            run_in_parallel(
                lambda: self.responses.append(valid),
                lambda: self._quarantine.append_unseen(
                    site_feed.refused(checked), ["response_id"]
                ),
            )
        periods = self.responses.changed_since(self.batches.note("raw_version", 0))
        stored = self.responses.read(periods)
        # Include superseded responses, since a retry may have moved its batch's start later.
        batch_changes = stored.groupBy(*BATCH).agg(
            F.max("arrived_in").alias("touched_in"),
            F.min("first_slot").alias("touched_from"),
        )
        spans = site_feed.spans(site_feed.standing(stored), self.catalog).join(
            batch_changes, list(BATCH)
        )
        if self.batches.exists():
            unchanged = self.batches.read().filter(
                ~self.responses.period.isin(*periods)
            )
            spans = spans.unionByName(unchanged.select(spans.columns))
        self.batches.overwrite(
            site_feed.with_cut_offs(spans), raw_version=self.responses.version
        )
        self.batches.free_own_writes()

    def cut_over(self, table: Table, kind: str | None = None) -> RewriteBoundary | None:
        """Return the changes since a table's ``raw_version``, or None if no complete batch changed."""
        complete_batches = self.batches.read().filter(col("first_slot").isNotNull())
        if kind:
            complete_batches = complete_batches.filter(col("kind") == kind)
        is_pending = col("touched_in") > table.note("raw_version", 0)
        lower_bounds = complete_batches.select(
            time_at_slot(F.min(when(is_pending, col("touched_from")))).alias("slot_ts"),
            F.min("first_slot").alias("first_slot"),
        )
        first_period, first_slot = lower_bounds.select(
            table.period, "first_slot"
        ).first()
        if first_period is None:
            return None

        is_affected = table.period >= first_period
        affected = complete_batches.withColumn(
            "slot_ts", time_at_slot("last_slot")
        ).filter(is_affected)
        responses = self.responses.read(self.responses.periods_of(affected))
        rows = site_feed.grid(site_feed.surviving(responses, affected))
        return RewriteBoundary(first_period, first_slot, rows.filter(is_affected))


def get_site_table(workspace: Workspace, kind: str) -> Table:
    """Return a site kind's table, which has one row per slot with at least one non-null value."""
    return workspace.table(f"processed/{kind}", by="slot_ts")


def seed_site_values(workspace: Workspace, kind: str) -> Table:
    """Return a site kind's table, seeding it from the landed history if missing."""
    table = get_site_table(workspace, kind)
    if not table.exists():
        table.overwrite(_load_landed_values(workspace, kind))
    return table


def archive_site_feed(workspace: Workspace) -> SiteArchive:
    """Archive the landed responses and report the batches skipped because of missing sites."""
    archive = SiteArchive(workspace)
    archive.catalog.check_names()
    feed = workspace.landing.read("site_feed")
    archive.add(feed)
    lineage = site_feed.lineage(feed, archive.batches.read(), archive.catalog)
    skipped = lineage.filter(col("missing_sites") > 0).select(*BATCH, "missing_sites")
    workspace.table("reports/skipped_site_batches").overwrite(skipped)
    return archive


def apply_site_batches(workspace: Workspace, archive: SiteArchive, kind: str) -> Table:
    """Apply all pending batches of a site kind to its table in one atomic write."""
    table = seed_site_values(workspace, kind)
    boundary = archive.cut_over(table, kind)
    if boundary is None:
        return table
    new_rows = site_feed.side_by_side(
        boundary.rows, archive.catalog.columns(kind)
    ).drop("run_id")
    periods = boundary.periods(table)
    retained = table.read(periods).filter(
        col("slot_ts") < time_at_slot(lit(boundary.first_slot))
    )
    merged = retained.unionByName(
        _drop_all_null_rows(new_rows), allowMissingColumns=True
    )
    return table.replace_periods(merged, periods, raw_version=archive.responses.version)


def ingest_sites(workspace: Workspace) -> DataFrame:
    """Update all four site tables and return them joined in wide format."""
    archive, *_ = run_in_parallel(
        partial(archive_site_feed, workspace),
        *(partial(seed_site_values, workspace, kind) for kind in SITE_KINDS),
    )
    run_in_parallel(
        *(partial(apply_site_batches, workspace, archive, kind) for kind in SITE_KINDS)
    )
    return load_site_values(workspace)


def load_site_values(workspace: Workspace) -> DataFrame:
    """Join all site tables on ``slot_ts``, falling back to the landed history for missing tables."""
    tables = {kind: get_site_table(workspace, kind) for kind in SITE_KINDS}
    if not any(table.exists() for table in tables.values()):
        return workspace.landing.read("weather_history")
    dfs = (
        t.read() if t.exists() else _load_landed_values(workspace, k)
        for k, t in tables.items()
    )
    return reduce(lambda acc, df: acc.join(df, "slot_ts", "full"), dfs)


def point_in_time_table(workspace: Workspace) -> Table:
    """Return the wide table of all site values as known at each day-ahead forecast deadline."""
    return workspace.table("processed/sites_as_known", by="slot_ts")


def rebuild_point_in_time(workspace: Workspace) -> DataFrame:
    """Rebuild the point-in-time table, ignoring later revisions; return its values in long format."""
    catalog = SiteCatalog(workspace.landing.read("sites"))
    checked = site_feed.check(workspace.landing.read("site_feed"), catalog)
    with cached(site_feed.standing(site_feed.usable(checked))) as responses:
        readings = materialize(site_feed.as_known_when_due(responses, catalog))
    columns = {
        name: pivot_key
        for kind in SITE_KINDS
        for name, pivot_key in catalog.columns(kind).items()
    }
    single_batch = readings.withColumns(dict.fromkeys(BATCH, lit("all")))
    wide = site_feed.side_by_side(single_batch, columns).drop("run_id")
    point_in_time_table(workspace).overwrite(wide)
    return readings.select(
        "site_id", "feature", "slot_ts", "run_id", "known_at", "reading"
    )


def _load_landed_values(workspace: Workspace, kind: str) -> DataFrame:
    history = workspace.landing.read("weather_history")
    columns = SiteColumns.of(history).of_kind(kind).names
    return _drop_all_null_rows(nan_to_null(history.select("slot_ts", *columns)))


def _drop_all_null_rows(df: DataFrame) -> DataFrame:
    return df.dropna(
        how="all", subset=[name for name in df.columns if name != "slot_ts"]
    )
