"""Load a workspace's model inputs and maintain its stored training matrices."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from quarterwatt.features.matrix import MarketInputs
from quarterwatt.jobs.ingest_markets import load_price_history, get_price_table
from quarterwatt.jobs.ingest_sites import (
    point_in_time_table,
    get_site_table,
    load_site_values,
)
from quarterwatt.jobs.regimes import load_landed_intervals
from quarterwatt.markets import MARKETS, ZONE_KEYS, ZONE_SLOT_KEYS, Market
from quarterwatt.sources.sites import SITE_KINDS
from quarterwatt.workspace import Workspace

# By default, ORC uses 8 KB compression buffers for a table this wide, too small to compress well.
_ORC_OPTIONS = {
    "compression": "zstd",
    "orc.compress.size": 65536,
    "orc.buffer.size.enforce": True,
}


def load_model_inputs(
    workspace: Workspace, market: Market, as_of: date
) -> MarketInputs:
    """Load a market's inputs from the processed tables, or the landed history before any ingestion.

    Price caps from the landed 'intervals' dataset override the exchange's known caps.
    """
    use_point_in_time = workspace.sites_as_known
    sites = (
        point_in_time_table(workspace).read()
        if use_point_in_time
        else load_site_values(workspace)
    )
    return MarketInputs(
        load_price_history(workspace),
        sites,
        market,
        as_of,
        load_landed_intervals(workspace),
    )


def training_matrix(workspace: Workspace, market: Market, as_of: date) -> DataFrame:
    """Return the stored matrix, with one column per feature, rebuilding it if its inputs changed."""
    # ORC writes column by column, which for 600 columns is several times faster than Parquet. Rows
    # are already clustered by consecutive days, so the partitioned write needs no extra shuffle.
    table = workspace.table(f"features/{market.name}_matrix", by="slot_ts")
    sort_columns = ["slot_ts", *ZONE_KEYS]
    table = replace(
        table,
        file_format="orc",
        rebalance=False,
        runs_of=sort_columns,
        options=_ORC_OPTIONS,
    )
    input_versions = _get_input_versions(workspace, as_of)
    if table.note("built_from") != input_versions:
        matrix = (
            load_model_inputs(workspace, market, as_of)
            .training_matrix()
            .drop("target_slot")
        )
        table.overwrite(matrix, built_from=input_versions)
    return table.read()


def get_feature_columns(matrix: DataFrame) -> list[str]:
    """Return a stored matrix's feature column names, excluding the keys and the target."""
    return [name for name in matrix.columns if name not in (*ZONE_SLOT_KEYS, "target")]


def _get_input_versions(workspace: Workspace, as_of: date) -> list:
    tables = [get_price_table(workspace, market) for market in MARKETS.values()]
    if workspace.sites_as_known:
        tables.append(point_in_time_table(workspace))
    else:
        tables += [get_site_table(workspace, kind) for kind in SITE_KINDS]
    locations = map(
        workspace.landing.location, ("market_history", "weather_history", "intervals")
    )
    return [
        str(as_of),
        *(table.version for table in tables),
        *(location.stamp() for location in locations),
    ]
