"""Query for the sheets exported to fixed paths for external consumers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.jobs.sheets import export_sheets
from quarterwatt.markets import SERIES_SLOT_KEYS
from quarterwatt.operators.versions import get_earliest_records
from quarterwatt.plans.inputs import HISTORY_AS_OF, read_input
from quarterwatt.workspace import Workspace


def current_sheets(
    spark: SparkSession, folder: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Export the earliest and then the latest forecast versions, and return the final sheets."""
    workspace = Workspace.scratch(spark, folder)
    scores_df = read_input(spark, folder, "model_scores")
    export_sheets(
        workspace, as_of, get_earliest_records(scores_df, SERIES_SLOT_KEYS, "score_id")
    )
    return export_sheets(workspace, as_of)
