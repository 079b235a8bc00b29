"""A density table with one current row per neighbourhood and year, maintained by upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.values import all_not_null
from tierlake.operators.versions import KEPT, latest_per_key, select_upserts
from tierlake.schemas import LOAD_TIME, PANEL_KEY
from tierlake.settings import DENSITY_FEATURES
from tierlake.sources.lake import FORMATTED, Lake
from tierlake.sources.tables import Table

# The latest load replaces the entire row. The measures only break ties within a load.
VERSION = (LOAD_TIME, *DENSITY_FEATURES)
ACTION = "merge_action"


def current_density_table(lake: Lake) -> Table:
    return lake.table(FORMATTED, "current_density")


def latest_density(landed: DataFrame) -> DataFrame:
    """Return the latest record for each neighbourhood and year."""
    return latest_per_key(landed.filter(all_not_null(PANEL_KEY)), PANEL_KEY, VERSION)


def reset_density(lake: Lake, landed: DataFrame) -> int:
    """Overwrite the table with the latest landed record for each key."""
    return current_density_table(lake).overwrite(
        latest_density(landed).withColumn(ACTION, F.lit(KEPT))
    )


def merge_density(lake: Lake, landed: DataFrame) -> None:
    """Upsert late-arriving and corrected rows. Only changed buckets are rewritten, so a rerun rewrites nothing."""
    current_density_table(lake).upsert(
        latest_density(landed),
        PANEL_KEY,
        lambda target_df, changes_df: select_upserts(
            changes_df, target_df, PANEL_KEY, VERSION, ACTION
        ),
    )
