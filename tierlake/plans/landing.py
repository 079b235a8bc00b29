"""Landing: ingest each raw source into the lake with a schema and a load timestamp, without cleaning it."""

from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.values import utc_date
from tierlake.operators.cleaning import with_load_timestamp
from tierlake.operators.versions import growth_by_date
from tierlake.runtime.threads import map_concurrently
from tierlake.schemas import LOAD_TIME, PANEL_KEY
from tierlake.sources.files import (
    ALL,
    SOURCES,
    Source,
    tune_for_small_files,
    source_names,
)
from tierlake.sources.lake import LANDING, Lake
from tierlake.sources.tables import BuildReport, Table

LOAD_DATE = "load_date"


def ingest_sources(
    lake: Lake,
    raw_dir: str,
    source: str = ALL,
    *,
    force: bool = False,
    load_time: datetime | None = None,
    sources: Mapping[str, Source] = SOURCES,
) -> dict[str, BuildReport]:
    """Ingest one or all sources, each as a full snapshot that overwrites the previous one.

    Sources with a complete landing table are skipped unless `force` is set. Use `sources` to override
    the default locations, formats or JSON keys.
    """
    load_time = load_time or datetime.now(UTC)

    def ingest_source(name: str) -> BuildReport:
        return lake.table(LANDING, name).build(
            lambda: with_load_timestamp(
                sources[name].read(lake.spark, raw_dir), LOAD_TIME, load_time
            ),
            force,
        )

    names = source_names(source)
    with tune_for_small_files(lake.spark):
        return dict(zip(names, map_concurrently(lake.spark, ingest_source, names)))


def archive_loads(history_table: Table, landed_df: DataFrame) -> int:
    """Archive landed rows partitioned by load date, for sources that must retain their full load history.

    `landed_df` must contain complete days: a redelivered date overwrites its existing partition. All other
    partitions are left untouched.
    """
    return history_table.overwrite_partitions(
        landed_df.withColumn(LOAD_DATE, utc_date(LOAD_TIME))
    )


def read_as_of(history_table: Table, as_of_date: date) -> DataFrame:
    """Return rows loaded on or before `as_of_date`. Later partitions are pruned."""
    return history_table.read().filter(F.col(LOAD_DATE) <= as_of_date)


def load_growth(history_table: Table) -> DataFrame:
    """Count rows per load date, along with the rows and neighbourhood-years that `read_as_of` would return."""
    return growth_by_date(history_table.read(), LOAD_DATE, PANEL_KEY)
