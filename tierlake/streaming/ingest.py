"""Incremental ingestion of source data, replacing a daily full reload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlake.operators.cleaning import with_load_timestamp, filter_period_range
from tierlake.operators.joins import join_skewed, join_lookup, union_tables
from tierlake.plans.formatting import clean_density, clean_income, clean_price
from tierlake.runtime.frames import materialise
from tierlake.runtime.storage import scratch_scope
from tierlake.schemas import BATCH, LOAD_TIME, PANEL_KEY, YEAR
from tierlake.settings import AnalysisConfig
from tierlake.sources.files import SOURCES, parse_json_lines
from tierlake.sources.lake import LIVE, Lake
from tierlake.streaming.arrivals import read_table_stream
from tierlake.streaming.sinks import (
    write_running_totals,
    append_to,
    write_batch,
    for_each_batch,
)

SOURCE = "source_name"


def land_prices(
    lake: Lake, lines_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Parse JSON lines from the `value` column and append them to `live/landed_price` with the batch timestamp."""
    source = SOURCES["price"]
    parsed_df = source.with_safe_names(parse_json_lines(lines_df, source.raw_schema))
    return append_to(
        lake.table(LIVE, "landed_price"),
        with_load_timestamp(parsed_df, LOAD_TIME),
        interval,
    )


def format_prices(lake: Lake, interval: str | None = None) -> StreamingQuery:
    """Stream the output of `land_prices` and append cleaned yearly prices to `live/price`."""
    landed_df = read_table_stream(lake.table(LIVE, "landed_price"))
    return append_to(lake.table(LIVE, "price"), clean_price(landed_df), interval)


def upsert_income(
    lake: Lake,
    landed_df: DataFrame,
    analysis: AnalysisConfig = AnalysisConfig(),
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest valid income record for each neighbourhood and year into `live/income`.

    Records are ordered by load time, not arrival time. Ties are broken by the highest `rfd_index`.
    """

    def get_latest_income(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*PANEL_KEY)
            .agg(
                F.max(F.struct(LOAD_TIME, "rfd_index")).alias("latest"),
                F.sum("n_received").alias("n_received"),
            )
            .select(*PANEL_KEY, "latest.*", "n_received")
        )

    valid_df = clean_income(landed_df, analysis, keep=[LOAD_TIME]).filter(
        F.col(YEAR).isNotNull()
    )
    updates_df = valid_df.withColumn("n_received", F.lit(1)).select(
        *PANEL_KEY, LOAD_TIME, "rfd_index", "n_received"
    )
    return write_running_totals(
        lake.table(LIVE, "income"), updates_df, PANEL_KEY, get_latest_income, interval
    )


def join_features(
    lake: Lake,
    landed_income_df: DataFrame,
    landed_density_df: DataFrame,
    analysis: AnalysisConfig = AnalysisConfig(),
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally join income and density on `PANEL_KEY`, writing matches to `live/ready_features`.

    Either side may arrive years before the other, so both are stored in `live/feature_halves` and each
    batch reads only the buckets for its keys. A stream-stream join would require unbounded state and
    could not split a hot key across tasks.
    """
    buffer_table = lake.table(LIVE, "feature_halves")
    features_table = lake.table(LIVE, "ready_features")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(buffer_table, batch_df, batch_id)
        new_df = buffer_table.read().filter(F.col(BATCH) == batch_id)
        with scratch_scope(lake.spark):
            if batch_id:
                joined_df = _join_incremental(
                    new_df,
                    buffer_table.read_beside(new_df).filter(F.col(BATCH) < batch_id),
                )
            else:
                joined_df = _join_income_density(income=new_df, density=new_df)
            write_batch(
                features_table,
                joined_df.withColumn("ready_at", F.greatest("income_at", LOAD_TIME)),
                batch_id,
                compact=False,
            )

    income_df = clean_income(landed_income_df, analysis, keep=[LOAD_TIME]).select(
        *PANEL_KEY, "rfd_index", LOAD_TIME
    )
    union_df = union_tables(
        {
            "income": income_df,
            "density": clean_density(landed_density_df, keep=[LOAD_TIME]),
        },
        SOURCE,
    )
    return for_each_batch(
        features_table,
        filter_period_range(union_df, YEAR, analysis.first_year, analysis.last_year),
        process_batch,
        interval,
    )


def _join_incremental(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Join new income to all density, and historical income to new density, emitting each pair exactly once.

    `history_df` is scanned once and filtered to the keys in the current batch.
    """
    matched_df = materialise(
        join_lookup(
            history_df, new_df.select(*PANEL_KEY).distinct(), PANEL_KEY, "left_semi"
        )
    )
    return _join_income_density(
        income=new_df, density=new_df.unionByName(matched_df)
    ).unionByName(_join_income_density(income=matched_df, density=new_df))


def _join_income_density(income: DataFrame, density: DataFrame) -> DataFrame:
    left_df = income.filter(F.col(SOURCE) == "income").select(
        *PANEL_KEY, "rfd_index", F.col(LOAD_TIME).alias("income_at")
    )
    right_df = clean_density(
        density.filter(F.col(SOURCE) == "density"), keep=[LOAD_TIME]
    )
    return join_skewed([left_df, right_df], PANEL_KEY)
