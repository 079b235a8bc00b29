"""Per-load data quality checks. A load is all rows sharing a load timestamp and may span several micro-batches.

These jobs keep no streaming state. Output is partitioned by batch ID, so a replayed batch overwrites
its previous output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlake import schemas
from tierlake.functions.values import all_not_null, utc_date
from tierlake.operators.cleaning import filter_period_range
from tierlake.operators.joins import union_tables
from tierlake.operators.names import build_name_map, resolve_codes
from tierlake.plans.formatting import clean_price
from tierlake.runtime.frames import cached
from tierlake.runtime.threads import run_concurrently
from tierlake.schemas import CODE, LOAD_TIME, NAME, PANEL_KEY, YEAR
from tierlake.settings import AnalysisConfig
from tierlake.sources.lake import FORMATTED, LIVE, Lake
from tierlake.streaming.sinks import write_batch, for_each_batch


def store_name_map(
    lake: Lake, income_df: DataFrame, analysis: AnalysisConfig = AnalysisConfig()
) -> int:
    """Build and save the name-to-code map for `resolve_price_names` from cleaned income data."""
    filtered_df = filter_period_range(
        income_df, YEAR, analysis.first_year, analysis.last_year
    )
    return lake.table(FORMATTED, "name_map").overwrite(
        build_name_map(filtered_df, CODE, NAME)
    )


def resolve_price_names(
    lake: Lake,
    landed_prices_df: DataFrame,
    analysis: AnalysisConfig = AnalysisConfig(),
    interval: str | None = None,
) -> StreamingQuery:
    """Resolve names to codes and route prices to `live/resolved_prices` or `live/unresolved_prices`.

    The name map is reloaded for each batch. See `summarize_name_resolution` for per-load results.
    """
    resolved_table, quarantine_table, counts_table = (
        lake.table(LIVE, name).create_if_missing()
        for name in ("resolved_prices", "unresolved_prices", "name_tallies")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            resolve_codes(batch_df, lake.read(FORMATTED, "name_map"), NAME)
        ) as joined_df:
            unmatched_df = joined_df.filter(F.col(CODE).isNull())
            # Count prices before the join, since a name that maps to two codes duplicates its rows.
            counts_df = (
                union_tables(
                    {"n_prices": batch_df, "n_unresolved": unmatched_df}, "tally"
                )
                .groupBy(LOAD_TIME)
                .agg(
                    *(
                        F.count_if(F.col("tally") == name).alias(name)
                        for name in ("n_prices", "n_unresolved")
                    )
                )
            )
            run_concurrently(
                lake.spark,
                lambda: write_batch(
                    resolved_table, joined_df.filter(F.col(CODE).isNotNull()), batch_id
                ),
                lambda: write_batch(quarantine_table, unmatched_df, batch_id),
                lambda: write_batch(counts_table, counts_df, batch_id),
            )

    yearly_prices_df = clean_price(landed_prices_df, keep=[LOAD_TIME])
    filtered_df = filter_period_range(
        yearly_prices_df, YEAR, analysis.first_year, analysis.last_year
    )
    return for_each_batch(counts_table, filtered_df, process_batch, interval)


def summarize_name_resolution(lake: Lake) -> DataFrame:
    """Return `n_prices`, `n_unresolved` and `passed` per load. A load passes if all its prices so far have a code."""
    return (
        lake.read(LIVE, "name_tallies")
        .groupBy(LOAD_TIME)
        .agg(
            F.sum("n_prices").alias("n_prices"),
            F.sum("n_unresolved").alias("n_unresolved"),
        )
        .withColumn("passed", F.col("n_unresolved") == 0)
    )


def validate_loads(
    lake: Lake, landed_density_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain per-load counts of incomplete rows and duplicate keys in `live/load_findings`.

    Duplicates can span batches, so each batch writes its per-key counts partitioned by load date,
    then revalidates only the loads on those dates.
    """
    counts_table = lake.table(LIVE, "load_key_counts")
    results_table = lake.table(LIVE, "load_findings")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            batch_df.groupBy(LOAD_TIME, *PANEL_KEY)
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(~F.col("complete")).alias("n_incomplete"),
            )
            .withColumn("load_date", utc_date(LOAD_TIME))
        )
        with cached(counts_df):
            write_batch(counts_table, counts_df, batch_id)
            results_table.upsert(
                _summarize_load_quality(counts_table.read_beside(counts_df)),
                [LOAD_TIME],
            )

    flagged_df = landed_density_df.select(
        LOAD_TIME, *PANEL_KEY, all_not_null(schemas.DENSITY.names).alias("complete")
    )
    return for_each_batch(results_table, flagged_df, process_batch, interval)


def _summarize_load_quality(key_counts_df: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_incomplete").alias("n_incomplete"),
    ]
    is_duplicate = all_not_null(PANEL_KEY) & (F.col("n_rows") > 1)
    return (
        key_counts_df.groupBy(LOAD_TIME, *PANEL_KEY)
        .agg(*sum_exprs)
        .groupBy(LOAD_TIME)
        .agg(*sum_exprs, F.count_if(is_duplicate).alias("n_repeated_keys"))
        .withColumn(
            "passed", (F.col("n_incomplete") == 0) & (F.col("n_repeated_keys") == 0)
        )
        .withColumn("load_year", F.year(utc_date(LOAD_TIME)))
    )
