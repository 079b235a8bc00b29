"""Build the feature table: join the sources and replace the tier measure with its yearly tier."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.labels import bucket_label
from tierlake.operators.gates import DataQualityError, sample_failures
from tierlake.operators.joins import join_lookup
from tierlake.operators.names import UNRESOLVED_NAMES
from tierlake.operators.ranking import percent_ranks, with_ntile
from tierlake.plans.panel import (
    REASON,
    Sources,
    join_sources,
    resolve_price_codes,
    build_deduplicated_panel,
)
from tierlake.runtime.frames import materialise
from tierlake.runtime.threads import run_concurrently
from tierlake.schemas import CODE, NAME, PANEL_KEY, YEAR
from tierlake.settings import AnalysisConfig

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureBuild:
    """A candidate feature table, with the unmatched prices and quarantined keys excluded from it."""

    rows: DataFrame
    unmatched_prices: DataFrame
    set_aside_keys: DataFrame


def build_features(
    sources: Sources,
    analysis: AnalysisConfig = AnalysisConfig(),
    *,
    set_aside: bool = True,
    strict_names: bool = False,
    check_panel: Callable[[DataFrame], None] | None = None,
) -> FeatureBuild:
    """Join the sources over the years under analysis, then add each year's tiers and ranks.

    Args:
        set_aside: quarantine conflicting and incomplete keys, and drop exact duplicates. Otherwise
            duplicates fan out and nulls remain, leaving the data quality gates to reject the result.
        strict_names: fail if any price has a name with no matching code, instead of excluding that price.
        check_panel: validation callback run on the joined rows before ranking. It may raise to reject them.
    """
    resolved_sources, unmatched_df = resolve_price_codes(sources.within(analysis))
    if strict_names and (sample_names := _sample_unmatched_names(unmatched_df)):
        raise DataQualityError(
            "price",
            UNRESOLVED_NAMES,
            [{NAME: name} for name in sample_names],
            unmatched_df.count(),
        )

    if set_aside:
        joined_df = build_deduplicated_panel(resolved_sources, analysis.keys)
    else:
        joined_df = join_sources(resolved_sources, analysis.keys).withColumn(
            REASON, F.lit(None).cast("string")
        )
    panel_df, _ = run_concurrently(
        joined_df.sparkSession,
        lambda: materialise(joined_df),
        lambda: _log_unmatched_prices(unmatched_df),
    )

    is_valid = F.col(REASON).isNull()
    if check_panel:
        check_panel(panel_df.filter(is_valid))
    return FeatureBuild(
        rows=_tier_and_rank(panel_df.filter(is_valid), analysis, unique_keys=set_aside),
        unmatched_prices=unmatched_df,
        set_aside_keys=panel_df.filter(~is_valid).select(*PANEL_KEY, REASON),
    )


def _sample_unmatched_names(unmatched_df: DataFrame) -> list[str | None]:
    return [
        name
        for (name,) in sample_failures(unmatched_df.select(NAME).distinct()).collect()
    ]


def _log_unmatched_prices(unmatched_df: DataFrame) -> None:
    if sample_names := _sample_unmatched_names(unmatched_df):
        log.warning(
            "left out %d prices whose names have no code, such as %s",
            unmatched_df.count(),
            sample_names,
        )


def _tier_and_rank(
    panel_df: DataFrame, analysis: AnalysisConfig, unique_keys: bool
) -> DataFrame:
    # Break ties on the columns that distinguish rows, so tiers are deterministic across rebuilds.
    tie_breakers = (
        [CODE]
        if unique_keys
        else [name for name in analysis.schema.names[:-2] if name != YEAR]
    )
    bucketed_df, ranks_df = run_concurrently(
        panel_df.sparkSession,
        lambda: with_ntile(
            panel_df,
            [YEAR],
            [analysis.tier_measure, *tie_breakers],
            len(analysis.tiers),
            "bucket_no",
        ),
        lambda: percent_ranks(
            panel_df, [YEAR], analysis.rank_measure, analysis.rank_column
        ),
    )
    tiered_df = bucketed_df.withColumn(
        analysis.tier_column, bucket_label(F.col("bucket_no"), analysis.tiers)
    )
    return join_lookup(tiered_df, ranks_df, [YEAR, analysis.rank_measure]).select(
        *analysis.schema.names
    )


def tier_changes(
    old_df: DataFrame, new_df: DataFrame, analysis: AnalysisConfig = AnalysisConfig()
) -> DataFrame:
    """Compare two published tables by key, setting `change_kind` to 'added', 'removed', 'moved' or 'same'."""
    keys = list(analysis.keys)
    tier = F.col(analysis.tier_column)
    rank_col = analysis.rank_column
    old_tiers_df = old_df.select(*keys, tier.alias("old_tier"))
    new_tiers_df = new_df.select(
        *keys, tier.alias("new_tier"), F.col(rank_col).alias(f"new_{rank_col}")
    )
    change_kind = (
        F.when(F.col("old_tier").isNull(), "added")
        .when(F.col("new_tier").isNull(), "removed")
        .when(F.col("old_tier") != F.col("new_tier"), "moved")
        .otherwise("same")
    )
    return old_tiers_df.join(new_tiers_df, keys, "full").withColumn(
        "change_kind", change_kind
    )
