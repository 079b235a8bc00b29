"""Publishing: build the feature table and overwrite the stored one only if all data quality gates pass."""

import logging
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.operators.gates import TableContract
from tierlake.plans.features import FeatureBuild, build_features
from tierlake.plans.panel import Sources
from tierlake.runtime.frames import cached
from tierlake.runtime.storage import scratch_scope
from tierlake.runtime.threads import run_concurrently
from tierlake.schemas import NAME
from tierlake.settings import AnalysisConfig
from tierlake.sources.lake import EXPLOITATION, QUARANTINE, Lake
from tierlake.sources.tables import SKIPPED, WRITTEN, BuildReport, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport(BuildReport):
    """A build report with row counts per tier and counts of quarantined prices and keys."""

    class_balance: dict[str, int] = field(default_factory=dict)
    n_unmatched_prices: int | None = None
    n_set_aside_keys: int | None = None


def published_table(lake: Lake, analysis: AnalysisConfig = AnalysisConfig()) -> Table:
    return replace(
        lake.table(EXPLOITATION, "features", analysis.table_name),
        schema=analysis.schema,
    )


def quarantine_table(
    lake: Lake, kind: str, analysis: AnalysisConfig = AnalysisConfig()
) -> Table:
    """Return the 'unmatched_prices' or 'set_aside_keys' table, prefixed with `table_name` if it is not the default."""
    is_default = analysis.table_name == AnalysisConfig.table_name
    return lake.table(
        QUARANTINE, kind, kind if is_default else f"{analysis.table_name}_{kind}"
    )


def feature_contract(analysis: AnalysisConfig = AnalysisConfig()) -> TableContract:
    """Return the contract: one complete row per key, all tiers present, and the tiers' source measure excluded."""
    return TableContract(
        name=analysis.table_name,
        columns=tuple(analysis.schema.names),
        nullable=(NAME,),
        keys=analysis.keys,
        target=analysis.tier_column,
        min_classes=len(analysis.tiers),
    )


def publish(
    lake: Lake,
    *,
    force: bool = False,
    analysis: AnalysisConfig = AnalysisConfig(),
    set_aside: bool = True,
    strict_names: bool = False,
    sources: Sources | None = None,
) -> PublishReport:
    """Publish the feature table partitioned by year, and quarantine unmatched prices and rejected keys.

    A complete table is skipped unless `force` is set. Input is read from the lake's formatted zone
    unless `sources` is given. See `build_features` for `set_aside` and `strict_names`.

    Raises:
        DataQualityError: a quality gate failed. The lake is left unchanged.
    """
    table = published_table(lake, analysis)
    if table.is_complete() and not force:
        log.info("%s is complete, skipped", table.name)
        return PublishReport(table, SKIPPED)

    sources = sources or Sources.read(lake)
    validator = None if set_aside else partial(_validate_panel, analysis)
    with scratch_scope(lake.spark):
        build = build_features(
            sources,
            analysis,
            set_aside=set_aside,
            strict_names=strict_names,
            check_panel=validator,
        )
        return _validate_and_write(lake, table, build, analysis)


def _validate_panel(analysis: AnalysisConfig, panel: DataFrame) -> None:
    """Run all gates except the class count before ranking. This is safe as ranking adds no rows or nulls."""
    unranked_df = panel.withColumns(
        {
            analysis.rank_column: F.lit(0.0),
            analysis.tier_column: F.lit(analysis.tiers[0]),
        }
    )
    replace(feature_contract(analysis), min_classes=0).enforce(
        unranked_df.select(*analysis.schema.names)
    )


def _validate_and_write(
    lake: Lake, table: Table, build: FeatureBuild, analysis: AnalysisConfig
) -> PublishReport:
    with cached(build.rows) as features_df:
        feature_contract(analysis).enforce(features_df)
        class_balance, n_unmatched, n_rejected = run_concurrently(
            lake.spark,
            lambda: dict(features_df.groupBy(analysis.tier_column).count().collect()),
            lambda: quarantine_table(lake, "unmatched_prices", analysis).overwrite(
                build.unmatched_prices
            ),
            lambda: quarantine_table(lake, "set_aside_keys", analysis).overwrite(
                build.set_aside_keys
            ),
        )
        # Write the feature table last, so that its completion implies the quarantine tables are complete.
        n_rows = table.overwrite(features_df)
    log.info("%s: rows per tier are %s", table.name, class_balance)
    return PublishReport(table, WRITTEN, n_rows, class_balance, n_unmatched, n_rejected)
