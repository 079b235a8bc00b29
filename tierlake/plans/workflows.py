"""End-to-end workflows. A failed job stops all downstream jobs; scheduling is left to the caller."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tierlake.plans.features import tier_changes
from tierlake.plans.formatting import Cleaners, format_landed
from tierlake.plans.landing import ingest_sources
from tierlake.plans.publishing import feature_contract, publish, published_table
from tierlake.plans.training import TrainingReport, train
from tierlake.runtime.frames import materialise
from tierlake.runtime.threads import map_concurrently
from tierlake.settings import AnalysisConfig, TrainingConfig
from tierlake.sources.files import SOURCES, Source, tune_for_small_files
from tierlake.sources.lake import FORMATTED, Lake
from tierlake.sources.tables import WRITTEN, BuildReport, Table
from tierlake.tracking.store import ModelStore


def build_lake(
    lake: Lake,
    raw_dir: str,
    *,
    force: bool = False,
    analysis: AnalysisConfig = AnalysisConfig(),
    sources: Mapping[str, Source] = SOURCES,
    cleaners: Cleaners | None = None,
    strict: bool = False,
) -> list[BuildReport]:
    """Ingest and format the three sources concurrently, then publish the feature table.

    Without `force`, this resumes an interrupted build: a table is skipped if it is complete and no
    upstream table has been written since. A `strict` build fails instead of quarantining: an unresolved name,
    a null or a duplicate key raises `DataQualityError` and leaves the published table unchanged.
    """
    load_time = datetime.now(UTC)

    def ingest_and_format(name: str) -> tuple[BuildReport, BuildReport]:
        ingest_report = ingest_sources(
            lake, raw_dir, name, force=force, load_time=load_time, sources=sources
        )[name]
        is_stale = _requires_rebuild(ingest_report, lake.table(FORMATTED, name))
        return (
            ingest_report,
            format_landed(
                lake, name, force=is_stale, analysis=analysis, cleaners=cleaners
            )[name],
        )

    # Scope the settings around all sources, so the first to finish does not reset them while others are running.
    with tune_for_small_files(lake.spark):
        reports = [
            report
            for source_reports in map_concurrently(
                lake.spark, ingest_and_format, sources
            )
            for report in source_reports
        ]
    is_stale = any(
        _requires_rebuild(report, published_table(lake, analysis)) for report in reports
    )
    return [
        *reports,
        publish(
            lake,
            force=is_stale,
            analysis=analysis,
            set_aside=not strict,
            strict_names=strict,
        ),
    ]


def _requires_rebuild(upstream: BuildReport, table: Table) -> bool:
    return upstream.outcome == WRITTEN or table.is_older_than(upstream.table)


def refresh(
    lake: Lake,
    analysis: AnalysisConfig = AnalysisConfig(),
    *,
    cleaners: Cleaners | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild a published lake from its landing zone and return the tier change for each key."""
    previous_df = materialise(
        published_table(lake, analysis)
        .read()
        .select(*analysis.keys, analysis.tier_column)
    )
    format_landed(lake, force=True, analysis=analysis, cleaners=cleaners)
    report = publish(
        lake, force=True, analysis=analysis, set_aside=not strict, strict_names=strict
    )
    return tier_changes(previous_df, report.table.read(), analysis)


def train_on_published(
    lake: Lake,
    training: TrainingConfig = TrainingConfig(),
    analysis: AnalysisConfig = AnalysisConfig(),
    *,
    skip_if_trained: bool = False,
) -> TrainingReport | None:
    """Validate the published feature table against its contract, then train on it and promote the best model."""
    features_df = published_table(lake, analysis).read()
    feature_contract(analysis).enforce(features_df)
    return train(
        ModelStore(lake), features_df, training, skip_if_trained=skip_if_trained
    )


def daily_run(
    lake: Lake,
    raw_dir: str,
    training: TrainingConfig = TrainingConfig(),
    analysis: AnalysisConfig = AnalysisConfig(),
    sources: Mapping[str, Source] = SOURCES,
    *,
    cleaners: Cleaners | None = None,
    strict: bool = False,
    resume: bool = False,
) -> tuple[list[BuildReport], TrainingReport]:
    """Rebuild every zone from the raw files to pick up late-arriving data, then retrain.

    A `strict` run that fails a quality gate publishes, trains and registers nothing. With `resume`,
    complete and up-to-date tables are skipped, so a run can continue after an interruption or a repair.
    """
    build_reports = build_lake(
        lake,
        raw_dir,
        force=not resume,
        analysis=analysis,
        sources=sources,
        cleaners=cleaners,
        strict=strict,
    )
    return build_reports, train_on_published(lake, training, analysis)
