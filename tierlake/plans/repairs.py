"""Recover a failed strict build by removing invalid rows from the formatted zone.

The landing zone retains every row, so rerunning formatting with `force` reverts a repair.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.values import all_not_null
from tierlake.operators.gates import DataQualityError, find_duplicate_keys
from tierlake.operators.joins import join_lookup, union_tables
from tierlake.operators.names import UNRESOLVED_NAMES, resolve_codes
from tierlake.plans.panel import Sources, resolve_price_codes
from tierlake.plans.publishing import published_table
from tierlake.plans.training import TrainingReport
from tierlake.plans.workflows import daily_run
from tierlake.runtime.frames import materialise
from tierlake.runtime.storage import scratch_scope
from tierlake.schemas import NAME, YEAR
from tierlake.settings import AnalysisConfig, TrainingConfig
from tierlake.sources.lake import FORMATTED, Lake

REPAIRABLE_GATES = (UNRESOLVED_NAMES, "no_nulls", "unique_key")


@dataclass(frozen=True)
class RunAttempt:
    """The outcome of a strict run: its error (`refusal`) or report (`trained`), and the published row count."""

    refusal: DataQualityError | None
    trained: TrainingReport | None
    n_published: int


def remove_invalid_rows(
    lake: Lake, gate: str, analysis: AnalysisConfig = AnalysisConfig()
) -> None:
    """Remove unmatched prices, or the density rows for keys with null values or duplicates, depending on `gate`."""
    if gate not in REPAIRABLE_GATES:
        raise ValueError(f"removing rows mends only {REPAIRABLE_GATES}, not {gate!r}")
    sources = Sources.read(lake)
    filtered_sources = sources.within(analysis)
    if gate == UNRESOLVED_NAMES:
        is_outside_period = (
            ~F.col(YEAR)
            .between(analysis.first_year, analysis.last_year)
            .eqNullSafe(True)
        )
        matched_df = resolve_codes(
            filtered_sources.price, filtered_sources.names(), NAME, "left_semi"
        )
        lake.table(FORMATTED, "price").overwrite(
            matched_df.unionByName(sources.price.filter(is_outside_period))
        )
        return
    with scratch_scope(lake.spark):
        invalid_keys_df = _find_invalid_keys(
            resolve_price_codes(filtered_sources)[0], gate, analysis.keys
        )
        lake.table(FORMATTED, "density").overwrite(
            join_lookup(sources.density, invalid_keys_df, analysis.keys, "left_anti")
        )


def _find_invalid_keys(
    resolved_sources: Sources, gate: str, keys: tuple[str, ...]
) -> DataFrame:
    """Return the keys that fail `gate` in at least one source and are present in all sources.

    Each source is checked separately to avoid join fan-out. The candidate keys and the result are materialised
    so that the planner knows when they are small enough to broadcast instead of shuffling a source.
    """

    def find_failing_keys(df: DataFrame) -> DataFrame:
        if gate == "no_nulls":
            return df.filter(
                ~all_not_null(column for column in df.columns if column != NAME)
            ).select(*keys)
        return find_duplicate_keys(df, keys).select(*keys)

    candidate_keys_df = materialise(
        reduce(
            DataFrame.unionByName, map(find_failing_keys, resolved_sources)
        ).distinct()
    )
    source_keys_df = union_tables(
        {name: df.select(*keys) for name, df in resolved_sources._asdict().items()},
        "source",
    )
    source_counts_df = (
        source_keys_df.join(candidate_keys_df, list(keys), "left_semi")
        .distinct()
        .groupBy(*keys)
        .count()
    )
    return materialise(
        source_counts_df.filter(F.col("count") == len(resolved_sources)).select(*keys)
    )


def run_with_repairs(
    lake: Lake,
    raw_dir: str,
    training: TrainingConfig = TrainingConfig(),
    analysis: AnalysisConfig = AnalysisConfig(),
) -> list[RunAttempt]:
    """Run the daily job in strict mode. After each gate failure, remove invalid rows and resume from publishing.

    Stops when a model is promoted, a non-repairable gate fails, or the same gate fails twice.
    """
    attempts = []
    table = published_table(lake, analysis)
    while True:
        try:
            build_reports, training_report = daily_run(
                lake, raw_dir, training, analysis, strict=True, resume=bool(attempts)
            )
        except DataQualityError as error:
            already_repaired = any(
                attempt.refusal.gate == error.gate for attempt in attempts
            )
            attempts.append(
                RunAttempt(
                    error, None, table.read().count() if table.is_complete() else 0
                )
            )
            if already_repaired or error.gate not in REPAIRABLE_GATES:
                return attempts
            remove_invalid_rows(lake, error.gate, analysis)
        else:
            return [
                *attempts,
                RunAttempt(None, training_report, build_reports[-1].n_rows),
            ]
