"""Persistence for the run log, the model registry and their model artifacts."""

import logging
import secrets
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.models.fitted import FittedModel
from tierlake.operators.ranking import with_row_number
from tierlake.runtime import storage
from tierlake.runtime.frames import create_local_df, materialise
from tierlake.sources.lake import TRACKING, Lake
from tierlake.sources.tables import Table
from tierlake.tracking.registry import (
    EVENT_ORDER,
    PRODUCTION,
    PROMOTE,
    REGISTER,
    get_registrations,
    get_versions_in_stage,
)
from tierlake.tracking.runs import (
    get_top_runs_per_batch,
    get_best_run_per_completed_batch,
)

log = logging.getLogger(__name__)

EPOCH = datetime.fromtimestamp(0, UTC)


class UnknownModelError(LookupError):
    """Raised when a version does not exist, a stage has no version, or a version has no logged run."""


def generate_id() -> int:
    """Generate a random run or batch ID, so jobs need no shared counter and retries do not reuse model paths."""
    return secrets.randbits(62)


@dataclass(frozen=True)
class ModelVersion:
    name: str
    number: int
    run_id: int


@dataclass(frozen=True)
class ModelStore:
    """An append-only store for runs, registry events and models in the lake's tracking zone.

    Event IDs increment from the highest stored ID, so the registry supports only one writer at a time.
    """

    lake: Lake

    @cached_property
    def run_log(self) -> Table:
        return self.lake.table(TRACKING, "runs").create_if_missing()

    @cached_property
    def registry(self) -> Table:
        return self.lake.table(TRACKING, "registry").create_if_missing()

    def log_runs(self, runs_df: DataFrame) -> int:
        """Append runs that are not yet logged, filling missing columns with null. Expects one row per run ID."""
        existing_df = self.run_log.read()
        new_runs_df = runs_df.join(existing_df.select("run_id"), "run_id", "left_anti")
        return self.run_log.append(
            new_runs_df.unionByName(existing_df.limit(0), allowMissingColumns=True)
        )

    def finished_winner(
        self, experiment: str, fingerprint: str, metric: str = "accuracy"
    ) -> int | None:
        """Return the best run's ID from the latest completed batch for this experiment and fingerprint, or None."""
        predicate = (F.col("experiment") == experiment) & (
            F.col("data_fingerprint") == fingerprint
        )
        best_runs_df = get_best_run_per_completed_batch(
            self.run_log.read().filter(predicate), metric
        )
        latest_run = best_runs_df.orderBy(F.desc("started_at"), "run_id").first()
        return latest_run.run_id if latest_run else None

    def save_model(self, run_id: int, model: FittedModel) -> None:
        model.save(self._model_path(run_id))

    def load_run(self, run_id: int) -> FittedModel:
        return FittedModel.load(self.lake.spark, self._model_path(run_id))

    def load_model(
        self, name: str, stage: str = PRODUCTION
    ) -> tuple[ModelVersion, FittedModel]:
        """Load the model currently in `stage` from storage, returning its version and the fitted model."""
        version = self.holder(name, stage)
        if version is None:
            raise UnknownModelError(f"no version of {name!r} is in {stage}")
        return version, self.load_run(version.run_id)

    def holder(self, name: str, stage: str = PRODUCTION) -> ModelVersion | None:
        """Return the model version currently in `stage`, or None."""
        events_df = self._events_of(name)
        registration = (
            get_versions_in_stage(events_df, stage)
            .select("run_id", F.unix_micros("event_at"), "event_id")
            .first()
        )
        if registration is None:
            return None
        run_id, *sort_key = registration
        is_at_or_before = F.array(F.unix_micros("event_at"), "event_id") <= F.lit(
            sort_key
        ).cast("array<bigint>")
        return ModelVersion(
            name, get_registrations(events_df).filter(is_at_or_before).count(), run_id
        )

    def register(
        self, name: str, run_id: int, stage: str | None = None
    ) -> ModelVersion:
        """Register a run as the model's next version. If `stage` is given, promote it in the same write."""
        version_number = get_registrations(self._events_of(name)).count() + 1
        event_id, event_time = self._next_event()
        events = [(event_id, name, REGISTER, run_id, None, None, event_time)]
        if stage:
            events.append(
                (event_id + 1, name, PROMOTE, None, event_id, stage, event_time)
            )
        self._append(events)
        log.info(
            "%s: run %d is version %d, in stage %s", name, run_id, version_number, stage
        )
        return ModelVersion(name, version_number, run_id)

    def deploy_once(self, name: str, run_id: int) -> None:
        """Deploy a saved run to production unless it is already registered, so a retry never undoes a rollback."""
        is_new = (
            get_registrations(self._events_of(name))
            .filter(F.col("run_id") == run_id)
            .isEmpty()
        )
        if is_new and storage.exists(self.lake.spark, self._model_path(run_id)):
            self.register(name, run_id, stage=PRODUCTION)

    def promote(self, name: str, version_number: int, stage: str = PRODUCTION) -> None:
        """Promote a version to `stage`, archiving the one it replaces. Promote an older version to roll back."""
        registrations_df = get_registrations(self._events_of(name)).orderBy(
            *EVENT_ORDER
        )
        target = (
            registrations_df.offset(version_number - 1).first()
            if version_number > 0
            else None
        )
        if target is None:
            raise UnknownModelError(f"{name!r} has no version {version_number}")
        event_id, event_time = self._next_event()
        self._append(
            [(event_id, name, PROMOTE, None, target.event_id, stage, event_time)]
        )
        log.info("%s: version %d is in %s", name, version_number, stage)

    def register_winners(self, runs_df: DataFrame) -> int:
        """Register and promote the best run of each batch, oldest first, skipping runs already registered.

        The experiment name is used as the model name. Returns the number of versions added,
        which is 0 on a repeated call.
        """
        registered_df = (
            self.registry.read()
            .filter(F.col("event_type") == REGISTER)
            .select("run_id")
            .distinct()
        )
        best_runs_df = get_top_runs_per_batch(runs_df, 1).select(
            "experiment", "started_at", "run_id"
        )
        new_runs_df = materialise(
            best_runs_df.join(registered_df, "run_id", "left_anti")
        )
        if new_runs_df.isEmpty():
            return 0

        first_id, event_time = self._next_event()
        register_id = first_id + 2 * (F.col("turn") - 1)
        event_pair = F.array(
            _build_event(register_id, REGISTER, run_id=F.col("run_id")),
            _build_event(
                register_id + 1, PROMOTE, target=register_id, stage=PRODUCTION
            ),
        )
        events_df = with_row_number(
            new_runs_df, [], ["started_at", "run_id"], "turn"
        ).select(
            F.col("experiment").alias("model_name"),
            F.lit(event_time).alias("event_at"),
            F.inline(event_pair),
        )
        return self.registry.append(events_df) // 2

    def _model_path(self, run_id: int) -> str:
        return f"{self.lake.folder(TRACKING)}/models/{run_id}"

    def _events_of(self, name: str) -> DataFrame:
        return self.registry.read().filter(F.col("model_name") == name)

    def _next_event(self) -> tuple[int, datetime]:
        """Return an event ID and timestamp that sort after all stored events, including future-dated ones.

        The ID also exceeds every `target_event_id`, so an orphaned promotion cannot match a new version.
        """
        max_id_expr = F.max(F.greatest("event_id", "target_event_id"))
        last_id, last_micros = (
            self.registry.read()
            .agg(max_id_expr, F.max(F.unix_micros("event_at")))
            .first()
        )
        return (last_id or 0) + 1, max(
            datetime.now(UTC), EPOCH + timedelta(microseconds=last_micros or 0)
        )

    def _append(self, events: list[tuple]) -> None:
        """Append a small list of events as a single file, so they become visible to readers atomically."""
        self.registry.append(
            create_local_df(self.lake.spark, events, self.registry.schema).coalesce(1)
        )


def _build_event(
    event_id: Column,
    event_type: str,
    run_id: Column | None = None,
    target: Column | None = None,
    stage: str | None = None,
) -> Column:
    return F.struct(
        event_id.alias("event_id"),
        F.lit(event_type).alias("event_type"),
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(target).cast("long").alias("target_event_id"),
        F.lit(stage).cast("string").alias("stage_name"),
    )
