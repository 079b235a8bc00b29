"""Training: tune the candidates, log each run, promote the best model and verify that it reloads."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake import schemas
from tierlake.functions.labels import LABEL_SEPARATOR
from tierlake.models.candidates import Candidate, default_candidates
from tierlake.models.fitted import Evaluation, FittedModel
from tierlake.models.splits import held_out, is_usable, filter_usable_rows
from tierlake.models.tuning import TuningResult, count_rows_per_fold, prepare_tuner
from tierlake.operators.metrics import METRICS
from tierlake.operators.profiles import dataset_fingerprint
from tierlake.runtime.frames import create_local_df
from tierlake.runtime.threads import run_concurrently
from tierlake.settings import TrainingConfig
from tierlake.tracking.registry import PRODUCTION
from tierlake.tracking.runs import BATCH_SIZE, FAILED, FINISHED
from tierlake.tracking.store import ModelStore, ModelVersion, generate_id

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A tuned candidate and its validation metrics."""

    run_id: int
    tuned: TuningResult
    validation: Evaluation

    @property
    def algorithm(self) -> str:
        return self.tuned.candidate.name


@dataclass(frozen=True)
class TrainingReport:
    """The results of a training batch. `reloaded` is the best model's evaluation after loading it by name and stage."""

    data_fingerprint: str
    n_usable: int
    runs: list[Run]
    winner: Run
    version: ModelVersion
    reloaded: Evaluation


def train(
    store: ModelStore,
    rows: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    candidates: Sequence[Candidate] | None = None,
    *,
    skip_if_trained: bool = False,
) -> TrainingReport | None:
    """Train the candidates and promote the best one to production. Ties go to the earlier candidate.

    The validation set is excluded from tuning and fitting. If a candidate fails, its exception
    propagates: earlier runs stay logged and saved, and no model is registered.

    With `skip_if_trained`, retries are idempotent: if the experiment has a completed batch with the same
    data fingerprint, fitting is skipped and None is returned. If that batch was interrupted before
    promotion, the retry promotes its best model. The fingerprint covers only size and schema, so leave
    this disabled after in-place updates.
    """
    candidates = default_candidates(training.seed) if candidates is None else candidates
    if training.train_fraction == 1 and len(candidates) > 1:
        raise ValueError("choosing between candidates needs held-out rows")
    n_usable = F.count_if(is_usable(training)).alias("n_usable")
    fold_sizes = count_rows_per_fold(
        training, is_usable(training) & ~held_out(training)
    ).alias("fold_sizes")
    stats = dataset_fingerprint(rows, n_usable, fold_sizes).first()

    if skip_if_trained:
        previous_best = store.finished_winner(
            training.experiment, stats.data_fingerprint, training.metric
        )
        if previous_best is not None:
            store.deploy_once(training.model_name, previous_best)
            log.info(
                "%s has a finished batch on the data %s, skipped",
                training.experiment,
                stats.data_fingerprint,
            )
            return None

    usable_df = filter_usable_rows(rows, training)
    with prepare_tuner(
        usable_df.filter(~held_out(training)), candidates, training, stats.fold_sizes
    ) as tune:
        runs = _run_batch(
            store, usable_df, stats.data_fingerprint, training, candidates, tune
        )

    best_run = max(runs, key=lambda run: run.validation.overall[training.metric])
    store.register(training.model_name, best_run.run_id, stage=PRODUCTION)
    version, deployed_model = store.load_model(training.model_name)
    reloaded_evaluation = _validate(deployed_model, usable_df, training)
    log.info(
        "%s version %d, reloaded: %s",
        version.name,
        version.number,
        reloaded_evaluation.overall,
    )
    return TrainingReport(
        stats.data_fingerprint,
        stats.n_usable,
        runs,
        best_run,
        version,
        reloaded_evaluation,
    )


def _run_batch(
    store: ModelStore,
    usable_df: DataFrame,
    fingerprint: str,
    training: TrainingConfig,
    candidates: Sequence[Candidate],
    tune: Callable[[Candidate], TuningResult],
) -> list[Run]:
    """Tune, validate, save and log each candidate in sequence. A run is marked finished once its model is saved."""
    spark = usable_df.sparkSession
    batch_id = generate_id()
    runs = []
    batch_metadata = {
        "experiment": training.experiment,
        "batch_id": batch_id,
        "data_fingerprint": fingerprint,
    }

    def train_candidate(run_id: int, candidate: Candidate) -> Run:
        result = tune(candidate)
        evaluation, _ = run_concurrently(
            spark,
            lambda: _validate(result.model, usable_df, training),
            lambda: store.save_model(run_id, result.model),
        )
        log.info(
            "%s with %s: %s", candidate.name, result.best_setting, evaluation.overall
        )
        return Run(run_id, result, evaluation)

    # Consecutive run IDs let consumers of the run log break ties by candidate order.
    for run_id, candidate in enumerate(candidates, start=batch_id):
        record = {
            "run_id": run_id,
            "algorithm": candidate.name,
            "started_at": datetime.now(UTC),
            "run_status": FAILED,
        }
        try:
            runs.append(train_candidate(run_id, candidate))
            record |= _run_metadata(runs[-1], training, len(candidates))
        finally:
            values = [
                (batch_metadata | record).get(column) for column in schemas.RUNS.names
            ]
            store.run_log.append(create_local_df(spark, [values], schemas.RUNS))
    return runs


def _validate(
    model: FittedModel, usable_df: DataFrame, training: TrainingConfig
) -> Evaluation:
    if training.train_fraction == 1:
        return Evaluation(0, dict.fromkeys(METRICS), {})
    return model.evaluate(usable_df.filter(held_out(training)))


def _run_metadata(run: Run, training: TrainingConfig, batch_size: int) -> dict:
    """Return the run log fields for a finished run, sufficient to decode its predictions and reproduce the fit."""
    candidate = run.tuned.candidate
    classifier = candidate.configured(run.tuned.best_setting)
    params = {
        "classifier": type(classifier).__name__,
        "target": training.target,
        "numeric_features": ",".join(training.numeric),
        "categorical_features": ",".join(training.categorical),
        "split_keys": ",".join(training.keys),
        "train_fraction": training.train_fraction,
        "split_seed": training.seed,
        "cv_folds": training.folds,
        "grid_size": len(candidate.settings),
        BATCH_SIZE: batch_size,
    }
    for param, value in classifier.extractParamMap().items():
        if classifier.isSet(param):
            params[param.name] = value
    return run.validation.overall | {
        "run_status": FINISHED,
        "label_order": LABEL_SEPARATOR.join(run.tuned.model.labels),
        "params": [
            {"param_name": name, "param_value": str(value)}
            for name, value in params.items()
        ],
        "class_metrics": [
            {"metric_name": name, "score": score}
            for name, score in run.validation.per_class.items()
        ],
    }
