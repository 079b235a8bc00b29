"""Cross-validated grid search over multiple classifiers.

Spark's CrossValidator handles one classifier and one fold at a time, and refits the encoders for every
parameter set. Here each fold is encoded and cached once, and parameter sets and folds run concurrently.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.models.candidates import Candidate, Hyperparameters
from tierlake.models.encoding import FEATURES, LABEL, encode_examples, fit_encoder
from tierlake.models.fitted import FittedModel, fit_classifier, coalesce_for_classifier
from tierlake.models.forests import should_use_histograms, predict_with_forests
from tierlake.models.layout import (
    MIN_ROWS_PER_TUNING_TASK,
    cache_training_rows,
    fits_at_a_time,
)
from tierlake.models.splits import fold_no
from tierlake.runtime.frames import coalesce_small_partitions, cached
from tierlake.runtime.threads import map_concurrently
from tierlake.settings import TrainingConfig

EVALUATOR_METRICS = {
    "accuracy": "accuracy",
    "weighted_recall": "weightedRecall",
    "weighted_precision": "weightedPrecision",
    "f1": "f1",
}
# Margins are expanded into SQL sums with one term per feature, which only suits narrow tables.
MAX_TERMS_PER_MARGIN = 32


@dataclass(frozen=True)
class TuningResult:
    """A candidate refitted on all rows with its best hyperparameters.

    `scores` holds the mean metric for each of the candidate's parameter sets. It is empty if there was
    only one, since cross-validation is skipped.
    """

    candidate: Candidate
    scores: list[float]
    best_setting: Hyperparameters
    model: FittedModel


@dataclass(frozen=True)
class Fold:
    """A fold's encoded training (`others`) and validation (`left_out`) sets. Encoders are fitted on `others` only."""

    others: DataFrame
    left_out: DataFrame


def tune(
    rows: DataFrame, candidates: Sequence[Candidate], training: TrainingConfig
) -> list[TuningResult]:
    """Select each candidate's best parameter set on usable `rows` and refit with it. Ties go to the first set."""
    with prepare_tuner(rows, candidates, training) as tune_candidate:
        return map_concurrently(rows.sparkSession, tune_candidate, candidates)


@contextmanager
def prepare_tuner(
    rows: DataFrame,
    candidates: Sequence[Candidate],
    training: TrainingConfig,
    fold_sizes: Sequence[int] | None = None,
) -> Iterator[Callable[[Candidate], TuningResult]]:
    """Partition the rows and encode the folds once, then yield a function that tunes any of the candidates.

    Each candidate's result is independent of the others. Pass `fold_sizes`, if known, to avoid a count.
    """
    if len({candidate.name for candidate in candidates}) < max(len(candidates), 1):
        raise ValueError("tuning needs one or more candidates with different names")
    fold_sizes = fold_sizes or rows.agg(count_rows_per_fold(training)).first()[0]
    needs_folds = any(candidate.has_choice for candidate in candidates)
    if needs_folds and not all(fold_sizes):
        raise ValueError(f"there are too few usable rows for {training.folds} folds")

    with cache_training_rows(
        rows, training, sum(fold_sizes), MIN_ROWS_PER_TUNING_TASK
    ) as cached_df, ExitStack() as caches:

        def encode_fold(fold_id: int) -> Fold:
            in_fold = fold_no(training) == fold_id
            splits = cached_df.filter(~in_fold), cached_df.filter(in_fold)
            encoder = fit_encoder(splits[0], training)
            return Fold(
                *(
                    caches.enter_context(cached(encode_examples(encoder, split_df)))
                    for split_df in splits
                )
            )

        def tune_candidate(candidate: Candidate) -> TuningResult:
            scores = (
                _cross_validate(candidate, folds, training)
                if candidate.has_choice
                else []
            )
            best_params = candidate.settings[scores.index(max(scores)) if scores else 0]
            return TuningResult(
                candidate,
                scores,
                best_params,
                FittedModel.fit(cached_df, candidate.configured(best_params), training),
            )

        folds = (
            map_concurrently(
                rows.sparkSession, encode_fold, range(1, training.folds + 1)
            )
            if needs_folds
            else []
        )
        yield tune_candidate


def count_rows_per_fold(
    training: TrainingConfig, condition: Column | None = None
) -> Column:
    """Return an aggregate expression for the row count of each fold, optionally filtered by `condition`."""
    fold = (
        fold_no(training) if condition is None else F.when(condition, fold_no(training))
    )
    return F.array(
        *(F.count_if(fold == fold_id) for fold_id in range(1, training.folds + 1))
    )


def _cross_validate(
    candidate: Candidate, folds: Sequence[Fold], training: TrainingConfig
) -> list[float]:
    """Return the validation metric for each parameter set, averaged over the folds."""
    classifiers = [candidate.configured(params) for params in candidate.settings]
    if all(should_use_histograms(classifiers, fold.others) for fold in folds):
        return _cross_validate_forests(classifiers, folds, training)
    can_inline_margins = (
        not training.categorical and len(training.numeric) <= MAX_TERMS_PER_MARGIN
    )
    if can_inline_margins and all(map(_predicts_argmax_margin, classifiers)):
        return _cross_validate_regressions(classifiers, folds, training)

    def evaluate_trial(trial: tuple[Hyperparameters, Fold]) -> float:
        params, fold = trial
        predictions_df = fit_classifier(
            candidate.configured(params), fold.others, training
        ).transform(fold.left_out)
        return MulticlassClassificationEvaluator(
            metricName=EVALUATOR_METRICS[training.metric]
        ).evaluate(predictions_df)

    # Grids tend to end with their most expensive parameter sets. Run in reverse so that the short fits come last.
    trials = list(product(candidate.settings, folds))[::-1]
    train_df = coalesce_for_classifier(candidate.classifier, folds[0].others, training)
    scores = map_concurrently(
        train_df.sparkSession,
        evaluate_trial,
        trials,
        fits_at_a_time(train_df, training),
    )[::-1]
    return [
        fmean(scores[start : start + len(folds)])
        for start in range(0, len(scores), len(folds))
    ]


def _cross_validate_forests(
    forests: Sequence[Estimator], folds: Sequence[Fold], training: TrainingConfig
) -> list[float]:
    """Cross-validate forests that share trees, scoring them in one pass over each fold's validation set."""
    forests_by_column = {f"prediction_{i}": forest for i, forest in enumerate(forests)}

    def evaluate_fold(fold: Fold) -> list[float]:
        return _evaluate_prediction_columns(
            predict_with_forests(forests_by_column, fold.others, fold.left_out),
            training,
        )

    fold_scores = map_concurrently(
        folds[0].others.sparkSession, evaluate_fold, folds, training.parallel_fits
    )
    return [fmean(scores) for scores in zip(*fold_scores)]


def _predicts_argmax_margin(classifier: Estimator) -> bool:
    return (
        type(classifier) is LogisticRegression
        and (classifier.getFamily(), classifier.getFeaturesCol())
        == ("multinomial", FEATURES)
        and not classifier.isSet(classifier.thresholds)
    )


def _cross_validate_regressions(
    regressions: Sequence[Estimator], folds: Sequence[Fold], training: TrainingConfig
) -> list[float]:
    """Cross-validate multinomial logistic regressions, fitting each separately and scoring all in one pass per fold."""
    spark = folds[0].others.sparkSession
    train_dfs = map_concurrently(
        spark,
        lambda fold: coalesce_for_classifier(
            regressions[0], fold.others, training, True
        ),
        folds,
    )

    def fit(trial: tuple[Estimator, DataFrame]) -> LogisticRegressionModel:
        regression, train_df = trial
        return regression.copy().fit(train_df)

    models = map_concurrently(
        spark,
        fit,
        product(regressions, train_dfs),
        fits_at_a_time(train_dfs[0], training),
    )

    def evaluate_fold(index: int) -> list[float]:
        return _evaluate_prediction_columns(
            _predict_by_max_margin(models[index :: len(folds)], folds[index].left_out),
            training,
        )

    fold_scores = map_concurrently(
        spark, evaluate_fold, range(len(folds)), training.parallel_fits
    )
    return [fmean(scores) for scores in zip(*fold_scores)]


def _predict_by_max_margin(
    models: Sequence[LogisticRegressionModel], validation_df: DataFrame
) -> DataFrame:
    """Return the `label` column followed by one prediction column per model."""

    def build_margin(weights: Sequence[float], intercept: float) -> Column:
        return (
            sum(F.col(FEATURES)[i] * weight for i, weight in enumerate(weights))
            + intercept
        )

    def build_class_margins(model: LogisticRegressionModel) -> Column:
        weights = model.coefficientMatrix.toArray()
        intercepts = model.interceptVector.toArray()
        return F.array(*map(build_margin, weights.tolist(), intercepts.tolist()))

    margin_cols = {
        f"prediction_{i}": build_class_margins(model) for i, model in enumerate(models)
    }
    prediction_cols = [
        (F.array_position(name, F.array_max(name)) - 1.0).alias(name)
        for name in margin_cols
    ]
    features_df = coalesce_small_partitions(validation_df).select(
        LABEL, vector_to_array(F.col(FEATURES)).alias(FEATURES)
    )
    return features_df.withColumns(margin_cols).select(LABEL, *prediction_cols)


def _evaluate_prediction_columns(
    predictions_df: DataFrame, training: TrainingConfig
) -> list[float]:
    """Compute the metric for every prediction column after `label`, in a single pass over the rows."""
    evaluator = MulticlassClassificationEvaluator(
        metricName=EVALUATOR_METRICS[training.metric], weightCol="n_rows"
    )
    names = predictions_df.columns[1:]
    unpivoted_df = (
        predictions_df.groupBy(LABEL, *names)
        .count()
        .unpivot([LABEL, "count"], names, "name", "prediction")
    )
    confusion_df = unpivoted_df.groupBy("name", LABEL, "prediction").agg(
        F.sum("count").alias("n_rows")
    )
    # One partition is enough: there is only one row per prediction column and (label, prediction) pair.
    with cached(confusion_df.coalesce(1)) as cached_df:
        return [
            evaluator.evaluate(cached_df.filter(F.col("name") == name))
            for name in names
        ]
