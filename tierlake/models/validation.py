"""Stricter validation than a random split, which leaks other years of the same location into the training set."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.models.encoding import encode_examples, fit_encoder
from tierlake.models.fitted import PREDICTED, FittedModel
from tierlake.models.forests import should_use_histograms
from tierlake.models.layout import cache_training_rows, fits_at_a_time
from tierlake.models.splits import fold_no, held_out
from tierlake.runtime.frames import materialise, spread
from tierlake.runtime.threads import map_concurrently
from tierlake.settings import TrainingConfig


def predict_walk_forward(
    rows: DataFrame, period_col: str, classifier: Estimator, training: TrainingConfig
) -> DataFrame:
    """Predict each period after the first with a model trained on the `n_train` rows from earlier periods.

    `period_col` must be one of the training keys. One count per period is collected to the driver.
    """
    period_counts = sorted(
        rows.filter(F.col(period_col).isNotNull()).groupBy(period_col).count().collect()
    )
    splits, n_train = [], 0
    for period, n_rows in period_counts:
        if n_train:
            validation_df = rows.filter(F.col(period_col) == period).withColumn(
                "n_train", F.lit(n_train).cast("long")
            )
            splits.append((F.col(period_col) < period, validation_df))
        n_train += n_rows
    if not splits:
        return rows.limit(0).withColumns(
            {"n_train": F.lit(0).cast("long"), PREDICTED: F.lit("")}
        )
    return _fit_and_predict(rows, splits, classifier, training)


def predict_group_kfold(
    rows: DataFrame, entity_col: str, classifier: Estimator, training: TrainingConfig
) -> DataFrame:
    """Assign each entity to one fold, and predict each `fold_no` with a model trained on the other folds.

    `entity_col` must be one of the training keys.
    """
    fold = fold_no(training, [entity_col])
    splits = [
        (
            fold != fold_id,
            rows.withColumn("fold_no", fold).filter(F.col("fold_no") == fold_id),
        )
        for fold_id in range(1, training.folds + 1)
    ]
    return _fit_and_predict(rows, splits, classifier, training)


def predict_from_feature_sets(
    rows: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    classifier: Estimator,
    training: TrainingConfig,
) -> DataFrame:
    """Add a `held_out` flag and one prediction column per subset of numeric features, named after the subset."""
    configs = [
        replace(training, numeric=tuple(features)) for features in feature_sets.values()
    ]
    with cache_training_rows(rows.filter(~held_out(training)), training) as train_df:
        models = map_concurrently(
            rows.sparkSession,
            lambda config: FittedModel.fit(train_df, classifier, config),
            configs,
            fits_at_a_time(train_df, training),
        )
    scored_df = spread(rows).withColumn("held_out", held_out(training))
    for name, model in zip(feature_sets, models):
        scored_df = model.predict(scored_df, name)
    return scored_df


def _fit_and_predict(
    rows: DataFrame,
    splits: Sequence[tuple[Column, DataFrame]],
    classifier: Estimator,
    training: TrainingConfig,
) -> DataFrame:
    """For each split, fit on the rows that match its training filter and predict its validation set.

    Each split's predictions are materialised separately. A single plan would send every model to every task.
    """
    with cache_training_rows(rows, training) as cached_df:

        def predict_split(split: tuple[Column, DataFrame]) -> DataFrame:
            train_filter, validation_df = split
            model = FittedModel.fit(
                cached_df.filter(train_filter), classifier, training
            )
            return materialise(model.predict(spread(validation_df)))

        parallelism = _fit_parallelism(cached_df, classifier, training)
        predictions = map_concurrently(
            rows.sparkSession, predict_split, splits, parallelism
        )
    return reduce(DataFrame.unionByName, predictions)


def _fit_parallelism(
    df: DataFrame, classifier: Estimator, training: TrainingConfig
) -> int:
    """Return the number of concurrent fits. Histogram forests get the maximum: they copy no rows and use few tasks."""
    limit = fits_at_a_time(df, training)
    if limit == training.parallel_fits or df.isEmpty():
        return limit
    encoded_df = encode_examples(fit_encoder(df, training), df)
    return (
        training.parallel_fits
        if should_use_histograms([classifier], encoded_df)
        else limit
    )
