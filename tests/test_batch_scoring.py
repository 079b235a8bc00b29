"""Tests that batch scoring and parameter grid evaluation match Spark ML's per-row and per-model results."""

from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import functions as F

from tests.compare import assert_rows, assert_frames_equal
from tests.test_forests import NUMERIC_TRAINING, make_training_data
from tierlake.models import forests
from tierlake.models.candidates import (
    Candidate,
    make_random_forest,
    make_logistic_regression,
)
from tierlake.models.fitted import PREDICTED, FittedModel, coalesce_for_classifier
from tierlake.models.splits import fold_no
from tierlake.models.tuning import tune


@pytest.mark.parametrize("counted", [True, False])
def test_forest_batch_predictions_match_spark_ml(spark, tmp_path, monkeypatch, counted):
    if counted:
        monkeypatch.setattr(forests, "MIN_ROWS", 1)
    fitted = FittedModel.fit(
        make_training_data(spark, 1_000),
        make_random_forest(seed=1, trees=4, depth=6),
        NUMERIC_TRAINING,
    )
    fitted.save(str(tmp_path / "model"))
    loaded = FittedModel.load(spark, str(tmp_path / "model"))
    edge_case_expr = F.expr(
        "CASE code WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN double('inf') ELSE x + 0.5 END"
    )
    test_df = make_training_data(spark, 3_000).withColumn("x", edge_case_expr)
    expected = [
        tuple(row)
        for row in fitted.score(test_df).select("code", "year", PREDICTED).collect()
    ]

    monkeypatch.setattr(RandomForestClassificationModel, "transform", None)
    for model in [fitted, loaded] if counted else [loaded]:
        assert_rows(model.predict(test_df).select("code", "year", PREDICTED), expected)


def test_loaded_forest_preserves_class_thresholds(spark, tmp_path):
    df = make_training_data(spark, 500)
    classifier = make_random_forest(seed=1, trees=3, depth=2).setThresholds(
        [0.9, 0.05, 0.05]
    )
    fitted = FittedModel.fit(df, classifier, NUMERIC_TRAINING)
    fitted.save(str(tmp_path / "model"))
    assert_frames_equal(
        FittedModel.load(spark, str(tmp_path / "model")).predict(df), fitted.predict(df)
    )


def test_single_pass_regression_scores_match_per_model_evaluation(spark, monkeypatch):
    df = make_training_data(spark, 900)
    config = replace(NUMERIC_TRAINING, folds=2, metric="f1")
    candidate = Candidate(
        "regression",
        make_logistic_regression().setMaxIter(5),
        {"regParam": (0.5, 0.01)},
    )
    with monkeypatch.context() as patch:
        patch.setattr(LogisticRegressionModel, "transform", None)
        (tuning_result,) = tune(df, [candidate], config)

    def evaluate_fold(params: dict, fold: int) -> float:
        model = FittedModel.fit(
            df.filter(fold_no(config) != fold), candidate.configured(params), config
        )
        return model.evaluate(df.filter(fold_no(config) == fold)).overall["f1"]

    assert tuning_result.scores == pytest.approx(
        [
            fmean(evaluate_fold(params, fold) for fold in (1, 2))
            for params in candidate.settings
        ]
    )


@pytest.mark.parametrize(
    ("n_partitions", "alone", "shared"), [(1, 1, 1), (48, 12, 4), (320, 80, 20)]
)
def test_concurrent_linear_fits_use_fewer_partitions(
    spark, n_partitions, alone, shared
):
    df = spark.range(1_000, numPartitions=n_partitions)
    actual = [
        coalesce_for_classifier(
            make_logistic_regression(), df, NUMERIC_TRAINING, concurrent
        ).rdd.getNumPartitions()
        for concurrent in (False, True)
    ]
    assert actual == [alone, shared]
