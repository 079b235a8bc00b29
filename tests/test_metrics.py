import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tests.compare import assert_rows, get_executed_plan
from tierlake.models.tuning import EVALUATOR_METRICS
from tierlake.operators import metrics
from tierlake.queries import evaluation

CONFUSION_MATRIX = [[3, 1, 0], [2, 2, 0], [1, 1, 0]]


@pytest.fixture(scope="module")
def counts(frame):
    cells = [(actual, predicted) for actual in range(3) for predicted in range(3)]
    labelled = [
        (1, actual, predicted)
        for actual, predicted in cells
        for _ in range(CONFUSION_MATRIX[actual][predicted])
    ]
    scored = frame(
        [*labelled, (1, None, 0), (2, None, 0)], "run int, label int, prediction int"
    )
    return metrics.confusion_counts(scored, "label", "prediction", by=["run"])


@pytest.fixture(scope="module")
def models(frame):
    return frame(
        [(1, ["a", "b", "c", "never seen"]), (2, ["a"])],
        "run int, labels array<string>",
    )


def test_overall_metrics_match_worked_example(counts):
    assert_rows(
        metrics.overall_metrics(counts, ["run"]), [(1, 10, 0.5, 0.5, 0.4, 0.44)]
    )


def test_classes_never_predicted_or_never_seen_score_zero(counts, models):
    assert_rows(
        metrics.named_class_metrics(counts, models, "run").drop("run", "class_index"),
        [
            ("a", 4, 6, 0.75, 0.5),
            ("b", 4, 4, 0.5, 0.5),
            ("c", 2, 0, 0.0, 0.0),
            ("never seen", 0, 0, 0.0, 0.0),
        ],
    )


def test_confusion_matrix_includes_zero_count_cells(counts, models):
    padded = [[*row, 0] for row in [*CONFUSION_MATRIX, [0, 0, 0]]]
    assert_rows(
        metrics.confusion_matrix(counts, models, "run").select(
            "actual", "predicted", "n_rows"
        ),
        [
            (actual, predicted, padded[actual][predicted])
            for actual in range(4)
            for predicted in range(4)
        ],
    )


def test_metrics_match_spark_evaluator(frame):
    rng = random.Random(1)
    rows = [
        (rng.choice([0.0, 0.0, 1.0, 3.0]), rng.choice([0.0, 1.0, 2.0]))
        for _ in range(200)
    ]
    scored = frame(rows, "label double, prediction double")
    actual = metrics.overall_metrics(
        metrics.confusion_counts(scored, "label", "prediction")
    ).first()
    for metric, name in EVALUATOR_METRICS.items():
        assert actual[metric] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=name).evaluate(scored)
        )


@pytest.mark.parametrize(
    "query",
    [
        evaluation.classification_metrics,
        evaluation.per_class_metrics,
        evaluation.confusion_matrix,
    ],
)
def test_predictions_are_scanned_once_with_probability_column_pruned(
    spark, small_tables, query
):
    result = query(spark, small_tables)
    result.collect()
    scans = [
        line
        for line in get_executed_plan(result).splitlines()
        if "FileScan" in line and "label_index" in line
    ]
    assert len(scans) == 1 and "probability" not in scans[0]
