import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tierlake.models.candidates import Candidate
from tierlake.models.splits import held_out
from tierlake.plans.serving import evaluate_deployed_model
from tierlake.plans.training import train
from tierlake.queries.inputs import read_table
from tierlake.settings import TrainingConfig
from tierlake.tracking.registry import get_version_stages
from tierlake.tracking.runs import (
    get_best_run_per_batch,
    get_best_run_per_completed_batch,
)
from tierlake.tracking.store import ModelStore

TRAINING = TrainingConfig(seed=7, train_fraction=0.7)


@pytest.fixture
def store(lake) -> ModelStore:
    return ModelStore(lake)


@pytest.fixture
def rows(spark, odd_tables) -> DataFrame:
    return read_table(spark, odd_tables, "training_rows")


def make_tree_candidate(name: str, max_depth: int) -> Candidate:
    return Candidate(name, DecisionTreeClassifier(seed=1), {"maxDepth": (max_depth,)})


def test_logs_all_runs_and_deploys_first_best_candidate(store, rows):
    report = train(
        store,
        rows,
        TRAINING,
        [
            make_tree_candidate("stump", 1),
            make_tree_candidate("tree", 4),
            make_tree_candidate("equal tree", 4),
        ],
    )
    assert report.winner.algorithm == "tree"
    assert (report.version.number, report.version.run_id) == (1, report.winner.run_id)
    assert report.reloaded == report.winner.validation

    logged_runs = {run.algorithm: run for run in store.run_log.read().collect()}
    assert {run.data_fingerprint for run in logged_runs.values()} == {
        report.data_fingerprint
    }
    assert (
        dict(logged_runs["stump"].params).items()
        >= {"maxDepth": "1", "split_seed": "7", "grid_size": "1"}.items()
    )
    assert dict(logged_runs["tree"].class_metrics) == report.reloaded.per_class
    assert (
        logged_runs["tree"].label_order.split(",") == report.winner.tuned.model.labels
    )
    assert_rows(
        get_best_run_per_batch(store.run_log.read()).select(
            "algorithm", "n_candidates"
        ),
        [("tree", 3)],
    )

    cells = evaluate_deployed_model(
        store, rows.repartition(3), TRAINING.model_name
    ).collect()
    n_correct = sum(
        cell.n_rows for cell in cells if cell.actual_tier == cell.predicted_tier
    )
    assert (
        len(cells) == 9 and sum(cell.n_rows for cell in cells) == report.reloaded.n_rows
    )
    assert cells[0].logged_accuracy == n_correct / report.reloaded.n_rows
    assert all(
        cell.class_recall == report.reloaded.per_class[f"recall_{cell.actual_tier}"]
        for cell in cells
    )


def test_held_out_rows_are_excluded_from_training(store, rows):
    relabelled_df = rows.withColumn(
        "price_tier",
        F.when(held_out(TRAINING), "held out").otherwise(F.col("price_tier")),
    )
    report = train(
        store,
        relabelled_df,
        TRAINING,
        [Candidate("tree", DecisionTreeClassifier(), {"maxDepth": (2, 3)})],
    )
    assert "held out" not in report.winner.tuned.model.labels
    assert report.reloaded.overall["accuracy"] == 0


def test_skips_training_only_after_finished_run_on_same_data(store, rows):
    with pytest.raises(Exception, match="Labels MUST be in"):
        train(store, rows, TRAINING, [Candidate("two classes only", LinearSVC())])
    assert_rows(store.run_log.read().select("run_status"), [("FAILED",)])
    assert store.holder(TRAINING.model_name) is None

    datasets = [rows, rows, rows.filter("data_year < 2017")]
    reports = [
        train(
            store, df, TRAINING, [make_tree_candidate("tree", 2)], skip_if_trained=True
        )
        for df in datasets
    ]
    assert [report and report.version.number for report in reports] == [1, None, 2]


def test_retry_promotes_best_run_after_failed_registration(store, rows, monkeypatch):
    candidates = [make_tree_candidate("stump", 1), make_tree_candidate("tree", 4)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ModelStore, "register", lambda *_, **__: 1 / 0)
        train(store, rows, TRAINING, candidates, skip_if_trained=True)
    assert [
        train(store, rows, TRAINING, candidates, skip_if_trained=True) for _ in range(2)
    ] == [None, None]

    versions_df = get_version_stages(store.registry.read()).join(
        store.run_log.read(), "run_id"
    )
    assert_rows(
        versions_df.select("algorithm", "model_version", "stage_name"),
        [("tree", 1, "Production")],
    )


def test_failed_batch_preserves_finished_runs_and_allows_retraining(store, rows):
    with pytest.raises(Exception, match="Labels MUST be in"):
        train(
            store,
            rows,
            TRAINING,
            [
                make_tree_candidate("first", 2),
                Candidate("two classes only", LinearSVC()),
                make_tree_candidate("last", 2),
            ],
        )
    runs_df = store.run_log.read()
    assert_rows(
        runs_df.select("algorithm", "run_status"),
        [("first", "FINISHED"), ("two classes only", "FAILED")],
    )
    assert store.load_run(runs_df.filter("algorithm = 'first'").first().run_id).labels
    assert get_best_run_per_completed_batch(
        runs_df.filter("run_status = 'FINISHED'")
    ).isEmpty()
    assert (
        train(
            store,
            rows,
            TRAINING,
            [make_tree_candidate("first", 2)],
            skip_if_trained=True,
        ).version.number
        == 1
    )


def test_only_single_candidate_can_train_without_holdout(store, rows):
    relabelled_df = rows.withColumn(
        "price_tier",
        F.when(held_out(TrainingConfig()), "held out").otherwise(F.col("price_tier")),
    )
    report = train(
        store,
        relabelled_df,
        TrainingConfig(train_fraction=1),
        [make_tree_candidate("tree", 2)],
    )
    assert (
        "held out" in report.winner.tuned.model.labels
        and report.reloaded.overall["accuracy"] is None
    )
    with pytest.raises(ValueError, match="needs held-out rows"):
        train(
            store,
            rows,
            TrainingConfig(train_fraction=1),
            [make_tree_candidate("stump", 1), make_tree_candidate("tree", 2)],
        )
