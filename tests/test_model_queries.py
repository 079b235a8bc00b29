"""Test the full-size models by their accuracy on held-out data."""

import pandas as pd
import pytest

from tests.compare import assert_matches_sql
from tierlake.queries import classifiers, deployment
from tierlake.queries.inputs import read_usable_training_rows

pytestmark = pytest.mark.slow

PROBABILITY_COLUMNS = ["p_low", "p_mid", "p_high"]


@pytest.fixture(scope="module")
def usable(spark, medium_tables) -> pd.DataFrame:
    return read_usable_training_rows(spark, medium_tables).toPandas()


@pytest.fixture
def run(spark, medium_tables):
    return lambda query: query(spark, medium_tables).toPandas()


def accuracy(scored: pd.DataFrame, prediction_col: str = "predicted_tier") -> float:
    return (scored[prediction_col] == scored.price_tier).mean()


def assert_predicts_argmax_tier(scored: pd.DataFrame) -> None:
    assert scored[PROBABILITY_COLUMNS].sum(axis=1).to_numpy() == pytest.approx(
        1, abs=1e-6
    )
    for row in scored.to_dict("records"):
        assert row[f"p_{row['predicted_tier']}"] == max(
            row[name] for name in PROBABILITY_COLUMNS
        )


@pytest.mark.parametrize(
    ("query", "bar"),
    [(classifiers.logistic_regression, 0.55), (classifiers.random_forest, 0.72)],
)
def test_classifier_meets_accuracy_threshold(run, usable, query, bar):
    scored = run(query)
    assert len(scored) == len(usable) and 0.15 < scored.held_out.mean() < 0.25
    assert accuracy(scored[scored.held_out]) >= bar
    assert_predicts_argmax_tier(scored)


def test_scores_unseen_districts_in_final_year(run, usable):
    scored = run(classifiers.fit_with_categoricals).merge(usable)
    known_districts = usable[usable.data_year < 2017].district_code
    assert len(scored) == len(usable) and scored.unseen_district.any()
    assert (scored.unseen_district != scored.district_code.isin(known_districts)).all()
    assert accuracy(scored[scored.held_out]) >= 0.55
    assert_predicts_argmax_tier(scored)


def test_grid_search_selects_best_trial_per_algorithm(run):
    trials = run(classifiers.grid_search_cv)
    best_scores = trials[trials.chosen].set_index("algorithm").mean_accuracy
    assert (
        len(trials) == 10
        and best_scores.to_dict()
        == trials.groupby("algorithm").mean_accuracy.max().to_dict()
    )
    assert (
        best_scores["logistic_regression"] >= 0.55
        and best_scores["random_forest"] >= 0.7
    )


def test_walk_forward_validation_by_year(run, usable):
    scored = run(classifiers.validate_on_later_years)
    assert (
        len(scored) == (usable.data_year > usable.data_year.min()).sum()
        and accuracy(scored) >= 0.7
    )
    assert all(
        (group.n_train == (usable.data_year < year).sum()).all()
        for year, group in scored.groupby("data_year")
    )


def test_group_kfold_validation_by_neighbourhood(run, usable):
    scored = run(classifiers.validate_on_unseen_neighbourhoods)
    assert len(scored) == len(usable) and accuracy(scored) >= 0.65
    assert scored.groupby("neigh_code").fold_no.nunique().max() == 1
    assert (
        scored.drop_duplicates("neigh_code")
        .fold_no.value_counts(normalize=True)
        .between(0.23, 0.43)
        .all()
    )


def test_combined_features_outperform_either_single_source(run):
    holdout = run(classifiers.feature_source_comparison).query("held_out")
    for single_source in ("by_income", "by_density"):
        assert (
            0.45
            <= accuracy(holdout, single_source)
            <= accuracy(holdout, "by_both") - 0.05
        )


@pytest.mark.parametrize(
    ("query", "bar"),
    [
        (deployment.train_and_promote, 0.7),
        (deployment.train_supplied_classifiers, 0.55),
    ],
)
def test_best_candidate_is_promoted_and_reloads(run, usable, query, bar):
    runs = run(query)
    (best_run,) = runs[runs.promoted].itertuples()
    assert best_run.reload_accuracy == best_run.accuracy == runs.accuracy.max() >= bar
    assert (best_run.model_version, best_run.n_rows) == (1, len(usable))
    assert (
        runs[~runs.promoted][["model_version", "reload_accuracy"]].isna().all(axis=None)
    )


def test_deployed_model_confusion_matrix_matches_logged_accuracy(run, usable):
    cells = run(deployment.deployed_model_report)
    observed_accuracy = (
        cells.query("actual_tier == predicted_tier").n_rows.sum() / cells.n_rows.sum()
    )
    assert (
        observed_accuracy >= 0.7
        and list(cells.logged_accuracy) == [observed_accuracy] * 9
    )
    assert set(cells.n_usable) == {len(usable)}


def test_batch_scoring_preserves_all_joined_rows(spark, medium_tables):
    result = deployment.score_batch(spark, medium_tables)
    assert_matches_sql(
        result.drop("predicted_tier", *PROBABILITY_COLUMNS),
        deployment.SCORING_INPUT_SQL,
        medium_tables,
    )

    scored = result.toPandas()
    assert (
        scored[~scored.scorable][["predicted_tier", *PROBABILITY_COLUMNS]]
        .isna()
        .all(axis=None)
    )
    assert_predicts_argmax_tier(scored[scored.scorable])
    assert scored.predicted_tier.value_counts(normalize=True).between(0.2, 0.47).all()
    assert list(
        scored.groupby("predicted_tier").rfd_index.mean().sort_values().index
    ) == ["low", "mid", "high"]


def test_production_predictions_follow_promotion_and_rollback(run):
    scored = run(deployment.reload_and_rescore)
    assert (scored.promoted_tier == scored.v2_tier).all() and (
        scored.rolled_back_tier == scored.v1_tier
    ).all()
    holdout = scored[scored.held_out]
    assert 0.55 <= accuracy(holdout, "v1_tier") < accuracy(holdout, "v2_tier")
    assert accuracy(holdout, "v2_tier") >= 0.7


def test_income_is_most_important_feature_in_production_model(run, usable):
    ranked = run(deployment.production_feature_importance).set_index("feature_name")
    assert (
        list(ranked.place) == [1, 2, 3, 4, 5]
        and ranked.importance.is_monotonic_decreasing
    )
    assert ranked.place["rfd_index"] == 1 and ranked.importance["rfd_index"] >= 0.25
    assert ranked.importance[["density_net", "surface"]].min() >= 0.05
    ((n_rows, n_validation, accuracy),) = (
        ranked[["n_rows", "n_validation", "accuracy"]].drop_duplicates().to_numpy()
    )
    assert (
        n_rows == len(usable)
        and 0.15 < n_validation / n_rows < 0.25
        and accuracy >= 0.7
    )


def test_failed_training_call_preserves_production_model_and_finished_runs(run):
    runs = run(deployment.train_with_failing_candidate)
    assert list(runs.drop(columns="accuracy").itertuples(index=False, name=None)) == [
        (1, "forest", "FINISHED", 1),
        (2, "regression", "FINISHED", 1),
        (2, "broken", "FAILED", 1),
        (2, "forest", None, 1),
        (3, "regression", "FINISHED", 2),
        (3, "forest", "FINISHED", 2),
    ]
    scores = runs.dropna().groupby("candidate").accuracy
    assert (scores.max() - scores.min() <= 0.001).all()
    assert scores.min()["regression"] >= 0.55 and scores.min()["forest"] >= 0.7
