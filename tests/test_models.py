from math import inf, nan, sqrt
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tests.compare import assert_rows, assert_frames_equal
from tierlake.models import validation
from tierlake.models.candidates import (
    Candidate,
    default_candidates,
    make_random_forest,
    make_logistic_regression,
)
from tierlake.models.fitted import PREDICTED, FittedModel
from tierlake.models.importance import (
    permutation_importance,
    with_each_feature_shuffled,
)
from tierlake.models.layout import cache_training_rows, fits_at_a_time
from tierlake.models.splits import fold_no, held_out
from tierlake.models.tuning import tune
from tierlake.queries.classifiers import logistic_coefficients
from tierlake.queries.encoding import (
    assemble_features,
    one_hot_encode,
    train_validation_split,
)
from tierlake.queries.inputs import read_usable_training_rows
from tierlake.schemas import TRAINING_ROWS
from tierlake.settings import TrainingConfig

TIERS = "array('low', 'mid', 'high')"
NUMERIC_TRAINING = TrainingConfig(target="tier", numeric=("x",), keys=("code", "year"))
CATEGORICAL_TRAINING = TrainingConfig(
    target="tier", numeric=("x",), categorical=("area",), keys=("code", "year")
)


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    """Generate four years of data for 30 codes, with the tier determined by `x`."""
    keys = spark.range(120, numPartitions=2).selectExpr(
        "id % 30 AS code", "id div 30 AS year"
    )
    return keys.selectExpr(
        "*",
        "double(code) AS x",
        "string(code % 2) AS area",
        f"{TIERS}[code div 10] AS tier",
    )


@pytest.fixture(scope="module")
def model(rows) -> FittedModel:
    return FittedModel.fit(rows, make_logistic_regression(), CATEGORICAL_TRAINING)


def test_split_and_folds_have_expected_sizes(spark, medium_tables):
    split = train_validation_split(spark, medium_tables).toPandas()
    for _, group in [
        ("all", split),
        *split.groupby("data_year"),
        *split.groupby("price_tier"),
    ]:
        assert abs(
            (group.split_name == "validation").sum() - 0.2 * len(group)
        ) <= 2 * sqrt(len(group))
    assert (split.fold_no.isna() == (split.split_name == "validation")).all()
    fold_sizes = split.fold_no.value_counts()
    assert sorted(fold_sizes.index) == [1, 2, 3]
    assert (abs(fold_sizes - fold_sizes.mean()) <= 2.5 * sqrt(fold_sizes.sum())).all()


def test_split_depends_on_seed_but_not_other_rows(rows):
    validation_df = rows.where(held_out(NUMERIC_TRAINING))
    assert_frames_equal(
        rows.where("year < 2").repartition(7).where(held_out(NUMERIC_TRAINING)),
        validation_df.where("year < 2"),
    )
    assert not validation_df.where(
        ~held_out(TrainingConfig(keys=NUMERIC_TRAINING.keys, seed=1))
    ).isEmpty()


@pytest.mark.parametrize("n_rows", [0, 1])
def test_district_one_hot_vector_is_empty_without_training_rows(
    spark, frame, tmp_path, n_rows
):
    final_year_rows = [(1, "a", 7, 2017, 1.5, 0, 2.5, 0.0, 3.5, "low")] * n_rows
    frame(final_year_rows, TRAINING_ROWS).write.parquet(
        str(tmp_path / "training_rows.parquet")
    )
    assert_rows(
        one_hot_encode(spark, str(tmp_path)), [(1, 2017, 7, 0, 0, None)] * n_rows
    )
    expected_slots = [(1, 2017, 0, 1.5, 5), (1, 2017, 2, 2.5, 5), (1, 2017, 4, 3.5, 5)]
    assert_rows(assemble_features(spark, str(tmp_path)), expected_slots * n_rows)


def test_seeded_forest_is_independent_of_input_partitioning(rows):
    def fit_and_score(train_df: DataFrame) -> DataFrame:
        with cache_training_rows(train_df, NUMERIC_TRAINING) as cached_df:
            fitted = FittedModel.fit(
                cached_df,
                make_random_forest(seed=1, trees=5, depth=2),
                NUMERIC_TRAINING,
            )
        return fitted.score(rows).select(
            "code", "year", fitted.probability("mid").alias("p_mid")
        )

    assert_frames_equal(fit_and_score(rows), fit_and_score(rows.repartition(5)))


def test_fits_run_concurrently_unless_one_saturates_cluster(spark):
    assert (
        fits_at_a_time(
            spark.range(10, numPartitions=1), TrainingConfig(parallel_fits=3)
        )
        == 3
    )
    assert (
        fits_at_a_time(
            spark.range(10**9, numPartitions=10_000), TrainingConfig(parallel_fits=3)
        )
        == 1
    )


def test_model_has_only_classes_seen_in_training(model):
    assert model.labels == ["high", "low", "mid"]
    assert model.pipeline.stages[-1].numClasses == 3


def test_loaded_model_matches_original_on_raw_rows(spark, model, rows, tmp_path):
    model.save(str(tmp_path / "model"))
    loaded = FittedModel.load(spark, str(tmp_path / "model"))
    assert (loaded.numeric, loaded.categorical) == (["x"], ["area"])
    assert_frames_equal(loaded.score(rows.drop("tier")), model.score(rows))


def test_scoring_handles_unseen_categories_nulls_and_non_finite_values(model, frame):
    edge_cases = frame(
        [(1.0, "0"), (1.0, "new"), (29.0, None), (None, "0"), (nan, "0"), (inf, "0")],
        "x double, area string",
    )
    scored = model.score(edge_cases).select(
        "scorable", PREDICTED, model.is_unseen("area"), model.probability("luxury")
    )
    expected_scorable = [
        (True, "low", False, 0.0),
        (True, "low", True, 0.0),
        (True, "high", True, 0.0),
    ]
    assert_rows(scored, expected_scorable + [(False, None, False, None)] * 3)


def test_class_missing_from_validation_scores_zero(model, rows):
    evaluation = model.evaluate(rows.where("code < 3"))
    assert (evaluation.n_rows, evaluation.overall["f1"]) == (12, 1.0)
    assert (
        evaluation.per_class["recall_low"],
        evaluation.per_class["precision_high"],
    ) == (1.0, 0.0)


def test_binary_classifiers_score_after_session_uses_observation(rows):
    rows.observe(Observation(), F.count("*")).collect()
    binary_df = rows.where("tier <> 'mid'")
    candidates = [
        Candidate("svm", LinearSVC(), {"maxIter": (2, 3)}),
        Candidate("forest", make_random_forest(seed=1, trees=3)),
    ]
    for tuned in tune(binary_df, candidates, NUMERIC_TRAINING):
        assert (
            tuned.model.score(binary_df)
            .where(F.col(PREDICTED) != F.col("tier"))
            .isEmpty()
        )


def test_fit_rejects_empty_input(rows):
    with pytest.raises(ValueError, match="no usable rows"):
        FittedModel.fit(rows.limit(0), make_logistic_regression(), NUMERIC_TRAINING)


def test_param_grids_are_validated_and_expanded_in_order(spark):
    regression, forest = default_candidates(seed=42)
    assert len(regression.settings) == 6
    assert [tuple(params.values()) for params in forest.settings] == [
        (50, 5),
        (50, 10),
        (100, 5),
        (100, 10),
    ]
    with pytest.raises(ValueError, match="numTrees"):
        Candidate("regression", make_logistic_regression(), {"numTrees": (1,)})


def test_tuning_scores_match_separate_fits_and_ties_break_by_grid_order(rows):
    candidate = Candidate(
        "tree", DecisionTreeClassifier(seed=1), {"maxDepth": (1, 3, 4)}
    )
    (tuned,) = tune(rows, [candidate], NUMERIC_TRAINING)

    def compute_stump_accuracy(fold: int) -> float:
        stump = FittedModel.fit(
            rows.where(fold_no(NUMERIC_TRAINING) != fold),
            candidate.configured({"maxDepth": 1}),
            NUMERIC_TRAINING,
        )
        return stump.evaluate(rows.where(fold_no(NUMERIC_TRAINING) == fold)).overall[
            "accuracy"
        ]

    assert tuned.scores[0] == pytest.approx(
        fmean(map(compute_stump_accuracy, (1, 2, 3)))
    )
    assert tuned.scores[0] < tuned.scores[1] == tuned.scores[2]
    assert tuned.best_setting == {"maxDepth": 3}


def test_forest_scores_are_independent_of_other_candidates(spark):
    base_df = spark.range(24_000).selectExpr(
        "id AS code", "0 AS year", "double(id % 300) AS x"
    )
    noisy_df = base_df.withColumn(
        "tier", F.expr(f"{TIERS}[int((x + pmod(hash(code), 150)) / 150)]")
    )
    forest = Candidate(
        "forest", make_random_forest(seed=1, trees=3), {"maxDepth": (3, 5)}
    )
    tree = Candidate("tree", DecisionTreeClassifier(), {"maxDepth": (1, 2, 3)})
    (tuned_alone,), (_, tuned_with_tree) = tune(
        noisy_df, [forest], NUMERIC_TRAINING
    ), tune(noisy_df, [tree, forest], NUMERIC_TRAINING)
    assert tuned_alone.scores == tuned_with_tree.scores


def test_shuffling_deterministically_permutes_one_feature_across_all_rows(rows):
    shuffled = with_each_feature_shuffled(rows, CATEGORICAL_TRAINING)
    x_shuffled = shuffled.where("shuffled_feature = 'x'")
    assert_frames_equal(
        shuffled.where("shuffled_feature IS NULL").drop("shuffled_feature"), rows
    )
    assert_frames_equal(x_shuffled.select("x"), rows)
    assert_frames_equal(x_shuffled.select("area", "tier"), rows)
    assert 25 < x_shuffled.where(f"tier = {TIERS}[int(x / 10)]").count() < 55
    assert_frames_equal(
        with_each_feature_shuffled(rows.repartition(7), CATEGORICAL_TRAINING), shuffled
    )


def test_permutation_importance_is_high_only_for_predictive_feature(model, rows):
    first, second = permutation_importance(model, rows, CATEGORICAL_TRAINING).collect()
    assert (first.feature_name, first.place, first.n_validation, first.accuracy) == (
        "x",
        1,
        120,
        1.0,
    )
    assert first.importance > 0.5 and abs(second.importance) < 0.05
    empty_input_result = permutation_importance(
        model, rows.limit(0), CATEGORICAL_TRAINING
    )
    assert_rows(
        empty_input_result,
        [("area", 0, None, None, None, 1), ("x", 0, None, None, None, 2)],
    )


def test_walk_forward_does_not_leak_future_periods(rows):
    relabelled = rows.withColumn("tier", F.expr("if(year = 0, 'old', 'new')")).where(
        "year < 2"
    )
    scored = validation.predict_walk_forward(
        relabelled, "year", DecisionTreeClassifier(), NUMERIC_TRAINING
    )
    assert_rows(scored.select("year", "n_train", PREDICTED), [(1, 30, "old")] * 30)


def test_group_kfold_does_not_leak_labels_within_group(rows):
    labelled_by_code = rows.withColumn("tier", F.col("code").cast("string"))
    scored = validation.predict_group_kfold(
        labelled_by_code, "code", DecisionTreeClassifier(), NUMERIC_TRAINING
    )
    assert_rows(scored.select(F.col(PREDICTED) == F.col("tier")), [(False,)] * 120)


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_coefficients_minimise_regularised_log_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    features = list(TrainingConfig().numeric)
    result = logistic_coefficients(spark, data_dir).toPandas()
    terms = result.pivot(index="term_name", columns="price_tier", values="coefficient")
    weights = terms.loc[features].to_numpy()
    intercepts = terms.loc["intercept"].to_numpy()

    train_df = read_usable_training_rows(spark, data_dir).toPandas()
    x = (
        ((train_df[features] - train_df[features].mean()) / train_df[features].std())
        .fillna(0)
        .to_numpy()
    )
    y = train_df.price_tier.to_numpy()[:, None] == terms.columns.to_numpy()
    p = np.exp(x @ weights + intercepts)
    p /= p.sum(axis=1, keepdims=True)

    assert len(result) == 18 and intercepts.sum() == pytest.approx(0, abs=1e-9)
    assert result.objective.unique() == pytest.approx(
        [-np.log(p[y]).mean() + 0.005 * (weights**2).sum()]
    )
    # The objective is convex, so a zero gradient implies a global minimum.
    assert x.T @ (p - y) / len(x) + 0.01 * weights == pytest.approx(0, abs=1e-5)
    assert (p - y).mean(axis=0) == pytest.approx(0, abs=1e-5)
