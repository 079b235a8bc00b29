"""Fit and evaluate price-tier classifiers on the training table."""

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.models import validation
from tierlake.models.candidates import (
    default_candidates,
    make_random_forest,
    make_logistic_regression,
)
from tierlake.models.coefficients import standardised_coefficients
from tierlake.models.fitted import PREDICTED, FittedModel
from tierlake.models.layout import cache_training_rows
from tierlake.models.splits import held_out
from tierlake.models.tuning import tune
from tierlake.plans.serving import with_tier_probabilities
from tierlake.queries.encoding import DISTRICT, DISTRICT_TRAINING
from tierlake.queries.inputs import ANALYSIS, TRAINING, read_usable_training_rows
from tierlake.runtime.frames import create_local_df, spread
from tierlake.schemas import CODE, PANEL_KEY, YEAR
from tierlake.settings import DENSITY_FEATURES, INCOME_FEATURES, TrainingConfig

LABELLED_KEY = (*PANEL_KEY, TRAINING.target)
PREDICTION = (PREDICTED, *(f"p_{tier}" for tier in ANALYSIS.tiers))


def _fit_and_score(
    df: DataFrame,
    is_held_out: Column,
    classifier: Estimator,
    training: TrainingConfig = TRAINING,
) -> tuple[FittedModel, DataFrame]:
    """Fit on the rows where `is_held_out` is false, then score all rows and add a `held_out` flag."""
    with cache_training_rows(df.filter(~is_held_out), training) as train_df:
        model = FittedModel.fit(train_df, classifier, training)
    return model, with_tier_probabilities(
        model, spread(df).withColumn("held_out", is_held_out)
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multinomial logistic regression on an 80% split and return tier probabilities for all usable rows."""
    _, scored_df = _fit_and_score(
        read_usable_training_rows(spark, data_dir),
        held_out(TRAINING),
        make_logistic_regression(),
    )
    return scored_df.select(*LABELLED_KEY, "held_out", *PREDICTION)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 100-tree random forest on an 80% split and return tier probabilities for all usable rows."""
    classifier = make_random_forest(TRAINING.seed, trees=100)
    _, scored_df = _fit_and_score(
        read_usable_training_rows(spark, data_dir), held_out(TRAINING), classifier
    )
    return scored_df.select(*LABELLED_KEY, "held_out", *PREDICTION)


def fit_with_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and score a logistic regression with a district feature, holding out the last year and flagging unseen districts."""
    is_held_out = F.col(YEAR) >= ANALYSIS.last_year
    model, scored_df = _fit_and_score(
        read_usable_training_rows(spark, data_dir),
        is_held_out,
        make_logistic_regression(),
        DISTRICT_TRAINING,
    )
    return scored_df.select(
        *LABELLED_KEY,
        "held_out",
        *PREDICTION,
        model.is_unseen(DISTRICT).alias("unseen_district"),
    )


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated accuracy of each default parameter combination, flagging the best per algorithm."""
    df = read_usable_training_rows(spark, data_dir)
    n_rows = df.count()
    trials = [
        (
            result.candidate.name,
            grid_no,
            *map(params.get, ("regParam", "elasticNetParam", "numTrees", "maxDepth")),
            n_rows,
            score,
            params == result.best_setting,
        )
        for result in tune(df, default_candidates(TRAINING.seed), TRAINING)
        for grid_no, (params, score) in enumerate(
            zip(result.candidate.settings, result.scores), start=1
        )
    ]
    return create_local_df(
        spark,
        trials,
        "algorithm string, grid_no int, reg_param double, l1_share double, num_trees int, max_depth int, "
        "n_rows bigint, mean_accuracy double, chosen boolean",
    )


def validate_on_later_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run walk-forward validation: predict each year with a random forest trained only on earlier years."""
    df = read_usable_training_rows(spark, data_dir)
    scored_df = validation.predict_walk_forward(
        df, YEAR, make_random_forest(TRAINING.seed), TRAINING
    )
    return scored_df.select(*LABELLED_KEY, "n_train", PREDICTED)


def validate_on_unseen_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run group k-fold validation: predict each neighbourhood with a random forest trained on none of its rows."""
    df = read_usable_training_rows(spark, data_dir)
    scored_df = validation.predict_group_kfold(
        df, CODE, make_random_forest(TRAINING.seed), TRAINING
    )
    return scored_df.select(*LABELLED_KEY, "fold_no", PREDICTED)


def feature_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from income features, density features and both, to compare each source's contribution."""
    feature_sets = {
        "by_income": INCOME_FEATURES,
        "by_density": DENSITY_FEATURES,
        "by_both": TRAINING.numeric,
    }
    df = read_usable_training_rows(spark, data_dir)
    scored_df = validation.predict_from_feature_sets(
        df, feature_sets, make_random_forest(TRAINING.seed, depth=5), TRAINING
    )
    return scored_df.select(*LABELLED_KEY, "held_out", *feature_sets)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged logistic regression's standardised coefficient for each feature and tier."""
    return standardised_coefficients(
        read_usable_training_rows(spark, data_dir), TRAINING
    )
