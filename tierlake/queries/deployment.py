"""Model deployment and serving jobs. Each job starts with an empty model registry."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import PySparkException
from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.models.candidates import (
    Candidate,
    make_random_forest,
    make_logistic_regression,
)
from tierlake.models.fitted import SCORABLE, FittedModel
from tierlake.models.layout import cache_training_rows
from tierlake.models.splits import held_out
from tierlake.operators.metrics import METRICS
from tierlake.plans.serving import (
    explain_deployed_model,
    evaluate_deployed_model,
    score_sources,
)
from tierlake.plans.training import TrainingReport, train
from tierlake.queries.classifiers import LABELLED_KEY, PREDICTION
from tierlake.queries.inputs import (
    CLEANED_SOURCES_SQL,
    TRAINING,
    density,
    income,
    read_table,
    read_usable_training_rows,
)
from tierlake.runtime.frames import create_local_df, spread
from tierlake.runtime.threads import map_concurrently
from tierlake.schemas import PANEL_KEY
from tierlake.settings import TrainingConfig
from tierlake.sources.lake import Lake
from tierlake.tracking.registry import PRODUCTION
from tierlake.tracking.store import ModelStore, generate_id

INCOME_DENSITY_DISTRICT_TRAINING = TrainingConfig(
    numeric=("rfd_index", "density_net"), categorical=("district_code",)
)


def _compare_runs(spark: SparkSession, report: TrainingReport) -> DataFrame:
    promotion_fields = (
        True,
        report.version.number,
        report.reloaded.overall["accuracy"],
    )
    records = [
        (
            run.algorithm,
            report.n_usable,
            run.validation.n_rows,
            len(run.tuned.candidate.settings),
            ", ".join(
                f"{name}={value}" for name, value in run.tuned.best_setting.items()
            ),
            *(run.validation.overall[metric] for metric in METRICS),
            *(promotion_fields if run is report.winner else (False, None, None)),
        )
        for run in report.runs
    ]
    return create_local_df(
        spark,
        records,
        "algorithm string, n_rows bigint, n_validation bigint, grid_size int, best_params string, "
        "accuracy double, weighted_recall double, weighted_precision double, f1 double, "
        "promoted boolean, model_version int, reload_accuracy double",
    )


def train_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a logistic regression and a random forest, promote the better one and compare validation metrics."""
    df = read_table(spark, data_dir, "training_rows")
    return _compare_runs(spark, train(ModelStore(Lake.temporary(spark)), df, TRAINING))


def train_supplied_classifiers(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[Candidate] | None = None,
    training: TrainingConfig = INCOME_DENSITY_DISTRICT_TRAINING,
) -> DataFrame:
    """Like `train_and_promote`, with caller-supplied classifiers, parameter grids and features.

    By default it compares two interpretable models: a decision tree and naive Bayes.
    """
    candidates = candidates or [
        Candidate(
            "decision_tree",
            DecisionTreeClassifier(seed=training.seed),
            {"maxDepth": (4, 8)},
        ),
        Candidate("naive_bayes", NaiveBayes(modelType="gaussian")),
    ]
    df = read_table(spark, data_dir, "training_rows")
    return _compare_runs(
        spark, train(ModelStore(Lake.temporary(spark)), df, training, candidates)
    )


def deployed_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a random forest, then rebuild its validation confusion matrix from the saved model and run log."""
    store = ModelStore(Lake.temporary(spark))
    candidates = [Candidate("random_forest", make_random_forest(TRAINING.seed))]
    train(store, read_table(spark, data_dir, "training_rows"), TRAINING, candidates)
    return evaluate_deployed_model(
        store, read_table(spark, data_dir, "training_rows"), TRAINING.model_name
    )


def production_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a random forest, then rank its features by permutation importance (drop in validation accuracy)."""
    store = ModelStore(Lake.temporary(spark))
    df = read_table(spark, data_dir, "training_rows")
    train(
        store,
        df,
        TRAINING,
        [Candidate("random_forest", make_random_forest(TRAINING.seed))],
    )
    return explain_deployed_model(store, df, TRAINING.model_name)


def train_with_failing_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failed training call between two successful ones; report logged runs and the production version after each."""
    store = ModelStore(Lake.temporary(spark))
    df = read_table(spark, data_dir, "training_rows")
    regression = Candidate("regression", make_logistic_regression())
    forest = Candidate("forest", make_random_forest(TRAINING.seed))
    failing = Candidate(
        "broken", make_logistic_regression().setWeightCol("no_such_column")
    )

    results, seen_run_ids = [], []
    for call_no, candidates in enumerate(
        [[forest], [regression, failing, forest], [regression, forest]], start=1
    ):
        with suppress(*[PySparkException] if failing in candidates else []):
            train(store, df, TRAINING, candidates)
        new_runs = (
            store.run_log.read().filter(~F.col("run_id").isin(seen_run_ids)).collect()
        )
        seen_run_ids += [run.run_id for run in new_runs]
        logged_runs = {
            run.algorithm: (run.run_status, run.accuracy) for run in new_runs
        }
        version, _ = store.load_model(TRAINING.model_name)
        results += [
            (
                call_no,
                candidate.name,
                *logged_runs.get(candidate.name, (None, None)),
                version.number,
            )
            for candidate in candidates
        ]
    return create_local_df(
        spark,
        results,
        "call_no int, candidate string, run_status string, accuracy double, production_version int",
    )


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a random forest, then score every neighbourhood-year with income and density data."""
    store = ModelStore(Lake.temporary(spark))
    run_id = generate_id()
    with cache_training_rows(
        read_usable_training_rows(spark, data_dir), TRAINING
    ) as train_df:
        store.save_model(
            run_id,
            FittedModel.fit(train_df, make_random_forest(TRAINING.seed), TRAINING),
        )
    scored_df = score_sources(
        store.load_run(run_id), income(spark, data_dir), density(spark, data_dir)
    )
    return scored_df.select(*PANEL_KEY, *TRAINING.numeric, SCORABLE, *PREDICTION)


SCORING_INPUT_SQL = f"""
WITH {CLEANED_SOURCES_SQL}
SELECT neigh_code, data_year, rfd_index, population, density_gross, density_net, surface,
       (isfinite(rfd_index) AND population IS NOT NULL AND isfinite(density_gross) AND isfinite(density_net)
        AND isfinite(surface)) IS TRUE AS scorable
FROM income JOIN density_rows USING (neigh_code, data_year)"""


def reload_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a release and a rollback; return production predictions after each alongside both original models' predictions."""
    store = ModelStore(Lake.temporary(spark))
    model_name = TRAINING.model_name
    df = read_usable_training_rows(spark, data_dir).withColumn(
        "held_out", held_out(TRAINING)
    )

    with cache_training_rows(df.filter("NOT held_out"), TRAINING) as train_df:

        def fit_and_save(classifier: Estimator) -> tuple[int, FittedModel]:
            run_id = generate_id()
            model = FittedModel.fit(train_df, classifier, TRAINING)
            store.save_model(run_id, model)
            return run_id, model

        saved_models = map_concurrently(
            spark,
            fit_and_save,
            [make_logistic_regression(), make_random_forest(TRAINING.seed)],
        )

    scored_df = spread(df)
    for run_id, model in saved_models:
        version = store.register(model_name, run_id, stage=PRODUCTION)
        scored_df = model.predict(scored_df, f"v{version.number}_tier")
    _, promoted_model = store.load_model(model_name)
    store.promote(model_name, 1)
    _, rollback_model = store.load_model(model_name)

    scored_df = rollback_model.predict(
        promoted_model.predict(scored_df, "promoted_tier"), "rolled_back_tier"
    )
    return scored_df.select(
        *LABELLED_KEY,
        "held_out",
        "v1_tier",
        "v2_tier",
        "promoted_tier",
        "rolled_back_tier",
    )
