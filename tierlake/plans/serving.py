"""Serving: score the sources with the deployed model, and evaluate and explain it on its validation set."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tierlake.models.fitted import PROBABILITIES, FittedModel
from tierlake.models.importance import permutation_importance
from tierlake.models.splits import held_out, filter_usable_rows
from tierlake.operators.joins import join_skewed
from tierlake.operators.metrics import class_metrics
from tierlake.runtime.frames import create_local_df, materialise
from tierlake.schemas import NAME, PANEL_KEY
from tierlake.settings import AnalysisConfig, TrainingConfig
from tierlake.sources.lake import EXPLOITATION, FORMATTED, Lake
from tierlake.tracking.registry import PRODUCTION
from tierlake.tracking.store import ModelStore, UnknownModelError


def with_tier_probabilities(
    model: FittedModel, df: DataFrame, analysis: AnalysisConfig = AnalysisConfig()
) -> DataFrame:
    """Score `df`, adding one `p_<tier>` column per tier if the classifier outputs probabilities."""
    scored_df = model.score(df)
    if PROBABILITIES not in scored_df.columns:
        return scored_df
    return scored_df.withColumns(
        {f"p_{tier}": model.probability(tier) for tier in analysis.tiers}
    ).drop(PROBABILITIES)


def score_sources(
    model: FittedModel,
    income_df: DataFrame,
    density_df: DataFrame,
    analysis: AnalysisConfig = AnalysisConfig(),
) -> DataFrame:
    """Join income and density on the panel key and predict a tier for each row. Price data is not required."""
    # Scoring costs far more than the join. A sort-merge join shuffles it across all cores, even with few input files.
    joined_df = join_skewed([income_df.drop(NAME), density_df.hint("merge")], PANEL_KEY)
    return with_tier_probabilities(model, joined_df, analysis)


def publish_predictions(lake: Lake, model_name: str, stage: str = PRODUCTION) -> int:
    """Score all years of the formatted zone with a deployed model and overwrite `exploitation/predictions`."""
    version, model = ModelStore(lake).load_model(model_name, stage)
    scored_df = score_sources(
        model, lake.read(FORMATTED, "income"), lake.read(FORMATTED, "density")
    )
    return lake.table(EXPLOITATION, "predictions").overwrite(
        scored_df.withColumn("model_version", F.lit(version.number))
    )


def evaluate_deployed_model(
    store: ModelStore, df: DataFrame, model_name: str, stage: str = PRODUCTION
) -> DataFrame:
    """Return the deployed model's confusion matrix on its original validation split.

    Classes and features come from the saved model, and the split settings from its logged run.
    Each cell includes the recall of its actual class and the precision of its predicted class.
    """
    model, training, run = _load_deployed_model(store, model_name, stage)
    usable_df = filter_usable_rows(df, training)
    counts_df = materialise(
        model.confusion_counts(usable_df.filter(held_out(training)))
    )
    class_metrics_df = class_metrics(counts_df)
    labels = model.labels
    label_pairs_df = create_local_df(
        df.sparkSession,
        [(actual, predicted) for actual in labels for predicted in labels],
        "actual string, predicted string",
    )
    return (
        label_pairs_df.join(counts_df, ["actual", "predicted"], "left")
        .join(
            class_metrics_df.select(F.col("label").alias("actual"), "class_recall"),
            "actual",
            "left",
        )
        .join(
            class_metrics_df.select(
                F.col("label").alias("predicted"), "class_precision"
            ),
            "predicted",
            "left",
        )
        .fillna(0)
        .select(
            F.col("actual").alias("actual_tier"),
            F.col("predicted").alias("predicted_tier"),
            "n_rows",
            "class_recall",
            "class_precision",
            F.lit(run.accuracy).alias("logged_accuracy"),
            F.lit(usable_df.count()).cast("long").alias("n_usable"),
        )
    )


def explain_deployed_model(
    store: ModelStore, df: DataFrame, model_name: str, stage: str = PRODUCTION
) -> DataFrame:
    """Compute `permutation_importance` for the deployed model on its validation set, without refitting.

    `n_rows` counts all usable rows.
    """
    model, training, _ = _load_deployed_model(store, model_name, stage)
    usable_df = filter_usable_rows(df, training)
    importance_df = permutation_importance(
        model, usable_df.filter(held_out(training)), training
    )
    return importance_df.select(
        "feature_name",
        F.lit(usable_df.count()).cast("long").alias("n_rows"),
        *importance_df.columns[1:],
    )


def _load_deployed_model(
    store: ModelStore, model_name: str, stage: str
) -> tuple[FittedModel, TrainingConfig, Row]:
    """Return the model in `stage`, the config that reproduces its split, and its logged run."""
    version, model = store.load_model(model_name, stage)
    run = store.run_log.read().filter(F.col("run_id") == version.run_id).first()
    if run is None:
        raise UnknownModelError(
            f"run {version.run_id} of {model_name!r} is not in the run log"
        )
    params = dict(run.params)
    training = TrainingConfig(
        target=params["target"],
        numeric=tuple(model.numeric),
        categorical=tuple(model.categorical),
        keys=tuple(params["split_keys"].split(",")),
        train_fraction=float(params["train_fraction"]),
        seed=int(params["split_seed"]),
    )
    return model, training, run
