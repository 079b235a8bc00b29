"""A fitted classifier bundled with its encoders, for saving, loading and scoring raw rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.labels import label_at
from tierlake.functions.values import all_finite
from tierlake.models.encoding import one_hot_column, encode_examples, fit_encoder
from tierlake.models.forests import (
    should_use_histograms,
    fit_forest,
    fit_forest_with_trees,
    load_trees,
    predict_class,
)
from tierlake.models.histograms import Tree
from tierlake.operators.metrics import (
    METRICS,
    class_metrics,
    confusion_counts,
    overall_metrics,
)
from tierlake.runtime.frames import cached, spread
from tierlake.runtime.storage import create_scratch_folder
from tierlake.settings import TrainingConfig

PREDICTED = "predicted_tier"
SCORABLE = "scorable"
PROBABILITIES = "probabilities"
# Concurrent linear fits saturate the cluster together, so each uses fewer, larger tasks.
MIN_SHARED_TASKS, SHARED_TASK_FACTOR = 4, 4


@dataclass(frozen=True)
class Evaluation:
    """A model's overall metrics on `n_rows` rows, and its `recall_<class>` and `precision_<class>`."""

    n_rows: int
    overall: dict[str, float]
    per_class: dict[str, float]


@dataclass(frozen=True)
class FittedModel:
    """A fitted pipeline of the label indexer, any categorical encoders, the assembler and the classifier.

    Histogram-trained or loaded forests also store their `trees` as arrays for vectorised batch prediction.
    """

    pipeline: PipelineModel
    trees: Sequence[Tree] = field(default=(), repr=False, compare=False)

    @classmethod
    def fit(
        cls, df: DataFrame, classifier: Estimator, config: TrainingConfig
    ) -> "FittedModel":
        """Fit the encoders and the classifier on `df`, which must contain only valid training rows."""
        encoder = fit_encoder(df, config)
        encoded_df = encode_examples(encoder, df)
        if should_use_histograms([classifier], encoded_df):
            model, trees = fit_forest_with_trees(classifier, encoded_df)
            return cls(PipelineModel([*encoder.stages, model]), trees)
        return cls(
            PipelineModel(
                [*encoder.stages, _fit_on_rows(classifier, encoded_df, config)]
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedModel":
        pipeline = PipelineModel.read().session(spark).load(path)
        *encoders, classifier = pipeline.stages
        return cls(
            pipeline,
            load_trees(
                spark, classifier, f"{path}/stages/{len(encoders)}_{classifier.uid}"
            ),
        )

    def save(self, path: str) -> None:
        """Save the model to a new path. An existing path is never overwritten."""
        self.pipeline.save(path)

    @property
    def labels(self) -> list[str]:
        """The class names by index. They are ordered by frequency, so the order can differ between models."""
        return self.pipeline.stages[0].labels

    @property
    def categorical(self) -> list[str]:
        indexer = self.pipeline.stages[1]
        return indexer.getInputCols() if isinstance(indexer, StringIndexerModel) else []

    @property
    def numeric(self) -> list[str]:
        one_hot_cols = set(map(one_hot_column, self.categorical))
        return [
            name
            for name in self.pipeline.stages[-2].getInputCols()
            if name not in one_hot_cols
        ]

    def is_unseen(self, category: str) -> Column:
        """Return true where a categorical feature has a value not seen during training."""
        known_values = self.pipeline.stages[1].labelsArray[
            self.categorical.index(category)
        ]
        return ~F.col(category).cast("string").isin(*known_values).eqNullSafe(True)

    def probability(self, label: str) -> Column:
        """Return the probability of `label` from the output of `score`, or 0 for a class not seen during training."""
        labels = self.labels
        value = (
            F.col(PROBABILITIES)[labels.index(label)] if label in labels else F.lit(0.0)
        )
        return F.when(F.col(SCORABLE), value)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `scorable`, the predicted class name and, if the classifier provides them, `probabilities`.

        Rows with a missing or infinite numeric feature get null predictions. Their numeric features are
        zero-filled for the model, so all rows are scored in one scan and invalid rows cannot fail the job.
        """
        numeric = self.numeric
        scorable = all_finite(numeric)
        # Alias the input columns to preserve their values and avoid name collisions with the model's columns.
        passthrough_aliases = {name: f"_carried_{name}" for name in df.columns}
        input_df = df.select(
            *(F.col(name).alias(alias) for name, alias in passthrough_aliases.items()),
            scorable.alias(SCORABLE),
            *(
                F.when(scorable, F.col(name).cast("double")).otherwise(0.0).alias(name)
                for name in numeric
            ),
            *self.categorical,
        )
        scored_df = PipelineModel(self.pipeline.stages[1:]).transform(input_df)
        outputs = {PREDICTED: label_at(F.col("prediction"), self.labels)}
        if "probability" in scored_df.columns:
            outputs[PROBABILITIES] = vector_to_array(F.col("probability"))
        return scored_df.select(
            *(F.col(alias).alias(name) for name, alias in passthrough_aliases.items()),
            SCORABLE,
            *(
                F.when(F.col(SCORABLE), value).alias(name)
                for name, value in outputs.items()
            ),
        )

    def predict(self, df: DataFrame, output_col: str = PREDICTED) -> DataFrame:
        """Add only the predicted class name."""
        if not self.trees or self.categorical:
            return self.score(df).select(
                *df.columns, F.col(PREDICTED).alias(output_col)
            )
        scorable = all_finite(self.numeric)
        features = [
            F.when(scorable, F.col(name).cast("double")).otherwise(0.0)
            for name in self.numeric
        ]
        index = predict_class(
            self.trees, self.pipeline.stages[-1].getMaxDepth(), features
        )
        return df.select(
            "*", F.when(scorable, label_at(index, self.labels)).alias(output_col)
        )

    def confusion_counts(self, df: DataFrame) -> DataFrame:
        """Count labelled rows by `actual` and `predicted` class name."""
        return confusion_counts(
            self.predict(spread(df)), self.pipeline.stages[0].getInputCol(), PREDICTED
        )

    def evaluate(self, df: DataFrame) -> Evaluation:
        """Compute all metrics in a single pass over labelled rows."""
        labels = self.labels
        # There is only one count per pair of classes, so coalesce to one partition to avoid further shuffles.
        with cached(self.confusion_counts(df).coalesce(1)) as counts:
            overall = overall_metrics(counts).first()
            metrics_by_label = {
                row.label: row
                for row in class_metrics(counts)
                .filter(F.col("label").isin(labels))
                .collect()
            }
        per_class = {
            f"{metric}_{label}": (
                metrics_by_label[label][f"class_{metric}"]
                if label in metrics_by_label
                else 0.0
            )
            for label in labels
            for metric in ("recall", "precision")
        }
        return Evaluation(
            overall.n_rows or 0,
            {metric: overall[metric] for metric in METRICS},
            per_class,
        )


def coalesce_for_classifier(
    classifier: Estimator,
    encoded_df: DataFrame,
    config: TrainingConfig,
    concurrent: bool = False,
) -> DataFrame:
    """Coalesce partitions for non-tree classifiers, since the input partitioning is sized for tree models.

    Coalesce further if this fit is `concurrent` with others on the cluster.
    """
    if classifier.hasParam("maxDepth"):
        return encoded_df
    n_tasks = math.ceil(
        max(encoded_df.rdd.getNumPartitions(), 1) / config.partitions_per_linear_task
    )
    if concurrent:
        n_tasks = min(
            n_tasks, max(MIN_SHARED_TASKS, math.ceil(n_tasks / SHARED_TASK_FACTOR))
        )
    return encoded_df.coalesce(n_tasks)


def fit_classifier(
    classifier: Estimator,
    encoded_df: DataFrame,
    config: TrainingConfig,
    keep_summary: bool = False,
) -> Model:
    """Fit a copy of the classifier, so that several threads can share the original."""
    if not keep_summary and should_use_histograms([classifier], encoded_df):
        return fit_forest(classifier, encoded_df)
    return _fit_on_rows(classifier, encoded_df, config, keep_summary)


def _fit_on_rows(
    classifier: Estimator,
    encoded_df: DataFrame,
    config: TrainingConfig,
    keep_summary: bool = False,
) -> Model:
    model = classifier.copy().fit(
        coalesce_for_classifier(classifier, encoded_df, config)
    )
    if (
        getattr(model, "hasSummary", False)
        and model.numClasses <= 2
        and not keep_summary
    ):
        # A binary classification summary references the session, which Spark 4.1 cannot serialise once an
        # Observation has been used. Saving and reloading the model drops the summary.
        path = f"{create_scratch_folder(encoded_df.sparkSession, 'model')}/classifier"
        model.save(path)
        return model.load(path)
    return model
