"""Permutation feature importance: the drop in a fitted model's accuracy when a feature's values are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.models.fitted import PREDICTED, FittedModel
from tierlake.operators.ranking import with_row_number
from tierlake.runtime.frames import create_local_df, materialise, spread
from tierlake.runtime.storage import scratch_scope
from tierlake.settings import TrainingConfig

SHUFFLED_FEATURE_COLUMN = "shuffled_feature"


def with_each_feature_shuffled(df: DataFrame, training: TrainingConfig) -> DataFrame:
    """Return the features and target of every row, once unchanged and once per `shuffled_feature`.

    Rows are numbered in a seeded random order and values are circularly shifted by one row. This permutes
    every feature across the whole table with a single self-join, regardless of partitioning.
    """
    columns = [*training.features, training.target]
    df = df.select(*dict.fromkeys([*training.keys, *columns]))
    order_by = [F.xxhash64(F.lit(f"shuffle:{training.seed}"), *df.columns), *columns]
    indexed_df = materialise(with_row_number(df, [], order_by, "_place"))
    shifted_df = indexed_df.select(
        (F.col("_place") % max(indexed_df.count(), 1) + 1).alias("_place"),
        F.struct(*columns).alias("_donor"),
    )

    variants = F.explode(F.lit([None, *training.features]).cast("array<string>"))
    permuted_cols = [
        F.when(F.col(SHUFFLED_FEATURE_COLUMN) == name, F.col("_donor")[name]).otherwise(
            F.col(name)
        )
        for name in columns
    ]
    joined_df = spread(indexed_df.join(shifted_df, "_place")).withColumn(
        SHUFFLED_FEATURE_COLUMN, variants
    )
    return joined_df.select(SHUFFLED_FEATURE_COLUMN, *permuted_cols).toDF(
        SHUFFLED_FEATURE_COLUMN, *columns
    )


def permutation_importance(
    model: FittedModel, df: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Return one row per `feature_name`, with its `importance` on the labelled `df` and its rank in `place`.

    `importance` is `accuracy` minus `shuffled_accuracy`, and may be negative. All three are null for empty input.
    """
    n_correct = F.count_if(F.col(PREDICTED) == F.col(training.target))
    with scratch_scope(df.sparkSession):
        scored_df = model.predict(with_each_feature_shuffled(df, training))
        counts = (
            scored_df.groupBy(SHUFFLED_FEATURE_COLUMN)
            .agg(F.count("*").alias("n_rows"), n_correct.alias("n_correct"))
            .collect()
        )
    n_rows = counts[0].n_rows if counts else 0
    accuracy = {row[SHUFFLED_FEATURE_COLUMN]: row.n_correct / n_rows for row in counts}
    ranked = sorted(training.features, key=lambda name: (accuracy.get(name, 0), name))
    metrics_df = create_local_df(
        df.sparkSession,
        [
            (name, n_rows, accuracy.get(None), accuracy.get(name), rank)
            for rank, name in enumerate(ranked, start=1)
        ],
        "feature_name string, n_validation bigint, accuracy double, shuffled_accuracy double, place int",
    )
    importance = (F.col("accuracy") - F.col("shuffled_accuracy")).alias("importance")
    return metrics_df.select(*metrics_df.columns[:-1], importance, "place")
