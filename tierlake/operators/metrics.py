"""Classification metrics for any number of models at once.

Predictions are scanned once, by `confusion_counts`, and every metric is derived from that small
aggregate. Division by zero returns 0, so a class that never occurs does not raise an error.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.values import all_not_null, ratio

METRICS = ("accuracy", "weighted_recall", "weighted_precision", "f1")


def confusion_counts(
    scored_df: DataFrame, actual_col: str, predicted_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per model, `actual` class and `predicted` class, ignoring rows where either class is null."""
    return (
        scored_df.filter(all_not_null([actual_col, predicted_col]))
        .groupBy(
            *by,
            F.col(actual_col).alias("actual"),
            F.col(predicted_col).alias("predicted"),
        )
        .agg(F.count("*").alias("n_rows"))
    )


def class_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute support, n_predicted, n_correct, class_recall and class_precision per model and observed `label`."""
    n_rows = F.col("n_rows")
    is_actual = F.col("side") == "actual"
    unpivoted_df = counts_df.withColumn(
        "correct", F.col("actual") == F.col("predicted")
    ).unpivot([*by, "correct", "n_rows"], ["actual", "predicted"], "side", "label")
    totals_df = unpivoted_df.groupBy(*by, "label").agg(
        F.sum(F.when(is_actual, n_rows).otherwise(0)).alias("support"),
        F.sum(F.when(~is_actual, n_rows).otherwise(0)).alias("n_predicted"),
        F.sum(F.when(is_actual & F.col("correct"), n_rows).otherwise(0)).alias(
            "n_correct"
        ),
    )
    return totals_df.withColumns(
        {
            "class_recall": ratio("n_correct", "support"),
            "class_precision": ratio("n_correct", "n_predicted"),
        }
    )


def overall_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_rows`, accuracy, and support-weighted recall, precision and F1 per model."""
    support = F.col("support")
    total = F.sum("support")
    class_f1 = ratio(2 * F.col("n_correct"), support + F.col("n_predicted"))
    accuracy = ratio(F.sum("n_correct"), total)
    return (
        class_metrics(counts_df, by)
        .groupBy(*by)
        .agg(
            total.alias("n_rows"),
            accuracy.alias("accuracy"),
            # Support-weighted recall equals accuracy, because the weights cancel the per-class denominators.
            accuracy.alias("weighted_recall"),
            ratio(F.sum(support * F.col("class_precision")), total).alias(
                "weighted_precision"
            ),
            ratio(F.sum(support * class_f1), total).alias("f1"),
        )
    )


def named_class_metrics(
    counts_df: DataFrame, models_df: DataFrame, model_col: str
) -> DataFrame:
    """Return zero-filled `class_metrics` for exactly the classes in each scored model's `labels` array."""
    metric_cols = ["support", "n_predicted", "class_recall", "class_precision"]
    classes_df = _filter_scored_models(models_df, counts_df, model_col).select(
        model_col, F.posexplode("labels").alias("class_index", "class_name")
    )
    metrics_df = class_metrics(counts_df, [model_col]).select(
        model_col, F.col("label").alias("class_index"), *metric_cols
    )
    return classes_df.join(metrics_df, [model_col, "class_index"], "left").fillna(
        0, metric_cols
    )


def confusion_matrix(
    counts_df: DataFrame, models_df: DataFrame, model_col: str
) -> DataFrame:
    """Return a dense, zero-filled confusion matrix over each scored model's `labels` array, one row per cell."""
    cells_df = (
        _filter_scored_models(models_df, counts_df, model_col)
        .select(
            model_col, "labels", F.posexplode("labels").alias("actual", "actual_name")
        )
        .select(
            model_col,
            "actual",
            "actual_name",
            F.posexplode("labels").alias("predicted", "predicted_name"),
        )
    )
    return cells_df.join(counts_df, [model_col, "actual", "predicted"], "left").fillna(
        0, ["n_rows"]
    )


def pivot_confusion_matrix(
    counts_df: DataFrame, models_df: DataFrame, model_col: str, classes: Sequence[str]
) -> DataFrame:
    """Pivot `confusion_matrix` to one row per actual class and one `as_<class>` column per predicted class.

    Predictions outside `classes` are counted in `as_other`. Classes are matched by name, so the columns
    align across models that index their classes differently.
    """
    predicted_name = F.col("predicted_name")
    conditions = {f"as_{label}": predicted_name == label for label in classes} | {
        "as_other": ~predicted_name.isin(*classes)
    }
    totals = [
        F.sum(F.when(cond, F.col("n_rows")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    ]
    return (
        confusion_matrix(counts_df, models_df, model_col)
        .groupBy(model_col, "actual", "actual_name")
        .agg(*totals)
    )


def _filter_scored_models(
    models_df: DataFrame, counts_df: DataFrame, model_col: str
) -> DataFrame:
    # Referencing `n_rows` keeps both branches of the query plan identical, so they share one scan and shuffle.
    return models_df.join(counts_df.filter(F.col("n_rows") > 0), model_col, "left_semi")
