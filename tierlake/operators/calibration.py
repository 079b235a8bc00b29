"""Probability calibration metrics for one or more models.

Predictions are scanned once, by `confidence_bins`. Its sums use map-side aggregation, so a model with
most of the rows does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Clip probabilities to this minimum, so that a single zero cannot make the log loss infinite.
MIN_PROBABILITY = 1e-15


def confidence_bins(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    probability_col: str,
    by: Sequence[str] = (),
    n_bins: int = 10,
) -> DataFrame:
    """Aggregate `n_rows`, `n_correct`, `total_confidence` and `total_loss` per model and `confidence_bin`.

    Bins are equal-width and 0-based. `label_col` and `prediction_col` hold indices into the `probability_col`
    array. A row is included if its label is not null and its predicted class has a probability in [0, 1].
    A missing or out-of-range probability for the true class is treated as zero.
    """
    if n_bins < 1:
        raise ValueError("n_bins must be positive")

    def get_probability(index_col: str) -> Column:
        probability = F.get(probability_col, index_col)
        return F.when(probability.between(0, 1), probability)

    confidence = get_probability(prediction_col)
    bin_index = F.least(F.floor(confidence * n_bins), F.lit(n_bins - 1)).cast("int")
    return (
        df.filter(F.isnotnull(label_col) & confidence.isNotNull())
        .groupBy(*by, bin_index.alias("confidence_bin"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(label_col) == F.col(prediction_col)).alias("n_correct"),
            F.sum(confidence).alias("total_confidence"),
            F.sum(
                -F.ln(F.greatest(get_probability(label_col), F.lit(MIN_PROBABILITY)))
            ).alias("total_loss"),
        )
    )


def calibration_metrics(bins_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_rows`, `accuracy`, `mean_confidence`, `calibration_error` and `log_loss` per model.

    `calibration_error` is the expected calibration error (ECE): the absolute difference between accuracy and
    mean confidence in each bin, averaged over the bins and weighted by row count.
    """
    totals = {
        "accuracy": F.col("n_correct"),
        "mean_confidence": F.col("total_confidence"),
        "calibration_error": F.abs(F.col("n_correct") - F.col("total_confidence")),
        "log_loss": F.col("total_loss"),
    }
    n_rows = F.sum("n_rows")
    means = [(F.sum(total) / n_rows).alias(name) for name, total in totals.items()]
    return bins_df.groupBy(*by).agg(n_rows.alias("n_rows"), *means)
