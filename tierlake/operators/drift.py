"""Detect feature drift relative to a model's training data, without requiring labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.values import all_finite
from tierlake.operators.quantiles import SKETCH_ACCURACY

# Clip bin shares to this minimum, so that the logarithm stays finite for empty bins.
MIN_BIN_SHARE = 1e-4


def population_stability_index(
    df: DataFrame,
    period_col: str,
    features: Sequence[str],
    baseline_before: int,
    n_bins: int = 10,
) -> DataFrame:
    """Compute `in_baseline`, `n_rows`, `missing_share` and `stability_index` (PSI) per period and `feature_name`.

    Periods before `baseline_before` form the baseline. Its approximate quantiles split each feature into
    `n_bins` bins, with an extra bin for nulls, NaN and infinities. PSI sums (p - q) * ln(p / q) over the bins,
    where p is the period's share and q the baseline's. By convention, below 0.1 is stable and above 0.25
    indicates drift. Null periods are excluded from the baseline, and PSI is null if the baseline is empty.

    Scans the input twice and shuffles only aggregates. Only the bin edges are collected, and all rows are counted.
    """
    if n_bins < 2:
        raise ValueError("n_bins must be at least 2")
    group_cols = [period_col, "in_baseline"]
    in_baseline = F.col("in_baseline")
    features_df = df.select(
        period_col,
        F.coalesce(F.col(period_col) < baseline_before, F.lit(False)).alias(
            "in_baseline"
        ),
        *(
            F.when(all_finite([name]), F.col(name).cast("double")).alias(name)
            for name in features
        ),
    )
    quantiles = [i / n_bins for i in range(1, n_bins)]
    quantile_aggs = [
        F.percentile_approx(name, quantiles, SKETCH_ACCURACY).alias(name)
        for name in features
    ]
    bin_edges = features_df.filter(in_baseline).agg(*quantile_aggs).first()

    def assign_bin(name: str) -> Column:
        n_edges_below = sum(
            ((F.col(name) > edge).cast("int") for edge in bin_edges[name] or []),
            F.lit(0),
        )
        return F.when(F.isnull(name), n_bins).otherwise(n_edges_below).alias(name)

    count_cols = [f"size_{i}" for i in range(n_bins + 1)]
    counts_df = (
        features_df.select(*group_cols, *map(assign_bin, features))
        .unpivot(group_cols, list(features), "feature_name", "bin")
        .groupBy(*group_cols, "feature_name")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(F.col("bin") == i).alias(name)
                for i, name in enumerate(count_cols)
            ),
        )
    )

    def sum_over_baseline(count_col: str) -> Column:
        # Each window partition holds only one row per period.
        return F.sum(F.when(in_baseline, F.col(count_col))).over(
            Window.partitionBy("feature_name")
        )

    def build_psi_term(count_col: str) -> Column:
        share = F.greatest(F.col(count_col) / F.col("n_rows"), F.lit(MIN_BIN_SHARE))
        baseline_share = F.greatest(
            sum_over_baseline(count_col) / sum_over_baseline("n_rows"),
            F.lit(MIN_BIN_SHARE),
        )
        return (share - baseline_share) * F.ln(share / baseline_share)

    return counts_df.select(
        period_col,
        "feature_name",
        "in_baseline",
        "n_rows",
        (F.col(count_cols[-1]) / F.col("n_rows")).alias("missing_share"),
        F.when(
            sum_over_baseline("n_rows") > 0, sum(map(build_psi_term, count_cols))
        ).alias("stability_index"),
    )
