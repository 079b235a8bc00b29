"""Quantile-based tiers and ranks: exact for audits, approximate for quick exploration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.labels import bucket_label, bucket_start, ntile_bucket
from tierlake.operators.joins import join_lookup
from tierlake.operators.ranking import GROUP_ROWS, ROWS_BEFORE, value_counts
from tierlake.runtime.frames import materialise_summary

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
RANK_STEPS = 255


def tier_agreement(
    df: DataFrame, group_col: str, measure_col: str, tiers: Sequence[str]
) -> DataFrame:
    """Count rows by `count_tier` (equal-frequency bins) and `threshold_tier` (tied values share a tier).

    `cuts` holds the thresholds: the maximum value of each equal-frequency tier except the highest.
    Only distinct values are ranked. Each spans a range of row positions, which is split across the
    count tiers it overlaps. The tier of its first position is its threshold tier.
    """
    n_tiers = len(tiers)
    start = F.col(ROWS_BEFORE)
    total = F.col(GROUP_ROWS)
    bucket = F.col("count_bucket")
    end = start + F.col("n_rows")
    first_bucket = ntile_bucket(start, total, n_tiers)
    last_bucket = ntile_bucket(end - 1, total, n_tiers)
    overlap = F.least(end, bucket_start(bucket + 1, total, n_tiers)) - F.greatest(
        start, bucket_start(bucket, total, n_tiers)
    )
    counts_df = (
        value_counts(df, [group_col], measure_col)
        .withColumn("count_bucket", F.explode(F.sequence(first_bucket, last_bucket)))
        .groupBy(group_col, bucket, first_bucket.alias("threshold_bucket"))
        .agg(F.sum(overlap).alias("n_rows"), F.max(measure_col).alias("top"))
    )
    # Each window partition has at most one row per pair of tiers.
    group_window = Window.partitionBy(group_col)
    thresholds = [
        F.max(F.when(bucket <= i, F.col("top"))).over(group_window)
        for i in range(1, n_tiers)
    ]
    return counts_df.select(
        group_col,
        bucket_label(bucket, tiers).alias("count_tier"),
        bucket_label(F.col("threshold_bucket"), tiers).alias("threshold_tier"),
        "n_rows",
        F.array(*thresholds).alias("cuts"),
    )


def approx_tier_sizes(
    df: DataFrame, group_col: str, measure_col: str, n_tiers: int
) -> DataFrame:
    """Compute `n_rows`, approximate thresholds (`cuts`) and the exact `sizes` of the resulting tiers per group.

    A value equal to a threshold belongs to the lower tier. Input rows are not shuffled.
    """
    binned_df = _with_quantiles(
        df, group_col, measure_col, [i / n_tiers for i in range(1, n_tiers)]
    )
    return binned_df.groupBy(group_col).agg(
        F.count("*").alias("n_rows"),
        F.array(*(F.max(F.get("cuts", index)) for index in range(n_tiers - 1))).alias(
            "cuts"
        ),
        F.array(
            *(F.count_if(F.col("cuts_below") == index) for index in range(n_tiers))
        ).alias("sizes"),
    )


def with_approx_rank(
    df: DataFrame, group_col: str, measure_col: str, output_col: str
) -> DataFrame:
    """Add an approximate percent rank: the fraction of the group's quantiles below the value.

    The result is within about 0.002 of the fraction of rows with a smaller value, is equal for ties and
    is monotonically non-decreasing. Input rows are not shuffled or sorted.
    """
    binned_df = _with_quantiles(
        df,
        group_col,
        measure_col,
        [(step + 0.5) / RANK_STEPS for step in range(RANK_STEPS)],
    )
    return binned_df.select(
        *df.columns, (F.col("cuts_below") / RANK_STEPS).alias(output_col)
    )


def _with_quantiles(
    df: DataFrame, group_col: str, measure_col: str, probabilities: Sequence[float]
) -> DataFrame:
    """Add the group's approximate quantiles (`cuts`) and the number below the row's value (`cuts_below`).

    Each quantile is a value that occurs in the group.
    """
    quantiles = F.percentile_approx(measure_col, list(probabilities), SKETCH_ACCURACY)
    binned_df = join_lookup(
        df,
        materialise_summary(df.groupBy(group_col).agg(quantiles.alias("cuts"))),
        [group_col],
    )

    # Binary search, building the result from the most significant bit down.
    n_below = F.col("cuts_below")
    binned_df = binned_df.withColumn("cuts_below", F.lit(0))
    for bit in reversed(range(len(probabilities).bit_length())):
        candidate = n_below + 2**bit
        exceeds_quantile = F.try_element_at("cuts", candidate) < F.col(measure_col)
        binned_df = binned_df.withColumn(
            "cuts_below", F.when(exceeds_quantile, candidate).otherwise(n_below)
        )
    return binned_df
