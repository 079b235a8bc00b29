"""A mergeable quantile sketch, stored as a DataFrame of counts in logarithmic buckets.

Implements DDSketch (Masson, Rim and Lee, 2019). Merging sums the bucket counts, so results are independent of
row order and task retries, and sketches from separate batches can be persisted and merged later.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
# Smaller values are clamped to the lowest bucket, so values up to 10**9 need at most 1,500 buckets.
SMALLEST_VALUE = 1e-4
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Build a sketch per key and non-negative measure, as rows of `keys`, `measure`, `bucket` and `n`. Skips nulls."""
    values = df.select(
        *keys, *(value.cast("double").alias(name) for name, value in measures.items())
    )
    bucket = F.ceil(
        F.log(F.greatest("value", F.lit(SMALLEST_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        values.unpivot(list(keys), list(measures), "measure", "value")
        .filter(F.isnotnull("value"))
        .groupBy(*keys, "measure", bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` and `measure` by summing their bucket counts."""
    return sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the value count `n` and a named estimate for each entry in `quantiles`, per key and `measure`."""
    sketch_window = Window.partitionBy(*keys, "measure")
    value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    estimates = [
        F.min(F.when(F.col("up_to") >= q * F.col("total"), value)).alias(name)
        for name, q in quantiles.items()
    ]
    totals = {
        "up_to": F.sum("n").over(sketch_window.orderBy("bucket")),
        "total": F.sum("n").over(sketch_window),
    }
    return (
        sketches.withColumns(totals)
        .groupBy(*keys, "measure")
        .agg(F.sum("n").alias("n"), *estimates)
    )
