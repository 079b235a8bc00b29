"""Exact row numbers, tiers and percent ranks within groups of any size.

A window partitioned by year sorts a whole year in one task. Here a large group is range-partitioned into
slices, and each slice is ranked with a regular window and offset by the row count of the preceding slices.
Results match the built-in window functions. Sorting is always ascending, with nulls first and NaN last.

The input is scanned several times and must be deterministic. Materialise it first if it is expensive
to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.labels import ntile_bucket
from tierlake.functions.values import ratio
from tierlake.operators.joins import join_lookup
from tierlake.operators.slicing import (
    GROUP_SIZE,
    SLICE,
    SLICE_SIZE,
    SLICE_START,
    Order,
    with_slices,
)
from tierlake.runtime.frames import materialise

ROWS_BEFORE = "rows_before"
GROUP_ROWS = "group_rows"


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group, or across the whole table if `group_cols` is empty."""
    size = F.count("*")
    ranked_df = _sort_slices(
        with_slices(df, group_cols, order_by, size), group_cols, order_by, size
    )
    return ranked_df.select(*df.columns, (F.col(ROWS_BEFORE) + 1).alias(output_col))


def with_ntile(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    n_buckets: int,
    output_col: str,
) -> DataFrame:
    """Add each row's 1-based ntile bucket. Tied values may fall on both sides of a boundary.

    Most slices of a large group lie within one bucket. Only the few that span a boundary are shuffled
    and sorted.
    """
    size = F.count("*")
    start = F.col(SLICE_START)
    total = F.col(GROUP_SIZE)
    first_bucket = ntile_bucket(start, total, n_buckets)
    last_bucket = ntile_bucket(start + F.col(SLICE_SIZE) - 1, total, n_buckets)
    sliced_df = with_slices(
        df,
        group_cols,
        order_by,
        size,
        _only_bucket=F.when(first_bucket == last_bucket, first_bucket),
    )

    only_bucket = F.col("_only_bucket")
    single_bucket_df = sliced_df.filter(only_bucket.isNotNull()).select(
        *df.columns, only_bucket.alias(output_col)
    )
    ranked_df = _sort_slices(
        sliced_df.filter(only_bucket.isNull()), group_cols, order_by, size
    )
    bucket = ntile_bucket(F.col(ROWS_BEFORE), F.col(GROUP_ROWS), n_buckets)
    return single_bucket_df.unionByName(
        ranked_df.select(*df.columns, bucket.alias(output_col))
    )


def value_counts(
    df: DataFrame, group_cols: Sequence[str], measure_col: str
) -> DataFrame:
    """Return each group's distinct values with their count (`n_rows`), offset (`rows_before`) and `group_rows`."""
    counts_df = materialise(
        df.groupBy(*group_cols, measure_col).agg(F.count("*").alias("n_rows"))
    )
    size = F.sum("n_rows")
    ranked_df = _sort_slices(
        with_slices(counts_df, group_cols, [measure_col], size),
        group_cols,
        [measure_col],
        size,
    )
    return ranked_df.select(*counts_df.columns, ROWS_BEFORE, GROUP_ROWS)


def percent_ranks(
    df: DataFrame, group_cols: Sequence[str], measure_col: str, output_col: str
) -> DataFrame:
    """Return the percent rank of each distinct value within its group. A single-row group has rank 0."""
    rank = ratio(ROWS_BEFORE, F.col(GROUP_ROWS) - 1)
    return value_counts(df, group_cols, measure_col).select(
        *group_cols, measure_col, rank.alias(output_col)
    )


def with_percent_rank(
    df: DataFrame, group_cols: Sequence[str], measure_col: str, output_col: str
) -> DataFrame:
    """Add each row's percent rank. Only distinct values are sorted, so a common value costs one row."""
    return join_lookup(
        df,
        percent_ranks(df, group_cols, measure_col, output_col),
        [*group_cols, measure_col],
    )


def _sort_slices(
    sliced_df: DataFrame, group_cols: Sequence[str], order_by: Order, size: Column
) -> DataFrame:
    slice_window = Window.partitionBy(SLICE, *group_cols).orderBy(*order_by)
    n_preceding = size.over(slice_window.rowsBetween(Window.unboundedPreceding, -1))
    slice_total = size.over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return sliced_df.withColumns(
        {
            ROWS_BEFORE: F.coalesce(SLICE_START, F.lit(0))
            + F.coalesce(n_preceding, F.lit(0)),
            GROUP_ROWS: F.coalesce(GROUP_SIZE, slice_total),
        }
    )
