"""Range-partition rows into slices of roughly equal size, so that a large group can be processed in parallel.

Cut points are computed from a sample and then fixed. A row's slice depends only on its values, so it is
deterministic across passes and retries. A poor sample makes slices uneven but does not affect correctness.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.operators.joins import join_lookup
from tierlake.runtime.frames import materialise, materialise_summary

Order = Sequence[Column | str]

SLICE = "_slice"
SLICE_START = "_slice_start"
SLICE_SIZE = "_slice_size"
GROUP_SIZE = "_group_size"
_KEY, _ROW_ID = "_sort_key", "_row_id"

ROWS_PER_SLICE = 500_000
# These limits cap the sample at about a million keys, regardless of table size.
MIN_SLICES, MAX_SLICES = 128, 32_768
SAMPLES_PER_SLICE = 32


def with_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    size: Column,
    **slice_exprs: Column,
) -> DataFrame:
    """Add each row's `SLICE`, along with that slice's offset and size within the row's group.

    `SLICE_START`, `SLICE_SIZE` and `GROUP_SIZE` are computed with the `size` aggregate, and the
    `slice_exprs` columns are derived from them. They are null for a group contained in a single slice.
    Slicing is skipped if every group is small enough to fit in one slice.
    """
    n_rows, max_group_size = (
        df.groupBy(*group_cols)
        .agg(F.count("*").alias("n"))
        .agg(F.sum("n"), F.max("n"))
        .first()
    )
    if not n_rows or (group_cols and max_group_size <= ROWS_PER_SLICE):
        null_cols = dict.fromkeys(
            [SLICE, SLICE_START, SLICE_SIZE, GROUP_SIZE], F.lit(None).cast("long")
        )
        return df.withColumns(null_cols).withColumns(slice_exprs)

    cut_points = CutPoints.sample(df, [*group_cols, *order_by], n_rows)
    if cut_points.has_hot_key:
        # A materialised row id acts as a tie-breaker, so a hot key can be split across slices.
        df = materialise(df.withColumn(_ROW_ID, F.monotonically_increasing_id()))
        cut_points = CutPoints.sample(df, [*group_cols, *order_by, _ROW_ID], n_rows)
    sliced_df = cut_points.assign(df)
    # Only a slice's first and last groups can span other slices, so there are at most two rows per slice.
    offsets_df = materialise_summary(
        _slice_offsets(sliced_df, group_cols, size).withColumns(slice_exprs),
        max_rows=2 * MAX_SLICES,
    )
    return join_lookup(sliced_df, offsets_df, [SLICE, *group_cols])


def _slice_offsets(
    sliced_df: DataFrame, group_cols: Sequence[str], size: Column
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    start = F.sum(SLICE_SIZE).over(group_window.orderBy(SLICE)) - F.col(SLICE_SIZE)
    return (
        sliced_df.groupBy(SLICE, *group_cols)
        .agg(size.alias(SLICE_SIZE))
        .withColumns(
            {SLICE_START: start, GROUP_SIZE: F.sum(SLICE_SIZE).over(group_window)}
        )
        .filter(F.col(SLICE_SIZE) < F.col(GROUP_SIZE))
    )


@dataclass(frozen=True)
class CutPoints:
    """Fixed range boundaries over the ascending sort order of `key`.

    Attributes:
        levels: binary search tree levels of 1, 2, 4, ... cut points. Each bisects the previous level's ranges.
        has_hot_key: whether any single key has enough rows to fill a slice.
    """

    key: Column
    levels: list[Column]
    has_hot_key: bool

    @classmethod
    def sample(cls, df: DataFrame, order_by: Order, n_rows: int) -> "CutPoints":
        spark = df.sparkSession
        key = F.struct(*order_by)
        keys = F.col("keys")
        n_slices = max(
            MIN_SLICES,
            4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
            n_rows // ROWS_PER_SLICE,
        )
        depth = (min(n_slices, MAX_SLICES) - 1).bit_length()

        def get_midpoints(n_ranges: int) -> Column:
            index_sql = f"int((part - 0.5) * size(keys) / {n_ranges})"
            return F.expr(
                f"transform(sequence(1, {n_ranges}), part -> get(keys, {index_sql}))"
            )

        levels = {f"level_{level}": get_midpoints(2**level) for level in range(depth)}
        hot_keys = F.filter(keys, lambda x, i: x == F.get(keys, i + SAMPLES_PER_SLICE))
        summary_df = (
            df.select(key.alias("key"))
            .sample(min(1.0, 2**depth * SAMPLES_PER_SLICE / n_rows), seed=0)
            .agg(F.sort_array(F.collect_list("key")).alias("keys"))
            .withColumns({**levels, "has_hot_key": F.size(hot_keys) > 0})
            .drop("keys")
        )
        arrow_table = summary_df.toArrow()
        levels_df = spark.createDataFrame(arrow_table, summary_df.schema)
        return cls(
            key,
            [levels_df.select(level).scalar() for level in levels],
            arrow_table["has_hot_key"][0].as_py(),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's `SLICE`, which is monotonically non-decreasing in the sort key.

        Uses a binary search with one projection per level to stay within whole-stage codegen.
        A higher-order function would be interpreted and would scan every cut point.
        """
        slice_id, key = F.col(SLICE), F.col(_KEY)
        df = df.withColumns({_KEY: self.key, SLICE: F.lit(0)})
        for cut_points in self.levels:
            df = df.withColumn(
                SLICE, 2 * slice_id + (F.get(cut_points, slice_id) < key).cast("int")
            )
        return df.drop(_KEY)
