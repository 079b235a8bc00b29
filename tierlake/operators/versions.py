"""Deduplication and upserts for keys with duplicate, corrected or conflicting records.

Versions are compared with min and max aggregates. These support map-side partial aggregation, so each
task shuffles only one row per key, however many duplicates it has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.values import all_not_null, all_of

KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"


def deduplicate_by_key(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Return one row per key, with `flag_col` true if all its rows were identical, including nulls and NaN.

    For conflicting rows, each column holds its minimum value. Aggregating columns separately lets numeric
    tables use a hash aggregate, whereas the min and max of a struct would require a sort.
    """
    value_cols = [column for column in df.columns if column not in keys]
    is_constant = (
        F.min(name).eqNullSafe(F.max(name)) & F.count(name).isin(0, F.count("*"))
        for name in value_cols
    )
    return df.groupBy(*keys).agg(
        all_of(is_constant).alias(flag_col),
        *(F.min(name).alias(name) for name in value_cols)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return each key with its greatest `version_cols` tuple. Nulls sort first and NaN sorts last."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*version_cols)).alias("latest"))
        .select(*keys, "latest.*")
    )


def select_upserts(
    changes_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    action_col: str,
) -> DataFrame:
    """Return changes with a new key or a newer version, marked 'inserted' or 'updated' in `action_col`.

    Both inputs must have one row per key. Changes that were already applied are skipped, since they are
    no newer than the target row.
    """
    target_version = F.col("_stored")
    return (
        changes_df.join(
            target_df.select(*keys, F.struct(*version_cols).alias("_stored")),
            list(keys),
            "left",
        )
        .filter(target_version.isNull() | (F.struct(*version_cols) > target_version))
        .select(
            *changes_df.columns,
            F.when(target_version.isNull(), INSERTED)
            .otherwise(UPDATED)
            .alias(action_col)
        )
    )


def growth_by_date(df: DataFrame, date_col: str, keys: Sequence[str]) -> DataFrame:
    """Return `n_rows` per date, with running totals of rows (`rows_as_of`) and distinct non-null keys (`keys_as_of`)."""
    row_dates_df = df.select(date_col, F.lit(False).alias("is_new_key"))
    first_seen_df = (
        df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.min(date_col).alias(date_col))
    )
    daily_counts_df = (
        row_dates_df.unionByName(
            first_seen_df.select(date_col, F.lit(True).alias("is_new_key"))
        )
        .groupBy(date_col)
        .agg(
            F.count_if(~F.col("is_new_key")).alias("n_rows"),
            F.count_if("is_new_key").alias("n_new_keys"),
        )
    )
    # An unpartitioned window is safe here: there is one row per calendar day, regardless of table size.
    cumulative_window = Window.orderBy(date_col)
    return daily_counts_df.select(
        date_col,
        "n_rows",
        F.sum("n_rows").over(cumulative_window).alias("rows_as_of"),
        F.sum("n_new_keys").over(cumulative_window).alias("keys_as_of"),
    )
