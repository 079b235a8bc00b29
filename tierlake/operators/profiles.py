"""Data profiling: class balance, key coverage, entity counts and fingerprints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.hashing import content_digest
from tierlake.functions.values import all_not_null
from tierlake.operators.joins import union_tables

FINGERPRINT_DIGITS = 16
# A HyperLogLog (HLL) sketch with 2**14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def class_balance(df: DataFrame, period_col: str, target_col: str) -> DataFrame:
    """Compute `n_rows` and `class_share` per class and period. Totals across periods have a null period."""
    counts_df = df.groupingSets(
        [[period_col, target_col], [target_col]], period_col, target_col
    ).agg(F.count("*").alias("n_rows"), F.grouping(period_col).alias("overall"))
    # Each window partition has only one row per class.
    total = F.sum("n_rows").over(Window.partitionBy(period_col, "overall"))
    return counts_df.select(
        period_col, target_col, "n_rows", (F.col("n_rows") / total).alias("class_share")
    )


def class_transitions(
    df: DataFrame, entity_col: str, period_col: str, target_col: str, previous_col: str
) -> DataFrame:
    """Count entities by period, class, and class in the preceding period (output as `previous_col`).

    `df` must have one row per entity and period. Shares sum to 1 within each period and previous class.
    """
    previous_df = df.select(
        entity_col,
        (F.col(period_col) + 1).alias(period_col),
        F.col(target_col).alias(previous_col),
    )
    counts_df = (
        df.join(previous_df, [entity_col, period_col])
        .groupBy(period_col, previous_col, target_col)
        .agg(F.count("*").alias("n_rows"))
    )
    return counts_df.withColumn(
        "share",
        F.col("n_rows")
        / F.sum("n_rows").over(Window.partitionBy(period_col, previous_col)),
    )


def entity_coverage(
    tables: Mapping[str, DataFrame], entity_col: str, period_col: str
) -> DataFrame:
    """Count entities (`n_entities`) per period and combination of `has_<table>` presence flags."""
    key_dfs = {name: df.select(entity_col, period_col) for name, df in tables.items()}
    flags = {f"has_{name}": F.bool_or(F.col("table_name") == name) for name in tables}
    return (
        union_tables(key_dfs, "table_name")
        .filter(all_not_null([entity_col, period_col]))
        .groupBy(entity_col, period_col)
        .agg(*(flag.alias(name) for name, flag in flags.items()))
        .groupBy(period_col, *flags)
        .agg(F.count("*").alias("n_entities"))
    )


def approx_entity_counts(
    df: DataFrame, entity_col: str, period_col: str, by: str
) -> DataFrame:
    """Compute exact `n_rows` and approximate `n_entities` per group and period. Group totals have a null period.

    The input is scanned once: totals come from merging the per-period HLL sketches.
    """
    sketches_df = df.groupBy(by, period_col).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(entity_col, SKETCH_BITS).alias("sketch"),
    )
    return sketches_df.groupingSets([[by, period_col], [by]], by, period_col).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_entities"),
    )


def dataset_fingerprint(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return a single-row fingerprint of a table's row count and schema. It does not detect changed values.

    Any `extra_aggs` are computed in the same pass.
    """
    digest = F.sha2(
        F.concat_ws("|", F.col("n_rows").cast("string"), "schema_text"), 256
    )
    return (
        df.agg(F.count("*").alias("n_rows"), *extra_aggs)
        .withColumn("schema_text", F.lit(df.schema.simpleString()))
        .withColumn("data_fingerprint", F.substring(digest, 1, FINGERPRINT_DIGITS))
    )


def compare_snapshots(
    df: DataFrame,
    entity_col: str,
    period_col: str,
    load_time_col: str,
    measure_cols: Sequence[str],
    is_old: Column,
) -> DataFrame:
    """Per period, compare each entity's latest measures in the old snapshot (`is_old` rows) and the new (all rows).

    Returns the row count and an order-independent digest of each snapshot, plus a `changed` flag. Both
    snapshots come from one scan and one shuffle.
    """
    version = F.struct(load_time_col, *measure_cols)
    snapshots_df = df.groupBy(entity_col, period_col).agg(
        F.max(F.when(is_old, version)).alias("old"), F.max(version).alias("new")
    )

    def compute_digest(snapshot_col: str) -> Column:
        values = [
            F.col(entity_col),
            *(F.col(snapshot_col)[measure] for measure in measure_cols),
        ]
        return content_digest(values, F.col(snapshot_col).isNotNull()).alias(
            f"{snapshot_col}_digest"
        )

    return (
        snapshots_df.groupBy(period_col)
        .agg(
            F.count("old").alias("old_rows"),
            F.count("new").alias("new_rows"),
            compute_digest("old"),
            compute_digest("new"),
        )
        .withColumn("changed", ~F.col("old_digest").eqNullSafe(F.col("new_digest")))
    )
