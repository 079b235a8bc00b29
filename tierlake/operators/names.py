"""Entity resolution for sources that identify entities only by name.

A name map has one row per code and `name_key`. It grows with the number of entities, so it never gets
a broadcast hint. The reports aggregate by name before joining to avoid shuffling skewed keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.values import all_not_null, normalise_name_fuzzy, normalise_name
from tierlake.operators.joins import join_skewed, join_lookup
from tierlake.runtime.frames import materialise_summary

NAME_KEY = "name_key"
UNRESOLVED_NAMES = "unresolved_names"
# Maximum fan-out of a lookup join. Names with more codes go through the skew join instead.
MAX_CODES_IN_LOOKUP = 16


def count_name_spellings(
    reference_df: DataFrame, code_col: str, name_col: str
) -> DataFrame:
    """Return the name map with `n_spellings`, the number of distinct raw spellings for each row."""
    spellings_df = (
        reference_df.filter(all_not_null([code_col, name_col]))
        .select(code_col, name_col)
        .distinct()
    )
    return spellings_df.groupBy(code_col, normalise_name(name_col).alias(NAME_KEY)).agg(
        F.count("*").alias("n_spellings")
    )


def build_name_map(reference_df: DataFrame, code_col: str, name_col: str) -> DataFrame:
    """Return distinct (code, name key) pairs, so that spelling variants cannot duplicate rows in a join."""
    return (
        reference_df.filter(all_not_null([code_col, name_col]))
        .select(code_col, normalise_name(name_col).alias(NAME_KEY))
        .distinct()
    )


def resolve_codes(
    df: DataFrame, name_map: DataFrame, name_col: str, how: str = "left"
) -> DataFrame:
    """Join each row to every code that matches its normalised name.

    Unmatched rows get a null code; `how='inner'` drops those rows and `how='left_anti'` returns
    only those rows.
    """
    keyed_df = df.withColumn(NAME_KEY, normalise_name(name_col))
    keys = [NAME_KEY]
    if how in ("left", "inner"):
        hot_keys = materialise_summary(
            name_map.groupBy(NAME_KEY)
            .count()
            .filter(F.col("count") > MAX_CODES_IN_LOOKUP)
        )
        if not hot_keys.isEmpty():
            non_skewed_df = join_lookup(
                *(
                    join_lookup(side, hot_keys, keys, "left_anti")
                    for side in (keyed_df, name_map)
                ),
                keys,
                how
            )
            skewed_df = join_skewed(
                [
                    join_lookup(side, hot_keys, keys, "left_semi")
                    for side in (keyed_df, name_map)
                ],
                keys,
            )
            return non_skewed_df.unionByName(skewed_df).drop(NAME_KEY)
    return join_lookup(keyed_df, name_map, keys, how).drop(NAME_KEY)


def find_unresolved_names(
    df: DataFrame, name_map: DataFrame, name_col: str, period_col: str
) -> DataFrame:
    """Return one row per unmatched raw name, with `n_rows`, `first_period` and `last_period`."""
    name_stats_df = df.groupBy(name_col).agg(
        F.count("*").alias("n_rows"),
        F.min(period_col).alias("first_period"),
        F.max(period_col).alias("last_period"),
    )
    return resolve_codes(name_stats_df, name_map, name_col, "left_anti")


def with_suggested_code(
    df: DataFrame, reference_df: DataFrame, code_col: str, name_col: str
) -> DataFrame:
    """Match names ignoring accents and spacing, adding the match count `n_codes` and the code if it is unique."""
    fuzzy_map = (
        build_name_map(reference_df, code_col, name_col)
        .groupBy(normalise_name_fuzzy(NAME_KEY).alias(NAME_KEY))
        .agg(
            F.count_distinct(code_col).alias("n_codes"), F.min(code_col).alias(code_col)
        )
        .withColumn(code_col, F.when(F.col("n_codes") == 1, F.col(code_col)))
    )
    matched_df = join_lookup(
        df.withColumn(NAME_KEY, normalise_name_fuzzy(name_col)), fuzzy_map, [NAME_KEY]
    )
    return matched_df.drop(NAME_KEY).fillna({"n_codes": 0})


def find_ambiguous_names(
    df: DataFrame, name_map: DataFrame, name_col: str
) -> DataFrame:
    """Return name map rows whose name has multiple codes, with `n_codes` and the `n_rows` that would fan out."""
    occurrences_df = name_map.select(
        NAME_KEY, F.lit(True).alias("is_code")
    ).unionByName(
        df.select(
            normalise_name(name_col).alias(NAME_KEY), F.lit(False).alias("is_code")
        )
    )
    counts_df = occurrences_df.groupBy(NAME_KEY).agg(
        F.count_if("is_code").alias("n_codes"),
        F.count_if(~F.col("is_code")).alias("n_rows"),
    )
    return join_lookup(
        name_map, counts_df.filter(F.col("n_codes") > 1), [NAME_KEY], "inner"
    )


def id_alignment(
    df: DataFrame,
    name_map: DataFrame,
    name_col: str,
    source_id_col: str,
    code_col: str,
    by: str,
) -> DataFrame:
    """Count `n_records`, `n_resolved` (name matches a code) and `n_aligned` (source id is such a code) per group."""
    id_counts_df = df.groupBy(
        by,
        normalise_name(name_col).alias(NAME_KEY),
        F.col(source_id_col).alias(code_col),
    ).count()
    name_counts_df = (
        join_lookup(
            id_counts_df,
            name_map.withColumn("aligned", F.lit(True)),
            [NAME_KEY, code_col],
        )
        .groupBy(by, NAME_KEY)
        .agg(
            F.sum("count").alias("n_records"),
            F.sum(F.when(F.col("aligned"), F.col("count")).otherwise(0)).alias(
                "n_aligned"
            ),
        )
    )
    # Counting the codes keeps the name map's plan identical to the first lookup's, so Spark computes it once.
    known_names_df = name_map.groupBy(NAME_KEY).agg(
        (F.count(code_col) > 0).alias("known")
    )
    return (
        join_lookup(name_counts_df, known_names_df, [NAME_KEY])
        .groupBy(by)
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum(F.when(F.col("known"), F.col("n_records")).otherwise(0)).alias(
                "n_resolved"
            ),
            F.sum("n_aligned").alias("n_aligned"),
        )
    )
