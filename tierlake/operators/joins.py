"""Joins that handle arbitrarily skewed keys."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.values import all_not_null
from tierlake.runtime.frames import materialise_summary

# A key is hot if it has more rows than this in an input table or in the join output.
ROWS_PER_PIECE = 20_000
TASKS_PER_PARTITION = 4


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) only splits a skewed partition if the join does not share its
    partitioning with an adjacent aggregate or join. A null-safe join hashes its keys differently,
    so it always qualifies.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_all(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner-join tables without hot keys. All joins share one partitioning, so each table is shuffled once."""
    return reduce(lambda acc, df: acc.join(df, list(keys)), tables)


def join_skewed(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner-join tables with skewed keys. Duplicate keys fan out, and null keys never match.

    Rows are counted per key first, and hot keys are handled separately with a salted join.
    AQE is not enough here: it cannot split skewed partitions in chained joins, and it detects skew
    from compressed input size, which is a poor predictor of the output row count.
    """
    tables_by_salt = {
        f"_salt_{i}": df.filter(all_not_null(keys)) for i, df in enumerate(tables)
    }
    hot = materialise_summary(_find_hot_keys(tables_by_salt, keys))
    if hot.isEmpty():
        return join_all(tables, keys)
    non_skewed_df = join_all(
        [join_lookup(df, hot, keys, "left_anti") for df in tables_by_salt.values()],
        keys,
    )
    return non_skewed_df.unionByName(_salted_join(tables_by_salt, hot, keys))


def _find_hot_keys(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the hot keys, with a row count column named after each table.

    `_side` is the chunk size: joining up to that many rows from each table yields about `ROWS_PER_PIECE` rows.
    """
    counts_df = (
        union_tables({name: df.select(*keys) for name, df in tables.items()}, "_table")
        .groupBy(*keys)
        .agg(
            *(
                F.greatest(F.count_if(F.col("_table") == name), F.lit(1.0)).alias(name)
                for name in tables
            )
        )
    )
    sorted_counts = F.sort_array(F.array(*tables))
    # Tables with few rows for a key fit in one chunk, which allows larger chunks for the other tables.
    chunk_sizes = [
        F.pow(
            ROWS_PER_PIECE / math.prod(sorted_counts[i] for i in range(n_unsplit)),
            1 / (len(tables) - n_unsplit),
        )
        for n_unsplit in range(len(tables))
    ]
    hot = counts_df.filter(math.prod(map(F.col, tables)) > ROWS_PER_PIECE)
    return hot.withColumn("_side", F.floor(F.array_max(F.array(*chunk_sizes))))


def _salted_join(
    tables: Mapping[str, DataFrame], hot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join hot keys by salting each table and replicating its rows across the other tables' salt values.

    Duplicate rows are collapsed into one row with a count, split into batches of at most the chunk size,
    and expanded after the join. Salts do not depend on row order, so task retries are deterministic.
    """
    chunk_size = F.col("_side")
    n_partitions = int(hot.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def explode_chunk_ids(count_col: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(count_col) / chunk_size) - 1)
        )

    def add_salts(table_salt: str, table: DataFrame) -> DataFrame:
        count_col = f"{table_salt}_copies"
        batch_id = F.col("_lot")
        df = join_lookup(table, hot, keys, "inner")
        df = (
            df.groupBy(*df.columns)
            .agg(F.count("*").alias(count_col))
            .withColumn("_lot", explode_chunk_ids(count_col))
        )
        for salt in tables:
            salt_value = F.pmod(
                F.hash(*table.columns) + batch_id, F.ceil(F.col(salt) / chunk_size)
            )
            df = df.withColumn(
                salt, salt_value if salt == table_salt else explode_chunk_ids(salt)
            )
        salted_df = df.select(
            *table.columns,
            *tables,
            F.least(chunk_size, F.col(count_col) - batch_id * chunk_size).alias(
                count_col
            ),
        )
        # An explicit partition count stops AQE from coalescing the salted partitions based on their small input size.
        return salted_df.repartition(TASKS_PER_PARTITION * n_partitions, *keys, *tables)

    joined_df = join_all(
        [add_salts(*item) for item in tables.items()], [*keys, *tables]
    )
    count_cols = [f"{salt}_copies" for salt in tables]
    copy_index = F.explode(F.sequence(F.lit(1), math.prod(map(F.col, count_cols))))
    return joined_df.withColumn("_copy", copy_index).drop("_copy", *tables, *count_cols)


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, prepending the table name as `source_col`. Missing columns are null."""
    labelled_dfs = [
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
