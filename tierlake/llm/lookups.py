"""Helpers for joining operator results back to documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.operators.joins import join_lookup
from tierlake.runtime.frames import materialise

MAX_HOT_KEYS = 2_000
SALTS_PER_TASK = 32
MAX_BROADCAST_IDS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows. Runs a count; expects narrow, materialised input."""
    return F.broadcast(df) if df.count() <= max_rows else df


def skew_aware_join(
    rows: DataFrame, groups: DataFrame, key: str, size: str
) -> DataFrame:
    """Left-join `rows` to `groups`, which has one row per key. Both inputs should be materialised.

    The `size` column of `groups` holds the row count per key. A key is hot if it covers more than
    1 / `MAX_HOT_KEYS` of the rows, which bounds the number of hot keys. Hot groups are broadcast, and their
    rows are salted to avoid skew in the join for the remaining keys.
    """
    value_cols = [column for column in groups.columns if column != key]
    packed = groups.select(key, F.struct(*value_cols).alias("_group"))
    hot_groups = packed.filter(
        F.col("_group")[size] > rows.count() / MAX_HOT_KEYS
    ).toDF(key, "_hot_group")
    salt = F.when(
        F.isnotnull("_hot_group"), F.hash(F.spark_partition_id(), *rows.columns)
    ).otherwise(0)
    salted = rows.join(F.broadcast(hot_groups), key, "left").withColumn("_salt", salt)
    joined = join_lookup(salted, packed.withColumn("_salt", F.lit(0)), [key, "_salt"])
    return joined.select(
        *rows.columns,
        *(F.coalesce("_hot_group", "_group")[name].alias(name) for name in value_cols),
    )


def salted_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join distinct `rows` to `table`, which has one row per key, when the hot keys are unknown.

    Every key is salted, and its row in `table` is replicated only for the salt values that occur.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS_PER_TASK * n_partitions))
    )
    replicated = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def filter_by_verdicts(
    docs: DataFrame, verdicts: DataFrame, once: bool = False
) -> DataFrame:
    """Filter `docs` to rows whose `doc_id` is marked `kept` in `verdicts`, preserving all columns.

    Rows with the same id, including null, are all retained if any of them is kept. With `once`, they are
    also deduplicated by id and text. Text is not shuffled if the excluded ids are few enough to broadcast.
    """
    needs_dedup = (F.col("n_rows") > 1) & F.lit(once)
    by_id = verdicts.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    flagged_ids = broadcast_if_small(
        materialise(by_id.filter(~F.col("kept") | needs_dedup)), MAX_BROADCAST_IDS
    )

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)

    retained = join_on_doc_id(flagged_ids, "left_anti")
    duplicate_ids = flagged_ids.filter("kept")
    if not once or duplicate_ids.isEmpty():
        return retained
    return retained.union(
        join_on_doc_id(duplicate_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )
