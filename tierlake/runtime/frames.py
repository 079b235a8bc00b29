"""Helpers for materialising and caching intermediate results. All of them tolerate executor loss."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.runtime.storage import create_scratch_folder

MAX_BROADCAST_ROWS = 2_000


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, as a local relation that needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    column_values = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(column_values), struct)


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared scratch folder and read it back.

    Unlike a checkpoint, this allows column pruning on later reads and gives the planner accurate
    size statistics for choosing a join strategy.
    """
    path = f"{create_scratch_folder(df.sparkSession, 'stage')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_summary(
    summary_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialise a per-group summary so it can be joined back to its source rows.

    Sketch results can change when a task is retried, so all consumers must read the same copy.
    Summaries of up to `max_rows` rows are broadcast. Larger ones are written to scratch storage.
    """
    arrow_table = summary_df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return materialise(summary_df)
    return F.broadcast(
        summary_df.sparkSession.createDataFrame(arrow_table, summary_df.schema)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has fewer partitions than cores, to parallelise expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def coalesce_small_partitions(df: DataFrame, max_per_task: int = 16) -> DataFrame:
    """Coalesce up to `max_per_task` partitions per task, targeting a multiple of the core count, without a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        cores * max(1, math.ceil(df.rdd.getNumPartitions() / (cores * max_per_task)))
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
