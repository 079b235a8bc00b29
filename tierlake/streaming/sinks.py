"""Streaming table sinks that can be safely stopped and restarted at any time.

Each checkpoint is stored next to its table, and the two must be kept or deleted together. A restarted
job resumes from its checkpoint, and every sink is idempotent on batch replay. With a trigger `interval`
such as '10 minutes', a job keeps running; without one, it processes the available data and stops.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tierlake.operators.cleaning import conform_to_schema
from tierlake.operators.joins import join_lookup
from tierlake.schemas import BATCH, BATCH_GROUP
from tierlake.sources.tables import Table

BATCHES_PER_GROUP = 32
# Queries started with these settings use the RocksDB state store.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_to(table: Table, df: DataFrame, interval: str | None) -> StreamingQuery:
    """Append a stream to a table. The file sink's metadata log hides files from uncommitted batches."""
    writer = (
        conform_to_schema(df, table.schema)
        .writeStream.format(table.file_format)
        .option("path", table.path)
    )
    return _start_query(table, writer.partitionBy(*table.partition_by), interval)


def write_running_totals(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    interval: str | None,
) -> StreamingQuery:
    """Maintain running aggregates, using the table itself as the only state.

    `agg_fn` must return one row per key and be able to re-aggregate its own output.
    Each row stores the ID of the batch that wrote it, so replayed batches are not double-counted.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def aggregate_with_batch_id(input_df: DataFrame) -> DataFrame:
            return agg_fn(input_df).withColumn(BATCH, F.lit(batch_id))

        def merge_totals(existing_df: DataFrame, subtotals_df: DataFrame) -> DataFrame:
            merged_keys_df = existing_df.filter(F.col(BATCH) == batch_id).select(*keys)
            return aggregate_with_batch_id(
                existing_df.unionByName(
                    join_lookup(subtotals_df, merged_keys_df, keys, "left_anti")
                )
            )

        table.merge(aggregate_with_batch_id(batch_df), merge_totals)

    return for_each_batch(table, df, process_batch, interval)


def write_batch(
    table: Table, df: DataFrame, batch_id: int, *, compact: bool = True
) -> None:
    """Write a micro-batch partitioned by batch ID, so that a replay overwrites its previous output.

    Earlier batches are periodically compacted into batch 0. Tables partitioned by `BATCH_GROUP` have
    each completed group compacted once. In other tables, only fragmented buckets are compacted.
    """
    group_id, index_in_group = divmod(batch_id, BATCHES_PER_GROUP)
    if group_id and not index_in_group:
        max_partitions = 1 if BATCH_GROUP in table.partition_by else BATCHES_PER_GROUP
        table.gather_subfolders(
            max_partitions, F.when(F.col(BATCH) < batch_id, 0).otherwise(batch_id)
        )
    table.overwrite_partitions(
        df.withColumns({BATCH_GROUP: F.lit(group_id), BATCH: F.lit(batch_id)}),
        compact=compact,
    )


def for_each_batch(
    table: Table,
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    return _start_query(
        table.create_if_missing(),
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        interval,
    )


def _start_query(
    table: Table, writer: DataStreamWriter, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{table.path}.checkpoint")
        .trigger(**trigger)
        .start()
    )
