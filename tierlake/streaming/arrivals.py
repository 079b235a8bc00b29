"""Streaming file sources.

By default, each micro-batch reads all available files, because splitting a backlog would make merge
jobs rewrite the same partitions once per batch. To limit the batch size, pass reader `options` such
as `maxBytesPerTrigger`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierlake.sources.tables import Table


def read_text_stream(spark: SparkSession, path: str, **options: str | int) -> DataFrame:
    """Stream text files as one row per line, in the `value` column."""
    return spark.readStream.options(**options).text(path)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str | int
) -> DataFrame:
    """Stream columnar files from a directory or glob pattern."""
    return spark.readStream.load(path, file_format, schema, **options)


def read_table_stream(table: Table) -> DataFrame:
    """Stream rows from an append-only table."""
    return read_file_stream(table.spark, table.path, table.schema, table.file_format)
