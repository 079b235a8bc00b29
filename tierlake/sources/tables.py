"""File-backed tables and their write operations.

Existing rows are never updated in place. New data is written to a staging directory and swapped in by
rename after it commits, so a failed write leaves the table unchanged.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.functions.hashing import hash_bucket
from tierlake.operators.cleaning import conform_to_schema
from tierlake.operators.joins import join_lookup
from tierlake.runtime import storage
from tierlake.runtime.frames import cached
from tierlake.schemas import INT, columns

log = logging.getLogger(__name__)

# Commit markers created by a batch write, a streaming file sink and a Delta table, respectively.
COMMIT_MARKERS = ("_SUCCESS", "_spark_metadata", "_delta_log")
# Formats with a transaction log. Their writes are already atomic, and their directories must not be renamed.
TRANSACTIONAL_FORMATS = ("delta",)
BUCKET = "key_bucket"

WRITTEN, SKIPPED = "written", "skipped"

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


class IncompleteTableError(RuntimeError):
    """Raised when a required table is missing or partially written."""


@dataclass(frozen=True)
class BuildReport:
    """The result of building a table. `n_rows` is None for skipped tables, which are not counted."""

    table: "Table"
    outcome: str
    n_rows: int | None = None


@dataclass(frozen=True)
class Table:
    """A directory of data files with a declared schema, partitioned by the `partition_by` columns.

    With `bucket_by`, each top-level partition is hash-bucketed on those columns, so a merge only reads
    and rewrites the affected buckets. `n_buckets` is fixed by the first write.

    Every write selects only the declared columns and records its row count. A `compact` write first
    rebalances by partition, producing one file per small partition while still splitting large ones
    across tasks. Otherwise, each task writes one file for every partition it has rows for.
    """

    spark: SparkSession
    name: str
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    bucket_by: tuple[str, ...] = ()
    n_buckets: int = 1

    def is_complete(self) -> bool:
        """Return whether a write has committed. Data files alone may be left over from an interrupted job."""
        return self._committed_at() is not None

    def is_older_than(self, other: "Table") -> bool:
        """Return whether `other` was committed more recently. An unwritten table counts as oldest."""
        return (self._committed_at() or 0) < (other._committed_at() or 0)

    def create_if_missing(self) -> "Table":
        """Create an empty table if none exists, for jobs that only write incrementally."""
        self._finish_swap()
        if not storage.exists(self.spark, self.path):
            storage.touch(self.spark, f"{self.path}/{COMMIT_MARKERS[0]}")
        return self

    def read(self) -> DataFrame:
        """Read the table with columns in schema order. Supports partition pruning."""
        return self._scan().select(*self.schema.names)

    def read_beside(self, updates_df: DataFrame) -> DataFrame:
        """Read the existing rows in the buckets (or partitions, if unbucketed) affected by `updates_df`.

        Intended for writers: completes any interrupted merge first. Collects one value per bucket to the driver.
        """
        self.create_if_missing()._apply_pending()
        affected_buckets = self._buckets_of(self._with_bucket(updates_df))
        return (
            self._scan()
            .filter(self._bucket_name.isin(affected_buckets))
            .select(*self.schema.names)
        )

    def build(
        self, build_df: Callable[[], DataFrame], force: bool = False
    ) -> BuildReport:
        """Write the table if it is incomplete or `force` is set. Otherwise, skip it without calling `build_df`."""
        if self.is_complete() and not force:
            log.info("%s is complete, skipped", self.name)
            return BuildReport(self, SKIPPED)
        return BuildReport(self, WRITTEN, self.overwrite(build_df()))

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the entire table, including partitions absent from `df`. `df` may read from this table.

        The table directory is swapped with `<path>.standby`, which then holds the previous version.
        """
        self._finish_swap()
        self._apply_pending()
        if self.file_format in TRANSACTIONAL_FORMATS or not self.is_complete():
            return self._write(df, self.path)
        n_rows = self._write(df, self._standby)
        storage.move(self.spark, self.path, self._in_transit)
        self._finish_swap()
        return n_rows

    def overwrite_partitions(self, df: DataFrame, *, compact: bool = True) -> int:
        """Overwrite only the leaf partitions present in `df`. The write is idempotent."""
        return self.create_if_missing()._write(
            df, self.path, scope="dynamic", compact=compact
        )

    def append(self, df: DataFrame) -> int:
        self._finish_swap()
        return self._write(df, self.path, mode="append")

    def upsert(
        self, df: DataFrame, keys: Sequence[str], filter_fn: CombineFn | None = None
    ) -> None:
        """Upsert `df` on `keys`. `df` must have one row per key.

        `filter_fn(existing_df, df)` can filter the incoming rows. Buckets left without updates are not rewritten.
        """
        with (
            cached(df),
            cached(self.read_beside(df)) as existing_df,
            cached(filter_fn(existing_df, df) if filter_fn else df) as updates_df,
        ):
            if affected_buckets := self._buckets_of(self._with_bucket(updates_df)):
                target_df = (
                    self._with_bucket(existing_df)
                    .filter(self._bucket_name.isin(affected_buckets))
                    .drop(BUCKET)
                )
                self._replace(
                    join_lookup(
                        target_df, updates_df.select(*keys), keys, "left_anti"
                    ).unionByName(updates_df)
                )

    def merge(self, updates_df: DataFrame, combine_fn: CombineFn) -> None:
        """Rewrite the affected buckets with the result of `combine_fn(existing_df, updates_df)`.

        If those buckets are empty, `updates_df` is written unchanged.
        """
        with cached(updates_df):
            existing_df = self.read_beside(updates_df)
            self._replace(
                updates_df
                if existing_df.isEmpty()
                else combine_fn(existing_df, updates_df)
            )

    def gather_subfolders(self, max_partitions: int, partition_value: Column) -> None:
        """Compact buckets with over `max_partitions` leaf partitions, setting the leaf column to `partition_value`."""
        self.create_if_missing()._apply_pending()
        df, leaf_col = self._scan(), self.partition_by[-1]
        fragmented_df = (
            df.select(*self._unit, leaf_col)
            .distinct()
            .groupBy(*self._unit)
            .count()
            .filter(f"count > {max_partitions}")
        )
        if buckets := self._buckets_of(fragmented_df):
            self._replace(
                df.filter(self._bucket_name.isin(buckets)).withColumn(
                    leaf_col, partition_value
                )
            )

    @property
    def _folders(self) -> list[str]:
        bucket_cols = [BUCKET] if self.bucket_by else []
        return [*self.partition_by[:1], *bucket_cols, *self.partition_by[1:]]

    @property
    def _unit(self) -> list[str]:
        """The partition columns that identify a bucket. A merge replaces a bucket and all its subpartitions."""
        return self._folders[:-1] if len(self.partition_by) > 1 else self._folders

    @property
    def _bucket_name(self) -> Column:
        return F.concat_ws(
            "/", *(F.col(column).cast("string") for column in self._unit)
        )

    @property
    def _standby(self) -> str:
        return f"{self.path}.standby"

    @property
    def _in_transit(self) -> str:
        return f"{self.path}.swap"

    @property
    def _pending(self) -> str:
        return f"{self.path}.pending"

    def _location(self) -> str:
        """Return the current data path, which may be the swap directory after an interrupted swap."""
        is_mid_swap = not storage.exists(self.spark, self.path) and storage.exists(
            self.spark, self._in_transit
        )
        return self._in_transit if is_mid_swap else self.path

    def _committed_at(self) -> int | None:
        location = self._location()
        markers = (f"{location}/{marker}" for marker in COMMIT_MARKERS)
        marker_path = next(
            (marker for marker in markers if storage.exists(self.spark, marker)), None
        )
        return storage.modified_at(self.spark, marker_path) if marker_path else None

    def _scan(self) -> DataFrame:
        if not self.is_complete():
            raise IncompleteTableError(
                f"{self.name} is missing or half-written at {self.path}"
            )
        schema = (
            columns(self.schema, **{BUCKET: INT}) if self.bucket_by else self.schema
        )
        return self.spark.read.load(self._location(), self.file_format, schema)

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        if not self.bucket_by:
            return df
        saved_counts = storage.glob_relative_paths(
            self.spark, f"{self.path}.buckets", "[0-9]*"
        )
        n_buckets = int(saved_counts[0]) if saved_counts else self.n_buckets
        storage.touch(self.spark, f"{self.path}.buckets/{n_buckets}")
        return df.withColumn(
            BUCKET, hash_bucket(self.bucket_by, n_buckets, 0, "bucket")
        )

    def _buckets_of(self, df: DataFrame) -> list[str]:
        return [name for (name,) in df.select(self._bucket_name).distinct().collect()]

    def _finish_swap(self) -> None:
        if storage.exists(self.spark, self._in_transit):
            if not storage.exists(self.spark, self.path):
                storage.move(self.spark, self._standby, self.path)
            storage.move(self.spark, self._in_transit, self._standby)
            self.spark.catalog.refreshByPath(self.path)

    def _replace(self, df: DataFrame) -> None:
        """Fully overwrite the buckets present in `df`."""
        if self.file_format in TRANSACTIONAL_FORMATS:
            self.overwrite_partitions(df)
        else:
            self._write(df, self._pending)
            self._apply_pending()

    def _apply_pending(self) -> None:
        """Move committed buckets from staging into the table. Replaced buckets are kept until the next merge."""
        if not storage.exists(self.spark, f"{self._pending}/{COMMIT_MARKERS[0]}"):
            return
        pattern = "/".join(f"{column}=*" for column in self._unit)
        existing_buckets = set(
            storage.glob_relative_paths(self.spark, self.path, pattern)
        )
        for bucket in storage.glob_relative_paths(self.spark, self._pending, pattern):
            if bucket in existing_buckets:
                storage.move(
                    self.spark,
                    f"{self.path}/{bucket}",
                    f"{self._pending}/_replaced/{bucket}",
                )
            storage.move(
                self.spark, f"{self._pending}/{bucket}", f"{self.path}/{bucket}"
            )

    def _write(
        self,
        df: DataFrame,
        path: str,
        mode: str = "overwrite",
        scope: str = "static",
        compact: bool = True,
    ) -> int:
        df = self._with_bucket(conform_to_schema(df, self.schema))
        partition_cols = self._folders
        if compact and partition_cols:
            df = df.hint("rebalance", *partition_cols)
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("n_rows"))
        observed_df.write.save(
            path, self.file_format, mode, partition_cols, partitionOverwriteMode=scope
        )
        n_rows = observation.get["n_rows"]
        log.info("%s: wrote %d rows", self.name, n_rows)
        return n_rows
