"""Deterministic hashes that are independent of row order, file layout and cluster size."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(
    keys: Sequence[str], n_buckets: int, seed: int, namespace: str
) -> Column:
    """Assign each key a deterministic pseudo-random bucket from 0 to `n_buckets - 1`.

    Assignments in different namespaces are independent. Keys are hashed as strings, so widening a
    key from int to bigint does not change its bucket.
    """
    string_keys = [F.col(key).cast("string") for key in keys]
    return F.pmod(
        F.xxhash64(F.lit(f"{namespace}:{seed}"), *string_keys), F.lit(n_buckets)
    ).cast("int")


def content_digest(columns: Sequence[Column], condition: Column) -> Column:
    """Return an order-independent digest (32 hex digits) of rows matching `condition`, or null if none do.

    Two independent 64-bit row hashes are summed exactly. The sums use map-side partial aggregation,
    so no task has to hold an entire group.
    """
    # Spark's hash functions skip nulls, so add null flags to distinguish (null, 1) from (1, null).
    hash_inputs = [*columns, *(column.isNull() for column in columns)]
    sums = [
        F.sum(
            F.when(
                condition, F.xxhash64(F.lit(salt), *hash_inputs).cast("decimal(38,0)")
            )
        ).cast("string")
        for salt in (1, 2)
    ]
    return F.substring(F.sha2(F.concat(sums[0], F.lit("|"), sums[1]), 256), 1, 32)
