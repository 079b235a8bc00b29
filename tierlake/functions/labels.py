"""Map row positions to buckets, and buckets and class indices to labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SEPARATOR = ","


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def ntile_bucket(row_index: Column, n_rows: Column, n_buckets: int) -> Column:
    """Return the 1-based bucket for the 0-based `row_index` among `n_rows` ordered rows.

    As with SQL's NTILE, sizes differ by at most one and the larger buckets come first.
    """
    size = _div(n_rows, F.lit(n_buckets))
    n_larger = n_rows % n_buckets
    in_larger_bucket = row_index < n_larger * (size + 1)
    index = F.when(in_larger_bucket, _div(row_index, size + 1)).otherwise(
        _div(row_index - n_larger, size)
    )
    return (index + 1).cast("int")


def bucket_start(bucket: Column, n_rows: Column, n_buckets: int) -> Column:
    """Return the 0-based index of the first row in an NTILE bucket."""
    return (bucket - 1) * _div(n_rows, F.lit(n_buckets)) + F.least(
        bucket - 1, n_rows % n_buckets
    )


def label_at(index: Column, labels: Sequence[str]) -> Column:
    """Return the label at a 0-based index, or null if out of range."""
    return F.get(F.array(*map(F.lit, labels)), index.cast("int"))


def bucket_label(bucket: Column, labels: Sequence[str]) -> Column:
    """Return the label for a 1-based bucket, or null if out of range."""
    return label_at(bucket - 1, labels)


def split_labels(label_order: str) -> Column:
    """Parse a logged label order into an array of class names, ordered by class index."""
    return F.split(label_order, LABEL_SEPARATOR)
