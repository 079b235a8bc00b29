"""Helpers for word spans within documents. Word offsets are zero-based and `end_word` is exclusive."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.expressions import text_or_empty
from tierlake.llm.passages import Passages

# The text checksum distinguishes rows that share an id but have different texts.
ROW_KEY = ["doc_id", "checksum"]
SPAN_COLUMNS = [*ROW_KEY, "first_word", "end_word"]
SPAN_SCHEMA = "doc_id long, checksum int, first_word int, end_word int"


def checksum() -> Column:
    return F.hash(text_or_empty()).alias("checksum")


def marked_word_mask(
    starts: np.ndarray, offsets: pa.ListArray, passages: Passages
) -> np.ndarray:
    """Return a mask of the chunk-level word indices in `starts` that match `offsets`, the word offsets per text."""
    return np.isin(
        starts,
        offsets.flatten().to_numpy()
        + np.repeat(passages.first_words[:-1], offsets.value_lengths()),
    )


def span_columns(
    chunk: pa.RecordBatch, passages: Passages, starts: np.ndarray, ends: np.ndarray
) -> list:
    """Convert chunk-level word ranges to `SPAN_COLUMNS` arrays with document-relative offsets."""
    text_indices = passages.text_of(starts)
    offsets = (
        (bound - passages.first_words[text_indices]).astype(np.int32)
        for bound in (starts, ends)
    )
    return [*(chunk[name].take(text_indices) for name in ROW_KEY), *offsets]


def merge_overlaps(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within a document that have the same `removed` flag."""
    span_window = Window.partitionBy(*ROW_KEY, "removed").orderBy("first_word")
    prev_max_end = F.max("end_word").over(
        span_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        F.coalesce(prev_max_end, F.lit(-1)) < F.col("first_word"), F.col("first_word")
    )
    return (
        spans.withColumn("opening", group_start)
        .withColumn("first_word", F.max("opening").over(span_window))
        .groupBy(*ROW_KEY, "removed", "first_word")
        .agg(F.max("end_word").alias("end_word"))
        .select(*SPAN_COLUMNS, "removed")
    )
