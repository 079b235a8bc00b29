"""Exact sliding-window deduplication, run after paragraph MinHash to find passages duplicated within a line."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.batches import rebatch, map_chunks, equals_previous_row
from tierlake.llm.lookups import MAX_HOT_KEYS
from tierlake.llm.passages import PassageRules, Passages
from tierlake.llm.spans import (
    ROW_KEY,
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    marked_word_mask,
    span_columns,
)
from tierlake.runtime.frames import materialise

_TEXT_SAMPLE_SIZE = 5_000


def find_duplicate_windows(marked_df: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the spans of repeated windows, with a `removed` flag. Windows are identified by a 96-bit fingerprint.

    `marked_df` is a materialised table of texts and their shared `anchors`. Only windows with a shared anchor can repeat.
    """

    def extract_windows(batch: pa.RecordBatch) -> pa.Table:
        passages = Passages(batch["text"].to_pylist(), rules)
        starts, anchors, anchor_hashes = passages.windows()
        is_candidate = marked_word_mask(anchors, batch["anchors"], passages)
        starts = starts[is_candidate]
        hash_cols = [
            passages.hashes(rules.min_words)[starts],
            anchor_hashes[is_candidate].astype(np.int32),
        ]
        position_cols = span_columns(batch, passages, starts, starts + rules.min_words)
        return pa.table(position_cols + hash_cols, [*SPAN_COLUMNS, "key", "anchor"])

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in rebatch(map(extract_windows, batches)):
            is_first, has_later = _resolve_local_duplicates(batch)
            yield [*batch.filter(is_first).columns, has_later[is_first]]
            # Only first occurrences need comparing across tasks. Emit the rest as contiguous runs.
            duplicates = batch.filter(~is_first)
            if len(duplicates):
                run_key = duplicates["first_word"].to_numpy() - np.arange(
                    len(duplicates)
                )
                is_run_start = ~equals_previous_row(
                    *_row_sort_keys(duplicates), run_key
                )
                *start_cols, _ = (
                    duplicates.filter(is_run_start).select(SPAN_COLUMNS).columns
                )
                yield [
                    *start_cols,
                    duplicates["end_word"].filter(np.roll(is_run_start, -1)),
                    *[pa.nulls(is_run_start.sum())] * 3,
                ]

    schema = f"{SPAN_SCHEMA}, key long, anchor int, has_later boolean"
    texts_df = marked_df.filter("size(anchors) > 0").drop("paragraphs")
    sample_df = texts_df.sample(
        min(1.0, _TEXT_SAMPLE_SIZE / max(marked_df.count(), 1)), seed=0
    )
    return _resolve_global_duplicates(
        map_chunks(texts_df, process_partition, schema),
        map_chunks(sample_df, process_partition, schema),
        rules,
    )


def _resolve_global_duplicates(
    windows_df: DataFrame, sample_df: DataFrame, rules: PassageRules
) -> DataFrame:
    """Deduplicate first occurrences across tasks. Rows with a null anchor are runs already marked for removal.

    Windows are partitioned by anchor, so they compress well in the shuffle and can be merged within a partition.
    The most frequent anchors in `sample_df` are salted, which reduces skew without affecting
    the result.
    """
    anchor_counts = sample_df.filter(F.isnotnull("anchor")).groupBy("anchor").count()
    hot_anchors = F.broadcast(
        materialise(anchor_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS))
    )
    is_run = F.isnull("anchor")
    salt = F.when(is_run, F.hash(*SPAN_COLUMNS)).when(
        F.isnotnull("count"), F.hash("key")
    )
    salted_df = (
        windows_df.join(hot_anchors, "anchor", "left")
        .withColumn("salt", salt)
        .drop("count")
        .repartition("anchor", "salt")
    )

    by_hash = Window.partitionBy("key", "anchor", "salt").orderBy(
        F.asc_nulls_last("doc_id"), "checksum", "first_word"
    )
    n_occurrences = F.count("*").over(
        by_hash.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    flags = {
        "removed": is_run | (F.rank().over(by_hash) > 1),
        "has_later": F.col("has_later") | (F.count("*").over(by_hash) < n_occurrences),
    }
    # Windows that start less than one window length apart overlap.
    overlap_bucket = F.floor(F.col("first_word") / rules.min_words)
    return (
        salted_df.withColumns(flags)
        .filter("removed or has_later")
        .groupBy(*ROW_KEY, "removed", overlap_bucket)
        .agg(
            F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
        )
        .select(*SPAN_COLUMNS, "removed")
    )


def _row_sort_keys(batch: pa.RecordBatch) -> list[np.ndarray]:
    ids = batch["doc_id"]
    return [
        np.asarray(column)
        for column in (ids.is_null(), ids.fill_null(0), batch["checksum"])
    ]


def _resolve_local_duplicates(windows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first occurrences in this batch and for windows with a duplicate at a later position."""
    hash_cols = [windows[name].to_numpy() for name in ("key", "anchor")]
    position_cols = [*_row_sort_keys(windows), windows["first_word"].to_numpy()]
    order = np.lexsort([*hash_cols, *position_cols][::-1])
    is_group_start = ~equals_previous_row(*(column[order] for column in hash_cols))
    # Duplicate rows have the same position, so they share a rank.
    ranks = np.cumsum(
        is_group_start
        | ~equals_previous_row(*(column[order] for column in position_cols))
    )
    group_ids = np.cumsum(is_group_start) - 1
    is_first, has_later = np.empty((2, len(order)), bool)
    is_first[order] = ranks == ranks[is_group_start][group_ids]
    has_later[order] = ranks < ranks[np.roll(is_group_start, -1)][group_ids]
    return is_first, has_later
