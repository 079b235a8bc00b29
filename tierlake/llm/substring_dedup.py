"""Remove long exact and near-duplicate passages while preserving the rest of each document.

1. Compute MinHash band keys for every paragraph. Only keys are shuffled, and most paragraphs have no collisions.
2. Re-read the candidate paragraphs, deduplicate identical ones, and verify the remaining collisions
   using exact Jaccard similarity (see `minhash`).
3. Keep the paragraph with the smallest id and offset in each connected component.
4. Paragraph matching misses passages embedded within a line, so window anchors are shuffled along with
   the band keys (see `passages`), and windows that share an anchor are then compared exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.batches import (
    rebatch,
    to_list_array,
    map_chunks,
    equals_previous_row,
    select_utf8_texts,
)
from tierlake.llm.components import with_component_minimum
from tierlake.llm.expressions import document_id
from tierlake.llm.lookups import MAX_BROADCAST_IDS, skew_aware_join
from tierlake.llm.minhash import build_paragraph_edges
from tierlake.llm.passages import PassageRules, Passages
from tierlake.llm.spans import (
    ROW_KEY,
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    marked_word_mask,
    checksum,
    merge_overlaps,
    span_columns,
)
from tierlake.llm.windows import find_duplicate_windows
from tierlake.operators.joins import join_lookup
from tierlake.runtime.frames import materialise
from tierlake.runtime.session import session_defaults

# Every step is materialised, so its shuffle files can be deleted without waiting for garbage collection.
_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def find_duplicate_spans(
    docs: DataFrame, rules: PassageRules = PassageRules(), **sizes: int
) -> DataFrame:
    """Return `doc_id`, the text `checksum`, `first_word`, `end_word` and `removed` for each duplicate span.

    Word offsets are zero-based and end-exclusive. Overlapping or adjacent spans with the same `removed` flag
    are merged. `removed` is false for the first occurrence, ordered by id (nulls last) and offset. Duplicates
    within a text are included. Rows with the same id and text count as one document, not as duplicates of
    each other. `sizes` is forwarded to `build_paragraph_edges`.
    """
    with session_defaults(docs.sparkSession, _SPARK_CONF):
        texts, candidates = select_utf8_texts(docs, checksum()), materialise(
            _find_candidates(docs, rules)
        )
        if candidates.count() <= MAX_BROADCAST_IDS:
            texts = join_lookup(
                texts, F.broadcast(candidates.select("doc_id")), ["doc_id"], "semi"
            )
        candidate_docs = materialise(
            join_lookup(texts, candidates, ["doc_id"], "inner")
        )
        spans = _find_duplicate_paragraphs(candidate_docs, rules, **sizes).unionByName(
            find_duplicate_windows(candidate_docs, rules)
        )
        return materialise(merge_overlaps(spans))


def remove_duplicate_spans(
    docs: DataFrame, rules: PassageRules = PassageRules(), **sizes: int
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text` and all duplicate `spans` (removed or not) for each input row.

    Texts with nothing to remove, including nulls, are unchanged. Whitespace around removed spans is preserved.
    """
    spans = find_duplicate_spans(docs, rules, **sizes)
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("first_word", "end_word", "removed"))
    )
    spans_by_doc = spans.groupBy(*ROW_KEY).agg(sorted_spans.alias("spans"))
    df = docs.select(document_id(), F.col("text").cast("binary"), checksum())
    df = join_lookup(
        df,
        (
            F.broadcast(spans_by_doc)
            if spans.count() <= MAX_BROADCAST_IDS
            else spans_by_doc
        ),
        ROW_KEY,
    )

    def remove_spans(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in chunks:
            texts = chunk["text"].to_pylist()
            passages = Passages([text or b"" for text in texts])
            for i, doc_spans in enumerate(chunk["spans"].to_pylist()):
                byte_ranges = [
                    passages.byte_span(i, s["first_word"], s["end_word"])
                    for s in doc_spans
                    if s["removed"]
                ]
                if byte_ranges:
                    starts, ends = zip(*byte_ranges)
                    texts[i] = b"".join(
                        texts[i][lo:hi] for lo, hi in zip([0, *ends], [*starts, None])
                    )
            yield [chunk["doc_id"], texts, chunk["spans"]]

    schema = "doc_id long, text binary, spans array<struct<first_word:int,end_word:int,removed:boolean>>"
    cleaned = map_chunks(
        df.withColumn("spans", F.coalesce("spans", F.array())), remove_spans, schema
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _place() -> Column:
    """Return the sort key for occurrences: id (nulls last), checksum, then word offset."""
    return F.struct(F.isnull("doc_id").alias("is_last"), *ROW_KEY, "first_word")


def _find_candidates(docs: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the start word offsets of the `paragraphs` and `anchors` with a key collision, per `doc_id`."""

    def extract_keys(chunk: pa.RecordBatch) -> pa.Table:
        passages = Passages(chunk["text"].to_pylist(), rules)
        (paragraph_starts, _, bands), (_, anchor_starts, hashes) = (
            passages.paragraphs(),
            passages.windows(),
        )
        is_new = np.diff(anchor_starts, prepend=-1) != 0
        starts = np.append(
            np.repeat(paragraph_starts, bands.shape[1]), anchor_starts[is_new]
        )
        text_indices = passages.text_of(starts)
        # A mark packs the word offset with a type flag in the lowest bit: 1 for a paragraph, 0 for an anchor.
        marks = 2 * (starts - passages.first_words[text_indices]) + (
            np.arange(len(starts)) < bands.size
        )
        return pa.table(
            [
                np.append(bands, hashes[is_new]),
                chunk["doc_id"].take(text_indices),
                marks,
            ],
            ["key", "id", "mark"],
        )

    def emit_salted_keys(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in rebatch(map(extract_keys, chunks)):
            keys, ids, marks = batch.sort_by("key").columns
            is_repeat = equals_previous_row(keys)
            # A key repeated in this batch is a known collision. Emit it once and salt its other rows to avoid skew.
            yield [
                keys.to_numpy() + is_repeat * np.arange(len(keys)),
                ids,
                marks,
                is_repeat | np.roll(is_repeat, -1),
            ]

    # Map-side collision detection depends on input order, so sort to keep task retries deterministic.
    texts = select_utf8_texts(docs).sortWithinPartitions("doc_id", "text")
    keyed = map_chunks(
        texts, emit_salted_keys, "key long, doc_id long, mark int, known boolean"
    )
    has_collision = F.col("known") | (F.count("*").over(Window.partitionBy("key")) > 1)
    mark = F.col("mark")
    kinds = enumerate(["anchors", "paragraphs"])
    offset_aggs = [
        F.collect_set(F.when(mark % 2 == bit, F.shiftright(mark, 1))).alias(kind)
        for bit, kind in kinds
    ]
    return (
        keyed.withColumn("shared", has_collision)
        .filter("shared")
        .groupBy("doc_id")
        .agg(*offset_aggs)
    )


def _find_duplicate_paragraphs(
    candidate_docs: DataFrame, rules: PassageRules, **sizes: int
) -> DataFrame:
    """Return the span and `removed` flag of every paragraph that has an exact or near duplicate."""

    def extract_paragraphs(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in chunks:
            passages = Passages(chunk["text"].to_pylist(), rules)
            all_paragraphs = passages.paragraphs()
            is_candidate = marked_word_mask(
                all_paragraphs[0], chunk["paragraphs"], passages
            )
            starts, ends, bands = (column[is_candidate] for column in all_paragraphs)
            normalised_texts = list(map(passages.spelling, starts, ends))
            band_keys = to_list_array(
                bands.ravel(), np.full(len(bands), bands.shape[1])
            )
            digests = list(map(xxhash.xxh3_128_digest, normalised_texts))
            yield [
                *span_columns(chunk, passages, starts, ends),
                digests,
                normalised_texts,
                band_keys,
            ]

    schema = f"{SPAN_SCHEMA}, digest binary, words binary, bands array<long>"
    paragraphs = materialise(
        map_chunks(
            candidate_docs.filter("size(paragraphs) > 0").drop("anchors"),
            extract_paragraphs,
            schema,
        )
    )
    content_aggs = (F.first(name).alias(name) for name in ("words", "bands"))
    position_aggs = F.min(_place()).alias("first"), (
        F.min(_place()) != F.max(_place())
    ).alias("recurs")
    distinct = materialise(
        paragraphs.groupBy("digest").agg(
            *content_aggs, F.count("*").alias("n_copies"), *position_aggs
        )
    )
    edges = build_paragraph_edges(
        distinct.drop("first", "recurs"), rules.banding, **sizes
    )
    clustered = with_component_minimum(distinct, edges, "digest", "first", "earliest")
    duplicates = clustered.filter("recurs or earliest is not null")
    canonical = materialise(
        duplicates.select(
            "digest", "n_copies", F.coalesce("earliest", "first").alias("keeper")
        )
    )
    matched = skew_aware_join(
        paragraphs.drop("words", "bands"), canonical, "digest", "n_copies"
    ).filter(F.isnotnull("keeper"))
    return matched.select(*SPAN_COLUMNS, (_place() != F.col("keeper")).alias("removed"))
