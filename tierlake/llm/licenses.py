"""Detect licence notices using phrase matching and an exact set-similarity join of text blocks with templates.

A block matches a template if it contains at least a given fraction of the template's distinct words. The
join follows PPJoin (Xiao et al., 2008). Words are ordered by ascending corpus frequency, a prefix filter
pairs a block only with templates whose rarest words it shares, and length and positional filters prune
the candidate pairs before verification. None of the filters introduces false negatives.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.batches import map_chunks, select_utf8_texts
from tierlake.llm.expressions import array_literal
from tierlake.runtime.frames import create_local_df, materialise

# Licence names and the label assigned when their words appear consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Each label is paired with a distinctive sentence from the licence or its recommended notice.
TEMPLATES = (
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    (
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nd", "licensed under a Creative Commons Attribution-NoDerivatives License"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike License"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    (
        "cc0",
        "To the extent possible under law, has waived all copyright and related or neighboring rights",
    ),
    ("gpl", "This work is licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU",
    ),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    ("proprietary", "All rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

MAX_TEMPLATE_WORDS = 100_000
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_SCAN_SCHEMA = """doc_id long, n_words long, n_base long, first_word long, last_word long,
              base_labels array<string>, blocks array<array<int>>"""


def tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    reach: int = 24,
) -> DataFrame:
    """Scan each full text for licences, returning one row per input row, including duplicates and null ids.

    Blocks are sliding windows of `2 * reach` words with a stride of `reach`, so a notice of up to `reach`
    words always fits in one block, regardless of line wrapping. Templates must not exceed `reach` words;
    split longer ones into sentences.

    Returns:
        `doc_id` and `n_words`; `n_base`, the number of phrase matches; `first_word` and `last_word`, the
        start word offsets of the first and last phrase match (null if none); `base_labels`, the phrase
        labels; `matches`, the `start` word offset, `label` and `containment` of each matching block;
        `labels`, the sorted union of phrase and template labels; and `score`, the maximum containment
        among the matches (0 if none).
    """
    word_sets = [(label, set(tokenize(text.encode()))) for label, text in templates]
    if not 0 < threshold <= 1 or not all(
        0 < len(tokenize(text.encode())) <= reach for _, text in templates
    ):
        raise ValueError(
            f"templates need 1 to {reach} words, and the threshold must be above 0 and at most 1"
        )
    if sum(len(words) for _, words in word_sets) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates are broadcast, and may hold {MAX_TEMPLATE_WORDS} words in all"
        )
    token_ids = {
        word: i
        for i, word in enumerate(
            sorted(set().union(*(words for _, words in word_sets)))
        )
    }
    token_sets = [
        (label, [token_ids[word] for word in words]) for label, words in word_sets
    ]

    scanned = materialise(
        _scan(docs, phrases, token_ids, reach).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    blocks = scanned.select("row", F.posexplode("blocks").alias("block", "tokens"))
    match = F.struct(
        (F.col("block").cast("long") * reach).alias("start"), "label", "containment"
    )
    matches = (
        containment_join(blocks, token_sets, threshold)
        .groupBy("row")
        .agg(F.collect_set(match).alias("matches"))
    )
    return (
        scanned.join(matches, "row", "left")
        .drop("row", "blocks")
        .withColumn("matches", F.sort_array(F.coalesce("matches", F.array())))
        .withColumn(
            "labels", F.sort_array(F.array_union("base_labels", "matches.label"))
        )
        .withColumn("score", F.coalesce(F.array_max("matches.containment"), F.lit(0.0)))
    )


def containment_join(
    blocks: DataFrame, templates: Sequence[tuple[str, Sequence[int]]], threshold: float
) -> DataFrame:
    """Join each row of `blocks` to every template its `tokens` match, adding `label` and `containment`.

    Tokens must be distinct, 0-based ids from the template vocabulary. Other words cannot contribute to
    an overlap, so both the frequency table and the index are bounded by the size of the templates.
    """
    frequency = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    vocabulary = {token for _, tokens in templates for token in tokens}
    tokens_by_frequency = sorted(
        vocabulary, key=lambda token: (frequency.get(token, 0), token)
    )
    token_ranks = sorted(vocabulary, key=tokens_by_frequency.__getitem__)

    prefixes = []
    for label, tokens in templates:
        ranks = sorted(token_ranks[token] for token in tokens)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(ranks))
        # Prefix filter: a block with none of these tokens has an overlap of at most `min_overlap - 1`.
        prefixes += [
            (rank, label, ranks, min_overlap)
            for rank in ranks[: len(ranks) - min_overlap + 1]
        ]
    index = create_local_df(
        blocks.sparkSession,
        prefixes,
        "rank int, label string, wanted array<int>, needed int",
    )
    min_block_tokens = min((min_overlap for *_, min_overlap in prefixes), default=1)

    rank_lookup = array_literal(token_ranks, "array<int>")
    length, min_overlap, overlap = (
        F.size("ranks"),
        F.col("needed"),
        F.array_intersect("wanted", "ranks"),
    )
    # Explode a single-element array to stop the optimiser from inlining the sort into downstream filters.
    ranked_blocks = blocks.filter(F.size("tokens") >= min_block_tokens).withColumn(
        "ranks",
        F.explode(
            F.array(
                F.sort_array(F.transform("tokens", lambda token: rank_lookup[token]))
            )
        ),
    )
    return (
        ranked_blocks.select("*", F.posexplode("ranks").alias("position", "rank"))
        .join(F.broadcast(index), "rank")
        .filter((length >= min_overlap) & (length - F.col("position") >= min_overlap))
        # Deduplicate pairs that join on multiple tokens by keeping only the lowest-ranked shared token.
        .filter(
            (F.size(overlap) >= min_overlap) & (F.array_min(overlap) == F.col("rank"))
        )
        .select(
            *blocks.columns,
            "label",
            (F.size(overlap) / F.size("wanted")).alias("containment"),
        )
    )


def _scan(
    docs: DataFrame,
    phrases: Mapping[str, str],
    token_ids: Mapping[bytes, int],
    reach: int,
) -> DataFrame:
    """Extract phrase match offsets and each block's template token ids in a single pass over the texts."""
    patterns = {
        _join_padded(tokenize(phrase.encode())): label
        for phrase, label in phrases.items()
    }
    vocabulary = frozenset(token_ids)

    def scan_text(text: bytes) -> tuple:
        words = tokenize(text)
        padded_text = _join_padded(words)
        matches = [
            (start, label)
            for pattern, label in patterns.items()
            for start in _starts(padded_text, pattern)
        ]
        starts = [start for start, _ in matches]
        blocks = [
            [
                token_ids[word]
                for word in vocabulary.intersection(words[start : start + 2 * reach])
            ]
            for start in range(0, max(len(words) - reach, 1), reach)
        ]
        labels = sorted({label for _, label in matches})
        return (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
            blocks,
        )

    def process_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in chunks:
            yield [chunk["doc_id"], *zip(*map(scan_text, chunk["text"].to_pylist()))]

    return map_chunks(select_utf8_texts(docs), process_partition, _SCAN_SCHEMA)


def _join_padded(words: list[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])


def _starts(padded_text: bytes, pattern: bytes) -> Iterator[int]:
    """Yield the 0-based word offset of each occurrence of `pattern` in `padded_text`."""
    n_spaces, search_start = 0, 0
    while (match_offset := padded_text.find(pattern, search_start)) >= 0:
        n_spaces += padded_text.count(b" ", search_start, match_offset + 1)
        search_start = match_offset + 1
        yield n_spaces - 1
