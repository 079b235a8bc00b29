import json
import random
from itertools import combinations, groupby

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_words,
    lower_ascii,
    generate_text,
    reference_connected_components,
    split_words,
    read_texts,
)
from tierlake.llm import batches, substring_dedup
from tierlake.llm.minhash import LshConfig, build_paragraph_edges
from tierlake.llm.passages import PassageRules, Passages
from tierlake.llm.queries import repeated_passages
from tierlake.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans


def windows(text: str | None, width: int) -> list[tuple]:
    words = split_words(lower_ascii(text))
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def is_similar(left: set, right: set) -> bool:
    return 5 * len(left & right) >= 4 * len(left | right)


def split_paragraphs(text: str) -> list[str]:
    """Split text into long lines, long blocks of short lines, and the segments between them."""

    def is_long(segment: str) -> bool:
        return len(split_words(segment)) >= 50

    parts = text.split("\n")
    for is_standalone in (lambda line: is_long(line) or not split_words(line), is_long):
        parts = [
            part
            for standalone, group in groupby(parts, is_standalone)
            for part in (group if standalone else [" ".join(group)])
        ]
    return parts


def test_lsh_bands_collide_at_threshold_but_not_for_unrelated_pairs():
    assert LshConfig().shape == (10, 3)
    # Changing one of 49 words leaves 40 of 50 shingles in common (Jaccard similarity 0.8).
    originals = [generate_text(seed, 49) for seed in range(3_000)]
    original_bands, edited_bands = (
        Passages(
            [text.encode() for text in texts], PassageRules(min_words=49)
        ).paragraphs()[2]
        for texts in (originals, [replace_words(text, 20) for text in originals])
    )
    assert (original_bands == edited_bands).any(axis=1).mean() >= 0.997
    assert (original_bands == edited_bands).mean() == pytest.approx(0.8**3, abs=0.02)
    assert len(np.unique(original_bands)) == original_bands.size


@pytest.mark.parametrize("cell_size", [7, 1_000])
def test_skewed_bucket_components_match_brute_force(frame, cell_size):
    rng = random.Random(0)
    texts = [generate_text(seed, 60) for seed in range(3)]
    for i in range(150):
        texts.append(
            replace_words(
                rng.choice(texts),
                *rng.sample(range(60), rng.randint(1, 2)),
                mark=f"v{i}x",
            )
        )
    shingles = {str(i).encode(): set(windows(text, 5)) for i, text in enumerate(texts)}
    rows = [
        (digest, text.encode(), [1, 2 + len(text) % 3], 1)
        for digest, text in zip(shingles, texts)
    ]
    paragraphs_df = frame(
        rows, "digest binary, words binary, bands array<long>, n_copies long"
    )

    pairs = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    edges = build_paragraph_edges(paragraphs_df, LshConfig(), cell_size).collect()
    assert reference_connected_components(
        shingles, edges
    ) == reference_connected_components(shingles, pairs)


def test_bucket_with_shared_passage_avoids_pairwise_comparison(frame):
    passage = generate_text(0, 60)
    texts = [
        f"{generate_text(seed, seed % 40 + 3)} {passage}" for seed in range(1, 1_201)
    ]
    rows = [(str(i).encode(), text.encode(), [1], 1) for i, text in enumerate(texts)]
    paragraphs_df = frame(
        rows, "digest binary, words binary, bands array<long>, n_copies long"
    )
    edges = build_paragraph_edges(paragraphs_df, LshConfig(), cell_size=20).collect()
    # Texts with a prefix of up to 11 words are similar to those with a 3-word prefix. The rest are never compared.
    assert {row.digest for row in edges} == {
        digest for digest, text, *_ in rows if len(text.split()) <= 71
    }
    assert len({row.leader for row in edges}) == 1 and len(edges) < 300


def test_transitive_near_duplicates_keep_only_first_paragraph(documents):
    # No two paragraphs share 50 consecutive words, so only similarity matching can link them.
    original = generate_text(1, 55)
    direct_match = replace_words(original, 26)
    transitive_match = replace_words(original, 26, 29)
    dissimilar = replace_words(original, 5, 15, 25, 35, 45, mark="other")
    assert not is_similar(set(windows(original, 5)), set(windows(transitive_match, 5)))
    lines = [original, transitive_match, direct_match, dissimilar]
    texts = [
        f"{generate_text(10 + n, 40)}\n{line}\n{generate_text(20 + n, 9)}"
        for n, line in enumerate(lines)
    ]
    expected = [
        texts[0],
        texts[1].replace(transitive_match, ""),
        texts[2].replace(direct_match, ""),
        texts[3],
    ]
    assert_rows(
        remove_duplicate_spans(documents(texts)).select("doc_id", "text"),
        list(enumerate(expected)),
    )


def test_removes_near_duplicates_spanning_short_lines(documents):
    original = generate_text(1, 96)
    # The edits prevent any exact match of 50 consecutive words.
    wrapped, list_items = (
        replace_words(original, 48, mark=mark).split() for mark in ("wrapped", "listed")
    )
    wrapped = "\n".join(
        " ".join(wrapped[start : start + 12]) for start in range(0, 96, 12)
    )
    list_items = "\n\n".join(
        " ".join(list_items[start : start + 32]) for start in range(0, 96, 32)
    )
    texts = [
        original,
        f"{generate_text(2, 70, 12)}\n\n{wrapped}\n\n{generate_text(3, 9)}",
        f"{generate_text(4, 60)}\n{list_items}",
        generate_text(5, 30),
    ]
    expected = [text.replace(wrapped, "").replace(list_items, "") for text in texts]
    assert_rows(
        remove_duplicate_spans(documents(texts)).select("doc_id", "text"),
        list(enumerate(expected)),
    )


@pytest.mark.parametrize("max_broadcast", [0, 1_000])
def test_removes_inline_duplicates_and_preserves_surrounding_text(
    documents, monkeypatch, max_broadcast
):
    monkeypatch.setattr(substring_dedup, "MAX_BROADCAST_IDS", max_broadcast)
    passages = [generate_text(n, 50 + n) for n in range(40)]
    texts = []
    expected = []
    for i in range(120):
        prefix = generate_text(1_000 + i, i)
        suffix = generate_text(2_000 + i, 119 - i)
        passage = passages[i % 40]
        inserted = (
            passage.replace(" ", "\n", 7).replace("a", "A") if i >= 80 else passage
        )
        texts.append(f"{prefix} {inserted} {suffix}")
        expected.append(texts[-1] if i < 40 else f"{prefix}  {suffix}")
    cleaned_df = remove_duplicate_spans(documents([*texts, *EDGE_CASE_TEXTS]))
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        list(enumerate([*expected, *EDGE_CASE_TEXTS])),
    )


def test_ignores_duplicates_below_minimum_length(documents):
    footer = generate_text(0, 49)
    assert find_duplicate_spans(
        documents(f"{generate_text(seed, 200, 45)}\n{footer}" for seed in range(1, 50))
    ).isEmpty()


@pytest.mark.parametrize("n_tasks", [1, 8])
def test_handles_intra_document_duplicates_duplicate_rows_and_null_ids(
    documents, monkeypatch, n_tasks
):
    monkeypatch.setattr(batches, "spread", lambda df: df.repartition(n_tasks))
    repeated_passage, duplicate_row_text, shared_text = (
        generate_text(seed, 60) for seed in range(3)
    )
    docs_df = documents(
        [
            f"{repeated_passage} and {repeated_passage}",
            duplicate_row_text,
            duplicate_row_text,
            shared_text,
            shared_text,
        ],
        ids=[1, 2, 2, None, 9],
    )
    spans = [
        (1, 0, 60, False),
        (1, 61, 121, True),
        (9, 0, 60, False),
        (None, 0, 60, True),
    ]
    assert_rows(find_duplicate_spans(docs_df).drop("checksum"), spans)
    cleaned_df = remove_duplicate_spans(docs_df).select("doc_id", "text")
    assert_rows(
        cleaned_df,
        [
            (1, f"{repeated_passage} and "),
            (2, duplicate_row_text),
            (2, duplicate_row_text),
            (None, ""),
            (9, shared_text),
        ],
    )


def test_sample_corpus_deduplication_matches_brute_force(spark, medium_tables):
    texts = dict(sorted(read_texts(medium_tables).items()))
    duplicate_positions = {doc_id: set() for doc_id in texts}
    seen = set()
    paragraphs = {}
    for doc_id, text in texts.items():
        for start, window_hash in enumerate(map(hash, windows(text, 50))):
            duplicate_positions[doc_id].update(
                range(start, start + 50) if window_hash in seen else ()
            )
            seen.add(window_hash)
        end = 0
        for paragraph in split_paragraphs(text):
            start = end
            end = end + len(split_words(paragraph))
            if end - start >= 50:
                paragraphs[doc_id, start, end] = set(map(hash, windows(paragraph, 5)))
    overlapping = (
        pair
        for pair in combinations(paragraphs.items(), 2)
        if not pair[0][1].isdisjoint(pair[1][1])
    )
    edges = [
        (src, dst)
        for (src, left), (dst, right) in overlapping
        if is_similar(left, right)
    ]
    for (doc_id, start, end), root in reference_connected_components(
        paragraphs, edges
    ).items():
        duplicate_positions[doc_id].update(
            range(start, end) if root != (doc_id, start, end) else ()
        )

    for doc_id, row in collect_by_id(repeated_passages(spark, medium_tables)).items():
        words, spans = split_words(texts.pop(doc_id)), [
            span for span in json.loads(row.spans) if span["removed"]
        ]
        assert {
            n for span in spans for n in range(span["first_word"], span["end_word"])
        } == duplicate_positions[doc_id]
        assert split_words(row.clean_text) == [
            word for n, word in enumerate(words) if n not in duplicate_positions[doc_id]
        ]
        assert (row.n_removed_spans, row.n_removed_words) == (
            len(spans),
            len(duplicate_positions[doc_id]),
        )
    assert not texts
