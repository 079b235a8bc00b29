from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, generate_text, read_texts
from tierlake.llm.queries import PIECE_TOKENIZER, token_lengths, get_tokenizer_path
from tierlake.llm.token_counts import ChunkedTokenCounter, count_tokens, describe_pieces


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_TOKENIZER))


@pytest.mark.parametrize(("chunk", "overlap"), [(1, 1), (5, 2), (16, 7), (3, 20)])
def test_chunked_count_matches_sentencepiece_for_any_text_and_chunk_size(
    library, chunk, overlap
):
    model = Path(get_tokenizer_path(PIECE_TOKENIZER)).read_bytes()
    counter = ChunkedTokenCounter(model, *describe_pieces(model), chunk, overlap)
    edge_cases = [
        " ",
        " " * 19,
        "\N{LOWER ONE EIGHTH BLOCK}",
        "-" * 21,
        ";\r\n",
        "🙂",
        "𝒳",
        "<s>",
    ]
    edge_cases += ["international", "the", "12"]

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(st.text(max_size=5) | st.sampled_from(edge_cases), max_size=25).map(
            "".join
        )
    )
    def assert_count_matches(text):
        assert counter.count(text)[0] == len(library.encode(text))

    assert_count_matches()


def test_overlap_widens_only_without_stable_token_boundary(documents, library):
    texts = [
        generate_text(1, 60_000, 50),
        f"{generate_text(2, 1_000)} {'a' * 30_001} {generate_text(3, 9_000)}",
        "=" * 40_000,
        *EDGE_CASE_TEXTS,
    ]
    counts = collect_by_id(
        count_tokens(documents(texts), get_tokenizer_path(PIECE_TOKENIZER))
    )
    for doc_id, text in enumerate(text or "" for text in texts):
        assert (counts[doc_id].n_bytes, counts[doc_id].n_tokens) == (
            len(text.encode()),
            len(library.encode(text)),
        )
    assert counts[0].n_chunks > 40 and counts[0].n_widenings == 0
    assert counts[1].n_chunks > 2 and counts[1].n_widenings > 5
    assert counts[2].n_chunks == 1


def test_sample_corpus_token_lengths_match_sentencepiece(spark, medium_tables, library):
    counts = collect_by_id(token_lengths(spark, medium_tables))
    for doc_id, text in read_texts(medium_tables).items():
        n_tokens = len(library.encode(text))
        assert counts[doc_id] == (
            doc_id,
            len(text.encode()),
            n_tokens,
            n_tokens > 4_096,
        )
