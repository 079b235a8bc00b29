import json
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, generate_text, read_texts
from tierlake.llm import bpe
from tierlake.llm.merge_trees import GAP, MergeRules
from tierlake.llm.queries import WORD_TOKENIZER, token_digests, get_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
MERGE_RULES = [
    (0, 0, 3),
    (1, 2, 4),
    (3, 3, 5),
    (0, 1, 6),
    (3, 0, 7),
    (4, 4, 8),
    (2, 3, 9),
    (6, 4, 10),
]


def reference_bpe_merge(word: list[int]) -> list[int]:
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(MERGE_RULES)}
    while candidates := [
        (ranks[pair], position)
        for position, pair in enumerate(pairwise(word))
        if pair in ranks
    ]:
        rank, position = min(candidates)
        word = [*word[:position], MERGE_RULES[rank][2], *word[position + 2 :]]
    return word


@pytest.mark.parametrize("n_words", [0, 12, 2_000])
def test_merge_rules_apply_leftmost_lowest_rank_merge_first(n_words):
    rng = np.random.default_rng(n_words)
    lengths = rng.integers(1, 40, n_words)
    symbols = rng.integers(0, 3, lengths.sum())
    offsets = np.cumsum(lengths)
    for word, merged in zip(
        np.split(symbols, offsets),
        np.split(MergeRules(MERGE_RULES).apply(symbols, lengths), offsets),
    ):
        assert merged[merged != GAP].tolist() == reference_bpe_merge(word.tolist())


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_codec_matches_reference_tokenizer_on_arbitrary_text(name, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 2_000)
    codec = bpe.Codec(Path(get_tokenizer_path(name)).read_text())
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    fragments = st.text(max_size=6) | st.sampled_from(
        [" ", "\n", "'s", "<|endoftext|>", "<|", "\u0301", "Σ", "the"]
    )

    @settings(max_examples=400, deadline=None)
    @given(st.lists(fragments, max_size=12).map("".join))
    def assert_matches_reference(text):
        ids = codec.encode(pa.array([text.encode()]))
        assert ids[0].as_py() == reference.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids)[0].as_py() == reference.decode(
            ids[0].as_py(), skip_special_tokens=False
        )

    assert_matches_reference()


@pytest.mark.parametrize("first_step", ["NFC", "NFD", "NFKC"])
def test_codec_matches_reference_tokenizer_on_latin_characters(first_step):
    config = json.loads(Path(get_tokenizer_path(WORD_TOKENIZER)).read_text())
    config["normalizer"]["normalizers"][0] = {"type": first_step}
    codec = bpe.Codec(json.dumps(config))
    reference = Tokenizer.from_str(json.dumps(config))
    texts = [
        f"{char} E{char}b {char * 2}7 '{char} .{char}'S"
        for char in map(chr, range(0x400))
    ]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        codec.encode(pa.array([text.encode() for text in texts])).to_pylist()
        == expected
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_round_trip_handles_edge_cases_and_very_long_words(documents, name):
    texts = [*EDGE_CASE_TEXTS, "a" * 50_001, generate_text(1, 10_000).replace(" ", "")]
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    for doc_id, row in collect_by_id(
        bpe.round_trip(documents(texts), get_tokenizer_path(name))
    ).items():
        assert (
            row.ids
            == reference.encode(texts[doc_id] or "", add_special_tokens=False).ids
        )
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)


def test_byte_level_round_trip_is_lossless(documents):
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    decoded = collect_by_id(
        bpe.decode(
            bpe.encode(documents(EDGE_CASE_TEXTS), tokenizer_path), tokenizer_path
        )
    )
    assert [decoded[doc_id].decoded for doc_id in range(len(EDGE_CASE_TEXTS))] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_decode_skips_null_and_unknown_ids_and_replaces_invalid_utf8(frame):
    encoded_df = frame(
        [(1, None), (2, [64, None, -5, 99_999, 65]), (3, [127])],
        "doc_id long, ids array<long>",
    )
    decoded_df = bpe.decode(encoded_df, get_tokenizer_path(BYTE_TOKENIZER))
    assert dict(decoded_df.collect()) == {
        1: "",
        2: "ab",
        3: "\N{REPLACEMENT CHARACTER}",
    }


def test_rejects_unsupported_tokenizer_config(documents, tmp_path):
    config = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(documents([]), str(tmp_path / "dropout.json"))


def test_token_digests_match_reference_on_sample_corpus(spark, small_tables):
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    rows = collect_by_id(token_digests(spark, small_tables))
    for doc_id, text in read_texts(small_tables).items():
        ids = reference.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        assert rows[doc_id] == (
            doc_id,
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in digest_inputs),
        )
