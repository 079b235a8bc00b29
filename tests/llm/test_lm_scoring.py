import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    lower_ascii,
    generate_text,
    split_words,
    read_texts,
)
from tierlake.llm import lm_scoring
from tierlake.llm.lm_scoring import LanguageModel
from tierlake.llm.log_bilinear import LogBilinear, NetworkConfig, build_context_windows
from tierlake.llm.queries import language_model_scores


def tokenize(text: str | None) -> list:
    return [*split_words(lower_ascii(text)), None]


def assert_unigram_scores(
    row, text: str | None, counts: Counter, total_tokens: int
) -> None:
    tokens = tokenize(text)
    assert (row.n_tokens, row.n_known) == (
        len(tokens),
        sum(counts[token] > 0 for token in tokens),
    )
    expected = sum(
        math.log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
        for token in tokens
    )
    assert row.base_score == pytest.approx(expected, rel=1e-10, abs=1e-10)


def test_context_windows_do_not_cross_document_boundaries():
    examples = build_context_windows(
        np.array([5, 6, 0, 0, 7, 0]), np.array([3, 1, 2]), 2
    )
    assert examples.tolist() == [
        [0, 0, 5],
        [0, 5, 6],
        [5, 6, 0],
        [0, 0, 0],
        [0, 0, 7],
        [0, 7, 0],
    ]


def test_nce_training_improves_likelihood_and_keeps_probabilities_normalized():
    tokens = np.arange(60_000) * 7 % 100
    model = LogBilinear(NetworkConfig(), np.bincount(tokens))
    examples = build_context_windows(tokens, np.array([len(tokens)]), 3)
    assert model.log10_probabilities(examples).mean() == pytest.approx(-2, abs=0.1)
    model.learn(examples, np.random.default_rng(0))
    assert model.log10_probabilities(examples).mean() > -0.2
    for context in ([0, 0, 0], [7, 14, 21], [99, 3, 50]):
        continuations = np.array([[*context, token] for token in range(100)])
        assert (10 ** model.log10_probabilities(continuations)).sum() == pytest.approx(
            1, abs=1e-4
        )


def test_training_does_not_diverge_on_repeated_rare_token():
    tokens = np.arange(60_000) * 7 % 100
    model = LogBilinear(
        NetworkConfig(), np.append(np.bincount(tokens), np.ones(2_000, int))
    )
    examples = build_context_windows(tokens, np.array([len(tokens)]), 3)
    rng = np.random.default_rng(0)
    for batch in (np.full((100_000, 4), 2_000), examples):
        model.learn(batch, rng)
    assert (
        np.abs(model.weights).max() < 20
        and model.log10_probabilities(examples).mean() > -0.2
    )


@pytest.mark.parametrize("head_size", [3, 1_000])
def test_counts_are_exact_for_head_and_tail_tokens(documents, head_size):
    train_texts = [*EDGE_CASE_TEXTS, " a b a ", "x" * 70 + " a", generate_text(1, 50)]
    eval_texts = ["A B unseen", "x" * 70, generate_text(1, 90)]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    model = LanguageModel.train(
        documents(train_texts), n_modelled=2, head_size=head_size, n_steps=1
    )
    for doc_id, row in collect_by_id(
        model.score(documents(train_texts + eval_texts))
    ).items():
        assert_unigram_scores(
            row, (train_texts + eval_texts)[doc_id], counts, counts.total()
        )
        assert -math.inf < row.score < 0


def test_first_token_probabilities_sum_to_one(documents):
    words = generate_text(1, 30).split()
    train_texts = [" ".join(words[: 1 + n % 30]) for n in range(90)]
    model = LanguageModel.train(
        documents(train_texts), n_modelled=8, head_size=16, n_steps=1
    )
    scores = collect_by_id(model.score(documents(["", *words, "unseen"])))

    # A one-word text's score includes the end-of-sequence log probability, so subtract it.
    network = LogBilinear(
        model.network, model.vocabulary.modelled_counts, model.weights
    )
    eos_log_probs = network.log10_probabilities(
        np.array([[0, 0, 2 + n if n < 8 else 1, 0] for n in range(31)])
    )
    assert sum(
        10 ** (scores[n].score - eos_log_prob)
        for n, eos_log_prob in enumerate([0, *eos_log_probs])
    ) == pytest.approx(1, abs=1e-4)


def test_unseen_text_scores_higher_in_learned_order_than_shuffled(
    documents, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_AVERAGED_AT_ONCE", 3)
    words = generate_text(1, 60).split()
    rng = random.Random(0)

    def generate_random_walk() -> list[str]:
        return [
            words[position % 60] for position in np.cumsum(rng.choices([1, 7], k=300))
        ]

    model = LanguageModel.train(
        documents(" ".join(generate_random_walk()) for _ in range(1_200)), n_steps=2
    )
    ordered_words = generate_random_walk()
    scores = collect_by_id(
        model.score(
            documents(
                [" ".join(ordered_words), " ".join(rng.sample(ordered_words, 300))]
            )
        )
    )
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert (
        scores[0].score > 0.5 * scores[0].base_score
        and scores[1].score < scores[1].base_score
    )


def test_model_trained_on_empty_corpus_returns_finite_score(documents):
    row = (
        LanguageModel.train(documents([]), n_steps=1).score(documents(["a b"])).first()
    )
    assert row[1:4] == (3, 0, 0.0) and -math.inf < row.score < 0


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_tables):
    texts = read_texts(medium_tables)
    rows = collect_by_id(language_model_scores(spark, medium_tables))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    total_tokens = counts.total()
    for doc_id, text in texts.items():
        assert (rows[doc_id].held_out, rows[doc_id].train_tokens) == (
            doc_id in held_out_ids,
            total_tokens,
        )
        assert_unigram_scores(rows[doc_id], text, counts, total_tokens)
    assert (
        sum(rows[doc_id].score - rows[doc_id].base_score for doc_id in held_out_ids) > 0
    )
