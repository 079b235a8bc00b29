"""A log-bilinear language model trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context token embeddings are multiplied by position-specific matrices and summed into a predicted vector.
Its dot product with a token's output embedding is added to that token's unigram log-probability. Tokens are
grouped into frequency classes, and the model predicts the class, then the token within it (Baltescu and
Blunsom, 2015), so exact normalisation costs about twice the square root of the vocabulary size.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tierlake.llm.batches import concat_ranges

END_TOKEN = 0
_NOISE_TABLE_SIZE = 1 << 20
_SCORING_BATCH_SIZE = 2_048
_SHUFFLE_BUFFER_SIZE = 1 << 18
# These damp updates for embeddings that are rare in a batch, for the position matrices and for large-norm vectors.
_EXTRA_HITS = 4
_POSITION_RATE = 0.1
_MAX_SQUARED_LENGTH = 4


@dataclass(frozen=True)
class NetworkConfig:
    """Model and training hyperparameters. `noise_samples` are drawn for both the class and the token."""

    context: int = 3
    width: int = 16
    noise_samples: int = 2
    batch_size: int = 512
    learning_rate: float = 1.0

    def __post_init__(self):
        if self.width % 2:
            raise ValueError("width must be even")


def build_context_windows(
    tokens: np.ndarray, lengths: np.ndarray, context_size: int
) -> np.ndarray:
    """Return one row per token: the previous `context_size` tokens followed by the token itself.

    `tokens` holds concatenated documents. Each document is left-padded with `END_TOKEN`.
    """
    positions = concat_ranges(np.cumsum(lengths + context_size) - lengths, lengths)
    padded = np.full(len(tokens) + context_size * len(lengths), END_TOKEN)
    padded[positions] = tokens
    return np.lib.stride_tricks.sliding_window_view(padded, context_size + 1)[
        positions - context_size
    ]


class LogBilinear:
    """Log-bilinear model over tokens with the given unigram `counts`. `weights` holds all trainable parameters."""

    def __init__(
        self,
        network: NetworkConfig,
        counts: np.ndarray,
        weights: np.ndarray | None = None,
    ):
        self._network, n_tokens = network, len(counts)
        slots = np.maximum(
            np.rint(counts * (_NOISE_TABLE_SIZE / max(counts.sum(), 1))), 1
        ).astype(np.int64)
        self._noise = np.repeat(
            np.arange(n_tokens, dtype=np.min_scalar_type(n_tokens)), slots
        )

        cumulative_mass = np.cumsum(np.sqrt(slots))
        bins = np.ceil(cumulative_mass / cumulative_mass[-1] * math.isqrt(n_tokens))
        _, class_starts, self._class_of = np.unique(
            bins, return_index=True, return_inverse=True
        )
        self._members = [
            slice(*bounds) for bounds in pairwise([*class_starts.tolist(), n_tokens])
        ]
        self._class_slots = np.add.reduceat(slots, class_starts)
        self._first_slot = np.cumsum(self._class_slots) - self._class_slots
        # The output matrix holds the token rows followed by the class rows.
        self._classes = slice(n_tokens, n_tokens + len(class_starts))
        self._log_priors = np.log(
            np.concatenate([slots, self._class_slots]), dtype=np.float32
        )

        if weights is None:
            embeddings = np.random.default_rng(0).normal(
                0, 0.1, (n_tokens + self._classes.stop, network.width)
            )
            weights = np.vstack(
                [embeddings, *[np.eye(network.width)] * network.context]
            )
        self.weights = weights.astype(np.float32)
        self._inputs, self._outputs, self._positions = np.split(
            self.weights, [n_tokens, n_tokens + self._classes.stop]
        )

    def learn(self, examples: np.ndarray, rng: np.random.Generator) -> None:
        """Run one shuffled pass of mini-batch SGD to discriminate observed tokens from unigram noise."""
        batch_size = self._network.batch_size
        for buffer_start in range(0, len(examples), _SHUFFLE_BUFFER_SIZE):
            buffer = examples[buffer_start : buffer_start + _SHUFFLE_BUFFER_SIZE]
            buffer = buffer.take(rng.permutation(len(buffer)), axis=0)
            candidates = self._with_noise(buffer[:, -1], rng)
            for start in range(0, len(buffer), batch_size):
                self._step(
                    buffer[start : start + batch_size, :-1],
                    candidates[start : start + batch_size],
                )

    def log10_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the normalised log10 probability of each example's last token given its context."""
        classes = self._class_of[examples[:, -1]]
        class_order = np.argsort(classes.astype(np.uint16), kind="stable")
        bounds = np.searchsorted(
            classes[class_order], np.arange(len(self._members) + 1)
        ).tolist()
        log_probs = np.empty(len(examples))
        for class_id, (members, (class_start, class_end)) in enumerate(
            zip(self._members, pairwise(bounds))
        ):
            for start in range(class_start, class_end, _SCORING_BATCH_SIZE):
                indices = class_order[
                    start : min(start + _SCORING_BATCH_SIZE, class_end)
                ]
                batch = examples.take(indices, axis=0)
                _, predicted = self._predict(batch[:, :-1])
                class_log_prob = self._log_softmax(predicted, self._classes, class_id)
                log_probs[indices] = class_log_prob + self._log_softmax(
                    predicted, members, batch[:, -1] - members.start
                )
        return log_probs / math.log(10)

    def _step(self, contexts: np.ndarray, candidates: np.ndarray) -> None:
        inputs, predicted = self._predict(contexts)
        embeddings = self._outputs.take(candidates, axis=0)
        # The noise distribution equals the prior, so the prior cancels out of the NCE log-odds.
        log_odds = np.einsum("ncw,nw->nc", embeddings, predicted) - math.log(
            self._network.noise_samples
        )
        errors = -0.5 - 0.5 * np.tanh(0.5 * log_odds)
        errors[:, :2] += 1
        grad = _scale_down_vectors(np.matmul(errors[:, None, :], embeddings)[:, 0])
        grad[:, 0] = 0

        updates = np.einsum(
            "nc,nw->ncw",
            errors * self._rates(candidates),
            _scale_down_vectors(predicted),
        )
        _scatter_add(self._outputs, candidates, updates)
        updates = (grad @ self._positions.T).reshape(*contexts.shape, -1) * self._rates(
            contexts
        )[..., None]
        _scatter_add(self._inputs, contexts, updates)
        self._positions += (
            self._network.learning_rate * _POSITION_RATE / self._network.batch_size
        ) * (inputs.T @ grad)

    def _rates(self, rows: np.ndarray) -> np.ndarray:
        """Return per-row learning rates that roughly average, rather than sum, a frequent row's gradients."""
        occurrences = np.bincount(rows.ravel())[rows]
        return np.divide(
            self._network.learning_rate, occurrences + _EXTRA_HITS, dtype=np.float32
        )

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self._inputs.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = inputs @ self._positions
        # Fixing this component at 1 makes the first entry of every output embedding a bias term.
        predicted[:, 0] = 1
        return inputs, predicted

    def _log_softmax(
        self, predicted: np.ndarray, rows: slice, targets: np.ndarray | int
    ) -> np.ndarray:
        logits = self._outputs[rows] @ predicted.T
        logits += self._log_priors[rows, None]
        logits -= logits.max(axis=0)
        target_logits = logits[targets, np.arange(len(predicted))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def _with_noise(self, tokens: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return output row indices for each token, its class, noise tokens from that class, and noise classes."""
        classes = self._class_of[tokens]
        shape = (len(tokens), self._network.noise_samples)
        slots = self._first_slot[classes, None] + (
            rng.random(shape) * self._class_slots[classes, None]
        ).astype(int)
        noise_classes = self._class_of[
            self._noise[rng.integers(len(self._noise), size=shape)]
        ]
        class_offset = self._classes.start
        return np.column_stack(
            [
                tokens,
                class_offset + classes,
                self._noise[slots],
                class_offset + noise_classes,
            ]
        )


def _scale_down_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale down large vectors in proportion to their squared norm to prevent updates from overshooting."""
    return (
        vectors
        / np.maximum(np.einsum("nw,nw->n", vectors, vectors) / _MAX_SQUARED_LENGTH, 1)[
            :, None
        ]
    )


def _scatter_add(matrix: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Add `updates` in place to `rows`, which may repeat. The complex64 view adds two floats per operation."""
    packed = matrix.view(np.complex64)
    values = updates.view(np.complex64).reshape(rows.size, -1)
    row_offsets = rows.ravel() * packed.shape[1]
    for column in range(packed.shape[1]):
        np.add.at(packed.reshape(-1)[column:], row_offsets, values[:, column])
