"""Split texts into the passages that substring deduplication compares: paragraphs and sliding windows.

A paragraph has at least `min_words` words. In order of precedence, it is a single line, a block of shorter lines
ending at a blank or long line (as in hard-wrapped text), or a contiguous run of the remaining lines.

Copied text is often embedded within a line, so every sliding window of `min_words` words is also compared.
There are too many windows to shuffle, so each is represented by its anchor: its n-gram of `anchor_words` words
with the minimum hash. Identical windows have identical anchors, and about ten adjacent windows share one
(winnowing; Schleimer, Wilkerson and Aiken, 2003).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from tierlake.llm.batches import concat_ranges
from tierlake.llm.minhash import LshConfig, hash_shingles


@dataclass(frozen=True)
class PassageRules:
    """Matching settings. `min_words` is the minimum duplicate length; `anchor_words` affects only performance."""

    min_words: int = 50
    anchor_words: int = 30
    banding: LshConfig = LshConfig()

    def __post_init__(self):
        if not all(
            0 < n <= self.min_words
            for n in (self.anchor_words, self.banding.shingle_words)
        ):
            raise ValueError(
                "anchors and shingles must hold from one to min_words words"
            )


class Passages:
    """Passages in a batch of UTF-8 texts. Word indices are global to the batch; only A-Z are lowercased.

    Attributes:
        first_words: the index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: Sequence[bytes], rules: PassageRules = PassageRules()):
        self._rules = rules
        self._joined = b"\n".join(texts)
        self._bytes = np.frombuffer(self._joined, np.uint8)
        in_word = (self._bytes != 0x20) & ((self._bytes < 0x09) | (self._bytes > 0x0D))
        self._starts, self._ends = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T.copy()
        )
        self._text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.first_words = np.searchsorted(self._starts, self._text_starts)

    def paragraphs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each paragraph's start word index, exclusive end word index and LSH band keys."""
        breaks = np.searchsorted(self._starts, np.flatnonzero(self._bytes == 0x0A))
        lsh_config = self._rules.banding
        bounds = self.first_words
        blank_lines = breaks[1:][np.diff(breaks) == 0]
        # Each pass preserves the paragraphs already found and merges more of the remaining lines.
        for split_points in (breaks, blank_lines, self.first_words):
            edges = np.union1d(bounds, split_points)
            is_long = np.diff(edges) >= self._rules.min_words
            starts = edges[:-1][is_long]
            ends = edges[1:][is_long]
            bounds = np.concatenate([self.first_words, starts, ends])
        return (
            starts,
            ends,
            lsh_config.keys(
                hash_shingles(self._hashes, lsh_config.shingle_words), starts, ends
            ),
        )

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's start word index, its anchor's start word index and the anchor hash."""
        width = self._rules.min_words
        hashes = self.hashes(self._rules.anchor_words)
        starts = concat_ranges(
            self.first_words[:-1], np.maximum(np.diff(self.first_words) - width + 1, 0)
        )
        anchors = _sliding_argmin(hashes, width - self._rules.anchor_words + 1)[starts]
        return starts, anchors, hashes[anchors]

    def hashes(self, width: int) -> np.ndarray:
        """Return the hash of the `width`-word shingle starting at each word."""
        return hash_shingles(self._hashes, width).view(np.int64)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_words, word_indices, side="right") - 1

    def spelling(self, start: int, end: int) -> bytes:
        return b" ".join(
            self._joined[self._starts[start] : self._ends[end - 1]].lower().split()
        )

    def byte_span(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        """Convert a word range within one text to start and end byte offsets in that text."""
        first_word = self.first_words[text_index]
        text_offset = self._text_starts[text_index]
        return (
            self._starts[first_word + start] - text_offset,
            self._ends[first_word + end - 1] - text_offset,
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self._joined.lower().split()),
            np.uint64,
            len(self._starts),
        )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of size `width`, by merging progressively wider windows."""
    indices, current_width = np.arange(len(values)), 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        indices = np.where(
            values[:-shift] <= values[shift:], indices[:-shift], indices[shift:]
        )
        values = np.minimum(values[:-shift], values[shift:])
        current_width += shift
    return indices
