"""Apply byte-pair merges using a segment tree over the ranks of adjacent pairs.

Leaf i holds `rank * width + i` for the pair starting at symbol i, and each internal node holds the minimum
of its children. The root is therefore the leftmost pair with the lowest rank. A merge updates three leaves
in O(log(width)) each, which avoids quadratic rescans even for a word of a million symbols.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tierlake.llm.batches import concat_ranges

GAP = -1
# Below this many words of the same width, vectorisation overhead outweighs the speedup.
_MIN_VECTORISED_WORDS = 24


def _pack_pair(left, right):
    return (left << 32) | right


class MergeRules:
    """BPE merge rules, given as (left, right, merged) token ids in rank order."""

    def __init__(self, rules: Sequence[Sequence[int]]):
        left, right, self._merged = np.array(rules, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(_pack_pair(left, right))
        self._rank_of = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
        self._no_rank = len(self._pairs)
        if len(self._rank_of) < self._no_rank:
            raise ValueError("a pair of tokens has two merge rules")

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply the merge rules within each of the words concatenated in `symbols`.

        A merged token replaces its first symbol, and its remaining positions are set to `GAP`.
        """
        result = symbols.copy()
        starts = np.cumsum(lengths) - lengths
        # Pad to the next power of two above the length, so every word ends in a `GAP`, which never merges.
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths[lengths > 1]).tolist():
            selected = widths == width
            positions = concat_ranges(starts[selected], lengths[selected])
            mask = np.arange(width) < lengths[selected, None]
            words = np.full(mask.shape, GAP)
            words[mask] = symbols[positions]
            if len(words) >= _MIN_VECTORISED_WORDS:
                result[positions] = self._merge_in_step(words)[mask]
            else:
                result[positions] = np.array(
                    [self._merge_one(word) for word in words.tolist()]
                )[mask]
        return result

    def _merge_one(self, word: list[int]) -> list[int]:
        width = len(word)
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def compute_leaf(pos: int) -> int:
            return (
                self._rank_of.get(
                    _pack_pair(word[pos], word[next_pos[pos]]), self._no_rank
                )
                * width
                + pos
            )

        tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < self._no_rank * width:
            rank, pos = divmod(tree[1], width)
            right_pos = next_pos[pos]
            word[pos], word[right_pos] = int(self._merged[rank]), GAP
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (prev_pos[pos], pos, right_pos):
                node = width + changed_pos
                min_value = compute_leaf(changed_pos)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return word

    def _merge_in_step(self, words: np.ndarray) -> np.ndarray:
        """Apply a vectorised `_merge_one` to all rows, with one tree per row and one merge per tree per iteration."""
        n_words, width = words.shape
        positions = np.arange(width)
        rows = np.arange(n_words)
        next_pos, prev_pos = (
            np.tile(np.roll(positions, shift), (n_words, 1)) for shift in (-1, 1)
        )
        levels = [
            self._ranks(words.ravel(), np.roll(words, -1, axis=1).ravel()).reshape(
                words.shape
            )
            * width
            + positions
        ]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        trees = np.hstack([levels[0], *levels]).ravel()

        while (rows := rows[trees[2 * width * rows + 1] < self._no_rank * width]).size:
            tree_offset = 2 * width * rows
            rank, pos = np.divmod(trees[tree_offset + 1], width)
            right_pos = next_pos[rows, pos]
            before = prev_pos[rows, pos]
            after = next_pos[rows, right_pos]
            merged = self._merged[rank]
            words[rows, pos], words[rows, right_pos] = merged, GAP
            next_pos[rows, pos], prev_pos[rows, after] = after, pos
            new_ranks = (
                self._ranks(words[rows, before], merged),
                self._ranks(merged, words[rows, after]),
                self._no_rank,
            )
            for changed_pos, new_rank in zip((before, pos, right_pos), new_ranks):
                node = width + changed_pos
                min_value = new_rank * width + changed_pos
                for _ in levels[1:]:
                    trees[tree_offset + node] = min_value
                    node, min_value = node >> 1, np.minimum(
                        min_value, trees[tree_offset + (node ^ 1)]
                    )
                trees[tree_offset + 1] = min_value
        return words

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(_pack_pair(left, right))
        return np.where(ranks < 0, self._no_rank, ranks)
