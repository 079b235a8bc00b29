"""Task-level random forest routines: build per-node histograms, find the best splits and accumulate votes.

A cell aggregates the rows that have the same class and the same bin for every feature. Nodes are indexed from 0
on each level, and the children of a level's n-th split are 2n and 2n + 1. Cells that have reached a leaf are
assigned to a sentinel node after the last one.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

_BOOTSTRAP, _FEATURES = range(2)


class ForestSpec(NamedTuple):
    """Parameters shared by all trees. `n_tried` is the number of candidate features per node."""

    n_classes: int
    n_features: int
    n_tried: int
    n_bins: int
    bootstrap: bool
    seed: int


class Block(NamedTuple):
    """A batch of cells, with their sample `weights` and current `nodes` for a subset of the trees."""

    bins: np.ndarray
    labels: np.ndarray
    weights: dict[int, np.ndarray]
    nodes: dict[int, np.ndarray]


class Level(NamedTuple):
    """One tree level, indexed by node. If `gain` is positive, bins of `feature` up to and including `cut` go left."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    counts: np.ndarray
    left_counts: np.ndarray


class Tree(NamedTuple):
    """A fitted tree, indexed by node. The right child is at `left` + 1, and a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    shares: np.ndarray


def init_block(
    shape: ForestSpec,
    block_no: int,
    trees: range,
    bins: np.ndarray,
    labels: np.ndarray,
    n_rows: np.ndarray,
) -> Block:
    """Create a block with per-tree weights. Bootstrap weights are Poisson(1) per row, so Poisson(n) for n rows."""
    weights = {
        tree: _downcast(
            _make_rng(shape, _BOOTSTRAP, tree, block_no).poisson(n_rows)
            if shape.bootstrap
            else n_rows
        )
        for tree in trees
    }
    return Block(
        bins, labels, weights, dict.fromkeys(trees, np.zeros(len(labels), np.uint8))
    )


def count(
    shape: ForestSpec, depth: int, widths: Mapping[int, int], block: Block
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each active tree's histogram of sampled rows, indexed by candidate feature, node, class and bin."""
    offsets = np.arange(len(block.labels)) * shape.n_features
    for tree in block.nodes.keys() & widths.keys():
        width = widths[tree]
        nodes = block.nodes[tree].astype(np.intp)
        weights = block.weights[tree].astype(float)
        hist_offsets = (nodes * shape.n_classes + block.labels) * shape.n_bins
        counts = np.empty((shape.n_tried, width + 1, shape.n_classes, shape.n_bins))
        for hist, features in zip(counts, _sample_features(shape, tree, depth, width)):
            bins = block.bins.take(offsets + features.take(nodes, mode="clip"))
            hist[:] = np.bincount(hist_offsets + bins, weights, hist.size).reshape(
                hist.shape
            )
        yield tree, _downcast(counts[:, :width])


def add(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.add(some, others, dtype=np.uint64)


def choose_splits(
    shape: ForestSpec, depth: int, counted: tuple[int, np.ndarray]
) -> tuple[int, Level]:
    """Find the split with the largest Gini impurity decrease for each node. Ties go to the first candidate."""
    tree, counts = counted
    left = counts.cumsum(axis=-1, dtype=float)
    total = left[:1, :, :, -1:]
    right = total - left
    gains = (
        _weighted_purity(left) + _weighted_purity(right) - _weighted_purity(total)
    ) / np.maximum(total.sum(axis=2), 1)
    gains = gains.transpose(1, 0, 2).reshape(counts.shape[1], -1)
    nodes = np.arange(len(gains))
    candidate_idx, cut = np.divmod(gains.argmax(axis=1), shape.n_bins)
    feature = _sample_features(shape, tree, depth, len(nodes))[candidate_idx, nodes]
    return tree, Level(
        feature,
        cut,
        gains.max(axis=1),
        total[0, :, :, 0],
        left[candidate_idx, nodes, :, cut],
    )


def apply_splits(
    shape: ForestSpec, splits: Mapping[int, tuple[np.ndarray, ...]], block: Block
) -> Block:
    """Route the cells to their child nodes. `splits` holds each node's split flag, feature and cut, by tree."""
    offsets = np.arange(len(block.labels)) * shape.n_features
    next_nodes = {}
    for tree in block.nodes.keys() & splits.keys():
        is_split, feature, cut = (np.pad(values, (0, 1)) for values in splits[tree])
        left_child = _downcast(
            2 * np.where(is_split, is_split.cumsum() - 1, is_split.sum())
        )
        cut = np.where(is_split, cut, shape.n_bins - 1).astype(np.uint8)
        nodes = block.nodes[tree].astype(np.intp)
        next_nodes[tree] = left_child.take(nodes) + (
            block.bins.take(offsets + feature.take(nodes)) > cut.take(nodes)
        )
    return block._replace(nodes=next_nodes)


def node_records(
    edges: Sequence[np.ndarray], levels: Sequence[Level]
) -> Iterator[tuple]:
    """Yield a tree's nodes breadth-first. A subtree whose leaves all predict the same class is pruned to a leaf."""
    left_children = [(2 * (level.gain > 0).cumsum() - 2).tolist() for level in levels]
    nodes_by_level = [
        list(zip(*(values.tolist() for values in level))) for level in levels
    ]

    def build_subtree(depth: int, node: int, counts: list[float]) -> tuple:
        prediction = counts.index(max(counts))
        if depth < len(levels):
            feature, cut, gain, _, left_counts = nodes_by_level[depth][node]
            if gain > 0:
                child_counts = left_counts, [
                    n - n_left for n, n_left in zip(counts, left_counts)
                ]
                children = [
                    build_subtree(depth + 1, *child)
                    for child in enumerate(child_counts, left_children[depth][node])
                ]
                if any(
                    split or child_prediction != prediction
                    for child_prediction, _, split in children
                ):
                    return (
                        prediction,
                        counts,
                        (gain, feature, float(edges[feature][cut]), children),
                    )
        return prediction, counts, None

    queue = [build_subtree(0, 0, levels[0].counts[0].tolist())]
    for node_id, (prediction, counts, split) in enumerate(queue):
        n_rows = sum(counts)
        impurity = 1 - sum(n * n for n in counts) / n_rows**2 if n_rows else 0.0
        record = node_id, float(prediction), impurity, counts, int(n_rows)
        if split:
            gain, feature, threshold, children = split
            yield *record, gain, len(queue), len(queue) + 1, (feature, [threshold], -1)
            queue.extend(children)
        else:
            yield *record, -1.0, -1, -1, (-1, [], -1)


def build_tree(edges: Sequence[np.ndarray], levels: Sequence[Level]) -> Tree:
    nodes = []
    for (
        node_id,
        _,
        _,
        counts,
        n_rows,
        _,
        left,
        _,
        (feature, threshold, _),
    ) in node_records(edges, levels):
        split = (feature, threshold[0], left) if threshold else (0, np.inf, node_id)
        nodes.append((*split, [n / max(n_rows, 1) for n in counts]))
    return Tree(*map(np.array, zip(*nodes)))


def tree_from_nodes(
    feature: np.ndarray,
    threshold: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    counts: np.ndarray,
) -> Tree:
    """Rebuild a tree from saved nodes: the root first, the rest in any order. Leaves have negative child indices."""
    is_split = left >= 0
    new_ids = np.zeros(len(left), np.intp)
    new_ids[left[is_split]] = 1 + 2 * np.arange(is_split.sum())
    new_ids[right[is_split]] = new_ids[left[is_split]] + 1
    totals = counts.sum(axis=1, keepdims=True)
    node_arrays = (
        np.where(is_split, feature, 0).astype(np.intp),
        np.where(is_split, threshold, np.inf),
        np.where(is_split, new_ids[left], new_ids),
        counts / np.where(totals == 0, 1, totals),
    )
    return Tree(*(values[new_ids.argsort()] for values in node_arrays))


def accumulate_votes(
    trees: Sequence[Tree], depth: int, features: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the running sum of each row's class probabilities after each tree."""
    offsets = np.arange(len(features)) * features.shape[1]
    votes = 0.0
    for tree in trees:
        nodes = np.zeros(len(features), np.intp)
        for _ in range(depth):
            goes_right = features.take(
                offsets + tree.feature.take(nodes)
            ) > tree.threshold.take(nodes)
            nodes = tree.left.take(nodes) + goes_right
        votes = votes + tree.shares.take(nodes, axis=0)
        yield votes


def _weighted_purity(counts: np.ndarray) -> np.ndarray:
    """Return the row count multiplied by (1 - Gini impurity)."""
    return np.square(counts).sum(axis=2) / np.maximum(counts.sum(axis=2), 1)


def _sample_features(
    shape: ForestSpec, tree: int, depth: int, width: int
) -> np.ndarray:
    """Sample candidate features, one column per node. Seeded so that every task gets the same sample."""
    sort_keys = _make_rng(shape, _FEATURES, tree, depth).random(
        (shape.n_features, width)
    )
    return np.sort(sort_keys.argsort(axis=0)[: shape.n_tried], axis=0)


def _make_rng(shape: ForestSpec, *seed_parts: int) -> np.random.Generator:
    return np.random.default_rng([*seed_parts, shape.seed % 2**64])


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integer values to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max())))
