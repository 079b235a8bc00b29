"""Vectorised BK-trees (Burkhard and Keller, 1973) over 64-bit values, stored as a forest in flat arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tierlake.llm.batches import concat_ranges

_N_DISTANCES = 65
_MAX_FRONTIER = 1 << 16


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class Forest(NamedTuple):
    """A forest with one BK-tree per distinct key. All arrays hold 64-bit integers.

    Attributes:
        keys: the tree key of each node, sorted ascending. A tree's first node is its root.
        values: the value of each node.
        edges: edges encoded as `65 * parent + distance(parent, child)`, sorted ascending.
        children: the child node index of each edge.
    """

    keys: np.ndarray
    values: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, keys: np.ndarray, values: np.ndarray) -> "Forest":
        """Build the trees level by level. The first value mapped to an unused edge becomes its child node."""
        order = np.lexsort((values, keys))
        keys, values = keys[order], values[order]
        pending = np.arange(len(keys))
        parents = np.searchsorted(keys, keys)
        incoming_edges = np.full(len(keys), -1)
        while (is_pending := pending != parents).any():
            pending = pending[is_pending]
            parents = parents[is_pending]
            candidate_edges = _N_DISTANCES * parents + hamming_distance(
                values[pending], values[parents]
            )
            edges, first_indices, inverse = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            incoming_edges[pending[first_indices]] = edges
            parents = pending[first_indices][inverse]
        children = np.argsort(incoming_edges)[np.count_nonzero(incoming_edges < 0) :]
        return cls(keys, values, incoming_edges[children], children)

    def search(
        self, keys: np.ndarray, values: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each key's tree for matches within `radius`, yielding indices into `values` and node indices.

        At a node with distance d, the triangle inequality prunes all edges outside [d - radius, d + radius].
        """
        probes = np.flatnonzero(np.isin(keys, self.keys))
        frontiers = [(probes, np.searchsorted(self.keys, keys[probes]))]
        while frontiers:
            probes, nodes = frontiers.pop()
            distances = hamming_distance(values[probes], self.values[nodes])
            yield probes[distances <= radius], nodes[distances <= radius]
            first = np.searchsorted(
                self.edges, _N_DISTANCES * nodes + np.maximum(distances - radius, 0)
            )
            end = np.searchsorted(
                self.edges,
                _N_DISTANCES * nodes + np.minimum(distances + radius + 1, _N_DISTANCES),
            )
            probes = np.repeat(probes, end - first)
            nodes = self.children[concat_ranges(first, end - first)]
            for start in range(0, len(nodes), _MAX_FRONTIER):
                frontiers.append(
                    (
                        probes[start : start + _MAX_FRONTIER],
                        nodes[start : start + _MAX_FRONTIER],
                    )
                )
