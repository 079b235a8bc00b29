import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import reference_connected_components
from tierlake.llm.components import UnionFind, connected_components


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1),
        max_size=3,
    )
)
def test_union_find_matches_reference_components(edge_batches):
    union_find = UnionFind(30)
    for edges in edge_batches:
        union_find.link(*np.array(edges).T)
    assert dict(enumerate(union_find.leaders)) == reference_connected_components(
        range(30), sum(edge_batches, [])
    )


def test_connected_components_on_chain_star_and_random_edges(frame):
    rng = random.Random(0)
    nodes = rng.sample(range(-500, 500), 1_000)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *((nodes[200], node) for node in nodes[200:600]),
    ]
    edges += [tuple(rng.choices(nodes[600:], k=2)) for _ in range(200)]
    roots = connected_components(frame(edges, "a long, b long")).collect()
    assert sorted(roots) == sorted(
        pair
        for pair in reference_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )
