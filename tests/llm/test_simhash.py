import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.compare import assert_rows, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    lower_ascii,
    generate_text,
    reference_connected_components,
    split_words,
    read_texts,
)
from tierlake.llm import bk_trees
from tierlake.llm.bk_trees import Forest, hamming_distance
from tierlake.llm.queries import near_duplicates
from tierlake.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    find_near_duplicates,
    build_fingerprint_edges,
    plan_probes,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_similar_fingerprints(n: int) -> list[int]:
    """Generate signed 64-bit fingerprints by flipping a few bits of previously generated ones."""
    rng = random.Random(n)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()


def is_within_distance(left: int, right: int, radius: int = 3) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= radius


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_search_returns_exactly_the_values_within_radius(radius, monkeypatch):
    monkeypatch.setattr(bk_trees, "_MAX_FRONTIER", 100)
    values = np.array(generate_similar_fingerprints(400))
    keys = np.arange(len(values)) % 3
    forest = Forest.grow(keys[keys < 2], values[keys < 2])
    assert (
        hamming_distance(
            forest.values[forest.edges // 65], forest.values[forest.children]
        )
        == forest.edges % 65
    ).all()

    hits = forest.search(keys, values, radius)
    actual = [
        pair for probes, nodes in hits for pair in zip(probes, forest.values[nodes])
    ]
    entries = list(enumerate(zip(keys.tolist(), values.tolist())))
    expected = [
        (n, b)
        for n, (j, a) in entries
        for _, (k, b) in entries
        if j == k < 2 and is_within_distance(a, b, radius)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(("n_prints", "n_masks"), [(0, 4), (10**9, 10), (10**11, 20)])
def test_any_three_bit_flips_leave_at_least_one_mask_unaffected(n_prints, n_masks):
    masks = block_masks(3, n_prints)
    assert len(masks) == n_masks
    for flipped_bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(flipped_bits) for mask in masks)


@pytest.mark.parametrize("max_broadcast_nodes", [0, 10_000])
def test_split_shards_preserve_components_with_and_without_broadcast(
    frame, configure, max_broadcast_nodes
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    fingerprints = generate_similar_fingerprints(900)
    edges_df = build_fingerprint_edges(
        frame([(value,) for value in fingerprints], "fingerprint long"),
        3,
        16,
        max_broadcast_nodes,
    )
    expected = reference_connected_components(
        fingerprints,
        (pair for pair in combinations(fingerprints, 2) if is_within_distance(*pair)),
    )
    assert reference_connected_components(fingerprints, edges_df.collect()) == expected
    assert ("BroadcastHashJoin" in get_executed_plan(edges_df)) == bool(
        max_broadcast_nodes
    )


@pytest.mark.parametrize("radius", [0, 1, 3])
def test_splitting_oversized_tree_into_cells_preserves_isolated_pairs(frame, radius):
    rng = random.Random(radius)
    shared_mask = block_masks(3, 0)[0]
    free_bits = [1 << bit for bit in range(64) if not shared_mask >> bit & 1]
    originals = [sum(rng.sample(free_bits, 24)) for _ in range(300)]
    variants = [
        value ^ sum(rng.sample(free_bits, rng.randint(1, 4))) for value in originals
    ]
    fingerprints = np.array(originals + variants, np.uint64).view(np.int64).tolist()
    edges_df = build_fingerprint_edges(
        frame([(value,) for value in fingerprints], "fingerprint long"),
        radius,
        shard_nodes=8,
    )
    expected = {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if is_within_distance(*pair, radius)
    }
    assert set(map(frozenset, edges_df.collect())) == expected


def test_cell_probes_only_cells_within_radius(frame):
    schema = "shard long, cell long, piece long, bits int, keys binary, values binary"
    shards_df = frame([(0, cell, 0, 10, b"", b"") for cell in range(1_024)], schema)
    n_neighbours = 10 + 45 + 120
    assert plan_probes(shards_df, 3).count() == 1_024 + 1_024 * n_neighbours // 2


def test_near_duplicates_report_matches_brute_force(
    spark, documents, small_tables, tmp_path
):
    original = generate_text(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *read_texts(small_tables).values(),
        generate_text(2, 70_000),
    ]
    texts += [replace_words(original, *range(0, n, 3)) for n in range(60)]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = [reference_simhash(text) for text in texts]
    ids = range(len(texts))
    components = reference_connected_components(
        ids,
        (
            (a, b)
            for a, b in combinations(ids, 2)
            if is_within_distance(fingerprints[a], fingerprints[b])
        ),
    )
    assert any(
        not is_within_distance(fingerprints[n], fingerprints[root])
        for n, root in components.items()
    )
    assert_rows(
        near_duplicates(spark, str(tmp_path)),
        [(n, f"{fingerprints[n]:016x}", components[n]) for n in ids],
    )


def test_deduplication_keeps_one_row_per_component(documents):
    docs_df = documents(
        ["a b c", "A  b c", "x y", "x y", None, " ", "z"], ids=[None, 7, 3, 3, 5, 4, 9]
    )
    assert_rows(
        find_near_duplicates(docs_df).select("component_id"),
        [(7,), (7,), (3,), (3,), (4,), (4,), (9,)],
    )
    assert_rows(
        drop_near_duplicates(docs_df).select("doc_id"), [(7,), (3,), (4,), (9,)]
    )
