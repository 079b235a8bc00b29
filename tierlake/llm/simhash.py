"""Near-duplicate detection using SimHash fingerprints indexed in sharded BK-trees.

Two fingerprints within Hamming distance r match in at least k of r + k bit blocks (Manku et al., 2007).
There is one tree per combination of k blocks and their values, so searching a few small trees finds
all of a fingerprint's neighbours. Trees are built on the executors, in shards of bounded size.

A very large near-duplicate cluster still produces oversized trees. These are partitioned into cells by
XOR-folding each fingerprint down to a few bits. Folding never increases Hamming distance, so a cell only
probes cells whose ids are within r bits of its own: about log2(cell count) ** r / r! of them.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.batches import map_chunks, select_utf8_texts
from tierlake.llm.bk_trees import Forest
from tierlake.llm.components import UnionFind, with_component_minimum
from tierlake.llm.lookups import filter_by_verdicts, skew_aware_join, broadcast_if_small
from tierlake.operators.joins import join_lookup
from tierlake.runtime.frames import materialise

SEED = 42
MEAN_TREE_SIZE = 256
MAX_BROADCAST_SHARDS = 100_000
_SHINGLE_BATCH_SIZE = 65_535
_PARTITION_KEYS = ["shard", "cell", "piece"]
_FOREST_COLUMNS = ", ".join(f"{name} binary" for name in Forest._fields)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, **sizes: int
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint`, `component_id` and `kept` for each input row.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the smallest id in
    the connected component, and that document is kept. Texts without words have fingerprint zero and are
    matched as usual. Duplicate rows get the same result. `component_id` is null only if every id in the
    component is null. `sizes` is forwarded to `build_fingerprint_edges`.
    """
    hashed = materialise(compute_fingerprints(docs, shingle_words))
    distinct = materialise(
        hashed.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        )
    )
    edges = build_fingerprint_edges(
        distinct.select("fingerprint"), max_distance, **sizes
    )
    clustered = with_component_minimum(
        distinct, edges, "fingerprint", "first", "smallest"
    )
    duplicates = materialise(clustered.filter("n > 1 or smallest is not null"))

    component = F.coalesce("smallest", "first", "doc_id")
    return skew_aware_join(hashed, duplicates, "fingerprint", "n").select(
        "doc_id",
        "fingerprint",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the smallest id in each component. `options` is forwarded to `find_near_duplicates`."""
    return filter_by_verdicts(docs, find_near_duplicates(docs, **options), once=True)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and the 64-bit SimHash `fingerprint` of the full text, stored as a signed long."""

    def hash_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in chunks:
            yield [
                chunk["doc_id"],
                [simhash(text, shingle_words) for text in chunk["text"].to_pylist()],
            ]

    return map_chunks(
        select_utf8_texts(docs), hash_chunks, "doc_id long, fingerprint long"
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bits set in over half of the XXH64 shingle hashes. A text shorter than a shingle counts as one."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(), signed=True
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shard_nodes: int = 32_768,
    max_broadcast_nodes: int = 500_000,
) -> DataFrame:
    """Return edges with the same connected components as all fingerprint pairs within `max_distance` bits.

    Each task emits a spanning forest of its matches instead of every matching pair.

    Args:
        fingerprints: a materialised DataFrame of distinct `fingerprint` values.
        shard_nodes: the approximate maximum number of nodes per shard. An oversized shard, e.g. from a large
            near-duplicate cluster, is split into cells, and an oversized cell is hash-partitioned into pieces.
        max_broadcast_nodes: all shards are broadcast up to this total node count (at most 32 bytes per node).
            Above it, each shard is shuffled to only the tasks that probe it.
    """
    n_fingerprints = fingerprints.count()
    masks = block_masks(max_distance, n_fingerprints)
    n_nodes = n_fingerprints * len(masks)
    shards = materialise(
        _build_shards(fingerprints, masks, 2 * n_nodes // shard_nodes + 1, shard_nodes)
    )

    probes = plan_probes(shards, max_distance)
    if n_nodes <= max_broadcast_nodes:
        probes = probes.repartition(*_PARTITION_KEYS)
        shards = F.broadcast(shards)
    probe_pairs = probes.join(shards, _PARTITION_KEYS)
    return map_chunks(
        probe_pairs,
        lambda chunks: _probe(chunks, max_distance),
        "left long, right long",
        "values",
    )


def plan_probes(shards: DataFrame, max_distance: int) -> DataFrame:
    """Pair each piece's nodes (`probe_keys`, `probe_values`) with the partition keys of every piece it probes.

    Each piece probes itself. For two pieces in nearby cells, the one with the higher (cell, piece) probes the other.
    """
    nearby_cells = F.array("cell")
    for _ in range(max_distance):
        nearby_cells = F.array_distinct(
            F.flatten(F.transform(nearby_cells, _hamming_neighbours))
        )
    probes = shards.select(
        "shard",
        F.explode(F.filter(nearby_cells, lambda cell: cell <= F.col("cell"))).alias(
            "cell"
        ),
        F.struct("cell", "piece").alias("visitor"),
        F.col("keys").alias("probe_keys"),
        F.col("values").alias("probe_values"),
    )
    probe_pairs = probes.join(shards.select(_PARTITION_KEYS), ["shard", "cell"])
    return probe_pairs.filter(F.struct("cell", "piece") <= F.col("visitor")).drop(
        "visitor"
    )


def block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` bits match under at least one.

    Larger inputs use more and wider masks to keep tree sizes near `MEAN_TREE_SIZE`.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    required_bits = math.log2(max(n_fingerprints / MEAN_TREE_SIZE, 1))
    n_matching = next(
        k for k in range(1, 64) if 64 * k / (k + max_distance) >= required_bits
    )
    n_blocks = n_matching + max_distance
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return [
        int.from_bytes(sum(subset).to_bytes(8), signed=True)
        for subset in combinations(blocks, n_matching)
    ]


def _build_shards(
    fingerprints: DataFrame, masks: list[int], n_shards: int, shard_nodes: int
) -> DataFrame:
    fingerprint = F.col("fingerprint")
    keys = F.array(
        *(F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks)
    )
    nodes = fingerprints.withColumn("key", F.explode(keys)).withColumn(
        "shard", F.pmod("key", F.lit(n_shards))
    )
    nodes = _with_split_count(nodes, ["shard"], shard_nodes).withColumn(
        "bits", F.ceil(F.log2("fullness")).cast("int")
    )
    nodes = nodes.drop("fullness").withColumn(
        "cell", _xor_fold(fingerprint, F.col("bits"))
    )

    def build_forest(group: pa.Table) -> pa.Table:
        forest = Forest.grow(group["key"].to_numpy(), group["fingerprint"].to_numpy())
        arrays = {name: [array.tobytes()] for name, array in forest._asdict().items()}
        return pa.table(
            {name: group[name][:1] for name in [*_PARTITION_KEYS, "bits"]} | arrays
        )

    return (
        _with_split_count(nodes, ["shard", "cell"], shard_nodes)
        .withColumn("piece", F.pmod(F.xxhash64(fingerprint), "fullness"))
        .groupBy(*_PARTITION_KEYS)
        .applyInArrow(
            build_forest,
            f"shard long, cell long, piece long, bits int, {_FOREST_COLUMNS}",
        )
    )


def _with_split_count(
    nodes: DataFrame, group_keys: list[str], capacity: int
) -> DataFrame:
    """Add `fullness`, the number of splits of `capacity` nodes needed to hold each node's group."""
    split_counts = nodes.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / capacity).alias("fullness")
    )
    oversized_groups = broadcast_if_small(
        materialise(split_counts.filter("fullness > 1")), MAX_BROADCAST_SHARDS
    )
    return join_lookup(nodes, oversized_groups, group_keys).fillna({"fullness": 1})


def _xor_fold(fingerprint: Column, n_bits: Column) -> Column:
    """XOR all `n_bits`-wide segments of the fingerprint. Flipping one input bit flips exactly one output bit."""
    shifts = F.sequence(F.lit(0), F.lit(63), n_bits)
    zero = F.lit(0).cast("long")
    folded = F.aggregate(
        shifts,
        zero,
        lambda acc, n: acc.bitwiseXOR(_shift_bits("rightunsigned", fingerprint, n)),
    )
    return F.when(
        n_bits > 0, F.pmod(folded, _shift_bits("left", zero + 1, n_bits))
    ).otherwise(zero)


def _hamming_neighbours(cell: Column) -> Column:
    """Return `cell` and every cell id at Hamming distance 1 from it. The `bits` column gives the id width."""
    shifts = F.sequence(F.lit(0), "bits")
    one = F.lit(1).cast("long")
    return F.transform(
        shifts,
        lambda shift: cell.bitwiseXOR(F.shiftright(_shift_bits("left", one, shift), 1)),
    )


def _shift_bits(direction: str, value: Column, n_bits: Column) -> Column:
    # PySpark's shift functions only accept a constant shift amount.
    return F.call_function(f"shift{direction}", value, n_bits)


def _probe(chunks: Iterator[pa.RecordBatch], radius: int) -> Iterator[list]:
    for probe_pair in (row for chunk in chunks for row in chunk.to_pylist()):
        columns = ["probe_keys", "probe_values", *Forest._fields]
        keys, values, *arrays = (
            np.frombuffer(probe_pair[name], np.int64) for name in columns
        )
        forest = Forest(*arrays)
        fingerprints, vertex_ids = np.unique(
            np.concatenate([values, forest.values]), return_inverse=True
        )
        components = UnionFind(len(fingerprints))
        for probe_indices, node_indices in forest.search(keys, values, radius):
            components.link(
                vertex_ids[probe_indices], vertex_ids[len(values) + node_indices]
            )
        yield [fingerprints[endpoints] for endpoints in components.spanning_links()]
