"""Cluster paragraphs by MinHash banding and exact Jaccard similarity of their word shingles."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.batches import map_chunks
from tierlake.llm.components import UnionFind
from tierlake.llm.expressions import evaluate_once
from tierlake.llm.lookups import skew_aware_join
from tierlake.runtime.frames import materialise

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class LshConfig:
    """LSH settings. Pairs that meet the Jaccard `similarity` threshold collide with probability at least `recall`."""

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    max_hashes: int = 32

    @property
    def shape(self) -> tuple[int, int]:
        """The number of bands and rows per band that reach the target recall with the fewest false positives."""
        for n_rows in range(self.max_hashes, 0, -1):
            for n_bands in range(1, self.max_hashes // n_rows + 1):
                if 1 - (1 - self.similarity**n_rows) ** n_bands >= self.recall:
                    return n_bands, n_rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The similarity threshold as (numerator, denominator), for exact integer comparisons."""
        return Fraction(self.similarity).limit_denominator().as_integer_ratio()

    def keys(
        self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return one row of band keys per paragraph. Paragraphs are given as ascending ranges of word offsets."""
        n_bands, n_rows = self.shape
        bounds = np.column_stack([starts, ends - self.shingle_words + 1]).ravel()
        hashes32 = np.append(shingles.astype(np.uint32), np.uint32(0))
        multipliers = (
            _mix_bits(
                _mix_bits(np.arange(1, n_bands * n_rows + 1, dtype=np.uint64))
            ).astype(np.uint32)
            | 1
        )
        keys = np.tile(np.arange(n_bands, dtype=np.uint64) << 32, (len(starts), 1))
        for i, multiplier in enumerate(multipliers):
            minhashes = np.minimum.reduceat(hashes32 * multiplier, bounds)[::2]
            keys[:, i // n_rows] = _mix_bits(keys[:, i // n_rows] + minhashes)
        return keys.view(np.int64)


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every shingle of `width` consecutive words by combining the hashes of progressively longer spans."""
    hashes, span = word_hashes, 1
    while span < width:
        shift = min(span, width - span)
        hashes = _mix_bits(hashes[:-shift] * _HASH_MULTIPLIER + hashes[shift:])
        span = span + shift
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> 32)


def build_paragraph_edges(
    paragraphs: DataFrame, config: LshConfig, cell_size: int = 1_000
) -> DataFrame:
    """Build edges connecting all near-duplicate paragraphs that share a band, excluding LSH false positives.

    `paragraphs` is a materialised table of distinct paragraphs: `digest`, `words` (space-separated), `bands`
    and `n_copies`. Buckets larger than `cell_size` fall back to prefix filtering with `_prefix_keys`.

    Each bucket's most representative paragraph is its pivot. Buckets with the same pivot form one candidate
    group, so a pair that collides in many bands is verified once. Each group is hash-partitioned into cells
    of about `cell_size`, with the pivot replicated to each. Paragraphs connected to the pivot within their
    cell need no second pass, which keeps the cost linear for very large groups of near-duplicates. The
    remaining paragraphs are compared against every cell in their group.
    """
    digest = F.col("digest")
    pivot = F.col("pivot")
    n = F.count("*").alias("n")

    def find_collisions(entries: DataFrame) -> DataFrame:
        """Return entries that share a `key`, along with their bucket's size `n` and `pivot`."""
        representative = F.min(F.struct("lead", -F.col("n_copies"), digest))[
            "digest"
        ].alias("pivot")
        buckets = materialise(
            entries.groupBy("key").agg(n, representative).filter("n > 1")
        )
        return skew_aware_join(entries, buckets, "key", "n").filter("n > 1")

    band_matches = find_collisions(
        paragraphs.select(
            digest, "n_copies", F.lit(0).alias("lead"), F.explode("bands").alias("key")
        )
    )
    is_oversized = F.col("n") > cell_size
    candidates = band_matches.select(pivot, digest)
    hot_digests = materialise(
        band_matches.filter(is_oversized).select(digest).distinct()
    )
    if not hot_digests.isEmpty():
        prefix_matches = find_collisions(
            materialise(_prefix_keys(paragraphs.join(hot_digests, "digest"), config))
        )
        candidates = (
            band_matches.filter(~is_oversized)
            .select(pivot, digest)
            .union(prefix_matches.select(pivot, digest))
        )
    candidates = materialise(candidates.filter(pivot != digest).distinct())

    def partition_groups(df: DataFrame, part_col: str) -> tuple[DataFrame, DataFrame]:
        """Hash-partition each group. Return the rows with their partition id, and all (pivot, partition) pairs."""
        groups = materialise(df.groupBy(pivot).agg(n))
        n_parts = F.ceil(F.col("n") / cell_size)
        part_id = F.pmod(F.xxhash64(digest), n_parts).alias(part_col)
        all_part_ids = F.explode(F.sequence(F.lit(0), n_parts - 1)).alias(part_col)
        return skew_aware_join(df, groups, "pivot", "n").select(
            pivot, digest, part_id
        ), groups.select(pivot, all_part_ids)

    def verify(df: DataFrame, *group_cols: str) -> DataFrame:
        return _verify_candidates(
            df.join(paragraphs.select(digest, "words"), "digest"),
            [pivot, *group_cols],
            config,
        )

    assigned, cells = partition_groups(candidates, "cell")
    edges = materialise(
        verify(assigned.unionByName(cells.withColumn("digest", pivot)), "cell")
    )
    split_groups = cells.filter("cell = 1")
    if split_groups.isEmpty():
        return edges.select(digest, "leader")
    unmatched = edges.filter(F.col("leader") != pivot).join(
        split_groups, "pivot", "semi"
    )
    probes, probe_partitions = partition_groups(materialise(unmatched), "party")
    cross_cell_candidates = probes.join(cells, "pivot").unionByName(
        assigned.join(probe_partitions, "pivot")
    )
    return edges.union(verify(cross_cell_candidates, "cell", "party")).select(
        digest, "leader"
    )


def _prefix_keys(paragraphs: DataFrame, config: LshConfig) -> DataFrame:
    """Generate blocking keys by prefix filtering. Every near-duplicate pair shares a key; most other pairs do not.

    Oversized buckets form around a common passage, but the surrounding text makes most of their paragraphs
    dissimilar. Sort each paragraph's shingles rarest first and take the first one a pair shares. The `lead`
    shingles before it in either paragraph only add to the union, which gives an upper bound on similarity.
    """
    width, lead = config.shingle_words, F.col("lead")

    def build_shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - width + 1)
        return F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, width)))
        )

    shingle_key = F.explode(
        evaluate_once(F.split(F.col("words").cast("string"), " "), build_shingles)
    ).alias("key")
    shingles = materialise(paragraphs.select("digest", "n_copies", shingle_key))
    shared_counts = materialise(
        shingles.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    )
    window = Window.partitionBy("digest")
    ranked = skew_aware_join(shingles, shared_counts, "key", "n").withColumns(
        {
            "lead": F.row_number().over(window.orderBy("n", "key")) - 1,
            "size": F.count("*").over(window),
        }
    )

    def can_match(other_lead: Column | int) -> Column:
        numerator, denominator = config.ratio
        return (F.col("size") - lead) * denominator >= (
            F.col("size") + other_lead
        ) * numerator

    prefixes = materialise(ranked.filter(F.isnotnull("n") & can_match(0)).drop("n"))
    key_stats = prefixes.groupBy("key").agg(
        F.count("*").alias("n"), F.min(lead).alias("least_lead")
    )
    candidates = skew_aware_join(prefixes, key_stats, "key", "n").filter(
        can_match(F.col("least_lead"))
    )
    return candidates.select("digest", "n_copies", "lead", "key")


def _verify_candidates(
    candidates: DataFrame, group_cols: Sequence[Column | str], config: LshConfig
) -> DataFrame:
    """Cluster each cell's candidates and label them with their cluster root, `leader`. The pivot is always a root."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            edges = []
            for row in batch.to_pylist():
                words_by_digest = {
                    member["digest"]: member["words"] for member in row["members"]
                }
                digests = sorted(
                    words_by_digest,
                    key=lambda digest, pivot=row["pivot"]: (digest != pivot, digest),
                )
                roots = cluster_paragraphs(
                    [words_by_digest[digest] for digest in digests], config
                ).tolist()
                edges += [
                    (row["pivot"], digest, digests[root])
                    for digest, root in zip(digests, roots)
                ]
            yield zip(*edges)

    cells = candidates.groupBy(*group_cols).agg(
        F.collect_list(F.struct("digest", "words")).alias("members")
    )
    return map_chunks(
        cells,
        verify_partition,
        "pivot binary, digest binary, leader binary",
        "members",
        size=4_096,
    )


def cluster_paragraphs(paragraphs: Sequence[bytes], config: LshConfig) -> np.ndarray:
    """Return the lowest index in each paragraph's connected component of near-duplicates.

    All pairs are compared in memory, so the number of paragraphs must be bounded.
    """
    sets = [
        set(zip(*(words[n:] for n in range(config.shingle_words))))
        for words in map(bytes.split, paragraphs)
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    ids = {}
    shingles = np.array(
        [ids.setdefault(shingle, len(ids)) for shingle in chain.from_iterable(sets)],
        int,
    )
    is_shared = np.bincount(shingles)[shingles] > 1
    sorted_indices = np.flatnonzero(is_shared)[np.argsort(shingles[is_shared])]
    paragraph_ids = np.repeat(np.arange(len(sets)), sizes)[sorted_indices]
    shared_ids, columns = np.unique(shingles[sorted_indices], return_inverse=True)

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(shared_ids), _SHINGLE_BATCH_SIZE):
        incidence = np.zeros(
            (len(sets), min(_SHINGLE_BATCH_SIZE, len(shared_ids) - start)), np.float32
        )
        batch_slice = slice(
            *np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE])
        )
        incidence[paragraph_ids[batch_slice], columns[batch_slice] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)

    # Check overlap / (size_a + size_b - overlap) >= similarity using integer arithmetic.
    numerator, denominator = config.ratio
    components = UnionFind(len(sets))
    components.link(
        *np.nonzero(
            np.triu(
                overlaps * (denominator + numerator)
                >= numerator * np.add.outer(sizes, sizes),
                1,
            )
        )
    )
    return components.leaders
