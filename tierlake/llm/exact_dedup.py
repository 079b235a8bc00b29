"""Exact deduplication using a tree merge of sorted digest runs.

Document text is never shuffled. Each of 2**n ranks starts with sorted runs of digests. In each round, ranks
that differ in a few address bits exchange the run slices whose digest prefix matches the receiver's bits,
then merge the received runs. Each digest range is therefore reduced along its own binomial tree. This avoids
skew: no rank holds more than its share, and even a text with a billion duplicates takes one entry per run.
"""

import heapq
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.expressions import document_id, text_or_empty
from tierlake.llm.lookups import filter_by_verdicts, skew_aware_join
from tierlake.runtime.frames import materialise

# Fields: key (digest followed by checksum), id null flag, id, row count.
Entry = tuple[bytes, bool, int, int]
_ENTRY_FORMAT = "<44s?qq"
_DIGEST_BYTES = 32

_RUNS_SCHEMA = pa.schema({"rank": pa.int64(), "run": pa.binary()})
_GROUPS_SCHEMA = pa.schema(
    {"key": pa.binary(), "identifier": pa.int64(), "group_size": pa.int64()}
)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    normalise: Callable[[Column], Column] | None = None,
    digest: Callable[[Column], Column] = sha256,
    bits_per_round: int = 3,
    entries_per_rank: int = 250_000,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the text's `digest` for each input row.

    Null and empty texts compare equal. Repeated rows each count towards `group_size` and get identical
    results. A null id is kept only if its duplicate group has no non-null id.

    Args:
        keep: whether to keep the "smallest" or "largest" id in each duplicate group.
        normalise: applied to texts before comparison; by default they must match exactly.
        digest: hash function returning 32 uniformly distributed bytes per text. To guard against collisions,
            entries are merged only if their checksums (the length and an independent hash) also match.
        bits_per_round: sets the fan-in; each round merges runs from 2**bits_per_round ranks.
        entries_per_rank: approximate number of digests a task holds at once.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")

    def apply_keep_order(id_col: str) -> Column:
        # Merges keep the smallest id. Bitwise NOT reverses the sort order and is its own inverse.
        return F.col(id_col) if keep == "smallest" else F.bitwise_not(id_col)

    text = normalise(text_or_empty()) if normalise else text_or_empty()
    checksum = F.unhex(
        F.concat(
            F.lpad(F.hex(F.octet_length(text)), 8, "0"),
            F.lpad(F.hex(F.xxhash64(text)), 16, "0"),
        )
    )
    doc_keys = materialise(
        docs.select(document_id(), F.concat(digest(text), checksum).alias("key"))
    )

    n_ranks = max(
        4 * docs.sparkSession.sparkContext.defaultParallelism,
        doc_keys.count() // entries_per_rank,
    )
    entries = doc_keys.select(
        "key",
        F.isnull("doc_id"),
        F.coalesce(apply_keep_order("doc_id"), F.lit(0)),
        F.lit(1),
    )
    duplicate_groups = materialise(
        _tree_merge(entries, (n_ranks - 1).bit_length(), bits_per_round)
    )

    keep_id = F.when(F.isnull("group_size"), F.col("doc_id")).otherwise(
        apply_keep_order("identifier")
    )
    return skew_aware_join(doc_keys, duplicate_groups, "key", "group_size").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.substring("key", 1, _DIGEST_BYTES).alias("digest"),
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate `docs` to one row per distinct text. Accepts the options of `find_exact_duplicates`."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs, **options), once=True)


def _tree_merge(entries: DataFrame, rank_bits: int, bits_per_round: int) -> DataFrame:
    """Return each duplicate key with its smallest `identifier` and its `group_size`."""
    n_partitions = entries.rdd.getNumPartitions()
    prefix_bits_by_round = [
        *range(bits_per_round, rank_bits, bits_per_round),
        rank_bits,
    ]

    def sort_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            rank = (
                TaskContext.get().partitionId() + batch_index * n_partitions
            ) % 2**rank_bits
            run = merge_runs(
                [sorted(zip(*(column.to_pylist() for column in batch.columns)))]
            )
            yield from _partition_run(
                run, rank, rank_bits, prefix_bits_by_round[0]
            ).to_batches()

    def make_merge_step(prefix_bits: int) -> Callable:
        return lambda rank, inbox: _partition_run(
            _merge_received_runs(inbox), rank[0].as_py(), rank_bits, prefix_bits
        )

    runs = entries.mapInArrow(sort_and_partition, "rank long, run binary")
    for prefix_bits in prefix_bits_by_round[1:]:
        runs = runs.groupBy("rank").applyInArrow(
            make_merge_step(prefix_bits), runs.schema
        )
    return runs.groupBy("rank").applyInArrow(
        _find_duplicate_keys, "key binary, identifier long, group_size long"
    )


def merge_runs(runs: Iterable[Iterable[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into a single run with one entry per key (digest and checksum)."""
    for _, group in groupby(heapq.merge(*runs), itemgetter(0)):
        key, id_is_null, min_id, n_rows = next(group)
        yield key, id_is_null, min_id, n_rows + sum(entry[3] for entry in group)


def _merge_received_runs(inbox: pa.Table) -> Iterator[Entry]:
    return merge_runs(
        struct.iter_unpack(_ENTRY_FORMAT, run) for run in inbox["run"].to_pylist()
    )


def _partition_run(
    run: Iterable[Entry], rank: int, rank_bits: int, prefix_bits: int
) -> pa.Table:
    """Partition a run by digest prefix. Each slice's target is `rank` with its leading bits replaced by the prefix."""
    suffix_bits = rank_bits - prefix_bits
    target_ranks, slices = [], []
    for prefix, entries in groupby(
        run, lambda entry: int.from_bytes(entry[0][:8]) >> (64 - prefix_bits)
    ):
        target_ranks.append(prefix << suffix_bits | rank % 2**suffix_bits)
        slices.append(b"".join(struct.pack(_ENTRY_FORMAT, *entry) for entry in entries))
    return pa.table([target_ranks, slices], schema=_RUNS_SCHEMA)


def _find_duplicate_keys(inbox: pa.Table) -> pa.Table:
    duplicate_groups = [
        {"key": key, "identifier": None if id_is_null else min_id, "group_size": n_rows}
        for key, id_is_null, min_id, n_rows in _merge_received_runs(inbox)
        if n_rows > 1
    ]
    return pa.Table.from_pylist(duplicate_groups, _GROUPS_SCHEMA)
