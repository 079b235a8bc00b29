import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.compare import assert_rows, assert_frames_equal, get_executed_plan
from tests.llm.corpus import DOCUMENTS_SCHEMA, read_texts
from tierlake.llm import deadlines, mixing
from tierlake.llm.queries import source_schedule
from tierlake.runtime.frames import materialise


@pytest.fixture(scope="module")
def corpus(frame):
    def create_corpus(sizes: dict):
        sources = Counter(sizes).elements()
        return frame(
            [
                (doc_id, "", "en", source, doc_id % 7)
                for doc_id, source in enumerate(sources)
            ],
            DOCUMENTS_SCHEMA,
        )

    return create_corpus


def assert_fair(schedule: list, weights: dict) -> None:
    """Assert that after every slot, each source deviates from its target share by less than one block."""
    block_counts = Counter()
    for n_slots, source in enumerate(schedule, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight * n_slots) < 1
            for name, weight in weights.items()
        )


def reference_edf_schedule(sizes: dict, shares: dict) -> list:
    """Return each slot's source under earliest-deadline-first, stopping when the selected source is exhausted."""
    schedule, block_counts = [], Counter()
    while True:
        released = [
            name
            for name, share in shares.items()
            if share and block_counts[name] // share <= len(schedule)
        ]
        source = min(
            released,
            key=lambda name: (math.ceil((block_counts[name] + 1) / shares[name]), name),
        )
        if block_counts[source] == sizes[source]:
            return schedule
        schedule.append(source)
        block_counts[source] += 1


def assert_mixed_as_requested(docs, sizes: dict, weights: dict) -> Counter:
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    shares = {
        source: weight / sum(exact_weights.values())
        for source, weight in exact_weights.items()
    }
    rows = mixing.build_schedule(docs, weights).collect()
    selected = sorted((row.slot, row.source) for row in rows if row.selected)
    assert_fair([source for _, source in selected], shares)
    assert selected == list(enumerate(reference_edf_schedule(sizes, shares)))
    assert all(
        math.isclose(row.weight, shares[row.source], rel_tol=1e-12) for row in rows
    )
    scheduled_rows = [row for row in rows if row.weight]
    assert len(
        {row.slot for row in scheduled_rows if row.release <= row.slot < row.deadline}
    ) == len(scheduled_rows)
    return Counter(source for _, source in selected)


@pytest.mark.parametrize("slots_per_span", [5, deadlines.SLOTS_PER_SPAN])
def test_edf_interleaves_random_quotas_fairly(frame, monkeypatch, slots_per_span):
    monkeypatch.setattr(deadlines, "SLOTS_PER_SPAN", slots_per_span)
    rng, cases, blocks = random.Random(0), [], []
    # Each case fills exactly two periods, so the cases can be concatenated into a single schedule.
    for _ in range(100):
        quotas = [
            rng.randint(0, rng.choice([3, 40])) for _ in range(rng.randint(0, 11))
        ]
        quotas.insert(rng.randint(0, len(quotas)), rng.randint(1, 40))
        shares = {
            source: Fraction(quota, sum(quotas)) for source, quota in enumerate(quotas)
        }
        sizes, start = {source: 2 * quota for source, quota in enumerate(quotas)}, len(
            blocks
        )
        for source, share in shares.items():
            blocks += [
                (source, n, start + n // share, start + math.ceil((n + 1) / share))
                for n in range(sizes[source])
            ]
        cases.append((range(start, len(blocks)), sizes, shares))

    schedule_df = deadlines.earliest_deadline_first(
        frame(blocks, "lane long, block long, release long, deadline long")
    )
    source_by_slot = dict(schedule_df.select("slot", "lane").collect())
    for slots, sizes, shares in cases:
        assert_fair([source_by_slot[slot] for slot in slots], shares)
        assert [source_by_slot[slot] for slot in slots] == reference_edf_schedule(
            sizes, shares
        )


@pytest.mark.parametrize(
    "weights", [[0.5, 0.3, 0, 0.2], [1 / 3, 2 / 3], [1, 2**0.5], [1e-30, 3e-30]]
)
def test_schedule_matches_requested_weights(corpus, weights):
    sizes = dict.fromkeys("abcd"[: len(weights)], 50)
    assert_mixed_as_requested(corpus(sizes), sizes, dict(zip(sizes, weights)))


@pytest.mark.parametrize(
    "weight, complaint",
    [(math.nan, "finite"), (math.inf, "finite"), (1e-30, "so small")],
)
def test_rejects_invalid_weights(corpus, weight, complaint):
    with pytest.raises(ValueError, match=complaint):
        mixing.build_schedule(corpus({"a": 1, "b": 1}), {"a": 1, "b": weight})


def test_large_skewed_mix_stays_within_one_block_of_requested_weights(corpus):
    sizes = {"web": 40_000, "books": 20_000, "code": 1_234, "small": 9, "rare": 1}
    weights = sizes | {"web": 20_000 * 2**0.5}
    selected_counts = assert_mixed_as_requested(corpus(sizes), sizes, weights)
    assert all(
        selected_counts[source] == size
        for source, size in sizes.items()
        if source != "web"
    )


def test_mix_is_fair_until_a_source_is_exhausted(corpus):
    docs = corpus({"web": 500, "books": 40, "code": 300, "other": 20, None: 30})
    weights = {"web": 7, "books": 1, "code": 1, None: 1, "absent": 5}
    rows = mixing.build_schedule(docs, weights).orderBy("slot").collect()
    selected = [row for row in rows if row.selected]

    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert [row.slot for row in selected] == list(range(len(selected))) and 400 <= len(
        selected
    ) < 410
    sources = [row.source if row.source in weights else None for row in selected]
    assert_fair(sources, {source: Fraction(weights[source], 10) for source in sources})
    assert sources.count("books") == 40
    assert [row.doc_id for row in mixing.mix_documents(docs, weights).collect()] == [
        row.doc_id for row in selected
    ]


@pytest.mark.parametrize("is_stored", [True, False])
def test_with_stored_position_recovers_mix_order(corpus, configure, is_stored):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    mixed_df = mixing.mix_documents(
        corpus({"a": 300, "b": 200}).withColumnRenamed("lang", "position"),
        {"a": 3, "b": 2},
    )
    indexed_df = mixing.with_stored_position(
        materialise(mixed_df) if is_stored else mixed_df
    )
    assert_rows(
        indexed_df.select("position", "doc_id"),
        list(enumerate(row.doc_id for row in mixed_df.collect())),
    )


def test_blocks_can_be_sized_by_column(corpus):
    docs = corpus({"a": 400, "b": 400, "c": 9})
    rows = mixing.build_schedule(
        docs, {"a": 3, "b": 1}, block_size=50, size="n_chars"
    ).collect()
    block_sizes = Counter()
    for row in rows:
        block_sizes[row.source, row.block] += row.doc_id % 7
    assert all(
        44 <= block_sizes[source, block] <= 56 for source in "ab" for block in range(23)
    )
    assert {row[2:] for row in rows if row.source == "c"} == {
        (0.0, 0, None, None, None, False)
    }


def test_schedule_is_independent_of_partitioning_and_bucketing(corpus, monkeypatch):
    docs = corpus({"a": 3_000, "b": 100})
    weights = {"a": 0.9, "b": 0.1}
    baseline_df = mixing.build_schedule(docs, weights)
    monkeypatch.setattr(mixing, "ROWS_PER_BUCKET", 2)
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BUCKETS", 0)
    assert_frames_equal(
        mixing.build_schedule(docs.repartition(5), weights), baseline_df
    )


def test_tiny_source_is_included_without_truncating_mix(corpus):
    assert (
        mixing.mix_documents(
            corpus({"web": 30_000, "rare": 1}), {"web": 30_000, "rare": 1}
        ).count()
        == 30_001
    )


def test_tempered_weights_downweight_sources_above_median_size(corpus):
    docs = corpus({"huge": 900, "large": 400, "usual": 100, "tiny": 1, None: 2})
    weights = dict(mixing.tempered_weights(docs).collect())
    assert weights == {"huge": 300, "large": 200, "usual": 100, "tiny": 1, None: 2}


def test_long_tail_sources_keep_all_documents(corpus):
    tail_sizes = {f"site{i}": 2 for i in range(10_500)}
    docs = corpus(tail_sizes | {"huge": 800})
    counts_df = (
        mixing.mix_documents(docs, mixing.tempered_weights(docs))
        .groupBy("source")
        .count()
    )
    # The large source has weight 40 and also gets the first slot of the next period.
    assert_rows(counts_df, [*tail_sizes.items(), ("huge", 41)])


def test_schedules_sample_corpus_without_python_udfs(spark, small_tables):
    schedule_df = source_schedule(spark, small_tables)
    assert len({row.slot for row in schedule_df.collect()}) == len(
        read_texts(small_tables)
    )
    assert not any(
        keyword in get_executed_plan(schedule_df)
        for keyword in ("Python", "Arrow", "ExistingRDD", "SinglePartition")
    )
