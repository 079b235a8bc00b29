import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS
from tierlake.llm import lookups
from tierlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
    sha256,
)
from tierlake.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates


def test_merge_runs_preserves_sort_order_and_keeps_smallest_non_null_id():
    runs = [
        [(b"a", False, 7, 2), (b"c", True, 0, 1)],
        [],
        [(b"a", False, 3, 1), (b"b", False, 9, 1), (b"c", False, 5, 4)],
    ]
    assert list(merge_runs(runs)) == [
        (b"a", False, 3, 3),
        (b"b", False, 9, 1),
        (b"c", False, 5, 5),
    ]


def test_exact_duplicates_matches_reference_sql(
    spark, documents, medium_tables, tmp_path
):
    documents([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "one ", "ONE"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in (medium_tables, str(tmp_path)):
        assert_matches_sql(
            exact_duplicates(spark, data_dir), EXACT_DUPLICATES_SQL, data_dir
        )


@pytest.mark.parametrize("bits_per_round", [1, 4])
def test_deep_merge_tree_handles_hot_key(documents, bits_per_round):
    texts = [
        "hot" if doc_id % 3 == 0 else str(doc_id % 2_000) for doc_id in range(6_000)
    ]
    duplicates_df = find_exact_duplicates(
        documents(texts), bits_per_round=bits_per_round, entries_per_rank=60
    )
    expected = [
        (doc_id, texts.index(text), texts.count(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(duplicates_df.select("doc_id", "keep_id", "group_size"), expected)


def test_hash_collisions_do_not_merge_distinct_texts(documents):
    duplicates_df = find_exact_duplicates(
        documents(["ab", "ac", "ab", "abc"]),
        digest=lambda text: sha256(text.substr(1, 1)),
    )
    assert_rows(
        duplicates_df.select("doc_id", "keep_id"), [(0, 0), (1, 1), (2, 0), (3, 3)]
    )


def test_handles_null_ids_duplicate_rows_and_normalization(documents):
    docs = documents(["a", "A", "a", "b", "c", "c"], ids=[None, -4, -9, None, 5, 5])
    assert_rows(
        find_exact_duplicates(docs, "largest", F.lower).drop("digest"),
        [
            (None, -4, 3, False),
            (-4, -4, 3, True),
            (-9, -4, 3, False),
            (None, None, 1, True),
            *[(5, 5, 2, True)] * 2,
        ],
    )


@pytest.mark.parametrize("max_broadcast", [0, 1_000])
def test_drop_exact_duplicates_keeps_one_row_per_text(
    documents, monkeypatch, max_broadcast
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_IDS", max_broadcast)
    docs = documents(["a", "a", "b", "b", None, "", "c"], ids=[1, 2, 3, 3, 4, 5, 6])
    assert_rows(
        drop_exact_duplicates(docs).select("doc_id", "text"),
        [(1, "a"), (3, "b"), (4, None), (6, "c")],
    )
