from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, get_file_mtimes
from tierlake.runtime import storage
from tierlake.schemas import LONG, TEXT, columns
from tierlake.sources.tables import SKIPPED, WRITTEN, IncompleteTableError, Table

SCHEMA = columns(year=LONG, key=LONG, value=TEXT)
ROWS = [(2013, 1, "a"), (2014, 1, "b"), (2014, 2, "c"), (None, 1, "d")]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, "things", str(tmp_path / "things"), SCHEMA, ("year",))


@pytest.fixture
def filled(table, frame) -> Table:
    table.overwrite(frame(ROWS, SCHEMA))
    return table


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_round_trip_preserves_declared_column_order_and_types(
    table, frame, file_format
):
    table = replace(table, file_format=file_format)
    assert table.overwrite(
        frame(ROWS, SCHEMA).withColumn("undeclared", F.lit(1))
    ) == len(ROWS)
    assert table.read().schema == SCHEMA
    assert_rows(table.read(), ROWS)


def test_empty_table_is_complete_and_readable(table, frame):
    assert table.overwrite(frame([], SCHEMA)) == 0
    assert_rows(table.read(), [])


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(
    filled, frame, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    filled.overwrite(frame([(2020, 5, "e")], SCHEMA))
    assert_rows(filled.read(), [(2020, 5, "e")])


def test_complete_table_is_rebuilt_only_when_forced(filled, frame):
    mtimes_before = get_file_mtimes(filled.path)
    assert (
        filled.build(lambda: pytest.fail("a skip must not compute anything")).outcome
        == SKIPPED
    )
    assert get_file_mtimes(filled.path) == mtimes_before

    report = filled.build(lambda: frame(ROWS[:1], SCHEMA), force=True)
    assert (report.outcome, report.n_rows) == (WRITTEN, 1)
    assert_rows(filled.read(), ROWS[:1])


def test_incomplete_table_fails_on_read_and_is_rebuilt(filled, frame):
    Path(filled.path, "_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError, match="things"):
        filled.read()
    assert filled.build(lambda: frame(ROWS[:1], SCHEMA)).outcome == WRITTEN
    assert_rows(filled.read(), ROWS[:1])


def test_upsert_rewrites_only_affected_partitions(filled, frame):
    mtimes_before = get_file_mtimes(f"{filled.path}/year=2013")
    changes = [(2014, 2, "changed"), (None, 1, "changed"), (2015, 1, "new")]
    filled.upsert(frame(changes, SCHEMA), ["year", "key"])
    assert_rows(filled.read(), ROWS[:2] + changes)
    assert get_file_mtimes(f"{filled.path}/year=2013") == mtimes_before


def test_single_row_upsert_rewrites_one_bucket_once(spark, table, frame, caplog):
    table = replace(table, bucket_by=("key",), n_buckets=8)
    table.overwrite(
        spark.range(800).selectExpr(
            "2013 + id % 2 AS year", "id div 2 AS key", "'old' AS value"
        )
    )
    mtimes_before = get_file_mtimes(table.path)

    with caplog.at_level("INFO", "tierlake"):
        replace(table, n_buckets=3).upsert(
            frame([(2014, 7, "late")], SCHEMA), ["year", "key"]
        )
    (bucket_dir,) = {
        file.parent
        for file, _ in mtimes_before.items() ^ get_file_mtimes(table.path).items()
    }
    n_rewritten = spark.read.parquet(str(bucket_dir)).count()
    assert caplog.messages == [f"things: wrote {n_rewritten} rows"] and n_rewritten < 80
    assert_rows(table.read().groupBy("value").count(), [("old", 799), ("late", 1)])


def test_failed_write_leaves_table_unchanged(filled, frame):
    mtimes_before = get_file_mtimes(filled.path)
    with pytest.raises(Exception, match="a task fails"):
        filled.overwrite(
            filled.read().withColumn(
                "value", F.raise_error("a task fails").cast("string")
            )
        )
    assert get_file_mtimes(filled.path) == mtimes_before
    assert_rows(filled.read(), ROWS)


def test_overwrite_can_read_from_target_table(filled):
    for _ in range(3):
        filled.overwrite(
            filled.read().filter("year = 2014").withColumn("key", F.col("key") * 2)
        )
    assert_rows(filled.read(), [(2014, 8, "b"), (2014, 16, "c")])


@contextmanager
def fail_after_moves(n_moves: int) -> Iterator[None]:
    original_move = storage.move
    remaining_moves = iter(range(n_moves))

    def move_or_raise(*args) -> None:
        if next(remaining_moves, None) is None:
            raise ConnectionError
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "move", move_or_raise)
        yield


@pytest.mark.parametrize(("n_moves", "visible"), [(0, ROWS), (1, ROWS), (2, ROWS[:1])])
def test_overwrite_interrupted_during_swap_leaves_one_complete_version(
    filled, frame, n_moves, visible
):
    with fail_after_moves(n_moves):
        filled.overwrite(frame(ROWS[:1], SCHEMA))
    assert_rows(filled.read(), visible)
    filled.overwrite(frame(ROWS[2:], SCHEMA))
    assert_rows(filled.read(), ROWS[2:])


@pytest.mark.parametrize("n_moves", range(4))
def test_upsert_interrupted_during_swap_is_completed_by_next_upsert(
    filled, frame, n_moves
):
    changes = [(2014, 2, "changed"), (None, 1, "changed")]
    with fail_after_moves(n_moves):
        filled.upsert(frame(changes, SCHEMA), ["year", "key"])
    filled.upsert(frame([(2015, 1, "new")], SCHEMA), ["year", "key"])
    assert_rows(filled.read(), [*ROWS[:2], *changes, (2015, 1, "new")])


def test_interrupted_upsert_is_not_replayed_after_overwrite(filled, frame):
    with fail_after_moves(1):
        filled.upsert(frame([(2014, 2, "changed")], SCHEMA), ["year", "key"])
    filled.overwrite(frame(ROWS[:1], SCHEMA))
    filled.upsert(frame([(2015, 1, "new")], SCHEMA), ["year", "key"])
    assert_rows(filled.read(), [ROWS[0], (2015, 1, "new")])


def test_lake_rejects_unknown_table(lake):
    with pytest.raises(ValueError, match="rents"):
        lake.table("formatted", "rents")
