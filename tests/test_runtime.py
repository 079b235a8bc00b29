from types import SimpleNamespace

import pytest

from tests.compare import get_executed_plan
from tierlake.runtime.frames import cached, materialise, materialise_summary
from tierlake.runtime.storage import (
    CHECKPOINT_DIR,
    exists,
    create_scratch_folder,
    scratch_scope,
)
from tierlake.runtime.threads import map_concurrently


def test_materialise_writes_to_shared_checkpoint_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    folder_before = create_scratch_folder(spark, "earlier")
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        scoped_folders = map_concurrently(
            spark, lambda purpose: create_scratch_folder(spark, purpose), ["one", "two"]
        )
        raise ZeroDivisionError
    folder_after = create_scratch_folder(spark, "later")
    assert [
        exists(spark, folder)
        for folder in (folder_before, *scoped_folders, folder_after)
    ] == [True, False, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty=lambda key: None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "stage")


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(5, True), (6, False)])
def test_summary_is_broadcast_only_up_to_max_rows(
    spark, configure, n_rows, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = spark.range(100).join(
        materialise_summary(spark.range(n_rows), max_rows=5), "id"
    )
    assert len(joined_df.collect()) == n_rows
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast


def test_cached_unpersists_on_error(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), cached(df):
        raise ZeroDivisionError
    assert not df.is_cached


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0, 2])
