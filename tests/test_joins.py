import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_rows, assert_frames_equal, get_executed_plan
from tierlake.operators import joins
from tierlake.operators.joins import join_all, join_skewed, join_lookup, union_tables
from tierlake.operators.names import build_name_map, resolve_codes

N_ROWS = 60_000


@pytest.fixture
def small_cluster(configure, monkeypatch):
    """Lower the size thresholds so small test tables get the same query plans as large ones."""
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 100)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "64")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")


def make_keyed_rows(spark, value_col: str, hot: bool) -> DataFrame:
    key_expr = "if(id % 3 = 0, 0, id)" if hot else "id"
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        f"{key_expr} AS key", f"md5(string(id)) AS {value_col}"
    )


def test_lookup_join_is_null_safe(frame):
    df = frame([(None,), (0,), (1,)], "key int")
    lookup_df = frame([(None, "null"), (0, "zero")], "key int, name string")
    assert_rows(
        join_lookup(df, lookup_df, ["key"]), [(None, "null"), (0, "zero"), (1, None)]
    )


def test_skewed_join_fans_out_duplicate_keys_and_drops_null_keys(frame):
    tables = [
        frame([(1, 1), (1, 2), (None, 3), (10 + n, 4)], f"key int, value_{n} int")
        for n in range(3)
    ]
    assert_rows(
        join_skewed(tables, ["key"]),
        [(1, a, b, c) for a in (1, 2) for b in (1, 2) for c in (1, 2)],
    )


def test_union_tags_source_and_fills_missing_columns(frame):
    tables = {"left": frame([(1,)], "a int"), "right": frame([(2, 3)], "b int, a int")}
    assert_rows(union_tables(tables, "side"), [("left", 1, None), ("right", 3, 2)])


@pytest.mark.parametrize("hot_table", "abc")
def test_hot_key_in_any_table_is_salted(spark, small_cluster, hot_table):
    tables = [make_keyed_rows(spark, name, hot=name == hot_table) for name in "abc"]
    joined = join_skewed(tables, ["key"])
    assert_frames_equal(joined, join_all(tables, ["key"]))
    rows_per_partition = joined.groupBy(F.spark_partition_id()).count()
    assert rows_per_partition.agg(F.max("count")).first()[0] < N_ROWS / 10


def test_hot_key_in_multiple_tables_yields_each_combination_once(spark, small_cluster):
    base_df = spark.range(250, numPartitions=8)
    tables = [
        base_df.selectExpr("0L AS key", "id % 2 AS a"),
        base_df.selectExpr("0 AS key", "id AS b"),
    ]
    tables.append(spark.range(4).selectExpr("id % 2 AS key", "id AS c"))
    joined = join_skewed(tables, ["key"])
    assert "_salt" in get_executed_plan(joined)
    assert_frames_equal(joined, join_all(tables, ["key"]))


def assert_partitions_balanced(df: DataFrame, n_rows: int) -> None:
    largest, total = (
        df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert total == n_rows and largest <= n_rows / 4


@pytest.mark.parametrize("value", ["id", "0"])
def test_salting_accounts_for_fan_out_across_all_tables(spark, value):
    base_df = spark.range(1_000, numPartitions=1)
    tables = [
        base_df.selectExpr("if(id < 250, 0, id) AS key", f"{value} AS {name}")
        for name in "abc"
    ]
    assert_partitions_balanced(join_skewed(tables, ["key"]), 250**3 + 750)


def test_identical_rows_in_one_input_partition_are_redistributed(spark):
    duplicates = spark.range(300_000, numPartitions=1).selectExpr(
        "7L AS key", "'same' AS a"
    )
    assert_partitions_balanced(
        join_skewed(
            [duplicates, spark.range(100).selectExpr("id AS key", "id AS b")], ["key"]
        ),
        300_000,
    )


def test_hot_name_with_many_codes_is_split_across_partitions(spark):
    reference_df = spark.range(1_000, numPartitions=1).selectExpr(
        "id AS code", "if(id < 500, 'Centre', string(id)) name"
    )
    prices = spark.range(4_002, numPartitions=1).selectExpr(
        "coalesce(get(array('600', '?'), int(id)), 'centre') name"
    )
    resolved = resolve_codes(
        prices, build_name_map(reference_df, "code", "name"), "name"
    )
    assert_partitions_balanced(resolved, 4_000 * 500 + 2)
    assert_rows(resolved.filter("name <> 'centre'"), [("600", 600), ("?", None)])


def test_hot_name_uses_aqe_skew_join_when_name_map_is_too_large_to_broadcast(
    spark, small_cluster
):
    reference_df = spark.range(N_ROWS).selectExpr("id AS code", "string(id) AS name")
    prices = make_keyed_rows(spark, "price", hot=True).selectExpr(
        "string(key) AS name", "price"
    )
    resolved = resolve_codes(
        prices, build_name_map(reference_df, "code", "name"), "name"
    )
    assert resolved.toArrow().num_rows == N_ROWS
    assert "skew=true" in get_executed_plan(resolved)
