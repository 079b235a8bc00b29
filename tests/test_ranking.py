"""Check that sliced rankings match Spark's window functions without shuffling a whole group to one task."""

from math import inf, nan

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.compare import assert_rows, assert_frames_equal
from tierlake.operators import slicing
from tierlake.operators.ranking import with_ntile, with_percent_rank, with_row_number
from tierlake.runtime.frames import materialise

SCHEMA = "year int, value double, name string"
N_ROWS = 30_000

# SQL expressions that derive the year, value and name columns from the row id.
DISTRIBUTIONS = {
    "distinct values": ("id % 3", "hash(id)", "id"),
    "many ties": ("id % 3", "hash(id) % 5", "hash(id, 1) % 50"),
    "a third of the rows identical": (
        "if(id % 3 = 0, 1, id % 2)",
        "if(id % 3 = 0, 0, hash(id))",
        "'same'",
    ),
    "one large group among tiny ones": (
        "if(id % 3 = 0, null, id div 4)",
        "nullif(hash(id) % 900, 5)",
        "id",
    ),
}


@pytest.fixture(scope="module", autouse=True)
def slice_even_small_groups():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(slicing, "ROWS_PER_SLICE", 2)
        patch.setattr(slicing, "MAX_SLICES", 256)
        yield


@pytest.fixture(scope="module", params=DISTRIBUTIONS)
def large(spark, request) -> DataFrame:
    year, value, name = DISTRIBUTIONS[request.param]
    df = spark.range(N_ROWS).selectExpr(
        f"int({year}) year", f"double({value}) value", f"string({name}) name"
    )
    return materialise(df)


def assert_matches_window_functions(df: DataFrame, buckets: int) -> None:
    window = Window.partitionBy("year")
    order_by = ["value", "name"]
    cases = [
        (
            with_row_number(df, ["year"], order_by, "result"),
            F.row_number().over(window.orderBy(*order_by)),
        ),
        (
            with_ntile(df, ["year"], order_by, buckets, "result"),
            F.ntile(buckets).over(window.orderBy(*order_by)),
        ),
        (
            with_percent_rank(df, ["year"], "value", "result"),
            F.percent_rank().over(window.orderBy("value")),
        ),
    ]
    for ranked_df, window_expr in cases:
        assert ranked_df.columns == [*df.columns, "result"]
        assert_frames_equal(ranked_df, df.withColumn("result", window_expr))


def test_ties_can_span_tiers_but_share_percent_rank(frame):
    df = frame(
        [
            (1, 10.0, "a"),
            (1, 10.0, "b"),
            (1, None, "c"),
            (1, 30.0, "d"),
            (1, nan, "e"),
            (2, 5.0, "f"),
        ],
        SCHEMA,
    )
    tiered_df = with_ntile(df, ["year"], ["value", "name"], 3, "tier")
    assert_rows(
        tiered_df.select("name", "tier"), list(zip("abcdef", [1, 2, 1, 2, 3, 1]))
    )
    ranked_df = with_percent_rank(df, ["year"], "value", "rank")
    assert_rows(
        ranked_df.select("name", "rank"),
        list(zip("abcdef", [0.25, 0.25, 0.0, 0.75, 1.0, 0.0])),
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@example(rows=[], buckets=3)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from([None, 0, 2014]),
            st.sampled_from([None, nan, inf, -inf, 0.0, -0.0]) | st.floats(-2, 2),
            st.sampled_from([None, "", "a", "B", "à"]),
        ),
        min_size=20,
        max_size=80,
    ),
    buckets=st.integers(2, 9),
)
def test_rankings_match_window_functions_on_edge_cases(frame, rows, buckets):
    assert_matches_window_functions(frame(rows, SCHEMA), buckets)


def test_rankings_match_window_functions_on_large_groups(large):
    assert_matches_window_functions(large, buckets=3)


def test_slice_size_is_bounded(large):
    sliced_df = slicing.with_slices(large, ["year"], ["value", "name"], F.count("*"))
    assert (
        sliced_df.groupBy(slicing.SLICE).count().agg(F.max("count")).first()[0]
        < N_ROWS / 50
    )


def test_row_number_without_partition_columns(spark):
    numbered_df = with_row_number(spark.range(N_ROWS), [], [-F.col("id")], "place")
    assert_rows(
        numbered_df.select(F.col("id") + F.col("place")).distinct(), [(N_ROWS,)]
    )
