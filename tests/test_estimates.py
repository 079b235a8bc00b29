"""Tests that validate approximate and fingerprint queries against exact results computed row by row."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import isfinite

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, get_executed_plan
from tierlake.operators import profiles, quantiles
from tierlake.plans.formatting import clean_income
from tierlake.queries import inputs, ranks
from tierlake.queries.profiles import (
    LAST_REFRESH,
    approx_neighbourhood_counts,
    content_fingerprint,
)


@pytest.fixture(params=["medium_tables", "odd_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def sorted_by_year(rows, measure: str) -> dict[int, list[float]]:
    values_by_year = defaultdict(list)
    for row in rows:
        if row.data_year is not None and isfinite(row[measure]):
            values_by_year[row.data_year].append(row[measure])
    return {year: sorted(values) for year, values in values_by_year.items()}


def test_approx_tier_cuts_are_near_terciles_with_exact_counts(spark, data_dir):
    prices_by_year = sorted_by_year(
        inputs.prices(spark, data_dir).collect(), "per_meter"
    )
    actual = ranks.approx_tier_cuts(spark, data_dir).collect()
    assert sorted(row.data_year for row in actual) == sorted(prices_by_year)
    for row in actual:
        prices = prices_by_year[row.data_year]
        n = len(prices_by_year[row.data_year])
        for cutoff, quantile in ((row.low_cut, 1 / 3), (row.high_cut, 2 / 3)):
            assert cutoff in prices
            assert bisect_left(prices, cutoff) <= (quantile + 0.001) * n + 1
            assert bisect_right(prices, cutoff) >= (quantile - 0.001) * n - 1
        n_low = bisect_right(prices, row.low_cut)
        n_low_or_mid = bisect_right(prices, row.high_cut)
        assert (row.n_prices, row.n_low, row.n_mid, row.n_high) == (
            n,
            n_low,
            n_low_or_mid - n_low,
            n - n_low_or_mid,
        )


def test_approx_ranks_are_within_tolerance_and_monotonic(spark, data_dir):
    income_by_year = sorted_by_year(
        inputs.income(spark, data_dir).collect(), "rfd_index"
    )
    ranked_df = ranks.approx_income_rank(spark, data_dir)
    actual = sorted(
        ranked_df.collect(),
        key=lambda row: (row.data_year, row.rfd_index, -row.income_rank),
    )
    assert sorted_by_year(actual, "rfd_index") == income_by_year
    for row in actual:
        values = income_by_year[row.data_year]
        exact_rank = bisect_left(values, row.rfd_index) / max(len(values) - 1, 1)
        assert 0 <= row.income_rank <= 1
        assert row.income_rank == pytest.approx(exact_rank, abs=0.01 + 2 / len(values))
    assert all(
        a.income_rank <= b.income_rank
        for a, b in zip(actual, actual[1:])
        if a.data_year == b.data_year
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(ranked_df)


def test_approx_ranks_stay_accurate_when_a_third_of_rows_are_tied(spark):
    df = spark.range(90_001).selectExpr(
        "1 AS year", "double(if(id BETWEEN 30000 AND 60000, 30000, id)) AS x"
    )
    error = F.abs(F.col("rank") - F.col("x") / 90_000)
    assert (
        quantiles.with_approx_rank(df, "year", "x", "rank").agg(F.max(error)).first()[0]
        < 0.003
    )


def test_approx_neighbourhood_counts_are_within_tolerance(spark, data_dir):
    codes = defaultdict(list)
    for source in ("income", "density"):
        for row in inputs.read_landed_sources(spark, data_dir)[source].collect():
            if row.data_year is not None and row.neigh_code not in (None, 99):
                codes[source, row.data_year].append(row.neigh_code)
                codes[source, None].append(row.neigh_code)
    actual = approx_neighbourhood_counts(spark, data_dir).collect()
    assert len(actual) == len(codes)
    for row in actual:
        expected_codes = codes[row.source_name, row.data_year]
        assert row.n_rows == len(expected_codes)
        assert row.approx_codes == pytest.approx(
            len(set(expected_codes)), rel=0.05, abs=2
        )


def test_yearly_digests_differ_exactly_when_snapshots_differ(spark, data_dir):
    income_df = clean_income(
        inputs.read_table(spark, data_dir, "income_rows"), keep=["ingested_at"]
    )
    sorted_df = income_df.dropna(subset="data_year").orderBy("ingested_at", "rfd_index")
    old_snapshot = defaultdict(dict)
    new_snapshot = defaultdict(dict)
    for row in sorted_df.toArrow().to_pylist():
        for snapshot in (
            (old_snapshot, new_snapshot)
            if row["ingested_at"] < LAST_REFRESH
            else (new_snapshot,)
        ):
            snapshot[row["data_year"]][row["neigh_code"]] = repr(row["rfd_index"])

    actual = content_fingerprint(spark, data_dir).collect()
    assert sorted(row.data_year for row in actual) == sorted(new_snapshot)
    for row in actual:
        before = old_snapshot[row.data_year]
        after = new_snapshot[row.data_year]
        assert (row.old_rows, row.new_rows) == (len(before), len(after))
        assert row.changed == (row.old_digest != row.new_digest) == (before != after)


def test_compare_snapshots_detects_corrections_and_ignores_redelivered_rows(frame):
    first_load = [(1, "corrected", 1, 5.0), (1, "resent", 1, 5.0)]
    second_load = [(1, "corrected", 2, 4.0), (1, "resent", 2, 5.0), (1, "new", 2, 5.0)]
    df = frame(first_load + second_load, "code int, year string, load int, x double")
    changes_df = profiles.compare_snapshots(
        df, "code", "year", "load", ["x"], F.col("load") == 1
    )
    assert_rows(
        changes_df.select("year", F.isnull("old_digest"), "changed"),
        [("corrected", False, True), ("resent", False, False), ("new", True, True)],
    )


def test_dataset_fingerprint_depends_only_on_row_count_and_schema(frame):
    for values in ([1, 2, 3], [None, 7, 7]):
        fingerprint_df = profiles.dataset_fingerprint(
            frame([(value,) for value in values], "a int")
        )
        assert_rows(fingerprint_df, [(3, "struct<a:int>", "baa3a03e905d26ed")])
