import pickle
from math import nan

import pytest

from tests.compare import assert_rows
from tierlake.operators import gates
from tierlake.operators.gates import DataQualityError, TableContract
from tierlake.queries import features, names
from tierlake.queries import gates as gate_queries

SCHEMA = "key int, name string, value double, tier string"
VALID_ROWS = [(1, None, nan, "low"), (2, "b", 0.0, "high")]
CONTRACT = TableContract(
    "things",
    ("key", "name", "value", "tier"),
    ("name",),
    ("key",),
    "tier",
    min_classes=2,
)


def test_valid_table_passes_contract(frame):
    CONTRACT.enforce(frame(VALID_ROWS, SCHEMA))


@pytest.mark.parametrize(
    ("rows", "columns", "gate"),
    [
        ([], ["*"], "not_empty"),
        (VALID_ROWS, ["name", "value"], "required_columns"),
        (VALID_ROWS, ["key AS KEY", "name", "value", "tier"], "required_columns"),
        (VALID_ROWS, ["name", "key", "value", "tier"], "exact_columns"),
        (VALID_ROWS, ["*", "1 AS leaked_price"], "exact_columns"),
        ([*VALID_ROWS, (1, "c", None, "low")], ["*"], "no_nulls"),
        (VALID_ROWS * 2, ["*"], "unique_key"),
        (VALID_ROWS[:1], ["*"], "min_classes"),
    ],
)
def test_enforce_raises_on_first_failed_gate(frame, rows, columns, gate):
    with pytest.raises(DataQualityError, match=f"things failed the gate {gate}"):
        CONTRACT.enforce(frame(rows, SCHEMA).selectExpr(*columns))


def test_report_continues_after_first_failure(frame):
    assert_rows(
        CONTRACT.report(frame([(1, "a", None, None), (1, "a", 1.0, "low")], SCHEMA)),
        [
            (1, "not_empty", 2, True, False),
            (2, "required_columns", 0, True, False),
            (3, "exact_columns", 0, True, False),
            (4, "no_nulls", 2, False, True),
            (5, "unique_key", 1, False, False),
            (6, "min_classes", 2, True, False),
        ],
    )


def test_empty_tables_and_years_report_zero_rows(frame):
    tables = {
        "some": frame([(1,), (1,), (None,), (9,)], "year int"),
        "none": frame([], "year int"),
    }
    assert_rows(
        gates.count_rows_per_period(tables, "year", 1, 2).drop("common"),
        [
            ("some", 1, 2, True),
            ("some", 2, 0, False),
            ("none", 1, 0, False),
            ("none", 2, 0, False),
        ],
    )


def test_distinguishes_exact_duplicates_from_conflicts(frame):
    df = frame(
        [(1, nan), (1, nan), (None, None), (None, 1.0), (2, 1.0)],
        "key int, value double",
    )
    assert_rows(
        gates.find_duplicate_keys(df, ["key"], ["value"]), [(1, 2, 1), (None, 2, 2)]
    )


def test_error_includes_only_first_five_failures(frame):
    findings = frame(
        [(number, number < 3) for number in reversed(range(20))],
        "number int, passed boolean",
    )
    gates.enforce(findings.filter("passed"), "things", "small")
    with pytest.raises(DataQualityError) as exc_info:
        gates.enforce(findings, "things", "small")
    assert [finding["number"] for finding in exc_info.value.findings] == [3, 4, 5, 6, 7]
    assert str(pickle.loads(pickle.dumps(exc_info.value))) == str(exc_info.value)


@pytest.mark.parametrize(
    ("query", "gate"),
    [
        (gate_queries.gate_not_empty, "not_empty"),
        (gate_queries.gate_columns, "required_columns"),
        (gate_queries.gate_null_counts, "no_nulls"),
        (gate_queries.gate_duplicate_keys, "unique_key"),
        (gate_queries.gate_min_classes, "min_classes"),
        (names.unresolved_names, "unresolved_names"),
        (features.contract_report, "no_nulls"),
    ],
)
def test_enforced_reports_raise_on_dirty_tables(spark, odd_tables, query, gate):
    with pytest.raises(DataQualityError) as exc_info:
        query(spark, odd_tables, enforced=True)
    assert exc_info.value.gate == gate
