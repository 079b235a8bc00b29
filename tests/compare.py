"""Helpers for comparing Spark results against DuckDB reference queries or expected rows."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:10]}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that `df` has exactly the expected rows, including duplicates, in any order. NaNs compare equal."""
    _assert_same_rows(_to_rows(df.toArrow()), [tuple(row) for row in expected])


def assert_frames_equal(actual: DataFrame, expected: DataFrame) -> None:
    assert_rows(actual, _to_rows(expected.select(*actual.columns).toArrow()))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the result of `sql`."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    _assert_same_rows(_to_rows(actual), _to_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on `df`, this is the final adaptive (AQE) plan."""
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of every file under `directory`, for checking that nothing was rewritten."""
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
    assert mtimes, f"{directory} holds no files"
    return mtimes
