"""Data quality gates.

Each gate is a query that returns its findings, so they can be stored or charted. `enforce` raises
an error if the findings include a failure.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.values import all_of
from tierlake.operators.cleaning import filter_period_range
from tierlake.operators.joins import union_tables
from tierlake.runtime.frames import create_local_df

MAX_REPORTED_FINDINGS = 5


class DataQualityError(Exception):
    """Raised when a table fails a quality gate. `findings` holds the first few failing rows, as dictionaries.

    `observed` is the metric that the gate measured, if any, such as the total number of violations.
    """

    def __init__(
        self, table: str, gate: str, findings: list[dict], observed: int | None = None
    ):
        super().__init__(table, gate, findings, observed)
        self.table = table
        self.gate = gate
        self.findings = findings
        self.observed = observed

    def __str__(self) -> str:
        return f"{self.table} failed the gate {self.gate}: {self.findings}"


def sample_failures(
    findings_df: DataFrame, limit: int = MAX_REPORTED_FINDINGS
) -> DataFrame:
    """Return a deterministic sample of failures. If there is a `passed` column, passing rows are excluded."""
    failures_df = (
        findings_df.filter(~F.col("passed"))
        if "passed" in findings_df.columns
        else findings_df
    )
    return failures_df.orderBy(*failures_df.columns).limit(limit)


def enforce(findings_df: DataFrame, table: str, gate: str) -> None:
    """Raise a `DataQualityError` if the findings include any failure."""
    failures = sample_failures(findings_df).collect()
    if failures:
        raise DataQualityError(table, gate, [row.asDict() for row in failures])


def count_rows_per_period(
    tables: Mapping[str, DataFrame], period_col: str, first: int, last: int
) -> DataFrame:
    """Count `n_rows` per table and period in the range. `passed` means the table has rows, `common` that all do."""
    period_dfs = {
        name: filter_period_range(df, period_col, first, last).select(period_col)
        for name, df in tables.items()
    }
    union_df = union_tables(period_dfs, "table_name")
    range_df = union_df.sparkSession.range(first, last + 1, numPartitions=1)
    all_periods_df = range_df.select(
        F.col("id").cast(union_df.schema[period_col].dataType).alias(period_col)
    )
    return (
        union_df.unionByName(all_periods_df, allowMissingColumns=True)
        .groupBy(period_col)
        .agg(*(F.count_if(F.col("table_name") == name).alias(name) for name in tables))
        .withColumn("common", all_of(F.col(name) > 0 for name in tables))
        .unpivot([period_col, "common"], list(tables), "table_name", "n_rows")
        .select(
            "table_name",
            period_col,
            "n_rows",
            (F.col("n_rows") > 0).alias("passed"),
            "common",
        )
    )


def compare_columns(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Classify every expected or actual column as 'missing', 'extra', 'moved' or 'ok', without reading any rows.

    `required_passed` is true if no column is missing. `exact_passed` is true if names and order match
    exactly, which also catches a leaked column.
    """
    expected_positions = {
        name: position for position, name in enumerate(expected, start=1)
    }
    actual_positions = {
        name: position for position, name in enumerate(df.columns, start=1)
    }

    def classify_column(name: str) -> str:
        if name not in actual_positions:
            return "missing"
        if name not in expected_positions:
            return "extra"
        return "ok" if expected_positions[name] == actual_positions[name] else "moved"

    check_results = (
        expected_positions.keys() <= actual_positions.keys(),
        df.columns == list(expected),
    )
    return create_local_df(
        df.sparkSession,
        [
            (
                name,
                expected_positions.get(name),
                actual_positions.get(name),
                classify_column(name),
                *check_results,
            )
            for name in expected_positions | actual_positions
        ],
        "column_name string, expected_no int, actual_no int, finding string, "
        "required_passed boolean, exact_passed boolean",
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the columns that contain nulls, with `n_nulls` and the table's `n_rows`, computed in a single pass."""
    totals_df = df.agg(
        F.count("*").alias("_n_rows"),
        *(F.count_if(F.col(name).isNull()).alias(name) for name in columns),
    )
    return (
        totals_df.unpivot("_n_rows", list(columns), "column_name", "n_nulls")
        .filter(F.col("n_nulls") > 0)
        .select("column_name", "n_nulls", F.col("_n_rows").alias("n_rows"))
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] = ()
) -> DataFrame:
    """Return keys with multiple rows. `n_versions` counts their distinct measures: 1 means the duplicates agree."""
    versions_df = df.groupBy(*keys, *measures).agg(F.count("*").alias("_copies"))
    key_counts_df = versions_df.groupBy(*keys).agg(
        F.sum("_copies").alias("n_rows"), F.count("*").alias("n_versions")
    )
    return key_counts_df.filter(F.col("n_rows") > 1)


def class_counts(
    df: DataFrame, target_col: str, min_classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return `n_classes` (counting null as a class), `has_null` and `passed` (at least `min_classes`) per group."""
    return (
        df.select(*by, target_col)
        .distinct()
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_classes"),
            (F.count("*") > F.count(target_col)).alias("has_null"),
        )
        .withColumn("passed", F.col("n_classes") >= min_classes)
    )


@dataclass(frozen=True)
class TableContract:
    """The schema and data quality constraints that a training table guarantees to its consumers."""

    name: str
    columns: tuple[str, ...]
    nullable: tuple[str, ...]
    keys: tuple[str, ...]
    target: str
    min_classes: int

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per gate, in order: `gate_no`, `gate_name`, `observed`, `passed`, `first_failure`."""
        missing_cols = [name for name in self.columns if name not in df.columns]
        n_matched = sum(
            expected == actual for expected, actual in zip(self.columns, df.columns)
        )
        n_mismatched = max(len(self.columns), len(df.columns)) - n_matched
        # Add missing columns as nulls, so that the remaining gates can still be evaluated.
        metrics_df = self._measure(
            df.withColumns({name: F.lit(None) for name in missing_cols})
        )

        gates = {
            "not_empty": (F.col("n_rows"), F.col("n_rows") > 0),
            "required_columns": (F.lit(len(missing_cols)), F.lit(not missing_cols)),
            "exact_columns": (F.lit(n_mismatched), F.lit(not n_mismatched)),
            "no_nulls": (F.col("n_nulls"), F.col("n_nulls") == 0),
            "unique_key": (F.col("n_repeated"), F.col("n_repeated") == 0),
            "min_classes": (F.col("n_classes"), F.col("n_classes") >= self.min_classes),
        }
        results, all_previous_passed = [], F.lit(True)
        for gate_no, (name, (observed, passed)) in enumerate(gates.items(), start=1):
            results.append(
                F.struct(
                    F.lit(gate_no).alias("gate_no"),
                    F.lit(name).alias("gate_name"),
                    observed.cast("long").alias("observed"),
                    passed.alias("passed"),
                    (all_previous_passed & ~passed).alias("first_failure"),
                )
            )
            all_previous_passed &= passed
        return metrics_df.select(F.inline(F.array(*results)))

    def enforce(self, df: DataFrame) -> None:
        """Raise a `DataQualityError` for the first gate that `df` fails."""
        failure = self.report(df).filter("first_failure").first()
        if failure:
            raise DataQualityError(
                self.name,
                failure.gate_name,
                [{"observed": failure.observed}],
                failure.observed,
            )

    def _measure(self, df: DataFrame) -> DataFrame:
        """Compute a single row of metrics in two passes: one by class, with minimal shuffle, and one by key."""
        non_nullable_cols = [name for name in self.columns if name not in self.nullable]
        class_stats_df = df.groupBy(self.target).agg(
            F.count("*").alias("class_rows"),
            sum(
                (F.count_if(F.col(name).isNull()) for name in non_nullable_cols),
                F.lit(0),
            ).alias("class_nulls"),
        )
        duplicates_df = find_duplicate_keys(df, self.keys).select(
            F.lit(True).alias("repeated")
        )
        return class_stats_df.unionByName(duplicates_df, allowMissingColumns=True).agg(
            F.coalesce(F.sum("class_rows"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.sum("class_nulls"), F.lit(0)).alias("n_nulls"),
            F.count("repeated").alias("n_repeated"),
            F.count("class_rows").alias("n_classes"),
        )
