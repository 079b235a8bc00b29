"""Reports for each data quality gate. With `enforced`, a failure raises a `DataQualityError` instead."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake import schemas
from tierlake.operators import gates
from tierlake.operators.joins import union_tables
from tierlake.queries.inputs import (
    ANALYSIS,
    CLEANED_SOURCES_SQL,
    read_cleaned_sources,
    density,
    income,
    read_with_inferred_schema,
    read_table,
)
from tierlake.schemas import NAME, PANEL_KEY, YEAR
from tierlake.settings import DENSITY_FEATURES, INCOME_FEATURES

# From the first year of the income source to the last year of the density source.
PUBLISHED_YEARS = (2007, 2021)
OPTIONAL_COLUMNS = (NAME, "district_name")


def _combine_findings(
    findings: dict[str, DataFrame], source_col: str, gate: str, enforced: bool
) -> DataFrame:
    if enforced:
        for table, findings_df in findings.items():
            gates.enforce(findings_df, table, gate)
    return union_tables(findings, source_col)


def gate_not_empty(
    spark: SparkSession, data_dir: str, enforced: bool = False
) -> DataFrame:
    """Count cleaned rows per source and year to show which years can be analysed."""
    counts_df = gates.count_rows_per_period(
        read_cleaned_sources(spark, data_dir)._asdict(), YEAR, *PUBLISHED_YEARS
    )
    findings_df = counts_df.withColumnsRenamed(
        {"table_name": "source_name", "common": "common_year"}
    )
    if enforced and (failure := gates.sample_failures(findings_df).first()):
        raise gates.DataQualityError(
            failure.source_name, "not_empty", [failure.asDict()]
        )
    return findings_df


ROWS_PER_YEAR_SQL = f"""
WITH {CLEANED_SOURCES_SQL}, items AS (
    SELECT 'income' AS source_name, data_year, 1 AS n FROM income
    UNION ALL SELECT 'density', data_year, 1 FROM density_rows
    UNION ALL SELECT 'price', data_year, 1 FROM all_prices
    UNION ALL SELECT unnest(['income', 'density', 'price']), range::INT, 0 FROM range(2007, 2022)
)
SELECT source_name, data_year, sum(n)::BIGINT AS n_rows, sum(n) > 0 AS passed,
       min(sum(n)) OVER (PARTITION BY data_year) > 0 AS common_year
FROM items WHERE data_year BETWEEN 2007 AND 2021 GROUP BY source_name, data_year"""


def gate_columns(
    spark: SparkSession, data_dir: str, enforced: bool = False
) -> DataFrame:
    """Compare the columns of the training and density tables against the feature table schema."""
    findings = {
        table: gates.compare_columns(
            read_with_inferred_schema(spark, data_dir, table), schemas.FEATURES.names
        )
        for table in ("training_rows", "density_rows")
    }
    if enforced:
        for table, findings_df in findings.items():
            gates.enforce(
                findings_df.filter(F.col("finding") == "missing"),
                table,
                "required_columns",
            )
            gates.enforce(
                findings_df.filter(F.col("finding") != "ok"), table, "exact_columns"
            )
    return union_tables(findings, "table_name")


COLUMN_FINDINGS_SQL = f"""
WITH listed AS (
    SELECT 'training_rows' AS table_name, list(column_name) AS actual FROM (DESCRIBE training_rows)
    UNION ALL SELECT 'density_rows', list(column_name) FROM (DESCRIBE density_rows)
), placed AS (
    SELECT table_name, column_name, list_position(expected, column_name) AS expected_no,
           list_position(actual, column_name) AS actual_no,
           CASE WHEN actual_no IS NULL THEN 'missing' WHEN expected_no IS NULL THEN 'extra'
                WHEN expected_no <> actual_no THEN 'moved' ELSE 'ok' END AS finding
    FROM (
        SELECT *, unnest(list_distinct(expected || actual)) AS column_name
        FROM (SELECT *, {schemas.FEATURES.names} AS expected FROM listed)
    )
)
SELECT *, bool_and(finding <> 'missing') OVER (PARTITION BY table_name) AS required_passed,
       bool_and(finding = 'ok') OVER (PARTITION BY table_name) AS exact_passed
FROM placed"""


def gate_null_counts(
    spark: SparkSession, data_dir: str, enforced: bool = False
) -> DataFrame:
    """Report the required columns that contain nulls in the landed income and density tables."""
    findings = {}
    for table in ("income_rows", "density_rows"):
        df = read_table(spark, data_dir, table).drop(*OPTIONAL_COLUMNS)
        findings[table] = gates.null_counts(df, df.columns)
    return _combine_findings(findings, "table_name", "no_nulls", enforced)


NULL_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, n_rows - n_filled AS n_nulls, n_rows
    FROM (
        UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (neigh_name, district_name))) FROM {table})
        ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_filled
    )
    WHERE n_filled < n_rows""" for table in ("income_rows", "density_rows"))


def gate_duplicate_keys(
    spark: SparkSession, data_dir: str, enforced: bool = False
) -> DataFrame:
    """Report duplicate neighbourhood-year keys in each source, with the number of distinct versions of each."""
    findings = {
        "income": gates.find_duplicate_keys(
            income(spark, data_dir), PANEL_KEY, INCOME_FEATURES
        ),
        "density": gates.find_duplicate_keys(
            density(spark, data_dir), PANEL_KEY, DENSITY_FEATURES
        ),
    }
    return _combine_findings(findings, "source_name", "unique_key", enforced)


DUPLICATE_KEYS_SQL = f"""
WITH {CLEANED_SOURCES_SQL}
SELECT 'income' AS source_name, neigh_code, data_year, count(*) AS n_rows,
       count(DISTINCT rfd_index) AS n_versions
FROM income GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'density', neigh_code, data_year, count(*),
       count(DISTINCT (population, density_gross, density_net, surface))
FROM density_rows GROUP BY ALL HAVING count(*) > 1"""


def gate_min_classes(
    spark: SparkSession, data_dir: str, enforced: bool = False
) -> DataFrame:
    """Check that each run was evaluated on at least as many classes as there are tiers."""
    scored_df = read_table(spark, data_dir, "scored_rows")
    findings_df = gates.class_counts(
        scored_df, "label_index", len(ANALYSIS.tiers), by=["run_id"]
    )
    if enforced:
        gates.enforce(findings_df, "scored_rows", "min_classes")
    return findings_df


CLASS_COUNTS_SQL = """
SELECT run_id, count(DISTINCT [label_index]) AS n_classes, bool_or(label_index IS NULL) AS has_null,
       n_classes >= 3 AS passed
FROM scored_rows GROUP BY run_id"""
