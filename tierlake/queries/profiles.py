"""Data profiling queries for class distribution, coverage and dataset versions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators import profiles
from tierlake.operators.cleaning import filter_valid_rows
from tierlake.operators.drift import population_stability_index
from tierlake.operators.joins import union_tables
from tierlake.plans.formatting import clean_income, code_rules
from tierlake.queries.inputs import (
    ANALYSIS,
    LANDED_TABLES,
    TRAINING,
    read_with_inferred_schema,
    read_table,
)
from tierlake.schemas import CODE, LOAD_TIME, PANEL_KEY, YEAR

LAST_REFRESH = datetime(2019, 1, 1, tzinfo=UTC)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and share of each price tier, per year and overall (null year)."""
    return profiles.class_balance(
        read_table(spark, data_dir, "training_rows"), YEAR, TRAINING.target
    )


CLASS_BALANCE_SQL = """
SELECT data_year, price_tier, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY data_year) AS class_share
FROM training_rows GROUP BY GROUPING SETS ((data_year, price_tier), (price_tier))"""


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count neighbourhood tier transitions between consecutive years.

    The more stable the tiers, the more a random split inflates metrics by leaking a neighbourhood's other years.
    """
    training_df = read_table(spark, data_dir, "training_rows")
    return profiles.class_transitions(
        training_df, CODE, YEAR, TRAINING.target, "previous_tier"
    )


TIER_TRANSITIONS_SQL = """
SELECT data_year, previous_tier, price_tier, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY data_year, previous_tier) AS share
FROM (
    SELECT *, lag(price_tier) OVER its_years AS previous_tier FROM training_rows
    WINDOW its_years AS (PARTITION BY neigh_code ORDER BY data_year)
    QUALIFY lag(data_year) OVER its_years = data_year - 1
)
GROUP BY data_year, previous_tier, price_tier"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's yearly population stability index against a baseline of all years before the last."""
    training_df = read_table(spark, data_dir, "training_rows")
    return population_stability_index(
        training_df, YEAR, TRAINING.numeric, ANALYSIS.last_year
    )


def approx_neighbourhood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct neighbourhood counts for income and density, per year and overall (null year)."""
    keys_by_source = {
        source: read_table(spark, data_dir, LANDED_TABLES[source]).select(*PANEL_KEY)
        for source in ("income", "density")
    }
    valid_df = filter_valid_rows(
        union_tables(keys_by_source, "source_name"), code_rules(ANALYSIS)
    ).filter(F.col(YEAR).isNotNull())
    counts_df = profiles.approx_entity_counts(valid_df, CODE, YEAR, by="source_name")
    return counts_df.withColumnRenamed("n_entities", "approx_codes")


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table's fingerprint, which is logged with each run as its dataset version."""
    return profiles.dataset_fingerprint(
        read_with_inferred_schema(spark, data_dir, "training_rows")
    )


DATASET_FINGERPRINT_SQL = """
SELECT n_rows, schema_text, left(sha256(n_rows || '|' || schema_text), 16) AS data_fingerprint
FROM (
    SELECT (SELECT count(*) FROM training_rows) AS n_rows,
           'struct<' || string_agg(column_name || ':' || CASE column_type
               WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END, ',') || '>'
               AS schema_text
    FROM (DESCRIBE training_rows)
)"""


def content_fingerprint(
    spark: SparkSession, data_dir: str, since: datetime = LAST_REFRESH
) -> DataFrame:
    """Detect the years whose current income values changed `since` a refresh, even if the row count did not."""
    income_df = clean_income(
        read_table(spark, data_dir, "income_rows"), ANALYSIS, keep=[LOAD_TIME]
    )
    valid_df = income_df.filter(F.col(YEAR).isNotNull())
    return profiles.compare_snapshots(
        valid_df, CODE, YEAR, LOAD_TIME, ["rfd_index"], F.col(LOAD_TIME) < since
    )
