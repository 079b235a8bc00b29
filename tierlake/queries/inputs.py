"""Readers for the input tables, each a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tierlake import schemas
from tierlake.models.splits import filter_usable_rows
from tierlake.operators.cleaning import filter_period_range
from tierlake.plans.formatting import clean_density, clean_income, clean_price
from tierlake.plans.panel import Sources
from tierlake.schemas import YEAR
from tierlake.settings import AnalysisConfig, TrainingConfig
from tierlake.streaming.arrivals import read_file_stream

ANALYSIS = AnalysisConfig()
TRAINING = TrainingConfig()
LANDED_TABLES = {
    "income": "income_rows",
    "density": "density_rows",
    "price": "price_records",
}
INPUT_SCHEMAS = {
    "income_rows": schemas.LANDED_INCOME,
    "density_rows": schemas.LANDED_DENSITY,
    "price_records": schemas.LANDED_PRICE,
    "price_json_lines": schemas.TEXT_LINES,
    "training_rows": schemas.TRAINING_ROWS,
    "training_runs": schemas.RUN_SUMMARIES,
    "scored_rows": schemas.SCORED_ROWS,
    "registry_events": schemas.REGISTRY_EVENTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for reports that inspect the actual columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # A file stream requires a directory or a glob. The braces make a glob that also matches a single file.
    return read_file_stream(
        spark, f"{data_dir}/{{{name}.parquet}}", INPUT_SCHEMAS[name]
    )


def read_landed_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        source: read_table(spark, data_dir, table)
        for source, table in LANDED_TABLES.items()
    }


def income(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_income(read_table(spark, data_dir, "income_rows"), ANALYSIS)


def density(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_density(read_table(spark, data_dir, "density_rows"))


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_price(read_table(spark, data_dir, "price_records"))


def read_cleaned_sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources(
        income(spark, data_dir), density(spark, data_dir), prices(spark, data_dir)
    )


def filter_analysis_years(df: DataFrame) -> DataFrame:
    """Filter rows to the analysis year range."""
    return filter_period_range(df, YEAR, ANALYSIS.first_year, ANALYSIS.last_year)


def read_usable_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_rows(read_table(spark, data_dir, "training_rows"), TRAINING)


# Common table expressions for the cleaned sources, shared by the other SQL statements.
CLEANED_SOURCES_SQL = """
income AS (
    SELECT neigh_code, neigh_name, district_code, data_year,
           TRY_CAST(rfd_raw AS DOUBLE) AS rfd_index, ingested_at
    FROM income_rows
    WHERE neigh_code <> 99 AND TRY_CAST(rfd_raw AS DOUBLE) IS NOT NULL
), all_prices AS (
    SELECT neigh_name, lower(trim(neigh_name, ' ')) AS name_key, item.data_year, item.per_meter, ingested_at
    FROM (SELECT neigh_name, ingested_at, unnest(info) AS item FROM price_records)
    WHERE item.data_year IS NOT NULL AND item.per_meter IS NOT NULL
), prices AS (
    SELECT * FROM all_prices WHERE data_year BETWEEN 2013 AND 2017
), name_map AS (
    SELECT DISTINCT neigh_code, lower(trim(neigh_name, ' ')) AS name_key
    FROM income
    WHERE data_year BETWEEN 2013 AND 2017 AND neigh_name IS NOT NULL
)"""
