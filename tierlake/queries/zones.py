"""Clean the landed sources and write them partitioned by year."""

from pyspark.sql import DataFrame, SparkSession

from tierlake.plans.formatting import count_cleaning_outcomes, format_landed
from tierlake.queries.inputs import (
    CLEANED_SOURCES_SQL,
    LANDED_TABLES,
    filter_analysis_years,
    read_landed_sources,
    read_table,
)
from tierlake.schemas import PANEL_KEY
from tierlake.sources.lake import FORMATTED, LANDING, Lake


def _format_and_read(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    lake = Lake.temporary(spark)
    format_landed(
        lake,
        source,
        landed={source: read_table(spark, data_dir, LANDED_TABLES[source])},
    )
    return lake.read(FORMATTED, source)


def format_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write income partitioned by year with a numeric index, dropping unknown areas and placeholders."""
    return _format_and_read(spark, data_dir, "income")


FORMATTED_INCOME_SQL = (
    f"WITH {CLEANED_SOURCES_SQL} SELECT * EXCLUDE (ingested_at) FROM income"
)


def format_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all population and density rows in the canonical schema, partitioned by year."""
    return _format_and_read(spark, data_dir, "density")


FORMATTED_DENSITY_SQL = """
SELECT neigh_code, data_year, population, density_gross, density_net, surface FROM density_rows"""


def format_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten price histories to one row per name and yearly price, and write them partitioned by year."""
    return _format_and_read(spark, data_dir, "price")


FORMATTED_PRICE_SQL = f"WITH {CLEANED_SOURCES_SQL} SELECT neigh_name, data_year, per_meter FROM all_prices"


def scan_period_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition landed density by year, then read the analysis years with partition and column pruning."""
    lake = Lake.temporary(spark)
    lake.table(LANDING, "density_by_year").overwrite(
        read_table(spark, data_dir, "density_rows")
    )
    return filter_analysis_years(lake.read(LANDING, "density_by_year")).select(
        *PANEL_KEY, "population", "density_net"
    )


PERIOD_RANGE_SQL = """
SELECT neigh_code, data_year, population, density_net
FROM density_rows WHERE data_year BETWEEN 2013 AND 2017"""


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed rows dropped by each cleaning rule and those retained for analysis."""
    return count_cleaning_outcomes(read_landed_sources(spark, data_dir))


CLEANING_OUTCOMES_SQL = """
WITH items AS (
    SELECT 'income' AS source_name, data_year,
           CASE WHEN neigh_code IS NULL THEN 'null_code'
                WHEN neigh_code = 99 THEN 'unknown_area'
                WHEN TRY_CAST(rfd_raw AS DOUBLE) IS NULL THEN 'bad_index' END AS fault
    FROM income_rows
    UNION ALL SELECT 'density', data_year, NULL FROM density_rows
    UNION ALL SELECT 'price', NULL, 'no_history' FROM price_records WHERE coalesce(len(info), 0) = 0
    UNION ALL
    SELECT 'price', item.data_year,
           CASE WHEN item.data_year IS NULL OR item.per_meter IS NULL THEN 'incomplete' END
    FROM (SELECT unnest(info) AS item FROM price_records)
)
SELECT source_name, coalesce(fault, if(data_year BETWEEN 2013 AND 2017, 'kept', 'outside_years')) AS fate,
       count(*) AS n_items
FROM items GROUP BY ALL"""
