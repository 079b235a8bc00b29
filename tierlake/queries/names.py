"""Queries that match prices to official neighbourhood codes by name and report unresolved or ambiguous names."""

from pyspark.sql import DataFrame, SparkSession

from tierlake.operators import names
from tierlake.operators.gates import enforce, sample_failures
from tierlake.queries.inputs import (
    CLEANED_SOURCES_SQL,
    filter_analysis_years,
    income,
    prices,
    read_table,
)
from tierlake.schemas import CODE, NAME, YEAR


def _load_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.build_name_map(
        filter_analysis_years(income(spark, data_dir)), CODE, NAME
    )


def name_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the official code and number of distinct spellings for each normalised name."""
    return names.count_name_spellings(
        filter_analysis_years(income(spark, data_dir)), CODE, NAME
    )


NAME_DIMENSION_SQL = f"""
WITH {CLEANED_SOURCES_SQL}
SELECT neigh_code, lower(trim(neigh_name, ' ')) AS name_key, count(DISTINCT neigh_name) AS n_spellings
FROM income WHERE data_year BETWEEN 2013 AND 2017 AND neigh_name IS NOT NULL GROUP BY ALL"""


def resolve_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each yearly price to every code that matches its name. Unmatched prices get a null code."""
    return names.resolve_codes(
        filter_analysis_years(prices(spark, data_dir)),
        _load_name_map(spark, data_dir),
        NAME,
    )


RESOLVED_PRICES_SQL = f"""
WITH {CLEANED_SOURCES_SQL}
SELECT neigh_name, data_year, per_meter, neigh_code FROM prices LEFT JOIN name_map USING (name_key)"""


def unresolved_names(
    spark: SparkSession, data_dir: str, enforced: bool = False
) -> DataFrame:
    """Report price source names with no matching code, with the count and year range of the affected prices."""
    unresolved_df = names.find_unresolved_names(
        filter_analysis_years(prices(spark, data_dir)),
        _load_name_map(spark, data_dir),
        NAME,
        YEAR,
    )
    if enforced:
        enforce(unresolved_df.select(NAME), "price", names.UNRESOLVED_NAMES)
    return unresolved_df.toDF(NAME, "n_prices", "first_year", "last_year")


UNRESOLVED_NAMES_SQL = f"""
WITH {CLEANED_SOURCES_SQL}
SELECT neigh_name, count(*) AS n_prices, min(data_year) AS first_year, max(data_year) AS last_year
FROM prices ANTI JOIN name_map USING (name_key) GROUP BY ALL"""


def offender_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five unresolved names that a strict build would include in its error message."""
    return sample_failures(unresolved_names(spark, data_dir).select(NAME))


UNRESOLVED_NAME_SAMPLE_SQL = (
    f"SELECT neigh_name FROM ({UNRESOLVED_NAMES_SQL}) ORDER BY 1 NULLS FIRST LIMIT 5"
)


def suggest_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely code, if any, for each unresolved name, for manual review.

    Matches against names from all years, so outdated names are recognised too. Nothing is applied automatically.
    """
    unresolved_df = unresolved_names(spark, data_dir).select(NAME, "n_prices")
    return names.with_suggested_code(unresolved_df, income(spark, data_dir), CODE, NAME)


_FUZZY_NAME_KEY_SQL = (
    r"trim(regexp_replace(strip_accents(lower(neigh_name)), '[\s\p{Z}]+', ' ', 'g'))"
)

SUGGESTED_MATCHES_SQL = f"""
WITH {CLEANED_SOURCES_SQL}
SELECT neigh_name, n_prices, count(neigh_code) AS n_codes, if(n_codes = 1, min(neigh_code), NULL) AS neigh_code
FROM ({UNRESOLVED_NAMES_SQL})
LEFT JOIN (SELECT DISTINCT neigh_code, {_FUZZY_NAME_KEY_SQL} AS loose_key FROM income) ON loose_key = {_FUZZY_NAME_KEY_SQL}
GROUP BY neigh_name, n_prices"""


def ambiguous_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report names that map to multiple codes, with the number of prices that would join to each code."""
    ambiguous_df = names.find_ambiguous_names(
        filter_analysis_years(prices(spark, data_dir)),
        _load_name_map(spark, data_dir),
        NAME,
    )
    return ambiguous_df.select(
        names.NAME_KEY, CODE, "n_codes", "n_rows"
    ).withColumnRenamed("n_rows", "n_prices")


AMBIGUOUS_NAMES_SQL = f"""
WITH {CLEANED_SOURCES_SQL}
SELECT name_key, neigh_code, count(*) OVER (PARTITION BY name_key) AS n_codes,
       (SELECT count(*) FROM prices WHERE prices.name_key = name_map.name_key) AS n_prices
FROM name_map QUALIFY n_codes > 1"""


def price_id_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price source IDs that equal the official code, per district. Few do, so the name is the join key."""
    prices_df = read_table(spark, data_dir, "price_records")
    return names.id_alignment(
        prices_df,
        _load_name_map(spark, data_dir),
        NAME,
        "price_id",
        CODE,
        by="district_id",
    )


ID_ALIGNMENT_SQL = f"""
WITH {CLEANED_SOURCES_SQL}
SELECT district_id, count(*) AS n_records, count(codes) AS n_resolved,
       count(*) FILTER (list_contains(codes, price_id)) AS n_aligned
FROM price_records
LEFT JOIN (SELECT name_key, list(neigh_code) AS codes FROM name_map GROUP BY ALL)
    ON name_key = lower(trim(neigh_name, ' '))
GROUP BY ALL"""
