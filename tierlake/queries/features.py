"""Queries that join the sources into the feature table and publish it."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.gates import DataQualityError
from tierlake.operators.joins import union_tables
from tierlake.operators.versions import latest_per_key
from tierlake.plans.corrections import latest_density
from tierlake.plans.features import build_features
from tierlake.plans.formatting import clean_income, format_landed
from tierlake.plans.panel import (
    REASON,
    join_sources,
    resolve_price_codes,
    build_deduplicated_panel,
    source_coverage,
)
from tierlake.plans.publishing import feature_contract, publish
from tierlake.queries.inputs import (
    ANALYSIS,
    CLEANED_SOURCES_SQL,
    TRAINING,
    read_cleaned_sources,
    read_landed_sources,
)
from tierlake.runtime.storage import create_scratch_folder
from tierlake.runtime.threads import map_concurrently
from tierlake.schemas import LOAD_TIME, NAME, PANEL, PANEL_KEY, YEAR
from tierlake.settings import AnalysisConfig
from tierlake.sources.lake import EXPLOITATION, FORMATTED, LANDING, Lake

PRICE_TIERS = AnalysisConfig(
    table_name="price_tiers", tier_column="tier", rank_column="measure_rank"
)
INCOME_TIERS = replace(
    PRICE_TIERS,
    table_name="income_tiers",
    first_year=2014,
    last_year=2016,
    tier_measure="rfd_index",
    tiers=("q1", "q2", "q3", "q4", "q5"),
    rank_measure="density_net",
)


def join_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join income, density and price on neighbourhood and year."""
    resolved_sources, _ = resolve_price_codes(
        read_cleaned_sources(spark, data_dir).within(ANALYSIS)
    )
    return join_sources(resolved_sources).select(
        *PANEL_KEY, NAME, "district_code", *TRAINING.numeric, "per_meter"
    )


PANEL_SQL = f"""
WITH {CLEANED_SOURCES_SQL}
SELECT neigh_code, data_year, income.neigh_name, income.district_code, rfd_index,
       population, density_gross, density_net, surface, per_meter
FROM prices
JOIN name_map USING (name_key)
JOIN income USING (neigh_code, data_year)
JOIN density_rows USING (neigh_code, data_year)"""


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count neighbourhoods by year and source coverage to show what the three-way join drops."""
    sources = read_cleaned_sources(spark, data_dir)
    return source_coverage(sources, sources.within(ANALYSIS).names()).withColumnRenamed(
        "n_entities", "n_codes"
    )


PANEL_COVERAGE_SQL = f"""
WITH {CLEANED_SOURCES_SQL}, held AS (
    SELECT neigh_code, data_year, 'income' AS source_name FROM income
    UNION SELECT neigh_code, data_year, 'density' FROM density_rows
    UNION SELECT neigh_code, data_year, 'price' FROM all_prices JOIN name_map USING (name_key)
)
SELECT data_year, 'income' IN holders AS has_income, 'density' IN holders AS has_density,
       'price' IN holders AS has_price, count(*) AS n_codes
FROM (SELECT neigh_code, data_year, list(source_name) AS holders FROM held GROUP BY ALL)
WHERE neigh_code IS NOT NULL AND data_year IS NOT NULL GROUP BY ALL"""


def build_feature_table(
    spark: SparkSession, data_dir: str, strict_names: bool = False
) -> DataFrame:
    """Return all joined rows with yearly price tier and income rank, before quality gates and without the price."""
    return build_features(
        read_cleaned_sources(spark, data_dir),
        set_aside=False,
        strict_names=strict_names,
    ).rows


_TIERED_SQL = """
SELECT neigh_code, neigh_name, district_code, data_year, rfd_index,
       population, density_gross, density_net, surface,
       percent_rank() OVER (PARTITION BY data_year ORDER BY rfd_index) AS income_rank,
       ['low', 'mid', 'high'][ntile(3) OVER (
           PARTITION BY data_year
           ORDER BY per_meter, neigh_code, neigh_name NULLS FIRST, district_code NULLS FIRST, rfd_index,
                    population NULLS FIRST, density_gross NULLS FIRST, density_net NULLS FIRST,
                    surface NULLS FIRST
       )] AS price_tier"""

CANDIDATE_FEATURES_SQL = f"{_TIERED_SQL} FROM ({PANEL_SQL})"


def set_aside_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbourhood-year keys that publishing would quarantine as 'conflicting' or 'incomplete'."""
    resolved_sources, _ = resolve_price_codes(
        read_cleaned_sources(spark, data_dir).within(ANALYSIS)
    )
    return (
        build_deduplicated_panel(resolved_sources)
        .filter(F.col(REASON).isNotNull())
        .select(*PANEL_KEY, REASON)
    )


_VALIDATED_PANEL_SQL = f"""
SELECT *, CASE WHEN count(*) OVER (PARTITION BY neigh_code, data_year) > 1 THEN 'conflicting'
               WHEN district_code IS NULL OR population IS NULL OR density_gross IS NULL
                    OR density_net IS NULL OR surface IS NULL THEN 'incomplete' END AS reason
FROM (SELECT DISTINCT * FROM ({PANEL_SQL}))"""

QUARANTINED_KEYS_SQL = f"""
SELECT DISTINCT neigh_code, data_year, reason FROM ({_VALIDATED_PANEL_SQL}) WHERE reason IS NOT NULL"""


def publish_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one complete, validated row per neighbourhood and year, and return the stored table."""
    return publish(
        Lake.temporary(spark), sources=read_cleaned_sources(spark, data_dir)
    ).table.read()


PUBLISHED_FEATURES_SQL = (
    f"{_TIERED_SQL} FROM ({_VALIDATED_PANEL_SQL}) WHERE reason IS NULL"
)


def publish_configured_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish price tertiles and income quintiles from one formatted zone, using a separate path for each zone."""
    zone_paths = {
        zone: create_scratch_folder(spark, zone)
        for zone in (LANDING, FORMATTED, EXPLOITATION)
    }
    lake = replace(Lake.temporary(spark), zones=zone_paths)
    landed = read_landed_sources(spark, data_dir)
    map_concurrently(
        spark, lambda name: lake.table(LANDING, name).overwrite(landed[name]), landed
    )
    format_landed(lake)
    analyses = [PRICE_TIERS, INCOME_TIERS]
    reports = map_concurrently(
        spark, lambda analysis: publish(lake, analysis=analysis), analyses
    )
    published = {
        analysis.table_name: report.table.read()
        for analysis, report in zip(analyses, reports)
    }
    return union_tables(published, "table_name").select(
        "table_name", *PANEL.names, "measure_rank", "tier"
    )


CONFIGURED_ANALYSES_SQL = f"""
SELECT 'price_tiers' AS table_name, * EXCLUDE (income_rank, price_tier), NULL::DOUBLE AS per_meter,
       income_rank AS measure_rank, price_tier AS tier
FROM ({PUBLISHED_FEATURES_SQL})
UNION ALL
SELECT 'income_tiers', neigh_code, neigh_name, district_code, data_year, NULL, population, density_gross,
       density_net, surface, per_meter, percent_rank() OVER (PARTITION BY data_year ORDER BY density_net),
       'q' || ntile(5) OVER (PARTITION BY data_year ORDER BY rfd_index, neigh_code)
FROM ({_VALIDATED_PANEL_SQL.replace("2013 AND 2017", "2014 AND 2016")}) WHERE reason IS NULL"""


def clean_income_with_corrections(landed: DataFrame) -> DataFrame:
    """Clean income data, parsing decimal commas and keeping the latest valid row per neighbourhood and year."""
    valid_df = clean_income(
        landed.withColumn("rfd_raw", F.translate("rfd_raw", ",", ".")),
        ANALYSIS,
        keep=[LOAD_TIME],
    )
    return latest_per_key(
        valid_df.filter(F.isnotnull(YEAR)),
        PANEL_KEY,
        [LOAD_TIME, "rfd_index", "district_code", NAME],
    )


def publish_with_supplied_cleaners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature table, applying corrections during formatting so they do not cause key conflicts."""
    lake = Lake.temporary(spark)
    cleaners = {"income": clean_income_with_corrections, "density": latest_density}
    format_landed(lake, landed=read_landed_sources(spark, data_dir), cleaners=cleaners)
    return publish(lake).table.read()


CORRECTED_FEATURES_SQL = f"""
WITH latest_income AS (
    FROM (SELECT * REPLACE (replace(rfd_raw, ',', '.') AS rfd_raw) FROM income_rows)
    WHERE TRY_CAST(rfd_raw AS DOUBLE) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY neigh_code, data_year
        ORDER BY ingested_at DESC, TRY_CAST(rfd_raw AS DOUBLE) DESC, district_code DESC NULLS LAST,
                 neigh_name DESC NULLS LAST
    ) = 1
), latest_density AS (
    FROM density_rows
    QUALIFY row_number() OVER (
        PARTITION BY neigh_code, data_year
        ORDER BY ingested_at DESC, population DESC NULLS LAST, density_gross DESC NULLS LAST,
                 density_net DESC NULLS LAST, surface DESC NULLS LAST
    ) = 1
)
FROM (WITH income_rows AS (FROM latest_income), density_rows AS (FROM latest_density) FROM ({PUBLISHED_FEATURES_SQL}))
"""


def contract_report(
    spark: SparkSession, data_dir: str, enforced: bool = False
) -> DataFrame:
    """Report each quality gate's result on the candidate table, flagging the first that would block publishing."""
    candidate_df = build_feature_table(spark, data_dir)
    if enforced:
        feature_contract().enforce(candidate_df)
    return feature_contract().report(candidate_df)


GATE_RESULTS_SQL = f"""
WITH candidate AS ({CANDIDATE_FEATURES_SQL}), gates (gate_no, gate_name, observed) AS (
    SELECT 1, 'not_empty', count(*) FROM candidate
    UNION ALL SELECT 2, 'required_columns', 0
    UNION ALL SELECT 3, 'exact_columns', 0
    UNION ALL
    SELECT 4, 'no_nulls', 10 * count(*) - count(neigh_code) - count(district_code) - count(data_year)
           - count(rfd_index) - count(population) - count(density_gross) - count(density_net)
           - count(surface) - count(income_rank) - count(price_tier)
    FROM candidate
    UNION ALL
    SELECT 5, 'unique_key', count(*)
    FROM (SELECT 1 FROM candidate GROUP BY neigh_code, data_year HAVING count(*) > 1)
    UNION ALL SELECT 6, 'min_classes', count(DISTINCT price_tier) FROM candidate
), verdicts AS (
    SELECT *, CASE gate_no WHEN 1 THEN observed > 0 WHEN 6 THEN observed >= 3 ELSE observed = 0 END AS passed
    FROM gates
)
SELECT *, gate_no IS NOT DISTINCT FROM (SELECT min(gate_no) FROM verdicts WHERE NOT passed) AS first_failure
FROM verdicts"""


def publish_refused_keeps_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, force a rebuild with quarantining disabled, and summarise the table that readers see afterwards.

    `failed_gate` is the quality gate that rejected the rebuild, or null if the rebuild succeeded.
    """
    lake = Lake.temporary(spark)
    sources = read_cleaned_sources(spark, data_dir)
    table = publish(lake, sources=sources).table
    failed_gate = None
    try:
        publish(lake, force=True, set_aside=False, sources=sources)
    except DataQualityError as error:
        failed_gate = error.gate
    return (
        table.read()
        .groupBy(YEAR, ANALYSIS.tier_column)
        .agg(
            F.count("*").alias("n_rows"), F.sum("population").alias("total_population")
        )
        .withColumn("failed_gate", F.lit(failed_gate).cast("string"))
    )


TABLE_AFTER_REBUILD_SQL = f"""
WITH refusal AS (SELECT max(gate_name) AS failed_gate FROM ({GATE_RESULTS_SQL}) WHERE first_failure)
SELECT data_year, price_tier, count(*) AS n_rows, sum(population)::BIGINT AS total_population,
       (FROM refusal) AS failed_gate
FROM (
    SELECT * FROM ({PUBLISHED_FEATURES_SQL}) WHERE (FROM refusal) IS NOT NULL
    UNION ALL SELECT * FROM ({CANDIDATE_FEATURES_SQL}) WHERE (FROM refusal) IS NULL
)
GROUP BY data_year, price_tier"""
