"""Tier, rank and row number queries that scale to year partitions of any size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.labels import bucket_label
from tierlake.functions.values import all_finite
from tierlake.operators.quantiles import (
    approx_tier_sizes,
    tier_agreement,
    with_approx_rank,
)
from tierlake.operators.ranking import with_ntile, with_percent_rank, with_row_number
from tierlake.queries.inputs import (
    ANALYSIS,
    CLEANED_SOURCES_SQL,
    filter_analysis_years,
    density,
    income,
    prices,
    read_table,
)
from tierlake.schemas import CODE, NAME, PANEL_KEY, YEAR


def period_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each density row its net density tertile within its year, as a bucket number and a tier name."""
    density_df = density(spark, data_dir).select(*PANEL_KEY, "density_net")
    tiered_df = with_ntile(
        density_df, [YEAR], ["density_net", CODE], len(ANALYSIS.tiers), "bucket_no"
    )
    return tiered_df.withColumn(
        "tier", bucket_label(F.col("bucket_no"), ANALYSIS.tiers)
    )


DENSITY_TIERS_SQL = """
SELECT neigh_code, data_year, density_net,
       ntile(3) OVER (PARTITION BY data_year ORDER BY density_net NULLS FIRST, neigh_code NULLS FIRST)::INT
           AS bucket_no,
       ['low', 'mid', 'high'][bucket_no] AS tier
FROM density_rows"""


def period_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each income index's percent rank within its year, from 0 (lowest) to 1. Ties share a rank."""
    income_df = income(spark, data_dir).select(*PANEL_KEY, "rfd_index")
    return with_percent_rank(income_df, [YEAR], "rfd_index", "income_rank")


INCOME_RANKS_SQL = f"""
WITH {CLEANED_SOURCES_SQL}
SELECT neigh_code, data_year, rfd_index,
       percent_rank() OVER (PARTITION BY data_year ORDER BY rfd_index) AS income_rank
FROM income"""


def canonical_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the training rows deterministically by their values, independent of file layout."""
    # The table's leading columns include its key, so no further tie-breakers are needed.
    order_cols = (CODE, NAME, "district_code", YEAR)
    training_df = read_table(spark, data_dir, "training_rows").select(*order_cols)
    return with_row_number(training_df, [], order_cols, "row_no").select(
        "row_no", *order_cols
    )


CANONICAL_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY neigh_code, neigh_name NULLS FIRST, district_code, data_year) AS row_no,
       neigh_code, neigh_name, district_code, data_year
FROM training_rows"""


def tier_method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare equal-frequency and threshold-based binning to show how many prices would change tier."""
    prices_df = filter_analysis_years(prices(spark, data_dir)).filter(
        all_finite(["per_meter"])
    )
    return tier_agreement(prices_df, YEAR, "per_meter", ANALYSIS.tiers).select(
        YEAR,
        "count_tier",
        "threshold_tier",
        F.col("n_rows").alias("n_prices"),
        F.col("cuts")[0].alias("low_cut"),
        F.col("cuts")[1].alias("high_cut"),
    )


TIER_AGREEMENT_SQL = f"""
WITH {CLEANED_SOURCES_SQL}, placed AS (
    SELECT data_year, per_meter, row_number() OVER (PARTITION BY data_year ORDER BY per_meter) AS place,
           count(*) OVER (PARTITION BY data_year) AS n
    FROM prices WHERE isfinite(per_meter)
), cuts AS (
    SELECT data_year, max(per_meter) FILTER (place = ceil(n / 3)) AS low_cut,
           max(per_meter) FILTER (place = ceil(2 * n / 3)) AS high_cut
    FROM placed GROUP BY ALL
)
SELECT data_year,
       CASE WHEN place <= ceil(n / 3) THEN 'low' WHEN place <= ceil(2 * n / 3) THEN 'mid' ELSE 'high' END
           AS count_tier,
       CASE WHEN per_meter <= low_cut THEN 'low' WHEN per_meter <= high_cut THEN 'mid' ELSE 'high' END
           AS threshold_tier,
       count(*) AS n_prices, low_cut, high_cut
FROM placed JOIN cuts USING (data_year) GROUP BY ALL"""


def approx_tier_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's two price thresholds with a quantile sketch and return exact counts per tier."""
    prices_df = prices(spark, data_dir).filter(all_finite(["per_meter"]))
    return approx_tier_sizes(prices_df, YEAR, "per_meter", len(ANALYSIS.tiers)).select(
        YEAR,
        F.col("n_rows").alias("n_prices"),
        F.col("cuts")[0].alias("low_cut"),
        F.col("cuts")[1].alias("high_cut"),
        *(
            F.col("sizes")[index].alias(f"n_{tier}")
            for index, tier in enumerate(ANALYSIS.tiers)
        ),
    )


def approx_income_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each income's rank within its year, without sorting or shuffling the rows."""
    income_df = (
        income(spark, data_dir)
        .filter(all_finite([YEAR, "rfd_index"]))
        .select(*PANEL_KEY, "rfd_index")
    )
    return with_approx_rank(income_df, YEAR, "rfd_index", "income_rank")
