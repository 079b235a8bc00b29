"""Formatting: clean each landed source independently, and store it flattened and partitioned by year.

This stage does not filter to the years under analysis or deduplicate rows: downstream consumers decide
which version of a row to use.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake import schemas
from tierlake.functions.values import all_not_null, parse_double
from tierlake.operators.cleaning import (
    Rules,
    first_failed_rule,
    flatten_history,
    filter_valid_rows,
)
from tierlake.operators.joins import union_tables
from tierlake.runtime.threads import map_concurrently
from tierlake.schemas import CODE, NAME, YEAR
from tierlake.settings import AnalysisConfig
from tierlake.sources.files import ALL, source_names
from tierlake.sources.lake import FORMATTED, LANDING, Lake
from tierlake.sources.tables import BuildReport

# Cleaning functions by source name. Each takes landed rows and returns at least the formatted table's columns.
Cleaners = Mapping[str, Callable[[DataFrame], DataFrame]]


def code_rules(analysis: AnalysisConfig) -> Rules:
    return {
        "null_code": F.col(CODE).isNotNull(),
        "unknown_area": F.col(CODE) != analysis.unknown_area_code,
    }


def income_rules(analysis: AnalysisConfig) -> Rules:
    return {**code_rules(analysis), "bad_index": parse_double("rfd_raw").isNotNull()}


def price_rules() -> Rules:
    return {"incomplete": all_not_null([YEAR, "per_meter"])}


def clean_income(
    landed: DataFrame,
    analysis: AnalysisConfig = AnalysisConfig(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return rows with a valid neighbourhood code and numeric income index. `keep` lists extra columns to retain."""
    valid_df = filter_valid_rows(landed, income_rules(analysis))
    return valid_df.withColumn("rfd_index", parse_double("rfd_raw")).select(
        *schemas.INCOME.names, *keep
    )


def clean_density(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the key and measure columns without filtering rows."""
    return landed.select(*schemas.DENSITY.names, *keep)


def clean_price(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten to one row per name and yearly price. The source id is dropped because it is not an official code."""
    prices_df = flatten_history(landed, "info", [NAME, *keep])
    return filter_valid_rows(prices_df, price_rules()).select(
        *schemas.PRICE.names, *keep
    )


def format_landed(
    lake: Lake,
    source: str = ALL,
    *,
    force: bool = False,
    analysis: AnalysisConfig = AnalysisConfig(),
    landed: Mapping[str, DataFrame] | None = None,
    cleaners: Cleaners | None = None,
) -> dict[str, BuildReport]:
    """Clean one or all sources, overwriting every year of each formatted table.

    Complete tables are skipped unless `force` is set. Input comes from the lake's landing zone, or from
    `landed` if provided. `cleaners` overrides the default cleaning function for the given sources.
    """
    defaults = {
        "income": lambda df: clean_income(df, analysis),
        "density": clean_density,
        "price": clean_price,
    }
    cleaners = {**defaults, **(cleaners or {})}
    if unknown_sources := cleaners.keys() - defaults.keys():
        raise ValueError(
            f"there are cleaners for {sorted(unknown_sources)}, but the sources are {list(defaults)}"
        )

    def format_source(name: str) -> BuildReport:
        return lake.table(FORMATTED, name).build(
            lambda: cleaners[name](
                landed[name] if landed else lake.read(LANDING, name)
            ),
            force,
        )

    names = source_names(source)
    return dict(zip(names, map_concurrently(lake.spark, format_source, names)))


def count_cleaning_outcomes(
    landed: Mapping[str, DataFrame], analysis: AnalysisConfig = AnalysisConfig()
) -> DataFrame:
    """Count each source's items by outcome (`fate`): the first cleaning rule they fail, or 'kept'.

    An item is a row or a yearly price; a price record with no history counts as one item.
    """
    yearly_prices_df = landed["price"].select(
        (F.size("info") > 0).alias("has_history"), F.inline_outer("info")
    )
    source_checks = {
        "income": (landed["income"], income_rules(analysis)),
        "density": (landed["density"], {}),
        "price": (
            yearly_prices_df,
            {"no_history": F.col("has_history"), **price_rules()},
        ),
    }
    year_rules = {
        "outside_years": F.col(YEAR).between(analysis.first_year, analysis.last_year)
    }
    outcomes = {
        name: df.select(
            F.coalesce(first_failed_rule({**rules, **year_rules}), F.lit("kept")).alias(
                "fate"
            )
        )
        for name, (df, rules) in source_checks.items()
    }
    return (
        union_tables(outcomes, "source_name")
        .groupBy("source_name", "fate")
        .agg(F.count("*").alias("n_items"))
    )
