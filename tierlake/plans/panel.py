"""Join the three formatted sources into a panel keyed by neighbourhood and year."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.values import all_not_null, all_of
from tierlake.operators.cleaning import first_failed_rule, filter_period_range
from tierlake.operators.joins import join_all, join_skewed
from tierlake.operators.names import build_name_map, resolve_codes
from tierlake.operators.profiles import entity_coverage
from tierlake.operators.versions import deduplicate_by_key
from tierlake.runtime.frames import materialise
from tierlake.schemas import CODE, NAME, PANEL_KEY, YEAR
from tierlake.settings import AnalysisConfig
from tierlake.sources.lake import FORMATTED, Lake

REASON = "reason"


class Sources(NamedTuple):
    """The cleaned sources. Income maps neighbourhood names to codes; prices have names but no codes."""

    income: DataFrame
    density: DataFrame
    price: DataFrame

    @classmethod
    def read(cls, lake: Lake) -> "Sources":
        return cls(*(lake.read(FORMATTED, name) for name in cls._fields))

    def within(self, analysis: AnalysisConfig) -> "Sources":
        """Filter each source to the analysis years. Partitions for other years are pruned."""
        return Sources(
            *(
                filter_period_range(df, YEAR, analysis.first_year, analysis.last_year)
                for df in self
            )
        )

    def joinable_on(self, keys: Sequence[str]) -> "Sources":
        """Drop code and year from density and price unless they are join keys. Income keeps both."""
        non_join_columns = [column for column in PANEL_KEY if column not in keys]
        return self._replace(
            density=self.density.drop(*non_join_columns),
            price=self.price.drop(*non_join_columns),
        )

    def names(self) -> DataFrame:
        """Build the lookup from name keys to official codes, using all years of the income data."""
        return build_name_map(self.income, CODE, NAME)


def resolve_price_codes(sources: Sources) -> tuple[Sources, DataFrame]:
    """Replace names with codes in the price data. Return the updated sources and the unmatched prices."""
    is_unmatched = F.col(CODE).isNull()
    resolved_df = resolve_codes(sources.price, sources.names(), NAME)
    price_df = materialise(
        resolved_df.withColumn(NAME, F.when(is_unmatched, F.col(NAME)))
    )
    return sources._replace(
        price=price_df.filter(~is_unmatched).drop(NAME)
    ), price_df.filter(is_unmatched).drop(CODE)


def join_sources(
    resolved_sources: Sources, keys: Sequence[str] = PANEL_KEY
) -> DataFrame:
    """Inner-join income, density and resolved prices on `keys`, without imputing or deduplicating."""
    return join_skewed(resolved_sources.joinable_on(keys)[::-1], keys)


def build_deduplicated_panel(
    resolved_sources: Sources, keys: Sequence[str] = PANEL_KEY
) -> DataFrame:
    """Return one row per key present in all sources, with a rejection `reason` that is null for valid rows.

    The reason is 'conflicting' if a source has differing rows for the key, and 'incomplete' if a value
    other than the name is missing. Each source is deduplicated before the join to avoid fan-out.
    """
    flags = [f"{name}_agrees" for name in resolved_sources._fields]
    panel = join_all(
        [
            deduplicate_by_key(df, keys, flag)
            for df, flag in zip(resolved_sources.joinable_on(keys), flags)
        ],
        keys,
    )
    data_columns = [column for column in panel.columns if column not in flags]
    rules = {
        "conflicting": all_of(map(F.col, flags)),
        "incomplete": all_not_null(column for column in data_columns if column != NAME),
    }
    return panel.select(*data_columns, first_failed_rule(rules).alias(REASON))


def source_coverage(sources: Sources, name_map_df: DataFrame) -> DataFrame:
    """Count neighbourhoods per year and combination of sources. The panel join keeps only those in all sources."""
    price_keys_df = resolve_codes(
        sources.price.select(NAME, YEAR).distinct(), name_map_df, NAME, "inner"
    )
    return entity_coverage(sources._replace(price=price_keys_df)._asdict(), CODE, YEAR)
