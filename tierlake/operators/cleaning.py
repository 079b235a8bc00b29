"""Row-level cleaning transformations. None of them shuffle, and all support streaming DataFrames."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.functions.values import all_of

# Maps each failure reason to the condition that a valid row must satisfy, in evaluation order.
Rules = Mapping[str, Column]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order and cast them to its types. Values that fail the cast become null."""
    actual_types = dict(df.dtypes)
    return df.select(
        *(
            (
                field.name
                if actual_types.get(field.name) == field.dataType.simpleString()
                else F.col(field.name).try_cast(field.dataType).alias(field.name)
            )
            for field in schema
        )
    )


def with_load_timestamp(
    df: DataFrame, output_col: str, load_time: datetime | None = None
) -> DataFrame:
    """Add one timestamp for the whole load: the current time, or `load_time` when replaying an earlier load."""
    return df.withColumn(
        output_col, F.current_timestamp() if load_time is None else F.lit(load_time)
    )


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that satisfy every rule. A rule that evaluates to null counts as failed."""
    return df.filter(all_of(rules.values()))


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule that a row fails, or null for rows that `filter_valid_rows` keeps."""
    return F.coalesce(
        *(F.when(~rule.eqNullSafe(True), reason) for reason, rule in rules.items())
    )


def flatten_history(df: DataFrame, history_col: str, keep: Sequence[str]) -> DataFrame:
    """Explode an array of structs into one row per element, with the struct fields after the `keep` columns."""
    return df.select(*keep, F.inline(history_col))


def filter_period_range(
    df: DataFrame, period_col: str, first: int, last: int
) -> DataFrame:
    """Return the rows with a period from `first` to `last`, inclusive. Rows with a null period are dropped."""
    return df.filter(F.col(period_col).between(first, last))
