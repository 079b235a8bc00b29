"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build a large array as a single plan node that the optimiser constant-folds into a literal."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row even if `func` references it in a loop over an array."""
    return F.transform(F.array(value), func)[0]
