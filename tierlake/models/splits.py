"""Training row filters, train/validation splits and cross-validation folds.

Splits and folds are assigned by hashing the row key. They need no sort or stored assignments, a later job
can reproduce them from the table alone, and adding rows never reassigns an existing one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.hashing import hash_bucket
from tierlake.functions.values import all_finite
from tierlake.settings import TrainingConfig

SPLIT_RESOLUTION = 1_000_000


def is_usable(training: TrainingConfig) -> Column:
    """Return a predicate for rows with a label and finite numeric features."""
    return all_finite(training.numeric) & F.col(training.target).isNotNull()


def filter_usable_rows(df: DataFrame, training: TrainingConfig) -> DataFrame:
    return df.filter(is_usable(training))


def held_out(training: TrainingConfig) -> Column:
    """Return a predicate for rows in the validation set."""
    bucket = hash_bucket(training.keys, SPLIT_RESOLUTION, training.seed, "split")
    return bucket >= training.train_fraction * SPLIT_RESOLUTION


def fold_no(training: TrainingConfig, keys: Sequence[str] | None = None) -> Column:
    """Return the 1-based fold number. Rows with the same `keys` (default: the full row key) share a fold."""
    return hash_bucket(keys or training.keys, training.folds, training.seed, "fold") + 1
