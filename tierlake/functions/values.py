"""Column expressions for parsing, normalising and validating scalar values."""

import operator
import unicodedata
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Non-ASCII Latin letters and their unaccented equivalents.
ACCENTED = "".join(map(chr, range(0xE0, 0x180)))
UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in ACCENTED)


def parse_double(column: str) -> Column:
    """Cast a string column to double. Placeholders such as '-' or 'n/a' become null instead of raising."""
    return F.col(column).try_cast("double")


def normalise_name(column: str) -> Column:
    """Lowercase a name and trim surrounding spaces for comparison.

    Accents, tabs and internal whitespace are preserved to avoid merging distinct places.
    """
    return F.lower(F.trim(column))


def normalise_name_fuzzy(column: str) -> Column:
    """Lowercase a name, strip accents and collapse whitespace. Use for suggestions, not as a join key."""
    unaccented = F.regexp_replace(
        F.translate(F.lower(column), ACCENTED, UNACCENTED), r"\p{M}", ""
    )
    return F.trim(F.regexp_replace(unaccented, r"[\s\p{Z}]+", " "))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if none of the columns is null. NaN counts as non-null."""
    return all_of(F.col(column).isNotNull() for column in columns)


def all_finite(columns: Iterable[str]) -> Column:
    """Return true if none of the columns is null, NaN or infinite. The result is never null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return all_of(
        F.col(column).isNotNull() & (F.abs(F.col(column).cast("double")) < float("inf"))
        for column in columns
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
