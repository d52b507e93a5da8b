"""Column-level helpers. Each takes and returns a ``Column`` and stays inside
Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Day and month of one or two digits, a four-digit year, nothing else.
DMY_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Lap time text: minutes:seconds.millis, or hours:minutes:seconds.millis.
LAP_MINUTES_PATTERN = r"^([0-9]{1,9}):([0-9]{2})\.([0-9]{3})\z"
LAP_HOURS_PATTERN = r"^([0-9]{1,9}):([0-9]{2}):([0-9]{2})\.([0-9]{3})\z"
# Integer text, as stored for a finisher's total race time.
DIGITS_PATTERN = r"^[0-9]+\z"
# A decimal number, without the type letters, hexadecimal forms and names that casts accept too.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Prime modulus and multipliers of the portable split hash.
SPLIT_MODULUS = 1000003
SPLIT_MULTIPLIER_SQUARE = 7919
SPLIT_MULTIPLIER_LINEAR = 104729
SPLIT_OFFSET = 123
SPLIT_BUCKETS = 1000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: Column | str) -> Column:
    """Decimal text as a double; other text gives NULL."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def clean_measure(c: Column | str, token: str = "NA", fill: float = -1.0) -> Column:
    """Text measure as a double: ``token`` becomes ``fill``, numbers are read,
    other text gives NULL and NULL stays NULL, so NULL and the token differ."""
    c = col_of(c)
    return F.when(c == F.lit(token), F.lit(float(fill))).otherwise(to_double(c))


def parse_dmy_date(c: Column | str) -> Column:
    """Day/month/year text as a date.

    One- or two-digit day and month and a four-digit year are accepted, so
    ``7/1/1985`` and ``07/01/1985`` both give 1985-01-07. ISO dates,
    two-digit years, impossible dates, spaces, empty text and NULL give NULL.
    """
    c = col_of(c)
    return F.when(c.rlike(DMY_DATE_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def days_between(end: Column | str, start: Column | str) -> Column:
    return F.datediff(col_of(end), col_of(start))


def age_in_years(birth: Column | str, on: Column | str) -> Column:
    """Whole years from ``birth`` to ``on``: days over 365, rounded half up."""
    return F.round(days_between(on, birth) / F.lit(365.0), 0)


def is_missing(c: Column | str, data_type: T.DataType, tokens: Iterable[str] = ("NA", "R")) -> Column:
    """NULL for any type, NaN for floating types, an exact token for text."""
    c = col_of(c)
    test = c.isNull()
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        test = test | F.isnan(c)
    elif isinstance(data_type, T.StringType):
        tokens = list(tokens)
        if tokens:
            test = test | c.isin(tokens)
    return test


def lap_time_ms(c: Column | str) -> Column:
    """Lap time text in milliseconds; other text gives NULL."""
    c = col_of(c)

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(c, pattern, idx).try_cast("bigint")

    minutes = (part(LAP_MINUTES_PATTERN, 1) * 60 + part(LAP_MINUTES_PATTERN, 2)) * 1000 + part(
        LAP_MINUTES_PATTERN, 3
    )
    hours = (
        (part(LAP_HOURS_PATTERN, 1) * 60 + part(LAP_HOURS_PATTERN, 2)) * 60
        + part(LAP_HOURS_PATTERN, 3)
    ) * 1000 + part(LAP_HOURS_PATTERN, 4)
    return (
        F.when(c.rlike(LAP_MINUTES_PATTERN), minutes)
        .when(c.rlike(LAP_HOURS_PATTERN), hours)
        .cast("bigint")
    )


def is_lap_time_text(c: Column | str) -> Column:
    c = col_of(c)
    return F.coalesce(c.rlike(LAP_MINUTES_PATTERN) | c.rlike(LAP_HOURS_PATTERN), F.lit(False))


def split_bucket(key: Column | str) -> Column:
    """Repeatable bucket 0-999 of an integer key.

    A quadratic hash modulo a prime: the same key always lands in the same
    bucket, whatever the partitioning, row order or cluster size.
    """
    h = F.pmod(col_of(key), F.lit(SPLIT_MODULUS))
    mixed = (h * h) % SPLIT_MODULUS * SPLIT_MULTIPLIER_SQUARE + h * SPLIT_MULTIPLIER_LINEAR + SPLIT_OFFSET
    return ((mixed % SPLIT_MODULUS) % SPLIT_BUCKETS).cast("int")


def rounded_ratio(a: Column | str, b: Column | str, scale: int = 0) -> Column:
    return F.round(F.try_divide(col_of(a), col_of(b)), scale)
