"""Lenient casts used when typing text fields: a value that does not parse becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction. Thousands separators,
# exponents and words are rejected.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An ISO calendar date with a four-digit year and two-digit month and day.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_text(c: Column | str) -> Column:
    """Text as read: no trimming, no case change."""
    return _col(c).cast("string")


def try_number(c: Column | str, precision: int, scale: int) -> Column:
    """Plain decimal text rounded half away from zero to ``scale`` places.

    NULL when the text is not a plain number or needs more than ``precision`` digits.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast(f"decimal({precision},{scale})"))


def try_integer(c: Column | str) -> Column:
    """Whole number with at most 10 digits, as ``decimal(10,0)``."""
    return try_number(c, 10, 0)


def try_decimal(c: Column | str) -> Column:
    """Number with 4 decimal places, as ``decimal(38,4)``."""
    return try_number(c, 38, 4)


def try_date(c: Column | str) -> Column:
    """A strict ``yyyy-MM-dd`` date naming a real day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


# White space trimmed from both ends of text values: space, tab, newline, vertical tab,
# form feed, carriage return.
WHITESPACE = " \t\n\u000b\f\r"


def trim_ws(c: Column | str) -> Column:
    """Text without white space at either end."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Trimmed text, with the empty string turned into NULL."""
    t = trim_ws(c)
    return F.when(t != "", t)


def iso_utc(c: Column | str) -> Column:
    """ISO-8601 text (``2024-01-02T07:48:53.073015``) read as a UTC timestamp."""
    return F.try_to_timestamp(_col(c))


def month_start(c: Column | str) -> Column:
    """First day of the (UTC) month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def round_half_up(c: Column | str, places: int) -> Column:
    """Decimal rounding half away from zero (Spark's ``round`` on decimals)."""
    return F.round(_col(c), places)
