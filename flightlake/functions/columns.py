"""Small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Decimal number text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def finite(c: Column) -> Column:
    """True when a double is neither NULL nor NaN (infinities count as present)."""
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    return F.nanvl(c, F.lit(None).cast("double"))


def utc_date(seconds: Column) -> Column:
    """UTC calendar date of Unix seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def round_half_away(c: Column, digits: int = 9) -> Column:
    """Round a double to `digits` decimals, halves away from zero."""
    return F.round(c, digits)


def parse_decimal_text(text: Column) -> Column:
    """Read text as a decimal number, blanks around it ignored; empty or non-numeric text is NULL."""
    t = F.trim(text)
    return F.when(F.regexp_like(t, F.lit(DECIMAL_TEXT)), t.try_cast("double"))


def parse_integer_text(text: Column) -> Column:
    """Read text as an integer, blanks around it ignored; empty or non-integer text is NULL."""
    t = F.trim(text)
    return F.when(F.regexp_like(t, F.lit(INTEGER_TEXT)), t.try_cast("int"))
