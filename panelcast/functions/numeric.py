"""Parsing and normalising numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number text: optional sign, digits with an optional fraction or a
# leading point, and an optional exponent.  Anything else is not a number.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Integer text: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

INT_MIN = -2147483648
INT_MAX = 2147483647
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_text(text: Column | str) -> Column:
    """Trimmed decimal text to double; junk, empty and null text give null.

    Guarding the cast with a pattern keeps forms Spark would otherwise accept
    (``1d``, ``Infinity``) out; an exponent past the double range gives infinity.
    """
    t = F.trim(_col(text).cast("string"), F.lit(WHITE_SPACE))
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))


def parse_integer_text(text: Column | str) -> Column:
    """Trimmed integer text to a 64-bit integer, anything else null."""
    t = F.trim(_col(text).cast("string"), F.lit(WHITE_SPACE))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))


def nan_to_null(value: Column | str) -> Column:
    """NaN becomes null so it neither poisons averages nor passes comparisons."""
    c = _col(value)
    return F.when(~F.isnan(c), c)


def is_finite(value: Column | str) -> Column:
    c = _col(value)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def in_int_range_after_truncation(value: Column | str) -> Column:
    """True when truncating ``value`` toward zero gives a 32-bit integer."""
    c = _col(value)
    return (c > F.lit(float(INT_MIN) - 1.0)) & (c < F.lit(float(INT_MAX) + 1.0))


def truncate_to_int_column(value: Column | str) -> Column:
    """Truncate a finite double toward zero into an int; out-of-range gives null."""
    c = _col(value)
    return F.when(in_int_range_after_truncation(c), c.cast("int"))
