"""Calendar features computed from integer year, month and day parts.

None of these validates the date: 30 February and month 13 are accepted, which
is why they are plain arithmetic rather than Spark's date functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Sortable 64-bit key ``year*10000 + month*100 + day``."""
    return (
        _col(year).cast("long") * F.lit(10000)
        + _col(month).cast("long") * F.lit(100)
        + _col(day).cast("long")
    )


def approx_day_of_year(month: Column | str, day: Column | str) -> Column:
    """Thirty-day-month day of year, ``(month - 1) * 30 + day``.

    Computed in 64 bits; a result beyond the int range (absurd month values) is null.
    """
    m, d = _col(month).cast("long"), _col(day).cast("long")
    return ((m - F.lit(1)) * F.lit(30) + d).try_cast("int")


def season(month: Column | str) -> Column:
    """Season number: December to February 1, March to May 2, and so on."""
    return F.floor((F.pmod(_col(month), F.lit(12)) + F.lit(3)) / F.lit(3)).cast("int")


def month_day_key(month: Column | str, day: Column | str) -> Column:
    """Month-day combination key ``month*100 + day`` (null beyond the int range)."""
    m, d = _col(month).cast("long"), _col(day).cast("long")
    return (m * F.lit(100) + d).try_cast("int")


def pseudo_weekday(key: Column | str) -> Column:
    """``DateKey mod 7``: a cheap weekday-like cycle, not the calendar weekday."""
    return F.pmod(_col(key), F.lit(7)).cast("int")


def cyclical(value: Column | str, period: float) -> tuple[Column, Column]:
    """Sine and cosine of ``2 pi value / period``."""
    angle = F.lit(2.0 * math.pi) * _col(value).cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)
