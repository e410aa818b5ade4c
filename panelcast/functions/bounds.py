"""Physical bounds for forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.spec import PanelSpec


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip_lower(value: Column | str, bound: float = 0.0) -> Column:
    """Raise values below ``bound`` to it; null stays null (unlike ``greatest``)."""
    c = _col(value)
    return F.when(c < F.lit(bound), F.lit(bound)).otherwise(c)


def wrap_degrees(value: Column | str, period: float = 360.0) -> Column:
    """Floor modulo into ``[0, period)``: -10 gives 350, 725.5 gives 5.5.

    A tiny negative angle can round up to exactly ``period``; that is mapped to 0.
    """
    c = _col(value)
    wrapped = c - F.lit(period) * F.floor(c / F.lit(period))
    return F.when(wrapped >= F.lit(period), F.lit(0.0)).otherwise(wrapped)


def constrain_columns(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Apply the spec's bounds to whichever target columns ``df`` carries."""
    changes = {}
    for name in spec.non_negative:
        if name in df.columns:
            changes[name] = clip_lower(name)
    for name in spec.angular:
        if name in df.columns:
            changes[name] = wrap_degrees(name, spec.angle_period)
    return df.withColumns(changes) if changes else df
