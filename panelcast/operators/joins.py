"""Joins of fact rows against small lookup tables.

Statistic tables (per entity, per month-day, per season) are small next to the
rows they annotate, but their size is only known once computed.  ``join_small``
materialises the small side once, measures it, and broadcasts it only under a
byte budget; beyond that it falls back to a shuffle join, where adaptive query
execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.spec import PanelSpec

# Largest small side, in estimated bytes, that is shipped to every executor.
BROADCAST_BUDGET_BYTES = 64 * 1024 * 1024


def _fixed_width(dtype) -> int:
    name = dtype.typeName()
    if name in ("byte", "boolean"):
        return 1
    if name in ("short",):
        return 2
    if name in ("integer", "float", "date"):
        return 4
    return 8


def measured_bytes(df: DataFrame) -> int:
    """Rows times fixed widths, plus the actual length of every string and array."""
    fixed, variable = 16, []
    for f in df.schema.fields:
        name = f.dataType.typeName()
        if name in ("string", "binary"):
            variable.append(F.coalesce(F.length(f.name), F.lit(0)))
        elif name in ("array", "map"):
            variable.append(F.coalesce(F.size(f.name), F.lit(0)) * F.lit(8))
        else:
            fixed += _fixed_width(f.dataType)
    total = sum(variable, F.lit(0))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(total.cast("long")).alias("v")).first()
    return int(row["n"]) * fixed + int(row["v"] or 0)


def broadcast_if_small(small: DataFrame, budget_bytes: int = BROADCAST_BUDGET_BYTES) -> DataFrame:
    """Persist ``small``, measure it, and mark it for broadcast if it fits the budget."""
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    if measured_bytes(small) <= budget_bytes:
        return F.broadcast(small)
    return small


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    budget_bytes: int = BROADCAST_BUDGET_BYTES,
) -> DataFrame:
    """Join ``big`` to a lookup table on ``on``, broadcasting it when proven small.

    With ``null_safe`` a null key matches a null key, and the key columns of the
    result are those of ``big``.
    """
    side = broadcast_if_small(small, budget_bytes)
    if not null_safe:
        return big.join(side, list(on), how)
    renamed = side.select(
        *[F.col(c).alias(f"__r_{c}") if c in on else F.col(c) for c in side.columns]
    )
    cond: Column | None = None
    for c in on:
        term = big[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    joined = big.join(renamed, cond, how)
    return joined.drop(*[f"__r_{c}" for c in on])


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame to every row (a one-row broadcast)."""
    key = "__one"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key, "left")
        .drop(key)
    )


def attach_entity_stats(df: DataFrame, stats: DataFrame, spec: PanelSpec) -> DataFrame:
    """Many-to-one left join of per-entity statistics onto rows (exact key match)."""
    return join_small(df, stats, [spec.entity], "left")


def attach_monthday_means(df: DataFrame, means: DataFrame, spec: PanelSpec) -> DataFrame:
    """Left join of month-day means on (month, day)."""
    return join_small(df, means, [spec.month, spec.day], "left")


def attach_season_means(df: DataFrame, means: DataFrame) -> DataFrame:
    """Left join of season means on the season number (at most four rows)."""
    return df.join(F.broadcast(means), ["Season"], "left")
