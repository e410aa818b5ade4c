"""Group statistics of the targets: per entity, per month-day, per season, overall.

All are single ``groupBy().agg()`` calls, so Spark aggregates partially on the
map side and shuffles one partial row per group and task.  The exact median is
Spark's ``median``, whose buffer holds a count per distinct value (not per row),
so a hot entity costs memory in proportion to its distinct readings; for groups
where even that is too much, ``approx_entity_medians`` uses a bounded sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.calendar import season
from panelcast.functions.labels import category_string
from panelcast.operators.joins import attach_scalars
from panelcast.spec import PanelSpec

STAT_SUFFIXES = ("mean", "median", "std")


def stat_columns(spec: PanelSpec, suffixes=STAT_SUFFIXES) -> list[str]:
    return [f"{t}_{s}" for t in spec.targets for s in suffixes]


def entity_stats(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Mean, exact median and sample standard deviation of every target per entity.

    Rows with a missing entity form no group.  The deviation of a single value is
    null, and all three are null for an entity without values of that target.
    """
    aggs = []
    for t in spec.targets:
        aggs += [
            F.avg(t).alias(f"{t}_mean"),
            F.median(t).alias(f"{t}_median"),
            F.stddev_samp(t).alias(f"{t}_std"),
        ]
    return df.filter(F.col(spec.entity).isNotNull()).groupBy(spec.entity).agg(*aggs)


def approx_entity_medians(df: DataFrame, spec: PanelSpec, accuracy: int = 10000) -> DataFrame:
    """Per-entity medians from a quantile sketch, within ``1/accuracy`` rank error.

    Memory per group is bounded by the sketch size whatever the group's size.
    """
    aggs = [
        F.percentile_approx(t, 0.5, accuracy).alias(f"{t}_median_approx") for t in spec.targets
    ]
    return df.filter(F.col(spec.entity).isNotNull()).groupBy(spec.entity).agg(*aggs)


def monthday_means(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Mean of every target per (month, day), across all years and entities."""
    aggs = [F.avg(t).alias(f"{t}_monthday_mean") for t in spec.targets]
    return df.groupBy(spec.month, spec.day).agg(*aggs)


def with_season(df: DataFrame, spec: PanelSpec) -> DataFrame:
    return df.withColumn("Season", season(spec.month))


def season_means(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Mean of every target per season over all entities and years."""
    aggs = [F.avg(t).alias(f"{t}_season_mean") for t in spec.targets]
    return with_season(df, spec).groupBy("Season").agg(*aggs)


def global_means(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """One row: the whole-table mean of every target."""
    return df.agg(*[F.avg(t).alias(f"{t}_mean") for t in spec.targets])


def fill_mean(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Fill missing target values with that target's global mean."""
    means = global_means(df, spec)
    out = attach_scalars(df, means)
    filled = {t: F.coalesce(F.col(t), F.col(f"{t}_mean")) for t in spec.targets}
    return out.withColumns(filled).drop(*[f"{t}_mean" for t in spec.targets])


def entity_means_after_fill(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Per-entity target means after ``fill_mean``; a missing entity is one group."""
    filled = fill_mean(df, spec)
    return filled.groupBy(spec.entity).agg(*[F.avg(t).alias(f"{t}_mean") for t in spec.targets])


def label_means_after_fill(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """As ``entity_means_after_fill`` but keyed by the text label (null as "nan")."""
    filled = fill_mean(df, spec).withColumn("kingdom_str", category_string(spec.entity))
    return filled.groupBy("kingdom_str").agg(*[F.avg(t).alias(f"{t}_mean") for t in spec.targets])
