"""A true panel from raw history: one row per entity and day, and the days it lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import WHITE_SPACE
from panelcast.operators.joins import join_small
from panelcast.spec import PanelSpec


def latest_records(clean: DataFrame, spec: PanelSpec) -> DataFrame:
    """Of rows sharing an id, those that arrived last; ties and rows without an id stay.

    A missing arrival time is earlier than any other.
    """
    latest = clean.where(F.col(spec.id_col).isNotNull()).groupBy(spec.id_col).agg(
        F.max(spec.arrival).alias("__latest")
    )
    return clean.join(latest, spec.id_col, "left").where(
        F.col(spec.id_col).isNull() | F.col(spec.arrival).eqNullSafe(F.col("__latest"))
    ).drop("__latest")


def daily_panel(clean: DataFrame, spec: PanelSpec) -> DataFrame:
    """Mean targets and number of readings per entity and day.

    Re-sent records are resolved by ``latest_records``.  Entity texts that differ only in
    case and surrounding white space are one entity, named by its most frequent text (of
    equally frequent ones, the first in code point order).  Blank entities are left out.
    """
    key = F.lower(F.trim(F.col(spec.entity), F.lit(WHITE_SPACE)))
    rows = latest_records(clean, spec).withColumn("__entity", key).where("__entity <> ''")
    spellings = rows.groupBy("__entity", spec.entity).agg(F.count("*").alias("n"))
    names = spellings.groupBy("__entity").agg(
        F.min(F.struct(-F.col("n"), F.col(spec.entity))).getField(spec.entity).alias(spec.entity)
    )
    days = rows.groupBy("__entity", *spec.date_parts).agg(
        F.count("*").alias("readings"), *[F.avg(t).alias(t) for t in spec.targets]
    )
    return join_small(days, names, ["__entity"], "inner").select(
        spec.entity, *spec.date_parts, "readings", *spec.targets
    )


def calendar_day(year: str, month: str, day: str) -> Column:
    """The date of these parts, null unless it is a real day of the years 1 to 9999."""
    real_month = F.col(year).between(1, 9999) & F.col(month).between(1, 12)
    first = F.make_date(F.when(real_month, F.col(year)), F.when(real_month, F.col(month)), F.lit(1))
    real_day = F.col(day).between(1, F.dayofmonth(F.last_day(first)))
    return F.date_add(first, F.when(real_day, F.col(day) - 1))


def series_gaps(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Every longest run of days missing between an entity's first and last day."""
    days = panel.select(spec.entity, calendar_day(*spec.date_parts).alias("date")).where("date is not null").distinct()
    before = F.lag("date").over(Window.partitionBy(spec.entity).orderBy("date"))
    return days.withColumn("before", before).where(F.date_diff("date", "before") > 1).select(
        spec.entity,
        F.date_add("before", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.date_diff("date", "before") - 1).alias("days"),
    )
