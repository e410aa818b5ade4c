"""Per-entity time series: positions, history lengths, sliding and latest windows.

A series is the rows of one entity label ordered by date key, then ID, then
arrival time.  Positions count rows, not days, so gaps and repeated days are
ignored.  Positions come from ``rank_within_groups``, which splits a hot entity
across tasks.  Sliding windows then use bucketed ``lag``: rows are cut into
buckets of ``bucket_rows`` consecutive positions, each bucket also receives the
last ``length`` rows of the previous one, and the window runs per (entity,
bucket), so no task ever holds more than one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import approx_day_of_year, cyclical, date_key, season
from panelcast.functions.labels import category_string
from panelcast.operators.encoding import LABEL, apply_codes, minmax_ranges, minmax_scale
from panelcast.operators.joins import attach_scalars, join_small
from panelcast.operators.ranking import rank_within_groups
from panelcast.spec import PanelSpec

WINDOW_LENGTH = 7
# Rows per window bucket; a bucket is the largest unit one task holds.
BUCKET_ROWS = 100_000

# Order of the twelve per-row features of a sequence window.
SEQUENCE_FEATURES = (
    "Year", "Month", "Day", "kingdom_encoded", "DayOfYear", "Season",
    "Month_sin", "Month_cos", "Day_sin", "Day_cos", "DayOfYear_sin", "DayOfYear_cos",
)


# Columns that break ties between rows of one series on the same date, ID and arrival,
# so positions are repeatable.
TIE_BREAKERS = ("kingdom", "Avg_Temperature", "Radiation", "Rain_Amount", "Wind_Speed",
                "Wind_Direction", "remarks")


def series_order(spec: PanelSpec, columns: Sequence[str] = ()) -> list[Column]:
    order = [F.col("DateKey").asc(), F.col(spec.id_col).asc_nulls_last()]
    if spec.arrival:
        order.append(F.col(spec.arrival).asc_nulls_first())
    order += [F.col(c).asc_nulls_first() for c in TIE_BREAKERS if c in columns]
    return order


def with_series_keys(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Add ``kingdom_str`` and ``DateKey``."""
    return df.withColumns(
        {LABEL: category_string(spec.entity), "DateKey": date_key(*spec.date_parts)}
    )


def order_series(df: DataFrame, spec: PanelSpec, partitions: int | None = None) -> DataFrame:
    """Add ``kingdom_str``, ``DateKey`` and the 1-based ``position`` in its series."""
    order = series_order(spec, df.columns)
    return rank_within_groups(with_series_keys(df, spec), [LABEL], order, "position", partitions)


def history_lengths(df: DataFrame, spec: PanelSpec, train_rows: int = 8, predict_rows: int = 7):
    """Per label: series length and whether it suffices to train on and forecast from."""
    counts = df.groupBy(category_string(spec.entity).alias(LABEL)).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select(
        LABEL,
        "rows",
        (F.col("rows") >= train_rows).alias("trainable"),
        (F.col("rows") >= predict_rows).alias("predictable"),
    )


def add_sequence_features(df: DataFrame, codes: DataFrame, spec: PanelSpec) -> DataFrame:
    """The twelve raw features of a sequence window, as double columns."""
    coded = apply_codes(df, codes, spec, code_col="kingdom_encoded")
    doy = approx_day_of_year(spec.month, spec.day)
    ms, mc = cyclical(spec.month, 12)
    ds, dc = cyclical(spec.day, 31)
    ys, yc = cyclical(doy, 365)
    feats = {
        "DayOfYear": doy, "Season": season(spec.month),
        "Month_sin": ms, "Month_cos": mc, "Day_sin": ds, "Day_cos": dc,
        "DayOfYear_sin": ys, "DayOfYear_cos": yc,
    }
    out = coded.withColumns(feats)
    return out.withColumns({c: F.col(c).cast("double") for c in SEQUENCE_FEATURES})


def scale_sequence_features(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Min-max scale every feature but the entity code, which stays a raw code."""
    cols = [c for c in SEQUENCE_FEATURES if c != "kingdom_encoded"]
    return minmax_scale(df, ranges, cols)


def feature_ranges(df: DataFrame) -> DataFrame:
    return minmax_ranges(df, [c for c in SEQUENCE_FEATURES if c != "kingdom_encoded"])


def feature_vector(cols: Sequence[str] = SEQUENCE_FEATURES) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def sliding_windows(
    positioned: DataFrame,
    value_col: str,
    length: int = WINDOW_LENGTH,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add ``window``: the ``value_col`` of the ``length`` previous rows, oldest first.

    Only rows with a full window (position > length) are returned.
    """
    bucket_rows = max(bucket_rows, length)
    bucket = F.floor((F.col("position") - 1) / F.lit(bucket_rows)).cast("long")
    core = positioned.withColumns({"__bucket": bucket, "__core": F.lit(True)})
    tail = ((F.col("position") - 1) % F.lit(bucket_rows)) >= F.lit(bucket_rows - length)
    halo = core.filter(tail).withColumns(
        {"__bucket": F.col("__bucket") + 1, "__core": F.lit(False)}
    )
    both = core.unionByName(halo)
    w = Window.partitionBy(LABEL, "__bucket").orderBy("position")
    window = F.array(*[F.lag(value_col, k).over(w) for k in range(length, 0, -1)])
    out = both.withColumn("window", window)
    return out.filter(F.col("__core") & (F.col("position") > length)).drop("__bucket", "__core")


def newest_first(spec: PanelSpec, columns: Sequence[str] = ()) -> list[Column]:
    """The reverse of ``series_order``."""
    order = [F.col("DateKey").desc(), F.col(spec.id_col).desc_nulls_first()]
    if spec.arrival:
        order.append(F.col(spec.arrival).desc_nulls_last())
    return order + [F.col(c).desc_nulls_last() for c in TIE_BREAKERS if c in columns]


def latest_rows(df: DataFrame, newest: Sequence[Column], length: int = WINDOW_LENGTH) -> DataFrame:
    """Per label its last ``length`` rows, numbered backwards from 1 in ``back``.

    Spark applies the limit before the shuffle too, so a long history costs no more
    than ``length`` rows per label and task.
    """
    back = F.row_number().over(Window.partitionBy(LABEL).orderBy(*newest))
    return df.withColumn("back", back).filter(F.col("back") <= length)


def latest_windows(latest: DataFrame, value_col: str, length: int = WINDOW_LENGTH) -> DataFrame:
    """Per label with ``length`` rows in ``latest_rows``: their values, oldest first."""
    grouped = latest.groupBy(LABEL).agg(
        F.sort_array(F.collect_list(F.struct("back", F.col(value_col).alias("v"), "DateKey")), asc=False)
        .alias("__rows")
    ).filter(F.size("__rows") == length)
    return grouped.select(
        LABEL,
        F.transform("__rows", lambda r: r["v"]).alias("window"),
        F.element_at("__rows", -1)["DateKey"].alias("last_date_key"),
    )


def validation_cutoff(samples: DataFrame, fraction: float = 0.2) -> DataFrame:
    """One row, ``__cutoff``: the smallest date key with at least ``1 - fraction`` of
    samples on or before it.

    The prefix sum runs over one row per distinct date key, a calendar-sized table.
    """
    per_day = samples.groupBy("DateKey").agg(F.count(F.lit(1)).alias("__k"))
    upto = Window.orderBy("DateKey").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_day.withColumn("__cum", F.sum("__k").over(upto))
    total = F.sum("__k").over(Window.partitionBy())
    # Compare cum / total >= 1 - fraction exactly, in integers scaled by 10^6.
    scale = 1_000_000
    need = int(round((1.0 - fraction) * scale))
    big = "decimal(38,0)"
    return (
        cum.withColumn("__total", total)
        .filter(F.col("__cum").cast(big) * F.lit(scale) >= F.col("__total").cast(big) * F.lit(need))
        .agg(F.min("DateKey").alias("__cutoff"))
    )


def tail_split(samples: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Flag the latest ``fraction`` of samples by date key as validation rows.

    Every validation sample is later than every training sample, and samples on
    the cut-off date train.
    """
    cutoff = validation_cutoff(samples, fraction)
    out = attach_scalars(samples, cutoff)
    return out.withColumn("is_valid", F.col("DateKey") > F.col("__cutoff")).drop("__cutoff")
