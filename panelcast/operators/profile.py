"""Distribution profiles: equal-width histograms, density curves, value counts.

Values of several columns are unpivoted into (column, value) rows, so one
aggregation serves all columns.  Per-column parameters (count, range, quartiles,
bin count, bandwidth) form a table with one row per column, which is joined to
the values by broadcast; counts are pre-aggregated per distinct value before the
per-bin or per-grid-point sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import nan_to_null


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value) rows for the present, non-NaN values of ``cols``."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), nan_to_null(c).cast("double").alias("value"))
          for c in cols]
    )
    return (
        df.select(F.explode(pairs).alias("p"))
        .select("p.column", "p.value")
        .filter(F.col("value").isNotNull())
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per distinct present value of ``col``, unbinned."""
    v = nan_to_null(col)
    return df.select(v.alias(col)).filter(F.col(col).isNotNull()).groupBy(col).agg(
        F.count(F.lit(1)).alias("count")
    )


def _distinct_counts(values: DataFrame) -> DataFrame:
    return values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("__k"))


def histogram_params(values: DataFrame) -> DataFrame:
    """Per column: n, min, max and the automatic bin count and edges' step."""
    stats = values.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
    )
    rng = F.col("hi") - F.col("lo")
    n = F.col("n").cast("double")
    sturges = rng / (F.log2(n) + F.lit(1.0))
    fd = F.lit(2.0) * (F.col("q")[1] - F.col("q")[0]) * F.pow(n, F.lit(-1.0 / 3.0))
    sqrt_w = rng / (F.lit(2.0) * F.sqrt(n))
    width = F.least(sturges, F.greatest(fd, sqrt_w))
    bins = F.when(rng == 0, F.lit(1)).otherwise(F.ceil(rng / width).cast("int"))
    return stats.select(
        "column",
        "n",
        F.when(rng == 0, F.col("lo") - F.lit(0.5)).otherwise(F.col("lo")).alias("first_edge"),
        F.when(rng == 0, F.col("hi") + F.lit(0.5)).otherwise(F.col("hi")).alias("last_edge"),
        bins.alias("bins"),
    )


def _edge(i, first, last, bins):
    """Edge ``i`` of ``bins + 1`` evenly spaced edges; the last is exactly ``last``."""
    return F.when(i >= bins, last).otherwise(first + i.cast("double") * ((last - first) / bins))


def histogram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Equal-width histogram per column with automatically chosen bins.

    Bins are closed below and open above except the last, which is closed; a
    column whose values are all equal gets one bin ``[v - 0.5, v + 0.5]``.
    Empty bins are returned with count 0, and counts sum to the present values.
    """
    values = long_values(df, cols)
    params = F.broadcast(histogram_params(values))  # one row per profiled column
    first, last, bins = F.col("first_edge"), F.col("last_edge"), F.col("bins")
    v = F.col("value")
    guess = F.floor((v - first) * (bins / (last - first))).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), bins - 1)
    below = v < _edge(guess, first, last, bins)
    above = (v >= _edge(guess + 1, first, last, bins)) & (guess < bins - 1)
    index = F.when(below, guess - 1).when(above, guess + 1).otherwise(guess)
    counted = (
        _distinct_counts(values)
        .join(params, "column")
        .select("column", index.alias("bin"), "__k")
        .groupBy("column", "bin")
        .agg(F.sum("__k").alias("count"))
    )
    grid = params.select(
        "column", "first_edge", "last_edge", "bins",
        F.explode(F.sequence(F.lit(0), bins - 1)).alias("bin"),
    ).select(
        "column",
        F.col("bin").cast("int").alias("bin"),
        _edge(F.col("bin"), first, last, bins).alias("lower"),
        _edge(F.col("bin") + 1, first, last, bins).alias("upper"),
    )
    return grid.join(counted, ["column", "bin"], "left").select(
        "column", "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def density_curve(df: DataFrame, cols: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density per column on ``points`` evenly spaced grid points.

    Bandwidth is Scott's rule, ``stddev * n^(-1/5)``.  Columns with fewer than two
    values or zero deviation give no rows.
    """
    values = long_values(df, cols)
    params = values.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    ).filter((F.col("n") >= 2) & (F.col("s") > 0))
    params = params.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    grid = params.select(
        "column", "n", "h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        "lo", "hi",
    ).withColumn("x", F.col("lo") + F.col("point").cast("double") * step)
    grid = F.broadcast(grid.select("column", "n", "h", "point", "x"))  # points rows per column
    z = (F.col("x") - F.col("value")) / F.col("h")
    contrib = F.col("__k") * F.exp(-(z * z) / F.lit(2.0))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi))
    return (
        _distinct_counts(values)
        .join(grid, "column")
        .groupBy("column", "point", "x", "n", "h")
        .agg(F.sum(contrib).alias("__s"))
        .select("column", F.col("point").cast("int").alias("point"), "x",
                (F.col("__s") / norm).alias("density"))
    )
