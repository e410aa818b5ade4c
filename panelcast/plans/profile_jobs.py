"""Distribution profiles of the raw observation table.

The input is the table as stored with only the Kelvin rule applied, so repeated
rows count; this is what an analyst looks at before any cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import profile
from panelcast.operators.cleaning import normalize_units
from panelcast.plans import inputs
from panelcast.session import new_output_dir
from panelcast.spec import WEATHER

SPEC = WEATHER
PROFILED = ("Avg_Temperature", "Radiation", "Rain_Amount", "Wind_Speed")

_KELVIN = ("CASE WHEN isnan(Avg_Temperature) THEN NULL WHEN Avg_Temperature > 100 "
           "THEN Avg_Temperature - 273.15 ELSE Avg_Temperature END")

VALUE_COUNTS_WIND_DIRECTION_SQL = """
SELECT Wind_Direction, count(*) AS count FROM observations
WHERE Wind_Direction IS NOT NULL AND NOT isnan(Wind_Direction) GROUP BY 1"""

_LONG_VALUES = "\nUNION ALL\n".join(
    [f"""SELECT 'Avg_Temperature' AS "column", {_KELVIN} AS value FROM observations"""]
    + [f"SELECT '{c}', CASE WHEN isnan({c}) THEN NULL ELSE {c} END FROM observations"
       for c in PROFILED[1:]]
)

HISTOGRAM_AUTO_BINS_SQL = f"""WITH vals AS (
  SELECT * FROM ({_LONG_VALUES}) WHERE value IS NOT NULL
),
st AS (
  SELECT "column", count(*) AS n, min(value) AS lo, max(value) AS hi,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM vals GROUP BY 1
),
p AS (
  SELECT "column", n,
    CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a,
    CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b,
    CASE WHEN hi = lo THEN 1 ELSE CAST(ceil((hi - lo) / least((hi - lo) / (log2(n) + 1),
      greatest(2 * (q3 - q1) * pow(n, -1.0 / 3), (hi - lo) / (2 * sqrt(n))))) AS INTEGER) END AS k
  FROM st
),
g AS (SELECT p.*, unnest(range(0, k)) AS bin FROM p),
edges AS (
  SELECT "column", bin, a + bin * ((b - a) / k) AS lower,
         CASE WHEN bin + 1 >= k THEN b ELSE a + (bin + 1) * ((b - a) / k) END AS upper, k
  FROM g
),
assigned AS (
  SELECT e."column", e.bin FROM vals v JOIN edges e ON v."column" = e."column"
  WHERE v.value >= e.lower AND (v.value < e.upper OR (e.bin = e.k - 1 AND v.value <= e.upper))
)
SELECT e."column", CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
       (SELECT count(*) FROM assigned x WHERE x."column" = e."column" AND x.bin = e.bin) AS count
FROM edges e"""

DENSITY_CURVE_SQL = f"""WITH vals AS (
  SELECT * FROM ({_LONG_VALUES}) WHERE value IS NOT NULL
),
p AS (
  SELECT "column", count(*) AS n, stddev_samp(value) AS s, min(value) AS lo, max(value) AS hi
  FROM vals GROUP BY 1 HAVING count(*) >= 2 AND stddev_samp(value) > 0
),
grid AS (
  SELECT "column", n, s * pow(n, -0.2) AS h, unnest(range(0, 200)) AS point, lo, hi FROM p
)
SELECT g."column", CAST(g.point AS INTEGER) AS point, g.lo + g.point * (g.hi - g.lo) / 199 AS x,
       sum(exp(-pow((g.lo + g.point * (g.hi - g.lo) / 199 - v.value) / g.h, 2) / 2))
         / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN vals v ON g."column" = v."column"
GROUP BY g."column", g.point, g.lo, g.hi, g.n, g.h"""

PROFILE_DISTRIBUTIONS_SQL = HISTOGRAM_AUTO_BINS_SQL


def _profiled_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_units(inputs.raw_observations(spark, data_dir), SPEC)


def histogram_auto_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of four targets with automatically chosen bins."""
    return profile.histogram(_profiled_input(spark, data_dir), PROFILED)


def density_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density curves of four targets on a 200-point grid."""
    return profile.density_curve(_profiled_input(spark, data_dir), PROFILED)


def value_counts_wind_direction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct raw wind direction value."""
    return profile.value_counts(inputs.raw_observations(spark, data_dir), "Wind_Direction")


def profile_distributions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms, density curves and wind direction counts of the raw table.

    Curves and counts are written as parquet under the shared work folder; the
    histogram rows are returned.
    """
    base = new_output_dir(spark, "profile")
    data = _profiled_input(spark, data_dir)
    profile.density_curve(data, PROFILED).write.parquet(f"{base}/density")
    profile.value_counts(inputs.raw_observations(spark, data_dir), "Wind_Direction").write.parquet(
        f"{base}/wind_direction_counts"
    )
    return profile.histogram(data, PROFILED)
