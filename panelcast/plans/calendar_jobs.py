"""Calendar features and entity labels of the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import calendar as cal
from panelcast.functions.labels import category_string
from panelcast.operators import cleaning as C
from panelcast.plans import inputs
from panelcast.plans.cleaning_jobs import CLEAN_HOR_CTE, CLEAN_OBS_CTE
from panelcast.spec import WEATHER

SPEC = WEATHER

DATE_KEY_SQL = f"""WITH {CLEAN_OBS_CTE}
SELECT DISTINCT Year, Month, Day, CAST(Year AS BIGINT) * 10000 + Month * 100 + Day AS DateKey
FROM clean_obs"""

APPROX_DAY_OF_YEAR_SQL = f"""WITH {CLEAN_OBS_CTE}
SELECT DISTINCT Month, Day, CAST((Month - 1) * 30 + Day AS INTEGER) AS DayOfYear FROM clean_obs"""

SEASON_SQL = f"""WITH {CLEAN_OBS_CTE}
SELECT DISTINCT Month, CAST(floor((((Month % 12) + 12) % 12 + 3) / 3) AS INTEGER) AS Season
FROM clean_obs"""

MONTH_DAY_KEY_SQL = f"""WITH {CLEAN_OBS_CTE}
SELECT DISTINCT Month, Day, CAST(Month * 100 + Day AS INTEGER) AS MonthDay_Combined,
       Day AS MonthDay
FROM clean_obs"""

PSEUDO_WEEKDAY_SQL = f"""WITH {CLEAN_OBS_CTE}
SELECT DISTINCT CAST(Year AS BIGINT) * 10000 + Month * 100 + Day AS DateKey,
       CAST((((CAST(Year AS BIGINT) * 10000 + Month * 100 + Day) % 7) + 7) % 7 AS INTEGER)
         AS DayOfWeek
FROM clean_obs"""

CYCLICAL_FEATURES_SQL = f"""WITH {CLEAN_OBS_CTE}
SELECT DISTINCT Month, Day,
  sin(2 * pi() * Month / 12) AS Month_sin, cos(2 * pi() * Month / 12) AS Month_cos,
  sin(2 * pi() * Day / 31) AS Day_sin, cos(2 * pi() * Day / 31) AS Day_cos,
  sin(2 * pi() * ((Month - 1) * 30 + Day) / 365) AS DayOfYear_sin,
  cos(2 * pi() * ((Month - 1) * 30 + Day) / 365) AS DayOfYear_cos
FROM clean_obs"""

CALENDAR_FEATURES_SQL = f"""WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE},
dates AS (SELECT Year, Month, Day FROM clean_obs UNION SELECT Year, Month, Day FROM clean_hor)
SELECT Year, Month, Day,
  CAST(Year AS BIGINT) * 10000 + Month * 100 + Day AS DateKey,
  CAST((Month - 1) * 30 + Day AS INTEGER) AS DayOfYear,
  CAST(floor((((Month % 12) + 12) % 12 + 3) / 3) AS INTEGER) AS Season,
  CAST(Month * 100 + Day AS INTEGER) AS MonthDay_Combined,
  CAST((((CAST(Year AS BIGINT) * 10000 + Month * 100 + Day) % 7) + 7) % 7 AS INTEGER) AS DayOfWeek,
  sin(2 * pi() * Month / 12) AS Month_sin, cos(2 * pi() * Month / 12) AS Month_cos,
  sin(2 * pi() * Day / 31) AS Day_sin, cos(2 * pi() * Day / 31) AS Day_cos
FROM dates"""

CATEGORY_STRING_SQL = f"""WITH {CLEAN_OBS_CTE}
SELECT DISTINCT kingdom, coalesce(kingdom, 'nan') AS kingdom_str FROM clean_obs"""


def _observed(spark: SparkSession, data_dir: str, cols) -> DataFrame:
    """Distinct values of ``cols`` over clean observations (no repeat removal needed)."""
    raw = C.require_columns(inputs.raw_observations(spark, data_dir), SPEC.observation_columns)
    return C.clean_values(raw, SPEC, cols).distinct()


def _ymd(df: DataFrame) -> DataFrame:
    return df.select(SPEC.year, SPEC.month, SPEC.day)


def date_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sortable integer key of every distinct observed date."""
    dates = _observed(spark, data_dir, SPEC.date_parts)
    return dates.withColumn("DateKey", cal.date_key(*SPEC.date_parts))


def _month_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return _observed(spark, data_dir, [SPEC.month, SPEC.day])


def approx_day_of_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-day-month day of year of every observed month-day."""
    return _month_days(spark, data_dir).withColumn(
        "DayOfYear", cal.approx_day_of_year(SPEC.month, SPEC.day)
    )


def season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season number of every observed month."""
    months = _observed(spark, data_dir, [SPEC.month])
    return months.withColumn("Season", cal.season(SPEC.month))


def month_day_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-day key and day copy of every observed month-day."""
    return _month_days(spark, data_dir).withColumns(
        {
            "MonthDay_Combined": cal.month_day_key(SPEC.month, SPEC.day),
            "MonthDay": F.col(SPEC.day),
        }
    )


def pseudo_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``DateKey mod 7`` of every observed date key."""
    keys = _observed(spark, data_dir, SPEC.date_parts).select(
        cal.date_key(*SPEC.date_parts).alias("DateKey")
    ).distinct()
    return keys.withColumn("DayOfWeek", cal.pseudo_weekday("DateKey"))


def cyclical_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine encodings of month, day and day of year per month-day."""
    md = _month_days(spark, data_dir)
    doy = cal.approx_day_of_year(SPEC.month, SPEC.day)
    ms, mc = cal.cyclical(SPEC.month, 12)
    ds, dc = cal.cyclical(SPEC.day, 31)
    ys, yc = cal.cyclical(doy, 365)
    return md.select(
        SPEC.month, SPEC.day,
        ms.alias("Month_sin"), mc.alias("Month_cos"),
        ds.alias("Day_sin"), dc.alias("Day_cos"),
        ys.alias("DayOfYear_sin"), yc.alias("DayOfYear_cos"),
    )


def calendar_frame(dates: DataFrame) -> DataFrame:
    """Every calendar feature for a frame of (Year, Month, Day) rows."""
    key = cal.date_key(*SPEC.date_parts)
    ms, mc = cal.cyclical(SPEC.month, 12)
    ds, dc = cal.cyclical(SPEC.day, 31)
    return dates.select(
        SPEC.year, SPEC.month, SPEC.day,
        key.alias("DateKey"),
        cal.approx_day_of_year(SPEC.month, SPEC.day).alias("DayOfYear"),
        cal.season(SPEC.month).alias("Season"),
        cal.month_day_key(SPEC.month, SPEC.day).alias("MonthDay_Combined"),
        cal.pseudo_weekday(key).alias("DayOfWeek"),
        ms.alias("Month_sin"), mc.alias("Month_cos"),
        ds.alias("Day_sin"), dc.alias("Day_cos"),
    )


def calendar_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of every distinct date in cleaned observations or horizon."""
    obs = _observed(spark, data_dir, SPEC.date_parts)
    raw_hor = C.require_columns(inputs.raw_horizon(spark, data_dir), SPEC.horizon_columns)
    hor = C.clean_values(raw_hor, SPEC, SPEC.date_parts)
    return calendar_frame(obs.unionByName(hor).distinct())


def category_string_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct observed entity value and the text label encoders use for it."""
    ents = _observed(spark, data_dir, [SPEC.entity])
    return ents.withColumn("kingdom_str", category_string(SPEC.entity))
