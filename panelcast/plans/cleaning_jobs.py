"""Cleaning jobs over the raw observation and horizon tables.

Each ``*_SQL`` constant states, in DuckDB SQL over tables registered under their
own names, what the job beside it returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import cleaning as C
from panelcast.plans import inputs
from panelcast.spec import WEATHER

SPEC = WEATHER
TARGETS = SPEC.targets

# Decimal number text, as accepted by the date-part parser.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _parse(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({col}), '{NUMBER_PATTERN}') "
        f"THEN TRY_CAST(trim({col}) AS DOUBLE) END"
    )


_NAN_FREE_TARGETS = ", ".join(
    f"CASE WHEN isnan({t}) THEN NULL ELSE {t} END AS {t}" for t in TARGETS
)
_OBS_ALL = "ID, Year, Month, Day, kingdom, " + ", ".join(TARGETS) + ", received_at, remarks"
_OBS_ALL_NULL = " AND ".join(f"{c.strip()} IS NULL" for c in _OBS_ALL.split(","))

# Observations: repeats removed (NaN read as null), all-missing rows removed.
OBS_DISTINCT_CTE = f"""
obs_distinct AS (
  SELECT DISTINCT ID, Year, Month, Day, kingdom, {_NAN_FREE_TARGETS}, received_at, remarks
  FROM observations
),
obs_nonempty AS (SELECT * FROM obs_distinct WHERE NOT ({_OBS_ALL_NULL}))"""

OBS_TYPED_CTE = f"""{OBS_DISTINCT_CTE},
obs_parsed AS (
  SELECT * REPLACE ({_parse('Year')} AS Year, {_parse('Month')} AS Month, {_parse('Day')} AS Day)
  FROM obs_nonempty
),
obs_dated AS (
  SELECT * FROM obs_parsed WHERE isfinite(Year) AND isfinite(Month) AND isfinite(Day)
),
obs_typed AS (
  SELECT * REPLACE (CAST(trunc(Year) AS INTEGER) AS Year, CAST(trunc(Month) AS INTEGER) AS Month,
                    CAST(trunc(Day) AS INTEGER) AS Day)
  FROM obs_dated
  WHERE trunc(Year) BETWEEN -2147483648 AND 2147483647
    AND trunc(Month) BETWEEN -2147483648 AND 2147483647
    AND trunc(Day) BETWEEN -2147483648 AND 2147483647
)"""

# The clean observation table, as a common table expression named clean_obs.
CLEAN_OBS_CTE = f"""{OBS_TYPED_CTE},
clean_obs AS (
  SELECT * REPLACE (CASE WHEN Avg_Temperature > 100 THEN Avg_Temperature - 273.15
                         ELSE Avg_Temperature END AS Avg_Temperature)
  FROM obs_typed
)"""

HOR_DISTINCT_CTE = """
hor_distinct AS (SELECT DISTINCT ID, Year, Month, Day, kingdom FROM horizon),
hor_nonempty AS (
  SELECT * FROM hor_distinct
  WHERE NOT (ID IS NULL AND Year IS NULL AND Month IS NULL AND Day IS NULL AND kingdom IS NULL)
)"""

# The clean horizon table, as a common table expression named clean_hor.
CLEAN_HOR_CTE = f"""{HOR_DISTINCT_CTE},
hor_parsed AS (
  SELECT * REPLACE ({_parse('Year')} AS Year, {_parse('Month')} AS Month, {_parse('Day')} AS Day)
  FROM hor_nonempty
),
hor_dated AS (
  SELECT * FROM hor_parsed WHERE isfinite(Year) AND isfinite(Month) AND isfinite(Day)
),
clean_hor AS (
  SELECT * REPLACE (CAST(trunc(Year) AS INTEGER) AS Year, CAST(trunc(Month) AS INTEGER) AS Month,
                    CAST(trunc(Day) AS INTEGER) AS Day)
  FROM hor_dated
  WHERE trunc(Year) BETWEEN -2147483648 AND 2147483647
    AND trunc(Month) BETWEEN -2147483648 AND 2147483647
    AND trunc(Day) BETWEEN -2147483648 AND 2147483647
)"""

CLEAN_OBSERVATIONS_SQL = f"WITH {CLEAN_OBS_CTE}\nSELECT * FROM clean_obs"
CLEAN_HORIZON_SQL = f"WITH {CLEAN_HOR_CTE}\nSELECT * FROM clean_hor"
DROP_DUPLICATE_ROWS_SQL = f"WITH {OBS_DISTINCT_CTE}\nSELECT * FROM obs_distinct"

DROP_EMPTY_ROWS_SQL = "SELECT * FROM observations WHERE NOT (" + " AND ".join(
    f"({c.strip()} IS NULL" + (f" OR isnan({c.strip()}))" if c.strip() in TARGETS else ")")
    for c in _OBS_ALL.split(",")
) + ")"

COERCE_NUMERIC_SQL = (
    f"SELECT * REPLACE ({_parse('Year')} AS Year, {_parse('Month')} AS Month, "
    f"{_parse('Day')} AS Day) FROM observations"
)

DROP_MISSING_DATES_SQL = (
    f"SELECT * FROM ({COERCE_NUMERIC_SQL}) "
    "WHERE isfinite(Year) AND isfinite(Month) AND isfinite(Day)"
)

TRUNCATE_TO_INT_SQL = f"""
SELECT * REPLACE (CAST(trunc(Year) AS INTEGER) AS Year, CAST(trunc(Month) AS INTEGER) AS Month,
                  CAST(trunc(Day) AS INTEGER) AS Day)
FROM ({DROP_MISSING_DATES_SQL})
WHERE trunc(Year) BETWEEN -2147483648 AND 2147483647
  AND trunc(Month) BETWEEN -2147483648 AND 2147483647
  AND trunc(Day) BETWEEN -2147483648 AND 2147483647"""

NORMALIZE_UNITS_SQL = """
SELECT * REPLACE (CASE WHEN isnan(Avg_Temperature) THEN NULL
                       WHEN Avg_Temperature > 100 THEN Avg_Temperature - 273.15
                       ELSE Avg_Temperature END AS Avg_Temperature)
FROM observations"""

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c.strip()}' AS column, count(*) FILTER (WHERE {c.strip()} IS NULL"
    + (f" OR isnan({c.strip()})" if c.strip() in TARGETS else "")
    + ") AS nulls, count(*) AS rows FROM observations"
    for c in _OBS_ALL.split(",")
)

TABLE_SHAPE_SQL = """
SELECT 'observations' AS "table", (SELECT count(*) FROM observations) AS n_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'observations')
         AS n_columns
UNION ALL
SELECT 'horizon', (SELECT count(*) FROM horizon),
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'horizon')"""

CLEANING_REPORT_SQL = f"""
WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}
SELECT 'observations' AS "table", 'read' AS stage, (SELECT count(*) FROM observations) AS rows
UNION ALL SELECT 'observations', 'distinct', (SELECT count(*) FROM obs_distinct)
UNION ALL SELECT 'observations', 'non_empty', (SELECT count(*) FROM obs_nonempty)
UNION ALL SELECT 'observations', 'dated', (SELECT count(*) FROM obs_dated)
UNION ALL SELECT 'observations', 'typed', (SELECT count(*) FROM obs_typed)
UNION ALL SELECT 'observations', 'kelvin', (SELECT count(*) FROM obs_typed WHERE Avg_Temperature > 100)
UNION ALL SELECT 'horizon', 'read', (SELECT count(*) FROM horizon)
UNION ALL SELECT 'horizon', 'distinct', (SELECT count(*) FROM hor_distinct)
UNION ALL SELECT 'horizon', 'non_empty', (SELECT count(*) FROM hor_nonempty)
UNION ALL SELECT 'horizon', 'dated', (SELECT count(*) FROM hor_dated)
UNION ALL SELECT 'horizon', 'typed', (SELECT count(*) FROM clean_hor)"""


def clean_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and clean raw observations, write the clean table and return it."""
    return inputs.materialize(inputs.cleaned_observations(spark, data_dir, SPEC), "clean-observations")


def clean_horizon_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and clean the raw horizon into typed rows to forecast."""
    return inputs.cleaned_horizon(spark, data_dir, SPEC)


def drop_duplicate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw observations with exact repeats removed."""
    return C.drop_duplicate_rows(inputs.raw_observations(spark, data_dir))


def drop_empty_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw observations without the rows in which every column is missing."""
    return C.drop_empty_rows(inputs.raw_observations(spark, data_dir))


def coerce_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw observations with the date parts parsed to doubles."""
    return C.coerce_numeric(inputs.raw_observations(spark, data_dir), SPEC.date_parts)


def drop_missing_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed observations whose three date parts are present and finite."""
    return C.drop_missing_dates(coerce_numeric_job(spark, data_dir), SPEC.date_parts)


def truncate_to_int_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated observations with the parts truncated toward zero to ints."""
    return C.truncate_to_int(drop_missing_dates_job(spark, data_dir), list(SPEC.date_parts))


def normalize_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw observations with Kelvin temperatures converted to Celsius."""
    return C.normalize_units(inputs.raw_observations(spark, data_dir), SPEC)


def null_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw observation table."""
    return C.null_counts(inputs.raw_observations(spark, data_dir))


def table_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the raw observation and horizon tables."""
    obs = C.table_shape(inputs.raw_observations(spark, data_dir), "observations")
    hor = C.table_shape(inputs.raw_horizon(spark, data_dir), "horizon")
    return obs.unionByName(hor)


def cleaning_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept after each cleaning stage, for observations and horizon."""
    obs_raw = C.require_columns(inputs.raw_observations(spark, data_dir), SPEC.observation_columns)
    hor_raw = C.require_columns(inputs.raw_horizon(spark, data_dir), SPEC.horizon_columns)
    obs = C.cleaning_counts(obs_raw, SPEC, "observations", with_kelvin=True)
    hor = C.cleaning_counts(hor_raw, SPEC, "horizon", with_kelvin=False)
    return obs.unionByName(hor).select("table", "stage", F.col("rows").cast("long"))
