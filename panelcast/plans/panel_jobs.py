"""Jobs that turn the observation history into one row per kingdom and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import panel
from panelcast.plans import inputs
from panelcast.plans.cleaning_jobs import CLEAN_OBS_CTE
from panelcast.spec import WEATHER

SPEC = WEATHER
T = SPEC.targets

_TRIMMED = "trim(o.kingdom, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

DAILY_PANEL_CTE = f"""{CLEAN_OBS_CTE},
latest AS (SELECT ID, max(received_at) AS latest_at FROM clean_obs WHERE ID IS NOT NULL GROUP BY ID),
panel_rows AS (
  SELECT o.*, lower({_TRIMMED}) AS entity FROM clean_obs o LEFT JOIN latest l ON o.ID = l.ID
  WHERE (o.ID IS NULL OR o.received_at IS NOT DISTINCT FROM l.latest_at) AND {_TRIMMED} <> ''
),
spellings AS (
  SELECT entity, kingdom, row_number() OVER (PARTITION BY entity ORDER BY count(*) DESC, kingdom) AS place
  FROM panel_rows GROUP BY entity, kingdom
),
panel AS (
  SELECT s.kingdom, Year, Month, Day, count(*) AS readings, {", ".join(f"avg({t}) AS {t}" for t in T)}
  FROM panel_rows r JOIN spellings s ON r.entity = s.entity AND s.place = 1
  GROUP BY s.kingdom, Year, Month, Day
)"""

DAILY_PANEL_SQL = f"WITH {DAILY_PANEL_CTE}\nSELECT * FROM panel"

SERIES_GAPS_SQL = f"""WITH {DAILY_PANEL_CTE},
dated AS (
  SELECT kingdom, CASE WHEN Year BETWEEN 1 AND 9999 AND Month BETWEEN 1 AND 12 AND Day BETWEEN 1 AND 31
    THEN TRY_CAST(printf('%04d-%02d-%02d', Year, Month, Day) AS DATE) END AS day
  FROM panel
),
steps AS (
  SELECT kingdom, day, lag(day) OVER (PARTITION BY kingdom ORDER BY day) AS before
  FROM dated WHERE day IS NOT NULL
)
SELECT kingdom, before + 1 AS gap_start, day - 1 AS gap_end, CAST(day - before - 1 AS INTEGER) AS days
FROM steps WHERE day - before > 1"""


def daily_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kingdom and day, with re-sent records and spelling variants resolved."""
    return panel.daily_panel(inputs.cleaned_observations(spark, data_dir, SPEC), SPEC)


def series_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing days per kingdom, which windows of seven rows would skip over."""
    return panel.series_gaps(daily_panel_job(spark, data_dir), SPEC)
