"""Streaming jobs over the observation table, run until all arrived data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.models.fitted import FittedForecast, fit_forecast
from panelcast.models.tabular import ridge_for
from panelcast.plans.cleaning_jobs import CLEAN_OBS_CTE
from panelcast.plans.inputs import cleaned_observations
from panelcast.session import new_output_dir
from panelcast.sources.tables import table_path
from panelcast.spec import WEATHER
from panelcast.streaming import observations as S
from panelcast.streaming.forecasts import start_forecasts

SPEC = WEATHER
T = SPEC.targets

STREAM_CLEAN_OBSERVATIONS_SQL = f"WITH {CLEAN_OBS_CTE}\nSELECT * FROM clean_obs"

STREAM_ENTITY_MEANS_SQL = f"""WITH {CLEAN_OBS_CTE}
SELECT kingdom, count(*) AS rows, {", ".join(f"avg({t}) AS {t}_mean" for t in T)}
FROM clean_obs WHERE kingdom IS NOT NULL GROUP BY kingdom"""

STREAM_LATE_ARRIVALS_SQL = f"""WITH {CLEAN_OBS_CTE},
days AS (
  SELECT CAST(received_at AS DATE) AS arrival_day,
    CASE WHEN Year BETWEEN 1 AND 9999 AND Month BETWEEN 1 AND 12 AND Day BETWEEN 1 AND 31
      THEN TRY_CAST(printf('%04d-%02d-%02d', Year, Month, Day) AS DATE) END AS day
  FROM clean_obs WHERE received_at IS NOT NULL
)
SELECT arrival_day, count(*) AS arrived, count(*) FILTER (arrival_day - day > 7) AS late
FROM days GROUP BY arrival_day"""


def _raw_stream(spark: SparkSession, data_dir: str, table: str = "observations") -> DataFrame:
    path = table_path(data_dir, table)
    # A stream's path must be a folder unless it is a pattern; this one matches either.
    return S.read_observation_stream(spark, path.replace(".parquet", ".parque[t]"), spark.read.parquet(path).schema)


def stream_clean_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean observations as a restartable stream and return the appended table."""
    base = new_output_dir(spark, "stream-clean")
    query = S.start_clean_observations(
        _raw_stream(spark, data_dir), SPEC, f"{base}/table", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/table")


def stream_entity_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-entity row counts and target means maintained over the observation stream."""
    base = new_output_dir(spark, "stream-means")
    query = S.start_entity_means(
        _raw_stream(spark, data_dir), SPEC, f"{base}/epochs", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return S.latest_epoch(spark, f"{base}/epochs")


def stream_late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of arrival, how many observations came in and how many were a week late."""
    base = new_output_dir(spark, "stream-late")
    query = S.start_late_arrivals(
        _raw_stream(spark, data_dir), SPEC, f"{base}/epochs", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return S.latest_epoch(spark, f"{base}/epochs")


def stream_forecast_horizon_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge forecasts of horizon rows as they arrive, by models fitted on the history and stored."""
    base = new_output_dir(spark, "stream-forecast")
    history = cleaned_observations(spark, data_dir)
    fit_forecast(history, SPEC, lambda train: ridge_for(train, T, 1.0)).save(f"{base}/fitted")
    fitted = FittedForecast.load(spark, f"{base}/fitted", SPEC)
    start_forecasts(_raw_stream(spark, data_dir, "horizon"), fitted, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/table")
