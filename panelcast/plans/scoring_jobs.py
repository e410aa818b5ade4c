"""Mean forecasts, forecast assembly and sMAPE scoring against actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.bounds import constrain_columns
from panelcast.models.baselines import attach_entity_means
from panelcast.operators import encoding, filling, joins, metrics, stats
from panelcast.plans import inputs
from panelcast.plans.bounds_jobs import CONSTRAINED_SUBMISSIONS_SELECT, constrained_submissions
from panelcast.plans.cleaning_jobs import CLEAN_HOR_CTE, CLEAN_OBS_CTE
from panelcast.plans.statistics_jobs import (
    FILLED_MONTHDAY_CTE,
    FILLED_OBS_CTE,
)
from panelcast.session import new_output_dir
from panelcast.sources.sinks import read_forecast, write_forecast
from panelcast.spec import WEATHER

SPEC = WEATHER
T = SPEC.targets

_CLIP = "CASE WHEN {c} < 0 THEN 0.0 ELSE {c} END"
_WRAP = ("CASE WHEN {c} - 360 * floor({c} / 360) >= 360 THEN 0.0 "
         "ELSE {c} - 360 * floor({c} / 360) END")


def _bounded(prefix: str = "") -> str:
    cols = []
    for t in T:
        c = f"{prefix}{t}"
        if t in SPEC.non_negative:
            cols.append(f"{_CLIP.format(c=c)} AS {t}")
        elif t in SPEC.angular:
            cols.append(f"{_WRAP.format(c=c)} AS {t}")
        else:
            cols.append(f"{c} AS {t}")
    return ", ".join(cols)


ENTITY_MEAN_FORECAST_CTE = f"""entity_means AS (
  SELECT kingdom, {", ".join(f"avg({t}) AS m_{t}" for t in T)}
  FROM clean_obs WHERE kingdom IS NOT NULL GROUP BY kingdom
),
hor_means AS (
  SELECT h.ID, {", ".join(f"e.m_{t}" for t in T)}
  FROM clean_hor h LEFT JOIN entity_means e ON h.kingdom = e.kingdom
),
hor_fill AS (SELECT {", ".join(f"avg(m_{t}) AS f_{t}" for t in T)} FROM hor_means),
entity_mean_raw AS (
  SELECT ID, {", ".join(f"coalesce(m_{t}, f_{t}) AS {t}" for t in T)} FROM hor_means, hor_fill
),
entity_mean_forecast AS (SELECT ID, {_bounded()} FROM entity_mean_raw)"""

FORECAST_ENTITY_MEAN_SQL = (
    f"WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}, {ENTITY_MEAN_FORECAST_CTE}\n"
    "SELECT * FROM entity_mean_forecast"
)
WRITE_FORECAST_SQL = FORECAST_ENTITY_MEAN_SQL

FORECAST_MONTHDAY_CLIMATOLOGY_SQL = f"""WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}, {FILLED_MONTHDAY_CTE},
raw AS (SELECT ID, {", ".join(f"{t}_monthday_mean AS {t}" for t in T)} FROM filled_monthday)
SELECT ID, {_bounded()} FROM raw"""

ASSEMBLE_FORECAST_SQL = f"""WITH {CLEAN_HOR_CTE}
SELECT h.ID, {", ".join(f"s.{t}" for t in T)}
FROM (SELECT DISTINCT ID FROM clean_hor) h
LEFT JOIN (SELECT * FROM submissions WHERE model = 'forest') s ON h.ID = s.ID"""


def _smape_sql(t: str, pred: str = "p", act: str = "a") -> str:
    pv = f"CASE WHEN isnan({pred}.{t}) THEN NULL ELSE {pred}.{t} END"
    av = f"CASE WHEN isnan({act}.{t}) THEN NULL ELSE {act}.{t} END"
    term = (f"CASE WHEN ({av}) IS NULL OR ({pv}) IS NULL THEN NULL "
            f"WHEN abs({av}) + abs({pv}) = 0 THEN 0.0 "
            f"ELSE abs(({av}) - ({pv})) / (abs({av}) + abs({pv})) END")
    return f"200 * avg({term}) AS s_{t}, count({term}) AS n_{t}"


def _score_sql(forecast_table: str, group: str = "") -> str:
    """SQL scoring a forecast relation against actuals, per target plus a mean row."""
    g_sel = f"{group}, " if group else ""
    g_by = f"GROUP BY {group}" if group else ""
    per_target = "\nUNION ALL\n".join(
        f"SELECT {g_sel}'{t}' AS target, s_{t} AS smape, n_{t} AS pairs FROM wide" for t in T
    )
    mean_val = "(" + " + ".join(f"coalesce(s_{t}, 0)" for t in T) + ") / nullif(" + " + ".join(
        f"CASE WHEN s_{t} IS NULL THEN 0 ELSE 1 END" for t in T
    ) + ", 0)"
    mean_pairs = " + ".join(f"CASE WHEN s_{t} IS NULL THEN 0 ELSE n_{t} END" for t in T)
    return f"""wide AS (
  SELECT {g_sel}{", ".join(_smape_sql(t) for t in T)}
  FROM {forecast_table} p JOIN actuals a ON p.ID = a.ID {g_by.replace(group, 'p.' + group) if group else ''}
)
SELECT * FROM (
{per_target}
UNION ALL
SELECT {g_sel}'mean' AS target, {mean_val} AS smape, CAST({mean_pairs} AS BIGINT) AS pairs FROM wide
)"""


SMAPE_SQL = f"""SELECT {_smape_sql('Avg_Temperature').replace(' AS s_Avg_Temperature', ' AS smape').replace(' AS n_Avg_Temperature', ' AS pairs')}
FROM (SELECT * FROM submissions WHERE model = 'forest') p JOIN actuals a ON p.ID = a.ID"""

SMAPE_BY_TARGET_SQL = "WITH forest AS (SELECT * FROM submissions WHERE model = 'forest'),\n" + _score_sql(
    "forest"
)
COMPARE_MODELS_SQL = "WITH " + _score_sql("submissions", "model")
SCORE_MODEL_FORECASTS_SQL = (
    f"WITH bounded AS ({CONSTRAINED_SUBMISSIONS_SELECT}),\n" + _score_sql("bounded", "model")
)
SCORE_ENTITY_MEAN_BASELINE_SQL = (
    f"WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}, {ENTITY_MEAN_FORECAST_CTE},\n"
    + _score_sql("entity_mean_forecast")
)

VALIDATION_MSE_SQL = f"""WITH {CLEAN_OBS_CTE}, {FILLED_OBS_CTE},
r AS (SELECT {", ".join(f"min({t}) AS lo_{t}, max({t}) AS hi_{t}" for t in T)} FROM filled_obs),
p AS (SELECT * FROM submissions WHERE model = 'sequence'),
errs AS (
  SELECT unnest([{", ".join(
      f"pow(((CASE WHEN isnan(a.{t}) THEN NULL ELSE a.{t} END) - r.lo_{t}) / CASE WHEN r.hi_{t} = r.lo_{t} THEN 1 ELSE r.hi_{t} - r.lo_{t} END"
      f" - ((CASE WHEN isnan(p.{t}) THEN NULL ELSE p.{t} END) - r.lo_{t}) / CASE WHEN r.hi_{t} = r.lo_{t} THEN 1 ELSE r.hi_{t} - r.lo_{t} END, 2)"
      for t in T)}]) AS e
  FROM p JOIN actuals a ON p.ID = a.ID, r
)
SELECT avg(e) AS mse, count(e) AS pairs FROM errs"""


def _clean(spark, data_dir):
    return inputs.cleaned_observations(spark, data_dir, SPEC)


def _horizon(spark, data_dir):
    return inputs.cleaned_horizon(spark, data_dir, SPEC)


def entity_mean_forecast(train: DataFrame, test: DataFrame) -> DataFrame:
    """Entity-mean forecast: each horizon row gets its entity's training means.

    Entities absent from training take the average of the matched horizon rows'
    means; then the physical bounds are applied.
    """
    filled = attach_entity_means(train, test.select(SPEC.id_col, SPEC.entity), SPEC)
    out = filled.select(SPEC.id_col, *[F.col(f"{t}_mean").alias(t) for t in T])
    return constrain_columns(out, SPEC)


def forecast_entity_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity-mean fallback forecast, written as headed CSV and returned."""
    fc = entity_mean_forecast(_clean(spark, data_dir), _horizon(spark, data_dir))
    path = new_output_dir(spark, "forecast-entity-mean")
    write_forecast(fc, path, SPEC)
    return read_forecast(spark, path, SPEC)


def write_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entity-mean forecast as one headed CSV output and read it back.

    The output is one folder whose part files each start with the header, so the
    write stays parallel; reading the folder back yields every forecast row once.
    """
    fc = entity_mean_forecast(_clean(spark, data_dir), _horizon(spark, data_dir))
    path = new_output_dir(spark, "forecast")
    write_forecast(fc, path, SPEC)
    return read_forecast(spark, path, SPEC)


def monthday_climatology_forecast(train: DataFrame, test: DataFrame) -> DataFrame:
    """Each horizon row gets its month-day's training means, else the global means."""
    means = stats.monthday_means(train, SPEC)
    rows = joins.attach_monthday_means(
        test.select(SPEC.id_col, SPEC.month, SPEC.day), means, SPEC
    )
    filled = filling.fill_from_history(
        rows, stats.global_means(train, SPEC),
        [f"{t}_monthday_mean" for t in T], [f"{t}_mean" for t in T],
    )
    out = filled.select(SPEC.id_col, *[F.col(f"{t}_monthday_mean").alias(t) for t in T])
    return constrain_columns(out, SPEC)


def forecast_monthday_climatology_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-day climatology forecast of every horizon row."""
    return monthday_climatology_forecast(_clean(spark, data_dir), _horizon(spark, data_dir))


def assemble_forecast(test: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row per horizon ID with the predictions stored for that ID (nulls if none)."""
    ids = test.select(SPEC.id_col).distinct()
    return ids.join(predictions.select(SPEC.id_col, *T), SPEC.id_col, "left")


def assemble_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The "forest" submission assembled onto the clean horizon IDs."""
    subs = inputs.submissions(spark, data_dir).filter(F.col("model") == "forest")
    return assemble_forecast(_horizon(spark, data_dir), subs)


def smape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """sMAPE of the "forest" temperature forecasts against actuals."""
    subs = inputs.submissions(spark, data_dir).filter(F.col("model") == "forest")
    return metrics.smape(subs, inputs.actuals(spark, data_dir), SPEC, "Avg_Temperature")


def smape_by_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """sMAPE of the "forest" forecasts per target and on average."""
    subs = inputs.submissions(spark, data_dir).filter(F.col("model") == "forest")
    return metrics.smape_by_target(subs, inputs.actuals(spark, data_dir), SPEC)


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """sMAPE of every submitted model per target and on average, as stored."""
    subs = inputs.submissions(spark, data_dir)
    return metrics.smape_by_target(subs, inputs.actuals(spark, data_dir), SPEC, ["model"])


def score_model_forecasts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """sMAPE of every model's forecasts after the physical bounds are applied."""
    subs = constrained_submissions(spark, data_dir)
    return metrics.smape_by_target(subs, inputs.actuals(spark, data_dir), SPEC, ["model"])


def score_entity_mean_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """sMAPE of the entity-mean forecast: the baseline every model must beat."""
    fc = entity_mean_forecast(_clean(spark, data_dir), _horizon(spark, data_dir))
    return metrics.smape_by_target(fc, inputs.actuals(spark, data_dir), SPEC)


def validation_mse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE of the "sequence" submissions on the training-scaled target scale."""
    filled = stats.fill_mean(_clean(spark, data_dir), SPEC)
    ranges = encoding.minmax_ranges(filled, T)
    subs = inputs.submissions(spark, data_dir).filter(F.col("model") == "sequence")
    return metrics.scaled_mse(subs, inputs.actuals(spark, data_dir), ranges, SPEC)


MODEL_SKILL_SQL = f"""WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}, {ENTITY_MEAN_FORECAST_CTE},
bounded AS ({CONSTRAINED_SUBMISSIONS_SELECT}),
model_scores AS (
  WITH {_score_sql("bounded", "model")}
),
base AS (
  WITH {_score_sql("entity_mean_forecast")}
)
SELECT m.model, m.target, m.smape, b.smape AS baseline_smape,
       CASE WHEN b.smape > 0 THEN 1 - m.smape / b.smape END AS skill
FROM model_scores m JOIN base b ON m.target = b.target"""


def model_skill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's bounded-forecast sMAPE next to the entity-mean baseline's, per target.

    ``skill`` is ``1 - smape / baseline_smape``: positive when the model beats the
    fallback forecast every model must improve on, null when the baseline is perfect.
    """
    actual = inputs.actuals(spark, data_dir)
    models = metrics.smape_by_target(constrained_submissions(spark, data_dir), actual, SPEC,
                                     ["model"])
    baseline = metrics.smape_by_target(
        entity_mean_forecast(_clean(spark, data_dir), _horizon(spark, data_dir)), actual, SPEC
    ).select("target", F.col("smape").alias("baseline_smape"))
    out = models.join(F.broadcast(baseline), "target")  # one row per target and "mean"
    skill = F.when(F.col("baseline_smape") > 0, 1 - F.col("smape") / F.col("baseline_smape"))
    return out.select("model", "target", "smape", "baseline_smape", skill.alias("skill"))
