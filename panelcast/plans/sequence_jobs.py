"""Per-entity series jobs: ordering, history checks, windows, splits and fallbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import date_key
from panelcast.functions.labels import category_string
from panelcast.operators import encoding, joins, stats
from panelcast.operators.encoding import LABEL
from panelcast.operators.sequences import (
    SEQUENCE_FEATURES,
    feature_vector,
    history_lengths,
    latest_rows,
    latest_windows,
    newest_first,
    order_series,
    scale_sequence_features,
    sliding_windows,
    tail_split,
    with_series_keys,
)
from panelcast.plans import inputs
from panelcast.plans.cleaning_jobs import CLEAN_HOR_CTE, CLEAN_OBS_CTE
from panelcast.plans.encoding_jobs import SEQUENCE_ROWS_CTE, sequence_frame
from panelcast.plans.statistics_jobs import FILLED_OBS_CTE
from panelcast.session import cut_lineage
from panelcast.spec import WEATHER

SPEC = WEATHER
T = SPEC.targets

_TIES = ("kingdom", "Avg_Temperature", "Radiation", "Rain_Amount", "Wind_Speed", "Wind_Direction",
         "remarks")
_SERIES_ORDER = "DateKey, ID NULLS LAST, received_at NULLS FIRST, " + ", ".join(
    f"{c} NULLS FIRST" for c in _TIES
)
_SERIES_ORDER_DESC = "DateKey DESC, ID DESC NULLS FIRST, received_at DESC NULLS LAST, " + ", ".join(
    f"{c} DESC NULLS LAST" for c in _TIES
)

ORDER_SERIES_SQL = f"""WITH {CLEAN_OBS_CTE}
SELECT ID, coalesce(kingdom, 'nan') AS kingdom_str,
       CAST(Year AS BIGINT) * 10000 + Month * 100 + Day AS DateKey,
       CAST(row_number() OVER (PARTITION BY coalesce(kingdom, 'nan')
            ORDER BY {_SERIES_ORDER}) AS BIGINT) AS position
FROM (SELECT *, CAST(Year AS BIGINT) * 10000 + Month * 100 + Day AS DateKey FROM clean_obs)"""

FILTER_MIN_HISTORY_SQL = f"""WITH {CLEAN_OBS_CTE}
SELECT coalesce(kingdom, 'nan') AS kingdom_str, count(*) AS rows, count(*) >= 8 AS trainable,
       count(*) >= 7 AS predictable
FROM clean_obs GROUP BY 1"""

_RAW_VECTOR = ("[f_Year, f_Month, f_Day, CAST(kingdom_code AS DOUBLE), f_DayOfYear, f_Season, "
               "f_Month_sin, f_Month_cos, f_Day_sin, f_Day_cos, f_DayOfYear_sin, f_DayOfYear_cos]")

WINDOWED_CTE = f"""{SEQUENCE_ROWS_CTE},
windowed AS (
  SELECT ID, coalesce(kingdom, 'nan') AS kingdom_str, DateKey,
    row_number() OVER w AS position,
    list({_RAW_VECTOR}) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS raw_window,
    list(scaled_features) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS scaled_window,
    [{", ".join(T)}] AS raw_targets, scaled_targets
  FROM seq_rows
  WINDOW w AS (PARTITION BY coalesce(kingdom, 'nan') ORDER BY {_SERIES_ORDER})
)"""

SLIDING_SEQUENCES_SQL = f"""WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}, {WINDOWED_CTE}
SELECT ID, kingdom_str, DateKey, raw_window AS window, raw_targets AS targets
FROM windowed WHERE position >= 8"""

_SAMPLES_CTE = f"""{WINDOWED_CTE},
samples AS (SELECT * FROM windowed WHERE position >= 8),
per_day AS (SELECT DateKey, count(*) AS k FROM samples GROUP BY 1),
cum AS (SELECT DateKey, sum(k) OVER (ORDER BY DateKey) AS c, sum(k) OVER () AS total FROM per_day),
cutoff AS (SELECT min(DateKey) AS d FROM cum WHERE c * 5 >= total * 4)"""

TAIL_SPLIT_SQL = f"""WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}, {_SAMPLES_CTE}
SELECT ID, kingdom_str, DateKey, DateKey > cutoff.d AS is_valid FROM samples, cutoff"""

SEQUENCE_TRAINING_SAMPLES_SQL = f"""WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}, {_SAMPLES_CTE}
SELECT ID, kingdom_str, DateKey, scaled_window AS window, scaled_targets AS targets,
       DateKey > cutoff.d AS is_valid
FROM samples, cutoff"""

LATEST_WINDOW_SQL = f"""WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}, {SEQUENCE_ROWS_CTE},
ranked AS (
  SELECT coalesce(kingdom, 'nan') AS kingdom_str, DateKey, scaled_features,
         row_number() OVER (PARTITION BY coalesce(kingdom, 'nan') ORDER BY {_SERIES_ORDER_DESC})
           AS back
  FROM seq_rows
)
SELECT kingdom_str, list(scaled_features ORDER BY back DESC) AS window,
       max(DateKey) FILTER (WHERE back = 1) AS last_date_key
FROM ranked WHERE back <= 7 GROUP BY 1 HAVING count(*) = 7"""

ENTITIES_WITHOUT_HISTORY_SQL = f"""WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE},
h AS (SELECT coalesce(kingdom, 'nan') AS kingdom, count(*) AS horizon_rows FROM clean_hor GROUP BY 1),
o AS (SELECT coalesce(kingdom, 'nan') AS kingdom, count(*) AS history_rows FROM clean_obs GROUP BY 1)
SELECT h.kingdom, h.horizon_rows, coalesce(o.history_rows, 0) AS history_rows
FROM h LEFT JOIN o ON h.kingdom = o.kingdom
WHERE coalesce(o.history_rows, 0) < 7"""

SPREAD_ENTITY_FORECAST_SQL = f"""WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE},
keyed AS (SELECT *, CAST(Year AS BIGINT) * 10000 + Month * 100 + Day AS DateKey
          FROM clean_obs WHERE kingdom IS NOT NULL),
last_day AS (SELECT kingdom, max(DateKey) AS d FROM keyed GROUP BY 1),
latest AS (
  SELECT k.kingdom, {", ".join(f"avg(k.{t}) AS {t}" for t in T)}
  FROM keyed k JOIN last_day l ON k.kingdom = l.kingdom AND k.DateKey = l.d GROUP BY 1
)
SELECT h.ID, {", ".join(f"l.{t}" for t in T)}
FROM clean_hor h LEFT JOIN latest l ON h.kingdom = l.kingdom"""

FALLBACK_CASCADE_SQL = f"""WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}, {FILLED_OBS_CTE},
label_means AS (
  SELECT coalesce(kingdom, 'nan') AS kingdom_str, {", ".join(f"avg({t}) AS {t}" for t in T)}
  FROM filled_obs GROUP BY 1
),
seq AS (SELECT * FROM submissions WHERE model = 'sequence')
SELECT h.ID, {", ".join(
    f"coalesce(CASE WHEN isnan(s.{t}) THEN NULL ELSE s.{t} END, m.{t}, g.{t}_mean) AS {t}" for t in T)}
FROM (SELECT DISTINCT ID, kingdom FROM clean_hor) h
LEFT JOIN seq s ON h.ID = s.ID
LEFT JOIN label_means m ON coalesce(h.kingdom, 'nan') = m.kingdom_str
CROSS JOIN global_means g"""


def positioned_sequence_rows(spark: SparkSession, data_dir: str):
    """Clean rows with raw and scaled window vectors, scaled targets and positions.

    The result is checkpointed, so every later use sees the same positions.
    """
    featured, f_ranges, t_ranges, codes = sequence_frame(spark, data_dir)
    with_raw = featured.withColumns(
        {"raw_vec": feature_vector(SEQUENCE_FEATURES), "raw_targets": F.array(*T)}
    )
    positioned = order_series(with_raw, SPEC)
    scaled = encoding.minmax_scale(scale_sequence_features(positioned, f_ranges), t_ranges, T)
    scaled = scaled.withColumns(
        {"scaled_vec": feature_vector(SEQUENCE_FEATURES), "scaled_targets": F.array(*T)}
    )
    slim = scaled.select(
        SPEC.id_col, SPEC.entity, LABEL, "DateKey", "position",
        "raw_vec", "raw_targets", "scaled_vec", "scaled_targets",
    )
    return cut_lineage(slim), f_ranges, t_ranges, codes


def order_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row numbered within its entity's time-ordered series."""
    clean = inputs.cleaned_observations(spark, data_dir, SPEC)
    return order_series(clean, SPEC).select(
        SPEC.id_col, LABEL, "DateKey", F.col("position").cast("int").alias("position")
    )


def filter_min_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: its length and whether it can train (8 rows) or forecast (7)."""
    return history_lengths(inputs.cleaned_observations(spark, data_dir, SPEC), SPEC)


def sliding_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row from position 8 with the unscaled features of its 7 previous rows."""
    positioned, _, _, _ = positioned_sequence_rows(spark, data_dir)
    windows = sliding_windows(positioned, "raw_vec")
    return windows.select(
        SPEC.id_col, LABEL, "DateKey", "window", F.col("raw_targets").alias("targets")
    )


def training_samples(positioned: DataFrame) -> DataFrame:
    windows = sliding_windows(positioned, "scaled_vec")
    samples = windows.select(
        SPEC.id_col, LABEL, "DateKey", "window", F.col("scaled_targets").alias("targets")
    )
    return tail_split(samples)


def sequence_training_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled seven-step windows, scaled labels and a date-based validation flag."""
    positioned, _, _, _ = positioned_sequence_rows(spark, data_dir)
    return training_samples(positioned)


def tail_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples flagged as validation when in the latest fifth by date key."""
    clean = inputs.cleaned_observations(spark, data_dir, SPEC)
    positioned = order_series(clean, SPEC)
    samples = positioned.filter(F.col("position") >= 8).select(SPEC.id_col, LABEL, "DateKey")
    return tail_split(samples)


def latest_scaled_windows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Each series' last seven scaled feature rows, oldest first, and the target ranges."""
    featured, f_ranges, t_ranges, _ = sequence_frame(spark, data_dir)
    latest = latest_rows(with_series_keys(featured, SPEC), newest_first(SPEC, featured.columns))
    scaled = scale_sequence_features(latest, f_ranges)
    return latest_windows(scaled.withColumn("scaled_vec", feature_vector()), "scaled_vec"), t_ranges


def latest_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' last seven scaled feature rows, oldest first."""
    return latest_scaled_windows(spark, data_dir)[0]


def entities_without_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon labels with fewer than seven history rows, with both row counts."""
    clean = inputs.cleaned_observations(spark, data_dir, SPEC)
    hor = inputs.cleaned_horizon(spark, data_dir, SPEC)
    return entities_without_history(clean, hor)


def entities_without_history(train: DataFrame, test: DataFrame, needed: int = 7) -> DataFrame:
    h = test.groupBy(category_string(SPEC.entity).alias("kingdom")).agg(
        F.count(F.lit(1)).alias("horizon_rows")
    )
    o = train.groupBy(category_string(SPEC.entity).alias("kingdom")).agg(
        F.count(F.lit(1)).alias("history_rows")
    )
    out = joins.join_small(h, o, ["kingdom"], "left")
    out = out.withColumn("history_rows", F.coalesce("history_rows", F.lit(0)).cast("long"))
    return out.filter(F.col("history_rows") < needed).select("kingdom", "horizon_rows", "history_rows")


def spread_entity_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each horizon row with its entity's mean values on its latest observed day."""
    clean = inputs.cleaned_observations(spark, data_dir, SPEC).filter(
        F.col(SPEC.entity).isNotNull()
    )
    keyed = clean.withColumn("DateKey", date_key(*SPEC.date_parts))
    last = keyed.groupBy(SPEC.entity).agg(F.max("DateKey").alias("DateKey"))
    latest = joins.join_small(keyed, last, [SPEC.entity, "DateKey"], "inner")
    per_entity = latest.groupBy(SPEC.entity).agg(*[F.avg(t).alias(t) for t in T])
    hor = inputs.cleaned_horizon(spark, data_dir, SPEC).select(SPEC.id_col, SPEC.entity)
    return joins.join_small(hor, per_entity, [SPEC.entity]).select(SPEC.id_col, *T)


def fallback_cascade(
    test: DataFrame, preds: DataFrame, label_means: DataFrame, global_means: DataFrame
) -> DataFrame:
    """Per horizon ID: the model value, else the label mean, else the global mean."""
    ids = test.select(SPEC.id_col, category_string(SPEC.entity).alias(LABEL)).dropDuplicates(
        [SPEC.id_col]
    )
    p = preds.select(SPEC.id_col, *[F.col(t).alias(f"__p_{t}") for t in T])
    m = label_means.select(LABEL, *[F.col(f"{t}_mean").alias(f"__m_{t}") for t in T])
    out = ids.join(p, SPEC.id_col, "left")
    out = joins.join_small(out, m, [LABEL])
    out = joins.attach_scalars(out, global_means)
    nan_free = {t: F.when(~F.isnan(f"__p_{t}"), F.col(f"__p_{t}")) for t in T}
    return out.select(
        SPEC.id_col,
        *[F.coalesce(nan_free[t], F.col(f"__m_{t}"), F.col(f"{t}_mean")).alias(t) for t in T],
    )


def fallback_cascade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The "sequence" submissions with gaps filled by label means, then global means."""
    clean = inputs.cleaned_observations(spark, data_dir, SPEC)
    hor = inputs.cleaned_horizon(spark, data_dir, SPEC)
    subs = inputs.submissions(spark, data_dir).filter(F.col("model") == "sequence")
    return fallback_cascade(
        hor, subs, stats.label_means_after_fill(clean, SPEC), stats.global_means(clean, SPEC)
    )


def sequence_model(spark: SparkSession, data_dir: str):
    """Fit the sequence model; returns (positioned rows, model, early-stop record,
    target ranges)."""
    from panelcast.models.sequence import fit_early_stopping

    positioned, _, t_ranges, _ = positioned_sequence_rows(spark, data_dir)
    model, stop = fit_early_stopping(training_samples(positioned), T)
    return positioned, model, stop, t_ranges


def fit_early_stopping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best round, rounds run and best validation MSE of the sequence model."""
    _, _, stop, _ = sequence_model(spark, data_dir)
    return spark.createDataFrame(
        [(stop.best_round, stop.rounds_run, stop.best_valid_mse)],
        "best_round int, rounds_run int, best_valid_mse double",
    )


def window_forecasts(positioned: DataFrame, model, t_ranges: DataFrame) -> DataFrame:
    """One forecast per label from its latest window, in original target units."""
    from panelcast.models.sequence import score_windows

    windows = latest_windows(latest_rows(positioned, [F.col("position").desc()]), "scaled_vec")
    scaled = score_windows(windows, model)
    return encoding.minmax_inverse(scaled, t_ranges, T).select(LABEL, "last_date_key", *T)


def score_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-step forecast per entity label from its latest seven-row window."""
    positioned, model, _, t_ranges = sequence_model(spark, data_dir)
    return window_forecasts(positioned, model, t_ranges)


def deliver_label_forecasts(spark: SparkSession, data_dir: str, per_label: DataFrame, name: str) -> DataFrame:
    """Copy each label's forecast to its horizon rows, with mean fallbacks and bounds, and write them.

    Labels without a seven-row window take the label mean after filling, else
    the global mean; those labels and their row counts are written as a report
    next to the headed CSV forecast.
    """
    from panelcast.functions.bounds import constrain_columns
    from panelcast.plans.forecast_jobs import deliver
    from panelcast.session import new_output_dir

    clean = inputs.cleaned_observations(spark, data_dir, SPEC)
    hor = inputs.cleaned_horizon(spark, data_dir, SPEC)
    rows = hor.select(SPEC.id_col, category_string(SPEC.entity).alias(LABEL))
    by_id = joins.join_small(rows, per_label.select(LABEL, *T), [LABEL]).drop(LABEL)
    filled = fallback_cascade(
        hor, by_id, stats.label_means_after_fill(clean, SPEC), stats.global_means(clean, SPEC)
    )
    entities_without_history(clean, hor).write.parquet(new_output_dir(spark, f"{name}-without-window"))
    return deliver(spark, constrain_columns(filled, SPEC), f"forecast-{name}")


def _require_inputs(spark: SparkSession, data_dir: str) -> None:
    from panelcast.operators.cleaning import require_columns

    require_columns(inputs.raw_observations(spark, data_dir), SPEC.observation_columns)
    require_columns(inputs.raw_horizon(spark, data_dir), SPEC.horizon_columns)


def forecast_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence forecast of every horizon row, by models fitted on the history's windows."""
    _require_inputs(spark, data_dir)
    positioned, model, _, t_ranges = sequence_model(spark, data_dir)
    return deliver_label_forecasts(spark, data_dir, window_forecasts(positioned, model, t_ranges), "sequence")


def forecast_with_network_job(spark: SparkSession, data_dir: str, load) -> DataFrame:
    """Forecast of every horizon row by a trained network that ``load`` returns in each worker.

    The network maps a batch of windows (rows, 7 steps, 12 scaled features) to five scaled
    values per row.
    """
    from panelcast.models.sequence import score_with_network

    _require_inputs(spark, data_dir)
    windows, t_ranges = latest_scaled_windows(spark, data_dir)
    scored = encoding.minmax_inverse(score_with_network(windows, load, T), t_ranges, T)
    return deliver_label_forecasts(spark, data_dir, scored, "network")
