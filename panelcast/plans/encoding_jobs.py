"""Entity codes, label inventories, scaling and model feature layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import approx_day_of_year, date_key, season
from panelcast.functions.labels import category_string
from panelcast.operators import encoding, stats
from panelcast.operators.encoding import LABEL
from panelcast.operators.sequences import (
    SEQUENCE_FEATURES,
    add_sequence_features,
    feature_ranges,
    feature_vector,
    scale_sequence_features,
)
from panelcast.plans import inputs
from panelcast.plans.cleaning_jobs import CLEAN_HOR_CTE, CLEAN_OBS_CTE
from panelcast.plans.statistics_jobs import FILLED_OBS_CTE
from panelcast.spec import WEATHER

SPEC = WEATHER
T = SPEC.targets

# The six features every tabular model sees, in order.
TABULAR_FEATURES = ("Year", "Month", "Day", "kingdom_encoded", "DayOfYear", "Season")
# The stack adds calendar encodings and the target's own statistics.
STACK_CALENDAR = ("Month_sin", "Month_cos", "Day_sin", "Day_cos", "DayOfWeek")
STACK_STAT_SUFFIXES = ("mean", "median", "std", "season_mean")

SORTED_CODES_CTE = """sorted_codes AS (
  SELECT kingdom_str, CAST(dense_rank() OVER (ORDER BY kingdom_str) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT coalesce(kingdom, 'nan') AS kingdom_str FROM clean_obs)
)"""
ENCODE_SORTED_SQL = f"WITH {CLEAN_OBS_CTE}, {SORTED_CODES_CTE}\nSELECT * FROM sorted_codes"

ENCODE_FIRST_SEEN_SQL = f"""WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE},
firsts AS (
  SELECT coalesce(kingdom, 'nan') AS kingdom_str, min(received_at) AS first_seen
  FROM clean_obs GROUP BY 1
),
codes AS (
  SELECT kingdom_str,
         CAST(row_number() OVER (ORDER BY first_seen ASC NULLS LAST, kingdom_str) - 1 AS INTEGER)
           AS code
  FROM firsts
)
SELECT h.ID, coalesce(h.kingdom, 'nan') AS kingdom_str, coalesce(c.code, -1) AS code
FROM clean_hor h LEFT JOIN codes c ON coalesce(h.kingdom, 'nan') = c.kingdom_str"""

SHARED_CODES_CTE = """shared_labels AS (
  SELECT kingdom_str, bool_or(in_training) AS in_training FROM (
    SELECT DISTINCT coalesce(kingdom, 'nan') AS kingdom_str, true AS in_training FROM clean_obs
    UNION ALL
    SELECT DISTINCT coalesce(kingdom, 'nan'), false FROM clean_hor
  ) GROUP BY 1
),
shared_codes AS (
  SELECT kingdom_str, CAST(row_number() OVER (ORDER BY kingdom_str) - 1 AS INTEGER) AS code,
         in_training
  FROM shared_labels
)"""
ENCODE_SHARED_SQL = f"WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}, {SHARED_CODES_CTE}\nSELECT * FROM shared_codes"

DISTINCT_ENTITIES_SQL = f"""WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE},
o AS (SELECT DISTINCT coalesce(kingdom, 'nan') AS kingdom_str FROM clean_obs),
h AS (SELECT DISTINCT coalesce(kingdom, 'nan') AS kingdom_str FROM clean_hor)
SELECT coalesce(o.kingdom_str, h.kingdom_str) AS kingdom_str,
       o.kingdom_str IS NOT NULL AS in_observations, h.kingdom_str IS NOT NULL AS in_horizon
FROM o FULL OUTER JOIN h ON o.kingdom_str = h.kingdom_str"""

UNSEEN_HORIZON_ENTITIES_SQL = f"""WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}
SELECT coalesce(kingdom, 'nan') AS kingdom_str, count(*) AS horizon_rows
FROM clean_hor
WHERE coalesce(kingdom, 'nan') NOT IN (SELECT DISTINCT coalesce(kingdom, 'nan') FROM clean_obs)
GROUP BY 1"""

ENCODE_HORIZON_STRICT_SQL = f"""WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}, {SORTED_CODES_CTE}
SELECT h.ID, c.kingdom_str, c.code
FROM clean_hor h JOIN sorted_codes c ON coalesce(h.kingdom, 'nan') = c.kingdom_str"""

MINMAX_CTE = f"""{FILLED_OBS_CTE},
ranges AS (SELECT {", ".join(f"min({t}) AS lo_{t}, max({t}) AS hi_{t}" for t in T)} FROM filled_obs),
scaled_obs AS (
  SELECT f.ID, f.kingdom,
    {", ".join(f"CASE WHEN r.hi_{t} = r.lo_{t} THEN 0.0 ELSE (f.{t} - r.lo_{t}) / (r.hi_{t} - r.lo_{t}) END AS {t}" for t in T)}
  FROM filled_obs f, ranges r
)"""
MINMAX_SCALE_SQL = f"WITH {CLEAN_OBS_CTE}, {MINMAX_CTE}\nSELECT * FROM scaled_obs"
MINMAX_INVERSE_SQL = f"""WITH {CLEAN_OBS_CTE}, {MINMAX_CTE}
SELECT s.ID, s.kingdom, {", ".join(f"s.{t} * (r.hi_{t} - r.lo_{t}) + r.lo_{t} AS {t}" for t in T)}
FROM scaled_obs s, ranges r"""

ASSEMBLE_FEATURES_SQL = f"""WITH {CLEAN_OBS_CTE}, {SORTED_CODES_CTE}
SELECT o.ID, [CAST(o.Year AS DOUBLE), o.Month, o.Day, c.code, (o.Month - 1) * 30 + o.Day,
              floor((((o.Month % 12) + 12) % 12 + 3) / 3)]::DOUBLE[] AS features
FROM clean_obs o JOIN sorted_codes c ON coalesce(o.kingdom, 'nan') = c.kingdom_str"""


def _clean(spark, data_dir):
    return inputs.cleaned_observations(spark, data_dir, SPEC)


def _observed(spark, data_dir, cols):
    """Clean observation values without repeat removal, for distinct-value queries."""
    from panelcast.operators.cleaning import clean_values, require_columns

    raw = require_columns(inputs.raw_observations(spark, data_dir), SPEC.observation_columns)
    return clean_values(raw, SPEC, cols)


def _horizon(spark, data_dir):
    return inputs.cleaned_horizon(spark, data_dir, SPEC)


def encode_sorted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code table of training labels in code-point order."""
    return encoding.encode_sorted(_observed(spark, data_dir, [SPEC.entity]), SPEC)


def encode_first_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon rows coded by the order labels first arrived in training; unseen -1."""
    codes = encoding.encode_first_seen(_observed(spark, data_dir, [SPEC.entity, SPEC.arrival]), SPEC)
    hor = _horizon(spark, data_dir).select(SPEC.id_col, SPEC.entity)
    return encoding.apply_codes(hor, codes, SPEC).select(SPEC.id_col, LABEL, "code")


def encode_shared_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted codes fitted on training and horizon labels together."""
    return encoding.encode_shared(
        _observed(spark, data_dir, [SPEC.entity]), _horizon(spark, data_dir), SPEC
    )


def distinct_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct label of training and horizon, with where it occurs."""
    o = encoding.labels(_observed(spark, data_dir, [SPEC.entity]), SPEC).withColumn(
        "__o", F.lit(True)
    )
    h = encoding.labels(_horizon(spark, data_dir), SPEC).withColumn("__h", F.lit(True))
    both = o.join(h, LABEL, "full")
    return both.select(
        LABEL,
        F.coalesce("__o", F.lit(False)).alias("in_observations"),
        F.coalesce("__h", F.lit(False)).alias("in_horizon"),
    )


def unseen_horizon_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon labels never seen in training, with their horizon row counts."""
    seen = encoding.labels(_observed(spark, data_dir, [SPEC.entity]), SPEC)
    hor = _horizon(spark, data_dir).select(category_string(SPEC.entity).alias(LABEL))
    counts = hor.groupBy(LABEL).agg(F.count(F.lit(1)).alias("horizon_rows"))
    return counts.join(seen, LABEL, "left_anti")


def encode_horizon_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training codes of the horizon rows whose kingdom the history knows.

    Rows of other kingdoms are set aside first; the strict encoder would refuse them.
    """
    codes = encoding.encode_sorted(_observed(spark, data_dir, [SPEC.entity]), SPEC)
    hor = _horizon(spark, data_dir).select(SPEC.id_col, SPEC.entity)
    known = hor.join(codes, category_string(SPEC.entity) == codes[LABEL], "left_semi")
    return encoding.apply_codes_strict(known, codes, SPEC).select(SPEC.id_col, LABEL, "code")


def scaled_targets(spark: SparkSession, data_dir: str):
    """(scaled rows, fitted ranges, filled rows) of the training targets."""
    filled = stats.fill_mean(_clean(spark, data_dir), SPEC)
    ranges = encoding.minmax_ranges(filled, T)
    return encoding.minmax_scale(filled, ranges, T), ranges, filled


def minmax_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every filled training target scaled to [0, 1] with its training range."""
    scaled, _, _ = scaled_targets(spark, data_dir)
    return scaled.select(SPEC.id_col, SPEC.entity, *T)


def minmax_inverse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled targets returned to original units with the fitted ranges."""
    scaled, ranges, _ = scaled_targets(spark, data_dir)
    back = encoding.minmax_inverse(scaled.select(SPEC.id_col, SPEC.entity, *T), ranges, T)
    return back.select(SPEC.id_col, SPEC.entity, *T)


def tabular_frame(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the six tabular features; labels missing from ``codes`` get code -1."""
    coded = encoding.apply_codes(df, codes, SPEC, code_col="kingdom_encoded")
    return coded.withColumns(
        {
            "DayOfYear": approx_day_of_year(SPEC.month, SPEC.day),
            "Season": season(SPEC.month),
        }
    )


def assemble_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row's six-value tabular feature vector."""
    clean = _clean(spark, data_dir)
    codes = encoding.encode_sorted(clean, SPEC)
    framed = tabular_frame(clean, codes)
    return framed.select(SPEC.id_col, feature_vector(TABULAR_FEATURES).alias("features"))


def stack_feature_names(target: str) -> list[str]:
    return [*TABULAR_FEATURES, *STACK_CALENDAR, *[f"{target}_{s}" for s in STACK_STAT_SUFFIXES]]


def select_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered model features per family and target that both prepared tables carry.

    The layout is read off the schemas of the prepared training and horizon
    frames, so a feature one table lacks is left out.
    """
    from panelcast.plans.stacking_jobs import prepared_stack_frames

    train, test = prepared_stack_frames(spark, data_dir, with_folds=False)
    both = set(train.columns) & set(test.columns)
    rows = []
    for t in T:
        tab = [f for f in TABULAR_FEATURES if f in both]
        rows += [("tabular", t, i + 1, f) for i, f in enumerate(tab)]
        stk = [f for f in stack_feature_names(t) if f in both]
        rows += [("stack", t, i + 1, f) for i, f in enumerate(stk)]
    return spark.createDataFrame(rows, "family string, target string, position int, feature string")


def sequence_frame(spark: SparkSession, data_dir: str):
    """Clean training rows with raw and scaled sequence features and scaled targets."""
    # Codes, means and ranges each read all clean rows.
    clean = inputs.materialize(_clean(spark, data_dir), "clean-observations")
    codes = encoding.encode_shared(clean, _horizon(spark, data_dir), SPEC)
    filled = stats.fill_mean(clean, SPEC)
    t_ranges = encoding.minmax_ranges(filled, T)
    featured = add_sequence_features(filled, codes, SPEC).withColumn(
        "DateKey", date_key(*SPEC.date_parts)
    )
    f_ranges = feature_ranges(featured)
    return featured, f_ranges, t_ranges, codes


def attach_scaled_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled sequence features, scaled targets and raw code side by side per row."""
    featured, f_ranges, t_ranges, _ = sequence_frame(spark, data_dir)
    scaled = encoding.minmax_scale(scale_sequence_features(featured, f_ranges), t_ranges, T)
    return scaled.select(
        SPEC.id_col,
        SPEC.entity,
        "DateKey",
        feature_vector(SEQUENCE_FEATURES).alias("features"),
        F.array(*[F.col(t) for t in T]).alias("targets"),
    )


_SEQ_RAW = """CAST(Year AS DOUBLE) AS f_Year, CAST(Month AS DOUBLE) AS f_Month,
  CAST(Day AS DOUBLE) AS f_Day, CAST((Month - 1) * 30 + Day AS DOUBLE) AS f_DayOfYear,
  CAST(floor((((Month % 12) + 12) % 12 + 3) / 3) AS DOUBLE) AS f_Season,
  sin(2 * pi() * Month / 12) AS f_Month_sin, cos(2 * pi() * Month / 12) AS f_Month_cos,
  sin(2 * pi() * Day / 31) AS f_Day_sin, cos(2 * pi() * Day / 31) AS f_Day_cos,
  sin(2 * pi() * ((Month - 1) * 30 + Day) / 365) AS f_DayOfYear_sin,
  cos(2 * pi() * ((Month - 1) * 30 + Day) / 365) AS f_DayOfYear_cos"""
_SCALED = [c for c in SEQUENCE_FEATURES if c != "kingdom_encoded"]


def _scaled_expr(c: str) -> str:
    return (f"CASE WHEN fr.hi_{c} = fr.lo_{c} THEN 0.0 "
            f"ELSE (q.f_{c} - fr.lo_{c}) / (fr.hi_{c} - fr.lo_{c}) END")


def _feature_list() -> str:
    parts = []
    for c in SEQUENCE_FEATURES:
        parts.append("CAST(sc.code AS DOUBLE)" if c == "kingdom_encoded" else _scaled_expr(c))
    return "[" + ", ".join(parts) + "]"


# Sequence rows: clean rows with filled targets, raw features and shared codes.
SEQUENCE_ROWS_CTE = f"""{FILLED_OBS_CTE}, {SHARED_CODES_CTE},
seq_raw AS (SELECT *, {_SEQ_RAW} FROM filled_obs),
feat_ranges AS (SELECT {", ".join(f"min(f_{c}) AS lo_{c}, max(f_{c}) AS hi_{c}" for c in _SCALED)}
                FROM seq_raw),
target_ranges AS (SELECT {", ".join(f"min({t}) AS lo_{t}, max({t}) AS hi_{t}" for t in T)}
                  FROM filled_obs),
seq_rows AS (
  SELECT q.*, sc.code AS kingdom_code,
    CAST(q.Year AS BIGINT) * 10000 + q.Month * 100 + q.Day AS DateKey,
    {_feature_list()} AS scaled_features,
    [{", ".join(f"CASE WHEN tr.hi_{t} = tr.lo_{t} THEN 0.0 ELSE (q.{t} - tr.lo_{t}) / (tr.hi_{t} - tr.lo_{t}) END" for t in T)}] AS scaled_targets
  FROM seq_raw q JOIN shared_codes sc ON coalesce(q.kingdom, 'nan') = sc.kingdom_str,
       feat_ranges fr, target_ranges tr
)"""

ATTACH_SCALED_TARGETS_SQL = f"""WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}, {SEQUENCE_ROWS_CTE}
SELECT ID, kingdom, DateKey, scaled_features AS features, scaled_targets AS targets FROM seq_rows"""
