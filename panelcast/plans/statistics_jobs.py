"""Group statistics of the training history and their attachment to the horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import filling, joins, stats
from panelcast.operators.folds import assign_folds, out_of_fold_means
from panelcast.plans import inputs
from panelcast.plans.cleaning_jobs import CLEAN_HOR_CTE, CLEAN_OBS_CTE
from panelcast.spec import WEATHER

SPEC = WEATHER
T = SPEC.targets

_STAT_SELECT = ", ".join(
    f"avg({t}) AS {t}_mean, median({t}) AS {t}_median, stddev_samp({t}) AS {t}_std" for t in T
)
_STAT_COLS = ", ".join(f"{t}_mean, {t}_median, {t}_std" for t in T)
_SEASON = "CAST(floor((((Month % 12) + 12) % 12 + 3) / 3) AS INTEGER)"

# Per-entity statistics of the clean history, as a common table expression.
ENTITY_STATS_CTE = f"""entity_stats AS (
  SELECT kingdom, {_STAT_SELECT} FROM clean_obs WHERE kingdom IS NOT NULL GROUP BY kingdom
)"""

ENTITY_STATS_SQL = f"WITH {CLEAN_OBS_CTE}, {ENTITY_STATS_CTE}\nSELECT * FROM entity_stats"

MONTHDAY_MEANS_CTE = "monthday_means AS (SELECT Month, Day, " + ", ".join(
    f"avg({t}) AS {t}_monthday_mean" for t in T
) + " FROM clean_obs GROUP BY Month, Day)"
MONTHDAY_MEANS_SQL = f"WITH {CLEAN_OBS_CTE}, {MONTHDAY_MEANS_CTE}\nSELECT * FROM monthday_means"

SEASON_MEANS_CTE = f"season_means AS (SELECT {_SEASON} AS Season, " + ", ".join(
    f"avg({t}) AS {t}_season_mean" for t in T
) + " FROM clean_obs GROUP BY 1)"
SEASON_MEANS_SQL = f"WITH {CLEAN_OBS_CTE}, {SEASON_MEANS_CTE}\nSELECT * FROM season_means"

GLOBAL_MEANS_CTE = "global_means AS (SELECT " + ", ".join(
    f"avg({t}) AS {t}_mean" for t in T
) + " FROM clean_obs)"
GLOBAL_MEANS_SQL = f"WITH {CLEAN_OBS_CTE}, {GLOBAL_MEANS_CTE}\nSELECT * FROM global_means"

FILLED_OBS_CTE = f"""{GLOBAL_MEANS_CTE},
filled_obs AS (
  SELECT clean_obs.* REPLACE ({", ".join(f"coalesce({t}, g.{t}_mean) AS {t}" for t in T)})
  FROM clean_obs, global_means g
)"""
FILL_MEAN_SQL = f"WITH {CLEAN_OBS_CTE}, {FILLED_OBS_CTE}\nSELECT * FROM filled_obs"

ENTITY_MEANS_AFTER_FILL_SQL = f"""WITH {CLEAN_OBS_CTE}, {FILLED_OBS_CTE}
SELECT kingdom, {", ".join(f"avg({t}) AS {t}_mean" for t in T)} FROM filled_obs GROUP BY kingdom"""

ATTACHED_STATS_CTE = f"""{ENTITY_STATS_CTE},
attached_stats AS (
  SELECT h.ID, h.kingdom, {", ".join(f"s.{c.strip()}" for c in _STAT_COLS.split(","))}
  FROM clean_hor h LEFT JOIN entity_stats s ON h.kingdom = s.kingdom
)"""
ATTACH_ENTITY_STATS_SQL = (
    f"WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}, {ATTACHED_STATS_CTE}\nSELECT * FROM attached_stats"
)

FILL_CONSTANT_SQL = (
    f"WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}, {ATTACHED_STATS_CTE}\nSELECT ID, kingdom, "
    + ", ".join(f"coalesce({c.strip()}, 0) AS {c.strip()}" for c in _STAT_COLS.split(","))
    + " FROM attached_stats"
)

_FILLABLE = [f"{t}_{s}" for t in T for s in ("mean", "median")]
FILLED_STATS_CTE = f"""{ATTACHED_STATS_CTE},
stat_fill AS (SELECT {", ".join(f"avg({c}) AS f_{c}" for c in _FILLABLE)} FROM attached_stats),
filled_stats AS (
  SELECT a.* REPLACE ({", ".join(f"coalesce(a.{c}, f.f_{c}) AS {c}" for c in _FILLABLE)})
  FROM attached_stats a, stat_fill f
)"""
FILL_STAT_COLUMNS_SQL = (
    f"WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}, {FILLED_STATS_CTE}\nSELECT * FROM filled_stats"
)

ATTACHED_MONTHDAY_CTE = f"""{MONTHDAY_MEANS_CTE},
attached_monthday AS (
  SELECT h.ID, h.Month, h.Day, {", ".join(f"m.{t}_monthday_mean" for t in T)}
  FROM clean_hor h LEFT JOIN monthday_means m ON h.Month = m.Month AND h.Day = m.Day
)"""
ATTACH_MONTHDAY_MEANS_SQL = (
    f"WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}, {ATTACHED_MONTHDAY_CTE}\nSELECT * FROM attached_monthday"
)

FILLED_MONTHDAY_CTE = f"""{ATTACHED_MONTHDAY_CTE}, {GLOBAL_MEANS_CTE},
filled_monthday AS (
  SELECT a.ID, a.Month, a.Day,
         {", ".join(f"coalesce(a.{t}_monthday_mean, g.{t}_mean) AS {t}_monthday_mean" for t in T)}
  FROM attached_monthday a, global_means g
)"""
FILL_FROM_HISTORY_SQL = (
    f"WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}, {FILLED_MONTHDAY_CTE}\nSELECT * FROM filled_monthday"
)

ATTACH_SEASON_MEANS_SQL = f"""WITH {CLEAN_OBS_CTE}, {CLEAN_HOR_CTE}, {SEASON_MEANS_CTE}
SELECT h.ID, {_SEASON.replace('Month', 'h.Month')} AS Season,
       {", ".join(f"s.{t}_season_mean" for t in T)}
FROM clean_hor h LEFT JOIN season_means s ON {_SEASON.replace('Month', 'h.Month')} = s.Season"""


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.cleaned_observations(spark, data_dir, SPEC)


def _horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.cleaned_horizon(spark, data_dir, SPEC)


def entity_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and sample deviation of every target per entity."""
    return stats.entity_stats(_clean(spark, data_dir), SPEC)


def approx_entity_medians_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-entity medians from a bounded quantile sketch (rank error 1e-4)."""
    return stats.approx_entity_medians(_clean(spark, data_dir), SPEC)


def monthday_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every target per calendar month-day over all years and entities."""
    return stats.monthday_means(_clean(spark, data_dir), SPEC)


def season_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every target per season."""
    return stats.season_means(_clean(spark, data_dir), SPEC)


def global_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table mean of every target."""
    return stats.global_means(_clean(spark, data_dir), SPEC)


def fill_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean observations with missing targets filled by the global means."""
    return stats.fill_mean(_clean(spark, data_dir), SPEC)


def entity_means_after_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-entity target means after missing targets are filled with global means."""
    return stats.entity_means_after_fill(_clean(spark, data_dir), SPEC)


def attached_entity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    hor = _horizon(spark, data_dir).select(SPEC.id_col, SPEC.entity)
    table = stats.entity_stats(_clean(spark, data_dir), SPEC)
    out = joins.attach_entity_stats(hor, table, SPEC)
    return out.select(SPEC.id_col, SPEC.entity, *stats.stat_columns(SPEC))


def attach_entity_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each horizon row with its entity's statistics (nulls when unseen)."""
    return attached_entity_stats(spark, data_dir)


def fill_constant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attached entity statistics with every missing value set to zero."""
    return filling.fill_constant(attached_entity_stats(spark, data_dir), stats.stat_columns(SPEC))


def fill_stat_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attached statistics; missing means and medians take their horizon average."""
    cols = stats.stat_columns(SPEC, ("mean", "median"))
    return filling.fill_stat_columns(attached_entity_stats(spark, data_dir), cols)


def attached_monthday_means(spark: SparkSession, data_dir: str) -> DataFrame:
    hor = _horizon(spark, data_dir).select(SPEC.id_col, SPEC.month, SPEC.day)
    means = stats.monthday_means(_clean(spark, data_dir), SPEC)
    return joins.attach_monthday_means(hor, means, SPEC).select(
        SPEC.id_col, SPEC.month, SPEC.day, *[f"{t}_monthday_mean" for t in T]
    )


def attach_monthday_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each horizon row with the month-day means of its month and day."""
    return attached_monthday_means(spark, data_dir)


def filled_monthday_means(spark: SparkSession, data_dir: str) -> DataFrame:
    means = stats.global_means(_clean(spark, data_dir), SPEC)
    return filling.fill_from_history(
        attached_monthday_means(spark, data_dir),
        means,
        [f"{t}_monthday_mean" for t in T],
        [f"{t}_mean" for t in T],
    )


def fill_from_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attached month-day means, unseen month-days taking the global means."""
    return filled_monthday_means(spark, data_dir)


def attach_season_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each horizon row with the season means of its season."""
    hor = stats.with_season(_horizon(spark, data_dir), SPEC).select(SPEC.id_col, "Season")
    means = stats.season_means(_clean(spark, data_dir), SPEC)
    return joins.attach_season_means(hor, means).select(
        SPEC.id_col, "Season", *[f"{t}_season_mean" for t in T]
    )


def fold_target_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean row: its fold and each target's entity mean over the other folds."""
    folded = assign_folds(_clean(spark, data_dir), labels=T)
    out = out_of_fold_means(folded, [SPEC.entity], T)
    return out.select(SPEC.id_col, SPEC.entity, "fold", *[f"{t}_fold_mean" for t in T])


def assign_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row's shuffled cross-validation fold (0 to 4, sizes within one)."""
    folded = assign_folds(_clean(spark, data_dir), labels=T)
    return folded.select(SPEC.id_col, SPEC.entity, "fold")
